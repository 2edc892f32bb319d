"""Direction models on Spark ML: fits, kernel maps, seeded random search.

Every fit pools all series of the examples it is given, trains on the
``train`` rows and reports the positive-class F1 on the ``test`` rows.  A fitted
model is a ``PipelineModel`` whose stages include any feature map, so saving it
saves the whole scoring path.

Regularisation follows the usual "C" form: with ``n`` training rows,
``regParam = 1 / (C n)`` turns ``C * sum(loss) + penalty`` into Spark's
``mean(loss) + regParam * penalty``.

Kernel machines are expressed as explicit feature maps ahead of a linear
hinge-loss fit (``barflow.plans.hinge``): an exact map for the cubic kernel (20 weighted monomials),
random Fourier features for the Gaussian kernel (approximate), and kernel
values against sampled training rows for the sigmoid kernel (a substitute:
that kernel has no exact finite map).  Boosting is squared-error regression
on the 0/1 label, thresholded at 0.5.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.kernels import KernelMachine, KernelMap, Mapping
from barflow.operators.features import FEATURES, confusion
from barflow.plans import hinge
from barflow.session import written

FAMILIES = ("logistic", "svm", "boosting")
KERNELS = ("linear", "rbf", "poly", "sigmoid")
BOOSTERS = ("gbtree", "gblinear", "dart")
# Bins of a feature in boosted trees; with more rows than this, the trees grow on groups of alike rows.
BINS = 32
CELLS_FROM = 10_000
CELLS_OF_TASK = 50_000
TRIALS = {"logistic": 10, "svm": 10, "boosting": 50}


# ---------------------------------------------------------------- feature maps

def rbf_map(gamma: float, components: int = 256, seed: int = 56) -> KernelMap:
    """Random Fourier features: sqrt(2/D) cos(w.x + b), w ~ N(0, 2 gamma I), b ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(FEATURES)))
    phase = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return KernelMap(inputCols=list(FEATURES), outputCol="_x", kind="cosine",
                     matrix=omega.tolist(), offsets=phase.tolist(),
                     scale=math.sqrt(2.0 / components))


def poly_map(gamma: float) -> KernelMap:
    """Exact map of (gamma x.y)^3: each cubic monomial times gamma^1.5 sqrt(multinomial)."""
    exponents, weights = [], []
    for combo in itertools.combinations_with_replacement(range(len(FEATURES)), 3):
        counts = [combo.count(i) for i in range(len(FEATURES))]
        coef = math.factorial(3) / math.prod(math.factorial(c) for c in counts)
        exponents.append([float(c) for c in counts])
        weights.append(gamma ** 1.5 * math.sqrt(coef))
    return KernelMap(inputCols=list(FEATURES), outputCol="_x", kind="monomial",
                     matrix=exponents, offsets=weights)


def sigmoid_map(train: DataFrame, gamma: float, landmarks: int = 128,
                seed: int = 56) -> KernelMap:
    """tanh(gamma x.l) against ``landmarks`` training rows chosen by a seeded hash.

    The landmarks are a bounded top-k of the training rows, so only
    ``landmarks`` rows reach the driver.
    """
    pick = (train.select(*FEATURES, F.xxhash64(F.lit(seed), *FEATURES, "ts").alias("_h"))
            .orderBy("_h").limit(landmarks).collect())
    rows = [[gamma * float(r[c]) for c in FEATURES] for r in pick] or [[0.0] * len(FEATURES)]
    return KernelMap(inputCols=list(FEATURES), outputCol="_x", kind="tanh", matrix=rows,
                     offsets=[0.0] * len(rows))


# ---------------------------------------------------------------- estimators

def reg_param(c: float, n: int) -> float:
    return 1.0 / (float(c) * max(int(n), 1))


def kernel_map(params: dict, train: DataFrame, seed: int = 56) -> KernelMap | None:
    """The feature map of a support vector trial; none for the linear kernel."""
    kernel, gamma = params.get("kernel", "linear"), float(params.get("gamma", 0.1))
    if kernel == "rbf":
        return rbf_map(gamma, int(params.get("components", 256)), seed)
    if kernel == "poly":
        return poly_map(gamma)
    if kernel == "sigmoid":
        return sigmoid_map(train, gamma, int(params.get("landmarks", 128)), seed)
    if kernel != "linear":
        raise ValueError(f"unknown kernel {kernel!r}")
    return None


def fit_svms(several: Sequence[dict], train: DataFrame, n_train: int, seed: int = 56) -> list[PipelineModel]:
    """A support vector classifier for each of ``several`` parameter sets, all fitted together."""
    plain = Mapping("linear", np.eye(len(FEATURES)), np.zeros(len(FEATURES)))
    maps = [kernel_map(params, train, seed) for params in several]
    mappings = [m.mapping() if m else plain for m in maps]
    weights = hinge.minimise(train, n_train, mappings, [reg_param(p["C"], n_train) for p in several])
    return [PipelineModel([KernelMachine(
        inputCols=list(FEATURES), kind=m.kind, matrix=m.matrix.tolist(), offsets=m.offsets.tolist(),
        scale=m.scale, weights=w[:-1].tolist(), intercept=float(w[-1]))]) for m, w in zip(mappings, weights)]


class Cells:
    """Training rows that boosted trees cannot tell apart, as one weighted row each.

    Trees only ask on which side of ``BINS - 1`` cuts a feature lies.  So the rows of a cell
    between neighbouring cuts keep equal scores in every round, and their number and mean
    label are all that a squared-error fit needs.  Prices and their lags fill few cells, however
    many rows there are.
    """

    def __init__(self, train: DataFrame):
        shares = [k / BINS for k in range(1, BINS)]
        cuts = train.select(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in FEATURES]).first()
        splits = [[-math.inf, *sorted({float(v) for v in cuts[c]}), math.inf] for c in FEATURES]
        names = [f"_bin_{c}" for c in FEATURES]
        self.stages = [Bucketizer(inputCols=list(FEATURES), outputCols=names, splitsArray=splits,
                                  handleInvalid="keep"),
                       VectorAssembler(inputCols=names, outputCol="_x", handleInvalid="keep")]
        # Bins are ordered; the metadata that marks them as categories is left out.
        ordered = [F.col(n).alias(n, metadata={}) for n in names]
        cells = written(self.stages[0].transform(train).select(*ordered, "label").groupBy(*names).agg(
            F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("_rows")), "alike-examples")
        tasks = math.ceil(cells.count() / CELLS_OF_TASK)
        self.rows = self.stages[1].transform(cells).select("_x", "label", "_rows").coalesce(max(tasks, 1)).cache()

    def fit(self, pipeline: Pipeline) -> PipelineModel:
        """``pipeline`` with its trees grown on the cells."""
        _, trees, rule = pipeline.getStages()
        return PipelineModel([*self.stages, trees.copy().setWeightCol("_rows").fit(self.rows), rule])


def build_pipeline(family: str, params: dict, n_train: int, seed: int = 56) -> Pipeline:
    """The pipeline (assembler, estimator, class rule) for one logistic or boosting trial."""
    stages: list = [VectorAssembler(inputCols=list(FEATURES), outputCol="_x", handleInvalid="keep")]
    if family == "logistic":
        est = LogisticRegression(
            regParam=reg_param(params["C"], n_train),
            elasticNetParam=float(params.get("l1_ratio", 0.0)),
            fitIntercept=str(params.get("fit_intercept", True)).lower() == "true",
            standardization=False, maxIter=100, featuresCol="_x", labelCol="label")
    elif family == "boosting":
        booster = params.get("booster", "gbtree")
        if booster == "gbtree":
            depth = min(int(params["max_depth"]),
                        int(math.floor(math.log2(max(int(params["max_leaves"]), 2)))))
            est = GBTRegressor(lossType="squared", maxIter=int(params.get("rounds", 100)),
                               maxDepth=max(depth, 1), stepSize=float(params["learning_rate"]),
                               minInfoGain=float(params.get("gamma", 0.0)) / max(n_train, 1),
                               seed=seed, featuresCol="_x", labelCol="label",
                               predictionCol="score")
        elif booster == "gblinear":
            a, l2 = float(params.get("reg_alpha", 0.0)), float(params.get("reg_lambda", 0.0))
            est = LinearRegression(regParam=a + l2,
                                   elasticNetParam=(a / (a + l2)) if a + l2 > 0 else 0.0,
                                   standardization=False, fitIntercept=True, featuresCol="_x",
                                   labelCol="label", predictionCol="score")
        else:
            raise ValueError(f"booster {booster!r} has no Spark fit")
    else:
        raise ValueError(f"unknown family {family!r}")
    stages.append(est)
    if family == "boosting":
        stages.append(SQLTransformer(
            statement="SELECT *, CASE WHEN score > 0.5 THEN 1.0D ELSE 0.0D END AS prediction "
                      "FROM __THIS__"))
    return Pipeline(stages=stages)


def scored(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predictions with a ``score``: probability for logistic, margin for SVM, fit otherwise."""
    out = model.transform(examples)
    if "probability" in out.columns:
        return out.withColumn("score", vector_to_array("probability")[1])
    return out


def fit_and_score(family: str, params: dict, train: DataFrame, test: DataFrame,
                  n_train: int, seed: int = 56, cells: Cells | None = None) -> tuple[float, PipelineModel]:
    """Fit on ``train``, return (test F1, model).  ``cells`` are those of ``train``, if known."""
    if family == "svm":
        model, = fit_svms([params], train, n_train, seed)
    else:
        pipeline = build_pipeline(family, params, n_train, seed)
        if isinstance(pipeline.getStages()[1], GBTRegressor) and n_train > CELLS_FROM:
            model = (cells or Cells(train)).fit(pipeline)
        else:
            model = pipeline.fit(train)
    return f1_of(model, test), model


def f1_of(model: PipelineModel, test: DataFrame) -> float:
    return float(confusion(model.transform(test), keys=()).first()["f1"])


# ---------------------------------------------------------------- search

def _uniform(seed: int, trial: F.Column, name: str) -> F.Column:
    """Uniform on [0, 1) from md5(seed, trial, name): independent of partitioning."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), trial.cast("string"), F.lit(name)))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def _log_uniform(u, lo, hi):
    return F.exp(F.lit(math.log(lo)) + u * F.lit(math.log(hi) - math.log(lo)))


def _uniform_range(u, lo, hi):
    return F.lit(lo) + u * F.lit(hi - lo)


def _integer(u, lo, hi):
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


def _choice(u, options):
    return F.element_at(F.array(*[F.lit(o) for o in options]),
                        (F.floor(u * F.lit(len(options))) + 1).cast("int"))


SPACES = {
    "logistic": {"C": ("log", 1e-5, 1e5), "fit_intercept": ("cat", ["true", "false"]),
                 "l1_ratio": ("uni", 0.0, 1.0)},
    "svm": {"C": ("log", 1e-5, 1e5), "kernel": ("cat", list(KERNELS)),
            "gamma": ("log", 1e-5, 10.0)},
    "boosting": {"n_estimators": ("int", 50, 300), "max_depth": ("int", 3, 10),
                 "max_leaves": ("int", 5, 50), "learning_rate": ("uni", 0.01, 0.3),
                 "booster": ("cat", list(BOOSTERS)), "gamma": ("uni", 0.0, 1.0),
                 "reg_alpha": ("uni", 0.0, 1.0), "reg_lambda": ("uni", 0.0, 1.0)},
}


def sample_trials(spark: SparkSession, family: str, n_trials: int | None = None,
                  seed: int = 42) -> DataFrame:
    """Seeded random-search trials: (family, trial_id, params map<string,string>)."""
    n_trials = TRIALS[family] if n_trials is None else n_trials
    trial = F.col("id")
    entries = []
    for name, spec in SPACES[family].items():
        u = _uniform(seed, trial, f"{family}.{name}")
        kind = spec[0]
        value = {"log": lambda: _log_uniform(u, spec[1], spec[2]),
                 "uni": lambda: _uniform_range(u, spec[1], spec[2]),
                 "int": lambda: _integer(u, spec[1], spec[2]),
                 "cat": lambda: _choice(u, spec[1])}[kind]()
        entries += [F.lit(name), value.cast("string")]
    return spark.range(n_trials).select(F.lit(family).alias("family"),
                                        F.col("id").cast("int").alias("trial_id"),
                                        F.create_map(*entries).alias("params"))


TRIAL_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("trial_id", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("f1", T.DoubleType())])


def tune(spark: SparkSession, family: str, train: DataFrame, test: DataFrame, n_train: int,
         n_trials: int | None = None, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Fit every trial of ``family`` and score it by test F1; ``dart`` trials get null.

    Trials are a handful of parameter rows, so they come to the driver.  Support vector
    trials are fitted together; any other trial's fit is a distributed Spark ML job, and
    ``parallelism`` trials run at once from a thread pool over the same cached examples.
    """
    trials = [(r["trial_id"], dict(r["params"]))
              for r in sample_trials(spark, family, n_trials, seed).collect()]

    cells = Cells(train) if family == "boosting" and n_train > CELLS_FROM else None
    fitted = {}
    if family == "svm":
        several = fit_svms([params for _, params in trials], train, n_train)
        fitted = {trial_id: model for (trial_id, _), model in zip(trials, several)}

    def one(item):
        trial_id, params = item
        if params.get("booster") == "dart":
            return (family, trial_id, params, None)
        if trial_id in fitted:
            return (family, trial_id, params, f1_of(fitted[trial_id], test))
        f1, _ = fit_and_score(family, params, train, test, n_train, cells=cells)
        return (family, trial_id, params, f1)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, trials))
    return spark.createDataFrame(rows, TRIAL_SCHEMA)


def best_trial(trials: DataFrame) -> DataFrame:
    """Each family's highest-F1 trial; ties go to the lowest trial id; null F1 never wins."""
    from pyspark.sql import Window
    w = Window.partitionBy("family").orderBy(F.col("f1").desc(), F.col("trial_id").asc())
    return (trials.filter(F.col("f1").isNotNull()).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).drop("_r").select("family", "trial_id", "params", "f1"))
