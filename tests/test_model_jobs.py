"""Direction-model jobs on the smallest tables: reports, search, saving and scoring."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barflow import SERIES, jobs
from barflow.plans import models
from test_models import frame


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def short_search(monkeypatch):
    """Two trials a family: enough to choose between, and soon done."""
    for family in models.FAMILIES:
        monkeypatch.setitem(models.TRIALS, family, 2)


@pytest.fixture(scope="module")
def sizes(spark, data_dir):
    split = jobs.direction_dataset(spark, data_dir).groupBy("split").count().collect()
    return {r["split"]: r["count"] for r in split}


@pytest.mark.parametrize("params", [
    {"C": 10.0, "kernel": "linear"},
    {"C": 1000.0, "kernel": "poly", "gamma": 1.0},
    {"C": 1000.0, "kernel": "sigmoid", "gamma": 0.1},
], ids=lambda p: p["kernel"])
def test_svm_kernels_learn_a_planted_boundary(spark, params):
    X = np.random.default_rng(11).normal(size=(600, 4))
    y = (X[:, 0] - X[:, 1] > 0).astype(float)
    df = frame(spark, X, y, ["train"] * 450 + ["test"] * 150)
    f1, _ = models.fit_and_score("svm", params, df.filter("split = 'train'"),
                                 df.filter("split = 'test'"), 450)
    assert f1 > 0.85


@pytest.mark.parametrize("fit", [jobs.fit_svm_linear, jobs.fit_svm_sigmoid])
def test_fit_reports_its_split(spark, data_dir, sizes, fit):
    row, = fit(spark, data_dir).collect()
    assert (row.n_train, row.n_test) == (sizes["train"], sizes["test"])
    assert 0 <= row.f1 <= 1


def test_search_keeps_every_trial(spark, data_dir, short_search):
    trials = jobs.tune_logistic(spark, data_dir).collect()
    assert len(trials) == 2 and {t.family for t in trials} == {"logistic"}
    assert len({t.trial_id for t in trials}) == len(trials)
    scores = [t.f1 for t in trials if t.f1 is not None]
    assert scores and all(0 <= f1 <= 1 for f1 in scores)


def test_best_svm_is_refitted_saved_and_scores_the_latest_bars(spark, data_dir, sizes, short_search):
    trials = [t for t in jobs.tune_svm(spark, data_dir).collect() if t.f1 is not None]
    best = min(trials, key=lambda t: (-t.f1, t.trial_id))
    saved, = jobs.save_model(spark, data_dir).collect()
    assert saved.family == "svm" and saved.mismatches == 0
    model = PipelineModel.load(saved.path)
    examples = jobs.direction_dataset(spark, data_dir)
    test = model.transform(examples.filter("split = 'test'")).agg(
        F.expr("count_if(label = 1 and prediction = 1)").alias("tp"),
        F.expr("count_if(label <> prediction)").alias("wrong")).first()
    assert 2 * test.tp / max(2 * test.tp + test.wrong, 1) == pytest.approx(best.f1)

    scored = jobs.score_saved_model(spark, data_dir)
    last = scored.groupBy(*SERIES).agg(F.max("ts").alias("scored"))
    bars = jobs.current(spark, data_dir, jobs.MODEL_TIMEFRAME).filter("close is not null")
    final = bars.groupBy(*SERIES).agg(F.max("ts").alias("final"))
    both = last.join(final, list(SERIES)).collect()
    assert both and sum(r.scored == r.final for r in both) > 0.5 * len(both)
    assert scored.count() > sizes["train"] + sizes["test"]
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0}
