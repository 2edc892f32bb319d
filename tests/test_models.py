"""Direction models: kernel maps, planted patterns, reloads and seeded search."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from barflow.plans import models


def frame(spark, X, y=None, split=None):
    rows = []
    for i, r in enumerate(X):
        rows.append((*map(float, r), float(y[i]) if y is not None else 0.0,
                     split[i] if split is not None else "train", f"t{i}"))
    return spark.createDataFrame(rows, "close double, lag_1 double, lag_2 double, lag_3 double, "
                                       "label double, split string, ts string")


def test_cubic_map_equals_its_kernel(spark):
    X = np.random.default_rng(0).normal(size=(30, 4))
    Z = np.array([r.v for r in models.poly_map(0.3).transform(frame(spark, X))
                  .select(vector_to_array("_x").alias("v")).collect()])
    assert Z.shape == (30, 20)
    assert np.abs(Z @ Z.T - (0.3 * X @ X.T) ** 3).max() < 1e-10


def test_fourier_map_approximates_gaussian_kernel(spark):
    X = np.random.default_rng(1).normal(size=(30, 4))
    Z = np.array([r.v for r in models.rbf_map(0.1, 1024, 5).transform(frame(spark, X))
                  .select(vector_to_array("_x").alias("v")).collect()])
    K = np.exp(-0.1 * ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    assert np.abs(Z @ Z.T - K).mean() < 0.05


def ring(n, seed):
    # Made-up points: class 1 inside a ring of radius 1.2, class 0 outside.
    X = np.random.default_rng(seed).normal(size=(n, 4))
    y = (np.sqrt((X[:, :2] ** 2).sum(1)) < 1.2).astype(float)
    return X, y


def test_gaussian_map_learns_a_ring_the_linear_fit_cannot(spark):
    X, y = ring(600, 2)
    split = ["train"] * 450 + ["test"] * 150
    df = frame(spark, X, y, split).cache()
    train, test = df.filter("split = 'train'"), df.filter("split = 'test'")
    f1_rbf, _ = models.fit_and_score("svm", {"C": 10.0, "kernel": "rbf", "gamma": 0.5,
                                            "components": 256}, train, test, 450)
    f1_lin, _ = models.fit_and_score("svm", {"C": 10.0, "kernel": "linear"}, train, test, 450)
    assert f1_rbf > 0.8 and f1_rbf > f1_lin + 0.2


def test_planted_linear_pattern_is_learned_and_reloads(spark, tmp_path):
    X = np.random.default_rng(4).normal(size=(400, 4))
    y = (X[:, 0] - X[:, 1] > 0).astype(float)
    split = ["train"] * 300 + ["test"] * 100
    df = frame(spark, X, y, split)
    train, test = df.filter("split = 'train'"), df.filter("split = 'test'")
    for family, params in [("logistic", {"C": 100.0, "fit_intercept": "true", "l1_ratio": 0.0}),
                           ("svm", {"C": 100.0, "kernel": "poly", "gamma": 1.0}),
                           ("boosting", {"booster": "gblinear", "reg_alpha": 0.0,
                                         "reg_lambda": 0.0})]:
        f1, model = models.fit_and_score(family, params, train, test, 300)
        if family != "svm":
            assert f1 > 0.9, family
        path = str(tmp_path / family)
        model.write().overwrite().save(path)
        again = PipelineModel.load(path)
        a = [r.prediction for r in model.transform(test).orderBy("ts").collect()]
        b = [r.prediction for r in again.transform(test).orderBy("ts").collect()]
        assert a == b


def test_boosted_trees_respect_depth_and_threshold(spark):
    X = np.random.default_rng(5).normal(size=(200, 4))
    y = (X[:, 2] > 0.3).astype(float)
    df = frame(spark, X, y, ["train"] * 150 + ["test"] * 50)
    params = {"booster": "gbtree", "max_depth": 8, "max_leaves": 9, "learning_rate": 0.3,
              "gamma": 0.0, "rounds": 10}
    f1, model = models.fit_and_score("boosting", params, df.filter("split = 'train'"),
                                     df.filter("split = 'test'"), 150)
    assert model.stages[1].getMaxDepth() == 3 and f1 > 0.8
    preds = model.transform(df).select("score", "prediction").collect()
    assert all(p.prediction == (1.0 if p.score > 0.5 else 0.0) for p in preds)


def test_search_is_seeded_and_in_range(spark):
    a = models.sample_trials(spark, "boosting", 50, seed=9).orderBy("trial_id").collect()
    b = models.sample_trials(spark, "boosting", 50, seed=9).orderBy("trial_id").collect()
    c = models.sample_trials(spark, "boosting", 50, seed=10).orderBy("trial_id").collect()
    assert [dict(r.params) for r in a] == [dict(r.params) for r in b]
    assert [dict(r.params) for r in a] != [dict(r.params) for r in c]
    for r in a:
        p = dict(r.params)
        assert 3 <= int(p["max_depth"]) <= 10 and 5 <= int(p["max_leaves"]) <= 50
        assert 50 <= int(p["n_estimators"]) <= 300 and p["booster"] in models.BOOSTERS
        assert 0.01 <= float(p["learning_rate"]) <= 0.3
    for r in models.sample_trials(spark, "svm", 10, seed=1).collect():
        p = dict(r.params)
        assert 1e-5 <= float(p["C"]) <= 1e5 and 1e-5 <= float(p["gamma"]) <= 10
        assert p["kernel"] in models.KERNELS


def test_best_trial_breaks_ties_by_lowest_id_and_skips_null(spark):
    rows = [("svm", 3, {"C": "1"}, 0.5), ("svm", 1, {"C": "2"}, 0.5), ("svm", 2, {}, 0.4),
            ("boosting", 0, {"booster": "dart"}, None), ("boosting", 4, {}, 0.1)]
    best = {r.family: r.trial_id for r in
            models.best_trial(spark.createDataFrame(rows, models.TRIAL_SCHEMA)).collect()}
    assert best == {"svm": 1, "boosting": 4}


def test_svm_fits_reach_the_least_hinge_loss(spark):
    # Made-up points whose features are nearly alike, as a price and its lags are.
    rng = np.random.default_rng(21)
    X = rng.lognormal(4.0, 1.0, size=(800, 1)) + rng.normal(scale=0.1, size=(800, 4))
    y = (X[:, 0] > X[:, 3] + rng.normal(scale=0.02, size=800)).astype(float)
    several = [{"C": 1000.0, "kernel": "linear"}, {"C": 1e-5, "kernel": "linear"}]
    close, flat = (m.stages[0] for m in models.fit_svms(several, frame(spark, X, y), 800))

    def loss(w, b, C=1000.0):
        return np.maximum(0, 1 - (2 * y - 1) * (X @ w + b)).mean() + w @ w / (2 * C * 800)

    w, b = np.array(close.getOrDefault("weights")), close.getOrDefault("intercept")
    least = loss(w, b)
    assert least < 0.25
    for step in rng.normal(size=(200, 5)):
        assert loss(w + 0.05 * step[:4], b + 0.05 * step[4]) > least - 1e-3
    assert np.abs(flat.getOrDefault("weights")).max() < 0.05


def test_trees_on_grouped_rows_equal_trees_on_all_rows(spark, monkeypatch):
    X = np.random.default_rng(6).integers(0, 6, size=(3000, 4))
    y = ((X[:, 0] + X[:, 1] > 5) ^ (X[:, 3] == 2)).astype(float)
    df = frame(spark, X, y, ["train"] * 2500 + ["test"] * 500).cache()
    params = {"booster": "gbtree", "max_depth": 4, "max_leaves": 16, "learning_rate": 0.3, "rounds": 5}

    def predictions():
        f1, model = models.fit_and_score("boosting", params, df.filter("split = 'train'"),
                                         df.filter("split = 'test'"), 2500)
        return f1, [r.prediction for r in model.transform(df).orderBy("ts").collect()]

    plain = predictions()
    monkeypatch.setattr(models, "CELLS_FROM", 100)
    assert models.Cells(df.filter("split = 'train'")).rows.count() < 1297
    assert predictions() == plain and plain[0] > 0.7
