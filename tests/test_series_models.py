"""Models per series: their fits, their periods, and the account that trades on them."""

import os

import numpy as np
import pandas as pd
import pytest

from barflow import jobs
from barflow.operators.features import FEATURES, direction_dataset
from barflow.plans import models
from barflow.sources import store
from barflow.session import source_key, table_path
import sequential as sq


def planted(spark, rng, symbol, rule, n=400):
    x = rng.normal(size=(n, 4))
    return pd.DataFrame(x, columns=FEATURES).assign(
        symbol=symbol, timeframe="5m", seq=range(1, n + 1), label=rule(x).astype(float),
        judge=np.arange(n) >= n * 4 // 5, _fitted=n * 4 // 5)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_account_trades_on_the_predictions(spark, data_dir):
    got = jobs.backtest_direction_model(spark, data_dir).toPandas().sort_values(["symbol", "ts"])
    saved = store.latest(spark, table_path(spark, "models", source_key(data_dir), "series_5m_long")).toPandas()
    assert set(saved.symbol) == set(got.symbol) and saved.symbol.is_unique and len(got)
    assert saved.f1.between(0, 1).all() and set(got.prediction) <= {0.0, 1.0}
    for _, rows in got.groupby("symbol"):
        bars = rows.assign(seq=range(1, len(rows) + 1), rsi=np.where(rows.prediction == 1, 0.0, 99.0))
        _, curve, _ = sq.backtest(bars, "rsi_oversold", 40, 1_000_000.0, 0.00125, 0.95, 1.05)
        assert np.allclose(rows.equity, curve[1:])
