"""Drawdowns and lot returns against brute-force versions on built rows and on the tables."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from barflow import jobs
from barflow.plans import framing

T0 = dt.datetime(2024, 1, 1)
CURVE_SCHEMA = "acct string, seq long, ts timestamp, equity double"


def brute_drawdowns(curve: pd.DataFrame) -> dict:
    out = {}
    for acct, g in curve[curve.equity.notna()].groupby("acct"):
        g = g.sort_values("seq").reset_index(drop=True)
        eq = g.equity.to_numpy()
        peak = np.maximum.accumulate(eq)
        fall = peak - eq
        t = int(np.argmax(fall))          # first bar with the largest fall
        p = max(i for i in range(t + 1) if eq[i] == peak[t])  # last high before it
        rec = None
        if fall[t] > 0:
            later = [i for i in range(t + 1, len(eq)) if eq[i] >= eq[p]]
            rec = int(g.seq[later[0]]) if later else None
        out[acct] = dict(peak_seq=int(g.seq[p]), peak_equity=eq[p], trough_seq=int(g.seq[t]),
                         trough_equity=eq[t], max_drawdown=fall[t], recovery_seq=rec)
    return out


def built_rows():
    # Made-up equity curves for the test, each with one odd shape.
    curves = {
        "ties": [100, 120, 110, 120, 90, 120, 130],      # high touched again before the fall
        "flat": [50, 50, 50, 50],                          # never falls
        "one": [10],                                       # seed row only
        "rising": [1, 2, 3, 4, 5],
        "never_back": [100, 80, 60, 70, 90],               # no recovery
        "two_equal_falls": [100, 70, 100, 70, 100],        # first trough wins
        "with_null": [100, None, 60, 100],                 # missing equity is skipped
        "negative": [-5, -10, -2, -20, 0],                 # peak never positive
    }
    rows = []
    for acct, vals in curves.items():
        for i, v in enumerate(vals):
            rows.append((acct, i, None if i == 0 else T0 + dt.timedelta(minutes=i),
                         None if v is None else float(v)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equity_drawdowns_job(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.equity_drawdowns(spark, data_dir).toPandas()
    curves = jobs.strategy_equity_curves(spark, data_dir).toPandas()
    curves["acct"] = curves.strategy + "|" + curves.symbol + "|" + curves.timeframe
    want = brute_drawdowns(curves)
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[f"{r.strategy}|{r.symbol}|{r.timeframe}"]
        assert (r.peak_seq, r.trough_seq) == (w["peak_seq"], w["trough_seq"])
        assert math.isclose(r.max_drawdown, w["max_drawdown"], abs_tol=1e-6)
        assert (None if pd.isna(r.recovery_seq) else int(r.recovery_seq)) == w["recovery_seq"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trade_returns_job(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.trade_returns(spark, data_dir).toPandas()
    rate = 0.00125
    for strategy, job in (("bullish_bar", jobs.strategy_bullish_bar),
                          ("rsi_oversold", jobs.strategy_rsi),
                          ("sma_cross", jobs.strategy_sma_cross)):
        lots = job(spark, data_dir).toPandas()
        mine = got[got.strategy == strategy]
        assert mine.closed_lots.sum() == lots.exit_seq.notna().sum()
        assert mine.open_lots.sum() == lots.exit_seq.isna().sum()
        closed = lots[lots.exit_seq.notna()]
        pnl = (closed.exit_price * closed.shares * (1 - rate)
               - closed.entry_price * closed.shares * (1 + rate))
        assert math.isclose(mine.total_pnl.sum(), pnl.sum(), rel_tol=1e-9, abs_tol=1e-6)
        assert mine.wins.sum() == (pnl > 0).sum()


def test_config_performance_job(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.config_performance(spark, data_dir).toPandas()
    summary, lots, curves = (df.toPandas() for df in jobs.run_stored_configs(spark, data_dir))
    rates = spark.read.parquet(os.path.join(data_dir, "strategy_configs.parquet")).toPandas()
    rate = dict(zip(rates.config_id, rates.commission_rate))
    key = lambda d: d.config_id.astype(str) + "|" + d.symbol + "|" + d.timeframe
    curves["acct"] = key(curves)
    want = brute_drawdowns(curves)
    assert len(got) == len(want) == len(summary)
    lots["acct"] = key(lots)
    lots["rate"] = lots.config_id.map(rate)
    closed = lots[lots.exit_seq.notna()]
    pnl = (closed.exit_price * closed.shares * (1 - closed.rate)
           - closed.entry_price * closed.shares * (1 + closed.rate))
    pnl_by = pnl.groupby(closed.acct).sum()
    entries = dict(zip(key(summary), summary.entries))
    for r in got.itertuples():
        acct = f"{r.config_id}|{r.symbol}|{r.timeframe}"
        w = want[acct]
        assert (r.peak_seq, r.trough_seq) == (w["peak_seq"], w["trough_seq"]), acct
        assert math.isclose(r.max_drawdown, w["max_drawdown"], abs_tol=1e-6)
        assert r.closed_lots + r.open_lots == entries[acct]
        assert math.isclose(r.total_pnl, pnl_by.get(acct, 0.0), rel_tol=1e-9, abs_tol=1e-6)


def test_numbered_bars_are_not_shuffled_again(spark):
    """Readers of numbered bars meet the small table of offsets without another shuffle."""
    rows = [(symbol, "1m", T0 + dt.timedelta(minutes=i)) for symbol in "AB" for i in range(50)]
    bars = framing.number_rows(spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp"),
                               ["symbol", "timeframe"])
    assert "hashpartitioning" not in bars._jdf.queryExecution().toString()
    assert sorted(r.seq for r in bars.filter("symbol = 'B'").collect()) == list(range(1, 51))
