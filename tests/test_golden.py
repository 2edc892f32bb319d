"""Small hand-worked cases for indicators, signals, exits, cash and the latch."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import features, indicators, ledger
from barflow.plans import backtest
from barflow.plans.framing import BLK
import sequential as sq

T0 = datetime(2025, 1, 6, 14, 0)


def bars_df(spark, closes, symbol="AAA", timeframe="1h", opens=None, regimes=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        r = regimes[i] if regimes else None
        rows.append((symbol, timeframe, i + 1, T0 + timedelta(hours=i), float(o), float(c), r))
    return spark.createDataFrame(
        rows, "symbol string, timeframe string, seq long, ts timestamp_ntz, open double, "
              "close double, regime int")


def test_rsi_golden_values(spark):
    closes = [100, 101, 102, 101, 103, 104, 103, 105, 106, 105, 107, 108, 107, 109, 104, 96, 90]
    for block in (None, 4):
        out = indicators.with_indicators(bars_df(spark, closes).drop("regime"), rsi_window=14,
                                         block_rows=block).orderBy("seq").collect()
        got = [None if r.rsi is None else round(r.rsi, 6) for r in out]
        assert got[:13] == [None] * 13
        assert got[13:] == [76.371541, 52.177611, 33.753176, 26.26289]
        assert [r.seq for r in out if r.rsi is not None and r.rsi < 30] == [17]


def test_rsi_long_series_matches_recurrence(spark):
    rng = np.random.default_rng(7)
    closes = list(np.round(100 + np.cumsum(rng.normal(0, 0.5, 20_000)), 2))
    out = indicators.with_indicators(bars_df(spark, closes).drop("regime"), rsi_window=14)
    got = np.array([r.rsi for r in out.orderBy("seq").select("rsi").collect()], dtype=float)
    want = np.array([np.nan if v is None else v for v in sq.rsi(closes)], dtype=float)
    assert np.array_equal(np.isnan(got), np.isnan(want))
    assert np.nanmax(np.abs(got - want)) < 1e-9
    assert np.nanmin(got) >= 0 and np.nanmax(got) <= 100


@pytest.mark.parametrize("closes,want", [
    ([100.0] * 20, 100.0),
    ([100.0 + i for i in range(20)], 100.0),
    ([100.0 - i for i in range(20)], 0.0),
])
def test_rsi_flat_rising_falling(spark, closes, want):
    out = indicators.with_indicators(bars_df(spark, closes).drop("regime"), rsi_window=14)
    vals = [r.rsi for r in out.collect() if r.rsi is not None]
    assert vals and all(v == want for v in vals)


def cross_bars(spark, closes):
    x = indicators.with_indicators(bars_df(spark, closes).drop("regime"), regime=(2, 3),
                                   keep_block=True)
    return indicators.with_cross_signal(x).orderBy("seq").collect()


def test_cross_fires_once_and_ties_do_not_rearm(spark):
    rows = cross_bars(spark, [10, 11, 12, 11, 13, 14, 10, 9, 10, 12, 13])
    assert [r.regime for r in rows][2:] == [1, 1, 0, 1, -1, -1, -1, 1, 1]
    assert [r.seq for r in rows if r.cross] == [10]


def test_cross_tie_at_start_stays_armed(spark):
    rows = cross_bars(spark, [10, 10, 10, 11])
    assert [r.regime for r in rows][2:] == [0, 1]
    assert [r.seq for r in rows if r.cross] == [4]


def test_flat_decimal_series_has_no_regime_sign(spark):
    x = indicators.with_indicators(bars_df(spark, [100.1] * 40).drop("regime"), regime=(5, 21))
    assert {r.regime for r in x.collect() if r.regime is not None} == {0}


def run_rule(spark, rule, closes, signals=None, regimes=None, cash=1000.0, shares=1):
    opens = None
    if signals is not None:
        opens = [c - 1 if i + 1 in signals else c + 1 for i, c in enumerate(closes)]
    bars = bars_df(spark, closes, opens=opens, regimes=regimes).withColumn(
        "rsi", F.lit(50.0))
    bars = backtest.with_params(bars, shares=shares, initial_cash=cash, commission_rate=0.00125,
                                stop_loss=0.95, take_profit=1.05)
    return backtest.run(bars, rule)


def test_exits_and_equity_golden(spark):
    res = run_rule(spark, "bullish_bar", [100, 105, 95, 106, 100, 94, 96], signals={1, 4, 5, 7})
    eq = [round(r.equity, 7) for r in res["equity"].orderBy("seq").collect()]
    assert eq == [1000, 999.875, 1004.875, 994.875, 1005.61, 999.36, 993.2425, 993.1225]
    lots = res["lots"].orderBy("entry_seq").collect()
    assert [(r.entry_seq, r.exit_seq, r.exit_reason) for r in lots] == [
        (1, 4, "take_profit"), (4, 5, "stop_loss"), (5, 6, "stop_loss"), (7, None, None)]


def test_cash_test_golden(spark):
    res = run_rule(spark, "bullish_bar", [100, 101, 106, 107], signals={1, 2, 3, 4}, cash=150.0)
    assert [r.entry_seq for r in res["lots"].orderBy("entry_seq").collect()] == [1, 3]
    eq = [round(r.equity, 7) for r in res["equity"].orderBy("seq").collect()]
    assert eq == [150, 149.875, 150.875, 155.61, 156.61]
    summary = res["summary"].first()
    assert (summary.entries, summary.refused) == (2, 2)


@pytest.mark.parametrize("cash,closes,regimes,buys", [
    (150.0, [100, 100, 100, 106], [-1, 1, -1, 1], [2]),
    (100.0, [90, 110, 95], [-1, 1, 1], [3]),
])
def test_frozen_latch(spark, cash, closes, regimes, buys):
    res = run_rule(spark, "sma_cross", closes, regimes=regimes, cash=cash)
    assert [r.entry_seq for r in res["lots"].orderBy("entry_seq").collect()] == buys


def test_exits_are_searched_where_an_account_asks(spark):
    """With ample cash an account asks at crossings only, not at every bar above the long mean."""
    closes, regimes = [100, 100, 101, 102, 100, 103, 104], [-1, 1, 1, 1, -1, 1, 1]
    ample = run_rule(spark, "sma_cross", closes, regimes=regimes)["candidates"].orderBy("entry_seq").collect()
    assert [(r.entry_seq, r.admitted) for r in ample] == [(2, True), (6, True)]
    short = run_rule(spark, "sma_cross", closes, regimes=regimes, cash=50.0)["candidates"]
    assert [(r.entry_seq, r.refused) for r in short.orderBy("entry_seq").collect()] == [
        (2, True), (3, True), (4, True), (6, True), (7, True)]


def test_first_touch_exit_matches_direct_search(spark):
    rng = np.random.default_rng(3)
    rows, lots = [], []
    for s in range(3):
        closes = 100 + np.cumsum(rng.normal(0, 1.0, 700))
        for i, c in enumerate(closes):
            close = None if rng.random() < 0.02 else float(c)
            rows.append((f"S{s}", "1m", i + 1, T0 + timedelta(minutes=i), close))
        for e in rng.choice(np.arange(1, 701), 60, replace=False):
            c = float(closes[e - 1])
            lots.append((f"S{s}", "1m", int(e), c * 0.97, c * 1.03))
    bars = spark.createDataFrame(rows, "symbol string, timeframe string, seq long, "
                                       "ts timestamp_ntz, close double")
    lot_df = spark.createDataFrame(lots, "symbol string, timeframe string, entry_seq long, "
                                         "stop_loss double, take_profit double")
    got = {(r.symbol, r.entry_seq): r.exit_seq
           for r in ledger.first_touch_exit(lot_df, bars, fanout=4).collect()}
    by = {}
    for sym, _, seq, _, close in rows:
        by.setdefault(sym, {})[seq] = close
    for sym, _, e, stop, take in lots:
        want = next((t for t in range(e + 1, 701) if by[sym][t] is not None
                     and (by[sym][t] < stop or by[sym][t] > take)), None)
        assert got[(sym, e)] == want, (sym, e)


def test_rows_are_independent_of_order_and_other_series(spark):
    a = bars_df(spark, [100 + math.sin(i / 3) * 5 for i in range(60)], symbol="A")
    b = bars_df(spark, [50 + math.cos(i / 4) * 3 for i in range(60)], symbol="B")
    alone = indicators.with_indicators(a.drop("regime"), rsi_window=14, sma=(5, 21))
    mixed = indicators.with_indicators(
        a.unionByName(b).drop("regime").orderBy(F.rand(1)).repartition(5), rsi_window=14,
        sma=(5, 21), block_rows=32)
    left = alone.orderBy("seq").select("rsi", "sma_5", "sma_21").collect()
    right = mixed.filter(F.col("symbol") == "A").orderBy("seq").select(
        "rsi", "sma_5", "sma_21").collect()
    for x, y in zip(left, right):
        for u, v in zip(x, y):
            assert (u is None and v is None) or abs(u - v) < 1e-9


def test_binary_f1_counts(spark):
    rows = [("A", "5m", p, y) for p, y in
            [(1.0, 1.0)] * 2 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 3]
    rows += [("B", "5m", 0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "symbol string, timeframe string, prediction double, "
                                     "label double")
    out = {r.symbol: r for r in features.confusion(df).collect()}
    assert (out["A"].tp, out["A"].fn, out["A"].fp, out["A"].tn) == (2, 1, 2, 3)
    assert abs(out["A"].f1 - 4 / 7) < 1e-12 and out["B"].f1 == 0.0


def test_split_of_a_short_series(spark):
    closes = [100.0 + (i % 5) for i in range(19)]
    b = bars_df(spark, closes).drop("regime").withColumns(
        {"high": F.col("close") + 1, "low": F.col("close") - 1,
         "volume": F.lit(10).cast("long"), "trade_count": F.lit(1)})
    ex = features.direction_dataset(b, "short").orderBy("ts").collect()
    assert [r.ts for r in ex] == [T0 + timedelta(hours=i) for i in range(3, 14)]
    assert [r.split for r in ex] == ["train"] * 8 + ["test"] * 3
    eight = features.direction_dataset(b.filter(F.col("seq") <= 8), "short")
    assert eight.count() == 0
    with pytest.raises(ValueError):
        features.direction_dataset(b, "sideways")
