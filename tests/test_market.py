"""Resampled bars and the shared-account backtest against row-by-row models."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import resample, resample_sql
from barflow.plans.cash import Cash
from barflow.sources import store
from barflow.session import table_path
from oracle import assert_frames_match, duck
import sequential as sq


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resampled_bars_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_frames_match(jobs.resample_bars(spark, data_dir).toPandas(),
                        duck(resample_sql.RESAMPLED_BARS_SQL, data_dir),
                        ["symbol", "source_timeframe", "timeframe", "ts"])


def test_built_bars_build_the_same_longer_bars(spark, data_root):
    bars = jobs.current(spark, os.path.join(data_root, "sf0.001"))
    built = resample.resample(bars).filter("source_timeframe = '1s'")
    again = resample.resample(built.filter("timeframe = '1m'").drop("source_timeframe"))
    cols = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume"]
    want = built.filter("timeframe <> '1m'").select(cols)
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, want.collect()))
    assert want.count()


def plain_portfolio(bars: pd.DataFrame, currency: dict, initial: float):
    """All series of the market in one loop over time; returns decisions and equity."""
    prepared = []
    for (symbol, timeframe), rows in bars.groupby(["symbol", "timeframe"]):
        rows = sq.prepared(rows, "rsi_oversold")
        if rows.empty:
            continue
        prepared.append(rows.assign(account=[(currency.get(symbol), timeframe)] * len(rows)))
    table = pd.concat(prepared).sort_values(["ts", "symbol"], kind="mergesort")
    decisions, curve = {}, {}
    for account, rows in table.groupby("account", dropna=False):
        cash, held, last = initial, [], {}
        for ts, now in rows.groupby("ts"):
            price = dict(zip(now.symbol, now.close))
            last.update(price)
            for lot in [x for x in held if x[0] in price]:
                if price[lot[0]] < lot[1] * 0.95 or price[lot[0]] > lot[1] * 1.05:
                    cash += price[lot[0]] * 40 * (1 - 0.00125)
                    held.remove(lot)
            for symbol, close, rsi in sorted(zip(now.symbol, now.close, now.rsi)):
                if rsi < 30:
                    bought = cash > close * 40 * (1 + 0.00125)
                    if bought:
                        cash -= close * 40 * (1 + 0.00125)
                        held.append((symbol, close))
                    decisions[symbol, account[1], ts] = (bought, cash)
            curve[account, ts] = cash + sum(40 * last[s] for s, _ in held)
    return decisions, curve


@pytest.mark.parametrize("folder,cash", [("sf0.001", 1_000_000.0), ("sf0.001", 30_000.0), ("odd", 50_000.0)])
def test_market_shares_one_account(spark, data_root, folder, cash):
    data_dir = os.path.join(data_root, folder)
    got = jobs.portfolio_backtest(spark, data_dir, initial=cash).toPandas()
    rows = spark.read.parquet(f"{data_dir}/instruments.parquet").toPandas()
    rows = rows.sort_values("instrument_id").drop_duplicates("symbol")
    currency = {s: c for s, c in zip(rows.symbol, rows.currency) if isinstance(c, str)}
    bars = sq.current_bars(spark.read.parquet(f"{data_dir}/price_bars.parquet").toPandas())
    want, curve = plain_portfolio(bars, currency, cash)
    mine = {(r.symbol, r.timeframe, r.entry_ts): (r.admitted, r.cash_after) for r in got.itertuples()}
    assert mine.keys() == want.keys() and len(mine) == len(got)
    assert {k for k in mine if mine[k][0] != want[k][0]} == set()
    assert np.allclose([mine[k][1] for k in want], [v[1] for v in want.values()])
    assert (got.cash_after > 0).all() and got[~got.admitted].exit_seq.isna().all()
    assert got.admitted.all() == (cash == 1_000_000.0)
    equity = store.latest(spark, table_path(spark, "backtests", "portfolio", "equity")).toPandas()
    mine = {((r.currency if isinstance(r.currency, str) else None, r.timeframe), r.ts): r.equity
            for r in equity.itertuples()}
    assert mine.keys() == curve.keys() and np.allclose([mine[k] for k in curve], list(curve.values()))


@pytest.mark.parametrize("latch", [False, True])
def test_decisions_equal_a_plain_walk(latch):
    rng = np.random.default_rng(4)
    for _ in range(800):
        n = int(rng.integers(1, 200))
        when = np.sort(rng.integers(0, 60, n))
        # Eighths add up exactly, in any order.
        cost, proceeds = rng.integers(1, 400, n) / 8, rng.integers(1, 480, n) / 8
        exit_at, rearms = when + rng.integers(1, 30, n), rng.random(n) < 0.4
        start = cash = float(rng.integers(0, 300))
        armed = first = bool(rng.integers(0, 2)) or not latch
        held, want = [], []
        for i in range(n):
            cash += sum(p for at, p in held if at <= when[i])
            held = [(at, p) for at, p in held if at > when[i]]
            ample = cash > cost[i]
            asks = armed and not (latch and rearms[i])
            if asks and ample:
                cash -= cost[i]
                held.append((exit_at[i], proceeds[i]))
            if latch and ample:
                armed = bool(rearms[i])
            want.append((asks and ample, cash, asks and not ample))
        account, cut = Cash(start, first), int(rng.integers(0, n + 1))
        parts = [account.decide(when[s], cost[s], exit_at[s], proceeds[s], rearms[s] if latch else None)
                 for s in (slice(cut), slice(cut, n))]
        assert list(zip(*map(np.ndarray.tolist, map(np.concatenate, zip(*parts))))) == want
