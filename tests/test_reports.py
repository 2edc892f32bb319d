"""Strategy comparison and the CSV backtest, on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from barflow import SERIES, jobs
from barflow.plans import backtest
import sequential as sq


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_comparison_takes_each_curves_end(spark, data_dir):
    ends = {}
    for r in (jobs.strategy_equity_curves(spark, data_dir).groupBy("strategy", *SERIES)
              .agg(F.max_by("equity", "seq").alias("final")).collect()):
        ends.setdefault((r.symbol, r.timeframe), {})[r.strategy] = r.final
    got = jobs.compare_strategies(spark, data_dir).collect()
    assert len(got) == len(ends) > 0
    for r in got:
        finals = {rule: r[rule] for rule in sorted(backtest.RULES) if r[rule] is not None}
        assert finals == pytest.approx(ends[r.symbol, r.timeframe])
        assert r.best == max(finals, key=finals.get)


def test_csv_backtest_matches_bar_by_bar_model(spark, data_dir):
    bars = jobs.read_timeframes(spark, data_dir).filter("timeframe = '1h'").toPandas()
    bars["trade_count"] = 1  # exports have none, and the model asks for it
    got = {(r.strategy, r.symbol, r.timeframe): r
           for r in jobs.technical_backtest_job(spark, data_dir).collect()}
    assert got
    for (symbol, timeframe), series in bars.groupby(["symbol", "timeframe"]):
        for rule in backtest.RULES:
            ready, p = sq.prepared(series, rule), backtest.DEFAULTS[rule]
            if not len(ready):
                continue
            lots, curve, refused = sq.backtest(ready, rule, p["shares"], p["initial_cash"],
                                               p["commission_rate"], p["stop_loss"],
                                               p["take_profit"], p["rsi_threshold"])
            row = got.pop((rule, symbol, timeframe))
            closed = sum(lot["exit_seq"] is not None for lot in lots)
            assert (row.entries, row.exits, row.refused) == (len(lots), closed, refused)
            assert row.final_equity == pytest.approx(curve[-1])
    assert not got
