"""Stored configurations: empty settings, partitioned tables, and the choice by training alone."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.plans import backtest
from barflow.session import run_dir
from barflow.sources import store
import sequential as sq


def configurations(spark, *rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows, 1)],
        "config_id long, strategy string, initial_cash double, rsi_threshold double, sma_short int, "
        "sma_long int").selectExpr("*", "2L shares", "0.001D commission_rate", "0.97D stop_loss",
                                   "1.02D take_profit", "14 rsi_window", "cast(null as string) timeframe")


def test_a_nan_setting_is_empty(spark, data_root):
    bars = jobs.current(spark, os.path.join(data_root, "sf0.001"), "1m")
    configs = configurations(spark, ("rsi_oversold", 1e6, math.nan, None, None),
                             ("rsi_oversold", 1e6, None, None, None), ("rsi_oversold", 1e6, 30.0, None, None))
    found = backtest.run_configs(bars, configs, jobs.rsi_base)["summary"].toPandas()
    found = [g.drop(columns="config_id").sort_values(["symbol", "timeframe"]).reset_index(drop=True)
             for _, g in found.groupby("config_id")]
    assert len(found) == 3 and found[0].equals(found[1]) and found[1].equals(found[2])


def test_filters_read_only_their_folders(spark):
    root = run_dir(spark, "parted")
    rows = spark.createDataFrame([("05", 1), ("5", 2), ("5m", 3)], "timeframe string, x int")
    table = store.commit_parted(rows, root, "timeframe")
    assert sorted(map(tuple, table.collect())) == [("05", 1), ("5", 2), ("5m", 3)]
    few = table.filter("timeframe = '5'")
    assert "PartitionFilters: [isnotnull(timeframe" in few._jdf.queryExecution().executedPlan().toString()
    assert [r.x for r in few.collect()] == [2]
    assert store.commit_parted(rows.limit(0), root, "timeframe").schema == rows.schema


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def series(request, spark, data_root):
    """A few series of different lengths."""
    bars = jobs.current(spark, os.path.join(data_root, request.param), "1m")
    sizes = [tuple(r) for r in bars.groupBy("symbol").count().orderBy("count", "symbol").collect()]
    names = [s for s, _ in sizes[::max(1, len(sizes) // 8)]]
    return bars.filter(F.col("symbol").isin(*names))
