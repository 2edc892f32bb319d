"""Longer bars from shorter ones, by a bar summary that merges.

A summary keeps what its period needs to be merged into a longer one: the
earliest open and latest close with their times, extremes, sums and the number of
bars.  Periods nest (a day is 24 hours, an hour 12 times five minutes), so each
timeframe is built from the summaries of the one before, and the bars
themselves are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import PRICE_COLS
from barflow.session import written

# Timeframes that bars are built for, shortest first; each is a multiple of those before.
TARGETS = {"1m": "1 minute", "5m": "5 minutes", "1h": "1 hour", "1d": "1 day"}
# The timeframe whose bars and summaries feed each target.
FEEDS = {"1m": "1s", "5m": "1m", "1h": "5m", "1d": "1h"}
PERIOD = ("symbol", "source_timeframe", "ts")


def summaries(bars: DataFrame) -> DataFrame:
    """Each bar as the summary of its own period; missing values are null."""
    prices = [F.col(c) for c in PRICE_COLS]
    return bars.select(
        "symbol", F.col("timeframe").alias("source_timeframe"), "ts",
        F.when(F.col("open").isNotNull(), F.struct("ts", "open")).alias("first"),
        F.when(F.col("close").isNotNull(), F.struct("ts", "close")).alias("last"),
        F.greatest(*prices).alias("high"), F.least(*prices).alias("low"), "volume",
        F.col("trade_count").cast("long").alias("trade_count"), F.lit(1).cast("long").alias("bars"))


def merged(parts: DataFrame, width: str) -> DataFrame:
    """Summaries of periods of ``width``, counted from midnight UTC, from shorter ones."""
    return parts.withColumn("ts", F.window("ts", width)["start"]).groupBy(*PERIOD).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"), F.sum("bars").alias("bars"))


def resample(bars: DataFrame) -> DataFrame:
    """Every series of ``bars`` in each longer timeframe of TARGETS.

    ``bars`` are current bars (one a time, no NaN).  Series of a timeframe that
    feeds no target give no rows.  A period without a value in a column has null there.
    """
    own = written(summaries(bars.filter(F.col("timeframe").isin(*FEEDS.values()))), "bar-summaries")
    results, built = [], None
    for target, width in TARGETS.items():
        parts = own.filter(F.col("source_timeframe") == FEEDS[target])
        if built is not None:
            parts = parts.unionByName(built)
        built = written(merged(parts, width), f"bars-{target}")
        results.append(built.select(
            "symbol", "source_timeframe", F.lit(target).alias("timeframe"), "ts",
            F.col("first.open").alias("open"), "high", "low", F.col("last.close").alias("close"),
            "volume", "trade_count", "bars"))
    return reduce(DataFrame.unionByName, results)
