"""The raw bar feed: validation, repeated deliveries, corrections, current bars.

The feed delivers bar records in arrival order.  The same bar may arrive twice
(one copy per feed), be corrected later with a higher revision, or arrive
late; some records carry impossible prices.  These functions turn the feed
into

* ``quarantine_bad_bars`` - every invalid record with the first rule it breaks,
* ``accepted_history``    - valid records with repeated deliveries collapsed,
* ``current_bars``        - for each bar (symbol, timeframe, ts) its
  highest-ranked valid version, with ``seq``, its rank by ``ts`` in the series.

Ranking a bar's versions uses (revision, ingest_ts, bar_id), all descending,
so the result depends neither on row order nor on how the feed is batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.functions.columns import PRICE_COLS, any_true, nan_to_null
from barflow.plans.framing import number_rows, time_bucket

BAR_KEY = ("symbol", "timeframe", "ts")
CURRENT_COLS = ("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume",
                "trade_count", "revision", "bar_id", "ingest_ts")
# Quarantine reasons, in the order they are tested.
REASONS = ("non_positive_price", "high_below_low", "outside_range")


def clean_prices(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in PRICE_COLS if c in df.columns})


def invalid_reason() -> Column:
    """First broken rule of a record, or null when valid.  Nulls alone never break a rule."""
    o, h, l, c = (F.col(x) for x in PRICE_COLS)
    non_positive = any_true([x <= 0 for x in (o, h, l, c)])
    high_below_low = F.coalesce(h < l, F.lit(False))
    outside = any_true([o < l, o > h, c < l, c > h])
    return (F.when(non_positive, F.lit(REASONS[0]))
            .when(high_below_low, F.lit(REASONS[1]))
            .when(outside, F.lit(REASONS[2])))


def with_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", invalid_reason())


def quarantine_bad_bars(feed: DataFrame) -> DataFrame:
    """One row per invalid record (repeated deliveries each give a row)."""
    return (with_reason(clean_prices(feed)).filter(F.col("reason").isNotNull())
            .select("bar_id", "symbol", "timeframe", "ts", "revision", "reason"))


def valid_records(feed: DataFrame) -> DataFrame:
    return with_reason(clean_prices(feed)).filter(F.col("reason").isNull()).drop("reason")


DELIVERY_GROUP = ("symbol", "timeframe", "ts", "revision", "open", "high", "low", "close",
                  "volume", "trade_count")


def accepted_history(feed: DataFrame) -> DataFrame:
    """Valid records with repeated deliveries collapsed; every revision kept.

    A delivery group is a bar version with identical values (null equals
    null, as in GROUP BY).  The earliest delivery represents the group, and
    ``deliveries`` counts its records.
    """
    first = F.min(F.struct("ingest_ts", "bar_id", "source")).alias("_first")
    return (valid_records(feed).groupBy(*DELIVERY_GROUP)
            .agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select(F.col("_first.bar_id").alias("bar_id"), "symbol", "timeframe", "ts",
                    "open", "high", "low", "close", "volume", "trade_count", "revision",
                    F.col("_first.source").alias("source"),
                    F.col("_first.ingest_ts").alias("ingest_ts"), "deliveries"))


def pick_current(records: DataFrame, partitioned: bool = False) -> DataFrame:
    """Highest-ranked record per bar among ``records`` (already valid, NaN-free).

    Records are hashed by (series, time bucket); the choice of the current
    version and the numbering of ``seq`` both run inside that partitioning.
    """
    df = records
    if not partitioned:
        df = (df.withColumn("_tb", time_bucket(F.col("ts"), F.col("timeframe")))
              .repartition(*SERIES, "_tb"))
    rank = Window.partitionBy(*SERIES, "_tb", "ts").orderBy(
        F.col("revision").desc(), F.col("ingest_ts").desc(), F.col("bar_id").desc())
    return (df.withColumn("_rk", F.row_number().over(rank)).filter(F.col("_rk") == 1)
            .drop("_rk"))


def current_bars(feed: DataFrame, with_seq: bool = True) -> DataFrame:
    """Current version of every bar that has a valid record, with ``seq``."""
    valid = valid_records(feed).select(*CURRENT_COLS)
    cur = pick_current(valid.withColumn("_tb", time_bucket(F.col("ts"), F.col("timeframe")))
                       .repartition(*SERIES, "_tb"), partitioned=True)
    if not with_seq:
        return cur.drop("_tb")
    return number_rows(cur, SERIES, order=("ts",), partitioned=True)


def current_bars_from_table(current: DataFrame) -> DataFrame:
    """Number ``seq`` on rows that are already current bars (one per bar)."""
    x = (current.select(*CURRENT_COLS)
         .withColumn("_tb", time_bucket(F.col("ts"), F.col("timeframe")))
         .repartition(*SERIES, "_tb"))
    return number_rows(x, SERIES, order=("ts",), partitioned=True)
