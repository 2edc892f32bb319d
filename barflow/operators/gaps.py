"""Holes in the history of a series: times when its market traded and it has no bar.

No exchange calendar is needed.  The market of a series are all series of its asset
class and timeframe, and a time at which most of them have a bar is a trading time.
Trading times are numbered per market, so the number of times missed between two
neighbouring bars is a difference of two numbers, and nights and weekends count zero.

A market's times are counted in time buckets, so a long one is split like a long series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.plans import framing
from barflow.plans.framing import BLK, HALO
from barflow.session import cut_lineage

MARKET = ("_class", "timeframe")


def symbol_classes(instruments: DataFrame) -> DataFrame:
    """(symbol, _class), by the lowest instrument id of a symbol."""
    return instruments.filter("symbol is not null").groupBy("symbol").agg(
        F.min(F.struct("instrument_id", "asset_class"))["asset_class"].alias("_class"))


def trading_times(bars: DataFrame) -> DataFrame:
    """Every time at which a market has a bar: ``trading`` (0 or 1) and ``number``, the
    trading times up to it.

    A series lives from its first to its last bar.  A trading time is one at which more
    than half of the market's living series have a bar.
    """
    lives = bars.groupBy(*MARKET, "symbol").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))

    def counted(ts: str, **what: int):
        return F.struct(F.col(ts).alias("ts"), *[F.lit(what.get(c, 0)).cast("long").alias(c)
                                                 for c in ("present", "born", "gone")])

    ends = lives.select(*MARKET, F.inline(F.array(counted("_first", born=1), counted("_last", gone=1))))
    times = (bars.select(*MARKET, F.inline(F.array(counted("ts", present=1)))).unionByName(ends)
             .groupBy(*MARKET, "ts").agg(*[F.sum(c).alias(c) for c in ("present", "born", "gone")])
             .withColumns({BLK: framing.time_bucket(F.col("ts"), F.col("timeframe")), "seq": F.col("ts")}))
    times = framing.carry_sums(times, MARKET, ["born", "gone"])
    # Series whose last bar is at this time still live.
    living = F.col("born_cum") - F.col("gone_cum") + F.col("gone")
    times = times.select(*MARKET, BLK, "seq", "ts",
                         (2 * F.col("present") > living).cast("long").alias("trading"))
    return framing.carry_sums(times, MARKET, ["trading"]).select(
        *MARKET, "ts", "trading", F.col("trading_cum").alias("number"))


def missing_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per two neighbouring bars with trading times between them.

    ``bars`` are current bars with ``seq``; a bar with null prices is there.  Symbols
    without an instrument form one class.  Returns the two bars' times, the first and
    the last missed time and the number of missed ones.  Empty tables give no rows.
    """
    bars = cut_lineage(bars.select(*SERIES, "seq", "ts")
                       .join(symbol_classes(instruments), "symbol", "left").fillna("", ["_class"]))
    times = cut_lineage(trading_times(bars))
    placed = framing.frame(bars.join(times, [*MARKET, "ts"]), before=1)
    along = framing.block_window(SERIES)
    gaps = (placed.withColumns({"prev_ts": F.lag("ts").over(along), "_from": F.lag("number").over(along) + 1,
                                "_to": F.col("number") - F.col("trading")})
            .filter(~F.col(HALO) & (F.col("_to") >= F.col("_from")))
            .select(*MARKET, "symbol", "prev_ts", F.col("ts").alias("next_ts"), "_from", "_to"))
    numbered = times.filter("trading = 1")
    for number, name in (("_from", "first_missing"), ("_to", "last_missing")):
        gaps = gaps.join(numbered.select(*MARKET, F.col("number").alias(number), F.col("ts").alias(name)),
                         [*MARKET, number])
    return gaps.select(*SERIES, "prev_ts", "next_ts", "first_missing", "last_missing",
                       (F.col("_to") - F.col("_from") + 1).alias("missing"))
