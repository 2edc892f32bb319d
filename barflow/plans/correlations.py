"""Which series move together: correlation of returns between all series of a timeframe.

Pearson's correlation needs six sums over the returns that two series have in common.
For many series at once these are products of matrices (times by series), so the work
is cut into blocks: ``TILE`` series against ``TILE`` others over one time bucket.  A
task holds one such block and works through its times in slices, so its memory depends
neither on the number of series nor on their length.  Spark adds up the blocks' sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.plans import framing
from barflow.plans.framing import HALO
from barflow.session import cut_lineage

# Series in one side of a block, and return spans that a task multiplies at once.
TILE = 256
SLICE = 4096
SUMS = ("bars", "_x", "_y", "_xx", "_yy", "_xy")
# A variance below this share of the mean square is rounding: all returns are equal.
ROUNDING = 1e-12


def bar_returns(bars: DataFrame) -> DataFrame:
    """Each bar's return over the bar before it, with the times of both; none at a null close."""
    along = framing.block_window(SERIES)
    return (framing.frame(bars.select(*SERIES, "seq", "ts", "close"), before=1)
            .withColumns({"prev_ts": F.lag("ts").over(along),
                          "ret": F.col("close") / F.lag("close").over(along) - 1})
            .filter(~F.col(HALO) & F.col("ret").isNotNull()).select(*SERIES, "prev_ts", "ts", "ret"))


def span_numbers(end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each distinct (end, length), without gaps."""
    order = np.lexsort((length, end))
    fresh = (np.diff(end[order]) != 0) | (np.diff(length[order]) != 0)
    out = np.empty(len(end), dtype=np.int64)
    out[order] = np.concatenate([[0], np.cumsum(fresh)])
    return out


def common_sums(block: pd.DataFrame, left: int, right: int, tile: int, spans: int = SLICE) -> pd.DataFrame:
    """The sums of every pair of series with common returns between two tiles.

    A row of ``block`` holds one series' returns: ``_no`` and the lists end, length, ret.
    """
    size = block["ret"].map(len).to_numpy()
    series = np.repeat(block["_no"].to_numpy(), size)
    at = span_numbers(np.concatenate(block["end"].to_numpy()), np.concatenate(block["length"].to_numpy()))
    order = np.argsort(at, kind="stable")
    at, series, ret = at[order], series[order], np.concatenate(block["ret"].to_numpy())[order]
    total = np.zeros((len(SUMS), tile, tile))
    for low in range(0, int(at[-1]) + 1, spans):
        here = slice(*np.searchsorted(at, [low, low + spans]))
        sides = []
        for side in (left, right):
            mine = series[here] // tile == side
            there = np.zeros((spans, tile))
            value = np.zeros((spans, tile))
            cell = at[here][mine] - low, series[here][mine] % tile
            there[cell], value[cell] = 1.0, ret[here][mine]
            sides.append((there, value))
        (a, x), (b, y) = sides
        total += np.stack([a.T @ b, x.T @ b, a.T @ y, (x * x).T @ b, a.T @ (y * y), x.T @ y])
    i, j = np.nonzero(total[0])
    if left == right:
        i, j = i[i < j], j[i < j]
    return pd.DataFrame({"_i": left * tile + i, "_j": right * tile + j,
                         **{name: sums[i, j] for name, sums in zip(SUMS, total)}})


def pair_sums(returns: DataFrame, numbers: DataFrame, tile: int) -> DataFrame:
    """(timeframe, _i, _j) with the sums over all common returns, once per pair of series."""
    def multiply(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        out = common_sums(block, int(key[1]), int(key[2]), tile)
        out.insert(0, "timeframe", key[0])
        return out

    end, start = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("ts", "prev_ts"))
    packed = (returns.groupBy(*SERIES, framing.time_bucket(F.col("ts"), F.col("timeframe")).alias("_tb"))
              .agg(F.collect_list(F.struct(end.alias("end"), (end - start).alias("length"), "ret"))
                   .alias("_r"))
              .join(numbers, list(SERIES)))
    # A tile meets every tile of its timeframe, itself included.
    mine, other = F.floor(F.col("_no") / tile), F.col("_other")
    blocks = (packed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last_tile"))))
              .select("timeframe", "_tb", F.least(mine, other).alias("_a"), F.greatest(mine, other).alias("_b"),
                      "_no", *[F.col("_r")[c].alias(c) for c in ("end", "length", "ret")]))
    return (blocks.groupBy("timeframe", "_a", "_b", "_tb")
            .applyInPandas(multiply, "timeframe string, _i long, _j long, "
                           + ", ".join(f"{c} double" for c in SUMS))
            .groupBy("timeframe", "_i", "_j").agg(*[F.sum(c).alias(c) for c in SUMS]))


def correlated_series(bars: DataFrame, partners: int = 10, least: int = 30, tile: int = TILE) -> DataFrame:
    """The ``partners`` series of the same timeframe whose returns follow each series most closely.

    Two series are compared over the returns that span the same two times in both.  A pair
    with fewer than ``least`` of them, or with all of one side's equal, has no correlation.
    Ranks follow the correlation to nine decimals, then the other symbol.
    """
    returns = cut_lineage(bar_returns(bars))
    by_symbol = Window.partitionBy("timeframe").orderBy("symbol")
    numbers = cut_lineage(
        returns.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least)
        .select(*SERIES, (F.row_number().over(by_symbol) - 1).cast("long").alias("_no"))
        .withColumn("_last_tile", F.floor(F.max("_no").over(Window.partitionBy("timeframe")) / tile)))
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    var_x, var_y = n * xx - x * x, n * yy - y * y
    found = (pair_sums(returns, numbers, tile)
             .filter((n >= least) & (var_x > ROUNDING * n * xx) & (var_y > ROUNDING * n * yy))
             .select("timeframe", F.inline(F.array(F.struct("_i", "_j"), F.struct(
                         F.col("_j").alias("_i"), F.col("_i").alias("_j")))), n.cast("long").alias("bars"),
                     F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (n * xy - x * y) / F.sqrt(var_x) / F.sqrt(var_y)))
                     .alias("correlation")))
    named = found.join(numbers.select("timeframe", F.col("_no").alias("_j"),
                                      F.col("symbol").alias("other_symbol")), ["timeframe", "_j"])
    closest = Window.partitionBy("timeframe", "_i").orderBy(F.round("correlation", 9).desc(), "other_symbol")
    return (named.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= partners)
            .join(numbers.select(*SERIES, F.col("_no").alias("_i")), ["timeframe", "_i"])
            .select(*SERIES, "rank", "other_symbol", "correlation", "bars"))
