"""Lots, exits, cash flows and equity curves.

A *lot* is one long entry: bought at a bar's close with fixed stop and take
levels.  Exits never depend on cash, so every candidate lot's exit is found
first (``first_touch_exit``); the cash test then only decides which
candidates are admitted (``barflow.plans.backtest``).

``first_touch_exit`` is a search, not a scan of every later bar.  A task holds one
block of a series' bars and the lowest and highest close of each later block, and
doubles its steps over both.  Lots that find their exit in a later block are looked
up there in a second pass.  So the cost per lot grows with the logarithm of the
series length, and a long series spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow import SERIES
from barflow.functions.columns import entry_cost, exit_proceeds
from barflow.plans import framing
from barflow.plans.framing import BLK
from barflow.session import written

# Bars of one block of the exit search.
FANOUT = 1 << 16
LOT_COLS = ("entry_seq", "entry_ts", "entry_price", "shares", "stop_loss", "take_profit")
EXIT_COLS = ("exit_seq", "exit_ts", "exit_price", "exit_reason")


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def bracket_lots(signals: DataFrame, shares=40, stop=0.95, take=1.05,
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """One candidate long lot per signal row, bought at that bar's close."""
    close = F.col("close")
    return signals.select(
        *keys, F.col("seq").alias("entry_seq"), F.col("ts").alias("entry_ts"),
        F.lit("long").alias("side"), close.alias("entry_price"),
        _as_col(shares).cast("long").alias("shares"),
        (close * _as_col(stop)).alias("stop_loss"), (close * _as_col(take)).alias("take_profit"))


class Ranges:
    """Lowest and highest close of every run of 1, 2, 4, ... neighbours."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.levels = [(low, high)]
        step = 1
        while len(low) > step:
            low, high = np.minimum(low[:-step], low[step:]), np.maximum(high[:-step], high[step:])
            self.levels.append((low, high))
            step *= 2

    def first_break(self, at: np.ndarray, stop: np.ndarray, take: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on that breaks a level, or the number of places."""
        for k in range(len(self.levels) - 1, -1, -1):
            low, high = self.levels[k]
            if len(low):
                i = np.minimum(at, len(low) - 1)
                calm = (at < len(low)) & (low[i] >= stop) & (high[i] <= take)
                at = at + (calm.astype(np.int64) << k)
        return at


def _search(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first break of each lot among the places of its block.

    ``exit_*`` are set where that is a bar; ``_later`` is the first ``seq`` of a later block.
    """
    schema = T.StructType([T.StructField("_lot", rows.schema["_lot"].dataType),
                           T.StructField("exit_seq", T.LongType()),
                           T.StructField("exit_ts", rows.schema["ts"].dataType), T.StructField("exit_price", T.DoubleType()),
                           T.StructField("_later", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted: all places of the block, then its lots.
        places, ranges = [], None
        for batch in batches:
            is_lot = batch.column("_is_lot")
            if ranges is None:
                places.append(batch.select(["_at", "_low", "_high", "ts", "close"]).filter(pc.invert(is_lot)))
            batch = batch.filter(is_lot)
            if not batch.num_rows:
                continue
            if ranges is None:
                block = pa.Table.from_batches(places).combine_chunks()
                seqs = block["_at"].to_numpy()
                ranges = Ranges(block["_low"].to_numpy(), block["_high"].to_numpy())
            at, stop, take = (batch.column(c).to_numpy() for c in ("_at", "_low", "_high"))
            hit = ranges.first_break(np.searchsorted(seqs, at, "right"), stop, take)
            found = block.select(["_at", "ts", "close"]).take(pa.array(hit, mask=hit >= len(seqs)))
            found = found.combine_chunks().to_batches()[0]
            seq, when, close = found.columns
            is_bar, none = pc.is_valid(close), pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_lot"), pc.if_else(is_bar, seq, none), when, close,
                 pc.if_else(is_bar, none, seq)], names=schema.names)

    return (rows.repartition(*keys, BLK).sortWithinPartitions(*keys, BLK, "_is_lot", "_at")
            .groupBy(*keys, BLK).applyInArrow(search, schema))


def first_touch_exit(lots: DataFrame, bars: DataFrame, keys: Sequence[str] = SERIES,
                     fanout: int = FANOUT) -> DataFrame:
    """Add the exit of each lot: the first later bar whose close breaks a level.

    ``lots`` carries ``keys``, ``entry_seq``, ``stop_loss`` and ``take_profit``;
    ``bars`` carries ``keys``, ``seq``, ``ts`` and ``close``.  Null closes never
    exit, comparisons are strict and the fill is the close.  Lots without such
    a bar keep null exit columns.  There is no holding limit.  ``fanout`` is the
    number of bars in a block.
    """
    keys = list(keys)
    inf = F.lit(float("inf"))

    def level(c: Column, missing: Column) -> Column:
        # NaN is above every number.
        return F.coalesce(F.nanvl(c.cast("double"), inf), missing)

    close = F.col("close")
    places = bars.select(*keys, framing.block_of(F.col("seq"), fanout).alias(BLK), F.lit(False).alias("_is_lot"),
                         F.col("seq").alias("_at"), level(close, inf).alias("_low"),
                         level(close, -inf).alias("_high"), "ts", close.cast("double").alias("close"))
    # Every block also gets the range of each later one.
    later = (places.groupBy(*keys, BLK).agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
             .filter(F.col(BLK) > 0)
             .select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), F.col(BLK) - 1)).alias("_to"),
                     (F.col(BLK) * fanout + 1).alias("_at"), "_low", "_high")
             .withColumnRenamed("_to", BLK).withColumn("_is_lot", F.lit(False)))

    def searched(block: Column, at: Column, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f"_lot.{k}").alias(k) for k in keys], block.alias(BLK),
                           F.lit(True).alias("_is_lot"), at.alias("_at"),
                           level(F.col("_lot.stop_loss"), -inf).alias("_low"),
                           level(F.col("_lot.take_profit"), inf).alias("_high"), "_lot")

    entry = F.col("_lot.entry_seq")
    own = searched(framing.block_of(entry, fanout), entry, lots.select(F.struct(*lots.columns).alias("_lot")))
    near = written(_search(places.unionByName(later, True).unionByName(own, True), keys), "lot-exits")
    there = searched(framing.block_of(F.col("_later"), fanout), F.lit(0).cast("long"),
                     near.filter("_later is not null"))
    needed = places.join(there.select(*keys, BLK).distinct(), [*keys, BLK], "left_semi")
    far = _search(needed.unionByName(there, True), keys)
    price = F.col("exit_price")
    reason = (F.when(price < F.col("stop_loss"), F.lit("stop_loss"))
              .when(price > F.col("take_profit"), F.lit("take_profit")))
    return (near.filter("_later is null").unionByName(far)
            .select("_lot.*", "exit_seq", "exit_ts", "exit_price").withColumn("exit_reason", reason))


def commission_amounts(lots: DataFrame, rate=0.00125) -> DataFrame:
    """Add ``cost`` of each entry and ``proceeds`` of each exit (null while open)."""
    r = _as_col(rate)
    return lots.withColumns({
        "cost": entry_cost(F.col("entry_price"), F.col("shares"), r),
        "proceeds": exit_proceeds(F.col("exit_price"), F.col("shares"), r)})


def flow_legs(lots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entry and exit legs of each lot as (keys, seq, cash, shares, lots) rows."""
    keys = list(keys)
    legs = F.array(
        F.struct(F.col("entry_seq").alias("seq"), (-F.col("cost")).alias("cash_delta"),
                 F.col("shares").alias("share_delta"), F.lit(1).cast("long").alias("lot_delta")),
        F.when(F.col("exit_seq").isNotNull(), F.struct(
            F.col("exit_seq").alias("seq"), F.col("proceeds").alias("cash_delta"),
            (-F.col("shares")).alias("share_delta"), F.lit(-1).cast("long").alias("lot_delta"))))
    return lots.select(*keys, F.inline(F.array_compact(legs)))


def net_flows(lots: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sum each bar's legs: several exits and one entry may share a bar."""
    keys = list(keys)
    return flow_legs(lots, keys).groupBy(*keys, "seq").agg(
        F.sum("cash_delta").alias("cash_delta"), F.sum("share_delta").alias("share_delta"),
        F.sum("lot_delta").alias("lot_delta"))


def account_curve(bars: DataFrame, flows: DataFrame, keys: Sequence[str], initial,
                  block_rows: int = framing.BLOCK_ROWS, with_lots_only: bool = False) -> DataFrame:
    """Cash, open lots, open shares, position value and equity after every bar.

    ``bars`` holds the account's bars (``keys``, ``seq``, ``ts``, ``close`` and,
    when ``initial`` is a column name, that column); ``flows`` the netted legs.
    Running sums go block by block (``framing.carry_sums``).  With
    ``with_lots_only`` accounts that never enter a lot are left out.
    """
    keys = list(keys)
    init = F.col(initial) if isinstance(initial, str) else F.lit(float(initial))
    sums = {"cash_delta": F.lit(0.0), "share_delta": F.lit(0).cast("long"),
            "lot_delta": F.lit(0).cast("long"), "_entries": F.lit(0)}
    # Flows stand before the bar at which they happen, so its running sums include them.
    flows = flows.select(*keys, "seq", *list(sums)[:3], F.lit(False).alias("_is_bar"),
                         F.when(F.col("share_delta") > 0, F.lit(1)).otherwise(F.lit(0)).alias("_entries"))
    x = (bars.withColumns({**sums, "_is_bar": F.lit(True)}).unionByName(flows, True)
         .withColumn(BLK, framing.block_of(F.col("seq"), block_rows)))
    x = framing.carry_sums(x, keys, list(sums), totals=["_entries"], order=("seq", "_is_bar"))
    x = x.filter("_is_bar").drop("_is_bar")
    if with_lots_only:
        x = x.filter(F.col("_entries_total") > 0)
    return x.select(
        "*", (init + F.col("cash_delta_cum")).alias("cash"),
        F.col("lot_delta_cum").alias("open_lots"), F.col("share_delta_cum").alias("open_shares"),
        (F.col("share_delta_cum") * F.col("close")).alias("position_value"),
    ).withColumn("equity", F.col("cash") + F.col("position_value")).drop(
        "cash_delta", "share_delta", "lot_delta", "cash_delta_cum", "share_delta_cum",
        "lot_delta_cum", "_entries", "_entries_cum", "_entries_total", BLK)


def seed_rows(accounts: DataFrame, keys: Sequence[str], initial, ts_type) -> DataFrame:
    """The starting point of each account's curve: seq 0, null ts, all cash."""
    init = F.col(initial) if isinstance(initial, str) else F.lit(float(initial))
    return accounts.select(
        *keys, F.lit(0).cast("long").alias("seq"), F.lit(None).cast(ts_type).alias("ts"),
        init.alias("cash"), F.lit(0).cast("long").alias("open_lots"),
        F.lit(0).cast("long").alias("open_shares"), F.lit(0.0).alias("position_value"),
        init.alias("equity"))
