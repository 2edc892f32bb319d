"""Series framing: row numbers and row blocks that split long series.

A series can be far larger than one task should hold (a single one-second
pair may carry a third of all bars), so no operator here partitions by the
series key alone.  Instead:

* ``number_rows`` gives each row its 1-based rank ``seq`` within its series.
  Rows are hashed by (series, time bucket); each bucket is ranked locally and
  offset by the row counts of the earlier buckets, which come from a small
  per-bucket table.
* ``frame`` cuts each series into blocks of ``block_rows`` consecutive rows and
  copies the last ``before`` rows of a block into the next one (and the first
  ``after`` rows into the previous one) as halo rows.  Windows partitioned by
  (series, block) then see every neighbour a bounded frame needs, and each
  block is an independent task.
* ``carry`` helpers fold per-block summaries into the state entering each
  block (running sums, last non-null value); the per-block table is
  ``block_rows`` times smaller than the data.

Internal columns start with an underscore and are dropped by the callers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import timeframe_seconds
from barflow.session import written

# Target rows per time bucket when numbering; only balance depends on it.
BUCKET_BARS = 4096
# Default rows per block for framed windows.
BLOCK_ROWS = 4096
BLK = "_blk"
HALO = "_halo"


def time_bucket(ts: Column, timeframe: Column, bars: int = BUCKET_BARS) -> Column:
    """Bucket of ``bars`` bar lengths; unknown timeframes count as one minute,
    so that long series of them are split too."""
    width = F.coalesce(timeframe_seconds(timeframe), F.lit(60)) * F.lit(bars * 1_000_000)
    return F.floor(F.unix_micros(ts.cast("timestamp")) / width)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("ts",),
                bucket: Column | None = None, out: str = "seq",
                partitioned: bool = False) -> DataFrame:
    """Add ``out``, the 1-based rank of each row by ``order`` within ``keys``.

    ``bucket`` must be monotone in the first ordering column (default: the
    time bucket of ``ts``).  When ``partitioned`` is true the input is already
    hash-partitioned by ``keys + [_tb]`` and carries ``_tb``.
    """
    keys = list(keys)
    if not partitioned:
        if bucket is None:
            bucket = time_bucket(F.col("ts"), F.col("timeframe") if "timeframe" in df.columns
                                 else F.lit(None).cast("string"))
        df = df.withColumn("_tb", bucket).repartition(*keys, "_tb")
    # Written once: the counts below and every later step read it instead of ranking again.
    local = written(df.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys, "_tb").orderBy(*order))), "numbered-rows")
    counts = local.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys, "_tb",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys).orderBy("_tb")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # Once written, its size is known, and the rows needn't be shuffled to meet it.
    return (local.join(written(offsets, "row-offsets"), [*keys, "_tb"])
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off", "_tb"))


def block_of(seq: Column, block_rows: int) -> Column:
    return F.floor((seq - F.lit(1)) / F.lit(block_rows)).cast("long")


def frame(df: DataFrame, block_rows: int = BLOCK_ROWS, before: int = 0,
          after: int = 0) -> DataFrame:
    """Assign ``_blk`` from ``seq`` and add halo copies of neighbouring rows.

    Core rows have ``_halo`` false.  A row among the last ``before`` of its
    block is also emitted into the next block, and one among the first
    ``after`` into the previous block, with ``_halo`` true.
    """
    if before > block_rows or after > block_rows:
        raise ValueError(f"halo ({before}, {after}) exceeds block of {block_rows} rows")
    seq0 = F.col("seq") - F.lit(1)
    blk = F.floor(seq0 / F.lit(block_rows)).cast("long")
    pos = F.pmod(seq0, F.lit(block_rows))
    parts = [F.struct(blk.alias(BLK), F.lit(False).alias(HALO))]
    if before > 0:
        parts.append(F.when(pos >= F.lit(block_rows - before),
                            F.struct((blk + 1).alias(BLK), F.lit(True).alias(HALO))))
    if after > 0:
        parts.append(F.when((pos < F.lit(after)) & (blk > 0),
                            F.struct((blk - 1).alias(BLK), F.lit(True).alias(HALO))))
    return df.select("*", F.inline(F.array_compact(F.array(*parts))))


def block_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, BLK).orderBy("seq")


def block_position(block_rows: int) -> Column:
    """0-based position of a core row within its block."""
    return F.pmod(F.col("seq") - F.lit(1), F.lit(block_rows))


def carry_sums(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
               suffix: str = "_cum", totals: Sequence[str] = (),
               order: Sequence[str] = ("seq",)) -> DataFrame:
    """Running sums of ``cols`` by ``order`` within each series, block by block.

    ``df`` holds core rows with ``_blk``.  Within a block the sum is a window
    over (series, block); the sums of all earlier blocks come from a per-block
    table and are joined back on (series, block).  Columns in ``totals`` also
    get ``<col>_total``, the sum over the whole series.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, BLK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(c).over(w).alias(f"_in_{c}") for c in cols])
    per_block = df.groupBy(*keys, BLK).agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    wb = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    prior = per_block.select(*keys, BLK, *[F.sum(f"_tot_{c}").over(wb).alias(f"_pre_{c}")
                                        for c in cols],
                          *[F.sum(f"_tot_{c}").over(whole).alias(f"{c}_total") for c in totals])
    out = local.join(prior, [*keys, BLK], "left")
    for c in cols:
        zero = F.lit(0).cast(df.schema[c].dataType)
        out = out.withColumn(c + suffix, F.col(f"_in_{c}") + F.coalesce(F.col(f"_pre_{c}"), zero))
    return out.drop(*[f"_in_{c}" for c in cols], *[f"_pre_{c}" for c in cols])


def renumber(df: DataFrame, keys: Sequence[str], total: str | None = None) -> DataFrame:
    """Re-rank ``seq`` from 1 after rows were filtered out.

    ``df`` carries ``_blk`` of the old numbering and is partitioned by
    (series, ``_blk``), so only a per-block count table moves.  With ``total``
    that column holds the number of rows left in the series.
    """
    keys = list(keys)
    local = written(df.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys, BLK).orderBy("seq"))), "renumbered-rows")
    counts = local.groupBy(*keys, BLK).agg(F.count(F.lit(1)).alias("_n"))
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    offsets = counts.select(*keys, BLK, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"), *extra)
    return (local.join(written(offsets, "row-offsets"), [*keys, BLK])
            .withColumn("seq", (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off"))


def recurrence_block_rows(window: int, cap: int = BLOCK_ROWS) -> int:
    """Largest power-of-two block for which (w/(w-1))**rows stays far from overflow."""
    if window < 2:
        raise ValueError("window must be at least 2")
    limit = 600.0 / math.log(window / (window - 1.0))
    rows = 1
    while rows * 2 <= min(cap, limit):
        rows *= 2
    return rows


def decay_blocks(window: int, block_rows: int) -> int:
    """Blocks after which a block's weight r**(rows*k) is below every double."""
    r = (window - 1.0) / window
    return max(1, math.ceil(800.0 / (block_rows * -math.log(r))) + 1)
