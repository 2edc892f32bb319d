"""Technical indicators over bar series: RSI, moving averages, lags and leads.

Every frame counts rows in ``seq`` order, not time, so gaps such as nights and
weekends are ignored.  All indicators of one call are computed in a single
framed pass (see ``barflow.plans.framing``): one shuffle by (series, block),
one sort, and windows over each block plus its halo rows.

RSI smoothing is the recurrence ``s[t] = r*s[t-1] + x[t]/w`` with ``r = (w-1)/w``
and ``s[0] = 0`` over the whole series.  Inside a block it is a running sum of
``x * r**-j`` rescaled by ``r**j``; the state entering a block is a weighted sum
of the few preceding block totals, beyond which the weight underflows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.functions.columns import EXACT_PRICE
from barflow.plans import framing
from barflow.plans.framing import BLK, HALO

# State of a series between two rows, from which its RSI goes on.
RESUME = ("rows_before", "last_close", "gain", "loss")


def with_indicators(bars: DataFrame, keys: Sequence[str] = SERIES, *,
                    rsi_window: int | None = None, sma: Sequence[int] = (),
                    regime: tuple[int, int] | None = None, lags: Sequence[int] = (),
                    leads: Sequence[int] = (), block_rows: int | None = None,
                    keep_block: bool = False, resumed: bool = False) -> DataFrame:
    """Add ``rsi``, ``sma_<n>``, ``regime``, ``lag_<k>`` and ``lead_<k>`` columns.

    ``bars`` needs ``keys``, ``seq`` and ``close``.  ``regime`` is the
    (short, long) pair whose means are compared exactly.  With
    ``keep_block`` the ``_blk`` column stays, and the result stays partitioned
    by (series, ``_blk``), for a following ``renumber`` or carry.

    With ``resumed``, ``bars`` continue series whose earlier rows are not given.  The
    columns RESUME hold, on every row, the number of those rows, the last one's close
    and the smoothed gain and loss after it; they leave as the state after each row.
    """
    keys = list(keys)
    windows = set(sma) | (set(regime) if regime else set())
    before = max([n - 1 for n in windows] + list(lags) + ([1] if rsi_window else []) + [0])
    after = max(list(leads) + [0])
    if block_rows is None:
        block_rows = (framing.recurrence_block_rows(rsi_window) if rsi_window
                      else framing.BLOCK_ROWS)
        while block_rows < max(before, after):
            if rsi_window:
                raise ValueError("moving-average window too long for this RSI window")
            block_rows *= 2
    framed = framing.frame(bars, block_rows, before, after)
    w = framing.block_window(keys)
    close = F.col("close")
    cols = {}
    for k in lags:
        cols[f"lag_{k}"] = F.lag(close, k).over(w)
    for k in leads:
        cols[f"lead_{k}"] = F.lead(close, k).over(w)
    for n in sorted(windows):
        fr = w.rowsBetween(-(n - 1), 0)
        full = (F.col("seq") >= n) & (F.count(close).over(fr) == n)
        if n in sma:
            cols[f"sma_{n}"] = F.when(full, F.avg(close).over(fr))
    if rsi_window:
        before_it = F.lag(close, 1).over(w)
        if resumed:
            before_it = F.when(F.col("seq") == 1, F.col("last_close")).otherwise(before_it)
        cols["_d"] = F.coalesce(close - before_it, F.lit(0.0))
    if regime:
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        exact = close.cast(EXACT_PRICE)
        cols |= {"_sum": F.coalesce(F.sum(exact).over(run), F.lit(0).cast(EXACT_PRICE)),
                 "_closes": F.count(close).over(run), "_prices": F.count(exact).over(run)}
    out = framed.withColumns(cols) if cols else framed
    if regime:
        # Decimals add up exactly, so a window's sum is the difference of two running sums.
        def latest(name: str, n: int) -> Column:
            return F.col(name) - F.coalesce(F.lag(name, n).over(w), F.lit(0))

        sums = [F.when((F.col("seq") >= n) & (latest("_closes", n) == n) & (latest("_prices", n) > 0),
                       latest("_sum", n)) for n in regime]
        short, long_ = regime
        out = out.withColumn("regime", F.signum(sums[0] * F.lit(long_) - sums[1] * F.lit(short)).cast("int")).drop(
            "_sum", "_closes", "_prices")
    if rsi_window:
        out = _rsi_from_diff(out, keys, rsi_window, block_rows, resumed)
    else:
        out = out.filter(~F.col(HALO))
    out = out.drop(HALO)
    return out if keep_block else out.drop(BLK)


def _rsi_from_diff(framed: DataFrame, keys: list[str], window: int, block_rows: int,
                   resumed: bool = False) -> DataFrame:
    r = (window - 1.0) / window
    j = framing.block_position(block_rows) + F.lit(1)
    core = ~F.col(HALO)
    d = F.col("_d")
    gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
    run = framing.block_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale_up = F.pow(F.lit(1.0 / r), j)
    scale_down = F.pow(F.lit(r), j)
    local = framed.select(
        "*",
        (scale_down * F.sum(F.when(core, gain * scale_up).otherwise(F.lit(0.0))).over(run)
         / F.lit(float(window))).alias("_lg"),
        (scale_down * F.sum(F.when(core, loss * scale_up).otherwise(F.lit(0.0))).over(run)
         / F.lit(float(window))).alias("_ll"),
    ).filter(core).drop("_d")
    # State entering block b: sum over k >= 1 of r**(B*(k-1)) * end state of block b-k.
    k_max = framing.decay_blocks(window, block_rows)
    ends = local.filter(framing.block_position(block_rows) == block_rows - 1)
    spread = ends.select(*keys, BLK, "_lg", "_ll",
                         F.explode(F.sequence(F.lit(1), F.lit(k_max))).alias("_k"))
    weight = F.pow(F.lit(r), F.lit(float(block_rows)) * (F.col("_k") - F.lit(1)))
    carry = (spread.groupBy(*keys, (F.col(BLK) + F.col("_k")).alias(BLK))
             .agg(F.sum(F.col("_lg") * weight).alias("_cg"),
                  F.sum(F.col("_ll") * weight).alias("_cl")))
    out = local.join(carry, [*keys, BLK], "left")
    s_gain = F.col("_lg") + scale_down * F.coalesce(F.col("_cg"), F.lit(0.0))
    s_loss = F.col("_ll") + scale_down * F.coalesce(F.col("_cl"), F.lit(0.0))
    place = F.col("seq")
    if resumed:
        fade = F.pow(F.lit(r), place)
        s_gain, s_loss = s_gain + fade * F.col("gain"), s_loss + fade * F.col("loss")
        place = place + F.col("rows_before")
    rsi = (F.when((place < window) | F.col("close").isNull(), F.lit(None).cast("double"))
           .when(s_loss == 0, F.lit(100.0))
           .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + s_gain / s_loss)))
    out = out.withColumn("rsi", rsi)
    if resumed:
        out = out.withColumns({"rows_before": place, "last_close": F.col("close"), "gain": s_gain, "loss": s_loss})
    return out.drop("_lg", "_ll", "_cg", "_cl")


def with_cross_signal(df: DataFrame, keys: Sequence[str] = SERIES, out: str = "cross") -> DataFrame:
    """Flag upward crosses of ``regime`` that fire once per cross.

    A row fires when its regime is 1, it is not the first row of its series
    with a regime, and the last earlier non-zero regime is -1 or absent.
    ``df`` holds core rows with ``_blk`` (``keep_block=True``).
    """
    keys = list(keys)
    nz = F.when(F.col("regime") != 0, F.col("regime"))
    w = Window.partitionBy(*keys, BLK).orderBy("seq")
    local = df.withColumn("_nz", nz).withColumn(
        "_prev", F.last("_nz", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = local.groupBy(*keys, BLK).agg(
        F.max_by("_nz", F.when(F.col("_nz").isNotNull(), F.col("seq"))).alias("_last"),
        F.min(F.when(F.col("regime").isNotNull(), F.col("seq"))).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy(BLK)
    prior = blocks.select(
        *keys, BLK,
        F.last("_last", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
        F.min("_first").over(Window.partitionBy(*keys)).alias("_first_seq"))
    last_nz = F.coalesce(F.col("_prev"), F.col("_carry"))
    fires = ((F.col("regime") == 1) & (F.col("seq") > F.col("_first_seq"))
             & (last_nz.isNull() | (last_nz == -1)))
    return (local.join(prior, [*keys, BLK], "left")
            .withColumn(out, F.coalesce(fires, F.lit(False)))
            .drop("_nz", "_prev", "_carry", "_first_seq"))
