"""Per-series row operations: incomplete-row drops, previews, prepared bars.

"Prepared bars" are what the three backtest rules trade on: RSI is computed
over all current bars, then bars with a null RSI or a missing value are
dropped; the crossover rule then computes its two means on the survivors and
drops the warm-up rows again.  ``seq`` is renumbered from 1 after each drop,
so warm-ups stack exactly as the rules define them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.functions.columns import VALUE_COLS, all_present
from barflow.operators.indicators import with_indicators
from barflow.plans import framing
from barflow.plans.framing import BLK


def drop_incomplete(bars: DataFrame, keys: Sequence[str] = SERIES,
                    subset: Sequence[str] = VALUE_COLS) -> DataFrame:
    """Drop bars with a null (or NaN) in any of ``subset`` and renumber ``seq``."""
    kept = (bars.withColumn(BLK, framing.block_of(F.col("seq"), framing.BLOCK_ROWS))
            .filter(all_present(subset)))
    return framing.renumber(kept, keys).drop(BLK)


def head_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` bars of every series."""
    return bars.filter(F.col("seq") <= n)


def rsi_prepared(bars: DataFrame, keys: Sequence[str] = SERIES, rsi_window: int = 14,
                 subset: Sequence[str] = VALUE_COLS) -> DataFrame:
    """Current bars with RSI, minus warm-up and incomplete rows, renumbered."""
    x = with_indicators(bars, keys, rsi_window=rsi_window, keep_block=True)
    x = x.filter(F.col("rsi").isNotNull() & all_present(subset))
    return framing.renumber(x, keys).drop(BLK)


def sma_prepared(bars: DataFrame, keys: Sequence[str] = SERIES, rsi_window: int = 14,
                 short: int = 5, long: int = 21,
                 subset: Sequence[str] = VALUE_COLS) -> DataFrame:
    """RSI-prepared bars with both means and the exact regime, minus the mean warm-up."""
    return sma_from_prepared(rsi_prepared(bars, keys, rsi_window, subset), keys, short, long)


def sma_from_prepared(prepared: DataFrame, keys: Sequence[str] = SERIES, short: int = 5,
                      long: int = 21) -> DataFrame:
    """Add both means and the regime to RSI-prepared bars and drop the mean warm-up.

    Prepared bars have no missing close, so a mean is null exactly on the first
    ``long - 1`` rows of a series; dropping them shifts ``seq`` by that amount.
    """
    x = with_indicators(prepared, keys, sma=(short, long), regime=(short, long))
    return (x.filter(F.col("seq") >= long)
            .withColumn("seq", F.col("seq") - F.lit(long - 1)))


def first_bar_state(prepared: DataFrame, short: int = 5, long: int = 21) -> DataFrame:
    """Both means on each series' first prepared bar, with the initial flags."""
    return (prepared.filter(F.col("seq") == 1)
            .select(*SERIES, "ts", f"sma_{short}", f"sma_{long}",
                    (F.col("regime") == 1).alias("buy_flag"),
                    (F.col("regime") == -1).alias("sell_flag")))
