"""Column expressions shared by the operators.

All of these stay inside whole-stage codegen: they are built from
``pyspark.sql.functions`` only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLS = ("open", "high", "low", "close")
# Columns whose missing value drops a bar before a backtest or a model sees it.
VALUE_COLS = ("open", "high", "low", "close", "volume", "trade_count")
# Prices sit on a tick grid with at most six decimals; exact comparisons of
# moving-average sums use this decimal type so equal means compare equal.
EXACT_PRICE = "decimal(18,6)"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so every later test treats it as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def any_true(conds) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def entry_cost(price: Column, shares: Column, rate: Column) -> Column:
    """Cash paid for an entry, commission included."""
    return price * shares * (F.lit(1.0) + rate)


def exit_proceeds(price: Column, shares: Column, rate: Column) -> Column:
    """Cash received for an exit, commission deducted."""
    return price * shares * (F.lit(1.0) - rate)


def threshold(score: Column, cutoff: float | Column = 0.5) -> Column:
    """Class 1.0 when the score is strictly above the cutoff; a null score is 0.0."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return F.when(score > cut, F.lit(1.0)).otherwise(F.lit(0.0))


def rsi_zone(rsi: Column, lower: float = 30.0, upper: float = 70.0) -> Column:
    return (F.when(rsi.isNull(), F.lit(None).cast("string"))
            .when(rsi < lower, F.lit("oversold"))
            .when(rsi > upper, F.lit("overbought"))
            .otherwise(F.lit("neutral")))


def timeframe_seconds(tf: Column) -> Column:
    """Length of a timeframe such as '1s', '5m', '1h', '1d', '1w' in seconds; null if unknown."""
    n = F.regexp_extract(tf, r"^(\d+)([smhdw])$", 1)
    unit = F.regexp_extract(tf, r"^(\d+)([smhdw])$", 2)
    mult = (F.when(unit == "s", 1).when(unit == "m", 60).when(unit == "h", 3600)
            .when(unit == "d", 86400).when(unit == "w", 604800))
    return F.when(n != "", n.cast("long") * mult)
