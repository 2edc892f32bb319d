"""Labelled lag datasets for price-direction models, and their plain metrics.

An example is one bar: its close, the closes 1, 2 and 3 bars earlier, and the
close ``horizon`` bars later, all in ``seq`` order within the series and
computed before any row is dropped.  The label says whether the price moved
in the side's favour; a tie is 0 on both sides, so the short label is not the
negation of the long one.  Each series is split in time: after the drop, its
last ``ceil(test_fraction * n)`` rows are the test period.  Nothing is
shuffled, so a model never trains on rows later than those it is tested on,
except through the ``horizon`` of the last training labels (``gap`` removes
those).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.functions.columns import VALUE_COLS, all_present, threshold
from barflow.operators.indicators import with_indicators
from barflow.plans import framing
from barflow.plans.framing import BLK

SIDES = ("short", "long")
FEATURES = ("close", "lag_1", "lag_2", "lag_3")
EXAMPLE_COLS = (*SERIES, "ts", "close", "lag_1", "lag_2", "lag_3", "lead_5", "label", "split")


def direction_label(side: str, close: Column, lead: Column) -> Column:
    """1.0 when the close ``horizon`` bars ahead moved in the side's favour, else 0.0."""
    if side == "short":
        moved = close > lead
    elif side == "long":
        moved = close < lead
    else:
        raise ValueError(f"unknown side {side!r}; expected one of {SIDES}")
    return F.when(moved, F.lit(1.0)).otherwise(F.lit(0.0))


def direction_dataset(bars: DataFrame, side: str = "short", horizon: int = 5,
                      test_fraction: float = 0.2, gap: int = 0,
                      subset: Sequence[str] = VALUE_COLS, with_rsi: bool = False,
                      require_lead: bool = True) -> DataFrame:
    """Lags, lead, label and ordered train/test split for every series in ``bars``.

    ``bars`` are current bars (with ``seq``) of one or more series.  With
    ``require_lead`` false, rows without a future close are kept (label and
    split null), for scoring the latest bars.
    """
    direction_label(side, F.lit(0.0), F.lit(0.0))
    lead = f"lead_{horizon}"
    x = with_indicators(bars, lags=(1, 2, 3), leads=(horizon,),
                        rsi_window=14 if with_rsi else None, keep_block=True)
    needed = ["lag_1", "lag_2", "lag_3", *subset] + ([lead] if require_lead else [])
    x = x.filter(all_present(needed))
    x = framing.renumber(x, SERIES, total="_n").drop(BLK)
    frac = Fraction(str(test_fraction)).limit_denominator(1_000_000)
    # ceil(n * fraction) in exact integer arithmetic: n * 0.2 in doubles can land just above a whole number.
    n_test = F.floor((F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                     / F.lit(frac.denominator))
    first_test = F.col("_n") - n_test + F.lit(1)
    split = (F.when(F.col(lead).isNull(), F.lit(None).cast("string"))
             .when(F.col("seq") >= first_test, F.lit("test"))
             .when(F.col("seq") >= first_test - F.lit(gap), F.lit(None).cast("string"))
             .otherwise(F.lit("train")))
    label = F.when(F.col(lead).isNotNull(), direction_label(side, F.col("close"), F.col(lead)))
    out = x.withColumns({"label": label, "split": split, "lead_5": F.col(lead)})
    if require_lead:
        out = out.filter(F.col("split").isNotNull())
    return out.drop("_n")


def label_rows(bars: DataFrame, side: str, horizon: int = 5) -> DataFrame:
    """Label of every bar that has a close and a close ``horizon`` bars later."""
    lead = f"lead_{horizon}"
    x = with_indicators(bars, leads=(horizon,))
    x = x.filter(F.col("close").isNotNull() & F.col(lead).isNotNull())
    return x.select(*SERIES, "ts", direction_label(side, F.col("close"), F.col(lead))
                    .alias("label"))


def split_bounds(examples: DataFrame) -> DataFrame:
    return examples.groupBy(*SERIES, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def feature_array(examples: DataFrame) -> DataFrame:
    return examples.select(*SERIES, "ts", F.array(*[F.col(c).cast("double") for c in FEATURES])
                           .alias("features"), "label", "split")


def rule_scores(examples: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """A fixed score, rsi / 100, and its class; exact, so metrics can be checked."""
    score = F.col("rsi") / F.lit(100.0)
    return examples.select(*SERIES, "ts", score.alias("score"),
                           threshold(score, cutoff).alias("prediction"), "label")


def confusion(pred: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Counts of prediction against label and the positive-class F1, per group.

    F1 is 2tp / (2tp + fp + fn), and 0 when that denominator is 0.
    """
    p, y = F.col("prediction") == 1.0, F.col("label") == 1.0
    agg = pred.groupBy(*keys).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))
    den = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.withColumn("f1", F.when(den > 0, F.lit(2.0) * F.col("tp") / den)
                          .otherwise(F.lit(0.0)))
