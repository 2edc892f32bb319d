"""Which candidate lots an account can pay for.

Candidates are decided in time order: income of earlier exits first, then each
candidate buys if the cash left strictly exceeds its cost.  A refusal changes all
cash after it, so the decisions hang on each other.  Two steps keep them apart:

1. *While cash lasts.*  With every candidate admitted, a running sum by blocks of
   time gives the cash after each.  Up to the first shortage of an account that is
   exact; most accounts have none, and no task ever holds one of those whole.
2. *From the first shortage on*, an account's remaining rows stream through one task in
   order.  There, whole stretches are admitted or refused at once: a running sum
   finds where the cash runs out, another where it suffices again.  So the steps
   taken grow with the changes between plenty and shortage, not with the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.plans import framing
from barflow.plans.framing import BLK
from barflow.session import written

# Candidates looked at in one go; doubled as long as nothing changes.
STRETCH = 64
# The exit time of a lot that is never sold.
NEVER = (1 << 63) - 1


def admit(candidates: DataFrame, account: str, at: str, exit_at: str, tie: str, initial: Column,
          block: Column) -> DataFrame:
    """Add ``admitted`` and ``cash_after`` to every candidate.

    ``candidates`` carries the key column ``account``, the time ``at`` (a long) at
    which it would buy, ``tie`` (the order within one time), ``cost``, and
    ``exit_at`` (later than ``at``; null: never) with ``proceeds``.  ``block`` is a
    number that never falls as ``at`` grows; it spreads an account over tasks, and is
    given for ``at`` = column ``_when``.
    """
    legs = F.array(
        F.struct(F.col(at).alias("_when"), F.lit(1).alias("_phase"), F.col(tie).alias("_tie"),
                 (-F.col("cost")).alias("delta")),
        F.when(F.col(exit_at).isNotNull(), F.struct(
            F.col(exit_at).alias("_when"), F.lit(0).alias("_phase"), F.col(tie).alias("_tie"),
            F.col("proceeds").alias("delta"))))
    key = [account]
    line = (candidates.withColumn("_initial", initial)
            .select(account, "_initial", *block_inputs(candidates), F.inline(F.array_compact(legs)))
            .withColumn(BLK, block).withColumn("seq", F.struct("_when", "_phase", "_tie")))
    line = framing.carry_sums(line, key, ["delta"]).withColumn(
        "_left", F.col("_initial") + F.col("delta_cum")).filter("_phase = 1").select(
            account, F.col("_when").alias(at), F.col("_tie").alias(tie), "_left")
    line = written(line, "cash-lines")
    short = written(line.filter(F.col("_left") <= 0).groupBy(account).agg(
        F.min(F.struct(at, tie)).alias("_short")), "first-shortages")
    decided = candidates.join(line, [account, at, tie]).join(short, account, "left")
    early = F.col("_short").isNull() | (F.struct(at, tie) < F.col("_short"))
    decided = written(decided.withColumn("_early", early), "cash-decided")
    plenty = decided.filter("_early").withColumns({"admitted": F.lit(True), "cash_after": F.col("_left")})
    rest = decided.filter(~F.col("_early")).drop("_left")
    walked = walk(opening(decided, account, at, exit_at, tie), rest, account, at, exit_at, tie)
    rest = rest.join(walked, [account, at, tie])
    columns = [*candidates.columns, "admitted", "cash_after"]
    return plenty.select(columns).unionByName(rest.select(columns))


def block_inputs(candidates: DataFrame) -> list[str]:
    """Columns that a block expression may use besides ``_when``."""
    return [c for c in ("timeframe",) if c in candidates.columns]


def opening(decided: DataFrame, account: str, at: str, exit_at: str, tie: str) -> DataFrame:
    """What a short account starts its walk with: its cash, and income of lots it holds.

    Rows are (account, _when, _income).  Cash stands at the time of the first shortage.
    """
    first = decided.filter(F.struct(at, tie) == F.col("_short"))
    cash = first.select(account, F.col(at).alias("_when"), (F.col("_left") + F.col("cost")).alias("_income"))
    held = (decided.filter(F.col("_early") & F.col("_short").isNotNull()
                           & (F.col(exit_at) > F.col(f"_short.{at}")))
            .groupBy(account, F.col(exit_at).alias("_when")).agg(F.sum("proceeds").alias("_income")))
    return cash.unionByName(held)


def walk(incomes: DataFrame, rest: DataFrame, account: str, at: str, exit_at: str,
         tie: str) -> DataFrame:
    """Decisions of short accounts as (account, at, tie, admitted, cash_after)."""
    tie_type = rest.schema[tie].dataType
    rows = incomes.select(account, "_when", F.lit(0).alias("_phase"), F.lit(None).cast(tie_type).alias("_tie"),
                          F.lit(0.0).alias("_cost"), F.lit(NEVER).alias("_exit"), "_income")
    rows = rows.unionByName(rest.select(
        account, F.col(at).alias("_when"), F.lit(1).alias("_phase"), F.col(tie).alias("_tie"),
        F.col("cost").alias("_cost"), F.coalesce(exit_at, F.lit(NEVER)).alias("_exit"),
        F.coalesce("proceeds", F.lit(0.0)).alias("_income")))
    out = T.StructType([rest.schema[account], T.StructField(at, T.LongType()), T.StructField(tie, tie_type),
                        T.StructField("admitted", T.BooleanType()), T.StructField("cash_after", T.DoubleType())])

    def decide(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cash = Cash()
        for batch in batches:
            buys = batch["_phase"].to_numpy() == 1
            when, income = batch["_when"].to_numpy(), batch["_income"].to_numpy()
            cash.expect(when[~buys], income[~buys])
            admitted, after, _ = cash.decide(when[buys], batch["_cost"].to_numpy()[buys],
                                             batch["_exit"].to_numpy()[buys], income[buys])
            yield pd.DataFrame({account: key[0], at: when[buys], tie: batch["_tie"].to_numpy()[buys],
                                "admitted": admitted, "cash_after": after})

    return (rows.repartition(account).sortWithinPartitions(account, "_when", "_phase", "_tie")
            .groupBy(account).applyInPandas(decide, out))


class Cash:
    """Cash of one account, and income it will have; candidates come in time order.

    With a latch, a purchase disarms the account, and only a re-arming row arms it again.
    While cash is short the latch stays as it is.
    """

    def __init__(self, cash: float = 0.0, armed: bool = True):
        self.cash = cash
        self.armed = armed
        self.when = np.zeros(0, np.int64)
        self.income = np.zeros(0)

    def expect(self, when: np.ndarray, income: np.ndarray) -> None:
        self.when = np.concatenate([self.when, when.astype(np.int64)])
        self.income = np.concatenate([self.income, income])

    def decide(self, when: np.ndarray, cost: np.ndarray, exit_at: np.ndarray, proceeds: np.ndarray,
               rearms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each candidate is bought, the cash after it, and whether it was refused.

        ``rearms`` marks the rows that re-arm a latch; they never buy.  Without it there
        is no latch.
        """
        n = len(when)
        admitted, refused, after = np.zeros(n, bool), np.zeros(n, bool), np.zeros(n)
        # Income reaches the account before the first candidate that isn't earlier.
        due = np.searchsorted(when, self.when)
        income = np.zeros(n + 1)
        np.add.at(income, due, self.income)
        self.when, self.income = self.when[due == n], self.income[due == n]
        due = np.searchsorted(when, exit_at)
        at, ample, width = 0, True, STRETCH
        while at < n:
            end = min(n, at + width)
            rows = slice(at, end)
            gain, price = income[rows].copy(), cost[rows]
            if rearms is None:
                asks = np.ones(end - at, bool)
            elif ample:  # with ample cash, the row before says whether the latch is armed
                asks = np.append(self.armed, rearms[at:end - 1]) & ~rearms[rows]
            else:
                asks = self.armed & ~rearms[rows]
            if ample:
                soon = np.flatnonzero(asks & (due[rows] < end))
                np.add.at(gain, due[rows][soon] - at, proceeds[rows][soon])
                paid = np.where(asks, price, 0.0)
                left = self.cash + np.cumsum(gain - paid)
                short = np.where(asks, left <= 0, left <= price)
                # Rounded as below, so that the two can't disagree about one row for ever.
                short[0] = self.cash + gain[0] <= price[0]
                change = np.flatnonzero(short)
            else:
                left = self.cash + np.cumsum(gain)
                change = np.flatnonzero(left > price)
            stop = at + (int(change[0]) if len(change) else end - at)
            if stop > at:
                after[at:stop] = left[:stop - at]
                self.cash = left[stop - at - 1]
                (admitted if ample else refused)[at:stop] = asks[:stop - at]
                if ample:
                    later = np.flatnonzero(asks[:stop - at] & (due[at:stop] >= stop) & (due[at:stop] < n)) + at
                    np.add.at(income, due[later], proceeds[later])
                    self.armed = rearms is None or bool(rearms[stop - 1])
            width = STRETCH if len(change) else width * 2
            ample ^= bool(len(change))
            at = stop
        bought = admitted & (due == n) & (exit_at < NEVER)
        self.expect(exit_at[bought], proceeds[bought])
        return admitted, after, refused
