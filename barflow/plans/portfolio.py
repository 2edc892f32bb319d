"""A backtest of the whole market: one cash account for many series.

Series of one timeframe and quote currency share an account.  At each time, exits of
all its series come first; then the signal bars of that time buy in order of their
symbol while the cash lasts (``barflow.plans.cash``).  Exits never depend on cash, so
they are found per series beforehand.

The account's value needs the latest close of every series it holds, also at times
when that series has no bar.  Each bar therefore books the change of its position's
value: the new value at its own time, and its negative at the series' next bar.  The
running sum of all changes is the value of all positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.operators import ledger
from barflow.plans import cash, framing
from barflow.plans.framing import BLK, HALO
from barflow.session import written

ACCOUNT = ("currency", "timeframe")
# Bar lengths in a block of an account's time: many series share them.
BLOCK_BARS = 64


def symbol_currencies(instruments: DataFrame) -> DataFrame:
    """(symbol, currency), by the lowest instrument id of a symbol."""
    return instruments.filter("symbol is not null").groupBy("symbol").agg(
        F.min(F.struct("instrument_id", "currency"))["currency"].alias("currency"))


def with_account(rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add currency and ``_account``, a key that is never null."""
    return rows.join(currencies, "symbol", "left").withColumn("_account", F.to_json(F.struct(*ACCOUNT)))


def time_block(micros: Column) -> Column:
    ts = F.timestamp_micros(micros)
    return framing.time_bucket(ts, F.col("timeframe"), BLOCK_BARS)


def backtest(bars: DataFrame, currencies: DataFrame, signal: Column, initial: float, shares: int,
             rate: float, stop: float, take: float) -> dict[str, DataFrame]:
    """Trade prepared ``bars`` wherever ``signal`` holds.

    Returns ``candidates``, one row per signal bar with its account's decision, and
    ``equity``, one row per account and time with a bar.  A symbol that
    ``currencies`` doesn't know shares the account of the null currency.
    """
    bars = written(with_account(bars.withColumn("_signal", F.coalesce(signal, F.lit(False))), currencies)
                   .select("_account", *ACCOUNT, "symbol", "seq", "ts", "close", "_signal"), "market-bars")
    lots = ledger.bracket_lots(bars.filter("_signal"), shares, stop, take, keys=[*SERIES, "currency", "_account"])
    lots = ledger.commission_amounts(ledger.first_touch_exit(lots, bars), rate)
    lots = lots.withColumns({name: F.unix_micros(F.col(ts).cast("timestamp")) for name, ts in (
        ("_at", "entry_ts"), ("_exit_at", "exit_ts"))})
    lots = written(lots, "market-lots")
    decided = written(cash.admit(lots, "_account", "_at", "_exit_at", "symbol", F.lit(float(initial)),
                                 time_block(F.col("_when"))), "market-decisions")
    return {"candidates": decided.drop("_account", "_at", "_exit_at"),
            "equity": equity(bars, decided.filter("admitted"), initial)}


def equity(bars: DataFrame, lots: DataFrame, initial: float) -> DataFrame:
    """Cash and value of each account after every time at which one of its series has a bar."""
    flows = ledger.net_flows(lots)
    held = bars.join(flows, [*SERIES, "seq"], "left").withColumn(
        BLK, framing.block_of(F.col("seq"), framing.BLOCK_ROWS)).fillna(0, ["cash_delta", "share_delta", "lot_delta"])
    held = framing.carry_sums(held, SERIES, ["share_delta"]).drop(BLK)
    framed = framing.frame(held, after=1).withColumn(
        "_next", F.lead("ts").over(framing.block_window(SERIES))).filter(~F.col(HALO))
    value = F.col("share_delta_cum") * F.col("close")
    none, no_lots = F.lit(0.0), F.lit(0).cast("long")
    changes = F.array(
        F.struct("ts", "cash_delta", "lot_delta", value.alias("value_delta")),
        F.when(F.col("_next").isNotNull() & (value != 0), F.struct(
            F.col("_next").alias("ts"), none.alias("cash_delta"), no_lots.alias("lot_delta"),
            (-value).alias("value_delta"))))
    sums = ["cash_delta", "lot_delta", "value_delta"]
    times = (framed.select("_account", *ACCOUNT, F.inline(F.array_compact(changes)))
             .groupBy("_account", *ACCOUNT, "ts").agg(*[F.sum(c).alias(c) for c in sums])
             .withColumn("seq", F.unix_micros(F.col("ts").cast("timestamp"))))
    times = times.withColumn(BLK, time_block(F.col("seq")))
    curve = framing.carry_sums(times, ["_account"], sums)
    money = F.lit(float(initial)) + F.col("cash_delta_cum")
    return curve.select(*ACCOUNT, "ts", money.alias("cash"), F.col("lot_delta_cum").alias("open_lots"),
                        F.col("value_delta_cum").alias("position_value"),
                        (money + F.col("value_delta_cum")).alias("equity"))
