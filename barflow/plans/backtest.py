"""Backtests of the three long-only entry rules, one cash account per series.

Each bar, in order: exits of earlier lots at the close (strict stop / take
test), then the cash test, then the entry.  The cash test makes the ledger
path-dependent, so a run has two paths:

1. *Unlimited cash.*  Every candidate lot is admitted and its exit is found
   with ``first_touch_exit``.  A running cash line over the netted legs shows,
   for every account, whether cash after that bar's exits exceeded each
   candidate's cost.  For accounts where it always did, this ledger is the
   exact answer; this is the common case with realistic starting cash.
2. *Short accounts.*  The candidates and re-arm bars of the others stream
   through ``applyInPandas`` in ``seq`` order.  There, running sums decide whole
   stretches of ample or short cash at once (``barflow.plans.cash``), so the steps
   taken grow with the changes between the two.  For the crossover rule they carry
   the latch, which only changes while cash is sufficient.

Parameters are ``_p_*`` columns, either on the bar rows or on separate account
rows, so one run can hold many configurations, each its own account.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow import SERIES
from barflow.functions.columns import entry_cost, nan_to_null
from barflow.operators import ledger
from barflow.operators.indicators import with_cross_signal
from barflow.plans import framing
from barflow.plans.cash import NEVER, Cash
from barflow.plans.framing import BLK
from barflow.session import cut_lineage, written

RULES = ("bullish_bar", "rsi_oversold", "sma_cross")
# Buys where a model's ``prediction`` is 1; no stored configuration names it.
PREDICTED = "predicted"
PARAMS = ("_p_shares", "_p_cash", "_p_rate", "_p_stop", "_p_take", "_p_rsi_lo")
DEFAULTS = {
    "bullish_bar": dict(shares=1, initial_cash=1_000_000.0, commission_rate=0.00125,
                        stop_loss=0.95, take_profit=1.05, rsi_threshold=None),
    "rsi_oversold": dict(shares=40, initial_cash=1_000_000.0, commission_rate=0.00125,
                         stop_loss=0.95, take_profit=1.05, rsi_threshold=30.0),
    "sma_cross": dict(shares=40, initial_cash=1_000_000.0, commission_rate=0.00125,
                      stop_loss=0.95, take_profit=1.05, rsi_threshold=None),
}
# What the rules read of a bar.
BAR_COLS = ("seq", "ts", "open", "close", "rsi", "regime", "prediction")
LOT_OUT = ("entry_seq", "entry_ts", "entry_price", "shares", "stop_loss", "take_profit",
           "exit_seq", "exit_ts", "exit_price", "exit_reason")


def with_params(bars: DataFrame, shares, initial_cash, commission_rate, stop_loss, take_profit,
                rsi_threshold=None) -> DataFrame:
    """Attach one configuration's parameters to every bar as ``_p_*`` columns."""
    return bars.withColumns({
        "_p_shares": F.lit(int(shares)).cast("long"),
        "_p_cash": F.lit(float(initial_cash)),
        "_p_rate": F.lit(float(commission_rate)),
        "_p_stop": F.lit(float(stop_loss)),
        "_p_take": F.lit(float(take_profit)),
        "_p_rsi_lo": F.lit(None if rsi_threshold is None else float(rsi_threshold)).cast("double"),
    })


def signal_column(rule: str):
    if rule == "bullish_bar":
        return F.coalesce(F.col("close") > F.col("open"), F.lit(False))
    if rule == "rsi_oversold":
        return F.coalesce(F.col("rsi") < F.col("_p_rsi_lo"), F.lit(False))
    if rule == PREDICTED:
        return F.coalesce(F.col("prediction") == 1.0, F.lit(False))
    raise ValueError(rule)


def run(bars: DataFrame, rule: str, keys: Sequence[str] = SERIES,
        checkpoint: bool = True, accounts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Backtest ``rule`` over prepared ``bars`` (with ``_p_*`` parameter columns).

    With ``accounts``, many accounts trade the same bars: its rows carry ``_set``,
    timeframe, the parameters and the account's own key, and meet the bars of that
    ``_set`` and timeframe.  Signals and the exit search's block tree are then built
    once per bar set; only candidate rows and the equity curve are copied per account.
    Such ``bars`` should be a written table, as several steps read them.

    Returns ``lots`` (admitted lots with exits), ``equity`` (seed row plus one
    row per bar), ``candidates`` (every bar at which an account might buy, with
    ``admitted``, ``refused`` and ``cash_after``) and ``summary`` (one row per account).
    """
    if rule not in (*RULES, PREDICTED):
        raise ValueError(f"unknown rule {rule!r}")
    keys = list(keys)
    bar_keys = keys if accounts is None else ["_set", *SERIES]
    if checkpoint and accounts is None:
        bars = written(bars.select(*[c for c in bars.columns if c in (*keys, *BAR_COLS, *PARAMS)]),
                       "traded-bars")

    def per_account(rows: DataFrame) -> DataFrame:
        return rows if accounts is None else rows.join(accounts, ["_set", "timeframe"])

    latch = rule == "sma_cross"
    extra = [k for k in bar_keys if k not in keys]

    def candidate_lots(rows: DataFrame, traded: DataFrame) -> DataFrame:
        """A lot for each of ``rows``, with its exit among the bars ``traded``."""
        lots = ledger.bracket_lots(rows, F.col("_p_shares"), F.col("_p_stop"), F.col("_p_take"),
                                   keys=keys + extra + ["cross", *PARAMS])
        lots = lots.withColumn("_cost", entry_cost(F.col("entry_price"), F.col("shares"), F.col("_p_rate")))
        lots = ledger.first_touch_exit(lots, traded, bar_keys).drop(*extra)
        lots = ledger.commission_amounts(lots, F.col("_p_rate"))
        return written(lots, "candidate-lots") if checkpoint else lots

    if latch:
        marked = with_cross_signal(bars.withColumn(BLK, framing.block_of(F.col("seq"),
                                                                         framing.BLOCK_ROWS)),
                                   bar_keys).drop(BLK)
        if checkpoint:
            marked = written(marked, "marked-bars")
        signals = per_account(marked.filter("cross"))
    else:
        signals = per_account(bars).withColumn("cross", signal_column(rule)).filter("cross")
    cands = candidate_lots(signals, bars)

    # Path 1: every signal admitted; find accounts whose cash ever falls short.
    legs = ledger.flow_legs(cands, keys + ["_p_cash"]).select(
        *keys, "_p_cash", "seq", "cash_delta", F.when(F.col("lot_delta") > 0, F.lit(0.0)).alias("_need"))
    if latch:
        rearm = per_account(marked.filter((F.col("regime") == -1) & (F.col("seq") > 1))).select(
            *keys, "_p_cash", "seq", F.lit(0.0).alias("cash_delta"),
            entry_cost(F.col("close"), F.col("_p_shares"), F.col("_p_rate")).alias("_need"))
        legs = legs.unionByName(rearm)
    # One shuffle serves the sums of each bar and the running sums after them.
    line = (legs.withColumn(BLK, framing.block_of(F.col("seq"), framing.BLOCK_ROWS))
            .repartition(*keys, BLK).groupBy(*keys, "_p_cash", BLK, "seq")
            .agg(F.sum("cash_delta").alias("cash_delta"), F.max("_need").alias("_need")))
    line = framing.carry_sums(line, keys, ["cash_delta"])
    line = line.select(*keys, "seq", "_need", (F.col("_p_cash") + F.col("cash_delta_cum")).alias("_cash"))
    if checkpoint:
        line = written(line, "cash-lines")
    short = (line.filter(F.col("_need").isNotNull() & (F.col("_cash") <= F.col("_need")))
             .select(*keys).distinct().withColumn("_short", F.lit(True)))
    if checkpoint:
        # Once written, its size is known and Spark picks the join by it: a small table is
        # broadcast, so a hot account's candidates are not shuffled to meet it.
        short = written(short, "short-accounts")
    fast_cash = line.select(*keys, F.col("seq").alias("entry_seq"), "_cash")

    flagged = cands.join(short, keys, "left").withColumn(
        "_short", F.coalesce(F.col("_short"), F.lit(False)))
    fast = (flagged.filter(~F.col("_short"))
            .join(fast_cash, [*keys, "entry_seq"], "left")
            .withColumns({"admitted": F.lit(True), "refused": F.lit(False),
                          "cash_after": F.col("_cash")}).drop("_cash"))

    # Path 2: walk short accounts in bar order.
    slow_c = flagged.filter(F.col("_short"))
    if latch:
        # After a refusal the latch stays armed, so these accounts may buy at any bar above the long mean.
        waiting = per_account(marked.filter((F.col("regime") == 1) & (F.col("seq") > 1) & ~F.col("cross"))).join(
            short.drop("_short"), keys, "left_semi")
        traded = bars.join(waiting.select(*bar_keys).distinct(), bar_keys, "left_semi")
        slow_c = slow_c.unionByName(candidate_lots(waiting, traded).withColumn("_short", F.lit(True)))
    events = slow_c.select(*keys, F.col("entry_seq").alias("seq"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("int").alias("_regime"), "_cost",
                           "exit_seq", "proceeds", "_p_cash")
    if latch:
        turns = (per_account(marked.filter((F.col("seq") == 1) | (F.col("regime") == -1)))
                 .join(short, keys, "left_semi")
                 .select(*keys, "seq",
                         F.when(F.col("seq") == 1, F.lit(0)).otherwise(F.lit(2)).alias("_kind"),
                         F.col("regime").alias("_regime"),
                         entry_cost(F.col("close"), F.col("_p_shares"), F.col("_p_rate"))
                         .alias("_cost"),
                         F.lit(None).cast("long").alias("exit_seq"),
                         F.lit(None).cast("double").alias("proceeds"), "_p_cash"))
        events = events.unionByName(turns)
    walked = walk_accounts(events, keys, latch)
    slow = slow_c.join(walked, [*keys, "entry_seq"], "left")
    drop = ["_short", "_cost"]
    candidates = fast.unionByName(slow).drop(*drop)
    if checkpoint:
        # Lots, equity and the summary all read the decided candidates: decide once.
        candidates = written(candidates, "decided-lots")
    lots_all = candidates.filter(F.col("admitted"))
    lots = lots_all.select(*keys, *LOT_OUT)

    flows = ledger.net_flows(lots_all, keys)
    cash = [F.first("_p_cash").alias("_p_cash")] if accounts is None else []
    opened = per_account(bars.groupBy(*bar_keys).agg(
        F.max_by("close", "seq").alias("_last_close"), *cash)).select(
            *keys, "_p_cash", "_last_close")
    curve = ledger.account_curve(per_account(bars).select(*keys, "seq", "ts", "close", "_p_cash"),
                                 flows, keys, "_p_cash")
    curve = curve.unionByName(ledger.seed_rows(opened, keys, "_p_cash",
                                               bars.schema["ts"].dataType)
                              .withColumn("close", F.lit(None).cast("double"))
                              .withColumn("_p_cash", F.col("cash")))
    equity = curve.select(*keys, "seq", "ts", "cash", "open_lots", "open_shares",
                          "position_value", "equity")

    totals = candidates.groupBy(*keys).agg(
        F.count_if(F.col("admitted")).alias("entries"),
        F.count_if(F.col("admitted") & F.col("exit_seq").isNotNull()).alias("exits"),
        F.count_if(F.col("refused")).alias("refused"),
        F.sum(F.when(F.col("admitted"), -F.col("cost") + F.coalesce(F.col("proceeds"),
                                                                   F.lit(0.0)))).alias("_net"),
        F.sum(F.when(F.col("admitted") & F.col("exit_seq").isNull(), F.col("shares")))
        .alias("_open_shares"))
    summary = (opened.join(totals, keys, "left").select(
        *keys,
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("exits", F.lit(0)).cast("long").alias("exits"),
        F.coalesce("refused", F.lit(0)).cast("long").alias("refused"),
        (F.coalesce("entries", F.lit(0)) - F.coalesce("exits", F.lit(0))).cast("long")
        .alias("open_lots"),
        (F.col("_p_cash") + F.coalesce("_net", F.lit(0.0))).alias("final_cash"),
        (F.col("_p_cash") + F.coalesce("_net", F.lit(0.0))
         + F.coalesce("_open_shares", F.lit(0)) * F.col("_last_close")).alias("final_equity")))
    return {"lots": lots, "equity": equity, "candidates": candidates, "summary": summary}


WALK_OUT = T.StructType([
    T.StructField("entry_seq", T.LongType()), T.StructField("admitted", T.BooleanType()),
    T.StructField("refused", T.BooleanType()), T.StructField("cash_after", T.DoubleType())])


def walk_accounts(events: DataFrame, keys: Sequence[str], latch: bool) -> DataFrame:
    """Decisions of each account over its event rows, in ``seq`` order.

    Event kinds: 0 sets the latch from the first bar's regime, 1 is a
    candidate entry, 2 is a re-arming bar.  Rows are hashed by account and
    sorted by (account, seq) before the grouped map, which then receives each
    account's rows in that order and decides them in stretches.
    """
    keys = list(keys)
    schema = T.StructType([events.schema[k] for k in keys] + list(WALK_OUT.fields))
    events = events.withColumns({"exit_seq": F.coalesce("exit_seq", F.lit(NEVER)),
                                 "proceeds": F.coalesce("proceeds", F.lit(0.0))})

    def walk(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        account = None
        for pdf in batches:
            if account is None:
                account = Cash(float(pdf["_p_cash"].iloc[0]))
                if latch:
                    first = pdf.loc[pdf["_kind"] == 0, "_regime"]
                    account.armed = not (first == 1).any()
            pdf = pdf[pdf["_kind"] != 0]
            rearms = pdf["_kind"].to_numpy() == 2
            columns = [pdf[c].to_numpy() for c in ("seq", "_cost", "exit_seq", "proceeds")]
            admitted, after, refused = account.decide(*columns, rearms if latch else None)
            out = pd.DataFrame({"entry_seq": columns[0], "admitted": admitted, "refused": refused,
                                "cash_after": after})[~rearms]
            for j in range(nkeys - 1, -1, -1):
                out.insert(0, keys[j], key[j])
            yield out

    nkeys = len(keys)
    return (events.repartition(*keys).sortWithinPartitions(*keys, "seq", "_kind")
            .groupBy(*keys).applyInPandas(walk, schema))


# ---------------------------------------------------------------- stored configurations

CONFIG_KEYS = ("config_id", "symbol", "timeframe")
# Settings a stored configuration may leave empty, filled with the rules' defaults.
DEFAULT_SMA = (5, 21)
DEFAULT_RSI_THRESHOLD = 30.0


def config_parameters(configs: DataFrame) -> DataFrame:
    """Stored configurations as account parameters, with empty (null or NaN) settings filled.

    ``_set`` names the indicator settings, which configurations share.
    """
    crossing = F.col("strategy") == "sma_cross"
    short, long_ = (F.when(crossing, F.coalesce(nan_to_null(F.col(c).cast("double")).cast("int"),
                                                F.lit(default)))
                    for c, default in zip(("sma_short", "sma_long"), DEFAULT_SMA))
    # A NaN threshold would lie above every RSI.
    threshold = nan_to_null(F.col("rsi_threshold").cast("double"))
    return configs.select(
        F.col("config_id").cast("long").alias("config_id"), "strategy", "timeframe",
        F.col("rsi_window").cast("int").alias("rsi_window"),
        short.alias("sma_short"), long_.alias("sma_long"),
        F.concat_ws("/", "strategy", "rsi_window", short, long_).alias("_set"),
        F.col("shares").cast("long").alias("_p_shares"),
        F.col("initial_cash").cast("double").alias("_p_cash"),
        F.col("commission_rate").cast("double").alias("_p_rate"),
        F.col("stop_loss").cast("double").alias("_p_stop"),
        F.col("take_profit").cast("double").alias("_p_take"),
        F.when(F.col("strategy") == "rsi_oversold",
               F.coalesce(threshold, F.lit(DEFAULT_RSI_THRESHOLD)))
        .otherwise(threshold).alias("_p_rsi_lo"))


def config_accounts(configs: DataFrame, bars: DataFrame, *more: str) -> DataFrame:
    """One row per configuration and timeframe it trades among the bar sets of ``bars``.

    An empty timeframe in a configuration matches every timeframe.  Columns ``more``
    of ``configs`` come along.
    """
    frames = bars.select("_set", F.col("timeframe").alias("_tf")).distinct()
    return (configs.join(frames, "_set")
            .filter(F.coalesce(F.col("timeframe"), F.col("_tf")) == F.col("_tf"))
            .select("config_id", *more, "_set", F.col("_tf").alias("timeframe"), *PARAMS))


def config_bars(bars: DataFrame, params: DataFrame, rsi_base) -> dict[str, DataFrame]:
    """Each rule's prepared bars, for every indicator setting (``_set``) of its configurations.

    ``rsi_base(bars, rsi_window)`` returns RSI-prepared bars; it is built once
    per RSI window and every crossover setting derives its bars from it.  Only the
    distinct indicator settings reach the driver, never the configurations.
    """
    from barflow.operators.series import sma_from_prepared
    settings = (params.groupBy("strategy", "rsi_window", "sma_short", "sma_long", "_set")
                .agg(F.collect_set("timeframe").alias("timeframes"),
                     F.bool_or(F.col("timeframe").isNull()).alias("every"))
                .orderBy("_set").collect())
    unknown = {s["strategy"] for s in settings} - set(RULES)
    if unknown:
        raise ValueError(f"unknown strategies {sorted(map(str, unknown))}")

    def traded(rows: DataFrame, by: list) -> DataFrame:
        if any(s["every"] for s in by):
            return rows
        return rows.filter(F.col("timeframe").isin(*{t for s in by for t in s["timeframes"]}))

    bases = {}
    for window in {s["rsi_window"] for s in settings}:
        by = [s for s in settings if s["rsi_window"] == window]
        bases[window] = cut_lineage(rsi_base(traded(bars, by), window))

    results = {}
    for rule in RULES:
        parts = []
        for s in settings:
            if s["strategy"] != rule:
                continue
            rows = traded(bases[s["rsi_window"]], [s])
            if rule == "sma_cross":
                rows = sma_from_prepared(rows, SERIES, s["sma_short"], s["sma_long"])
            regime = F.col("regime") if rule == "sma_cross" else F.lit(None).cast("int")
            parts.append(rows.select(F.lit(s["_set"]).alias("_set"), *SERIES, "seq", "ts", "open",
                                     "close", "rsi", regime.alias("regime")))
        if parts:
            results[rule] = reduce(DataFrame.unionByName, parts)
    return results


def run_configs(bars: DataFrame, configs: DataFrame, rsi_base) -> dict[str, DataFrame]:
    """Run every stored configuration on every matching series of current ``bars``.

    Returns ``lots``, ``equity`` and ``summary`` keyed by (config_id, symbol,
    timeframe); see ``config_bars`` for ``rsi_base``.
    """
    params = config_parameters(configs)
    results = []
    for rule, shared in config_bars(bars, params, rsi_base).items():
        shared = cut_lineage(shared)
        accounts = written(config_accounts(params, shared), "config-accounts")
        results.append(run(shared, rule, keys=CONFIG_KEYS, accounts=accounts))
    return {k: reduce(DataFrame.unionByName, [r[k] for r in results])
            for k in ("lots", "equity", "summary")}
