"""Backtests against a bar-by-bar model of the rules, on the given tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.plans import backtest
from barflow.sources import feed
import sequential as sq


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = spark.read.parquet(os.path.join(data_dir, "price_bars.parquet"))
    return data_dir, feed.current_bars(raw), sq.current_bars(raw.toPandas())


def check_accounts(res, cur_pd, rule, p):
    lots = res["lots"].toPandas()
    eq = res["equity"].toPandas()
    summ = res["summary"].toPandas()
    n = 0
    for (s, tf), g in cur_pd.groupby(["symbol", "timeframe"]):
        pb = sq.prepared(g, rule)
        if len(pb) == 0:
            assert ((summ.symbol == s) & (summ.timeframe == tf)).sum() == 0
            continue
        n += 1
        want, curve, refused = sq.backtest(pb, rule, p["shares"], p["initial_cash"],
                                           p["commission_rate"], p["stop_loss"],
                                           p["take_profit"], p["rsi_threshold"])
        mine = lots[(lots.symbol == s) & (lots.timeframe == tf)].sort_values("entry_seq")
        assert list(mine.entry_seq) == [w["entry_seq"] for w in want], (s, tf)
        assert [None if pd.isna(x) else int(x) for x in mine.exit_seq] == \
            [w["exit_seq"] for w in want], (s, tf)
        me = eq[(eq.symbol == s) & (eq.timeframe == tf)].sort_values("seq")
        assert len(me) == len(curve)
        assert (abs(me.equity.to_numpy() - pd.Series(curve).to_numpy()) < 1e-6).all()
        row = summ[(summ.symbol == s) & (summ.timeframe == tf)].iloc[0]
        assert row.refused == refused and abs(row.final_equity - curve[-1]) < 1e-6
    assert n == len(summ)


@pytest.mark.parametrize("rule", backtest.RULES)
@pytest.mark.parametrize("cash", [1_000_000.0, 20_000.0])
def test_rule_matches_bar_by_bar_model(spark, tables, rule, cash):
    _, cur, cur_pd = tables
    p = dict(backtest.DEFAULTS[rule], initial_cash=cash)
    res = backtest.run(backtest.with_params(jobs.prepared_for(rule, cur), **p), rule)
    check_accounts(res, cur_pd, rule, p)


def test_stored_configs_match_bar_by_bar_model(spark, tables):
    data_dir, _, cur_pd = tables
    got = jobs.backtest_configs(spark, data_dir).toPandas()
    cfg = spark.read.parquet(os.path.join(data_dir, "strategy_configs.parquet")).toPandas()
    n = 0
    for c in cfg.to_dict("records"):
        c = {k: (None if not isinstance(v, str) and pd.isna(v) else v) for k, v in c.items()}
        if c["strategy"] == "rsi_oversold" and c["rsi_threshold"] is None:
            c["rsi_threshold"] = 30.0
        tf_cfg = c["timeframe"] if isinstance(c["timeframe"], str) else None
        for (s, tf), g in cur_pd.groupby(["symbol", "timeframe"]):
            if tf_cfg is not None and tf_cfg != tf:
                continue
            crossing = c["strategy"] == "sma_cross"
            sm = [int(c[k]) if crossing and c[k] is not None else d
                  for k, d in (("sma_short", 5), ("sma_long", 21))]
            pb = sq.prepared(g, c["strategy"], int(c["rsi_window"]), *sm)
            if len(pb) == 0:
                continue
            n += 1
            lots, curve, refused = sq.backtest(pb, c["strategy"], int(c["shares"]),
                                               c["initial_cash"], c["commission_rate"],
                                               c["stop_loss"], c["take_profit"],
                                               c["rsi_threshold"])
            row = got[(got.config_id == c["config_id"]) & (got.symbol == s)
                      & (got.timeframe == tf)]
            assert len(row) == 1, (c["config_id"], s, tf)
            row = row.iloc[0]
            exits = sum(1 for lot in lots if lot["exit_seq"] is not None)
            assert (row.entries, row.exits, row.refused, row.open_lots) == \
                (len(lots), exits, refused, len(lots) - exits), (c["config_id"], s, tf)
            assert abs(row.final_equity - curve[-1]) < 1e-6
    assert n == len(got)


def test_many_stored_configs(spark, data_root):
    """Thousands of configurations share a few indicator settings; equal ones agree."""
    data_dir = os.path.join(data_root, "sf0.001")
    bars = feed.current_bars(spark.read.parquet(os.path.join(data_dir, "price_bars.parquet")))
    sizes = bars.groupBy("symbol", "timeframe").count()
    one = sizes.filter("count between 40 and 400").orderBy("count", "symbol", "timeframe").limit(1)
    bars = bars.join(one.drop("count"), ["symbol", "timeframe"], "left_semi")
    few = spark.createDataFrame(
        [(1, "bullish_bar", 1, 1000.0, None, None, None),
         (2, "rsi_oversold", 3, 1e6, 60.0, None, None),
         (3, "sma_cross", 2, 1e6, None, 3, 8)],
        "config_id long, strategy string, shares long, initial_cash double, "
        "rsi_threshold double, sma_short int, sma_long int").selectExpr(
            "*", "0.001D commission_rate", "0.95D stop_loss", "1.05D take_profit",
            "14 rsi_window", "cast(null as string) timeframe")
    copies = 3_400
    many = few.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn(
        "config_id", F.col("copy") * 10 + F.col("config_id")).drop("copy")
    want = backtest.run_configs(bars, few, jobs.rsi_base)["summary"].toPandas()
    got = backtest.run_configs(bars, many, jobs.rsi_base)["summary"].toPandas()
    assert len(want) == 3 and want.entries.gt(0).all()
    assert len(got) == 3 * copies and got.config_id.is_unique
    got["config_id"] %= 10
    figures = list(want.columns)
    assert sorted(got.round(6)[figures].drop_duplicates().itertuples(index=False)) == \
        sorted(want.round(6)[figures].itertuples(index=False))


def test_affordable_lots_admits_while_cash_lasts(spark, tables):
    data_dir, _, _ = tables
    out = jobs.affordable_lots(spark, data_dir).toPandas()
    assert out.admitted.any() and (~out.admitted).any()
    assert out[~out.admitted].exit_seq.isna().all()
    assert (out.cash_after.dropna() > 0).all()
