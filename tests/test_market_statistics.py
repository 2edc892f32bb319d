"""Missing bars, correlated series and the test of entry rules, on tables and on made-up bars."""

import os

import numpy as np
import pandas as pd
import pytest

from barflow import jobs
from barflow.operators import gaps_sql, series
from barflow.plans import correlations, correlations_sql, rule_shifts
from oracle import assert_frames_match, duck
import sequential as sq

SERIES = ["symbol", "timeframe"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_bars_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_frames_match(jobs.missing_bars(spark, data_dir).toPandas(),
                        duck(gaps_sql.MISSING_BARS_SQL, data_dir), [*SERIES, "prev_ts"])


@pytest.mark.parametrize("folder,tile", [("sf0.001", 256), ("sf0.001", 3), ("odd", 256)])
def test_correlated_series_match_sql(spark, data_root, folder, tile):
    data_dir = os.path.join(data_root, folder)
    got = correlations.correlated_series(jobs.current(spark, data_dir), tile=tile)
    assert_frames_match(got.toPandas(), duck(correlations_sql.CORRELATED_SERIES_SQL, data_dir),
                        [*SERIES, "rank"])


def crosses(regimes) -> list[bool]:
    """Whether each bar is the first of a rise above, for regimes without gaps."""
    out, last = [], None
    for i, now in enumerate(regimes):
        out.append(i > 0 and now == 1 and last in (None, -1))
        last = now if now else last
    return out


def plain_rule_test(bars: pd.DataFrame) -> pd.DataFrame:
    """Every shift of every rule's signals, one after the other."""
    out = []
    for rule in ("bullish_bar", "rsi_oversold", "sma_cross"):
        for (symbol, timeframe), rows in bars.groupby(["symbol", "timeframe"]):
            rows = sq.prepared(rows, rule)
            n = len(rows) - 5
            if n < 1:
                continue
            close = rows.close.to_numpy(float)
            fires = crosses(rows.regime) if rule == "sma_cross" else sq.wanted_entries(rows, rule, 30.0)
            at, outcome = np.flatnonzero(fires[:n]), close[5:] / close[:-5] - 1
            if len(at):
                means = np.array([outcome[(at + d) % n].mean() for d in range(n)])
                out.append((rule, symbol, timeframe, n, len(at), means[0], outcome.mean(),
                            (means >= means[0] - 1e-12).mean()))
    return pd.DataFrame(out, columns=["rule", *SERIES, "n", "signals", "signal_return", "mean_return", "p_value"])


@pytest.mark.parametrize("folder,part", [("sf0.001", rule_shifts.PART), ("sf0.001", 64), ("odd", rule_shifts.PART)])
def test_entry_rules_match_plain_shifts(spark, data_root, folder, part):
    data_dir = os.path.join(data_root, folder)
    got = rule_shifts.entry_rule_test(series.rsi_prepared(jobs.current(spark, data_dir)), part).toPandas()
    feed = spark.read.parquet(f"{data_dir}/price_bars.parquet").toPandas()
    want = plain_rule_test(sq.current_bars(feed))
    assert set(want.rule) == {"bullish_bar", "rsi_oversold", "sma_cross"}
    assert_frames_match(got, want, ["rule", *SERIES], atol=1e-10)


def test_share_of_shifts():
    bars = pd.DataFrame({"at": range(4), "fires": [False, True, True, False], "outcome": [0.01, 0.03, 0.02, 0.0]})
    key = ("bullish_bar", "A", "1m", 4, 2, 0.025)
    assert rule_shifts.shift_whole(key, bars).reached.tolist() == [1]
