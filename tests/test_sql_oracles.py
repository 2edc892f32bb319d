"""Every exactly stated job against its DuckDB statement, on small and on dirty tables."""

import os

import pytest

from barflow import jobs
from barflow.operators import features_sql, indicators_sql, ledger_sql, series_sql
from barflow.sources import csv_export_sql, feed_sql
from oracle import assert_frames_match, duck

S = ["symbol", "timeframe"]
CASES = {
    "quarantine_bad_bars": (jobs.quarantine_bad_bars, feed_sql.QUARANTINE_BAD_BARS_SQL, ["bar_id"]),
    "merge_bar_corrections": (jobs.merge_bar_corrections, feed_sql.CURRENT_BARS_SQL, S + ["ts"]),
    "ingest_bar_feed": (jobs.ingest_bar_feed, feed_sql.ACCEPTED_HISTORY_SQL, ["bar_id"]),
    "rsi": (jobs.rsi, indicators_sql.RSI_SQL, S + ["ts"]),
    "sma": (jobs.sma, indicators_sql.SMA_SQL, S + ["ts"]),
    "sma_regime": (jobs.sma_regime, indicators_sql.SMA_REGIME_SQL, S + ["ts"]),
    "signal_sma_cross": (jobs.signal_sma_cross, indicators_sql.SMA_CROSS_SIGNAL_SQL, S + ["ts"]),
    "rsi_zones": (jobs.rsi_zones, indicators_sql.RSI_ZONES_SQL, S + ["ts"]),
    "signal_bullish_bar": (jobs.signal_bullish_bar, indicators_sql.BULLISH_BAR_SIGNAL_SQL,
                           S + ["ts"]),
    "signal_rsi_oversold": (jobs.signal_rsi_oversold, indicators_sql.RSI_OVERSOLD_SIGNAL_SQL,
                            S + ["ts"]),
    "lag_features": (jobs.lag_features, indicators_sql.LAG_FEATURES_SQL, S + ["ts"]),
    "lead_target": (jobs.lead_target, indicators_sql.LEAD_TARGET_SQL, S + ["ts"]),
    "drop_incomplete": (jobs.drop_incomplete, series_sql.DROP_INCOMPLETE_SQL, S + ["ts"]),
    "head_bars": (jobs.head_bars, series_sql.HEAD_BARS_SQL, S + ["seq"]),
    "first_bar_state": (jobs.first_bar_state, series_sql.FIRST_BAR_STATE_SQL, S),
    "bracket_lots": (jobs.bracket_lots, ledger_sql.BRACKET_LOTS_SQL, S + ["entry_seq"]),
    "first_touch_exit": (jobs.first_touch_exit, ledger_sql.FIRST_TOUCH_EXIT_SQL, S + ["entry_seq"]),
    "commission_amounts": (jobs.commission_amounts, ledger_sql.COMMISSION_AMOUNTS_SQL,
                           S + ["entry_seq"]),
    "net_flows": (jobs.net_flows, ledger_sql.NET_FLOWS_SQL, S + ["seq"]),
    "running_cash": (jobs.running_cash, ledger_sql.RUNNING_CASH_SQL, S + ["seq"]),
    "open_exposure": (jobs.open_exposure, ledger_sql.OPEN_EXPOSURE_SQL, S + ["seq"]),
    "equity_curve": (jobs.equity_curve, ledger_sql.EQUITY_CURVE_SQL, S + ["seq"]),
    "label_long": (jobs.label_long, features_sql.LABEL_LONG_SQL, S + ["ts"]),
    "label_short": (jobs.label_short, features_sql.LABEL_SHORT_SQL, S + ["ts"]),
    "direction_dataset": (jobs.direction_dataset, features_sql.DIRECTION_DATASET_SQL, S + ["ts"]),
    "chronological_split": (jobs.chronological_split, features_sql.CHRONOLOGICAL_SPLIT_SQL,
                            S + ["split"]),
    "feature_matrix": (jobs.feature_matrix, features_sql.FEATURE_MATRIX_SQL, S + ["ts"]),
    "threshold_scores": (jobs.threshold_scores, features_sql.THRESHOLD_SCORES_SQL, S + ["ts"]),
    "binary_f1": (jobs.binary_f1, features_sql.BINARY_F1_SQL, S),
    "read_bars_csv": (jobs.read_bars_csv, csv_export_sql.PARSED_CSV_SQL, ["file_name", "line_no"]),
    "csv_rejected_lines": (jobs.csv_rejected_lines, csv_export_sql.CSV_REJECTS_SQL,
                           ["file_name", "line_no"]),
    "read_timeframes": (jobs.read_timeframes, csv_export_sql.POOLED_TIMEFRAMES_SQL, S + ["ts"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    job, sql, keys = CASES[name]
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir).toPandas()
    want = duck(sql, data_dir)
    assert_frames_match(got, want, keys)
