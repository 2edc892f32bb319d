"""DuckDB statements stating the direction-dataset jobs (5-minute bars, short side)."""

from barflow.operators.indicators_sql import RSI_CTE
from barflow.sources.feed_sql import CURRENT_BARS_CTE

LABELS_CTE = CURRENT_BARS_CTE + """,
leads AS (
  SELECT symbol, timeframe, ts, close,
         lead(close, 5) OVER (PARTITION BY symbol, timeframe ORDER BY seq) AS lead_5
  FROM bars)"""

LABEL_LONG_SQL = "WITH RECURSIVE " + LABELS_CTE + """
SELECT symbol, timeframe, ts, CASE WHEN close < lead_5 THEN 1.0 ELSE 0.0 END AS label
FROM leads WHERE close IS NOT NULL AND lead_5 IS NOT NULL"""

LABEL_SHORT_SQL = "WITH RECURSIVE " + LABELS_CTE + """
SELECT symbol, timeframe, ts, CASE WHEN close > lead_5 THEN 1.0 ELSE 0.0 END AS label
FROM leads WHERE close IS NOT NULL AND lead_5 IS NOT NULL"""

EXAMPLES_CTE = RSI_CTE + """,
ex0 AS (
  SELECT b.*, r.rsi,
         lag(b.close, 1) OVER w AS lag_1, lag(b.close, 2) OVER w AS lag_2,
         lag(b.close, 3) OVER w AS lag_3, lead(b.close, 5) OVER w AS lead_5
  FROM bars b JOIN rsi r USING (symbol, timeframe, seq)
  WHERE b.timeframe = '5m'
  WINDOW w AS (PARTITION BY b.symbol, b.timeframe ORDER BY b.seq)),
ex1 AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS rn,
         count(*) OVER (PARTITION BY symbol, timeframe) AS n
  FROM ex0
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lead_5 IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND trade_count IS NOT NULL),
examples AS (
  SELECT symbol, timeframe, ts, close, lag_1, lag_2, lag_3, lead_5, rsi,
         CASE WHEN close > lead_5 THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN rn > n - CAST(ceil(n * 0.2) AS BIGINT) THEN 'test' ELSE 'train' END AS split
  FROM ex1),
scores AS (
  SELECT symbol, timeframe, ts, rsi / 100.0 AS score,
         CASE WHEN rsi / 100.0 > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, label, split
  FROM examples)"""

DIRECTION_DATASET_SQL = "WITH RECURSIVE " + EXAMPLES_CTE + """
SELECT symbol, timeframe, ts, close, lag_1, lag_2, lag_3, lead_5, label, split FROM examples"""

CHRONOLOGICAL_SPLIT_SQL = "WITH RECURSIVE " + EXAMPLES_CTE + """
SELECT symbol, timeframe, split, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM examples GROUP BY symbol, timeframe, split"""

FEATURE_MATRIX_SQL = "WITH RECURSIVE " + EXAMPLES_CTE + """
SELECT symbol, timeframe, ts, [close, lag_1, lag_2, lag_3]::DOUBLE[] AS features, label, split
FROM examples"""

THRESHOLD_SCORES_SQL = "WITH RECURSIVE " + EXAMPLES_CTE + """
SELECT symbol, timeframe, ts, score, prediction, label FROM scores"""

BINARY_F1_SQL = "WITH RECURSIVE " + EXAMPLES_CTE + """,
counts AS (
  SELECT symbol, timeframe,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
  FROM scores WHERE split = 'test' GROUP BY symbol, timeframe)
SELECT symbol, timeframe, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM counts"""
