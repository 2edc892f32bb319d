"""DuckDB statements stating what the indicator and signal jobs return.

RSI is written as the plain recurrence over ``seq`` with a recursive CTE, an
independent statement of the rule the blocked Spark plan evaluates.
"""

from barflow.sources.feed_sql import CURRENT_BARS_CTE

RSI_CTE = CURRENT_BARS_CTE + """,
rsi_in AS (
  SELECT symbol, timeframe, seq, ts, close,
         coalesce(close - lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY seq), 0) AS d
  FROM bars),
rsi_rec AS (
  SELECT symbol, timeframe, seq, greatest(d, 0) / 14.0 AS sg, greatest(-d, 0) / 14.0 AS sl
  FROM rsi_in WHERE seq = 1
  UNION ALL
  SELECT b.symbol, b.timeframe, b.seq,
         r.sg * (13.0 / 14.0) + greatest(b.d, 0) / 14.0,
         r.sl * (13.0 / 14.0) + greatest(-b.d, 0) / 14.0
  FROM rsi_rec r JOIN rsi_in b
    ON b.symbol = r.symbol AND b.timeframe = r.timeframe AND b.seq = r.seq + 1),
rsi AS (
  SELECT i.symbol, i.timeframe, i.seq, i.ts, i.close,
         CASE WHEN i.seq < 14 OR i.close IS NULL THEN NULL
              WHEN r.sl = 0 THEN 100.0
              ELSE 100.0 - 100.0 / (1.0 + r.sg / r.sl) END AS rsi
  FROM rsi_in i JOIN rsi_rec r USING (symbol, timeframe, seq))"""

RSI_SQL = "WITH RECURSIVE " + RSI_CTE + """
SELECT symbol, timeframe, seq, ts, close, rsi FROM rsi"""

RSI_ZONES_SQL = "WITH RECURSIVE " + RSI_CTE + """
SELECT symbol, timeframe, seq, ts, rsi,
       CASE WHEN rsi IS NULL THEN NULL WHEN rsi < 30 THEN 'oversold'
            WHEN rsi > 70 THEN 'overbought' ELSE 'neutral' END AS zone
FROM rsi"""

RSI_OVERSOLD_SIGNAL_SQL = "WITH RECURSIVE " + RSI_CTE + """
SELECT symbol, timeframe, seq, ts, close, rsi FROM rsi WHERE rsi < 30"""

MEANS_CTE = CURRENT_BARS_CTE + """,
means AS (
  SELECT *,
    CASE WHEN seq >= 5 AND count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
    CASE WHEN seq >= 21 AND count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sma_21,
    CASE WHEN seq >= 5 AND count(close) OVER w5 = 5
         THEN sum(CAST(close AS DECIMAL(18, 6))) OVER w5 END AS x5,
    CASE WHEN seq >= 21 AND count(close) OVER w21 = 21
         THEN sum(CAST(close AS DECIMAL(18, 6))) OVER w21 END AS x21
  FROM bars
  WINDOW w5 AS (PARTITION BY symbol, timeframe ORDER BY seq
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY symbol, timeframe ORDER BY seq
                 ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
regimes AS (
  SELECT *, CAST(sign(21 * x5 - 5 * x21) AS INTEGER) AS regime FROM means)"""

SMA_SQL = "WITH RECURSIVE " + MEANS_CTE + """
SELECT symbol, timeframe, seq, ts, close, sma_5, sma_21 FROM means"""

SMA_REGIME_SQL = "WITH RECURSIVE " + MEANS_CTE + """
SELECT symbol, timeframe, seq, ts, regime FROM regimes WHERE regime IS NOT NULL"""

SMA_CROSS_SIGNAL_SQL = "WITH RECURSIVE " + MEANS_CTE + """,
marks AS (
  SELECT *,
    last_value(CASE WHEN regime <> 0 THEN regime END IGNORE NULLS) OVER (
      PARTITION BY symbol, timeframe ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_nz,
    min(CASE WHEN regime IS NOT NULL THEN seq END) OVER (PARTITION BY symbol, timeframe)
      AS first_seq
  FROM regimes)
SELECT symbol, timeframe, seq, ts, close FROM marks
WHERE regime = 1 AND seq > first_seq AND (prev_nz IS NULL OR prev_nz = -1)"""

BULLISH_BAR_SIGNAL_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe, seq, ts, open, close FROM bars WHERE close > open"""

LAG_FEATURES_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe, seq, ts, close,
       lag(close, 1) OVER w AS lag_1, lag(close, 2) OVER w AS lag_2, lag(close, 3) OVER w AS lag_3
FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY seq)"""

LEAD_TARGET_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe, seq, ts, close,
       lead(close, 5) OVER (PARTITION BY symbol, timeframe ORDER BY seq) AS lead_5
FROM bars"""
