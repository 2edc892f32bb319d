"""DuckDB statements stating what the per-series row jobs return."""

from barflow.operators.indicators_sql import RSI_CTE
from barflow.sources.feed_sql import CURRENT_BARS_CTE

DROP_INCOMPLETE_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe,
       row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS seq,
       ts, open, high, low, close, volume, trade_count
FROM bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND trade_count IS NOT NULL"""

HEAD_BARS_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe, seq, ts, open, close FROM bars WHERE seq <= 5"""

# Bars the crossover rule trades on: RSI warm-up and incomplete rows dropped,
# then both means on the survivors and their warm-up dropped.
SMA_PREPARED_CTE = RSI_CTE + """,
kept AS (
  SELECT b.symbol, b.timeframe, b.ts, b.close,
         row_number() OVER (PARTITION BY b.symbol, b.timeframe ORDER BY b.ts) AS seq
  FROM bars b JOIN rsi r USING (symbol, timeframe, seq)
  WHERE r.rsi IS NOT NULL AND b.open IS NOT NULL AND b.high IS NOT NULL AND b.low IS NOT NULL
    AND b.close IS NOT NULL AND b.volume IS NOT NULL AND b.trade_count IS NOT NULL),
kept_means AS (
  SELECT *,
    CASE WHEN seq >= 5 THEN avg(close) OVER w5 END AS sma_5,
    CASE WHEN seq >= 21 THEN avg(close) OVER w21 END AS sma_21,
    sum(CAST(close AS DECIMAL(18, 6))) OVER w5 AS x5,
    sum(CAST(close AS DECIMAL(18, 6))) OVER w21 AS x21
  FROM kept
  WINDOW w5 AS (PARTITION BY symbol, timeframe ORDER BY seq
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY symbol, timeframe ORDER BY seq
                 ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
prepared AS (
  SELECT symbol, timeframe, ts, close, sma_5, sma_21, sign(21 * x5 - 5 * x21) AS regime,
         row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS seq
  FROM kept_means WHERE seq >= 21)"""

FIRST_BAR_STATE_SQL = "WITH RECURSIVE " + SMA_PREPARED_CTE + """
SELECT symbol, timeframe, ts, sma_5, sma_21, regime = 1 AS buy_flag, regime = -1 AS sell_flag
FROM prepared WHERE seq = 1"""
