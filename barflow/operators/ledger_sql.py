"""DuckDB statements stating the unlimited-cash ledger steps.

Candidate lots are the RSI-oversold bars of the current bars (40 shares,
levels 0.95 and 1.05, fee 0.00125, starting cash 1,000,000).  The exit search
is a direct join of each lot with every later bar of its series.
"""

from barflow.operators.indicators_sql import RSI_CTE

LOTS_CTE = RSI_CTE + """,
lots AS (
  SELECT symbol, timeframe, seq AS entry_seq, ts AS entry_ts, 'long' AS side,
         close AS entry_price, CAST(40 AS BIGINT) AS shares,
         close * CAST(0.95 AS DOUBLE) AS stop_loss, close * CAST(1.05 AS DOUBLE) AS take_profit
  FROM rsi WHERE rsi < 30),
hits AS (
  SELECT l.symbol, l.timeframe, l.entry_seq, min(b.seq) AS exit_seq
  FROM lots l JOIN bars b
    ON b.symbol = l.symbol AND b.timeframe = l.timeframe AND b.seq > l.entry_seq
   AND (b.close < l.stop_loss OR b.close > l.take_profit)
  GROUP BY l.symbol, l.timeframe, l.entry_seq),
exits AS (
  SELECT l.*, h.exit_seq, b.ts AS exit_ts, b.close AS exit_price,
         CASE WHEN b.close < l.stop_loss THEN 'stop_loss'
              WHEN b.close > l.take_profit THEN 'take_profit' END AS exit_reason,
         l.entry_price * l.shares * (1 + CAST(0.00125 AS DOUBLE)) AS cost,
         b.close * l.shares * (1 - CAST(0.00125 AS DOUBLE)) AS proceeds
  FROM lots l LEFT JOIN hits h USING (symbol, timeframe, entry_seq)
  LEFT JOIN bars b ON b.symbol = l.symbol AND b.timeframe = l.timeframe AND b.seq = h.exit_seq),
flows AS (
  SELECT symbol, timeframe, seq, sum(cash_delta) AS cash_delta,
         CAST(sum(share_delta) AS BIGINT) AS share_delta, CAST(sum(lot_delta) AS BIGINT) AS lot_delta
  FROM (
    SELECT symbol, timeframe, entry_seq AS seq, -cost AS cash_delta, shares AS share_delta,
           1 AS lot_delta FROM exits
    UNION ALL
    SELECT symbol, timeframe, exit_seq, proceeds, -shares, -1 FROM exits
    WHERE exit_seq IS NOT NULL)
  GROUP BY symbol, timeframe, seq),
curve AS (
  SELECT b.symbol, b.timeframe, b.seq, b.ts, b.close,
    1000000.0 + sum(coalesce(f.cash_delta, 0)) OVER w AS cash,
    CAST(sum(coalesce(f.lot_delta, 0)) OVER w AS BIGINT) AS open_lots,
    CAST(sum(coalesce(f.share_delta, 0)) OVER w AS BIGINT) AS open_shares
  FROM bars b LEFT JOIN flows f USING (symbol, timeframe, seq)
  WHERE (b.symbol, b.timeframe) IN (SELECT DISTINCT symbol, timeframe FROM lots)
  WINDOW w AS (PARTITION BY b.symbol, b.timeframe ORDER BY b.seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

BRACKET_LOTS_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, entry_seq, entry_ts, side, entry_price, shares, stop_loss,
       take_profit FROM lots"""

FIRST_TOUCH_EXIT_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, entry_seq, entry_price, shares, exit_seq, exit_ts, exit_price,
       exit_reason FROM exits"""

COMMISSION_AMOUNTS_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, entry_seq, cost, proceeds FROM exits"""

NET_FLOWS_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, seq, cash_delta, share_delta, lot_delta FROM flows"""

RUNNING_CASH_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, seq, ts, cash FROM curve"""

OPEN_EXPOSURE_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, seq, open_lots, open_shares, open_shares * close AS position_value
FROM curve"""

EQUITY_CURVE_SQL = "WITH RECURSIVE " + LOTS_CTE + """
SELECT symbol, timeframe, seq, ts, cash, open_lots, open_shares * close AS position_value,
       cash + open_shares * close AS equity
FROM curve
UNION ALL
SELECT DISTINCT symbol, timeframe, 0, NULL, 1000000.0, 0, 0.0, 1000000.0 FROM lots"""
