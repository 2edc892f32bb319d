"""DuckDB statement of correlated series: every pair joined on the span of its returns."""

from barflow.sources.feed_sql import CURRENT_BARS_CTE

CORRELATED_SERIES_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """,
returns AS (
  SELECT symbol, timeframe, ts, lag(ts) OVER w AS prev_ts, close / lag(close) OVER w - 1 AS ret
  FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY seq)),
pairs AS (
  SELECT a.symbol, a.timeframe, b.symbol AS other_symbol, corr(a.ret, b.ret) AS correlation,
         count(*) AS bars
  FROM returns a JOIN returns b ON a.timeframe = b.timeframe AND a.ts = b.ts
                               AND a.prev_ts = b.prev_ts AND a.symbol <> b.symbol
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, timeframe
                                    ORDER BY round(correlation, 9) DESC, other_symbol) AS INTEGER) AS rank
  FROM pairs)
SELECT symbol, timeframe, rank, other_symbol, correlation, bars FROM ranked WHERE rank <= 10"""
