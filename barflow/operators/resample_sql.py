"""DuckDB statement of resampled bars: every target straight from the shorter bars."""

from barflow.sources.feed_sql import CURRENT_BARS_CTE

RESAMPLED_BARS_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """,
frames(source_timeframe, timeframe, width) AS (VALUES
  ('1s', '1m', INTERVAL 1 MINUTE), ('1s', '5m', INTERVAL 5 MINUTE), ('1s', '1h', INTERVAL 1 HOUR),
  ('1s', '1d', INTERVAL 1 DAY), ('1m', '5m', INTERVAL 5 MINUTE), ('1m', '1h', INTERVAL 1 HOUR),
  ('1m', '1d', INTERVAL 1 DAY), ('5m', '1h', INTERVAL 1 HOUR), ('5m', '1d', INTERVAL 1 DAY),
  ('1h', '1d', INTERVAL 1 DAY))
SELECT b.symbol, f.source_timeframe, f.timeframe,
       time_bucket(f.width, b.ts, TIMESTAMP '1970-01-01') AS ts,
       arg_min(b.open, b.ts) FILTER (b.open IS NOT NULL) AS open,
       max(greatest(b.open, b.high, b.low, b.close)) AS high,
       min(least(b.open, b.high, b.low, b.close)) AS low,
       arg_max(b.close, b.ts) FILTER (b.close IS NOT NULL) AS close,
       CAST(sum(b.volume) AS BIGINT) AS volume, CAST(sum(b.trade_count) AS BIGINT) AS trade_count,
       count(*) AS bars
FROM bars b JOIN frames f ON f.source_timeframe = b.timeframe
GROUP BY ALL"""
