"""DuckDB statement of missing bars: every trading time in a series' life looked up in it."""

from barflow.sources.feed_sql import CURRENT_BARS_CTE

MISSING_BARS_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """,
classes AS (
  SELECT DISTINCT ON (symbol) symbol, asset_class FROM instruments
  ORDER BY symbol, instrument_id NULLS FIRST, asset_class NULLS FIRST),
placed AS (
  SELECT b.symbol, b.timeframe, b.ts, coalesce(c.asset_class, '') AS class
  FROM bars b LEFT JOIN classes c USING (symbol)),
lives AS (
  SELECT symbol, timeframe, class, min(ts) AS born, max(ts) AS gone FROM placed GROUP BY ALL),
times AS (SELECT class, timeframe, ts, count(*) AS present FROM placed GROUP BY ALL),
trading AS (
  SELECT t.class, t.timeframe, t.ts
  FROM times t JOIN lives l ON l.class = t.class AND l.timeframe = t.timeframe
                           AND t.ts BETWEEN l.born AND l.gone
  GROUP BY ALL HAVING 2 * any_value(t.present) > count(*)),
missed AS (
  SELECT l.symbol, l.timeframe, t.ts
  FROM trading t JOIN lives l ON l.class = t.class AND l.timeframe = t.timeframe
                             AND t.ts BETWEEN l.born AND l.gone
  ANTI JOIN placed p ON p.symbol = l.symbol AND p.timeframe = l.timeframe AND p.ts = t.ts),
pairs AS (
  SELECT symbol, timeframe, ts AS prev_ts,
         lead(ts) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS next_ts FROM placed)
SELECT m.symbol, m.timeframe, p.prev_ts, p.next_ts, min(m.ts) AS first_missing,
       max(m.ts) AS last_missing, count(*) AS missing
FROM missed m ASOF JOIN pairs p ON p.symbol = m.symbol AND p.timeframe = m.timeframe AND m.ts > p.prev_ts
GROUP BY ALL"""
