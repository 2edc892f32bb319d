"""DuckDB statements stating what the feed jobs return, over a view ``price_bars``.

Used by the tests as an independent statement of the rules.
"""

# Cleaned feed (NaN prices as NULL) with the first broken rule of each record.
FEED_MARKED_CTE = """
clean AS (
  SELECT bar_id, symbol, timeframe, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, trade_count, revision, source, ingest_ts
  FROM price_bars),
marked AS (
  SELECT *, CASE
    WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
      OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'non_positive_price'
    WHEN coalesce(high < low, false) THEN 'high_below_low'
    WHEN coalesce(open < low, false) OR coalesce(open > high, false)
      OR coalesce(close < low, false) OR coalesce(close > high, false) THEN 'outside_range'
    END AS reason
  FROM clean)"""

# Current bars with seq: the highest-ranked valid record of each bar.
CURRENT_BARS_CTE = FEED_MARKED_CTE + """,
cur AS (
  SELECT * EXCLUDE (rk, reason, source) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts
                                 ORDER BY revision DESC, ingest_ts DESC, bar_id DESC) AS rk
    FROM marked WHERE reason IS NULL) WHERE rk = 1),
bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS seq FROM cur)"""

QUARANTINE_BAD_BARS_SQL = "WITH RECURSIVE " + FEED_MARKED_CTE + """
SELECT bar_id, symbol, timeframe, ts, revision, reason FROM marked WHERE reason IS NOT NULL"""

CURRENT_BARS_SQL = "WITH RECURSIVE " + CURRENT_BARS_CTE + """
SELECT symbol, timeframe, ts, open, high, low, close, volume, trade_count, revision, bar_id,
       ingest_ts
FROM bars"""

ACCEPTED_HISTORY_SQL = "WITH RECURSIVE " + FEED_MARKED_CTE + """,
grouped AS (
  SELECT *,
    row_number() OVER g AS rk,
    count(*) OVER (PARTITION BY symbol, timeframe, ts, revision, open, high, low, close,
                                volume, trade_count) AS deliveries
  FROM marked WHERE reason IS NULL
  WINDOW g AS (PARTITION BY symbol, timeframe, ts, revision, open, high, low, close, volume,
                            trade_count ORDER BY ingest_ts, bar_id))
SELECT bar_id, symbol, timeframe, ts, open, high, low, close, volume, trade_count, revision,
       source, ingest_ts, deliveries
FROM grouped WHERE rk = 1"""
