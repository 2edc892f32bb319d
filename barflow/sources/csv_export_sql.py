"""DuckDB statements stating how CSV export lines parse, over a view ``bar_file_lines``."""

CSV_CTE = r"""
lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM bar_file_lines),
hdr AS (
  SELECT file_name, list_transform(string_split(text, ','), lambda c: lower(trim(c))) AS names
  FROM lines WHERE line_no = 1),
data AS (
  SELECT file_name, line_no, string_split(text, ',') AS cells
  FROM lines WHERE line_no > 1 AND text <> ''),
bound AS (
  SELECT d.file_name, d.line_no, d.cells, h.names,
         len(h.names) AS header_cells, len(d.cells) AS line_cells
  FROM data d JOIN hdr h USING (file_name)),
raw_cells AS (
  SELECT file_name, line_no,
    CASE WHEN list_position(names, 'timestamp') > 0 THEN trim(cells[list_position(names, 'timestamp')]) END AS c_ts,
    CASE WHEN list_position(names, 'gmtoffset') > 0 THEN trim(cells[list_position(names, 'gmtoffset')]) END AS c_gmt,
    CASE WHEN list_position(names, 'datetime') > 0 THEN trim(cells[list_position(names, 'datetime')]) END AS c_dt,
    CASE WHEN list_position(names, 'open') > 0 THEN trim(cells[list_position(names, 'open')]) END AS c_open,
    CASE WHEN list_position(names, 'high') > 0 THEN trim(cells[list_position(names, 'high')]) END AS c_high,
    CASE WHEN list_position(names, 'low') > 0 THEN trim(cells[list_position(names, 'low')]) END AS c_low,
    CASE WHEN list_position(names, 'close') > 0 THEN trim(cells[list_position(names, 'close')]) END AS c_close,
    CASE WHEN list_position(names, 'adj close') > 0 THEN trim(cells[list_position(names, 'adj close')]) END AS c_adj,
    CASE WHEN list_position(names, 'volume') > 0 THEN trim(cells[list_position(names, 'volume')]) END AS c_vol
  FROM bound WHERE line_cells = header_cells),
cells AS (
  SELECT file_name, line_no,
    CASE WHEN lower(c_ts) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_ts END AS c_ts,
    CASE WHEN lower(c_gmt) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_gmt END AS c_gmt,
    CASE WHEN lower(c_dt) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_dt END AS c_dt,
    CASE WHEN lower(c_open) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_open END AS c_open,
    CASE WHEN lower(c_high) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_high END AS c_high,
    CASE WHEN lower(c_low) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_low END AS c_low,
    CASE WHEN lower(c_close) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_close END AS c_close,
    CASE WHEN lower(c_adj) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_adj END AS c_adj,
    CASE WHEN lower(c_vol) IN ('', 'na', 'nan', 'null') THEN NULL ELSE c_vol END AS c_vol
  FROM raw_cells),
parsed AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
    upper(split_part(file_name, '_', 1)) AS symbol,
    split_part(file_name, '_', 2) AS timeframe,
    CASE WHEN regexp_full_match(c_ts, '[0-9]+') THEN make_timestamp(TRY_CAST(c_ts AS BIGINT) * 1000000)
         ELSE try_strptime(c_ts, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN isfinite(TRY_CAST(c_open AS DOUBLE)) THEN TRY_CAST(c_open AS DOUBLE) END AS open,
    CASE WHEN isfinite(TRY_CAST(c_high AS DOUBLE)) THEN TRY_CAST(c_high AS DOUBLE) END AS high,
    CASE WHEN isfinite(TRY_CAST(c_low AS DOUBLE)) THEN TRY_CAST(c_low AS DOUBLE) END AS low,
    CASE WHEN isfinite(TRY_CAST(c_close AS DOUBLE)) THEN TRY_CAST(c_close AS DOUBLE) END AS close,
    CASE WHEN isfinite(TRY_CAST(c_adj AS DOUBLE)) THEN TRY_CAST(c_adj AS DOUBLE) END AS adj_close,
    CASE WHEN regexp_full_match(c_vol, '[+-]?[0-9]+') THEN TRY_CAST(c_vol AS BIGINT)
         WHEN TRY_CAST(c_vol AS DOUBLE) = floor(TRY_CAST(c_vol AS DOUBLE))
         THEN CAST(TRY_CAST(c_vol AS DOUBLE) AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(c_gmt, '[+-]?[0-9]+') THEN TRY_CAST(c_gmt AS BIGINT)
         WHEN TRY_CAST(c_gmt AS DOUBLE) = floor(TRY_CAST(c_gmt AS DOUBLE))
         THEN CAST(TRY_CAST(c_gmt AS DOUBLE) AS BIGINT) END AS gmtoffset,
    try_strptime(c_dt, '%Y-%m-%d %H:%M:%S') AS datetime
  FROM cells)"""

CSV_REJECTS_SQL = "WITH RECURSIVE " + CSV_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(header_cells AS INTEGER) AS header_cells,
       CAST(line_cells AS INTEGER) AS line_cells
FROM bound WHERE line_cells <> header_cells"""

PARSED_CSV_SQL = "WITH RECURSIVE " + CSV_CTE + """
SELECT file_name, line_no, symbol, timeframe, ts, open, high, low, close, adj_close, volume,
       gmtoffset, datetime
FROM parsed"""

POOLED_TIMEFRAMES_SQL = "WITH RECURSIVE " + CSV_CTE + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY file_name, line_no) AS rk
  FROM parsed WHERE ts IS NOT NULL)
SELECT symbol, timeframe, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS seq,
       ts, open, high, low, close, volume, file_name, line_no
FROM firsts WHERE rk = 1"""
