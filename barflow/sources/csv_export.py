"""Raw CSV bar exports, stored one text line per row, parsed with Spark.

Each ``file_name`` is one export; line 1 is its header.  Headers differ by
file in the order and set of columns, so cells are bound to columns by header
name: each file's header is parsed once into column positions (a table with
one row per file), joined to that file's data lines, and every wanted column
is then read from the cell at its position.  Lines whose cell count differs
from the header's cannot be bound and are returned as rejects instead.

The header table has one row per file; it is broadcast after a row-count
check, so a very large export never becomes a hot shuffle key.  Beyond the
bound the join is a shuffle join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.plans.framing import number_rows, time_bucket

# Header names an export may use, and the output column each one fills.
HEADER_COLUMNS = {
    "timestamp": "timestamp", "gmtoffset": "gmtoffset", "datetime": "datetime",
    "open": "open", "high": "high", "low": "low", "close": "close",
    "volume": "volume", "adj close": "adj_close",
}
# Cell text that means a missing value (compared case-insensitively).
NULL_TOKENS = ("", "na", "nan", "null")
DOUBLE_OUT = ("open", "high", "low", "close", "adj_close")
TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Epoch seconds of the years 1 to 9999; others are no times.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
PARSED_COLS = ("file_name", "line_no", "symbol", "timeframe", "ts", "open", "high", "low",
               "close", "adj_close", "volume", "gmtoffset", "datetime")


def _clean_line() -> Column:
    return F.regexp_replace(F.col("line"), "\r$", "")


def _cells(text: Column) -> Column:
    return F.split(text, ",", -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its raw cell count and the 1-based position of each known column."""
    names = F.transform(_cells(_clean_line()), lambda c: F.lower(F.trim(c)))
    hdr = lines.filter(F.col("line_no") == 1).select("file_name", names.alias("_names"))
    return hdr.select("file_name", F.size("_names").alias("header_cells"),
                      *[F.array_position("_names", F.lit(name)).cast("int").alias(f"_at_{out}")
                        for name, out in HEADER_COLUMNS.items()])


def _data_lines(lines: DataFrame) -> DataFrame:
    text = _clean_line()
    return (lines.filter(F.col("line_no") > 1).withColumn("_text", text)
            .filter(F.col("_text") != "")
            .select("file_name", "line_no", _cells(F.col("_text")).alias("_cells")))


def bound_lines(lines: DataFrame) -> DataFrame:
    """Data lines joined to their header, with ``header_cells`` and ``line_cells``."""
    return (_data_lines(lines).join(headers(lines), "file_name")
            .withColumn("line_cells", F.size("_cells")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines whose raw cell count differs from their header's."""
    return (bound_lines(lines).filter(F.col("line_cells") != F.col("header_cells"))
            .select("file_name", "line_no", "header_cells", "line_cells"))


def _cell(out: str) -> Column:
    at = F.col(f"_at_{out}")
    raw = F.when(at > 0, F.trim(F.element_at("_cells", at)))
    return F.when(~F.lower(raw).isin(*NULL_TOKENS), raw)


def _double(text: Column) -> Column:
    v = text.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _bigint(text: Column) -> Column:
    whole = text.try_cast("long")
    v = _double(text)
    return F.coalesce(whole, F.when(v == F.floor(v), v.cast("long")))


def _text_time(text: Column) -> Column:
    return F.when(text.rlike(TEXT_TIME), text.try_cast("timestamp_ntz"))


def _epoch_or_text(text: Column) -> Column:
    digits = text.rlike(r"^[0-9]+$")
    seconds = text.try_cast("long")
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    # Counted from a time without a zone, so the session's zone plays no part.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(seconds / 86_400).cast("int"), F.lit(0), F.lit(0),
        (seconds % 86_400).cast("decimal(18,6)"))
    return F.when(digits, epoch).otherwise(_text_time(text))


def file_symbol(name: Column) -> Column:
    return F.upper(F.substring_index(name, "_", 1))


def file_timeframe(name: Column) -> Column:
    return F.try_element_at(F.split(name, "_"), F.lit(2))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every data line that binds to its header; repeated lines stay."""
    x = bound_lines(lines).filter(F.col("line_cells") == F.col("header_cells"))
    cols = {
        "symbol": file_symbol(F.col("file_name")),
        "timeframe": file_timeframe(F.col("file_name")),
        "ts": _epoch_or_text(_cell("timestamp")),
        **{c: _double(_cell(c)) for c in DOUBLE_OUT},
        "volume": _bigint(_cell("volume")),
        "gmtoffset": _bigint(_cell("gmtoffset")),
        "datetime": _text_time(_cell("datetime")),
    }
    return x.withColumns(cols).select(*PARSED_COLS)


def pooled_series(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, timeframe, ts) across all files of a series, with ``seq``.

    Train, test and copy-suffixed files pool into one series; a repeated bar
    keeps the row of the smallest file name, then line number.  File order is
    not trusted: ``seq`` ranks by ``ts``.
    """
    from pyspark.sql import Window
    x = (parsed.filter(F.col("ts").isNotNull())
         .withColumn("_tb", time_bucket(F.col("ts"), F.col("timeframe")))
         .repartition(*SERIES, "_tb"))
    first = Window.partitionBy(*SERIES, "_tb", "ts").orderBy("file_name", "line_no")
    x = x.withColumn("_rk", F.row_number().over(first)).filter(F.col("_rk") == 1).drop("_rk")
    out = number_rows(x, SERIES, partitioned=True)
    return out.select(*SERIES, "seq", "ts", "open", "high", "low", "close", "volume",
                      "file_name", "line_no")
