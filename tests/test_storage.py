"""Stored tables keep types and versions; CSV times don't depend on the session's zone."""
import datetime as dt

from pyspark.sql import functions as F

from barflow.session import run_dir
from barflow.sources import csv_export, store


def test_replaced_series_leave_the_others(spark):
    root = run_dir(spark, "derived")
    rows = lambda *r: spark.createDataFrame(r, "symbol string, timeframe string, x int")
    both = rows(("A", "1m", 1), ("A", "1m", 2), ("B", "1m", 3))
    store.replace_series(both, both.select("symbol", "timeframe").distinct(), root)
    store.replace_series(both.limit(0), rows(("A", "1m", 0)), root)
    assert [tuple(r) for r in store.read_series(spark, root).collect()] == [("B", "1m", 3)]
    store.replace_series(rows(("A", "1m", 7)), rows(("A", "1m", 0)), root)
    assert sorted(r.x for r in store.read_series(spark, root).collect()) == [3, 7]


def test_csv_times_in_any_zone(spark):
    texts = spark.createDataFrame([("1710054000",), ("2024-03-10 02:30:00",), ("12345678901234567",),
                                   ("soon",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in texts.select(csv_export._epoch_or_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 3, 10, 7), dt.datetime(2024, 3, 10, 2, 30), None, None]


def test_file_name_without_timeframe(spark):
    row = spark.range(1).select(csv_export.file_timeframe(F.lit("abcd.csv")).alias("t")).first()
    assert row.t is None
