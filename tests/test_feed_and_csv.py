"""Feed upserts and CSV parsing on small made-up inputs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barflow.sources import csv_export, feed, store

T0 = datetime(2025, 3, 3, 15, 0)
FEED = ("bar_id long, symbol string, timeframe string, ts timestamp_ntz, open double, "
        "high double, low double, close double, volume long, trade_count int, revision int, "
        "source string, ingest_ts timestamp_ntz")


def rec(bar_id, minute, close, revision=0, ingest=1, high=None, low=None, source="feed_east"):
    high = close + 1 if high is None else high
    low = close - 1 if low is None else low
    return (bar_id, "ABC", "1m", T0 + timedelta(minutes=minute), close, high, low, close, 10, 1,
            revision, source, T0 + timedelta(minutes=minute, seconds=ingest))


def test_upserts_converge_whatever_the_batches(spark, tmp_path):
    records = [rec(1, 0, 10.0), rec(2, 0, 10.0, ingest=5, source="feed_west"),
               rec(3, 1, 11.0), rec(4, 1, 11.5, revision=1, ingest=900),
               rec(5, 2, 12.0), rec(6, 2, -1.0, revision=2, ingest=950),
               rec(7, 3, float("nan"), revision=0), rec(8, 4, 13.0, high=12.0, low=14.0)]
    df = spark.createDataFrame(records, FEED)
    want = sorted(tuple(r) for r in feed.current_bars(df, with_seq=False)
                  .select(*feed.CURRENT_COLS).collect())
    assert [(r[2], r[10]) for r in want] == [
        (T0, 2), (T0 + timedelta(minutes=1), 4), (T0 + timedelta(minutes=2), 5),
        (T0 + timedelta(minutes=3), 7)]
    root = str(tmp_path / "current")
    store.upsert_current(spark, spark.createDataFrame(records[4:], FEED), root)
    store.upsert_current(spark, spark.createDataFrame(records[:4], FEED), root)
    store.upsert_current(spark, spark.createDataFrame(records[2:6], FEED), root)
    got = sorted(tuple(r) for r in store.read_current(spark, root).collect())
    assert got == want
    reasons = {r.bar_id: r.reason for r in feed.quarantine_bad_bars(df).collect()}
    assert reasons == {6: "non_positive_price", 8: "high_below_low"}


def test_history_keeps_revisions_and_counts_deliveries(spark):
    records = [rec(1, 0, 10.0), rec(2, 0, 10.0, ingest=5), rec(3, 0, 10.5, revision=1, ingest=60)]
    out = {r.bar_id: r.deliveries for r in
           feed.accepted_history(spark.createDataFrame(records, FEED)).collect()}
    assert out == {1: 2, 3: 1}


def test_csv_lines_bind_by_header_name(spark):
    # Made-up export lines: reordered columns, a row counter, NA cells, CR endings,
    # an empty line, a line with an extra cell, epoch and text times.
    lines = [
        ("abc_1h_train.csv", 1, ",Close,Timestamp,Open,Volume\r"),
        ("abc_1h_train.csv", 2, "0,10.5,1767202200,10.0,100\r"),
        ("abc_1h_train.csv", 3, "1,NA,1767205800,10.6,nan\r"),
        ("abc_1h_train.csv", 4, ""),
        ("abc_1h_train.csv", 5, "2,11,1767209400,10.9,5,extra"),
        ("abc_1h_test (2).csv", 1, "Datetime,Open,Close,Timestamp"),
        ("abc_1h_test (2).csv", 2, "2026-01-01 00:30:00,9,9.5,2026-01-01 00:30:00"),
        ("abc_1h_test (2).csv", 3, "2025-12-31 17:30:00,1,2,1767202200"),
    ]
    df = spark.createDataFrame([(i, *l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    parsed = {(r.file_name, r.line_no): r for r in csv_export.parse_lines(df).collect()}
    assert set(parsed) == {("abc_1h_train.csv", 2), ("abc_1h_train.csv", 3),
                           ("abc_1h_test (2).csv", 2), ("abc_1h_test (2).csv", 3)}
    r = parsed[("abc_1h_train.csv", 2)]
    assert (r.symbol, r.timeframe, r.close, r.open, r.volume, r.high) == \
        ("ABC", "1h", 10.5, 10.0, 100, None)
    assert r.ts == datetime(2025, 12, 31, 17, 30)
    assert parsed[("abc_1h_train.csv", 3)].close is None
    assert parsed[("abc_1h_train.csv", 3)].volume is None
    assert parsed[("abc_1h_test (2).csv", 2)].datetime == datetime(2026, 1, 1, 0, 30)
    rejects = [(r.file_name, r.line_no, r.header_cells, r.line_cells)
               for r in csv_export.rejected_lines(df).collect()]
    assert rejects == [("abc_1h_train.csv", 5, 5, 6)]
    pooled = csv_export.pooled_series(csv_export.parse_lines(df)).orderBy("seq").collect()
    assert [(p.seq, p.file_name, p.line_no) for p in pooled] == [
        (1, "abc_1h_test (2).csv", 3), (2, "abc_1h_train.csv", 3),
        (3, "abc_1h_test (2).csv", 2)]
