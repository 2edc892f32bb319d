"""Web pages as WARC archives and a globally ordered index of their captures.

Spark's text writer produces the archives: a record is one row, and the blank
lines that end a record are the row separator.  Of equal payloads one record
holds the content and the others refer to it.  Each archive is a capture run
sorted by URL key and time.  Reading the archives back gives index entries;
sampled splitters deal them to ranges of keys, where the runs' shares are
merged by a loser tree into capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import run_dir

# Payloads of fewer bytes are always stored in full.
REVISIT_FROM = 1000
# Records in one archive file, which is read back as a whole.
FILE_RECORDS = 20_000
EOL = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("url_key string, captured string, page_id long, url string, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long, archive string")


def url_key(url: Column) -> Column:
    """Host labels from the top down, then the path: all of a site's pages are neighbours."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest),
                      url, F.lit(""))


def write_archives(pages: DataFrame, folder: str, captured: Column | None = None,
                   key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record for every row of ``pages`` to gzipped archives in ``folder``.

    Of equal payloads of at least REVISIT_FROM bytes, the record with the
    largest ``key`` is the response and the others revisit it; repeated rows
    with that key are all responses.  A null payload is empty.  ``captured`` is
    the capture time, by default the time of writing.
    """
    when = F.date_format(F.to_utc_timestamp(captured if captured is not None else
                                            F.current_timestamp(), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    clean = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20]", "%20")
    full = pages.select(F.col(key).cast("long").alias("_id"), clean.alias("_url"), when.alias("_when"),
                        F.coalesce(F.col(payload), F.lit("")).alias("_body"))
    full = full.withColumns({"_size": F.octet_length("_body"), "_sha": F.sha1("_body")})
    stored = (full.filter(F.col("_size") >= REVISIT_FROM).groupBy("_sha")
              .agg(F.max("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .filter("_n > 1 and _first is not null").select("_sha", "_first"))
    rows = full.join(stored, "_sha", "left").withColumn(
        "_again", F.col("_first").isNotNull() & ~F.col("_id").eqNullSafe(F.col("_first")))
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=UTF-8{EOL}Content-Length: "),
        F.col("_size"), F.lit(EOL * 2), F.when(F.col("_again"), F.lit("")).otherwise(F.col("_body")))

    def header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(EOL))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.concat(header("WARC-Type", "revisit"), header("WARC-Profile", PROFILE),
                       header("WARC-Refers-To", urn(F.col("_first"))))
    record = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        F.when(F.col("_again"), revisit).otherwise(header("WARC-Type", "response")),
        header("WARC-Record-ID", urn(F.col("_id"))), header("WARC-Target-URI", F.col("_url")),
        header("WARC-Date", F.col("_when")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_sha"))),
        header("Content-Type", "application/http;msgtype=response"),
        header("Content-Length", F.octet_length("_block").cast("string")), F.lit(EOL), F.col("_block"))
    (rows.withColumn("_block", block)
     .select(url_key(F.col("_url")).alias("_key"), "_when", "_id", record.alias("value"))
     .sortWithinPartitions("_key", "_when", "_id").select("value")
     .write.option("lineSep", EOL * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of each record, by its stated length."""
    def headers(source) -> dict[str, str]:
        found = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            found[name.lower()] = value.strip()
        return found

    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        record = headers(stream)
        block = io.BytesIO(stream.read(int(record["content-length"])))
        stream.read(4)
        block.readline()
        yield record, headers(block), block.read()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index entry for every record in ``folder``; responses' digests are taken anew."""
    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                entries = []
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                    for record, http, payload in read_records(stream):
                        again = record["warc-type"] == "revisit"
                        entries.append({
                            "captured": record["warc-date"], "page_id": number(record["warc-record-id"]),
                            "url": record["warc-target-uri"],
                            "payload_bytes": int(http["content-length"]) if again else len(payload),
                            "payload_digest": record["warc-payload-digest"].removeprefix("sha1:")
                            if again else hashlib.sha1(payload).hexdigest(),
                            "record_type": record["warc-type"],
                            "refers_to": number(record.get("warc-refers-to")), "archive": path.as_py()})
                if entries:
                    yield pa.RecordBatch.from_pylist(entries, schema=schema)

    text, long = pa.string(), pa.int64()
    schema = pa.schema([("captured", text), ("page_id", long), ("url", text), ("payload_bytes", long),
                        ("payload_digest", text), ("record_type", text), ("refers_to", long),
                        ("archive", text)])
    entries = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
               .select("path", "content").mapInArrow(parse, ENTRY.partition(", ")[2]))
    return entries.select(url_key(F.col("url")).alias("url_key"), "*")


class LoserTree:
    """Merges sorted lists of (key, item): each step replays one path from leaf to root."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.k = len(runs)
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * self.k
        for leaf in range(self.k):
            self.replay(leaf)

    def beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x[0], a) < (y[0], b))

    def replay(self, leaf: int) -> None:
        winner, node = leaf, (leaf + self.k) // 2
        while node > 0:
            other = self.losers[node]
            if other < 0:  # still being built: wait here for the other side
                self.losers[node] = winner
                return
            if self.beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.k and (head := self.heads[self.losers[0]]) is not None:
            yield head
            run = self.losers[0]
            self.heads[run] = next(self.runs[run], None)
            self.replay(run)


def capture_histories(entries: DataFrame) -> DataFrame:
    """All index entries in global order of URL key, capture time and page."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Splitters take the page in too, so that no URL makes a range too large to hold.
        table = pa.Table.from_batches(list(batches) or [pa.record_batch([])])
        if not table.num_rows:
            return
        runs: dict[str, list] = {}
        for i, (*key, page, archive) in enumerate(zip(*[table[c].to_pylist() for c in (
                "url_key", "captured", "page_id", "archive")])):
            runs.setdefault(archive, []).append(((*key, page is not None, page or 0), i))
        order = [i for _, i in LoserTree([sorted(r) for r in runs.values()])]
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    return entries.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, ENTRY)


def archive_pages(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives and index them from what was written.

    Every row has its entry, repeated rows too; other columns are ignored; an empty
    table gives no entries.
    """
    folder = run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder, captured)
    return capture_histories(read_archives(pages.sparkSession, folder))
