"""Draw documents that resemble a target collection, by hashed importance weights.

Each run of words falls into one of ``buckets`` hash buckets.  How much more
often the target collection uses a bucket than the documents do is its gain;
a document's weight is the sum over its runs, looked up in one array.  Adding
Gumbel noise, fixed by seed and key, turns "the highest scores" into a weighted
draw without replacement.

The draw needs every score's global rank.  A distributed radix sort finds it:
one stable counting pass per key digit, lowest digit first.  A pass counts the
digits of each block of rows, turns the counts into global offsets, and moves
each row to its offset; after the last pass a row's position is its rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.scratch import stored

# Everything but digits, letters and non-ASCII characters parts words; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
                   or b >= 0x80 else 0x20 for b in range(256))
# Text is taken in stretches of about so many bytes, and a worker remembers so many words.
STRETCH = 1 << 20
CACHE_WORDS = 1 << 19
# Factor before a logarithm is rounded down to an integer.
SCALE = 1000
# Bits of a digit, and rows that are counted together in a pass.
DIGIT_BITS = 12
BLOCK_ROWS = 1 << 14


class WordBuckets(dict):
    """Word (or run of words) -> hash bucket, remembered."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = self[word] = zlib.crc32(word) % self.buckets
        return found


def word_stretches(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a stretch at a time; no word is cut."""
    at = 0
    while at < len(text):
        end = at + STRETCH
        part = text[at:end].translate(WORD_BYTES)
        while end < len(text) and part[-1] != 0x20:
            more = text[end:end + 256].translate(WORD_BYTES)
            stop = more.find(b" ")
            more = more if stop < 0 else more[:stop + 1]
            part, end = part + more, end + len(more)
        yield part.split()
        at = end


def feature_buckets(text: bytes, longest: int, known: WordBuckets) -> tuple[int, list[np.ndarray]]:
    """Number of words, and the buckets of all runs of 1 to ``longest`` words."""
    words_seen, found, tail = 0, [], []
    for words in word_stretches(text):
        words_seen += len(words)
        found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if longest > 1:
            # Runs that end in this stretch may begin in the one before.
            joined = tail + words
            for n in range(2, longest + 1):
                begin = max(0, len(tail) - n + 1)
                runs = zip(*[joined[begin + i:] for i in range(n)])
                found.append(np.array([zlib.crc32(b" ".join(r)) % known.buckets for r in runs],
                                      np.int64))
            tail = joined[1 - longest:]
    return words_seen, found


def texts_of(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), WordBuckets(buckets)
        for batch in batches:
            for body in texts_of(batch.column(0)):
                for part in feature_buckets(body, longest, known)[1]:
                    total += np.bincount(part, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["bucket", "n"])

    rows = (docs.select(text).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for row in rows:  # one row a bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much likelier the target is to use each bucket, add-one smoothed."""
    size, corpus_all, target_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log(
        float((t + 1) * (corpus_all + size)) / float((s + 1) * (target_all + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, key: str, text: str, longest: int, gains: np.ndarray) -> DataFrame:
    """``key``, _words, n_features and weight of every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordBuckets(len(gains))
        for batch in batches:
            words, features, weights = [], [], []
            for body in texts_of(batch.column(1)):
                n, parts = feature_buckets(body, longest, known)
                words.append(n)
                features.append(sum(map(len, parts)))
                weights.append(sum(int(gains[part].sum()) for part in parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in (words, features, weights)]],
                names=[key, "_words", "n_features", "weight"])

    return docs.select(key, text).mapInArrow(weigh, T.StructType([
        docs.schema[key], *[T.StructField(c, T.LongType()) for c in ("_words", "n_features", "weight")]]))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Scaled Gumbel noise of a row, from the hash of seed and key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-float(SCALE) * F.log(-F.log(even))).cast("long")


def digits(value: Column, low: int, high: int) -> list[Column]:
    """``value`` - ``low`` cut into digits of at most DIGIT_BITS bits, lowest first."""
    bits = max(1, (high - low).bit_length())
    count = -(-bits // DIGIT_BITS)
    width = -(-bits // count)
    return [F.shiftrightunsigned(value - F.lit(low), i * width).bitwiseAND((1 << width) - 1)
            for i in range(count)]


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Stable counting sort by ``digit`` of ``rows``, whose order is ``_at``; renews ``_at``.

    Rows of a digit and block are ranked together, so no task holds more than a
    block of any digit, however common.
    """
    placed = rows.withColumns({"_digit": digit.cast("int"), "_block": F.floor(F.col("_at") / BLOCK_ROWS)})
    counts = placed.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row a digit: at most 2**DIGIT_BITS.
    starts = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
        "_digit", F.coalesce(F.sum("_n").over(before.orderBy("_digit")), F.lit(0)).alias("_start"))
    offsets = (counts.withColumn("_prior", F.coalesce(
        F.sum("_n").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0)))
        .join(starts, "_digit").select("_digit", "_block", (F.col("_start") + F.col("_prior")).alias("_to")))
    nth = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at")) - 1
    return (placed.withColumn("_nth", nth).join(offsets, ["_digit", "_block"])
            .withColumn("_at", F.col("_to") + F.col("_nth")).select(rows.columns))


def ranked(rows: DataFrame, score: str, key: str) -> DataFrame:
    """Add ``rank``, from 1, by ``score`` descending, then ``key`` ascending with nulls last."""
    low = rows.agg(F.min(key), F.max(key), F.min(score), F.max(score), F.max(F.col(key).isNull())).first()
    if low[2] is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    passes = [] if low[0] is None else digits(F.coalesce(F.col(key).cast("long"), F.lit(low[0])), low[0], low[1])
    if low[4]:
        passes.append(F.col(key).isNull().cast("int"))
    passes += digits(-F.col(score), -low[3], -low[2])
    rows = rows.withColumn("_at", F.monotonically_increasing_id())
    for digit in passes:
        # Positions hang on the order rows arrive in, so each pass is written before it is read.
        rows = counting_pass(stored(rows, "radix-pass"), digit)
    return rows.withColumn("rank", F.col("_at") + 1).drop("_at")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             longest: int = 1, buckets: int = 10_000, seed: int = 2024, min_words: int = 20,
             percent: int = 10) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best.

    Returns ``key``, n_features, weight, score and ``rank``: 1, 2, 3... for the
    ``percent`` per cent drawn of the documents with ``min_words`` words, null for
    all others.  Ties go to the smaller key, which must be an integer; null keys
    come last among equals and rows repeated with their key get ranks of their
    own.  A null or empty text has no features and weight 0, and so has every text
    if both tables are empty of words.  ``target`` needs only a column named like
    ``text``; other columns of both tables are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets),
                         bucket_counts(target, text, longest, buckets))
    scored = stored(with_weights(docs, key, text, longest, gains)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)), "weights")
    columns = [key, "n_features", "weight", "score"]
    enough = F.col("_words") >= min_words
    drawn = scored.filter(enough).count() * percent // 100
    order = ranked(scored.filter(enough).select(columns), "score", key)
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    return order.select(*columns, rank).unionByName(
        scored.filter(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
