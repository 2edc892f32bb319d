"""Cut out byte strings that occur more than once, by a distributed suffix sort.

A suffix counts only up to ``span`` bytes: two suffixes that agree so far mark
a repeated string.  Suffixes are compared as sequences of 64-bit tokens, which
are hashes of byte ranges, so a record stays small.  Splitters that Spark
samples range-partition the records by their leading tokens; each bucket is
ordered by a multikey sort and every suffix is compared with its neighbours.

Two rounds keep the volume down.  The first sorts runs of consecutive suffixes
that share an anchor (see ``rolling``).  A run equal to its neighbour is
repeated as a whole; a run whose anchor occurs elsewhere with other content
around it is undecided.  The second round sorts the single suffixes of the
undecided runs and compares across bucket boundaries too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm import repeats, rolling
from barflow.llm.scratch import stored

# Bytes of an anchor; shorter ones make fewer runs, of which more stay undecided.
GRAM = 100


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of records by their token columns; later tokens only settle ties."""
    order = np.argsort(tokens[0])
    for depth in range(1, len(tokens)):
        same = np.ones(len(order) - 1, dtype=bool)
        for column in tokens[:depth]:
            ranked = column[order]
            same &= ranked[1:] == ranked[:-1]
        tied = np.append(same, False) | np.append(False, same)
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(~np.append(False, same))[at]
        order[at] = order[at][np.lexsort((tokens[depth][order[at]], group))]
    return order


def in_buckets(rows: DataFrame, *tokens: str) -> DataFrame:
    """``rows`` range-partitioned by ``tokens``.

    The further keys let splitters divide the copies of one text, those of repeated rows
    by the partition they come from.
    """
    return (rows.withColumn("_from", F.spark_partition_id())
            .repartitionByRange(*tokens, "_v", "_run", "_k", "_from").drop("_from"))


def bucket(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """All rows of a range partition; the sampled splitters bound their number."""
    table = pa.Table.from_batches(list(batches) or [pa.record_batch([])])
    return table.combine_chunks().to_batches()[0] if table.num_rows else None


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs, and one undecided run for each content under a shared anchor.

    The runs at a bucket's ends count as undecided: their neighbours are elsewhere.
    """
    rows = bucket(batches)
    if rows is None:
        return
    anchor, content = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    order = multikey_order([anchor, content])
    anchor, content = anchor[order], content[order]
    same = (content[1:] == content[:-1]) & (anchor[1:] == anchor[:-1])
    repeated = np.append(same, False) | np.append(False, same)
    head = np.flatnonzero(np.append(True, ~same))
    shared = anchor[head][1:] == anchor[head][:-1]
    todo = np.zeros(len(order), dtype=bool)
    todo[head] = np.append(shared, True) | np.append(True, shared)
    keep = np.flatnonzero(repeated | todo)
    yield pa.RecordBatch.from_arrays(
        [*[rows.column(c).take(pa.array(order[keep])) for c in ("_k", "_v", "_run")],
         pa.array(repeated[keep]), pa.array(todo[keep])],
        names=["_k", "_v", "_run", "_repeated", "_todo"])


def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes equal to a neighbour, and both ends of the bucket as ``_edge`` rows."""
    rows = bucket(batches)
    if rows is None:
        return
    content = rows.column(0).to_numpy()
    order = multikey_order([content])
    content = content[order]
    same = content[1:] == content[:-1]
    found = np.flatnonzero(np.append(same, False) | np.append(False, same))
    keep = np.concatenate([found, [0, len(order) - 1]])
    edge = np.full(len(keep), -1, dtype=np.int64)
    edge[-2:] = 2 * TaskContext.get().partitionId() + np.arange(2)
    yield pa.RecordBatch.from_arrays(
        [pa.array(content[keep]),
         *[rows.column(c).take(pa.array(order[keep])) for c in ("_k", "_v", "_run")],
         pa.array(edge)], names=["_content", "_k", "_v", "_run", "_edge"])


def repeated_runs(docs: DataFrame, key: str, text: str, span: int, gram: int) -> DataFrame:
    """(_k, _v, _run) of all windows of ``span`` bytes that occur more than once."""
    kind = repeats.key_type(docs, key)
    runs = repeats.describe(docs, key, text, lambda data, bounds: rolling.all_runs(
        data, bounds, span, gram))
    first = stored(in_buckets(runs, "_anchor", "_content").mapInArrow(
        compare_runs, f"_k {kind}, _v long, _run long, _repeated boolean, _todo boolean"),
        "suffix-runs")

    def hashes(data: bytes) -> np.ndarray:
        return rolling.every_range(np.frombuffer(data, np.uint8), span)

    suffixes = repeats.undecided_windows(docs, key, text, first.filter("_todo"), hashes)
    second = stored(in_buckets(suffixes, "_content").mapInArrow(
        compare_suffixes, f"_content long, _k {kind}, _v long, _run long, _edge long"), "suffixes")
    # Two rows a bucket: a last suffix may equal the first one of the next bucket.
    along = Window.orderBy("_edge")
    edges = second.filter("_edge >= 0").withColumn("_equal", F.when(
        F.col("_edge") % 2 == 0, F.lag("_content").over(along) == F.col("_content"))
        .otherwise(F.lead("_content").over(along) == F.col("_content")))
    place = ["_k", "_v", "_run"]
    return (first.filter("_repeated").select(place)
            .unionByName(second.filter("_edge < 0").select(place))
            .unionByName(edges.filter("_equal").select(place)))


def off_continuation(data: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """Positions moved by ``step`` until no character of ``data`` (UTF-8) lies across them."""
    at = at.copy()
    for _ in range(3):
        inside = at < len(data)
        inside[inside] = data[at[inside]] & 0xC0 == 0x80
        at[inside] += step
    return at


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = 200,
                gram: int = GRAM, carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte under a ``span``-byte string that also starts anywhere else.

    Strings are judged on the input, never cross documents, and may overlap
    their own copies.  Returns ``key``, n_bytes, n_removed, n_spans (maximal
    removed runs) and ``kept``, the remaining bytes.  A null text is empty;
    texts shorter than ``span`` stay whole; repeated rows are copies of each
    other.  Of the other columns of ``docs``, those in ``carry`` come along in a
    struct named ``carried``.  With ``whole_characters``, a character that only partly
    belongs to a repeated string stays, so that ``kept`` is valid text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for data, runs in repeats.unsqueezed(batch):
                start, end = repeats.covered(runs, span)
                if whole_characters:
                    body = np.frombuffer(data, np.uint8)
                    start, end = off_continuation(body, start, 1), off_continuation(body, end, -1)
                kept.append(b"".join(data[a:b] for a, b in zip(
                    [0, *end.tolist()], [*start.tolist(), len(data)])))
                removed.append(int((end - start).sum()))
                spans.append(len(start))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_k"), batch.column("_size"), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), batch.column("_c")],
                names=["_k", "n_bytes", "n_removed", "n_spans", "kept", "carried"])

    found = repeated_runs(docs, key, text, span, gram)
    joined = repeats.with_runs(docs, key, text, found, "left", carry)
    result = joined.mapInArrow(cut, T.StructType([
        joined.schema["_k"], *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
        T.StructField("kept", T.BinaryType()), T.StructField("carried", joined.schema["_c"].dataType)]))
    return result.select(F.col("_k").alias(key), "n_bytes", "n_removed", "n_spans", "kept",
                         *(["carried"] if carry else []))
