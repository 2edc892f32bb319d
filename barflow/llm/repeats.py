"""Shared steps of the operators that cut repeated passages out of documents.

A document is known by its key and ``_v``, a 64-bit hash of its text, so repeated and
null keys stay apart.  A run of windows is one long, ``start << 24 | windows``,
which sorts by start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm import rolling

RUN_BITS = 24


def pack_runs(start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return start.astype(np.int64) << RUN_BITS | count


def unpack_runs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> RUN_BITS, packed & ((1 << RUN_BITS) - 1)


def identified(docs: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    """(_k, _v, _t): key, text hash and text of every document."""
    return docs.select(F.col(key).alias("_k"), F.xxhash64(text).alias("_v"),
                       F.coalesce(F.col(text), F.lit("")).alias("_t"), *more)


def key_type(docs: DataFrame, key: str) -> str:
    return docs.schema[key].dataType.simpleString()


def describe(docs: DataFrame, key: str, text: str,
             runs_of: Callable[[np.ndarray, np.ndarray], rolling.Runs]) -> DataFrame:
    """Every window of every text, as runs: _anchor, _content, _k, _v, _run."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = runs_of(*rolling.column_bytes(batch.column(2)))
            if len(found.doc):
                doc = pa.array(found.doc)
                # Anchors are smallest hashes, so only their low bits tell them apart.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor.astype(np.int32)), pa.array(found.content),
                     batch.column(0).take(doc), batch.column(1).take(doc),
                     pa.array(pack_runs(found.start, found.count))],
                    names=["_anchor", "_content", "_k", "_v", "_run"])

    return identified(docs, key, text).mapInArrow(
        find, f"_anchor int, _content long, _k {key_type(docs, key)}, _v long, _run long")


def with_runs(docs: DataFrame, key: str, text: str, runs: DataFrame, how: str,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents joined to the array of their ``runs``; ``_z`` is the text, compressed to travel.

    Columns named in ``carry`` come along as the struct ``_c``.
    """
    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            packed = pa.array([codec.compress(t.as_buffer(), asbytes=True) if len(t.as_buffer())
                               else b"" for t in texts], pa.binary())
            size = pa.compute.binary_length(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed, size, batch.column(3)],
                                             names=["_k", "_v", "_z", "_size", "_c"])

    carried = F.struct(*carry) if carry else F.lit(0)
    source = identified(docs, key, text, carried.alias("_c"))
    texts = source.mapInArrow(squeeze, T.StructType([
        *source.schema.fields[:2], T.StructField("_z", T.BinaryType()),
        T.StructField("_size", T.LongType()), source.schema["_c"]]))
    per_doc = (runs.groupBy(F.col("_k").alias("_rk"), F.col("_v").alias("_rv"))
               .agg(F.collect_set("_run").alias("_runs")))
    return (texts.join(per_doc, F.col("_k").eqNullSafe(F.col("_rk"))
                       & (F.col("_v") == F.col("_rv")), how)
            .select("_k", "_v", "_z", "_size", "_runs", "_c"))


def unsqueezed(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each row's text as bytes and its runs."""
    codec = pa.Codec("zstd")
    for packed, size, runs in zip(batch.column("_z"), batch.column("_size"), batch.column("_runs")):
        size = size.as_py()
        text = codec.decompress(packed.as_buffer(), size, asbytes=True) if size else b""
        yield text, (runs.values.to_numpy() if runs.is_valid else np.zeros(0, np.int64))


def undecided_windows(docs: DataFrame, key: str, text: str, undecided: DataFrame,
                      hashes_of: Callable[[bytes], np.ndarray]) -> DataFrame:
    """One row per window of the ``undecided`` runs: _content, _k, _v, _run."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (data, runs) in enumerate(unsqueezed(batch)):
                start, count = unpack_runs(np.sort(runs))
                at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(
                    np.cumsum(count) - count, count)
                doc = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes_of(data)[at].view(np.int64)), batch.column("_k").take(doc),
                     batch.column("_v").take(doc), pa.array(pack_runs(at, 1))],
                    names=["_content", "_k", "_v", "_run"])

    return with_runs(docs, key, text, undecided, "inner").mapInArrow(
        spread, f"_content long, _k {key_type(docs, key)}, _v long, _run long")


def covered(runs: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols under the runs' windows as disjoint, maximal [start, end) intervals."""
    start, count = unpack_runs(np.sort(runs))
    if not len(start):
        return start, start
    end = np.maximum.accumulate(start + count - 1 + span)
    fresh = np.append(True, start[1:] > end[:-1])
    return start[fresh], end[np.append(fresh[1:], True)]
