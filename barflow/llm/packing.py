"""Packing documents into fixed-length training sequences by minimum bin slack.

Pieces of equal length are interchangeable, so the packing problem is the
histogram of lengths: at most ``capacity`` numbers, however large the corpus.
Each step seeds a sequence with the longest length left and finds, with a
bitset subset-sum over the lengths still available, the fullest feasible
combination; it is removed as often as the counts allow.  Spark counts the
lengths and places every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm import bpe
from barflow.llm.scratch import stored


def fullest(counts: list[int], room: int) -> dict[int, int]:
    """The available lengths whose sum comes closest to ``room`` from below.

    ``counts[n]`` pieces of length n are available.  Returns length -> copies.
    Longer lengths are tried first and the search ends at an exact fit.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for n in range(room, 0, -1):
        left, chunk = min(counts[n], room // n), 1
        while left > 0:  # copies in powers of two: every number of copies is a sum of them
            take = min(chunk, left)
            steps.append((reach, n, take))
            reach |= (reach << (n * take)) & mask
            left, chunk = left - take, chunk * 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    used: dict[int, int] = {}
    for before, n, take in reversed(steps):
        if not before >> total & 1:
            total -= n * take
            used[n] = used.get(n, 0) + take
    return used


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences as (length -> pieces of it, number of such sequences)."""
    counts = [0] * (capacity + 1)
    for n, many in histogram.items():
        counts[n] = many
    plans = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            combo = fullest(counts, capacity - longest) if longest < capacity else {}
            counts[longest] += 1
            combo[longest] = combo.get(longest, 0) + 1
            times = min(counts[n] // many for n, many in combo.items())
            for n, many in combo.items():
                counts[n] -= many * times
            plans.append((combo, times))
    return plans


def placements(plans: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, pieces a sequence, first sequence, first offset)."""
    used: dict[int, int] = {}
    table: dict[int, list] = {}
    sequence = 0
    for combo, times in plans:
        offset = 0
        for n, many in sorted(combo.items(), reverse=True):
            table.setdefault(n, []).append((used.get(n, 0), many, sequence, offset))
            used[n] = used.get(n, 0) + many * times
            offset += n * many
        sequence += times
    return {n: np.array(rows, dtype=np.int64) for n, rows in table.items()}


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens and ``end_id``, cut only where longer than ``capacity``.

    A longer document's first piece takes the remainder and the rest are full.
    ``_task`` and ``_nth`` number the pieces of each length within a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    run = uuid.uuid4().hex
    key_type = docs.schema[key].dataType.simpleString()

    def as_bytes(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = bpe.worker_encoder(run, lambda: bpe.CachedEncoder(shared.value, as_bytes))
        end, task = as_bytes([end_id]), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1)):
                ids = b"".join(enc.pieces(value.as_py() or "")) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    size = (total - 1) % capacity + 1 if start == 0 else capacity
                    crc = zlib.crc32(ids[4 * start:4 * (start + size)])
                    rows.append((i, piece, start, size, crc, seen[size]))
                    seen[size] += 1
                    start, piece = start + size, piece + 1
            if rows:
                of, piece, start, size, crc, nth = (np.array(c, dtype=np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(size), pa.array(crc),
                     pa.array(np.full(len(of), task, dtype=np.int32)), pa.array(nth)],
                    names=[key, "piece", "start", "length", "ids_crc32", "_task", "_nth"])

    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long, "
             "_task int, _nth long")


def pack(docs: DataFrame, definition: str, end_id: int, capacity: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, piece, start, length, ids_crc32,
    sequence_id, offset.  A null or empty text is the end token alone.  Repeated
    rows and keys are packed like any others; other columns are ignored; an
    empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, definition, end_id, capacity, key, text), "token-pieces")
    per_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    first = per_task.select("_task", "length",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    histogram = {r["length"]: r["n"] for r in
                 per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    # At most one entry a length and plan; their number depends on capacity, not on rows.
    table = docs.sparkSession.sparkContext.broadcast(placements(pack_lengths(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                first_rank, many, first_seq, first_offset = table.value[int(n)].T
                row = np.searchsorted(first_rank, rank[at], side="right") - 1
                nth = rank[at] - first_rank[row]
                sequence[at] = first_seq[row] + nth // many[row]
                offset[at] = first_offset[row] + nth % many[row] * n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    key_type = docs.schema[key].dataType.simpleString()
    return (pieces.join(first, ["_task", "length"])
            .select(key, "piece", "start", "length", "ids_crc32",
                    (F.col("_first") + F.col("_nth")).alias("_rank"))
            .mapInArrow(place, f"`{key}` {key_type}, piece int, start long, length long, "
                               "ids_crc32 long, sequence_id long, offset long"))
