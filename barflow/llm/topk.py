"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it; sorted by
that key, neighbouring vectors form annuli around pivots.  The triangle
inequality bounds the distance, and so the inner product, between a query and
all of an annulus.  Each query expands the annuli from the best bound down and
stops where no bound reaches the k-th score it has.  Queries are broadcast in
blocks of bounded size; each block meets the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.scratch import stored

PIVOTS = 64
# Vectors in an annulus, and bytes of queries in one broadcast.
ANNULUS = 256
QUERY_BYTES = 16_000_000
SCALE = 1024
# Whole numbers below this are exact in a double, and so are sums of products.
EXACT = 2.0 ** 52
LONG = 2 ** 63 - 1


def usable(vector: Column) -> Column:
    """Neither null nor holding a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(SCALE * x); shorter ones are filled with zeros."""
    size = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = np.floor(
        np.asarray(column.flatten()).astype(np.float64) * SCALE)
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def products(rows: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (rows @ query).astype(np.int64)
    whole = [int(q) for q in query]
    return np.array([max(-LONG, min(LONG, sum(int(x) * q for x, q in zip(row, whole))))
                     for row in rows], dtype=np.int64)


def search(ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, away: np.ndarray,
           pivots: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query position, vector position, score) of each query's k best among ``vectors``.

    Any order of the vectors gives the same rows; sorted by pivot and distance, most are skipped.
    """
    first = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1]))
    first = np.unique(np.concatenate([first, np.arange(0, len(ids), ANNULUS)]))
    last = np.append(first[1:], len(ids))
    norms = np.maximum.reduceat((vectors * vectors).sum(axis=1), first)
    # Rows of several index files may follow each other here, each file sorted by itself.
    inner, outer = np.minimum.reduceat(away, first), np.maximum.reduceat(away, first)
    to_pivot = distances(queries, pivots)[:, pivot[first]]
    gap = np.maximum(np.maximum(to_pivot - outer, inner - to_pivot), 0)
    own = (queries * queries).sum(axis=1)
    # Slack covers rounding in the distances; it can only widen the search.
    bound = (own[:, None] + norms - gap ** 2) / 2
    bound += 1 + 1e-6 * (own[:, None] + norms)
    exact = float(own.max(initial=0)) < EXACT and float(norms.max(initial=0)) < EXACT
    for q in range(len(queries)):
        best_at, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for annulus in np.argsort(-bound[q]):
            if len(best) == k and bound[q, annulus] < best[-1]:
                break
            at = np.arange(first[annulus], last[annulus])
            at = at[ids[at] != query_ids[q]]
            score = products(vectors[at], queries[q], exact)
            if len(best) == k:
                at, score = at[score >= best[-1]], score[score >= best[-1]]
                if not len(at):
                    continue
            best_at, best = np.append(best_at, at), np.append(best, score)
            order = np.lexsort((ids[best_at], -best))[:k]
            best_at, best = best_at[order], best[order]
        yield q, best_at, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` marks.

    Components count as floor(1024 * x).  A query's own key is no candidate;
    ties go to the smaller key.  Returns query_id, rank (from 1), vec_id and
    score.  Vectors that are null or hold null or non-finite components take no
    part, nor do null keys; repeated rows are candidates of their own; scores
    beyond 64 bits are held at the limit; other columns are ignored; an empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("_id"), F.col(vector).alias("_v"),
                          is_query.alias("_q")).filter(F.col("_id").isNotNull() & usable(F.col("_v")))
    whole = rows.agg(F.max(F.size("_v")).alias("width"), F.sum(F.col("_q").cast("long")).alias("n")).first()
    schema = "query_id long, vec_id long, score long"
    if not whole["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(whole["width"], 1)

    def collected(found: list) -> np.ndarray:
        return matrix(pa.array([r["_v"] for r in found], pa.list_(pa.float64())), width)

    pivots = collected(rows.select("_id", "_v").orderBy(F.xxhash64("_id"), "_id").limit(PIVOTS).collect())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(matrix(batch.column(1), width), pivots)
                near = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1).cast(pa.list_(pa.float64())), batch.column(2),
                     pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])],
                    names=["_id", "_v", "_q", "_pivot", "_away"])

    keyed = stored(rows.mapInArrow(assign, "_id long, _v array<double>, _q boolean, _pivot int, "
                                           "_away double"), "keyed-vectors")
    order = ["_pivot", "_away", "_id"]
    index = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "pivot-index")
    blocks = int(whole["n"] * width * 8 // QUERY_BYTES) + 1
    found = None
    for block in range(blocks):
        asked = index.filter(F.col("_q") & (F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block)
                             ).select("_id", "_v").distinct().collect()
        if not asked:
            continue
        shared = spark.sparkContext.broadcast(
            (np.array([r["_id"] for r in asked], dtype=np.int64), collected(asked)))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, pivot, away = (batch.column(c).to_numpy() for c in ("_id", "_pivot", "_away"))
                hits = list(search(ids, matrix(batch.column("_v"), width), pivot, away, pivots,
                                   query_ids, queries, k))
                at = np.concatenate([a for _, a, _ in hits])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(a) for _, a, _ in hits])), pa.array(ids[at]),
                     pa.array(np.concatenate([s for _, _, s in hits]))],
                    names=["query_id", "vec_id", "score"])

        part = index.select("_id", "_v", "_pivot", "_away").mapInArrow(look, schema)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
