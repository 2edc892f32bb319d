"""Token counts of whole texts by a two-tier lookup, without a pre-token shuffle.

Tier one is a broadcast table of the lengths of the corpus's most frequent
pre-tokens.  Spark finds them with a mergeable heavy-hitters sketch over every
text, so only sketches are exchanged.  Tier two is a cache in each Python
worker: a pre-token missing from the table is encoded once and kept.  The
table only saves time; counts are exact whatever it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm import bpe

# Bounds of the broadcast table: entries, and characters of an entry.
TABLE_ENTRIES = 20_000
TABLE_CHARS = 24
# Distinct pre-tokens that a sketch tracks.
SKETCH_ITEMS = 50_000
# Tasks that merge sketches before the last one does: it reads at most this many.
SKETCH_MERGES = 256


def frequent_pieces(docs: DataFrame, text: str = "text", entries: int = TABLE_ENTRIES) -> list[str]:
    """Up to ``entries`` of the most frequent short pre-tokens of all texts.

    Sketches merge in two steps, so that no task receives one from every other.
    """
    tracked = max(SKETCH_ITEMS, entries)
    pieces = (docs.select((F.spark_partition_id() % SKETCH_MERGES).alias("_lot"), F.explode(
                  F.regexp_extract_all(text, F.lit(bpe.PRE_TOKEN_JAVA), F.lit(0))).alias("piece"))
              .filter(F.length("piece") <= TABLE_CHARS))
    merged = (pieces.groupBy("_lot")
              .agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("_sketch"))
              # A constant group, because sketches of no rows at all can't be combined.
              .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch")))
    top = merged.select(F.expr(f"approx_top_k_estimate(_sketch, {entries})").alias("top")).first()
    return [item["item"] for item in top["top"]] if top else []


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``key``, n_bytes, n_tokens and over_limit for every row of ``docs``.

    ``definition`` is the tokenizer's JSON.  Counts exclude tokens that the
    tokenizer would add around a text; special strings inside a text count as
    the tokenizer takes them by default.  A null text counts as empty; repeated
    rows and keys each give a row; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    encoder = bpe.CachedEncoder(definition, len)
    lengths = {}
    if encoder.plain:
        for piece in frequent_pieces(docs, text):
            lengths[piece] = len(encoder.tokenizer.encode(piece, add_special_tokens=False).ids)
    shared = spark.sparkContext.broadcast((definition, lengths))
    run = uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def make():
            return bpe.CachedEncoder(shared.value[0], len, shared.value[1])
        enc = bpe.worker_encoder(run, make)
        for texts in batches:
            yield pd.Series([sum(enc.pieces(t)) if t else 0 for t in texts], dtype="int64")

    return (docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .select(F.col(key), F.octet_length("_text").cast("long").alias("n_bytes"),
                    tokens("_text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > F.lit(limit)))
