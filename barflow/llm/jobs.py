"""The operators on the standard tables, as functions of (spark, data_dir).

Each reads its whole table from ``data_dir`` and returns its full result.
Where a text would make the result needlessly large, its digest stands for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (bpe, collocations, decontamination, disclosure, importance, packing,
                         quality, simhash, substring_dedup, suffix_dedup, token_counts, topk, warc)

# The tokenizer that counts and packs, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
# The id that ends each document in a packed sequence.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer() -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it overlaps."""
    items = decontamination.split_answers(table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(table(spark, data_dir, "documents"), items)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), width=3, max_bits=3)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return suffix_dedup.cut_repeats(table(spark, data_dir, "documents"), span=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's WARC record, as read back from the archives written."""
    return warc.archive_pages(table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word windows that started earlier."""
    return substring_dedup.cut_later_repeats(table(spark, data_dir, "documents"), span=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 1,024."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer(), END_OF_DOCUMENT,
                        capacity=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    return quality.score_documents(table(spark, data_dir, "documents"),
                                   table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words bind most strongly."""
    return collocations.collocations(table(spark, data_dir, "documents"), longest=4, least=30,
                                     share=80, top=2000)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the words that the corpus shows to disclose it."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = disclosure.private_spans(table(spark, data_dir, "documents"))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(listed(of(*disclosure.KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark, and the ranks of a tenth drawn by it."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"),
                               longest=1, buckets=10_000, seed=2024, min_words=20, percent=10)
