"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import decontamination, jobs, packing, quality, simhash, suffix_dedup
from barflow.llm.scratch import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, jobs.table(spark, data_dir, "labels")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.one_of_each_group(docs, width=3, max_bits=3).select(*COLUMNS)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of the texts.

    Cuts fall between characters, n_chars follows the text, and a null text becomes empty.
    """
    cut = suffix_dedup.cut_repeats(docs, span=200, carry=("lang", "source", "n_chars"), whole_characters=True)
    text = F.col("kept").cast("string")
    return cut.select("doc_id", text.alias("text"), "carried.lang", "carried.source",
                      F.when(F.col("n_removed") == 0, F.col("carried.n_chars"))
                      .otherwise(F.length(text).cast("long")).alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = decontamination.split_answers(jobs.table(spark, data_dir, "benchmark"))
    return decontamination.without_leaks(docs.select(*COLUMNS), items)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024."""
    return packing.pack(docs, jobs.tokenizer(), jobs.END_OF_DOCUMENT, capacity=1024)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read by the next."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace('_', '-')}")
    return docs
