"""Empty tables, repeated rows and further columns whose names the operators use themselves.

All texts, pages and chat events here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from barflow.llm import chat, decontamination, quality, topk, warc

WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(random.Random(1).sample(WORDS, 40))


def leaks(rows):
    items = rows.sparkSession.createDataFrame(
        [(7, PASSAGE[:120], PASSAGE[120:])], "item_id long, question string, answer string")
    return decontamination.find_leaks(rows, items)


def scores(rows):
    marked = rows.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    return quality.score_documents(rows, marked)


DOCS = ("doc_id long, text string", [(i, f"{'the rain and ' * (i + 3)} {PASSAGE if i % 3 else '$$ $$'}")
                                     for i in range(12)])
CASES = {
    "leaks": (leaks, *DOCS),
    "quality": (scores, *DOCS),
    "archives": (lambda rows: warc.archive_pages(rows, F.lit("2024-05-01").cast("timestamp")).drop("archive"),
                 "page_id long, url string, html string",
                 [(i, f"http://a.example/{i % 3}", "page " * (300 * (i % 2))) for i in range(8)]),
    "search": (lambda rows: topk.top_k(rows, F.col("vec_id") % 4 == 0, k=3),
               "vec_id long, embedding array<double>", [(i, [i * 0.5, 1.0 - i]) for i in range(12)]),
    "chat": (chat.format_log, "conv_id long, seq long, message long, role string, kind string, text string",
             [(c, s, 1, "user", "delta" if s else "start", f"part {s}") for c in range(3) for s in range(3)]),
}
OWN_NAMES = ("_k", "_v", "_t", "_id", "_s", "_q", "_size", "_sha", "at", "rank", "score", "item_id", "shown",
             "formatted", "learned", "url_key", "archive", "held_out")


def collected(df):
    """The rows in one order; sums of a fit may differ in their last digits."""
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.mark.parametrize("name", CASES)
def test_further_columns_change_nothing(spark, name):
    operator, schema, rows = CASES[name]
    table = spark.createDataFrame(rows, schema)
    want = collected(operator(table))
    assert want
    clashing = table.select("*", *[F.lit("x").alias(c) for c in OWN_NAMES])
    assert collected(operator(clashing)) == want


@pytest.mark.parametrize("name", CASES)
def test_empty_table_gives_no_rows(spark, name):
    operator, schema, _ = CASES[name]
    assert operator(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("name", ["leaks", "quality", "archives"])
def test_repeated_rows_each_report(spark, name):
    operator, schema, rows = CASES[name]
    twice = operator(spark.createDataFrame(rows + rows, schema)).collect()
    key = {"archives": "page_id"}.get(name, "doc_id")
    once = operator(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r[key] for r in twice) == sorted([r[key] for r in once] * 2)


def test_repeated_events_count_once(spark):
    operator, schema, rows = CASES["chat"]
    assert collected(operator(spark.createDataFrame(rows + rows, schema))) == collected(
        operator(spark.createDataFrame(rows, schema)))


def test_repeated_vectors_are_candidates_of_their_own(spark):
    operator, schema, rows = CASES["search"]
    found = operator(spark.createDataFrame(rows + rows, schema)).filter("query_id = 0").orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 1, 2] and [r["rank"] for r in found] == [1, 2, 3]
