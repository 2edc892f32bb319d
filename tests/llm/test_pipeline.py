"""The corpus pipeline from end to end, over invented documents with odd rows."""
import os
import random

import pytest

import corpus_pipeline
from barflow.llm import jobs
from barflow.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _k int"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def leak(spark, data_root):
    items = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    return items.orderBy("item_id").first().text


@pytest.fixture(scope="module")
def texts(leak):
    shared = "é" * 7 + prose(1, 60) + "é" * 7
    return [(1, f"a � mark {prose(2)}"), (2, prose(3)), (2, prose(4)), (None, prose(5)), (None, prose(6)),
            (3, prose(7)), (4, prose(7)), (5, prose(8)), (5, prose(8)), (6, None), (7, ""), (8, prose(9, 60_000)),
            (9, f"{prose(10)} ü{shared}ü"), (10, f"{prose(11)} ö{shared}ö"), (11, f"{prose(12)} {leak} {prose(13)}")]


def test_stages_after_quality(spark, data_root, texts):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.createDataFrame([(k, t, "en", None, len(t or ""), 1) for k, t in texts], SCHEMA)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        path = run_dir(spark, f"test-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
    unique = sorted((k or 0, t or "") for k, t in {(k, t) for k, t in texts} - {(4, prose(7)), (7, "")})
    kept = sorted((r.doc_id or 0, r.text or "") for r in seen["near_duplicates"])
    assert kept == unique
    cut = {(r.doc_id, r.n_chars): r.text for r in seen["repeated_strings"]}
    assert len(cut) == len(unique) and all(n == len(t) for (_, n), t in cut.items())
    ends = {k: t for (k, _), t in cut.items()}
    assert ends[1] == texts[0][1]
    assert ends[9] in (f"{prose(10)} üü", f"{prose(10)}  üü") and ends[10].endswith("öö")
    assert {r.doc_id for r in seen["repeated_strings"]} - {r.doc_id for r in seen["decontamination"]} == {11}
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["decontamination"]}


@pytest.mark.parametrize("rows", ["all", "none"])
def test_whole_run(spark, data_root, texts, rows):
    data_dir = run_dir(spark, "corpus")
    for name in ("labels", "benchmark", "documents"):
        table = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
        if name == "documents":
            odd = spark.createDataFrame([(k, t, None, None, None, 1) for k, t in texts], SCHEMA)
            table = table.unionByName(odd.select(table.columns)) if rows == "all" else table.limit(0)
        table.write.parquet(f"{data_dir}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, data_dir)
    assert (pieces.count() > 100) == (rows == "all")
    good = corpus_pipeline.keep_quality(spark, jobs.table(spark, data_dir, "documents"), data_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= {r.doc_id for r in good.collect()}
