"""Repeated passages against brute force on small, invented texts."""
import random

import pytest
from pyspark.sql import functions as F

from barflow.llm import repeats, rolling, substring_dedup, suffix_dedup

SCHEMA = "source string, doc_id long, text string, _k int"


def brute_bytes(texts, span):
    where = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - span + 1):
            where.setdefault(t[i:i + span], []).append((d, i))
    gone = [set() for _ in texts]
    for places in where.values():
        for d, i in places if len(places) > 1 else ():
            gone[d].update(range(i, i + span))
    return gone


def brute_words(rows, span):
    """rows: (doc_id, words); a window goes if its words start at an earlier place."""
    first, gone = {}, [set() for _ in rows]
    order = sorted(range(len(rows)), key=lambda r: (rows[r][0] is not None, rows[r][0] or 0))
    for r in order:
        key, words = rows[r]
        for i in range(len(words) - span + 1):
            if first.setdefault(tuple(words[i:i + span]), (key, i)) != (key, i):
                gone[r].update(range(i, i + span))
    return gone


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    passage = " ".join(rng.choice(["über", "the", "of", "x", "long"]) for _ in range(30))
    out = []
    for i in range(120):
        text = " ".join(rng.choice(["a", "bé", "the", "of", "cat\n", "\t"]) for _ in range(rng.randint(0, 60)))
        if i % 3 == 0:
            text += rng.choice(["", " "]) + passage + " " + rng.choice("pqrs") * 3
        out.append(("s", i * 3, text, i))
    out += [("s", 1000 + i, out[i][2], 0) for i in (0, 1, 2, 2, 2)]
    return out + [(None, 2000, None, 1), (None, 2001, "", 1), ("s", 2002, "a" * 300, 1),
                  ("s", None, out[3][2] + " end", 1), ("s", 2003, "a b " * 200, None)]


@pytest.mark.parametrize("chunk", [1 << 17, 64])
def test_every_window_lies_in_one_run(rows, chunk, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(rolling, "CHUNK", chunk)
    data, bounds = rolling.column_bytes(pa.array([r[2] for r in rows], pa.string()))
    runs = rolling.all_runs(rolling.BYTE_SYMBOLS[data], bounds, 12, 5)
    seen = sorted((int(d), int(s) + i) for d, s, n in zip(runs.doc, runs.start, runs.count)
                  for i in range(n))
    assert seen == [(d, i) for d, r in enumerate(rows)
                    for i in range(len((r[2] or "").encode()) - 11)]


def test_repeated_bytes_are_cut(spark, rows):
    got = suffix_dedup.cut_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), span=24,
                                   gram=10).collect()
    texts = [(r[2] or "").encode() for r in rows]
    want = []
    for r, t, gone in zip(rows, texts, brute_bytes(texts, 24)):
        spans = sum(1 for i in gone if i - 1 not in gone)
        want.append((r[1], len(t), len(gone), spans,
                     bytes(c for i, c in enumerate(t) if i not in gone)))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(*r[:4], bytes(r[4])) for r in got], key=key) == sorted(want, key=key)


def test_later_word_windows_are_cut(spark, rows):
    got = substring_dedup.cut_later_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5),
                                            span=6, gram=3).collect()
    split = [(r[1], (r[2] or "").split()) for r in rows]
    want = [(k, len(w), len(g), " ".join(x for i, x in enumerate(w) if i not in g))
            for (k, w), g in zip(split, brute_words(split, 6))]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_repeated_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([("s", 1, text, 0)] * 2 + [("s", 2, text, 0)], SCHEMA)
    assert [r.n_removed for r in suffix_dedup.cut_repeats(docs, span=20, gram=9).collect()] \
        == [len(text)] * 3
    got = substring_dedup.cut_later_repeats(docs, span=20).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 40)]


@pytest.mark.parametrize("key", [1, None])
def test_texts_under_one_key_stay_apart(spark, key):
    # Invented texts; the two under one key have the same 32-bit Murmur3 hash.
    passage, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "pq")
    docs = spark.createDataFrame([("s", -1, passage, 0), ("s", key, f"{passage} 8745", 0),
                                  ("s", key, f"{other} 96203", 0)], SCHEMA)
    got = suffix_dedup.cut_repeats(docs, span=40, gram=20).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b" 8745", f"{other} 96203".encode()]
    got = substring_dedup.cut_later_repeats(docs, span=20).collect()
    assert f"{other} 96203" in [r.kept for r in got]
    assert sorted(r.n_removed for r in got) == [0, 0, 30]


@pytest.mark.parametrize("key", ["id", "cast(null as long)"])
def test_copies_of_one_text_fill_many_buckets(spark, key):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        docs = spark.range(0, 4000, 1, 16).selectExpr(f"{key} as doc_id", "repeat('copy ', 9) as text")
        runs = repeats.describe(docs, "doc_id", "text", lambda data, bounds: rolling.all_runs(
            data, bounds, 40, 20)).filter("_run >> 24 = 0")
        sizes = [r["count"] for r in suffix_dedup.in_buckets(runs, "_anchor", "_content")
                 .groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1500
        cut = suffix_dedup.cut_repeats(docs, span=40, gram=20)
        assert cut.filter("n_removed = 45").count() == 4000
    finally:
        spark.conf.set(merging, before)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.cut_repeats(docs).count() == 0
    assert substring_dedup.cut_later_repeats(docs).count() == 0


def test_covered_merges_touching_windows():
    import numpy as np
    runs = repeats.pack_runs(np.array([30, 0, 10]), np.array([1, 3, 2]))
    start, end = repeats.covered(runs, 8)
    assert (start.tolist(), end.tolist()) == ([0, 30], [19, 38])
