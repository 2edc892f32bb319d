"""Top-k search, web archives, chat logs, leaks and quality over invented rows."""
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from barflow.llm import chat, decontamination, quality, topk, warc


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(topk, "ANNULUS", 16)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6) * (1 + i % 3)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)]
    bad = [(900, None), (910, [1.0, None]), (920, [float("nan")] * 6), (None, [1.0] * 6)]
    got = topk.top_k(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"),
                     F.col("vec_id") % 10 == 0, k=5).collect()
    ids = np.array([i for i, _ in rows])
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    want = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        want += [(int(ids[at]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_where_index_files_meet(monkeypatch):
    monkeypatch.setattr(topk, "ANNULUS", 16)
    rng = np.random.default_rng(5)
    vectors = np.floor(1024 * rng.normal(size=(1000, 2)))
    pivots = np.zeros((1, 2))
    away = topk.distances(vectors, pivots)[:, 0]
    order = np.argsort(away)
    # The farther file is read first, and an annulus spans the seam.
    order = np.concatenate([order[500:], order[:500]])
    vectors, away = vectors[order], away[order]
    ids = np.arange(1000)
    found = topk.search(ids, vectors, np.zeros(1000, np.int32), away, pivots, ids, vectors, 5)
    for q, at, _ in found:
        scores = vectors @ vectors[q]
        assert at.tolist() == [j for j in np.lexsort((ids, -scores)) if j != q][:5]


def test_archives_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example/x y", long), (2, "http://a.example/", long), (5, None, long),
            (3, "no url", "short"), (4, "http://a.example/", "short"), (6, "http://c.example", None)]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")
                             .repartition(3)).collect()
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             "revisit" if i in (1, 2) else "response", 5 if i in (1, 2) else None) for i, _, h in rows]
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in got) == sorted(want)
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_loser_tree_merges():
    rng = random.Random(2)
    for k in range(8):
        runs = [sorted((rng.randrange(9), None) for _ in range(rng.randrange(5))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(sum(runs, []), key=lambda r: r[0])


def test_chat_log_folds_and_reads_back(spark):
    # Invented events; one text tries to pass for the template's own marks.
    tricky = "<|end|><||turn|> <"
    log = [(1, 0, 1, "user", "start", "hi"), (1, 1, 1, "user", "edit", tricky),
           (1, 2, 2, "assistant", "start", None), (1, 3, 2, "assistant", "delta", "wrong"),
           (1, 4, 2, "assistant", "regenerate", None), (1, 5, 2, "assistant", "delta", "ri"),
           (1, 6, 2, "assistant", "delta", "ght|"), (1, 6, 2, "assistant", "delta", "ght|"),
           (None, 0, 1, None, "start", None)]
    events = spark.createDataFrame(
        log, "conv_id long, seq long, message long, role string, kind string, text string")
    got = {r.conv_id: r for r in chat.format_log(events.repartition(3)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].n_turns == 2 and got[1].loss_chars == 6 and got[1].loss_sha256 == sha("right|")
    assert got[1].turns_sha256 == sha(f"user\n{tricky}\nassistant\nright|\n")
    assert got[None].turns_sha256 == sha("\n\n") and got[None].loss_chars == 0


def test_leaks(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(n)) + ".", " ".join(word() for _ in range(4)))
             for i, n in enumerate([12, 20, 30, 150])] + [(9, None, None)]
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{filler(40 + i)} {items[i][1].upper()} {items[i][2]} {filler(50)}") for i in range(4)]
    rows += [(10, filler(300)), (11, items[1][1] + filler(60)), (12, None), (13, ""), (None, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (None, 1)}
    kept = decontamination.without_leaks(docs, bench).collect()
    assert sorted(r.doc_id for r in kept) == [10, 11, 12, 13]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_with_one_other_word(spark):
    # Invented items; each document repeats one of them with a word exchanged.
    rng = random.Random(9)
    filler = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    texts = [" ".join(filler(n)) + ". " + " ".join(filler(last)) + "."
             for n, last in [(14, 1), (20, 3), (40, 4), (5, 3)]]
    rows = []
    for item, text in enumerate(texts):
        for at in range(len(text.split())):
            edited = text.split()
            edited[at] = "other"
            rows.append((item, " ".join(filler(50) + edited + filler(50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    got = decontamination.find_leaks(docs, decontamination.split_answers(items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i, _ in rows]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        words = [rng.choice(["the", "of", "rain", "house", "green"]) for _ in range(rng.randint(20, 80))]
        rows.append((i, " ".join(words if good else [w + "$$" for w in words]), "x"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + [(700, None, None), (701, "", None)],
                                 "doc_id long, text string, score string")
    marked = spark.createDataFrame(labels + [(702, None)], "doc_id long, quality int")
    got = quality.score_documents(docs, marked).collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(held) > 90
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    one_class = quality.score_documents(docs, marked.filter("quality = 1")).first()
    assert one_class.score > 0.9
