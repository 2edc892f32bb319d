"""Collocations, disclosure and resampling against plain versions, over invented texts."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from barflow.llm import collocations, disclosure, importance

SCHEMA = "rank int, doc_id long, text string, lang string, n long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "the", "of", "é", "state\x1cx", "a-b", "Über", "42", "…"]
    rows = [(1, i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"])
                           for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]), 0)
            for i in range(150)]
    odd = [None, "", " \t", "...", "new york city " * 900, "word" * 3000, "new york city " * 900]
    return rows + [(1, 200 + i, t, "en", 0) for i, t in enumerate(odd)] + [rows[3], (1, None, "new york", "en", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_collocations(rows, longest, least, share, top):
    found, size = defaultdict(Counter), Counter()
    for _, _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            size[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and 100 * b >= share * a and any(
                    q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        kept.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i + 1, p, a, l, r, size[lang], s) for i, (s, a, p, l, r) in enumerate(kept[:top])]
    return sorted(out)


@pytest.mark.parametrize("tile,chunk,stretch", [(1 << 10, 1 << 21, 1 << 20), (4, 300, 40)])
def test_collocations(docs, rows, monkeypatch, tile, chunk, stretch):
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "CROWDED", tile * tile // 8)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "STRETCH", stretch)
    got = sorted(map(tuple, collocations.collocations(docs, least=5, top=12).collect()))
    assert got == plain_collocations(rows, 4, 5, 80, 12) and got


def test_dense_and_sparse_tiles_agree(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(1)
    first, second = rng.integers(1, 50, 4000), rng.integers(1, 50, 4000)
    results = []
    for crowded in (1, 10**9):
        monkeypatch.setattr(collocations, "TILE", 16)
        monkeypatch.setattr(collocations, "CROWDED", crowded)
        a, b, n, index = collocations.count_pairs(first, second, 50)
        assert (a[index] == first).all() and (b[index] == second).all()
        results.append(dict(zip(zip(a.tolist(), b.tolist()), n.tolist())))
    assert results[0] == results[1] == Counter(zip(first.tolist(), second.tolist()))


def test_resampling(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(importance, "DIGIT_BITS", 3)
    monkeypatch.setattr(importance, "BLOCK_ROWS", 16)
    monkeypatch.setattr(importance, "STRETCH", 50)
    target = spark.createDataFrame([("new york york",), (None,), ("Über 42",)], "text string")
    word = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"

    def buckets(text):
        words = re.findall(word, lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 100
                            for n in (1, 2) for i in range(len(words) - n + 1)]

    s = Counter(b for r in rows for b in buckets(r[2])[1])
    t = Counter(b for r in target.collect() for b in buckets(r.text)[1])
    ratio = [(t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)) for b in range(100)]
    want = []
    for _, key, text, _, _ in rows:
        n, found = buckets(text)
        weight = sum(math.floor(1000 * math.log(ratio[b])) for b in found)
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([n, key, len(found), weight, weight + noise, None])
    order = sorted((r for r in want if r[0] >= 10), key=lambda r: (-r[4], r[1] is None, r[1]))
    for i, r in enumerate(order[:len(order) * 30 // 100]):
        r[5] = i + 1
    got = importance.resample(docs, target, longest=2, buckets=100, seed=7, min_words=10, percent=30)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((tuple(r[1:]) for r in want), key=str)


# Invented people and addresses.
PEOPLE = [("Zyndram", "z.k@mail.example"), ("Quillon", "+48 555 010 20 30")]


def test_words_that_disclose_a_value(spark):
    rng = random.Random(3)
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(filler, k=n))

    texts = [f"{prose(30)} {name} {value} {prose(30)}" for name, value in PEOPLE for _ in range(6)]
    texts += [prose(60) for _ in range(300)] + [f"{prose(40)} Quillon {prose(4)}"]
    # One text in many copies, some edited: its rare words say nothing about its address.
    copied = f"{prose(20)} raretermone raretermtwo copy@mail.example {prose(20)}".split()
    texts += [" ".join(copied[:i % 5] + copied[i % 5 + 1:]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kind long")
    told = {r.word: r.kind for r in disclosure.telling_words(docs).collect()}
    assert told == {"zyndram": "reveal", "quillon": "reveal"}
    found = disclosure.private_spans(docs, carry=("text",))
    clean = found.select("doc_id", disclosure.redacted("text", "spans").alias("t")).collect()
    assert not [r for r in clean if re.search("Zyndram|Quillon|@|555", r.t)]
    assert {r.doc_id: r.t for r in clean}[20] == texts[20]
    assert "[EMAIL]" in {r.doc_id: r.t for r in clean}[0]


def test_frequent_words_are_not_counted(spark, monkeypatch):
    """Words that stand near many values disclose none of them, so no pass over the texts counts them."""
    rng = random.Random(4)
    # The addresses are made up for the test.
    texts = [f"{rng.random()} common {'Zyndram' if i < 6 else 'other'} user{i // 6}@mail.example {rng.random()}"
             for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted, count = [], disclosure.document_counts

    def noted(docs, text, words):
        counted.extend(r.word for r in words.collect())
        return count(docs, text, words)

    monkeypatch.setattr(disclosure, "document_counts", noted)
    assert "zyndram" in {r.word for r in disclosure.telling_words(docs).collect()}
    assert "zyndram" in counted and "common" not in counted


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_patterns():
    rng = random.Random(11)
    texts = ["a@b.c_d@e.f x@y..z @a.b a@@b.c a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0004",
             "+1 (234) 555-1234) 4111 1111 1111 1111- 4111-1111-1111-1112"]
    texts += ["".join(rng.choices("a@.-+ 1234567890()_", k=60)) for _ in range(3000)]
    for text in texts:
        want = []
        for kind, pattern in BASE.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if {"email": True, "phone": 9 <= len(digits) <= 15,
                        "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256,
                        "card": 13 <= len(digits) <= 19
                        and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]:
                    want.append((kind, *m.span()))
        assert disclosure.personal_data(text) == want, text


def test_long_runs_take_linear_time():
    import time
    for unit in "x", "1", "@", "a.", "1.", "+1 ", "0":
        begin = time.perf_counter()
        disclosure.personal_data(unit * 200_000)
        assert time.perf_counter() - begin < 5


def test_odd_rows(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert disclosure.private_spans(docs).count() == docs.count()
    none = docs.filter("false")
    assert disclosure.private_spans(none).count() == 0
    assert collocations.collocations(none).count() == 0
    assert importance.resample(none, target).count() == 0
    blank = importance.resample(docs.filter("text is null"), target).collect()
    assert [(r.n_features, r.weight, r["rank"]) for r in blank] == [(0, 0, None)]
