"""SimHash groups against brute force over invented texts and fingerprints."""
import random

import pytest

from barflow.llm import simhash
from barflow.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, _f string"


def plain_fingerprint(text, width=3):
    import re

    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = ([" ".join(words[i:i + width]) for i in range(len(words) - width + 1)]
                or [" ".join(words)])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("text", ["", "  \n", "One", "one TWO", "É Ab cd e f\x0bg", "a b c " * 300])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("group,split", [(20_000, 6), (10, 3)])
def test_links_reach_what_brute_force_reaches(spark, monkeypatch, group, split):
    monkeypatch.setattr(simhash, "GROUP", group)
    monkeypatch.setattr(simhash, "SPLIT_BITS", split)
    rng = random.Random(3)
    centre, values = 0xF0F0123456789ABC, {0}
    while len(values) < 600:
        value = centre if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 7)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "_f long")
    got = {r._node: r._root for r in smallest_reachable(simhash.links(prints, 3)).collect()}
    want = components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert [got.get(v, v) for v in values] == [values[r] for r in want]


def test_groups(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(200)) for _ in range(4)]
    rows = [(50 - i, base[i % 4] + (" tail" if i % 3 else ""), "x") for i in range(40)]
    rows += [(60, None, None), (61, "", "y"), (7, " ", None), (None, "unlike all others", ""),
             (50, base[0], "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_fingerprint(t or "") for _, t, _ in rows]
    roots = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (key, _, _), root in zip(rows, roots):
        least[root] = min((k for k in (key, least.get(root)) if k is not None), default=None)
    want = [(r[0], f"{p:016x}", least[root]) for r, p, root in zip(rows, prints, roots)]
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
