"""Token counts and packing against the tokenizer itself, over invented texts."""
import os
import zlib

import numpy as np
import pytest

from barflow.llm import bpe, jobs, packing, token_counts

SCHEMA = "length int, doc_id long, text string"
TEXTS = [None, "", " ", "Hello world, it's  two\n\n spaces \n", "a<|endoftext|>b", "日本語 и ещё 😀 x y",
         "über naïve 12½ -- !?", "word " * 3000, "x" * 5000, "Hello world, it's  two\n\n spaces \n", "\t\n \x1c \x85end "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, i, t) for i, t in enumerate(TEXTS * 3)] + [(1, 3, "again"), (1, None, "no key")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


def test_counts(docs, tokenizer):
    got = token_counts.count_tokens(docs, jobs.tokenizer()).collect()
    want = []
    for r in docs.collect():
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        want.append((r.doc_id, len((r.text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_frequent_pieces_come_from_all_partitions(docs):
    assert token_counts.frequent_pieces(docs, entries=1) == [" word"]
    assert {"Hello", "again", " key"} <= set(token_counts.frequent_pieces(docs))


def test_packing(docs, tokenizer):
    got = packing.pack(docs, jobs.tokenizer(), 2, capacity=100).collect()
    want = []
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 100 + 1
        cuts = [0, *range(first, len(ids) + 1, 100)]
        want += [(r.doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(ends) <= -(-sum(r.length for r in got) // 100) + 1


def test_fullest_combination():
    counts = [0] * 21
    counts[9], counts[7], counts[3] = 1, 2, 5
    assert packing.fullest(counts, 20) == {7: 2, 3: 2}
    assert packing.fullest([0] * 21, 20) == {}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, jobs.tokenizer()).count() == 0
    assert packing.pack(none, jobs.tokenizer(), 2).count() == 0


def test_other_tokenizers_take_whole_texts():
    assert not bpe.splits_plainly({"pre_tokenizer": {"type": "Whitespace"}})
