"""Find benchmark items inside training documents.

The items form a BM25 inverted index with block maxima, which is broadcast in
shards of bounded size.  Every passage of every document is a query: weak-AND
skips the blocks of items whose maxima cannot reach the threshold and returns
all items above it.  A hit counts only if the words around it overlap both the item's
question and its answer.  Documents are read once a shard and never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.scratch import stored

K1, B = 1.2, 0.75
# Words from one passage's start to the next, and how many such steps a passage spans.
STEP, STEPS = 24, 3
# Longer items are indexed in parts of this many words; some passage holds each part whole.
PART = 40
# Parts of items under one block of maxima.
BLOCK = 8
# Characters of benchmark text in one broadcast index: a few MB of block maxima.
SHARD_CHARS = 200_000
# A passage is a candidate from this share of the score that an item gives itself,
# and a leak when this share of the word triples of question and answer is there.
SCORE, OVERLAP, WIDTH = 0.6, 0.7, 3
# One other word spoils up to WIDTH triples.  Parts of LONG words keep OVERLAP of theirs all the
# same; shorter parts are compared by single words, of which one may differ from FEW words on.
LONG, FEW = 12, 4
# Punctuation that is no part of a word at its ends.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"
# Spellings whose term a worker remembers.
REMEMBERED = 300_000


def words(text: str | None) -> list[str]:
    return [w for w in (raw.strip(MARKS) for raw in (text or "").lower().split()) if w]


def split_answers(items: DataFrame, text: str = "text") -> DataFrame:
    """Items given as one text: half of the words are the question, the rest the answer.

    So neither part hangs on a word or two.  A text too short for that is all question.
    """
    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words(value.as_py()) for value in batch.column(1)]
            cut = [len(w) // 2 if len(w) >= 2 * FEW else len(w) for w in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([" ".join(w[:c]) for w, c in zip(found, cut)], pa.string()),
                 pa.array([" ".join(w[c:]) for w, c in zip(found, cut)], pa.string())],
                names=["item_id", "question", "answer"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", text).mapInArrow(
        halve, f"item_id {kind}, question string, answer string")


class Index(NamedTuple):
    """One shard of the inverted index.  Parts of items are numbered; a block holds BLOCK of them."""
    term: dict[str, int]
    most: np.ndarray                            # (terms + 1, blocks): largest weight; last row 0
    postings: list[dict[int, list[tuple[int, float]]]]  # per block: term -> parts and weights
    part_item: list[int]
    items: list[tuple]                          # (item_id, question words, answer words)


class Terms(dict):
    """Raw spelling -> term number, -1 for words that no item has."""

    def __init__(self, term: dict[str, int]):
        super().__init__()
        self.term = term

    def __missing__(self, raw: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[raw] = self.term.get(raw.strip(MARKS), -1)
        return found


def shards(items: DataFrame) -> Iterator[Index]:
    """Indexes that together hold every item; statistics are those of all items."""
    spark = items.sparkSession
    size = items.agg(F.sum(F.length("question") + F.length(F.coalesce("answer", F.lit("")))
                           )).first()[0] or 0
    many = int(size // SHARD_CHARS) + 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = words(f"{row['question'] or ''} {row['answer'] or ''}")
                for at in range(0, len(found), PART):
                    part = found[at:at + PART] if len(found) - at > PART // 2 or not at \
                        else found[-PART:]
                    once = sorted(set(part))
                    yield pa.RecordBatch.from_pydict({
                        "item": [row["_item"]] * len(once), "part": [at] * len(once),
                        "size": [len(part)] * len(once), "term": once,
                        "tf": [part.count(t) for t in once]}, schema=part_schema)

    part_schema = pa.schema([("item", pa.int64()), ("part", pa.int64()), ("size", pa.int64()),
                             ("term", pa.string()), ("tf", pa.int64())])
    named = stored(items.select("item_id", "question", "answer",
                                F.monotonically_increasing_id().alias("_item")), "benchmark-items")
    terms = stored(named.select("_item", "question", "answer").mapInArrow(
        parts, "item long, part long, size long, term string, tf long"), "benchmark-terms")
    whole = terms.select("item", "part", "size").distinct().agg(
        F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).first()
    if not whole["n"]:
        return
    seen = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log1p((F.lit(whole["n"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (K1 + 1) / (
        F.col("tf") + K1 * (1 - B + B * F.col("size") / F.lit(whole["mean"])))
    # A weight is the term's share of the score that the part gives itself.
    itself = F.sum("weight").over(Window.partitionBy("item", "part"))
    weighted = stored(terms.join(seen, "term").withColumn("weight", weight).select(
        "item", "part", "term", (F.col("weight") / itself).alias("weight")), "benchmark-weights")
    for shard in range(many):
        def here(name: str):
            return F.pmod(F.xxhash64(name), F.lit(many)) == shard
        yield build(named.filter(here("_item")).collect(),
                    weighted.filter(here("item")).orderBy("item", "part").collect())


def build(items: list, weighted: list) -> Index:
    place = {r["_item"]: i for i, r in enumerate(items)}
    term: dict[str, int] = {}
    numbered: dict[tuple, int] = {}
    for r in weighted:
        term.setdefault(r["term"], len(term))
        numbered.setdefault((r["item"], r["part"]), len(numbered))
    blocks = -(-len(numbered) // BLOCK)
    most = np.zeros((len(term) + 1, blocks), dtype=np.float32)
    postings: list[dict] = [{} for _ in range(blocks)]
    for r in weighted:
        part, t = numbered[r["item"], r["part"]], term[r["term"]]
        postings[part // BLOCK].setdefault(t, []).append((part, r["weight"]))
        most[t, part // BLOCK] = max(most[t, part // BLOCK], r["weight"])
    return Index(term, most, postings, [place[item] for item, _ in numbered],
                 [(r["item_id"], words(r["question"]), words(r["answer"])) for r in items])


def retrieve(index: Index, terms: list[int], blocks: np.ndarray) -> dict[int, float]:
    """All parts in ``blocks`` that the distinct ``terms`` of a passage give at least SCORE.

    Terms go by falling bound.  Once what the rest could add no longer reaches
    SCORE by itself, a part seen in none of the terms so far is left out.
    """
    found = {}
    for block in blocks.tolist():
        bound = index.most[terms, block]
        order = np.argsort(-bound)
        rest = float(bound.sum())
        if rest < SCORE:
            continue
        scores: dict[int, float] = {}
        for i in order.tolist():
            if not bound[i]:
                break
            opens = rest >= SCORE
            rest -= float(bound[i])
            for part, weight in index.postings[block][terms[i]]:
                if opens or part in scores:
                    scores[part] = scores.get(part, 0.0) + weight
        found.update((p, s) for p, s in scores.items() if s >= SCORE)
    return found


def together(part: list[str], around: list[str]) -> int:
    """The most words of ``part`` that stand close together around, with room for one more word."""
    left, here, most = Counter(part), 0, 0
    for i, word in enumerate(around):
        here += left[word] > 0
        left[word] -= 1
        if i > len(part):
            gone = around[i - len(part) - 1]
            left[gone] += 1
            here -= left[gone] > 0
        most = max(most, here)
    return most


def overlap(part: list[str], around: list[str]) -> float:
    """The share of the part's word triples found around, or of its words if it is short."""
    if not part:
        return 1.0
    if len(part) < LONG:
        return together(part, around) / len(part)
    there = set(zip(*[around[i:] for i in range(WIDTH)]))
    mine = list(zip(*[part[i:] for i in range(WIDTH)]))
    return sum(m in there for m in mine) / len(mine)


def leaks_in(index: Index, known: Terms, text: str) -> dict[int, tuple[float, float, float]]:
    """Item -> (score, question overlap, answer overlap) for one document."""
    raw = text.lower().split()
    leaks: dict[int, tuple[float, float, float]] = {}
    if not raw:
        return leaks
    terms = np.fromiter(map(known.__getitem__, raw), np.int64, len(raw))
    # Bounds of each passage in each block: block maxima summed over its words.
    bounds = np.add.reduceat(index.most[terms], np.arange(0, len(raw), STEP), axis=0)
    passage = bounds.copy()
    for step in range(1, STEPS):
        passage[:-step] += bounds[step:]
    reach = passage >= SCORE
    for at in np.flatnonzero(reach.any(axis=1)).tolist():
        a, b = at * STEP, (at + STEPS) * STEP
        once = [t for t in np.unique(terms[a:b]).tolist() if t >= 0]
        for part, score in retrieve(index, once, np.flatnonzero(reach[at])).items():
            item = index.part_item[part]
            _, question, answer = index.items[item]
            margin = len(question) + len(answer)
            around = words(" ".join(raw[max(0, a - margin):b + margin]))
            shares = overlap(question, around), overlap(answer, around)
            if min(shares) >= OVERLAP:
                leaks[item] = max(leaks.get(item, (0.0,)), (score, *shares))
    return leaks


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One row per document and benchmark item that the document holds.

    ``items`` has item_id, question and answer; an empty or null answer asks for
    no overlap, one of up to three words must be there whole, an item without
    words is never found.  Returns ``key``, item_id, score (the share of the score
    an item gives itself), question_overlap and answer_overlap.  Case and
    punctuation don't count.  Null and empty texts hold nothing; repeated rows and
    items each report their own; other columns are ignored; an empty table on
    either side gives no rows.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[key].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = (f"`{key}` {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, "
              "answer_overlap double")
    result = spark.createDataFrame([], schema)
    for index in shards(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Terms(shared.value.term)
            for batch in batches:
                rows = [(i, item, *shares) for i, value in enumerate(batch.column(1)) for item, shares
                        in leaks_in(shared.value, known, value.as_py() or "").items()]
                if rows:
                    of, item, *shares = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of)),
                         pa.array([shared.value.items[i][0] for i in item]),
                         *[pa.array(s, pa.float64()) for s in shares]],
                        names=[key, "item_id", "score", "question_overlap", "answer_overlap"])

        result = result.unionByName(docs.select(key, text).mapInArrow(search, schema))
    return result


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    for index in shards(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        at = docs.columns.index(text)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Terms(shared.value.term)
            for batch in batches:
                yield batch.filter(pa.array([
                    not leaks_in(shared.value, known, value.as_py() or "")
                    for value in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
