"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Fingerprints within ``max_bits`` of each other agree on at least one of
``max_bits + 1`` blocks of bits.  Each distinct fingerprint is therefore sent
once per block and meets those that share it.  There the sorted fingerprints
form a binary trie over their bits: pairs of nodes are traversed together, their differing bits add up, and a pair
is dropped as soon as the sum exceeds ``max_bits``.  Within a task links are
reduced to a spanning forest, which keeps what is reachable and never holds
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import smallest_reachable
from barflow.llm.scratch import stored

SEED = 42
BITS = 64
# Fingerprints that share a block are split further while more than this meet.
GROUP = 20_000
SPLIT_BITS = 6
# Trie nodes of up to this many fingerprints are compared directly.
LEAF = 8


def fingerprint(text: bytes, width: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all ``width``-word shingles, repeats included.

    A-Z count as a-z; words are runs of anything but ASCII white space.  Fewer
    words than ``width`` make one shingle; no words give 0.
    """
    import xxhash
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        # Bit k of every byte, added up in groups of 255 so that no byte overflows.
        part = np.append(part, np.zeros(-len(part) % 255, dtype=np.uint64)).reshape(-1, 255)
        for k in range(8):
            bits = (part >> np.uint64(k)) & np.uint64(0x0101010101010101)
            sums = bits.sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
            counts[k::8] += sums.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 width: int = 3, *more: Column) -> DataFrame:
    """``key``, _f, the fingerprint as a signed long, and columns ``more`` of every row."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t.encode(), width) for t in texts],
                                     dtype=np.uint64).view(np.int64))

    return docs.select(key, of(F.coalesce(F.col(text), F.lit(""))).alias("_f"), *more)


def rotated(value: Column, by: int) -> Column:
    if by == 0:
        return value
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


class Forest:
    """Union-find over positions, smallest position as root."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)


def trie_links(values: np.ndarray, group: np.ndarray, side: np.ndarray, max_bits: int,
               forest: Forest) -> None:
    """Link all positions of one group whose values differ in at most ``max_bits`` bits.

    Rows are sorted by (group, side, value).  A trie node is a range of rows
    that agree on the bits above ``bit``; the frontier holds pairs of nodes of
    all groups at once.  Where a group has two sides, only pairs across them
    count: pairs within a side meet in a group of their own.
    """
    first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (side[1:] != side[:-1])))
    last = np.append(first[1:], len(values))
    crossing = np.append((group[first][1:] == group[first][:-1]), False)
    alone = ~(crossing | np.append(False, crossing[:-1]))
    at = np.flatnonzero(crossing)
    a_lo = np.concatenate([first[alone], first[at]])
    a_hi = np.concatenate([last[alone], last[at]])
    b_lo = np.concatenate([first[alone], first[at + 1]])
    b_hi = np.concatenate([last[alone], last[at + 1]])
    spent = np.zeros(len(a_lo), dtype=np.int64)
    for bit in range(BITS - 1, -2, -1):
        small = (((a_hi - a_lo) <= LEAF) & ((b_hi - b_lo) <= LEAF)) | (bit < 0)
        compare_leaves(values, a_lo[small], a_hi[small], b_lo[small], b_hi[small], max_bits, forest)
        a_lo, a_hi, b_lo, b_hi, spent = (x[~small] for x in (a_lo, a_hi, b_lo, b_hi, spent))
        if not len(a_lo):
            return
        a_mid, b_mid = halves(values, a_lo, a_hi, bit), halves(values, b_lo, b_hi, bit)
        itself = a_lo == b_lo
        pairs = [(a_lo, a_mid, b_lo, b_mid, 0, None), (a_mid, a_hi, b_mid, b_hi, 0, None),
                 (a_lo, a_mid, b_mid, b_hi, 1, None), (a_mid, a_hi, b_lo, b_mid, 1, ~itself)]
        kept = []
        for p, q, r, s, cost, only in pairs:
            keep = (q > p) & (s > r) & (spent + cost <= max_bits)
            keep = keep if only is None else keep & only
            kept.append((p[keep], q[keep], r[keep], s[keep], spent[keep] + cost))
        a_lo, a_hi, b_lo, b_hi, spent = (np.concatenate(c) for c in zip(*kept))


def halves(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where ``bit`` turns from 0 to 1 within each range: a binary search in all at once."""
    lo, hi = lo.copy(), hi.copy()
    while True:
        open_ = lo < hi
        if not open_.any():
            return lo
        mid = (lo + hi) // 2
        one = (values[np.minimum(mid, len(values) - 1)] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)


def compare_leaves(values, a_lo, a_hi, b_lo, b_hi, max_bits: int, forest: Forest) -> None:
    if not len(a_lo):
        return
    for i in range(int((a_hi - a_lo).max())):
        for j in range(int((b_hi - b_lo).max())):
            a, b = a_lo + i, b_lo + j
            ok = (a < a_hi) & (b < b_hi) & ((a_lo != b_lo) | (a < b))
            a, b = a[ok], b[ok]
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            forest.link(a[near], b[near])


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (_a, _b) that connect the distinct fingerprints ``_f`` within ``max_bits``."""
    blocks = max_bits + 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    lead = [edges[i + 1] - edges[i] for i in range(blocks)]
    spread = prints.select("_f", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_block"),
                 F.shiftrightunsigned(rotated(F.col("_f"), edges[i]), BITS - lead[i]).alias("_lead"),
                 F.shiftrightunsigned(rotated(F.col("_f"), edges[i] + lead[i] if i < blocks - 1 else 0),
                                      BITS - SPLIT_BITS).alias("_part"))
        for i in range(blocks)])))
    crowded = (spread.groupBy("_block", "_lead").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > GROUP))
    # A crowded group becomes pairs of sub-tries: the next bits may differ in max_bits at most.
    flips = [m for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits]
    others = F.transform(F.array(*[F.lit(m).cast("long") for m in flips]),
                         lambda m: F.col("_part").bitwiseXOR(m))
    tasks = F.when(F.col("_n").isNull(), F.array(F.struct(
        F.lit(-1).cast("long").alias("_low"), F.lit(-1).cast("long").alias("_high"),
        F.lit(0).alias("_side")))).otherwise(
        F.transform(others, lambda o: F.struct(
            F.least(F.col("_part"), o).alias("_low"), F.greatest(F.col("_part"), o).alias("_high"),
            (F.col("_part") > o).cast("int").alias("_side"))))
    placed = (spread.join(crowded, ["_block", "_lead"], "left")
              .select("_f", F.xxhash64("_block", "_lead").alias("_home"), F.inline(tasks))
              .select("_f", F.xxhash64("_home", "_low", "_high").alias("_group"), "_side"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in with_end(batches):
            if batch is not None:
                rows = pa.table([batch.column(0), batch.column(1), batch.column(2)],
                                names=["_f", "_group", "_side"])
                rest = rows if rest is None else pa.concat_tables([rest, rows])
                group = rest["_group"].to_numpy()
                cut = int(np.searchsorted(group, group[-1]))  # the last group may go on
            else:
                cut = rest.num_rows if rest is not None else 0
            if not cut:
                continue
            ready, rest = rest.slice(0, cut), rest.slice(cut)
            yield from forest_of(ready)

    def forest_of(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        values = rows["_f"].to_numpy().view(np.uint64)
        group, side = rows["_group"].to_numpy(), rows["_side"].to_numpy()
        order = np.lexsort((values, side, group))
        values, group, side = values[order], group[order], side[order]
        forest = Forest(len(values))
        trie_links(values, group, side, max_bits, forest)
        child = np.flatnonzero(forest.parent != np.arange(len(values)))
        signed = values.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed[child]), pa.array(signed[forest.parent[child]])], names=["_a", "_b"])

    return (placed.repartition("_group").sortWithinPartitions("_group")
            .mapInArrow(join, "_a long, _b long"))


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def groups(prints: DataFrame, key: str, max_bits: int) -> DataFrame:
    """(_f, _root, component_id): each distinct fingerprint's group and the group's smallest key."""
    distinct = prints.groupBy("_f").agg(F.min(key).alias("_least"))
    joined = smallest_reachable(links(distinct.select("_f"), max_bits))
    named = distinct.join(joined.withColumnRenamed("_node", "_f"), "_f", "left").select(
        "_f", "_least", F.coalesce("_root", "_f").alias("_root"))
    least = named.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return stored(named.join(least, "_root").select("_f", "_root", "component_id"), "simhash-groups")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``key``, fingerprint (16 hex digits) and component_id, the smallest
    key reachable over links of at most ``max_bits`` differing bits.  Texts
    without words, null included, have fingerprint zero and link like others.
    Repeated rows share a group; a null key is never a group's id unless the
    group has no other; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, key, text, width), "fingerprints")
    return prints.join(groups(prints, key, max_bits), "_f").select(
        key, F.lower(F.lpad(F.hex("_f"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                      max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group.

    The smallest key stays, once; a null key comes last.  Rows are told apart by key
    and text, so different texts under one key, or without one, are judged on their own.
    """
    # Plain columns that are never null: the join and the last step then share one shuffle.
    place = {"_none": F.col(key).isNull(), "_id": F.coalesce(F.col(key).cast("string"), F.lit("")),
             "_v": F.xxhash64(text)}
    named = [value.alias(name) for name, value in place.items()]
    prints = stored(fingerprints(docs, key, text, width, *named), "fingerprints")
    first = (prints.join(groups(prints, key, max_bits), "_f").groupBy("_root")
             .agg(F.min(F.struct("_none", key, "_id", "_v")).alias("_place"))
             .select(*[F.col(f"_place.{name}").alias(name) for name in place]))
    return (docs.select(F.struct("*").alias("_row"), *named).join(first, list(place), "left_semi")
            .dropDuplicates(list(place)).select("_row.*"))
