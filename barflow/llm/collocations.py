"""Phrases whose words stand together more often than apart.

Texts are packed into chunks: per language, a sequence of word codes in order of
local frequency, and the words they stand for.  Counting then climbs from words
to pairs, from pairs to three words, and so on:

* Every chunk's phrases and their counts are added up over all chunks.  Phrases
  above the threshold get a number, which goes back to the chunks that hold them.
  Pairs are dealt by hash to as many buckets as there are chunks, each a packed
  list per chunk, so a bucket is about as large as a chunk.
* In a chunk, frequent phrases get new codes by frequency, and two that start
  one word apart make a phrase of one word more.  The square of possible pairs
  is split into tiles: crowded tiles are counted in a dense array that the pair
  addresses directly, all others as one sorted list of coordinates.

A phrase can only be frequent if both of its parts are, so nothing is missed, and
a chunk's size bounds all that a task holds.  Beyond single words, only numbers
travel; texts are put together for frequent phrases alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.scratch import stored

# A break between pieces, as a word of its own: the byte never occurs in UTF-8.
BREAK = b"\xff"
# A-Z count as a-z, and these marks and line ends part pieces.
PIECE_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b
                    for b in range(256))
# Words of a chunk, and bytes of a text that are split at once.
CHUNK_WORDS = 1 << 21
STRETCH = 1 << 20
# Side of a tile, and the pairs it must hold to be worth a dense array.
TILE = 1 << 10
CROWDED = TILE * TILE // 8
# Factor that makes scores integers.
SCALE = 2_000_000
WORD_CHUNKS = "chunk long, lang string, size int, codes binary, phrases array<string>, counts array<long>"
PHRASE_CHUNKS = "chunk long, size int, codes binary, ids array<long>"


class Codes(dict):
    """Word -> code, in order of appearance; a break has code 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def coded_text(text: bytes, codes: Codes) -> Iterator[np.ndarray]:
    """The codes of a text's words and breaks, a stretch at a time, and a break at its end."""
    at = 0
    while at < len(text):
        end = at + STRETCH
        while end < len(text) and text[end - 1] not in b" \t.,;:!?\n\v\f\r":
            stops = [p for p in (text.find(b" ", end, end + 4096), text.find(b"\n", end, end + 4096))
                     if p >= 0]
            end = min(stops) + 1 if stops else end + 4096
        words = text[at:end].translate(PIECE_BYTES).replace(BREAK, b" \xff ").split()
        yield np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
        at = end
    yield np.zeros(1, np.int32)


def by_frequency(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` (0: none) renumbered from 1 by falling count, and the order of the old ones."""
    order = np.argsort(-counts[1:], kind="stable") + 1
    new = np.zeros(len(counts), np.int32)
    new[order] = np.arange(1, len(counts), dtype=np.int32)
    return new[codes], order


def squeezed(codes: np.ndarray) -> list[pa.Array]:
    """The columns size and codes of a chunk."""
    data = codes.astype("<i4").tobytes()
    return [pa.array([len(data)], pa.int32()),
            pa.array([pa.Codec("zstd", 1).compress(data, asbytes=True)], pa.binary())]


def codes_of(batch: pa.RecordBatch, row: int) -> np.ndarray:
    data = batch.column("codes")[row].as_buffer()
    return np.frombuffer(pa.Codec("zstd").decompress(data, batch.column("size")[row].as_py()), "<i4")


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers of several columns, small if they are small or alike: bytes of one rank together."""
    data = np.concatenate(columns).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(data, asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    raw = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"))
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(columns, -1)


def word_chunks(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """All texts as chunks of single words."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[str, tuple[Codes, list[np.ndarray]]] = {}
        size = made = 0

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal made
            for name, (known, parts) in open_.items():
                codes = np.concatenate(parts)
                counts = np.bincount(codes, minlength=len(known))
                codes, order = by_frequency(codes, counts)
                words = list(known)
                words = pa.array([words[i] for i in order], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([made]), pa.array([name]), *squeezed(codes),
                     pa.ListArray.from_arrays([0, len(words)], words),
                     pa.ListArray.from_arrays([0, len(words)], pa.array(counts[order], pa.int64()))],
                    names=["chunk", "lang", "size", "codes", "phrases", "counts"])
                made += 1
            open_.clear()

        for batch in batches:
            for name, body in zip(batch.column(1).to_pylist(), batch.column(0).cast(pa.large_binary())):
                known, parts = open_.setdefault(name, (Codes(), []))
                for part in coded_text(body.as_py(), known):
                    parts.append(part)
                    size += len(part)
                if size >= CHUNK_WORDS:
                    yield from finished()
                    size = 0
        yield from finished()

    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_t"),
                       F.coalesce(F.col(lang), F.lit("und")).alias("_l"))
    return rows.mapInArrow(pack, WORD_CHUNKS).withColumn(
        "chunk", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("chunk"))


def count_pairs(first: np.ndarray, second: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs of codes below ``size``: first, second, count, and each input pair's index."""
    side = size // TILE + 1
    tile = first // TILE * side + second // TILE
    held = np.bincount(tile)
    index = np.zeros(len(first), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    total = 0
    rest = np.ones(len(first), bool)
    for t in np.flatnonzero(held >= CROWDED):
        at = np.flatnonzero(tile == t)
        rest[at] = False
        address = first[at] % TILE * TILE + second[at] % TILE
        dense = np.bincount(address, minlength=TILE * TILE)
        used = np.flatnonzero(dense)
        place = np.zeros(TILE * TILE, np.int64)
        place[used] = np.arange(len(used)) + total
        index[at] = place[address]
        found.append((t // side * TILE + used // TILE, t % side * TILE + used % TILE, dense[used]))
        total += len(used)
    at = np.flatnonzero(rest)
    pairs, where, counts = np.unique(first[at] * size + second[at], return_inverse=True,
                                     return_counts=True)
    index[at] = where + total
    found.append((pairs // size, pairs % size, counts))
    return *(np.concatenate(c) for c in zip(*found)), index


def pair_up(codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of two that start a word apart, numbered by frequency from 1.

    Returns the code at each place (0: none), then first, second and count of each code.
    """
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    first, second, counts, index = count_pairs(codes[at].astype(np.int64), codes[at + 1].astype(np.int64),
                                               int(codes.max(initial=0)) + 1)
    out = np.zeros(len(codes), np.int32)
    out[at] = index + 1
    out, order = by_frequency(out, np.append(0, counts))
    return out, first[order - 1], second[order - 1], counts[order - 1]


def dealt(first: np.ndarray, second: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in order of bucket, first and second phrase, and where each bucket begins."""
    mixed = (first * 0x9E3779B97F4A7C1 + second) * 0x5851F42D4C957F2D
    bucket = (mixed >> 33 & 0x7FFFFFFF) % buckets
    order = np.lexsort((second, first, bucket))
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def deal_pairs(buckets: int):
    """Each chunk's pairs of phrases as (bucket, chunk, pairs), packed: first, second, count."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, first, second, counts = pair_up(codes_of(batch, i))
                ids = batch.column("ids")[i].values.to_numpy()
                first, second = ids[first - 1], ids[second - 1]
                order, begin = dealt(first, second, buckets)
                used = np.flatnonzero(np.diff(begin))
                rows = [order[begin[b]:begin[b + 1]] for b in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(np.full(len(used), batch.column("chunk")[i].as_py())),
                     pa.array([pack(first[r], second[r], counts[r]) for r in rows], pa.binary())],
                    names=["bucket", "chunk", "pairs"])

    return deal


def add_up_bucket(least: int):
    """A bucket's frequent pairs (chunk null), and which of each chunk's pairs they are."""
    def add_up(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        lists = [unpack(p.as_py(), 3) for p in bucket.column("pairs")]
        first, second, counts = np.concatenate(lists, axis=1)
        order = np.lexsort((second, first))
        fresh = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))
        total = np.add.reduceat(counts[order], np.flatnonzero(fresh))
        frequent = total >= least
        ids = np.where(frequent, (number << 32) + np.cumsum(frequent), 0)
        known = np.empty(len(order), np.int64)
        known[order] = ids[np.cumsum(fresh) - 1]
        head = order[fresh][frequent]
        chunks, found = [None], [pack(ids[frequent], first[head], second[head], total[frequent])]
        for chunk, part in zip(bucket.column("chunk").to_pylist(),
                               np.split(known, np.cumsum([p.shape[1] for p in lists])[:-1])):
            if part.any():
                chunks.append(chunk)
                found.append(pack(np.flatnonzero(part), part[part > 0]))
        return pa.table([pa.array([number] * len(chunks), pa.int64()), pa.array(chunks, pa.int64()),
                         pa.array(found, pa.binary())], names=["bucket", "chunk", "found"])

    return add_up


def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in batch.column("found"):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in unpack(found.as_py(), 4)],
                                             names=["id", "first", "second", "f"])


def known_words(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's codes, and code and number of its frequent words."""
    known = batch.column("known")[row].values
    return codes_of(batch, row), known.field("code").to_numpy(), known.field("id").to_numpy()


def known_pairs(buckets: int):
    """The same for pairs; the chunk deals its pairs again to see which ones were meant."""
    def known(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, first, second, _ = pair_up(codes_of(batch, row))
        ids = batch.column("ids")[row].values.to_numpy()
        order, begin = dealt(ids[first - 1], ids[second - 1], buckets)
        code, number = [], []
        for part in batch.column("known")[row].as_py():
            at, found = unpack(part["found"], 2)
            code.append(order[begin[part["bucket"]] + at] + 1)
            number.append(found)
        return codes, np.concatenate(code), np.concatenate(number)

    return known


def keep_known(known):
    """Chunks with codes for frequent phrases alone, in the same order, and their numbers."""
    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, code, number = known(batch, i)
                order = np.argsort(code)
                new = np.zeros(int(codes.max()) + 1, np.int32)
                new[code[order]] = np.arange(1, len(code) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("chunk").slice(i, 1), *squeezed(new[codes]),
                     pa.ListArray.from_arrays([0, len(code)], pa.array(number[order]))],
                    names=["chunk", "size", "codes", "ids"])

    return recode


def spelled(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """(id, lang, phrase, f) of frequent ``pairs`` of the phrases ``parts``, which overlap."""
    first = parts.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_head"))
    second = parts.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("_end"))
    return pairs.join(first, "first").join(second, "second").select(
        "id", "lang", F.concat_ws(" ", "_head", "_end").alias("phrase"), "f")


def frequent_phrases(docs: DataFrame, text: str, lang: str, longest: int,
                     least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, f, words) of all phrases found ``least`` times, and (lang, n), all words."""
    chunks = stored(word_chunks(docs, text, lang), "phrase-chunks")
    buckets = max(1, chunks.count())
    local = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("phrases", "counts")).alias("code", "_p")) \
        .select("chunk", "lang", (F.col("code") + 1).alias("code"), F.col("_p.phrases").alias("phrase"),
                F.col("_p.counts").alias("n"))
    sizes = local.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = stored(local.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).filter(F.col("f") >= least)
                     .withColumn("id", F.monotonically_increasing_id()), "phrase-counts")
    known = local.drop("n").join(counted.drop("f"), ["lang", "phrase"]).select(
        "chunk", F.struct("code", "id").alias("_known"))
    levels, read_known = [counted], known_words
    while len(levels) < longest:
        known = known.groupBy("chunk").agg(F.collect_list("_known").alias("known"))
        columns = [c for c in ("chunk", "size", "codes", "ids") if c in chunks.columns]
        chunks = stored(chunks.select(columns).join(known, "chunk")
                        .mapInArrow(keep_known(read_known), PHRASE_CHUNKS), "phrase-chunks")
        found = stored(chunks.mapInArrow(deal_pairs(buckets), "bucket long, chunk long, pairs binary")
                       .groupBy("bucket").applyInArrow(add_up_bucket(least), "bucket long, chunk long, found binary"),
                       "phrase-pairs")
        pairs = found.filter("chunk is null").select("found").mapInArrow(
            frequent_pairs, "id long, first long, second long, f long")
        levels.append(stored(spelled(pairs, levels[-1]), "phrases"))
        known = found.filter("chunk is not null").select("chunk", F.struct("bucket", "found").alias("_known"))
        read_known = known_pairs(buckets)
    out = [level.select("lang", "phrase", "f", F.lit(i + 1).alias("words")) for i, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, out), sizes


def exact(name: str):
    """A count as a decimal: products of counts may exceed a long."""
    return F.col(name).cast("decimal(19,0)")


def weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of each candidate's weakest cut into two parts; ties cut early."""
    word = F.split("phrase", " ", -1)
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("_k"))
    cuts = cuts.select("*", F.array_join(F.slice(word, F.lit(1), F.col("_k")), " ").alias("_left"),
                       F.array_join(F.slice(word, F.col("_k") + 1, F.col("words")), " ").alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)),
                         ["lang", side]).drop(side)
    score = F.expr(f"(cast(a as decimal(19,0)) * {SCALE}) div (cast(l as decimal(19,0)) + r)")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "words")
            .agg(F.min(F.struct("score", "_k", "l", "r")).alias("_cut"))
            .select("lang", "phrase", "a", "words", "_cut.l", "_cut.r", "_cut.score"))


def without_fragments(scored: DataFrame, share: int) -> DataFrame:
    """Drop phrases that stand inside a longer one at least ``share`` per cent of the time."""
    word = F.split("phrase", " ", -1)
    parts = scored.filter("words > 2").select("lang", "a", "words", word.alias("_w"), F.explode(
        F.sequence(F.lit(2), F.col("words") - 1)).alias("_size"))
    parts = parts.select("lang", "a", "_w", "_size", F.explode(
        F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)).alias("_from"))
    inside = parts.groupBy("lang", F.array_join(F.slice("_w", F.col("_from"), F.col("_size")), " ")
                           .alias("phrase")).agg(F.max("a").alias("_longer"))
    return scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (exact("_longer") * 100 < exact("a") * share)).drop("_longer")


def best_of_each(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each language, ranked; parts of a language are cut down first."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    short = scored.withColumn("_part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "_part").orderBy(*order))).filter(F.col("rank") <= top)
    return short.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top).drop("_part")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                 least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that bind most strongly, for each language.

    Words are what spaces and tabs part within pieces; ``.,;:!?`` and line ends part
    pieces, and no phrase crosses them.  A phrase found ``a`` times (``least`` or
    more) that parts found ``l`` and ``r`` times make up scores 2,000,000 a / (l + r),
    by its weakest cut.  Phrases that stand inside one longer phrase ``share`` per
    cent of the time or more are left out.  Returns lang, rank, phrase, a, l, r, n
    (all words of the language) and score.

    A null language is ``und``.  Null and empty texts have no words, repeated rows
    count each time, an empty table gives no rows, and other columns are ignored.
    """
    counts, sizes = frequent_phrases(docs, text, lang, longest, least)
    scored = stored(weakest_cuts(counts.filter("words > 1"), counts), "phrase-scores")
    return best_of_each(without_fragments(scored, share), top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
