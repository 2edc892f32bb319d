"""Find personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers have patterns.  Words
don't, but the corpus shows which of them disclose such a value: a word carries
information about a value if it stands near it much more often than chance has
it.  The measure is pointwise mutual information as a share of all the
information there is about the value,

    log(N * n(word, value) / (n(word) * n(value))) / log(N / n(value)),

with ``n`` counting documents of ``N``.  It is 1 for a word that never occurs
without the value.  Words above one threshold are to be generalised, above a
higher one removed, wherever they occur.

Copies of a text would make every rare word in it look telling.  So a value
counts only if it stands in contexts that differ: each context is summed up by a
few smallest hashes of its word triples, which copies share, edited ones too.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from barflow.llm.scratch import stored

KINDS = ("email", "ip", "card", "phone")
# Kinds of words: generalised, and removed.
TELLING = ("hint", "reveal")

EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"\w{3,}")

# Words on either side of a value that may disclose it.
NEAR = 12
# Different contexts a value needs, and the least share of its documents that they make up.
CONTEXTS = 3
CONTEXT_SHARE = 0.5
SKETCH = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint64)
# Positions of the filter that tells workers which words to look up: 4 MB, whatever the corpus.
FILTER_BITS = 1 << 25
# Distinct words that a worker keeps.
CACHE_WORDS = 1 << 19
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField(
    "start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
WORDS = T.ArrayType(T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("start", T.IntegerType())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each stretch of text is looked at once, however long."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(EMAIL_NAME))
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find("@", free)


def passes_luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2], sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value with a pattern, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or "0") < 256
                     for p in (part.lstrip("0") for part in m[0].split(".")))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            number = NOT_DIGIT.sub("", m[0])
            if least <= len(number) <= most and (kind == "phone" or passes_luhn(number)):
                found.append((kind, *m.span()))
    return found


def free_words(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[str], list[int]]:
    """The lower-case words outside of ``spans``, and their starts."""
    taken = sorted((a, b) for _, a, b in spans)
    words, starts = [], []
    i, until = 0, 0
    for m in WORD.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            until = max(until, taken[i][1])
            i += 1
        if m.start() >= until:
            words.append(m[0].lower())
            starts.append(m.start())
    return words, starts


def context_sketch(words: list[str]) -> list[int]:
    """One smallest hash of the words' triples for each factor of SKETCH."""
    triples = [zlib.crc32(" ".join(t).encode()) for t in zip(words, words[1:], words[2:])] or [0]
    mixed = np.array(triples, np.uint64)[:, None] * SKETCH & np.uint64(0xFFFFFFFF)
    return mixed.min(axis=0).astype(np.int64).tolist()


def mentions(docs: DataFrame, text: str) -> DataFrame:
    """(value, words, sketch, first): each document's personal data, once, with the words near it.

    ``first`` marks one row of each document.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column(0).to_pylist():
                spans = personal_data(body)
                if not spans:
                    continue
                words, starts = free_words(body, spans)
                seen = set()
                for kind, a, b in spans:
                    value = body[a:b].lower() if kind == "email" else NOT_DIGIT.sub(".", body[a:b])
                    if (kind, value) not in seen:
                        seen.add((kind, value))
                        near = words[max(0, bisect_left(starts, a) - NEAR):bisect_right(starts, b) + NEAR]
                        rows.append((f"{kind} {value}", sorted(set(near)), context_sketch(near), len(seen) == 1))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.bool_()))],
                    names=["value", "words", "sketch", "first"])

    return docs.select(F.coalesce(F.col(text), F.lit("")).alias("_t")).mapInArrow(
        find, "value string, words array<string>, sketch array<long>, first boolean")


def word_filter(words: DataFrame) -> np.ndarray:
    """A bit for the hash of every word in column ``word``; its size doesn't depend on them."""
    at = F.crc32(F.col("word").cast("binary")) % FILTER_BITS + 1
    parts = (words.select(at.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        begin = (part.part - 1) * len(part.bits)
        out[begin:begin + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return out


class Listed(dict):
    """Word, in any case -> whether a filter may hold its lower-case form, remembered."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        if len(self) >= CACHE_WORDS:
            self.clear()
        at = zlib.crc32(word.lower().encode()) % FILTER_BITS
        found = self[word] = bool(self.bits[at >> 3] >> (at & 7) & 1)
        return found


def document_counts(docs: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """(word, n_word): how many documents hold each of ``words``."""
    bits = word_filter(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, total = Listed(bits), Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()),
                                              pa.array(list(total.values()), pa.int64())], names=["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for body in batch.column(0).to_pylist():
                spans = personal_data(body)
                words = free_words(body, spans)[0] if spans else WORD.findall(body)
                total.update({w.lower() for w in filter(listed.__getitem__, set(words))})
                if len(total) >= CACHE_WORDS:
                    yield rows()
        yield rows()

    if not bits.any():
        return words.select("word", F.lit(0).cast("long").alias("n_word"))
    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_t")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))
    return counted.join(words, "word", "left_semi")


def telling_words(docs: DataFrame, text: str = "text", generalise: float = 0.7,
                  remove: float = 0.9) -> DataFrame:
    """(word, disclosure, kind): words that disclose a value, by their strongest case.

    ``kind`` is ``reveal`` from ``remove`` on, else ``hint``.
    """
    found = stored(mentions(docs, text), "mentions")
    contexts = sum(F.approx_count_distinct(F.col("sketch")[i]) for i in range(len(SKETCH))) / len(SKETCH)
    values = (found.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"), contexts.alias("_contexts"))
              .filter((F.col("_contexts") >= CONTEXTS)
                      & (F.col("_contexts") >= F.col("n_value") * CONTEXT_SHARE)).drop("_contexts"))
    pairs = stored(found.join(values, "value").select("value", "n_value", F.explode("words").alias("word"))
                   .groupBy("value", "n_value", "word").agg(F.count(F.lit(1)).alias("n_both"))
                   .filter(F.col("n_both") >= CONTEXTS), "word-values")
    total = F.lit(float(docs.count()))

    def share(n_word):
        return (F.log(total * F.col("n_both") / (n_word * F.col("n_value")))
                / F.log(total / F.col("n_value")))

    # Documents that hold a word near their first value are a part of all that hold it.  Where
    # even they are too many for the word to disclose anything, the rest needn't be counted.
    least = (found.filter("first").select(F.explode("words").alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("_least")))
    pairs = stored(pairs.filter(F.col("n_value") < total).join(least, "word", "left")
                   .filter(share(F.greatest("_least", "n_both")) >= generalise - 1e-9).drop("_least"),
                   "possible-word-values")
    counts = document_counts(docs, text, pairs.select("word").distinct())
    return (pairs.join(counts, "word")
            .groupBy("word").agg(F.max(share(F.col("n_word"))).alias("disclosure"))
            .filter(F.col("disclosure") >= generalise)
            .withColumn("kind", F.when(F.col("disclosure") >= remove, TELLING[1]).otherwise(TELLING[0])))


def private_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise: float = 0.7,
                  remove: float = 0.9, carry: tuple[str, ...] = ()) -> DataFrame:
    """Where each document holds personal data or words that disclose some.

    Returns ``key``, ``spans`` (kind, start, end in characters; by kind as in KINDS
    and TELLING, then start) and the columns named in ``carry``.  Spans of one kind
    never overlap.  Null and empty texts have none; repeated rows are judged alike
    and both stay, null keys too; an empty table gives an empty result.
    ``redacted`` applies the spans to a text.
    """
    told = stored(telling_words(docs, text, generalise, remove), "telling-words")
    bits = word_filter(told)
    some = bool(bits.any())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = Listed(bits)
        for batch in batches:
            spans, words = [], []
            for body in batch.column(0).to_pylist():
                base = personal_data(body)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in base])
                held = zip(*free_words(body, base)) if some else ()
                words.append([{"word": w, "start": at} for w, at in held if listed[w]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:],
                 pa.array(spans, to_arrow_type(SPANS)), pa.array(words, to_arrow_type(WORDS))],
                names=["_k", "_c", "spans", "_words"])

    source = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_t"), F.col(key).alias("_k"),
                         (F.struct(*carry) if carry else F.lit(0)).alias("_c"))
    found = source.mapInArrow(find, T.StructType([
        *source.schema.fields[1:], T.StructField("spans", SPANS), T.StructField("_words", WORDS)]))
    # Rows get their number where they are written, so that both readers see the same.
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "private-spans")
    words = (found.select("_row", F.inline("_words")).join(told, "word")
             .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
                 "kind", "start", (F.col("start") + F.length("word")).alias("end")))).alias("_told")))
    spans = F.concat("spans", F.coalesce("_told", F.array().cast(SPANS)))
    return found.join(words, "_row", "left").select(
        F.col("_k").alias(key), spans.alias("spans"), *[F.col(f"_c.{c}").alias(c) for c in carry])


def general_term(word: str) -> str:
    return "[NUMBER]" if word.isdigit() else "[WORD]" if word.isalpha() else "[CODE]"


@F.pandas_udf(T.StringType())
def redacted(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without their private spans: values and hints become general terms, reveals go."""
    def mend(body: str | None, found) -> str | None:
        if body is None or found is None or not len(found):
            return body
        out, at = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
            if start >= at:
                out += [body[at:start], general_term(body[start:end]) if kind == TELLING[0]
                        else "" if kind == TELLING[1] else f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*out, body[at:]])

    return pd.Series([mend(*row) for row in zip(text, spans)], dtype=object)
