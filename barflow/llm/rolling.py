"""Rolling hashes over symbol sequences, in numpy.

Symbols (bytes or words) become 64-bit numbers; a prefix sum of
``symbol * BASE**i`` modulo 2**64 gives the Rabin-Karp hash of any range in
constant time.  ``runs`` describes *every* window of ``span`` symbols in few
rows: windows that share an anchor, the smallest ``gram``-symbol hash inside
them, follow each other and travel as one run.  A window's anchor depends on
its own content alone, so equal windows always meet under equal anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
# Symbols hashed at once: small enough for the CPU's caches, and below 2**POS_BITS.
CHUNK = 1 << 17
POS_BITS = 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(n: int, name: str) -> np.ndarray:
    """BASE**i, or its inverse's powers, for i up to at least ``n``."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        base = BASE if name == "up" else pow(BASE, -1, 1 << 64)
        known = np.full(max(n, CHUNK * 2), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[name] = np.cumprod(known)
    return known


def as_symbols(data: np.ndarray) -> np.ndarray:
    return BYTE_SYMBOLS[data] if data.dtype == np.uint8 else data


class Prefix:
    """Hashes of ranges of one sequence."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(n, "up")[:n], out=self.sums[1:])
        self.inverse = powers(n + 1, "down")

    def every(self, size: int) -> np.ndarray:
        """The hash of each range of ``size`` symbols, by start."""
        out = self.sums[size:] - self.sums[:-size]
        out *= self.inverse[:len(out)]
        return mix(out)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    out, have = values, 1
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[:len(out) - (width - have)], out[width - have:]) if width > have else out


class Runs(NamedTuple):
    """Runs of windows: sequence, first start in it, windows, anchor hash, content hash."""
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def runs(symbols: np.ndarray, bounds: np.ndarray, span: int, gram: int) -> Runs:
    """Every window of ``span`` symbols within the sequences that ``bounds`` delimits."""
    none = np.zeros(0, dtype=np.int64)
    if len(symbols) < span:
        return Runs(none, none, none, none, none)
    prefix = Prefix(symbols)
    grams = prefix.every(gram)
    keyed = grams >> np.uint64(POS_BITS) << np.uint64(POS_BITS)
    keyed |= np.arange(len(keyed), dtype=np.uint64)
    least = sliding_min(keyed, span - gram + 1)
    # Windows from the last span-1 starts of a sequence would cross its end.
    valid = np.zeros(len(least) + 2, dtype=np.int8)
    lo, hi = bounds[:-1], bounds[1:] - span + 1
    fits = hi > lo
    np.add.at(valid, lo[fits], 1)
    np.add.at(valid, hi[fits], -1)
    inside = np.cumsum(valid, dtype=np.int8)[:len(least)].astype(bool)
    change = np.empty(len(least), dtype=bool)
    change[0] = True
    np.not_equal(least[1:], least[:-1], out=change[1:])
    change[1:] |= inside[1:] != inside[:-1]
    change[np.minimum(lo[fits], len(least) - 1)] = True
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(least)))
    keep = inside[first]
    first, count = first[keep], count[keep]
    doc = np.searchsorted(bounds, first, side="right") - 1
    anchor = grams[(least[first] & np.uint64((1 << POS_BITS) - 1)).astype(np.int64)]
    content = prefix.ranges(first, first + count - 1 + span)
    return Runs(doc, first - bounds[doc], count, anchor.view(np.int64), content.view(np.int64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array and their bounds; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, span: int):
    """Cut sequences into (first, last, skip, begin, end) stretches of about CHUNK symbols.

    Whole sequences are taken together; a longer one is cut into stretches that
    overlap by ``span - 1`` symbols, so every window lies in exactly one.
    ``skip`` is where the stretch begins within its first sequence.
    """
    i, n = 0, len(bounds) - 1
    while i < n:
        if bounds[i + 1] - bounds[i] > CHUNK:
            at, end = int(bounds[i]), int(bounds[i + 1])
            while at == bounds[i] or end - at >= span:
                stop = min(end, at + CHUNK + span - 1)
                yield i, i + 1, at - int(bounds[i]), at, stop
                at += CHUNK
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + CHUNK, side="right")) - 1)
        yield i, j, 0, int(bounds[i]), int(bounds[j])
        i = j


def all_runs(symbols: np.ndarray, bounds: np.ndarray, span: int, gram: int) -> Runs:
    """``runs`` over any amount of symbols, a stretch at a time; bytes are looked up there."""
    found = []
    for i, j, skip, begin, end in chunks(bounds, span):
        inner = np.clip(bounds[i:j + 1] - begin, 0, end - begin)
        part = runs(as_symbols(symbols[begin:end]), inner, span, gram)
        found.append(part._replace(doc=part.doc + i, start=part.start + skip))
    return Runs(*[np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)]) \
        if found else Runs(*[np.zeros(0, np.int64)] * 5)


def every_range(symbols: np.ndarray, size: int) -> np.ndarray:
    """The hash of each range of ``size`` symbols of one sequence, by start."""
    if len(symbols) < size:
        return np.zeros(0, dtype=np.uint64)
    parts = [Prefix(as_symbols(symbols[at:at + CHUNK + size - 1])).every(size)
             for at in range(0, len(symbols) - size + 1, CHUNK)]
    return np.concatenate(parts)


SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of byte sequences: their starts, ends, and each sequence's first word.

    Words are runs of bytes other than space, tab, newline, vertical tab, form
    feed and carriage return; they never cross a sequence's end.
    """
    solid = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=solid[:-1])
    before = np.empty_like(solid)
    before[0] = False
    before[1:] = solid[:-1]
    before[bounds] = False
    start = np.flatnonzero(solid & ~before)
    after = solid.copy()
    after[bounds] = False
    end = np.flatnonzero(np.append(solid[:-1] & ~after[1:], False)) + 1
    return start, end, np.searchsorted(start, bounds)


def word_symbols(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK, side="right")))
        at = int(start[i])
        prefix = Prefix(as_symbols(data[at:int(end[j - 1])]))
        out[i:j] = prefix.ranges(start[i:j] - at, end[i:j] - at)
        i = j
    return out
