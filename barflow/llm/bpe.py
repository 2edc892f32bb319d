"""Byte-level BPE by cached pre-tokens.

Byte-level BPE never merges across pre-tokens, so a text's ids are the ids of
its pre-tokens, one after the other.  Most pre-tokens repeat; a worker encodes
each once and looks the rest up.  Texts with characters outside a fixed plain
range (where regex libraries could disagree on letter classes) and tokenizers
that work otherwise go through the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

# Letters and numbers among the plain characters below.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼½¾"
# A character that is not plain: its text is encoded whole.
NOT_PLAIN = re.compile("[^\t\n\r -~¡-ɏ‐-‧€]")
# The byte-level pre-tokenizer's split, restricted to plain characters.
PRE_TOKEN = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+"
    r"|\s+(?!\S)|\s+")
# The same split as a Java pattern, for counting pre-tokens in Spark.
PRE_TOKEN_JAVA = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Entries a worker keeps before it starts its cache afresh, and the longest it keeps.
CACHE_ENTRIES = 600_000
CACHE_CHARS = 64


def splits_plainly(definition: dict) -> bool:
    """Whether pre-tokens found by ``PRE_TOKEN`` encode independently of each other."""
    pre = definition.get("pre_tokenizer") or {}
    return (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and not definition.get("normalizer"))


class PieceCache(dict):
    """Pre-token -> ``value(ids)``; a miss is encoded and kept."""

    def __init__(self, encode: Callable, value: Callable, frequent: dict | None = None):
        super().__init__(frequent or {})
        self.frequent = frequent or {}
        self.encode = encode
        self.value = value

    def __missing__(self, piece: str):
        found = self.value(self.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = found
        return found


class CachedEncoder:
    """Encodes texts as lists of per-pre-token values.

    ``definition`` is the text of a tokenizer's JSON file; ``value`` turns the
    ids of one pre-token into what the caller adds up or joins.
    """

    def __init__(self, definition: str, value: Callable, frequent: dict | None = None):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.plain = splits_plainly(parsed)
        # Added tokens are matched before the split, so their strings bar the short way.
        self.added = [t["content"] for t in parsed.get("added_tokens", [])]
        self.value = value
        self.cache = PieceCache(self.tokenizer.encode, value, frequent)

    def pieces(self, text: str) -> list:
        if (self.plain and not NOT_PLAIN.search(text)
                and not any(a in text for a in self.added)):
            return list(map(self.cache.__getitem__, PRE_TOKEN.findall(text)))
        return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]


_encoders: dict = {}


def worker_encoder(key: str, make: Callable[[], CachedEncoder]) -> CachedEncoder:
    """The encoder of this worker process; tasks of the same run share its cache."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = make()
    return _encoders[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
