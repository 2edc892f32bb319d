"""Cut out word sequences that already occurred, by counting rolling hashes.

Every window of ``span`` consecutive words has a Rabin-Karp hash.  Windows
that follow each other under a shared anchor travel as one run (see
``rolling``), in the order of their first occurrence: a run equal to the one
before it is a repeat as a whole.  Where an anchor occurs with different words
around it, Spark counts the windows' hashes one by one.  Repeated windows are
merged into maximal intervals, and those words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm import repeats, rolling
from barflow.llm.scratch import stored

# Words of an anchor.
GRAM = 8
ORDER = ["_anchor", "_content", "_k", "_v", "_run"]


def word_runs(span: int, gram: int):
    def find(data: np.ndarray, bounds: np.ndarray) -> rolling.Runs:
        start, end, first = rolling.words(data, bounds)
        return rolling.all_runs(rolling.word_symbols(data, start, end), first, span, gram)
    return find


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat the one before, and first runs under a shared anchor.

    Rows come in ``ORDER``.  Runs at the ends of a batch count as undecided.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        same = (content[1:] == content[:-1]) & (anchor[1:] == anchor[:-1])
        run = batch.column("_run").to_numpy()
        version = batch.column("_v").to_numpy()
        keys = batch.column("_k")
        other = np.ones(len(same), dtype=bool)
        at = np.flatnonzero(same & (run[1:] == run[:-1]) & (version[1:] == version[:-1]))
        for i in at:  # a repeated row of the table is no earlier occurrence
            other[i] = keys[int(i)].as_py() != keys[int(i) + 1].as_py()
        later = np.append(False, same & other)
        head = np.flatnonzero(np.append(True, ~same))
        shared = anchor[head][1:] == anchor[head][:-1]
        todo = np.zeros(len(anchor), dtype=bool)
        todo[head] = np.append(shared, True) | np.append(True, shared)
        keep = np.flatnonzero(later | todo)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c).take(pa.array(keep)) for c in ("_k", "_v", "_run")],
             pa.array(later[keep]), pa.array(todo[keep])],
            names=["_k", "_v", "_run", "_later", "_todo"])


def later_runs(docs: DataFrame, key: str, text: str, span: int, gram: int) -> DataFrame:
    """(_k, _v, _run) of all windows whose words also start earlier."""
    kind = repeats.key_type(docs, key)
    runs = repeats.describe(docs, key, text, word_runs(span, gram))
    first = stored(runs.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(
        compare_runs, f"_k {kind}, _v long, _run long, _later boolean, _todo boolean"), "word-runs")

    def hashes(data: bytes) -> np.ndarray:
        data = np.frombuffer(data, np.uint8)
        start, end, _ = rolling.words(data, np.array([0, len(data)]))
        return rolling.every_range(rolling.word_symbols(data, start, end), span)

    windows = stored(repeats.undecided_windows(docs, key, text, first.filter("_todo"), hashes),
                     "word-windows")
    place = F.struct("_k", "_v", "_run")
    counted = (windows.groupBy("_content").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min(place).alias("_first"))
               .filter("_n > 1"))
    again = windows.join(counted, "_content").filter(place != F.col("_first"))
    return (first.filter("_later").select("_k", "_v", "_run")
            .unionByName(again.select("_k", "_v", "_run")))


def cut_later_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = 20,
                      gram: int = GRAM) -> DataFrame:
    """Remove every word under a ``span``-word window that also starts earlier.

    Earlier is a smaller key, or the same document further ahead; a null key
    comes first.  Windows are judged on the input.  Words are runs of anything
    but ASCII white space.  Returns ``key``, n_words, n_removed and ``kept``,
    the remaining words joined by one space.  A null text has no words; rows
    repeated with key and text count as one place, so neither is removed for
    the other; other columns of ``docs`` are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for data, runs in repeats.unsqueezed(batch):
                words = data.split()
                keep = np.ones(len(words), dtype=bool)
                for a, b in zip(*repeats.covered(runs, span)):
                    keep[a:b] = False
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_k"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=[key, "n_words", "n_removed", "kept"])

    found = later_runs(docs, key, text, span, gram)
    return repeats.with_runs(docs, key, text, found, "left").mapInArrow(
        cut, f"`{key}` {repeats.key_type(docs, key)}, n_words long, n_removed long, kept string")
