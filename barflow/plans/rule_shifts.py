"""Do entry rules pick better moments to buy than chance does?

A rule's signals on a series are compared with the same signals moved on by every
number of bars, past the end to the start.  That keeps how signals cluster and breaks
only their tie to prices.  The rule's p-value is the share of shifts that do as well.

All n shifts together are a circular correlation of signals and outcomes, found with
Fourier transforms in n log n steps.  A series of up to ``PART`` bars is one task's
work.  A longer one is laid out as a grid of rows and columns, whose transform is that
of the columns, a rotation, and that of the rows.  Tasks hold strips of the grid and
exchange blocks of it, so none ever holds the series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.operators.indicators import with_cross_signal, with_indicators
from barflow.operators.series import sma_from_prepared
from barflow.session import cut_lineage

KEYS = ("rule", *SERIES)
HORIZON = 5
# Bars of a series that one task takes whole, and cells of a grid in one strip.
PART = 1 << 20
# Mean outcomes that differ by no more count as equal.
EQUAL = 1e-12
# Binary logarithms of a grid's rows, columns and strips.
GRID = ("_rows", "_cols", "_strips")
TEST = (*KEYS, "n", "signals", "signal_return", *GRID)
BLOCKS = ("rule string, symbol string, timeframe string, n long, signals long, signal_return double, "
          "_rows int, _cols int, _strips int, _strip long, _from long, _cells binary")
REACHED = "rule string, symbol string, timeframe string, reached long"


def rule_outcomes(prepared: DataFrame, rsi_threshold: float = 30.0, horizon: int = HORIZON) -> DataFrame:
    """Per rule, every bar's outcome ``horizon`` bars later and whether the rule fires on it.

    ``prepared`` are bars with RSI; ``at`` counts a rule's bars from 0.  The last
    ``horizon`` bars of a series have no outcome and are left out.
    """
    def outcomes(bars: DataFrame, **rules) -> DataFrame:
        lead = F.col(f"lead_{horizon}")
        fired = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), fires.alias("fires"))
                                   for rule, fires in rules.items()]))
        return bars.filter(lead.isNotNull()).select(
            fired, *SERIES, (F.col("seq") - 1).alias("at"), (lead / F.col("close") - 1).alias("outcome"))

    crossing = with_cross_signal(with_indicators(sma_from_prepared(prepared), leads=(horizon,), keep_block=True))
    return outcomes(with_indicators(prepared, leads=(horizon,)), bullish_bar=F.col("close") > F.col("open"),
                    rsi_oversold=F.col("rsi") < rsi_threshold).unionByName(
        outcomes(crossing, sma_cross=F.col("cross")))


def reaching(sums: np.ndarray, signals: int, signal_return: float) -> int:
    """How many shifts, given their summed outcomes, do as well as the signals themselves."""
    return int((sums / signals >= signal_return - EQUAL).sum())


def shift_whole(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
    """All shifts of a series that fits a task."""
    n, signals, signal_return = int(key[3]), int(key[4]), float(key[5])
    fires, outcome = np.zeros(n), np.zeros(n)
    fires[bars["at"]], outcome[bars["at"]] = bars["fires"], bars["outcome"]
    sums = np.fft.irfft(np.conj(np.fft.rfft(fires)) * np.fft.rfft(outcome), n)
    return pd.DataFrame([(*key[:3], reaching(sums, signals, signal_return))], columns=[*KEYS, "reached"])


def rotation(rows: np.ndarray, cols: np.ndarray, bits: int) -> np.ndarray:
    """The factors between the transforms of a grid's columns and rows."""
    return np.exp(-2j * np.pi * (np.outer(rows, cols) / (1 << bits)))


def strip(number: int, width: int) -> np.ndarray:
    return np.arange(number * width, (number + 1) * width)


def sent(key: tuple, blocks: list[np.ndarray]) -> Iterator[tuple]:
    """Records that bring block i of this task's strip to strip i of the other direction."""
    return ((*key[:-1], i, key[-1], np.ascontiguousarray(block).tobytes()) for i, block in enumerate(blocks))


def received(blocks: pd.DataFrame, shape: tuple, axis: int) -> np.ndarray:
    """A strip put together from the blocks sent to it."""
    cells = blocks.sort_values("_from")["_cells"]
    return np.concatenate([np.frombuffer(b, np.complex128).reshape(shape) for b in cells], axis=axis)


def block_frame(records: Iterator[tuple]) -> pd.DataFrame:
    return pd.DataFrame(records, columns=[*TEST, "_strip", "_from", "_cells"])


def transform_columns(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    rows, cols, strips, number = map(int, key[-4:])
    width = 1 << cols - strips
    place = cells["_cell"].to_numpy()
    at = place >> cols, (place & (1 << cols) - 1) - number * width
    grid = np.zeros((2, 1 << rows, width))
    grid[0][at], grid[1][at] = cells["fires"], cells["outcome"]
    grid = np.fft.fft(grid, axis=1) * rotation(np.arange(1 << rows), strip(number, width), rows + cols)
    return block_frame(sent(key, np.split(grid, 1 << strips, axis=1)))


def correlate_rows(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    rows, cols, strips, number = map(int, key[-4:])
    height = 1 << rows - strips
    fires, outcome = np.fft.fft(received(blocks, (2, height, 1 << cols - strips), 2), axis=2)
    back = np.fft.ifft(np.conj(fires) * outcome, axis=1) * np.conj(
        rotation(strip(number, height), np.arange(1 << cols), rows + cols))
    return block_frame(sent(key, np.split(back, 1 << strips, axis=1)))


def count_shifts(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    rows, cols, strips, number = map(int, key[-4:])
    width = 1 << cols - strips
    sums = np.fft.ifft(received(blocks, (1 << rows - strips, width), 0), axis=0).real
    shift = (np.arange(1 << rows)[:, None] << cols) + strip(number, width)
    return pd.DataFrame([(*key[:3], reaching(sums[shift < int(key[3])], int(key[4]), float(key[5])))],
                        columns=[*KEYS, "reached"])


def shift_long(bars: DataFrame) -> DataFrame:
    """All shifts of series that are spread over tasks.

    Outcomes stand in the grid twice, one after the other, so no shift runs past their end.
    """
    twice = F.inline(F.array(F.struct(F.col("at").alias("_cell"), F.col("fires")),
                             F.struct((F.col("at") + F.col("n")).alias("_cell"), F.lit(False).alias("fires"))))
    cells = bars.select(*TEST, "outcome", twice).withColumn(
        "_strip", F.expr("shiftright(_cell & (shiftleft(1L, _cols) - 1), _cols - _strips)"))
    strips = [*TEST, "_strip"]
    return (cells.groupBy(strips).applyInPandas(transform_columns, BLOCKS)
            .groupBy(strips).applyInPandas(correlate_rows, BLOCKS)
            .groupBy(strips).applyInPandas(count_shifts, REACHED)
            .groupBy(*KEYS).agg(F.sum("reached").alias("reached")))


def entry_rule_test(prepared: DataFrame, part: int = PART) -> DataFrame:
    """Per rule and series with signals: their mean outcome, that of all bars, and the p-value.

    ``part`` is a power of two.
    """
    bars = cut_lineage(rule_outcomes(prepared))
    bits = F.length(F.bin(2 * F.col("n")))
    tests = cut_lineage(
        bars.groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.count_if("fires").alias("signals"),
            F.avg(F.when(F.col("fires"), F.col("outcome"))).alias("signal_return"),
            F.avg("outcome").alias("mean_return")).filter("signals > 0")
        .withColumn("_rows", F.floor(bits / 2).cast("int")).withColumn("_cols", bits - F.col("_rows"))
        .withColumn("_strips", F.least("_rows", F.greatest(F.lit(0), bits - (part.bit_length() - 1)))))
    long = F.col("n") > part
    known = tests.drop("mean_return")
    reached = (bars.join(known.filter(~long), list(KEYS)).groupBy(*TEST).applyInPandas(shift_whole, REACHED)
               .unionByName(shift_long(bars.join(known.filter(long), list(KEYS)))))
    return tests.join(reached, list(KEYS)).select(
        *KEYS, "n", "signals", "signal_return", "mean_return", (F.col("reached") / F.col("n")).alias("p_value"))
