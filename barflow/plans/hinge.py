"""Support vector fits from sums, for many trials at once.

The hinge loss is rounded at its corner, and Newton steps minimise it while the
rounding narrows to nothing that matters.  A step needs sums over the training rows
only: the loss and its slope, and the curvature that sets the step's direction.  One
pass over the rows adds these up for all trials, so a search costs as many passes as
its slowest trial, and what returns to the driver does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.kernels import Mapping
from barflow.operators.features import FEATURES

# How widely the corner is rounded, one after the other.
WIDTHS = tuple(0.5 ** k for k in range(11))
# The share of the loss that a step must save to be followed by another at its width, and at the last width.
LEAST_SAVING, LAST_SAVING = 2e-3, 3e-5
STEPS_AT_WIDTH = 30
# Parts of a step whose loss is known after a pass: none, the whole, and others for steps that miss.
SHARES = np.array([0.0, 1.0, 0.5, 0.2, 0.05, 0.01])
# Rows that measure the curvature, evenly spread.  Loss and slope take every row.
CURVATURE_ROWS = 100_000
# Rows mapped at once: their features stay in a core's cache.
CHUNK_ROWS = 1024
# Directions that carry less than this share of the curvature count as none.
RANK_CUTOFF = 1e-13


@dataclass
class Fit:
    """One trial's way to its minimum; the last weight is the intercept."""
    mapping: Mapping
    penalty: float
    weights: np.ndarray = field(init=False)
    step: np.ndarray = field(init=False)
    width: int = 0
    steps: int = 0

    def __post_init__(self) -> None:
        self.weights = np.zeros(self.mapping.size + 1)
        self.step = np.zeros_like(self.weights)

    @property
    def done(self) -> bool:
        return self.width == len(WIDTHS)

    def advance(self, sums: np.ndarray) -> None:
        """Take the step, or the best part of it, and choose the next one."""
        size = len(self.weights)
        penalties = np.append(np.full(size - 1, self.penalty), 0.0)
        count, measured = sums[:2]
        losses, slope, curvature = np.split(sums[2:], [len(SHARES), len(SHARES) + size])
        tried = self.weights + SHARES[:, None] * self.step
        losses = losses / count + 0.5 * (penalties * tried ** 2).sum(axis=1)
        best = int(np.argmin(losses)) if losses[1] > losses[0] else 1
        saved = losses[0] - losses[best]
        self.weights = tried[best]
        least = LAST_SAVING if self.width == len(WIDTHS) - 1 else LEAST_SAVING
        if self.step.any() and (saved < least * losses[0] or self.steps >= STEPS_AT_WIDTH):
            self.width, self.steps = self.width + 1, 0
            self.step = np.zeros(size)
        elif best != 1:
            # The slope is known after the whole step only.
            self.step = np.zeros(size)
        else:
            self.steps += 1
            self.step = newton_step(curvature.reshape(size, size) / measured + np.diag(penalties),
                                    slope / count + penalties * self.weights)
            if not self.step.any():
                self.width = len(WIDTHS)


def newton_step(curvature: np.ndarray, slope: np.ndarray) -> np.ndarray:
    unit = 1.0 / np.sqrt(np.maximum(np.diag(curvature), 1e-300))
    values, vectors = np.linalg.eigh(curvature * unit * unit[:, None])
    kept = values > values[-1] * RANK_CUTOFF
    vectors = vectors[:, kept]
    return -unit * (vectors @ ((vectors.T @ (slope * unit)) / values[kept]))


def sums_of(fit: Fit, x: np.ndarray, side: np.ndarray, every: int) -> np.ndarray:
    """Of some rows: their number, the rows measured for curvature, the rounded loss after
    each share of the step, and slope and curvature after the whole step."""
    z = np.ones((len(x), len(fit.weights)))
    z[:, :-1] = fit.mapping.values(x)
    short, gain = 1.0 - side * (z @ fit.weights), side * (z @ fit.step)
    width = WIDTHS[fit.width]
    after = short[:, None] - gain[:, None] * (SHARES if fit.step.any() else SHARES[:2])
    rounded = np.sqrt(after * after + width * width)
    losses = np.resize((after + rounded).sum(axis=0) / 2, len(SHARES))
    slope = (side * (1.0 + after[:, 1] / rounded[:, 1]) / -2) @ z
    some = z[::every]
    bend = width ** 2 / (2 * rounded[::every, 1] ** 3)
    return np.concatenate([[len(x), len(some)], losses, slope, ((some * bend[:, None]).T @ some).ravel()])


def minimise(train: DataFrame, n_train: int, mappings: Sequence[Mapping],
             penalties: Sequence[float]) -> list[np.ndarray]:
    """Weights and intercept that minimise mean hinge loss + penalty / 2 * |weights|^2, per trial."""
    fits = [Fit(m, p) for m, p in zip(mappings, penalties, strict=True)]
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, 8)
    rows = train.select(*FEATURES, "label").coalesce(tasks)
    every = max(1, n_train // CURVATURE_ROWS)

    def one_pass(open_fits: dict[int, Fit]) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in FEATURES]).astype(float)
                side = np.where(batch.column("label").to_numpy(zero_copy_only=False) == 1.0, 1.0, -1.0)
                for at in range(0, len(x), CHUNK_ROWS):
                    part = slice(at, at + CHUNK_ROWS)
                    for k, fit in open_fits.items():
                        found = sums_of(fit, x[part], side[part], every)
                        totals[k] = totals[k] + found if k in totals else found
            if totals:
                yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                                  pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                                 names=["fit", "sums"])

        return rows.mapInArrow(add_up, "fit int, sums array<double>")

    while open_fits := {k: f for k, f in enumerate(fits) if not f.done}:
        parts = one_pass(open_fits).toArrow()
        if not parts.num_rows:
            break
        which, sums = parts["fit"].to_numpy(), parts["sums"].combine_chunks()
        for k, fit in open_fits.items():
            fit.advance(sum(sums[int(i)].values.to_numpy() for i in np.flatnonzero(which == k)))
    return [f.weights for f in fits]
