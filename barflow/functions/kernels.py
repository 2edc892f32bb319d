"""Explicit kernel feature maps as a savable Spark ML stage.

``KernelMap`` turns the raw feature columns into a vector of mapped features
with built-in array functions (no Python per row), so it runs inside the JVM
and is saved and loaded with the rest of a ``PipelineModel``:

* ``cosine``:   scale * cos(W x + b)      (random Fourier features)
* ``tanh``:     tanh(W x + b)             (kernel values against landmarks)
* ``monomial``: weight_i * prod_j x_j ** E_ij   (exact polynomial map)

``Mapping`` is the same map on blocks of rows, for fits.  ``KernelMachine`` is a stage with
the map and the linear decision on its features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("cosine", "tanh", "monomial")


class Mapping(NamedTuple):
    """A feature map on a block of rows; ``linear`` leaves the features as they are."""
    kind: str
    matrix: np.ndarray
    offsets: np.ndarray
    scale: float = 1.0

    @property
    def size(self) -> int:
        return len(self.offsets)

    def values(self, x: np.ndarray) -> np.ndarray:
        if self.kind == "monomial":
            powers = [np.ones_like(x), x, x ** 2, x ** 3]
            return np.column_stack([b * np.prod([powers[int(e)][:, j] for j, e in enumerate(row)], axis=0)
                                    for row, b in zip(self.matrix, self.offsets)])
        if self.kind == "linear":
            return x
        # Both functions are many times faster on single floats, and exact to seven digits there.
        angle = x @ self.matrix.T + self.offsets
        if self.kind == "tanh":
            return np.tanh(angle.astype(np.float32))
        angle -= 2 * np.pi * np.rint(angle / (2 * np.pi))
        return np.float32(self.scale) * np.cos(angle.astype(np.float32))


class KernelMap(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable,
                DefaultParamsWritable):
    kind = Param(Params._dummy(), "kind", "cosine, tanh or monomial",
                 typeConverter=TypeConverters.toString)
    matrix = Param(Params._dummy(), "matrix", "one row of weights (or exponents) per output",
                   typeConverter=TypeConverters.toListListFloat)
    offsets = Param(Params._dummy(), "offsets", "per-output offset (or weight for monomial)",
                    typeConverter=TypeConverters.toListFloat)
    scale = Param(Params._dummy(), "scale", "factor applied to every cosine output",
                  typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, kind="cosine", matrix=None,
                 offsets=None, scale=1.0):
        super().__init__()
        self._setDefault(kind="cosine", scale=1.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        kind = self.getOrDefault(self.kind)
        if kind not in KINDS:
            raise ValueError(f"unknown kernel map {kind!r}")
        rows = self.getOrDefault(self.matrix)
        offs = self.getOrDefault(self.offsets)
        scale = float(self.getOrDefault(self.scale))
        x = F.array(*[F.col(c).cast("double") for c in self.getInputCols()])
        spec = F.array(*[F.struct(F.array(*[F.lit(float(v)) for v in row]).alias("w"),
                                  F.lit(float(o)).alias("b")) for row, o in zip(rows, offs)])

        def dot(e):
            return F.aggregate(F.arrays_zip(e["w"].alias("w"), x.alias("x")), F.lit(0.0),
                               lambda acc, p: acc + p["w"] * p["x"])

        if kind == "cosine":
            out = F.transform(spec, lambda e: F.lit(scale) * F.cos(dot(e) + e["b"]))
        elif kind == "tanh":
            out = F.transform(spec, lambda e: F.tanh(dot(e) + e["b"]))
        else:
            out = F.transform(spec, lambda e: e["b"] * F.aggregate(
                F.arrays_zip(e["w"].alias("w"), x.alias("x")), F.lit(1.0),
                lambda acc, p: acc * F.pow(p["x"], p["w"])))
        return df.withColumn(self.getOutputCol(), array_to_vector(out))

    def mapping(self) -> Mapping:
        matrix, offsets = self.getOrDefault(self.matrix), self.getOrDefault(self.offsets)
        return Mapping(self.getOrDefault(self.kind), np.array(matrix), np.array(offsets),
                       float(self.getOrDefault(self.scale)))


class KernelMachine(KernelMap):
    """The linear decision on mapped features: a ``score``, and ``prediction`` 1.0 where it is positive."""
    weights = Param(Params._dummy(), "weights", "one weight per mapped feature",
                    typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "added to every score",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, kind="linear", matrix=None, offsets=None, scale=1.0,
                 weights=None, intercept=0.0):
        Transformer.__init__(self)
        self._setDefault(kind="linear", scale=1.0, intercept=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        mapping, weights = self.mapping(), np.array(self.getOrDefault(self.weights))
        intercept = float(self.getOrDefault(self.intercept))

        @F.pandas_udf("double")
        def score(x: pd.DataFrame) -> pd.Series:
            return pd.Series(mapping.values(x.to_numpy(float)) @ weights + intercept)

        inputs = F.struct(*[F.col(c).cast("double").alias(c) for c in self.getInputCols()])
        # NaN is above every number.
        positive = F.nanvl("score", F.lit(0.0)) > 0
        return df.withColumn("score", score(inputs)).withColumn(
            "prediction", F.when(positive, 1.0).otherwise(0.0))
