"""Whitening of embeddings: leading components, uncorrelated and of unit variance.

Components are fitted on fixed-point copies of the vectors, each distinct one once, so
that counts and deviations are exact and copies don't pull a component towards them.
Each task reduces its centred rows to a small triangular matrix, and these are reduced
further among themselves; the covariance matrix, which would square all errors, is
never formed.  The last triangle has the singular values and directions of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import bidiagonal, common, vectors
from canopy.sources.tables import read_table

#: Steps per unit of a fixed-point component.
STEPS = 256
COMPONENTS = 4
#: Components with less than this share of the largest variance are rounding, not data.
_LEAST_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors whose components add up to ``sums``."""

    n: int
    sums: np.ndarray  # exact integers
    directions: np.ndarray  # unit columns, the largest variance first
    variances: np.ndarray
    explained: np.ndarray  # share of each component in the variance of all
    identity_error: float  # how far the whitened fit vectors' covariance is from the identity

    def apply(self, fixed: np.ndarray) -> np.ndarray:
        return (fixed - self.sums / self.n) @ self.directions / np.sqrt(self.variances)

    def deviations(self, fixed: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n^2, exactly; None beyond 64 bits."""
        largest = self.n * int(np.abs(fixed).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if largest**2 * max(len(self.sums), 1) < 1 << 63:
            return np.square(self.n * fixed - self.sums).sum(axis=1).tolist()
        exact = [sum((self.n * int(x) - int(s)) ** 2 for x, s in zip(row, self.sums)) for row in fixed]
        return [d if d < 1 << 63 else None for d in exact]


def fixed_point(vector: str | Column, width: int) -> Column:
    """``vector`` in whole steps, rounded down, filled up with zeros to ``width`` components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def _triangle(rows: DataFrame, center: np.ndarray) -> np.ndarray:
    """R of a QR decomposition of all centred rows."""
    width = len(center)

    def reduce(batches):
        r = np.zeros((0, width))
        for batch in batches:
            x = vectors.matrix(batch.column(0), width) - center
            r = np.linalg.qr(np.vstack([r, x]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([r.tobytes()])], ["part", "r"])

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, width))
        for data in found["r"]:
            r = np.linalg.qr(np.vstack([r, np.frombuffer(data).reshape(-1, width)]), mode="r")
        return pd.DataFrame({"part": [found["part"].min()], "r": [r.tobytes()]})

    parts = rows.mapInArrow(reduce, "part long, r binary")
    for groups in (64, 1):
        parts = parts.groupBy(F.pmod("part", F.lit(groups))).applyInPandas(merge, "part long, r binary")
    last = parts.first()
    r = np.zeros((width, width))
    if last is not None:
        found = np.frombuffer(last["r"]).reshape(-1, width)
        r[: len(found)] = found
    return r


def fit(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors.  There are fewer ``components`` if the vectors vary in fewer directions."""
    usable = embeddings.where(vectors.is_finite(column))
    width = vectors.width(usable, column)
    distinct = common.written(usable.select(fixed_point(column, width).alias("fixed")).distinct(), "fixed-point")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(vectors.matrix(batch.column(0), width).sum(axis=0), batch.num_rows)

    *sums, n = vectors.summed(distinct, count, width + 1, "long").tolist()
    sums = np.array(sums, np.int64)
    if n == 0:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    squares, directions, every = bidiagonal.leading(_triangle(distinct, sums / n), components)
    used = squares > _LEAST_VARIANCE * squares.max(initial=0)
    squares, directions = squares[used], directions[:, used]
    fitted = Whitening(n, sums, directions, squares / n, squares / max(every.sum(), 1e-300), 0.0)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = fitted.apply(vectors.matrix(batch.column(0), width))
        return np.vstack([white.T @ white, white.sum(axis=0)])

    size = len(squares)
    found = vectors.summed(distinct, products, size * (size + 1)).reshape(size + 1, size) / n
    error = np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max(initial=0)
    return Whitening(n, sums, directions, squares / n, fitted.explained, float(error))


def whiten(embeddings: DataFrame, fitted: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1), deviation and whitened.

    Vectors that are null or hold a null, NaN or infinite component give no rows;
    nor does any vector if all are equal.  Rows that repeat an id each give theirs.
    """
    size, width = len(fitted.variances), len(fitted.sums)

    def apply(batches):
        for batch in batches:
            fixed = vectors.matrix(batch.column(1), width)
            white = fitted.apply(fixed)
            rows = np.repeat(np.arange(len(fixed)), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(fixed))),
                    pa.array(fitted.deviations(fixed), pa.int64()).take(pa.array(rows)),
                    pa.array(white.ravel()),
                ],
                ["vec_id", "component", "deviation", "whitened"],
            )

    usable = embeddings.where(vectors.is_finite(column))
    if size == 0:
        usable = usable.limit(0)
    rows = usable.select(F.col(id_column).cast("long"), fixed_point(column, width))
    return rows.mapInArrow(apply, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in their four leading components, with what the fit says about each."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    fitted = fit(embeddings)
    explained = F.element_at(F.array(*map(F.lit, fitted.explained.tolist() or [0.0])), F.col("component"))
    return whiten(embeddings, fitted).select(
        "vec_id",
        "component",
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
