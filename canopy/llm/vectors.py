"""Vectors in array columns: which are usable, as matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def width(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector; shorter ones count as filled up with zeros."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows, in the column's own number type."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    filled = np.zeros((len(column), width), values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def summed(rows: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum of ``add`` over all batches of ``rows``: an array of ``size`` numbers.

    Each task adds up its own batches and Spark the tasks, so the driver sees ``size`` rows.
    """
    if size == 0:
        return np.zeros(0)

    def run(batches):
        total = sum(add(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.ravel(total))], ["at", "value"])

    found = rows.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size, np.int64 if kind == "long" else float)
    for row in found:
        total[row["at"]] = row["value"]
    return total
