"""Feature selection, assembly and PCA.

PCA follows the classic recipe: components are eigenvectors of the sample
covariance of the (unscaled) features, but rows are projected **without
subtracting the mean**.  Spark's ``PCA`` does exactly that: the covariance is
aggregated across executors (a d x d partial per task) and only the d x d
matrix is decomposed on the driver, so the fit scales with rows while its
driver-side cost depends only on the feature count.

A component's sign is arbitrary, and a flipped sign can change a tree's bins
and tie-breaks, so every component is signed to make its largest-magnitude
loading positive (lowest position on ties) with an ``ElementwiseProduct``.
One fit at the widest width serves every narrower width: the first k
components of a wide fit are the k-component fit, taken with a ``VectorSlicer``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.feature import PCA, ElementwiseProduct, PCAModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.distribution import added_up

ID_COLUMNS = ("obs_id", "row_id", "batch", "line_no", "received_at")


def select_features(
    columns: Iterable[str], exclude: Sequence[str] = ("label",), exclude_containing: str | None = None,
) -> list[str]:
    """Feature columns in schema order: every column except ``exclude`` (exact
    names), names containing ``exclude_containing``, and row identifiers."""
    out = []
    for c in columns:
        if c in exclude or c in ID_COLUMNS:
            continue
        if exclude_containing and exclude_containing in c:
            continue
        out.append(c)
    return out


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs the feature columns into one vector, in column order.  Invalid
    (NaN / null) values raise, as the model expects clean numeric rows."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


@dataclass
class PcaBasis:
    """A fitted PCA with fixed component signs."""

    model: PCAModel
    signs: np.ndarray          # +1 / -1 per component
    loadings: np.ndarray       # d x k, signed, unit columns
    explained: np.ndarray      # eigenvalue share of each of the k components
    input_col: str

    @property
    def k(self) -> int:
        return self.loadings.shape[1]

    def stages(self, widths: Sequence[int], prefix: str = "pca") -> list[Transformer]:
        """Transformers that add one projection column ``<prefix><k>`` per width."""
        raw, signed = f"_{prefix}_raw", f"_{prefix}_signed"
        model = self.model.copy().setInputCol(self.input_col).setOutputCol(raw)
        flip = ElementwiseProduct(scalingVec=Vectors.dense(self.signs.tolist()), inputCol=raw, outputCol=signed)
        out: list[Transformer] = [model, flip]
        for k in widths:
            if k > self.k:
                raise ValueError(f"width {k} exceeds the fitted {self.k} components")
            out.append(VectorSlicer(inputCol=signed, outputCol=f"{prefix}{k}", indices=list(range(k))))
        return out


def basis_of(model: PCAModel, input_col: str = "features") -> PcaBasis:
    """A fitted Spark ``PCAModel`` with each component signed so that its
    largest-magnitude loading is positive (first position on ties)."""
    pc = model.pc.toArray()  # d x k
    idx = np.argmax(np.abs(pc), axis=0)
    signs = np.where(pc[idx, np.arange(pc.shape[1])] < 0, -1.0, 1.0)
    return PcaBasis(model=model, signs=signs, loadings=pc * signs, explained=model.explainedVariance.toArray(),
                    input_col=input_col)


def fit_pca(df: DataFrame, k: int, input_col: str = "features") -> PcaBasis:
    """Fit the top-``k`` principal components of ``input_col`` (uncentred projection)."""
    return basis_of(PCA(k=k, inputCol=input_col, outputCol="_pca_raw").fit(df), input_col)


@dataclass
class Moments:
    """Row count, sums and products of columns, which add up over groups of rows.

    They are taken from a fixed ``origin`` near the data, since products of large
    numbers would hide a small variance."""

    origin: np.ndarray
    total: np.ndarray  # flat: count, d sums, d x d products

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.origin, self.total + other.total)

    @property
    def n(self) -> int:
        return int(self.total[0])

    def covariance(self) -> np.ndarray:
        """Sample covariance of the columns."""
        d = len(self.origin)
        sums, products = self.total[1 : d + 1], self.total[d + 1 :].reshape(d, d)
        return (products - np.outer(sums, sums) / self.n) / (self.n - 1)


def moments_by(df: DataFrame, columns: Sequence[str], group: str, origin: np.ndarray) -> dict[object, Moments]:
    """The :class:`Moments` of each ``group`` of rows, in one pass.  The driver gets one per group."""
    d = len(columns)

    def partial(batches):
        found: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(group, dropna=False):
                x = rows[list(columns)].to_numpy(float) - origin
                part = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
                found[key] = found.get(key, 0) + part
        if found:
            yield pd.DataFrame({group: list(found), "moments": [t.tobytes() for t in found.values()]})

    kind = df.schema[group].dataType.simpleString()
    parts = df.select(group, *columns).mapInPandas(partial, f"{group} {kind}, moments binary")
    rows = added_up(parts, group, "moments", "float64").collect()
    return {r[group]: Moments(origin, np.frombuffer(r["moments"]).reshape(1 + d + d * d)) for r in rows}


def pca_of_covariance(spark: SparkSession, covariance: np.ndarray, k: int, input_col: str = "features") -> PcaBasis:
    """The top-``k`` components of rows with this sample covariance, without a pass over them.

    Spark fits them on two rows per column that have the same covariance.  Directions in which
    nothing varies get a variance far below rounding, so that the decomposition is never of a
    singular matrix."""
    values, vectors = np.linalg.eigh(covariance)
    values = np.maximum(values, 1e-15 * values.max(initial=0))
    half = (vectors * np.sqrt(values * (len(values) - 0.5))).T
    rows = [(Vectors.dense(row),) for row in np.vstack([half, -half]).tolist()]
    return fit_pca(spark.createDataFrame(rows, [input_col]), k, input_col)


def projection_array(column: str) -> F.Column:
    """A projection vector as ``array<double>``."""
    return vector_to_array(F.col(column), "float64")
