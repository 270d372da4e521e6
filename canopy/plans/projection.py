"""Principal components of the labeled features and the rows projected on them.

Components are eigenvectors of the sample covariance of c0..c179 (rows with
repeats included), unit length, in decreasing order of eigenvalue, each
signed so that its largest-magnitude loading is positive.  Projections are
uncentred dot products with the components.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from canopy.operators.features import assembler, projection_array
from canopy.sources.tables import FEATURES, observations

BASE_K = 79
ENSEMBLE_WIDTHS = (79, 165, 100, 140)


def _vectors(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    obs = observations(spark, tables_dir)
    return assembler(FEATURES).transform(obs).select(*keep, "features")


def pca_components(spark: SparkSession, tables_dir: str, k: int = BASE_K) -> DataFrame:
    """Loadings of the top ``k`` components and each component's explained share.

    The fit is distributed; the resulting d x k basis (bounded by the feature
    count, not the rows) is returned as a long table."""
    from canopy.plans.model_store import pca_basis

    basis = pca_basis(spark, tables_dir)
    comp, feat = np.meshgrid(np.arange(k), np.arange(basis.loadings.shape[0]), indexing="ij")
    rows = [
        (int(c) + 1, int(f), float(basis.loadings[f, c]), float(basis.explained[c]))
        for c, f in zip(comp.ravel(), feat.ravel())
    ]
    return spark.createDataFrame(rows, "component int, feature int, loading double, explained double")


def pca_variance_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained variance share of every component count k = 1..180, and its running total."""
    from canopy.plans.model_store import pca_basis

    basis = pca_basis(spark, tables_dir)
    shares = basis.explained / basis.explained.sum() if basis.explained.sum() > 0 else basis.explained
    cumulative = np.cumsum(shares)
    rows = [(i + 1, float(shares[i]), float(cumulative[i])) for i in range(len(shares))]
    return spark.createDataFrame(rows, "k int, explained double, cumulative double")


def pca_projection(spark: SparkSession, tables_dir: str, k: int = BASE_K) -> DataFrame:
    """Each labeled row projected on the top ``k`` components (mean not subtracted)."""
    from canopy.plans.model_store import pca_basis

    vec = _vectors(spark, tables_dir, ["obs_id", "label"])
    basis = pca_basis(spark, tables_dir)
    projected = PipelineModel(basis.stages([k])).transform(vec)
    return projected.select("obs_id", "label", projection_array(f"pca{k}").alias("projection"))


def pca_multi_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ensemble's four projections (widths 79, 165, 100, 140) side by side,
    from one PCA fit sliced to each width."""
    from canopy.plans.model_store import pca_basis

    vec = _vectors(spark, tables_dir, ["obs_id"])
    basis = pca_basis(spark, tables_dir)
    projected = PipelineModel(basis.stages(sorted(set(ENSEMBLE_WIDTHS)))).transform(vec)
    return projected.select(
        "obs_id", *[projection_array(f"pca{k}").alias(f"pca{k}") for k in ENSEMBLE_WIDTHS]
    )
