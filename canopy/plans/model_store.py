"""Fitted models kept beside a job's outputs and reused instead of refitted.

A model is saved as a ``PipelineModel`` folder under the shared job folder
(keyed by the input tables and the library version).  The first job that
needs a model fits and saves it; later jobs -- training reports, scoring,
streaming scoring, model introspection -- load the same model, so every one of
them describes one and the same fit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession

from canopy.operators.features import PcaBasis, assembler, basis_of, fit_pca
from canopy.operators.models import fit_ensemble, fit_multiclass
from canopy.plans.training import BASE_K, ensemble_spec_default, holdout_split
from canopy.sources.tables import FEATURE_COUNT, FEATURES, observations
from canopy.workspace import is_complete, job_dir

default_ensemble = ensemble_spec_default


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the models of these observations are kept; no other table touches them."""
    return job_dir(spark, "models", tables_dir, ["observations"])


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved at ``path``, or a new fit saved there first."""
    if is_complete(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = fit()
    model.write().overwrite().save(path)
    return model


def training_rows(spark: SparkSession, tables_dir: str, part: str = "all") -> DataFrame:
    """All observations (``all``) or the four fifths a held-out evaluation fits on (``train``)."""
    obs = observations(spark, tables_dir)
    return obs if part == "all" else holdout_split(obs)[0]


def pca_basis(spark: SparkSession, tables_dir: str, part: str = "all") -> PcaBasis:
    """All 180 principal components of the observations (or their training
    four fifths), fitted once and kept.  Every narrower width is a slice of it:
    Spark's PCA decomposes the full covariance and keeps the first k columns,
    so a slice equals a fit at that width."""
    path = models_dir(spark, tables_dir) + f"/pca_{part}"
    if is_complete(spark, f"{path}/metadata"):
        return basis_of(PCAModel.load(path))
    vectors = assembler(FEATURES).transform(training_rows(spark, tables_dir, part)).select("features")
    basis = fit_pca(vectors, FEATURE_COUNT)
    basis.model.write().overwrite().save(path)
    return basis


def multiclass_on_observations(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The k 79 multiclass model fitted on all observations."""
    path = models_dir(spark, tables_dir) + "/multiclass_k79"
    return load_or_fit(spark, path, lambda: fit_multiclass(
        observations(spark, tables_dir), FEATURES, BASE_K, basis=pca_basis(spark, tables_dir)))


def ensemble_on_observations(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The default ensemble fitted on all observations."""
    path = models_dir(spark, tables_dir) + "/ensemble"
    return load_or_fit(spark, path, lambda: fit_ensemble(
        observations(spark, tables_dir), FEATURES, default_ensemble(), basis=pca_basis(spark, tables_dir)))


def multiclass_on_training_split(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The k 79 multiclass model fitted on the training four fifths of the observations."""
    path = models_dir(spark, tables_dir) + "/multiclass_k79_train"
    return load_or_fit(spark, path, lambda: fit_multiclass(
        training_rows(spark, tables_dir, "train"), FEATURES, BASE_K, basis=pca_basis(spark, tables_dir, "train")))


def ensemble_on_training_split(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The default ensemble fitted on the training four fifths of the observations."""
    path = models_dir(spark, tables_dir) + "/ensemble_train"
    return load_or_fit(spark, path, lambda: fit_ensemble(
        training_rows(spark, tables_dir, "train"), FEATURES, default_ensemble(),
        basis=pca_basis(spark, tables_dir, "train")))
