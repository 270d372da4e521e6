"""Scoring unlabeled test lines with fitted models, and model introspection.

Test rows are the valid lines of each test batch's latest copy, as written by
:func:`canopy.plans.ingestion.ingest_test_set`.  Models are fitted once,
saved as ``PipelineModel`` folders beside the outputs, and applied without
refitting; a rerun loads the saved model instead of fitting again.

Scoring is a row-wise projection (no shuffle) written once as a Parquet table
beside the export; the export and the returned rows read that table.  Only the
export sorts by (batch, line_no), in parallel over range partitions, whose files
are then copied one after the other into the one result file it calls for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.models import fit_ensemble
from canopy.operators.trees import leaf_scores, tree_nodes
from canopy.plans.ingestion import ingest_test_tables, ingest_training_tables
from canopy.plans.model_store import (
    default_ensemble,
    ensemble_on_observations,
    load_or_fit,
    models_dir,
    multiclass_on_observations,
)
from canopy.sources.tables import FEATURES, label_lines, observations, test_lines, train_lines
from canopy.sources.writers import prediction_csv_sink, write_once
from canopy.workspace import job_dir

ENSEMBLE_COLUMNS = ["prediction", "prediction4", "prediction0", "prediction3", "result"]


def _scored_once(spark: SparkSession, path: str, build) -> DataFrame:
    """Score once into a Parquet table at ``path`` (skipped when complete) and
    read it back, so the export and the caller never apply the models again."""
    write_once(spark, path, build)
    return spark.read.parquet(path)


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid test rows (batch, line_no, c0..c179), ingesting them when needed."""
    paths = ingest_test_tables(spark, test_lines(spark, tables_dir), job_dir(spark, "ingest_test_set", tables_dir, ["test_lines"]))
    return spark.read.parquet(paths["test"])


def score_test_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every valid test line with the k 79 multiclass model; export the
    predictions as one headerless CSV file in (batch, line_no) order."""
    out = job_dir(spark, "score_test_multiclass", tables_dir, ["observations", "test_lines"])
    scored = _scored_once(spark, f"{out}/scores", lambda: multiclass_on_observations(spark, tables_dir).transform(
        test_rows(spark, tables_dir)).select("batch", "line_no", "prediction"))
    prediction_csv_sink(scored, "prediction", f"{out}/predictions", ["batch", "line_no"], overwrite=True)
    return scored


def score_test_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid test line with the base tree, the three specialists and
    the priority override; export ``result`` as one CSV file in line order."""
    out = job_dir(spark, "score_test_ensemble", tables_dir, ["observations", "test_lines"])
    scored = _scored_once(spark, f"{out}/scores", lambda: ensemble_on_observations(spark, tables_dir).transform(
        test_rows(spark, tables_dir)).select("batch", "line_no", *ENSEMBLE_COLUMNS))
    prediction_csv_sink(scored, "result", f"{out}/results", ["batch", "line_no"], overwrite=True)
    return scored


def end_to_end_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files to exported results in one rerunnable job: ingest training and
    test lines (skipping complete outputs), fit the ensemble on the ingested
    training rows, score the test rows and export ``result`` in line order."""
    train_paths = ingest_training_tables(
        spark, train_lines(spark, tables_dir), label_lines(spark, tables_dir),
        job_dir(spark, "ingest_training_set", tables_dir, ["train_lines", "label_lines"]),
    )
    out = job_dir(spark, "end_to_end_scoring", tables_dir, ["train_lines", "label_lines", "test_lines"])
    training = spark.read.parquet(train_paths["training"])
    model = load_or_fit(spark, f"{out}/ensemble", lambda: fit_ensemble(training, FEATURES, default_ensemble()))
    scored = _scored_once(spark, f"{out}/scores", lambda: model.transform(test_rows(spark, tables_dir)).select(
        "batch", "line_no", *ENSEMBLE_COLUMNS))
    prediction_csv_sink(scored, "result", f"{out}/results", ["batch", "line_no"], overwrite=True)
    return scored


def tree_leaf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled row with its leaf's class counts, class shares and predicted class."""
    model = multiclass_on_observations(spark, tables_dir)
    return model.transform(observations(spark, tables_dir)).select("obs_id", *leaf_scores())


def tree_model_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted k 79 multiclass tree, one row per node."""
    model = multiclass_on_observations(spark, tables_dir)
    path = models_dir(spark, tables_dir) + "/multiclass_k79_tree"
    return tree_nodes(spark, model.stages[-1], path)


__all__ = [
    "ENSEMBLE_COLUMNS", "end_to_end_scoring", "multiclass_on_observations", "score_test_ensemble",
    "score_test_multiclass", "test_rows", "tree_leaf_scores", "tree_model_nodes",
]
