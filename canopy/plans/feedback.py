"""What the true classes that arrive after scoring are good for: evaluating the
ensemble on test lines, retraining it, and knowing which lines to score at all.

The scoring log holds a line's true class in every row that was written or
completed after it became known.  Logged predictions play no part here, except
that a line with a score newer than its file needs no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.labels import served_class
from canopy.operators.models import fit_ensemble
from canopy.plans.ingestion import INGEST_TEST_SET_SQL, features_array
from canopy.plans.model_store import default_ensemble, ensemble_on_observations, load_or_fit, models_dir
from canopy.plans.scoring import ENSEMBLE_COLUMNS, score_test_ensemble, test_rows
from canopy.plans.training import accuracy_report, recall_by_model
from canopy.sources.tables import FEATURES, observations, score_log
from canopy.sources.writers import prediction_csv_sink, write_once
from canopy.workspace import exists, job_dir

LINE = ["batch", "line_no"]


def true_classes(log: DataFrame) -> DataFrame:
    """batch, line_no and label of every line whose class is known, once.

    If its labels differ, the one that arrived last counts (one without a time
    first of all), then the one with the highest score_id.  The log's few columns are
    reduced before they are shuffled, however often a line was scored.
    """
    known = log.where(F.col("label").isNotNull())
    return known.groupBy(*LINE).agg(F.max_by("label", F.struct("labeled_at", "score_id")).alias("label"))


def labeled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid test lines with a known class: batch, line_no, label, c0..c179."""
    rows = test_rows(spark, tables_dir).join(true_classes(score_log(spark, tables_dir)), LINE)
    return rows.select(*LINE, "label", *FEATURES)


LABELED_TEST_SET_SQL = f"""
WITH parsed AS ({INGEST_TEST_SET_SQL}),
ranked AS (SELECT batch, line_no, label, row_number() OVER (
             PARTITION BY batch, line_no ORDER BY labeled_at DESC NULLS LAST, score_id DESC) AS place
           FROM score_log WHERE label IS NOT NULL)
SELECT parsed.batch, parsed.line_no, label, features
FROM parsed JOIN ranked ON parsed.batch = ranked.batch AND parsed.line_no = ranked.line_no AND place = 1
"""


def labeled_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test lines whose true class has arrived: new labeled rows for evaluation and retraining."""
    return labeled_lines(spark, tables_dir).select(*LINE, "label", features_array())


def ensemble_test_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and percentage confusion of the ensemble on test lines, against the classes that arrived later.

    The scores kept by :func:`canopy.plans.scoring.score_test_ensemble` are joined
    with the classes, so no features are read again."""
    scored = score_test_ensemble(spark, tables_dir).select(*LINE, "result")
    return accuracy_report(scored.join(true_classes(score_log(spark, tables_dir)), LINE), "label", "result")


# ---------------------------------------------------------------- scoring what is new


def unscored(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Those of ``lines`` (batch, line_no, received_at, ...) without an up-to-date score, with the ``reason``.

    ``new``: never scored.  ``resent``: scored only before the latest file of its batch arrived."""
    last = log.groupBy(*LINE).agg(F.max("scored_at").alias("_scored"))
    stale = lines.join(last, LINE, "left").where(F.col("_scored").isNull() | (F.col("_scored") < F.col("received_at")))
    return stale.withColumn("reason", F.when(F.col("_scored").isNull(), "new").otherwise("resent")).drop("_scored")


def append_scores(model: PipelineModel, lines: DataFrame, log_dir: str) -> DataFrame:
    """Score those of ``lines`` that the log in ``log_dir`` lacks, append them, and return the log.

    An entry is one line of one delivery (batch, line_no, received_at).  A run that
    is repeated, or was stopped while its files appeared, finds what is there and adds only
    the rest.  One run may write to a log at a time.
    """
    spark = lines.sparkSession
    entry = [*LINE, "received_at"]
    if exists(spark, log_dir):
        lines = lines.join(spark.read.parquet(log_dir).select(*entry), entry, "left_anti")
    scored = model.transform(lines).select(*entry, *ENSEMBLE_COLUMNS, F.current_timestamp().alias("scored_at"))
    scored.write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir)


SCORE_BACKLOG_LINES_SQL = f"""
WITH parsed AS ({INGEST_TEST_SET_SQL}),
latest AS (SELECT batch, max(received_at) AS received_at FROM test_lines GROUP BY batch),
last AS (SELECT batch, line_no, max(scored_at) AS scored_at FROM score_log GROUP BY ALL)
SELECT parsed.batch, parsed.line_no, CASE WHEN scored_at IS NULL THEN 'new' ELSE 'resent' END AS reason
FROM parsed JOIN latest ON parsed.batch = latest.batch
LEFT JOIN last ON parsed.batch = last.batch AND parsed.line_no = last.line_no
WHERE scored_at IS NULL OR scored_at < received_at
"""


def score_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test lines that have no up-to-date score, with the ensemble fitted on all observations.

    New scores are appended to a log that is kept for as long as the ensemble, while test
    lines and the scoring log grow."""
    backlog = unscored(test_rows(spark, tables_dir), score_log(spark, tables_dir))
    kept = append_scores(ensemble_on_observations(spark, tables_dir), backlog, f"{models_dir(spark, tables_dir)}/scores")
    entry = [*LINE, "received_at"]
    return backlog.select(*entry, "reason").join(kept, entry).select(*LINE, "reason", *ENSEMBLE_COLUMNS)


CURRENT_PREDICTIONS_SQL = f"""
WITH parsed AS ({INGEST_TEST_SET_SQL}),
latest AS (SELECT batch, max(received_at) AS received_at FROM test_lines GROUP BY batch),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY s.batch, line_no ORDER BY scored_at DESC, score_id DESC) AS place,
                  CASE WHEN prediction4 = 0 THEN 4.0 WHEN prediction0 = 0 THEN 0.0
                       WHEN prediction3 = 0 THEN 3.0 ELSE prediction END AS result
           FROM score_log s JOIN latest ON s.batch = latest.batch AND s.scored_at >= latest.received_at)
SELECT parsed.batch, parsed.line_no, result, model_version, scored_at
FROM parsed LEFT JOIN ranked ON parsed.batch = ranked.batch AND parsed.line_no = ranked.line_no AND place = 1
"""


def current_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class now in force for every valid test line: its latest score that is no older than its file.

    Also writes the classes as one CSV file in line order, with an empty line where there is none.
    A score that is older than the file can't be the latest of those that count, so each line's
    latest score is found first, from the log alone, and then compared with the file."""
    log = score_log(spark, tables_dir).withColumn("result", served_class())
    score = F.struct("scored_at", "score_id", "result", "model_version")
    last = log.groupBy(*LINE).agg(F.max_by(score, F.struct("scored_at", "score_id")).alias("last"))
    lines = test_rows(spark, tables_dir).select(*LINE, "received_at").join(last, LINE, "left")
    counts = F.col("last.scored_at") >= F.col("received_at")
    columns = [F.when(counts, F.col(f"last.{c}")).alias(c) for c in ("result", "model_version", "scored_at")]
    out = job_dir(spark, "current_predictions", tables_dir, ["test_lines", "score_log"])
    current = lines.select(*LINE, *columns)
    prediction_csv_sink(current, "result", f"{out}/results", LINE, overwrite=True)
    return current


# ---------------------------------------------------------------- retraining


def held_out() -> F.Column:
    """Every fifth line of a file is left for comparing models."""
    return F.pmod("line_no", F.lit(5)) == 1


def retraining_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where one version of the retrained ensemble and its training rows are kept: one for each state of the tables."""
    return job_dir(spark, "retrained", tables_dir, ["observations", "test_lines", "score_log"])


def merged_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations and the labeled test lines that aren't held out: origin, label, c0..c179.  Written once."""
    path = f"{retraining_dir(spark, tables_dir)}/training"

    def merged() -> DataFrame:
        known = observations(spark, tables_dir).select(F.lit("observations").alias("origin"), "label", *FEATURES)
        new = labeled_lines(spark, tables_dir).where(~held_out())
        return known.unionByName(new.select(F.lit("feedback").alias("origin"), "label", *FEATURES))

    write_once(spark, path, merged)
    return spark.read.parquet(path)


def retrained_ensemble(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The ensemble fitted on the merged training table, principal components included, and kept for scoring."""
    training = merged_training_table(spark, tables_dir)
    path = f"{retraining_dir(spark, tables_dir)}/ensemble"
    return load_or_fit(spark, path, lambda: fit_ensemble(training, FEATURES, default_ensemble()))


def retrain_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the ensemble with the test lines labeled since, and compare it with the current one on held-out lines."""
    held = labeled_lines(spark, tables_dir).where(held_out())
    models = {"current": ensemble_on_observations(spark, tables_dir), "retrained": retrained_ensemble(spark, tables_dir)}
    scored = [m.transform(held).select(F.lit(name).alias("model"), "label", "result") for name, m in models.items()]
    return recall_by_model(reduce(DataFrame.unionByName, scored))
