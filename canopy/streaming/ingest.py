"""Streaming ingestion and scoring of raw lines as their files arrive.

Raw line files are read with Spark's file stream source; each micro-batch is
handled by ``foreachBatch`` with the batch-keyed upsert of
:mod:`canopy.streaming.upsert`.  The stream's checkpoint records which files
were processed, and every write is an idempotent overwrite keyed by the
micro-batch id or by batch name, so a restart after a stop neither loses nor
duplicates rows, and a late or resent file replaces exactly its batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import RAW_LINE_SCHEMA
from canopy.streaming import upsert
from canopy.workspace import FILES_PER_TRIGGER, job_dir, stream_path


def raw_line_stream(spark: SparkSession, folder: str, file_glob: str, source: str,
                    max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw line files matching ``file_glob`` in ``folder`` as a stream, tagged with ``source``."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, file_glob)).withColumn("source", F.lit(source))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_training_stream(spark: SparkSession, features: DataFrame, labels: DataFrame, out_dir: str) -> str:
    """Process all available feature and label lines into ``out_dir/ingested``, and rejected
    ones into ``out_dir/quarantine`` as well.

    Returns the state folder; see :func:`canopy.streaming.upsert.training_table`."""
    landing, state, rejected = f"{out_dir}/landing", f"{out_dir}/ingested", f"{out_dir}/quarantine"

    def handle(micro: DataFrame, epoch: int) -> None:
        micro = micro.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert.land(micro, landing, str(epoch))
            touched = upsert.touched_batches(micro)
            rebuilt = upsert.rebuild_training(upsert.read_landing(spark, landing, touched))
            rebuilt = rebuilt.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                upsert.replace_batches(rebuilt, state)
                upsert.replace_quarantine(upsert.training_rejects(rebuilt), touched, rejected)
            finally:
                rebuilt.unpersist()
        finally:
            micro.unpersist()

    _run(features.unionByName(labels), handle, f"{out_dir}/checkpoint")
    return state


def ingest_test_stream(spark: SparkSession, lines: DataFrame, out_dir: str,
                       model: PipelineModel | None = None) -> str:
    """Process all available test lines into ``out_dir/ingested``, and rejected
    ones into ``out_dir/quarantine`` as well; with a ``model``, also keep one current
    prediction per valid line in ``out_dir/predictions``."""
    landing, state, predictions = f"{out_dir}/landing", f"{out_dir}/ingested", f"{out_dir}/predictions"

    def handle(micro: DataFrame, epoch: int) -> None:
        micro = micro.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert.land(micro, landing, str(epoch))
            touched = upsert.touched_batches(micro)
            rebuilt = upsert.rebuild_test(upsert.read_landing(spark, landing, touched))
            rebuilt = rebuilt.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                upsert.replace_batches(rebuilt, state)
                upsert.replace_quarantine(upsert.test_rejects(rebuilt), touched, f"{out_dir}/quarantine")
                if model is not None:
                    upsert.replace_batches(score_checked(model, rebuilt), predictions)
            finally:
                rebuilt.unpersist()
        finally:
            micro.unpersist()

    _run(lines, handle, f"{out_dir}/checkpoint")
    return state


PREDICTION_STATE_SCHEMA = "line_no bigint, received_at timestamp, reason string, prediction double, batch string"


def score_checked(model: PipelineModel, checked: DataFrame) -> DataFrame:
    """Predictions for the valid rows of checked test lines; rejected rows are
    kept with a NULL prediction so every rebuilt batch replaces its partition."""
    feature_cols = model.stages[0].getInputCols()
    valid = checked.where(F.col("reason").isNull()).select(
        "batch", "line_no", "received_at", "reason", *[F.col("values")[i].alias(c) for i, c in enumerate(feature_cols)])
    scored = model.transform(valid).select("line_no", "received_at", "reason", "prediction", "batch")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "line_no", "received_at", "reason", F.lit(None).cast("double").alias("prediction"), "batch")
    return scored.unionByName(rejected)


# ---------------------------------------------------------------- jobs


def streaming_ingest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines ingested as a stream; the current training table."""
    out = job_dir(spark, "streaming_ingest_training", tables_dir, ["train_lines", "label_lines"], follows_new_files=True)
    state = ingest_training_stream(
        spark, raw_line_stream(spark, tables_dir, "train_lines.parquet", "features"),
        raw_line_stream(spark, tables_dir, "label_lines.parquet", "labels"), out)
    return upsert.training_table(spark, state)


def streaming_ingest_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test lines ingested as a stream; the current test table."""
    out = job_dir(spark, "streaming_ingest_test", tables_dir, ["test_lines"], follows_new_files=True)
    state = ingest_test_stream(spark, raw_line_stream(spark, tables_dir, "test_lines.parquet", "test"), out)
    return upsert.test_table(spark, state).select("batch", "line_no", "features")


def streaming_score_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test lines scored as they arrive by the k 79 multiclass model fitted
    beforehand on the observations; one current prediction per valid line."""
    from canopy.plans.model_store import multiclass_on_observations

    model = multiclass_on_observations(spark, tables_dir)
    out = job_dir(spark, "streaming_score_test", tables_dir, ["observations", "test_lines"], follows_new_files=True)
    ingest_test_stream(spark, raw_line_stream(spark, tables_dir, "test_lines.parquet", "test"), out, model)
    preds = upsert.read_state(spark, f"{out}/predictions", PREDICTION_STATE_SCHEMA)
    return preds.where(F.col("reason").isNull()).select("batch", "line_no", "received_at", "prediction")


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training, label and test lines ingested as streams; the lines rejected so far.

    A line leaves the quarantine when a newer file of its batch mends it or brings its partner."""
    out = job_dir(spark, "streaming_quarantine", tables_dir, ["train_lines", "label_lines", "test_lines"],
                  follows_new_files=True)
    ingest_training_stream(spark, raw_line_stream(spark, tables_dir, "train_lines.parquet", "features"),
                           raw_line_stream(spark, tables_dir, "label_lines.parquet", "labels"), f"{out}/training")
    ingest_test_stream(spark, raw_line_stream(spark, tables_dir, "test_lines.parquet", "test"), f"{out}/test")
    found = [upsert.quarantine(spark, f"{out}/{part}/quarantine") for part in ("training", "test")]
    return found[0].unionByName(found[1])
