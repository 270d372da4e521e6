"""Confusion counts maintained from the scoring log read as a stream.

Retried writes repeat a ``score_id``; a streaming ``dropDuplicates`` on
``score_id`` keeps every seen id in the state store (checkpointed with the
query), so a repeat is dropped however late it arrives and a restart resumes
without double counting.  Only labeled rows enter the de-duplication state,
which keeps it to the ids that can count.  The counts themselves are a
streaming aggregation written in full to a small table after every
micro-batch (at most versions x K^2 rows).

For large logs, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so de-duplication state
lives on local disk rather than executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.labels import served_class
from canopy.streaming.upsert import read_state
from canopy.workspace import FILES_PER_TRIGGER, job_dir, stream_path

SCORE_LOG_SCHEMA = (
    "score_id bigint, batch string, line_no bigint, model_version string, scored_at timestamp, "
    "prediction double, prediction4 double, prediction0 double, prediction3 double, label double, "
    "labeled_at timestamp"
)
COUNTS_SCHEMA = "model_version string, label double, prediction double, n bigint"


def score_log_stream(spark: SparkSession, folder: str, file_glob: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(SCORE_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, file_glob))


def confusion_count_stream(spark: SparkSession, log: DataFrame, out_dir: str) -> str:
    """Process everything available in ``log`` and keep the counts in ``out_dir/counts``."""
    labeled = log.where(F.col("label").isNotNull()).select(
        "score_id", "model_version", "label", "prediction", "prediction4", "prediction0", "prediction3")
    counts = labeled.dropDuplicates(["score_id"]).groupBy(
        "model_version", "label", served_class().alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))
    target = f"{out_dir}/counts"

    def write(micro: DataFrame, epoch: int) -> None:
        micro.select("model_version", "label", "prediction", "n").write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return target


def streaming_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero confusion cells per model version from the streamed scoring log."""
    out = job_dir(spark, "streaming_confusion_counts", tables_dir, ["score_log"], follows_new_files=True)
    target = confusion_count_stream(spark, score_log_stream(spark, tables_dir, "score_log.parquet"), out)
    return read_state(spark, target, COUNTS_SCHEMA)


def _streaming_confusion_sql() -> str:
    from canopy.plans.monitoring import _PAIRS_SQL

    return _PAIRS_SQL + "SELECT model_version, label, prediction, n FROM pairs"


# DuckDB statement for the same counts over a view named score_log.
STREAMING_CONFUSION_COUNTS_SQL = _streaming_confusion_sql()
