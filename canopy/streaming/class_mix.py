"""The monthly served-versus-true class mix maintained from the scoring log
read as a stream.

Like the streamed confusion counts, labeled rows are de-duplicated on
``score_id`` in the state store (a repeat is dropped however late it arrives),
then every row adds one to its served class and one to its true class for its
model version and UTC month of scoring.  The small count table is rewritten
after each micro-batch; shares are computed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.labels import served_class
from canopy.streaming.confusion import score_log_stream
from canopy.streaming.upsert import read_state
from canopy.workspace import job_dir

MIX_SCHEMA = "model_version string, month date, class double, served bigint, actual bigint"


def class_mix_stream(spark: SparkSession, log: DataFrame, out_dir: str) -> str:
    """Process everything available in ``log``; keep the counts in ``out_dir/mix``."""
    labeled = log.where(F.col("label").isNotNull()).select(
        "score_id", "model_version", "scored_at", "label", "prediction", "prediction4", "prediction0", "prediction3")
    rows = labeled.dropDuplicates(["score_id"]).select(
        "model_version",
        F.trunc(F.expr("date_from_unix_date(cast(floor(unix_micros(scored_at) / 86400000000) as int))"),
                "month").alias("month"),
        served_class().alias("result"), "label",
    )
    both = rows.select("model_version", "month",
                       F.expr("stack(2, result, 1L, 0L, label, 0L, 1L) AS (class, served, actual)"))
    counts = both.groupBy("model_version", "month", "class").agg(
        F.sum("served").alias("served"), F.sum("actual").alias("actual"))
    target = f"{out_dir}/mix"

    def write(micro: DataFrame, epoch: int) -> None:
        micro.select("model_version", "month", "class", "served", "actual").write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return target


def with_shares(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("model_version", "month")
    return counts.withColumns({
        "served_share": F.col("served") / F.sum("served").over(w),
        "actual_share": F.col("actual") / F.sum("actual").over(w),
    })


def streaming_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served and true class counts and shares per version and month, from the streamed scoring log."""
    out = job_dir(spark, "streaming_class_mix", tables_dir, ["score_log"], follows_new_files=True)
    target = class_mix_stream(spark, score_log_stream(spark, tables_dir, "score_log.parquet"), out)
    return with_shares(read_state(spark, target, MIX_SCHEMA))
