"""Incremental training loads: raw lines applied in increments split at a
cutoff time, each upserting the training table by batch.

Increment 1 takes the lines received before the cutoff, increment 2 the rest.
Each increment lands its raw lines, then rebuilds every batch it touched from
the latest copies landed so far and replaces those batches in the table (see
:mod:`canopy.streaming.upsert`).  A marker written after an increment is
merged makes a rerun of that increment a no-op.  The final table equals a
one-shot ingestion of all lines, whatever the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources import raw_lines
from canopy.sources.tables import label_lines, train_lines
from canopy.streaming import upsert
from canopy.workspace import is_complete, job_dir

DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def apply_increment(spark: SparkSession, features: DataFrame, labels: DataFrame, out_dir: str,
                    name: str) -> bool:
    """Land and merge one increment of raw lines; False when it was already applied."""
    marker = f"{out_dir}/applied/increment={name}"
    if is_complete(spark, marker):
        return False
    rows = features.withColumn("source", F.lit("features")).unionByName(labels.withColumn("source", F.lit("labels")))
    upsert.land(rows, f"{out_dir}/landing", name)
    touched = upsert.touched_batches(rows)
    rebuilt = upsert.rebuild_training(upsert.read_landing(spark, f"{out_dir}/landing", touched))
    rebuilt = rebuilt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upsert.replace_batches(rebuilt, f"{out_dir}/ingested")
        # The increment's quarantine: rejected lines of the batches it rebuilt.
        raw_lines.training_rejects(rebuilt).write.mode("overwrite").parquet(f"{out_dir}/quarantine/increment={name}")
    finally:
        rebuilt.unpersist()
    spark.createDataFrame([(name,)], "increment string").write.mode("overwrite").parquet(marker)
    return True


def merge_in_increments(spark: SparkSession, features: DataFrame, labels: DataFrame, out_dir: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Apply the lines before ``cutoff``, then the rest; return the training table."""
    ts = F.lit(cutoff).cast("timestamp")
    apply_increment(spark, features.where(F.col("received_at") < ts), labels.where(F.col("received_at") < ts),
                    out_dir, "1")
    apply_increment(spark, features.where(F.col("received_at") >= ts), labels.where(F.col("received_at") >= ts),
                    out_dir, "2")
    return upsert.training_table(spark, f"{out_dir}/ingested")


def incremental_training_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines loaded in two increments split at 2026-07-01 00:00 UTC."""
    out = job_dir(spark, "incremental_training_merge", tables_dir, ["train_lines", "label_lines"])
    return merge_in_increments(spark, train_lines(spark, tables_dir), label_lines(spark, tables_dir), out)
