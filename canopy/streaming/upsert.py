"""Batch-keyed upserts shared by streaming and incremental ingestion.

Raw lines arrive in increments (stream micro-batches or scheduled loads).
Each increment is first **landed** as-is under ``part=/increment=/source=``
folders, replacing only its own folders so that replaying an increment
rewrites the same files.  Then only
the batches the increment touched are **rebuilt** from every landed copy (the
latest copy per batch may have landed earlier, or a late older copy may land
now) and their partitions of the state table are replaced with dynamic
partition overwrite.

The state table keeps one row for *every* line of a batch's latest copy --
valid or rejected, with its reason -- so a rebuilt batch always has rows and
always replaces its partition; rows of an older copy can never survive a newer
one.  Readers select valid rows (the training or test table).

The **quarantine** is a table of its own, replaced batch by batch in the same way.  It
holds the rejected lines alone and a row without a reason for every rebuilt
batch, so that a batch whose lines have all been mended still replaces its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources import raw_lines
from canopy.workspace import exists

LANDING_SCHEMA = "source string, batch string, line_no bigint, text string, received_at timestamp"

TRAINING_STATE_SCHEMA = (
    "line_no bigint, has_f boolean, has_l boolean, f_reason string, l_reason string, "
    "label double, values array<double>, batch string"
)
QUARANTINE_SCHEMA = "line_no bigint, source string, reason string, batch string"
TEST_STATE_SCHEMA = "line_no bigint, received_at timestamp, reason string, values array<double>, batch string"


def _part() -> Column:
    """The folder of a batch: its name after a letter, as an empty name can't be a folder's."""
    return F.concat(F.lit("b"), F.col("batch"))


def land(rows: DataFrame, landing_dir: str, increment: str) -> None:
    """Write one increment of raw lines (with a ``source`` column) under
    ``part=/increment=/source=`` folders.  Dynamic partition overwrite
    replaces exactly this increment's folders, so a replay is idempotent."""
    (rows.select("source", "batch", "line_no", "text", "received_at", F.lit(increment).alias("increment"),
                 _part().alias("part"))
     .hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part", "increment", "source").parquet(landing_dir))


def touched_batches(rows: DataFrame) -> DataFrame:
    """The batches an increment delivered lines for."""
    return rows.select("batch").distinct()


def read_landing(spark: SparkSession, landing_dir: str, touched: DataFrame) -> DataFrame:
    """Every landed line of the ``touched`` batches, all increments.

    The join's keys prune the batch folders that are read."""
    schema = LANDING_SCHEMA + ", increment string, part string"
    landed = spark.read.schema(schema).parquet(landing_dir)
    return landed.join(touched.select(_part().alias("part")), "part", "left_semi").drop("part")


def rebuild_training(landed: DataFrame) -> DataFrame:
    """All lines of the latest feature and label copies of the landed batches, checked."""
    feats = landed.where(F.col("source") == "features")
    labels = landed.where(F.col("source") == "labels")
    return raw_lines.pair_training_lines(feats, labels).select(
        "line_no", "has_f", "has_l", "f_reason", "l_reason", "label", "values", "batch")


def rebuild_test(landed: DataFrame) -> DataFrame:
    """All lines of the latest test copies of the landed batches, checked."""
    return raw_lines.check_feature_lines(landed).select("line_no", "received_at", "reason", "values", "batch")


def replace_batches(rows: DataFrame, state_dir: str) -> None:
    """Replace the partitions of the batches present in ``rows``; others stay."""
    rows = rows.withColumn("part", _part()).hint("rebalance", "part")  # few files for each batch
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(state_dir)


def read_state(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    if not exists(spark, state_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, part string").parquet(state_dir).drop("part")


def training_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Valid training pairs of the state table: batch, line_no, label, features."""
    s = read_state(spark, state_dir, TRAINING_STATE_SCHEMA)
    return raw_lines.valid_pairs(s).select("batch", "line_no", "label", F.col("values").alias("features"))


def test_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Valid test lines of the state table: batch, line_no, received_at, features."""
    s = read_state(spark, state_dir, TEST_STATE_SCHEMA)
    return s.where(F.col("reason").isNull()).select("batch", "line_no", "received_at",
                                                    F.col("values").alias("features"))


def training_rejects(checked: DataFrame) -> DataFrame:
    """Quarantine rows of :func:`rebuild_training`'s result."""
    return raw_lines.training_rejects(checked)


def test_rejects(checked: DataFrame) -> DataFrame:
    """Quarantine rows of :func:`rebuild_test`'s result."""
    return checked.where(F.col("reason").isNotNull()).select("batch", "line_no", F.lit("test").alias("source"), "reason")


def replace_quarantine(rejects: DataFrame, touched: DataFrame, quarantine_dir: str) -> None:
    """Replace the quarantine of the ``touched`` batches with ``rejects``; that of others stays."""
    columns = ["line_no", "source", "reason", "batch"]
    marks = touched.select(*[F.lit(None).alias(c) for c in columns[:3]], "batch")
    replace_batches(rejects.select(*columns).unionByName(marks), quarantine_dir)


def quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected lines of the latest copies: source, batch, line_no, reason."""
    rows = read_state(spark, quarantine_dir, QUARANTINE_SCHEMA)
    return rows.where(F.col("reason").isNotNull()).select("source", "batch", "line_no", "reason")
