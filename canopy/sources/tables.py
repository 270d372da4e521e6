"""Named input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURE_COUNT = 180
FEATURES = [f"c{i}" for i in range(FEATURE_COUNT)]

RAW_LINE_SCHEMA = "batch string, line_no bigint, text string, received_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one named table (``parquet_scan``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiments")


def train_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_lines")


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_lines")


def test_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_lines")
