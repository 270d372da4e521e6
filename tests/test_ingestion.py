"""Ingestion of raw training and test lines: latest copies, pairing, quarantine,
written outputs, reruns and the DuckDB statements."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from canopy.plans import ingestion
from canopy.sources.tables import FEATURES, RAW_LINE_SCHEMA
from canopy.workspace import is_complete
from tests.compare import assert_same, duck

T0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(days=3)


def feature_line(seed: int) -> str:
    return ";".join(f"{seed}.{i:04d}" for i in range(180))


@pytest.fixture()
def raw(spark):
    """Made-up deliveries: batch A sent twice (the resend corrects line 2 and
    drops line 3), batch B with a bad feature line, a bad label, an extra label
    and a repeated stored row."""
    feats = [
        ("A", 1, feature_line(1), T0), ("A", 2, feature_line(2), T0), ("A", 3, feature_line(3), T0),
        ("A", 1, feature_line(1), T1), ("A", 2, feature_line(22), T1),
        ("B", 1, feature_line(4), T0), ("B", 1, feature_line(4), T0), ("B", 2, "1;2;3", T0),
        ("B", 3, feature_line(5) + "\r", T0), ("B", 4, feature_line(6), T0),
    ]
    labels = [
        ("A", 1, "1", T0), ("A", 2, "2", T0), ("A", 3, "3", T0),
        ("A", 1, "4", T1 + dt.timedelta(minutes=5)), ("A", 2, "2.0", T1 + dt.timedelta(minutes=5)),
        ("B", 1, "0", T0), ("B", 2, "1", T0), ("B", 3, " 3 ", T0), ("B", 4, "7", T0), ("B", 5, "1", T0),
    ]
    return spark.createDataFrame(feats, RAW_LINE_SCHEMA), spark.createDataFrame(labels, RAW_LINE_SCHEMA)


def test_training_outputs(spark, raw, scratch):
    feats, labels = raw
    paths = ingestion.ingest_training_tables(spark, feats, labels, scratch)
    assert all(is_complete(spark, p) for p in paths.values())
    rows = ingestion.training_rows(spark, paths["training"]).orderBy("batch", "line_no").collect()
    assert [(r.batch, r.line_no, r.label) for r in rows] == [("A", 1, 4.0), ("A", 2, 2.0), ("B", 1, 0.0), ("B", 3, 3.0)]
    assert rows[1].features[0] == 22.0  # the resent copy wins
    q = {(r.source, r.batch, r.line_no): r.reason for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert q == {("features", "B", 2): "width", ("labels", "B", 4): "not_class", ("labels", "B", 5): "unpaired"}
    assert spark.read.parquet(paths["features"]).count() == 4
    assert spark.read.parquet(paths["labels"]).columns == ["batch", "line_no", "label"]
    lines = []
    for part in sorted(glob.glob(f"{paths['training_csv']}/part-*")):
        with open(part) as fh:
            lines += fh.read().splitlines()
    assert [ln.split(";")[0] for ln in lines] == ["4.0", "2.0", "0.0", "3.0"]
    assert all(len(ln.split(";")) == 181 for ln in lines)


def test_rerun_skips_complete_and_rebuilds_incomplete(spark, raw, scratch):
    feats, labels = raw
    paths = ingestion.ingest_training_tables(spark, feats, labels, scratch)
    stamp = os.path.getmtime(f"{paths['training']}/_SUCCESS")
    os.remove(f"{paths['quarantine']}/_SUCCESS")  # as if a stop interrupted this output
    ingestion.ingest_training_tables(spark, feats, labels, scratch)
    assert os.path.getmtime(f"{paths['training']}/_SUCCESS") == stamp
    assert is_complete(spark, paths["quarantine"])
    assert spark.read.parquet(paths["quarantine"]).count() == 3


def test_row_order_and_older_copies_do_not_matter(spark, raw, scratch):
    feats, labels = raw
    shuffled = ingestion.ingest_training_tables(
        spark, feats.orderBy(F.rand(7)).repartition(3), labels.orderBy(F.rand(3)), scratch + "/a")
    latest_only = ingestion.ingest_training_tables(
        spark, feats.where(~((F.col("batch") == "A") & (F.col("received_at") == T0))),
        labels.where(~((F.col("batch") == "A") & (F.col("received_at") == T0))), scratch + "/b")
    a = spark.read.parquet(shuffled["training"]).orderBy("batch", "line_no").collect()
    b = spark.read.parquet(latest_only["training"]).orderBy("batch", "line_no").collect()
    assert a == b


def test_test_set(spark, raw, scratch):
    feats, _ = raw
    paths = ingestion.ingest_test_tables(spark, feats, scratch)
    t = spark.read.parquet(paths["test"])
    assert t.columns == ["batch", "line_no", "received_at", *FEATURES]
    assert sorted((r.batch, r.line_no) for r in t.collect()) == [("A", 1), ("A", 2), ("B", 1), ("B", 3), ("B", 4)]
    q = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r.batch, r.line_no, r.source, r.reason) for r in q] == [("B", 2, "test", "width")]


SQL_JOBS = ["ingest_training_set", "ingest_test_set", "rejected_lines", "batch_class_counts", "batch_line_counts",
            "resent_batches", "line_width_check", "nonfinite_values"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_jobs_match_sql(spark, data_root, tables, name):
    path = f"{data_root}/{tables}"
    if not os.path.exists(f"{path}/train_lines.parquet"):
        pytest.skip(f"no tables in {path}")
    assert_same(getattr(ingestion, name)(spark, path), duck(path, getattr(ingestion, name.upper() + "_SQL")))


def test_batch_class_counts_sum_to_training_rows(spark, sf001):
    total = ingestion.batch_class_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == ingestion.ingest_training_set(spark, sf001).count()
