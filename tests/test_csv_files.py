"""Numeric CSV scans, distributed line numbering and positional pairing on files the tests write."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from canopy.sources.csv_files import csv_to_parquet, number_lines, positional_join, read_numeric_csv
from canopy.sources.writers import labeled_csv_sink, prediction_csv_sink

ERRORS = (PySparkException, Py4JJavaError)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_unlabeled_and_labeled_scan(spark, scratch):
    path = _write(scratch, "x.csv", "1;2;3\n1 ;2e-1;-3\n\nNaN;Infinity;-Infinity\n")
    rows = read_numeric_csv(spark, path).collect()
    assert rows[0].asDict() == {"c0": 1.0, "c1": 2.0, "c2": 3.0}
    assert tuple(rows[1]) == (1.0, 0.2, -3.0)
    assert len(rows) == 3  # the blank line is skipped
    labeled = read_numeric_csv(spark, _write(scratch, "y.csv", "1;2;3\n"), labeled=True).first()
    assert labeled.asDict() == {"label": 1.0, "c0": 2.0, "c1": 3.0}


@pytest.mark.parametrize("bad", ["1;x;3", "1;2", "1;;3", "1;2;3;4"])
def test_scan_rejects(spark, scratch, bad):
    path = _write(scratch, "bad.csv", f"1;2;3\n{bad}\n")
    with pytest.raises(ERRORS):
        read_numeric_csv(spark, path).collect()


def test_trailing_separator_is_accepted(spark, scratch):
    assert read_numeric_csv(spark, _write(scratch, "t.csv", "1;2;3;\n")).count() == 1


def test_line_numbers_across_many_splits(spark, scratch):
    path = _write(scratch, "n.csv", "".join(f"{i}\n" for i in range(1, 50001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        numbered = number_lines(spark, path)
        assert numbered.rdd.getNumPartitions() > 10
        assert numbered.where("cast(text as bigint) != line_no").count() == 0
        assert numbered.count() == 50000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_positional_join_pairs_by_line(spark, scratch):
    labels = _write(scratch, "y.csv", "2\n0\n4\n")
    feats = _write(scratch, "x.csv", "1;2\n3;4\n5;6\n")
    rows = positional_join(spark, labels, feats).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2.0, 1.0, 2.0), (2, 0.0, 3.0, 4.0), (3, 4.0, 5.0, 6.0)]


def test_positional_join_takes_the_files_of_a_folder_as_one(spark, scratch):
    for name in ("y", "x"):
        os.mkdir(f"{scratch}/{name}")
    _write(f"{scratch}/y", "part-0", "1\n")
    _write(f"{scratch}/y", "part-1", "2\n3\n4\n")
    _write(f"{scratch}/x", "part-0", "1;1\n2;2\n")
    _write(f"{scratch}/x", "part-1", "3;3\n4;4\n")
    rows = positional_join(spark, f"{scratch}/y", f"{scratch}/x").orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(i, float(i), float(i), float(i)) for i in range(1, 5)]


def test_conversion_replaces_earlier_tables_and_keeps_repeated_lines(spark, scratch):
    from canopy.plans.file_ingestion import convert_numeric_files

    train = _write(scratch, "train.csv", "2.0;0.1;1.0E-7\n2.0;0.1;1.0E-7\n")
    test = _write(scratch, "test.csv", "3.0;4.0\n")
    for _ in range(2):
        rows = convert_numeric_files(spark, train, test, f"{scratch}/tables", 2)
    assert sorted(map(tuple, rows.collect())) == [
        ("test", None, [3.0, 4.0]), ("train", 2.0, [0.1, 1e-7]), ("train", 2.0, [0.1, 1e-7])]
    with pytest.raises(ERRORS):
        convert_numeric_files(spark, train, _write(scratch, "bad.csv", "3.0;x\n"), f"{scratch}/tables", 2)


@pytest.mark.parametrize("labels,feats", [("1\n2\n3\n", "1;2\n3;4\n"), ("1\n2\n", "1;2\n3;4\n5;6\n"),
                                          ("1\n\n2\n", "1;2\n3;4\n5;6\n")])
def test_positional_join_fails_on_unmatched_or_blank(spark, scratch, labels, feats):
    with pytest.raises(ERRORS):
        positional_join(spark, _write(scratch, "y.csv", labels), _write(scratch, "x.csv", feats)).collect()


def test_csv_round_trip_and_parquet(spark, scratch):
    df = spark.createDataFrame([(3, 1.0, 0.1, 2.5), (1, 4.0, -3.0, 1e-7), (2, 0.0, 1e300, 7.0)],
                               "row_id long, label double, c0 double, c1 double")
    labeled_csv_sink(df, scratch + "/out", ["label", "c0", "c1"], ["row_id"])
    back = read_numeric_csv(spark, scratch + "/out", labeled=True).collect()
    assert [tuple(r) for r in back] == [(4.0, -3.0, 1e-7), (0.0, 1e300, 7.0), (1.0, 0.1, 2.5)]
    csv_to_parquet(spark, scratch + "/out", scratch + "/pq", labeled=True)
    assert spark.read.parquet(scratch + "/pq").count() == 3


def test_prediction_export_is_one_ordered_file(spark, scratch):
    import glob

    df = spark.createDataFrame([(i, float(i % 5)) for i in range(1000, 0, -1)], "row_id long, prediction double")
    prediction_csv_sink(df.repartition(7), "prediction", scratch + "/p", ["row_id"])
    files = glob.glob(scratch + "/p/part-*")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == [f"{float(i % 5)}" for i in range(1, 1001)]


def test_sinks_refuse_an_existing_folder_unless_told(spark, scratch):
    df = spark.createDataFrame([(1, 2.0)], "row_id long, prediction double")
    prediction_csv_sink(df, "prediction", scratch + "/p", ["row_id"])
    with pytest.raises(ERRORS):
        prediction_csv_sink(df, "prediction", scratch + "/p", ["row_id"])
    prediction_csv_sink(df, "prediction", scratch + "/p", ["row_id"], overwrite=True)
    with pytest.raises(ERRORS):
        labeled_csv_sink(df, scratch + "/p", ["prediction"], ["row_id"])


def test_prediction_export_in_sorted_parts(spark, scratch):
    import glob

    df = spark.createDataFrame([(i, float(i % 5)) for i in range(3000, 0, -1)], "row_id long, prediction double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prediction_csv_sink(df.repartition(7), "prediction", scratch + "/p", ["row_id"], single_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = []
    files = sorted(glob.glob(scratch + "/p/part-*"))
    assert len(files) > 1
    for f in files:
        with open(f) as fh:
            lines += fh.read().splitlines()
    assert lines == [f"{float(i % 5)}" for i in range(1, 3001)]


def test_file_ingestion_builds_five_outputs_once(spark, scratch):
    from canopy.plans.file_ingestion import ingest_numeric_files

    labels = _write(scratch, "y.csv", "2\n0\n4\n1\n")
    feats = _write(scratch, "x.csv", "1;2\n3;4\n5;6\n7;8\n")
    test = _write(scratch, "t.csv", "9;9\n1;0\n")
    paths = ingest_numeric_files(spark, labels, feats, test, scratch + "/out")
    import glob

    with open(sorted(glob.glob(paths["train_csv"] + "/part-*"))[0]) as fh:
        first = fh.readline().strip()
    assert first == "2.0;1.0;2.0"
    train = spark.read.parquet(paths["train"]).orderBy("row_id").collect()
    assert [tuple(r) for r in train] == [(1, 2.0, 1.0, 2.0), (2, 0.0, 3.0, 4.0), (3, 4.0, 5.0, 6.0), (4, 1.0, 7.0, 8.0)]
    assert spark.read.parquet(paths["y_train"]).columns == ["row_id", "label"]
    assert [tuple(r) for r in spark.read.parquet(paths["test"]).orderBy("row_id").collect()] == [(1, 9.0, 9.0), (2, 1.0, 0.0)]
    stamp = os.path.getmtime(paths["x_train"] + "/_SUCCESS")
    ingest_numeric_files(spark, labels, feats, test, scratch + "/out")
    assert os.path.getmtime(paths["x_train"] + "/_SUCCESS") == stamp
