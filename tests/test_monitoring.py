"""Scoring-log reports against DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from canopy.plans import monitoring
from canopy.streaming import confusion
from tests.compare import assert_same, duck

WITH_SQL = [
    "score_log_dedup", "ensemble_override", "override_sources", "override_gain", "evaluation_report",
    "confusion_matrix", "confusion_matrix_pct", "per_class_metrics", "specialist_scores", "rows_by_outcome",
    "confusion_top_pairs", "daily_accuracy", "accuracy_by_batch", "served_class_counts", "distinct_scored_lines",
    "specialist_override_precision", "class_mix_by_month", "label_delay_quantiles",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(f"{path}/score_log.parquet"):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, tables, name):
    job = getattr(monitoring, name)
    assert_same(job(spark, tables), duck(tables, getattr(monitoring, name.upper() + "_SQL")))


def test_weighted_recall_equals_accuracy(spark, tables):
    for r in monitoring.evaluation_report(spark, tables).collect():
        assert r["weighted_recall"] == pytest.approx(r["accuracy"], rel=1e-12)


def test_confusion_cells_sum_to_labeled_rows(spark, tables):
    cm = monitoring.confusion_matrix(spark, tables).groupBy("model_version").agg(F.sum("n").alias("n"))
    expected = duck(tables, "SELECT model_version, count(*) AS n FROM (SELECT DISTINCT * FROM score_log) "
                            "WHERE label IS NOT NULL GROUP BY 1")
    assert dict(cm.rdd.map(tuple).collect()) == dict(zip(expected.model_version, expected.n))


def test_override_shares_sum_to_one(spark, tables):
    for r in monitoring.override_sources(spark, tables).groupBy("model_version").agg(F.sum("share")).collect():
        assert r[1] == pytest.approx(1.0)


def test_label_delay_quantiles_rank_condition(spark, tables):
    got = monitoring.label_delay_quantiles(spark, tables).collect()
    con = duckdb.connect()
    delays = con.execute(
        f"SELECT model_version, (epoch_us(labeled_at) - epoch_us(scored_at)) // 1000000 AS d "
        f"FROM (SELECT DISTINCT * FROM read_parquet('{tables}/score_log.parquet')) WHERE label IS NOT NULL"
    ).fetchall()
    per_version: dict[str, list[int]] = {}
    for v, d in delays:
        if d is not None:  # a labeled row without an arrival time has no delay
            per_version.setdefault(v, []).append(d)
    assert {r["model_version"] for r in got} == set(per_version)
    for r in got:
        values = per_version[r["model_version"]]
        n = len(values)
        assert r["delay_seconds"] in values
        rank = sum(1 for d in values if d <= r["delay_seconds"])
        assert abs(rank - r["q"] * n) <= 0.01 * n + 1


def test_distinct_scored_lines_within_two_percent(spark, tables):
    exact = duck(tables, "SELECT model_version, count(DISTINCT (batch, line_no)) AS n FROM score_log GROUP BY 1")
    want = dict(zip(exact.model_version, exact.n))
    got = {r["model_version"]: r["lines"] for r in monitoring.distinct_scored_lines(spark, tables).collect()}
    assert set(got) == set(want)
    for v, n in want.items():
        assert abs(got[v] - n) <= 0.02 * n


def test_streaming_confusion_counts_match_sql(spark, tables, tmp_path):
    log = confusion.score_log_stream(spark, tables, "score_log.parquet")
    target = confusion.confusion_count_stream(spark, log, str(tmp_path / "out"))
    assert_same(spark.read.parquet(target), duck(tables, confusion.STREAMING_CONFUSION_COUNTS_SQL))


@pytest.mark.parametrize("name", ["daily_accuracy", "served_class_counts", "class_mix_by_month"])
def test_days_and_months_ignore_the_session_time_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = getattr(monitoring, name)(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tests.compare import rows

    want = duck(sf001, getattr(monitoring, name.upper() + "_SQL"))
    assert rows(got, list(got.columns)) == rows(want, list(got.columns))
