"""True classes that arrive after scoring: labeled test lines, evaluation, backlog and retraining."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from canopy.operators.models import fit_ensemble
from canopy.plans import feedback, monitoring, scoring
from canopy.plans.model_store import default_ensemble, ensemble_on_observations
from canopy.sources.tables import FEATURES
from canopy.workspace import job_dir
from tests.compare import assert_same, duck

T = [dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc) for day in range(1, 9)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(f"{path}/score_log.parquet"):
        pytest.skip(f"no tables in {path}")
    return path


def test_labeled_test_set_matches_sql(spark, tables):
    assert_same(feedback.labeled_test_set(spark, tables), duck(tables, feedback.LABELED_TEST_SET_SQL))


def test_version_comparison_matches_sql(spark, tables):
    found = monitoring.version_comparison(spark, tables)
    assert_same(found, duck(tables, monitoring.VERSION_COMPARISON_SQL))
    assert found.count() > 0
    assert found.where("both_right + only_a_right + only_b_right + none_right <> lines").count() == 0


def test_learned_override_matches_sql(spark, tables):
    assert_same(monitoring.learned_override(spark, tables), duck(tables, monitoring.LEARNED_OVERRIDE_SQL))


def test_current_predictions_match_sql_and_leave_the_backlog_open(spark, tables):
    found = feedback.current_predictions(spark, tables)
    assert_same(found, duck(tables, feedback.CURRENT_PREDICTIONS_SQL))
    backlog = duck(tables, feedback.SCORE_BACKLOG_LINES_SQL)
    assert found.where("result IS NULL").count() == len(backlog) > 0
    out = job_dir(spark, "current_predictions", tables, ["test_lines", "score_log"])
    [file] = glob.glob(f"{out}/results/part-*")
    with open(file) as lines:
        expected = ["" if r.result is None else str(r.result) for r in found.orderBy("batch", "line_no").collect()]
        assert [line.strip('"') for line in lines.read().splitlines()] == expected


def test_late_and_conflicting_classes(spark):
    # made-up log rows: a later class wins, one without a time is earliest, ids settle ties
    rows = [
        ("a", 1, 1.0, T[3], 5), ("a", 1, 2.0, T[4], 1), ("a", 1, 2.0, T[4], 1), ("a", 1, 0.0, None, 9),
        ("a", 2, 1.0, T[3], 5), ("a", 2, 3.0, T[3], 7), ("a", 2, None, T[5], 8),
        ("A", 2, 4.0, None, 1), ("A", 2, 0.0, None, 3), ("b", 1, None, None, 2),
    ]
    log = spark.createDataFrame(rows, "batch string, line_no long, label double, labeled_at timestamp, score_id long")
    found = {(r.batch, r.line_no): r.label for r in feedback.true_classes(log.orderBy(F.rand(1))).collect()}
    assert found == {("a", 1): 2.0, ("a", 2): 3.0, ("A", 2): 0.0}


def test_versions_on_lines_scored_by_both(spark, scratch):
    # made-up log rows; only the latest score of a version on a line counts
    rows = [
        (1, "x", 1, "v1", T[0], 1.0, 1.0), (1, "x", 1, "v1", T[0], 1.0, 1.0), (2, "x", 1, "v1", T[1], 2.0, 1.0),
        (3, "x", 1, "v2", T[0], 1.0, 1.0), (4, "x", 1, "V2", T[0], 3.0, 1.0), (5, "x", 2, "v2", T[0], 1.0, 1.0),
        (6, "x", 3, "v1", T[0], 4.0, 4.0), (7, "x", 3, "v2", T[0], 4.0, 4.0), (8, "y", 3, "v2", T[0], 4.0, None),
    ]
    log = spark.createDataFrame(rows, "score_id long, batch string, line_no long, model_version string, "
                                      "scored_at timestamp, prediction double, label double")
    specialists = {c: F.lit(None).cast("double") for c in ("prediction4", "prediction0", "prediction3")}
    log.withColumns(specialists).write.parquet(f"{scratch}/score_log.parquet")
    found = sorted(tuple(r) for r in monitoring.version_comparison(spark, scratch).collect())
    assert found == [("V2", "v1", 1, 0, 0, 0, 1), ("V2", "v2", 1, 0, 0, 1, 0), ("v1", "v2", 2, 1, 0, 1, 0)]


def test_ensemble_evaluation_counts_each_labeled_line_once(spark, tables):
    found = feedback.ensemble_test_evaluation(spark, tables).collect()
    scored = {(r.batch, r.line_no): r.result for r in scoring.score_test_ensemble(spark, tables).collect()}
    pairs = [(r.label, scored[r.batch, r.line_no]) for r in feedback.labeled_test_set(spark, tables).collect()]
    classes = {c for pair in pairs for c in pair}
    expected = {(a, b): pairs.count((a, b)) for a in {a for a, _ in pairs} for b in classes}
    assert {(r.label, r.prediction): r.n for r in found} == expected
    accuracy = sum(a == b for a, b in pairs) / len(pairs)
    for r in found:
        assert r.support == sum(a == r.label for a, _ in pairs)
        assert r.pct == 100 * r.n // r.support and r.accuracy == pytest.approx(accuracy)


def test_backlog_is_scored_once_and_again_after_a_resend(spark, tables):
    found = feedback.score_backlog(spark, tables)
    assert_same(found.select("batch", "line_no", "reason"), duck(tables, feedback.SCORE_BACKLOG_LINES_SQL))
    columns = ["batch", "line_no", *scoring.ENSEMBLE_COLUMNS]
    assert found.select(*columns).exceptAll(scoring.score_test_ensemble(spark, tables).select(*columns)).count() == 0


def test_log_of_scores_gains_only_what_is_missing(spark, sf001, scratch):
    model, log = ensemble_on_observations(spark, sf001), f"{scratch}/log"
    lines = scoring.test_rows(spark, sf001)
    first = feedback.append_scores(model, lines.where("line_no = 1"), log).count()
    assert feedback.append_scores(model, lines.where("line_no = 1"), log).count() == first > 0
    again = lines.where("line_no <= 2").withColumn(  # one batch comes a second time
        "received_at", F.when(F.col("batch") == lines.agg(F.min("batch")).first()[0], F.lit(T[0])).otherwise(F.col("received_at")))
    full = feedback.append_scores(model, again, log)
    entries = full.groupBy("batch", "line_no", "received_at").count()
    assert full.count() == entries.count() == again.count() + 1


def test_retrained_ensemble_equals_a_plain_fit(spark, sf001):
    found = {(r.model, r.label): r for r in feedback.retrain_with_feedback(spark, sf001).collect()}
    lines = feedback.labeled_lines(spark, sf001)
    held, new = lines.where("pmod(line_no, 5) = 1"), lines.where("pmod(line_no, 5) <> 1")
    known = spark.read.parquet(f"{sf001}/observations.parquet").select("label", *FEATURES)
    plain = fit_ensemble(known.union(new.select("label", *FEATURES)), FEATURES, default_ensemble())
    for name, model in (("current", ensemble_on_observations(spark, sf001)), ("retrained", plain)):
        pairs = [(r.label, r.result) for r in model.transform(held).select("label", "result").collect()]
        for label in {a for a, _ in pairs}:
            support, correct = sum(a == label for a, _ in pairs), pairs.count((label, label))
            accuracy = sum(a == b for a, b in pairs) / len(pairs)
            assert tuple(found.pop((name, label)))[2:] == (support, correct, correct / support, pytest.approx(accuracy))
    assert not found
