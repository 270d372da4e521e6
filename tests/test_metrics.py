"""Evaluation operators on small hand-made tables with known answers."""

from __future__ import annotations

from fractions import Fraction

import pytest

from canopy.functions.labels import decided_by, served_class
from canopy.operators import metrics
from canopy.plans.training import accuracy_report

TEN_ROWS = [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (1, 1), (1, 3), (2, 0), (2, 1)]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame([(float(a), float(b)) for a, b in TEN_ROWS], "label double, prediction double")


def test_confusion_matrix_keeps_predicted_only_classes(ten):
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(ten).collect()}
    assert len(cells) == 3 * 4  # true classes 0-2, columns 0-3
    assert cells[(1.0, 3.0)] == 1 and cells[(2.0, 2.0)] == 0
    assert sum(cells.values()) == 10


def test_truncated_percentages(ten):
    pct = {(r.label, r.prediction): r.pct for r in metrics.confusion_matrix_pct(ten).collect()}
    assert [pct[(0.0, p)] for p in (0.0, 1.0, 2.0, 3.0)] == [66, 33, 0, 0]
    assert [pct[(1.0, p)] for p in (0.0, 1.0, 2.0, 3.0)] == [20, 60, 0, 20]
    assert [pct[(2.0, p)] for p in (0.0, 1.0, 2.0, 3.0)] == [50, 50, 0, 0]


def test_per_class_and_weighted_metrics(ten):
    rows = {r.label: r for r in metrics.per_class_metrics(ten).collect()}
    expect = {0.0: (3, Fraction(1, 2), Fraction(2, 3), Fraction(4, 7), Fraction(2, 7)),
              1.0: (5, Fraction(3, 5), Fraction(3, 5), Fraction(3, 5), Fraction(2, 5)),
              2.0: (2, 0, 0, 0, 0)}
    for label, (support, p, r, f1, fpr) in expect.items():
        row = rows[label]
        assert row.support == support
        assert row.precision == pytest.approx(float(p)) and row.recall == pytest.approx(float(r))
        assert row.f1 == pytest.approx(float(f1)) and row.fpr == pytest.approx(float(fpr))
    w = metrics.weighted_metrics(ten).first()
    assert w.n == 10 and w.accuracy == pytest.approx(0.5)
    assert w.weighted_precision == pytest.approx(9 / 20) and w.weighted_recall == pytest.approx(0.5)
    assert w.weighted_f1 == pytest.approx(33 / 70) and w.weighted_fpr == pytest.approx(2 / 7)


def test_metrics_match_spark_evaluator(spark, ten):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    w = metrics.weighted_metrics(ten).first()
    for name, value in [("accuracy", w.accuracy), ("weightedPrecision", w.weighted_precision),
                        ("weightedRecall", w.weighted_recall), ("weightedFMeasure", w.weighted_f1),
                        ("weightedFalsePositiveRate", w.weighted_fpr)]:
        ev = MulticlassClassificationEvaluator(metricName=name)
        assert ev.evaluate(ten) == pytest.approx(value), name


def test_single_class_fpr_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert metrics.per_class_metrics(df).where("label = 1.0").first().fpr is None
    assert metrics.weighted_metrics(df).first().weighted_fpr is None


# Outcome counts of five one-vs-rest trees on 3,489 training rows, with the
# recall and FP-per-TN figures they must reproduce exactly.
GOLDEN = [
    (47, 66, 14, 3362, 0.415929203539823, 0.004164187983343248, (41, 58, 0, 99)),
    (746, 418, 441, 1884, 0.6408934707903781, 0.2340764331210191, (64, 35, 18, 81)),
    (779, 742, 543, 1425, 0.5121630506245891, 0.38105263157894737, (51, 48, 27, 72)),
    (186, 395, 110, 2798, 0.32013769363166955, 0.039313795568263046, (32, 67, 3, 96)),
    (38, 72, 9, 3370, 0.34545454545454546, 0.0026706231454005935, (34, 65, 0, 99)),
]


@pytest.mark.parametrize("tp,fn,fp,tn,recall,fp_per_tn,pct", GOLDEN)
def test_one_vs_rest_golden(spark, tp, fn, fp, tn, recall, fp_per_tn, pct):
    rows = [(0.0, 0.0)] * tp + [(0.0, 1.0)] * fn + [(1.0, 0.0)] * fp + [(1.0, 1.0)] * tn
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = metrics.one_vs_rest_rates(metrics.one_vs_rest_counts(df)).first()
    assert (r.tp, r.fn, r.fp, r.tn, r.target_rows) == (tp, fn, fp, tn, tp + fn)
    assert r.target_recall == recall and r.fp_per_tn == fp_per_tn
    cells = {(c.label, c.prediction): c.pct for c in metrics.confusion_matrix_pct(df).collect()}
    assert (cells[(0.0, 0.0)], cells[(0.0, 1.0)], cells[(1.0, 0.0)], cells[(1.0, 1.0)]) == pct


def test_accuracy_report_golden_ratio(spark):
    # 1988 of 3489 rows right.
    rows = [(1.0, 1.0)] * 1988 + [(1.0, 2.0)] * (3489 - 1988)
    df = spark.createDataFrame(rows, "label double, prediction double")
    assert accuracy_report(df).first().accuracy == 0.5697907709945543


def test_priority_override_truth_table(spark):
    rows = []
    for p4 in (0.0, 1.0, None):
        for p0 in (0.0, 1.0, None):
            for p3 in (0.0, 1.0, None):
                for base in (0.0, 2.0, 3.0, 4.0):
                    rows.append((p4, p0, p3, base))
    df = spark.createDataFrame(rows, "prediction4 double, prediction0 double, prediction3 double, prediction double")
    for r in df.select("*", served_class().alias("result"), decided_by().alias("by")).collect():
        if r.prediction4 == 0.0:
            want, by = 4.0, "class4"
        elif r.prediction0 == 0.0:
            want, by = 0.0, "class0"
        elif r.prediction3 == 0.0:
            want, by = 3.0, "class3"
        else:
            want, by = r.prediction, "base"
        assert (r.result, r.by) == (want, by)
