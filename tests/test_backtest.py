"""The monthly replay against plain refits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.operators.features import fit_pca, assembler, moments_by, pca_of_covariance
from canopy.operators.models import fit_multiclass
from canopy.plans import backtest, ingestion
from canopy.sources.tables import FEATURES


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return backtest.rows_by_month(spark, f"{data_root}/sf0.1")


def test_components_from_added_moments(spark, rows):
    origin = np.zeros(180)
    moments = moments_by(rows, FEATURES, "month", origin)
    assert sum(m.n for m in moments.values()) == rows.count()
    total = sum(list(moments.values())[1:], list(moments.values())[0])
    values = rows.select(*FEATURES).toPandas().to_numpy()
    assert np.allclose(total.covariance(), np.cov(values.T), rtol=1e-9, atol=1e-9)
    plain = fit_pca(assembler(FEATURES).transform(rows).select("features"), 79)
    added = pca_of_covariance(spark, total.covariance(), 79)
    assert np.allclose(plain.loadings, added.loadings, atol=1e-6)
    assert np.allclose(plain.explained, added.explained)


def test_each_month_equals_a_plain_refit_and_later_months_change_nothing(spark, rows):
    found = {r.month: r for r in backtest.backtest(rows).collect()}
    sizes = {r.month: r.n for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for month, r in found.items():
        assert r.train_rows == sum(n for m, n in sizes.items() if m < month)
        assert r.test_rows == sizes[month] and r.accuracy == r.correct / r.test_rows
    months = sorted(found)
    assert months == sorted(sizes)[1:]
    for month in (months[3], months[-1]):
        model = fit_multiclass(rows.where(F.col("month") < F.lit(month)), FEATURES)
        plain = model.transform(rows.where(F.col("month") == F.lit(month))).where("prediction = label").count()
        assert found[month].correct == plain
    cut = months[4]
    shorter = backtest.backtest(rows.where(F.col("month") <= F.lit(cut))).collect()
    assert {r.month: r for r in shorter} == {m: r for m, r in found.items() if m <= cut}


def test_months_are_those_of_the_latest_file(spark, sf001):
    rows = backtest.rows_by_month(spark, sf001)
    assert rows.count() == ingestion.ingest_training_set(spark, sf001).count()
    latest = spark.read.parquet(f"{sf001}/train_lines.parquet").groupBy("batch").agg(F.max("received_at").alias("at")).collect()
    months = {r["batch"]: r["at"].astimezone(dt.timezone.utc).date().replace(day=1) for r in latest}
    expected = [months[r.batch] for r in ingestion.ingest_training_set(spark, sf001).select("batch").collect()]
    found = {r.month: r.n for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert found == {m: expected.count(m) for m in set(expected)}
    assert backtest.backtest(rows.limit(0)).count() == 0
    tested = backtest.backtest(rows).collect()  # early months have fewer rows than features
    assert min(r.train_rows for r in tested) < len(FEATURES) and sum(r.test_rows for r in tested) < rows.count()
