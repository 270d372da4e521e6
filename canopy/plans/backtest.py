"""Replay of the year: what accuracy would each month have seen from the rows delivered before it?"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.times import utc_month
from canopy.operators.features import Moments, PcaBasis, moments_by, pca_of_covariance
from canopy.operators.models import fit_multiclass, run_concurrently
from canopy.plans.ingestion import ingest_training_tables
from canopy.plans.training import BASE_K
from canopy.sources.tables import FEATURES, label_lines, train_lines
from canopy.sources.writers import write_once
from canopy.workspace import job_dir

#: Months whose models are fitted at the same time; each keeps the projection of its rows.
WORKERS = 4


def rows_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested training rows (label, c0..c179) in a folder for each month of arrival, written once."""
    raw = ["train_lines", "label_lines"]
    paths = ingest_training_tables(spark, train_lines(spark, tables_dir), label_lines(spark, tables_dir),
                                   job_dir(spark, "ingest_training_set", tables_dir, raw))
    folder = f"{job_dir(spark, 'monthly_backtest', tables_dir, raw)}/rows"

    def rows() -> DataFrame:
        training = spark.read.parquet(paths["training"])
        return training.select("label", *FEATURES, utc_month("received_at").alias("month")).hint("rebalance", "month")

    write_once(spark, folder, rows, partition_by=["month"])
    return spark.read.schema(f"label double, {', '.join(f'{c} double' for c in FEATURES)}, month date").parquet(folder)


def backtest(rows: DataFrame, k: int = BASE_K) -> DataFrame:
    """Fit the multiclass model before each month of ``rows`` (month, label, c0..c179) and test it on that month.

    A month is tested if two rows or more came earlier.  Each month's moments are computed
    once and added up, so its components take no pass over earlier rows; only
    the tree reads them.  Nothing that a month's result depends on includes later rows.
    """
    spark = rows.sparkSession
    first = rows.agg(F.min("month")).first()[0]
    means = rows.where(F.col("month") == F.lit(first)).agg(*[F.avg(c) for c in FEATURES]).first()
    moments = moments_by(rows, FEATURES, "month", np.array([m or 0.0 for m in means]))
    months = sorted(moments)

    def test(month: dt.date, earlier: Moments, basis: PcaBasis) -> tuple:
        model = fit_multiclass(rows.where(F.col("month") < F.lit(month)), FEATURES, k, basis=basis)
        tested = model.transform(rows.where(F.col("month") == F.lit(month)))
        correct = tested.where("prediction = label").count()
        return month, earlier.n, moments[month].n, correct, correct / moments[month].n

    before = [(month, reduce(add, [moments[m] for m in months[:k]])) for k, month in enumerate(months) if k]
    # One after the other: the decomposition library that Spark uses isn't safe for several threads at first.
    tested = [(month, earlier, pca_of_covariance(spark, earlier.covariance(), k)) for month, earlier in before if earlier.n >= 2]
    found = run_concurrently([lambda t=t: test(*t) for t in tested], WORKERS)
    return spark.createDataFrame(found, "month date, train_rows long, test_rows long, correct long, accuracy double")


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the k 79 multiclass model on each month's training rows when fitted on all earlier ones."""
    return backtest(rows_by_month(spark, tables_dir))
