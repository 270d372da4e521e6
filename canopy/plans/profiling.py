"""Profiles of the labeled observations: class balance, per-feature summary,
feature covariance, tree split candidates, binary specialist labels and a
delimited export.

All statistics are single-pass aggregates with map-side partial results: a
task emits one fixed-size partial (means, quantile sketches, a d x d cross
product) no matter how many rows it reads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.labels import binarize_labels_multi
from canopy.operators import metrics
from canopy.sources.tables import FEATURES, observations
from canopy.sources.writers import delimited_lines
from canopy.workspace import job_dir

CLASS_COUNTS_SQL = "SELECT label, count(*)::BIGINT AS n FROM observations GROUP BY label"


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows per class, repeated rows included."""
    return metrics.class_counts(observations(spark, tables_dir))


DISTINCT_CLASSES_SQL = """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS position
FROM (SELECT DISTINCT label FROM observations)
"""


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes present, ascending, with their 0-based position."""
    return metrics.distinct_labels(observations(spark, tables_dir))


SPECIALIST_LABELS_SQL = """
SELECT obs_id, label,
       CASE WHEN label = 4 THEN 0.0 ELSE 1.0 END AS label4,
       CASE WHEN label = 0 THEN 0.0 ELSE 1.0 END AS label0,
       CASE WHEN label = 3 THEN 0.0 ELSE 1.0 END AS label3
FROM observations
"""


def specialist_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three binary labels the ensemble's specialists train on (0.0 = target class)."""
    obs = observations(spark, tables_dir).select("obs_id", "label")
    return binarize_labels_multi(obs, (4.0, 0.0, 3.0))


FEATURE_PROFILE_SQL = """
SELECT 'c' || pos AS feature, count(*)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (SELECT unnest(range(180)) AS pos,
             unnest([""" + ", ".join(FEATURES) + """]) AS v FROM observations)
GROUP BY pos
"""


def _long_features(df: DataFrame) -> DataFrame:
    """One row per (row, feature position): ``position, value``.  The rows are
    generated inside the scan stage and aggregated map-side per position, so
    only 180 partial rows per task reach the shuffle."""
    return df.select(F.posexplode(F.array(*FEATURES)).alias("position", "value"))


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every feature."""
    stats = _long_features(observations(spark, tables_dir)).groupBy("position").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return stats.select(F.concat(F.lit("c"), F.col("position")).alias("feature"), "n", "mean", "stddev", "min", "max")


FEATURE_COVARIANCE_SQL = """
WITH long AS (
  SELECT obs_id, unnest(range(180)) AS i, unnest([""" + ", ".join(FEATURES) + """]) AS v FROM observations)
SELECT a.i::INTEGER AS i, b.i::INTEGER AS j, covar_samp(a.v, b.v) AS covariance
FROM long a JOIN long b ON a.obs_id = b.obs_id AND a.i <= b.i
GROUP BY a.i, b.i
"""


def covariance_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample covariance of every column pair i <= j: ``i, j, covariance``.

    Two passes: the column means, then per partition the centred cross
    products X'X of its rows in one NumPy product (Arrow batches), emitted as
    d(d+1)/2 partial sums; Spark adds the partials per pair.  Shuffle volume
    is fixed per partition, independent of its row count.
    """
    d = len(columns)
    stats = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in columns]).first()
    n = int(stats["_n"])
    means = np.array([stats[c] if stats[c] is not None else 0.0 for c in columns], dtype="float64")
    iu, ju = np.triu_indices(d)

    def partial(batches):
        acc = np.zeros((d, d))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64") - means
            acc += x.T @ x
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "s": acc[iu, ju]})

    sums = df.select(*columns).mapInPandas(partial, "i int, j int, s double").groupBy("i", "j").agg(
        F.sum("s").alias("s")
    )
    return sums.select("i", "j", (F.col("s") / F.lit(n - 1) if n > 1 else F.lit(None).cast("double")).alias("covariance"))


def feature_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of every pair of the 180 features (the matrix PCA decomposes)."""
    return covariance_pairs(observations(spark, tables_dir), FEATURES)


# While the row count is below the sketch accuracy the thresholds are exact:
# for each j, the smallest value whose rank reaches j / 32 of the rows.
TREE_SPLIT_CANDIDATES_SQL = """
WITH long AS (SELECT unnest(range(180)) AS feature, unnest([""" + ", ".join(FEATURES) + """]) AS v FROM observations),
r AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY feature) AS n FROM long),
j AS (SELECT unnest(range(1, 32)) AS j)
SELECT r.feature::INTEGER AS feature, j.j::INTEGER AS j, min(r.v) AS threshold
FROM r JOIN j ON r.rn >= j.j / 32 * r.n GROUP BY r.feature, j.j
"""


def tree_split_candidates(spark: SparkSession, tables_dir: str, bins: int = 32,
                          accuracy: int = 10000) -> DataFrame:
    """``bins - 1`` approximate quantile thresholds per feature (j / bins for j = 1..bins-1).

    One ``percentile_approx`` sketch per feature position, merged across
    partitions; the rank error is at most n / ``accuracy``, and every threshold
    is an observed value."""
    qs = [j / bins for j in range(1, bins)]
    per_feature = _long_features(observations(spark, tables_dir)).groupBy("position").agg(
        F.percentile_approx("value", qs, accuracy).alias("thresholds"))
    return per_feature.select(
        F.col("position").cast("int").alias("feature"), F.posexplode("thresholds").alias("pos", "threshold")
    ).select("feature", (F.col("pos") + 1).cast("int").alias("j"), "threshold")


def export_labeled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labeled table as headerless ``label;c0;...;c179`` lines in obs_id order.

    Returns ``obs_id, line``.  Doubles are written in a form that reads back
    as exactly the same value."""
    obs = observations(spark, tables_dir)
    lines = obs.select("obs_id", delimited_lines(obs, ["label", *FEATURES]).alias("line"))
    out = job_dir(spark, "export_labeled_csv", tables_dir, ["observations"]) + "/lines"
    lines.orderBy("obs_id").select("line").write.mode("overwrite").text(out)
    return lines
