"""How far the features of test lines have moved away from the rows that models are fitted on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.times import utc_month
from canopy.operators.distribution import cell_counts, cut_points, greatest_distances
from canopy.plans.ingestion import INGEST_TEST_SET_SQL
from canopy.plans.scoring import test_rows
from canopy.sources.tables import FEATURES, observations

# The exact distance: at every value that occurs in either table.
FEATURE_DRIFT_SQL = f"""
WITH latest AS (SELECT batch, CAST(date_trunc('month', max(received_at) AT TIME ZONE 'UTC') AS DATE) AS month
                FROM test_lines GROUP BY batch),
tested AS (SELECT month, unnest(range(180)) AS feature, unnest(features) AS v
           FROM ({INGEST_TEST_SET_SQL}) AS parsed JOIN latest ON parsed.batch = latest.batch),
known AS (SELECT unnest(range(180)) AS feature, unnest([{", ".join(FEATURES)}]) AS v FROM observations),
months AS (SELECT month, feature, count(*) AS n FROM tested GROUP BY ALL),
steps AS (SELECT month, feature, v, 1 AS new, 0 AS old FROM tested
          UNION ALL SELECT month, feature, v, 0, 1 FROM known JOIN months USING (feature)),
shares AS (SELECT month, feature, v,
                  sum(sum(new)) OVER w / sum(sum(new)) OVER (PARTITION BY month, feature) AS new,
                  sum(sum(old)) OVER w / sum(sum(old)) OVER (PARTITION BY month, feature) AS old
           FROM steps GROUP BY month, feature, v WINDOW w AS (PARTITION BY month, feature ORDER BY v))
SELECT month, feature::INTEGER AS feature, any_value(n)::BIGINT AS n, max(abs(new - old)) AS distance
FROM shares JOIN months USING (month, feature) GROUP BY month, feature
"""


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of arrival and feature: test rows, and the greatest distance between their distribution
    and that of the observations (Kolmogorov-Smirnov), at most 0.01 off."""
    known = observations(spark, tables_dir)
    cuts = cut_points(known, FEATURES)
    if not all(map(len, cuts)):  # nothing to compare with
        return spark.createDataFrame([], "month date, feature int, n long, distance double")
    row = cell_counts(known.select(F.lit(0).alias("every"), *FEATURES), FEATURES, cuts, "every").first()
    reference = np.frombuffer(row["counts"], np.int64)
    tested = test_rows(spark, tables_dir).select(utc_month("received_at").alias("month"), *FEATURES)

    def compare(batches):
        for pdf in batches:
            for month, data in zip(pdf["month"], pdf["counts"]):
                counts = np.frombuffer(data, np.int64)
                n = int(counts[: 2 * len(cuts[0]) + 1].sum())
                distances = greatest_distances(counts, reference, cuts)
                yield pd.DataFrame({"month": month, "feature": range(len(cuts)), "n": n, "distance": distances})

    counts = cell_counts(tested, FEATURES, cuts, "month")
    return counts.mapInPandas(compare, "month date, feature int, n long, distance double")
