"""Distances between distributions against exact ones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.operators.distribution import cell_counts, cut_points, greatest_distances
from canopy.plans import drift
from tests.compare import duck


def _exact(a: np.ndarray, b: np.ndarray) -> float:
    at = np.unique(np.concatenate([a, b]))
    shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (a, b)]
    return np.abs(shares[0] - shares[1]).max()


def test_distances_of_skewed_and_repeated_values(spark):
    rng = np.random.default_rng(4)
    known = np.column_stack([rng.lognormal(0, 3, 40_000), rng.integers(0, 3, 40_000), np.full(40_000, 7.0)])
    groups = {"moved": known[:5000] * [1.3, 1, 1] + [0, 0, 1e-9], "few": known[:2], "same": known}
    columns = ["a", "b", "c"]
    reference = spark.createDataFrame(known.tolist(), columns).withColumn("group", F.lit("all")).repartition(7)
    rows = [(name, *map(float, row)) for name, part in groups.items() for row in part]
    cuts = cut_points(reference, columns)
    [all_known] = cell_counts(reference, columns, cuts, "group").collect()
    found = cell_counts(spark.createDataFrame(rows, ["group", *columns]).repartition(5), columns, cuts, "group").collect()
    assert {r["group"] for r in found} == set(groups)
    for r in found:
        got = greatest_distances(np.frombuffer(r["counts"], np.int64), np.frombuffer(all_known["counts"], np.int64), cuts)
        assert got == pytest.approx([_exact(groups[r["group"]][:, k], known[:, k]) for k in range(3)], abs=0.01)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_feature_drift_matches_sql(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    if not os.path.exists(f"{path}/test_lines.parquet"):
        pytest.skip(f"no tables in {path}")
    expected = {(str(r.month)[:10], r.feature): (r.n, r.distance) for r in duck(path, drift.FEATURE_DRIFT_SQL).itertuples()}
    found = {(str(r.month), r.feature): (r.n, r.distance) for r in drift.feature_drift(spark, path).collect()}
    assert found.keys() == expected.keys()
    for key, (n, distance) in found.items():
        assert n == expected[key][0] and distance == pytest.approx(expected[key][1], abs=0.01)
