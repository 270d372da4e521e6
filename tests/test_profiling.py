"""Profiles of the observations: SQL comparisons, brute-force checks and the export round trip."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest

from canopy.plans import profiling
from canopy.sources.tables import FEATURES
from canopy.workspace import job_dir
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["class_counts", "distinct_classes", "specialist_labels", "tree_split_candidates"])
def test_matches_sql(spark, data_root, tables, name):
    path = f"{data_root}/{tables}"
    if not os.path.exists(f"{path}/observations.parquet"):
        pytest.skip(f"no tables in {path}")
    assert_same(getattr(profiling, name)(spark, path), duck(path, getattr(profiling, name.upper() + "_SQL")))


def _close(got, want):
    return got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_feature_profile(spark, sf001):
    got = {r.feature: r for r in profiling.feature_profile(spark, sf001).collect()}
    want = duck(sf001, profiling.FEATURE_PROFILE_SQL).set_index("feature")
    assert set(got) == set(FEATURES)
    for f, r in got.items():
        w = want.loc[f]
        assert r.n == w.n and r.min == w["min"] and r.max == w["max"]
        assert _close(r.mean, w["mean"]) and _close(r.stddev, w["stddev"])


def test_feature_covariance(spark, sf001):
    got = profiling.feature_covariance(spark, sf001).toPandas()
    assert len(got) == 180 * 181 // 2
    x = np.array(spark.read.parquet(f"{sf001}/observations.parquet").select(*FEATURES).collect(), dtype=float)
    cov = np.cov(x, rowvar=False)
    assert np.allclose(got.covariance, cov[got.i, got.j], rtol=1e-9, atol=1e-12)


def test_covariance_of_one_row_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert all(r.covariance is None for r in profiling.covariance_pairs(df, ["a", "b"]).collect())


def test_split_candidates_rank_condition(spark, sf001):
    got = profiling.tree_split_candidates(spark, sf001).toPandas()
    x = np.array(spark.read.parquet(f"{sf001}/observations.parquet").select(*FEATURES).collect(), dtype=float)
    n = len(x)
    assert len(got) == 180 * 31
    for f, g in got.groupby("feature"):
        g = g.sort_values("j")
        col = np.sort(x[:, f])
        assert np.all(np.diff(g.threshold) >= 0)
        for j, t in zip(g.j, g.threshold):
            assert col[0] <= t <= col[-1]
            rank = np.searchsorted(col, t, side="right")
            assert abs(rank - j * n / 32) <= 0.01 * n + 1


def test_export_round_trip(spark, sf001):
    lines = profiling.export_labeled_csv(spark, sf001)
    obs = spark.read.parquet(f"{sf001}/observations.parquet").orderBy("obs_id").collect()
    files = sorted(glob.glob(job_dir(spark, "export_labeled_csv", sf001, ["observations"]) + "/lines/part-*"))
    text = []
    for f in files:
        with open(f) as fh:
            text += fh.read().splitlines()
    assert len(text) == len(obs) == lines.count()
    for line, row in zip(text, obs):
        values = [float(v) for v in line.split(";")]
        assert values == [row.label] + [row[c] for c in FEATURES]
