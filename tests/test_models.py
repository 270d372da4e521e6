"""PCA, trees and the training pipelines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from canopy.operators.features import assembler, fit_pca, projection_array, select_features
from canopy.operators.models import EnsembleSpec, Specialist, fit_ensemble, fit_multiclass
from canopy.operators.trees import fit_tree, tree_nodes
from canopy.plans import projection, scoring, training
from canopy.sources.tables import FEATURES


def test_select_features_rules():
    cols = ["obs_id", "label", "c0", "label4", "c1"]
    assert select_features(cols) == ["c0", "label4", "c1"]
    assert select_features(cols, exclude_containing="label") == ["c0", "c1"]


def test_pca_does_not_subtract_the_mean(spark):
    df = spark.createDataFrame([(8.0, 5.0), (12.0, 5.0), (10.0, 4.0), (10.0, 6.0)], "c0 double, c1 double")
    vec = assembler(["c0", "c1"]).transform(df)
    basis = fit_pca(vec, 2)
    assert basis.explained.tolist() == pytest.approx([0.8, 0.2])
    assert np.allclose(basis.loadings, np.eye(2))
    out = PipelineModel(basis.stages([2])).transform(vec).select(projection_array("pca2")).collect()
    assert [tuple(r[0]) for r in out] == [(8.0, 5.0), (12.0, 5.0), (10.0, 4.0), (10.0, 6.0)]


def test_pca_matches_numpy(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    x = np.array(obs.select(*FEATURES).collect(), dtype=float)
    evals, evecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(evals)[::-1][:20]
    want = evecs[:, order]
    idx = np.argmax(np.abs(want), axis=0)
    want = want * np.where(want[idx, np.arange(20)] < 0, -1.0, 1.0)
    basis = fit_pca(assembler(FEATURES).transform(obs), 20)
    assert np.allclose(basis.loadings, want, atol=1e-8)
    assert np.allclose(basis.explained, evals[order] / evals.sum(), rtol=1e-9)


def test_kept_basis_slice_equals_narrow_fit(spark, sf001):
    from canopy.plans.model_store import pca_basis

    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    narrow = fit_pca(assembler(FEATURES).transform(obs), 79)
    wide = pca_basis(spark, sf001)
    assert wide.k == 180
    assert np.allclose(wide.loadings[:, :79], narrow.loadings, atol=1e-10)
    assert np.allclose(wide.explained[:79], narrow.explained, rtol=1e-12)


def test_pca_components_laws(spark, sf001):
    rows = projection.pca_components(spark, sf001).toPandas()
    assert len(rows) == 79 * 180
    m = rows.pivot(index="feature", columns="component", values="loading").to_numpy()
    assert np.allclose(m.T @ m, np.eye(79), atol=1e-8)
    explained = rows.groupby("component").explained.first().to_numpy()
    assert np.all(np.diff(explained) <= 1e-15)


def test_variance_curve(spark, sf001):
    curve = projection.pca_variance_curve(spark, sf001).orderBy("k").toPandas()
    assert len(curve) == 180 and curve.cumulative.iloc[-1] == pytest.approx(1.0)
    assert np.all(np.diff(curve.explained) <= 1e-15)


def test_multi_projection_slices_agree(spark, sf001):
    for r in projection.pca_multi_projection(spark, sf001).limit(20).collect():
        for k in (79, 100, 140):
            assert r[f"pca{k}"] == pytest.approx(r["pca165"][:k], rel=1e-12, abs=1e-12)


def test_tree_on_separable_rows(spark, scratch):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0), (0.0, 3.0), (1.0, 7.0), (1.0, 8.0), (1.0, 9.0)],
                               "label double, c0 double")
    vec = assembler(["c0"]).transform(df)
    tree = fit_tree(vec, "label", "features", 2)
    nodes = tree_nodes(spark, tree, scratch + "/tree").orderBy("node_id").collect()
    assert len(nodes) == 3
    assert [n.depth for n in nodes] == [0, 1, 1]
    assert nodes[0].threshold == 5.0 and nodes[0].feature == 0 and not nodes[0].is_leaf
    assert tree.transform(vec).where("prediction != label").count() == 0


def test_shared_pca_ensemble_equals_separate_fits(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    spec = EnsembleSpec(8, 5, (Specialist(4.0, 12), Specialist(0.0, 10)))
    together = fit_ensemble(obs, FEATURES, spec).transform(obs).select("obs_id", "prediction", "prediction4",
                                                                         "prediction0", "result")
    base = fit_multiclass(obs, FEATURES, 8).transform(obs).select("obs_id", "prediction")
    spec4 = fit_multiclass(obs.withColumn("label", F.when(F.col("label") == 4, 0.0).otherwise(1.0)), FEATURES, 12)
    # A binary label declared with five classes still predicts 0 or 1.
    p4 = spec4.transform(obs).select("obs_id", F.col("prediction").alias("p4"))
    joined = together.join(base.withColumnRenamed("prediction", "b"), "obs_id").join(p4, "obs_id")
    assert joined.where("prediction != b").count() == 0
    assert joined.where("prediction4 != p4").count() == 0
    law = F.when(F.col("prediction4") == 0, 4.0).when(F.col("prediction0") == 0, 0.0).otherwise(F.col("prediction"))
    assert joined.where(F.col("result") != law).count() == 0


def test_multiclass_training_run_laws(spark, sf001):
    report = training.multiclass_training_run(spark, sf001).toPandas()
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    n = obs.count()
    assert report.n.sum() == n
    largest = obs.groupBy("label").count().agg(F.max("count")).first()[0]
    assert report.accuracy.iloc[0] >= largest / n
    assert report.accuracy.nunique() == 1
    assert (report.pct == (100 * report.n // report.support)).all()


def test_leaf_scores_laws(spark, sf001):
    leaves = scoring.tree_leaf_scores(spark, sf001).toPandas()
    assert all(len(r) == 5 for r in leaves.raw)
    for raw, pred, prob in zip(leaves.raw, leaves.prediction, leaves.probability):
        assert raw[int(pred)] > 0 and float(np.argmax(raw)) == pred
        assert np.allclose(np.array(raw) / sum(raw), prob)
    counts = leaves.raw.apply(tuple).value_counts()
    for v, rows in counts.items():
        assert rows % sum(v) == 0


def test_one_vs_rest_laws(spark, sf001):
    rows = training.one_vs_rest_training_run(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/observations.parquet").count()
    assert sorted(r.target for r in rows) == [0.0, 1.0, 2.0, 3.0, 4.0]
    for r in rows:
        assert r.tp + r.fn == r.target_rows and r.tp + r.fn + r.fp + r.tn == n


def test_holdout_search_chooses_one(spark, sf001):
    rows = training.pca_k_holdout_search(spark, sf001).collect()
    assert len(rows) == 14 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.holdout_accuracy, -r.pca_k, -r.max_depth, -r.experiment_id))
    assert best.chosen


def test_scoring_exports_in_line_order(spark, sf001):
    import glob

    scored = scoring.score_test_ensemble(spark, sf001).orderBy("batch", "line_no").collect()
    from canopy.workspace import job_dir

    files = glob.glob(job_dir(spark, "score_test_ensemble", sf001, ["observations", "test_lines"]) + "/results/part-*")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == [str(r.result) for r in scored]


def test_holdout_specialists_laws(spark, sf001):
    rows = training.ensemble_holdout_specialists(spark, sf001).collect()
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    held = obs.where("pmod(obs_id, 5) = 0")
    n = held.count()
    assert sorted((r.target, r.pca_k) for r in rows) == [(0.0, 100), (3.0, 140), (4.0, 165)]
    for r in rows:
        assert r.tp + r.fn + r.fp + r.tn == n
        assert r.tp + r.fn == held.where(f"label = {r.target}").count()


def test_tree_nodes_are_consistent(spark, sf001):
    nodes = {r.node_id: r for r in scoring.tree_model_nodes(spark, sf001).collect()}
    assert max(r.depth for r in nodes.values()) <= 5
    for r in nodes.values():
        if not r.is_leaf:
            left, right = nodes[r.left_child], nodes[r.right_child]
            assert left.depth == right.depth == r.depth + 1
            assert left.rows + right.rows == r.rows


def test_kinds_of_classifier_on_the_same_rows(spark, sf001):
    rows = training.classifier_comparison(spark, sf001).collect()
    held = spark.read.parquet(f"{sf001}/observations.parquet").where("pmod(obs_id, 5) = 0")
    support = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    models = {r.model for r in rows}
    assert models == {"tree", "weighted_tree", "forest", "linear"}
    for model in models:
        found = {r.label: r for r in rows if r.model == model}
        assert {label: r.support for label, r in found.items()} == support
        accuracy = sum(r.correct for r in found.values()) / sum(support.values())
        assert all(r.accuracy == pytest.approx(accuracy) and r.recall == r.correct / r.support for r in found.values())
    [tree] = {r.accuracy for r in rows if r.model == "tree"}
    assert tree == training.holdout_evaluation(spark, sf001).first().accuracy
