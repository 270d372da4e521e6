"""The fitted trees against a plain NumPy decision tree built from the rules
the models promise: up to 31 quantile thresholds per feature (a 32-bin tree),
Gini impurity, depth at most 5, no minimum gain or leaf size, ties to the
lowest feature and threshold, and a leaf predicting its majority class
(lowest class on ties)."""

from __future__ import annotations

import numpy as np
import pytest

from canopy.plans import projection, scoring


def thresholds(values: np.ndarray, n_splits: int = 31) -> list[float]:
    """Candidate thresholds: every midpoint when few distinct values exist,
    otherwise the midpoints closest to each multiple of n / (n_splits + 1)."""
    vals, counts = np.unique(values, return_counts=True)
    if len(vals) - 1 <= n_splits:
        return [(a + b) / 2.0 for a, b in zip(vals[:-1], vals[1:])]
    stride = len(values) / (n_splits + 1)
    out, current, target = [], counts[0], stride
    for i in range(1, len(vals)):
        previous = current
        current += counts[i]
        if abs(previous - target) < abs(current - target):
            out.append((vals[i - 1] + vals[i]) / 2.0)
            target += stride
    return out


def gini(counts: np.ndarray) -> float:
    total = counts.sum()
    if total == 0:
        return 0.0
    impurity = 1.0
    for c in counts:
        impurity -= (c / total) * (c / total)
    return impurity


def grow(x: np.ndarray, y: np.ndarray, rows: np.ndarray, cuts: list[list[float]], k: int, depth: int,
         max_depth: int) -> dict:
    counts = np.bincount(y[rows], minlength=k).astype(float)
    node = {"counts": counts, "prediction": int(np.argmax(counts))}
    if depth == max_depth:
        return node
    parent = gini(counts)
    best = (0.0, None, None)
    for f in range(x.shape[1]):
        for t in cuts[f]:
            left = rows[x[rows, f] <= t]
            right = rows[x[rows, f] > t]
            if len(left) == 0 or len(right) == 0:
                continue
            lc = np.bincount(y[left], minlength=k).astype(float)
            rc = np.bincount(y[right], minlength=k).astype(float)
            gain = parent - (len(left) / len(rows)) * gini(lc) - (len(right) / len(rows)) * gini(rc)
            if gain > best[0]:
                best = (gain, f, t)
    if best[1] is None:
        return node
    f, t = best[1], best[2]
    node["split"] = (f, t)
    node["left"] = grow(x, y, rows[x[rows, f] <= t], cuts, k, depth + 1, max_depth)
    node["right"] = grow(x, y, rows[x[rows, f] > t], cuts, k, depth + 1, max_depth)
    return node


def merge_same_leaves(node: dict) -> dict:
    """Bottom-up, two sibling leaves with the same prediction become one leaf
    holding their parent's counts, as fitted models store them."""
    if "split" not in node:
        return node
    left, right = merge_same_leaves(node["left"]), merge_same_leaves(node["right"])
    if "split" not in left and "split" not in right and left["prediction"] == right["prediction"]:
        return {"counts": node["counts"], "prediction": left["prediction"]}
    return {**node, "left": left, "right": right}


def leaf_of(node: dict, row: np.ndarray) -> dict:
    while "split" in node:
        f, t = node["split"]
        node = node["left"] if row[f] <= t else node["right"]
    return node


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_multiclass_tree_matches_bruteforce(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    proj = projection.pca_projection(spark, tables).orderBy("obs_id").toPandas()
    x = np.array(proj.projection.tolist())
    y = proj.label.to_numpy().astype(int)
    cuts = [thresholds(x[:, f]) for f in range(x.shape[1])]
    tree = merge_same_leaves(grow(x, y, np.arange(len(y)), cuts, 5, 0, 5))
    spark_scores = scoring.tree_leaf_scores(spark, tables).orderBy("obs_id").toPandas()
    assert (spark_scores.obs_id.to_numpy() == proj.obs_id.to_numpy()).all()
    for i, row in enumerate(x):
        leaf = leaf_of(tree, row)
        assert spark_scores.prediction[i] == leaf["prediction"]
        assert np.allclose(spark_scores.raw[i], leaf["counts"])


def test_ensemble_matches_bruteforce(spark, sf001):
    from canopy.plans import training

    multi = projection.pca_multi_projection(spark, sf001).orderBy("obs_id").toPandas()
    labels = projection.pca_projection(spark, sf001).orderBy("obs_id").toPandas().label.to_numpy().astype(int)

    def fit_predict(width: int, y: np.ndarray, k: int) -> np.ndarray:
        x = np.array(multi[f"pca{width}"].tolist())
        cuts = [thresholds(x[:, f]) for f in range(x.shape[1])]
        tree = merge_same_leaves(grow(x, y, np.arange(len(y)), cuts, k, 0, 5))
        return np.array([leaf_of(tree, row)["prediction"] for row in x])

    base = fit_predict(79, labels, 5)
    result = base.astype(float).copy()
    claimed = np.zeros(len(labels), dtype=bool)
    for target, width in ((4, 165), (0, 100), (3, 140)):
        binary = np.where(labels == target, 0, 1)
        says = fit_predict(width, binary, 2) == 0
        result[says & ~claimed] = target
        claimed |= says
    want: dict[tuple[float, float], int] = {}
    for t, r in zip(labels, result):
        want[(float(t), float(r))] = want.get((float(t), float(r)), 0) + 1
    got = {(r.label, r.prediction): r.n for r in training.ensemble_training_run(spark, sf001).collect() if r.n > 0}
    assert got == want
