"""Operators on embeddings against NumPy, on made-up vectors."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from canopy.llm import bidiagonal, embedding_duplicates, whitening

NAN, INF = float("nan"), float("inf")
UNUSABLE = [None, [1.0, None], [NAN, 1.0], [INF, 0.0]]


def _frame(spark, vectors: list, kind: str = "double"):
    return spark.createDataFrame(list(enumerate(vectors)), f"vec_id long, embedding array<{kind}>").repartition(5)


def _links(vectors: list, cosine: float = 0.9) -> dict[int, tuple[int, int]]:
    """Links and the smallest id reachable of each vector, from all pairs."""
    width = max(len(v or []) for v in vectors)
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        if v is not None and all(c is not None and np.isfinite(c) for c in v):
            row[: len(v)] = v
    lengths = np.linalg.norm(rows, axis=1)
    near = rows @ rows.T >= cosine * np.outer(lengths, lengths)
    near &= np.outer(lengths > 0, lengths > 0) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in group:
        group = reduce(np.minimum, [group, np.where(near, group, len(rows)).min(axis=1)])
    return {k: (int(near[k].sum()), int(group[k])) for k in range(len(rows))}


def test_linked_vectors_match_all_pairs(spark, monkeypatch):
    # small parts and intervals, so that several are joined with each other
    monkeypatch.setattr(embedding_duplicates, "_PART", 16)
    monkeypatch.setattr(embedding_duplicates, "_INTERVAL_BYTES", 8 * 6 * 50)
    rng = np.random.default_rng(5)
    vectors = [[3 * x for x in v] for v in rng.normal(size=(300, 6)).tolist()]
    copies = [(np.array(vectors[k % 40]) + rng.normal(0, 0.3, 6)).tolist() for k in range(200)]
    odd = [*UNUSABLE, [], [0.0] * 6, [-0.0, 1.0], [0.0, 1.0], [0.0, 2e300, 0.0]]
    vectors += copies + [vectors[0]] * 70 + odd
    found = embedding_duplicates.linked(_frame(spark, vectors)).collect()
    expected = _links([[c / 1e300 for c in v] if v == odd[-1] else v for v in vectors])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert len({group for _, group in expected.values()}) > 60


def test_no_vectors_and_only_unusable_ones(spark):
    assert embedding_duplicates.linked(_frame(spark, [])).count() == 0
    found = embedding_duplicates.linked(_frame(spark, UNUSABLE)).collect()
    assert {tuple(r) for r in found} == {(k, 0, k) for k in range(4)}
    for vectors in ([], UNUSABLE, [[1.0, 2.0]] * 3):  # nothing varies
        frame = _frame(spark, vectors)
        assert whitening.whiten(frame, whitening.fit(frame)).count() == 0


@pytest.mark.parametrize("repeated", [False, True])
def test_leading_singular_vectors(repeated):
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(30, 30))
    if repeated:
        u, _, v = np.linalg.svd(matrix)
        matrix = u @ np.diag([9.0] * 6 + [1.0] * 20 + [0.0] * 4) @ v
    values, directions, every = bidiagonal.leading(matrix, 4)
    assert np.allclose(every, np.linalg.svd(matrix, compute_uv=False) ** 2, atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-11)
    assert np.allclose(directions.T @ directions, np.eye(4), atol=1e-13)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(200, 7)) * [5, 3, 2, 1, 1, 1, 1] + 4).tolist()
    frame = _frame(spark, vectors + vectors[:50] + UNUSABLE + [[1.5]], "float")
    fitted = whitening.fit(frame)
    fixed = np.floor(256 * np.array([*vectors, [1.5] + [0] * 6], np.float32).astype(float)).astype(int)
    assert fitted.n == 201 and (fitted.sums == fixed.sum(axis=0)).all() and fitted.identity_error < 1e-10
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(frame, fitted).collect()}
    assert len(found) == 4 * 251
    values, vectors = np.linalg.eigh(np.cov(fixed.T.astype(float), bias=True))
    for k in range(4):
        expected = (fixed - fixed.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([found[i, k + 1]["whitened"] for i in range(200)])
        assert np.allclose(np.abs(got), np.abs(expected[:200]), atol=1e-9)
        assert fitted.explained[k] == pytest.approx(values[-1 - k] / values.sum())
    deviations = [int(np.square(201 * row - fixed.sum(axis=0)).sum()) for row in fixed]
    assert [found[i, 1]["deviation"] for i in range(200)] == deviations[:200]
