"""Fitted model pipelines: multiclass, one-vs-rest and the override ensemble.

Every fitted model is a ``PipelineModel`` made only of Spark's built-in
stages (assembler, PCA, sign flip, slicers, trees, a SQL override), so it can
be saved, reloaded and applied to new rows without refitting.

Fitting persists the projected vectors for the duration of the fit and
releases them afterwards; independent trees are fitted as
concurrent Spark jobs so small fits share the cluster instead of queueing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.sql import DataFrame

from canopy.functions.labels import binarize_label
from canopy.operators.features import PcaBasis, assembler, fit_pca
from canopy.operators.trees import DEFAULT_DEPTH, fit_tree

NUM_CLASSES = 5


@dataclass(frozen=True)
class Specialist:
    """A binary tree for one rare class: predicts 0.0 when it claims the row."""

    target: float
    pca_k: int
    max_depth: int = DEFAULT_DEPTH

    @property
    def suffix(self) -> str:
        return str(int(self.target))


@dataclass(frozen=True)
class EnsembleSpec:
    """A multiclass base tree overridden by specialists in priority order."""

    base_k: int = 79
    base_depth: int = DEFAULT_DEPTH
    specialists: tuple[Specialist, ...] = field(default_factory=lambda: (
        Specialist(4.0, 165), Specialist(0.0, 100), Specialist(3.0, 140),
    ))

    @property
    def widths(self) -> list[int]:
        return sorted({self.base_k, *(s.pca_k for s in self.specialists)})


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Run independent Spark fits as concurrent jobs and return their results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def override_stage(specialists: Sequence[Specialist], base: str = "prediction",
                   output: str = "result") -> SQLTransformer:
    """SQL stage adding the served class: the first specialist predicting 0.0
    sets its class, else the base prediction stands (NULL never overrides)."""
    whens = " ".join(
        f"WHEN prediction{s.suffix} = 0.0 THEN CAST({float(s.target)} AS DOUBLE)" for s in specialists
    )
    expr = f"CASE {whens} ELSE {base} END" if specialists else base
    return SQLTransformer(statement=f"SELECT *, {expr} AS {output} FROM __THIS__")


class FittedFeatures:
    """Projected training vectors shared by several tree fits.

    PCA's passes read the columnar input directly (only the feature columns
    are scanned); the widest projection, of which every tree reads a slice, is
    persisted, spilling to disk when memory is short, until :meth:`release`."""

    def __init__(self, train: DataFrame, feature_cols: Sequence[str], widths: Sequence[int],
                 keep: Sequence[str] = ("label",), basis: PcaBasis | None = None):
        self.assembler = assembler(feature_cols)
        vectors = self.assembler.transform(train).select(*keep, "features")
        self.basis = basis if basis is not None else fit_pca(vectors.select("features"), max(widths))
        self.pca_stages = self.basis.stages(widths)
        widest = f"pca{max(widths)}"
        projected = PipelineModel(self.basis.stages([max(widths)])).transform(vectors)
        self.cached = projected.select(*keep, widest).persist(StorageLevel.MEMORY_AND_DISK)
        # Fill the cache once, before concurrent fits could each compute the
        # same partitions on different executors.
        self.rows = self.cached.count()
        narrower = [VectorSlicer(inputCol=widest, outputCol=f"pca{k}", indices=list(range(k)))
                    for k in widths if k < max(widths)]
        self.projected = PipelineModel(narrower).transform(self.cached)

    def release(self) -> None:
        self.cached.unpersist()


def fit_multiclass(train: DataFrame, feature_cols: Sequence[str], pca_k: int = 79,
                   max_depth: int = DEFAULT_DEPTH, label: str = "label",
                   basis: PcaBasis | None = None) -> PipelineModel:
    """Assemble -> PCA(k) -> multiclass tree, fitted on ``train``.  A ``basis``
    already fitted on the same rows (at k or wider) is sliced instead of refitting."""
    feats = FittedFeatures(train, feature_cols, [pca_k], keep=[label], basis=basis)
    try:
        tree = fit_tree(feats.projected, label, f"pca{pca_k}", NUM_CLASSES, max_depth)
    finally:
        feats.release()
    return PipelineModel([feats.assembler, *feats.pca_stages, tree])


def fit_ensemble(train: DataFrame, feature_cols: Sequence[str], spec: EnsembleSpec = EnsembleSpec(),
                 label: str = "label", basis: PcaBasis | None = None) -> PipelineModel:
    """One PCA fit at the widest width (or the given ``basis``), a base tree and
    one binary tree per specialist, merged by the priority override into ``result``."""
    binary = {f"label{s.suffix}": binarize_label(label, s.target) for s in spec.specialists}
    feats = FittedFeatures(train.withColumns(binary), feature_cols, spec.widths, keep=[label, *binary], basis=basis)
    try:
        tasks = [lambda: fit_tree(feats.projected, label, f"pca{spec.base_k}", NUM_CLASSES, spec.base_depth)]
        for s in spec.specialists:
            tasks.append(lambda s=s: fit_tree(feats.projected, f"label{s.suffix}", f"pca{s.pca_k}", 2,
                                              s.max_depth, prefix=s.suffix))
        trees = run_concurrently(tasks)
    finally:
        feats.release()
    return PipelineModel([feats.assembler, *feats.pca_stages, *trees, override_stage(spec.specialists)])
