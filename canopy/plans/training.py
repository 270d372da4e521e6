"""Training runs over the labeled observations and their reports.

Every run fits on the ``observations`` table (label + c0..c179) and reports
on the rows it names: the training rows themselves, or a held-out fifth
(``obs_id mod 5 = 0``) that the models never see.

Reports are DataFrames: the percentage confusion matrix
(``label, prediction, n, support, pct``) plus the overall ``accuracy`` on
every row, or one-vs-rest outcome counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.labels import binarize_label
from canopy.operators import metrics
from canopy.operators.models import (
    NUM_CLASSES,
    EnsembleSpec,
    FittedFeatures,
    Specialist,
    run_concurrently,
)
from canopy.operators.trees import DEFAULT_BINS, DEFAULT_DEPTH, SEED, declare_classes, fit_tree, tree_classifier
from canopy.sources.tables import FEATURES, experiments, observations

BASE_K = 79
# One-vs-rest PCA widths per target class 0..4.
ONE_VS_REST_K = {0.0: 100, 1.0: 140, 2.0: 131, 3.0: 140, 4.0: 165}


def holdout_split(df: DataFrame, column: str = "obs_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): rows with ``column mod folds = 0`` are held out."""
    held = F.pmod(F.col(column), F.lit(folds)) == 0
    return df.where(~held), df.where(held)


def accuracy_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Percentage confusion matrix with the overall accuracy on every row."""
    cm = metrics.confusion_matrix_pct(scored, label, prediction)
    everything = Window.partitionBy()  # the matrix has at most K^2 rows
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(everything)
    return cm.withColumn("accuracy", correct / F.sum("n").over(everything)).select(
        "label", "prediction", "n", "support", "pct", "accuracy"
    )


def recall_by_model(scored: DataFrame) -> DataFrame:
    """Per model and true class, from rows of model, label and result: support, correct, recall,
    and the model's accuracy over all classes."""
    right = F.col("label") == F.col("result")
    counts = scored.groupBy("model", "label").agg(
        F.count(F.lit(1)).alias("support"), F.count_if(right).alias("correct"))
    totals = counts.groupBy("model").agg((F.sum("correct") / F.sum("support")).alias("accuracy"))
    return counts.join(totals, "model").select(
        "model", "label", "support", "correct", (F.col("correct") / F.col("support")).alias("recall"), "accuracy")


# ---------------------------------------------------------------- jobs


def multiclass_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA (k 79) + five-class tree on all observations; training accuracy and confusion.

    The fitted model is kept (see :mod:`canopy.plans.model_store`) for scoring."""
    from canopy.plans.model_store import multiclass_on_observations

    model = multiclass_on_observations(spark, tables_dir)
    return accuracy_report(model.transform(observations(spark, tables_dir)))


def _basis(spark: SparkSession, tables_dir: str, part: str = "all"):
    from canopy.plans.model_store import pca_basis

    return pca_basis(spark, tables_dir, part)


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA (k 79) + tree fitted on four fifths; accuracy and confusion on the held-out fifth."""
    from canopy.plans.model_store import multiclass_on_training_split

    held = holdout_split(observations(spark, tables_dir))[1]
    return accuracy_report(multiclass_on_training_split(spark, tables_dir).transform(held))


def ensemble_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tree + class 4, 0, 3 specialists on all observations; training accuracy and confusion."""
    from canopy.plans.model_store import ensemble_on_observations

    model = ensemble_on_observations(spark, tables_dir)
    return accuracy_report(model.transform(observations(spark, tables_dir)), "label", "result")


def ensemble_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ensemble fitted on four fifths, evaluated on the held-out fifth."""
    from canopy.plans.model_store import ensemble_on_training_split

    held = holdout_split(observations(spark, tables_dir))[1]
    return accuracy_report(ensemble_on_training_split(spark, tables_dir).transform(held), "label", "result")


def ensemble_holdout_specialists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts, recall and false positives per true negative of each of
    the ensemble's specialists (fitted on four fifths) on the held-out fifth --
    the held-out view for choosing their PCA widths."""
    from canopy.plans.model_store import ensemble_on_training_split

    held = holdout_split(observations(spark, tables_dir))[1]
    scored = ensemble_on_training_split(spark, tables_dir).transform(held)
    spec = ensemble_spec_default()
    unpivot = ", ".join(f"{float(s.target)}D, {int(s.pca_k)}, prediction{s.suffix}" for s in spec.specialists)
    rows = scored.selectExpr("label", f"stack({len(spec.specialists)}, {unpivot}) AS (target, pca_k, pred)")
    truth = F.when(F.col("label") == F.col("target"), F.lit(0.0)).otherwise(F.lit(1.0))
    counts = metrics.one_vs_rest_counts(rows.withColumn("truth", truth), "truth", "pred", ["target", "pca_k"])
    return metrics.one_vs_rest_rates(counts).select(
        "target", F.col("pca_k").cast("int").alias("pca_k"), "tp", "fn", "fp", "tn", "target_recall", "fp_per_tn")


def one_vs_rest_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One binary tree per class (target encoded 0.0) with its own PCA width;
    recall of the target class and false positives per true negative."""
    obs = observations(spark, tables_dir)
    targets = sorted(ONE_VS_REST_K)
    binary = {f"label{int(t)}": binarize_label("label", t) for t in targets}
    feats = FittedFeatures(obs.withColumns(binary), FEATURES, sorted(set(ONE_VS_REST_K.values())),
                           keep=list(binary), basis=_basis(spark, tables_dir))
    try:
        def fit(t: float):
            k = ONE_VS_REST_K[t]
            return fit_tree(feats.projected, f"label{int(t)}", f"pca{k}", 2, prefix=str(int(t)))
        trees = run_concurrently([lambda t=t: fit(t) for t in targets])
    finally:
        feats.release()
    scored = PipelineModel([feats.assembler, *feats.pca_stages, *trees]).transform(obs)
    # All five outcome tables in one pass over the scored rows.
    unpivot = ", ".join(f"{float(t)}D, label{int(t)}, prediction{int(t)}" for t in targets)
    rows = scored.withColumns(binary).selectExpr(f"stack({len(targets)}, {unpivot}) AS (target, truth, pred)")
    counts = metrics.one_vs_rest_rates(metrics.one_vs_rest_counts(rows, "truth", "pred", ["target"]))
    k_of = F.create_map(*[x for t in targets for x in (F.lit(float(t)), F.lit(ONE_VS_REST_K[t]))])
    return counts.select(
        "target", k_of[F.col("target")].cast("int").alias("pca_k"), "target_rows", "tp", "fn", "fp", "tn",
        "target_recall", "fp_per_tn",
    )


def _experiment_rows(spark: SparkSession, tables_dir: str) -> list:
    # The experiment table is a small configuration list (one row per run).
    return experiments(spark, tables_dir).orderBy("experiment_id").collect()


def run_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and score every configured experiment on all observations.

    The kept 180-component PCA of the observations serves all experiments
    (each reads its own slice); trees are fitted as concurrent jobs.  multiclass: training accuracy;
    one_vs_rest / specialist: recall of the target and FP per TN; ensemble:
    accuracy of its base tree overridden by the specialist experiments in
    priority order.
    """
    obs = observations(spark, tables_dir)
    exps = _experiment_rows(spark, tables_dir)
    widths = sorted({int(e["pca_k"]) for e in exps})
    targets = sorted({float(e["target_class"]) for e in exps if e["target_class"] is not None})
    binary = {f"label{int(t)}": binarize_label("label", t) for t in targets}
    feats = FittedFeatures(obs.withColumns(binary), FEATURES, widths, keep=["label", *binary],
                           basis=_basis(spark, tables_dir))

    def tree_of(e) -> tuple[str, int, int]:
        binary_kind = e["kind"] in ("one_vs_rest", "specialist")
        return f"label{int(e['target_class'])}" if binary_kind else "label", int(e["pca_k"]), int(e["max_depth"])

    def fit(label: str, k: int, depth: int):
        classes = NUM_CLASSES if label == "label" else 2
        return fit_tree(feats.projected, label, f"pca{k}", classes, depth, prefix=f"_{label}_{k}_{depth}")

    def prediction(e) -> F.Column:
        return F.col("prediction_{}_{}_{}".format(*tree_of(e)))

    try:  # experiments that ask for the same tree share it
        trees = run_concurrently([lambda t=t: fit(*t) for t in sorted({tree_of(e) for e in exps})])
    finally:
        feats.release()
    by_id = {int(e["experiment_id"]): e for e in exps}
    scored = PipelineModel([feats.assembler, *feats.pca_stages, *trees]).transform(obs.withColumns(binary))
    specialists = sorted((e for e in exps if e["kind"] == "specialist"), key=lambda e: e["priority"])
    stats = []
    for eid, e in by_id.items():
        pred = prediction(e)
        if e["kind"] in ("one_vs_rest", "specialist"):
            truth = F.col(f"label{int(e['target_class'])}")
            stats += [F.count_if((truth == 0) & (pred == 0)).alias(f"tp_{eid}"),
                      F.count_if((truth == 0) & (pred == 1)).alias(f"fn_{eid}"),
                      F.count_if((truth == 1) & (pred == 0)).alias(f"fp_{eid}"),
                      F.count_if((truth == 1) & (pred == 1)).alias(f"tn_{eid}")]
        elif e["kind"] == "ensemble":
            result = pred
            for s in reversed(specialists):
                result = F.when(prediction(s) == 0.0, F.lit(float(s["target_class"]))).otherwise(result)
            stats.append(F.avg((result == F.col("label")).cast("double")).alias(f"acc_{eid}"))
        else:
            stats.append(F.avg((pred == F.col("label")).cast("double")).alias(f"acc_{eid}"))
    # One pass computes every experiment's statistics; the result is one row.
    one = scored.agg(*stats)
    per_exp = []
    for eid, e in by_id.items():
        if e["kind"] in ("one_vs_rest", "specialist"):
            tp, fn, fp, tn = (F.col(f"{m}_{eid}") for m in ("tp", "fn", "fp", "tn"))
            acc = F.lit(None).cast("double")
            recall = F.when(tp + fn > 0, tp / (tp + fn))
            fpt = F.when(tn > 0, fp / tn)
        else:
            acc, recall, fpt = F.col(f"acc_{eid}"), F.lit(None).cast("double"), F.lit(None).cast("double")
        per_exp.append(F.struct(
            F.lit(eid).cast("long").alias("experiment_id"), F.lit(e["kind"]).alias("kind"),
            F.lit(int(e["pca_k"])).alias("pca_k"), F.lit(int(e["max_depth"])).alias("max_depth"),
            acc.cast("double").alias("accuracy"), recall.cast("double").alias("target_recall"),
            fpt.cast("double").alias("fp_per_tn"),
        ))
    return one.select(F.inline(F.array(*per_exp)))


def pca_k_holdout_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of every multiclass experiment; marks the best width.

    PCA is fitted once on the training four fifths (all components, kept);
    each experiment's tree reads its own slice."""
    train, held = holdout_split(observations(spark, tables_dir))
    exps = [e for e in _experiment_rows(spark, tables_dir) if e["kind"] == "multiclass"]
    widths = sorted({int(e["pca_k"]) for e in exps})
    feats = FittedFeatures(train, FEATURES, widths, keep=["label"], basis=_basis(spark, tables_dir, "train"))
    try:
        trees = run_concurrently([
            lambda e=e: fit_tree(feats.projected, "label", f"pca{int(e['pca_k'])}", NUM_CLASSES,
                                 int(e["max_depth"]), prefix=f"_e{int(e['experiment_id'])}")
            for e in exps
        ])
    finally:
        feats.release()
    scored = PipelineModel([feats.assembler, *feats.pca_stages, *trees]).transform(held)
    accs = scored.agg(*[
        F.avg((F.col(f"prediction_e{int(e['experiment_id'])}") == F.col("label")).cast("double"))
        .alias(f"acc_{int(e['experiment_id'])}") for e in exps
    ])
    rows = accs.select(F.inline(F.array(*[
        F.struct(F.lit(int(e["experiment_id"])).cast("long").alias("experiment_id"),
                 F.lit(int(e["pca_k"])).alias("pca_k"), F.lit(int(e["max_depth"])).alias("max_depth"),
                 F.col(f"acc_{int(e['experiment_id'])}").alias("holdout_accuracy"))
        for e in exps
    ])))
    best = Window.orderBy(F.desc("holdout_accuracy"), "pca_k", "max_depth", "experiment_id")
    return rows.withColumn("chosen", F.row_number().over(best) == 1)


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and accuracy of four kinds of model on the held-out fifth, all on the same 79 projections.

    tree: the multiclass tree.  weighted_tree: the same, with classes of equal total weight.  forest: 100
    trees on resampled rows with 9 random inputs at a split.  linear: multinomial logistic regression
    on scaled inputs with a small penalty."""
    train, held = holdout_split(observations(spark, tables_dir))
    feats = FittedFeatures(train, FEATURES, [BASE_K], basis=_basis(spark, tables_dir, "train"))
    inputs = f"pca{BASE_K}"
    try:
        sizes = feats.projected.groupBy("label").agg((1 / F.count(F.lit(1))).alias("weight"))
        rows = declare_classes(feats.projected.join(F.broadcast(sizes), "label"), "label", NUM_CLASSES)  # five rows

        def named(estimator, name: str):
            return estimator.setPredictionCol(name).setProbabilityCol(f"p_{name}").setRawPredictionCol(f"r_{name}")

        forest = RandomForestClassifier(labelCol="label", featuresCol=inputs, numTrees=100, maxDepth=DEFAULT_DEPTH,
                                        maxBins=DEFAULT_BINS, featureSubsetStrategy="9", seed=SEED)
        # Spark halves the penalty: half of 0.01 times the squared coefficients.
        linear = LogisticRegression(labelCol="label", featuresCol=inputs, family="multinomial", regParam=0.01, maxIter=200)
        kinds = {
            "tree": tree_classifier("label", inputs),
            "weighted_tree": tree_classifier("label", inputs).setWeightCol("weight"),
            "forest": forest,
            "linear": linear,
        }
        models = run_concurrently([lambda n=n, e=e: named(e, n).fit(rows) for n, e in kinds.items()])
    finally:
        feats.release()
    scored = PipelineModel([feats.assembler, *feats.pca_stages, *models]).transform(held)
    results = F.explode(F.create_map(*[c for n in kinds for c in (F.lit(n), F.col(n))])).alias("model", "result")
    return recall_by_model(scored.select("label", results))


def ensemble_spec_default() -> EnsembleSpec:
    """Base tree at k 79; specialists for classes 4, 0, 3 at k 165, 100, 140 (override order)."""
    return EnsembleSpec(BASE_K, 5, (Specialist(4.0, 165), Specialist(0.0, 100), Specialist(3.0, 140)))


__all__ = [
    "accuracy_report", "classifier_comparison", "ensemble_holdout_evaluation", "ensemble_holdout_specialists", "ensemble_training_run",
    "holdout_evaluation",
    "holdout_split", "multiclass_training_run", "one_vs_rest_training_run", "pca_k_holdout_search",
    "run_experiments",
]
