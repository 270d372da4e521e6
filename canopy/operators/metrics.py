"""Evaluation of predictions against ground truth.

Everything starts from the **pair counts** -- one ``groupBy(label,
prediction).count()`` with map-side partial aggregation, so at most
``groups x K^2`` rows (K classes) ever leave the scan stage.  Confusion
matrices, percentages, per-class and weighted metrics are all computed from
those few rows; nothing that grows with the data is collected.

Every function takes the label and prediction column names and optional
grouping columns (``by``), so the same code serves one model's training
scores and a per-model-version report over the scoring log.

Division by zero yields NULL, never NaN or Infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pair_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Rows per (by..., label, prediction): columns ``by..., label, prediction, n``."""
    return df.groupBy(
        *by,
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))


def class_counts(df: DataFrame, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Rows per true class: ``by..., label, n``."""
    return df.groupBy(*by, F.col(label).cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """The classes present, ascending, with their 0-based ``position``."""
    classes = df.select(F.col(label).cast("double").alias("label")).distinct()
    # The class list is tiny (one row per class), so a global ordering is cheap.
    return classes.withColumn(
        "position", (F.row_number().over(Window.orderBy("label")) - 1).cast("int")
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label: ``by..., n, correct, accuracy``."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")
    ).withColumn("accuracy", _ratio(F.col("correct"), F.col("n")))


def _over(by: Sequence[str], *extra: str) -> Window:
    # Windows here only ever run over the pair-count table (at most groups x K^2 rows).
    return Window.partitionBy(*by, *extra)


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Counts per (true class, predicted class) with zero cells included.

    Rows are the true classes that occur; columns are every class that occurs as
    a label or a prediction in the group, so no row is lost when a model
    predicts a class that is never a true label.  Output:
    ``by..., label, prediction, n``.

    Everything after the pair counts works on that tiny table in one lineage
    (a map of counts per true class, the group's classes by a window), so the
    input is scanned once and no join is needed.
    """
    pc = counts if counts is not None else pair_counts(df, label, prediction, by)
    per_label = pc.groupBy(*by, "label").agg(
        F.map_from_entries(F.collect_list(F.struct("prediction", "n"))).alias("_counts")
    )
    seen = F.array_union(F.array("label"), F.map_keys("_counts"))
    per_label = per_label.withColumn("_classes", F.array_distinct(F.flatten(F.collect_list(seen).over(_over(by)))))
    cells = per_label.select(*by, "label", F.explode("_classes").alias("prediction"), "_counts")
    return cells.select(
        *by, "label", "prediction", F.coalesce(F.col("_counts")[F.col("prediction")], F.lit(0)).cast("long").alias("n")
    )


def confusion_matrix_pct(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """:func:`confusion_matrix` plus ``support`` (rows of the true class) and
    ``pct`` = floor(100 * n / support) in exact integer arithmetic, so a row of
    percentages may sum to less than 100."""
    cm = confusion_matrix(df, label, prediction, by, counts)
    return cm.withColumn("support", F.sum("n").over(_over(by, "label")).cast("long")).withColumn(
        "pct", F.expr("cast((100 * n) div support as int)")
    )


def per_class_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Precision, recall, F1 and false-positive rate for each true class.

    For class c: ``tp`` = rows with label c predicted c, ``fp`` = rows predicted
    c whose label is not c.  precision = tp/(tp+fp), 0 when c is never
    predicted; recall = tp/support; f1 = 2PR/(P+R), 0 when both are 0;
    fpr = fp/(N - support), NULL when every row has label c.
    Output: ``by..., label, support, tp, fp, precision, recall, f1, fpr``.

    Computed from the zero-filled confusion cells with window sums (per true
    class, per predicted class, per group); the diagonal cell of each true
    class then carries every figure.
    """
    cells = confusion_matrix(df, label, prediction, by, counts)
    m = cells.withColumns({
        "support": F.sum("n").over(_over(by, "label")),
        "_predicted": F.sum("n").over(_over(by, "prediction")),
        "_total": F.sum("n").over(_over(by)),
    }).where(F.col("label") == F.col("prediction"))
    m = m.withColumns({"tp": F.col("n"), "fp": (F.col("_predicted") - F.col("n")).cast("long")})
    precision = F.when(F.col("tp") + F.col("fp") > 0, _ratio(F.col("tp"), F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = _ratio(F.col("tp"), F.col("support"))
    m = m.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2.0 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    fpr = _ratio(F.col("fp"), F.col("_total") - F.col("support"))
    return m.withColumns({"f1": f1, "fpr": fpr}).select(
        *by, "label", F.col("support").cast("long").alias("support"),
        F.col("tp").cast("long").alias("tp"), "fp", "precision", "recall", "f1", "fpr",
    )


def weighted_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 and FPR.

    Output: ``by..., n, accuracy, weighted_precision, weighted_recall,
    weighted_f1, weighted_fpr``; ``weighted_fpr`` is NULL when any class's FPR
    is undefined.  Weighted recall equals accuracy by construction.
    """
    pcm = per_class_metrics(df, label, prediction, by, counts)

    def wmean(c: str) -> Column:
        return F.sum(F.col(c) * F.col("support")) / F.sum("support")

    out = pcm.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        wmean("precision").alias("weighted_precision"),
        wmean("recall").alias("weighted_recall"),
        wmean("f1").alias("weighted_f1"),
        F.when(F.count_if(F.col("fpr").isNull()) == 0, wmean("fpr")).alias("weighted_fpr"),
    )
    return out


def one_vs_rest_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """The four outcome counts of a binary model whose **target class is 0.0**:
    ``tp`` (0 predicted 0), ``fn`` (0, 1), ``fp`` (1, 0), ``tn`` (1, 1), plus
    ``target_rows`` = tp + fn; all in one pass."""
    lab, pred = F.col(label), F.col(prediction)

    def cnt(a: float, b: float) -> Column:
        return F.count_if((lab == a) & (pred == b)).cast("long")

    return df.groupBy(*by).agg(
        cnt(0.0, 0.0).alias("tp"), cnt(0.0, 1.0).alias("fn"),
        cnt(1.0, 0.0).alias("fp"), cnt(1.0, 1.0).alias("tn"),
    ).withColumn("target_rows", F.col("tp") + F.col("fn"))


def one_vs_rest_rates(counts: DataFrame) -> DataFrame:
    """Adds ``target_recall`` = tp/(tp+fn) and ``fp_per_tn`` = fp/tn (NULL on a
    zero divisor) to :func:`one_vs_rest_counts` output."""
    return counts.withColumns({
        "target_recall": _ratio(F.col("tp"), F.col("tp") + F.col("fn")),
        "fp_per_tn": _ratio(F.col("fp"), F.col("tn")),
    })


def outcome_filter(df: DataFrame, label_value: float, prediction_value: float | None = None,
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows with a given true class, and optionally a given predicted class."""
    cond = F.col(label) == F.lit(float(label_value))
    if prediction_value is not None:
        cond = cond & (F.col(prediction) == F.lit(float(prediction_value)))
    return df.where(cond)
