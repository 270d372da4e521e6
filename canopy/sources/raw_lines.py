"""Raw line tables: one row per delivered line of a batch file.

Columns: ``batch`` (the file's batch name), ``line_no`` (1-based position in
the file), ``text`` and ``received_at`` (arrival time of this copy of the
file).  A batch may be delivered more than once; only the copy with the
greatest ``received_at`` counts.  Rows equal in (batch, line_no, received_at)
are stored copies of one line.

Which lines the latest copy has is found from the narrow key columns alone.
Texts are shuffled once, by batch and line number, so a huge batch is never
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.lines import check_feature_text, label_reason, label_value


def of_latest_copies(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``rows`` that belong to the latest copy of their batch in ``lines``."""
    latest = lines.groupBy("batch").agg(F.max("received_at").alias("received_at"))
    return rows.join(latest, ["batch", "received_at"], "left_semi")


def latest_copies(lines: DataFrame) -> DataFrame:
    """batch, line_no, received_at and text of each batch's latest copy, one row per (batch, line_no)."""
    newest = lines.groupBy("batch", "line_no").agg(
        F.max("received_at").alias("received_at"), F.max_by("text", "received_at").alias("text"))
    # A line's newest text counts only if the latest copy still has that line.
    present = of_latest_copies(lines.select("batch", "line_no", "received_at"), lines).select("batch", "line_no")
    return newest.join(present, ["batch", "line_no"], "left_semi")


def check_feature_lines(lines: DataFrame) -> DataFrame:
    """Latest feature lines with ``reason`` (NULL when valid) and ``values``."""
    checked = check_feature_text(latest_copies(lines), "text")
    return checked.select("batch", "line_no", "received_at", "reason", "values")


def pair_training_lines(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each batch's latest feature and label lines by line number and check both.

    One row per (batch, line_no) found in either latest copy, with
    ``f_reason`` / ``l_reason`` (``unpaired`` when the other file lacks the
    line), the parsed ``label`` and ``values``, ``has_f`` / ``has_l``, and when the
    feature file arrived.
    Both sides are hash-partitioned on (batch, line_no) by their
    de-duplication, so the full outer join adds no further shuffle.
    """
    f = latest_copies(features).select("batch", "line_no", "received_at", F.col("text").alias("f_text"))
    lab = latest_copies(labels).select("batch", "line_no", F.col("text").alias("l_text"))
    pairs = check_feature_text(f.join(lab, ["batch", "line_no"], "full"), "f_text", "_f_reason", "values")
    has_f, has_l = F.col("f_text").isNotNull(), F.col("l_text").isNotNull()
    return pairs.select(
        "batch", "line_no", "received_at",
        has_f.alias("has_f"), has_l.alias("has_l"),
        F.when(has_f & ~has_l, F.lit("unpaired")).otherwise(F.col("_f_reason")).alias("f_reason"),
        F.when(has_l & ~has_f, F.lit("unpaired")).otherwise(label_reason("l_text")).alias("l_reason"),
        label_value("l_text").alias("label"),
        "values",
    )


def valid_pairs(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of :func:`pair_training_lines` whose two lines are both valid, with the columns ``keep`` too."""
    return checked.where(
        F.col("has_f") & F.col("has_l") & F.col("f_reason").isNull() & F.col("l_reason").isNull()
    ).select("batch", "line_no", *keep, "label", "values")


def training_rejects(checked: DataFrame) -> DataFrame:
    """Quarantine rows (batch, line_no, source, reason) of :func:`pair_training_lines`."""
    feats = checked.where(F.col("has_f") & F.col("f_reason").isNotNull()).select(
        "batch", "line_no", F.lit("features").alias("source"), F.col("f_reason").alias("reason"))
    labs = checked.where(F.col("has_l") & F.col("l_reason").isNotNull()).select(
        "batch", "line_no", F.lit("labels").alias("source"), F.col("l_reason").alias("reason"))
    return feats.unionByName(labs)
