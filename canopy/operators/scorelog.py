"""Operators over the scoring log.

The log may hold retried writes: rows sharing a ``score_id`` are identical
copies and count once.  Because copies are identical, de-duplication is a
``distinct`` over ``score_id`` and the caller's projected columns: a hash
aggregate (no sort) whose map-side partial step collapses a hot ``score_id``
before the shuffle, and the shuffle carries only what a report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.labels import decided_by, served_class

SCORE_LOG_COLUMNS = [
    "score_id", "batch", "line_no", "model_version", "scored_at",
    "prediction", "prediction4", "prediction0", "prediction3", "label", "labeled_at",
]
SPECIALIST_COLUMNS = ["prediction4", "prediction0", "prediction3"]


def dedup_scores(score_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``score_id`` (any copy), keeping ``columns`` (default: all)."""
    cols = list(columns) if columns is not None else SCORE_LOG_COLUMNS
    if "score_id" not in cols:
        cols = ["score_id", *cols]
    return score_log.select(*cols).distinct()


def served_scores(score_log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """De-duplicated log with ``result`` (served class) and ``decided_by``.

    ``columns`` are extra log columns to keep beside ``model_version``,
    ``prediction`` and ``label``.
    """
    keep = ["score_id", "model_version", "prediction", *SPECIALIST_COLUMNS, "label"]
    keep += [c for c in columns if c not in keep]
    return dedup_scores(score_log, keep).withColumns(
        {"result": served_class(), "decided_by": decided_by()}
    )


def labeled_served(score_log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """:func:`served_scores` restricted to rows whose ground truth is known.

    The label filter is applied before de-duplication: copies share their label,
    so this is equivalent and shrinks the shuffle."""
    return served_scores(score_log.where(F.col("label").isNotNull()), columns)
