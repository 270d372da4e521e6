"""Label encodings and the ensemble's priority override.

Binary labels use the ensemble's encoding: **0.0 marks the target class** and
1.0 everything else.  Specialist predictions follow the same encoding, so a
specialist "claims" a row when it predicts 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Specialists of the ensemble in override order: (target class, prediction column).
SPECIALIST_ORDER: tuple[tuple[float, str], ...] = (
    (4.0, "prediction4"),
    (0.0, "prediction0"),
    (3.0, "prediction3"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize_label(label: str | Column, target: float) -> Column:
    """0.0 when ``label`` equals ``target``, else 1.0 (a null label gives 1.0)."""
    return F.when(_col(label) == F.lit(float(target)), F.lit(0.0)).otherwise(F.lit(1.0))


def binarize_labels_multi(
    df: DataFrame, targets: Sequence[float] = (4.0, 0.0, 3.0), label: str = "label"
) -> DataFrame:
    """Keep ``label`` and add ``label<t>`` = :func:`binarize_label` for each target."""
    return df.withColumns({f"label{int(t)}": binarize_label(label, t) for t in targets})


def served_class(
    base: str | Column = "prediction",
    order: Sequence[tuple[float, str]] = SPECIALIST_ORDER,
) -> Column:
    """The served class: the first specialist (in ``order``) that predicts 0.0
    sets its class; otherwise the base prediction stands.  A null specialist
    never overrides.  Probabilities play no part."""
    expr = None
    for target, column in order:
        cond = _col(column) == F.lit(0.0)
        expr = F.when(cond, F.lit(float(target))) if expr is None else expr.when(cond, F.lit(float(target)))
    return expr.otherwise(_col(base).cast("double")) if expr is not None else _col(base).cast("double")


def decided_by(order: Sequence[tuple[float, str]] = SPECIALIST_ORDER) -> Column:
    """Which model set the served class: ``class<t>`` for a specialist, else ``base``."""
    expr = None
    for target, column in order:
        cond = _col(column) == F.lit(0.0)
        name = F.lit(f"class{int(target)}")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit("base")) if expr is not None else F.lit("base")
