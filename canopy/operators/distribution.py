"""Distances between distributions of many columns at once.

Columns are cut at quantiles of a reference table, found by mergeable sketches in one
pass.  Rows are then counted exactly between and at the cuts, again in one pass for all
columns; such counts add up, over tasks and over any groups of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cuts per column, and the rank error of each as a share of the rows: between two neighbouring
#: cuts lie at most 0.8 % of the reference rows, so no distance is missed by more than that.
CUTS, RANK_ERROR = 200, 0.0015


def cut_points(df: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    """Ascending cuts of each column at quantiles of ``df``."""
    shares = [k / CUTS for k in range(CUTS + 1)]
    return [np.unique(cuts) for cuts in df.approxQuantile(list(columns), shares, RANK_ERROR)]


def cell_counts(df: DataFrame, columns: Sequence[str], cuts: Sequence[np.ndarray], group: str) -> DataFrame:
    """Per ``group`` the exact number of rows in each cell of each column, as one binary value, ``counts``.

    Cells of a column are, in order: below its first cut, at it, between it and the next, and so on.
    NaN counts as above all cuts.  Each task counts its own rows, so what is shuffled doesn't grow with them.
    """
    starts = np.cumsum([0, *[2 * len(c) + 1 for c in cuts]])
    kind = df.schema[group].dataType.simpleString()
    schema = f"{group} {kind}, counts binary"

    def count(batches):
        found: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(group, dropna=False):
                total = found.setdefault(key, np.zeros(starts[-1], np.int64))
                for column, points, start in zip(columns, cuts, starts):
                    values = rows[column].to_numpy(float)
                    cells = np.searchsorted(points, values, "left") + np.searchsorted(points, values, "right")
                    total[start : start + 2 * len(points) + 1] += np.bincount(cells, minlength=2 * len(points) + 1)
        if found:
            yield pd.DataFrame({group: list(found), "counts": [t.tobytes() for t in found.values()]})

    return added_up(df.select(group, *columns).mapInPandas(count, schema), group, "counts", "int64")


def added_up(parts: DataFrame, group: str, column: str, kind: str) -> DataFrame:
    """One row per ``group``: the sum of the arrays of numbers that each task has for it, in binary form.

    A group may span all tasks, so its parts are added up in portions first."""
    schema = parts.schema

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, kind) for c in rows[column])
        return pd.DataFrame({group: [rows[group].iloc[0]], column: [total.tobytes()]})

    portion = F.pmod(F.spark_partition_id(), F.lit(64)).alias("portion")
    portions = parts.select(group, column, portion).groupBy(group, "portion").applyInPandas(add, schema)
    return portions.groupBy(group).applyInPandas(add, schema)


def greatest_distances(counts: np.ndarray, reference: np.ndarray, cuts: Sequence[np.ndarray]) -> list[float]:
    """Per column, the greatest difference between the shares of rows up to a value, over all cuts and just below them."""
    found, start = [], 0
    for points in cuts:
        cells = slice(start, start + 2 * len(points) + 1)
        shares = [np.cumsum(c[cells]) / c[cells].sum() for c in (counts, reference)]
        found.append(float(np.abs(shares[0] - shares[1]).max()))
        start = cells.stop
    return found
