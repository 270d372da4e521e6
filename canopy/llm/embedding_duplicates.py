"""Near-duplicate embeddings: all pairs of vectors with a cosine of 0.9 or more, as groups.

An epsilon grid order join.  For unit vectors a least cosine is a greatest distance.
Vectors are sorted by the grid cells, as wide as that distance, that they fall into
along their leading principal directions.  Intervals of this order are joined with each
other: an interval pair is halved again and again, and parts that are provably too far apart
are skipped.  What is left is compared in full, so no link is lost.

Intervals lie in files in the shared folder, and each task joins some pairs of them.
Pairs of vectors never leave a task: it returns, for each linked vector, how many it is
linked with and one that it is connected to.
"""

from __future__ import annotations

import uuid
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common, vectors
from canopy.llm.components import components
from canopy.sources.tables import read_table

COSINE = 0.9
#: Principal directions that vectors are sorted by.
LEADING = 16
#: Bytes of an interval's vectors as doubles, and the vectors of the smallest part that is compared as a whole.
_INTERVAL_BYTES, _PART = 4 << 20, 512
#: Tasks that interval pairs are dealt to at most.
_TASKS = 20_000


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision and without overflow."""
    rows = rows.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _directions(usable: DataFrame, width: int) -> np.ndarray:
    """The leading principal directions of the vectors' directions, as columns."""
    if width == 0:
        return np.zeros((0, 0))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = unit(vectors.matrix(batch.column(1), width))
        return np.vstack([x.T @ x, x.sum(axis=0), np.full(width, len(x))])

    *squares, sums, n = vectors.summed(usable, products, width * (width + 2)).reshape(width + 2, width)
    mean = sums / np.maximum(n, 1)
    values, found = np.linalg.eigh(np.array(squares) / max(n.max(initial=0), 1) - np.outer(mean, mean))
    return found[:, np.argsort(-values)[:LEADING]]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges that connect the same nodes as the edges from ``a`` to ``b``: each node with one of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        new, least = label.copy(), np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


class _Interval:
    """A stretch of the order, in parts with the bounds of their leading coordinates."""

    def __init__(self, paths: list[str], directions: np.ndarray):
        loaded = []
        for path in paths:
            source, name = common.open_folder(path)
            with source.open_input_file(name) as file:
                loaded.append([np.load(file) for _ in range(3)])
        self.nodes, self.copies, rows = (np.concatenate(part) for part in zip(*loaded))
        self.rows = unit(rows)
        self.single = self.rows.astype(np.float32)
        places = coordinates(self.rows, directions)
        starts = np.arange(0, len(places), _PART)
        self.low, self.high = np.minimum.reduceat(places, starts), np.maximum.reduceat(places, starts)


def coordinates(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Leading coordinates of unit vectors, and the length of what is left of each.

    No two vectors are nearer to each other than these points.
    """
    leading = rows @ directions
    rest = np.sqrt(np.maximum(1 - np.square(leading).sum(axis=1, keepdims=True), 0))
    return np.hstack([leading, rest])


def _distant(low_a, high_a, low_b, high_b, reach: float) -> bool:
    """True if no point of one box lies within ``reach`` of the other."""
    gap = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
    return float(gap @ gap) > reach * reach + 1e-9


def _join(a: _Interval, b: _Interval, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each linked vector of two intervals (or of one with itself): node, links and a node of its group."""
    reach, margin = np.sqrt(2 - 2 * cosine), 1e-6 + 1.2e-7 * a.rows.shape[1]
    links = [np.zeros(len(a.nodes), np.int64), np.zeros(len(b.nodes), np.int64)]
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    offset = 0 if a is b else len(a.nodes)

    def compare(i: int, j: int) -> None:
        first, second = slice(i * _PART, (i + 1) * _PART), slice(j * _PART, (j + 1) * _PART)
        similar = a.single[first] @ b.single[second].T
        rows, columns = np.nonzero(similar >= cosine - margin)
        unsure = np.flatnonzero(similar[rows, columns] < cosine + margin)
        rows, columns = rows + first.start, columns + second.start
        linked = np.ones(len(rows), bool)
        for k in range(0, len(unsure), 4096):  # single precision can't tell on which side these are
            some = unsure[k : k + 4096]
            linked[some] = np.einsum("ij,ij->i", a.rows[rows[some]], b.rows[columns[some]]) >= cosine
        if a is b and i == j:
            linked &= rows != columns
        rows, columns = rows[linked], columns[linked]
        if len(rows):
            np.add.at(links[0], rows, b.copies[columns])
            if a is not b or i != j:
                np.add.at(links[1], columns, a.copies[rows])
            edges.append(spanning(rows, columns + offset))

    parts = [((0, len(a.low)), (0, len(b.low)))]
    while parts:
        (a0, a1), (b0, b1) = parts.pop()
        if a is b and b1 <= a0:
            continue  # joined the other way round
        boxes = a.low[a0:a1].min(axis=0), a.high[a0:a1].max(axis=0), b.low[b0:b1].min(axis=0), b.high[b0:b1].max(axis=0)
        if _distant(*boxes, reach):
            continue
        if a1 - a0 == b1 - b0 == 1:
            compare(a0, b0)
        elif a1 - a0 >= b1 - b0:
            parts += [((a0, (a0 + a1) // 2), (b0, b1)), (((a0 + a1) // 2, a1), (b0, b1))]
        else:
            parts += [((a0, a1), (b0, (b0 + b1) // 2)), ((a0, a1), ((b0 + b1) // 2, b1))]
    if not edges:
        return (np.zeros(0, np.int64),) * 3
    nodes, group = spanning(*(np.concatenate(side) for side in zip(*edges)))
    if a is b:
        return a.nodes[nodes], (links[0] + links[1])[nodes], a.nodes[group]
    every = np.concatenate([a.nodes, b.nodes])
    return every[nodes], np.concatenate(links)[nodes], every[group]


def _in_order(usable: DataFrame, width: int, directions: np.ndarray, cell: float, folder: str) -> DataFrame:
    """Write all vectors in grid order, equal ones once, into files.

    Per vector: vec_id and node, the vector that stands for it and its equals in a task.
    The first row of each file also has its path, its place in the order, how many
    nodes it holds, and the bounds of their coordinates.
    """

    def locate(batches):
        for batch in batches:
            rows = vectors.matrix(batch.column(1), width) + 0.0  # no negative zeros, which would tell equals apart
            cells = np.floor(coordinates(unit(rows), directions)[:, :-1] / cell) + 128
            cells = np.clip(cells, 0, 255).astype(np.uint8)
            keys = [c.tobytes() + blake2b(r.tobytes(), digest_size=16).digest() for c, r in zip(cells, rows)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["place", "vec_id", "vector"])

    size = max(_PART, _INTERVAL_BYTES // (8 * max(width, 1)))
    bounds = pa.list_(pa.float64())
    schema = pa.schema(
        [("vec_id", pa.int64()), ("node", pa.int64()), ("path", pa.string()), ("turn", pa.int64()), ("nodes", pa.int64())]
        + [("low", bounds), ("high", bounds)]
    )

    def write(batches):
        turn = TaskContext.get().partitionId() << 32
        last, node, copies, nodes, rows = None, None, [], [], []

        def file():
            nonlocal turn, last, copies, nodes, rows
            target, base = common.open_folder(f"{folder}/{uuid.uuid4().hex}")
            matrix = np.array(rows)
            with target.open_output_stream(base) as out:
                for part in (np.array(nodes), np.array(copies), matrix):
                    np.save(out, part)
            places = coordinates(unit(matrix), directions)
            listed = [nodes[0], nodes[0], f"{folder}/{base.rpartition('/')[2]}", turn, len(nodes)]
            bounds = [places.min(axis=0).tolist(), places.max(axis=0).tolist()]
            turn, last, copies, nodes, rows = turn + 1, None, [], [], []
            return common.record_batch(schema, *[[x] for x in listed + bounds])

        for batch in batches:
            ids, found = batch.column(1).to_pylist(), []
            for place, vec_id, row in zip(batch.column(0).to_pylist(), ids, vectors.matrix(batch.column(2), width)):
                if place == last:
                    copies[-1] += 1
                    found.append((vec_id, node))
                    continue
                if len(nodes) == size:
                    yield file()
                if nodes:
                    found.append((vec_id, vec_id))  # a file's first row comes with its path
                last, node = place, vec_id
                nodes.append(vec_id)
                copies.append(1)
                rows.append(row)
            if found:
                columns = [list(c) for c in zip(*found)] + [[None] * len(found)] * 5
                yield common.record_batch(schema, *columns)
        if nodes:
            yield file()

    target, base = common.open_folder(folder)
    target.create_dir(base, recursive=True)
    kind = usable.schema["vector"].dataType.simpleString()
    keyed = usable.mapInArrow(locate, f"place binary, vec_id long, vector {kind}")
    ordered = keyed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return common.written(
        ordered.mapInArrow(
            write, "vec_id long, node long, path string, turn long, nodes long, low array<double>, high array<double>"
        ),
        "grid-order",
    )


def _intervals(members: DataFrame, size: int) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
    """Consecutive files, together about ``size`` vectors, with their common bounds."""
    found, held = [], size
    files = members.where("path is not null").select("turn", "path", "nodes", "low", "high").collect()
    for f in sorted(files, key=lambda f: f["turn"]):
        if held + f["nodes"] > size:
            found.append(([], np.array(f["low"]), np.array(f["high"])))
            held = 0
        paths, low, high = found[-1]
        found[-1] = ([*paths, f["path"]], np.minimum(low, f["low"]), np.maximum(high, f["high"]))
        held += f["nodes"]
    return found


def linked(
    embeddings: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """vec_id, n_links and component_id of every vector.

    n_links counts the other vectors with a cosine of at least ``cosine``; component_id
    is the smallest id that can be reached over links.  Vectors that are null, without any
    component other than zero, or with a null, NaN or infinite one have no links, and
    neither has a row without an id.  Shorter vectors count as filled up with zeros.  Rows that
    repeat an id are counted as vectors of their own but share their component.

    The driver holds one short row for every few thousand vectors: the bounds of an interval.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).alias("vector"))
    usable = vectors.is_finite("vector") & F.exists("vector", lambda c: c != 0) & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    width = vectors.width(rows.where(usable), "vector")
    directions = _directions(rows.where(usable), width)
    cell = float(np.sqrt(2 - 2 * cosine))
    members = _in_order(rows.where(usable), width, directions, cell, common.new_folder(spark, "intervals"))
    intervals = _intervals(members, max(_PART, _INTERVAL_BYTES // (8 * max(width, 1))))
    # Pair number starts[a] + k is that of intervals a and a + k.
    starts = np.cumsum([0, *range(len(intervals), 0, -1)])
    pairs = int(starts[-1])

    def join(batches):
        number, first = None, None
        for batch in batches:
            for pair in batch.column(0).to_pylist():
                a = int(np.searchsorted(starts, pair, side="right")) - 1
                b = a + pair - int(starts[a])
                if _distant(*intervals[a][1:], *intervals[b][1:], cell):
                    continue
                if a != number:
                    number, first = a, _Interval(intervals[a][0], directions)
                found = _join(first, first if a == b else _Interval(intervals[b][0], directions), cosine)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "links", "other"])

    numbers = spark.range(0, pairs, 1, max(1, min(pairs, _TASKS)))
    found = common.written(numbers.mapInArrow(join, "node long, links long, other long"), "vector-links")
    groups = components(found.select("node", "other"))
    nodes = members.groupBy("node").agg((F.count(F.lit(1)) - 1).alias("equals"))
    nodes = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    links = F.col("equals") + F.coalesce("links", F.lit(0))
    nodes = nodes.select("node", links.alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    single = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return members.select("vec_id", "node").join(nodes, "node").select("vec_id", "n_links", "component_id").union(single)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    found = linked(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
