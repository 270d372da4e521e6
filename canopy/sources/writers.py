"""Writing outputs: skip-if-complete Parquet, delimited exports and CSV sinks.

An output folder counts as complete only when Spark's commit left a
``_SUCCESS`` marker in it, so a folder half-written by a stopped job is
rebuilt (overwritten, never appended to) on the next run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.workspace import delete_own, is_complete


def write_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], fmt: str = "parquet",
    partition_by: Sequence[str] = (), **options,
) -> bool:
    """Write ``build()`` to ``path`` unless a complete output is already there.

    An incomplete output (no ``_SUCCESS``, left by a stopped run of the same
    job) is replaced.  Returns True when it wrote.  ``build`` is only called when a write is needed,
    so a complete output costs one existence check (``ingest_if_absent``).
    """
    if is_complete(spark, path):
        return False
    writer = build().write.mode("overwrite").format(fmt).partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return True


def delimited_lines(df: DataFrame, columns: Sequence[str], sep: str = ";") -> F.Column:
    """One text line joining ``columns`` with ``sep``; doubles are written in a
    form that parses back to exactly the same value (``2.0``, ``1.0E-5``)."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])


def _mode(overwrite: bool) -> str:
    # Replacing an existing folder is opt-in: callers pass overwrite=True only
    # for output folders that belong to their own job.
    return "overwrite" if overwrite else "errorifexists"


def labeled_csv_sink(
    df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str], sep: str = ";",
    overwrite: bool = False,
) -> None:
    """Headerless ``sep``-separated lines of ``columns`` in ``order_by`` order.

    A global sort range-partitions the rows, so part files are written in
    parallel and their names follow the order (part-00000 first)."""
    (
        df.orderBy(*order_by).select(*columns)
        .write.mode(_mode(overwrite)).option("sep", sep).option("header", False).csv(path)
    )


def prediction_csv_sink(df: DataFrame, column: str, path: str, order_by: Sequence[str],
                        overwrite: bool = False, single_file: bool = True) -> None:
    """Headerless CSV of ``column`` in ``order_by`` order: one file, or with
    ``single_file=False`` range-sorted part files written in parallel (read in
    part-name order they give the same sequence).

    For one file the same parts are written first, and one task then copies
    their bytes one after the other: it sorts nothing and holds a few megabytes.
    A null is an empty line there.
    """
    ordered = df.orderBy(*order_by).select(column)
    if not single_file:
        ordered.write.mode(_mode(overwrite)).option("header", False).csv(path)
        return
    parts = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex}"
    # The CSV writer would leave empty lines out.
    line = F.when(F.col(column).isNotNull(), F.to_csv(F.struct(column))).otherwise("")
    ordered.select(line).write.text(parts)
    try:
        joined_text(df.sparkSession, parts).write.mode(_mode(overwrite)).text(path)
    finally:
        delete_own(df.sparkSession, parts)


def joined_text(spark: SparkSession, folder: str, chunk_bytes: int = 4 << 20) -> DataFrame:
    """The text files of ``folder`` in name order, as rows of many whole lines each, in one partition.

    Written as text, the rows give one file with the lines of all."""

    def read(batches):
        for batch in batches:
            for location in batch.column(0).to_pylist():
                files, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "/", location))
                found = [f.path for f in files.get_file_info(pafs.FileSelector(name)) if f.base_name.startswith("part-")]
                for file in sorted(found):
                    with files.open_input_stream(file, compression=None) as stream:
                        rest = b""
                        while data := stream.read(chunk_bytes):
                            lines, end, rest = (rest + data).rpartition(b"\n")
                            if end:
                                yield pa.RecordBatch.from_arrays([pa.array([lines.decode()])], ["value"])

    return spark.createDataFrame([(folder,)], "folder string").coalesce(1).mapInArrow(read, "value string")
