"""Headerless ``;``-separated numeric files: scans, line numbering, pairing and export.

* :func:`read_numeric_csv` reads a file (or folder of files) of numbers as
  doubles ``c0, c1, ...`` (or ``label, c0, ...``), with the width taken from the
  first line.  Blank lines are skipped; any other line that is not exactly
  ``width`` numbers fails the job, naming the line's content.
* :func:`number_lines` gives every line its 1-based position in a file or
  folder without a single-task global sort: each file split counts its lines,
  the per-split counts are prefix-summed in file and offset order (one row per
  split), and each line adds its offset within the split.
* :func:`positional_join` pairs line i of a label file with line i of a
  feature file and fails naming the first unmatched line.
* :func:`csv_to_parquet` converts a numeric file to Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.lines import check_feature_text


def infer_width(spark: SparkSession, path: str) -> int:
    """Field count of the first non-blank line (a trailing ``;`` adds no field)."""
    first = spark.read.text(path).where(F.length(F.regexp_replace("value", "[\\r ]", "")) > 0).first()
    if first is None:
        raise ValueError(f"no lines in {path}")
    return len(first["value"].rstrip("\r").rstrip(";").split(";"))


def _columns(width: int, labeled: bool) -> list[str]:
    return (["label"] + [f"c{i}" for i in range(width - 1)]) if labeled else [f"c{i}" for i in range(width)]


def _guarded(checked: DataFrame, what: Column) -> Column:
    # NaN and infinities parse (a later model stage rejects them); anything else fails the job.
    bad = F.col("reason").isNotNull() & (F.col("reason") != "not_finite")
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid numeric line ("), F.col("reason"), F.lit("): "),
                                              what))).otherwise(F.col("values"))


def read_numeric_csv(spark: SparkSession, path: str, labeled: bool = False, width: int | None = None) -> DataFrame:
    """Numeric lines as doubles; see the module notes for the rules."""
    width = width or infer_width(spark, path)
    lines = spark.read.text(path).where(F.length(F.regexp_replace("value", "\r$", "")) > 0)
    checked = check_feature_text(lines, "value", width=width)
    values = _guarded(checked, F.substring("value", 1, 200))
    return checked.select(*[values[i].alias(c) for i, c in enumerate(_columns(width, labeled))])


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text file at ``path`` with its 1-based ``line_no``; blank
    lines keep their place.  The files of a folder count as one, in name order.

    Lines are counted in one read and numbered in another.  If the files are cut
    into other splits by then, which can happen when the cluster changes size,
    the job fails rather than number lines wrongly."""
    split = ["file", "start", "length", "task"]
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("text"),
    )
    # Ids grow by one along the lines of one split, so per split only the
    # count and the smallest id are needed: one row per split.
    splits = raw.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    moved = F.raise_error(F.concat(F.lit("cut into other splits while its lines were numbered: "), F.col("file")))
    line_no = F.when(F.col("_before").isNull(), moved).otherwise(F.col("_before") + F.col("_id") - F.col("_first") + 1)
    return raw.join(offsets, split, "left").select("file", line_no.alias("line_no"), "text")


def read_numbered_csv(spark: SparkSession, path: str, labeled: bool = False, width: int | None = None) -> DataFrame:
    """Like :func:`read_numeric_csv`, plus ``row_id``, the line's position in its
    file.  Positions are what pair files, so here a blank line is an error."""
    width = width or infer_width(spark, path)
    checked = check_feature_text(number_lines(spark, path), "text", width=width)
    values = _guarded(checked, F.concat(F.lit("line "), F.col("line_no").cast("string")))
    return checked.select(F.col("line_no").alias("row_id"),
                          *[values[i].alias(c) for i, c in enumerate(_columns(width, labeled))])


def positional_join(spark: SparkSession, labels_path: str, features_path: str,
                    width: int | None = None) -> DataFrame:
    """Pair line i of the label file with line i of the feature file.

    Returns ``row_id, label, c0, ...`` (label first).  A line present in only
    one file, or a line that is not numeric, fails the job with its number."""
    width = width or infer_width(spark, features_path)
    labels = number_lines(spark, labels_path).select("line_no", F.col("text").alias("l_text"))
    feats = number_lines(spark, features_path).select("line_no", F.col("text").alias("f_text"))
    pairs = labels.join(feats, "line_no", "full")
    unmatched = F.col("l_text").isNull() | F.col("f_text").isNull()
    pairs = pairs.withColumn("_pair", F.when(unmatched, F.raise_error(F.concat(
        F.lit("line "), F.col("line_no").cast("string"), F.lit(" is in only one of the label and feature files"))))
        .otherwise(F.concat_ws(";", F.regexp_replace("l_text", "\r$", ""), F.col("f_text"))))
    checked = check_feature_text(pairs, "_pair", width=width + 1)
    values = _guarded(checked, F.concat(F.lit("line "), F.col("line_no").cast("string")))
    return checked.select(F.col("line_no").alias("row_id"),
                          *[values[i].alias(c) for i, c in enumerate(_columns(width + 1, True))])


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, labeled: bool = False,
                   overwrite: bool = False, width: int | None = None) -> None:
    """Convert a numeric file to Parquet (replacing ``parquet_path`` only with ``overwrite``)."""
    rows = read_numeric_csv(spark, csv_path, labeled, width)
    rows.write.mode("overwrite" if overwrite else "errorifexists").parquet(parquet_path)
