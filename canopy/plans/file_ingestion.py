"""Ingestion of plain numeric files: a label file, a feature file of the same
length and an unlabeled test file, all headerless and ``;``-separated.

Five outputs are built, each only when it is not already complete, the merged
labeled CSV first:

* ``train_csv/`` -- headerless ``label;c0;...`` lines, label file and feature
  file paired line by line, in line order
* ``x_train/``, ``y_train/`` -- Parquet of the feature and label files
* ``train/`` -- Parquet of the paired rows (``row_id, label, c0, ...``)
* ``test/``  -- Parquet of the test file

Every table carries ``row_id``, the line's position in its file, so exports
and scores can be written back in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.csv_files import csv_to_parquet, infer_width, positional_join, read_numbered_csv
from canopy.sources.writers import labeled_csv_sink, write_once
from canopy.workspace import is_complete

OUTPUTS = ("train_csv", "x_train", "y_train", "train", "test")


def ingest_numeric_files(spark: SparkSession, labels_path: str, features_path: str, test_path: str,
                         out_dir: str) -> dict[str, str]:
    """Build the five outputs under ``out_dir``; complete ones are left alone."""
    paths = {name: f"{out_dir}/{name}" for name in OUTPUTS}
    width = infer_width(spark, features_path)
    if not is_complete(spark, paths["train_csv"]):
        pairs = positional_join(spark, labels_path, features_path, width)
        labeled_csv_sink(pairs, paths["train_csv"], pairs.columns[1:], ["row_id"], overwrite=True)
    write_once(spark, paths["x_train"], lambda: read_numbered_csv(spark, features_path, width=width))
    write_once(spark, paths["y_train"], lambda: read_numbered_csv(spark, labels_path, labeled=True, width=1))
    write_once(spark, paths["train"], lambda: positional_join(spark, labels_path, features_path, width))
    write_once(spark, paths["test"], lambda: read_numbered_csv(spark, test_path, width=width))
    return paths


def convert_numeric_files(spark: SparkSession, labeled_path: str, unlabeled_path: str, out_dir: str,
                          features: int) -> DataFrame:
    """Store labeled and unlabeled lines of ``features`` numbers as the Parquet tables ``train/`` and ``test/``.

    Earlier tables are replaced.  Returns the stored rows as source (``train`` or
    ``test``), label (null for ``test``) and features."""
    csv_to_parquet(spark, labeled_path, f"{out_dir}/train", labeled=True, overwrite=True, width=features + 1)
    csv_to_parquet(spark, unlabeled_path, f"{out_dir}/test", overwrite=True, width=features)
    values = F.array(*[F.col(f"c{i}") for i in range(features)]).alias("features")
    train, test = (spark.read.parquet(f"{out_dir}/{name}") for name in ("train", "test"))
    return train.select(F.lit("train").alias("source"), "label", values).unionByName(
        test.select(F.lit("test").alias("source"), F.lit(None).cast("double").alias("label"), values))
