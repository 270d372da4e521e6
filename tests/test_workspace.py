"""Job folders follow the tables that a job reads, and no other."""

from __future__ import annotations

import os

from canopy.sources.writers import prediction_csv_sink
from canopy.workspace import job_dir


def _touch(folder: str, files: int, size: int = 1) -> None:
    os.makedirs(folder, exist_ok=True)
    for k in range(files):
        with open(f"{folder}/part-{k:05d}.parquet", "wb") as file:
            file.write(b"x" * size)


def test_only_tables_that_a_job_reads_change_its_folder(spark, scratch):
    for name in ("observations", "score_log"):
        _touch(f"{scratch}/{name}.parquet", 3)

    def folder(*tables, **options):
        return job_dir(spark, "models", scratch, tables, **options)

    models, streamed = folder("observations"), folder("observations", follows_new_files=True)
    both = folder("observations", "score_log")
    assert len({models, both, folder("test_lines")}) == 3  # a table that isn't there yet is no error
    _touch(f"{scratch}/score_log.parquet", 4)  # the log grows
    assert folder("observations") == models and folder("observations", "score_log") != both
    _touch(f"{scratch}/observations.parquet", 4, size=2)
    assert folder("observations") != models
    assert folder("observations", follows_new_files=True) == streamed


def test_one_file_export_keeps_order_over_many_parts(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "concat('é', id % 7) AS value").orderBy("value", "id").repartition(9)
    prediction_csv_sink(rows, "value", f"{scratch}/out", ["id"])
    [name] = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    with open(f"{scratch}/out/{name}", encoding="utf-8") as file:
        assert file.read() == "".join(f"é{k % 7}\n" for k in range(5000))
    assert os.listdir(scratch) == ["out"]
