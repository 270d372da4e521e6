"""Where jobs keep their outputs, and small file-system checks.

Jobs that write tables (ingestion, model files, streaming checkpoints) place
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be reachable from every executor (HDFS, S3, a shared mount);
it is read from the running session and never invented here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


#: Files that a stream takes at a time.
FILES_PER_TRIGGER = 1000


def job_dir(spark: SparkSession, job: str, tables_dir: str, tables: Sequence[str],
            follows_new_files: bool = False) -> str:
    """A stable output folder for ``job``, which reads ``tables`` in ``tables_dir``.

    The folder name carries a digest of the library version and of the paths,
    sizes and modification times of these tables' files.  Rerunning a job on the same
    input finds its earlier, complete outputs and skips them; a changed input or
    another release never sees them, and a table that the job doesn't read may grow.
    A stream follows tables that grow by new files, so with ``follows_new_files``
    only tables that are a single file, which can't grow other than by being
    replaced, count with their contents.
    """
    from canopy import __version__

    fs, root = _fs_path(spark, tables_dir)
    paths = []
    for name in sorted(tables):
        path = _fs_path(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")[1]
        if fs.exists(path) and not (follows_new_files and fs.getFileStatus(path).isDirectory()):
            paths.append(path.toString())
    seen = f"{fs.makeQualified(root).toString()} {sorted(tables)} {_fingerprint(spark, paths)}"
    tag = hashlib.sha1(seen.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/canopy-{__version__}/{job}/{root.getName() or 'tables'}-{tag}"


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of all files under ``paths``, which Spark lists and adds up without reading them."""
    if not paths:
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(file)).first()))


def stream_path(folder: str, pattern: str) -> str:
    """A path under which a stream finds the files of ``pattern``, or the part files if it names folders.

    A stream takes a plain path for a folder, but looks up what a pattern matches;
    so a plain name is turned into a pattern that matches only itself.
    """
    if not any(c in pattern for c in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return f"{folder.rstrip('/')}/{pattern}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds an output whose write committed (``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run, under a name of its own."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
