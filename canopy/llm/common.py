"""What the text operators share: kept intermediate tables and hashed words."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import read_table
from canopy.workspace import shared_root

#: Words held by a task's cache before it starts afresh; bounds its memory.
CACHED_WORDS = 400_000
#: Data that Spark hands to a Python function at a time, and rows that it works on at a time.
#: All tasks of an executor hold such a batch on both sides, twice over while it grows.
BATCH_BYTES, BATCH_ROWS = "4m", 1000


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name for one run of ``job`` in the cluster's shared folder."""
    return f"{shared_root(spark)}/text/{job}-{uuid.uuid4().hex}"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Batches of at most about ``BATCH_BYTES`` for Python functions; the session's own setting comes back after."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once into the shared folder and read back.

    Later steps then depend on files that every executor reaches, not on
    shuffle files or caches that go with a lost executor.
    """
    path = new_folder(df.sparkSession, job)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a fixed, even split of the rows."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % divisor


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space of a UTF-8 text, A-Z in lower case; none for null."""
    return text.lower().split() if text else []


class WordTable(dict):
    """Remembers what ``make`` gives for each word, for at most ``limit`` words."""

    def __init__(self, make: Callable[[bytes], object], limit: int = CACHED_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value


def word_hashes() -> Callable[[list[bytes]], np.ndarray]:
    """A function from words to their 64-bit hashes.  Hashing a word is faster than looking it up."""
    return lambda words: np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of each run of ``size`` words, in text order.

    A text with fewer words is one shingle; a text without words has none.
    """
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def few_rows(batches) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``."""
    for batch in batches:
        for k in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(k, BATCH_ROWS)


def text_batches(batches, id_column: int = 0, text_column: int = 1):
    """Ids and UTF-8 texts (None for null) of Arrow batches, as lists."""
    for batch in few_rows(batches):
        yield batch.column(id_column), batch.column(text_column).cast(pa.binary()).to_pylist()


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder or file, local or remote."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def one_task_each(files: DataFrame) -> DataFrame:
    """Rows of a list of files dealt out so that each task reads one file."""
    return files.repartition(max(1, files.count()))
