"""Finding benchmark items inside training documents.

An item is contained in a document when at least four fifths of its distinct
five-word shingles occur there.  A short item is a tiny part of a long document,
too small for the signatures of the two to agree.  So items are partitioned by
size, and for each partition a document is cut into overlapping windows of about
twice that size: in one of them an item makes up enough of the text for one of
its minimum hashes to be the window's.  Each item found this way is confirmed on
the whole document's shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Hash functions per signature: an item that fills a window's share of 0.19 is missed once in 700,000.
HASHES = 64
#: Items searched for at a time; larger sets take one pass over the documents for each so many.
ITEMS_AT_A_TIME = 20_000
#: Shingles hashed at a time, which bounds the memory that a long document takes.
_PART = 1 << 11
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _halved(minima: np.ndarray) -> np.ndarray:
    """Minima of blocks of twice the size."""
    if minima.shape[1] % 2:
        minima = np.concatenate([minima, minima[:, -1:]], axis=1)
    return np.minimum(minima[:, ::2], minima[:, 1::2])


def _block_minima(text: np.ndarray, size: int) -> np.ndarray:
    """The minimum under each hash function of every block of ``size`` (a power of two) shingles."""
    found, step = [], max(size, _PART)
    for k in range(0, len(text), step):
        part = text[k : k + step]
        minima = np.concatenate([part, np.repeat(part[-1:], -len(part) % size)]) * _MULTIPLIERS
        for _ in range(size.bit_length() - 1):
            minima = _halved(minima)
        found.append(minima)
    return np.concatenate(found, axis=1)


class _Signatures:
    """The minimum hashes of a partition's items, and which item each belongs to."""

    def __init__(self, minima: np.ndarray, members: np.ndarray):
        order = np.argsort(minima, axis=None)
        self.values, self.members = minima.ravel()[order], np.repeat(members, HASHES)[order]
        # Leading bits that some value has; most hashes of a text are ruled out by them.
        bits = int(16 * len(order)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.taken = np.zeros(1 << bits, np.bool_)
        self.taken[self.values >> self.shift] = True

    def sharing(self, minima: np.ndarray) -> set[int]:
        """Items with one of these minimum hashes."""
        minima = minima.ravel()
        likely = np.unique(minima[self.taken[minima >> self.shift]])
        first = np.searchsorted(self.values, likely)
        shared = self.values[np.minimum(first, len(self.values) - 1)] == likely
        last = np.searchsorted(self.values, likely[shared], "right")
        return {m for a, b in zip(first[shared], last) for m in self.members[a:b].tolist()}


class Items:
    """Signatures of benchmark items, by shingle length and size."""

    def __init__(self, rows: list[tuple[object, bytes | None]]):
        hashes = common.word_hashes()
        self.ids, self.sets = [], []
        partitions = defaultdict(list)
        for item_id, text in rows:
            words = common.lower_words(text)
            if words:
                found = np.unique(common.shingles(hashes(words), SHINGLE_WORDS))
                size = 1 << int(len(found) - 1).bit_length()  # the next power of two
                partitions[min(len(words), SHINGLE_WORDS), size].append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(found)
        self.partitions = defaultdict(dict)
        for (length, size), members in sorted(partitions.items()):
            minima = np.array([(self.sets[m] * _MULTIPLIERS).min(axis=1) for m in members])
            self.partitions[length][size] = _Signatures(minima, np.array(members))

    def within(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items contained in a text of hashed ``words``, with the number of shared shingles."""
        for length, by_size in self.partitions.items():
            if length > len(words):
                continue
            text = common.shingles(words, length)
            candidates: set[int] = set()
            block = min(by_size)
            minima = _block_minima(text, block)
            for size, signatures in by_size.items():  # in ascending order
                while block < size:
                    minima, block = _halved(minima), 2 * block
                windows = np.minimum(minima[:, 1:], minima[:, :-1]) if minima.shape[1] > 1 else minima
                candidates |= signatures.sharing(windows)
            if candidates:
                whole = np.unique(text)
                for k in sorted(candidates):
                    shared = int(np.isin(self.sets[k], whole, assume_unique=True).sum())
                    if shared >= CONTAINED * len(self.sets[k]):
                        yield k, shared


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Items]:
    rows = benchmark.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).toLocalIterator()
    for block in batched(rows, ITEMS_AT_A_TIME):
        yield Items([(item_id, bytes(text) if text is not None else None) for item_id, text in block])


def find_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, shared_shingles, item_shingles and containment.  An item of
    fewer than five words is one shingle, found where its words stand together.
    Items and documents without words are in no pair; repeated rows give repeated
    pairs.  The benchmark's first two columns that matter are item_id and text.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared_shingles", pa.int64()), ("item_shingles", pa.int64())]
    )

    def search(items: Items) -> Callable:
        def run(batches):
            hashes = common.word_hashes()
            for ids, texts in common.text_batches(batches):
                rows = [
                    (doc_id, items.ids[k], shared, len(items.sets[k]))
                    for doc_id, text in zip(ids.to_pylist(), texts)
                    for k, shared in items.within(hashes(common.lower_words(text)))
                ]
                if rows:
                    yield common.record_batch(schema, *zip(*rows))

        return run

    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    pairs = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, shared_shingles long, item_shingles long")
    for items in _item_blocks(benchmark, "item_id", "text"):
        pairs = pairs.unionByName(texts.mapInArrow(search(items), pairs.schema))
    return pairs.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))


def without_items(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""

    def keep(items: Items) -> Callable:
        def run(batches):
            hashes = common.word_hashes()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_column)).cast(pa.binary()).to_pylist()
                clean = [next(items.within(hashes(common.lower_words(t))), None) is None for t in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for items in _item_blocks(benchmark, "item_id", "text"):
        documents = documents.mapInArrow(keep(items), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the item."""
    return find_items(common.documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
