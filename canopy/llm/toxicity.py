"""Toxic documents, found by how well two dictionaries compress their text.

One dictionary is trained on ordinary text and one on toxic text.  A small window
that compresses better with the second says something toxic.  How often and how
much that happens is turned into a probability, calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.sources.tables import read_table

#: A window is a word between these two strings.  Both dictionaries hold them, so that
#: even a short word's window is long enough for its length to tell something.
FRAME = (b" 0123456789abcdef ", b" fedcba9876543210 ")
#: Savings, in bytes, from which windows are counted.
STEPS = (1, 2, 3, 4, 5, 6, 8)
#: Labelled documents to learn from, of each label, and the longest text among them in bytes.
SAMPLE = {1: 3000, 0: 6000}
SAMPLE_BYTES = 50_000
#: Bytes of ordinary and of toxic wording in the dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 8000, 8000
#: Documents with at least this probability are predicted toxic.
TOXIC_FROM = 0.3


@dataclass
class Model:
    """Two dictionaries and the weights that turn what they save into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "saved"}  # compressors can't be sent

    @cached_property
    def saved(self) -> common.WordTable:
        """By word: the bytes that the toxic dictionary saves over the ordinary one."""

        def with_dictionary(data: bytes):
            data += b"".join(FRAME)
            settings = zstandard.ZstdCompressionParameters.from_level(
                9, dict_size=len(data), source_size=200, min_match=4, write_content_size=False, write_dict_id=False
            )
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress

        ordinary, toxic = with_dictionary(self.ordinary), with_dictionary(self.toxic)
        return common.WordTable(lambda w: len(ordinary(w.join(FRAME))) - len(toxic(w.join(FRAME))))

    def features(self, text: bytes | None) -> list[float]:
        """How many windows save at least so many bytes, the two largest savings, and the text's length."""
        saved = np.array([0, 0, *map(self.saved.__getitem__, common.lower_words(text))])
        at_least = [np.log1p(np.count_nonzero(saved >= n)) for n in STEPS]
        return [1.0, *at_least, *np.partition(saved, -2)[-2:], np.log1p(len(saved) - 2)]

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def _dictionaries(texts: list[bytes | None], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Ordinary wording, and words that toxic texts use in many places and ordinary ones don't.

    A place is a word together with the one before it, so that copies of one text
    don't make its words look typical.
    """
    counts, totals = (Counter(), Counter()), [1, 1]
    for text, label in zip(texts, toxic):
        words = common.lower_words(text)
        counts[label].update(words)
        totals[label] += len(words)
    least = max(3, int(toxic.sum()) // 200)
    rare = 8 * totals[1] / totals[0]  # per place in an ordinary text
    places = defaultdict(set)
    wanted = {w for w, n in counts[1].items() if n >= least and n > rare * counts[0][w]}
    for text, label in zip(texts, toxic):
        if label:
            words = common.lower_words(text)
            for before, word in zip([b"", *words], words):
                if word in wanted:
                    places[word].add(before)
    typical = {w: len(p) for w, p in places.items() if len(p) >= least and len(p) > rare * (counts[0][w] + 1)}
    # the most useful words stand last, where they are cheapest to refer to
    ordinary = b" ".join([w for w, _ in counts[0].most_common(ORDINARY_BYTES)][::-1])[-ORDINARY_BYTES:]
    marked = b" ".join(sorted(typical, key=lambda w: (typical[w], w)))[-TOXIC_BYTES:]
    return b" %b " % ordinary, b" %b" % marked


def _calibrate(features: np.ndarray, toxic: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a little shrinkage.

    ``counted`` says how many rows each row stands for.
    """
    weights, shrink = np.zeros(features.shape[1]), np.eye(features.shape[1]) * 0.1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counted * (p - toxic)) + shrink @ weights
        weights -= np.linalg.solve((features * (counted * p * (1 - p) + 1e-9)[:, None]).T @ features + shrink, slope)
    return weights


def train(texts: list[bytes | None], toxic: list[int], stands_for: dict[int, float] | None = None) -> Model:
    """Learn from labelled texts.

    ``stands_for`` gives, by label, how many labelled texts each of these stands for
    (one by default), so that a score is a probability among all of them.

    Each half of the texts is measured with dictionaries from the other half, since
    a text's own words would be too easy to compress.  Without examples of both
    labels every score is near the share of toxic texts.
    """
    toxic = np.array(toxic, np.int64)
    features = np.zeros((len(texts), len(STEPS) + 4))
    half = np.arange(len(texts)) % 2 == 0
    for learn in (half, ~half):
        model = Model(*_dictionaries([t for t, x in zip(texts, learn) if x], toxic[learn]), np.zeros(0))
        for k in np.flatnonzero(~learn):
            features[k] = model.features(texts[k])
    counted = np.array([(stands_for or {}).get(label, 1.0) for label in toxic.tolist()])
    return Model(*_dictionaries(texts, toxic), _calibrate(features, toxic, counted))


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[list[bytes | None], list[int], dict[int, float]]:
    """Texts and labels to learn from: a fixed, evenly spread choice of at most ``SAMPLE`` rows.

    Also returns, by label, how many usable rows each chosen one stands for.
    Rows whose id falls in the held-out quarter, and those without a label, are left out.
    """
    usable = labels.where(common.remainder("doc_id", 4) != 2)
    held = {r["toxic"]: r["count"] for r in usable.where(F.col("toxic").isin(*SAMPLE)).groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [
        usable.where(F.col("toxic") == label).orderBy(order).limit(n).select("doc_id", "toxic") for label, n in SAMPLE.items()
    ]
    short = documents.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", F.col("text").cast("binary"))
    rows = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy(order).toLocalIterator()
    pairs = [(bytes(r["text"]), int(r["toxic"])) for r in rows]
    stands_for = {label: max(1.0, held.get(label, 0) / n) for label, n in SAMPLE.items()}
    return [t for t, _ in pairs], [y for _, y in pairs], stands_for


def score_texts(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; a null text scores as an empty one."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches):
        for ids, texts in common.text_batches(batches):
            yield common.record_batch(schema, ids, [model.score(t) for t in texts])

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""

    def keep(batches):
        for batch in common.few_rows(batches):
            texts = batch.column(batch.schema.get_field_index(text_column)).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(t) < TOXIC_FROM for t in texts], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; those with crc32(doc_id) mod 4 = 2 are never learnt from."""
    documents = common.documents(spark, tables_dir)
    model = train(*labelled_sample(documents, read_table(spark, tables_dir, "labels")))
    return score_texts(documents, model).select(
        "doc_id",
        (common.remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
