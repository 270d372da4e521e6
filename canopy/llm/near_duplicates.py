"""Near-duplicate documents by the overlap of their word shingles.

Signatures are min-max hashes: under each permutation both the smallest and the
largest hash are kept, which halves the hashing.  Documents that agree on a band of
the signature are candidates; links are confirmed on the documents' full shingle
sets.

In a group of many similar documents not every pair is compared.  Each document is
first compared with the most similar of a few documents per band.  That joins
most groups, and then only candidates that are still apart are compared.  In large
bands even those are too many, so there documents are described by how they differ from
one of them, the base: as they must differ little from each other to be linked, they
must share some of these differences, and only those that do are compared.  No link is
lost by this.  Equal sets are taken as one document throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.llm.components import components

#: Permutations, and signature values per band: documents with a similarity of
#: 0.8 agree on none of the 53 bands once in ten million times.
PERMUTATIONS = 160
BAND = 6
#: Candidates that each document is compared with in a turn, and the turns before all
#: documents that are still apart are compared.
FIRST = 2
TURNS = 2
#: Bands with more documents are searched by differences from a base.
LARGE = 64
#: Pairs whose signatures suggest less than this similarity aren't compared.  It is
#: five standard deviations below 0.8.  In small sets the lowest and highest hash depend
#: on each other, so their signatures say less.
SUGGESTED, SUGGESTED_SMALL, SMALL = 0.62, 0.55, 40
_PART = 512
_WORDS = 2 * PERMUTATIONS // 64


def _signature(found: np.ndarray, multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the signature's bands, and one bit of each of its values."""
    parts = (found[k : k + _PART] * multipliers for k in range(0, len(found), _PART))  # one at a time: each is large
    low, high = zip(*((p.min(axis=1), p.max(axis=1)) for p in parts))
    values = np.stack([np.minimum.reduce(low), np.maximum.reduce(high)], axis=1).ravel()
    bits = np.packbits((values >> np.uint64(33) & np.uint64(1)).astype(np.uint8)).view(np.int64)
    bands = values[: len(values) // BAND * BAND].reshape(-1, BAND)
    mixed = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64), bits


def sign(documents: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles, set_hash, bands and bits of every document; the last three null without words."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_shingles", pa.int64()),
            ("set_hash", pa.binary()),
            ("bands", pa.list_(pa.int64())),
            ("bits", pa.list_(pa.int64())),
        ]
    )
    multipliers = np.random.default_rng(11).integers(1, 1 << 62, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2)
    multipliers += np.uint64(1)

    def run(batches):
        hashes = common.word_hashes()
        for ids, texts in common.text_batches(batches):
            rows = []
            for text in texts:
                found = np.unique(common.shingles(hashes(common.lower_words(text)), shingle_words))
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), *_signature(found, multipliers)))
                else:
                    rows.append((0, None, None, None))
            if rows:
                yield common.record_batch(schema, ids, *zip(*rows))

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        run, "doc_id long, n_shingles long, set_hash binary, bands array<long>, bits array<long>"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are at least ``percent`` per cent the same."""

    def run(batches):
        hashes, last = common.word_hashes(), {}

        def of(doc_id: int, text: bytes) -> np.ndarray:
            if doc_id not in last:
                if len(last) > 64:
                    last.clear()
                last[doc_id] = np.unique(common.shingles(hashes(common.lower_words(text)), shingle_words))
            return last[doc_id]

        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i, j, x, y in zip(a, b, *[batch.column(k).cast(pa.binary()).to_pylist() for k in (2, 3)]):
                x, y = of(i, x), of(j, y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    with_texts = (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    )
    return common.written(with_texts.mapInArrow(run, "a long, b long"), "links")


def _alike(a: str, b: str) -> tuple[Column, Column]:
    """The similarity that two signatures suggest, and whether the pair is worth comparing."""
    apart = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(_WORDS)), F.lit(0))
    suggested = 1 - apart / PERMUTATIONS
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    least = F.when(small <= SMALL, SUGGESTED_SMALL).otherwise(SUGGESTED)
    return suggested, (100 * small >= 80 * large) & (suggested >= least)


def _offered(members: DataFrame, turn: int) -> DataFrame:
    """The ``FIRST`` most similar of the documents that stand for each member's bands.

    Two members of a band stand for it, others in each turn.  Only documents of
    different components are offered to each other, as a < b.
    """
    key = F.xxhash64("doc_id", "band", F.lit(turn))
    about = F.struct("doc_id", "n_shingles", "bits", "component")
    heads = members.groupBy("band").agg(F.array(F.min_by(about, key), F.max_by(about, key)).alias("heads"))
    suggested, worth = _alike("m", "h")
    pairs = members.join(heads, "band").select(about.alias("m"), F.explode("heads").alias("h"))
    pairs = pairs.where((F.col("m.component") != F.col("h.component")) & worth)
    pairs = pairs.select(F.col("m.doc_id").alias("a"), F.col("h.doc_id").alias("b"), suggested.alias("suggested"))
    ranked = F.sort_array(F.collect_set(F.struct("suggested", "b")), asc=False)  # at most two for each band
    best = pairs.groupBy("a").agg(F.slice(ranked, 1, FIRST).alias("best")).select("a", F.explode("best.b").alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _split(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of bands that hold several components, with their component and the band's largest."""
    named = members.drop("component", "largest", "held").join(found, F.col("doc_id") == F.col("node"), "left").drop("node")
    named = named.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = named.groupBy("band", "component").count().groupBy("band")
    largest = sizes.agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("held"),
        F.count(F.lit(1)).alias("n"),
    )
    return common.written(named.join(largest.where("n > 1").drop("n"), "band"), "split-bands")


def _differences(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """How the documents of each band differ from the band's base.

    The base is the document with the most company in all its bands, so that bands of
    similar documents mostly have the same one.  ``differences`` lists the shingles
    that only one of the two holds, those of the document first.  ``excess`` is nine
    times their number less the size of the document's set: two documents are linked
    if 18 times the number of differences that they share is at least the sum of theirs.
    """
    company = members.groupBy("doc_id").agg(F.sum("held").alias("company"))
    bases = members.join(company, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("base"))
    around = members.join(bases, "band").select("doc_id", "component", "base").distinct()
    rows = around.join(texts.toDF("doc_id", "text"), "doc_id").join(texts.toDF("base", "base_text"), "base")

    def run(batches):
        hashes, of_base = common.word_hashes(), (None, None)
        for batch in batches:
            excess, differences = [], []
            bases, texts, base_texts = (batch.column(k).cast(t).to_pylist() for k, t in ((2, pa.int64()), (3, pa.binary()), (4, pa.binary())))
            for base, text, base_text in zip(bases, texts, base_texts):
                if of_base[0] != base:
                    of_base = base, np.unique(common.shingles(hashes(common.lower_words(base_text)), shingle_words))
                own = np.unique(common.shingles(hashes(common.lower_words(text)), shingle_words))
                added, missing = (np.setdiff1d(*sets, assume_unique=True) for sets in ((own, of_base[1]), (of_base[1], own)))
                differences.append(np.concatenate([added, missing]).view(np.int64))
                excess.append(9 * len(differences[-1]) - len(own))
            columns = [*batch.columns[:3], pa.array(excess, pa.int64()), pa.array(differences, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "base", "excess", "differences"])

    found = rows.select("doc_id", "component", "base", "text", "base_text").mapInArrow(
        run, "doc_id long, component long, base long, excess long, differences array<long>"
    )
    return common.written(found, "differences")


def _sharing(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Pairs (a, b) that join all documents of large bands which can be linked.

    The document with the least excess, the centre, is linked with every document that
    is linked with any without shared differences.  Others must share some with their
    partner, one of them among the first of both.
    """
    described = _differences(members, texts, shingle_words)
    centres = described.groupBy("base").agg(F.min(F.struct("excess", "doc_id", "component")).alias("centre"))
    described = described.join(centres, "base")
    near = F.col("excess") + F.col("centre.excess") <= 0
    sure = described.where(near & (F.col("doc_id") != F.col("centre.doc_id"))).select("doc_id", "centre.doc_id")
    outside = described.where(~near & (F.col("component") != F.col("centre.component")))

    def first(rows: DataFrame, least: Column) -> DataFrame:
        """The differences among which one must be shared with a partner of at least this excess."""
        size = F.size("differences")
        shared = F.greatest(F.ceil((F.col("excess") + least) / 18), F.lit(1))
        length = F.greatest(size - shared + 1, F.lit(0)).cast("int")
        columns = [F.col(c) for c in ("base", "doc_id", "component", "excess")]
        rows = rows.select(*columns, size.alias("size"), F.posexplode(F.slice("differences", F.lit(1), length)).alias("at", "difference"))
        return rows.withColumn("left", F.col("size") - F.col("at")).drop("size", "at")

    least = outside.groupBy("base").agg(F.min("excess").alias("least"))
    x = first(outside, F.col("centre.excess")).alias("x")
    y = first(described.join(least, "base"), F.col("least")).alias("y")
    enough = 18 * F.least("x.left", "y.left") >= F.col("x.excess") + F.col("y.excess")
    same = (F.col("x.base") == F.col("y.base")) & (F.col("x.difference") == F.col("y.difference"))
    shared = x.join(y, same & (F.col("x.component") != F.col("y.component")) & enough).select("x.doc_id", "y.doc_id")
    pairs = sure.toDF("a", "b").union(shared.toDF("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _link(signed: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """node and component of every linked document, for documents with different sets."""
    bands = signed.select("doc_id", "n_shingles", "bits", F.explode("bands").alias("band"))
    crowded = common.written(bands.groupBy("band").count().where("count > 1").select("band"), "crowded-bands")
    members = bands.join(crowded, "band", "left_semi").withColumn("component", F.col("doc_id"))
    members = common.written(members, "band-members")
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = common.written(texts.dropDuplicates(["doc_id"]), "candidate-texts")
    found = documents.sparkSession.createDataFrame([], "node long, component long")
    for turn in range(TURNS):
        found = components(found.union(_confirmed(_offered(members, turn), texts, shingle_words, 80)))
        members = _split(members, found)
    # all that are still apart: those outside their band's largest component against the whole band
    small = members.where(F.col("held") <= LARGE)
    _, worth = _alike("x", "y")
    apart = (
        small.where("component != largest").alias("x")
        .join(small.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & worth)
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )
    apart = apart.union(_sharing(members.where(F.col("held") > LARGE), texts, shingle_words)).distinct()
    return components(found.union(_confirmed(apart, texts, shingle_words, 80)))


def near_duplicates(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.8.

    Takes doc_id and text; returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (whether it is the document's own).  A
    document with fewer than ``shingle_words`` words has them all as one shingle;
    one without words or text is linked with nothing.  Rows that repeat a doc_id
    are returned as often.  A row without a doc_id is kept.
    """
    signed = common.written(sign(documents, shingle_words), "signatures")
    same = signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash")
    same = common.written(same.agg(F.min("doc_id").alias("leader")), "equal-sets")
    leaders = signed.join(same.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    found = _link(leaders, documents, shingle_words)
    led = signed.select("doc_id", "n_shingles", "set_hash").join(same, "set_hash", "left")
    joined = led.join(found, F.col("leader") == F.col("node"), "left")
    component = F.coalesce("component", "leader", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, and all that are in none, with all their columns.

    Rows are told apart by keys of their own, since several may have one doc_id.  The
    smallest doc_id of a group stays.
    """
    keyed = common.written(documents.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return keyed.join(common.written(kept, "kept-documents"), "_row", "left_semi").select(documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents by their two-word shingles."""
    return near_duplicates(common.documents(spark, tables_dir), shingle_words=2)
