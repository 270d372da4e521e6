"""How filters of a corpus overlap, over every order in which they could run.

A byte transducer reads each text once: a table gives, for the state it is in and the
next byte, what that byte adds to the counts.  Five filters are judged from these counts
and from copies elsewhere in the table.  As a filter's effect depends only on which
filters ran before it, all 120 orders follow from how many documents fail which filters.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.sources.tables import read_table

FILTERS = "ABCDE"
#: Least words, least distinct words and most capitals (both in per cent), and characters that no prose needs.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 50, 65, 5, b"#$%&*|"

#: What a byte can add: a word's start or its end (just before the byte), a character, a capital, a symbol.
START, END, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8, 16


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By byte: the state after it (1 in a word, 0 between words).  By state and byte: what the byte adds."""
    state = np.ones(256, np.uint8)
    state[[32, *range(9, 14)]] = 0
    adds = np.zeros((2, 256), np.uint8)
    adds[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= CHARACTER  # others continue a UTF-8 character
    adds[:, ord("A") : ord("Z") + 1] |= CAPITAL
    adds[:, list(SYMBOLS)] |= SYMBOL
    adds[0, state == 1] |= START
    adds[1, state == 0] |= END
    return state, adds


STATE, ADDS = _tables()


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, characters, capitals and symbols of a UTF-8 text.

    The state depends on the last byte alone, so the whole text is looked up at once.
    """
    read = np.frombuffer(text + b" ", np.uint8)  # the added space ends a last word
    before = np.zeros(len(read), np.uint8)
    before[1:] = STATE[read[:-1]]
    added = ADDS[before, read]
    starts, ends = np.flatnonzero(added & START).tolist(), np.flatnonzero(added & END).tolist()
    words = {text[a:b] for a, b in zip(starts, ends)}  # a set compares words whose hashes agree
    characters, capitals, symbols = (int(np.count_nonzero(added & kind)) for kind in (CHARACTER, CAPITAL, SYMBOL))
    return len(starts), len(words), characters - 1, capitals, symbols


def _failed(text: bytes) -> int:
    words, distinct, characters, capitals, symbols = measure(text)
    return (
        (words < LEAST_WORDS)
        | (100 * distinct < LEAST_DISTINCT * words) << 1
        | (100 * capitals > MOST_CAPITALS * characters) << 2
        | (symbols > 0) << 3
    )


def judge(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """doc_id, part, failed (a bit for each filter but the last) and digest of every text; a null one is empty."""

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([_failed(t) for t in texts], pa.int32()),
                    pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
                ],
                ["doc_id", "part", "failed", "digest"],
            )

    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column), part)
    return rows.mapInArrow(run, "doc_id long, part string, failed int, digest binary")


def failures(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: part, failed, n, good and toxic.

    The last filter removes a text that a smaller doc_id has as well.  Copies are
    counted by digest before any two meet, so a text may fill any share of the table.
    Rows that repeat a text and an id are copies but for one; rows without an id come last.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marks = marks.select("doc_id", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    rows = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "failed", "good", "toxic"]
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    alike = rows.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    # Of each text, one document is the first; all others are copies.
    texts = alike.groupBy("digest").agg(
        F.min(F.struct("first", *kinds)).alias("original"), F.collect_list(F.struct(*kinds, "n")).alias("all")
    )
    original = F.struct(*[F.col(f"original.{k}").alias(k) for k in kinds])
    copy = F.lit(1 << FILTERS.index("E"))

    def counted(kind, n, failed_too):
        return F.struct(kind["part"], (kind["failed"] + failed_too).alias("failed"), kind["good"], kind["toxic"], n.alias("n"))

    moved = F.array(counted(original, F.lit(-1).cast("long"), copy), counted(original, F.lit(1).cast("long"), F.lit(0)))
    found = texts.select(F.inline(F.concat(F.transform("all", lambda k: counted(k, k["n"], copy)), moved)))
    return found.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit(failed: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from the rows of :func:`failures`.

    Per part, filter_order and step: documents kept after the step, removed by it, redundant
    (they fail its filter but are gone already) and unique_fails (they fail no other filter);
    good_lost and toxic_lost among the removed; and shapley, what the filter removes over all orders.
    """
    last = len(FILTERS) - 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("filter")
    cases = failed.select("*", numbers).select("*", F.explode(F.sequence(F.lit(0), F.lit((2 << last) - 1))).alias("before"))
    here, before, bit = F.col("failed"), F.col("before"), F.expr("shiftleft(1, filter)")
    fails, gone = here.bitwiseAND(bit) != 0, here.bitwiseAND(before) != 0

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    counts = cases.where(before.bitwiseAND(bit) == 0).groupBy("part", "filter", "before").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(here == bit).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    # So many orders have the same filters before this one.
    orders = F.factorial(F.bit_count("before")) * F.factorial(F.lit(last) - F.bit_count("before"))
    shapley = F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")).alias("shapley")
    steps = [
        ("".join(FILTERS[k] for k in order), step + 1, number, sum(1 << k for k in order[:step]))
        for order in permutations(range(len(FILTERS)))
        for step, number in enumerate(order)
    ]
    steps = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    found = counts.select("*", shapley).join(F.broadcast(steps), ["filter", "before"])
    return found.select("part", "filter_order", "step", *counts.columns[3:], "shapley")


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents, by source, in all orders.  No documents give no rows."""
    judged = judge(common.documents(spark, tables_dir))
    return audit(common.written(failures(judged, read_table(spark, tables_dir, "labels")), "filter-failures"))
