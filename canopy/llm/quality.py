"""Filtering documents by measures that are unusual for their language and source.

What is normal differs between sources.  Quantile sketches of each measure are built
per language and source, and a document is rejected when a measure lies far outside
the middle half of its own group.  A least spread per measure keeps groups that hardly
vary from rejecting small departures.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common

#: Measures with the least spread that a group is taken to have: groups in which a
#: measure hardly varies don't reject small departures from it.  Most texts repeat
#: nothing, so the spread of repetition is often zero, while sound texts with a
#: refrain or a repeated heading are common.
MEASURES = {
    "word_length": 1.0,  # code points per word
    "symbols": 0.04,  # symbols per word
    "capitals": 0.08,  # share of capitals A-Z among letters A-Z
    "repeated_lines": 0.15,  # share of lines that repeat an earlier one
    "repeated_words": 0.05,  # share of words inside repeated five-word windows
}
#: How many times the middle half's spread a measure may lie outside it.
REACH = 4.0
#: Documents at which a group's own limits count as much as those of its whole language;
#: the more documents a group has, the more its own limits count.
HALF_OWN = 200

_SPACE = b" \t\n\r\x0b\x0c"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # white space and the later bytes of a code point
_SYMBOLS = b"#*$%&|<>"
_CAPITALS, _SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")


def _repeated(hashes: np.ndarray) -> int:
    """Words inside five-word windows that occur at least twice."""
    if len(hashes) < 6:
        return 0
    windows = common.shingles(hashes, 5)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + 5, -1)
    return int((np.cumsum(inside) > 0).sum())


def _counts(text: bytes | None, hashes) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(hashes(words)),
        len(lines),
        capitals,
        capitals + len(text) - len(text.translate(None, _SMALL)),
    )


def count_features(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_columns: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Counts over each whole text, with its id and groups; all zero for null or empty texts."""

    def count(batches):
        hashes = common.word_hashes()
        for batch in batches:
            rows = [_counts(text, hashes) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            counted = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
            columns = [batch.column(0), *batch.columns[2:], *map(pa.array, counted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *batch.schema.names[2:], *_COUNTS])

    rows = documents.select(F.col(id_column).cast("long"), text_column, *[F.col(g).cast("string") for g in group_columns])
    groups = "".join(f"`{g}` string, " for g in group_columns)
    return rows.mapInArrow(count, f"doc_id long, {groups}" + ", ".join(f"{c} long" for c in _COUNTS))


def _measures() -> dict[str, Column]:
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols": F.try_divide("n_symbols", "n_words"),
        "capitals": F.try_divide("n_capitals", "n_letters"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    }


def _limits(sketch: Column, least: float) -> tuple[Column, Column]:
    """The lowest and highest usual value by a sketch; null for an empty one."""
    known = F.kll_sketch_get_n_double(sketch) > 0
    low, high = (F.when(known, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.75))
    reach = REACH * F.greatest(high - low, F.lit(least))
    return low - reach, high + reach


def thresholds(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of each measure per lang and source.

    Sketches merge, so partial ones are built where the rows lie, and those of a
    language are the merged ones of its sources.  The fewer documents a group has,
    the closer its limits are to those of its language.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketches = common.written(sketches, "quality-sketches")
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    own, limits = F.col("n") / (F.col("n") + HALF_OWN), []
    for measure, least in MEASURES.items():
        of_group, of_language = _limits(F.col(measure), least), _limits(F.col(f"all_{measure}"), least)
        for side, group, language in zip(("low", "high"), of_group, of_language):
            # a group in which no text has the measure takes its language's limits
            blended = F.coalesce(own * group + (1 - own) * language, language)
            limits.append(blended.alias(f"{measure}_{side}"))
    return both.select(F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"), *limits)


def judge(counted: DataFrame) -> DataFrame:
    """Add ``usual``: whether all measures lie within the limits of the document's group.

    Null languages and sources are groups of their own, and a measure that a text
    lacks (no words, no letters) is within any limits.
    """
    measured = counted.withColumns(_measures())
    limits = common.written(thresholds(measured), "quality-thresholds")
    within = [F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True)) for m in MEASURES]
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = within[0]
    for condition in within[1:]:
        usual = usual & condition
    return measured.join(limits, same, "left").withColumn("usual", usual).drop(*limits.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document: kept unless it is short, repetitive or unusual."""
    counted = common.written(count_features(common.documents(spark, tables_dir)), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judge(counted).withColumn("base_failed", failed)
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & F.col("usual")).alias("kept"))
