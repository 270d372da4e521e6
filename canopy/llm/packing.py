"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.llm.configurations import Configuration, pack_histogram
from canopy.llm.tokens import encoder, tokenizer_file

#: Tokens per packed sequence, and the id that ends a document.
SEQUENCE_LENGTH = 1024
END_ID = 2
#: Pieces of one length are numbered in groups of about this many.
_GROUP = 50_000


def cut_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut what is longer than ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``.
    Returns doc_id, piece, start, length and ids: little-endian unsigned integers
    of 16 bits if they hold the whole vocabulary, else of 32.  They are shuffled like that and widened last.
    A null text is empty: one piece that holds the end alone.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def cut(batches):
        encode = encoder(tokenizer).encode
        width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for ids, texts in common.text_batches(batches):
            for k in range(0, len(texts), 256):
                rows = []
                encoded = encode([t.decode() if t else t for t in texts[k : k + 256]])
                for doc_id, data in zip(ids[k : k + 256].to_pylist(), encoded):
                    data = np.append(np.frombuffer(data, "<u4"), end_id).astype(f"<u{width}").tobytes()
                    total = len(data) // width
                    edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    rows += [(doc_id, n, a, b - a, data[width * a : width * b]) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield common.record_batch(schema, *zip(*rows))

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _places(configurations: list[Configuration]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: from which number of a piece on which configuration takes it.

    The arrays are: first piece, first sequence, offset, pieces per sequence.
    """
    places: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, held in configurations:
        offset = 0
        for length, n in held.items():
            places.setdefault(length, []).append((taken.get(length, 0), sequence, offset, n))
            taken[length] = taken.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*rows)) for length, rows in places.items()}


def _wide(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with its ids as little-endian unsigned 32-bit integers; length tells how many each row has."""
    at = batch.schema.get_field_index("ids")
    lengths, ids = batch.column("length").to_pylist(), batch.column(at).to_pylist()
    wide = [np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes() for n, i in zip(lengths, ids)]
    return batch.set_column(at, batch.schema.field(at), pa.array(wide, pa.binary()))


def pack(pieces: DataFrame, capacity: int, wide: bool = False) -> DataFrame:
    """Give every row of ``pieces`` a place, in as few sequences as possible.

    Takes doc_id, piece and length (1 to ``capacity``) and any further columns,
    and adds sequence_id and offset.  ``wide`` returns the column ids with 32 bits per token.  The driver sees only how many pieces each
    length has.  Pieces of one length are interchangeable, so a piece's number
    among them decides its place; equal rows get different numbers.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(pack_histogram(counts, capacity))
    groups = sum(counts.values()) // _GROUP + 1

    def place(batches):
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy() for name in ("length", "_number"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, sequences, offsets, per_sequence = places[int(length)]
                at = np.searchsorted(first, numbers[rows], side="right") - 1
                times, slot = np.divmod(numbers[rows] - first[at], per_sequence[at])
                sequence[rows], offset[rows] = sequences[at] + times, offsets[at] + slot * length
            kept = batch.select([n for n in batch.schema.names if n != "_number"])
            kept = _wide(kept) if wide else kept
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"]
            )

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").count()
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("_within", within).join(starts, ["length", "_group"])
    numbered = numbered.select(*pieces.columns, (F.col("_before") + F.col("_within")).alias("_number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, one per row: sequence_id, ids, length and the pieces they hold.

    ids are all tokens in place order (little-endian unsigned 32-bit).
    """
    places = ["offset", "length", "doc_id", "piece", "start"]
    parts = F.array_sort(F.collect_list(F.struct(*places, "ids")))  # at most a sequence's worth of tokens
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    pieces = F.transform("parts", lambda part: F.struct(*(part[name].alias(name) for name in places)))
    held = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("length"))
    found = held.select("sequence_id", joined.alias("ids"), "length", pieces.alias("pieces"))
    return found.mapInArrow(lambda batches: map(_wide, batches), found.schema)


def pack_texts(documents: DataFrame, wide: bool = False) -> DataFrame:
    """Pack whole documents: every piece with its token ids and its place."""
    pieces = common.written(cut_documents(documents, tokenizer_file(), SEQUENCE_LENGTH, END_ID), "pieces")
    return pack(pieces, SEQUENCE_LENGTH, wide)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of all documents in sequences of 1024 tokens, and a checksum of its ids."""
    packed = pack_texts(common.documents(spark, tables_dir), wide=True)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
