"""Token ids in framed binary record files with an offset index.

A record is framed as: length of the data (unsigned 64-bit), masked CRC-32C of
those eight bytes, the data, masked CRC-32C of the data; all little-endian, the
layout that common training readers take.  The data are one byte that says whether
an id follows, one byte for the width of a token (2 or 4), the 64-bit document id,
and the tokens.  Beside each file lies an index with the offset and the length
of each record, so that a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.llm.checksums import crc32c, masked
from canopy.llm.tokens import encoder, tokenizer_file

_FILES = pa.schema(
    [("path", pa.string()), ("first_id", pa.int64()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]
)
_RECORDS = pa.schema([("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
_HEAD = "<BBq"


def _framed(records: list[bytes]) -> Iterator[bytes]:
    lengths = [len(r).to_bytes(8, "little") for r in records]
    sums = masked(crc32c(lengths + records)).astype("<u4")
    for k, (length, record) in enumerate(zip(lengths, records)):
        yield b"".join((length, sums[k].tobytes(), record, sums[len(records) + k].tobytes()))


def write_records(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write it in ascending id order.

    Returns one row per file: path, first_id, n_documents and n_tokens; the
    files' order is that of first_id.  A null text is empty and a null id comes
    first; rows that repeat an id lie side by side.  No rows give no files.  A task
    that is run again writes new files, and only those of the task that counted
    are listed.
    """

    def write(batches):
        encode = encoder(tokenizer).encode
        width = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], width).tobytes()
        target, base = common.open_folder(f"{folder}/{uuid.uuid4().hex}")
        first, offset, tokens, index = None, 0, 0, []
        with target.open_output_stream(f"{base}.records") as out:
            for ids, texts in common.text_batches(batches):
                ids = ids.to_pylist()
                for k in range(0, len(ids), 256):
                    part, records = ids[k : k + 256], []
                    for doc_id, text in zip(part, encode([t.decode() if t else t for t in texts[k : k + 256]])):
                        data = np.frombuffer(text, "<u4").astype(width).tobytes() + end
                        tokens += len(data) // len(end)
                        records.append(struct.pack(_HEAD, doc_id is not None, len(end), doc_id or 0) + data)
                    first = part[0] if not index else first
                    for framed in _framed(records):
                        out.write(framed)
                        index.append((offset, len(framed)))
                        offset += len(framed)
        if index:
            with target.open_output_stream(f"{base}.index") as out:
                out.write(np.array(index, "<u8").tobytes())
            yield common.record_batch(_FILES, [f"{folder}/{base.rpartition('/')[2]}.records"], [first], [len(index)], [tokens])

    target, base = common.open_folder(folder)
    target.create_dir(base, recursive=True)
    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    ordered = texts.repartitionByRange(id_column).sortWithinPartitions(id_column)
    return common.written(
        ordered.mapInArrow(write, "path string, first_id long, n_documents long, n_tokens long"), "record-files"
    )


def _verified(data: list[bytes], sums: list[bytes], path: str) -> None:
    if data and masked(crc32c(data)).astype("<u4").tobytes() != b"".join(sums):
        raise ValueError(f"damaged record in {path}")


def read_records(files: DataFrame) -> DataFrame:
    """Read record files back in order, checking every length and record.

    Per document: doc_id, before (tokens in the file before it), n_tokens, ids
    (little-endian unsigned 32-bit), and the file's columns.  Damage raises an error.
    """

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                source, name = common.open_folder(path)
                before = 0
                with source.open_input_stream(name, buffer_size=1 << 20) as file:
                    while True:
                        lengths, length_sums, data, sums, size = [], [], [], [], 0
                        while size < 4 << 20 and (head := file.read(12)):
                            lengths.append(head[:8])
                            length_sums.append(head[8:])
                            n = int.from_bytes(head[:8], "little")
                            data.append(file.read(n))
                            sums.append(file.read(4))
                            size += n
                        if not data:
                            break
                        _verified(lengths + data, length_sums + sums, path)
                        heads = [struct.unpack_from(_HEAD, d) for d in data]
                        ids = [np.frombuffer(d, f"<u{h[1]}", offset=struct.calcsize(_HEAD)).astype("<u4") for d, h in zip(data, heads)]
                        counts = np.array([len(i) for i in ids])
                        starts = before + np.cumsum(counts) - counts
                        before += int(counts.sum())
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([path] * len(ids)),
                                pa.array([h[2] if h[0] else None for h in heads], pa.int64()),
                                pa.array(starts),
                                pa.array(counts),
                                pa.array([i.tobytes() for i in ids], pa.binary()),
                            ],
                            ["path", *_RECORDS.names],
                        )

    rows = common.one_task_each(files.select("path"))
    return rows.mapInArrow(read, "path string, doc_id long, before long, n_tokens long, ids binary")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and report each one as read back.

    start counts the tokens of all documents before it, and ids_crc32 covers its
    tokens, end token included, as little-endian unsigned 32-bit integers.
    """
    files = write_records(
        common.documents(spark, tables_dir), common.new_folder(spark, "records"), tokenizer_file(), end_id=0
    )
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("file_start"))
    return (
        read_records(files)
        .select("path", "doc_id", "before", "n_tokens", F.crc32("ids").alias("ids_crc32"))
        .join(F.broadcast(starts), "path")
        .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )
