"""Writing web pages to WARC archives and reading them back.

Each record is a gzip member of its own, so archives can be joined or read from any
record on.  A payload that another record holds already is stored once; the others
revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common
from canopy.sources.tables import read_table

#: Payloads shorter than this are always stored in full.
LEAST_SHARED_BYTES = 1000
#: An archive that reaches this size is closed and a new one begun.
ARCHIVE_BYTES = 1 << 30
_READ = 1 << 18


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Refers-To": _record_uri(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> DataFrame:
    """Write a record for every row of ``pages``; returns the archives' paths.

    Of equal payloads of at least 1000 bytes, the row with the largest id holds the
    payload and the others refer to it; rows that repeat that id hold it too.  A
    null payload is empty, a null URL is left out, and a row without an id is always
    stored in full.  A task that runs again writes new archives, and only those
    of the task that counted are listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "holder")
    shared = common.written(shared, "shared-payloads")  # its size decides how Spark joins it
    refers = F.when(F.col("id") != F.col("holder"), F.col("holder"))
    rows = rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches):
        out, size = None, 0
        target, base = common.open_folder(folder)
        paths = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    out, size = target.open_output_stream(f"{base}/{name}"), 0
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(_record(*row, date)) + member.flush()
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    target, base = common.open_folder(folder)
    target.create_dir(base, recursive=True)
    return common.written(rows.mapInArrow(write, "path string"), "archives")


class _Member:
    """The bytes of an archive's gzip members, one after the other, decompressed as they are read."""

    def __init__(self, file):
        self.file, self.raw, self.ready, self.inflate = file, b"", b"", None

    def _more(self) -> bool:
        """Decompress a little more of this member; false at its end."""
        if self.inflate.eof:
            return False
        data = self.inflate.unconsumed_tail or self.raw or self.file.read(_READ)
        self.raw = b""
        if not data:
            raise ValueError("archive ends inside a record")
        self.ready += self.inflate.decompress(data, _READ)
        if self.inflate.eof:
            self.raw = self.inflate.unused_data
        return True

    def begin(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        self.raw = self.raw or self.file.read(_READ)
        self.inflate = zlib.decompressobj(31)
        return bool(self.raw)

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self._more():
                raise ValueError("record ends inside its headers")
        line, _, self.ready = self.ready.partition(b"\r\n")
        return line

    def headers(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode().partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self._more():
                raise ValueError("record is shorter than its Content-Length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part

    def end(self) -> None:
        while self._more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("record is longer than its Content-Length")
        self.ready = b""


def records(file, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order, each checked against its lengths and digests."""
    archive = _Member(file)
    while archive.begin():
        if not archive.line().startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = archive.headers()
        block, payload, kept, http = hashlib.sha1(), hashlib.sha1(), [], b""
        in_payload, size = False, 0
        for part in archive.take(int(headers["content-length"])):
            block.update(part)
            if not in_payload:
                http += part
                head, in_payload, part = http.partition(b"\r\n\r\n")
                if not in_payload:
                    continue
                http = head
            payload.update(part)
            size += len(part)
            if with_payload:
                kept.append(part)
        archive.end()
        revisit = headers["warc-type"] == "revisit"
        claimed = {"warc-block-digest": block}
        if not revisit:
            claimed["warc-payload-digest"] = payload
        for name, digest in claimed.items():
            if name in headers and headers[name] != "sha1:" + base64.b32encode(digest.digest()).decode():
                raise ValueError(f"{name} does not match in {headers.get('warc-record-id')}")
        if revisit:  # the headers of the answer that was not stored again
            lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size = int(lengths[0]) if lengths else None
        yield headers | {"payload_bytes": size, "payload": b"".join(kept) if with_payload and not revisit else None}


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read archives record by record, one archive per task; damage raises an error.

    Returns page_id, url, payload_bytes, payload_digest (lower-case hex SHA-1), record_type,
    refers_to and payload, which is null for revisits and unless ``with_payload``.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def rows(path: str) -> Iterator[tuple]:
        source, name = common.open_folder(path)
        with source.open_input_stream(name) as file:
            for r in records(file, with_payload):
                digest = base64.b32decode(r["warc-payload-digest"].removeprefix("sha1:")).hex()
                ids = _page_id(r["warc-record-id"]), _page_id(r.get("warc-refers-to"))
                yield ids[0], r.get("warc-target-uri"), r["payload_bytes"], digest, r["warc-type"], ids[1], r["payload"]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size > 4 << 20:
                        yield common.record_batch(schema, *zip(*held))
                        held, size = [], 0
                if held:
                    yield common.record_batch(schema, *zip(*held))

    return common.one_task_each(archives).mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), common.new_folder(spark, "warc"))
    return read_archives(archives).drop("payload")
