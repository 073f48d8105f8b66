"""WARC archives as a table of chunks.

Pages are written as gzipped WARC records, a payload that occurs again as a
``revisit`` of the record that holds it.  Archives are read back as rows of a
record identifier and a chunk number, so that neither a task nor a row ever
holds a whole record; every chunk carries the digest of the payload up to its
end, and the last one that of the whole payload.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import read_table
from tunegraph.session import cut_lineage, new_work_path

#: Equal payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1_000
CHUNK_BYTES = 256 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Rows per chunk table batch.
BATCH_CHUNKS = 32


def _record_head(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table has no crawl time
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(size),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(HTTP_HEAD) + (0 if revisit else size)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


class _Archive:
    """One archive file; it gets its final name when it is complete."""

    def __init__(self, folder: str):
        self._fs, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        self._root, self._name = root, name
        self.path = f"{folder}/{name}.warc.gz"
        self._out = self._fs.open_output_stream(f"{root}/.{name}.part", compression=None)
        self.records = 0

    def add(self, head: bytes, payload: memoryview) -> None:
        """Each record is a gzip member of its own, so that readers may start at any of them."""
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        self._out.write(packer.compress(head + HTTP_HEAD))
        for at in range(0, len(payload), CHUNK_BYTES):
            self._out.write(packer.compress(payload[at : at + CHUNK_BYTES]))
        self._out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        self.records += 1

    def size(self) -> int:
        return self._out.tell()

    def close(self) -> tuple[str, int]:
        self._out.close()
        self._fs.move(f"{self._root}/.{self._name}.part", f"{self._root}/{self._name}.warc.gz")
        return self.path, self.records


def refer_to_copies(pages: DataFrame) -> DataFrame:
    """Add ``size``, ``digest`` (SHA-1) and ``refers_to`` to rows of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least 1000 bytes, the one with the largest page_id
    is referred to by the others.  Rows that share that page_id are all stored
    in full, and so are payloads that occur under null ids only.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
        F.sha1(payload).alias("digest"),
    )
    copies = cut_lineage(  # written, so that both sides of the join are dealt out anew and hot digests can be split
        hashed.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    )
    return hashed.join(copies, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row into new archives in ``folder``; returns their ``path`` and ``records``.

    ``folder`` is a path or URI that all executors can reach.  Null html gives
    an empty payload and a null url ``about:blank``.  Archives of tasks that
    were lost and run again may stay in the folder; the table returned names
    exactly those that hold each record once.
    """
    target, _ = fs.FileSystem.from_uri(folder)
    target.create_dir(fs.FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for b in batches:
            keys = zip(*(b[c].to_pylist() for c in ("page_id", "url", "digest", "size", "refers_to")), strict=True)
            for key, payload in zip(keys, b["payload"], strict=True):
                archive = archive or _Archive(folder)
                archive.add(_record_head(*key), memoryview(b"" if key[4] is not None else payload.as_buffer()))
                if archive.size() >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            ["path", "records"],
        )

    records = refer_to_copies(pages).select("page_id", "url", "digest", "size", "refers_to", "payload")
    return cut_lineage(records.mapInArrow(write, "path string, records long"))


class Chunk(NamedTuple):
    record_id: str
    chunk: int
    data: bytes
    sha1_so_far: str
    bytes_so_far: int
    is_last: bool
    record_type: str
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int | None


CHUNK_SCHEMA = (
    "record_id string, chunk int, data binary, sha1_so_far string, bytes_so_far long, is_last boolean, "
    "record_type string, refers_to string, payload_digest string, payload_bytes long"
)


def _read_head(stream: io.BufferedIOBase) -> dict[str, str] | None:
    line = stream.readline()
    while line in (b"\r\n", b"\n"):  # what is left of the record before
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_chunks(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Chunks of the payload of every record; an empty payload has one empty chunk."""
    while (head := _read_head(stream)) is not None:
        left = int(head.get("content-length", 0))
        if head.get("content-type", "").startswith("application/http"):
            while left:
                line = stream.readline(left)
                left -= len(line)
                if line in (b"\r\n", b"\n", b""):
                    break
        size = head.get("x-payload-length")
        about = (
            head.get("warc-type", ""), head.get("warc-refers-to"),
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None, None if size is None else int(size),
        )
        digest, done, number = hashlib.sha1(usedforsecurity=False), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"record {head.get('warc-record-id')} is cut short")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            yield Chunk(head.get("warc-record-id", ""), number, data, digest.hexdigest(), done, not left, *about)
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in column ``path``.

    Archives are dealt out one by one and read as streams.  A damaged archive
    is an error, not a gap; no archives give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b["path"].to_pylist():
                files, inner = fs.FileSystem.from_uri(path)
                with files.open_input_stream(inner, compression="gzip") as raw:
                    chunks: list[Chunk] = []
                    for chunk in read_chunks(io.BufferedReader(raw, 1 << 16), chunk_bytes):
                        chunks.append(chunk)
                        if len(chunks) >= BATCH_CHUNKS:
                            yield _as_batch(chunks)
                            chunks = []
                    yield _as_batch(chunks)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNK_SCHEMA)


def _as_batch(chunks: list[Chunk]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.binary(), pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string(),
             pa.string(), pa.int64()]
    columns = zip(*chunks, strict=True) if chunks else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], Chunk._fields)


def summarize_records(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk; a stored payload that differs from its digest is an error."""
    last = chunks.where("is_last")
    stored = F.col("record_type") != "revisit"
    checked = F.when(
        stored & (F.col("sha1_so_far") != F.col("payload_digest")),
        F.raise_error(F.concat(F.lit("payload doesn't match its digest: "), "record_id")).cast("string"),
    ).when(stored, F.col("sha1_so_far")).otherwise(F.col("payload_digest"))
    return last.select(
        "record_id", F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        checked.alias("payload_digest"), "record_type", "refers_to",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    archives = write_archives(read_table(spark, data_dir, "pages"), new_work_path(spark, "archives"))
    page = r"^<urn:page:(.*)>$"
    return summarize_records(read_archives(archives)).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
    )
