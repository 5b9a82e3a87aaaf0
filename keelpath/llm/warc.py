"""WARC archives as a Spark data source, and an archive writer for crawled pages.

``spark.read.format("warc").load(folder)`` plans one task per archive file.  Comparisons of
``record_type``, ``record_id`` or ``target_uri`` with constants are pushed into the reader:
it parses a record's headers first and steps over the payload of unwanted records without
inflating it.  Plain files (.warc) and compressed ones (.warc.gz) are read, whoever wrote them.
``use_warc`` makes the source known to a session.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from keelpath.llm.arrow import values
from keelpath.sources.workspace import scratch_path

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
#: Columns that filters can be pushed for, and the header each stands for.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
#: Bytes of a written file, and bytes read at once.
FILE_BYTES, CHUNK = 128 << 20, 1 << 14
#: Gzip header with one extra field "sl": the lengths of the member and of its content.
MEMBER = struct.Struct("<4sIBBH2sHII")
MEMBER_START = b"\x1f\x8b\x08\x04"


def folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def gzip_member(content: bytes) -> bytes:
    """``content`` as a gzip member that says how long it is, so that it can be stepped over."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush() + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)
    size = MEMBER.size + len(body)
    return MEMBER.pack(MEMBER_START, 0, 0, 255, 12, b"sl", 8, size, len(content) & 0xFFFFFFFF) + body


def record(headers: dict[str, str], http: bytes, payload: bytes) -> bytes:
    """One archived response; a revisit has the HTTP headers only."""
    lines = headers | {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return b"".join((head.encode(), http, payload, b"\r\n\r\n"))


def header_fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


class WarcDataSource(DataSource):
    """Options: ``path``; for reading also ``payload``: ``true``, ``false`` (only headers are read) or
    ``digest`` (payloads are read and measured, but not returned).

    A payload is what follows the HTTP headers, as archived.  Where it is read, its length and digest
    are computed from it; otherwise, and for revisits, they are what the headers say."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcFile(InputPartition):
    def __init__(self, path: str) -> None:
        super().__init__(path)


class ArchiveBytes:
    """The bytes of an archive file in order, inflated where it is compressed."""

    def __init__(self, file: pa.NativeFile, packed: bool) -> None:
        self.file, self.packed = file, packed
        self.raw, self.ready, self.inflater, self.next_member = b"", b"", None, None

    def more(self) -> bool:
        """Make some more bytes ready; false at the end of the file."""
        while raw := self.raw or self.file.read(CHUNK):
            self.raw = b""
            if self.packed:
                self.inflater = self.inflater or zlib.decompressobj(31)
                raw = self.inflater.decompress(raw)
                if self.inflater.eof:
                    self.raw, self.inflater = self.inflater.unused_data, None
            if raw:
                self.ready += raw
                return True
        return False

    def head(self) -> bytes | None:
        """The next header block; None if there is none."""
        self.ready = self.ready.lstrip(b"\r\n")
        self.next_member = None
        if self.packed and not self.ready and self.inflater is None:
            self.raw += self.file.read(max(0, MEMBER.size - len(self.raw)))
            if self.raw[:4] == MEMBER_START and self.raw[12:14] == b"sl":
                self.next_member = self.file.tell() - len(self.raw) + MEMBER.unpack(self.raw[: MEMBER.size])[7]
        while b"\r\n\r\n" not in self.ready.lstrip(b"\r\n"):
            if not self.more():
                return None
        head, _, self.ready = self.ready.lstrip(b"\r\n").partition(b"\r\n\r\n")
        return head

    def head_of_block(self, size: int) -> bytes:
        """The HTTP headers that a block of ``size`` bytes starts with, or all of it."""
        while b"\r\n\r\n" not in self.ready[:size] and len(self.ready) < size and self.more():
            pass
        head = self.ready[:size].partition(b"\r\n\r\n")[0]
        self.ready = self.ready[len(head) + 4 if len(head) < size else size :]
        return head

    def take(self, size: int, keep: bool) -> bytes:
        """The next ``size`` bytes, or none of them if they are not to be kept."""
        parts = []
        while size > 0 and (self.ready or self.more()):
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            if keep:
                parts.append(part)
        return b"".join(parts)

    def skip(self, size: int) -> None:
        """Step over the rest of a record, without inflating it if its member says how long it is."""
        if self.next_member is None:
            self.take(size, False)
        else:
            self.file.seek(self.next_member)
            self.raw, self.ready, self.inflater = b"", b"", None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower()
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            known = isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS
            # Digests may be computed, so records are not chosen by what their headers say of them.
            if known and f.attribute[0] != "payload_digest":
                allowed = {f.value} if isinstance(f, EqualTo) else set(f.value)
                header = HEADERS[f.attribute[0]]
                self.wanted[header] = self.wanted.get(header, allowed) & allowed
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = folder(self.path)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [WarcFile(x.path) for x in found if x.path.endswith((".warc.gz", ".warc")) and not x.base_name.startswith((".", "_"))]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = folder(self.path)
        with store.open_input_file(partition.value) as file:
            archive = ArchiveBytes(file, partition.value.endswith(".gz"))
            while (head := archive.head()) is not None:
                yield from self.record(archive, header_fields(head))

    def record(self, archive: ArchiveBytes, fields: dict[str, str]) -> Iterator[tuple]:
        """The record with these headers, unless one of them rules it out."""
        size = int(fields.get("content-length", 0))
        if any(fields.get(k) not in allowed for k, allowed in self.wanted.items()):
            archive.skip(size)
            return
        kind, stated, http = fields.get("warc-type"), fields.get("warc-payload-digest"), {}
        if "application/http" in fields.get("content-type", "") and size:
            head = archive.head_of_block(size)
            http, size = header_fields(head), max(0, size - len(head) - 4)
        length, payload = size, None
        if kind == "revisit":
            length = int(http.get("content-length", size))
            archive.skip(size)
        elif self.payload == "false":
            archive.skip(size)
        else:
            payload = archive.take(size, True)
            length, stated = len(payload), f"sha1:{digest(payload)}"
        returned = payload if self.payload == "true" else None
        yield fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), stated, length, returned


class Written(WriterCommitMessage):
    def __init__(self, files: list[str]) -> None:
        self.files = files


class WarcWriter(DataSourceArrowWriter):
    """Writes rows (record_id, target_uri, refers_to, payload); those that refer are revisits.

    A task's files have names of their own and count only once the job is committed, when
    they lose their leading dot; those of failed attempts stay unseen.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, path = folder(self.path)
        store.create_dir(path, recursive=True)
        files, out = [], None
        for batch in batches:
            for row in zip(*(values(batch[k]) for k in ("record_id", "target_uri", "refers_to", "payload"))):
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/.{files[-1]}", compression=None)
                out.write(gzip_member(self.record(*row)))
        if out:
            out.close()
        return Written(files)

    def record(self, record_id: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
        headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id}
        if uri:
            headers["WARC-Target-URI"] = quote(uri, safe=":/?#[]@!$&'()*+,;=%~")
        headers["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
        if refers_to:
            headers |= {
                "WARC-Refers-To": refers_to,
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            }
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        return record(headers, http.encode(), b"" if refers_to else payload)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = folder(self.path)
        for message in messages:
            for name in message.files if message else ():
                store.move(f"{path}/.{name}", f"{path}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = folder(self.path)
        for message in messages:
            for name in message.files if message else ():
                store.delete_file(f"{path}/.{name}")


def use_warc(spark: SparkSession) -> None:
    """Register the source, and let Spark push filters into Python sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a WARC record per page (page_id, url, html), null html as an empty payload.

    Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is archived whole and the others refer to it.  Repeated rows are archived as often
    as they occur, those with the largest id each whole.  Other columns are not archived.
    """
    use_warc(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    repeated = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("same").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    )
    name = lambda page: F.concat(F.lit("urn:page:"), F.col(page).cast("string"))
    pages.join(repeated, "same", "left").select(
        name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(F.col("kept") != F.col("page_id"), name("kept")).alias("refers_to"),
        "payload",
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a page archive, its length and digest computed from what was read back;
    for revisits, they are those of the headers."""
    use_warc(spark)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return spark.read.format("warc").option("payload", "digest").load(path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive the pages in the session's shared folder and list what the archive holds."""
    path = scratch_path(spark, "archive")
    archive_pages(pages, path, min_revisit_bytes)
    return archived_pages(spark, path)
