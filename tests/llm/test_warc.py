"""Archives that other programs wrote, and unusual tables of pages."""

from __future__ import annotations

import gzip
import zlib
from itertools import product

import pytest

from keelpath.llm.warc import archive_round_trip, digest, use_warc

PAGES = "page_id long, url string, html string"


def record(kind: str, number: int, block: bytes, content_type: str) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


#: A made-up crawl: a note on the crawl, a request, a reply without a stated length, one of another protocol, a long one.
RECORDS = [
    record("warcinfo", 0, b"software: none\r\n\r\nmore", "application/warc-fields"),
    record("request", 1, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http; msgtype=request"),
    record("response", 2, b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\na\r\n\r\nb", "application/http; msgtype=response"),
    record("resource", 3, b"plain", "text/plain"),
    record("response", 4, b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 900, "application/http; msgtype=response"),
]
PAYLOADS = {0: b"software: none\r\n\r\nmore", 1: b"", 2: b"a\r\n\r\nb", 3: b"plain", 4: bytes(range(256)) * 900}


@pytest.mark.parametrize("kind, payload", list(product(["plain", "records", "whole"], ["true", "digest", "false"])))
def test_archives_of_other_programs_are_read(spark, tmp_path, kind, payload):
    name, content = {
        "plain": ("a.warc", b"".join(RECORDS)),
        "records": ("a.warc.gz", b"".join(map(gzip.compress, RECORDS))),
        "whole": ("a.warc.gz", gzip.compress(b"".join(RECORDS))),
    }[kind]
    (tmp_path / name).write_bytes(content)
    use_warc(spark)
    archive = spark.read.format("warc").option("payload", payload).load(str(tmp_path))
    found = {int(r["record_id"][7:-1]): r for r in archive.collect()}
    assert {k: r["payload_bytes"] for k, r in found.items()} == {k: len(p) for k, p in PAYLOADS.items()}
    if payload == "true":
        assert {k: bytes(r["payload"]) for k, r in found.items()} == PAYLOADS
    if payload != "false":
        assert {k: r["payload_digest"] for k, r in found.items()} == {k: f"sha1:{digest(p)}" for k, p in PAYLOADS.items()}
    assert [r["record_id"] for r in archive.where("record_type = 'resource'").collect()] == ["<urn:x:3>"]


def test_damaged_payloads_are_noticed(spark, tmp_path):
    whole = gzip.compress(RECORDS[4])
    (tmp_path / "a.warc.gz").write_bytes(whole[:-8] + b"\0" * 8)
    use_warc(spark)
    with pytest.raises(Exception, match=zlib.error.__name__):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_no_pages_repeated_pages_and_clashing_columns(spark):
    assert archive_round_trip(spark, spark.createDataFrame([], PAGES)).count() == 0
    clashing = spark.createDataFrame([(1, "u", "x", "k", 1, "p"), (2, "u", "x", "k", 1, "p"), (2, "u", "x", "k", 1, "p")], PAGES + ", kept string, n int, payload string")
    found = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in archive_round_trip(spark, clashing).collect())
    assert found == [(1, "revisit", 2), (2, "response", None), (2, "response", None)]
