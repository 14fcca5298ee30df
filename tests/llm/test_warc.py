"""Archives: what is written, and what comes back from written and from foreign ones."""

from __future__ import annotations

import glob
import gzip
import hashlib
import tempfile

import pytest

from lodestar.llm.warc import read_warc, write_warc

LONG = "é\r\n<p>WARC/1.1\r\n" * 3000
PAGES = {1: "short", 2: "short", 3: "", 4: None, 5: LONG, 6: "x" * 100, 7: "x" * 100, 8: "x" * 99, 9: "x" * 99, 10: "y" * 2000,
         **{i: "copy " * 60 for i in range(20, 60)}}


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("compression, chunk", [("gzip", 1000), ("none", 1 << 16)])
def test_pages_come_back(spark, compression, chunk):
    path = _folder() + "/archive"
    rows = [(i, f"http://example.com/{i} a\r\nb" if i % 2 else None, html, "extra") for i, html in PAGES.items()]
    pages = spark.createDataFrame([*rows, (None, "http://example.com", "no id", "")], "id long, uri string, payload string, digest string")
    write_warc(pages.repartition(3), path, chunk, compression)
    chunks = read_warc(spark, path, chunk).orderBy("record_id", "chunk").collect()
    found = {int(r.record_id.removeprefix("urn:record:")): r for r in chunks if r.payload_bytes is not None}
    assert found.keys() == PAGES.keys()
    for i, html in PAGES.items():
        data, first = (html or "").encode(), min(j for j, other in PAGES.items() if (other or "") == (html or ""))
        revisit = len(data) >= 100 and first != i
        row, own = found[i], [r for r in chunks if r.record_id == found[i].record_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), "sha256:" + hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:record:{first}") if revisit else ("response", None))
        assert row.uri == (f"http://example.com/{i}%20a%20%20b" if i % 2 else None)
        assert [r.chunk for r in own] == list(range(len(own))) and own[-1] == row
        if not revisit:
            assert b"".join(r.data for r in own) == data and max(len(r.data) for r in own) <= chunk


def test_stated_lengths_lead_from_record_to_record(spark):
    path = _folder() + "/archive"
    rows = [(i, "http://example.com", html) for i, html in PAGES.items()]
    write_warc(spark.createDataFrame(rows, "id long, uri string, payload string"), path, 1000, "none")
    n = 0
    for name in glob.glob(path + "/part*"):
        with open(name, "rb") as file:
            data = file.read()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
            assert data[length:length + 4] == b"\r\n\r\n"
            data, n = data[length + 4:], n + 1
    assert n == len(PAGES)


def test_foreign_archives(spark):
    """Made-up records: other kinds, a body without transfer coding, damage in between, and one that is cut short."""
    def record(kind: str, content: str, block: bytes) -> bytes:
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{kind}>\r\nContent-Type: {content}\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    whole = record("warcinfo", "application/warc-fields", b"software: none\r\n")
    body = b"HTTP/1.0 200 OK\nServer: a\n\n<html>\r\n" + bytes(range(256)) * 9
    page = record("response", "application/http; msgtype=response", body)
    cut = record("resource", "text/plain", b"z" * 5000)[:-900]
    folder = _folder()
    with open(folder + "/crawl.warc.gz", "wb") as file:
        for part in (whole, b"damage\r\n", page, cut):
            file.write(gzip.compress(part))
    last = {r.record_type: r for r in read_warc(spark, folder, 700).where("payload_bytes is not null").collect()}
    assert last.keys() == {"warcinfo", "response"}
    assert last["warcinfo"].payload_bytes == 16
    assert last["response"].payload_digest == "sha256:" + hashlib.sha256(body[body.index(b"<html>"):]).hexdigest()


def test_no_pages(spark):
    path = _folder() + "/archive"
    write_warc(spark.createDataFrame([], "id long, uri string, payload string"), path)
    assert read_warc(spark, path).count() == 0
