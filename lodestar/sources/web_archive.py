"""Gzipped web-archive (ARC) crawl files.

An ARC file is a sequence of records, each gzipped as its own member: a header
line ``url ip date content-type length`` followed by ``length`` bytes of the
archived HTTP response (status line, headers, blank line, body) and a newline.

Decoding is an ingestion job: the file listing becomes a DataFrame of paths,
spread over tasks, and each task streams its archives record by record with
``mapInArrow``, so an archive of hundreds of megabytes is never held as one
value and every record becomes one row.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar.schemas import WEB_ARCHIVE_RECORD

_BATCH_ROWS = 256

_ARROW_SCHEMA = pa.schema([
    ("date", pa.string()), ("length", pa.int64()), ("type", pa.string()),
    ("status_code", pa.int32()), ("ip_address", pa.string()), ("url", pa.string()),
    ("html", pa.string()), ("skipped", pa.bool_()),
])
# Stands for a skipped record until it has been counted.
_SKIPPED = (None,) * (len(_ARROW_SCHEMA) - 1) + (True,)

_SIGNATURE = b"\x1f\x8b\x08"
_PIECE = 1 << 16
# Addresses begin with a scheme, as in http://example.com/ and dns:example.com.
_ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
# Stricter than ``parse_header``, as it is looked for in pages, whose lines may begin with an address too.
_INNER_HEADER = re.compile(rb"(?m)^[a-z][a-z0-9+.-]*:\S+ [0-9a-fA-F.:]+ \d{8,14} [^\n]* \d+\r?$")


def _open(path: str):
    """Open a Hadoop-style path for streaming reads on an executor."""
    import pyarrow.fs as pafs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    uri = "s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path
    fs, inner = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(inner)


def parse_header(line: bytes):
    """``(url, ip, date, type, length)`` of an ARC record header line.

    The content type may itself contain spaces (``text/html; charset=utf-8``),
    so the url, address and date are taken from the left and the length from
    the right.
    """
    text = line.decode("utf-8", "replace").rstrip("\r\n")
    url, ip, date, rest = text.split(" ", 3)
    ctype, length = rest.rsplit(" ", 1)
    return url, ip, date, ctype, int(length)


def split_http(content: bytes):
    """``(status_code, body)`` of an archived HTTP response; what is none, as a ``dns:`` record, is all body."""
    if not content.startswith(b"HTTP/"):
        return None, content.decode("utf-8", "replace")
    sep = content.find(b"\r\n\r\n")
    cut = 4
    if sep < 0:
        sep, cut = content.find(b"\n\n"), 2
    head, body = (content, b"") if sep < 0 else (content[:sep], content[sep + cut:])
    status = None
    first = head.split(b"\n", 1)[0].strip()
    if first.startswith(b"HTTP/"):
        parts = first.split(b" ")
        if len(parts) > 1 and parts[1].isdigit():
            status = int(parts[1])
    return status, body.decode("utf-8", "replace")


def _pieces(stream) -> Iterator[tuple[str, bytes]]:
    """Contents of an archive piece by piece, as ``("data", bytes)``, and what happens between them.

    ``"start"`` comes before each gzip member, ``"damage"`` where one can't be decompressed further, and
    ``"found"`` before the next one after that, which is searched for by its signature.
    """
    at, rest, kind = 0, stream.read(_PIECE), "start"
    if not rest.startswith(_SIGNATURE[:2]):
        while rest:
            yield "data", rest
            rest = stream.read(_PIECE)
        return
    while True:
        while not rest.strip(b"\0"):  # padding between members
            at += len(rest)
            rest = stream.read(_PIECE)
            if not rest:
                return
        at += len(rest) - len(rest.lstrip(b"\0"))
        rest = rest.lstrip(b"\0")
        yield kind, b""
        inflate, end, most = zlib.decompressobj(31), at + len(rest), 1024
        try:
            while not inflate.eof:
                if not rest:
                    rest = stream.read(_PIECE)
                    end += len(rest)
                    if not rest:
                        raise EOFError
                # An error loses what the same call has decompressed, so the first call stops after the header line.
                yield "data", inflate.decompress(rest, most)
                rest, most = inflate.unconsumed_tail, _PIECE
            rest, kind = inflate.unused_data, "start"
            at = end - len(rest)
        except (EOFError, zlib.error):
            yield "damage", b""
            # The next member may begin before the error, as when this one was cut short.
            at, rest = _find_member(stream, at + 1)
            kind = "found"


def _find_member(stream, at: int) -> tuple[int, bytes]:
    """Where the next gzip signature from ``at`` on is, and what was read from there; nothing at the end."""
    stream.seek(at)
    rest = b""
    while piece := stream.read(_PIECE):
        rest += piece
        found = rest.find(_SIGNATURE)
        if found >= 0:
            return at + found, rest[found:]
        at += len(rest) - len(rest[-2:])
        rest = rest[-2:]
    return at, b""


class _Window:
    """The unread bytes of an archive, as far as needed, and the places of what ``_pieces`` met in them."""

    def __init__(self, stream):
        self._source, self.data, self.marks = _pieces(stream), bytearray(), []

    def more(self) -> bool:
        kind, data = next(self._source, ("end", b""))
        self.data += data
        if kind not in ("data", "end"):
            self.marks.append((len(self.data), kind))
        return kind != "end"

    def drop(self, n: int) -> None:
        del self.data[:n]
        self.marks = [(at - n, kind) for at, kind in self.marks if at >= n]

    def reach(self, begin: int, end: int) -> int:
        """How far the bytes from ``begin`` to ``end`` belong together.

        They do up to damage, the archive's end, or a gzip member that begins with a record header.
        """
        seen = begin
        while True:
            for at, kind in self.marks:
                if seen < at < end and (kind == "damage" or self.begins_record(at)):
                    return at
            seen = max(seen, len(self.data) - 1)
            if len(self.data) >= end or not self.more():
                return min(end, len(self.data))

    def begins_record(self, at: int) -> bool:
        """Whether the gzip member at ``at`` begins with a whole record header."""
        while True:
            stop = next((m for m, _ in self.marks if m > at), len(self.data))
            end = self.data.find(b"\n", at, min(stop, at + _PIECE)) + 1
            if end or stop < len(self.data) or stop - at >= _PIECE or not self.more():
                return end > 0 and _header(bytes(self.data[at:end])) is not None

    def line(self, at: int) -> int:
        """Where the line at ``at`` ends."""
        size = 1024
        while True:
            end = self.reach(at, at + size)
            found = self.data.find(b"\n", at, end)
            if found >= 0 or end < at + size:
                return found + 1 or end
            size *= 2

    def header(self, at: int):
        """The fields of the record header at ``at``; None if there is none."""
        return _header(bytes(self.data[at:self.line(at)]))

    def inner_header(self, begin: int, end: int) -> int:
        """Where the first record header between ``begin`` and ``end`` is, or ``end``."""
        found = _INNER_HEADER.search(self.data, begin, end)
        return found.start() if found else end


def _header(line: bytes):
    try:
        fields = parse_header(line)
    except ValueError:
        return None
    return fields if line.endswith(b"\n") and fields[-1] >= 0 and _ADDRESS.match(fields[0]) else None


def iter_records(stream) -> Iterator[tuple | None]:
    """Yield ``(date, length, type, status_code, ip, url, html)`` per record, and None per skipped one.

    ``stream`` must be seekable.  Gzipped (one member per record) and plain archives are both read; the
    version block at the start of a file (``filedesc://`` url) is passed over.  Skipped are records that
    can't be decompressed, have no readable header, or are shorter than their header says; reading goes on
    at the next record.  Damaged records right behind one another without readable headers may count as one.
    """
    window = _Window(stream)
    counted = False  # whether the damage at this place has been reported
    while True:
        while not window.data or (window.marks and window.marks[0][0] == 0):
            if not window.marks:
                if not window.more():
                    return
                continue
            kind = window.marks.pop(0)[1]
            if kind == "damage" and not counted:
                yield None
            counted = kind != "start"
        begin = window.line(0)
        fields = _header(bytes(window.data[:begin]))
        if fields is None:
            if not counted and window.data[:begin].strip():
                counted = True
                yield None
            window.drop(begin)
            continue
        url, ip, date, ctype, length = fields
        end = window.reach(begin - 1, begin + length)
        whole, after = end == begin + length, end
        # What follows tells whether the member ended well and the length was right.
        while whole:
            mark = next((m for m in window.marks if m[0] >= end), None)
            rest = window.data[end:mark[0] if mark else None]
            if rest.strip():
                after = end + len(rest) - len(rest.lstrip())
                if not window.header(after):
                    after = window.inner_header(begin, end)
                    whole = after == end
                break
            if mark:
                whole, after = mark[1] != "damage", mark[0]
                break
            if not window.more():
                break
        if whole:
            counted = False
            if not url.startswith("filedesc://"):
                status, html = split_http(bytes(window.data[begin:end]))
                yield date, length, ctype, status, ip, url, html
            window.drop(end)
            continue
        if after == end:
            after = window.inner_header(begin, end)
        yield None
        window.drop(after)
        # Damage right behind is this record's own and not reported again.
        counted = bool(window.marks) and window.marks[0] == (0, "damage")


def _decode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows: list[tuple] = []
            with _open(path) as stream:
                for rec in iter_records(stream):
                    rows.append((*rec, False) if rec else _SKIPPED)
                    if len(rows) >= _BATCH_ROWS:
                        yield _to_batch(rows)
                        rows = []
            if rows:
                yield _to_batch(rows)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)],
                                      schema=_ARROW_SCHEMA)


def read_web_archive(spark: SparkSession, paths: str | list[str],
                     partitions: int | None = None, skipped: Observation | None = None) -> DataFrame:
    """Decode ARC files (gzipped or not) into web-archive records.

    ``paths`` may be folders or globs.  Only the file listing is read on the
    driver; the archives are spread over ``partitions`` tasks (default: one per
    file).  Damaged records are skipped (see ``iter_records``); after the result's
    first action, ``skipped.get["skipped"]`` is their number.
    """
    listing = spark.read.format("binaryFile").load(paths).select("path")
    if partitions is None:
        partitions = max(1, listing.count())
    spread = listing.repartition(partitions)
    records = spread.mapInArrow(_decode_paths, f"{WEB_ARCHIVE_RECORD}, skipped boolean")
    if skipped is not None:
        records = records.observe(skipped, F.count_if("skipped").alias("skipped"))
    return records.where("not skipped").drop("skipped")


# The decoder runs in executor Python workers; ship this module's code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
