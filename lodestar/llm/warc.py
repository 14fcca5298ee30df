"""Write payloads to WARC archives and read archives as a table of chunks.

A record's payload is never one value in a task that handles it: it travels as rows of a record and a chunk
number, each chunk of bounded size.  The digest of a payload is carried from chunk to chunk and stands, with
the number of bytes, in the row of the last one.

Records are written as lines of text by Spark's own writer, so archives can lie in any store that Spark writes
to, and files of lost tasks never show up.  What makes this possible is HTTP's chunked transfer coding, in which
a line end follows each chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

ID_PREFIX = "urn:record:"
_LINE_END = "\r\n"
# Shorter payloads are always archived whole, as a reference takes more room.
_LEAST_REVISIT = 100
# Bytes of chunks that a task hands on at a time.
_BATCH_BYTES = 1 << 22
_CHUNKS = ("record_id string, record_type string, uri string, refers_to string, chunk long, data binary, "
           "payload_bytes long, payload_digest string")
_CHUNK_FIELDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("chunk", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _lines(*lines: Column | str) -> Column:
    """Text of several lines; those that are null are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit(_LINE_END)), F.lit("")) for x in lines])


def write_warc(pages: DataFrame, path: str, chunk_bytes: int = 1 << 16, compression: str = "gzip") -> None:
    """Write one WARC record for each row of ``pages`` to files in the new folder ``path``.

    ``pages`` has ``id``, ``uri`` and ``payload`` (text, written in UTF-8, or bytes).  Of rows with equal
    payloads of 100 bytes or more, that with the smallest id becomes a response and the others revisits, which
    refer to it and have no payload.  All others are responses.  A null payload is an empty one, a null address
    is left out, and blanks and control characters in an address are written as ``%20``.  Rows without id are
    left out; rows that repeat an id make a record each.

    A compressed file is one gzip stream.  For tools that expect a stream for each record, write with
    ``compression="none"``.
    """
    checkpoint_root(pages.sparkSession)
    size = F.octet_length("payload")
    rows = (pages.where("id is not null")
            .select("id", F.regexp_replace("uri", r"[\x00-\x20\x7f]", "%20").alias("uri"),
                    F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)).withColumn("size", size.cast("long")))
    # Checkpointed, as Spark spreads a very common payload over several tasks only if this side is no aggregate.
    firsts = (rows.where(F.col("size") >= _LEAST_REVISIT).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies").checkpoint())
    rows = rows.join(firsts, "digest", "left").withColumn("revisits", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))

    def name(record: str) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.url_encode(F.col(record).cast("string")), F.lit(">"))

    def header(kind: str, http: Column, length: Column, *more: Column) -> Column:
        now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        return F.concat(_lines(
            "WARC/1.1", f"WARC-Type: {kind}", F.concat(F.lit("WARC-Record-ID: "), name("id")),
            F.concat(F.lit("WARC-Target-URI: "), "uri"), F.concat(F.lit("WARC-Date: "), now),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), *more,
            "Content-Type: application/http;msgtype=response", F.concat(F.lit("Content-Length: "), length), ""), http)

    # Every row that is written ends with a line end, which the texts below leave out.
    whole = F.col("size") / F.lit(chunk_bytes)
    n_chunks, rest = F.ceil(whole), F.col("size") % F.lit(chunk_bytes)
    framing = (F.floor(whole) * F.lit(len(f"{chunk_bytes:x}") + 4)
               + F.when(rest > 0, F.length(F.hex(rest)) + F.lit(4)).otherwise(0) + F.lit(5))
    response = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked")
    revisit = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size"), "")
    piece = F.substring("payload", (F.col("part") - 1).cast("int") * F.lit(chunk_bytes) + 1, F.lit(chunk_bytes))
    text = (F.when(F.col("revisits"), F.concat(header(
                "revisit", revisit, F.length(revisit), F.concat(F.lit("WARC-Refers-To: "), name("first")),
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), F.lit(_LINE_END)))
            .when(F.col("part") == 0, header("response", response, F.length(response) + F.lit(2) + F.col("size") + framing))
            .when(F.col("part") <= n_chunks, F.concat(F.lower(F.hex(F.octet_length(piece))), F.lit(_LINE_END), piece.cast("string")))
            .otherwise(F.lit("0" + 3 * _LINE_END)))
    parts = F.sequence(F.lit(0).cast("long"), F.when(F.col("revisits"), F.lit(0)).otherwise(n_chunks + 1).cast("long"))
    rows.withColumn("part", F.explode(parts)).select(text.alias("value")).write.text(
        path, lineSep=_LINE_END, compression=compression)


class _Stream:
    """The bytes of one archive, drawn piece by piece."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.held, self.at, self.passed = pieces, b"", 0, 0

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            self.held, self.at = self.held[self.at:] + piece, 0
        return piece is not None

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the archive."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._more():
                return None
        line = self.held[self.at:end]
        self.passed += end + 1 - self.at
        self.at = end + 1
        return line.removesuffix(b"\r")

    def take(self, most: int) -> bytes:
        """At most so many bytes; none only at the end of the archive."""
        while self.at == len(self.held):
            if not self._more():
                return b""
        data = self.held[self.at:self.at + most]
        self.at += len(data)
        self.passed += len(data)
        return data

    def fields(self) -> dict[bytes, bytes]:
        """Header fields up to the blank line that ends them."""
        found = {}
        while line := self.line():
            name, _, value = line.partition(b":")
            found[name.strip().lower()] = value.strip()
        return found


def _payload(stream: _Stream, end: int, chunked: bool, most: int) -> Iterator[bytes]:
    """The payload's bytes, in chunks of at most ``most``, from here to the record's end."""
    while stream.passed < end:
        left = end - stream.passed
        if chunked:
            size = (stream.line() or b"").partition(b";")[0].strip()
            left = min(left, int(size, 16)) if size else 0
            if not left:
                return
        while left > 0 and (data := stream.take(min(left, most))):
            left -= len(data)
            yield data
        if chunked:
            stream.line()
        elif left:
            return


def _records(stream: _Stream, most: int) -> Iterator[tuple]:
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = stream.fields()
        length = fields.get(b"content-length", b"")
        if not length.isdigit():
            continue
        end, http = stream.passed + int(length), {}
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http = stream.fields()  # the status line is among them, which does no harm
        own = [None if (v := fields.get(k)) is None else v.decode(errors="replace").strip("<>") for k in (
            b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-refers-to")]
        if own[1] == "revisit":
            size, digest = http.get(b"content-length", b""), fields.get(b"warc-payload-digest")
            yield *own, 0, None, int(size) if size.isdigit() else None, digest and digest.decode(errors="replace")
        else:
            digest, size, number, last = hashlib.sha256(), 0, 0, b""
            for data in _payload(stream, end, http.get(b"transfer-encoding", b"").lower() == b"chunked", most):
                if size:
                    yield *own, number, last, None, None
                    number += 1
                digest.update(data)
                size += len(data)
                last = data
            if stream.passed < end and not http:
                return  # cut short: no row says that it is complete
            yield *own, number, last, size, f"sha256:{digest.hexdigest()}"
        while stream.passed < end and stream.take(end - stream.passed):
            pass


def _read(most: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            files, lines = batch.column(0).to_pylist(), iter(batch.column(1).to_pylist())
            for file, own in groupby(files):
                yield file, b"".join(part for _ in own for part in (next(lines), b"\r\n"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for _, own in groupby(pieces(batches), key=lambda piece: piece[0]):
            for row in _records(_Stream(data for _, data in own), most):
                rows.append(row)
                held += len(row[5] or b"") + 200
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CHUNK_FIELDS)], schema=_CHUNK_FIELDS)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CHUNK_FIELDS)], schema=_CHUNK_FIELDS)
    return read


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = 1 << 16) -> DataFrame:
    """Read WARC archives, compressed or not, as one row for each chunk of each record's payload.

    ``path`` is a file, a folder or a pattern.  Returns ``record_id``, ``record_type`` (response, revisit,
    request and so on), ``uri``, ``refers_to``, ``chunk`` (from 0), ``data``, and in a record's last chunk
    ``payload_bytes`` and ``payload_digest`` (``sha256:`` and hexadecimal digits).  Chunks have ``chunk_bytes`` at
    most, and an empty payload has one empty chunk.  Of an HTTP response the payload is its body, with chunked
    transfer coding undone.  A revisit has one row without ``data``, whose size and digest are those that
    the archive states.  A record that its archive cuts short has no last chunk; what is no record is passed over.
    """
    def lines(pattern: str) -> DataFrame:
        return spark.read.text(path, lineSep=_LINE_END, pathGlobFilter=pattern).select(
            F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"),
            F.col("_metadata.file_block_start").alias("start"))
    # A gzip file is read by one task from start to end.  Spark divides others, so their lines are put in order again.
    plain = (lines("*[^z]").withColumn("number", F.monotonically_increasing_id()).repartition("file")
             .sortWithinPartitions("file", "start", "number"))
    parts = [part.select("file", "line").mapInArrow(_read(chunk_bytes), _CHUNKS) for part in (lines("*.gz"), plain)]
    return parts[0].unionByName(parts[1])
