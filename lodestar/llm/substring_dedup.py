"""Remove passages that an earlier document already has.

A passage is a window of ``width`` consecutive words.  Every window gets a Rabin-Karp hash; windows
that also start in a document with a smaller id are merged into maximal intervals of words, and
those words go.

Windows travel packed: each task sorts the hashes of a batch of texts, decides repeats within the
batch on the spot, and sends one entry for each remaining window, in one binary value per batch and
hash part.  A passage shared by millions of documents so costs one entry for each batch.  What a
part finds goes back to the documents grouped by id part.  There are so many parts that one holds the
windows of 32 MB of text on average, however much text there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.memory import bound_batches, release_memory
from lodestar.llm.partitions import prime_parts
from lodestar.llm.word_hashing import window_hashes, within_text, word_hashes

_PACKED = "part int, keys binary, ids binary, positions binary"
_SECOND_BASE = 0xA0761D6478BD642F
# Text whose windows, or whose documents, one part holds on average.
_PART_BYTES = 32 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers as differences, byte plane by byte plane, in as few planes as they need."""
    steps = np.diff(values, prepend=0)
    steps = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    planes = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([planes]) + np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :planes].T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = packed[0]
    steps = np.zeros(((len(packed) - 1) // planes, 8), np.uint8)
    steps[:, :planes] = np.frombuffer(packed, np.uint8, offset=1).reshape(planes, -1).T
    steps = steps.view(np.uint64).ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def _repeats(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each window's hash also occurs with a smaller id."""
    order = np.argsort(keys)
    ordered = keys[order]
    firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    ids_ordered = ids[order]
    least = np.repeat(np.minimum.reduceat(ids_ordered, firsts), np.diff(firsts, append=len(keys)))
    out = np.empty(len(keys), bool)
    out[order] = ids_ordered > least
    return out


def _by_part(parts: np.ndarray, n_parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts.astype(np.uint16 if n_parts <= 65536 else np.uint32), kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(n_parts + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), order[bounds[part]:bounds[part + 1]]


def _found(ids: np.ndarray, positions: np.ndarray, n_parts: int) -> list[tuple[int, bytes, bytes]]:
    return [(part, pack(ids[at]), pack(positions[at])) for part, at in _by_part(ids % n_parts, n_parts)]


def _windows_of(width: int, n_parts: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            starts = within_text(bounds, width, len(hashes))
            if not len(starts):
                continue
            text = np.searchsorted(bounds, starts, side="right") - 1
            ids, positions = batch.column(0).to_numpy(zero_copy_only=False)[text], starts - bounds[text]
            keys = window_hashes(hashes, width)[starts]
            repeated = _repeats(keys, ids)
            # Negative parts hold windows already decided, by the id part that they go to.
            rows = [(-1 - part, b"", i, p) for part, i, p in _found(ids[repeated], positions[repeated], n_parts)]
            starts, keys, ids, positions = (x[~repeated] for x in (starts, keys, ids, positions))
            parts = window_hashes(hashes, width, _SECOND_BASE)[starts] % np.uint64(n_parts)
            rows += [(part, keys[at].tobytes(), pack(ids[at]), pack(positions[at]))
                     for part, at in _by_part(parts.astype(np.int64), n_parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                ["part", "keys", "ids", "positions"])
        release_memory()
    return windows


def _decide(n_parts: int):
    def decide(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            rows = [(-1 - part, i, p) for i, p in zip(table["ids"].to_pylist(), table["positions"].to_pylist())]
        else:
            keys = np.concatenate([np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()])
            ids, positions = (np.concatenate([unpack(x) for x in table[c].to_pylist()]) for c in ("ids", "positions"))
            repeated = _repeats(keys, ids)
            rows = _found(ids[repeated], positions[repeated], n_parts)
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                        ["part", "ids", "positions"])
    return decide


def _cut(width: int):
    spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def cut(documents: pa.Table, found: pa.Table) -> pa.Table:
        if len(found):
            ids, positions = (np.concatenate([unpack(x) for x in found[c].to_pylist()]) for c in ("ids", "positions"))
            order = np.lexsort((positions, ids))
            ids, positions = ids[order], positions[order]
        else:
            ids = positions = np.zeros(0, np.int64)
        counts, spans, texts = [], [], []
        for key, text in zip(documents["id"].to_pylist(), documents["text"].to_pylist()):
            words = (text or "").encode().split()
            low, high = (0, 0) if key is None else np.searchsorted(ids, [key, key + 1])
            at = positions[low:high]
            own = []
            if len(at):
                breaks = np.flatnonzero(np.diff(at) > width)
                own = list(zip(at[np.concatenate(([0], breaks + 1))].tolist(),
                               (at[np.concatenate((breaks, [len(at) - 1]))] + width).tolist()))
            kept, last = [], 0
            for begin, end in own:
                kept += words[last:begin]
                last = end
            kept += words[last:]
            counts.append(len(words))
            spans.append([{"begin": b, "end": e} for b, e in own])
            texts.append(b" ".join(kept).decode())
        return pa.table([documents["id"], pa.array(counts, pa.int64()), pa.array(spans, spans_type),
                         pa.array(texts, pa.string())], ["id", "n_words", "removed", "kept_text"])
    return cut


def drop_repeated_passages(documents: DataFrame, width: int = 13, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Cut from each text the words of every window that an earlier document has too.

    Returns ``id``, ``n_words``, ``removed`` (maximal word intervals ``begin`` to before ``end``, in
    order) and ``kept_text`` (the other words, joined by one space), one row per input row; other
    columns are ignored.  Windows are judged on the input texts.  A null text has no words; a text
    shorter than a window stays.  A row without id is never an earlier document and stays whole.
    Rows that repeat an id count as copies of one document.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bound_batches(documents.sparkSession)
    n_bytes = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_parts = prime_parts(documents.sparkSession, least=n_bytes // _PART_BYTES)
    found = (rows.where("id is not null and text is not null")
             .mapInArrow(_windows_of(width, n_parts), _PACKED)
             .groupBy("part").applyInArrow(_decide(n_parts), "part int, ids binary, positions binary"))
    keyed = rows.withColumn("part", F.coalesce(F.pmod("id", F.lit(n_parts)), F.lit(0)).cast("int"))
    return keyed.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        _cut(width), "id long, n_words long, removed array<struct<begin:int,end:int>>, kept_text string")
