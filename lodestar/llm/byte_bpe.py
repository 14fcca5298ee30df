"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A text is cut by the vocabulary's split pattern, and the bytes of each piece are merged in order of
merge rank.  Pairs wait in a queue made of one bucket of linked-list positions for each rank and a
two-level bitmap of the ranks in use: finding the first set bit gives the next rank.  Nothing is
searched or moved when a merge changes its neighbours; entries that no longer hold are skipped when
they come up.  The work for a piece so grows with its length, however long it is.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.memory import bound_batches, few_texts

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same cuts for texts whose characters all lie in Latin-1, as a pattern that runs faster.
_LETTERS, _NUMBERS, _BLANKS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
_LATIN_PATTERN = (f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_BLANKS}{_LETTERS}{_NUMBERS}]+"
                  f"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
_BITS = [1 << i for i in range(4096)]
# Encoded pieces in each of the two generations that a worker remembers, and the longest piece worth it.
_REMEMBERED = 400_000
_LONGEST_REMEMBERED = 64


class Encoder(dict):
    """Maps a piece of text to its token ids, as the bytes of 32-bit integers."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._older: dict[str, bytes] = {}
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)]
        self.ends = np.cumsum([0] + [len(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._split = regex.compile(split_pattern).findall
        self._split_latin = re.compile(_LATIN_PATTERN).findall if split_pattern == SPLIT_PATTERN else self._split
        self._words = [0] * ((max(self.ranks.values(), default=0) >> 8) + 1)
        self._buckets: dict[int, list[int]] = {}

    def __missing__(self, piece: str) -> bytes:
        """Encode a piece not met lately; when a generation is full, pieces in use pass to the next."""
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode_piece(piece)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self._older = {}
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        return array("i", self.merge(data) if rank is None else [rank]).tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
        rank_of, words, buckets = self.ranks.get, self._words, self._buckets
        n, top = len(data), 0
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [-1] * (n + 1)  # rank of the pair that begins here; -1: none
        token = [rank_of(data[i:i + 1]) for i in range(n)]

        def add(at: int, end: int) -> int:
            """Queue the pair between these bytes, if it has a rank; the bits to set on top."""
            rank = pair[at] = rank_of(data[at:end], -1)
            if rank < 0:
                return 0
            if rank in buckets:
                heappush(buckets[rank], at)
                return 0
            buckets[rank] = [at]
            words[rank >> 8] |= _BITS[rank & 255]
            return _BITS[rank >> 8]

        for i in range(n - 1):
            top |= add(i, i + 2)
        while top:
            high = (top & -top).bit_length() - 1
            word = words[high]
            rank = (high << 8) + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[high] = word = word & (word - 1)
                if not word:
                    top &= top - 1
            if pair[i] != rank:
                continue  # stale: a neighbour has merged since
            token[i] = rank
            middle = after[i]
            after[i] = end = after[middle]
            before[end] = i
            pair[middle] = pair[i] = -1
            if end < n:
                top |= add(i, after[end])
            if i:
                top |= add(before[i], end)
        ids, i = [], 0
        while i < n:
            ids.append(token[i])
            i = after[i]
        return ids

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._split(text)
        return self._split_latin(text)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, one after the other, and where each token's end."""
        begins = self.ends[ids]
        lengths = self.ends[ids + 1] - begins
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, split_pattern: str) -> Encoder:
    """One for each worker process, which so keeps the pieces it has met."""
    return Encoder(rank_file, split_pattern)


def encode_texts(documents: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of each whole text: ``id`` and ``tokens`` (array of int), one row per input row.

    ``rank_file`` is the contents of the vocabulary's rank file: a line for each token, with its bytes
    in base 64 and its rank.
    Special tokens are ordinary text.  A null or empty text has no tokens.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, split_pattern)
        for batch in few_texts(batches):
            ids = [encoder.encode(text) if text else b"" for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             ["id", "tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(tokenized: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``tokens`` stand for, to what ``encode_texts`` returns.

    Null tokens decode to no bytes; an id outside the vocabulary is an error.
    """
    shared = tokenized.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, SPLIT_PATTERN)
        for batch in few_texts(batches):
            column = batch.column(1)
            data, ends = encoder.decode(column.flatten().to_numpy())
            texts = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            bounds = np.concatenate(([0], ends))[np.concatenate(([0], texts))].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column(0), column, decoded],
                                             ["id", "tokens", "decoded"])

    rows = tokenized.select("id", "tokens")
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, decoded binary")
