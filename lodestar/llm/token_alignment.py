"""Align the tokens that two tokenizers make of the same texts.

Both tokenizations of a text cover the same bytes.  They are merged like two sorted lists: a pointer stands
on a token of each, the two tokens are linked, and the pointer whose token ends first moves on, or both if
they end together, which is a cut between groups.  All texts of a batch are merged in lockstep: one array
holds the pointers of all of them, a step moves each text's pointers at once, and texts that are finished
leave the array.  A long text enters as several stretches that begin at cuts, so it does not keep the others
waiting.

How often a pair of token ids is linked in the whole corpus is summed from the pairs of each task.  Texts are
tokenized once; their ids are stored for the second pass, which needs those sums.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.byte_bpe import SPLIT_PATTERN
from lodestar.llm.memory import bound_batches, few_texts
from lodestar.session import scratch_path

# Tokens after which a long text is cut if both tokenizations have an end there.
_STRETCH = 256
# A pair of ids is one integer: the first id above these bits, the second in them.
_ID_BITS = 24
# Distinct pairs that a task counts before it hands them on.
_MOST_PAIRS = 1 << 20
# The splitting pattern of the fast encoder can't take longer runs of white space than about a million.
_LONG_BLANK = re.compile(r"\s{100000}")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer, given by the contents of its JSON file."""

    def __init__(self, definition: bytes) -> None:
        import tiktoken

        self.definition = definition
        # Each byte is written as one character: itself if that is visible, else the next from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        given = json.loads(definition)
        special = {token["id"] for token in given["added_tokens"]}
        ids = {bytes(byte_of[c] for c in token): i for token, i in given["model"]["vocab"].items() if i not in special}
        self.tokens = _by_id(ids)
        # If merges have the order of their ids, and nothing but the usual splitting comes first, ids are ranks.
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in given["model"]["merges"]]
        first = len(ids) - len(merged)
        usual = given["normalizer"] is None and given["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        ranked = usual and all(given["model"]["vocab"][m] == first + i for i, m in enumerate(merged))
        self.fast = tiktoken.Encoding("given", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}) if ranked else None

    @cached_property
    def whole(self):
        """The tokenizer as defined, for what the fast encoder can't do."""
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.definition.decode())
        found.encode_special_tokens = True  # their strings within a text are ordinary text
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a blank and each text."""
        return [self.fast.encode_ordinary(" " + text) if self.fast and not _LONG_BLANK.search(text)
                else self.whole.encode(" " + text, add_special_tokens=False).ids for text in texts]

    def keeps(self, ids: list[int], text: bytes) -> bool:
        """Whether the tokens have all bytes of the text; without a normaliser they always do."""
        return self.fast is not None or b"".join(self.tokens[ids]) == text


class PieceTokenizer:
    """A sentence-piece tokenizer that puts a blank before each text, given by the contents of its model file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def keeps(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


def _by_id(ids: dict[bytes, int]) -> np.ndarray:
    out = np.full(max(ids.values()) + 1, b"", object)
    for token, i in ids.items():
        out[i] = token
    return out


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """One pair for each worker process."""
    return ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)


def _stretches(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> np.ndarray:
    """Tokens of A after which both pointers start anew: each text's last one, and some cuts within long texts."""
    tried = np.arange(_STRETCH - 1, len(ends_a), _STRETCH)
    at = np.searchsorted(ends_b, ends_a[tried])
    return np.union1d(last_a, tried[ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a[tried]])


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of two tokenizations whose byte ranges overlap.

    All texts of a batch lie one after the other; ``ends_a`` and ``ends_b`` are the offsets at which their
    tokens end, and ``last_a`` each text's last token in A.  Returns for each link the token in A, that in B,
    and whether both end together.  Links are in order of their tokens.
    """
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    stop = _stretches(ends_a, ends_b, last_a) + 1
    a = np.concatenate(([0], stop[:-1]))
    b = np.concatenate(([0], np.searchsorted(ends_b, ends_a[stop[:-1] - 1]) + 1))
    found_a, found_b, cuts = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        found_a.append(a)
        found_b.append(b)
        cuts.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    found_a, found_b, cuts = np.concatenate(found_a), np.concatenate(found_b), np.concatenate(cuts)
    # Each link is one or two tokens further than the one before, so links are sorted by writing them to that place.
    order = np.full(len(ends_a) + len(ends_b), -1)
    order[found_a + found_b] = np.arange(len(found_a))
    order = order[order >= 0]
    return found_a[order], found_b[order], cuts[order]


class _Aligned:
    """The links of a batch of tokenized texts."""

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> None:
        self.ids = [batch.column(c).flatten().to_numpy() for c in ("a", "b")]
        self.sizes = [batch.column(c).value_lengths().to_numpy() for c in ("a", "b")]
        ends = [np.cumsum(size[own]) for size, own in zip(lengths, self.ids)]
        full = self.sizes[0] > 0
        self.a, self.b, self.cuts = merge_in_lockstep(*ends, np.cumsum(self.sizes[0])[full] - 1)
        self.pairs = self.ids[0][self.a].astype(np.int64) << _ID_BITS | self.ids[1][self.b]
        self.text = np.repeat(np.arange(len(batch)), self.sizes[0])[self.a]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self.sizes[0])).astype(np.int64)

    def groups(self, names: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` has each id followed by ``,``, then by ``|``, then by ``;``."""
        # Tokens in the order in which they are written: those of A before those of B within each group.
        group = [np.zeros(len(own), np.int64) for own in self.ids]
        for own, last in zip(group, (self.a[self.cuts], self.b[self.cuts])):
            own[last[:-1] + 1] = 1
            np.cumsum(own, out=own)
        written = np.empty(sum(map(len, self.ids)), np.int64)
        before = [np.searchsorted(group[1], group[0]), np.searchsorted(group[0], group[1], side="right")]
        for side, sign in ((0, 1), (1, 2)):
            ends = np.zeros(len(group[side]), np.int64)
            ends[(self.a, self.b)[side][self.cuts]] = sign
            written[np.arange(len(ends)) + before[side]] = ends * (len(names) // 3) + self.ids[side]
        bounds = np.concatenate(([0], np.cumsum(self.sizes[0] + self.sizes[1]))).tolist()
        written = names[written].tolist()
        return ["".join(written[low:high])[:-1] for low, high in zip(bounds[:-1], bounds[1:])]


def _encode(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for batch in few_texts(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            both = [t.encode(texts) for t in tokenizers]
            for i, text in enumerate(texts):
                whole = b" " + text.encode()
                if not text or not all(t.keeps(own[i], whole) for t, own in zip(tokenizers, both)):
                    both[0][i] = both[1][i] = []
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, own)]), pa.int32()),
                                              pa.array(np.concatenate([np.asarray(x, np.int32) for x in own])))
                     for own in both]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "a", "b"])
    return encode


def _count_pairs(lengths):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.zeros(0, np.int64)
        for batch in few_texts(batches):
            new, n = np.unique(_Aligned(batch, lengths.value).pairs, return_counts=True)
            pairs, at = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), len(pairs)).astype(np.int64)
            if len(pairs) > _MOST_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs = counts = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
    return count


def _describe(lengths, known):
    """Rows of texts with their groups and either the sums over their links or, without ``known``, their pairs."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.arange(max(map(len, lengths.value))).astype(str).astype(object)
        names = np.concatenate([ids + sign for sign in ",|;"])
        for batch in few_texts(batches):
            found = _Aligned(batch, lengths.value)
            columns = [batch.column("row"), batch.column("id"), *(pa.array(size, pa.int64()) for size in found.sizes),
                       pa.array(found.per_text(found.cuts)), pa.array(found.per_text(np.ones(len(found.a)))),
                       pa.array(found.groups(names), pa.string())]
            labels = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups"]
            if known is None:
                sizes = found.per_text(np.ones(len(found.a)))
                columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                        pa.array(found.pairs)))
                yield pa.RecordBatch.from_arrays(columns, [*labels, "pairs"])
            else:
                pairs, counts, best = known.value
                at = np.searchsorted(pairs, found.pairs)
                columns += [pa.array(found.per_text(best[at])), pa.array(found.per_text(counts[at]))]
                yield pa.RecordBatch.from_arrays(columns, [*labels, "n_best", "count_sum"])
    return describe


def align_tokens(documents: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text", most_broadcast: int = 1_000_000) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a sentence-piece tokenizer (B) fit together.

    ``byte_level`` and ``pieces`` are the contents of the tokenizers' files.  A encodes each text with a blank
    before it, as B does by itself; special tokens are ordinary text.  Returns one row per input row:

    * ``id``, ``n_a``, ``n_b``: the text's id and its numbers of tokens;
    * ``n_groups``, ``groups``: the groups into which common token ends cut the text, written as
      ``a1,a2|b1;a3|b2,b3`` with the ids of A before those of B;
    * ``n_links``: pairs of tokens whose bytes overlap;
    * ``n_best``: links whose pair of ids is, in all texts together, a most frequent one of its id in B;
    * ``count_sum``: the frequencies in all texts of its links' pairs, summed over its links.

    Null and empty texts have no tokens, nor do texts of which a tokenizer changes any byte.  Ids may be null
    or repeated.  The frequencies of up to ``most_broadcast`` different pairs are sent to all tasks; more are
    joined instead.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast((byte_level, pieces))
    path = scratch_path(spark, "tokens")
    (rows.mapInArrow(_encode(shared), f"id {id_type}, a array<int>, b array<int>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    tokens = spark.read.parquet(path)

    sizes = [np.array([len(token) for token in t.tokens]) for t in (ByteLevelTokenizer(byte_level), PieceTokenizer(pieces))]
    lengths = spark.sparkContext.broadcast(sizes)
    counts = (tokens.select("a", "b").mapInArrow(_count_pairs(lengths), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).checkpoint())
    second = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    counts = (counts.withColumn("second", second).join(highest, "second")
              .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint())

    base = f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string"
    if counts.count() <= most_broadcast:
        table = counts.orderBy("pair").toArrow()
        known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
        return tokens.mapInArrow(_describe(lengths, known), f"{base}, n_best long, count_sum long").drop("row")
    described = tokens.mapInArrow(_describe(lengths, None), f"{base}, pairs array<long>")
    sums = (described.select("row", F.explode("pairs").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("links"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum")))
    return (described.drop("pairs").join(sums, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
