"""Link documents whose sets of word n-grams are alike, and group them.

Texts with the same words in the same order form one class, so exact copies are one row from the
start.  Each class gets MinHash values, cut into bands; classes that agree on a band are candidates
and meet by a shuffle on band hashes.  Candidates are gathered into connected groups, and within a
group every pair is compared on its full n-gram sets.  Pairs are counted inside a task by matrix
products and never become rows.  A group larger than a block is compared block against block, each
pair of blocks being a task's work of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.memory import bound_batches, few_texts
from lodestar.llm.partitions import prime_parts
from lodestar.llm.word_hashing import mix, window_hashes, within_text, word_hashes
from lodestar.operators.components import connected_components
from lodestar.session import checkpoint_root

# Members of one block of a large group; two blocks are compared in one task.
BLOCK_MEMBERS = 2048
# Cells of the matrix slices by which a block's n-grams are compared.
_CELLS = 1 << 23
# N-grams whose texts one part of the comparison holds on average.
_PART_GRAMS = 1 << 22


def choose_bands(threshold: float, recall: float, most_hashes: int = 200) -> tuple[int, int]:
    """Bands and rows per band that catch a pair at ``threshold`` with probability ``recall``.

    Of all choices within ``most_hashes`` hash values, the one with most rows per band, as it gives
    the fewest false candidates.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = threshold**rows
        bands = 1 if agree >= 1 else math.ceil(math.log1p(-recall) / math.log1p(-agree))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no number of bands reaches this recall within most_hashes")
    return best


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of each text, their bounds, and two fingerprints of its word sequence.

    A text of fewer than ``width`` words has one n-gram, all of its words.
    """
    hashes, bounds = word_hashes(column)
    counts = np.diff(bounds)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    prints = []
    for salt in (0x632BE59BD9B4E019, 0x8CB92BA72F3D8DD7):
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(salt)), out=sums[1:])
        prints.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64)))
    found = window_hashes(hashes, width)[within_text(bounds, width, len(hashes))]
    short = np.flatnonzero((counts > 0) & (counts < width))
    sizes = np.maximum(counts - width + 1, 0)
    at = np.concatenate(([0], np.cumsum(sizes)))[short]
    sizes[short] = 1
    return np.insert(found, at, prints[0][short]), np.concatenate(([0], np.cumsum(sizes))), *prints


def _signatures(width: int, bands: int, rows: int):
    draws = np.random.default_rng(77)
    flips = draws.integers(0, 2**32, bands * rows, dtype=np.uint32)
    factors = draws.integers(0, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            shingles, bounds, high, low = _shingles(batch.column(1), width)
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            full = np.flatnonzero(np.diff(bounds))
            out = np.zeros((len(batch), bands), np.uint64)
            first = 0
            while first < len(full):  # some texts at a time, so that they stay in the processor's cache
                last = max(first + 1, int(np.searchsorted(bounds[full], bounds[full[first]] + (1 << 15))))
                texts = full[first:last]
                part, starts = values[bounds[texts[0]]:bounds[texts[-1] + 1]], bounds[texts] - bounds[texts[0]]
                for band in range(bands):
                    key = np.full(len(texts), band + 1, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        key = mix(key + np.minimum.reduceat((part ^ flips[k]) * factors[k], starts))
                    out[texts, band] = key
                first = last
            flat = pa.array(out.view(np.int64).ravel())
            ends = np.zeros(len(batch) + 1, np.int32)
            np.cumsum(np.where(np.diff(bounds) > 0, bands, 0), out=ends[1:])
            if ends[-1] != len(flat):
                flat = flat.take(pa.array(np.flatnonzero(np.repeat(np.diff(bounds) > 0, bands))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(np.diff(bounds))], ["id", "high", "low", "bands", "grams"])
    return signatures


def _alike(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    kind = np.float32 if sizes.max() < 2**24 else np.float64
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), kind)
    step = max(1, _CELLS // len(sets))
    edges = np.searchsorted(column, np.arange(0, len(values) + step, step))
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        held = np.zeros((len(sets), min(step, len(values) - k * step)), kind)
        held[row[low:high], column[low:high] - k * step] = 1
        held = held[:, held.sum(axis=0) > 1]
        common += held @ held.T
    p, q = threshold.numerator, threshold.denominator
    return common.astype(np.int64) * (p + q) >= p * (sizes[:, None] + sizes[None, :])


def _compare(width: int, threshold: Fraction):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        text = table["text"].chunk(0) if len(table) else pa.array([], pa.string())
        shingles, bounds, prints, _ = _shingles(text, width)
        node, copies, group, level, left, right, block = (
            table[c].to_numpy() for c in ("node", "copies", "group", "level", "left", "right", "block"))
        order = np.lexsort((prints, node, right, left, level, group))
        same = np.all([x[order][1:] == x[order][:-1] for x in (node, right, left, level, group)], axis=0)
        order = order[np.concatenate(([True], ~same))]
        keys = np.stack([x[order] for x in (group, level, left, right)])
        cuts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
        nodes, links, roots = [], [], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            at = order[low:high]
            alike = _alike([np.unique(shingles[bounds[i]:bounds[i + 1]]) for i in at], threshold)
            if left[at[0]] != right[at[0]]:  # pairs within a block are another task's work
                alike &= block[at][:, None] != block[at][None, :]
            if level[at[0]] > 0:  # pairs that agree on an earlier band are counted there
                for earlier in table["earlier"].take(pa.array(at)).combine_chunks().flatten().to_numpy().reshape(len(at), -1).T:
                    alike &= earlier[:, None] != earlier[None, :]
            np.fill_diagonal(alike, False)
            nodes.append(node[at])
            links.append(alike @ copies[at])
            np.fill_diagonal(alike, True)
            root = np.arange(len(at))
            while True:
                nearer = np.array([root[row].min() for row in alike])
                nearer = nearer[nearer]
                if (nearer == root).all():
                    break
                root = nearer
            roots.append(node[at][root])
        return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(links), "root": np.concatenate(roots)})
    return compare


def _meetings(members: DataFrame, block_members: int) -> DataFrame:
    """Who is compared with whom: all members of a ``group`` and ``level``, in ``blocks`` blocks.

    ``members`` has ``node``, ``root`` (its group of candidates), ``copies``, ``bands`` and ``grams``.  A group that
    fits in a block, or whose members agree on most bands, is compared whole, at level -1.  Any other is
    compared by bands, the level being the band's number and ``earlier`` the member's bands before it.
    """
    groups = members.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    whole = members.join(groups, "root").select(
        "node", "copies", "grams", F.col("root").alias("group"), F.lit(-1).alias("level"), "size",
        F.lit(None).cast("array<long>").alias("earlier"))
    large = groups.where(F.col("size") > block_members).checkpoint()
    if not large.isEmpty():
        banded = members.join(large.select("root"), "root").select("*", F.posexplode("bands").alias("level", "band"))
        agreeing = banded.groupBy("root", "band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        pairs = agreeing.groupBy("root").agg(F.sum(F.col("size").cast("double") * F.col("size")).alias("pairs"))
        by_band = large.join(pairs, "root").where(F.col("pairs") < F.col("size").cast("double") * F.col("size")).select("root").checkpoint()
        whole = whole.join(by_band.withColumnRenamed("root", "group"), "group", "left_anti").unionByName(
            banded.join(by_band, "root").join(agreeing, ["root", "band"]).select(
                "node", "copies", "grams", F.col("band").alias("group"), "level", "size",
                F.slice("bands", F.lit(1), F.col("level")).alias("earlier")))
    blocks = F.ceil(F.col("size") / F.lit(block_members)).cast("int")
    return whole.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).drop("size")


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999,
                           id_col: str = "doc_id", text_col: str = "text",
                           block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked to.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word n-grams is
    at least ``threshold``; a class is what links connect.  ``recall`` is the chance that a pair
    exactly at the threshold is found; nearer pairs are found more surely, copies always.  Returns
    ``id``, ``class_id`` (the smallest id in the class) and ``n_links``, one row per input row with
    an id.  Words are runs of characters other than white space, unchanged.  A text of fewer than
    ``width`` words has one n-gram, all of its words.  Texts without words (null, empty, blank) are
    copies of each other.  A repeated row counts as another copy; of different texts under one id, all
    belong to one class and one, always the same, is compared.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    limit = Fraction(threshold).limit_denominator(10_000)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    bands, per_band = choose_bands(threshold, recall)
    signed = rows.mapInArrow(_signatures(width, bands, per_band),
                             "id long, high long, low long, bands array<long>, grams long").checkpoint()
    classes = signed.groupBy("high", "low").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"),
        F.first("grams").alias("grams"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    nearest = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = connected_components(
        banded.join(nearest, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))

    # Of different texts under one id, the one with the smallest print is compared.
    unsigned = F.col("high").bitwiseXOR(F.lit(-1 << 63))
    nodes = classes.groupBy("node").agg(F.sum("copies").alias("copies"), F.min_by("bands", unsigned).alias("bands"),
                                        F.max("grams").alias("grams"))
    met = _meetings(candidates.join(nodes, "node"), block_members).checkpoint()
    n_grams = met.agg(F.sum(F.col("grams") * F.col("blocks"))).first()[0] or 0
    units = (met.join(rows.withColumnRenamed("id", "node"), "node")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "copies", "group", "level", "earlier", "block", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right"), "text"))
    n_parts = prime_parts(spark, 4, n_grams // _PART_GRAMS)
    compared = (units.groupBy(F.pmod(F.xxhash64("group", "level", "left", "right"), F.lit(n_parts)).alias("part"))
                .applyInArrow(_compare(width, limit), "node long, links long, root long").checkpoint())
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node", "left")
    found = classes.drop("bands", "grams").join(links, "node", "left").select(
        "high", "low", F.coalesce("root", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "high", "low").join(found, ["high", "low"]).select("id", "class_id", "n_links")
