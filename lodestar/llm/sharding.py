"""Divide documents into shards of near-equal size, equal texts staying together.

Groups of equal texts are packed by best-fit-decreasing.  Only groups large enough to matter for a
shard's balance are packed one by one; the many small ones are first bundled by hash.  Both kinds
are bounded by ``grain`` times the number of shards, whatever the number of documents.  A given number of
shards is packed at once on the driver.  Shards of a given capacity grow in number with the data, so they are
packed in tasks, each filling some hundred shards with its part of the groups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.bin_packing import best_fit_decreasing, spread_evenly
from lodestar.session import checkpoint_root

# Bytes that a record takes besides its text.
RECORD_BYTES = 8
# Shards of a given capacity that one task fills.
_ROOM_SHARDS = 256


def assign_shards(documents: DataFrame, n_shards: int | None = None, capacity: int | None = None,
                  grain: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard for each document, and its place in the shard.

    Give either ``n_shards``, for so many shards as even in bytes as the groups allow, or
    ``capacity``, for as few shards of so many bytes as best-fit-decreasing finds.  A document's
    size is its text's UTF-8 bytes plus 8.  A group of equal texts is never divided: if it is larger
    than a shard, it has one of its own.  With ``capacity``, each 256 shards may end with one that is partly filled.  Returns ``id``, ``size``, ``crc32`` (of the text),
    ``shard`` and ``slot`` (from 0 without gaps in each shard), one row per input row.  A null text
    counts as an empty one.  With few groups some shards may stay empty.
    """
    if (n_shards is None) == (capacity is None):
        raise ValueError("give either n_shards or capacity")
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The hash with the checksum and the size tells texts apart by more than 100 bits.
    rows = documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc32"), F.xxhash64(text).alias("hash")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    if capacity is not None:
        return _number(_fill(rows, capacity, total, grain))
    n_bundles = grain * n_shards
    group = ["hash", "crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * F.lit(n_bundles) > F.lit(total)).orderBy(F.desc("bytes"), *group).collect()
    bundle = F.pmod("hash", F.lit(n_bundles))
    is_large = "bytes long, hash long, crc32 long, size long, shard int"
    placed = spark.createDataFrame([(r.bytes, r.hash, r.crc32, r.size, 0) for r in large], is_large)
    small = (rows.join(F.broadcast(placed.select(*group)), group, "left_anti")
             .groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("bytes")).orderBy("bundle").collect())
    sizes = [r.bytes for r in large] + [r.bytes for r in small]
    shards = spread_evenly(sizes, n_shards)
    placed = spark.createDataFrame(
        [(r.bytes, r.hash, r.crc32, r.size, s) for r, s in zip(large, shards)], is_large).drop("bytes")
    bundles = spark.createDataFrame(
        [(r.bundle, s) for r, s in zip(small, shards[len(large):])], "bundle long, bundle_shard int")
    sharded = (rows.join(F.broadcast(placed), group, "left").withColumn("bundle", bundle)
               .join(F.broadcast(bundles), "bundle", "left")
               .select("id", "size", "crc32", F.coalesce("shard", "bundle_shard").alias("shard")))
    return _number(sharded)


def _fill(rows: DataFrame, capacity: int, total: int, grain: int, room_shards: int = _ROOM_SHARDS) -> DataFrame:
    """``rows`` with a ``shard`` of ``capacity`` bytes at most, or with one group that is larger."""
    expected = max(1, -(-total // capacity))
    n_bundles, n_rooms = grain * expected, -(-expected // room_shards)
    group = ["hash", "crc32", "size"]
    large = (rows.groupBy(*group).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / n_bundles)
             .select(*group, F.lit(True).alias("large")).checkpoint())
    # A large group is an item of its own, and so is each bundle of small ones; no text has size 0.
    keyed = rows.join(large, group, "left").select("id", "size", "crc32", *[
        F.when(F.col("large"), F.col(c)).otherwise(other).alias(f"_{c}")
        for c, other in zip(group, (F.pmod("hash", F.lit(n_bundles)), F.lit(0), F.lit(0)))])
    item = [f"_{c}" for c in group]
    items = keyed.groupBy(*item).agg(F.sum("size").alias("bytes")).withColumn("room", F.pmod(F.xxhash64(*item), F.lit(n_rooms)))

    def pack(room: pd.DataFrame) -> pd.DataFrame:
        room = room.sort_values(["bytes", *item], ascending=False)
        return room.assign(place=best_fit_decreasing(room["bytes"].tolist(), capacity)[0])[[*item, "room", "place"]]
    packed = items.groupBy("room").applyInPandas(pack, "_hash long, _crc32 long, _size long, room long, place int").checkpoint()
    earlier = Window.orderBy("room").rowsBetween(Window.unboundedPreceding, -1)  # a row for each room
    first = packed.groupBy("room").agg((F.max("place") + 1).alias("n")).select(
        "room", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    shards = packed.join(first, "room").select(*item, (F.col("first") + F.col("place")).cast("int").alias("shard")).checkpoint()
    return keyed.join(shards, item).select("id", "size", "crc32", "shard")


def _number(sharded: DataFrame) -> DataFrame:
    """Slots, counted within slices of each shard and then shifted by the slices before."""
    n_slices = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = sharded.withColumn("slice", F.pmod(F.xxhash64("id", "size", "crc32"), F.lit(n_slices)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sliced.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("id", "size", "crc32"))
    return (sliced.withColumn("place", place).join(shifts, ["shard", "slice"])
            .select("id", "size", "crc32", "shard", (F.col("shift") + F.col("place") - 1).alias("slot")))
