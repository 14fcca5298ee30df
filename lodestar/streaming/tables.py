"""Result tables that streaming jobs keep current, and the log of what arrived.

A ``CurrentTable`` is a folder of Parquet files with one current set of rows: reading the folder gives the
result, whatever the number of batches so far.  Rows are divided into buckets, and a batch rewrites only the
buckets that it touches.  Below ``_versions``, which readers of the folder pass over, each bucket has its last
two versions in two slots that take turns.  A batch that is run again after a stop starts from the version
before it, so nothing counts twice, and a stop while files are moved leaves a whole version behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def _overwrite(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``folder`` that ``rows`` have."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(folder))


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows below ``folder``; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Add one micro-batch's rows to a log, replacing what an earlier run of the same batch wrote."""
    _overwrite(df.withColumn(BATCH_COL, F.lit(int(batch_id))), folder, [*partition_by, BATCH_COL])


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The whole log with its batch ids; empty when nothing was written yet."""
    return _read(spark, folder, f"{schema}, {BATCH_COL} int")


class CurrentTable:
    """Rows that belong to owners (a person, a date); a batch replaces all rows of the owners that it names.

    ``owner`` names the columns that make up an owner, which are never null.  ``bucket_by`` are those of them by
    which rows are divided into ``buckets``; by default all.  A bucket that has lost all its rows keeps one of nulls
    only, which ``read`` leaves out.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, owner: Sequence[str],
                 bucket_by: Sequence[str] | None = None, buckets: int = 16) -> None:
        self.spark, self.folder, self.schema, self.owner = spark, folder, schema, list(owner)
        self.bucket_by, self.buckets = list(bucket_by or owner), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _touched_buckets(self, touched: DataFrame) -> list[int]:
        return [r[0] for r in touched.select(self._bucket()).distinct().collect()]

    def _before(self, buckets: list[int], batch_id: int) -> tuple[DataFrame, dict[int, int]]:
        """The buckets' rows as they were before a batch, and the slot in which each bucket has them."""
        versions = _read(self.spark, f"{self.folder}/_versions", f"{self.schema}, {BATCH_COL} long, bucket int, slot int").where(
            F.col("bucket").isin(buckets) & (F.col(BATCH_COL) < F.lit(batch_id)))
        slots = {r.bucket: r.slot for r in versions.groupBy("bucket").agg(F.max_by("slot", BATCH_COL).alias("slot")).collect()}
        own = F.array(*[F.lit(2 * bucket + slot) for bucket, slot in slots.items()]).cast("array<int>")
        rows = versions.where(F.array_contains(own, F.col("bucket") * 2 + F.col("slot")) & F.col(self.owner[0]).isNotNull())
        return rows.drop(BATCH_COL, "bucket", "slot"), slots

    def before(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """The rows that the owners in ``touched`` had before this batch."""
        return self._before(self._touched_buckets(touched), batch_id)[0].join(touched, self.owner, "left_semi")

    def replace(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Let the owners in ``touched`` have ``rows`` and no others."""
        buckets = self._touched_buckets(touched)
        if not buckets:
            return
        old, slots = self._before(buckets, batch_id)
        new = (old.join(touched, self.owner, "left_anti").unionByName(rows.select(old.columns))
               .withColumn("bucket", self._bucket()).persist())
        try:
            filled = {r[0] for r in new.select("bucket").distinct().collect()}

            def with_empty(empty: list[int]) -> DataFrame:
                marks = self.spark.createDataFrame([(b,) for b in empty], "bucket int")
                # Rebalancing gives a small bucket one file and divides a large one over several tasks.
                return new.unionByName(marks, allowMissingColumns=True).hint("rebalance", "bucket")
            used = F.array(*[F.lit(b) for b, slot in slots.items() if slot == 0]).cast("array<int>")
            slot = F.when(F.array_contains(used, F.col("bucket")), 1).otherwise(0)
            _overwrite(with_empty(buckets).withColumn(BATCH_COL, F.lit(batch_id).cast("long")).withColumn("slot", slot),
                       f"{self.folder}/_versions", ["bucket", "slot"])
            _overwrite(with_empty([b for b in buckets if b not in filled]), self.folder, ["bucket"])
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        """The current rows of all owners."""
        rows = _read(self.spark, self.folder, f"{self.schema}, bucket int").drop("bucket")
        return rows.where(F.col(self.owner[0]).isNotNull())
