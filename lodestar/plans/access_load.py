"""Load raw web-server logs into a typed table by UTC date, and set aside the lines that can't be loaded.

Every line is matched once and goes either way in the same pass.  Rows lie in folders named after their day and
the file that they came from; loading a file again replaces those folders and so doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import tables
from lodestar.functions.time import utc_date_from_seconds, utc_text_from_seconds, with_clf_seconds
from lodestar.session import delete_scratch, scratch_path
from lodestar.sources.access_log import access_log_fields, request_columns

# Folders below the output path.
LINES, SET_ASIDE = "lines", "set_aside"


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every line with its request fields and ``utc_time``, or with the ``reason`` why it can't be stored.

    ``lines`` has ``line`` and ``source``.  The reason is ``format`` if the line does not parse, and ``time`` if only
    its time is unreadable, as on the 31st of June; it is null for lines to store, whose text is then left out.
    """
    fields = lines.select("source", "line", access_log_fields(F.col("line")).alias("_fields"))
    parsed = with_clf_seconds(fields.withColumn("_time", F.get("_fields", F.lit(3))), "_time", utc="_s")
    reason = F.when(F.size("_fields") != 9, "format").when(F.col("_s").isNull(), "time")
    own = F.when(reason.isNull(), F.col("_fields"))
    return parsed.select(*request_columns(own), utc_text_from_seconds("_s").alias("utc_time"),
                         F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason"),
                         F.when(reason.isNull(), utc_date_from_seconds("_s")).alias("utc_date"), "source")


def load_access_log(lines: DataFrame, output_path: str) -> None:
    """Store ``lines`` (``line``, ``source``) below ``output_path``.

    A source is a file or whatever else is loaded as a whole; loading it again replaces its rows day by day.  The
    lines set aside of all loads so far are then counted anew.
    """
    rows = sort_lines(lines).withColumn("state", F.when(F.col("reason").isNull(), "stored").otherwise("set_aside"))
    (rows.withColumn("source", F.hex(F.xxhash64("source"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("state", "utc_date", "source").parquet(f"{output_path}/{LINES}"))
    counts = (_read(lines.sparkSession, output_path).where("state = 'set_aside'").groupBy("line", "reason")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    counts.write.mode("overwrite").parquet(f"{output_path}/{SET_ASIDE}")


def _read(spark: SparkSession, output_path: str) -> DataFrame:
    columns = ("addr string, logname string, user string, time string, method string, uri string, proto string, status int, "
               "bytes int, utc_time string, line string, reason string, state string, utc_date string, source string")
    return spark.read.schema(columns).parquet(f"{output_path}/{LINES}")


def stored_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """The stored requests: nine fields, ``utc_time`` and ``utc_date``.  A filter on ``utc_date`` reads only those days."""
    return _read(spark, output_path).where("state = 'stored'").drop("line", "reason", "state", "source")


def lines_set_aside(spark: SparkSession, output_path: str) -> DataFrame:
    """``(line, reason, occurrences)``: each different line that could not be stored."""
    return spark.read.parquet(f"{output_path}/{SET_ASIDE}")


def access_log_load_tables(spark, root):
    """Load the ``access_log`` table into a scratch folder and return the lines set aside."""
    path = scratch_path(spark, "access-log")
    lines = tables.load(spark, root, "access_log", "line").withColumn("source", F.lit("access_log"))
    load_access_log(lines, path)
    found = lines_set_aside(spark, path).checkpoint()
    delete_scratch(spark, path)
    return found


def run_access_log_load(spark: SparkSession, input_path, output_path: str, replace: bool = False) -> None:
    """Read access-log text (plain or compressed) and add it to the table below ``output_path``.

    Stored requests go to ``lines/state=stored`` by UTC date, and lines that can't be stored to ``set_aside``.  Files
    that were loaded before are replaced, whether or not ``replace`` is given.
    """
    load_access_log(spark.read.text(input_path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source")), output_path)
