"""Common Log Format web-server logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One request line: addr logname user [time] "method uri proto" status bytes,
# single spaces between fields, trailing blanks allowed.
CLF_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$'
)

_FIELDS = ("addr", "logname", "user", "time", "method", "uri", "proto", "status", "bytes")


def access_log_fields(line: Column) -> Column:
    """The nine fields of a log line as an array of text, or an array of another length if the line does not parse.

    The line is matched once: the fields are written one below the other and then split.  A line that has line
    breaks of its own is taken apart field by field.
    """
    below = F.split(F.regexp_replace(line, CLF_LINE_PATTERN, "\n".join(f"${i}" for i in range(1, 10))), "\n", -1)
    single = F.array(*[F.regexp_extract(line, CLF_LINE_PATTERN, i) for i in range(1, 10)])
    return (F.when(~F.contains(line, F.lit("\n")), below)
            .when(line.rlike(CLF_LINE_PATTERN), single).otherwise(F.array().cast("array<string>")))


def request_columns(fields: Column) -> list[Column]:
    """Typed columns of a line's nine fields."""
    return [(fields[i].try_cast("int") if name in ("status", "bytes") else fields[i]).alias(name)
            for i, name in enumerate(_FIELDS)]


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw log lines into typed request records.

    Lines that do not parse (cut short, unquoted, no protocol, empty,
    non-numeric bytes) give no row.  ``status`` and ``bytes`` are ints; ``'-'``
    bytes, or a value beyond int range, become null.
    """
    fields = lines.select(access_log_fields(F.col(line_col)).alias("_fields"))
    return fields.where(F.size("_fields") == len(_FIELDS)).select(*request_columns(F.col("_fields")))


def read_access_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or compressed (gzip, bzip2) log files and parse them.

    gzip files cannot be split, so each is read and parsed by one task.
    """
    return parse_access_log(spark.read.text(paths).withColumnRenamed("value", "line"))
