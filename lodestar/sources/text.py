"""Delimited text and JSON lines: readers with declared schemas and text sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, MapType,
                               ShortType, StringType, StructType, ByteType)


def _as_struct(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def read_tsv(spark: SparkSession, paths: str | list[str], schema: str | StructType,
             sep: str = "\t") -> DataFrame:
    """Unquoted delimited text with a positional schema (plain, gzip or bzip2).

    Every line is one row: fields are split on ``sep`` with no quoting or
    trimming, extra fields are dropped, missing and empty fields are null, and
    numbers that do not parse are null.
    """
    declared = _as_struct(spark, schema)
    lines = spark.read.text(paths)
    parts = F.split(F.col("value"), _literal_pattern(sep), -1)
    cols = []
    for i, f in enumerate(declared.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        cols.append((raw if isinstance(f.dataType, StringType) else raw.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if ch in ".[]{}()*+?^$|\\" else ch for ch in sep)


def read_csv(spark: SparkSession, paths: str | list[str], schema: str | StructType,
             header: bool = True, sep: str = ",") -> DataFrame:
    """Quoted single-line CSV with a declared schema.

    Integer columns are read as decimals and then truncated, so a value written
    as ``15.00`` reads as 15 instead of null.
    """
    declared = _as_struct(spark, schema)
    integral = (IntegerType, LongType, ShortType, ByteType)
    wide = StructType([
        f if not isinstance(f.dataType, integral) else
        type(f)(f.name, StringType(), True)
        for f in declared.fields])
    raw = (spark.read.schema(wide).option("header", str(header).lower())
           .option("sep", sep).option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE").csv(paths))
    cols = []
    for f in declared.fields:
        if isinstance(f.dataType, integral):
            as_dec = F.col(f.name).try_cast("decimal(38,10)")
            value = F.when(as_dec == F.floor(as_dec), F.floor(as_dec)).try_cast(f.dataType)
            cols.append(value.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def read_json(spark: SparkSession, paths: str | list[str],
              schema: str | StructType | None = None) -> DataFrame:
    """JSON lines, with a declared (possibly partial) schema or inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_as_struct(spark, schema))
    return reader.json(paths)


def render_cell(c: Column, dtype) -> Column:
    """Render one value as record text: nulls empty, arrays as ``{(a,b),(c)}``,
    structs as ``(a,b)``, maps as ``[k#v,...]``."""
    if isinstance(dtype, ArrayType):
        elem = dtype.elementType
        inner = F.transform(c, lambda e: render_cell(e, elem))
        return F.coalesce(F.concat(F.lit("{"), F.array_join(inner, ",", ""), F.lit("}")),
                          F.lit(""))
    if isinstance(dtype, StructType):
        parts = [render_cell(c.getField(f.name), f.dataType) for f in dtype.fields]
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    if isinstance(dtype, MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.concat(
            render_cell(e["key"], dtype.keyType), F.lit("#"),
            render_cell(e["value"], dtype.valueType)))
        return F.coalesce(F.concat(F.lit("["), F.array_join(entries, ",", ""), F.lit("]")),
                          F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def to_text_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``line`` per row: every column rendered and joined by ``sep``."""
    cells = [render_cell(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *cells).alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None,
                replace: bool = False) -> None:
    """Write the ``line`` column as text part files into folder ``path``.

    An existing folder is an error unless ``replace`` is set, in which case the
    caller has asked for it to be replaced.
    """
    writer = lines.select("line").write.mode("overwrite" if replace else "errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_tsv(df: DataFrame, path: str, compression: str | None = None, replace: bool = False) -> None:
    """Write tab-separated rows, unquoted, nulls empty, into folder ``path``.

    Nested columns are rendered inline (``{(a,1),(b,2)}``).  ``replace`` as in
    ``write_lines``.
    """
    write_lines(to_text_lines(df), path, compression, replace)
