"""Web-server access logs: daily traffic with top pages, hourly status counts,
busiest hosts, host visits and error rates.

The daily report first reduces requests to one row per ``(uri, date)``, then
takes totals per date with a partial aggregate and the top pages per date with
a rank-limited window, so no date's requests are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import tables
from lodestar.functions.labels import IMAGE_EXTENSIONS, is_page_request, uri_extension
from lodestar.functions.time import utc_date_from_seconds, utc_text_from_seconds, with_clf_seconds
from lodestar.operators.ranking import collect_ranked, top_k, top_k_per_group
from lodestar.operators.sessions import sessionize
from lodestar.sources.access_log import parse_access_log, read_access_log
from lodestar.sources.text import render_cell, write_lines

TOP_URI_FIELDS = ("uri", "num_requests", "num_bytes")


def clf_times(requests: DataFrame) -> DataFrame:
    """``(time, iso_time, utc_time, date)`` for every distinct time stamp."""
    times = with_clf_seconds(requests.select("time").distinct(), shifted="_a", utc="_b")
    iso = times.select("time", utc_text_from_seconds("_a").alias("iso_time"),
                       utc_text_from_seconds("_b").alias("utc_time"))
    return iso.withColumn("date", F.substring("iso_time", 1, 10))


def non_image_requests(requests: DataFrame, extensions=IMAGE_EXTENSIONS,
                       keep_extensionless: bool = False) -> DataFrame:
    """``(uri, ext, kept)`` for every distinct uri."""
    uris = requests.select("uri").distinct()
    return uris.select("uri", uri_extension("uri").alias("ext"),
                       is_page_request("uri", extensions, keep_extensionless).alias("kept"))


def page_counts(requests: DataFrame, offset: str = "shifted", extensions=IMAGE_EXTENSIONS,
                keep_extensionless: bool = False) -> DataFrame:
    """``(date, uri, n, b)``: requests and bytes per kept uri and day."""
    if offset not in ("shifted", "utc"):
        raise ValueError(f"unknown offset mode {offset!r}")
    timed = with_clf_seconds(requests.select("time", "uri", "bytes"), **{offset: "_s"})
    dated = timed.select(utc_date_from_seconds("_s").alias("date"), "uri", "bytes")
    kept = dated.where(is_page_request("uri", extensions, keep_extensionless))
    return kept.groupBy("date", "uri").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))


def daily_report(counts: DataFrame, ordering: str = "num_requests", k: int = 10) -> DataFrame:
    """Per date: totals over all kept uris and the top ``k`` uris.

    ``ordering='num_requests'`` ranks by request count, ``'num_bytes'`` by bytes
    (a null byte sum ranks last); ties go to the smaller uri.
    """
    if ordering == "num_requests":
        order = [F.col("n").desc(), F.col("uri").asc()]
    elif ordering == "num_bytes":
        order = [F.col("b").desc_nulls_last(), F.col("uri").asc()]
    else:
        raise ValueError(f"unknown ordering {ordering!r}")
    totals = counts.groupBy("date").agg(F.sum("n").alias("num_requests"), F.sum("b").alias("num_bytes"))
    top = top_k_per_group(counts, ["date"], k, order, rank_col="_rank").select(
        "date", "_rank", "uri", F.col("n").alias("num_requests"), F.col("b").alias("num_bytes"))
    lists = collect_ranked(top, ["date"], "_rank", TOP_URI_FIELDS, "top_uris").withColumnRenamed("date", "_date")
    # Null-safe, so the day of time stamps that do not parse keeps its list too.
    joined = totals.join(lists, totals["date"].eqNullSafe(lists["_date"]), "left")
    return joined.select("date", "num_requests", "num_bytes", "top_uris")


def daily_top_uris(requests: DataFrame, ordering: str = "num_requests", k: int = 10,
                   offset: str = "shifted", keep_extensionless: bool = False) -> DataFrame:
    """Per day: requests and bytes for non-image pages and the ``k`` top pages."""
    return daily_report(page_counts(requests, offset, keep_extensionless=keep_extensionless),
                        ordering, k)


def daily_report_lines(report: DataFrame) -> DataFrame:
    """One text line per date: date, totals and ``{(uri,n,b),...}``, tab-separated."""
    fields = [render_cell(F.col(c), report.schema[c].dataType)
              for c in ("date", "num_requests", "num_bytes", "top_uris")]
    return report.select(F.concat_ws("\t", *fields).alias("line"))


def utc_requests(requests: DataFrame) -> DataFrame:
    """Requests whose time parses, with true UTC epoch seconds and text."""
    return (with_clf_seconds(requests, utc="utc_s").where(F.col("utc_s").isNotNull())
            .withColumn("utc_time", utc_text_from_seconds("utc_s")))


def utc_dated(requests: DataFrame) -> DataFrame:
    """Requests whose time parses, with their true UTC date."""
    return (with_clf_seconds(requests, utc="utc_s").where(F.col("utc_s").isNotNull())
            .withColumn("date", utc_date_from_seconds("utc_s")))


def hourly_requests_by_status(requests: DataFrame) -> DataFrame:
    """Requests and bytes per true UTC hour and status."""
    r = with_clf_seconds(requests, utc="utc_s").where(F.col("utc_s").isNotNull())
    counts = r.groupBy(F.floor(F.col("utc_s") / 3600).alias("_hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes"))
    return counts.select(F.substring(utc_text_from_seconds(F.col("_hour") * 3600), 1, 13).alias("hour"),
                         "status", "requests", "bytes")


def daily_error_rates(requests: DataFrame) -> DataFrame:
    """Share of requests per true UTC day with status 400 or above."""
    r = utc_dated(requests).select("date", "status")
    agg = r.groupBy("date").agg(F.count(F.lit(1)).alias("requests"),
                                F.sum(F.when(F.col("status") >= 400, 1).otherwise(0)).cast("long").alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def distinct_hosts_per_day(requests: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Exact requests and approximate distinct hosts per true UTC day.

    A sketch of at most ``2**lg_registers`` registers is kept per day and task: a few
    hundred hosts are counted exactly, many with a standard error under 1%.
    """
    r = utc_dated(requests).select("date", "addr")
    return r.groupBy("date").agg(F.count(F.lit(1)).alias("requests"),
                                 F.hll_sketch_estimate(F.hll_sketch_agg("addr", lg_registers)).alias("distinct_hosts"))


def top_hosts_by_traffic(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most requests, with bytes and distinct pages.

    Distinct pages are counted after a first reduction to ``(addr, uri)``, so
    a host that sends a large share of all lines is pre-aggregated in every task.
    """
    per_uri = requests.groupBy("addr", "uri").agg(F.count(F.lit(1)).alias("_n"), F.sum("bytes").alias("_b"))
    per_host = per_uri.groupBy("addr").agg(F.sum("_n").alias("requests"), F.sum("_b").cast("long").alias("bytes"),
                                           F.count(F.lit(1)).alias("distinct_uris"))
    ranked = top_k(per_host, k, [F.col("requests").desc(), F.col("addr").asc()])
    return ranked.select(F.col("rank").cast("int"), "addr", "requests", "bytes", "distinct_uris")


def host_visit_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client host: a pause of more than ``gap_minutes`` starts a new one."""
    r = utc_requests(requests).select("addr", (F.col("utc_s") * 1000).alias("_ms"),
                                      is_page_request("uri").cast("int").alias("_page"))
    s = sessionize(r, "addr", "_ms", gap_minutes * 60 * 1000)
    agg = s.groupBy("addr", "session_index").agg(
        F.min("_ms").alias("_start"), F.max("_ms").alias("_end"),
        F.count(F.lit(1)).alias("requests"), F.sum("_page").cast("long").alias("pages"))
    return agg.select("addr", "session_index",
                      utc_text_from_seconds(F.col("_start") / 1000).alias("start_utc"),
                      utc_text_from_seconds(F.col("_end") / 1000).alias("end_utc"),
                      "requests", "pages")


# ---------------------------------------------------------------- table entries

def requests_table(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests of the ``access_log`` table."""
    return parse_access_log(tables.spread(tables.load(spark, root, "access_log", "line")))


def read_access_log_tables(spark, root):
    return requests_table(spark, root)


def clf_times_tables(spark, root):
    return clf_times(requests_table(spark, root))


def non_image_requests_tables(spark, root):
    return non_image_requests(requests_table(spark, root))


def daily_top_uris_tables(spark, root):
    return daily_top_uris(requests_table(spark, root))


def daily_top_uris_by_bytes_tables(spark, root):
    return daily_top_uris(requests_table(spark, root), ordering="num_bytes")


def daily_top_uris_utc_tables(spark, root):
    return daily_top_uris(requests_table(spark, root), offset="utc")


def daily_top_uris_text_tables(spark, root):
    return daily_report_lines(daily_top_uris(requests_table(spark, root)))


def hourly_requests_by_status_tables(spark, root):
    return hourly_requests_by_status(requests_table(spark, root))


def daily_error_rates_tables(spark, root):
    return daily_error_rates(requests_table(spark, root))


def distinct_hosts_per_day_tables(spark, root):
    return distinct_hosts_per_day(requests_table(spark, root))


def top_hosts_by_traffic_tables(spark, root):
    return top_hosts_by_traffic(requests_table(spark, root))


def host_visit_sessions_tables(spark, root):
    return host_visit_sessions(requests_table(spark, root))


# ---------------------------------------------------------------- command

def run_daily_top_uris(spark: SparkSession, input_path: str, output_path: str,
                       ordering: str = "num_requests", k: int = 10, offset: str = "shifted", replace: bool = False) -> None:
    """Read access-log text (plain or compressed) and write to ``output_path``
    one nested-text line per date."""
    report = daily_top_uris(read_access_log(spark, input_path), ordering, k, offset)
    write_lines(daily_report_lines(report.orderBy("date")), output_path, replace=replace)
