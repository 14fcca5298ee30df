"""Streaming versions of the daily traffic report, hourly status counts,
per-state keyword rates, client sessions and last web actions.

Each ``start_*`` function starts a streaming query over ``source`` (a folder
where input files arrive) that keeps result tables below ``state_dir``;
``current_*`` reads the current result from there.  The aggregations are
Spark's stateful streaming aggregations without a watermark, so a line that
arrives days late still updates the key it names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar import schemas
from lodestar.functions.labels import is_page_request
from lodestar.functions.text import keyword_flag, place_state
from lodestar.functions.time import utc_date_from_seconds, utc_text_from_seconds, with_clf_seconds
from lodestar.operators.sessions import sessionize
from lodestar.plans.access import daily_report
from lodestar.plans.posts import DEFAULT_KEYWORDS
from lodestar.sources.access_log import parse_access_log
from lodestar.plans import web_sessions
from lodestar.sources.app_log import split_app_log
from lodestar.streaming.tables import CurrentTable, read_log, write_batch

# Parts into which tables of people, pages and events are divided; a batch rewrites those that it touches.
_BUCKETS = 64
# Folder name of requests whose time can't be read; an empty name would read back as null.
_NO_DATE = "none"

# Columns of the result tables.
_PAGES = "uri string, n bigint, b bigint, date string"
_REPORT = ("date string, num_requests bigint, num_bytes bigint, "
           "top_uris array<struct<uri: string, num_requests: bigint, num_bytes: bigint>>")
_STATUS_COUNTS = "hour string, status int, requests bigint, bytes bigint"
_KEYWORD_RATE = "us_state string, num_coffee_tweets bigint, num_tweets bigint"
_SESSIONS = "user string, start_ms bigint, end_ms bigint, events bigint"
_ACTIONS = "iso_time string, user_email string, event string, unix_time bigint, session_id string"
_BOTH_SIDES = "id string, user_id string, unix_time bigint, _p string, _t bigint, _n string, referrer string, url string, bucket int"


def _stream(spark: SparkSession, source: str, schema: str, fmt: str, max_files: int | None) -> DataFrame:
    """New files below ``source``; all that wait form a batch unless ``max_files`` limits it."""
    reader = spark.readStream.format(fmt).schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).load(source)


def _start(df: DataFrame, state_dir: str, handler, name: str, available_now: bool,
           output_mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", f"{state_dir}/_checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------ daily top pages

def start_daily_top_uris(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                         ordering: str = "num_requests", k: int = 10, max_files: int | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Keep the daily top-pages report current.

    State is the request and byte total per ``(date, uri)``.  Every batch replaces the
    changed totals in the table ``pages`` and then the touched dates in the table
    ``report``, which is computed from them.
    """
    lines = _stream(spark, source, "line string", fmt, max_files)
    req = parse_access_log(lines)
    dated = with_clf_seconds(req, shifted="_s").select(
        utc_date_from_seconds("_s").alias("date"), "uri", "bytes").where(is_page_request("uri"))
    counts = dated.groupBy("date", "uri").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))
    pages = CurrentTable(spark, f"{state_dir}/pages", _PAGES, ["date", "uri"], ["date"], _BUCKETS)
    report = _report_table(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is used several times; keep it instead of re-running it.
        batch = batch.withColumn("date", F.coalesce("date", F.lit(_NO_DATE))).persist()
        try:
            pages.replace(batch, batch.select("date", "uri"), batch_id)
            touched = batch.select("date").distinct()
            report.replace(daily_report(pages.read().join(touched, "date", "left_semi"), ordering, k), touched, batch_id)
        finally:
            batch.unpersist()

    return _start(counts, state_dir, handle, "daily_top_uris", available_now)


def _report_table(spark: SparkSession, state_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{state_dir}/report", _REPORT, ["date"])


def current_daily_top_uris(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = _report_table(spark, state_dir).read()
    return rows.select(F.when(F.col("date") != _NO_DATE, F.col("date")).alias("date"),
                       "num_requests", "num_bytes", "top_uris")


# ------------------------------------------------------------ hourly status counts

def start_status_counts(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                        max_files: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep requests and bytes per true UTC hour and status current."""
    lines = _stream(spark, source, "line string", fmt, max_files)
    req = with_clf_seconds(parse_access_log(lines), utc="_s").where(F.col("_s").isNotNull())
    hourly = (req.select(F.substring(utc_text_from_seconds("_s"), 1, 13).alias("hour"), "status", "bytes")
              .groupBy("hour", "status").agg(F.count(F.lit(1)).alias("requests"),
                                             F.sum("bytes").cast("long").alias("bytes")))
    return _start(hourly, state_dir, _replacing(_status_table(spark, state_dir)), "status_counts", available_now)


def _replacing(table: CurrentTable):
    """Puts each batch's rows in place of those with the same keys."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table.replace(batch, batch.select(table.owner), batch_id)
        finally:
            batch.unpersist()
    return handle


def _status_table(spark: SparkSession, state_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{state_dir}/status_counts", _STATUS_COUNTS, ["hour", "status"])


def current_status_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return _status_table(spark, state_dir).read()


# ------------------------------------------------------------ keyword rate

def start_keyword_rate(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                       keywords: Sequence[str] = DEFAULT_KEYWORDS, max_files: int | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Keep the per-state keyword rate of geotagged US city posts current."""
    posts = _stream(spark, source, schemas.POSTS, fmt, max_files)
    geo = posts.where((F.col("place")["country_code"] == "US") & (F.col("place")["place_type"] == "city"))
    rows = geo.select(place_state(F.col("place")["full_name"]).alias("us_state"),
                      keyword_flag("text", keywords).alias("flag"), "text").where(F.col("us_state").isNotNull())
    agg = rows.groupBy("us_state").agg(F.sum("flag").cast("long").alias("num_coffee_tweets"),
                                       F.count("text").alias("num_tweets"))
    return _start(agg, state_dir, _replacing(_rate_table(spark, state_dir)), "keyword_rate", available_now)


def _rate_table(spark: SparkSession, state_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{state_dir}/keyword_rate", _KEYWORD_RATE, ["us_state"], buckets=1)


def current_keyword_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = _rate_table(spark, state_dir).read()
    pct = F.when(F.col("num_tweets") > 0, F.lit(100.0) * F.col("num_coffee_tweets") / F.col("num_tweets"))
    return rows.select("us_state", "num_coffee_tweets", "num_tweets", pct.alias("pct_coffee_tweets"))


# ------------------------------------------------------------ client sessions

def merge_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Merge ``(user, start_ms, end_ms, events)`` intervals of each user into sessions.

    Every interval is already internally connected (a session, or a single
    event), so two of them belong to one session when the later start is at most
    ``gap_ms`` after the largest end before it.  The window holds one user's
    sessions, not their events.
    """
    w = Window.partitionBy("user").orderBy("start_ms", "end_ms")
    reach = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_ms") - reach > F.lit(gap_ms)), 1).otherwise(0)
    grouped = intervals.withColumn("_open", opens).withColumn(
        "_group", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy("user", "_group").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("events").cast("long").alias("events")).drop("_group")


def start_client_sessions(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                          gap_minutes: int = 30, max_files: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Keep every identified person's client sessions current.

    Repeated deliveries are dropped by streaming de-duplication over all five
    fields (no watermark, so a late copy is still recognised).  A batch's new
    events are first sessionized among themselves; the resulting intervals are
    merged with the current sessions of the same people (a late event can
    extend a session or join two into one; it never splits one), and each
    touched person's sessions in the table ``sessions`` are replaced.  No event history is re-read: the work per batch grows with
    the touched people's sessions, not with their events.
    """
    events = _stream(spark, source, schemas.CLIENT_EVENTS, fmt, max_files)
    kept = (events.where(F.contains(F.col("_p"), F.lit("@")) & F.col("_n").isNotNull())
            .dropDuplicates(["_p", "_t", "_n", "referrer", "url"]))
    sessions = _session_table(spark, state_dir)
    gap_ms = gap_minutes * 60_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = sessionize(batch.withColumn("unix_time", F.col("_t") * 1000), "_p", "unix_time", gap_ms,
                         materialize=False)
        fresh = (new.groupBy(F.col("_p").alias("user"), "session_index")
                 .agg(F.min("unix_time").alias("start_ms"), F.max("unix_time").alias("end_ms"),
                      F.count(F.lit(1)).alias("events"))
                 .drop("session_index")).persist()
        try:
            people = fresh.select("user").distinct()
            intervals = fresh.unionByName(sessions.before(people, batch_id))
            sessions.replace(merge_sessions(intervals, gap_ms), people, batch_id)
        finally:
            fresh.unpersist()

    return _start(kept, state_dir, handle, "client_sessions", available_now, output_mode="append")


def _session_table(spark: SparkSession, state_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{state_dir}/sessions", _SESSIONS, ["user"], buckets=_BUCKETS)


def current_client_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each person's sessions, numbered from 1 in time order."""
    rows = _session_table(spark, state_dir).read()
    numbered = rows.withColumn("session_index", F.row_number().over(
        Window.partitionBy("user").orderBy("start_ms")).cast("int"))
    return numbered.select("user", "session_index", "start_ms", "end_ms", "events")


# ------------------------------------------------------------ last web actions

def start_last_web_action(spark: SparkSession, server_source: str, client_source: str, id_translation: DataFrame,
                          state_dir: str, fmt: str = "parquet", tag: str = web_sessions.REQUEST_TAG,
                          gap_minutes: int = web_sessions.GAP_MINUTES, max_files: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Keep each person's last web action current while server lines and client events arrive.

    Both sides are one stream.  What arrives is added to the log ``events``; for the people whom a batch touches,
    on either side, the action is then found anew from all their events, and their row in the table ``actions`` is
    replaced or, if none holds any more, removed.  So neither the order of events nor the ends of batches matter,
    and repeated deliveries count once.  The work per batch grows with the events of the people it touches.
    """
    lines = _stream(spark, server_source, "line string", fmt, max_files)
    server = (web_sessions.request_payloads(split_app_log(lines), tag).where("user_id IS NOT NULL AND unix_time IS NOT NULL")
              .select("id", "user_id", "unix_time"))
    events = _stream(spark, client_source, schemas.CLIENT_EVENTS, fmt, max_files)
    client = events.where(F.contains(F.col("_p"), F.lit("@")) & F.col("_n").isNotNull())
    both = server.unionByName(client, allowMissingColumns=True).withColumn(
        "bucket", F.pmod(F.xxhash64(F.coalesce("user_id", "_p")), F.lit(_BUCKETS)).cast("int"))
    ids = id_translation.select("email", "id").distinct()
    actions = _action_table(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.hint("rebalance", "bucket"), f"{state_dir}/events", batch_id, ["bucket"])
        log = read_log(spark, f"{state_dir}/events", _BOTH_SIDES).where(F.col("batch_id") <= F.lit(batch_id))
        new = log.where(F.col("batch_id") == F.lit(batch_id))
        seen = new.where("user_id IS NOT NULL").select(F.col("user_id").alias("id")).distinct()
        people = (new.where("_p IS NOT NULL").select(F.col("_p").alias("user_email"))
                  .union(ids.join(seen, "id").select("email")).distinct().persist())
        try:
            users = ids.join(people, F.col("email") == F.col("user_email")).select(F.col("id").alias("user_id")).distinct()
            of_server = web_sessions.server_sessions(log.where("user_id IS NOT NULL").join(users, "user_id", "left_semi"), gap_minutes)
            of_client = web_sessions.client_sessions(
                log.join(people, F.col("_p") == F.col("user_email"), "left_semi"), gap_minutes)
            pairs = web_sessions.overlapping_sessions(web_sessions.both_session_bounds(of_server, of_client), ids)
            found = web_sessions.last_web_action(web_sessions.web_session_events(of_client, pairs))
            actions.replace(found, people, batch_id)
        finally:
            people.unpersist()

    return _start(both, state_dir, handle, "last_web_action", available_now, output_mode="append")


def _action_table(spark: SparkSession, state_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{state_dir}/actions", _ACTIONS, ["user_email"])


def current_last_web_action(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each person's last web action, as ``last_web_action`` finds it in all that has arrived."""
    return _action_table(spark, state_dir).read()
