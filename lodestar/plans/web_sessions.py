"""Web sessions seen from two sides: server request logs and client analytics
events, matched per person through an id-to-email table.

Both sides are sessionized with the bucketed operator (a very active user is
spread over many tasks), reduced to ``[start, end]`` bounds, and the bounds are
paired with the bucketed strict-overlap join.  Events of the matched client
sessions are found with a semi-join on ``(user, session)``, and each user's
last event is a partially aggregated arg-max.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.time import iso_millis_text, iso_to_millis, utc_date_from_seconds
from lodestar.operators.components import connected_components
from lodestar.operators.intervals import overlap_join
from lodestar.operators.ranking import arg_best, enumerate_in_group
from lodestar.operators.sessions import session_bounds, sessionize
from lodestar.sources.app_log import read_app_log, split_app_log
from lodestar.sources.text import read_csv, read_json, write_tsv

REQUEST_TAG = "app_request"
GAP_MINUTES = 30


def request_payloads(log: DataFrame, tag: str = REQUEST_TAG) -> DataFrame:
    """``(id, user_id, timestamp, controller, action, unix_time)`` per tagged line.

    The payload is the message with each tab turned into ``': '`` and the first
    ``len(tag)`` characters dropped; anything but one valid JSON object gives null
    fields.
    """
    kept = log.where(F.contains(F.col("message"), F.lit(tag)))
    payload = F.substring(F.replace(F.col("message"), F.lit("\t"), F.lit(": ")), len(tag) + 1, 1 << 30)
    # Text after an object makes it invalid as the only element of an array or, if it closes the array, as a field.
    strict = {"allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<struct<{schemas.REQUEST_PAYLOAD}>>", strict)
    field = F.from_json(F.concat(F.lit('{"x":'), payload, F.lit("}")), "x map<string,string>", strict)["x"]
    parsed = kept.select("id", F.when((F.size(alone) == 1) & field.isNotNull(), alone[0]).alias("_j"))
    return parsed.select("id", "_j.user_id", "_j.timestamp", "_j.controller", "_j.action",
                         iso_to_millis("_j.timestamp").alias("unix_time"))


def server_sessions(payloads: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(id, user_id, unix_time, session_index)`` for requests of known users."""
    known = payloads.where(F.col("user_id").isNotNull() & F.col("unix_time").isNotNull())
    s = sessionize(known.select("id", "user_id", "unix_time"), "user_id", "unix_time", gap_minutes * 60_000)
    return s.select("id", "user_id", "unix_time", "session_index")


def client_events_clean(events: DataFrame) -> DataFrame:
    """Identified (``@`` in ``_p``), named events, one copy of repeated rows."""
    kept = events.where(F.contains(F.col("_p"), F.lit("@")) & F.col("_n").isNotNull())
    return kept.select("_p", "_t", "_n", "referrer", "url").distinct().withColumn(
        "unix_time", F.col("_t") * 1000)


def client_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Clean client events with their ``session_index`` per ``_p``."""
    s = sessionize(client_events_clean(events), "_p", "unix_time", gap_minutes * 60_000)
    return s.select("_p", "_t", "_n", "referrer", "url", "unix_time", "session_index")


def both_session_bounds(server: DataFrame, client: DataFrame) -> DataFrame:
    """``(side, user, session_index, start_ms, end_ms, events)`` for both sides."""
    s = session_bounds(server, "user_id", "unix_time").select(
        F.lit("server").alias("side"), F.col("user_id").alias("user"), "session_index",
        "start_ms", "end_ms", "events")
    c = session_bounds(client, "_p", "unix_time").select(
        F.lit("client").alias("side"), F.col("_p").alias("user"), "session_index",
        "start_ms", "end_ms", "events")
    return s.unionByName(c)


def overlapping_sessions(bounds: DataFrame, id_translation: DataFrame) -> DataFrame:
    """Client and server sessions of the same person that strictly overlap.

    ``(user_email, client_session, server_user_id, server_session)``.
    """
    ids = id_translation.select("id", "email").distinct()
    server = (bounds.where(F.col("side") == "server")
              .join(ids, F.col("user") == F.col("id"))
              .select(F.col("email").alias("user_email"), F.col("id").alias("server_user_id"),
                      F.col("session_index").alias("server_session"), "start_ms", "end_ms"))
    client = bounds.where(F.col("side") == "client").select(
        F.col("user").alias("user_email"), F.col("session_index").alias("client_session"),
        "start_ms", "end_ms")
    pairs = overlap_join(client, server, "user_email")
    return pairs.select("user_email", "client_session", "server_user_id", "server_session")


def web_session_events(client: DataFrame, pairs: DataFrame) -> DataFrame:
    """Client events whose session overlaps some server session of the person."""
    keys = pairs.select(F.col("user_email").alias("_p"), F.col("client_session").alias("session_index"))
    hit = client.join(keys, ["_p", "session_index"], "left_semi")
    return hit.select(iso_millis_text("unix_time").alias("iso_time"), F.col("_p").alias("user_email"),
                      F.col("_n").alias("event"), "unix_time", "session_index", "url", "referrer")


def session_id(user, index) -> F.Column:
    """A stable text id of a session: ``<user>/<index>``."""
    return F.concat(F.col(user), F.lit("/"), F.col(index).cast("string"))


def last_web_action(events: DataFrame, last_event: str | None = None) -> DataFrame:
    """Each person's latest event in a matched session (ties: smaller event name).

    With ``last_event`` only people whose latest event has that name are kept,
    e.g. to list the people whose last action was an error page.
    """
    e = events.withColumn("session_id", session_id("user_email", "session_index"))
    best = arg_best(e, ["user_email"], [-F.col("unix_time"), F.col("event")],
                    ["iso_time", "event", "unix_time", "session_id"])
    if last_event is not None:
        best = best.where(F.col("event") == F.lit(last_event))
    return best.select("iso_time", "user_email", "event", "unix_time", "session_id")


def web_action_history(events: DataFrame) -> DataFrame:
    """Each person's events in matched sessions, numbered back from the latest (``i`` = 0).

    Events at the same time go by their name.
    """
    hour = -F.floor(F.col("unix_time") / 3_600_000)
    numbered = enumerate_in_group(events.select("user_email", "iso_time", "event", "unix_time"), ["user_email"],
                                  [F.col("unix_time").desc(), F.col("event")], bucket=hour)
    return numbered.select("user_email", F.col("i").cast("long").alias("i"), "iso_time", "event", "unix_time")


# What people do from their first visit to a paid plan, in order.
FUNNEL = ("viewed page", "signed in", "started trial", "upgraded plan")


def conversion_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, window_days: int = 7) -> DataFrame:
    """How many identified people get from the first of ``steps`` to each later one, by day of entry.

    A person enters with the first event named ``steps[0]`` and reaches each later step with its
    first event after the step before, within ``window_days`` of entry.  ``rate`` is relative to
    the people who entered that UTC day; steps that nobody reached count 0.
    """
    named = events.where(F.contains(F.col("_p"), F.lit("@"))).select("_p", "_t", "_n")
    reached = named.where(F.col("_n") == steps[0]).groupBy("_p").agg(F.min("_t").alias("entry")).withColumn(
        "reached", F.col("entry"))
    counts = []
    for number, step in enumerate(steps, 1):
        if number > 1:
            in_time = (F.col("_t") > F.col("reached")) & (F.col("_t") <= F.col("entry") + window_days * 86400)
            reached = (named.where(F.col("_n") == step).join(reached, "_p").where(in_time)
                       .groupBy("_p", "entry").agg(F.min("_t").alias("reached")))
        counts.append(reached.groupBy(utc_date_from_seconds("entry").alias("entry_date"))
                      .agg(F.count(F.lit(1)).alias("people")).withColumn("step", F.lit(number)))
    every = counts[0].select("entry_date", F.col("people").alias("entered"), F.explode(F.array(*[
        F.struct(F.lit(number).alias("step"), F.lit(step).alias("event")) for number, step in enumerate(steps, 1)])).alias("_s"))
    people = F.coalesce("people", F.lit(0)).cast("long")
    return (every.select("entry_date", "entered", "_s.step", "_s.event")
            .join(reduce(DataFrame.unionByName, counts), ["entry_date", "step"], "left")
            .select("entry_date", "step", "event", people.alias("people"), (people / F.col("entered")).alias("rate")))


def retention(events: DataFrame) -> DataFrame:
    """How many of the people who first came on a UTC day are active again so many days later.

    ``(entry_date, day, people, rate)`` for identified people; day 0 is the entry and has rate 1.  Days on which
    none of them came have no row.
    """
    active = client_events_clean(events).select("_p", F.floor(F.col("_t") / 86400).cast("int").alias("_d")).distinct()
    entered = active.withColumn("_entry", F.min("_d").over(Window.partitionBy("_p")))
    people = entered.groupBy("_entry", (F.col("_d") - F.col("_entry")).alias("day")).agg(F.count(F.lit(1)).alias("people"))
    at_entry = F.max(F.when(F.col("day") == 0, F.col("people"))).over(Window.partitionBy("_entry"))
    return people.select(F.date_from_unix_date("_entry").cast("string").alias("entry_date"), "day", "people",
                         (F.col("people") / at_entry).alias("rate"))


def identities(payloads: DataFrame, events: DataFrame, id_translation: DataFrame) -> DataFrame:
    """``(kind, identity, person, actions)``: which emails and server user ids belong to the same person.

    Identities that a chain of translations links are one person, named by the smallest email or, without one,
    by the smallest user id.  Emails are compared in lower case.  ``actions`` counts an identity's client events
    and server requests.
    """
    def email(column: str) -> Column:
        return F.lower(F.btrim(F.col(column), F.lit(" \t\n\x0b\f\r")))

    def seen(rows: DataFrame, kind: str, identity: str | Column, action: int) -> DataFrame:
        identity = F.col(identity) if isinstance(identity, str) else identity
        return rows.select(F.lit(kind).alias("kind"), identity.alias("identity"), F.lit(action).alias("action"))

    requests = payloads.where("user_id is not null and unix_time is not null")
    every = reduce(DataFrame.unionByName, [
        seen(id_translation, "email", email("email"), 0), seen(id_translation, "user_id", "id", 0),
        seen(client_events_clean(events), "email", email("_p"), 1), seen(requests, "user_id", "user_id", 1)])
    counted = every.where("identity <> ''").groupBy("kind", "identity").agg(F.sum("action").cast("long").alias("actions"))
    links = id_translation.select(email("email").alias("email"), "id").where("email <> '' and id <> ''")
    # As 'email:' sorts before 'user_id:', the smallest name of a group is its person's.
    persons = connected_components(links.select(F.concat(F.lit("email:"), "email").alias("a"), F.concat(F.lit("user_id:"), "id").alias("b")))
    return (counted.withColumn("node", F.concat("kind", F.lit(":"), "identity")).join(persons, "node", "left")
            .select("kind", "identity", F.coalesce("root", "node").alias("person"), "actions"))


def client_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC day and event name: events and distinct people."""
    c = client_events_clean(events).select(
        F.date_from_unix_date(F.floor(F.col("_t") / 86400).cast("int")).cast("string").alias("date"),
        F.col("_n").alias("event"), "_p")
    per_person = c.groupBy("date", "event", "_p").agg(F.count(F.lit(1)).alias("_n"))
    return per_person.groupBy("date", "event").agg(F.sum("_n").alias("events"),
                                                   F.count(F.lit(1)).alias("people"))


def server_actions(payloads: DataFrame) -> DataFrame:
    """Requests per controller and action, distinct users and anonymous requests."""
    p = payloads.where(F.col("controller").isNotNull())
    per_user = p.groupBy("controller", "action", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("controller", "action").agg(
        F.sum("_n").alias("requests"), F.count("user_id").alias("users"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("anonymous"))


def user_visit_summary(client: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per person: sessions, events, activity span and confirmed web sessions."""
    per_session = client.groupBy("_p", "session_index").agg(
        F.count(F.lit(1)).alias("_e"), F.min("unix_time").alias("_a"), F.max("unix_time").alias("_b"))
    confirmed = pairs.select(F.col("user_email").alias("_p"), F.col("client_session").alias("session_index"),
                             F.lit(1).alias("_web")).distinct()
    s = per_session.join(confirmed, ["_p", "session_index"], "left")
    return s.groupBy(F.col("_p").alias("user_email")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_e").alias("events"),
        F.min("_a").alias("first_ms"), F.max("_b").alias("last_ms"),
        F.coalesce(F.sum("_web"), F.lit(0)).cast("long").alias("web_sessions"))


# ---------------------------------------------------------------- table entries

def _log(spark, root):
    return split_app_log(tables.spread(tables.load(spark, root, "server_log", "line")))


def _events(spark, root):
    return tables.load(spark, root, "client_events", "_p", "_t", "_n", "referrer", "url")


def _ids(spark, root):
    return tables.load(spark, root, "id_translation", "email", "id")


def _sides(spark, root):
    server = server_sessions(request_payloads(_log(spark, root)))
    client = client_sessions(_events(spark, root))
    return server, client


def _pairs(spark, root):
    server, client = _sides(spark, root)
    return client, overlapping_sessions(both_session_bounds(server, client), _ids(spark, root))


def read_app_log_tables(spark, root):
    return _log(spark, root)


def request_payloads_tables(spark, root):
    return request_payloads(_log(spark, root))


def server_sessions_tables(spark, root):
    return server_sessions(request_payloads(_log(spark, root)))


def client_sessions_tables(spark, root):
    return client_sessions(_events(spark, root))


def session_bounds_tables(spark, root):
    return both_session_bounds(*_sides(spark, root))


def overlapping_sessions_tables(spark, root):
    return _pairs(spark, root)[1]


def web_session_events_tables(spark, root):
    return web_session_events(*_pairs(spark, root))


def last_web_action_tables(spark, root):
    return last_web_action(web_session_events(*_pairs(spark, root)))


def web_action_history_tables(spark, root):
    return web_action_history(web_session_events(*_pairs(spark, root)))


def conversion_funnel_tables(spark, root):
    return conversion_funnel(_events(spark, root))


def retention_tables(spark, root):
    return retention(_events(spark, root))


def identities_tables(spark, root):
    return identities(request_payloads(_log(spark, root)), _events(spark, root), _ids(spark, root))


def client_event_counts_tables(spark, root):
    return client_event_counts(_events(spark, root))


def server_actions_tables(spark, root):
    return server_actions(request_payloads(_log(spark, root)))


def user_visit_summary_tables(spark, root):
    return user_visit_summary(*_pairs(spark, root))


# ---------------------------------------------------------------- command

def run_last_web_action(spark: SparkSession, server_log_path: str, client_events_path: str,
                        id_translation_path: str, output_path: str, tag: str = REQUEST_TAG,
                        gap_minutes: int = GAP_MINUTES, replace: bool = False) -> None:
    """Read archive lines, client events (JSON lines) and the headerless id CSV,
    and write to ``output_path`` each person's last web action as TSV."""
    log = read_app_log(spark, server_log_path)
    events = read_json(spark, client_events_path, schemas.CLIENT_EVENTS)
    ids = read_csv(spark, id_translation_path, schemas.ID_TRANSLATION, header=False)
    server = server_sessions(request_payloads(log, tag), gap_minutes)
    client = client_sessions(events, gap_minutes)
    pairs = overlapping_sessions(both_session_bounds(server, client), ids)
    write_tsv(last_web_action(web_session_events(client, pairs)), output_path, replace=replace)


def run_web_conversion_funnel(spark: SparkSession, input_path, output_path: str, steps: Sequence[str] = FUNNEL,
                              window_days: int = 7, replace: bool = False) -> None:
    """Read client events (JSON lines) and write the people who reached each step,
    by day of entry, as TSV to ``output_path``."""
    funnel = conversion_funnel(read_json(spark, input_path, schemas.CLIENT_EVENTS), steps, window_days)
    write_tsv(funnel.orderBy("entry_date", "step"), output_path, replace=replace)


def run_web_retention(spark: SparkSession, input_path, output_path: str, replace: bool = False) -> None:
    """Read client events (JSON lines) and write how many people come back, by day of entry, as TSV."""
    found = retention(read_json(spark, input_path, schemas.CLIENT_EVENTS))
    write_tsv(found.orderBy("entry_date", "day"), output_path, replace=replace)


def run_web_identities(spark: SparkSession, server_log_path: str, client_events_path: str, id_translation_path: str,
                       output_path: str, tag: str = REQUEST_TAG, replace: bool = False) -> None:
    """Read archive lines, client events (JSON lines) and the headerless id CSV, and write each identity's person as TSV."""
    ids = read_csv(spark, id_translation_path, schemas.ID_TRANSLATION, header=False)
    events = read_json(spark, client_events_path, schemas.CLIENT_EVENTS)
    write_tsv(identities(request_payloads(read_app_log(spark, server_log_path), tag), events, ids), output_path, replace=replace)
