"""Request payloads in application-log messages."""

from __future__ import annotations

from lodestar.plans.web_sessions import request_payloads


def test_only_one_valid_object_is_a_payload(spark):
    """Made-up messages; all but the first two are not valid JSON objects."""
    good = '{"user_id"\t"7", "timestamp"\t"2024-09-01T00:00:00.000Z", "controller"\t"a", "action"\t"b"}'
    payloads = [good, good.replace("}", ', "other"\t{"deep"\t[1, "]"]}}'), good + " trailing", good + "] trailing", good + "}", good + ", " + good,
                good + "], [" + good, good.replace('"', "'"), f"[{good}]", good[:-9], "", "null", '"text"']
    log = spark.createDataFrame([(str(i), "app_request" + p) for i, p in enumerate(payloads)], "id string, message string")
    got = {int(r.id): (r.user_id, r.controller, r.unix_time) for r in request_payloads(log).collect()}
    assert got == {i: ("7", "a", 1_725_148_800_000) if i < 2 else (None, None, None) for i in range(len(payloads))}
