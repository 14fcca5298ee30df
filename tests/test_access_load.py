"""Loading access logs: every line is stored once or set aside, also when files are loaded again."""

from __future__ import annotations

import gzip
import os
import tempfile

from lodestar.cli import main
from lodestar.plans.access_load import lines_set_aside, stored_requests

GOOD = '10.0.0.1 - - [{}] "GET /a HTTP/1.0" 200 {}'
# Made-up lines; the last two days do not exist.
FIRST = [GOOD.format("01/Jul/2024:23:30:00 -0400", 10), GOOD.format("01/Jul/2024:23:30:00 -0400", 10), GOOD.format("02/Jul/2024:00:30:00 +0530", "-"),
         "", "cut short", "cut short", "cut short ", GOOD.format("31/Jun/2024:00:00:00 +0000", 1)]
SECOND = [GOOD.format("02/Jul/2024:12:00:00 +0000", 5) + "  ", "cut short", GOOD.format("30/Feb/2024:00:00:00 +0000", 1)]


def test_loading_again_doubles_nothing(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [os.path.join(work, name) for name in ("a.log", "b.log.gz")]
    with open(files[0], "w") as file:
        file.write("\n".join(FIRST) + "\n")
    with gzip.open(files[1], "wt") as file:
        file.write("\n".join(SECOND) + "\n")
    out = os.path.join(work, "out")

    def state():
        stored = sorted((r.utc_date, r.utc_time, r.addr, r.status, r.bytes or 0) for r in stored_requests(spark, out).collect())
        return stored, {(r.line, r.reason): r.occurrences for r in lines_set_aside(spark, out).collect()}

    assert main(["access_log_load", files[0], out]) == 0
    first = ([("2024-07-01", "2024-07-01T19:00:00", "10.0.0.1", 200, 0)] + [("2024-07-02", "2024-07-02T03:30:00", "10.0.0.1", 200, 10)] * 2,
             {("", "format"): 1, ("cut short", "format"): 2, ("cut short ", "format"): 1, (FIRST[-1], "time"): 1})
    assert state() == first
    for inputs in ([files[0]], files, files):
        assert main(["access_log_load", *inputs, out]) == 0
    stored, aside = state()
    assert stored == [*first[0], ("2024-07-02", "2024-07-02T12:00:00", "10.0.0.1", 200, 5)]
    assert aside == {**first[1], ("cut short", "format"): 3, (SECOND[-1], "time"): 1}
    assert len(stored) + sum(aside.values()) == len(FIRST) + len(SECOND)
    assert stored_requests(spark, out).where("utc_date = '2024-07-01'").count() == 1


def test_lines_with_line_breaks_and_null_bytes(spark):
    from lodestar.sources.access_log import parse_access_log

    lines = [GOOD.format("a\nb", 1), GOOD.format("x", 99999999999), GOOD.format("x", 1).replace("/a", "/\x00$1\\"), "a\nb\nc\nd\ne\nf\ng\nh\ni", None]
    rows = parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.time, r.uri, r.bytes) for r in rows] == [("a\nb", "/a", 1), ("x", "/a", None), ("x", "/\x00$1\\", 1)]
