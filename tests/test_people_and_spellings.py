"""Retention, identities and spellings against cases worked by hand and plain-Python versions.  All input is made up."""

from __future__ import annotations

import random
import tempfile

from lodestar.cli import main
from lodestar.plans.searches import search_spellings
from lodestar.plans.web_sessions import identities, retention
from lodestar.schemas import CLIENT_EVENTS, SEARCHES
from lodestar.sources.text import write_tsv

DAY = 86400


def _event(person, time, name="viewed page"):
    return person, time, name, None, None


def test_retention(spark):
    events = [_event("a@x", 10), _event("a@x", 10), _event("a@x", DAY - 1), _event("a@x", 2 * DAY), _event("b@x", 5),
              _event("c@x", DAY), _event("hex", 3), _event("d@x", 3, None), _event("c@x", 4 * DAY + 1)]
    got = {tuple(r) for r in retention(spark.createDataFrame(events, CLIENT_EVENTS)).collect()}
    assert got == {("1970-01-01", 0, 2, 1.0), ("1970-01-01", 2, 1, 0.5), ("1970-01-02", 0, 1, 1.0), ("1970-01-02", 3, 1, 1.0)}


def test_identities(spark):
    ids = spark.createDataFrame([("A ", "1"), ("b", "1"), ("b", "2"), ("", "7"), ("z@x", ""), ("c@x", "9")], "email string, id string")
    events = spark.createDataFrame([_event("C@x", 1), _event("c@x", 1), _event("c@x", 1), _event("new@x", 2)], CLIENT_EVENTS)
    requests = spark.createDataFrame([("2", 5), ("2", 5), ("8", 1), (None, 1), ("8", None)], "user_id string, unix_time long")
    got = {tuple(r) for r in identities(requests, events, ids).collect()}
    assert got == {("email", "a", "email:a", 0), ("email", "b", "email:a", 0), ("user_id", "1", "email:a", 0), ("user_id", "2", "email:a", 2),
                   ("user_id", "7", "user_id:7", 0), ("email", "z@x", "email:z@x", 0), ("email", "c@x", "email:c@x", 2),
                   ("user_id", "9", "email:c@x", 0), ("email", "new@x", "email:new@x", 1), ("user_id", "8", "user_id:8", 1)}


def _one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    different = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(a) == len(b) and (len(different) == 1 or len(different) == 2 and different[1] == different[0] + 1
                                 and a[different[0]] == b[different[1]] and a[different[1]] == b[different[0]])


def test_spellings(spark):
    draw = random.Random(3)
    users = {"".join(draw.choices("abé😀", k=draw.randint(1, 5))): draw.choice([1, 2, 3, 10, 25, 30]) for _ in range(250)}
    users |= {"receive": 10, "recieve": 1, "abcd": 10, "badc": 1, "x" * 3000: 1}
    rows = [(f"u{i}", "240101000000", term.upper() if i % 2 else term) for term, n in users.items() for i in range(n)]
    searches = spark.createDataFrame(rows + [(None, "240101000000", "nobody")], SEARCHES)
    wanted = {}
    for term, n in users.items():
        near = [(-m, other) for other, m in users.items() if m >= 10 * n and _one_error(term, other)]
        if near:
            most, other = min(near)
            wanted[term] = n, other, -most
    assert len(wanted) > 50 and wanted["recieve"] == (1, "receive", 10) and "badc" not in wanted
    assert {r.term: (r.users, r.suggestion, r.suggestion_users) for r in search_spellings(searches).collect()} == wanted

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tsv(searches, f"{folder}/log")
    assert main(["--master", "local[2]", "search_spellings", f"{folder}/log", f"{folder}/out", "--ratio", "10"]) == 0
    lines = {r[0] for r in spark.read.text(f"{folder}/out").collect()}
    assert lines == {f"{term}\t{n}\t{other}\t{m}" for term, (n, other, m) in wanted.items()}
