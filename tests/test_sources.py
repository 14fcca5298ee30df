"""Readers on small made-up files and lines, including malformed ones."""

from __future__ import annotations

import gzip
import os
import random
import tempfile

from lodestar.sources.access_log import parse_access_log
from lodestar.sources.app_log import split_app_log
from lodestar.sources.text import read_csv, read_json, read_tsv, write_tsv
from lodestar.sources.web_archive import read_web_archive

# All lines, records and files below are made up for the tests.


def _dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_parse_access_log_keeps_only_well_formed_lines(spark):
    lines = [
        'h1 - - [01/Jul/2024:00:00:01 -0400] "GET /a.html HTTP/1.0" 200 123',
        'h2 - bob [01/Jul/2024:00:00:02 +0530] "POST /b HTTP/1.1" 304 -  ',
        'h3 - - [01/Jul/2024:00:00:03 -0400] "GET /c HTTP/1.0" 200 99999999999',
        'h4 - - [01/Jul/2024:00:00:04 -0400] "GET /d HTTP/1.0" 200 12x',
        'h5 - - [01/Jul/2024:00:00:05 -0400] "GET /e" 200 5',
        'h6 - - 01/Jul/2024:00:00:06 -0400 "GET /f HTTP/1.0" 200 5',
        'h7 - - [01/Jul/2024:00:00:07 -0400] GET /g HTTP/1.0 200 5',
        'h8 - - [01/Jul/2024:00:00:08 -0400] "GET /h HTTP/1.0" 200',
        '',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_access_log(df).collect()]
    assert got == [
        ("h1", "-", "-", "01/Jul/2024:00:00:01 -0400", "GET", "/a.html", "HTTP/1.0", 200, 123),
        ("h2", "-", "bob", "01/Jul/2024:00:00:02 +0530", "POST", "/b", "HTTP/1.1", 304, None),
        ("h3", "-", "-", "01/Jul/2024:00:00:03 -0400", "GET", "/c", "HTTP/1.0", 200, None),
    ]


def test_split_app_log(spark):
    df = spark.createDataFrame([("1\t2\t3\t4\t5\t6\t7\t8\t9\tmsg\twith\ttabs",), ("a\tb",)], "line string")
    rows = split_app_log(df).collect()
    assert rows[0]["id"] == "1" and rows[0]["program"] == "9" and rows[0]["message"] == "msg\twith\ttabs"
    assert rows[1]["received_at"] is None and rows[1]["message"] is None and rows[1]["generated_at"] == "b"


def test_read_csv_integers_written_with_decimals(spark):
    folder = _dir()
    with open(os.path.join(folder, "part.csv"), "w") as out:
        out.write('"year","name","n"\n"2023.00","a, b","15.00"\n"2024","","15.50"\n"","c",""\n')
    rows = [tuple(r) for r in read_csv(spark, folder, "year int, name string, n int").collect()]
    assert rows == [(2023, "a, b", 15), (2024, None, None), (None, "c", None)]


def test_read_tsv_positional(spark):
    folder = _dir()
    with open(os.path.join(folder, "part.tsv"), "w") as out:
        out.write('u1\t240916000722\t say "hi" \textra\nu2\t240916000912\n\t\t\n')
    rows = [tuple(r) for r in read_tsv(spark, folder, "user_id string, timestamp string, query string").collect()]
    assert rows == [("u1", "240916000722", ' say "hi" '), ("u2", "240916000912", None), (None, None, None)]


def test_tsv_round_trip_with_nested_values(spark):
    df = spark.createDataFrame([("d", 1, [("/a", 2, None)])],
                               "d string, n long, top array<struct<uri:string,n:long,b:long>>")
    folder = os.path.join(_dir(), "out")
    write_tsv(df, folder)
    assert [r[0] for r in spark.read.text(folder).collect()] == ["d\t1\t{(/a,2,)}"]


def test_read_json_partial_schema_and_inferred(spark):
    folder = _dir()
    with open(os.path.join(folder, "posts.json"), "w") as out:
        out.write('{"id_str": "1", "place": {"country_code": "US", "full_name": "Town, ST"}, "text": "Hi  there", '
                  '"retweet_count": 3, "other": true}\n{"id_str": "2"}\n')
    rows = read_json(spark, folder, "id_str string, place map<string,string>, text string, retweet_count int").collect()
    assert rows[0]["place"] == {"country_code": "US", "full_name": "Town, ST"} and rows[0]["text"] == "Hi  there"
    assert rows[1]["place"] is None and rows[1]["retweet_count"] is None
    assert "other" in read_json(spark, folder).columns


def _record(url, ip, date, ctype, status, body: bytes) -> bytes:
    content = f"HTTP/1.1 {status} X\r\nContent-Type: {ctype}\r\n\r\n".encode() + body
    return gzip.compress(f"{url} {ip} {date} {ctype} {len(content)}\n".encode() + content + b"\n")


def test_read_web_archive(spark):
    folder = _dir()
    version = gzip.compress(b"filedesc://x.arc 0.0.0.0 20240601000000 text/plain 9\n1 0 test\n\n")
    with open(os.path.join(folder, "a.arc.gz"), "wb") as out:
        out.write(version)
        out.write(_record("http://h/2013/02/13/x", "192.0.2.1", "20240601000001", "text/html; charset=utf-8", 200,
                          "<p>café line\nnext</p>".encode()))
        out.write(_record("http://h/bin", "192.0.2.2", "20240601000002", "image/png", 404, b"\x89PNG\r\n\x00\x01"))
        out.write(gzip.compress(b"dns:h 192.0.2.4 20240601000004 text/dns 9\n192.0.2.1\n"))
    with open(os.path.join(folder, "b.arc"), "wb") as out:
        out.write(gzip.decompress(_record("http://h/plain", "192.0.2.3", "20240601000003", "text/html", 200,
                                          b"<p>hello</p>")))
    *rows, address = sorted(tuple(r) for r in read_web_archive(spark, folder).collect())
    assert address[2:] == ("text/dns", None, "192.0.2.4", "dns:h", "192.0.2.1")
    assert [(r[5], r[2], r[3]) for r in rows] == [
        ("http://h/2013/02/13/x", "text/html; charset=utf-8", 200),
        ("http://h/bin", "image/png", 404), ("http://h/plain", "text/html", 200)]
    assert rows[0][6] == "<p>café line\nnext</p>" and rows[0][0] == "20240601000001"
    assert rows[2][6] == "<p>hello</p>"


def test_damaged_archive_records_are_skipped_and_counted(spark):
    """Deliberately damaged records, made up for the test, between good ones."""
    from pyspark.sql import Observation

    def record(i, size=3000):
        return _record(f"http://h/{i}", "192.0.2.1", "20240601000001", "text/html", 200, random.Random(i).randbytes(size).hex().encode())

    def too_long(data):
        head, rest = gzip.decompress(data).split(b"\n", 1)
        return head + b"0\n" + rest
    flipped, plain = bytearray(record(2)), [gzip.decompress(record(i)) for i in range(20, 24)]
    flipped[-6] ^= 255  # in the checksum
    smashed = bytearray(record(4))
    smashed[2000:2100] = bytes(100)
    folder = _dir()
    files = {"a.arc.gz": [record(1), flipped, record(3), smashed, record(5), record(6)[:1500], record(7), gzip.compress(too_long(record(8))),
                          record(9), gzip.compress(b"no header\n"), record(10), record(11)[:1500]],
             "b.arc": [plain[0], too_long(record(30)), plain[1], plain[2], b"no header\n", plain[3]],
             "c.arc.gz": [gzip.compress(b"".join(plain))]}
    # Members that end within records.
    whole = b"".join(gzip.decompress(record(i)) for i in range(40, 44))
    files["d.arc.gz"] = [gzip.compress(whole[k:k + 1000]) for k in range(0, len(whole), 1000)]
    for name, parts in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(b"".join(parts))
    skipped = Observation()
    got = sorted(int(r.url.rsplit("/", 1)[1]) for r in read_web_archive(spark, folder, skipped=skipped).collect())
    assert got == sorted([1, 3, 5, 7, 9, 10, *[20, 21, 22, 23] * 2, 40, 41, 42, 43])
    assert skipped.get["skipped"] == 6 + 2  # in a.arc.gz and b.arc


def test_existing_output_folder_is_kept_unless_replace(spark):
    import pytest
    from pyspark.errors import AnalysisException
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    folder = os.path.join(_dir(), "out")
    write_tsv(df, folder)
    with pytest.raises(AnalysisException):
        write_tsv(df.selectExpr("'b' AS k", "2 AS v"), folder)
    assert [r[0] for r in spark.read.text(folder).collect()] == ["a\t1"]
    write_tsv(df.selectExpr("'b' AS k", "2 AS v"), folder, replace=True)
    assert [r[0] for r in spark.read.text(folder).collect()] == ["b\t2"]
