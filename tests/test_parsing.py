"""Line parsing on edge cases: every change to a base line and the fields it affects.

All lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.operators.parse import decode_topic_payload, parse_access_log, parse_topic_messages

BASE = '10.0.0.1 - - [02/Feb/2025:16:18:30 +0100] "GET /a HTTP/1.1" 200 512'
BASE_FIELDS = {
    "ip": "10.0.0.1",
    "timestamp": dt.datetime(2025, 2, 2, 15, 18, 30),
    "method": "GET",
    "url": "/a",
    "protocol": "HTTP/1.1",
    "status": 200,
    "size": 512,
}

CASES = [
    ("trailing carriage return", BASE + "\r", {}),
    ("combined format", BASE + ' "-" "curl/8"', {}),
    ("size dash", BASE[:-3] + "-", {"size": None}),
    ("size above 32 bits", BASE[:-3] + "3000000000", {"size": None}),
    ("size with a decimal point", BASE[:-3] + "12.7", {"size": None}),
    ("cut after the request", BASE[: BASE.index('" 200') + 1], {"status": None, "size": None}),
    (
        "space inside the url",
        '10.0.0.1 - - [02/Feb/2025:16:18:30 +0100] "GET /a b HTTP/1.1" 404 9',
        {"url": "/a b", "status": None, "size": 404},
    ),
    (
        "request dash",
        '10.0.0.1 - - [02/Feb/2025:16:18:30 +0100] "-" 200 512',
        {"method": "", "url": "", "protocol": "", "status": None, "size": None},
    ),
    ("protocol HTTP/2", BASE.replace("HTTP/1.1", "HTTP/2"), {"protocol": ""}),
    ("protocol HTTP/2.0", BASE.replace("HTTP/1.1", "HTTP/2.0"), {"protocol": "HTTP/2.0"}),
    (
        "no utc offset",
        BASE.replace(" +0100]", "]"),
        {"timestamp": None, "status": 512, "size": None},
    ),
    ("foreign month", BASE.replace("Feb", "Fev"), {"timestamp": None}),
    ("one-digit day", BASE.replace("[02/", "[2/"), {"timestamp": None}),
    ("offset with a colon", BASE.replace("+0100", "+01:00"), {"timestamp": None}),
    ("impossible date", BASE.replace("02/Feb", "30/Feb"), {"timestamp": None}),
    ("negative offset", BASE.replace("+0100", "-0500"), {"timestamp": dt.datetime(2025, 2, 2, 21, 18, 30)}),
    ("leading space", " " + BASE, {"ip": "", "status": None, "size": 200}),
    ("lower-case method", BASE.replace("GET", "get"), {"method": "get"}),
    ("non-ascii url", BASE.replace("/a", "/théière?id=1"), {"url": "/théière?id=1"}),
]

JUNK = {
    "garbage": {"ip": "garbage", "timestamp": None, "method": "", "url": "", "protocol": "", "status": None, "size": None},
    "": {"ip": "", "timestamp": None, "method": "", "url": "", "protocol": "", "status": None, "size": None},
}


def _parse_one(spark, line):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, value string")
    row = parse_access_log(df).collect()
    assert len(row) == 1
    return row[0].asDict()


@pytest.mark.parametrize("label,line,changes", CASES, ids=[c[0] for c in CASES])
def test_edge_case_line(spark, label, line, changes):
    expected = {**BASE_FIELDS, **changes}
    got = _parse_one(spark, line)
    assert {k: got[k] for k in expected} == expected


@pytest.mark.parametrize("line", list(JUNK), ids=["garbage", "empty"])
def test_junk_lines_keep_a_row(spark, line):
    got = _parse_one(spark, line)
    assert {k: got[k] for k in JUNK[line]} == JUNK[line]


def test_null_payload_gives_all_null_fields(spark):
    got = _parse_one(spark, None)
    assert all(got[k] is None for k in BASE_FIELDS)


def test_parsing_keeps_every_row(spark):
    lines = [(f"f{i % 3}", i, line) for i, (_, line, _) in enumerate(CASES)]
    lines += [("f9", 100, "garbage"), ("f9", 101, ""), ("f9", 101, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    assert parse_access_log(df).count() == len(lines)


def test_topic_values_decode_and_parse_like_lines(spark):
    raw = [
        (0, 0, (BASE + "\n").encode()),
        (0, 1, (BASE + "\r\n").encode()),
        (0, 2, b"\xff\xfegarbage\n"),
        (0, 3, None),
    ]
    df = spark.createDataFrame(
        [(p, o, dt.datetime(2025, 2, 2, 15, 18, 31), None, v, "t") for p, o, v in raw],
        "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string",
    )
    decoded = [r.value for r in decode_topic_payload(df).orderBy("value").collect()]
    assert (BASE + "\n") in decoded and "��garbage\n" in decoded and None in decoded
    rows = {r.offset: r.asDict() for r in parse_topic_messages(df).collect()}
    for offset in (0, 1):
        assert {k: rows[offset][k] for k in BASE_FIELDS} == BASE_FIELDS
    assert rows[2]["ip"] == "��garbage"
    assert all(rows[3][k] is None for k in BASE_FIELDS)
    assert rows[0]["broker_time"] == dt.datetime(2025, 2, 2, 15, 18, 31)


def test_parse_plan_has_no_python_and_prunes_unused_fields(spark):
    df = spark.createDataFrame([("f", 1, BASE)], "file_name string, line_no bigint, value string")
    plan = parse_access_log(df).groupBy("url").count()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "to_timestamp" not in plan
