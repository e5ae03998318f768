"""Reports on small request tables built in the tests, including odd rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.operators import alerts as A
from accesslens.operators import reports as R
from accesslens.operators import traffic as TR

REQUEST_SCHEMA = (
    "file_name string, line_no bigint, ip string, timestamp timestamp, method string, "
    "url string, protocol string, status int, size int"
)


def at(h, m=0, s=0):
    return dt.datetime(2025, 2, 2, h, m, s)


def requests(spark, rows):
    """rows: (ip, timestamp, url, status) tuples; other fields filled in."""
    full = [
        ("/logs/n1/a.log", i, ip, ts, "GET", url, "HTTP/1.1", status, 100)
        for i, (ip, ts, url, status) in enumerate(rows)
    ]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


PRODUCT_CASES = [
    ("/products/lamp?id=7", "lamp", "7"),
    ("/products/audio/cable?id=10", "audio/cable", "10"),
    ("/products/lamp?id=007", "lamp", "007"),
    ("/products/lamp?id=7&ref=mail", "lamp", "7"),
    ("/products/lamp?ref=x&id=7", "", "7"),
    ("/products/lamp?uid=3&id=7", "", "3"),
    ("/products/lamp?id=abc", "lamp", ""),
    ("/products", "", ""),
    ("/search?q=products", "", ""),
]


def test_product_name_and_id_rules(spark):
    rows = [("1.1.1.1", at(15), url, 200) for url, _, _ in PRODUCT_CASES]
    rows.append(("1.1.1.1", at(15), "/Products/lamp?id=7", 200))
    rows.append(("1.1.1.1", None, "/products/lamp?id=7", None))
    got = {r.url: (r.Name, r.ID, r["count"]) for r in R.product_ranking(requests(spark, rows)).collect()}
    assert "/Products/lamp?id=7" not in got
    for url, name, pid in PRODUCT_CASES:
        expected_count = 2 if url == "/products/lamp?id=7" else 1
        assert got[url] == (name, pid, expected_count)


def test_ranking_order_and_top_n(spark):
    rows = [("1.1.1.1", at(15), "/products/b?id=2", 200)] * 3
    rows += [("1.1.1.1", at(15), "/products/a?id=1", 200)] * 3
    rows += [("1.1.1.1", at(15), "/products/c?id=3", 200)] * 5
    rows += [("1.1.1.1", at(15), "/products/d?id=4", 200)]
    df = requests(spark, rows)
    ordered = [r.url for r in R.product_ranking(df).collect()]
    assert ordered == ["/products/c?id=3", "/products/a?id=1", "/products/b?id=2", "/products/d?id=4"]
    top = R.top_products(df, n=2).collect()
    assert [(r["rank"], r.url) for r in top] == [(1, "/products/c?id=3"), (2, "/products/a?id=1")]
    totals = {(r.Name, r.ID): (r["count"], r.urls) for r in R.product_totals(df).collect()}
    assert totals[("c", "3")] == (5, 1)


def test_status_matrix_edge_cases(spark):
    rows = [
        ("1", at(15, 1), "/a", 200),
        ("1", at(15, 2), "/a", 404),
        ("1", at(16, 5), "/a", 404),
        ("1", at(16, 6), "/a", None),
        ("1", None, "/a", 418),
    ]
    df = requests(spark, rows)
    matrix = R.status_matrix(df)
    assert matrix.columns == ["start_time", "end_time", "status_null", "status_200", "status_404", "status_418"]
    got = [r.asDict() for r in matrix.collect()]
    assert [r["start_time"] for r in got] == [at(15), at(16)]
    assert got[0]["status_200"] == 1 and got[1]["status_200"] is None
    assert got[1]["status_null"] == 1 and got[0]["status_null"] is None
    assert got[0]["status_418"] is None and got[1]["status_418"] is None

    only_200 = R.status_matrix(df, statuses=[200]).collect()
    assert [(r.start_time, r.status_200) for r in only_200] == [(at(15), 1), (at(16), None)]

    empty = R.status_matrix(df.limit(0))
    assert empty.columns == ["start_time", "end_time"] and empty.count() == 0


def test_error_bursts_are_strict_and_per_status(spark):
    rows = [("1", at(15, 18, 10), "/x", 404)] * 6
    rows += [("1", at(15, 18, 20), "/x", 500)] * 5
    rows += [("1", at(15, 18, 30), "/x", 200)] * 9
    rows += [("1", None, "/x", 404)] * 9
    rows += [("1", at(15, 19, 59), "/x", 403)] * 9
    got = [(r.status, r["count"], r.start_time) for r in A.error_bursts(requests(spark, rows)).collect()]
    assert got == [(404, 6, at(15, 18))]


def test_sliding_windows_count_each_request_twice(spark):
    rows = [("1", at(15, 19, 30), "/x", 500)] * 6
    got = sorted((r.start_time, r["count"]) for r in A.error_bursts(requests(spark, rows), slide="1 minute").collect())
    assert got == [(at(15, 18), 6), (at(15, 19), 6)]


def test_hot_urls_watch_every_url_including_empty(spark):
    rows = [("1", at(15, 0, s), "", None) for s in range(21)]
    rows += [("1", at(15, 0, s), "/y", 200) for s in range(20)]
    got = [(r.url, r["count"]) for r in A.hot_urls(requests(spark, rows)).collect()]
    assert got == [("", 21)]


def test_threshold_sweep_fills_every_threshold(spark):
    rows = [("1", at(15, 0, s), "/z", 404) for s in range(7)]
    got = {r.threshold: (r.error_alerts, r.url_alerts) for r in A.threshold_sweep(requests(spark, rows), 1, 10).collect()}
    assert sorted(got) == list(range(1, 11))
    assert got[6] == (1, 1) and got[7] == (0, 0) and got[10] == (0, 0)


def test_burst_episodes_merge_adjacent_windows(spark):
    rows = []
    for minute in (0, 2, 4, 10):
        rows += [("1", at(15, minute, 5), "/x", 500)] * 6
    episodes = A.burst_episodes(A.error_bursts(requests(spark, rows))).orderBy("start_time").collect()
    assert [(e.start_time, e.end_time, e.windows, e.requests) for e in episodes] == [
        (at(15, 0), at(15, 6), 3, 18),
        (at(15, 10), at(15, 12), 1, 6),
    ]


def test_client_bursts(spark):
    rows = [("9.9.9.9", at(15, 1, s), f"/login{s % 2}", 401) for s in range(11)]
    rows += [("", at(15, 1, s), "/login", 401) for s in range(20)]
    rows += [("8.8.8.8", at(15, 1, s), "/login", 403) for s in range(10)]
    got = [(r.ip, r.start_time, r["count"], r.urls) for r in A.auth_failure_bursts(requests(spark, rows)).collect()]
    assert got == [("9.9.9.9", at(15, 0), 11, 2)]
    crawl = [("7.7.7.7", at(15, 2, s % 60), "/", 200) for s in range(61)]
    got = [(r.ip, r["count"]) for r in A.crawler_minutes(requests(spark, crawl)).collect()]
    assert got == [("7.7.7.7", 61)]


def test_traffic_reports(spark):
    rows = [
        ("1", at(15, 0, 1), "/a", 404),
        ("1", at(15, 0, 2), "/a", 503),
        ("2", at(15, 0, 3), "/b", None),
        ("", at(15, 1, 3), "/b", 200),
        ("3", None, "/c", 500),
    ]
    df = requests(spark, rows)
    per_minute = {r.start_time: (r.requests, r.client_errors, r.server_errors) for r in TR.requests_per_minute(df).collect()}
    assert per_minute == {at(15, 0): (3, 1, 1), at(15, 1): (1, 0, 0)}
    hourly = TR.hourly_unique_clients(df).collect()
    assert [(r.requests, r.clients) for r in hourly] == [(4, 2)]
    rates = {r.url: (r.requests, r.server_errors) for r in TR.error_rate_by_url(df).collect()}
    assert rates == {"/a": (2, 1), "/b": (1, 0), "/c": (1, 1)}
    top = TR.top_clients(df, n=2).collect()
    assert [(r["rank"], r.ip, r["count"]) for r in top] == [(1, "1", 2), (2, "", 1)]


@pytest.mark.parametrize("marker", ["products", "shop.items"])
def test_product_marker_is_literal(spark, marker):
    rows = [("1", at(15), f"/{marker}/x?id=1", 200), ("1", at(15), "/shopXitems/x?id=1", 200)]
    got = [(r.url, r.Name) for r in R.product_ranking(requests(spark, rows), marker=marker).collect()]
    assert got == [(f"/{marker}/x?id=1", "x")]


def test_path_counts_leave_out_only_unreadable_requests(spark):
    rows = [("1", at(15), "", 200), ("1", at(15), "?q=1", 200), ("1", at(15), "/a?x", 200), ("1", at(15), "/a", 200)]
    got = sorted((r.path, r["count"]) for r in R.path_counts(requests(spark, rows)).collect())
    assert got == [("", 1), ("/a", 2)]
