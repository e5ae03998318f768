"""Operators without a SQL statement of their result, checked against brute force or tolerances."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from accesslens.operators import baseline as B
from accesslens.operators import documents as D
from accesslens.operators import quality as Q
from accesslens.operators import sessions as S
from accesslens.operators import sketches as K
from accesslens.operators import topic as T
from accesslens.operators.alerts import url_window_counts
from accesslens.operators.ordered import latest_before
from accesslens.plans import batch, tables


def test_latest_before_matches_brute_force_across_blocks(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b"):
        for pos in range(1, 400):
            value = None if rng.random() < 0.1 else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rng.randint(0, 5000))
            rows.append((key, pos, value))
    df = spark.createDataFrame(rows, "k string, pos bigint, ts timestamp")
    got = {(r.k, r.pos): r.ahead for r in latest_before(df, ["k"], "pos", "ts", block_size=37).collect()}
    for key in ("a", "b"):
        seen = None
        for _, pos, value in sorted(r for r in rows if r[0] == key):
            assert got[(key, pos)] == seen
            if value is not None:
                seen = value if seen is None else max(seen, value)


def test_sessions_do_not_depend_on_chunking(spark, sf001):
    requests = tables.requests(spark, sf001)
    hourly = S.client_sessions(requests, chunk_seconds=3600)
    fine = S.client_sessions(requests, chunk_seconds=1801)
    assert hourly.exceptAll(fine).count() == 0 and fine.exceptAll(hourly).count() == 0
    assert hourly.count() > 0


def test_sessions_split_on_gaps_longer_than_the_gap(spark):
    base = dt.datetime(2025, 1, 1)
    times = [0, 60, 60, 1860, 3661, 3661 + 1801, 100000]
    rows = [("1.1.1.1", base + dt.timedelta(seconds=s), f"/u{i % 2}") for i, s in enumerate(times)]
    rows.append(("", base, "/x"))
    rows.append(("2.2.2.2", None, "/x"))
    df = spark.createDataFrame(rows, "ip string, timestamp timestamp, url string")
    got = sorted(
        ((r.session_start - base).seconds + (r.session_start - base).days * 86400, r.requests, r.urls)
        for r in S.client_sessions(df, chunk_seconds=2000).collect()
    )
    assert got == [(0, 4, 2), (3661, 1, 1), (3661 + 1801, 1, 1), (100000, 1, 1)]


def test_sessions_match_brute_force_across_many_chunk_edges(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for ip in ("a", "b", "c"):
        for _ in range(rng.randint(20, 80)):
            rows.append((ip, base + dt.timedelta(seconds=rng.randint(0, 600)), f"/u{rng.randint(0, 3)}"))
    df = spark.createDataFrame(rows, "ip string, timestamp timestamp, url string")
    got = sorted(
        (r.ip, r.session_start, r.session_end, r.requests, r.urls)
        for r in S.client_sessions(df, gap_seconds=10, chunk_seconds=11).collect()
    )
    expected = []
    for ip in ("a", "b", "c"):
        mine = sorted((ts, url) for i, ts, url in rows if i == ip)
        session = [mine[0]]
        for ts, url in mine[1:]:
            if (ts - session[-1][0]).total_seconds() > 10:
                expected.append((ip, session[0][0], session[-1][0], len(session), len({u for _, u in session})))
                session = []
            session.append((ts, url))
        expected.append((ip, session[0][0], session[-1][0], len(session), len({u for _, u in session})))
    assert got == sorted(expected)


def test_late_messages_and_watermark_audit_match_brute_force(spark, sf001):
    topic = tables.topic(spark, sf001)
    parsed = batch.parse_topic(spark, sf001).select("partition", "offset", "broker_time", "timestamp").toPandas()
    late = {(r.partition, r.offset): r.delay_seconds for r in T.late_messages(topic).collect()}
    expected_late = {}
    for r in parsed.itertuples():
        if pd.notna(r.timestamp):
            delay = (r.broker_time - r.timestamp).total_seconds()
            if delay > 600:
                expected_late[(r.partition, r.offset)] = delay
    assert late.keys() == expected_late.keys() and len(late) > 0
    assert all(abs(late[k] - expected_late[k]) < 1e-6 for k in late)

    audit = {(r.partition, r.offset): r.behind_seconds for r in T.watermark_late_audit(topic).collect()}
    expected_audit = {}
    for _, group in parsed.sort_values("offset").groupby("partition"):
        ahead = None
        for r in group.itertuples():
            if pd.notna(r.timestamp):
                if ahead is not None and (ahead - r.timestamp).total_seconds() > 600:
                    expected_audit[(r.partition, r.offset)] = int((ahead - r.timestamp).total_seconds())
                ahead = r.timestamp if ahead is None else max(ahead, r.timestamp)
    assert audit == expected_audit and len(audit) > 0


def test_robust_baseline_matches_brute_force(spark, sf001):
    minutes = url_window_counts(tables.requests(spark, sf001))
    got = {r.url: r for r in B.robust_url_baseline(minutes).collect()}
    counts = minutes.select("url", "count").toPandas().groupby("url")["count"].apply(list)
    assert set(got) == set(counts.index)
    for url, values in counts.items():
        kept = np.array(sorted(values), dtype=float)
        rounds = 0
        while True:
            limit = kept.mean() + 3 * kept.std()
            keep = kept[kept <= limit]
            if len(keep) == len(kept):
                break
            kept, rounds = keep, rounds + 1
        row = got[url]
        assert row.kept_minutes == len(kept) and row.dropped_minutes == len(values) - len(kept)
        assert row.rounds == rounds
        assert row.baseline_mean == pytest.approx(kept.mean()) and row.baseline_sd == pytest.approx(kept.std(), abs=1e-9)


def test_busy_minutes_match_brute_force(spark, sf001):
    minutes = url_window_counts(tables.requests(spark, sf001))
    baselines = B.robust_url_baseline(minutes)
    got = {(r.url, r.start_time) for r in B.busy_minutes(minutes, baselines).collect()}
    base = {r.url: (r.baseline_mean, r.baseline_sd) for r in baselines.collect()}
    expected = set()
    for r in minutes.collect():
        mean, sd = base[r.url]
        if r["count"] > mean + 3 * sd and r["count"] > 5:
            expected.add((r.url, r.start_time))
    assert got == expected and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_clients_within_tolerance(spark, scale):
    from shared import scale_dir

    folder = scale_dir(scale)
    requests = tables.requests(spark, folder)
    exact = {r.url: (r.clients, r.requests) for r in batch.distinct_clients_per_url(spark, folder).collect()}
    approx = {r.url: (r.clients, r.requests) for r in K.approx_distinct_clients_per_url(requests).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[u][0] - exact[u][0]) / exact[u][0] for u in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03
    assert all(approx[u][1] == exact[u][1] for u in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_size_quantiles_within_rank_error(spark, scale):
    from shared import scale_dir

    requests = tables.requests(spark, scale_dir(scale))
    got = {r.status: r for r in K.approx_size_quantiles(requests).collect()}
    sizes = requests.where(F.col("status").isNotNull() & F.col("size").isNotNull()).select("status", "size").toPandas()
    for status, group in sizes.groupby("status"):
        values = np.sort(group["size"].to_numpy())
        n = len(values)
        row = got[status]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(values)
            assert np.searchsorted(values, v, "left") <= (q + 0.01) * n
            assert np.searchsorted(values, v, "right") >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_heavy_urls_meet_share_bounds(spark, scale):
    from shared import scale_dir

    requests = tables.requests(spark, scale_dir(scale))
    counts = requests.groupBy("url").count().toPandas().set_index("url")["count"]
    n = counts.sum()
    got = {r.url: r for r in K.approx_heavy_urls(requests).collect()}
    for url, c in counts.items():
        if c > 0.01 * n:
            assert url in got and abs(got[url]["count"] - c) <= 0.001 * n
        if c <= 0.005 * n:
            assert url not in got
    assert all(abs(r.share - r["count"] / n) < 1e-12 for r in got.values())


def test_document_import_handles_wrappers_and_bad_documents(spark):
    # Documents made up for the test, including cut-off and incomplete ones.
    docs = [
        ("6a03f4cd00000000010bb06a", "product_ranking", '{"_id": {"$oid": "x"}, "Name": "kettle", "ID": "3", "count": {"$numberLong": "116"}}'),
        ("6a03f4cd00000000010bb06b", "product_ranking", '{"Name": "kettle", "ID": "3", "count": 116}'),
        ("6a03f4ce00000000010bb06c", "product_ranking", '{"Name": "lamp", "ID": "1", "count": {"$numberLong": "5"'),
        ("6a03f4ce00000000010bb06d", "product_ranking", '{"Name": "lamp", "count": 4}'),
        ("6a03f4cf00000000010bb06e", "status_matrix", '{"_id": {"$oid": "y"}, "200": {"$numberLong": "10"}, "null": 2, "window": {"start": {"$date": "2026-05-12T07:00:00.000Z"}, "end": {"$date": {"$numberLong": "1778572800000"}}}}'),
        ("6a03f4cf00000000010bb06f", "status_matrix", '{"404": 1, "window": {"start": {"$date": "2026-05-12T07:00:00Z"}}}'),
    ]
    df = spark.createDataFrame(docs, "_id string, collection string, doc string")
    products = {r._id[-2:]: (r.Name, r.ID, r["count"]) for r in D.import_product_docs(df).collect()}
    assert products == {"6a": ("kettle", "3", 116), "6b": ("kettle", "3", 116), "6d": ("lamp", None, 4)}
    created = D.import_product_docs(df).where(F.col("_id").endswith("6a")).first().created_at
    assert created == dt.datetime.fromtimestamp(0x6A03F4CD, dt.timezone.utc).replace(tzinfo=None)
    cells = sorted(
        ((r._id[-2:], r.status, r["count"], r.start_time, r.end_time) for r in D.import_status_matrix(df).collect()),
        key=lambda c: (c[0], c[1] is not None, c[1] or 0),
    )
    assert cells[:2] == [
        ("6e", None, 2, dt.datetime(2026, 5, 12, 7), dt.datetime(2026, 5, 12, 8)),
        ("6e", 200, 10, dt.datetime(2026, 5, 12, 7), dt.datetime(2026, 5, 12, 8)),
    ]
    bad = {r._id[-2:]: r.reason for r in D.bad_documents(df).collect()}
    assert bad == {"6c": "invalid_json", "6d": "missing_field", "6f": "missing_field"}
    dedupe = {(r.Name, r.ID, r["count"]): (r.first_id[-2:], r.copies) for r in D.product_doc_dedupe(D.import_product_docs(df)).collect()}
    assert dedupe[("kettle", "3", 116)] == ("6a", 2)


def test_exported_documents_read_back_to_the_same_values(spark, sf001):
    import json

    exported = batch.export_documents(spark, sf001).collect()
    bursts = {(r.status, r.start_time): r for r in batch.error_bursts(spark, sf001).collect()}
    assert len(exported) == len(bursts) > 0
    for r in exported:
        doc = json.loads(r.doc)
        burst = bursts[(r.status, r.start_time)]
        assert doc["status"] == burst.status
        assert doc["count"] == {"$numberLong": str(burst["count"])}
        assert doc["start_time"] == {"$date": burst.start_time.strftime("%Y-%m-%dT%H:%M:%S.000Z")}
        assert doc["end_time"] == {"$date": burst.end_time.strftime("%Y-%m-%dT%H:%M:%S.000Z")}


def test_alert_snapshot_reductions(spark):
    def oid(seconds, n):
        return f"{seconds:08x}{n:016x}"

    start = dt.datetime(2026, 5, 12, 7, 0)
    end = dt.datetime(2026, 5, 12, 7, 2)
    base = 1778569200
    rows = [
        (oid(base + 60, 1), "error_bursts", 404, None, 6, start, end),
        (oid(base + 180, 2), "error_bursts", 404, None, 9, start, end),
        (oid(base + 180, 3), "error_bursts", 404, None, 9, start, end),
        (oid(base + 300, 4), "error_bursts", 404, None, 2, start, end),
        (oid(base + 60, 5), "hot_urls", None, "/x", 30, start, end),
    ]
    df = spark.createDataFrame(
        rows, "_id string, collection string, status int, url string, count bigint, start_time timestamp, end_time timestamp"
    )
    from accesslens.operators import snapshots as N

    latest = {r.collection: (r["count"], r.snapshots) for r in N.latest_alert_snapshots(df).collect()}
    assert latest == {"error_bursts": (2, 4), "hot_urls": (30, 1)}
    first = {r.collection: (r.first_count, r.delay_seconds) for r in N.alert_first_seen(df).collect()}
    assert first == {"error_bursts": (6, 60), "hot_urls": (30, 60)}
    gaps = [(r.previous_count, r["count"]) for r in N.monitor_restart_gaps(df).collect()]
    assert gaps == [(9, 2)]
    dups = [(r.kept_id, r.extra) for r in N.snapshot_retry_duplicates(df).collect()]
    assert dups == [(oid(base + 180, 2), 1)]
    assert N.remove_retry_duplicates(df).count() == 4


def test_quarantine_parses_each_line_once(spark):
    """Made-up lines, some damaged, without text or without a number, and one that comes twice."""
    good = '10.0.0.1 - - [02/Feb/2025:16:18:30 +0100] "GET /a HTTP/1.1" 200 512'
    rows = [("f", 1, good), ("f", 1, good), ("f", None, good), ("f", 2, None), (None, 3, ""), ("f", 4, good.replace("02/Feb", "30/Feb")), ("f", 5, good.replace("GET ", "")), ("f", 6, good.replace("200", "-"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    apart, once = Q.split_quarantine(lines), Q.split_quarantine(lines, parse_once=True)
    for a, b in zip(apart, once):
        assert a.columns == b.columns and sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
        assert "regexp_extract" not in b._jdf.queryExecution().executedPlan().toString()
    reasons = {r.line_no: (r.value, r.reason) for r in once[1].collect()}
    assert reasons == {2: (None, "no_time"), 3: ("", "no_time"), 4: (rows[5][2], "no_time"), 5: (rows[6][2], "no_request"), 6: (rows[7][2], "no_status")}
    assert once[0].count() == 3
