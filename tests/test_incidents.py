"""Incidents, matches and storage delays against plain versions over the batch alerts."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators import snapshots as N
from accesslens.operators.parse import parse_topic_messages
from accesslens.plans import batch, replays, tables
from accesslens.sources.topic import TopicSource
from accesslens.sources.stores import scratch_path
from accesslens.sources.versions import VersionedStore
from accesslens.streaming import monitors as M
from accesslens.streaming.incident_board import incident_monitor
from shared import as_rows

MINUTE = timedelta(minutes=1)


def plain_incidents(alerts: list[tuple], latest) -> list[tuple]:
    """From (collection, status, url, start, end, count)."""
    found, subjects = [], defaultdict(list)
    for *subject, start, end, count in alerts:
        subjects[tuple(subject)].append((start, end, count))
    for subject, rows in subjects.items():
        groups = []
        for row in sorted(rows):
            if groups and row[0] - groups[-1][-1][1] <= 10 * MINUTE:
                groups[-1].append(row)
            else:
                groups.append([row])
        for g in groups:
            counts = [n for _, _, n in g]
            state = "closed" if latest - g[-1][1] > 10 * MINUTE else "open"
            found.append((*subject, g[0][0], g[-1][1], len(g), sum(counts), max(counts), state))
    return found


def plain_matches(bursts: list[tuple], hot: list[tuple]) -> list[tuple]:
    found = []
    for status, errors, start, end in bursts:
        near = defaultdict(list)
        for url, count, minute, _ in hot:
            if start - 5 * MINUTE <= minute < end:
                near[url].append((minute, count))
        found += [(status, start, end, errors, url, len(m), min(m)[0], max(n for _, n in m)) for url, m in near.items()]
    return found


def batch_alerts(requests) -> tuple[list, list, list]:
    bursts, hot = ([tuple(r) for r in f(requests).collect()] for f in (A.error_bursts, A.hot_urls))
    every = [("error_bursts", s, None, start, end, n) for s, n, start, end in bursts] + [("hot_urls", None, u, start, end, n) for u, n, start, end in hot]
    return bursts, hot, every


def test_live_board_equals_the_stored_log(spark, sf001):
    requests = parse_topic_messages(tables.topic(spark, sf001))
    bursts, hot, every = batch_alerts(requests)
    latest = requests.agg(F.max("timestamp")).first()[0]
    board = VersionedStore(spark, replays.replay(spark, sf001, "board", replays._board, idle_runs=1).path)
    incidents, matches = board.read("incidents"), board.read("matches")
    assert as_rows(incidents.collect()) == as_rows(plain_incidents(every, latest)) and every
    assert as_rows(matches.collect()) == as_rows(plain_matches(bursts, hot)) and bursts


def test_a_late_message_joins_two_incidents(spark):
    """Made-up errors: bursts at 10:00 and 10:20, and later one of 10:10 that closes the gap."""
    folder, store, checkpoint = (scratch_path(spark, f"late-{n}") for n in ("topic", "store", "checkpoint"))

    def send(first: int, *minutes: int) -> list[tuple]:
        lines = [f'1.1.1.1 - - [02/Feb/2025:10:{m:02}:00 +0000] "GET /x HTTP/1.1" 500 5\n' for m in minutes for _ in range(6)]
        schema = "partition int, offset long, timestamp timestamp, key binary, value binary, topic string"
        rows = [(0, first + i, None, None, line.encode(), "t") for i, line in enumerate(lines)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        M.run_until_drained(incident_monitor(spark, TopicSource(fmt="parquet", path=folder), store, checkpoint, M.AVAILABLE_NOW))
        rows = VersionedStore(spark, store).read("incidents").orderBy("start_time").collect()
        return [(r.start_time.minute, r.end_time.minute, r.alerts, r.requests, r.state) for r in rows]

    assert send(0, 0) == [(0, 2, 1, 6, "open")]
    assert send(100, 20) == [(0, 2, 1, 6, "closed"), (20, 22, 1, 6, "open")]
    assert send(200, 10) == [(0, 22, 3, 18, "open")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_storage_delay_equals_sorted_messages(spark, folder_of, scale):
    folder = folder_of(scale)
    groups, written = defaultdict(list), {}
    for r in parse_topic_messages(tables.topic(spark, folder)).where("timestamp is not null").collect():
        minute = r.timestamp.replace(second=0, microsecond=0)
        groups["hot_urls", None, r.url, minute].append(r.broker_time)
        if r.status in (404, 500):
            groups["error_bursts", r.status, None, minute - timedelta(minutes=minute.minute % 2)].append(r.broker_time)
    for r in N.with_write_time(tables.table(spark, folder, tables.ALERT_DOCS)).collect():
        key = r.collection, r.status, r.url, r.start_time
        written[key] = min(r.written, written.get(key, r.written))
    expected = []
    for key, times in groups.items():
        nth = 5 if key[0] == "error_bursts" else 20
        if len(times) > nth:
            raised, at = sorted(times)[nth], written.get(key)
            expected.append((*key, raised, at, at and (at - raised).total_seconds()))
    assert as_rows(batch.alert_storage_delay(spark, folder).collect()) == as_rows(expected)


def test_only_the_earliest_messages_of_an_alert_are_shuffled(spark, sf001):
    plan = batch.alert_storage_delay(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_topic_history_has_every_message(spark, sf001):
    got = batch.topic_history_dump(spark, sf001).collect()
    expected = [(r.partition, r.offset, r.timestamp, r.value and r.value.decode("utf-8", "replace")) for r in tables.topic(spark, sf001).collect()]
    assert len(got) == len(expected)
    valid = {(p, o): (t, line) for p, o, t, line in expected}
    for r in got:
        time, line = valid[r.partition, r.offset]
        assert (r.timestamp, r.line) == (time, line)
