"""The monitors on a scripted topic, one file per micro-batch.

The requests are made up for the tests. Groups: A = (15:18, 404),
B = (15:18, 500), C = (15:20, 404), D = (16:00, 404).
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators.parse import parse_topic_messages
from accesslens.sources.stores import Store, scratch_path
from accesslens.sources.topic import TOPIC_SCHEMA, TopicSource
from accesslens.streaming import monitors as M
from accesslens.streaming.sinks import STATUS_ALERTS, SnapshotSink, UpsertSink, read_snapshots, read_upserted


def line(ts: dt.datetime, status: int, url: str = "/x") -> bytes:
    stamp = ts.strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
    return f'10.0.0.1 - - [{stamp}] "GET {url} HTTP/1.1" {status} 10\n'.encode()


def t(h, m, s):
    return dt.datetime(2025, 2, 2, h, m, s)


BATCHES = [
    [(t(15, 18, 10), 404)] * 6 + [(t(15, 18, 20), 500)] * 5 + [(t(15, 18, 30), 200)] * 9,
    [(t(15, 19, 59), 500)] + [(t(15, 20, 0), 404)] * 6,
    [(t(16, 0, 0), 404)],
    [(t(16, 0, 1), 404)] * 5,
    [(t(15, 18, 40), 404)],
]

A_ = (404, t(15, 18, 0))
B_ = (500, t(15, 18, 0))
C_ = (404, t(15, 20, 0))
D_ = (404, t(16, 0, 0))


class ScriptedTopic:
    def __init__(self, spark):
        self.spark = spark
        self.folder = scratch_path(spark, "scripted-topic")
        self.offset = 0

    def add(self, batch):
        rows = []
        for ts, status in batch:
            rows.append((0, self.offset, ts, None, line(ts, status), "t"))
            self.offset += 1
        self.spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
        time.sleep(0.05)

    @property
    def source(self):
        return TopicSource(fmt="parquet", path=self.folder, options={"maxFilesPerTrigger": "1"})


def snapshots_by_batch(spark, target):
    rows = read_snapshots(spark, target, STATUS_ALERTS).collect()
    history = {}
    for r in rows:
        history.setdefault(r.batch_id, {})[(r.status, r.start_time)] = r["count"]
    return [history[b] for b in sorted(history)]


def run_monitor(spark, topic, **kwargs):
    target = Store(path=scratch_path(spark, "alerts"))
    checkpoint = scratch_path(spark, "checkpoint")
    query = M.error_burst_monitor(spark, topic.source, target, checkpoint, M.AVAILABLE_NOW, **kwargs)
    M.run_until_drained(query)
    return target, checkpoint


@pytest.fixture
def scripted(spark):
    topic = ScriptedTopic(spark)
    for batch in BATCHES:
        topic.add(batch)
    return topic


def test_complete_mode_restores_every_alert_each_trigger(spark, scripted):
    target, _ = run_monitor(spark, scripted)
    assert snapshots_by_batch(spark, target) == [
        {A_: 6},
        {A_: 6, B_: 6, C_: 6},
        {A_: 6, B_: 6, C_: 6},
        {A_: 6, B_: 6, C_: 6, D_: 6},
        {A_: 7, B_: 6, C_: 6, D_: 6},
    ]


def test_last_snapshot_equals_batch_answer(spark, scripted):
    target, _ = run_monitor(spark, scripted)
    last = snapshots_by_batch(spark, target)[-1]
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(scripted.folder)
    batch = {(r.status, r.start_time): r["count"] for r in A.error_bursts(parse_topic_messages(topic)).collect()}
    assert last == batch


def test_update_mode_emits_changed_groups(spark, scripted):
    target, _ = run_monitor(spark, scripted, output_mode="update")
    assert snapshots_by_batch(spark, target) == [{A_: 6}, {B_: 6, C_: 6}, {D_: 6}, {A_: 7}]


def test_update_mode_with_watermark_ignores_very_late_rows(spark, scripted):
    target, _ = run_monitor(spark, scripted, output_mode="update", watermark="10 minutes")
    assert snapshots_by_batch(spark, target) == [{A_: 6}, {B_: 6, C_: 6}, {D_: 6}]


def test_append_mode_stores_each_alert_once_after_its_window_closes(spark, scripted):
    target, _ = run_monitor(spark, scripted, output_mode="append", watermark="10 minutes")
    assert snapshots_by_batch(spark, target) == [{A_: 6, B_: 6, C_: 6}]


def test_restart_keeps_offsets_and_counts(spark):
    topic = ScriptedTopic(spark)
    topic.add(BATCHES[0])
    target = Store(path=scratch_path(spark, "alerts"))
    checkpoint = scratch_path(spark, "checkpoint")

    def run():
        M.run_until_drained(M.error_burst_monitor(spark, topic.source, target, checkpoint, M.AVAILABLE_NOW))

    run()
    topic.add(BATCHES[1])
    run()
    history = read_snapshots(spark, target)
    assert sorted(r.batch_id for r in history.select("batch_id").distinct().collect()) == [0, 1]
    assert snapshots_by_batch(spark, target)[-1] == {A_: 6, B_: 6, C_: 6}
    before = history.count()
    run()
    assert read_snapshots(spark, target).count() == before


def test_dedupe_counts_a_retried_message_once(spark):
    topic = ScriptedTopic(spark)
    topic.add([(t(15, 18, 10 + i), 404) for i in range(5)])
    folder_rows = spark.read.schema(TOPIC_SCHEMA).parquet(topic.folder).where(F.col("offset") == 0)
    retry = folder_rows.withColumn("offset", F.lit(99).cast("long"))
    retry.coalesce(1).write.mode("append").parquet(topic.folder)
    topic.add([(t(15, 18, 15), 404)])
    plain, _ = run_monitor(spark, topic)
    deduped, _ = run_monitor(spark, topic, dedupe_retries=True)
    assert snapshots_by_batch(spark, plain)[-1] == {A_: 7}
    assert snapshots_by_batch(spark, deduped)[-1] == {A_: 6}


def test_snapshot_sink_replaces_a_retried_batch(spark):
    target = Store(path=scratch_path(spark, "snapshots"))
    sink = SnapshotSink(target, ["status", "start_time"])
    df = spark.createDataFrame([(404, 6, t(15, 18, 0), t(15, 20, 0))], "status int, count bigint, start_time timestamp, end_time timestamp")
    sink(df, 3)
    sink(df, 3)
    assert read_snapshots(spark, target).count() == 1


def test_upsert_sink_skips_a_committed_batch_id(spark):
    target = Store(path=scratch_path(spark, "keyed"))
    sink = UpsertSink(spark, target, ["status", "start_time"])
    schema = "status int, count bigint, start_time timestamp, end_time timestamp"
    first = spark.createDataFrame([(404, 6, t(15, 18, 0), t(15, 20, 0))], schema)
    changed = spark.createDataFrame([(404, 9, t(15, 18, 0), t(15, 20, 0)), (500, 7, t(15, 18, 0), t(15, 20, 0))], schema)
    sink(first, 0)
    sink(changed, 0)
    assert [(r.status, r["count"]) for r in read_upserted(spark, target).collect()] == [(404, 6)]
    sink(changed, 1)
    assert sorted((r.status, r["count"]) for r in read_upserted(spark, target).collect()) == [(404, 9), (500, 7)]


def test_live_sessions_close_after_the_gap_and_watermark(spark):
    folder = scratch_path(spark, "session-topic")
    made_up = [
        ("1.1.1.1", t(10, 0, 0)),
        ("1.1.1.1", t(10, 30, 0)),
        ("1.1.1.1", t(11, 0, 1)),
        ("2.2.2.2", t(13, 0, 0)),
    ]
    rows = [
        (0, i, ts, None, f'{ip} - - [{ts.strftime("%d/%b/%Y:%H:%M:%S")} +0000] "GET /x HTTP/1.1" 200 1\n'.encode(), "t")
        for i, (ip, ts) in enumerate(made_up)
    ]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(folder)
    target = Store(path=scratch_path(spark, "sessions"))
    query = M.client_session_monitor(
        spark, TopicSource(fmt="parquet", path=folder), target, scratch_path(spark, "checkpoint"), trigger=M.AVAILABLE_NOW
    )
    M.run_until_drained(query)
    stored = read_snapshots(spark, target, "ip string, session_start timestamp, session_end timestamp, requests bigint")
    got = sorted((r.ip, r.session_start, r.session_end, r.requests) for r in stored.collect())
    assert got == [("1.1.1.1", t(10, 0, 0), t(10, 30, 0), 2), ("1.1.1.1", t(11, 0, 1), t(11, 0, 1), 1)]


def test_parsed_sink_writes_each_message_once_across_restarts(spark):
    topic = ScriptedTopic(spark)
    topic.add(BATCHES[0])
    path = scratch_path(spark, "parsed")
    checkpoint = scratch_path(spark, "checkpoint")

    def run():
        M.run_until_drained(M.parsed_request_sink(spark, topic.source, path, checkpoint, M.AVAILABLE_NOW))

    run()
    topic.add(BATCHES[1])
    run()
    run()
    stored = spark.read.parquet(path)
    total = len(BATCHES[0]) + len(BATCHES[1])
    assert stored.count() == total
    assert stored.select("offset").distinct().count() == total


def test_monitor_reads_a_folder_of_text_log_files(spark):
    import os

    folder = scratch_path(spark, "text-topic")
    os.makedirs(folder)
    for i, batch in enumerate(BATCHES[:2]):
        with open(os.path.join(folder, f"part-{i}.log"), "wb") as fh:
            fh.write(b"".join(line(ts, status) for ts, status in batch))
    target = Store(path=scratch_path(spark, "alerts"))
    query = M.error_burst_monitor(
        spark, TopicSource(fmt="text", path=folder), target, scratch_path(spark, "checkpoint"), M.AVAILABLE_NOW
    )
    M.run_until_drained(query)
    assert snapshots_by_batch(spark, target)[-1] == {A_: 6, B_: 6, C_: 6}
