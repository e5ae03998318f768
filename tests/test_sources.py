"""Sources and stores: text scans, topic backfill, appends, upserts and the request store.

The log lines and report rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from accesslens.operators.parse import parse_access_log
from accesslens.sources.logs import read_text_lines, write_text_logs
from accesslens.sources.stores import (
    Store,
    add_requests,
    read_keyed_table,
    read_report,
    read_request_store,
    scratch_path,
    upsert_by_key,
    write_report,
    write_request_store,
)
from accesslens.sources import topic
from accesslens.sources.topic import TopicSource, publish_lines, read_topic_history

LINES = "file_name string, line_no bigint, value string"


def test_text_scan_numbers_lines_per_file_and_keeps_carriage_returns(spark):
    folder = scratch_path(spark, "text-logs")
    os.makedirs(folder)
    first = ["a1\r", " leading space", "", "a4"]
    second = [f"b{i}" for i in range(1, 2001)]
    with open(os.path.join(folder, "one.log"), "w", newline="") as fh:
        fh.write("\n".join(first) + "\n")
    with open(os.path.join(folder, "two.log"), "w", newline="") as fh:
        fh.write("\n".join(second) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.value
    assert by_file["one.log"] == {i + 1: v for i, v in enumerate(first)}
    assert by_file["two.log"] == {i + 1: v for i, v in enumerate(second)}


def test_line_table_round_trips_through_text_files(spark):
    rows = [("/w/n1/a.log", i, f"line {i}") for i in range(1, 50)] + [("/w/n2/b.log", 1, "x\r")]
    lines = spark.createDataFrame(rows, LINES)
    folder = scratch_path(spark, "text-out")
    write_text_logs(lines, folder)
    back = read_text_lines(spark, folder)
    assert sorted((r.line_no, r.value) for r in back.collect()) == sorted((r[1], r[2]) for r in rows)


def test_backfill_publishes_each_line_once_in_file_order(spark):
    rows = [("/w/n1/a.log", i, f"a{i}") for i in range(1, 30)]
    rows += [("/w/n2/b.log", i, f"b{i}") for i in range(1, 20)]
    rows += [("/w/n2/b.log", 5, "b5")]
    target = TopicSource(fmt="parquet", topic="log", path=scratch_path(spark, "topic"))
    publish_lines(spark.createDataFrame(rows, LINES), target, partitions=3)
    messages = read_topic_history(spark, target).collect()
    assert len(messages) == len(rows)
    assert all(m.key is None and bytes(m.value).endswith(b"\n") for m in messages)
    per_partition = {}
    for m in sorted(messages, key=lambda m: (m.partition, m.offset)):
        per_partition.setdefault(m.partition, []).append(bytes(m.value).decode().strip())
    for values in per_partition.values():
        a = [v for v in values if v.startswith("a")]
        if a:
            assert a == [f"a{i}" for i in range(1, 30)]
    offsets = {}
    for m in messages:
        offsets.setdefault(m.partition, []).append(m.offset)
    for offs in offsets.values():
        assert sorted(offs) == list(range(len(offs)))


def test_one_large_file_is_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(topic, "BLOCK_LINES", 10)
    lines = spark.range(1, 96).select(F.lit("a").alias("file_name"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("value"))
    target = TopicSource(fmt="parquet", path=scratch_path(spark, "topic"))
    publish_lines(lines.repartition(7), target)
    sent = read_topic_history(spark, target).orderBy("offset").select("offset", F.col("value").cast("string").alias("line")).collect()
    assert [(r.offset, r.line) for r in sent] == [(i, f"{i + 1}\n") for i in range(95)]


def test_loads_add_only_lines_that_the_request_store_lacks(spark):
    stamp = "1.2.3.4 - - [02/Feb/2025:15:%02d:00 +0000] \"GET /a HTTP/1.1\" 200 5"
    rows = [("a", 1, stamp % 1), ("a", 2, "no time here"), ("b", 1, stamp % 1), ("a", 3, stamp % 2), ("b", 2, "no time here")]
    path = scratch_path(spark, "lasting-requests")
    for load in ([0, 1, 0], [1, 2, 3], [4], [0, 1, 0], []):
        add_requests(parse_access_log(spark.createDataFrame([rows[i] for i in load], LINES)), path)
        if load == [0, 1, 0]:
            files = set(spark.read.parquet(path).inputFiles())
    stored = read_request_store(spark, path)
    assert sorted((r.file_name, r.line_no, r.hour) for r in stored.collect()) == [
        ("a", 1, 15), ("a", 2, None), ("a", 3, 15), ("b", 1, 15), ("b", 2, None)
    ]
    assert files <= set(stored.inputFiles())  # what is stored is never written again


def test_append_twice_stores_every_row_twice(spark):
    target = Store(path=scratch_path(spark, "report"))
    report = spark.createDataFrame([("lamp", "1", 3), ("", "", 1)], "Name string, ID string, count bigint")
    write_report(report, target)
    write_report(report, target)
    assert sorted(tuple(r) for r in read_report(spark, target).collect()) == sorted(
        [("lamp", "1", 3), ("lamp", "1", 3), ("", "", 1), ("", "", 1)]
    )


def test_upsert_replaces_on_key_and_reruns_add_nothing(spark):
    target = Store(path=scratch_path(spark, "keyed"))
    schema = "url string, Name string, ID string, count bigint"
    first = spark.createDataFrame([("/p/a?id=1", "a", "1", 3), ("/p/b?id=2", "b", "2", 5)], schema)
    upsert_by_key(spark, first, target, ["url"])
    upsert_by_key(spark, first, target, ["url"])
    assert read_keyed_table(spark, target).count() == 2
    newer = spark.createDataFrame([("/p/a?id=1", "a", "1", 9), ("/p/c?id=3", "c", "3", 1)], schema)
    upsert_by_key(spark, newer, target, ["url"])
    got = {r.url: r["count"] for r in read_keyed_table(spark, target).collect()}
    assert got == {"/p/a?id=1": 9, "/p/b?id=2": 5, "/p/c?id=3": 1}


def test_upsert_treats_null_keys_as_equal(spark):
    target = Store(path=scratch_path(spark, "keyed-null"))
    schema = "start_time timestamp, status int, count bigint"
    hour = dt.datetime(2025, 2, 2, 15)
    upsert_by_key(spark, spark.createDataFrame([(hour, None, 1), (hour, 200, 5)], schema), target, ["start_time", "status"])
    upsert_by_key(spark, spark.createDataFrame([(hour, None, 3)], schema), target, ["start_time", "status"])
    got = sorted((r.status is None, r["count"]) for r in read_keyed_table(spark, target).collect())
    assert got == [(False, 5), (True, 3)]


def test_request_store_partitions_by_utc_hour_and_overwrites_only_written_hours(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, '1.1.1.1 - - [02/Feb/2025:23:59:59 -0500] "GET /a HTTP/1.1" 200 5'),
            ("f", 2, '1.1.1.1 - - [02/Feb/2025:16:00:00 +0100] "GET /b HTTP/1.1" 200 5'),
            ("f", 3, "garbage"),
        ],
        LINES,
    )
    path = scratch_path(spark, "request-store")
    parsed = parse_access_log(lines)
    write_request_store(parsed, path)
    write_request_store(parsed.where(F.col("line_no") == 2), path)
    stored = read_request_store(spark, path)
    got = sorted((r.line_no, r.date, r.hour) for r in stored.collect())
    assert got == [(1, "2025-02-03", 4), (2, "2025-02-02", 15), (3, None, None)]
    pruned = stored.where((F.col("date") == "2025-02-02") & (F.col("hour") == 15))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and pruned.count() == 1
    assert stored.where(F.col("timestamp") == dt.datetime(2025, 2, 2, 15)).count() == 1
