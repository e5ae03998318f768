"""Nothing is lost to limits: slow streams, many statuses, one scan of text logs, repeated loads, safe documents."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators import documents as D
from accesslens.operators import reports as R
from accesslens.operators.parse import parse_access_log, parse_topic_messages
from accesslens.plans import batch, jobs, replays, tables
from accesslens.sources.logs import read_lines, write_text_logs
from accesslens.sources.stores import (
    Store,
    read_report,
    read_request_store,
    scratch_path,
    write_report,
    write_request_store,
)
from accesslens.sources.versions import VersionedStore
from accesslens.streaming import monitors as M

REQUESTS = "timestamp timestamp, status int"


def test_matrix_of_very_many_statuses(spark):
    """Made-up requests with 1,500 different numbers where the status should be."""
    at = dt.datetime(2025, 1, 1, 10, 5)
    rows = [(at, 600 + i) for i in range(1500)] + [(at, 200), (at, 200), (at, None)]
    matrix = R.status_matrix(spark.createDataFrame(rows, REQUESTS))
    assert matrix.columns == ["start_time", "end_time", "status_null", "status_200", "status_other"]
    assert [tuple(r)[2:] for r in matrix.collect()] == [(1, 2, 1500)]


def test_matrix_job_on_an_empty_log(spark):
    folder = scratch_path(spark, "empty")
    spark.createDataFrame([], "file_name string, line_no bigint, value string").write.parquet(f"{folder}/access_lines.parquet")
    assert batch.status_matrix_job(spark, folder).collect() == []


@pytest.mark.parametrize("report", [R.product_ranking, R.hourly_counts])
def test_text_reports_scan_the_log_once(spark, sf001, report):
    folder = scratch_path(spark, "text-logs")
    write_text_logs(tables.lines(spark, sf001), folder)
    result = report(parse_access_log(read_lines(spark, folder)))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1
    assert result.count() == report(tables.requests(spark, sf001)).count()


def test_a_stopped_stream_is_an_error(spark, sf001):
    target, checkpoint = Store(path=scratch_path(spark, "stopped")), scratch_path(spark, "stopped-checkpoint")
    query = M.error_burst_monitor(spark, tables.topic_source(spark, sf001), target, checkpoint, "1 hour")
    query.stop()
    with pytest.raises(Exception):
        M.run_until_drained(query, available_now=False)


def test_loading_files_one_after_the_other_keeps_all_requests(spark):
    line = '1.2.3.4 - - [03/Feb/2025:04:05:06 +0000] "GET /a HTTP/1.1" 200 5'  # made up for the test
    files = {f: spark.createDataFrame([(f, 1, line), (f, 2, "no time")], "file_name string, line_no bigint, value string") for f in "ab"}
    path = scratch_path(spark, "requests")
    for name in ("a", "b", "b", "a"):
        write_request_store(parse_access_log(files[name]), path)
    stored = [(r.file_name, r.line_no) for r in read_request_store(spark, path).collect()]
    assert sorted(stored) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


DOCS = [  # made-up documents, some of them damaged
    ("1", '{"Name":"a","ID":"1","count":{"$numberLong":"6"}}', "a", 6),
    ("2", '{"Name":"b","ID":"1","count":116} \n', "b", 116),
    ("3", '{"Name":"c","ID":"1","count":"116"}', "c", None),
    ("4", '{"Name":"d","ID":"1","count":1} trailing', None, None),
    ("5", '{"Name":"e","ID":"1","count":1}{"x":2}', None, None),
    ("6", '{"Name":"f","ID":"1","count":1},{"x":2}', None, None),
]


def test_only_whole_documents_are_imported(spark):
    docs = spark.createDataFrame([(i, "product_ranking", d) for i, d, _, _ in DOCS], "_id string, collection string, doc string")
    got = {r._id: (r.Name, r["count"]) for r in D.import_product_docs(docs).collect()}
    assert got == {i: (name, n) for i, _, name, n in DOCS if name}
    assert {(r._id, r.reason) for r in D.bad_documents(docs).collect()} == {(i, "invalid_json") for i in "456"}


def test_exported_times_do_not_follow_summer_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_seconds(F.lit(1741487400))  # 2025-03-09 02:30 UTC
        alerts = spark.range(1).select(F.lit(404).alias("status"), F.lit(7).alias("count"), at.alias("start_time"), at.alias("end_time"))
        assert '"start_time":{"$date":"2025-03-09T02:30:00.000Z"}' in D.to_extended_json(alerts).first().doc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_restarted_monitor_agrees_with_the_batch_report(spark, sf001):
    expected = A.error_bursts(parse_topic_messages(tables.topic(spark, sf001)))
    got = replays.monitor_restart_resume(spark, sf001).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hot_urls_with_a_watermark_are_a_part_of_all(spark, sf001):
    every = {(r.url, r.start_time) for r in A.hot_urls(parse_topic_messages(tables.topic(spark, sf001))).collect()}
    got = {(r.url, r.start_time) for r in replays.stream_hot_urls_watermark(spark, sf001).collect()}
    assert got and got <= every


def test_monitor_options_of_the_command_line(spark, sf001):
    target, checkpoint = scratch_path(spark, "cli"), scratch_path(spark, "cli-checkpoint")
    topic = ["--topic-format", "parquet", "--topic-path", sf001, "--topic-glob", "topic_messages.parquet"]
    stream = ["--checkpoint", checkpoint, "--once", "--watermark", "10 minutes", "--output-mode", "update", "--keyed"]
    jobs.main(["error-burst-monitor", *topic, "--target", target, *stream])
    assert os.path.isdir(target)
    history = scratch_path(spark, "history")
    jobs.main(["topic-history", *topic, "--target", history])
    assert spark.read.parquet(history).count() == tables.topic(spark, sf001).count()
    board = scratch_path(spark, "cli-board")
    jobs.main(["incident-monitor", *topic, "--target", board, "--checkpoint", scratch_path(spark, "cli-board-checkpoint"), "--once"])
    assert VersionedStore(spark, board).read("incidents").count() > 0
    args = jobs.parser().parse_args(["hot-url-monitor", "--target", "x", "--checkpoint", "y", "--starting-offsets", "earliest"])
    assert jobs.topic_from(args).options == {"startingOffsets": "earliest"}


def test_ranking_job_takes_in_log_files_load_after_load(spark, tmp_path, capsys):
    """Made-up log files; the second load repeats the first file."""
    line = '1.2.3.4 - - [02/Feb/2025:15:00:00 +0000] "GET /products/lamp?id={} HTTP/1.1" 200 5\n'
    target = scratch_path(spark, "cli-ranking")
    for load, ids in (("monday", (1, 1, 2)), ("tuesday", (1,))):
        (tmp_path / load).write_text("".join(line.format(i) for i in ids))
        jobs.main(["refresh-ranking", "--source", str(tmp_path), "--target", target, "--load", load, "--preview", "1"])
    assert "/products/lamp?id=1|lamp|1  |3 " in capsys.readouterr().out
