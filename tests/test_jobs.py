"""The command-line jobs, run in-process on text logs written by the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators import reports as R
from accesslens.operators.parse import parse_access_log
from accesslens.plans import jobs, tables
from accesslens.sources.logs import write_text_logs
from accesslens.sources.stores import Store, read_keyed_table, scratch_path
from accesslens.sources.topic import TopicSource


def test_product_ranking_job_reads_text_logs_and_appends(spark, sf001):
    lines = tables.lines(spark, sf001)
    logs = scratch_path(spark, "job-logs")
    write_text_logs(lines, logs)
    target = scratch_path(spark, "job-report")
    argv = ["product-ranking", "--source", logs, "--target", target]
    jobs.main(argv)
    jobs.main(argv)
    stored = spark.read.parquet(target)
    expected = R.product_ranking(parse_access_log(lines)).select("Name", "ID", "count")
    doubled = expected.unionByName(expected)
    assert stored.exceptAll(doubled).count() == 0 and doubled.exceptAll(stored).count() == 0


def test_reports_run_over_the_stored_request_table(spark, sf001):
    lines = tables.lines(spark, sf001)
    logs = scratch_path(spark, "job-logs")
    write_text_logs(lines, logs)
    store = scratch_path(spark, "job-requests")
    jobs.main(["store-requests", "--source", logs, "--target", store])
    from_text = scratch_path(spark, "from-text")
    from_store = scratch_path(spark, "from-store")
    jobs.main(["product-ranking", "--source", logs, "--target", from_text])
    jobs.main(["product-ranking", "--source", store, "--source-format", "requests", "--target", from_store])
    a, b = spark.read.parquet(from_text), spark.read.parquet(from_store)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_matrix_job_writes_one_document_per_hour(spark, sf001):
    logs = scratch_path(spark, "job-logs")
    write_text_logs(tables.lines(spark, sf001), logs)
    target = scratch_path(spark, "job-matrix")
    jobs.main(["status-matrix", "--source", logs, "--target", target, "--target-format", "json", "--statuses", "200,404"])
    stored = spark.read.json(target)
    hours = R.hourly_counts(tables.requests(spark, sf001)).count()
    assert stored.count() == hours
    assert set(stored.columns) == {"window", "200", "404"}


def test_monitor_job_once_drains_a_file_topic(spark, sf001):
    target = scratch_path(spark, "job-alerts")
    jobs.main([
        "error-burst-monitor", "--topic-format", "parquet", "--topic-path", sf001, "--topic-glob", "topic_messages.parquet",
        "--target", target, "--checkpoint", scratch_path(spark, "job-checkpoint"), "--once",
    ])
    assert spark.read.parquet(target).where(F.col("count") > 5).count() > 0


def test_connector_options():
    topic = TopicSource(topic="log", bootstrap_servers="kafka:9092", options={"maxOffsetsPerTrigger": "1000"})
    assert topic.kafka_options(earliest=False) == {
        "kafka.bootstrap.servers": "kafka:9092",
        "subscribe": "log",
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.kafka_options(earliest=True)["startingOffsets"] == "earliest"
    store = Store(fmt="mongodb", uri="mongodb://mongo:27017", collection="products_count")
    assert store.writer_options() == {
        "connection.uri": "mongodb://mongo:27017",
        "database": "logs",
        "collection": "products_count",
    }


def test_replay_alerts_job_publishes_and_finds_every_alert(spark, sf001):
    folder = scratch_path(spark, "job-replay")
    options = ["--topic-format", "parquet", "--topic-path", f"{folder}/topic", "--target", f"{folder}/alerts"]
    source = ["--source", tables.table_path(sf001, tables.LINES), "--source-format", "parquet"]
    jobs.main(["replay-alerts", *options, *source, "--checkpoint", f"{folder}/checkpoint"])
    requests = tables.requests(spark, sf001)
    for name, alerts in (("error_bursts", A.error_bursts(requests)), ("hot_urls", A.hot_urls(requests))):
        stored = read_keyed_table(spark, Store(path=f"{folder}/alerts/{name}")).select(*alerts.columns)
        assert stored.exceptAll(alerts).count() == 0 and alerts.exceptAll(stored).count() == 0


def test_load_requests_job_may_be_repeated(spark, sf001):
    store = scratch_path(spark, "job-loads")
    argv = ["load-requests", "--source", tables.table_path(sf001, tables.LINES), "--source-format", "parquet", "--target", store]
    jobs.main(argv)
    jobs.main(argv)
    assert spark.read.parquet(store).count() == tables.lines(spark, sf001).select("file_name", "line_no").distinct().count()
