"""Each stream job, drained over the stored topic, equals the batch operator over the same table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators import reports as R
from accesslens.operators.parse import parse_topic_messages
from accesslens.operators.topic import dedupe_topic_retries
from accesslens.plans import streams, tables


def same_rows(left, right) -> int:
    assert sorted(left.columns) == sorted(right.columns)
    right = right.select(*left.columns)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    return left.count()


@pytest.fixture(scope="module")
def topic_requests(spark, sf001):
    return parse_topic_messages(tables.topic(spark, sf001))


def test_error_burst_monitor(spark, sf001, topic_requests):
    assert same_rows(streams.error_burst_monitor(spark, sf001), A.error_bursts(topic_requests)) > 0


def test_hot_url_monitor(spark, sf001, topic_requests):
    assert same_rows(streams.hot_url_monitor(spark, sf001), A.hot_urls(topic_requests)) > 0


def test_deduplicating_monitor(spark, sf001):
    expected = A.error_bursts(parse_topic_messages(dedupe_topic_retries(tables.topic(spark, sf001))))
    assert same_rows(streams.stream_error_bursts_deduped(spark, sf001), expected) > 0


def test_idempotent_sink_keeps_one_row_per_alert(spark, sf001, topic_requests):
    assert same_rows(streams.stream_idempotent_sink(spark, sf001), A.error_bursts(topic_requests)) > 0


def test_status_counts(spark, sf001, topic_requests):
    expected = R.windowed_counts(topic_requests, "1 hour", ["status"])
    assert same_rows(streams.stream_status_counts(spark, sf001), expected) > 0


def test_product_ranking(spark, sf001, topic_requests):
    expected = R.product_url_counts(topic_requests)
    assert same_rows(streams.stream_product_ranking(spark, sf001), expected) > 0


def test_parsed_sink_holds_every_message_once(spark, sf001, topic_requests):
    stored = streams.stream_parsed_sink(spark, sf001)
    assert same_rows(stored, topic_requests) == tables.topic(spark, sf001).count()
    assert stored.groupBy("partition", "offset").count().where(F.col("count") > 1).count() == 0


def test_timed_trigger_reads_everything_at_its_first_tick(spark, sf001, topic_requests):
    assert same_rows(streams.stream_timed_trigger(spark, sf001), A.error_bursts(topic_requests)) > 0
