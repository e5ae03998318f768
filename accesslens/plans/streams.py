"""Stream jobs replayed over a stored topic table, each taking ``(spark, data_dir)``.

Each job subscribes to the topic table as a file-topic stream, runs the
monitor until everything available has been read (``availableNow``), and
returns what its sink stored. Checkpoints and sink tables go to fresh
folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.plans import tables
from accesslens.sources.stores import Store, scratch_path
from accesslens.sources.topic import TopicSource
from accesslens.streaming import monitors as M
from accesslens.streaming.sinks import (
    STATUS_ALERTS,
    URL_ALERTS,
    last_snapshot,
    read_upserted,
)


def _fresh(spark: SparkSession, name: str) -> tuple[Store, str]:
    return Store(path=scratch_path(spark, f"{name}-store")), scratch_path(spark, f"{name}-checkpoint")


def run_error_burst_monitor(
    spark: SparkSession,
    source: TopicSource,
    output_mode: str = "complete",
    watermark: str | None = None,
    dedupe_retries: bool = False,
    trigger: str = M.AVAILABLE_NOW,
) -> tuple[Store, str]:
    target, checkpoint = _fresh(spark, "error-bursts")
    query = M.error_burst_monitor(
        spark, source, target, checkpoint, trigger, output_mode, watermark, dedupe_retries
    )
    M.run_until_drained(query, available_now=trigger == M.AVAILABLE_NOW)
    return target, checkpoint


def error_burst_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stored snapshot once the whole topic was read: every current error burst."""
    target, _ = run_error_burst_monitor(spark, tables.topic_source(spark, data_dir))
    return last_snapshot(spark, target, STATUS_ALERTS)


def stream_error_bursts_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error bursts counting each retried message once."""
    target, _ = run_error_burst_monitor(spark, tables.topic_source(spark, data_dir), dedupe_retries=True)
    return last_snapshot(spark, target, STATUS_ALERTS)


def stream_timed_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error-burst monitor on its 2-minute clock trigger, stopped once the topic is drained.

    The first trigger fires at start and reads everything available; the
    query is stopped before the next tick.
    """
    target, _ = run_error_burst_monitor(spark, tables.topic_source(spark, data_dir), trigger="2 minutes")
    return last_snapshot(spark, target, STATUS_ALERTS)


def hot_url_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _fresh(spark, "hot-urls")
    query = M.hot_url_monitor(spark, tables.topic_source(spark, data_dir), target, checkpoint, M.AVAILABLE_NOW)
    M.run_until_drained(query)
    return last_snapshot(spark, target, URL_ALERTS)


def stream_idempotent_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error bursts upserted on (status, window start): one stored row per alert."""
    target, checkpoint = _fresh(spark, "error-bursts-keyed")
    query = M.idempotent_error_burst_monitor(
        spark, tables.topic_source(spark, data_dir), target, checkpoint, M.AVAILABLE_NOW
    )
    M.run_until_drained(query)
    return read_upserted(spark, target, STATUS_ALERTS)


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _fresh(spark, "status-counts")
    query = M.status_count_monitor(spark, tables.topic_source(spark, data_dir), target, checkpoint, M.AVAILABLE_NOW)
    M.run_until_drained(query)
    return read_upserted(spark, target, "start_time timestamp, end_time timestamp, status int, count bigint")


def stream_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _fresh(spark, "product-ranking")
    query = M.product_ranking_monitor(
        spark, tables.topic_source(spark, data_dir), target, checkpoint, M.AVAILABLE_NOW
    )
    M.run_until_drained(query)
    return last_snapshot(spark, target, "url string, Name string, ID string, count bigint")


def stream_parsed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed message appended once to a Parquet table, read back."""
    path = scratch_path(spark, "parsed-requests")
    checkpoint = scratch_path(spark, "parsed-requests-checkpoint")
    query = M.parsed_request_sink(spark, tables.topic_source(spark, data_dir), path, checkpoint, M.AVAILABLE_NOW)
    M.run_until_drained(query)
    return spark.read.parquet(path)

