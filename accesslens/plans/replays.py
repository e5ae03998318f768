"""Stream jobs that see the stored topic in several parts, as a live monitor would.

The topic table is cut into parts of consecutive offsets. Each part is
written in parallel to the folder that the monitor subscribes to, and the
monitor then runs on the same checkpoint until it has read it. So every part
is a micro-batch in offset order, and late messages arrive after the
watermark has moved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.plans import tables
from accesslens.sources.stores import Store, scratch_path
from accesslens.sources.topic import TopicSource, publish_lines
from accesslens.sources.versions import VersionedStore
from accesslens.streaming import monitors as M
from accesslens.streaming.incident_board import INCIDENTS, MATCHES, incident_monitor
from accesslens.streaming.sinks import (
    STATUS_ALERTS,
    URL_ALERTS,
    last_snapshot,
    read_snapshots,
    read_upserted,
)

PARTS = 4

Monitor = Callable[[SparkSession, TopicSource, Store, str], StreamingQuery]


def topic_parts(spark: SparkSession, data_dir: str, parts: int = PARTS) -> DataFrame:
    """The topic table with a ``_part`` number: equal offset ranges per partition, in order."""
    topic = tables.topic(spark, data_dir)
    bounds = topic.groupBy("partition").agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    width = F.col("_high") - F.col("_low") + 1
    part = F.floor((F.col("offset") - F.col("_low")) * parts / width).cast("int")
    return topic.join(bounds, "partition").withColumn("_part", part).drop("_low", "_high")


def replay(spark: SparkSession, data_dir: str, name: str, monitor: Monitor, idle_runs: int = 0) -> Store:
    """Runs ``monitor`` once for each part of the topic, then ``idle_runs`` times without new messages."""
    folder, checkpoint = scratch_path(spark, f"{name}-topic"), scratch_path(spark, f"{name}-checkpoint")
    source, target = TopicSource(fmt="parquet", path=folder), Store(path=scratch_path(spark, f"{name}-store"))
    topic = topic_parts(spark, data_dir)
    for part in range(PARTS + idle_runs):
        if part < PARTS:
            topic.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(folder)
        M.run_until_drained(monitor(spark, source, target, checkpoint))
    return target


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot of a complete-mode error-burst monitor fed four micro-batches."""
    target = replay(spark, data_dir, "snapshot-history", _bursts())
    return read_snapshots(spark, target, STATUS_ALERTS).select("batch_id", "status", "count", "start_time", "end_time")


def monitor_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current error bursts of a monitor that was stopped and restarted while messages came in."""
    return last_snapshot(spark, replay(spark, data_dir, "restart", _bursts(), idle_runs=1), STATUS_ALERTS)


def stream_error_bursts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mode with a 10-minute watermark; alerts upserted, one row each."""
    monitor = _bursts(output_mode="update", watermark="10 minutes", keyed=True)
    return read_upserted(spark, replay(spark, data_dir, "bursts-update", monitor), STATUS_ALERTS)


def stream_error_bursts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append mode with a 10-minute watermark: each alert stored once, after its window closed."""
    target = replay(spark, data_dir, "bursts-append", _bursts(output_mode="append", watermark="10 minutes"))
    return read_snapshots(spark, target, STATUS_ALERTS).select("batch_id", "status", "count", "start_time", "end_time")


def stream_hot_urls_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot URLs in update mode with a 10-minute watermark; alerts upserted, one row each."""

    def monitor(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str) -> StreamingQuery:
        return M.hot_url_monitor(
            spark, source, target, checkpoint, M.AVAILABLE_NOW, output_mode="update", watermark="10 minutes", keyed=True
        )

    return read_upserted(spark, replay(spark, data_dir, "hot-urls-watermark", monitor), URL_ALERTS)


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client closed by 30 minutes of silence, stored once each in append mode."""

    def monitor(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str) -> StreamingQuery:
        return M.client_session_monitor(spark, source, target, checkpoint, trigger=M.AVAILABLE_NOW)

    schema = "ip string, session_start timestamp, session_end timestamp, requests bigint"
    return read_snapshots(spark, replay(spark, data_dir, "client-sessions", monitor), schema).drop("batch_id")


def _board(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str) -> StreamingQuery:
    return incident_monitor(spark, source, target.path, checkpoint, M.AVAILABLE_NOW)


def live_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of a monitor that was restarted three times while messages came in."""
    board = VersionedStore(spark, replay(spark, data_dir, "incidents", _board).path)
    return board.read("incidents", schema=INCIDENTS)


def burst_hot_url_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error bursts with the URLs that were rushed during them or shortly before, matched live."""
    board = VersionedStore(spark, replay(spark, data_dir, "matches", _board).path)
    return board.read("matches", schema=MATCHES)


def run_both_monitors(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str) -> dict[str, Store]:
    """Runs the error-burst and the hot-URL monitor over all that the topic holds, one stored row per alert.

    Each monitor has its own collection (or folder) in ``target`` and its own
    checkpoint, so a run that was stopped goes on where it was.
    """
    monitors = {"error_bursts": M.error_burst_monitor, "hot_urls": M.hot_url_monitor}
    stores = {}
    for name, monitor in monitors.items():
        stores[name] = replace(target, collection=name, path=target.path and f"{target.path}/{name}")
        query = monitor(spark, source, stores[name], f"{checkpoint}/{name}", M.AVAILABLE_NOW, output_mode="update", keyed=True)
        M.run_until_drained(query)
    return stores


def backfill_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored log to a topic, replays it through both monitors and returns the alert store."""
    topic = TopicSource(fmt="parquet", path=scratch_path(spark, "backfill-topic"))
    publish_lines(tables.lines(spark, data_dir), topic)
    target, checkpoint = Store(path=scratch_path(spark, "backfill-alerts")), scratch_path(spark, "backfill-checkpoint")
    stores = run_both_monitors(spark, topic, target, checkpoint)
    columns = ["collection", "status", "url", "count", "start_time", "end_time"]
    bursts = read_upserted(spark, stores["error_bursts"], STATUS_ALERTS)
    urls = read_upserted(spark, stores["hot_urls"], URL_ALERTS)
    return (
        bursts.withColumns({"collection": F.lit("error_bursts"), "url": F.lit(None).cast("string")})
        .select(*columns)
        .union(urls.withColumns({"collection": F.lit("hot_urls"), "status": F.lit(None).cast("int")}).select(*columns))
    )


def _bursts(**options) -> Monitor:
    def monitor(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str) -> StreamingQuery:
        return M.error_burst_monitor(spark, source, target, checkpoint, M.AVAILABLE_NOW, **options)

    return monitor
