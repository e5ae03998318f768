"""Live monitors over the log topic, built from the same operators as the batch reports.

Each monitor is ``read topic -> parse -> operator -> sink``. The stateful
operators keep running counts in Spark's state store, and the checkpoint
keeps both offsets and counts across restarts (one sink target per
checkpoint, since batch ids restart at 0 with a new checkpoint).

Defaults follow the original jobs: complete output mode (every alerting
group re-stored at each trigger), no watermark, a 2-minute clock trigger
for error bursts and back-to-back triggers for hot URLs. A watermark with
``update`` or ``append`` mode bounds the state of a long-running monitor,
at the cost of ignoring very late messages.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import products as PR
from accesslens.operators.reports import aggregate_where, windowed_counts
from accesslens.operators import alerts as A
from accesslens.operators.parse import parse_topic_messages
from accesslens.sources.stores import Store
from accesslens.sources.topic import TopicSource, read_topic_stream
from accesslens.streaming.sinks import SnapshotSink, UpsertSink

AVAILABLE_NOW = "available-now"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (memory plus local disk, snapshotted to the
    checkpoint) unless the session already names a state store. Set before a
    query first starts; a checkpoint keeps the provider it was created with."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or spark.conf.get(STATE_PROVIDER_KEY).endswith(
        "HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _trigger(writer, trigger: str | None):
    """``None``: next batch as soon as the last ends; ``AVAILABLE_NOW``: drain and stop;
    otherwise a processing-time interval such as ``"2 minutes"``."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(
    result: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    trigger: str | None,
    name: str | None = None,
) -> StreamingQuery:
    """Starts a streaming query that hands every micro-batch to ``sink``."""
    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).foreachBatch(sink).start()


def parsed_topic(spark: SparkSession, source: TopicSource, dedupe_retries: bool = False) -> DataFrame:
    """Streamed requests; optionally drops producer retries first (same partition, key and value).

    Deduplication without a watermark keeps a digest of every message seen in
    state, so that a retry is dropped however late it comes.
    """
    messages = read_topic_stream(spark, source)
    if dedupe_retries:
        digests = {f"_{c}": F.sha2(F.col(c), 256) for c in ("key", "value")}
        messages = messages.withColumns(digests).dropDuplicates(["partition", *digests]).drop(*digests)
    return parse_topic_messages(messages)


def error_burst_alerts(
    requests: DataFrame, watermark: str | None = None, threshold: int = A.ERROR_THRESHOLD
) -> DataFrame:
    return A.error_bursts(requests, threshold=threshold, watermark=watermark)


def hot_url_alerts(
    requests: DataFrame, watermark: str | None = None, threshold: int = A.URL_THRESHOLD
) -> DataFrame:
    return A.hot_urls(requests, threshold=threshold, watermark=watermark)


def alert_sink(spark: SparkSession, target: Store, keys: list[str], keyed: bool):
    """A snapshot history (the original behaviour) or, with ``keyed``, one upserted row per alert."""
    return UpsertSink(spark, target, keys) if keyed else SnapshotSink(target, keys)


def error_burst_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    trigger: str | None = "2 minutes",
    output_mode: str = "complete",
    watermark: str | None = None,
    dedupe_retries: bool = False,
    keyed: bool = False,
) -> StreamingQuery:
    """Stores every (status, 2-minute window) with more than 5 404s or 500s at each trigger."""
    alerts = error_burst_alerts(parsed_topic(spark, source, dedupe_retries), watermark)
    sink = alert_sink(spark, target, ["status", "start_time"], keyed)
    return start(alerts, sink, checkpoint, output_mode, trigger)


def hot_url_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    trigger: str | None = None,
    output_mode: str = "complete",
    watermark: str | None = None,
    keyed: bool = False,
) -> StreamingQuery:
    """Stores every (URL, 1-minute window) with more than 20 requests at each trigger."""
    alerts = hot_url_alerts(parsed_topic(spark, source), watermark)
    sink = alert_sink(spark, target, ["url", "start_time"], keyed)
    return start(alerts, sink, checkpoint, output_mode, trigger)


def idempotent_error_burst_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    trigger: str | None = "2 minutes",
) -> StreamingQuery:
    """Error bursts kept as one row per (status, window start) with its latest count.

    Complete mode re-emits every alerting group; the upsert replaces it, and
    a replayed batch id is skipped.
    """
    alerts = error_burst_alerts(parsed_topic(spark, source))
    sink = UpsertSink(spark, target, ["status", "start_time"])
    return start(alerts, sink, checkpoint, "complete", trigger)


def status_count_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Running requests per UTC hour and status; changed groups are upserted at each trigger."""
    counts = windowed_counts(parsed_topic(spark, source), "1 hour", ["status"]).select(
        "start_time", "end_time", "status", "count"
    )
    sink = UpsertSink(spark, target, ["start_time", "status"])
    return start(counts, sink, checkpoint, "update", trigger)


def product_ranking_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    trigger: str | None = None,
    marker: str = PR.DEFAULT_MARKER,
) -> StreamingQuery:
    """The whole product ranking, re-emitted at every trigger (complete mode)."""
    requests = parsed_topic(spark, source)
    counts = aggregate_where(
        requests, ["url"], [F.count(F.lit(1)).alias("count")], PR.is_product_url(F.col("url"), marker)
    )
    ranking = counts.select(
        "url",
        PR.product_name(F.col("url"), marker).alias("Name"),
        PR.product_id(F.col("url")).alias("ID"),
        "count",
    )
    return start(ranking, SnapshotSink(target, ["url"]), checkpoint, "complete", trigger)


def client_session_monitor(
    spark: SparkSession,
    source: TopicSource,
    target: Store,
    checkpoint: str,
    gap: str = "30 minutes",
    watermark: str = "30 minutes",
    trigger: str | None = None,
) -> StreamingQuery:
    """Live visits per client, stored once each after 30 minutes of silence closes them.

    Session windows need a watermark in append mode; requests later than it
    are not counted.
    """
    requests = parsed_topic(spark, source).where(
        F.col("timestamp").isNotNull() & (F.col("ip") != "")
    )
    sessions = (
        requests.withWatermark("timestamp", watermark)
        .groupBy("ip", F.session_window("timestamp", gap).alias("window"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
        )
        .select("ip", "session_start", "session_end", "requests")
    )
    return start(sessions, SnapshotSink(target, ["ip", "session_start"]), checkpoint, "append", trigger)


def parsed_request_sink(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Appends every parsed message to a Parquet table, exactly once across restarts.

    The file sink's own log and the checkpoint together commit each batch
    once; readers of ``path`` see only committed files.
    """
    requests = parsed_topic(spark, source)
    writer = (
        requests.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def run_until_drained(query: StreamingQuery, available_now: bool = True) -> None:
    """Waits, however long it takes, until everything available has been read, then stops the query.

    A query that fails or is stopped before that raises an error.

    An ``AVAILABLE_NOW`` query stops by itself. A clock-triggered query reads
    everything available at its first trigger (no per-trigger limit), so it
    is stopped once that batch has committed, without waiting for the next tick.
    """
    if available_now:
        query.awaitTermination()
    else:
        while True:
            if not query.isActive:
                raise query.exception() or RuntimeError("the stream was stopped before it had read everything")
            progress = query.lastProgress
            if progress is not None and not query.status["isTriggerActive"]:
                break
            time.sleep(0.2)
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
