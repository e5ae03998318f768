"""The monitors' stored snapshot history: current alerts, first sightings, restarts, retries.

A complete-mode monitor re-stores every alert at each trigger, so the store
holds many documents per alert. An alert is identified by (collection,
status, url, start_time), NULL equal to NULL, and a document's write time is
the creation time inside its ObjectId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.documents import object_id_time
from accesslens.functions.windows import seconds_between

ALERT_KEY = ["collection", "status", "url", "start_time"]


def with_write_time(docs: DataFrame, name: str = "written") -> DataFrame:
    return docs.withColumn(name, object_id_time(F.col("_id")))


def latest_alert_snapshots(docs: DataFrame) -> DataFrame:
    """One row per alert from its latest document (largest count among equal write times)."""
    latest = with_write_time(docs).groupBy(*ALERT_KEY).agg(
        F.max(F.struct("written", "count", "end_time")).alias("_last"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return latest.select(
        *ALERT_KEY,
        F.col("_last.end_time").alias("end_time"),
        F.col("_last.count").alias("count"),
        F.col("_last.written").alias("last_written"),
        "snapshots",
    )


def alert_first_seen(docs: DataFrame) -> DataFrame:
    """When each alert was first stored, its smallest count then, and the delay after its window start."""
    first = with_write_time(docs).groupBy(*ALERT_KEY).agg(
        F.min(F.struct("written", "count")).alias("_first")
    )
    return first.select(
        *ALERT_KEY,
        F.col("_first.written").alias("first_written"),
        F.col("_first.count").alias("first_count"),
        seconds_between(F.col("_first.written"), F.col("start_time")).alias("delay_seconds"),
    )


def monitor_restart_gaps(docs: DataFrame) -> DataFrame:
    """Documents whose count fell below the alert's previous document: a restarted monitor.

    The window covers one alert's snapshots, one per trigger while it alerts.
    """
    ordered = Window.partitionBy(*ALERT_KEY).orderBy("written", "_id")
    with_previous = with_write_time(docs).withColumn(
        "previous_count", F.lag("count").over(ordered)
    )
    return with_previous.where(F.col("count") < F.col("previous_count")).select(
        *ALERT_KEY, "written", "previous_count", "count", "_id"
    )


COPY_KEY = ["collection", "status", "url", "count", "start_time", "end_time", "written"]


def snapshot_retry_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of identical documents stored in the same second by a retried trigger."""
    groups = with_write_time(docs).groupBy(*COPY_KEY).agg(
        F.min("_id").alias("kept_id"), F.count(F.lit(1)).alias("_size")
    )
    return groups.where(F.col("_size") > 1).select(
        "kept_id",
        "collection",
        "status",
        "url",
        "start_time",
        "count",
        (F.col("_size") - 1).alias("extra"),
    )


def remove_retry_duplicates(docs: DataFrame) -> DataFrame:
    """The store without the extra copies: one document, the smallest _id, per copy group."""
    keep = Window.partitionBy(*COPY_KEY).orderBy("_id")
    return (
        with_write_time(docs)
        .withColumn("_n", F.row_number().over(keep))
        .where(F.col("_n") == 1)
        .drop("_n", "written")
    )
