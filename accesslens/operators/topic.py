"""Topic hygiene: producer retries, late messages and watermark audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.ordered import latest_before
from accesslens.operators.parse import parse_topic_messages


def dedupe_topic_retries(messages: DataFrame) -> DataFrame:
    """Keeps, per partition, the lowest-offset message of each (key, value); NULL equals NULL.

    The earliest copy is picked inside one aggregate, so no join back is needed.
    """
    first = messages.groupBy("partition", "key", "value").agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp")
    )
    return first.select("partition", "offset", "timestamp", "key", "value")


def late_messages(messages: DataFrame, lag_seconds: int = 600) -> DataFrame:
    """Messages whose broker time is more than ``lag_seconds`` after the request time in the line."""
    parsed = parse_topic_messages(messages)
    delay = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return parsed.where(F.col("timestamp").isNotNull() & (delay > lag_seconds)).select(
        "partition",
        "offset",
        "timestamp",
        "broker_time",
        delay.alias("delay_seconds"),
    )


def watermark_late_audit(messages: DataFrame, allowance_seconds: int = 600) -> DataFrame:
    """Messages a watermark of ``allowance_seconds`` would reject, in offset order.

    ``behind_seconds`` is the latest request time seen earlier in the
    partition minus the message's own request time.
    """
    parsed = parse_topic_messages(messages).select("partition", "offset", "timestamp")
    with_ahead = latest_before(parsed, ["partition"], "offset", "timestamp")
    behind = F.unix_seconds("ahead") - F.unix_seconds("timestamp")
    return with_ahead.where(
        F.col("timestamp").isNotNull() & (behind > allowance_seconds)
    ).select("partition", "offset", "timestamp", behind.alias("behind_seconds"))
