"""Turning raw lines and topic messages into the typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parsing as P


def parse_access_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """One typed request row per line; the other input columns are kept in front.

    Works on tables and streams alike. Bad lines are kept as rows of '' and
    NULL fields, so the row count never changes.
    """
    line = F.col(value)
    keep = [F.col(c) for c in lines.columns if c != value]
    return lines.select(*keep, *P.request_fields(line))


def decode_topic_payload(messages: DataFrame) -> DataFrame:
    """Only the message payload, as text with its line ending kept."""
    return messages.select(P.decode_payload(F.col("value")).alias("value"))


def topic_lines(messages: DataFrame) -> DataFrame:
    """Partition, offset, broker time and the decoded line without its line ending."""
    line = P.strip_line_ending(P.decode_payload(F.col("value")))
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), line.alias("value")
    )


def parse_topic_messages(messages: DataFrame) -> DataFrame:
    """Typed requests of a topic (table or stream), with partition, offset and broker time."""
    return parse_access_log(topic_lines(messages))


def topic_history(messages: DataFrame) -> DataFrame:
    """Every message as a text line, trailing newline kept, for inspection."""
    return messages.select(
        "partition", "offset", "timestamp", P.decode_payload(F.col("value")).alias("line")
    )
