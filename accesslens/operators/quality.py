"""Log quality: duplicate shipments, unreadable lines and out-of-order writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize
from accesslens.operators.ordered import latest_before
from accesslens.operators.parse import parse_access_log

LINE_KEY = ["file_name", "line_no"]


def dedupe_log_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a stretch shipped twice is kept once.

    Equal text at other positions or in other files stays, since those are
    different requests.
    """
    return lines.dropDuplicates(LINE_KEY)


def defect_reason(requests: DataFrame):
    """The first defect that makes a parsed line unusable, or NULL for a good line."""
    return (
        F.when(F.col("timestamp").isNull(), F.lit("no_time"))
        .when(F.col("url") == "", F.lit("no_request"))
        .when(F.col("status").isNull(), F.lit("no_status"))
    )


def split_quarantine(lines: DataFrame, parse_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parses lines into (good requests, quarantine of raw bad lines with a reason).

    Together the two hold every input row exactly once. A job that needs both
    sets ``parse_once``: the typed rows are stored, with the text of bad lines
    only. Otherwise each part reads and parses all lines, and a filter on
    parsed fields parses them a second time.
    """
    parsed = parse_access_log(lines.withColumn("_line", F.col("value")), value="value")
    flagged = parsed.withColumn("reason", defect_reason(parsed))
    if parse_once:
        flagged = materialize(flagged.withColumn("_line", F.when(F.col("reason").isNotNull(), F.col("_line"))))
    good = flagged.where(F.col("reason").isNull()).drop("reason", "_line")
    bad = flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("_line").alias("value"), "reason"
    )
    return good, bad


def parse_defect_summary(requests: DataFrame) -> DataFrame:
    """Per log file, lines and lines with each kind of parse defect (a line may have several)."""

    def flagged(cond):
        return F.count(F.when(cond, 1))

    return requests.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        flagged(F.col("timestamp").isNull()).alias("no_time"),
        flagged(F.col("url") == "").alias("no_request"),
        flagged(F.col("status").isNull()).alias("no_status"),
        flagged(F.col("size").isNull()).alias("no_size"),
        flagged(F.col("protocol") == "").alias("no_protocol"),
    )


def buffered_lines(lines: DataFrame, max_behind_seconds: int = 60) -> DataFrame:
    """Lines written more than ``max_behind_seconds`` behind a line written before them.

    Repeated shipments count once. ``behind_seconds`` is the latest earlier
    time in the same file minus the line's own time. Since repeated rows are
    identical copies, lines are parsed first and only the narrow (file,
    line, time) rows are deduplicated, so the shuffle never carries line text.
    """
    parsed = dedupe_log_lines(
        parse_access_log(lines).select("file_name", "line_no", "timestamp")
    )
    with_ahead = latest_before(parsed, ["file_name"], "line_no", "timestamp")
    behind = F.unix_seconds("ahead") - F.unix_seconds("timestamp")
    return with_ahead.where(
        F.col("timestamp").isNotNull() & (behind > max_behind_seconds)
    ).select("file_name", "line_no", "timestamp", behind.alias("behind_seconds"))
