"""Batch reports over the request table: URL and product rankings, status matrices.

Every report is a declarative DataFrame plan: filters sit below the
aggregate, each aggregate runs as a partial (map-side) and a final hash
aggregate, and only the columns a report reads are ever parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import products as PR
from accesslens.functions.windows import (
    bucket_start,
    bucket_starts,
    end_of,
    flatten_window,
    interval_seconds,
    time_bucket,
)
from accesslens.operators.lineage import materialize

# Statuses that get a column of their own in a discovered matrix; damaged lines
# put any number in ``status``, and all others share one column.
HTTP_STATUSES = (100, 599)
OTHER_STATUS = -1


def url_counts(requests: DataFrame) -> DataFrame:
    """Requests per exact URL ('' included), over all methods, statuses and times."""
    return requests.groupBy("url").count()


def aggregate_where(rows: DataFrame, keys: list, aggs: list, keep: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)``, keeping the groups whose keys satisfy ``keep``.

    ``keep`` must depend on the grouping keys only. It is folded into the
    aggregate as a flag instead of filtering rows first: a filter on a parsed
    key is pushed into the scan as a separate operator, where the key (a
    regular expression over the line) would be computed a second time.
    """
    grouped = rows.groupBy(*keys).agg(*aggs, F.max(keep).alias(KEEP))
    return grouped.where(F.col(KEEP)).drop(KEEP)


def product_url_counts(requests: DataFrame, marker: str = PR.DEFAULT_MARKER) -> DataFrame:
    """Requests per URL containing ``marker``, with the product name and ID from the URL."""
    counts = aggregate_where(
        requests, ["url"], [F.count(F.lit(1)).alias("count")], PR.is_product_url(F.col("url"), marker)
    )
    return counts.select(
        "url",
        PR.product_name(F.col("url"), marker).alias("Name"),
        PR.product_id(F.col("url")).alias("ID"),
        "count",
    )


def rank_order(count: str = "count", tie: str = "url") -> list[Column]:
    """Most requested first; ties broken by ascending text so results repeat."""
    return [F.col(count).desc(), F.col(tie).asc()]


def product_ranking(requests: DataFrame, marker: str = PR.DEFAULT_MARKER) -> DataFrame:
    """Every product URL with Name, ID and count, most requested first (not a top-k)."""
    return product_url_counts(requests, marker).orderBy(*rank_order())


def top_n(ranked: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column in front.

    The limit runs as a per-partition heap before a single merge of ``n`` rows
    per partition, so no task ever holds more than that.
    """
    head = ranked.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return head.select(rank, *ranked.columns)


def top_products(requests: DataFrame, n: int = 5, marker: str = PR.DEFAULT_MARKER) -> DataFrame:
    """The ``n`` most requested product URLs, for display."""
    return top_n(product_url_counts(requests, marker), n, rank_order())


def product_totals(requests: DataFrame, marker: str = PR.DEFAULT_MARKER) -> DataFrame:
    """Requests per (Name, ID), merging URLs that differ only in other parameters."""
    return product_url_counts(requests, marker).groupBy("Name", "ID").agg(
        F.sum("count").alias("count"), F.count("url").alias("urls")
    )


def path_counts(requests: DataFrame) -> DataFrame:
    """Requests per URL path (query string removed); unreadable requests are left out."""
    path = PR.url_path(F.col("url")).alias("path")
    readable = F.col("url") != ""
    keys = [path, readable.alias("_readable")]
    counts = aggregate_where(requests, keys, [F.count(F.lit(1)).alias("count")], readable)
    return counts.select("path", "count")


def method_counts(requests: DataFrame) -> DataFrame:
    """Requests per exact method and status; '' and NULL are values of their own."""
    return requests.groupBy("method", "status").count()


TIMED = "_timed"
KEEP = "_keep"


def timed_aggregate(
    requests: DataFrame, keys: list, aggs: list, keep: Column | None = None
) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` over the rows that have a timestamp.

    ``keys`` must include the timestamp or a bucket of it, so rows without
    one form their own groups; those are dropped after the aggregate. A
    filter before it would sit in a separate operator from the grouping
    keys, and the timestamp would be parsed twice per row. ``keep``, a
    condition on the other keys, is applied the same way.
    """
    flags = [F.max("timestamp").alias(TIMED)]
    if keep is not None:
        flags.append(F.max(keep).alias(KEEP))
    grouped = requests.groupBy(*keys).agg(*aggs, *flags)
    condition = F.col(TIMED).isNotNull() & (F.col(KEEP) if keep is not None else F.lit(True))
    return grouped.where(condition).drop(TIMED, KEEP)


def windowed_aggregate(
    requests: DataFrame,
    length: str,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] | None = None,
    slide: str | None = None,
    keep: Column | None = None,
    event_time_window: bool = False,
) -> DataFrame:
    """Aggregates per event-time window (and keys); ``start_time``/``end_time`` come last.

    Windows are ``[start, start + length)`` aligned to the Unix epoch, one
    per ``slide`` when it is shorter. Rows without a timestamp fall in no
    window. Bucket arithmetic parses each time once. ``event_time_window``
    uses Spark's window function instead: a stream with a watermark needs it,
    since state eviction keys on the event-time window. ``keep`` keeps only
    groups whose keys satisfy it (see :func:`aggregate_where`).
    """
    aggs = list(aggs) if aggs is not None else [F.count(F.lit(1)).alias("count")]
    seconds = interval_seconds(length)
    step = interval_seconds(slide) if slide else seconds
    if event_time_window or seconds % step:
        rows = requests if keep is None else requests.where(keep)
        grouped = rows.groupBy(time_bucket(F.col("timestamp"), length, slide).alias("window"), *keys)
        return flatten_window(grouped.agg(*aggs))
    if step == seconds:
        rows = requests.withColumn("start_time", bucket_start(F.col("timestamp"), seconds))
    else:
        rows = requests.withColumn(
            "start_time", F.explode_outer(bucket_starts(F.col("timestamp"), seconds, step))
        )
    grouped = timed_aggregate(rows, [*keys, "start_time"], aggs, keep)
    names = [c for c in grouped.columns if c != "start_time"]
    return grouped.select(*names, "start_time", end_of(F.col("start_time"), seconds).alias("end_time"))


def windowed_counts(
    requests: DataFrame,
    length: str,
    keys: Sequence[str] = (),
    slide: str | None = None,
    event_time_window: bool = False,
) -> DataFrame:
    """Requests per event-time window (and keys), with ``start_time``/``end_time`` last."""
    return windowed_aggregate(requests, length, keys, None, slide, event_time_window=event_time_window)


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per whole UTC hour; hours without requests have no row."""
    return windowed_counts(requests, "1 hour").select("start_time", "end_time", "count")


def discover_statuses(counts: DataFrame) -> list:
    """Distinct statuses of a (status, count) table from :func:`known_status`, ascending with NULL first."""
    values = [row[0] for row in counts.select("status").distinct().collect()]
    return sorted(values, key=lambda v: (v is not None, v == OTHER_STATUS, v))


def known_status(status: Column) -> Column:
    """Statuses from 100 to 599 and NULL as they are, others as ``OTHER_STATUS``: at most 502 values."""
    return F.when(status.isNull() | status.between(*HTTP_STATUSES), status).otherwise(F.lit(OTHER_STATUS))


def status_column(value) -> str:
    return f"status_{'null' if value is None else 'other' if value == OTHER_STATUS else value}"


def status_matrix(
    requests: DataFrame,
    statuses: Sequence[int | None] | None = None,
    length: str = "1 hour",
) -> DataFrame:
    """One row per window with a request and one ``status_<S>`` count column per status.

    A cell with no request is NULL, not 0. Requests whose status is not listed
    make their window's row exist but fill no cell. Without ``statuses``, the
    columns are the distinct statuses found on any row, timed or not (a NULL
    status gives ``status_null``, those outside 100 to 599 ``status_other``; a
    status seen only without a time gives an all-NULL column). Rows are oldest
    first.

    The log is scanned once. With given statuses every cell is a conditional
    count of one aggregate. With discovery, requests are first counted per
    (window, status), a table of at most windows x statuses rows, which is
    materialized; the statuses are read from it and the cells summed from it.
    """
    seconds = interval_seconds(length)
    start = bucket_start(F.col("timestamp"), seconds)
    if statuses is None:
        counts = materialize(
            requests.groupBy(start.alias("start_time"), known_status(F.col("status")).alias("status")).agg(F.count(F.lit(1)).alias("_n"))
        )
        values = discover_statuses(counts)
        rows, weight = counts.where(F.col("start_time").isNotNull()), F.col("_n")
    else:
        values = list(statuses)
        rows = requests.select(start.alias("start_time"), "status", "timestamp")
        weight = F.lit(1)

    def cell(value) -> Column:
        match = F.col("status").isNull() if value is None else F.col("status") == value
        return F.sum(F.when(match, weight)).alias(status_column(value))

    aggs = [F.sum(weight).alias("_requests"), *[cell(v) for v in values]]
    if statuses is None:
        grouped = rows.groupBy("start_time").agg(*aggs)
    else:
        grouped = timed_aggregate(rows, ["start_time"], aggs)
    end = end_of(F.col("start_time"), seconds)
    return grouped.select(
        "start_time", end.alias("end_time"), *[status_column(v) for v in values]
    ).orderBy("start_time")


def status_class_hourly(requests: DataFrame) -> DataFrame:
    """Per UTC hour and status class present, the count and its share of the hour."""
    counts = windowed_counts(
        requests.withColumn("status_class", PR.status_class(F.col("status"))),
        "1 hour",
        keys=["status_class"],
    )
    hour_total = F.sum("count").over(Window.partitionBy("start_time"))
    return counts.select(
        "start_time",
        "status_class",
        "count",
        (F.col("count") / hour_total).alias("share"),
    )
