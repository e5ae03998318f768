"""Traffic reports: per-minute and per-hour volumes, clients, servers and error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import products as PR
from accesslens.functions.parsing import user_agent
from accesslens.operators.parse import parse_access_log
from accesslens.operators.reports import (
    aggregate_where,
    rank_order,
    top_n,
    windowed_aggregate,
    windowed_counts,
)


def _status_between(low: int, high: int):
    return F.count(F.when(F.col("status").between(low, high), 1))


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """Requests per minute with client (4xx) and server (5xx) error counts, for a chart."""
    grouped = windowed_aggregate(
        requests,
        "1 minute",
        aggs=[
            F.count(F.lit(1)).alias("requests"),
            _status_between(400, 499).alias("client_errors"),
            _status_between(500, 599).alias("server_errors"),
        ],
    )
    return grouped.select("start_time", "requests", "client_errors", "server_errors")


def bytes_per_hour(requests: DataFrame) -> DataFrame:
    """Bytes served per UTC hour; unknown sizes count as requests but add no bytes."""
    grouped = windowed_aggregate(
        requests,
        "1 hour",
        aggs=[
            F.count(F.lit(1)).alias("requests"),
            F.count("size").alias("sized"),
            F.coalesce(F.sum(F.col("size").cast("long")), F.lit(0)).alias("bytes"),
        ],
    )
    return grouped.select("start_time", "requests", "sized", "bytes")


def hourly_unique_clients(requests: DataFrame) -> DataFrame:
    """Requests and distinct non-empty client addresses per UTC hour."""
    client = F.when(F.col("ip") != "", F.col("ip"))
    grouped = windowed_aggregate(
        requests,
        "1 hour",
        aggs=[F.count(F.lit(1)).alias("requests"), F.countDistinct(client).alias("clients")],
    )
    return grouped.select("start_time", "requests", "clients")


def server_name(file_name):
    """The folder that holds a log file: the text between its last two '/'."""
    return F.substring_index(F.substring_index(file_name, "/", -2), "/", 1)


def server_hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per web server (the log file's folder) and UTC hour of request time."""
    with_server = requests.withColumn("server", server_name(F.col("file_name")))
    return windowed_counts(with_server, "1 hour", ["server"]).select("server", "start_time", "count")


def top_clients(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` client addresses (exact text, '' included) with the most requests."""
    counts = requests.groupBy("ip").count()
    return top_n(counts, n, rank_order("count", "ip"))


def error_rate_by_url(requests: DataFrame) -> DataFrame:
    """Share of server errors (5xx) per URL, over rows with a status and a readable URL."""
    rows = requests.where(F.col("status").isNotNull())
    aggs = [F.count(F.lit(1)).alias("requests"), _status_between(500, 599).alias("server_errors")]
    grouped = aggregate_where(rows, ["url"], aggs, F.col("url") != "")
    return grouped.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def not_found_urls(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` URLs most often answered with 404, with first and last time seen."""
    rows = requests.where(F.col("status") == 404)
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ]
    counts = aggregate_where(rows, ["url"], aggs, F.col("url") != "")
    return top_n(counts, n, rank_order())


def distinct_clients_per_url(requests: DataFrame) -> DataFrame:
    """Exact distinct client addresses and requests per readable URL."""
    rows = requests.where(F.col("ip") != "")
    aggs = [F.countDistinct("ip").alias("clients"), F.count(F.lit(1)).alias("requests")]
    return aggregate_where(rows, ["url"], aggs, F.col("url") != "")


def product_hourly_top3(requests: DataFrame, n: int = 3, marker: str = PR.DEFAULT_MARKER) -> DataFrame:
    """The ``n`` most requested product URLs in each UTC hour.

    Ranking runs over (hour, URL) counts, never over requests, and the
    rank filter lets Spark keep only ``n`` rows per hour in each task before
    the shuffle.
    """
    counts = windowed_aggregate(requests, "1 hour", ["url"], keep=PR.is_product_url(F.col("url"), marker))
    hour = Window.partitionBy("start_time").orderBy(*rank_order())
    ranked = counts.withColumn("rank", F.row_number().over(hour).cast("int")).where(
        F.col("rank") <= n
    )
    return ranked.select(
        "start_time",
        "rank",
        "url",
        PR.product_name(F.col("url"), marker).alias("Name"),
        PR.product_id(F.col("url")).alias("ID"),
        "count",
    )


def user_agent_traffic(lines: DataFrame) -> DataFrame:
    """Requests, distinct clients, errors (4xx and 5xx) and bytes per user agent of raw log lines."""
    requests = parse_access_log(lines.withColumn("user_agent", user_agent(F.col("value"))))
    return requests.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"),
        _status_between(400, 599).alias("errors"),
        F.coalesce(F.sum(F.col("size").cast("long")), F.lit(0)).alias("bytes"),
    )
