"""Threshold alerts over event-time windows, for tables and streams alike.

The same plans feed the batch reports and the Structured Streaming monitors:
a membership filter, a windowed count and a strict ``count > threshold``
test. Each status (or URL) is tested on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.windows import bucket_start, end_of, interval_seconds
from accesslens.operators.lineage import materialize
from accesslens.operators.reports import timed_aggregate, windowed_aggregate, windowed_counts

ERROR_STATUSES = (404, 500)
ERROR_WINDOW = "2 minutes"
ERROR_THRESHOLD = 5
URL_WINDOW = "1 minute"
URL_THRESHOLD = 20

ALERT_COLUMNS_BY_STATUS = ["status", "count", "start_time", "end_time"]
ALERT_COLUMNS_BY_URL = ["url", "count", "start_time", "end_time"]


def error_requests(requests: DataFrame, statuses: Sequence[int] = ERROR_STATUSES) -> DataFrame:
    """Requests answered with exactly one of ``statuses``; NULL statuses are dropped."""
    return requests.where(F.col("status").isin(*statuses))


def with_watermark(requests: DataFrame, watermark: str | None) -> DataFrame:
    return requests if watermark is None else requests.withWatermark("timestamp", watermark)


def error_window_counts(
    requests: DataFrame,
    statuses: Sequence[int] = ERROR_STATUSES,
    window: str = ERROR_WINDOW,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Requests per status and window, for the listed statuses, with no threshold."""
    errors = error_requests(requests, statuses)
    counts = windowed_counts(
        with_watermark(errors, watermark), window, ["status"], slide, event_time_window=watermark is not None
    )
    return counts.select(*ALERT_COLUMNS_BY_STATUS)


def error_bursts(
    requests: DataFrame,
    statuses: Sequence[int] = ERROR_STATUSES,
    window: str = ERROR_WINDOW,
    slide: str | None = None,
    threshold: int = ERROR_THRESHOLD,
    watermark: str | None = None,
) -> DataFrame:
    """Each window and status whose count is strictly greater than ``threshold``."""
    counts = error_window_counts(requests, statuses, window, slide, watermark)
    return counts.where(F.col("count") > threshold)


def error_burst_causes(
    requests: DataFrame,
    statuses: Sequence[int] = ERROR_STATUSES,
    window: str = ERROR_WINDOW,
    threshold: int = ERROR_THRESHOLD,
) -> DataFrame:
    """The error bursts with all requests of their window, the clients hit and the URL behind most errors.

    One scan counts errors per window, status, URL and client, and all other
    requests per window; everything else is summed from these counts. Of URLs
    with equally many errors the first by code point is named.
    """
    seconds = interval_seconds(window)
    error = F.col("status").isin(*statuses)
    keyed = requests.select(
        "timestamp",
        bucket_start(F.col("timestamp"), seconds).alias("start_time"),
        *[F.when(error, F.col(c)).alias(c) for c in ("status", "url", "ip")],
    )
    hits = materialize(timed_aggregate(keyed, ["start_time", "status", "url", "ip"], [F.count(F.lit(1)).alias("_n")]))

    burst, errors = ["status", "start_time"], hits.where(F.col("status").isNotNull())
    by_url = errors.groupBy(*burst, "url").agg(F.sum("_n").alias("_n"))
    counts = by_url.groupBy(*burst).agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("urls"),
        F.min(F.struct((-F.col("_n")).alias("n"), "url")).alias("_top"),
    )
    clients = errors.groupBy(*burst).agg(F.countDistinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"))
    everything = hits.groupBy("start_time").agg(F.sum("_n").alias("all_requests"))
    return (
        counts.where(F.col("count") > threshold)
        .join(clients, burst)
        .join(everything, "start_time")
        .select(
            "status",
            "start_time",
            end_of(F.col("start_time"), seconds).alias("end_time"),
            "count",
            "all_requests",
            "clients",
            "urls",
            F.col("_top.url").alias("top_url"),
            (-F.col("_top.n")).alias("top_url_count"),
        )
    )


def url_window_counts(
    requests: DataFrame,
    window: str = URL_WINDOW,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Requests per exact URL ('' included) and window, with no threshold."""
    counts = windowed_counts(
        with_watermark(requests, watermark), window, ["url"], slide, event_time_window=watermark is not None
    )
    return counts.select(*ALERT_COLUMNS_BY_URL)


def hot_urls(
    requests: DataFrame,
    window: str = URL_WINDOW,
    slide: str | None = None,
    threshold: int = URL_THRESHOLD,
    watermark: str | None = None,
) -> DataFrame:
    """Each URL and window with strictly more than ``threshold`` requests; every URL is watched."""
    counts = url_window_counts(requests, window, slide, watermark)
    return counts.where(F.col("count") > threshold)


def threshold_sweep(
    requests: DataFrame,
    first: int = 1,
    last: int = 50,
    statuses: Sequence[int] = ERROR_STATUSES,
    error_window: str = ERROR_WINDOW,
    url_window: str = URL_WINDOW,
) -> DataFrame:
    """Error-burst and hot-URL alert counts for every threshold from ``first`` to ``last``.

    One scan: a grouping-sets aggregate counts (status, error window) and
    (url, minute) groups together. Group counts are then capped just above
    ``last`` and histogrammed, so expanding to thresholds touches at most
    ``last + 1`` rows per monitor, whatever the size of the log. Thresholds
    without any alert get 0.
    """
    keyed = requests.select(
        "url",
        bucket_start(F.col("timestamp"), interval_seconds(url_window)).alias("_minute"),
        F.when(F.col("status").isin(*statuses), F.col("status")).alias("_status"),
        bucket_start(F.col("timestamp"), interval_seconds(error_window)).alias("_error_start"),
        "timestamp",
    )
    groups = keyed.groupingSets(
        [["url", "_minute"], ["_status", "_error_start"]], "url", "_minute", "_status", "_error_start"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        (F.grouping("url") == 0).alias("_is_url"),
        F.max("timestamp").alias("_timed"),
    )
    alerting = groups.where(
        F.col("_timed").isNotNull() & (F.col("_is_url") | F.col("_status").isNotNull())
    )
    capped = F.least(F.col("count"), F.lit(last + 1)).alias("_capped")
    histogram = alerting.groupBy("_is_url", capped).agg(F.count(F.lit(1)).alias("_groups"))
    exceeded = histogram.where(F.col("_capped") > first).select(
        "_is_url",
        "_groups",
        F.explode(F.sequence(F.lit(first), F.col("_capped") - 1)).alias("threshold"),
    )
    per_threshold = exceeded.groupBy("threshold").agg(
        F.sum(F.when(~F.col("_is_url"), F.col("_groups"))).alias("error_alerts"),
        F.sum(F.when(F.col("_is_url"), F.col("_groups"))).alias("url_alerts"),
    )
    grid = requests.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("threshold"))
    return grid.join(per_threshold, "threshold", "left").select(
        "threshold",
        F.coalesce("error_alerts", F.lit(0)).cast("long").alias("error_alerts"),
        F.coalesce("url_alerts", F.lit(0)).cast("long").alias("url_alerts"),
    )


def burst_episodes(bursts: DataFrame) -> DataFrame:
    """Merges back-to-back alert windows of one status into episodes.

    A window starts an episode unless the same status alerted in the window
    ending exactly at its start. The window function runs over alerting
    windows only, a few per incident, never over requests.
    """
    by_status = Window.partitionBy("status").orderBy("start_time")
    previous_end = F.lag("end_time").over(by_status)
    starts = bursts.withColumn(
        "starts_episode", F.when(previous_end == F.col("start_time"), 0).otherwise(1)
    ).withColumn("episode", F.sum("starts_episode").over(by_status))
    return starts.groupBy("status", "episode").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("count").alias("requests"),
    ).select("status", "start_time", "end_time", "windows", "requests")


def client_bursts(
    requests: DataFrame,
    statuses: Sequence[int] | None,
    window: str,
    threshold: int,
    distinct_urls: bool = False,
) -> DataFrame:
    """Clients (non-empty ip) with more than ``threshold`` requests in one window.

    ``statuses`` limits the requests counted (all when None); the listed
    statuses are counted together. With ``distinct_urls`` a ``urls`` column
    counts the distinct URLs among them.
    """
    rows = requests.where(F.col("ip") != "")
    if statuses is not None:
        rows = rows.where(F.col("status").isin(*statuses))
    aggs = [F.count(F.lit(1)).alias("count")]
    if distinct_urls:
        aggs.append(F.countDistinct("url").alias("urls"))
    grouped = windowed_aggregate(rows, window, ["ip"], aggs)
    columns = ["ip", "start_time", "count"] + (["urls"] if distinct_urls else [])
    return grouped.where(F.col("count") > threshold).select(*columns)


def auth_failure_bursts(
    requests: DataFrame,
    statuses: Sequence[int] = (401, 403),
    window: str = "5 minutes",
    threshold: int = 10,
) -> DataFrame:
    """Clients refused access more than ``threshold`` times in one window (password guessing)."""
    return client_bursts(requests, statuses, window, threshold, distinct_urls=True)


def guessed_accounts(logins: DataFrame, window: str = "5 minutes", threshold: int = 10) -> DataFrame:
    """For clients refused again and again: the accounts they tried, and when they were let in afterwards.

    ``logins`` are parsed requests with an account. bursts counts the client's
    bursts (see :func:`auth_failure_bursts`) in which the account was refused,
    refusals the refused requests in them. let_in is the first time after
    first_refused that the client got a status from 200 to 399 for the account.
    """
    seconds, who = interval_seconds(window), ["ip", "account"]
    tries = logins.where(F.col("timestamp").isNotNull() & (F.col("ip") != "")).select(
        *who, "timestamp", "status", bucket_start(F.col("timestamp"), seconds).alias("start_time")
    )
    refused = tries.where(F.col("status").isin(401, 403)).groupBy(*who, "start_time").agg(F.count("*").alias("_n"), F.min("timestamp").alias("_first"))
    refused = materialize(refused)
    bursts = refused.groupBy("ip", "start_time").agg(F.sum("_n").alias("_all")).where(F.col("_all") > threshold)
    guessed = refused.where(F.col("account").isNotNull() & ~F.col("account").isin("", "-")).join(bursts, ["ip", "start_time"])
    guessed = materialize(guessed.groupBy(*who).agg(F.count("*").alias("bursts"), F.sum("_n").alias("refusals"), F.min("_first").alias("first_refused")))
    let_in = tries.where(F.col("status").between(200, 399)).join(guessed.select(*who, "first_refused"), who)
    let_in = let_in.where(F.col("timestamp") > F.col("first_refused")).groupBy(*who).agg(F.min("timestamp").alias("let_in"))
    return guessed.join(let_in, who, "left")


def crawler_minutes(requests: DataFrame, threshold: int = 60) -> DataFrame:
    """Minutes in which one client sent more than ``threshold`` requests."""
    return client_bursts(requests, None, "1 minute", threshold)
