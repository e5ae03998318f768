"""What the monitors' alerts add up to: incidents, overloads, and how late alerts are stored.

Alerts have the columns of :data:`ALERTS`: error bursts have a status, hot URLs
a url. All operators work on whole alerts, a few per incident, never on
requests; only the storage delay reads the messages behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.windows import bucket_start, end_of, interval_seconds
from accesslens.operators import alerts as A
from accesslens.operators.snapshots import ALERT_KEY, with_write_time

ALERTS = "collection string, status int, url string, start_time timestamp, end_time timestamp, count bigint"
BURSTS, HOT_URLS = "error_bursts", "hot_urls"
#: What an incident is about.
SUBJECT = ["collection", "status", "url"]


def alert_groups(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every request once for each kind of alert it counts towards: (error bursts, hot URLs), with the alert's key."""
    timed = requests.where(F.col("timestamp").isNotNull())
    start = lambda window: bucket_start(F.col("timestamp"), interval_seconds(window)).alias("start_time")
    others = [F.col(c) for c in requests.columns if c not in ALERT_KEY]
    errors = A.error_requests(timed).select(
        F.lit(BURSTS).alias("collection"), "status", F.lit(None).cast("string").alias("url"), start(A.ERROR_WINDOW), *others
    )
    urls = timed.select(F.lit(HOT_URLS).alias("collection"), F.lit(None).cast("int").alias("status"), "url", start(A.URL_WINDOW), *others)
    return errors, urls


def alert_end(start: Column, collection: Column) -> Column:
    seconds = [interval_seconds(w) for w in (A.ERROR_WINDOW, A.URL_WINDOW)]
    return F.when(collection == BURSTS, end_of(start, seconds[0])).otherwise(end_of(start, seconds[1]))


def over_threshold() -> Column:
    """Whether a group of :func:`alert_groups` with its ``count`` is an alert."""
    return F.col("count") > F.when(F.col("collection") == BURSTS, A.ERROR_THRESHOLD).otherwise(A.URL_THRESHOLD)


def incidents(alerts: DataFrame, latest: Column, quiet: str = "10 minutes") -> DataFrame:
    """Alerts of one subject as incidents: the next alert belongs to it if it starts at most ``quiet`` after its end.

    An incident is closed once ``latest``, the latest request time so far, is
    more than ``quiet`` after its end. Columns: the subject, start_time,
    end_time, alerts, requests, peak, state.
    """
    gap = F.lit(interval_seconds(quiet) * 1_000_000)
    by_time = Window.partitionBy(*SUBJECT).orderBy("start_time")
    silence = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(by_time))
    numbered = alerts.withColumn("_first", F.coalesce((silence > gap).cast("int"), F.lit(1))).withColumn("_incident", F.sum("_first").over(by_time))
    found = numbered.groupBy(*SUBJECT, "_incident").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count("*").alias("alerts"),
        F.sum("count").alias("requests"),
        F.max("count").alias("peak"),
    )
    closed = F.unix_micros(latest) - F.unix_micros("end_time") > gap
    return found.drop("_incident").withColumn("state", F.when(closed, "closed").otherwise("open"))


def lead_minutes(bursts: DataFrame, lead: str = "5 minutes") -> DataFrame:
    """Each error burst once for every minute (_minute) that a related rush may start in."""
    minute = 60_000_000
    first = F.ceil((F.unix_micros("start_time") - interval_seconds(lead) * 1_000_000) / minute).cast("long")
    last = F.floor((F.unix_micros("end_time") - 1) / minute).cast("long")
    minutes = F.transform(F.sequence(first, last), lambda m: F.timestamp_micros(m * minute))
    return bursts.withColumn("_minute", F.explode(minutes))


def rushed_urls(bursts: DataFrame, hot: DataFrame, lead: str = "5 minutes") -> DataFrame:
    """For each error burst the URLs that were hot during it or up to ``lead`` before it.

    Bursts meet hot minutes by the minute itself, so nothing is compared in
    pairs. Columns: status, start_time, end_time, errors, url, hot_minutes,
    first_hot, peak.
    """
    minutes = hot.select(F.col("start_time").alias("_minute"), F.col("url").alias("_url"), F.col("count").alias("_count"))
    near = lead_minutes(bursts.select("status", "start_time", "end_time", F.col("count").alias("errors")), lead).join(minutes, "_minute")
    return near.groupBy("status", "start_time", "end_time", "errors", F.col("_url").alias("url")).agg(
        F.count("*").alias("hot_minutes"), F.min("_minute").alias("first_hot"), F.max("_count").alias("peak")
    )


def alert_storage_delay(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """For each alert of a topic: when it was raised, when it was first stored, and the seconds between.

    ``requests`` are parsed topic messages with their broker_time, ``docs`` the
    monitors' stored documents. An alert is raised by the message that takes it
    past its threshold. Each task passes on only as many earliest messages of a
    group as the threshold needs, so a busy URL costs no more than any other.
    stored_at and delay_seconds are NULL for alerts that were never stored.
    """

    def raised(group: DataFrame, threshold: int) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*ALERT_KEY).orderBy("broker_time"))
        numbered = group.select(*ALERT_KEY, "broker_time").withColumn("_nth", nth)
        return numbered.where(F.col("_nth") == threshold + 1).select(*ALERT_KEY, F.col("broker_time").alias("raised_at"))

    errors, urls = alert_groups(requests)
    alerts = raised(errors, A.ERROR_THRESHOLD).union(raised(urls, A.URL_THRESHOLD))
    stored = with_write_time(docs).groupBy(*[F.col(c).alias(f"_{c}") for c in ALERT_KEY]).agg(F.min("written").alias("stored_at"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ALERT_KEY]
    delay = (F.unix_micros("stored_at") - F.unix_micros("raised_at")) / 1e6
    return alerts.join(stored, same, "left").select(*ALERT_KEY, "raised_at", "stored_at", delay.alias("delay_seconds"))
