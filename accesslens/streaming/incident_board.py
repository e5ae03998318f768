"""A live board of incidents: both monitors' alerts, what they add up to, and what goes together.

One stream counts the requests behind every possible alert. Each micro-batch
brings the alerts that changed; the board then works out anew only the
incidents and matches that they touch. Alerts, incidents, matches and the
batch's number become visible in one step, so a restart neither loses nor
repeats anything. No message is ever too late: it may raise an old alert, and so
reopen an incident or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import incidents as I
from accesslens.operators.alerts import ERROR_STATUSES, ERROR_WINDOW, URL_WINDOW
from accesslens.operators.lineage import materialize
from accesslens.operators.snapshots import ALERT_KEY
from accesslens.functions.windows import bucket_start, interval_seconds
from accesslens.sources.topic import TopicSource
from accesslens.sources.versions import Change, VersionedStore
from accesslens.streaming.monitors import parsed_topic, start
from accesslens.streaming.sinks import KEPT_VERSIONS

CLOCK = "clock"
CLOCK_SCHEMA = "collection string, latest timestamp"
INCIDENTS = (
    "collection string, status int, url string, start_time timestamp, end_time timestamp, "
    "alerts bigint, requests bigint, peak bigint, state string"
)
MATCHES = (
    "status int, start_time timestamp, end_time timestamp, errors bigint, url string, "
    "hot_minutes bigint, first_hot timestamp, peak bigint"
)
BURST = ["status", "start_time"]


def running_alerts(requests: DataFrame) -> DataFrame:
    """Alerts of both kinds from one running count, and a row ``clock`` with the latest request time."""
    window = lambda length: bucket_start(F.col("timestamp"), interval_seconds(length)).alias("start_time")
    no_status, no_url = F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("url")
    no_start = F.lit(None).cast("timestamp").alias("start_time")
    groups = F.array(
        F.when(F.col("status").isin(*ERROR_STATUSES), F.struct(F.lit(I.BURSTS).alias("collection"), "status", no_url, window(ERROR_WINDOW))),
        F.struct(F.lit(I.HOT_URLS).alias("collection"), no_status, "url", window(URL_WINDOW)),
        F.struct(F.lit(CLOCK).alias("collection"), no_status, no_url, no_start),
    )
    counted = (
        requests.where(F.col("timestamp").isNotNull())
        .select("timestamp", F.explode(F.array_compact(groups)).alias("g"))
        .groupBy("g")
        .agg(F.count("*").alias("count"), F.max("timestamp").alias("latest"))
        .select("g.*", "count", "latest")
    )
    return counted.where((F.col("collection") == CLOCK) | I.over_threshold())


class IncidentBoard:
    """Keeps the tables alerts, incidents and matches of one store up to date, batch after batch."""

    def __init__(self, spark: SparkSession, path: str, quiet: str = "10 minutes", lead: str = "5 minutes"):
        self.store = VersionedStore(spark, path, keep=KEPT_VERSIONS)
        self.quiet, self.lead = quiet, lead

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        clock = batch.where(F.col("collection") == CLOCK).select("collection", "latest")
        clock = clock.union(self.store.read(CLOCK, schema=CLOCK_SCHEMA)).groupBy("collection").agg(F.max("latest").alias("latest"))
        if clock.isEmpty():
            return
        end = I.alert_end(F.col("start_time"), F.col("collection"))
        changed = batch.where(F.col("collection") != CLOCK).select(*ALERT_KEY, end.alias("end_time"), "count")
        stored = self.store.read("alerts", schema=I.ALERTS)
        alerts = materialize(_without(stored, changed, ALERT_KEY).unionByName(changed))
        self.store.update(
            [
                Change("alerts", changed, ALERT_KEY),
                Change("incidents", self._incidents(alerts, changed, clock.first().latest), I.SUBJECT),
                Change("matches", self._matches(alerts, changed), BURST),
                Change(CLOCK, clock, ["collection"]),
            ],
            batch=batch_id,
        )

    def _incidents(self, alerts: DataFrame, changed: DataFrame, latest) -> DataFrame:
        """All incidents of the subjects that have a changed alert or an incident that was open so far."""
        still_open = self.store.read("incidents", schema=INCIDENTS).where(F.col("state") == "open")
        subjects = changed.select(*I.SUBJECT).union(still_open.select(*I.SUBJECT)).distinct()
        return I.incidents(_with(alerts, subjects, I.SUBJECT), F.lit(latest), self.quiet)

    def _matches(self, alerts: DataFrame, changed: DataFrame) -> DataFrame:
        """All matches of the bursts that changed or lie near a hot minute that did."""
        bursts, hot = (alerts.where(F.col("collection") == c) for c in (I.BURSTS, I.HOT_URLS))
        new_minutes = changed.where(F.col("collection") == I.HOT_URLS).select(F.col("start_time").alias("_minute")).distinct()
        near = I.lead_minutes(bursts, self.lead).join(new_minutes, "_minute", "left_semi").select(*BURST)
        touched = near.union(changed.where(F.col("collection") == I.BURSTS).select(*BURST)).distinct()
        return I.rushed_urls(_with(bursts, touched, BURST), hot, self.lead)


def _joined(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    renamed = keys.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(renamed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], how)


def _with(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    return _joined(rows, keys, columns, "left_semi")


def _without(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    return _joined(rows, keys, columns, "left_anti")


def incident_monitor(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, trigger: str | None = None, **options) -> StreamingQuery:
    """Keeps the incident board in ``path`` current from the log topic; a restart goes on where it was."""
    return start(running_alerts(parsed_topic(spark, source)), IncidentBoard(spark, path, **options), checkpoint, "update", trigger)
