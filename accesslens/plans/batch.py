"""Batch jobs over one folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write (report stores, quarantine, request store, exports) write
into a fresh folder under ``spark.checkpoint.dir`` and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import alerts as A
from accesslens.operators import baseline as B
from accesslens.operators import click_paths as C
from accesslens.operators import documents as D
from accesslens.operators import incidents as I
from accesslens.operators import loads as L
from accesslens.operators import line_patterns as P
from accesslens.operators import quality as Q
from accesslens.operators import reports as R
from accesslens.operators import sessions as S
from accesslens.operators import shifts as H
from accesslens.operators import sketches as K
from accesslens.operators import snapshots as N
from accesslens.operators import topic as T
from accesslens.operators import traffic as TR
from accesslens.operators import visits as V
from accesslens.operators.lineage import materialize
from accesslens.operators.parse import decode_topic_payload, parse_topic_messages, topic_history
from accesslens.plans import tables
from accesslens.sources.stores import (
    Store,
    add_requests,
    read_keyed_table,
    read_report,
    read_request_store,
    scratch_path,
    upsert_by_key,
    write_report,
    write_request_store,
)
from accesslens.sources.topic import TopicSource, publish_lines, read_topic_history
from accesslens.sources.versions import Change, VersionedStore

STATUS_LIST = (200, 301, 302, 304, 400, 401, 403, 404, 429, 500, 503)


# Parsing and reading

def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.requests(spark, data_dir)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.lines(spark, data_dir).select("file_name", "line_no", "value")


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_topic_payload(tables.topic(spark, data_dir))


def parse_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_topic_messages(tables.topic(spark, data_dir))


def topic_history_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_history(read_topic_history(spark, tables.topic_source(spark, data_dir)))


# Product and URL reports

def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.url_counts(tables.requests(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_ranking(tables.requests(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(tables.requests(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_totals(tables.requests(spark, data_dir))


def path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.path_counts(tables.requests(spark, data_dir))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.method_counts(tables.requests(spark, data_dir))


def product_hourly_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.product_hourly_top3(tables.requests(spark, data_dir))


# Time-bucketed reports

def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_counts(tables.requests(spark, data_dir))


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_matrix(tables.requests(spark, data_dir))


def status_matrix_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_matrix(tables.requests(spark, data_dir), statuses=STATUS_LIST)


def status_class_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_class_hourly(tables.requests(spark, data_dir))


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.requests_per_minute(tables.requests(spark, data_dir))


def bytes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.bytes_per_hour(tables.requests(spark, data_dir))


def hourly_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.hourly_unique_clients(tables.requests(spark, data_dir))


def server_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.server_hourly_counts(tables.requests(spark, data_dir))


# Alerts on the stored log

def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.error_requests(tables.requests(spark, data_dir)).select(
        "file_name", "line_no", "timestamp", "url", "status"
    )


def error_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.error_window_counts(tables.requests(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.error_bursts(tables.requests(spark, data_dir))


def error_burst_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.error_burst_causes(tables.requests(spark, data_dir))


def error_bursts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.error_bursts(tables.requests(spark, data_dir), slide="1 minute")


def url_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.url_window_counts(tables.requests(spark, data_dir))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hot_urls(tables.requests(spark, data_dir))


def hot_urls_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hot_urls(tables.requests(spark, data_dir), slide="30 seconds")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.threshold_sweep(tables.requests(spark, data_dir), 1, 50)


def error_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.burst_episodes(A.error_bursts(tables.requests(spark, data_dir)))


def auth_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.auth_failure_bursts(tables.requests(spark, data_dir))


def crawler_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crawler_minutes(tables.requests(spark, data_dir))


def robust_url_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.robust_url_baseline(A.url_window_counts(tables.requests(spark, data_dir)))


def url_traffic_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    minutes = materialize(A.url_window_counts(tables.requests(spark, data_dir)))
    return B.busy_minutes(minutes, B.robust_url_baseline(minutes))


def url_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.url_traffic_shifts(A.url_window_counts(tables.requests(spark, data_dir)))


# Clients

def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.client_sessions(tables.requests(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.purchase_funnel(tables.requests(spark, data_dir))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.co_viewed_products(tables.requests(spark, data_dir))


def visits_lost_to_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visits_lost_to_errors(tables.requests(spark, data_dir))


def guessed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.guessed_accounts(tables.logins(spark, data_dir))


def frequent_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.frequent_click_paths(tables.requests(spark, data_dir).dropDuplicates(Q.LINE_KEY))


def user_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.user_agent_traffic(tables.lines(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.top_clients(tables.requests(spark, data_dir))


def distinct_clients_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.distinct_clients_per_url(tables.requests(spark, data_dir))


def error_rate_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.error_rate_by_url(tables.requests(spark, data_dir))


def not_found_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.not_found_urls(tables.requests(spark, data_dir))


# Sketches

def approx_distinct_clients_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_clients_per_url(tables.requests(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_size_quantiles(tables.requests(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_heavy_urls(tables.requests(spark, data_dir))


# Log quality

def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_log_lines(tables.lines(spark, data_dir))


def parse_defect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.parse_defect_summary(tables.requests(spark, data_dir))


def buffered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.buffered_lines(tables.lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes good lines to a request table and bad ones to a quarantine; returns the quarantine."""
    good, bad = Q.split_quarantine(tables.lines(spark, data_dir), parse_once=True)
    good_target = Store(path=scratch_path(spark, "requests"))
    bad_target = Store(path=scratch_path(spark, "quarantine"))
    write_report(good, good_target, mode="overwrite")
    write_report(bad, bad_target, mode="overwrite")
    return read_report(spark, bad_target)


def unreadable_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable lines with the pattern they share; a summary of the patterns is written beside them."""
    _, bad = Q.split_quarantine(tables.lines(spark, data_dir))
    patterns, summary = (Store(path=scratch_path(spark, f"line-patterns-{name}")) for name in ("lines", "summary"))
    write_report(P.line_patterns(bad), patterns)
    found = read_report(spark, patterns)
    write_report(P.pattern_summary(found), summary)
    return found.select("file_name", "line_no", "pattern")


# Topic hygiene

def dedupe_topic_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dedupe_topic_retries(tables.topic(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.late_messages(tables.topic(spark, data_dir))


def watermark_late_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.watermark_late_audit(tables.topic(spark, data_dir))


def log_backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every stored line into a file topic and returns the messages written."""
    target = TopicSource(fmt="parquet", topic="access-log", path=scratch_path(spark, "topic"))
    publish_lines(tables.lines(spark, data_dir), target)
    return read_topic_history(spark, target).select("key", "value")


# Stores

def product_ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_ranking(tables.requests(spark, data_dir)).select("Name", "ID", "count")


def product_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses every shipped line, appends the whole product ranking to a report store, reads it back."""
    target = Store(path=scratch_path(spark, "product-ranking-report"))
    write_report(product_ranking_rows(spark, data_dir), target)
    return read_report(spark, target)


def status_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends one wide JSON document per UTC hour (window plus one count per status found).

    Returns the stored documents read back: ``start_time``, ``end_time`` and
    one ``status_<S>`` column per status; a missing cell stays NULL.
    """
    matrix = R.status_matrix(tables.requests(spark, data_dir))
    counts = [c for c in matrix.columns if c.startswith("status_")]
    docs = matrix.select(
        F.struct(F.col("start_time").alias("start"), F.col("end_time").alias("end")).alias("window"),
        *[F.col(c).alias(c.removeprefix("status_")) for c in counts],
    )
    target = Store(fmt="json", path=scratch_path(spark, "status-matrix-report"))
    write_report(docs, target)
    cells = [f"`{c.removeprefix('status_')}` bigint" for c in counts]
    schema = ", ".join(["window struct<start: timestamp, end: timestamp>", *cells])
    stored = read_report(spark, target, schema=schema)
    return stored.select(
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
        *[F.col(f"`{c.removeprefix('status_')}`").alias(c) for c in counts],
    )


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the product ranking twice to an empty store, as a rerun of the job does."""
    target = Store(path=scratch_path(spark, "product-ranking"))
    ranking = product_ranking_rows(spark, data_dir)
    write_report(ranking, target)
    write_report(ranking, target)
    return read_report(spark, target)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the product ranking twice, keyed by url; the second run changes nothing."""
    target = Store(path=scratch_path(spark, "product-ranking-keyed"))
    ranking = R.product_url_counts(tables.requests(spark, data_dir))
    upsert_by_key(spark, ranking, target, ["url"])
    upsert_by_key(spark, ranking, target, ["url"])
    return read_keyed_table(spark, target).select("url", "Name", "ID", "count")


def request_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the parsed requests by UTC date and hour and reads them back."""
    path = scratch_path(spark, "request-store")
    parsed = tables.requests(spark, data_dir)
    write_request_store(parsed, path)
    return read_request_store(spark, path)


def incremental_request_load(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Adds the shipped lines to one request store load after load, and reads the store back.

    Every file and hour is spread over all loads. The first parsed rows of each load are printed.
    """
    path = scratch_path(spark, "lasting-request-store")
    for load in range(loads):
        arrived = tables.requests(spark, data_dir).where(F.pmod("line_no", F.lit(loads)) == load)
        arrived.show(5, truncate=False)
        add_requests(arrived, path)
    return read_request_store(spark, path)


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the error-burst alerts as JSON Lines and returns the stored documents."""
    docs = D.to_extended_json(A.error_bursts(tables.requests(spark, data_dir)))
    path = scratch_path(spark, "error-burst-docs")
    docs.select("doc").write.text(path)
    stored = spark.read.text(path).select(F.col("value").alias("doc"))
    fields = F.from_json("doc", "status int, start_time struct<`$date`: string>")
    return stored.select(
        fields["status"].alias("status"),
        fields["start_time"]["$date"].try_cast("timestamp").alias("start_time"),
        "doc",
    )


def product_ranking_refresh(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """The product ranking kept current over several loads of log lines, of which one arrives twice."""
    store = VersionedStore(spark, scratch_path(spark, "lasting-ranking"))
    lines = tables.lines(spark, data_dir)
    for load in [*range(loads), 0]:
        L.refresh_ranking(store, lines.where(F.pmod(F.xxhash64("value"), F.lit(loads)) == load), f"load {load}")
    return L.stored_ranking(store)


# Stored documents

def alert_store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert store as it was after each hour's load."""
    store = VersionedStore(spark, scratch_path(spark, "alert-versions"))
    L.load_alert_hours(store, tables.table(spark, data_dir, tables.ALERT_DOCS))
    return L.alert_versions(store)


def alert_storage_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.table(spark, data_dir, tables.ALERT_DOCS)
    return I.alert_storage_delay(parse_topic_messages(tables.topic(spark, data_dir)), docs)


def import_product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.import_product_docs(tables.table(spark, data_dir, tables.REPORT_DOCS))


def import_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.import_status_matrix(tables.table(spark, data_dir, tables.REPORT_DOCS))


def bad_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents that cannot be imported to a quarantine table and returns it."""
    bad = D.bad_documents(tables.table(spark, data_dir, tables.REPORT_DOCS))
    target = Store(path=scratch_path(spark, "document-quarantine"))
    write_report(bad, target, mode="overwrite")
    return read_report(spark, target)


def product_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.product_rank_changes(D.import_product_docs(tables.table(spark, data_dir, tables.REPORT_DOCS)))


def product_doc_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.product_doc_dedupe(D.import_product_docs(tables.table(spark, data_dir, tables.REPORT_DOCS)))


def latest_alert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.latest_alert_snapshots(tables.table(spark, data_dir, tables.ALERT_DOCS))


def alert_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.alert_first_seen(tables.table(spark, data_dir, tables.ALERT_DOCS))


def monitor_restart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.monitor_restart_gaps(tables.table(spark, data_dir, tables.ALERT_DOCS))


def snapshot_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports the retry copies in an alert store of the documents, and deletes them from that store."""
    docs = tables.table(spark, data_dir, tables.ALERT_DOCS)
    alerts = VersionedStore(spark, scratch_path(spark, "alert-store"))
    alerts.update([Change("alerts", docs, ["_id"])])
    alerts.update([Change("alerts", N.remove_retry_duplicates(alerts.read("alerts")), ["_id"], whole=True)])
    return N.snapshot_retry_duplicates(docs)
