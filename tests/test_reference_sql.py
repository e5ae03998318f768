"""Each batch job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from accesslens.plans import batch, replays
from accesslens.plans import reference_sql as sql

import os

from shared import assert_same_rows, duck_over, scale_dir

CASES = {
    "visits_lost_to_errors": (batch.visits_lost_to_errors, sql.VISITS_LOST_TO_ERRORS_SQL),
    "guessed_accounts": (batch.guessed_accounts, sql.GUESSED_ACCOUNTS_SQL),
    "product_rank_changes": (batch.product_rank_changes, sql.PRODUCT_RANK_CHANGES_SQL),
    "parse_access_log": (batch.parse_access_log, sql.PARSE_ACCESS_LOG_SQL),
    "read_log_lines": (batch.read_log_lines, sql.READ_LOG_LINES_SQL),
    "url_counts": (batch.url_counts, sql.URL_COUNTS_SQL),
    "product_ranking": (batch.product_ranking, sql.PRODUCT_RANKING_SQL),
    "top_products": (batch.top_products, sql.TOP_PRODUCTS_SQL),
    "product_totals": (batch.product_totals, sql.PRODUCT_TOTALS_SQL),
    "path_counts": (batch.path_counts, sql.PATH_COUNTS_SQL),
    "method_counts": (batch.method_counts, sql.METHOD_COUNTS_SQL),
    "product_hourly_top3": (batch.product_hourly_top3, sql.PRODUCT_HOURLY_TOP3_SQL),
    "hourly_counts": (batch.hourly_counts, sql.HOURLY_COUNTS_SQL),
    "status_matrix_fixed": (batch.status_matrix_fixed, sql.STATUS_MATRIX_FIXED_SQL),
    "status_class_hourly": (batch.status_class_hourly, sql.STATUS_CLASS_HOURLY_SQL),
    "requests_per_minute": (batch.requests_per_minute, sql.REQUESTS_PER_MINUTE_SQL),
    "bytes_per_hour": (batch.bytes_per_hour, sql.BYTES_PER_HOUR_SQL),
    "hourly_unique_clients": (batch.hourly_unique_clients, sql.HOURLY_UNIQUE_CLIENTS_SQL),
    "server_hourly_counts": (batch.server_hourly_counts, sql.SERVER_HOURLY_COUNTS_SQL),
    "error_requests": (batch.error_requests, sql.ERROR_REQUESTS_SQL),
    "error_window_counts": (batch.error_window_counts, sql.ERROR_WINDOW_COUNTS_SQL),
    "error_bursts": (batch.error_bursts, sql.ERROR_BURSTS_SQL),
    "error_bursts_sliding": (batch.error_bursts_sliding, sql.ERROR_BURSTS_SLIDING_SQL),
    "url_minute_counts": (batch.url_minute_counts, sql.URL_MINUTE_COUNTS_SQL),
    "hot_urls": (batch.hot_urls, sql.HOT_URLS_SQL),
    "hot_urls_sliding": (batch.hot_urls_sliding, sql.HOT_URLS_SLIDING_SQL),
    "threshold_sweep": (batch.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    "error_burst_causes": (batch.error_burst_causes, sql.ERROR_BURST_CAUSES_SQL),
    "purchase_funnel": (batch.purchase_funnel, sql.PURCHASE_FUNNEL_SQL),
    "co_viewed_products": (batch.co_viewed_products, sql.CO_VIEWED_PRODUCTS_SQL),
    "user_agent_traffic": (batch.user_agent_traffic, sql.USER_AGENT_TRAFFIC_SQL),
    "incremental_request_load": (batch.incremental_request_load, sql.INCREMENTAL_REQUEST_LOAD_SQL),
    "backfill_alert_replay": (replays.backfill_alert_replay, sql.BACKFILL_ALERT_REPLAY_SQL),
    "error_burst_episodes": (batch.error_burst_episodes, sql.ERROR_BURST_EPISODES_SQL),
    "auth_failure_bursts": (batch.auth_failure_bursts, sql.AUTH_FAILURE_BURSTS_SQL),
    "crawler_minutes": (batch.crawler_minutes, sql.CRAWLER_MINUTES_SQL),
    "client_sessions": (batch.client_sessions, sql.CLIENT_SESSIONS_SQL),
    "top_clients": (batch.top_clients, sql.TOP_CLIENTS_SQL),
    "distinct_clients_per_url": (batch.distinct_clients_per_url, sql.DISTINCT_CLIENTS_PER_URL_SQL),
    "error_rate_by_url": (batch.error_rate_by_url, sql.ERROR_RATE_BY_URL_SQL),
    "not_found_urls": (batch.not_found_urls, sql.NOT_FOUND_URLS_SQL),
    "dedupe_log_lines": (batch.dedupe_log_lines, sql.DEDUPE_LOG_LINES_SQL),
    "parse_defect_summary": (batch.parse_defect_summary, sql.PARSE_DEFECT_SUMMARY_SQL),
    "buffered_lines": (batch.buffered_lines, sql.BUFFERED_LINES_SQL),
    "quarantine_bad_lines": (batch.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL),
    "dedupe_topic_retries": (batch.dedupe_topic_retries, sql.DEDUPE_TOPIC_RETRIES_SQL),
    "product_ranking_job": (batch.product_ranking_job, sql.PRODUCT_RANKING_ROWS_SQL),
    "report_append": (batch.report_append, sql.REPORT_APPEND_SQL),
    "report_upsert": (batch.report_upsert, sql.PRODUCT_RANKING_SQL),
    "import_product_docs": (batch.import_product_docs, sql.IMPORT_PRODUCT_DOCS_SQL),
    "product_doc_dedupe": (batch.product_doc_dedupe, sql.PRODUCT_DOC_DEDUPE_SQL),
    "latest_alert_snapshots": (batch.latest_alert_snapshots, sql.LATEST_ALERT_SNAPSHOTS_SQL),
    "alert_first_seen": (batch.alert_first_seen, sql.ALERT_FIRST_SEEN_SQL),
    "monitor_restart_gaps": (batch.monitor_restart_gaps, sql.MONITOR_RESTART_GAPS_SQL),
    "snapshot_retry_duplicates": (batch.snapshot_retry_duplicates, sql.SNAPSHOT_RETRY_DUPLICATES_SQL),
}

# Results that are empty at this scale would let two broken plans agree.
MAY_BE_EMPTY = {"monitor_restart_gaps", "auth_failure_bursts", "crawler_minutes"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    job, query = CASES[name]
    rows = assert_same_rows(job(spark, sf001), duck, query)
    if name not in MAY_BE_EMPTY:
        assert rows > 0


@pytest.fixture(scope="module")
def odd():
    folder = scale_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scales")
    con = duck_over(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    job, query = CASES[name]
    assert_same_rows(job(spark, folder), con, query)
