"""Reference SQL (DuckDB dialect) for the batch jobs whose result SQL can state.

Each constant is one self-contained query over the input tables registered
as views under their names (access_lines, topic_messages, alert_docs,
report_docs). The test suite runs them in DuckDB and compares the rows with
the Spark jobs. They restate the parsing rules independently: tokens split
at single spaces, regular expressions with ASCII classes, strict time shape.
"""

# The typed request table of every access_lines row, repeats kept.
PARSED_REQUESTS = r"""
WITH lines AS (
    SELECT file_name, line_no, value,
           string_split(value, ' ') AS tok,
           regexp_extract(value, '(?s)\[(.*?)\]', 1) AS time_text
    FROM access_lines
),
requests AS (
    SELECT file_name, line_no, value,
           tok[1] AS ip,
           CASE WHEN regexp_full_match(time_text,
                    '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') END AS timestamp,
           regexp_extract(value, '"(\w+) ', 1) AS method,
           regexp_extract(value, '(?s)"\w+ (.*?) HTTP', 1) AS url,
           regexp_extract(value, '(?s)(HTTP/\d.\d)"', 1) AS protocol,
           TRY_CAST(regexp_extract(tok[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS status,
           TRY_CAST(regexp_extract(tok[10], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS size
    FROM lines
),
timed AS (
    SELECT *, CAST(epoch(timestamp) AS BIGINT) AS e FROM requests WHERE timestamp IS NOT NULL
)
"""

PARSE_ACCESS_LOG_SQL = PARSED_REQUESTS + """
SELECT file_name, line_no, ip, timestamp, method, url, protocol, status, size FROM requests
"""

READ_LOG_LINES_SQL = "SELECT file_name, line_no, value FROM access_lines"

URL_COUNTS_SQL = PARSED_REQUESTS + """
SELECT url, count(*) AS count FROM requests GROUP BY url
"""

PRODUCT_URL_COUNTS = PARSED_REQUESTS + """,
product_urls AS (
    SELECT url,
           regexp_extract(url, '(?s)products/(.*?)\\?id', 1) AS "Name",
           regexp_extract(url, 'id=(\\d+)', 1) AS "ID",
           count(*) AS count
    FROM requests WHERE contains(url, 'products') GROUP BY url
)
"""

PRODUCT_RANKING_SQL = PRODUCT_URL_COUNTS + """
SELECT url, "Name", "ID", count FROM product_urls
"""

PRODUCT_RANKING_ROWS_SQL = PRODUCT_URL_COUNTS + """
SELECT "Name", "ID", count FROM product_urls
"""

REPORT_APPEND_SQL = PRODUCT_URL_COUNTS + """
SELECT "Name", "ID", count FROM product_urls
UNION ALL
SELECT "Name", "ID", count FROM product_urls
"""

TOP_PRODUCTS_SQL = PRODUCT_URL_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, url) AS INTEGER) AS rank,
       url, "Name", "ID", count
FROM product_urls ORDER BY count DESC, url LIMIT 5
"""

PRODUCT_TOTALS_SQL = PRODUCT_URL_COUNTS + """
SELECT "Name", "ID", sum(count)::BIGINT AS count, count(*) AS urls FROM product_urls GROUP BY "Name", "ID"
"""

PATH_COUNTS_SQL = PARSED_REQUESTS + """
SELECT split_part(url, '?', 1) AS path, count(*) AS count FROM requests WHERE url <> '' GROUP BY 1
"""

METHOD_COUNTS_SQL = PARSED_REQUESTS + """
SELECT method, status, count(*) AS count FROM requests GROUP BY method, status
"""

HOURLY_COUNTS_SQL = PARSED_REQUESTS + """
SELECT to_timestamp(e // 3600 * 3600) AS start_time, to_timestamp(e // 3600 * 3600 + 3600) AS end_time,
       count(*) AS count
FROM timed GROUP BY e // 3600
"""

STATUS_MATRIX_FIXED_SQL = PARSED_REQUESTS + """
SELECT to_timestamp(e // 3600 * 3600) AS start_time, to_timestamp(e // 3600 * 3600 + 3600) AS end_time,
       nullif(count(*) FILTER (WHERE status = 200), 0) AS status_200,
       nullif(count(*) FILTER (WHERE status = 301), 0) AS status_301,
       nullif(count(*) FILTER (WHERE status = 302), 0) AS status_302,
       nullif(count(*) FILTER (WHERE status = 304), 0) AS status_304,
       nullif(count(*) FILTER (WHERE status = 400), 0) AS status_400,
       nullif(count(*) FILTER (WHERE status = 401), 0) AS status_401,
       nullif(count(*) FILTER (WHERE status = 403), 0) AS status_403,
       nullif(count(*) FILTER (WHERE status = 404), 0) AS status_404,
       nullif(count(*) FILTER (WHERE status = 429), 0) AS status_429,
       nullif(count(*) FILTER (WHERE status = 500), 0) AS status_500,
       nullif(count(*) FILTER (WHERE status = 503), 0) AS status_503
FROM timed GROUP BY e // 3600
"""

STATUS_CLASS_HOURLY_SQL = PARSED_REQUESTS + """,
classed AS (
    SELECT e // 3600 * 3600 AS h,
           CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class
    FROM timed
)
SELECT to_timestamp(h) AS start_time, status_class, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY h) AS share
FROM classed GROUP BY h, status_class
"""

REQUESTS_PER_MINUTE_SQL = PARSED_REQUESTS + """
SELECT to_timestamp(e // 60 * 60) AS start_time, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM timed GROUP BY e // 60
"""

BYTES_PER_HOUR_SQL = PARSED_REQUESTS + """
SELECT to_timestamp(e // 3600 * 3600) AS start_time, count(*) AS requests, count(size) AS sized,
       coalesce(sum(CAST(size AS BIGINT)), 0)::BIGINT AS bytes
FROM timed GROUP BY e // 3600
"""

HOURLY_UNIQUE_CLIENTS_SQL = PARSED_REQUESTS + """
SELECT to_timestamp(e // 3600 * 3600) AS start_time, count(*) AS requests,
       count(DISTINCT ip) FILTER (WHERE ip <> '') AS clients
FROM timed GROUP BY e // 3600
"""

SERVER_HOURLY_COUNTS_SQL = PARSED_REQUESTS + """
SELECT string_split(file_name, '/')[-2] AS server, to_timestamp(e // 3600 * 3600) AS start_time,
       count(*) AS count
FROM timed GROUP BY 1, e // 3600
"""

ERROR_REQUESTS_SQL = PARSED_REQUESTS + """
SELECT file_name, line_no, timestamp, url, status FROM requests WHERE status IN (404, 500)
"""

ERROR_WINDOW_COUNTS = PARSED_REQUESTS + """,
error_windows AS (
    SELECT status, count(*) AS count, e // 120 * 120 AS s FROM timed
    WHERE status IN (404, 500) GROUP BY status, e // 120
)
"""

ERROR_WINDOW_COUNTS_SQL = ERROR_WINDOW_COUNTS + """
SELECT status, count, to_timestamp(s) AS start_time, to_timestamp(s + 120) AS end_time FROM error_windows
"""

ERROR_BURSTS_SQL = ERROR_WINDOW_COUNTS + """
SELECT status, count, to_timestamp(s) AS start_time, to_timestamp(s + 120) AS end_time
FROM error_windows WHERE count > 5
"""

ERROR_BURSTS_SLIDING_SQL = PARSED_REQUESTS + """,
starts AS (
    SELECT status, e // 60 * 60 AS s FROM timed WHERE status IN (404, 500)
    UNION ALL
    SELECT status, e // 60 * 60 - 60 AS s FROM timed WHERE status IN (404, 500)
)
SELECT status, count(*) AS count, to_timestamp(s) AS start_time, to_timestamp(s + 120) AS end_time
FROM starts GROUP BY status, s HAVING count(*) > 5
"""

URL_MINUTE_COUNTS_SQL = PARSED_REQUESTS + """
SELECT url, count(*) AS count, to_timestamp(e // 60 * 60) AS start_time, to_timestamp(e // 60 * 60 + 60) AS end_time
FROM timed GROUP BY url, e // 60
"""

HOT_URLS_SQL = PARSED_REQUESTS + """
SELECT url, count(*) AS count, to_timestamp(e // 60 * 60) AS start_time, to_timestamp(e // 60 * 60 + 60) AS end_time
FROM timed GROUP BY url, e // 60 HAVING count(*) > 20
"""

HOT_URLS_SLIDING_SQL = PARSED_REQUESTS + """,
starts AS (
    SELECT url, e // 30 * 30 AS s FROM timed
    UNION ALL
    SELECT url, e // 30 * 30 - 30 AS s FROM timed
)
SELECT url, count(*) AS count, to_timestamp(s) AS start_time, to_timestamp(s + 60) AS end_time
FROM starts GROUP BY url, s HAVING count(*) > 20
"""

THRESHOLD_SWEEP_SQL = PARSED_REQUESTS + """,
error_groups AS (SELECT count(*) AS c FROM timed WHERE status IN (404, 500) GROUP BY status, e // 120),
url_groups AS (SELECT count(*) AS c FROM timed GROUP BY url, e // 60),
thresholds AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(1, 51))
SELECT threshold,
       (SELECT count(*) FROM error_groups WHERE c > threshold) AS error_alerts,
       (SELECT count(*) FROM url_groups WHERE c > threshold) AS url_alerts
FROM thresholds
"""

ERROR_BURST_EPISODES_SQL = ERROR_WINDOW_COUNTS + """,
bursts AS (SELECT status, count, s FROM error_windows WHERE count > 5),
flagged AS (
    SELECT *, CASE WHEN lag(s) OVER (PARTITION BY status ORDER BY s) = s - 120 THEN 0 ELSE 1 END AS new_episode
    FROM bursts
),
numbered AS (SELECT *, sum(new_episode) OVER (PARTITION BY status ORDER BY s) AS episode FROM flagged)
SELECT status, to_timestamp(min(s)) AS start_time, to_timestamp(max(s) + 120) AS end_time,
       count(*) AS windows, sum(count)::BIGINT AS requests
FROM numbered GROUP BY status, episode
"""

AUTH_FAILURE_BURSTS_SQL = PARSED_REQUESTS + """
SELECT ip, to_timestamp(e // 300 * 300) AS start_time, count(*) AS count, count(DISTINCT url) AS urls
FROM timed WHERE ip <> '' AND status IN (401, 403)
GROUP BY ip, e // 300 HAVING count(*) > 10
"""

CRAWLER_MINUTES_SQL = PARSED_REQUESTS + """
SELECT ip, to_timestamp(e // 60 * 60) AS start_time, count(*) AS count
FROM timed WHERE ip <> '' GROUP BY ip, e // 60 HAVING count(*) > 60
"""

CLIENT_VISITS = PARSED_REQUESTS + """,
clients AS (SELECT ip, timestamp, url, e FROM timed WHERE ip <> ''),
gaps AS (
    SELECT *, CASE WHEN e - lag(e) OVER (PARTITION BY ip ORDER BY e) <= 1800 THEN 0 ELSE 1 END AS new_session
    FROM clients
),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY e ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
"""

CLIENT_SESSIONS_SQL = CLIENT_VISITS + """
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS requests,
       count(DISTINCT url) AS urls
FROM numbered GROUP BY ip, session
"""

TOP_CLIENTS_SQL = PARSED_REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank, ip, count(*) AS count
FROM requests GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 20
"""

DISTINCT_CLIENTS_PER_URL_SQL = PARSED_REQUESTS + """
SELECT url, count(DISTINCT ip) AS clients, count(*) AS requests
FROM requests WHERE url <> '' AND ip <> '' GROUP BY url
"""

ERROR_RATE_BY_URL_SQL = PARSED_REQUESTS + """
SELECT url, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate
FROM requests WHERE status IS NOT NULL AND url <> '' GROUP BY url
"""

NOT_FOUND_URLS_SQL = PARSED_REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM requests WHERE status = 404 AND url <> '' GROUP BY url ORDER BY count(*) DESC, url LIMIT 20
"""

PRODUCT_HOURLY_TOP3_SQL = PARSED_REQUESTS + """,
hourly AS (
    SELECT e // 3600 * 3600 AS h, url, count(*) AS count FROM timed
    WHERE contains(url, 'products') GROUP BY e // 3600, url
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY count DESC, url) AS rank FROM hourly)
SELECT to_timestamp(h) AS start_time, CAST(rank AS INTEGER) AS rank, url,
       regexp_extract(url, '(?s)products/(.*?)\\?id', 1) AS "Name",
       regexp_extract(url, 'id=(\\d+)', 1) AS "ID", count
FROM ranked WHERE rank <= 3
"""

DEDUPE_LOG_LINES_SQL = """
SELECT file_name, line_no, any_value(value) AS value FROM access_lines GROUP BY file_name, line_no
"""

PARSE_DEFECT_SUMMARY_SQL = PARSED_REQUESTS + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE timestamp IS NULL) AS no_time,
       count(*) FILTER (WHERE url = '') AS no_request,
       count(*) FILTER (WHERE status IS NULL) AS no_status,
       count(*) FILTER (WHERE size IS NULL) AS no_size,
       count(*) FILTER (WHERE protocol = '') AS no_protocol
FROM requests GROUP BY file_name
"""

QUARANTINE_BAD_LINES_SQL = PARSED_REQUESTS + """
SELECT file_name, line_no, value,
       CASE WHEN timestamp IS NULL THEN 'no_time' WHEN url = '' THEN 'no_request' ELSE 'no_status' END AS reason
FROM requests WHERE timestamp IS NULL OR url = '' OR status IS NULL
"""

BUFFERED_LINES_SQL = r"""
WITH once AS (
    SELECT file_name, line_no, any_value(value) AS value FROM access_lines GROUP BY file_name, line_no
),
parsed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(regexp_extract(value, '(?s)\[(.*?)\]', 1),
                    '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                THEN try_strptime(regexp_extract(value, '(?s)\[(.*?)\]', 1), '%d/%b/%Y:%H:%M:%S %z') END AS timestamp
    FROM once
),
ahead AS (
    SELECT *, max(timestamp) OVER (PARTITION BY file_name ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
    FROM parsed
)
SELECT file_name, line_no, timestamp, CAST(epoch(ahead) - epoch(timestamp) AS BIGINT) AS behind_seconds
FROM ahead WHERE timestamp IS NOT NULL AND epoch(ahead) - epoch(timestamp) > 60
"""

DEDUPE_TOPIC_RETRIES_SQL = """
SELECT "partition", "offset", "timestamp", "key", "value" FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "key", "value" ORDER BY "offset") AS n FROM topic_messages
) WHERE n = 1
"""

OBJECT_ID_TIME = "to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT)"

LATEST_ALERT_SNAPSHOTS_SQL = f"""
WITH docs AS (SELECT *, {OBJECT_ID_TIME} AS written FROM alert_docs),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY collection, status, url, start_time
                                 ORDER BY written DESC, count DESC, end_time DESC) AS n,
           count(*) OVER (PARTITION BY collection, status, url, start_time) AS snapshots
    FROM docs
)
SELECT collection, status, url, start_time, end_time, count, written AS last_written, snapshots
FROM ranked WHERE n = 1
"""

ALERT_FIRST_SEEN_SQL = f"""
WITH docs AS (SELECT *, {OBJECT_ID_TIME} AS written FROM alert_docs),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY collection, status, url, start_time ORDER BY written, count) AS n
    FROM docs
)
SELECT collection, status, url, start_time, written AS first_written, count AS first_count,
       CAST(epoch(written) - epoch(start_time) AS BIGINT) AS delay_seconds
FROM ranked WHERE n = 1
"""

MONITOR_RESTART_GAPS_SQL = f"""
WITH docs AS (SELECT *, {OBJECT_ID_TIME} AS written FROM alert_docs),
ordered AS (
    SELECT *, lag(count) OVER (PARTITION BY collection, status, url, start_time ORDER BY written, _id) AS previous_count
    FROM docs
)
SELECT collection, status, url, start_time, written, previous_count, count, _id
FROM ordered WHERE count < previous_count
"""

SNAPSHOT_RETRY_DUPLICATES_SQL = f"""
WITH docs AS (SELECT *, {OBJECT_ID_TIME} AS written FROM alert_docs)
SELECT min(_id) AS kept_id, collection, status, url, start_time, count, count(*) - 1 AS extra
FROM docs GROUP BY collection, status, url, count, start_time, end_time, written
HAVING count(*) > 1
"""

IMPORT_PRODUCT_DOCS = f"""
WITH valid AS (
    SELECT _id, doc, {OBJECT_ID_TIME} AS created_at FROM report_docs
    WHERE collection = 'product_ranking' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
),
products AS (
    SELECT _id, created_at,
           json_extract_string(doc, '$.Name') AS "Name",
           json_extract_string(doc, '$.ID') AS "ID",
           CASE WHEN json_type(doc, '$.count') = 'OBJECT' THEN TRY_CAST(json_extract_string(doc, '$.count."$numberLong"') AS BIGINT)
                WHEN json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.count') AS BIGINT)
           END AS count
    FROM valid
)
"""

IMPORT_PRODUCT_DOCS_SQL = IMPORT_PRODUCT_DOCS + """
SELECT _id, created_at, "Name", "ID", count FROM products
"""

PRODUCT_DOC_DEDUPE_SQL = IMPORT_PRODUCT_DOCS + """
SELECT "Name", "ID", count, arg_min(_id, (created_at, _id)) AS first_id, count(*) AS copies
FROM products GROUP BY "Name", "ID", count
"""

ERROR_BURST_CAUSES_SQL = PARSED_REQUESTS + """,
windowed AS (SELECT *, e // 120 * 120 AS s FROM timed),
bursts AS (
    SELECT status, s, count(*) AS count, count(DISTINCT ip) FILTER (WHERE ip <> '') AS clients, count(DISTINCT url) AS urls
    FROM windowed WHERE status IN (404, 500) GROUP BY status, s HAVING count(*) > 5
),
top AS (
    SELECT status, s, url, count(*) AS n FROM windowed WHERE status IN (404, 500) GROUP BY status, s, url
    QUALIFY row_number() OVER (PARTITION BY status, s ORDER BY n DESC, url) = 1
),
everything AS (SELECT s, count(*) AS n FROM windowed GROUP BY s)
SELECT status, to_timestamp(s) AS start_time, to_timestamp(s + 120) AS end_time, count, everything.n AS all_requests,
       clients, urls, top.url AS top_url, top.n AS top_url_count
FROM bursts JOIN top USING (status, s) JOIN everything USING (s)
"""

PURCHASE_FUNNEL_SQL = CLIENT_VISITS + """,
products AS (
    SELECT ip, session, min(e) AS began, min(e) FILTER (WHERE contains(url, 'products')) AS product
    FROM numbered GROUP BY ip, session
),
carts AS (
    SELECT p.*, (SELECT min(e) FROM numbered n WHERE n.ip = p.ip AND n.session = p.session
                 AND split_part(url, '?', 1) = '/cart' AND e >= p.product) AS cart
    FROM products p
),
checkouts AS (
    SELECT c.*, (SELECT min(e) FROM numbered n WHERE n.ip = c.ip AND n.session = c.session
                 AND split_part(url, '?', 1) = '/checkout' AND e >= c.cart) AS checkout
    FROM carts c
)
SELECT to_timestamp(began // 3600 * 3600) AS start_time, count(*) AS visits, count(product) AS product_visits,
       count(cart) AS cart_visits, count(checkout) AS checkout_visits
FROM checkouts GROUP BY began // 3600
"""

CO_VIEWED_PRODUCTS_SQL = CLIENT_VISITS + r""",
views AS (
    SELECT DISTINCT ip, session, regexp_extract(url, '(?s)products/(.*?)\?id', 1) AS name, regexp_extract(url, 'id=(\d+)', 1) AS id
    FROM numbered WHERE contains(url, 'products')
),
seen AS (SELECT * FROM views WHERE name <> '' AND id <> ''),
totals AS (SELECT name, id, count(*) AS n FROM seen GROUP BY name, id),
pairs AS (
    SELECT a.name AS name_a, a.id AS id_a, b.name AS name_b, b.id AS id_b, count(*) AS visits
    FROM seen a JOIN seen b USING (ip, session)
    WHERE a.name < b.name OR a.name = b.name AND a.id < b.id GROUP BY ALL
)
SELECT name_a, id_a, name_b, id_b, visits, a.n AS visits_a, b.n AS visits_b, visits / (a.n + b.n - visits) AS similarity
FROM pairs JOIN totals a ON a.name = name_a AND a.id = id_a JOIN totals b ON b.name = name_b AND b.id = id_b
"""

USER_AGENT_TRAFFIC_SQL = PARSED_REQUESTS + r"""
SELECT regexp_extract(value, '"[^"]*" "([^"]*)"\r*$', 1) AS user_agent, count(*) AS requests,
       count(DISTINCT ip) FILTER (WHERE ip <> '') AS clients, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       coalesce(sum(size), 0)::BIGINT AS bytes
FROM requests GROUP BY 1
"""

INCREMENTAL_REQUEST_LOAD_SQL = PARSED_REQUESTS + """
SELECT DISTINCT requests.file_name, requests.line_no, ip, requests.timestamp, method, url, protocol, status, size,
       strftime(requests.timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       (epoch(requests.timestamp)::BIGINT % 86400 // 3600)::INTEGER AS hour
FROM requests
"""

BACKFILL_ALERT_REPLAY_SQL = PARSED_REQUESTS + """
SELECT 'error_bursts' AS collection, status, NULL AS url, count(*) AS count,
       to_timestamp(e // 120 * 120) AS start_time, to_timestamp(e // 120 * 120 + 120) AS end_time
FROM timed WHERE status IN (404, 500) GROUP BY status, e // 120 HAVING count(*) > 5
UNION ALL
SELECT 'hot_urls', NULL, url, count(*), to_timestamp(e // 60 * 60), to_timestamp(e // 60 * 60 + 60)
FROM timed GROUP BY url, e // 60 HAVING count(*) > 20
"""

VISITS_LOST_TO_ERRORS_SQL = PARSED_REQUESTS + """,
gaps AS (
    SELECT ip, url, status, e, CASE WHEN e - lag(e) OVER (PARTITION BY ip ORDER BY e) <= 1800 THEN 0 ELSE 1 END AS new_session
    FROM timed WHERE ip <> ''
),
visits AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY e ROWS UNBOUNDED PRECEDING) AS visit FROM gaps),
answers AS (SELECT ip, visit, max(e) FILTER (WHERE status BETWEEN 100 AND 499) AS last_answer FROM visits GROUP BY ip, visit),
failing AS (
    SELECT ip, visit, url, count(*) AS n, max(e) AS last_failure
    FROM visits WHERE status BETWEEN 500 AND 599 GROUP BY ip, visit, url
)
SELECT url, CAST(sum(n) AS BIGINT) AS failures, count(*) AS visits,
       count(*) FILTER (WHERE last_answer IS NULL OR last_answer <= last_failure) AS lost,
       count(*) FILTER (WHERE last_answer IS NULL OR last_answer <= last_failure) / count(*) AS lost_share
FROM failing JOIN answers USING (ip, visit) GROUP BY url
"""

GUESSED_ACCOUNTS_SQL = PARSED_REQUESTS.replace("FROM access_lines", "FROM login_lines") + """,
tries AS (SELECT ip, string_split(value, ' ')[3] AS account, timestamp, status, e // 300 AS w FROM timed WHERE ip <> ''),
bursts AS (SELECT ip, w FROM tries WHERE status IN (401, 403) GROUP BY ip, w HAVING count(*) > 10),
guessed AS (
    SELECT ip, account, count(DISTINCT w) AS bursts, count(*) AS refusals, min(timestamp) AS first_refused
    FROM tries JOIN bursts USING (ip, w) WHERE status IN (401, 403) AND account NOT IN ('', '-') GROUP BY ip, account
)
SELECT g.ip, g.account, g.bursts, g.refusals, g.first_refused,
       (SELECT min(t.timestamp) FROM tries t WHERE t.ip = g.ip AND t.account = g.account
        AND t.status BETWEEN 200 AND 399 AND t.timestamp > g.first_refused) AS let_in
FROM guessed g
"""

PRODUCT_RANK_CHANGES_SQL = IMPORT_PRODUCT_DOCS + """,
counts AS (SELECT created_at, "Name", "ID", CAST(sum(count) AS BIGINT) AS count FROM products WHERE count IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, rank() OVER (PARTITION BY created_at ORDER BY count DESC) AS place FROM counts),
reports AS (SELECT created_at, lag(created_at) OVER (ORDER BY created_at) AS before FROM (SELECT DISTINCT created_at FROM placed))
SELECT p.created_at, p."Name", p."ID", p.count, p.place, b.count AS previous_count, b.place AS previous_place
FROM placed p JOIN reports r ON r.created_at = p.created_at
LEFT JOIN placed b ON b.created_at = r.before AND b."Name" IS NOT DISTINCT FROM p."Name" AND b."ID" IS NOT DISTINCT FROM p."ID"
"""
