"""Reference SQL for the table-folder reports, written for DuckDB.

Each constant states, in plain SQL over the tables ``access_log``, ``log_files`` and
``edge_requests`` (registered as views under those names), what one report returns. They are
independent formulations used to check the Spark plans: a dense one-row-per-second grid for
the sliding windows and a recursive walk for the lockout rule, which Spark never needs.
"""

from accesslens.functions.logline import LINE_PATTERN
from accesslens.functions.text import UTF8_SEQUENCE_HEX
from accesslens.functions.timefmt import MONTHS

_MONTH_ALT = "|".join(MONTHS)

# Lines decoded with invalid UTF-8 bytes dropped.
CLEANED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, value,
       decode(unhex(regexp_replace(hex(value), '{UTF8_SEQUENCE_HEX}', '\\1', 'g'))) AS text
FROM access_log
"""

_FIELDS_SQL = f"""
SELECT *,
  CASE WHEN bytes_text = '-' THEN 0::BIGINT ELSE TRY_CAST(bytes_text AS BIGINT) END AS bytes,
  TRY_CAST(status_text AS INTEGER) AS status,
  CASE WHEN regexp_full_match(substr(ts_raw, 1, 20), '\\d{{2}}/({_MONTH_ALT})/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_strptime(substr(ts_raw, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS ts
FROM (
  SELECT *,
    regexp_matches(text, '{LINE_PATTERN}') AS matched,
    regexp_extract(text, '{LINE_PATTERN}', 1) AS host,
    regexp_extract(text, '{LINE_PATTERN}', 2) AS ts_raw,
    regexp_extract(text, '{LINE_PATTERN}', 3) AS request,
    regexp_extract(text, '{LINE_PATTERN}', 4) AS status_text,
    regexp_extract(text, '{LINE_PATTERN}', 5) AS bytes_text
  FROM ({CLEANED_LINES_SQL})
)
"""

_SPLIT = """
  CASE WHEN starts_with(request, 'GET') OR starts_with(request, 'POST')
       THEN coalesce(str_split(request, ' ')[{i}], '') ELSE '' END"""

# Every line with its typed fields and a validity flag.
CLASSIFIED_LINES_SQL = f"""
SELECT *,
  coalesce(matched AND ts IS NOT NULL AND status IS NOT NULL AND bytes IS NOT NULL
           AND (NOT (starts_with(request, 'GET') OR starts_with(request, 'POST')) OR contains(request, ' ')),
           false) AS valid,
  epoch_us(ts) // 1000000 AS sec,
  {_SPLIT.format(i=1)} AS method,
  {_SPLIT.format(i=2)} AS resource,
  {_SPLIT.format(i=3)} AS protocol
FROM ({_FIELDS_SQL})
"""

# The valid events: the common input of the reports.
EVENTS_SQL = f"""
SELECT line_id, file_name, line_no, host, ts_raw, ts, sec, request, method, resource, protocol, status, bytes
FROM ({CLASSIFIED_LINES_SQL}) WHERE valid
"""

PARSED_EVENTS_SQL = f"""
SELECT line_id, host, ts_raw, ts, sec, request, method, resource, protocol, status, bytes FROM ({EVENTS_SQL})
"""

MALFORMED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, value FROM ({CLASSIFIED_LINES_SQL}) WHERE NOT valid
"""

CLEAN_ENCODING_SQL = f"SELECT line_id, text FROM ({CLEANED_LINES_SQL})"

READ_LOG_LINES_SQL = "SELECT line_id, value FROM access_log"


def _label(sec: str) -> str:
    return f"strftime(make_timestamp(({sec}) * 1000000), '%d/%b/%Y:%H:%M:%S') || ' -0400'"


WITH_TIME_LABEL_SQL = f"SELECT line_id, sec, {_label('sec')} AS label FROM ({EVENTS_SQL})"

WITH_EVENT_TIME_SQL = f"""
SELECT line_id, ts, sec, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
       hour(ts)::INT AS hour, minute(ts)::INT AS minute, second(ts)::INT AS second
FROM ({EVENTS_SQL})
"""

RENDER_LOG_LINES_SQL = f"""
SELECT line_id, host || ' - - [' || ts_raw || '] "' || request || '" ' || status::VARCHAR || ' ' || bytes::VARCHAR AS line
FROM ({EVENTS_SQL})
"""

FILTER_METHODS_SQL = f"""
SELECT line_id, host, sec, method, resource, status, bytes FROM ({EVENTS_SQL}) WHERE method IN ('GET', 'POST')
"""

REQUESTS_PER_HOST_SQL = f"SELECT host, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY host"

BYTES_PER_RESOURCE_SQL = f"""
SELECT resource, sum(bytes)::BIGINT AS total_bytes FROM ({EVENTS_SQL}) WHERE method IN ('GET', 'POST') GROUP BY resource
"""

REQUESTS_PER_HOUR_SQL = f"""
SELECT start_sec, {_label('start_sec')} AS label, requests
FROM (SELECT sec - sec % 3600 AS start_sec, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY 1)
"""

REQUESTS_PER_HOST_PER_HOUR_SQL = f"""
SELECT host, sec - sec % 3600 AS start_sec, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY 1, 2
"""

TOP_HOSTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, host))::INT AS rank, host, requests
FROM ({REQUESTS_PER_HOST_SQL}) ORDER BY rank LIMIT 10
"""

TOP_RESOURCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_bytes DESC, resource))::INT AS rank, resource, total_bytes
FROM ({BYTES_PER_RESOURCE_SQL}) ORDER BY rank LIMIT 10
"""

BUSIEST_CLOCK_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, start_sec))::INT AS rank, start_sec, label, requests
FROM ({REQUESTS_PER_HOUR_SQL}) ORDER BY rank LIMIT 10
"""

TOP_HOSTS_PER_DAY_SQL = f"""
SELECT day, rank, host, requests FROM (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY requests DESC, host))::INT AS rank, host, requests
  FROM (SELECT ts::DATE AS day, host, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY 1, 2)
) WHERE rank <= 10
"""

TOP_RESOURCES_PER_DAY_SQL = f"""
SELECT day, rank, resource, total_bytes FROM (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, resource))::INT AS rank, resource, total_bytes
  FROM (SELECT ts::DATE AS day, resource, sum(bytes)::BIGINT AS total_bytes FROM ({EVENTS_SQL})
        WHERE method IN ('GET', 'POST') GROUP BY 1, 2)
) WHERE rank <= 10
"""

REQUESTS_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour(ts)::INT AS hour, count(*) AS requests, count(DISTINCT ts::DATE) AS days FROM ({EVENTS_SQL}) GROUP BY 1
"""

TOP_RESOURCES_BY_REQUESTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, resource))::INT AS rank, resource, requests, total_bytes
FROM (SELECT resource, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes FROM ({EVENTS_SQL})
      WHERE method IN ('GET', 'POST') GROUP BY resource)
ORDER BY rank LIMIT 10
"""

REQUESTS_PER_SERVER_PER_HOUR_SQL = f"""
SELECT f.server, e.sec - e.sec % 3600 AS start_sec, count(*) AS requests
FROM ({EVENTS_SQL}) e LEFT JOIN (SELECT DISTINCT file_name, server FROM log_files) f USING (file_name)
GROUP BY 1, 2
"""


def _window_counts_sql(events_sql: str, width: int, key: str | None = None) -> str:
    """count(s) for every second of a dense grid from the first to the last event second."""
    if key is None:
        return f"""
WITH per_sec AS (SELECT sec, count(*) AS n FROM ({events_sql}) GROUP BY sec),
grid AS (SELECT range AS s FROM range((SELECT min(sec) FROM per_sec), (SELECT max(sec) FROM per_sec) + 1))
SELECT s, sum(coalesce(n, 0)) OVER (ORDER BY s ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS requests
FROM grid LEFT JOIN per_sec ON per_sec.sec = grid.s
"""
    return f"""
WITH per_sec AS (SELECT {key}, sec, count(*) AS n FROM ({events_sql}) GROUP BY 1, 2),
bounds AS (SELECT {key}, min(sec) AS lo, max(sec) AS hi FROM per_sec GROUP BY 1),
grid AS (SELECT {key}, unnest(range(lo, hi + 1)) AS s FROM bounds)
SELECT grid.{key}, s, sum(coalesce(n, 0)) OVER (PARTITION BY grid.{key} ORDER BY s
                                      ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS requests
FROM grid LEFT JOIN per_sec ON per_sec.{key} = grid.{key} AND per_sec.sec = grid.s
"""


def _busiest_windows_sql(events_sql: str, width: int) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY requests DESC, s))::INT AS rank, s AS start_sec, {_label('s')} AS label, requests::BIGINT AS requests
FROM ({_window_counts_sql(events_sql, width)}) WHERE requests > 0
ORDER BY rank LIMIT 10
"""


def _runs_sql(counts_sql: str, key: str | None = None) -> str:
    part = f"PARTITION BY {key}" if key else ""
    keycol = f"{key}, " if key else ""
    return f"""
SELECT {keycol}min(s) AS start_sec, max(s) + 1 AS end_sec, any_value(requests)::BIGINT AS requests FROM (
  SELECT *, sum(CASE WHEN requests = prev AND s = prev_s + 1 THEN 0 ELSE 1 END) OVER ({part} ORDER BY s) AS run
  FROM (SELECT *, lag(requests) OVER ({part} ORDER BY s) AS prev, lag(s) OVER ({part} ORDER BY s) AS prev_s
        FROM ({counts_sql}) WHERE requests > 0)
) GROUP BY {keycol}run
"""


BUSIEST_WINDOWS_SQL = _busiest_windows_sql(EVENTS_SQL, 3600)
BUSIEST_FIVE_MINUTE_WINDOWS_SQL = _busiest_windows_sql(EVENTS_SQL, 300)
BUSIEST_FAILED_LOGIN_WINDOWS_SQL = _busiest_windows_sql(f"SELECT * FROM ({EVENTS_SQL}) WHERE status = 401", 3600)
SLIDING_REQUEST_COUNTS_SQL = _runs_sql(_window_counts_sql(EVENTS_SQL, 3600))
# Per host, count(s) only changes where an event second enters (t - 3599) or leaves (t + 1) the
# window, so counting at those points (and at the host's first second) gives every run.
SLIDING_REQUEST_COUNTS_PER_HOST_SQL = f"""
WITH per_sec AS (SELECT host, sec, count(*) AS n FROM ({EVENTS_SQL}) GROUP BY 1, 2),
bounds AS (SELECT host, min(sec) AS lo, max(sec) AS hi FROM per_sec GROUP BY 1),
points AS (
  SELECT DISTINCT p.host, p.s FROM (
    SELECT host, sec - 3599 AS s FROM per_sec UNION ALL SELECT host, sec + 1 FROM per_sec
    UNION ALL SELECT host, lo FROM bounds) p
  JOIN bounds b ON b.host = p.host AND p.s BETWEEN b.lo AND b.hi),
counted AS (
  SELECT pt.host, pt.s, coalesce(sum(ps.n), 0) AS requests,
         coalesce(lead(pt.s) OVER (PARTITION BY pt.host ORDER BY pt.s), any_value(b.hi) + 1) AS next_s
  FROM points pt JOIN bounds b ON b.host = pt.host
  LEFT JOIN per_sec ps ON ps.host = pt.host AND ps.sec >= pt.s AND ps.sec < pt.s + 3600
  GROUP BY pt.host, pt.s),
lagged AS (SELECT *, lag(requests) OVER (PARTITION BY host ORDER BY s) AS prev FROM counted),
flagged AS (
  SELECT *, sum(CASE WHEN requests = prev THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY s) AS run FROM lagged)
SELECT host, min(s) AS start_sec, max(next_s) AS end_sec, any_value(requests)::BIGINT AS requests
FROM flagged WHERE requests > 0 GROUP BY host, run
"""

BUSIEST_WINDOW_PER_HOST_SQL = f"""
WITH per_sec AS (SELECT host, sec, count(*) AS n FROM ({EVENTS_SQL}) GROUP BY 1, 2),
lo AS (SELECT min(sec) AS lo FROM per_sec),
cand AS (SELECT DISTINCT host, greatest(sec - 3599, (SELECT lo FROM lo)) AS s FROM per_sec),
counted AS (
  SELECT c.host, c.s, sum(p.n) AS requests FROM cand c JOIN per_sec p
    ON p.host = c.host AND p.sec >= c.s AND p.sec < c.s + 3600 GROUP BY 1, 2)
SELECT host, s AS start_sec, {_label('s')} AS label, requests::BIGINT AS requests FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY requests DESC, s) AS r FROM counted) WHERE r = 1
"""


def _lockout_walk_sql(events_sql: str, failures: int = 3, within: int = 20, block: int = 300,
                      attempt_filter: str = "TRUE", ids: str = "line_id") -> str:
    """The lockout rule stepped one attempt at a time per host (a recursive CTE)."""
    id_list = [c.strip() for c in ids.split(",")]
    n_ids = ", ".join(f"n.{c}" for c in id_list)
    return f"""
WITH RECURSIVE att AS (
  SELECT host, sec, {ids}, status = 401 AS failed,
         row_number() OVER (PARTITION BY host ORDER BY sec, {ids}) AS rn
  FROM ({events_sql}) WHERE status IN (401, 200) AND ({attempt_filter})
),
walk(host, rn, sec, {ids}, b, a, c, trig) AS (
  SELECT host, rn, sec, {ids}, NULL::BIGINT, CASE WHEN failed THEN sec END,
         CASE WHEN failed THEN 1 ELSE 0 END, failed AND {failures} <= 1
  FROM att WHERE rn = 1
  UNION ALL
  SELECT n.host, n.rn, n.sec, {n_ids},
    CASE WHEN w.b IS NOT NULL AND n.sec - w.b <= {block} THEN w.b
         WHEN n.failed AND NOT (w.c = 0 OR n.sec - w.a > {within}) AND w.c + 1 >= {failures} THEN n.sec
         ELSE NULL END,
    CASE WHEN w.b IS NOT NULL AND n.sec - w.b <= {block} THEN w.a
         WHEN n.failed AND (w.c = 0 OR n.sec - w.a > {within}) THEN n.sec
         ELSE w.a END,
    CASE WHEN w.b IS NOT NULL AND n.sec - w.b <= {block} THEN w.c
         WHEN NOT n.failed THEN 0
         WHEN w.c = 0 OR n.sec - w.a > {within} THEN 1
         WHEN w.c + 1 >= {failures} THEN 0
         ELSE w.c + 1 END,
    NOT (w.b IS NOT NULL AND n.sec - w.b <= {block}) AND n.failed
        AND NOT (w.c = 0 OR n.sec - w.a > {within}) AND w.c + 1 >= {failures}
  FROM walk w JOIN att n ON n.host = w.host AND n.rn = w.rn + 1
)
SELECT host, {", ".join(f"{c} AS trigger_{c}" for c in id_list)}, sec AS start_sec, sec + {block} AS end_sec
FROM walk WHERE trig
"""


LOGIN_LOCKOUTS_SQL = _lockout_walk_sql(EVENTS_SQL)


def _blocked_sql(events_sql: str, lockouts_sql: str) -> str:
    return f"""
SELECT e.line_id, e.host, e.sec, e.request, e.status, e.bytes,
       e.host || ' - - [' || e.ts_raw || '] "' || e.request || '" ' || e.status::VARCHAR || ' ' || e.bytes::VARCHAR AS line
FROM ({events_sql}) e JOIN ({lockouts_sql}) l ON e.host = l.host
 AND (e.sec > l.start_sec OR (e.sec = l.start_sec AND e.line_id > l.trigger_line_id)) AND e.sec <= l.end_sec
"""


BLOCKED_REQUESTS_SQL = _blocked_sql(EVENTS_SQL, LOGIN_LOCKOUTS_SQL)
BLOCKED_REQUESTS_LOGIN_PATH_SQL = _blocked_sql(EVENTS_SQL, _lockout_walk_sql(EVENTS_SQL, attempt_filter="resource = '/login'"))

BLOCKED_REQUESTS_PER_HOST_SQL = f"""
SELECT l.host, l.lockouts, coalesce(b.blocked, 0) AS blocked, l.first_start_sec, l.last_start_sec
FROM (SELECT host, count(*) AS lockouts, min(start_sec) AS first_start_sec, max(start_sec) AS last_start_sec
      FROM ({LOGIN_LOCKOUTS_SQL}) GROUP BY host) l
LEFT JOIN (SELECT host, count(*) AS blocked FROM ({BLOCKED_REQUESTS_SQL}) GROUP BY host) b USING (host)
"""

LOCKOUTS_PER_DAY_SQL = f"""
SELECT day, coalesce(lockouts, 0) AS lockouts, coalesce(hosts, 0) AS hosts, coalesce(blocked, 0) AS blocked
FROM (SELECT make_timestamp(start_sec * 1000000)::DATE AS day, count(*) AS lockouts, count(DISTINCT host) AS hosts
      FROM ({LOGIN_LOCKOUTS_SQL}) GROUP BY 1) l
FULL OUTER JOIN (SELECT make_timestamp(sec * 1000000)::DATE AS day, count(*) AS blocked
      FROM ({BLOCKED_REQUESTS_SQL}) GROUP BY 1) b USING (day)
"""

FAILED_LOGINS_PER_HOST_SQL = f"""
SELECT host, count(*) FILTER (WHERE status = 401) AS failures, count(*) FILTER (WHERE status = 200) AS successes
FROM ({EVENTS_SQL}) GROUP BY host HAVING count(*) FILTER (WHERE status = 401) > 0
"""

BLOCKED_BYTES_PER_RESOURCE_SQL = f"""
SELECT e.resource, count(*) AS blocked, sum(e.bytes)::BIGINT AS total_bytes
FROM ({BLOCKED_REQUESTS_SQL}) b JOIN ({EVENTS_SQL}) e USING (line_id)
WHERE e.method IN ('GET', 'POST') GROUP BY e.resource
"""

REPEAT_LOCKOUTS_SQL = f"""
SELECT host, trigger_line_id, start_sec, gap_s FROM (
  SELECT *, start_sec - lag(end_sec) OVER (PARTITION BY host ORDER BY start_sec) AS gap_s FROM ({LOGIN_LOCKOUTS_SQL})
) WHERE gap_s IS NOT NULL
"""

OFFSET_ANOMALIES_SQL = f"""
SELECT line_id, file_name, ts_raw, offset_text FROM (
  SELECT *, trim(substr(ts_raw, 21)) AS offset_text FROM ({EVENTS_SQL})) WHERE offset_text <> '-0400'
"""

REPEATED_LINES_SQL = """
SELECT a.line_id, b.line_id AS prev_line_id, a.file_name, a.line_no
FROM access_log a JOIN access_log b ON a.file_name = b.file_name AND a.line_no = b.line_no + 1 AND a.value = b.value
"""

LATE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, sec, prior - sec AS behind_s FROM (
  SELECT *, max(sec) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ({EVENTS_SQL})) WHERE sec < prior
"""

LATE_LOG_FILES_SQL = """
SELECT a.file_name, a.server, a.opened_at, a.shipped_at, count(*) AS overtaken
FROM log_files a JOIN log_files b ON b.opened_at > a.opened_at AND b.shipped_at < a.shipped_at
GROUP BY 1, 2, 3, 4
"""

HOST_CASE_VARIANTS_SQL = f"""
SELECT lower(host) AS folded, list_sort(list(DISTINCT host)) AS variants, count(*) AS requests
FROM ({EVENTS_SQL}) GROUP BY 1 HAVING count(DISTINCT host) >= 2
"""

MALFORMED_LINES_PER_FILE_SQL = f"""
SELECT l.file_name, f.server, count(*) AS lines, count(*) FILTER (WHERE NOT l.valid) AS malformed
FROM ({CLASSIFIED_LINES_SQL}) l LEFT JOIN (SELECT DISTINCT file_name, server FROM log_files) f USING (file_name)
GROUP BY 1, 2
"""

LOG_FILE_RECONCILIATION_SQL = """
SELECT coalesce(a.file_name, f.file_name) AS file_name,
       CASE WHEN f.file_name IS NULL THEN 'no_manifest' ELSE 'no_lines' END AS problem,
       coalesce(a.lines, 0) AS lines
FROM (SELECT file_name, count(*) AS lines FROM access_log GROUP BY 1) a
FULL OUTER JOIN (SELECT DISTINCT file_name FROM log_files) f USING (file_name)
WHERE a.file_name IS NULL OR f.file_name IS NULL
"""

DEDUPE_EDGE_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) request_id, edge, host, logged_at, request, status, bytes, received_at FROM edge_requests
"""

_EDGE_TIME = "strftime(logged_at, '%d/%b/%Y:%H:%M:%S')"

RENDER_EDGE_REQUESTS_SQL = f"""
SELECT request_id,
  CASE WHEN host IS NOT NULL AND logged_at IS NOT NULL AND request IS NOT NULL AND status IS NOT NULL
       THEN host || ' - - [' || {_EDGE_TIME} || ' -0400] "' || request || '" ' || status::VARCHAR || ' '
            || coalesce(bytes::VARCHAR, '-') END AS line
FROM edge_requests
"""

SPLIT_REQUEST_SQL = f"""
SELECT request_id, request,
  CASE WHEN request IS NULL THEN NULL ELSE {_SPLIT.format(i=1)} END AS method,
  CASE WHEN request IS NULL THEN NULL ELSE {_SPLIT.format(i=2)} END AS resource,
  CASE WHEN request IS NULL THEN NULL ELSE {_SPLIT.format(i=3)} END AS protocol
FROM edge_requests
"""

EDGE_EVENTS_SQL = f"""
SELECT request_id, edge, trim(host) AS host, logged_at AS ts, epoch_us(logged_at) // 1000000 AS sec, request,
  {_SPLIT.format(i=1)} AS method, {_SPLIT.format(i=2)} AS resource, {_SPLIT.format(i=3)} AS protocol,
  status, coalesce(bytes, 0) AS bytes
FROM ({DEDUPE_EDGE_REQUESTS_SQL})
WHERE host IS NOT NULL AND trim(host) <> '' AND logged_at IS NOT NULL AND request IS NOT NULL AND status IS NOT NULL
"""

EDGE_REQUESTS_PER_EDGE_HOUR_SQL = f"""
SELECT edge, sec - sec % 3600 AS start_sec, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes
FROM ({EDGE_EVENTS_SQL}) GROUP BY 1, 2
"""

ALL_SOURCE_EVENTS_SQL = f"""
SELECT 'log' AS source, line_id AS seq, host, sec, ts, request, method, resource, protocol, status, bytes FROM ({EVENTS_SQL})
UNION ALL
SELECT 'edge' AS source, request_id AS seq, host, sec, ts, request, method, resource, protocol, status, bytes
FROM ({EDGE_EVENTS_SQL})
"""

TOP_HOSTS_ALL_SOURCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, host))::INT AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM ({ALL_SOURCE_EVENTS_SQL}) GROUP BY host) ORDER BY rank LIMIT 10
"""

TOP_RESOURCES_ALL_SOURCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_bytes DESC, resource))::INT AS rank, resource, total_bytes
FROM (SELECT resource, sum(bytes)::BIGINT AS total_bytes FROM ({ALL_SOURCE_EVENTS_SQL})
      WHERE method IN ('GET', 'POST') GROUP BY resource) ORDER BY rank LIMIT 10
"""

BUSIEST_WINDOWS_ALL_SOURCES_SQL = _busiest_windows_sql(ALL_SOURCE_EVENTS_SQL, 3600)

LATE_EDGE_ROWS_SQL = """
SELECT request_id, logged_at, received_at, epoch(mark - logged_at)::BIGINT AS behind_s FROM (
  SELECT *, max(logged_at) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
  FROM edge_requests WHERE logged_at IS NOT NULL)
WHERE logged_at < mark - INTERVAL 3600 SECOND
"""

READ_ORDERED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY f.shipped_at NULLS LAST, a.file_name, a.line_no, a.line_id) AS seq,
       a.line_id, a.file_name, a.line_no, a.value
FROM access_log a LEFT JOIN (SELECT file_name, min(shipped_at) AS shipped_at FROM log_files GROUP BY 1) f USING (file_name)
"""

BLOCKED_REQUESTS_ALL_SOURCES_SQL = f"""
SELECT e.source, e.seq, e.host, e.sec, e.status, l.trigger_source AS lockout_source, l.trigger_seq AS lockout_seq
FROM ({ALL_SOURCE_EVENTS_SQL}) e
JOIN ({_lockout_walk_sql(ALL_SOURCE_EVENTS_SQL, ids="source, seq")}) l ON e.host = l.host
 AND (e.sec > l.start_sec OR (e.sec = l.start_sec AND (e.source > l.trigger_source
      OR (e.source = l.trigger_source AND e.seq > l.trigger_seq))))
 AND e.sec <= l.end_sec
"""


def _sweep_row_sql(failures: int, within: int, block: int) -> str:
    lockouts = _lockout_walk_sql(EVENTS_SQL, failures, within, block)
    return f"""
SELECT {failures}::INT AS failures, {within}::INT AS within_s, {block}::INT AS block_s,
  (SELECT count(*) FROM ({lockouts})) AS lockouts,
  (SELECT count(DISTINCT host) FROM ({lockouts})) AS hosts,
  (SELECT count(*) FROM ({_blocked_sql(EVENTS_SQL, lockouts)})) AS blocked
"""


LOCKOUT_POLICY_SWEEP_SQL = " UNION ALL ".join(
    _sweep_row_sql(f, w, b) for f in (3, 5) for w in (20, 60) for b in (300, 900)
)

INGEST_ACCESS_LOG_SQL = f"""
SELECT line_id, file_name, line_no, host, ts_raw, ts, sec, request, method, resource, protocol, status, bytes
FROM ({EVENTS_SQL})
"""

INGEST_EDGE_REQUESTS_SQL = EDGE_EVENTS_SQL

WRITE_RANKED_REPORT_SQL = f"SELECT rank, host || ',' || requests::VARCHAR AS line FROM ({TOP_HOSTS_SQL})"

WRITE_ACCESS_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id) AS rank, line FROM ({BLOCKED_REQUESTS_SQL})
"""

BLOCKED_LOG_JOB_SQL = WRITE_ACCESS_LOG_SQL

RUN_REPORTS_SQL = f"""
SELECT 'hosts' AS report, rank::BIGINT AS rank, host || ',' || requests::VARCHAR AS line FROM ({TOP_HOSTS_SQL})
UNION ALL SELECT 'resources', rank::BIGINT, resource FROM ({TOP_RESOURCES_SQL})
UNION ALL SELECT 'hours', rank::BIGINT, label || ',' || requests::VARCHAR FROM ({BUSIEST_WINDOWS_SQL})
UNION ALL SELECT 'F3-like', rank::BIGINT, label || ',' || requests::VARCHAR FROM ({BUSIEST_CLOCK_HOURS_SQL})
UNION ALL SELECT 'blocked', rank, line FROM ({WRITE_ACCESS_LOG_SQL})
"""

STATUS_MIX_PER_HOUR_SQL = f"""
SELECT sec - sec % 3600 AS start_sec,
       CASE WHEN status >= 200 AND status < 600 THEN (status // 100)::VARCHAR || 'xx' ELSE 'other' END AS status_class,
       count(*) AS requests
FROM ({EVENTS_SQL}) GROUP BY 1, 2
"""

TOP_NOT_FOUND_RESOURCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, resource))::INT AS rank, resource, requests
FROM (SELECT split_part(request, ' ', 2) AS resource, count(*) AS requests FROM ({EVENTS_SQL}) WHERE status = 404 GROUP BY 1)
ORDER BY rank LIMIT 10
"""

TOP_HOSTS_BY_BYTES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_bytes DESC, host))::INT AS rank, host, total_bytes, requests
FROM (SELECT host, sum(bytes)::BIGINT AS total_bytes, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY host)
ORDER BY rank LIMIT 10
"""

BYTES_PER_HOUR_SQL = f"""
SELECT start_sec, {_label('start_sec')} AS label, requests, total_bytes
FROM (SELECT sec - sec % 3600 AS start_sec, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes
      FROM ({EVENTS_SQL}) GROUP BY 1)
"""

UNIQUE_HOSTS_PER_DAY_SQL = f"""
SELECT ts::DATE AS day, count(DISTINCT host) AS hosts, count(*) AS requests FROM ({EVENTS_SQL}) GROUP BY 1
"""

BLOCKED_HOSTS_PER_HOUR_SQL = f"""
SELECT start_sec, {_label('start_sec')} AS label, hosts, coalesce(blocked, 0) AS blocked
FROM (SELECT start_sec, count(DISTINCT host) AS hosts
      FROM (SELECT host, unnest(range(l.start_sec // 3600, l.end_sec // 3600 + 1)) * 3600 AS start_sec FROM ({LOGIN_LOCKOUTS_SQL}) l)
      GROUP BY start_sec)
LEFT JOIN (SELECT sec // 3600 * 3600 AS start_sec, count(*) AS blocked FROM ({BLOCKED_REQUESTS_SQL}) GROUP BY 1) USING (start_sec)
"""

# A run's number is that of the successes and triggers before it.
SLOW_LOGIN_GUESSING_SQL = f"""
SELECT host, arg_min(line_id, (sec, line_id)) FILTER (status = 401) AS first_line_id, arg_max(line_id, (sec, line_id)) FILTER (status = 401) AS last_line_id,
       min(sec) FILTER (status = 401) AS start_sec, max(sec) FILTER (status = 401) AS end_sec, count(*) FILTER (status = 401) AS failures
FROM (SELECT *, coalesce(sum((status = 200 OR triggers)::INT) OVER (PARTITION BY host ORDER BY sec, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
      FROM (SELECT e.*, line_id IN (SELECT trigger_line_id FROM ({LOGIN_LOCKOUTS_SQL})) AS triggers FROM ({EVENTS_SQL}) e
            WHERE status IN (200, 401) AND line_id NOT IN (SELECT line_id FROM ({BLOCKED_REQUESTS_SQL}))))
GROUP BY host, run HAVING count(*) FILTER (status = 401) >= 3 AND NOT bool_or(triggers)
"""

HOST_VISITS_SQL = f"""
SELECT host, min(sec) AS start_sec, max(sec) AS end_sec, count(*) AS requests, sum(bytes)::DECIMAL(38, 0) AS total_bytes,
       arg_min(request, (sec, line_id)) AS first_request, arg_max(request, (sec, line_id)) AS last_request
FROM (SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY sec, line_id) AS visit
      FROM (SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY host ORDER BY sec, line_id) > 1800, true)::INT AS begins FROM ({EVENTS_SQL})))
GROUP BY host, visit
"""

HOST_RETENTION_SQL = f"""
SELECT first_week::DATE AS first_week, (date_diff('day', first_week, week) // 7)::INT AS weeks_later, count(DISTINCT host) AS hosts
FROM (SELECT host, date_trunc('week', ts) AS week, min(date_trunc('week', ts)) OVER (PARTITION BY host) AS first_week FROM ({EVENTS_SQL}))
GROUP BY ALL
"""

# Every run looks again at all events that have arrived by then.
DAILY_REPORT_REVISIONS_SQL = f"""
WITH arrived AS (
  SELECT e.host, e.bytes, e.ts::DATE AS day, (f.shipped_at AT TIME ZONE 'UTC' - INTERVAL 4 HOUR)::DATE AS run_date
  FROM ({EVENTS_SQL}) e JOIN log_files f USING (file_name)),
runs AS (SELECT DISTINCT run_date, day FROM arrived)
SELECT r.run_date, day, row_number() OVER (PARTITION BY day ORDER BY r.run_date)::INT AS revision,
       count(*) AS requests, sum(a.bytes)::DECIMAL(38, 0) AS total_bytes, count(DISTINCT a.host) AS hosts
FROM runs r JOIN arrived a USING (day) WHERE a.run_date <= r.run_date GROUP BY r.run_date, day
"""

# Names in each network: the first groups of an address, or what follows each dot of a name.
TRAFFIC_PER_NETWORK_SQL = f"""
WITH hosts AS (
  SELECT *, regexp_full_match(host, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}') AS address,
         str_split(translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '.') AS parts
  FROM ({EVENTS_SQL})),
networks AS (
  SELECT *, unnest(CASE WHEN address THEN [array_to_string(parts[:n], '.') FOR n IN [1, 2, 3]]
                        ELSE [array_to_string(parts[n:], '.') FOR n IN range(2, len(parts) + 1)] END) AS network FROM hosts)
SELECT CASE WHEN address THEN 'address' ELSE 'domain' END AS kind, network, count(DISTINCT host) AS hosts, count(*) AS requests,
       sum(bytes)::DECIMAL(38, 0) AS total_bytes, count(*) FILTER (status = 401) AS failures
FROM networks WHERE network != '' GROUP BY 1, 2
"""

# The distinct resources since a resource's last request are those whose first request since then is new.
CACHE_SAVINGS_SQL = f"""
WITH requests AS MATERIALIZED (
  SELECT resource, bytes, row_number() OVER (ORDER BY sec, line_id) AS place, greatest(max(bytes) OVER (PARTITION BY resource), 0) AS size
  FROM ({EVENTS_SQL}) WHERE method = 'GET' AND status = 200),
placed AS MATERIALIZED (SELECT *, coalesce(lag(place) OVER (PARTITION BY resource ORDER BY place), 0) AS last FROM requests),
needed AS MATERIALIZED (
  SELECT r.place, r.bytes, sum(o.size) AS size FROM placed r JOIN placed o ON o.place > r.last AND o.place <= r.place AND o.last <= r.last
  WHERE r.last > 0 GROUP BY 1, 2)
SELECT capacity, (SELECT count(*) FROM requests) AS requests, count(n.place) AS hits, coalesce(sum(n.bytes), 0)::DECIMAL(38, 0) AS saved_bytes
FROM (SELECT (10 ** unnest(range(6, 12)))::BIGINT AS capacity) LEFT JOIN needed n ON n.size <= capacity GROUP BY capacity
"""

POSSIBLE_BREAK_INS_SQL = f"""
WITH events AS MATERIALIZED (SELECT * FROM ({EVENTS_SQL})),
attempts AS (
  SELECT *, coalesce(sum((status = 200)::INT) OVER (PARTITION BY host ORDER BY sec, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM events WHERE method = 'POST' AND resource = '/login' AND status IN (200, 401)),
runs AS (
  SELECT host, max(line_id) FILTER (status = 200) AS line_id, count(*) FILTER (status = 401) AS failures, min(sec) FILTER (status = 401) AS first_failure_sec
  FROM attempts GROUP BY host, run),
visits AS (
  SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY sec, line_id) AS visit
  FROM (SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY host ORDER BY sec, line_id) > 1800, true)::INT AS begins FROM events)),
places AS (
  SELECT line_id, host, sec, count(*) OVER later AS later_requests, coalesce(sum(bytes) OVER later, 0)::DECIMAL(38, 0) AS later_bytes FROM visits
  WINDOW later AS (PARTITION BY host, visit ORDER BY sec, line_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT line_id, p.host, p.sec, failures, first_failure_sec, line_id IN (SELECT line_id FROM ({BLOCKED_REQUESTS_SQL})) AS blocked, later_requests, later_bytes
FROM runs JOIN places p USING (line_id) WHERE failures >= 3
"""

MERGE_SERVER_LOGS_SQL = f"""
WITH timed AS (SELECT line_id, file_name, value, CASE WHEN valid THEN sec END AS sec FROM ({CLASSIFIED_LINES_SQL})),
filled AS (
  SELECT line_id, value, coalesce(last_value(sec IGNORE NULLS) OVER before, first_value(sec IGNORE NULLS) OVER after) AS sec FROM timed
  WINDOW before AS (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT line_id, day, row_number() OVER (PARTITION BY day ORDER BY sec, line_id) AS position, value
FROM (SELECT *, make_timestamp(sec * 1000000)::DATE AS day FROM filled)
"""
