"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the log tables as Parquet: ``access_log.parquet`` (raw
lines), ``log_files.parquet`` (the file manifest) and ``edge_requests.parquet`` (collector
rows). Each function reads what it needs and returns a lazy DataFrame, except the jobs that
write files (``run_reports``, ``blocked_log_job``, ``write_*``, ``ingest_*``): they write into
a fresh folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.logline import HOST_END
from accesslens.operators import caching as cch
from accesslens.operators import combined as comb
from accesslens.operators import lockout as lock
from accesslens.operators import merging as mrg
from accesslens.operators import parse as prs
from accesslens.operators import quality as qual
from accesslens.operators import security as sec
from accesslens.operators import sketches as sk
from accesslens.operators import traffic as trf
from accesslens.operators import visits as vis
from accesslens.operators import windows as win
from accesslens.operators.lockout import LockoutPolicy
from accesslens.plans import ingest as ing
from accesslens.plans import reports as rep
from accesslens.session import scratch_path, stored
from accesslens.sources import access_log as src
from accesslens.sources import edge as edg
from accesslens.sources import sinks
from accesslens.sources.sinks import read_text_lines


class LogTables:
    """The log tables of one folder, read with their schemas checked."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.root = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def lines(self) -> DataFrame:
        return src.read_log_lines(self.spark, self.path("access_log"))

    @property
    def files(self) -> DataFrame:
        return src.read_log_files(self.spark, self.path("log_files"))

    @property
    def edge(self) -> DataFrame:
        return edg.read_edge_requests(self.spark, self.path("edge_requests"))

    def events(self) -> DataFrame:
        """Valid events of the raw log, with ``file_name`` and ``line_no`` carried."""
        return prs.parse_access_log(src.clean_encoding(self.lines), on_error="drop")

    def edge_events(self) -> DataFrame:
        return edg.edge_events(self.edge)

    def all_events(self) -> DataFrame:
        return comb.all_source_events(self.events(), self.edge_events())


# Lines and parsing -----------------------------------------------------------------------


def read_log_lines(spark, tables_dir):
    return LogTables(spark, tables_dir).lines.select("line_id", "value")


def read_ordered_lines(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return src.read_ordered_lines(t.lines, t.files)


def clean_encoding(spark, tables_dir):
    return src.clean_encoding(LogTables(spark, tables_dir).lines).select("line_id", "text")


def parse_access_log(spark, tables_dir):
    return LogTables(spark, tables_dir).events().select(*prs.EVENT_COLUMNS)


def malformed_lines(spark, tables_dir):
    return prs.malformed_lines(LogTables(spark, tables_dir).lines).select("line_id", "file_name", "line_no", "value")


def split_request(spark, tables_dir):
    return prs.split_request(LogTables(spark, tables_dir).edge).select(
        "request_id", "request", "method", "resource", "protocol"
    )


def with_event_time(spark, tables_dir):
    events = LogTables(spark, tables_dir).events().select("line_id", "ts_raw")
    return prs.with_event_time(events, fields=True).select(
        "line_id", "ts", "sec", "year", "month", "day", "hour", "minute", "second"
    )


def with_time_label(spark, tables_dir):
    return prs.with_time_label(LogTables(spark, tables_dir).events()).select("line_id", "sec", "label")


def render_log_lines(spark, tables_dir):
    return prs.render_log_lines(LogTables(spark, tables_dir).events()).select("line_id", "line")


def filter_methods(spark, tables_dir):
    return prs.filter_methods(LogTables(spark, tables_dir).events()).select(
        "line_id", "host", "sec", "method", "resource", "status", "bytes"
    )


# Traffic ---------------------------------------------------------------------------------


def requests_per_host(spark, tables_dir):
    return trf.requests_per_host(LogTables(spark, tables_dir).events())


def bytes_per_resource(spark, tables_dir):
    return trf.bytes_per_resource(LogTables(spark, tables_dir).events())


def requests_per_hour(spark, tables_dir):
    return trf.requests_per_hour(LogTables(spark, tables_dir).events())


def requests_per_host_per_hour(spark, tables_dir):
    return trf.requests_per_host_per_hour(LogTables(spark, tables_dir).events())


def top_hosts(spark, tables_dir):
    return trf.top_hosts(LogTables(spark, tables_dir).events())


def top_resources(spark, tables_dir):
    return trf.top_resources(LogTables(spark, tables_dir).events())


def busiest_clock_hours(spark, tables_dir):
    return trf.busiest_clock_hours(LogTables(spark, tables_dir).events())


def top_hosts_per_day(spark, tables_dir):
    return trf.top_hosts_per_day(LogTables(spark, tables_dir).events())


def top_resources_per_day(spark, tables_dir):
    return trf.top_resources_per_day(LogTables(spark, tables_dir).events())


def requests_by_hour_of_day(spark, tables_dir):
    return trf.requests_by_hour_of_day(LogTables(spark, tables_dir).events())


def top_resources_by_requests(spark, tables_dir):
    return trf.top_resources_by_requests(LogTables(spark, tables_dir).events())


def requests_per_server_per_hour(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return trf.requests_per_server_per_hour(t.events(), t.files)


def resource_bandwidth_rate(spark, tables_dir):
    return trf.resource_bandwidth_rate(LogTables(spark, tables_dir).events())


def status_mix_per_hour(spark, tables_dir):
    return trf.status_mix_per_hour(LogTables(spark, tables_dir).events())


def top_not_found_resources(spark, tables_dir):
    return trf.top_not_found_resources(LogTables(spark, tables_dir).events())


def top_hosts_by_bytes(spark, tables_dir):
    return trf.top_hosts_by_bytes(LogTables(spark, tables_dir).events())


def bytes_per_hour(spark, tables_dir):
    return trf.bytes_per_hour(LogTables(spark, tables_dir).events())


def unique_hosts_per_day(spark, tables_dir):
    return trf.unique_hosts_per_day(LogTables(spark, tables_dir).events())


def traffic_per_network(spark, tables_dir):
    return trf.traffic_per_network(LogTables(spark, tables_dir).events())


def cache_savings(spark, tables_dir):
    return cch.cache_savings(LogTables(spark, tables_dir).events())


def approx_top_hosts(spark, tables_dir):
    return sk.approx_top_hosts(LogTables(spark, tables_dir).events())


def approx_top_resources(spark, tables_dir):
    return sk.approx_top_resources(LogTables(spark, tables_dir).events())


def host_visits(spark, tables_dir):
    return vis.host_visits(LogTables(spark, tables_dir).events())


def host_retention(spark, tables_dir):
    return vis.host_retention(LogTables(spark, tables_dir).events())


def traffic_forecast(spark, tables_dir):
    return vis.traffic_forecast(LogTables(spark, tables_dir).events())


# Sliding windows -------------------------------------------------------------------------


def sliding_request_counts(spark, tables_dir):
    return win.sliding_request_counts(LogTables(spark, tables_dir).events())


def busiest_windows(spark, tables_dir):
    return win.busiest_windows(LogTables(spark, tables_dir).events())


def busiest_five_minute_windows(spark, tables_dir):
    return win.busiest_windows(LogTables(spark, tables_dir).events(), width_s=300)


def busiest_window_per_host(spark, tables_dir):
    return win.busiest_window_per_host(LogTables(spark, tables_dir).events())


def sliding_request_counts_per_host(spark, tables_dir):
    return win.sliding_request_counts_per_host(LogTables(spark, tables_dir).events())


# Lockouts --------------------------------------------------------------------------------


def login_lockouts(spark, tables_dir):
    return lock.login_lockouts(LogTables(spark, tables_dir).events())


BLOCKED_COLUMNS = ("line_id", "host", "sec", "request", "status", "bytes", "line")


def blocked_requests(spark, tables_dir):
    return _lockouts_and_blocked(spark, tables_dir)[1].select(*BLOCKED_COLUMNS)


def blocked_requests_login_path(spark, tables_dir):
    policy = LockoutPolicy(login_resource="/login")
    return lock.blocked_requests(LogTables(spark, tables_dir).events(), policy).select(*BLOCKED_COLUMNS)


def _lockouts_and_blocked(spark, tables_dir):
    """The lockouts, written once for all that use them, and the requests they block. Only the lines of
    locked-out hosts are parsed again for the latter."""
    t = LogTables(spark, tables_dir)
    text = src.clean_encoding(t.lines)
    lockouts = stored(lock.login_lockouts(prs.parse_access_log(text, on_error="drop")), "lockouts")
    suspects = lockouts.select(F.col("host").alias("_host")).distinct()
    lines = text.join(suspects, F.substring_index("text", HOST_END, 1) == F.col("_host"), "left_semi")
    return lockouts, lock.blocked_requests(prs.parse_access_log(lines, on_error="drop"), lockouts=lockouts)


def blocked_requests_per_host(spark, tables_dir):
    return sec.blocked_requests_per_host(*_lockouts_and_blocked(spark, tables_dir))


def lockouts_per_day(spark, tables_dir):
    return sec.lockouts_per_day(*_lockouts_and_blocked(spark, tables_dir))


def blocked_hosts_per_hour(spark, tables_dir):
    return sec.blocked_hosts_per_hour(*_lockouts_and_blocked(spark, tables_dir))


def slow_login_guessing(spark, tables_dir):
    events = LogTables(spark, tables_dir).events()
    return sec.slow_login_guessing(events, stored(lock.login_lockouts(events), "lockouts"))


def possible_break_ins(spark, tables_dir):
    events = LogTables(spark, tables_dir).events().select("line_id", "host", "sec", "method", "resource", "status", "bytes")
    events = stored(events.withColumn("resource", F.when(F.col("method") == "POST", F.col("resource"))), "typed-events")
    return sec.possible_break_ins(events, stored(lock.login_lockouts(events), "lockouts"))


def failed_logins_per_host(spark, tables_dir):
    return sec.failed_logins_per_host(LogTables(spark, tables_dir).events())


def blocked_bytes_per_resource(spark, tables_dir):
    _, blocked = _lockouts_and_blocked(spark, tables_dir)
    return sec.blocked_bytes_per_resource(blocked)


def busiest_failed_login_windows(spark, tables_dir):
    return sec.busiest_failed_login_windows(LogTables(spark, tables_dir).events())


def lockout_policy_sweep(spark, tables_dir):
    return sec.lockout_policy_sweep(LogTables(spark, tables_dir).events())


def repeat_lockouts(spark, tables_dir):
    return sec.repeat_lockouts(lock.login_lockouts(LogTables(spark, tables_dir).events()))


# Data quality ----------------------------------------------------------------------------


def offset_anomalies(spark, tables_dir):
    return qual.offset_anomalies(LogTables(spark, tables_dir).events())


def repeated_lines(spark, tables_dir):
    return qual.repeated_lines(LogTables(spark, tables_dir).lines)


def late_lines(spark, tables_dir):
    return qual.late_lines(LogTables(spark, tables_dir).events())


def late_log_files(spark, tables_dir):
    return qual.late_log_files(LogTables(spark, tables_dir).files)


def host_case_variants(spark, tables_dir):
    return qual.host_case_variants(LogTables(spark, tables_dir).events())


def malformed_lines_per_file(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return qual.malformed_lines_per_file(t.lines, t.files)


def log_file_reconciliation(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return qual.log_file_reconciliation(t.lines, t.files)


def late_edge_rows(spark, tables_dir):
    return qual.late_edge_rows(LogTables(spark, tables_dir).edge)


# Collector rows and both sources -----------------------------------------------------------


def dedupe_edge_requests(spark, tables_dir):
    return edg.dedupe_edge_requests(LogTables(spark, tables_dir).edge).select(*edg.EDGE_COLUMNS)


def render_edge_requests(spark, tables_dir):
    return edg.render_edge_requests(LogTables(spark, tables_dir).edge)


def edge_requests_per_edge_hour(spark, tables_dir):
    return edg.edge_requests_per_edge_hour(LogTables(spark, tables_dir).edge_events())


def all_source_events(spark, tables_dir):
    return LogTables(spark, tables_dir).all_events()


def top_hosts_all_sources(spark, tables_dir):
    return trf.top_hosts(LogTables(spark, tables_dir).all_events())


def top_resources_all_sources(spark, tables_dir):
    return trf.top_resources(LogTables(spark, tables_dir).all_events())


def busiest_windows_all_sources(spark, tables_dir):
    return win.busiest_windows(LogTables(spark, tables_dir).all_events())


def blocked_requests_all_sources(spark, tables_dir):
    return comb.blocked_requests_all_sources(LogTables(spark, tables_dir).all_events())


# Jobs that write files -------------------------------------------------------------------


def write_ranked_report(spark, tables_dir):
    """The hosts report written as a text file; returns the written lines."""
    out = scratch_path(spark, "hosts-report")
    sinks.write_ranked_report(trf.top_hosts(LogTables(spark, tables_dir).events()), out, ["host", "requests"])
    return read_text_lines(spark, out).select(F.col("rank").cast("int").alias("rank"), "line")


def write_access_log(spark, tables_dir):
    """The blocked requests written as log lines in input order; returns the written lines."""
    out = scratch_path(spark, "blocked-log")
    sinks.write_access_log(lock.blocked_requests(LogTables(spark, tables_dir).events()), out)
    return read_text_lines(spark, out)


def merge_server_logs(spark, tables_dir):
    """All servers' lines written as one text log for each day; returns every line with its place in them."""
    parsed = prs.parse_access_log(LogTables(spark, tables_dir).lines.withColumn("raw", F.col("value")), on_error="keep")
    timed = parsed.select("line_id", "file_name", F.when(F.col("valid"), F.col("sec")).alias("sec"), F.col("raw").alias("value"))
    placed = mrg.in_daily_order(mrg.with_nearest_time(stored(timed, "timed-lines")))
    placed = stored(placed, "merged-lines")
    sinks.write_daily_logs(placed, scratch_path(spark, "daily-logs"))
    return placed


def run_reports(spark, tables_dir):
    out = scratch_path(spark, "reports")
    rep.run_reports(spark, LogTables(spark, tables_dir).path("access_log"), out)
    return rep.read_reports(spark, out)


def blocked_log_job(spark, tables_dir):
    out = scratch_path(spark, "blocked-job")
    rep.blocked_log_job(spark, LogTables(spark, tables_dir).path("access_log"), out)
    return read_text_lines(spark, f"{out}/blocked.txt")


def daily_report_revisions(spark, tables_dir):
    """Every run's revisions, as found in the table that the runs write to."""
    t = LogTables(spark, tables_dir)
    return rep.publish_revisions(t.events(), t.files, scratch_path(spark, "revisions"))


def ingest_access_log(spark, tables_dir):
    out = scratch_path(spark, "ingest")
    t = LogTables(spark, tables_dir)
    return ing.ingest_access_log(spark, t.path("access_log"), f"{out}/events", f"{out}/quarantine")


def ingest_edge_requests(spark, tables_dir):
    out = scratch_path(spark, "ingest-edge")
    t = LogTables(spark, tables_dir)
    return ing.ingest_edge_requests(spark, t.path("edge_requests"), f"{out}/events", f"{out}/quarantine")
