"""From raw lines to typed request events.

``parse_access_log`` is the one definition of a valid event that every report shares. All of
it is built-in column expressions, so scanning, cleaning, parsing and the first filter run in
one whole-stage-codegen span next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.logline import SPLIT_PREFIXES, classify_lines, render_line, request_parts
from accesslens.functions.text import clean_utf8
from accesslens.functions.timefmt import calendar_fields, ntz_of_seconds, time_label, wallclock_seconds

EVENT_COLUMNS = (
    "line_id",
    "host",
    "ts_raw",
    "ts",
    "sec",
    "request",
    "method",
    "resource",
    "protocol",
    "status",
    "bytes",
)

ON_ERROR = ("fail", "drop", "keep")


def _with_text(lines: DataFrame) -> DataFrame:
    return lines if "text" in lines.columns else lines.withColumn("text", clean_utf8(F.col("value")))


def parse_access_log(
    lines: DataFrame, on_error: str = "fail", prefixes: tuple[str, ...] = SPLIT_PREFIXES
) -> DataFrame:
    """Typed events of a table of log lines.

    ``lines`` holds ``value`` (raw bytes) or an already cleaned ``text``; its other columns
    (``line_id``, ``file_name``, ``line_no`` ...) are carried along. The result adds ``host,
    ts_raw, ts, sec, request, method, resource, protocol, status, bytes``.

    ``on_error`` decides what happens to lines that are not valid events: ``"fail"`` stops the
    job, ``"drop"`` leaves them out (they are what ``malformed_lines`` returns) and ``"keep"``
    keeps every line with a boolean ``valid`` column.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    carried = [c for c in lines.columns if c not in ("value", "text")]
    parsed = classify_lines(_with_text(lines), "text", prefixes)
    parts = request_parts(F.col("request"), prefixes)
    events = parsed.select(
        *carried,
        "host",
        "ts_raw",
        ntz_of_seconds(F.col("sec")).alias("ts"),
        "sec",
        "request",
        parts["method"].alias("method"),
        parts["resource"].alias("resource"),
        parts["protocol"].alias("protocol"),
        "status",
        "bytes",
        "valid",
    )
    if on_error == "keep":
        return events
    if on_error == "fail":
        line_ref = F.col("line_id").cast("string") if "line_id" in carried else F.lit("?")
        checked = events.where(
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed access-log line "), line_ref))
            )
        )
        return checked.drop("valid")
    return events.where(F.col("valid")).drop("valid")


def malformed_lines(lines: DataFrame, prefixes: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """The lines of ``lines`` that are not valid events, with all their columns unchanged."""
    classified = classify_lines(_with_text(lines), "text", prefixes)
    return classified.where(~F.col("valid")).select(*[c for c in lines.columns if c != "text"])


def split_request(df: DataFrame, request_col: str = "request", prefixes: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """Add ``method``, ``resource`` and ``protocol`` split from ``request_col``."""
    parts = request_parts(F.col(request_col), prefixes)
    return df.withColumns({k: v for k, v in parts.items()})


def with_event_time(df: DataFrame, fields: bool = False, ts_raw_col: str = "ts_raw") -> DataFrame:
    """Add ``ts`` and ``sec`` from the first 20 characters of ``ts_raw``; with ``fields`` also
    ``year, month, day, hour, minute, second``. Independent of the session time zone."""
    sec = wallclock_seconds(F.col(ts_raw_col))
    out = df.withColumn("sec", sec).withColumn("ts", ntz_of_seconds(F.col("sec")))
    if fields:
        out = out.withColumns(calendar_fields(F.col("sec")))
    return out


def with_time_label(df: DataFrame, sec_col: str = "sec", offset: str = "-0400", label_col: str = "label") -> DataFrame:
    """Add ``label_col``: ``sec_col`` written as ``dd/Mon/yyyy:HH:mm:ss <offset>``."""
    return df.withColumn(label_col, time_label(F.col(sec_col), offset))


def render_log_lines(events: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_col``: the event written back as a normalised log line.

    Bytes logged as ``-`` come out as ``0``, signs and trailing spaces are gone; host, time
    text and request are unchanged.
    """
    return events.withColumn(
        line_col, render_line(F.col("host"), F.col("ts_raw"), F.col("request"), F.col("status"), F.col("bytes"))
    )


def filter_methods(events: DataFrame, methods: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """Keep events whose ``method`` equals one of ``methods`` exactly (case-sensitive)."""
    return events.where(F.col("method").isin(*methods))
