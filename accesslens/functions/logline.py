"""The access-log line grammar as column expressions.

A line reads ``<host> - - [<time>] "<request>" <status> <bytes>``. The status and the byte count
are the last two tokens; everything before them must match the fixed frame, so a user name in
place of the second ``-`` is rejected while double quotes inside the request survive. Trailing
spaces are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.timefmt import wallclock_seconds

# Groups: host, time text, request, status, bytes.
# The whole text must match: a carriage return or line break after the byte count makes a line malformed,
# and within the request every character but a line break is allowed.
LINE_PATTERN = r'^([^\n]*?) - - \[([^\n]*?)\] "([^\n]*)" ([+-]?\d+) (-|[+-]?\d+) *\z'

# What follows the host: it is the text before the first of these in every valid line.
HOST_END = " - - ["

# Requests starting with one of these (case-sensitive) are split into method, resource and
# protocol; every other request gets three empty parts.
SPLIT_PREFIXES = ("GET", "POST")


def _starts_with_any(text: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | text.startswith(p)
    return cond


def request_parts(request: Column, prefixes: tuple[str, ...] = SPLIT_PREFIXES) -> dict[str, Column]:
    """Method, resource and protocol of a request text.

    Requests starting with one of ``prefixes`` are split at every single space: parts one to
    three, ``""`` where missing, later parts ignored. Other requests give three empty strings
    and a null request gives three nulls.
    """
    parts = F.split(request, " ")
    splittable = _starts_with_any(request, prefixes)
    out = {}
    for i, name in enumerate(("method", "resource", "protocol")):
        out[name] = F.when(request.isNull(), F.lit(None).cast("string")).when(
            splittable, F.coalesce(F.get(parts, i), F.lit(""))
        ).otherwise(F.lit(""))
    return out


def _once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` computed exactly once per row.

    The fields come out of a one-element ``inline`` generator. Filters on them stay above the
    generator, so the optimizer cannot copy the expressions into a pushed-down predicate and
    run each regular expression again there.
    """
    packed = F.inline(F.array(F.struct(*[v.alias(k) for k, v in fields.items()])))
    return df.select("*", packed)


def classify_lines(df: DataFrame, text_col: str = "text", prefixes: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """Add the typed fields of cleaned log lines plus ``valid``, true exactly for a
    well-formed event: ``host, ts_raw, request, status, bytes, sec, valid``.

    A line is valid when it matches ``LINE_PATTERN``, its time reads as a real wall-clock time,
    the status fits ``int``, the byte count fits ``bigint`` (``-`` is 0), and a request starting
    with one of ``prefixes`` holds a space. Each capture is computed once per line.
    """
    text = F.col(text_col)
    # One regular-expression pass writes the five groups separated by NUL, then a split takes
    # them apart. A line that itself holds a NUL is extracted group by group instead.
    joined = F.split(F.regexp_replace(text, LINE_PATTERN, "$1\u0000$2\u0000$3\u0000$4\u0000$5"), "\u0000")
    one_by_one = F.when(text.rlike(LINE_PATTERN), F.array(*[F.regexp_extract(text, LINE_PATTERN, i) for i in range(1, 6)]))
    parts = _once(df, {"_groups": F.when(F.instr(text, "\u0000") == 0, joined).otherwise(one_by_one)})
    g = F.when(F.size("_groups") == 5, F.col("_groups"))
    captured = parts.withColumns(
        {
            "host": F.coalesce(g[0], F.lit("")),
            "ts_raw": F.coalesce(g[1], F.lit("")),
            "request": F.coalesce(g[2], F.lit("")),
            # Empty exactly when the line does not match: the status group needs a digit.
            "_status_text": F.coalesce(g[3], F.lit("")),
            "_bytes_text": F.coalesce(g[4], F.lit("")),
        }
    ).drop("_groups")
    bytes_text = F.col("_bytes_text")
    request = F.col("request")
    typed = _once(
        captured,
        {
            "status": F.col("_status_text").try_cast("int"),
            "bytes": F.when(bytes_text == "-", F.lit(0).cast("bigint")).otherwise(bytes_text.try_cast("bigint")),
            "sec": wallclock_seconds(F.col("ts_raw")),
            "_request_ok": ~_starts_with_any(request, prefixes) | request.contains(" "),
        },
    )
    valid = (
        (F.col("_status_text") != "")
        & F.col("sec").isNotNull()
        & F.col("status").isNotNull()
        & F.col("bytes").isNotNull()
        & F.col("_request_ok")
    )
    return typed.withColumn("valid", valid).drop("_status_text", "_bytes_text", "_request_ok")


def render_line(host: Column, ts_raw: Column, request: Column, status: Column, nbytes: Column) -> Column:
    """A normalised log line: numbers in plain decimal, no trailing spaces."""
    return F.concat(
        host,
        F.lit(" - - ["),
        ts_raw,
        F.lit('] "'),
        request,
        F.lit('" '),
        status.cast("string"),
        F.lit(" "),
        nbytes.cast("string"),
    )
