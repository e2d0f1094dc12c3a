"""Collector rows: requests already split into fields by the edge nodes.

Delivery is at least once, so a ``request_id`` can arrive several times as identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.logline import SPLIT_PREFIXES, request_parts
from accesslens.functions.timefmt import calendar_fields, day_of_seconds, seconds_of_ntz
from accesslens.operators.traffic import total_of
from accesslens.sources.access_log import require_columns

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("edge", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
EDGE_COLUMNS = [f.name for f in EDGE_SCHEMA.fields]
EDGE_EVENT_COLUMNS = ("request_id", "edge", "host", "ts", "sec", "request", "method", "resource", "protocol", "status", "bytes")


def read_edge_requests(spark: SparkSession, path: str) -> DataFrame:
    """Collector rows, checked against their schema."""
    df = spark.read.parquet(path)
    require_columns(df, {f.name: f.dataType for f in EDGE_SCHEMA.fields}, "edge requests")
    return df


def dedupe_edge_requests(edge: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies are identical, so any one of them stands for all.
    Copies are combined by a hash aggregate before the shuffle."""
    return edge.distinct()


def _no_offset_time(ts: Column) -> Column:
    sec = seconds_of_ntz(ts)
    f = calendar_fields(sec)
    return F.format_string(
        "%s:%02d:%02d:%02d", F.date_format(day_of_seconds(sec), "dd/MMM/yyyy"), f["hour"], f["minute"], f["second"]
    )


def render_edge_requests(edge: DataFrame, offset: str = "-0400") -> DataFrame:
    """``(request_id, line)``: each row written as an access-log line; ``-`` for null bytes;
    a null line when host, time, request or status is missing."""
    complete = F.col("host").isNotNull() & F.col("logged_at").isNotNull() & F.col("request").isNotNull() & F.col(
        "status"
    ).isNotNull()
    line = F.concat(
        F.col("host"),
        F.lit(" - - ["),
        _no_offset_time(F.col("logged_at")),
        F.lit(f" {offset}] \""),
        F.col("request"),
        F.lit('" '),
        F.col("status").cast("string"),
        F.lit(" "),
        F.coalesce(F.col("bytes").cast("string"), F.lit("-")),
    )
    return edge.select("request_id", F.when(complete, line).alias("line"))


def _complete(edge: DataFrame):
    return (
        F.col("host").isNotNull()
        & (F.trim(F.col("host")) != "")
        & F.col("logged_at").isNotNull()
        & F.col("request").isNotNull()
        & F.col("status").isNotNull()
    )


def edge_events(edge: DataFrame, prefixes: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """Typed events of complete, de-duplicated collector rows: host trimmed, ``ts`` =
    ``logged_at``, ``sec`` its wall-clock seconds, request split, null bytes as 0."""
    kept = dedupe_edge_requests(edge.where(_complete(edge)))
    parts = request_parts(F.col("request"), prefixes)
    return kept.select(
        "request_id",
        "edge",
        F.trim(F.col("host")).alias("host"),
        F.col("logged_at").alias("ts"),
        seconds_of_ntz(F.col("logged_at")).alias("sec"),
        "request",
        parts["method"].alias("method"),
        parts["resource"].alias("resource"),
        parts["protocol"].alias("protocol"),
        "status",
        F.coalesce(F.col("bytes"), F.lit(0).cast("bigint")).alias("bytes"),
    )


def incomplete_edge_requests(edge: DataFrame) -> DataFrame:
    """One row per ``request_id`` that ``edge_events`` rejects, columns unchanged."""
    return dedupe_edge_requests(edge.where(~_complete(edge)))


def edge_requests_per_edge_hour(events: DataFrame, width_s: int = 3600) -> DataFrame:
    """``(edge, start_sec, requests, total_bytes)`` over typed collector events."""
    start = (F.col("sec") - F.pmod(F.col("sec"), F.lit(width_s))).alias("start_sec")
    return events.groupBy("edge", start).agg(
        F.count(F.lit(1)).alias("requests"), total_of("bytes").alias("total_bytes")
    )
