"""One event table from both sources: parsed web-server lines and collector rows.

Events are identified by ``(source, seq)``: ``('log', line_id)`` or ``('edge', request_id)``.
Where order matters it is ``(sec, source, seq)``, so collector rows sort before log lines in the
same second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.lockout import DEFAULT_POLICY, LockoutPolicy, blocked_events, login_lockouts
from accesslens.session import stored

SOURCE_EVENT_COLUMNS = (
    "source",
    "seq",
    "host",
    "sec",
    "ts",
    "request",
    "method",
    "resource",
    "protocol",
    "status",
    "bytes",
)


def all_source_events(log_events: DataFrame, edge_events: DataFrame) -> DataFrame:
    """The union of parsed log events and typed collector events with ``source`` and ``seq``."""
    rest = [c for c in SOURCE_EVENT_COLUMNS if c not in ("source", "seq")]
    log = log_events.select(F.lit("log").alias("source"), F.col("line_id").alias("seq"), *rest)
    edge = edge_events.select(F.lit("edge").alias("source"), F.col("request_id").alias("seq"), *rest)
    return log.unionByName(edge)


def blocked_requests_all_sources(events: DataFrame, policy: LockoutPolicy = DEFAULT_POLICY) -> DataFrame:
    """``(source, seq, host, sec, status, lockout_source, lockout_seq)``: the lockout rule over
    both sources together, each blocked event with the failure that started its block."""
    order = ["source", "seq"]
    lockouts = stored(login_lockouts(events, policy, "host", order), "lockouts")
    hit = blocked_events(events, lockouts, policy.block_s, "host", order)
    return hit.select(
        "source",
        "seq",
        "host",
        "sec",
        "status",
        F.col("trigger_source").alias("lockout_source"),
        F.col("trigger_seq").alias("lockout_seq"),
    )
