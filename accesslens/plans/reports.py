"""The report jobs: the five reports from one raw log, or the blocked requests alone.

Run from the command line::

    python -m accesslens.plans.reports <access_log.parquet> <output folder>
    python -m accesslens.plans.reports --blocked-only <first.log> <second.log> ... <output folder>
"""

from __future__ import annotations

import argparse
import datetime
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.lockout import DEFAULT_POLICY, LockoutPolicy, blocked_requests
from accesslens.operators.parse import parse_access_log
from accesslens.operators.pseudonyms import pseudonymise
from accesslens.operators.traffic import busiest_clock_hours, top_hosts, top_resources
from accesslens.operators.visits import daily_revisions
from accesslens.operators.windows import busiest_windows
from accesslens.plans.ingest import ingest_access_log
from accesslens.session import stored
from accesslens.sources.access_log import clean_encoding, read_any_log
from accesslens.sources.sinks import read_text_lines, write_access_log, write_ranked_report

ALL_REPORTS = ("hosts", "resources", "hours", "F3-like", "blocked")


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def _write_reports(events: DataFrame, out_dir: str, reports, policy: LockoutPolicy, k: int) -> None:
    """Write the chosen reports. They are independent Spark jobs over the same event table, so
    they are submitted together and Spark runs their stages side by side."""

    def write_blocked() -> None:
        # The sorted writer reads its input twice, first to find the ranges; these are few of the events.
        blocked = stored(blocked_requests(events, policy).select("line_id", "line"), "blocked-requests")
        write_access_log(blocked, _join(out_dir, "blocked.txt"))

    writers = {
        "hosts": lambda: write_ranked_report(top_hosts(events, k), _join(out_dir, "hosts.txt"), ["host", "requests"]),
        "resources": lambda: write_ranked_report(top_resources(events, k), _join(out_dir, "resources.txt"), ["resource"]),
        "hours": lambda: write_ranked_report(busiest_windows(events, k=k), _join(out_dir, "hours.txt"), ["label", "requests"]),
        "F3-like": lambda: write_ranked_report(
            busiest_clock_hours(events, k), _join(out_dir, "F3-like.txt"), ["label", "requests"]
        ),
        "blocked": write_blocked,
    }
    chosen = [writers[name] for name in ALL_REPORTS if name in reports]
    with ThreadPoolExecutor(max_workers=len(chosen) or 1) as pool:
        for done in [pool.submit(w) for w in chosen]:
            done.result()


def run_reports(
    spark: SparkSession,
    input_path: str | Sequence[str],
    out_dir: str,
    reports=ALL_REPORTS,
    policy: LockoutPolicy = DEFAULT_POLICY,
    k: int = 10,
) -> None:
    """Read the raw log once and write the reports to ``out_dir``. ``input_path`` is a log table (a path ending in
    ``.parquet``) or plain text logs, whose order is that of the paths.

    The lines are cleaned, parsed and written once as a typed event table (``events/``, by
    day), with rejected lines unchanged in ``rejected/``; every report then reads only the
    columns it needs from that table. Each report is a text folder named after it
    (``hosts.txt`` ...); ``blocked.txt`` holds ordered part files. Blocked requests still count
    in every other report.
    """
    unknown = set(reports) - set(ALL_REPORTS)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    events = ingest_access_log(spark, input_path, _join(out_dir, "events"), _join(out_dir, "rejected"), check_counts=False)
    _write_reports(events, out_dir, reports, policy, k)


def blocked_log_job(spark: SparkSession, input_path: str | Sequence[str], out_dir: str, policy: LockoutPolicy = DEFAULT_POLICY) -> None:
    """Write only ``blocked.txt``: the blocked requests as normalised log lines, in input
    order. Malformed lines are left out and do not stop the job."""
    events = parse_access_log(clean_encoding(read_any_log(spark, input_path)), on_error="drop")
    write_access_log(blocked_requests(events, policy), _join(out_dir, "blocked.txt"))


def publish_revisions(events: DataFrame, files: DataFrame, path: str, run_dates: Sequence[datetime.date] | None = None) -> DataFrame:
    """Write the figures that the runs of ``run_dates`` (all, if none are given) publish to the table at ``path``.

    Revisions lie there by ``run_date``. A run replaces its own ones and keeps those of every other date. Returns the
    whole table (see ``daily_revisions``).
    """
    revisions = daily_revisions(events, files)
    chosen = revisions if run_dates is None else revisions.where(F.col("run_date").isin(*run_dates))
    chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    return events.sparkSession.read.schema(revisions.schema).parquet(path).select(*revisions.columns)


def write_pseudonymised_log(events: DataFrame, secret: str, path: str) -> DataFrame:
    """Write the events as a text log in ``line_id`` order with hosts replaced (see ``pseudonymise``); returns its rows."""
    named = pseudonymise(events, secret)
    write_access_log(named, path)
    return named


def read_reports(spark: SparkSession, out_dir: str, reports=ALL_REPORTS) -> DataFrame:
    """``(report, rank, line)``: the lines the report jobs wrote, in file order."""
    parts = [
        read_text_lines(spark, _join(out_dir, f"{name}.txt")).select(F.lit(name).alias("report"), "rank", "line")
        for name in reports
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Write the access-log reports.")
    parser.add_argument("input", nargs="+", help="access-log table (a path ending in .parquet), or plain text logs in order")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--blocked-only", action="store_true", help="write blocked.txt alone")
    args = parser.parse_args(argv)
    from accesslens.session import get_session

    spark = get_session("accesslens-reports")
    for path in args.input:
        if not os.path.exists(path) and "://" not in path:
            raise SystemExit(f"input not found: {path}")
    source = args.input[0] if len(args.input) == 1 else args.input
    if args.blocked_only:
        blocked_log_job(spark, source, args.output)
    else:
        run_reports(spark, source, args.output)


if __name__ == "__main__":
    main()
