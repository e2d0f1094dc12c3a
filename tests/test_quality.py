"""Data-quality reports on small made-up manifests, logs and collector rows."""

import datetime as dt

from accesslens.operators.quality import (
    chunked_prior_max,
    late_edge_rows,
    late_log_files,
    log_file_reconciliation,
    repeated_lines,
)

from .conftest import lines_frame


def manifest(spark, rows):
    return spark.createDataFrame(
        [(n, n.split("/")[0], dt.datetime(2026, 7, 1, o), dt.datetime(2026, 7, 1, s, tzinfo=dt.timezone.utc) + dt.timedelta(days=d))
         for n, o, s, d in rows],
        "file_name string, server string, opened_at timestamp_ntz, shipped_at timestamp",
    )


def test_late_log_files_counts_overtaking_files(spark):
    # Made-up manifest: a/1 ships two days late and is overtaken by a/2 and b/1; same-time opens never overtake.
    files = manifest(spark, [("a/1", 1, 3, 2), ("a/2", 2, 4, 0), ("b/1", 3, 5, 0), ("b/0", 1, 2, 0), ("c/9", 5, 6, 0)])
    got = {r.file_name: r.overtaken for r in late_log_files(files).collect()}
    assert got == {"a/1": 3}


def test_reconciliation(spark):
    files = manifest(spark, [("a/1", 1, 3, 0), ("a/2", 2, 4, 0)])
    lines = lines_frame(spark, ["x", "y"], file_name="a/1").unionByName(lines_frame(spark, ["z"], file_name="b/7"))
    got = sorted(tuple(r) for r in log_file_reconciliation(lines, files).collect())
    assert got == [("a/2", "no_lines", 0), ("b/7", "no_manifest", 1)]


def test_repeated_lines_in_runs(spark):
    lines = lines_frame(spark, ["a", "a", "a", "b", "", "", "a"])
    got = sorted((r.line_id, r.prev_line_id) for r in repeated_lines(lines).collect())
    assert got == [(2, 1), (3, 2), (6, 5)]


def test_prior_max_across_chunks(spark):
    rows = [("f", i, v) for i, v in enumerate([5, 1, 7, 3, 3, 9, 2, 8, 10, 1])]
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = [r.prior_max for r in chunked_prior_max(df, ["g"], "pos", "v", 3).orderBy("pos").collect()]
    want = [None] + [max(r[2] for r in rows[:i]) for i in range(1, len(rows))]
    assert got == want


def test_late_edge_rows(spark):
    t0 = dt.datetime(2026, 7, 1, 12)
    rx = dt.datetime(2026, 7, 1, 16, tzinfo=dt.timezone.utc)
    # Made-up collector rows: the third arrives after a row logged two hours later; copies are judged apart.
    rows = [
        (1, t0, rx),
        (2, t0 + dt.timedelta(hours=2), rx + dt.timedelta(seconds=1)),
        (3, t0 + dt.timedelta(minutes=30), rx + dt.timedelta(seconds=2)),
        (3, t0 + dt.timedelta(minutes=30), rx + dt.timedelta(seconds=3)),
        (4, t0 + dt.timedelta(hours=1, minutes=30), rx + dt.timedelta(seconds=4)),
    ]
    edge = spark.createDataFrame(
        [(i, "e", "h", lg, "GET / HTTP/1.0", 200, 1, r) for i, lg, r in rows],
        "request_id long, edge string, host string, logged_at timestamp_ntz, request string, status int, bytes long, received_at timestamp",
    )
    got = sorted((r.request_id, r.behind_s) for r in late_edge_rows(edge).collect())
    assert got == [(3, 5400), (3, 5400)]
