"""Plan shape: pruning and pushdown at the scan, no Python on the hot path, bounded rankings."""

from accesslens.plans import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(tables.top_hosts(spark, small_dir))
    assert "ReadSchema: struct<value:binary>" in text


def test_edge_scan_prunes_columns(spark, small_dir):
    text = plan_text(tables.edge_requests_per_edge_hour(spark, small_dir))
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_reports_run_without_python(spark, small_dir):
    for name in ("top_hosts", "top_resources", "busiest_clock_hours", "busiest_windows", "sliding_request_counts",
                 "top_hosts_per_day", "late_lines", "read_ordered_lines", "host_case_variants"):
        text = plan_text(getattr(tables, name)(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_top_k_is_a_distributed_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(tables.top_hosts(spark, small_dir))


def test_per_day_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(tables.top_hosts_per_day(spark, small_dir))
    assert "WindowGroupLimit" in text


WRITING = {"run_reports", "blocked_log_job", "write_ranked_report", "write_access_log", "ingest_access_log", "ingest_edge_requests"}
LAZY = sorted(
    n
    for n in dir(tables)
    if not n.startswith("_")
    and callable(getattr(tables, n))
    and getattr(getattr(tables, n), "__module__", "") == tables.__name__
    and n != "LogTables"
    and n not in WRITING
)


def test_no_all_pairs_join_and_no_row_udf(spark, small_dir):
    for name in LAZY:
        text = plan_text(getattr(tables, name)(spark, small_dir))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in text, (name, banned)
