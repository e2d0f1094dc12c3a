"""The lockout rule: the documented cases, independence of hosts and a brute-force model."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accesslens.operators.lockout import DEFAULT_POLICY, LockoutPolicy, blocked_requests, bucket_transitions, lockouts_for_policies, login_lockouts
from accesslens.operators.security import lockout_policy_sweep

from . import models

F, S, N = 401, 200, 304

CASES = {
    "third_failure_not_blocked": ([(0, F), (5, F), (10, F), (11, S)], [3]),
    "twenty_seconds_inside": ([(0, F), (10, F), (20, F), (21, S)], [3]),
    "twenty_one_seconds_outside": ([(0, F), (10, F), (21, F), (22, S)], []),
    "anchored_not_sliding": ([(0, F), (15, F), (25, F), (30, F), (31, N)], []),
    "success_resets": ([(0, F), (1, F), (2, S), (3, F), (4, N)], []),
    "other_statuses_do_not_reset": ([(0, F), (1, N), (2, F), (3, N), (4, F), (5, N)], [5]),
    "three_hundred_seconds_inside": ([(6, F), (7, F), (8, F), (68, S), (308, N), (309, N)], [3, 4]),
    "blocked_failures_do_not_count": ([(0, F), (1, F), (2, F), (300, F), (301, F), (302, F), (303, F), (304, N)], [3, 4, 5]),
    "first_event_after_block_counts": ([(0, F), (1, F), (2, F), (303, F), (304, F), (305, F), (306, N)], [6]),
    "order_within_one_second": ([(0, N), (0, F), (0, F), (0, F), (0, S)], [4]),
}


def frame(spark, rows):
    return spark.createDataFrame(rows, "host string, sec long, line_id long, status int")


def case_rows(name, host):
    events, _ = CASES[name]
    return [(host, 1000 + t, i, status) for i, (t, status) in enumerate(events)]


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, name):
    blocked = blocked_requests(frame(spark, case_rows(name, "h")))
    assert sorted(r.line_id for r in blocked.collect()) == CASES[name][1]


def test_cases_together_are_independent(spark):
    rows = []
    for k, name in enumerate(sorted(CASES)):
        rows += [(h, t, lid + 100 * k, s) for h, t, lid, s in case_rows(name, name)]
    got = sorted((r.host, r.line_id % 100) for r in blocked_requests(frame(spark, rows)).collect())
    assert got == sorted((name, i) for name in CASES for i in CASES[name][1])


def test_trigger_is_not_blocked(spark):
    rows = case_rows("third_failure_not_blocked", "h")
    found = login_lockouts(frame(spark, rows)).collect()
    assert [(r.trigger_line_id, r.start_sec, r.end_sec) for r in found] == [(2, 1010, 1310)]


attempts = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 1200), st.sampled_from([401, 401, 401, 200, 304])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=attempts)
def test_matches_brute_force(spark, rows):
    # Times straddle an hour boundary, where failures also reach into the next bucket.
    events = [(h, 3000 + t, i, s) for i, (h, t, s) in enumerate(rows)]
    df = frame(spark, events)
    want_lock, want_blocked = models.lockout_fold(events)
    got_lock = sorted(tuple(r) for r in login_lockouts(df).collect())
    assert got_lock == sorted(want_lock)
    assert sorted(r.line_id for r in blocked_requests(df).collect()) == sorted(want_blocked)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=attempts)
def test_policies_in_one_pass(spark, rows):
    events = [(h, 3000 + t, i, s) for i, (h, t, s) in enumerate(rows)]
    df = frame(spark, events)
    policies = [LockoutPolicy(3, 20, 300), LockoutPolicy(5, 60, 900), LockoutPolicy(2, 5, 30)]
    found = lockouts_for_policies(df, policies).collect()
    for i, p in enumerate(policies):
        want, _ = models.lockout_fold(events, p.failures, p.within_s, p.block_s)
        got = sorted((r.host, r.trigger_line_id, r.start_sec, r.end_sec) for r in found if r.policy == i)
        assert got == sorted(want)
    sweep = {(r.failures, r.within_s, r.block_s): (r.lockouts, r.blocked) for r in lockout_policy_sweep(df, policies).collect()}
    for p in policies:
        want, blocked = models.lockout_fold(events, p.failures, p.within_s, p.block_s)
        assert sweep[(p.failures, p.within_s, p.block_s)] == (len(want), len(blocked))


def test_login_resource_limits_attempts(spark):
    rows = [("h", 1000 + t, t, 401, "/other" if t == 1 else "/login") for t in range(4)] + [("h", 1010, 10, 304, "/x")]
    df = spark.createDataFrame(rows, "host string, sec long, line_id long, status int, resource string")
    only_login = blocked_requests(df, LockoutPolicy(login_resource="/login"))
    assert sorted(r.line_id for r in only_login.collect()) == [10]
    any_path = blocked_requests(df)
    assert sorted(r.line_id for r in any_path.collect()) == [3, 10]


def test_policy_fields_as_keywords(spark):
    rows = [("h", 1000 + t, t, 401) for t in (0, 30, 60, 90, 120)] + [("h", 1200, 99, 304)]
    df = frame(spark, rows)
    assert login_lockouts(df).count() == 0
    assert [r.trigger_line_id for r in login_lockouts(df, within_s=60).collect()] == [60]
    assert sorted(r.line_id for r in blocked_requests(df, within_s=60).collect()) == [90, 99, 120]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=attempts)
def test_states_pass_through_many_buckets(spark, rows):
    """Buckets of a minute or less, so that blocks last for several and counts cross their ends."""
    events = [(h, 3000 + t, i, s) for i, (h, t, s) in enumerate(rows)]
    policies = [LockoutPolicy(), LockoutPolicy(4, 60, 100), LockoutPolicy(1, 5, 30)]
    found = lockouts_for_policies(frame(spark, events), policies, bucket_s=20).collect()
    for i, p in enumerate(policies):
        want, _ = models.lockout_fold(events, p.failures, p.within_s, p.block_s)
        assert sorted((r.host, r.trigger_line_id, r.start_sec, r.end_sec) for r in found if r.policy == i) == sorted(want)


def test_an_hour_has_few_transitions_however_many_attempts():
    counts = []
    for per_second in (1, 20):
        secs = [7200 + i // per_second for i in range(3600 * per_second)]
        counts.append(len(bucket_transitions(secs, [1] * len(secs), 7200, 10800, DEFAULT_POLICY)))
    assert max(counts) < 3600 + 300 + 40
    assert len(bucket_transitions([8000, 8001, 9000], [1, 1, 1], 7200, 10800, DEFAULT_POLICY)) == 0


def test_events_stay_in_place_when_lockouts_are_few(spark, tmp_path):
    rows = [("h", 1000 + t, t, 401) for t in range(5)] + [(f"other{i}", 1000 + i, 100 + i, 200) for i in range(50)]
    frame(spark, rows).write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    few = blocked_requests(events)
    assert "Exchange hashpartitioning" not in plan(few) and "BroadcastHashJoin" in plan(few)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = blocked_requests(events)
        assert "SortMergeJoin" in plan(many)
        assert sorted(r.line_id for r in many.collect()) == sorted(r.line_id for r in few.collect()) == [3, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
