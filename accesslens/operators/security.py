"""Reports built on the lockout rule: who was locked out, when, and what the blocks cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.logline import SPLIT_PREFIXES
from accesslens.functions.timefmt import day_of_seconds, time_label
from accesslens.operators.lockout import (
    DEFAULT_POLICY,
    LockoutPolicy,
    blocked_events,
    lockouts_for_policies,
    policy_table,
    unblocked_events,
)
from accesslens.operators.parse import filter_methods
from accesslens.operators.traffic import HOUR, total_of
from accesslens.operators.windows import busiest_windows
from accesslens.session import stored

# The policy grid compared by ``lockout_policy_sweep``: failures x window x block length.
SWEEP_FAILURES = (3, 5)
SWEEP_WITHIN_S = (20, 60)
SWEEP_BLOCK_S = (300, 900)


def failed_logins_per_host(events: DataFrame, failure_status: int = 401, success_status: int = 200) -> DataFrame:
    """``(host, failures, successes)`` for hosts with at least one failure, any path."""
    per_host = events.groupBy("host").agg(
        F.sum(F.when(F.col("status") == failure_status, 1).otherwise(0)).cast("bigint").alias("failures"),
        F.sum(F.when(F.col("status") == success_status, 1).otherwise(0)).cast("bigint").alias("successes"),
    )
    return per_host.where(F.col("failures") > 0)


def blocked_requests_per_host(lockouts: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(host, lockouts, blocked, first_start_sec, last_start_sec)`` per locked-out host."""
    per_host = lockouts.groupBy("host").agg(
        F.count(F.lit(1)).alias("lockouts"),
        F.min("start_sec").alias("first_start_sec"),
        F.max("start_sec").alias("last_start_sec"),
    )
    hits = blocked.groupBy("host").agg(F.count(F.lit(1)).alias("blocked"))
    return per_host.join(hits, "host", "left").select(
        "host", "lockouts", F.coalesce("blocked", F.lit(0).cast("bigint")).alias("blocked"), "first_start_sec", "last_start_sec"
    )


def lockouts_per_day(lockouts: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(day, lockouts, hosts, blocked)``: lockouts started, distinct hosts among them and
    blocked requests, per calendar day of their own second."""
    starts = lockouts.groupBy(day_of_seconds(F.col("start_sec")).alias("day")).agg(
        F.count(F.lit(1)).alias("lockouts"), F.count_distinct("host").alias("hosts")
    )
    hits = blocked.groupBy(day_of_seconds(F.col("sec")).alias("day")).agg(F.count(F.lit(1)).alias("blocked"))
    zero = F.lit(0).cast("bigint")
    return starts.join(hits, "day", "full_outer").select(
        "day",
        F.coalesce("lockouts", zero).alias("lockouts"),
        F.coalesce("hosts", zero).alias("hosts"),
        F.coalesce("blocked", zero).alias("blocked"),
    )


def blocked_bytes_per_resource(blocked: DataFrame, methods: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """``(resource, blocked, total_bytes)`` over blocked events whose method is GET or POST."""
    return (
        filter_methods(blocked, methods)
        .groupBy("resource")
        .agg(F.count(F.lit(1)).alias("blocked"), total_of("bytes").alias("total_bytes"))
    )


def busiest_failed_login_windows(events: DataFrame, failure_status: int = 401, width_s: int = 3600, k: int = 10) -> DataFrame:
    """The ``busiest_windows`` report over failed logins alone."""
    return busiest_windows(events.where(F.col("status") == failure_status), width_s, k)


def repeat_lockouts(lockouts: DataFrame) -> DataFrame:
    """``(host, trigger_line_id, start_sec, gap_s)`` for every lockout after a host's first;
    ``gap_s`` runs from the end of the previous block. A host has at most one lockout per
    block length, so the per-host pass is small."""
    w = Window.partitionBy("host").orderBy("start_sec")
    prev_end = F.lag("end_sec").over(w)
    return lockouts.select("host", "trigger_line_id", "start_sec", (F.col("start_sec") - prev_end).alias("gap_s")).where(
        F.col("gap_s").isNotNull()
    )


def blocked_hosts_per_hour(lockouts: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(start_sec, label, hosts, blocked)`` per clock hour in which some host is locked out: those hosts, and the
    blocked requests of the hour. A lockout counts in every hour that it reaches into."""
    hours = F.sequence(F.floor(F.col("start_sec") / HOUR), F.floor(F.col("end_sec") / HOUR))
    reached = lockouts.select("host", F.explode(hours).alias("_hour")).groupBy("_hour").agg(F.count_distinct("host").alias("hosts"))
    hits = blocked.groupBy(F.floor(F.col("sec") / HOUR).alias("_hour")).agg(F.count("*").alias("_blocked"))
    start = F.col("_hour") * HOUR
    return reached.join(hits, "_hour", "left").select(
        start.alias("start_sec"), time_label(start).alias("label"), "hosts", F.coalesce("_blocked", F.lit(0).cast("bigint")).alias("blocked")
    )


def slow_login_guessing(events: DataFrame, lockouts: DataFrame, policy: LockoutPolicy = DEFAULT_POLICY) -> DataFrame:
    """``(host, first_line_id, last_line_id, start_sec, end_sec, failures)``: runs of ``policy.failures`` or more
    failed logins without a success between them that triggered no lockout. Blocked attempts don't count.

    Each hour of a host is cut into stretches that end with a success or a trigger. Only its first and last
    stretch can go on in another hour; per host, these alone are put together, at most two rows for an hour.
    """
    status = F.col("status")
    attempts = events.where(status.isin(policy.failure_status, policy.success_status)).select("host", "line_id", "sec", "status")
    order, hour = F.struct("sec", "line_id"), ["host", "_hour"]
    failed = status == policy.failure_status
    rows = unblocked_events(attempts, lockouts, policy.block_s).withColumns({"_hour": F.floor(F.col("sec") / HOUR), "_ends": (~failed | F.col("trigger")).cast("int")})
    earlier = Window.partitionBy(*hour).orderBy("sec", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.withColumn("_part", F.coalesce(F.sum("_ends").over(earlier), F.lit(0))).groupBy(*hour, "_part").agg(
        F.count_if(failed).alias("failures"),
        F.max("trigger").alias("trigger"),
        F.max("_ends").alias("_ends"),
        F.min(F.when(failed, order)).alias("first"),
        F.max(F.when(failed, order)).alias("last"),
    )
    outer = (F.col("_part") == 0) | (F.col("_part") == F.max("_part").over(Window.partitionBy(*hour)))
    stretches = stretches.withColumn("_outer", outer)
    before = Window.partitionBy("host").orderBy("_hour", "_part").rowsBetween(Window.unboundedPreceding, -1)
    joined = stretches.where("_outer").withColumn("_run", F.coalesce(F.sum("_ends").over(before), F.lit(0)))
    joined = joined.groupBy("host", "_run").agg(
        F.sum("failures").alias("failures"), F.max("trigger").alias("trigger"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    runs = joined.drop("_run").unionByName(stretches.where("not _outer").select("host", "failures", "trigger", "first", "last"))
    return runs.where((F.col("failures") >= policy.failures) & ~F.col("trigger")).select(
        "host",
        F.col("first.line_id").alias("first_line_id"),
        F.col("last.line_id").alias("last_line_id"),
        F.col("first.sec").alias("start_sec"),
        F.col("last.sec").alias("end_sec"),
        "failures",
    )


def sweep_policies() -> list[LockoutPolicy]:
    return [
        LockoutPolicy(failures=f, within_s=w, block_s=b)
        for f in SWEEP_FAILURES
        for w in SWEEP_WITHIN_S
        for b in SWEEP_BLOCK_S
    ]


def lockout_policy_sweep(events: DataFrame, policies: Sequence[LockoutPolicy] | None = None) -> DataFrame:
    """``(failures, within_s, block_s, lockouts, hosts, blocked)`` per policy.

    All policies share one scan, one attempt table and one fold; the blocked requests of every
    policy come from one join on (host, bucket) with buckets as long as the longest block.
    """
    policies = list(policies or sweep_policies())
    found = stored(lockouts_for_policies(events, policies), "lockouts")
    longest = max(p.block_s for p in policies)
    # Each lockout row carries its own end_sec, so one join serves every policy.
    hit = blocked_events(events, found, longest, "host", ["line_id"], extra=["policy"])
    lengths = policy_table(events.sparkSession, policies)
    per_lock = found.groupBy("policy").agg(F.count(F.lit(1)).alias("lockouts"), F.count_distinct("host").alias("hosts"))
    per_hit = hit.groupBy("policy").agg(F.count(F.lit(1)).alias("blocked"))
    zero = F.lit(0).cast("bigint")
    return (
        lengths.join(per_lock, "policy", "left")
        .join(per_hit, "policy", "left")
        .select(
            "failures",
            "within_s",
            "block_s",
            F.coalesce("lockouts", zero).alias("lockouts"),
            F.coalesce("hosts", zero).alias("hosts"),
            F.coalesce("blocked", zero).alias("blocked"),
        )
    )


def possible_break_ins(events: DataFrame, lockouts: DataFrame, failures: int = 3, login: str = "/login", pause_s: int = 1800) -> DataFrame:
    """``(line_id, host, sec, failures, first_failure_sec, blocked, later_requests, later_bytes)`` for each successful
    login after ``failures`` or more failed ones in a row, however far apart.

    ``blocked`` tells whether a lockout would have stopped it. What the host requested later counts up to
    its next pause of more than ``pause_s`` seconds. ``events`` are read several times, so store them first.
    Hosts are split by minute: windows hold the events of one minute, or one row for each minute of a host.
    """
    keyed = events.withColumn("_minute", F.floor(F.col("sec") / 60))
    minute, in_time = ["host", "_minute"], Window.partitionBy("host").orderBy("_minute")
    inside = Window.partitionBy(*minute).orderBy("sec", "line_id")

    # An attempt belongs to the run that ends with the next success; the run's number is that of the successes before.
    failed, earlier = F.col("status") == 401, (Window.unboundedPreceding, -1)
    attempts = keyed.where((F.col("method") == "POST") & (F.col("resource") == login) & F.col("status").isin(200, 401))
    successes = attempts.groupBy(*minute).agg(F.count_if(~failed).alias("_n"))
    successes = successes.withColumn("_n", F.coalesce(F.sum("_n").over(in_time.rowsBetween(*earlier)), F.lit(0)))
    run = F.col("_n") + F.coalesce(F.sum((~failed).cast("int")).over(inside.rowsBetween(*earlier)), F.lit(0))
    runs = attempts.join(successes, minute).withColumn("_run", run).groupBy("host", "_run").agg(
        F.max(F.when(~failed, F.col("line_id"))).alias("line_id"),
        F.max(F.when(~failed, F.col("sec"))).alias("sec"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("sec"))).alias("first_failure_sec"),
    )
    found = runs.where((F.col("failures") >= failures) & F.col("line_id").isNotNull()).drop("_run")
    found = stored(found.withColumn("_minute", F.floor(F.col("sec") / 60)), "break-ins")

    # The rest of the success's own minute, then the later minutes of the visit. Windows run from the latest row
    # back, as Spark adds up frames that end with the last row anew for each row.
    amount = {"requests": F.lit(1), "bytes": F.col("bytes").cast("decimal(19,0)")}
    rest = Window.partitionBy(*minute).orderBy(F.desc("sec"), F.desc("line_id")).rowsBetween(*earlier)
    own = keyed.join(found.select(*minute).distinct(), minute, "left_semi").select("line_id", *(F.sum(v).over(rest).alias(f"_own_{k}") for k, v in amount.items()))
    minutes = keyed.join(found.select("host").distinct(), "host", "left_semi").groupBy(*minute).agg(
        F.min("sec").alias("_first"), F.max("sec").alias("_end"), *(F.sum(v).alias(f"_{k}") for k, v in amount.items())
    )
    begins = F.coalesce(F.col("_first") - F.lag("_end").over(in_time) > pause_s, F.lit(False)).cast("int")
    visits = minutes.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_time))
    following = Window.partitionBy("host", "_visit").orderBy(F.desc("_minute")).rowsBetween(*earlier)
    later = visits.select(*minute, *(F.sum(f"_{k}").over(following).alias(f"_later_{k}") for k in amount))

    stopped = blocked_events(found.select("host", "sec", "line_id"), lockouts, DEFAULT_POLICY.block_s).select("line_id", F.lit(True).alias("_blocked"))
    total = lambda k: F.coalesce(f"_own_{k}", F.lit(0)) + F.coalesce(f"_later_{k}", F.lit(0))
    return found.join(own, "line_id").join(later, minute).join(stopped, "line_id", "left").select(
        "line_id", "host", "sec", "failures", "first_failure_sec",
        F.coalesce("_blocked", F.lit(False)).alias("blocked"),
        total("requests").cast("bigint").alias("later_requests"),
        total("bytes").cast("decimal(38,0)").alias("later_bytes"),
    )
