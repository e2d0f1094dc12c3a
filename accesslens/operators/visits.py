"""What hosts do over longer times: their visits, their return in later weeks, and the traffic to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.timefmt import day_of_seconds
from accesslens.operators.traffic import HOUR, hour_start
from accesslens.session import stored

DAY, WEEK = 86400, 7 * 86400


def host_visits(events: DataFrame, pause_s: int = 1800) -> DataFrame:
    """``(host, start_sec, end_sec, requests, total_bytes, first_request, last_request)`` for each visit.

    A visit ends where its host pauses for more than ``pause_s`` seconds; it has no greatest length. Events
    within one stretch of ``pause_s`` seconds are never parted, so each host and stretch is first summarised in
    one row, by a plain aggregation. Only these rows meet per host, and their number depends on time, not traffic.
    """
    place = F.struct("sec", "line_id")
    stretches = events.groupBy("host", F.floor(F.col("sec") / pause_s).alias("_stretch")).agg(
        F.min("sec").alias("start_sec"),
        F.max("sec").alias("end_sec"),
        F.count("*").alias("requests"),
        F.sum(F.col("bytes").cast("decimal(19,0)")).alias("total_bytes"),
        F.min_by("request", place).alias("first_request"),
        F.max_by("request", place).alias("last_request"),
    )
    in_time = Window.partitionBy("host").orderBy("start_sec")
    begins = F.coalesce(F.col("start_sec") - F.lag("end_sec").over(in_time) > pause_s, F.lit(True))
    visits = stretches.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_time))
    return visits.groupBy("host", "_visit").agg(
        F.min("start_sec").alias("start_sec"),
        F.max("end_sec").alias("end_sec"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes"),
        F.min_by("first_request", "start_sec").alias("first_request"),
        F.max_by("last_request", "start_sec").alias("last_request"),
    ).drop("_visit")


def _monday(sec: Column) -> Column:
    """Days from 1970-01-01 to the Monday of the week of ``sec``; that day was a Thursday."""
    day = F.floor(sec / DAY)
    return (day - F.pmod(day + 3, F.lit(7))).cast("int")


def host_retention(events: DataFrame) -> DataFrame:
    """``(first_week, weeks_later, hosts)``: hosts by the week of their first event, and in how many later weeks
    they come back. Weeks start on Monday; weeks without any of the hosts are absent."""
    active = events.groupBy("host", _monday(F.col("sec")).alias("week")).agg(F.lit(1))
    first = F.min("week").over(Window.partitionBy("host"))
    later = active.select(first.alias("_first"), ((F.col("week") - first) / 7).cast("int").alias("weeks_later"))
    counted = later.groupBy("_first", "weeks_later").agg(F.count("*").alias("hosts"))
    return counted.select(F.date_from_unix_date("_first").alias("first_week"), "weeks_later", "hosts")


def traffic_forecast(events: DataFrame, history_weeks: int = 8, steady: float = 2.0) -> DataFrame:
    """``(start_sec, requests, expected)`` for every hour of the last 7 dates and of the 7 dates to come.

    ``expected`` is learned from the ``history_weeks`` weeks before the week in question, without it; ``requests``
    is null for the coming week. An hour is expected to be like the same hour of the same weekday, drawn towards
    the mean of that hour over all days, which weighs as much as ``steady`` weeks. Hours without requests
    count as 0. Without any earlier events, 0 is expected; an empty log gives no rows.
    """
    counts = stored(events.groupBy(hour_start()).agg(F.count("*").alias("n")), "hourly-counts")  # one row for each hour
    span = counts.agg(F.floor(F.min("start_sec") / DAY) * DAY, F.floor(F.max("start_sec") / DAY) * DAY + DAY)
    first, end = span.first()
    if end is None:
        return counts.select("start_sec", F.col("n").alias("requests"), F.lit(0.0).alias("expected"))
    weeks = []
    for start in (end - WEEK, end):
        since = max(min(first, start), start - history_weeks * WEEK)
        days = (start - since) // DAY
        slots = events.sparkSession.range(start, start + WEEK, HOUR).select(F.col("id").alias("start_sec"))
        past = counts.where((F.col("start_sec") >= since) & (F.col("start_sec") < start))
        same_slot = past.groupBy((F.pmod(F.col("start_sec") - start, F.lit(WEEK)) + start).alias("start_sec")).agg(F.sum("n").alias("slot_n"))
        same_hour = past.groupBy(F.pmod("start_sec", F.lit(DAY)).alias("_hour")).agg(F.sum("n").alias("hour_n"))
        # How often this weekday came up in the history, whose first week may be cut.
        times = F.floor((F.floor(F.col("start_sec") / DAY) * DAY - since) / WEEK)
        joined = slots.join(same_slot, "start_sec", "left").withColumn("_hour", F.pmod("start_sec", F.lit(DAY))).join(same_hour, "_hour", "left")
        usual = F.coalesce("hour_n", F.lit(0)) / F.lit(max(days, 1))
        expected = (F.coalesce("slot_n", F.lit(0)) + steady * usual) / (times + steady)
        weeks.append(joined.select("start_sec", expected.cast("double").alias("expected"), F.lit(start < end).alias("_known")))
    both = weeks[0].union(weeks[1]).join(counts, "start_sec", "left")
    return both.select("start_sec", F.when(F.col("_known"), F.coalesce("n", F.lit(0))).alias("requests"), "expected")


def daily_revisions(events: DataFrame, files: DataFrame, offset_s: int = -4 * HOUR) -> DataFrame:
    """``(run_date, day, revision, requests, total_bytes, hosts)``: each day's figures as known after every run.

    One run per date takes in the log files that were shipped on it, by the wall clock ``offset_s`` seconds from
    UTC. It restates the days for which these files hold events. ``hosts`` stays exact without
    counting anew: a host counts from the first run that brings an event of it on that day. Events of files
    missing from ``files`` never arrive.
    """
    shipped = files.select("file_name", day_of_seconds(F.floor(F.unix_micros("shipped_at") / 1_000_000) + offset_s).alias("run_date"))
    brought = events.groupBy("file_name", day_of_seconds(F.col("sec")).alias("day"), "host").agg(
        F.count("*").alias("requests"), F.sum(F.col("bytes").cast("decimal(19,0)")).alias("total_bytes")
    )
    per_host = brought.join(shipped, "file_name").groupBy("day", "host", "run_date").agg(F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"))
    new = F.row_number().over(Window.partitionBy("day", "host").orderBy("run_date")) == 1
    per_run = per_host.withColumn("new", new.cast("long")).groupBy("day", "run_date").agg(
        F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"), F.sum("new").alias("hosts")
    )
    so_far = Window.partitionBy("day").orderBy("run_date")
    return per_run.select(
        "run_date",
        "day",
        F.row_number().over(so_far).alias("revision"),
        F.sum("requests").over(so_far).alias("requests"),
        F.sum("total_bytes").over(so_far).cast("decimal(38,0)").alias("total_bytes"),
        F.sum("hosts").over(so_far).alias("hosts"),
    )
