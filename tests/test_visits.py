"""Visits, slow guessing, cohorts, revisions and forecasts against plain loops over made-up traffic."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from accesslens.operators.lockout import login_lockouts, unblocked_events
from accesslens.operators.pseudonyms import keyed_hash, pseudonymise
from accesslens.operators.parse import parse_access_log
from accesslens.operators.security import slow_login_guessing
from accesslens.operators.visits import daily_revisions, host_retention, host_visits, traffic_forecast
from accesslens.plans.reports import publish_revisions
from accesslens.sources.access_log import FILE_SCHEMA

from .conftest import event_line, lines_frame
from .models import lockout_fold

SCHEMA = "host string, sec long, line_id long, status int, bytes long, request string, file_name string"
DAY = 86400


def traffic(spark, rows):
    """Events from rows ``(host, sec, status)``, in the order of their line ids."""
    return spark.createDataFrame([(h, t, i, s, i * 7, f"r{i}", f"f{i % 3}") for i, (h, t, s) in enumerate(rows)], SCHEMA)


def test_visits_equal_a_loop(spark):
    draw = random.Random(2)
    # One host never pauses for long; the others pause for about half an hour, also for exactly that.
    rows = [("busy", t, 200) for t in range(0, 40_000, 400)] + [(draw.choice("abc"), draw.randrange(120) * 600, 200) for _ in range(300)]
    draw.shuffle(rows)
    expected, last = [], {}
    for (host, sec, _), i in sorted(zip(rows, range(len(rows))), key=lambda x: (x[0][0], x[0][1], x[1])):
        if host not in last or sec - last[host][2] > 1800:
            last[host] = [host, sec, sec, 0, 0, f"r{i}", ""]
            expected.append(last[host])
        visit = last[host]
        visit[2], visit[3], visit[4], visit[6] = sec, visit[3] + 1, visit[4] + i * 7, f"r{i}"
    found = host_visits(traffic(spark, rows)).collect()
    assert sorted(map(list, found)) == sorted(expected)
    assert sum(r.host == "busy" for r in found) == 1


def test_slow_guessing_equals_a_loop(spark):
    draw, t, rows = random.Random(6), 0, []
    for _ in range(3000):
        t += draw.choice([1, 5, 30, 30, 100, 100, 2500])
        rows.append((draw.choice("ab"), t, draw.choice([401, 401, 401, 200, 304])))
    lockouts, blocked = lockout_fold([(h, s, i, status) for i, (h, s, status) in enumerate(rows)])
    triggers, runs, run = {x[1] for x in lockouts}, [], {}
    for i, (host, sec, status) in enumerate(rows):
        if i in set(blocked) or status == 304:
            continue
        if status == 401:
            run.setdefault(host, []).append((i, sec))
        if status == 200 or i in triggers:
            ended = run.pop(host, [])
            runs += [(host, ended)] if i not in triggers else []
    runs += run.items()
    expected = [(host, r[0][0], r[-1][0], r[0][1], r[-1][1], len(r)) for host, r in runs if len(r) >= 3]
    events = traffic(spark, rows)
    found = login_lockouts(events)
    assert len(expected) > 50 and sorted(map(tuple, slow_login_guessing(events, found).collect())) == sorted(expected)
    free = unblocked_events(events, found)
    assert free.count() == len(rows) - len(blocked) and {r.line_id for r in free.where("trigger").collect()} == triggers


def test_hosts_return_in_later_weeks(spark):
    # 1970-01-05 was a Monday, day 4.
    rows = [("a", 4 * DAY, 200), ("a", 10 * DAY, 200), ("a", 18 * DAY, 200), ("A", 11 * DAY - 1, 200), ("b", 11 * DAY, 200), ("b", 17 * DAY, 404)]
    found = {(r.first_week.isoformat(), r.weeks_later): r.hosts for r in host_retention(traffic(spark, rows)).collect()}
    assert found == {("1970-01-05", 0): 2, ("1970-01-05", 2): 1, ("1970-01-12", 0): 1}


def test_revisions_restate_days_and_keep_earlier_ones(spark, tmp_path):
    day = datetime.datetime(1970, 1, 2)
    utc = datetime.timezone.utc
    # f1 arrives at 22:00 on 3 January, wall clock, and f2, which holds an event of the same day, two days later.
    shipped = {"f0": datetime.datetime(1970, 1, 3, 12, tzinfo=utc), "f1": datetime.datetime(1970, 1, 4, 2, tzinfo=utc), "f2": datetime.datetime(1970, 1, 5, 12, tzinfo=utc)}
    files = spark.createDataFrame([(f, "s", day, at) for f, at in shipped.items()], FILE_SCHEMA)
    events = traffic(spark, [("a", DAY, 200), ("b", DAY, 200), ("b", DAY + 5, 200), ("a", 2 * DAY, 200)]).union(
        spark.createDataFrame([("z", DAY, 9, 200, 1, "r", "never shipped")], SCHEMA)
    )
    rows = lambda found: sorted((str(r.run_date)[8:], str(r.day)[8:], r.revision, r.requests, int(r.total_bytes), r.hosts) for r in found.collect())
    expected = [("03", "02", 1, 2, 7, 2), ("03", "03", 1, 1, 21, 1), ("05", "02", 2, 3, 21, 2)]
    assert rows(daily_revisions(events, files)) == expected
    path = str(tmp_path / "revisions")
    first, last = datetime.date(1970, 1, 3), datetime.date(1970, 1, 5)
    assert rows(publish_revisions(events, files, path, [first])) == expected[:2]
    assert rows(publish_revisions(events, files, path, [last])) == expected
    assert rows(publish_revisions(events, files, path, [last])) == expected


def test_forecast_beats_a_constant_and_never_sees_the_week(spark):
    draw, rows = random.Random(8), []
    for hour in range(26 * 24):
        level = (30 if 8 <= hour % 24 < 20 else 3) * (0.4 if hour // 24 % 7 in (2, 3) else 1)
        rows += [("h", hour * 3600 + draw.randrange(3600), 200) for _ in range(int(level * draw.uniform(0.7, 1.3)))]
    found = sorted(traffic_forecast(traffic(spark, rows)).collect())
    assert [r.start_sec for r in found] == list(range(19 * DAY, 33 * DAY, 3600))
    assert all(r.requests is None for r in found[168:]) and all(r.expected >= 0 for r in found)
    mean = sum(t < 19 * DAY for _, t, _ in rows) / (19 * 24)
    error = sum(abs(r.expected - r.requests) for r in found[:168])
    assert error < 0.4 * sum(abs(mean - r.requests) for r in found[:168])
    earlier = [r for r in rows if r[1] < 19 * DAY]
    again = sorted(traffic_forecast(traffic(spark, earlier)).collect())[168:]
    assert [r.expected for r in again] == pytest.approx([r.expected for r in found[:168]])


def test_forecasts_of_short_and_empty_logs(spark):
    found = traffic_forecast(traffic(spark, [("h", 20 * DAY + 1, 200)]))
    assert [found.count(), found.where("requests = 1").count(), found.where("expected is null").count()] == [336, 1, 0]
    assert traffic_forecast(traffic(spark, [])).collect() == []


def test_pseudonyms_are_keyed_and_keep_lines_valid(spark):
    import hashlib
    import hmac

    for secret in ("k", "long " * 30):
        text = spark.createDataFrame([("Host é",)], "host string")
        assert text.select(keyed_hash("host", secret)).first()[0] == hmac.new(secret.encode(), "Host é".encode(), hashlib.sha256).hexdigest()
    events = parse_access_log(lines_frame(spark, [event_line(h, 5) for h in ("a", "A", "a ", "a")]), on_error="fail")
    named = pseudonymise(events, "made-up secret")
    again = parse_access_log(named.select("line_id", F.col("line").cast("binary").alias("value")), on_error="fail")
    hosts = [r.host for r in again.orderBy("line_id").collect()]
    assert hosts[0] == hosts[3] and len(set(hosts)) == 3 and all(h.isalnum() for h in hosts)
    with pytest.raises(ValueError):
        keyed_hash("host", "")
