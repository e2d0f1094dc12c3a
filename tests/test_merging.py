"""Merged logs, networks and guessed passwords on small made-up logs."""

import datetime as dt

from accesslens.operators.lockout import login_lockouts
from accesslens.operators.parse import parse_access_log
from accesslens.operators.security import possible_break_ins
from accesslens.operators.traffic import traffic_per_network

from .conftest import event_line, lines_frame


def test_traffic_per_network(spark):
    hosts = ["10.2.3.4", "10.2.9.9", "www.Example.net", "WWW.example.net", "local", "end.", "1.2.3", "1.2.3.4567"]
    events = parse_access_log(lines_frame(spark, [event_line(h, i, status=401 if i == 1 else 200, nbytes="5") for i, h in enumerate(hosts)]))
    got = {(r.kind, r.network): (r.hosts, r.requests, int(r.total_bytes), r.failures) for r in traffic_per_network(events).collect()}
    one = (1, 1, 5, 0)
    assert got == {
        ("address", "10"): (2, 2, 10, 1), ("address", "10.2"): (2, 2, 10, 1), ("address", "10.2.3"): one, ("address", "10.2.9"): (1, 1, 5, 1),
        ("domain", "example.net"): (2, 2, 10, 0), ("domain", "net"): (2, 2, 10, 0),
        ("domain", "2.3"): one, ("domain", "3"): one, ("domain", "2.3.4567"): one, ("domain", "3.4567"): one, ("domain", "4567"): one,
    }


def test_possible_break_ins(spark):
    # Made-up attempts: a slow guesser gets in at 8000 and looks around, a fast one while locked out, a third too early.
    login = lambda host, second, status: event_line(host, second, status=status, method="POST", path="/login", nbytes="1")
    slow = [login("slow", s, 401) for s in (0, 3000, 6000)] + [login("slow", 8000, 200)]
    slow += [event_line("slow", s, nbytes="7") for s in (8000, 8030, 9800, 12000)] + [login("slow", 12001, 200)]
    fast = [login("fast", s, 401) for s in (10, 11, 12, 13)] + [login("fast", 14, 200)]
    early = [login("early", 1, 401), login("early", 2, 401), login("early", 3, 200), login("early", 4, 401), login("early", 5, 200)]
    events = parse_access_log(lines_frame(spark, slow + fast + early))
    got = {tuple(r[1:7]) + (int(r.later_bytes),) for r in possible_break_ins(events, login_lockouts(events)).collect()}
    base = events.where("line_id = 1").first().sec
    assert {(h, s - base, n, f - base, b, later, total) for h, s, n, f, b, later, total in got} == {
        ("slow", 8000, 3, 0, False, 3, 21), ("fast", 14, 4, 10, True, 0, 0)
    }
