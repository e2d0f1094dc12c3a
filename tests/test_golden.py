"""A small log end to end: every report file the job writes, from a table and from plain text."""

import os

import pytest
from pyspark.sql import functions as F

from accesslens.operators.parse import parse_access_log
from accesslens.operators.traffic import bytes_per_resource
from accesslens.plans.reports import read_reports, run_reports

from .conftest import event_line, lines_frame


def _line(second, host, request, status, size):
    return f'{host} - - [12/Mar/2031:09:14:{second:02d} -0400] "{request} HTTP/1.1" {status} {size}'


# Invented for this test: kiosk-7 mistypes its password, a reader looks at two pages.
SAMPLE = [
    _line(2, "reader.example.org", "GET /maps/harbour", 200, 700),
    _line(4, "kiosk-7.example.net", "POST /login", 401, 90),
    _line(9, "kiosk-7.example.net", "POST /login", 401, 90),
    _line(9, "reader.example.org", "GET /maps/harbour/tides", 200, 5000),
    _line(20, "kiosk-7.example.net", "POST /login", 401, 90),
    _line(21, "kiosk-7.example.net", "GET /help", 200, 40),
    _line(21, "reader.example.org", "GET /maps/harbour", 304, "-"),
    _line(30, "kiosk-7.example.net", "POST /login", 200, 90),
]

# Worked out by hand. Windows start at every second from 9:14:02; each later one holds fewer requests.
EXPECTED = {
    "hosts": ["kiosk-7.example.net,5", "reader.example.org,3"],
    "resources": ["/maps/harbour/tides", "/maps/harbour", "/login", "/help"],
    "hours": [f"12/Mar/2031:09:14:{s:02d} -0400,{n}" for s, n in [(2, 8), (3, 7), (4, 7), (5, 6), (6, 6), (7, 6), (8, 6), (9, 6), (10, 4), (11, 4)]],
    "F3-like": ["12/Mar/2031:09:00:00 -0400,8"],
    "blocked": [SAMPLE[5], SAMPLE[7]],
}


def _reports(spark, out):
    found = {}
    for r in read_reports(spark, out).orderBy("report", "rank").collect():
        found.setdefault(r["report"], []).append(r["line"])
    return found


def test_sample_log_reports(spark, tmp_path):
    source, out = str(tmp_path / "access_log.parquet"), str(tmp_path / "out")
    lines_frame(spark, SAMPLE + ["", "not a log line"]).write.parquet(source)
    run_reports(spark, source, out)
    found = _reports(spark, out)
    assert found["hours"][:8] == EXPECTED["hours"][:8]
    assert {k: v for k, v in found.items() if k != "hours"} == {k: v for k, v in EXPECTED.items() if k != "hours"}
    assert found["hours"] == EXPECTED["hours"]
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert sorted((r.line_no, bytes(r.value)) for r in rejected.collect()) == [(9, b""), (10, b"not a log line")]
    assert spark.read.parquet(os.path.join(out, "events")).count() == 8


def test_plain_text_logs_keep_their_order(spark, tmp_path):
    """The second file is the larger one, which Spark would read first."""
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    (logs / "a.log").write_text("\n".join(SAMPLE[:6]) + "\n")
    (logs / "b.log").write_text("\r\n".join(SAMPLE[6:] + [event_line("x", i) for i in range(50)]) + "\r\n")
    run_reports(spark, str(logs), out)
    assert _reports(spark, out)["blocked"] == EXPECTED["blocked"]


def test_text_logs_are_read_in_the_order_given(spark, tmp_path):
    paths = [tmp_path / "z first.log", tmp_path / "a=2.log"]
    paths[0].write_text("\n".join(SAMPLE[:5]) + "\n")
    paths[1].write_text("\n".join([*SAMPLE[5:], *(event_line("x", i, path="/" + "y" * 3000) for i in range(50))]) + "\n")
    run_reports(spark, [str(p) for p in paths], str(tmp_path / "out"))
    assert _reports(spark, str(tmp_path / "out"))["blocked"] == EXPECTED["blocked"]
    with pytest.raises(Exception, match="does not exist"):
        run_reports(spark, [str(paths[0]), str(tmp_path / "missing.log")], str(tmp_path / "out2"))


def test_blocked_requests_are_found_once(spark, tmp_path, monkeypatch):
    """The sorted writer runs its input twice, so it must not be given the search among all events."""
    given = []
    monkeypatch.setattr("accesslens.plans.reports.write_access_log", lambda rows, path: given.append(rows))
    source = str(tmp_path / "access_log.parquet")
    lines_frame(spark, SAMPLE).write.parquet(source)
    run_reports(spark, source, str(tmp_path / "out"), ["blocked"])
    assert "Join" not in given[0]._jdf.queryExecution().executedPlan().toString()
    assert [r.line for r in given[0].orderBy("line_id").collect()] == EXPECTED["blocked"]


def test_written_lines_and_totals_survive_odd_requests(spark, tmp_path):
    """A carriage return inside a blocked request, and byte counts whose sum no bigint holds."""
    source, out = str(tmp_path / "access_log.parquet"), str(tmp_path / "out")
    blocked = _line(21, "kiosk-7.example.net", "GET /he\rlp", 200, 40)
    huge = [_line(40, "big", "GET /huge", 200, (1 << 63) - 1)] * 3
    lines_frame(spark, SAMPLE[:5] + [blocked] + SAMPLE[6:] + huge).write.parquet(source)
    run_reports(spark, source, out)
    found = _reports(spark, out)
    assert found["blocked"] == [blocked, SAMPLE[7]]
    assert found["resources"][:2] == ["/huge", "/maps/harbour/tides"]
    events = spark.read.parquet(os.path.join(out, "events"))
    assert bytes_per_resource(events).where("resource = '/huge'").first().total_bytes == (1 << 63) - 1


def test_a_log_without_valid_lines_gives_empty_reports(spark, tmp_path):
    source, out = str(tmp_path / "access_log.parquet"), str(tmp_path / "out")
    lines_frame(spark, ["", "nothing"]).write.parquet(source)
    run_reports(spark, source, out)
    assert _reports(spark, out) == {}
    assert spark.read.parquet(os.path.join(out, "rejected")).where(F.col("value").isNotNull()).count() == 2


@pytest.mark.parametrize("size", ["12", "-"])
def test_the_whole_line_must_match(spark, size):
    line = _line(1, "h", "GET /a", 200, size)
    texts = [line, line + "  ", line + "\r", line + "\n", line.replace("/a", "/a\u0085 b"), line.replace("/a", "/a\nb")]
    found = parse_access_log(lines_frame(spark, texts), on_error="keep").orderBy("line_id").collect()
    assert [r.valid for r in found] == [True, True, False, False, True, False]
