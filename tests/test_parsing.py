"""Line grammar, UTF-8 cleaning, request splitting and wall-clock time."""

import pytest
from pyspark.sql import functions as F

from accesslens.operators.parse import (
    filter_methods,
    malformed_lines,
    parse_access_log,
    render_log_lines,
    split_request,
    with_event_time,
    with_time_label,
)
from accesslens.sources.access_log import clean_encoding

from .conftest import lines_frame

BASE = 'a - - [05/Mar/2021:10:00:00 -0400] "GET /a HTTP/1.0" 200 7'


def parse_one(spark, text):
    rows = parse_access_log(lines_frame(spark, [text]), on_error="drop").collect()
    return rows[0] if rows else None


def test_base_line(spark):
    r = parse_one(spark, BASE)
    assert (r.host, r.ts_raw, r.request, r.method, r.resource, r.protocol, r.status, r.bytes) == (
        "a", "05/Mar/2021:10:00:00 -0400", "GET /a HTTP/1.0", "GET", "/a", "HTTP/1.0", 200, 7,
    )
    assert r.sec == 1614938400


@pytest.mark.parametrize(
    "text, field, expected",
    [
        (BASE.replace(" 7", " -"), "bytes", 0),
        (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"'), "protocol", ""),
        (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"b HTTP/1.0"'), "resource", '/a"b'),
        (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b HTTP/1.0"'), "protocol", "b"),
        (BASE.replace('"GET /a', '"GET  /a'), "resource", ""),
        (BASE.replace('"GET', '"HEAD'), "resource", ""),
        (BASE.replace('"GET', '"GETX'), "method", "GETX"),
        (BASE.replace("-0400", "-400"), "sec", 1614938400),
        (BASE + "   ", "bytes", 7),
        (BASE.replace(" 200 ", " +200 "), "status", 200),
    ],
)
def test_field_cases(spark, text, field, expected):
    assert parse_one(spark, text)[field] == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        BASE.replace("- - [", "- bob ["),
        BASE.replace("200 7", " 200 7"),
        BASE.replace('"GET /a HTTP/1.0"', '"GET"'),
        BASE.replace("05/Mar", "31/Jun"),
        BASE.replace("Mar", "MAR"),
        BASE.replace(" 200 ", " 99999999999 "),
        BASE.replace("10:00:00", "24:00:00"),
        'a - - [05/Mar/2021:10:00:00 -0400] "GET /a HTTP/1.0" 200',
    ],
)
def test_malformed(spark, text):
    lines = lines_frame(spark, [text])
    assert parse_one(spark, text) is None
    assert malformed_lines(lines).count() == 1


def test_every_line_is_in_exactly_one_side(spark):
    texts = [BASE, "", "junk", BASE.replace("05/Mar", "31/Jun"), BASE.replace(" 7", " -")]
    lines = lines_frame(spark, texts)
    good = {r.line_id for r in parse_access_log(lines, on_error="drop").collect()}
    bad = {r.line_id for r in malformed_lines(lines).collect()}
    assert good | bad == set(range(1, 6)) and not good & bad


def test_fail_mode_raises(spark):
    with pytest.raises(Exception, match="malformed access-log line"):
        parse_access_log(lines_frame(spark, [BASE, "junk"]), on_error="fail").collect()


def test_clean_encoding_drops_only_invalid_bytes(spark):
    # Made-up byte strings: a stray 0xFF 0xFE pair, a cut-off sequence and valid non-ASCII text.
    raw = [b"ab\xff\xfecd", b"\xe2\x82A", "é�x".encode(), b""]
    lines = lines_frame(spark, raw)
    texts = [r.text for r in clean_encoding(lines).orderBy("line_id").collect()]
    assert texts == ["abcd", "A", "é�x", ""]
    twice = clean_encoding(clean_encoding(lines).select("line_id", F.col("text").cast("binary").alias("value")))
    assert [r.text for r in twice.orderBy("line_id").collect()] == texts


def test_invalid_bytes_inside_a_path_are_removed(spark):
    raw = b'a - - [05/Mar/2021:10:00:00 -0400] "GET /a\xffb HTTP/1.0" 200 7'
    r = parse_access_log(lines_frame(spark, [raw]), on_error="drop").first()
    assert r.resource == "/ab"


def test_split_request_rules(spark):
    df = spark.createDataFrame(
        [("GET /a HTTP/1.0",), ("get /a HTTP/1.0",), ("POST /x",), ("HEAD /a HTTP/1.0",), (None,), ("GET /a b c",)],
        "request string",
    )
    got = [tuple(r[1:]) for r in split_request(df).collect()]
    assert got == [
        ("GET", "/a", "HTTP/1.0"),
        ("", "", ""),
        ("POST", "/x", ""),
        ("", "", ""),
        (None, None, None),
        ("GET", "/a", "b"),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_is_independent_of_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 08/Mar/2026 02:30 does not exist in New York (daylight-saving gap).
        text = BASE.replace("05/Mar/2021:10:00:00", "08/Mar/2026:02:30:05")
        events = parse_access_log(lines_frame(spark, [text]), on_error="drop")
        r = with_time_label(with_event_time(events.drop("ts", "sec"), fields=True)).first()
        assert (r.year, r.month, r.day, r.hour, r.minute, r.second) == (2026, 3, 8, 2, 30, 5)
        assert r.label == "08/Mar/2026:02:30:05 -0400"
        assert r.sec == 1772937005
        assert str(r.ts) == "2026-03-08 02:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_render_round_trip(spark):
    texts = [BASE.replace(" 7", " -"), BASE.replace(" 200 ", " +200 ") + "  "]
    events = parse_access_log(lines_frame(spark, texts), on_error="drop")
    rendered = [r.line for r in render_log_lines(events).orderBy("line_id").collect()]
    assert rendered == [BASE.replace(" 7", " 0"), BASE]
    again = parse_access_log(lines_frame(spark, rendered), on_error="drop")
    cols = ["host", "ts_raw", "sec", "request", "status", "bytes"]
    assert [r[c] for r in again.orderBy("line_id").collect() for c in cols] == [
        r[c] for r in events.orderBy("line_id").collect() for c in cols
    ]


def test_filter_methods_is_exact(spark):
    texts = [BASE, BASE.replace('"GET', '"POST'), BASE.replace('"GET', '"get'), BASE.replace('"GET', '"GETX')]
    kept = filter_methods(parse_access_log(lines_frame(spark, texts), on_error="drop"))
    assert sorted(r.method for r in kept.collect()) == ["GET", "POST"]
