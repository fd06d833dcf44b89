"""Staging of the activity and song feeds: typed rows, skipped and rejected lines."""

from __future__ import annotations

import json
from decimal import Decimal

import duckdb
import pytest

from encore import schemas
from encore.sources import feeds

# A made-up activity line for the tests (not real user data).
BASE = {
    "artist": "Ann", "auth": "Logged In", "firstName": "Vu", "gender": "F", "itemInSession": 3,
    "lastName": "Roe", "length": 218.5, "level": "free", "location": "Oslo", "method": "PUT",
    "page": "NextSong", "registration": 1541289600100.0, "sessionId": 10, "song": "Alpha",
    "status": 200, "ts": 1541289600900, "userAgent": "UA", "userId": "7",
}


def line(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def log_frame(spark, bodies):
    return spark.createDataFrame(
        [("f.json", i + 1, b) for i, b in enumerate(bodies)], schemas.LOG_LINES
    )


def test_good_line_types_and_rounding(spark):
    df = log_frame(spark, [line(), line(length=-12.5, registration="3.5", userId="", ts="1541289600900")])
    got = feeds.staged_events(df).collect()
    assert len(got) == 2
    a, b = got
    assert a.ev_length == Decimal(219) and a.sessionid == 10 and a.userid == 7 and a.ts == "1541289600900"
    # Half away from zero; numbers as text; empty string is NULL; ts text kept.
    assert b.ev_length == Decimal(-13) and b.registration == Decimal(4) and b.userid is None
    assert b.ts == "1541289600900"


def test_keys_are_case_sensitive_and_extras_ignored(spark):
    body = line(userId=...)
    body = body[:-1] + ', "UserId": "9", "extra": 1}'
    got = feeds.staged_events(log_frame(spark, [body, line(status=...)])).collect()
    assert [r.userid for r in got] == [None, 7]
    assert got[1].status is None


def test_rejects_with_first_reason(spark):
    bodies = [
        "",  # blank: skipped, not bad
        "   ",
        line()[:40],  # truncated
        line() + " " + line(),  # two objects
        "[" + line() + "]",  # an array
        "42",
        line(sessionId="n/a"),
        line(gender="FM"),
        line(sessionId="n/a", gender="FM"),  # bad value is reported first
        line(length=""),  # empty number: fine
        line(itemInSession=3.0),  # integral number with a fraction: fine
        line(status=2.5),  # does not fit int
    ]
    df = log_frame(spark, bodies)
    bad = {r.line_no: r.reason for r in feeds.bad_log_lines(df).collect()}
    assert bad == {3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json", 7: "bad_value",
                   8: "long_gender", 9: "bad_value", 12: "bad_value"}
    staged = feeds.staged_events(df).collect()
    assert len(staged) == 2
    assert staged[0].ev_length is None and staged[1].iteminsession == 3
    # Staged + bad + blank = all lines.
    assert len(staged) + len(bad) + 2 == len(bodies)


def test_repeated_lines_stay_repeated(spark):
    df = spark.createDataFrame([("f", 1, line()), ("f", 1, line())], schemas.LOG_LINES)
    assert feeds.staged_events(df).count() == 2
    assert feeds.bad_log_lines(df).count() == 0


def test_song_files(spark):
    good = {"num_songs": 1, "artist_id": "A1", "artist_latitude": 59.91, "artist_longitude": -12.5,
            "artist_location": "", "artist_name": "Ann", "song_id": "S1", "title": "Alpha",
            "duration": 218.93, "year": 2001}
    wrong_case = dict(good)
    wrong_case["Title"] = wrong_case.pop("title")
    rows = [
        ("a.json", json.dumps(good)),
        ("a.json", json.dumps(good)),
        ("b.json", json.dumps(wrong_case)),
        ("c.json", json.dumps({**good, "duration": "218.93", "artist_latitude": ""})),
        ("d.json", json.dumps({**good, "year": "unknown"})),
        ("e.json", json.dumps(good)[:-3]),
        ("f.json", "  "),
    ]
    df = spark.createDataFrame(rows, schemas.SONG_FILES)
    staged = feeds.staged_songs(df).collect()
    assert len(staged) == 4
    first = staged[0]
    assert first.duration == Decimal(219) and first.artist_latitude == Decimal(60)
    assert first.artist_longitude == Decimal(-13) and first.artist_location == ""
    assert staged[2].title is None
    assert staged[3].duration == Decimal(219) and staged[3].artist_latitude is None
    bad = {r.file_name: r.reason for r in feeds.bad_song_files(df).collect()}
    assert bad == {"d.json": "bad_value", "e.json": "not_json"}


def _python_stage(body):
    """Brute-force staging of one body with the standard json module."""
    if not body.strip():
        return "blank"
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for key in ["itemInSession", "sessionId", "status", "userId", "length", "registration"]:
        v = obj.get(key)
        if v is None or v == "":
            continue
        try:
            float(v)
        except (TypeError, ValueError):
            return "bad_value"
    g = obj.get("gender")
    if isinstance(g, str) and len(g) > 1:
        return "long_gender"
    return "ok"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    path = f"{tables_dir}/log_lines.parquet"
    lines = duckdb.sql(f"select file_name, line_no, body from '{path}'").fetchall()
    expected = [_python_stage(b) for _, _, b in lines]
    df = spark.read.parquet(path)
    assert feeds.staged_events(df).count() == expected.count("ok")
    want_bad = {(f, n): s for (f, n, _), s in zip(lines, expected) if s not in ("ok", "blank")}
    got_bad = {(r.file_name, r.line_no): r.reason for r in feeds.bad_log_lines(df).collect()}
    assert got_bad == want_bad


def test_staging_counts_law(spark, sf001):
    from encore.plans import staging

    counts = {r.table_name: r.row_count for r in staging.staging_counts(
        staging.stage_activity_log(spark, sf001), staging.stage_song_metadata(spark, sf001)).collect()}
    assert counts == {"stg_events": staging.stage_activity_log(spark, sf001).count(),
                      "stg_songs": staging.stage_song_metadata(spark, sf001).count()}


def test_event_times_keep_their_digits(spark):
    # Made-up bodies: a time as a number with a fraction or an exponent, as text, and beside a nested one.
    bodies = {
        '{"ts":1541106106796}': "1541106106796",
        '{"ts":1541106106796.0}': "1541106106796.0",
        '{"ts" : 1.541106106796e12,"x":{"ts":7.5}}': "1.541106106796e12",
        '{"x":{"ts":7.50},"ts":"1541106106796.50"}': "1541106106796.50",
        '{"ts":null}': None,
        '{"ts":"5.0E1"}': "5.0E1",
    }
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "file_name string, line_no int, body string")
    assert {r.body: r.ts for r in feeds.parse_log_lines(lines).collect()} == bodies
