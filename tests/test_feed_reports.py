"""Staging by JSON paths, line accounting, concurrent plays and artist reports on small rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from encore import schemas
from encore.plans import artist_reports, concurrency, reconciliation
from encore.plans.staging import StagingRejected, quarantined_records, stage_by_json_paths
from tests.conftest import rows

PATHS = ["$.song.id", "$.song.length", "$.artist.place[1]", "$.year"]
COLUMNS = "id string, seconds decimal(18,0), longitude decimal(18,0), year int"


def test_json_paths(spark):
    bodies = {
        '{"song":{"id":"S1","length":1.25},"artist":{"place":[1,-2.345]},"year":2001}': ("S1", "1.3", "-2.3", 2001),
        '{"song":{"id":"","length":"7.25"},"artist":{"place":[1]},"year":""}': ("", "7.3", None, None),
        '{"Song":{"id":"S3"},"song":{"ID":1},"artist":null}': (None, None, None, None),
        '{"song":{"id":12,"length":null},"year":3.0}': ("12", None, None, 3),
        "  {} ": (None,) * 4,
        " ": None,
        "": None,
        '{"song":{"id":"S1"}': "not_json",
        "[1]": "not_json",
        "7": "not_json",
        '{"song":{"length":"long"}}': "bad_value",
        '{"year":1.5}': "bad_value",
    }
    records = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)] * 2, "file_name string, body string")
    schema = spark.createDataFrame([], COLUMNS).schema
    table = tempfile.mkdtemp(prefix="encore-paths-") + "/songs"
    number = lambda x: None if x is None else Decimal(x)
    good = [(a, number(b), number(c), d) for a, b, c, d in (v for v in bodies.values() if isinstance(v, tuple))]
    bad = [(f"f{i}", v, b) for i, (b, v) in enumerate(bodies.items()) if isinstance(v, str)]
    key = lambda t: tuple((v is not None, v) for v in t)
    with pytest.raises(StagingRejected):
        stage_by_json_paths(records, PATHS, schema, table, numeric_scale=1, max_errors=9)
    for times in (2, 4):  # the second call appends
        staged = stage_by_json_paths(records, PATHS, schema, table, numeric_scale=1, max_errors=10)
        assert staged.schema["seconds"].dataType.simpleString() == "decimal(18,1)"
        assert rows(staged) == sorted(good * times, key=key)
        assert rows(quarantined_records(spark, table)) == sorted(bad * times, key=key)
    whole = stage_by_json_paths(records, PATHS, schema, f"{table}-whole")
    assert Decimal(1) in {r.seconds for r in whole.collect()}
    assert stage_by_json_paths(records.limit(0), PATHS, schema, f"{table}-empty").count() == 0
    with pytest.raises(ValueError):
        stage_by_json_paths(records, PATHS[:1], schema, table)


def test_every_line_has_one_outcome(spark):
    event = lambda **values: json.dumps({"song": "Alpha", "userId": "1", "ts": 1_000_000, "page": "Home", **values})
    lines = [
        ("a", event()), ("a", event()), ("a", event(ts=2_000_000)), ("a", event(userId="")), ("a", event(song="Beta")),
        ("a", event(song="Nobody")), ("a", event(song=None)), ("a", event(ts="soon")), ("a", event(song="Gamma")),
        ("b", " "), ("b", ""), ("b", "{"), ("b", event(userId="x")), ("A", event()),
    ]
    feed = spark.createDataFrame([(f, i, b) for i, (f, b) in enumerate(lines)], schemas.LOG_LINES)
    song = lambda i, title, artist: (f"S{i}", title, artist, None, None)
    songs = spark.createDataFrame([song(1, "Alpha", "A1"), song(2, "Beta", "A1"), song(3, "Beta", "A1"), song(4, "Gamma", "A9")], schemas.SONGS)
    artists = spark.createDataFrame([("A1", name, None, None, None) for name in ("Ann", "Ann feat. Bo")], schemas.ARTISTS)
    at = dt.datetime(1970, 1, 1, 0, 16, 40)
    loaded = spark.createDataFrame([(i, at, 1, None, s, "A1", "1", None, None) for i, s in enumerate(("S1", "S2"))], schemas.SONGPLAYS)
    got = rows(reconciliation.reconcile_lines(feed, songs, artists, loaded))
    # "Beta" is loaded as one of its two songs only, and a play without a user never is.
    assert got == [("A", 1, 0, 0, 0, 1, 0), ("a", 9, 0, 0, 4, 2, 3), ("b", 4, 2, 2, 0, 0, 0)]
    assert rows(reconciliation.reconcile_lines(feed.limit(0), songs, artists, loaded)) == []


def test_daily_peaks_match_counting_every_second(spark):
    rng = random.Random(7)
    day = 86_400
    plays = [(rng.choice([day - 5, 2 * day - 1, 4 * day, 20, -30]) + rng.randint(0, 40), rng.choice([1, 3, 30, 5_000, 3 * day])) for _ in range(60)]
    running = Counter(t for start, length in plays for t in range(start, start + length))
    want = []
    for date in sorted({start // day for start, _ in plays}):
        top = max(running[t] for t in range(date * day, date * day + day))
        first = next(t for t in range(date * day, date * day + day) if running[t] == top)
        epoch = dt.datetime(1970, 1, 1)
        want.append(((epoch + dt.timedelta(days=date)).date(), top, epoch + dt.timedelta(seconds=first)))
    assert rows(concurrency.daily_peaks(spark.createDataFrame(plays, "second long, length long"))) == want
    assert rows(concurrency.daily_peaks(spark.createDataFrame([], "second long, length long"))) == []


def test_credits_count_a_play_once_per_artist(spark):
    plays = [("Alpha", "Ann")] * 3 + [("Alpha", "Bo"), ("Alpha", None), ("Beta", "Cy"), ("alpha", "Ann"), (None, "Ann"), ("Lost", "Di")]
    # Two songs of one artist and one of another share a title, and an artist has two spellings.
    songs = [("S1", "Alpha", "A1"), ("S2", "Alpha", "A1"), ("S3", "Alpha", "A2"), ("S4", "Beta", "A2"), ("S5", "Lost", "A7")]
    artists = [("A1", "Ann"), ("A1", "Ann"), ("A1", "Ann feat. Bo"), ("A2", "Bo"), ("A2", None)]
    got = artist_reports.credited_plays(
        spark.createDataFrame(plays, "song_title string, artist_name string"),
        spark.createDataFrame(songs, "song_id string, title string, artist_id string"),
        spark.createDataFrame(artists, "artist_id string, artist_name string"),
    )
    assert rows(got) == [("A1", 5, 3), ("A2", 6, 1)]


def test_payout_shares_add_up_to_the_listeners(spark):
    at = lambda month, second: dt.datetime(2024, month, 1, 0, 0, second)
    plays = [(1, at(1, 0), 7, "paid", "A"), (2, at(1, 1), 7, "paid", "A"), (3, at(1, 2), 7, "paid", "A"), (4, at(1, 3), 7, "paid", "B"),
             (5, at(1, 3), 7, "paid", "B"), (6, at(1, 3), 8, "paid", "B"), (7, at(1, 4), 9, "free", "B"), (8, at(2, 0), 7, "paid", "B"), (9, at(2, 0), 7, "Paid", "A")]
    folder = tempfile.mkdtemp(prefix="encore-payouts-")
    full = [(i, t, u, level, "S", artist, "1", None, None) for i, t, u, level, artist in plays]
    spark.createDataFrame(full, schemas.SONGPLAYS).write.parquet(f"{folder}/songplay_fact.parquet")
    got = rows(artist_reports.artist_payout_shares(spark, folder))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == [(january, "A", 3, 0.75), (january, "B", 2, 1.25), (february, "B", 1, 1.0)]


def test_similar_sets_match_comparing_all_pairs(spark):
    rng = random.Random(8)
    sets = {f"s{i:03}": frozenset(rng.sample(range(40), rng.randint(1, 12))) for i in range(80)}
    for i in range(80, 200):
        near = set(sets[f"s{rng.randrange(80):03}"])
        near ^= set(rng.sample(range(40), rng.randint(0, 3)))
        sets[f"s{i:03}"] = frozenset(near | {99})
    sets |= {f"t{i}": frozenset([7]) for i in range(9)}
    want = {(a, b): len(x & y) / len(x | y) for a, x in sets.items() for b, y in sets.items() if a < b and 2 * len(x & y) >= len(x | y)}
    members = [(name, m) for name, found in sets.items() for m in found] * 2 + [(None, 1), ("s000", None)]
    got = {(r.a, r.b): r.similarity for r in artist_reports.similar_sets(spark.createDataFrame(members, "name string, member long")).collect()}
    assert len(want) > 200 and len(got) >= 0.98 * len(want)
    assert all(abs(want[pair] - similarity) < 1e-12 for pair, similarity in got.items())
