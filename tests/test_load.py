"""The star load end to end on a small made-up two-batch fixture."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from encore import schemas
from encore.plans import merges
from encore.sources import feeds
from tests.conftest import rows

# Made-up song metadata: (song_id, title, artist_id, name, location, lat, long, year, duration).
SONGS_1 = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 218.93),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 218.93),
    ("S2", "Beta", "A2", "Bo", None, None, None, 0, 100.5),
    ("S3", "Beta", "A3", "Cy", "Lima", -12.05, -77.04, 1999, 180.2),
    ("S4", "Gamma", "A1", "Ann feat. Bo", "Oslo", 59.91, 10.75, 2003, 240.0),
]
SONGS_2 = [
    ("S1", "Alpha", "A1", "Ann", "Bergen", 60.39, 5.32, 2002, 218.93),
    ("S5", "Delta", "A4", "Di", None, None, None, 2010, 99.4),
]
# Made-up activity: (ts, userId, lastName, level, sessionId, song).
EVENTS_1 = [
    (1541289600100, "1", "Roe", "free", 10, "Alpha"),
    (1541289600900, "2", "Poe", "paid", 20, "Beta"),
    (1541289660000, "1", "Roe", "paid", 10, None),
    (1541289720000, "", None, "free", 30, None),
    (1546214400000, "2", "Poe", "paid", 21, "Delta"),
]
EVENTS_2 = [
    (1541289600100, "1", "Roe", "free", 10, "Alpha"),
    (1609459200000, "2", "Moe", "free", 22, "Beta"),
    (1609459260000, "3", "Loe", "free", 40, "alpha"),
]


def song_feed(spark, songs, batch):
    out = []
    for i, (sid, title, aid, name, loc, lat, lon, year, dur) in enumerate(songs):
        body = {"num_songs": 1, "artist_id": aid, "artist_latitude": lat, "artist_longitude": lon,
                "artist_location": loc, "artist_name": name, "song_id": sid, "title": title,
                "duration": dur, "year": year}
        out.append((f"song_data/{batch}/{sid}-{i}.json", json.dumps(body)))
    return spark.createDataFrame(out, schemas.SONG_FILES)


def event_feed(spark, events, batch):
    out = []
    for i, (ts, uid, last, level, sid, song) in enumerate(events):
        body = {"artist": None, "auth": "Logged In", "firstName": "F" if uid else None,
                "gender": "F" if uid else None, "itemInSession": i, "lastName": last,
                "length": 200.0 if song else None, "level": level, "location": "Here",
                "method": "PUT", "page": "NextSong", "registration": None, "sessionId": sid,
                "song": song, "status": 200, "ts": ts, "userAgent": "UA", "userId": uid}
        out.append((f"log_data/2018/11/batch{batch}-events.json", i + 1, json.dumps(body)))
    return spark.createDataFrame(out, schemas.LOG_LINES)


def table(wh, name):
    return rows(wh.read(name))


def plays(wh):
    return [(r[0], r[4]) for r in sorted(rows(wh.read("songplays")))]


def test_calendar_parts(spark):
    ev = feeds.staged_events(event_feed(spark, [(t, "1", "R", "free", 1, None) for t in
                                                (1541289600900, 1546214400000, 1609459200000)], 1))
    got = rows(merges.time_rows(ev))
    assert got == [
        (dt.datetime(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
    ]


def test_level_only_user_merge(spark):
    users = spark.createDataFrame(
        [(1, "F", "Roe", "F", "free"), (1, "F", "Roe", "F", "paid"), (2, "F", "Poe", "F", "paid")], schemas.USERS
    )
    ev = feeds.staged_events(event_feed(spark, EVENTS_2, 2))
    got = [(r[0], r[2], r[4]) for r in rows(merges.next_users_level_only(users, ev))]
    assert got == [(1, "Roe", "free"), (1, "Roe", "free"), (2, "Poe", "free"), (3, "Loe", "free")]


STOPS = [("stage_songs", "during"), ("artists", "before"), ("users", "during"), ("songplays", "during")]
