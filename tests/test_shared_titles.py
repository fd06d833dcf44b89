"""Many events of a title that many songs share: made-up feeds whose plays far outnumber both."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import merges, star_jobs
from encore.sources import feeds
from tests.conftest import rows

EVENTS, SONGS = 40, 300


@pytest.fixture
def feed(spark):
    line = lambda i: {"song": "Same", "ts": 1541289600000 + 1000 * i, "userId": str(i), "sessionId": i, "level": "free"}
    return spark.createDataFrame([("log", i, json.dumps(line(i))) for i in range(EVENTS)], schemas.LOG_LINES)


@pytest.fixture
def star(spark):
    songs = spark.createDataFrame([(f"S{i:03}", "Same", "A", 2000, None) for i in range(SONGS)], schemas.SONGS)
    artists = spark.createDataFrame([("A", "Artist", None, None, None)], schemas.ARTISTS)
    loaded = spark.read.schema(schemas.SONGPLAYS).parquet(_written(spark.createDataFrame([], schemas.SONGPLAYS)))
    return loaded, songs, artists


def _written(df):
    path = tempfile.mkdtemp(prefix="encore-shared-") + "/table"
    df.write.parquet(path)
    return path


def test_repeated_details_of_events_take_little_room(spark, star):
    events = spark.range(5000).select(
        F.lit("Same").alias("song_title"), (F.lit(1541289600000) + 1000 * F.col("id")).cast("string").alias("ts"), F.col("id").cast("int").alias("userid"),
        F.lit("free").alias("level"), F.lit(1).alias("sessionid"), F.lit("Here").alias("location"), F.lit("browser " * 100).alias("useragent"),
    )
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    merges.new_songplays(star[0], events, star[1].limit(2), star[2])
    assert size() - before < 5000 * 40  # bytes an event


def _size(folder):
    return sum(p.stat().st_size for p in Path(folder.removeprefix("file:")).rglob("*.parquet"))


@pytest.fixture
def popular(spark):
    """A title with 800 plays and 300 songs."""
    line = lambda i: {"song": "Same", "ts": 1541289600000 + 1000 * i, "userId": str(i % 90), "sessionId": i % 200, "level": "free", "userAgent": "Browser " * 20}
    song = lambda i: {"song_id": f"S{i * 7919 % 100003:05}", "title": "Same", "artist_id": f"A{i * 31 % 101:03}", "artist_name": "Artist"}
    lines = spark.createDataFrame([(f"2018-11-0{1 + i % 2}-events.json", i, json.dumps(line(i))) for i in range(800)], schemas.LOG_LINES)
    return lines, spark.createDataFrame([(f"song{i}", json.dumps(song(i))) for i in range(SONGS)], schemas.SONG_FILES)


def test_matched_plays_come_title_by_title(spark):
    """So that what repeats from play to play stands close together, and compresses well when it is written."""
    title = F.concat(F.lit("T"), F.pmod(F.hash("id"), F.lit(20)))
    events = spark.range(0, 400, 1, 4).select(
        F.lit("1541289600000").alias("ts"), F.lit(1).alias("userid"), F.lit("free").alias("level"), title.alias("song_title"),
        F.lit(1).alias("sessionid"), F.lit("Here").alias("location"), F.lit("Browser").alias("useragent"),
    )
    songs = spark.range(600).select(F.expr("concat('T', id % 20, '-', id)").alias("song_id"), F.expr("concat('T', id % 20)").alias("title"), F.lit("A").alias("artist_id"))
    plays = merges.matched_plays(events, songs, songs.select("artist_id").distinct())
    titles = [r.song_id.split("-")[0] for r in plays.collect()]
    assert len(titles) == 400 * 30
    assert 1 + sum(a != b for a, b in zip(titles, titles[1:])) == len(set(titles))


def test_lines_are_kept_compressed_by_date(popular):
    lines = popular[0]
    dated = star_jobs.dated_lines(lines)
    assert rows(dated.drop("_file_date")) == rows(lines)
    assert rows(dated.groupBy("_file_date").count()) == [(dt.date(2018, 11, 1), 400), (dt.date(2018, 11, 2), 400)]
    text = sum(len(r.body) for r in lines.collect())
    assert sum(_size(f) for f in {f.rsplit("/", 2)[0] for f in dated.inputFiles()}) < text / 5
