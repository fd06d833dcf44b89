"""Accounting for delivered log lines: what became of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import time as tfn
from encore.plans import merges
from encore.plans.staging import PARSED_EVENTS_SQL, song_rows
from encore.plans.star_jobs import MERGE_ARTISTS_SQL, MERGE_SONGS_SQL, merged_artists, merged_songs
from encore.session import checkpointed
from encore.sources import feeds, tables

OUTCOMES = ["blank", "bad", "unmatched", "already_loaded", "loaded"]
#: What decides whether an event's plays are loaded.
_EVENT = ["song_title", "user_id", "start_time"]


def reconcile_lines(log_lines: DataFrame, songs: DataFrame, artists: DataFrame, songplays: DataFrame) -> DataFrame:
    """Per file, its lines and how many of them had each outcome; the outcomes add up to the lines.

    A line is blank, bad (rejected by staging), unmatched (no song and artist
    for its title, or no readable time), already_loaded (all of its plays are in
    songplays) or loaded (at least one is not). Equal events share an outcome,
    so they are looked up once, and lines are only counted, never multiplied by
    the songs that share a title.
    """
    status = F.col(feeds.STATUS)
    outcome = F.when(status == feeds.BLANK, "blank").when(status != feeds.OK, "bad")
    lines = feeds.parse_log_lines(log_lines).select(
        "file_name", outcome.alias("outcome"), "song_title", F.col("userid").cast("bigint").alias("user_id"), tfn.start_time("ts").alias("start_time")
    )
    event = [F.when(F.col("outcome").isNull(), F.col(c)).alias(c) for c in _EVENT]
    counted = checkpointed(lines.select("file_name", "outcome", *event).groupBy("file_name", "outcome", *_EVENT).agg(F.count("*").alias("lines")))
    events = counted.where("outcome is null and song_title is not null and start_time is not null").select(*_EVENT).distinct()
    playable = songs.join(artists, "artist_id", "left_semi").where("title is not null").select(F.col("title").alias("song_title"), "song_id").distinct()
    playable = checkpointed(playable)
    # A title's songs and its loaded plays are counted, so no event is multiplied by its songs.
    loaded = merges.loaded_matches(songplays, events, playable).groupBy(*_EVENT).agg(F.count("*").alias("loaded"))
    found = events.join(playable.groupBy("song_title").agg(F.count("*").alias("songs")), "song_title").join(loaded, _EVENT, "left")
    found = found.select(*_EVENT, (F.coalesce("loaded", F.lit(0)) < F.col("songs")).cast("int").alias("new"))
    same = [counted[c].eqNullSafe(found[c]) for c in _EVENT]
    # Lines without an event have no title, so they meet nothing here.
    settled = counted.join(found, same, "left").select(
        "file_name", "lines", F.coalesce("outcome", F.when(F.col("new") == 1, "loaded").when(F.col("new") == 0, "already_loaded"), F.lit("unmatched")).alias("outcome")
    )
    counts = [F.sum(F.when(F.col("outcome") == o, F.col("lines")).otherwise(0)).alias(o) for o in OUTCOMES]
    return settled.groupBy("file_name").agg(F.sum("lines").alias("lines"), *counts)


def reconcile_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the delivered activity feed with the plays that loading it appends."""
    stg_songs = checkpointed(song_rows(spark, tables_dir))
    songs, artists = merged_songs(spark, tables_dir, stg_songs), merged_artists(spark, tables_dir, stg_songs)
    return reconcile_lines(tables.log_lines(spark, tables_dir), songs, artists, tables.star_table(spark, tables_dir, "songplays"))


# The same report in plain SQL (DuckDB dialect): every line is looked up on its own.
RECONCILE_LOG_FILES_SQL = f"""
WITH songs AS MATERIALIZED ({MERGE_SONGS_SQL}), artists AS MATERIALIZED ({MERGE_ARTISTS_SQL}),
lines AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM ({PARSED_EVENTS_SQL}) WHERE staging_status = 'ok'),
plays AS (
  SELECT DISTINCT l.line, l.userid AS user_id, s.song_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(l.ts AS BIGINT) // 1000) AS start_time
  FROM lines l JOIN songs s ON l.song_title = s.title WHERE s.artist_id IN (SELECT artist_id FROM artists) AND TRY_CAST(l.ts AS BIGINT) IS NOT NULL),
fates AS (
  SELECT line, bool_or(f.song_id IS NULL) AS fresh
  FROM plays p LEFT JOIN (SELECT DISTINCT user_id, song_id, start_time FROM songplay_fact) f USING (user_id, song_id, start_time) GROUP BY line),
good AS (
  SELECT file_name, COUNT(*) AS staged, COUNT(*) FILTER (WHERE fresh IS NULL) AS unmatched,
         COUNT(*) FILTER (WHERE NOT fresh) AS already_loaded, COUNT(*) FILTER (WHERE fresh) AS loaded
  FROM lines LEFT JOIN fates USING (line) GROUP BY file_name),
every AS (SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE regexp_matches(body, '^\\s*$')) AS blank FROM log_lines GROUP BY file_name)
SELECT file_name, lines, blank, lines - blank - COALESCE(staged, 0) AS bad, COALESCE(unmatched, 0) AS unmatched,
       COALESCE(already_loaded, 0) AS already_loaded, COALESCE(loaded, 0) AS loaded
FROM every LEFT JOIN good USING (file_name)
"""
