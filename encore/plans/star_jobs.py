"""Star-schema jobs over the delivered tables.

Merge jobs write what they add to a table, or its whole next state, to a new
folder under the session's shared checkpoint location
(``spark.checkpoint.dir``) and return the table's next state. Load jobs run the
full pipeline against a fresh warehouse there, whose star tables start as the
delivered ones (read in place, not copied), and report row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import time as tfn
from encore.plans import load, merges, warehouse
from encore.plans.layout import write_layout
from encore.plans.staging import (
    STAGED_EVENTS_SQL,
    STAGED_SONGS_SQL,
    activity_rows,
    song_rows,
    staged_events_once,
    staging_counts,
)
from encore.session import checkpointed, scratch_path, table_path
from encore.sources import feeds, tables


def _star(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    return tables.star_table(spark, tables_dir, target)


def fresh_warehouse(spark: SparkSession, tables_dir: str) -> warehouse.Warehouse:
    """A new warehouse whose star tables start as the delivered ones."""
    seed = {t: table_path(tables_dir, schemas.DELIVERED_STAR[t]) for t in schemas.TARGET_ORDER}
    return warehouse.create(spark, scratch_path(spark, "warehouse"), seed)


def _written(spark: SparkSession, table: str, df: DataFrame, **options: str) -> DataFrame:
    """``df`` as written to a new folder; a row that breaks the table's rules fails the write."""
    path = scratch_path(spark, table)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merged_songs(spark: SparkSession, tables_dir: str, stg_songs: DataFrame | None = None) -> DataFrame:
    """The loaded songs plus the new songs of the delivered song feed (or of ``stg_songs``, its staged rows)."""
    songs = _star(spark, tables_dir, "songs")
    return songs.unionByName(merges.new_songs(songs, stg_songs or song_rows(spark, tables_dir)))


def merged_artists(spark: SparkSession, tables_dir: str, stg_songs: DataFrame | None = None) -> DataFrame:
    """The loaded artists plus the new artist variants of the delivered song feed (or of ``stg_songs``)."""
    artists = _star(spark, tables_dir, "artists")
    return artists.unionByName(merges.new_artists(artists, stg_songs or song_rows(spark, tables_dir)))


def merge_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next songs table: loaded songs unchanged plus distinct new songs."""
    return _written(spark, "songs", merged_songs(spark, tables_dir))


def merge_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next artists table: loaded artists unchanged plus every variant of new ones."""
    return _written(spark, "artists", merged_artists(spark, tables_dir))


def merge_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next users table, in which profiles replace the rows of staged users."""
    return _written(spark, "users", merges.next_users(_star(spark, tables_dir, "users"), activity_rows(spark, tables_dir)))


def merge_users_level_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next users table, in which known users take only their latest level."""
    events = staged_events_once(spark, tables_dir, "userid", "first_name", "last_name", "gender", "level", "ts")
    return _written(spark, "users", merges.next_users_level_only(_star(spark, tables_dir, "users"), events))


def merge_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each new event second with its calendar parts to the time table."""
    time = _star(spark, tables_dir, "time")
    return time.unionByName(_written(spark, "time", merges.new_times(time, activity_rows(spark, tables_dir))))


def merge_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new matched plays with fresh ids to the songplays table."""
    fact, stg_songs = _star(spark, tables_dir, "songplays"), checkpointed(song_rows(spark, tables_dir))
    songs, artists = merged_songs(spark, tables_dir, stg_songs), merged_artists(spark, tables_dir, stg_songs)
    added = merges.new_songplays(fact, activity_rows(spark, tables_dir), songs, artists)
    return fact.unionByName(_written(spark, "songplays", added, **merges.PLAY_FORMAT))


def songplays_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which user played which song, by which artist, and when."""
    return merges.matched_plays(
        activity_rows(spark, tables_dir),
        _star(spark, tables_dir, "songs"),
        _star(spark, tables_dir, "artists"),
    )


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.log_lines(spark, tables_dir), tables.song_files(spark, tables_dir)


def staging_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both feeds into empty staging tables and report their row counts."""
    wh = warehouse.create(spark, scratch_path(spark, "warehouse"))
    log_lines, song_files = _feeds(spark, tables_dir)
    load.stage_feed(wh, 0, "stage_events", feeds.parse_log_lines(log_lines))
    load.stage_feed(wh, 0, "stage_songs", feeds.parse_song_files(song_files))
    return staging_counts(wh.read("stg_events"), wh.read("stg_songs"))


def nightly_star_load(
    spark: SparkSession, tables_dir: str, staging: str = "append", users: str = "replace"
) -> DataFrame:
    """Stage both feeds, then merge songs, artists, users, time and songplays.

    ``staging`` keeps (``append``) or drops (``replace``) earlier staging rows;
    ``users`` picks the users merge (``replace`` or ``level_only``).
    """
    wh = fresh_warehouse(spark, tables_dir)
    result = load.run_load(wh, *_feeds(spark, tables_dir), staging=staging, users=users)
    return load.counts_frame(spark, result["targets"])


def rerun_load_after_stop(
    spark: SparkSession, tables_dir: str, stop: tuple[str, str] = ("users", "during")
) -> DataFrame:
    """Stop a load partway (by default while writing users), then resume it."""
    wh = fresh_warehouse(spark, tables_dir)
    log_lines, song_files = _feeds(spark, tables_dir)
    try:
        load.run_load(wh, log_lines, song_files, run=0, stop=stop)
    except load.LoadStopped:
        pass
    resumed = warehouse.Warehouse(spark, wh.root)  # a new process reads the markers
    result = load.run_load(resumed, log_lines, song_files, run=0)
    return load.counts_frame(spark, result["targets"])


def replay_load_no_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load twice with the same feeds; report what the second run changed."""
    wh = fresh_warehouse(spark, tables_dir)
    log_lines, song_files = _feeds(spark, tables_dir)
    load.run_load(wh, log_lines, song_files)
    first = wh.snapshot()
    load.run_load(wh, log_lines, song_files)
    second = wh.snapshot()
    return load.changes(wh, first, second, list(schemas.STAGING) + schemas.TARGET_ORDER)


def recover_late_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the activity feed on one night and the song feed on the next; return the plays that the second night appends.

    They are earlier events whose song, or its artist, had no metadata before.
    """
    wh = fresh_warehouse(spark, tables_dir)
    log_lines, song_files = _feeds(spark, tables_dir)
    load.run_load(wh, log_lines, None, steps=["stage_events", "songplays"])
    load.run_load(wh, None, song_files, steps=["stage_songs", "songs", "artists", "songplays"])
    recovered = warehouse.Change(*wh.steps[-1]["changes"]["songplays"])
    return wh.read("songplays", recovered.folders).drop("songplay_id")


def dated_lines(log_lines: DataFrame) -> DataFrame:
    """The feed's lines with the date in their file's name as ``_file_date``, kept in one compressed folder per date."""
    path = scratch_path(log_lines.sparkSession, "dated_lines")
    dated = log_lines.withColumn("_file_date", tfn.file_date("file_name"))
    dated.write.partitionBy("_file_date").option("compression", "zstd").parquet(path)
    return log_lines.sparkSession.read.schema(dated.schema).parquet(path)


def daily_incremental_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the activity feed one day's files at a time, in date order.

    Log files are grouped by the date in their name; each group is one nightly
    load (the song feed is staged with the first). Staging is replaced on each
    load, so a night merges only its own files. Output: per load, the row
    count of every staging and target table after it.
    """
    wh = fresh_warehouse(spark, tables_dir)
    log_lines, song_files = _feeds(spark, tables_dir)
    dated = dated_lines(log_lines)  # so that each night reads only its own lines
    # One entry per calendar day of files: a small, bounded list.
    days = [r[0] for r in dated.select("_file_date").distinct().orderBy(F.col("_file_date").asc_nulls_last()).collect()]
    out = []
    for i, day in enumerate(days):
        batch = dated.where(F.col("_file_date") == day) if day is not None else dated.where(F.col("_file_date").isNull())
        result = load.run_load(wh, batch.drop("_file_date"), song_files if i == 0 else None, staging="replace")
        for t, n in {**result["staging"], **result["targets"]}.items():
            out.append((day, result["run"], t, n))
    return spark.createDataFrame(out, "load_date date, run int, table_name string, row_count bigint")


def write_star_with_layout(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Rewrite the star tables laid out for their joins, and report row counts.

    songs and artists are bucketed by artist_id with the same bucket count, so
    joining them needs no exchange; time is bucketed and sorted by start_time;
    songplays and users are written as they come, and a reader broadcasts users
    when its measured size allows. Each bucketed table is
    first hash-partitioned on its bucket key so every bucket is written by one
    task as one file; choose ``buckets`` so that a bucket holds a few hundred
    megabytes.
    """
    written = write_layout(
        spark,
        {t: _star(spark, tables_dir, t) for t in schemas.TARGET_ORDER},
        scratch_path(spark, "layout"),
        buckets,
    )
    return load.counts_frame(spark, {t: spark.table(name).count() for t, name in written.items()})


# ---------------------------------------------------------------- plain SQL
# The same results in plain SQL (DuckDB dialect) over the delivered tables.
_SONG_ROWS_SQL = f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({STAGED_SONGS_SQL})"
_ARTIST_ROWS_SQL = f"""SELECT DISTINCT artist_id, artist_name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM ({STAGED_SONGS_SQL})"""
_START_TIME_SQL = "TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(ts AS BIGINT) // 1000)"

MERGE_SONGS_SQL = f"""
SELECT * FROM song_dim UNION ALL
SELECT * FROM ({_SONG_ROWS_SQL}) s WHERE s.song_id NOT IN (SELECT song_id FROM song_dim WHERE song_id IS NOT NULL)
"""

MERGE_ARTISTS_SQL = f"""
SELECT * FROM artist_dim UNION ALL
SELECT * FROM ({_ARTIST_ROWS_SQL}) a
WHERE a.artist_id NOT IN (SELECT artist_id FROM artist_dim WHERE artist_id IS NOT NULL)
"""

_PROFILES_SQL = f"""SELECT DISTINCT CAST(userid AS BIGINT) AS user_id, first_name, last_name, gender, level
FROM ({STAGED_EVENTS_SQL}) WHERE userid IS NOT NULL"""

MERGE_USERS_SQL = f"""
SELECT * FROM user_dim WHERE user_id NOT IN (SELECT user_id FROM ({_PROFILES_SQL}))
UNION ALL SELECT * FROM ({_PROFILES_SQL})
"""

MERGE_TIME_SQL = f"""
WITH s AS (SELECT DISTINCT {_START_TIME_SQL} AS start_time FROM ({STAGED_EVENTS_SQL}))
SELECT * FROM time_dim UNION ALL
SELECT start_time, CAST(hour(start_time) AS INTEGER), CAST(day(start_time) AS INTEGER),
       CAST(weekofyear(start_time) AS INTEGER), CAST(month(start_time) AS INTEGER),
       CAST(year(start_time) AS INTEGER), CAST(dayofweek(start_time) AS INTEGER)
FROM s WHERE start_time NOT IN (SELECT start_time FROM time_dim)
"""

SONGPLAYS_FROM_STAGING_SQL = f"""
SELECT {_START_TIME_SQL.replace("CAST(ts AS BIGINT)", "TRY_CAST(e.ts AS BIGINT)")} AS start_time,
       e.userid, e.level, s.song_id, a.artist_id, e.sessionid, e.location, e.useragent
FROM ({STAGED_EVENTS_SQL}) e JOIN song_dim s ON e.song_title = s.title JOIN artist_dim a ON s.artist_id = a.artist_id
"""

MERGE_SONGPLAYS_SQL = f"""
WITH songs AS ({MERGE_SONGS_SQL}), artists AS ({MERGE_ARTISTS_SQL}),
c AS (
  SELECT {_START_TIME_SQL.replace("CAST(ts AS BIGINT)", "CAST(e.ts AS BIGINT)")} AS start_time,
         CAST(e.userid AS BIGINT) AS user_id, e.level, s.song_id, a.artist_id,
         CAST(e.sessionid AS VARCHAR) AS session_id, e.location, e.useragent AS user_agent
  FROM ({STAGED_EVENTS_SQL}) e JOIN songs s ON e.song_title = s.title JOIN artists a ON s.artist_id = a.artist_id),
k AS (SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM songplay_fact f WHERE f.user_id = c.user_id AND f.song_id = c.song_id AND f.start_time = c.start_time))
SELECT * FROM songplay_fact UNION ALL
SELECT (SELECT COALESCE(MAX(songplay_id) + 1, 0) FROM songplay_fact) - 1
         + row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST, level NULLS LAST,
                              song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST,
                              location NULLS LAST, user_agent NULLS LAST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM k
"""

STAGING_ROW_COUNTS_SQL = f"""
SELECT 'stg_events' AS table_name, COUNT(*) AS row_count FROM ({STAGED_EVENTS_SQL})
UNION ALL SELECT 'stg_songs', COUNT(*) FROM ({STAGED_SONGS_SQL})
"""

NIGHTLY_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, COUNT(*) AS row_count FROM ({MERGE_SONGS_SQL})
UNION ALL SELECT 'artists', COUNT(*) FROM ({MERGE_ARTISTS_SQL})
UNION ALL SELECT 'users', COUNT(*) FROM ({MERGE_USERS_SQL})
UNION ALL SELECT 'time', COUNT(*) FROM ({MERGE_TIME_SQL})
UNION ALL SELECT 'songplays', COUNT(*) FROM ({MERGE_SONGPLAYS_SQL})
"""
RERUN_LOAD_AFTER_STOP_SQL = NIGHTLY_STAR_LOAD_SQL

_CANDIDATES = f"""SELECT {_START_TIME_SQL.replace("CAST(ts AS BIGINT)", "CAST(e.ts AS BIGINT)")} AS start_time,
       CAST(e.userid AS BIGINT) AS user_id, e.level, s.song_id, a.artist_id,
       CAST(e.sessionid AS VARCHAR) AS session_id, e.location, e.useragent AS user_agent
FROM events e JOIN {{0}} s ON e.song_title = s.title JOIN {{1}} a ON s.artist_id = a.artist_id"""
RECOVER_LATE_SONG_PLAYS_SQL = f"""
WITH events AS MATERIALIZED ({STAGED_EVENTS_SQL}), songs AS ({MERGE_SONGS_SQL}), artists AS ({MERGE_ARTISTS_SQL}),
first_night AS ({_CANDIDATES.format("song_dim", "artist_dim")}),
loaded AS (SELECT user_id, song_id, start_time FROM songplay_fact UNION ALL SELECT user_id, song_id, start_time FROM first_night)
SELECT * FROM ({_CANDIDATES.format("songs", "artists")}) c WHERE NOT EXISTS (
  SELECT 1 FROM loaded l WHERE l.user_id = c.user_id AND l.song_id = c.song_id AND l.start_time = c.start_time)
"""
