"""Data-quality reports on the star tables and the feeds.

Key audits, required-column checks and orphan references guard the star
schema (the warehouse declares keys but never enforces them). Feed reports
explain what the merge logic will do with the next load: which events are
repeated or late, which titles will not match, which corrections are ignored
and which user rows will be overwritten.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import time as tfn
from encore.operators import quality
from encore.plans import merges
from encore.plans.staging import (
    PARSED_EVENTS_SQL,
    STAGED_EVENTS_SQL,
    STAGED_SONGS_SQL,
    activity_rows,
    song_rows,
)
from encore.plans.star_jobs import MERGE_SONGS_SQL, merged_songs
from encore.sources import feeds, tables


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _star(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    return tables.star_table(spark, tables_dir, target)


# ------------------------------------------------------------ star checks
def audit_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row, per declared primary/unique key."""
    return quality.union_all(
        [
            quality.audit_keys(_star(spark, tables_dir, t), schemas.STAR[t][1], t)
            for t in schemas.TARGET_ORDER
        ]
    )


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL rows and total rows for every required column of the star tables."""
    return quality.union_all(
        [
            quality.null_counts(_star(spark, tables_dir, t), schemas.STAR[t][2], t)
            for t in ["songplays", "songs", "artists", "users", "time"]
        ]
    )


def orphan_fact_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose user, song, artist or start second has no dimension row."""
    fact = _star(spark, tables_dir, "songplays")
    checks = [
        ("user", "user_id", "users"),
        ("song", "song_id", "songs"),
        ("artist", "artist_id", "artists"),
        ("time", "start_time", "time"),
    ]
    found = []
    for missing, col, dim in checks:
        keys = _star(spark, tables_dir, dim).select(col)
        orphans = fact.select("songplay_id", col).join(keys, col, "left_anti")
        found.append(
            orphans.select(
                "songplay_id", F.lit(missing).alias("missing"), F.col(col).cast("string").alias("ref_value")
            )
        )
    return quality.union_all(found)


# ------------------------------------------------------------ feed checks
EVENT_ID = ["userid", "sessionid", "iteminsession", "ts"]


def repeated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event identities staged more than once, with copies and distinct versions."""
    ev = activity_rows(spark, tables_dir)
    # Count copies per full row first (a partial aggregate), then per identity.
    versions = ev.groupBy(*schemas.STG_EVENTS.fieldNames()).agg(_count().alias("_copies"))
    return (
        versions.groupBy(*EVENT_ID)
        .agg(F.sum("_copies").cast("bigint").alias("copies"), _count().alias("distinct_versions"))
        .where(F.col("copies") > 1)
    )


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good log lines delivered in a file dated after the day they happened."""
    parsed = feeds.parse_log_lines(tables.log_lines(spark, tables_dir))
    good = parsed.where((F.col(feeds.STATUS) == feeds.OK) & tfn.ts_millis("ts").isNotNull())
    dated = good.select(
        "file_name",
        "line_no",
        F.to_date(tfn.start_time("ts")).alias("event_date"),
        tfn.file_date("file_name").alias("file_date"),
    )
    return (
        dated.where(F.col("file_date") > F.col("event_date"))
        .dropDuplicates(["file_name", "line_no"])
        .withColumn("days_late", F.datediff("file_date", "event_date").cast("int"))
    )


def loose_title(col):
    """Titles in NFC form, without white space at the edges, in lower case: computed in Arrow batches.

    The function is built in a closure so it is shipped to executors by value
    and needs nothing but the standard library there.
    """

    def key(titles: pd.Series) -> pd.Series:
        import unicodedata as ud

        return titles.map(lambda t: None if t is None else ud.normalize("NFC", t).strip().lower())

    return F.pandas_udf(key, T.StringType())(col)


def unmatched_play_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played titles matching no loaded song, and whether a loose match exists.

    The Python normalisation runs only on distinct titles (Arrow batches), never
    per event.
    """
    plays = activity_rows(spark, tables_dir).where(
        (F.col("page") == "NextSong") & F.col("song_title").isNotNull()
    )
    titles = merged_songs(spark, tables_dir).select(F.col("title").alias("song_title")).where(
        F.col("song_title").isNotNull()
    ).distinct()
    unmatched = plays.groupBy("song_title").agg(_count().alias("events")).join(titles, "song_title", "left_anti")
    loose_songs = titles.select(loose_title("song_title").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    keyed = unmatched.withColumn("_k", loose_title("song_title"))
    return keyed.join(loose_songs, "_k", "left").select(
        "song_title", "events", F.coalesce("_hit", F.lit(False)).alias("loose_match")
    )


def title_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several loaded songs, and how many events they match."""
    songs = merged_songs(spark, tables_dir).where(F.col("title").isNotNull())
    shared = (
        songs.groupBy("title")
        .agg(F.countDistinct("song_id").alias("song_ids"), _count().alias("song_rows"))
        .where(F.col("song_ids") > 1)
    )
    matched = (
        activity_rows(spark, tables_dir)
        .where(F.col("song_title").isNotNull())
        .groupBy(F.col("song_title").alias("title"))
        .agg(_count().alias("matched_events"))
    )
    return shared.join(matched, "title", "left").select(
        "title", "song_ids", "song_rows", F.coalesce("matched_events", F.lit(0)).cast("bigint").alias("matched_events")
    )


def _differs_from_loaded(staged: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Distinct staged rows whose key is loaded but which equal no loaded row."""
    cols = staged.columns
    known = staged.distinct().join(loaded.select(key).distinct(), key, "left_semi")
    same = [known[c].eqNullSafe(loaded[c]) for c in cols]
    return known.join(loaded, same, "left_anti")


def ignored_song_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged song rows that differ from a loaded song and so are ignored."""
    staged = song_rows(spark, tables_dir).select(*schemas.SONGS.fieldNames())
    return _differs_from_loaded(staged, _star(spark, tables_dir, "songs"), "song_id")


def ignored_artist_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged artist rows that differ from a loaded artist and so are ignored."""
    staged = song_rows(spark, tables_dir).select(
        "artist_id",
        "artist_name",
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return _differs_from_loaded(staged, _star(spark, tables_dir, "artists"), "artist_id")


def changed_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged profiles of loaded users that differ from every loaded row of them."""
    users = _star(spark, tables_dir, "users")
    profiles = merges.staged_profiles(activity_rows(spark, tables_dir))
    changed = _differs_from_loaded(profiles, users, "user_id")
    loaded_rows = users.groupBy("user_id").agg(_count().alias("loaded_rows"))
    return changed.join(loaded_rows, "user_id")


# ---------------------------------------------------------------- plain SQL
# The same results in plain SQL (DuckDB dialect) over the delivered tables.
_TS_TEXT = "strftime({}, '%Y-%m-%d %H:%M:%S')"

AUDIT_DUPLICATE_KEYS_SQL = f"""
SELECT 'songs' AS table_name, COALESCE(song_id, 'NULL') AS key_value, COUNT(*) AS occurrences
FROM song_dim GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', COALESCE(artist_id, 'NULL'), COUNT(*) FROM artist_dim GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'users', COALESCE(CAST(user_id AS VARCHAR), 'NULL'), COUNT(*) FROM user_dim GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'time', COALESCE({_TS_TEXT.format('start_time')}, 'NULL'), COUNT(*) FROM time_dim
  GROUP BY start_time HAVING COUNT(*) > 1
UNION ALL SELECT 'songplays',
  COALESCE({_TS_TEXT.format('start_time')}, 'NULL') || '|' || COALESCE(CAST(user_id AS VARCHAR), 'NULL')
  || '|' || COALESCE(session_id, 'NULL'), COUNT(*)
  FROM songplay_fact GROUP BY start_time, user_id, session_id HAVING COUNT(*) > 1
"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'songplays' AS table_name, c AS column_name, n AS null_rows, t AS total_rows FROM (
  SELECT unnest(['songplay_id', 'start_time', 'user_id', 'session_id']) AS c,
         unnest([COUNT(*) - COUNT(songplay_id), COUNT(*) - COUNT(start_time),
                 COUNT(*) - COUNT(user_id), COUNT(*) - COUNT(session_id)]) AS n,
         COUNT(*) AS t FROM songplay_fact)
UNION ALL SELECT 'songs', 'song_id', COUNT(*) - COUNT(song_id), COUNT(*) FROM song_dim
UNION ALL SELECT 'artists', 'artist_id', COUNT(*) - COUNT(artist_id), COUNT(*) FROM artist_dim
UNION ALL SELECT 'users', 'user_id', COUNT(*) - COUNT(user_id), COUNT(*) FROM user_dim
UNION ALL SELECT 'time', 'start_time', COUNT(*) - COUNT(start_time), COUNT(*) FROM time_dim
"""

ORPHAN_FACT_REFERENCES_SQL = f"""
SELECT songplay_id, 'user' AS missing, CAST(user_id AS VARCHAR) AS ref_value FROM songplay_fact f
WHERE NOT EXISTS (SELECT 1 FROM user_dim d WHERE d.user_id = f.user_id)
UNION ALL SELECT songplay_id, 'song', song_id FROM songplay_fact f
WHERE NOT EXISTS (SELECT 1 FROM song_dim d WHERE d.song_id = f.song_id)
UNION ALL SELECT songplay_id, 'artist', artist_id FROM songplay_fact f
WHERE NOT EXISTS (SELECT 1 FROM artist_dim d WHERE d.artist_id = f.artist_id)
UNION ALL SELECT songplay_id, 'time', {_TS_TEXT.format('start_time')} FROM songplay_fact f
WHERE NOT EXISTS (SELECT 1 FROM time_dim d WHERE d.start_time = f.start_time)
"""

REPEATED_EVENTS_SQL = f"""
SELECT userid, sessionid, iteminsession, ts, SUM(n) AS copies, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS n FROM ({STAGED_EVENTS_SQL}) GROUP BY ALL)
GROUP BY userid, sessionid, iteminsession, ts HAVING SUM(n) > 1
"""

LATE_EVENTS_SQL = f"""
SELECT DISTINCT file_name, line_no, event_date, file_date, CAST(file_date - event_date AS INTEGER) AS days_late FROM (
  SELECT file_name, line_no,
         CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(ts AS BIGINT) // 1000) AS DATE) AS event_date,
         TRY_CAST(substr(regexp_extract(file_name, '([^/]*)$', 1), 1, 10) AS DATE) AS file_date
  FROM ({PARSED_EVENTS_SQL}) WHERE staging_status = 'ok' AND TRY_CAST(ts AS BIGINT) IS NOT NULL)
WHERE file_date > event_date
"""

_STAGED_ARTISTS_SQL = f"""SELECT DISTINCT artist_id, artist_name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM ({STAGED_SONGS_SQL})"""

IGNORED_SONG_CORRECTIONS_SQL = f"""
SELECT * FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({STAGED_SONGS_SQL})) s
WHERE s.song_id IN (SELECT song_id FROM song_dim)
  AND NOT EXISTS (SELECT 1 FROM song_dim d WHERE d.song_id IS NOT DISTINCT FROM s.song_id
    AND d.title IS NOT DISTINCT FROM s.title AND d.artist_id IS NOT DISTINCT FROM s.artist_id
    AND d.year IS NOT DISTINCT FROM s.year AND d.duration IS NOT DISTINCT FROM s.duration)
"""

IGNORED_ARTIST_CORRECTIONS_SQL = f"""
SELECT * FROM ({_STAGED_ARTISTS_SQL}) s
WHERE s.artist_id IN (SELECT artist_id FROM artist_dim)
  AND NOT EXISTS (SELECT 1 FROM artist_dim d WHERE d.artist_id IS NOT DISTINCT FROM s.artist_id
    AND d.artist_name IS NOT DISTINCT FROM s.artist_name AND d.location IS NOT DISTINCT FROM s.location
    AND d.latitude IS NOT DISTINCT FROM s.latitude AND d.longitude IS NOT DISTINCT FROM s.longitude)
"""

CHANGED_USER_PROFILES_SQL = f"""
WITH p AS (SELECT DISTINCT CAST(userid AS BIGINT) AS user_id, first_name, last_name, gender, level
           FROM ({STAGED_EVENTS_SQL}) WHERE userid IS NOT NULL),
n AS (SELECT user_id, COUNT(*) AS loaded_rows FROM user_dim GROUP BY user_id)
SELECT p.*, n.loaded_rows FROM p JOIN n ON p.user_id = n.user_id
WHERE NOT EXISTS (SELECT 1 FROM user_dim d WHERE d.user_id = p.user_id
  AND d.first_name IS NOT DISTINCT FROM p.first_name AND d.last_name IS NOT DISTINCT FROM p.last_name
  AND d.gender IS NOT DISTINCT FROM p.gender AND d.level IS NOT DISTINCT FROM p.level)
"""

TITLE_FANOUT_REPORT_SQL = f"""
WITH songs AS ({MERGE_SONGS_SQL}),
shared AS (SELECT title, COUNT(DISTINCT song_id) AS song_ids, COUNT(*) AS song_rows FROM songs
           WHERE title IS NOT NULL GROUP BY title HAVING COUNT(DISTINCT song_id) > 1)
SELECT s.title, s.song_ids, s.song_rows,
       (SELECT COUNT(*) FROM ({STAGED_EVENTS_SQL}) e WHERE e.song_title = s.title) AS matched_events
FROM shared s
"""
