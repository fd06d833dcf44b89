"""Analyst queries over the loaded star tables.

All aggregates here are hash aggregates with map-side partial aggregation, so
a hot user, song or day costs one partial row per task before the shuffle.
Distinct counts are rewritten by Catalyst into a two-level aggregate keyed by
(group, value), which spreads a hot group over many tasks. Top-k reports use a
ranking window with a ``rank <= k`` filter, which Spark turns into a per-task
group limit ahead of the shuffle.

Each ``*_SQL`` constant states the same result in plain SQL over the delivered
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import time as tfn
from encore.sources import tables


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.star_table(spark, tables_dir, "songplays")


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


# ---------------------------------------------------------------- by time
def plays_by_hour_of(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day of a songplays frame."""
    return (
        fact.groupBy(F.hour("start_time").cast("int").alias("hour"))
        .agg(_count().alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded plays and distinct listeners by hour of day."""
    return plays_by_hour_of(_fact(spark, tables_dir))


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM songplay_fact GROUP BY 1
"""


def plays_by_weekday_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded plays and listeners by weekday (0 = Sunday) and level."""
    fact = _fact(spark, tables_dir)
    return fact.groupBy(
        (F.dayofweek("start_time") - 1).cast("int").alias("weekday"), "level"
    ).agg(_count().alias("plays"), F.countDistinct("user_id").alias("listeners"))


PLAYS_BY_WEEKDAY_AND_LEVEL_SQL = """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, level, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM songplay_fact GROUP BY 1, 2
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners, plays and sessions per calendar day."""
    fact = _fact(spark, tables_dir)
    return fact.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.countDistinct("user_id").alias("listeners"),
        _count().alias("plays"),
        F.countDistinct("user_id", "session_id").alias("sessions"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(start_time AS DATE) AS play_date, COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) AS plays, COUNT(DISTINCT (user_id, session_id)) AS sessions
FROM songplay_fact GROUP BY 1
"""


# ----------------------------------------------------------- by dimension
def plays_by_user_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded plays and listeners by the location recorded with each play."""
    return _fact(spark, tables_dir).groupBy("location").agg(
        _count().alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


PLAYS_BY_USER_LOCATION_SQL = """
SELECT location, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM songplay_fact GROUP BY 1
"""


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: volume, variety, sessions, first and last play, paid plays."""
    return _fact(spark, tables_dir).groupBy("user_id").agg(
        _count().alias("plays"),
        F.countDistinct("song_id").alias("distinct_songs"),
        F.countDistinct("artist_id").alias("distinct_artists"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count(F.when(F.col("level") == "paid", 1)).cast("bigint").alias("paid_plays"),
    )


USER_LISTENING_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS plays, COUNT(DISTINCT song_id) AS distinct_songs,
       COUNT(DISTINCT artist_id) AS distinct_artists, COUNT(DISTINCT session_id) AS sessions,
       MIN(start_time) AS first_play, MAX(start_time) AS last_play,
       COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM songplay_fact GROUP BY user_id
"""


def first_play_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each song was first played, by whom (smallest user then), and play counts."""
    fact = _fact(spark, tables_dir)
    return fact.groupBy("song_id").agg(
        F.min(F.struct("start_time", "user_id")).alias("_first"),
        _count().alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
    ).select(
        "song_id",
        F.col("_first.start_time").alias("first_play"),
        F.col("_first.user_id").alias("first_listener"),
        "plays",
        "listeners",
    )


FIRST_PLAY_PER_SONG_SQL = """
SELECT song_id, MIN(start_time) AS first_play,
       arg_min(user_id, (start_time, user_id)) AS first_listener,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM songplay_fact GROUP BY song_id
"""


# ---------------------------------------------------------------- top-k
def top_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs, ties by song_id."""
    per_song = _fact(spark, tables_dir).groupBy("song_id").agg(
        _count().alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    ranked = per_song.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song_id"))).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("rank", "song_id", "plays", "listeners")


TOP_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays, listeners
FROM (SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
      FROM songplay_fact GROUP BY song_id)
QUALIFY rank <= 10
"""


def top_artists_by_listeners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k artists with most distinct listeners, ties by plays then artist_id."""
    per_artist = _fact(spark, tables_dir).groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("listeners"), _count().alias("plays")
    )
    order = Window.orderBy(F.desc("listeners"), F.desc("plays"), F.asc("artist_id"))
    ranked = per_artist.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "artist_id", "listeners", "plays")


TOP_ARTISTS_BY_LISTENERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id) AS INTEGER) AS rank,
       artist_id, listeners, plays
FROM (SELECT artist_id, COUNT(DISTINCT user_id) AS listeners, COUNT(*) AS plays
      FROM songplay_fact GROUP BY artist_id)
QUALIFY rank <= 10
"""


def top_songs_per_week(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most played songs of each week (weeks start on Monday)."""
    per = _fact(spark, tables_dir).groupBy(
        tfn.week_start(F.col("start_time")).alias("week_start"), "song_id"
    ).agg(_count().alias("plays"))
    w = Window.partitionBy("week_start").orderBy(F.desc("plays"), F.asc("song_id"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("week_start", "rank", "song_id", "plays")
    )


TOP_SONGS_PER_WEEK_SQL = """
SELECT week_start, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT week_start, song_id, plays,
         row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank
  FROM (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, COUNT(*) AS plays
        FROM songplay_fact GROUP BY 1, 2))
WHERE rank <= 3
"""


# -------------------------------------------------------------- cohorts
def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners by month of first play, and how many play in each later month."""
    fact = _fact(spark, tables_dir)
    active = fact.select("user_id", F.trunc(F.to_date("start_time"), "month").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    offsets = active.join(cohort, "user_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "user_id",
    )
    return (
        offsets.groupBy("cohort_month", "month_offset")
        .agg(_count().alias("users"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "users", "cohort_size")
    )


COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM songplay_fact),
cohort AS (SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       COUNT(*) AS users, s.cohort_size
FROM active a JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""


# ------------------------------------------------------- denormalisation
def songplays_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every matching user, song, artist and time row (outer)."""
    fact = _fact(spark, tables_dir)
    users = tables.star_table(spark, tables_dir, "users").select("user_id", "first_name", "last_name")
    songs = tables.star_table(spark, tables_dir, "songs").select("song_id", "title", "year")
    artists = tables.star_table(spark, tables_dir, "artists").select("artist_id", "artist_name")
    time = tables.star_table(spark, tables_dir, "time").select("start_time", "hour", "weekday")
    return (
        fact.join(users, "user_id", "left")
        .join(songs, "song_id", "left")
        .join(artists, "artist_id", "left")
        .join(time, "start_time", "left")
        .select(
            "songplay_id", "start_time", "user_id", "first_name", "last_name", "level",
            "song_id", "title", "year", "artist_id", "artist_name", "hour", "weekday",
        )
    )


SONGPLAYS_ENRICHED_SQL = """
SELECT f.songplay_id, f.start_time, f.user_id, u.first_name, u.last_name, f.level,
       f.song_id, s.title, s.year, f.artist_id, a.artist_name, t.hour, t.weekday
FROM songplay_fact f
LEFT JOIN user_dim u ON f.user_id = u.user_id
LEFT JOIN song_dim s ON f.song_id = s.song_id
LEFT JOIN artist_dim a ON f.artist_id = a.artist_id
LEFT JOIN time_dim t ON f.start_time = t.start_time
"""


# ------------------------------------------------- approximate distincts
def approx_daily_listeners(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per day by HyperLogLog++ (relative std. error ``rsd``)."""
    return _fact(spark, tables_dir).groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("listeners_est")
    )


DAILY_LISTENERS_EXACT_SQL = """
SELECT CAST(start_time AS DATE) AS play_date, COUNT(DISTINCT user_id) AS listeners
FROM songplay_fact GROUP BY 1
"""


def approx_listeners_per_song(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct listeners per song by HyperLogLog++ (relative std. error ``rsd``)."""
    return _fact(spark, tables_dir).groupBy("song_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("listeners_est")
    )


LISTENERS_PER_SONG_EXACT_SQL = """
SELECT song_id, COUNT(DISTINCT user_id) AS listeners FROM songplay_fact GROUP BY song_id
"""
