"""Reports about artists: payouts, credits of the title match, and shared audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.staging import STAGED_EVENTS_SQL, activity_rows, song_rows
from encore.plans.star_jobs import MERGE_ARTISTS_SQL, MERGE_SONGS_SQL, merged_artists, merged_songs
from encore.session import checkpointed
from encore.sources import tables

#: Groups of hashes, and hashes in each: of two sets that share half of their members, 995 in 1,000 agree on a whole group.
BANDS, ROWS = 40, 3


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each paying listener's month evenly over the plays in it, and add the parts up per artist.

    The shares of a month add up to its number of listeners. Plays that differ
    only in their id count once.
    """
    plays = tables.star_table(spark, tables_dir, "songplays").where("level = 'paid'").drop("songplay_id").distinct()
    month = F.trunc("start_time", "month").alias("month")
    counts = plays.groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    part = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))
    return counts.withColumn("part", part).groupBy("month", "artist_id").agg(F.sum("plays").alias("plays"), F.sum("part").alias("listener_share"))


def credited_plays(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per artist, the plays whose title one of their songs has, and those that also name the artist.

    `plays` has song_title and artist_name. They are counted per pair of both
    before they meet songs, and songs and artists are reduced to distinct keys,
    so no play counts twice for an artist and a hot title is a single row.
    """
    counted = plays.where("song_title is not null").groupBy("song_title", "artist_name").agg(F.count("*").alias("plays"))
    titles = songs.select(F.col("title").alias("song_title"), "artist_id").distinct().join(artists, "artist_id", "left_semi")
    names = artists.select("artist_id", "artist_name", F.lit(True).alias("named")).distinct()
    confirmed = F.when(F.col("named"), F.col("plays")).otherwise(0)
    return (
        counted.join(titles, "song_title")
        .join(names, ["artist_id", "artist_name"], "left")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("credited_plays"), F.sum(confirmed).alias("confirmed_plays"))
    )


def misattributed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the title match credits to each artist of the merged star, against what the app reported."""
    stg_songs = checkpointed(song_rows(spark, tables_dir))
    plays = activity_rows(spark, tables_dir).where("page = 'NextSong'")
    return credited_plays(plays, merged_songs(spark, tables_dir, stg_songs), merged_artists(spark, tables_dir, stg_songs))


def similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs of sets whose intersection is at least `threshold` of their union.

    `members` has the columns name and member. Sets that agree on all hashes of
    a group are compared member by member, so every reported similarity is
    exact; at a threshold of 0.5 about 5 in 1,000 of the pairs right at it are
    missed, and fewer above. Equal sets are compared once, through the first of
    them by name. Returns a, b (a before b in byte order) and similarity.
    """
    members = checkpointed(members.select("name", "member").where("name is not null and member is not null").distinct())
    # Sums over hashes tell equal sets without gathering any set in one place.
    hashes = [F.bit_xor(F.xxhash64("member", F.lit(i))).alias(f"h{i}") for i in range(2)]
    sets = checkpointed(members.groupBy("name").agg(F.count("*").alias("size"), *hashes))
    classes = sets.groupBy("size", "h0", "h1").agg(F.min("name").alias("first"))
    named = checkpointed(sets.join(classes, ["size", "h0", "h1"]).select("name", "first", "size"))
    distinct = members.join(named.where("name = first").select("name", "size"), "name")
    lowest = [F.min(F.xxhash64("member", "band", F.lit(i))).alias(f"m{i}") for i in range(ROWS)]
    bands = distinct.select("name", "size", "member", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band")).groupBy("name", "size", "band").agg(*lowest)
    bands = checkpointed(bands.select("name", "size", F.xxhash64("band", *[f"m{i}" for i in range(ROWS)]).alias("key")))
    a, b = (bands.select("key", F.col("name").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    # The smaller set can at most be contained in the larger one.
    fits = f"a < b and least(size_a, size_b) >= {threshold} * greatest(size_a, size_b)"
    pairs = a.join(b, "key").where(fits).select("a", "b", "size_a", "size_b").distinct()
    of = lambda x: members.select(F.col("name").alias(x), "member")
    shared = pairs.join(of("a"), "a").join(of("b"), ["b", "member"]).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    close = shared.select(F.col("a").alias("first_a"), F.col("b").alias("first_b"), similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    alike = [named.select(F.col("name").alias(x), F.col("first").alias(f"first_{x}")) for x in "ab"]
    across = close.join(alike[0], "first_a").join(alike[1], "first_b")
    equal = alike[0].join(alike[1], F.col("first_a") == F.col("first_b")).where("a < b").withColumn("similarity", F.lit(1.0))
    return across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").unionByName(equal.select("a", "b", "similarity"))


def approx_similar_artists(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of artists whose listeners largely overlap."""
    plays = tables.star_table(spark, tables_dir, "songplays")
    found = similar_sets(plays.select(F.col("artist_id").alias("name"), F.col("user_id").alias("member")), threshold)
    return found.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), F.col("similarity").alias("similarity_est"))


# The same reports in plain SQL (DuckDB dialect).
MISATTRIBUTED_PLAYS_SQL = f"""
WITH songs AS MATERIALIZED ({MERGE_SONGS_SQL}), artists AS MATERIALIZED ({MERGE_ARTISTS_SQL}),
plays AS MATERIALIZED (SELECT row_number() OVER () AS play, song_title, artist_name FROM ({STAGED_EVENTS_SQL}) WHERE page = 'NextSong'),
credits AS (
  SELECT DISTINCT p.play, s.artist_id, p.artist_name FROM plays p JOIN songs s ON p.song_title = s.title
  WHERE s.artist_id IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
SELECT artist_id, COUNT(*) AS credited_plays,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = c.artist_id AND a.artist_name = c.artist_name)) AS confirmed_plays
FROM credits c GROUP BY artist_id
"""

ARTIST_PAYOUT_SHARES_SQL = """
WITH plays AS (SELECT DISTINCT * EXCLUDE (songplay_id) FROM songplay_fact WHERE level = 'paid'),
parts AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, artist_id,
                 1 / COUNT(*) OVER (PARTITION BY date_trunc('month', start_time), user_id) AS part FROM plays)
SELECT month, artist_id, COUNT(*) AS plays, SUM(part) AS listener_share FROM parts GROUP BY ALL
"""
