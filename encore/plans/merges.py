"""The star-schema merges: staged feeds into songs, artists, users, time and songplays.

Each function is pure: it takes the current table and the staging rows and
returns the rows to append (insert-only tables) or the table's next state
(users). Writing is done by :mod:`encore.plans.load`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import time as tfn
from encore.operators import ids, merge, quality
from encore.session import compactly_kept as checkpointed


def song_rows(stg_songs: DataFrame) -> DataFrame:
    """Staged songs as songs rows; a NULL song_id fails evaluation."""
    rows = stg_songs.select("song_id", "title", "artist_id", "year", "duration")
    return quality.enforce_not_null(rows, ["song_id"], "songs")


def artist_rows(stg_songs: DataFrame) -> DataFrame:
    """Staged songs read as artists rows; a NULL artist_id fails evaluation."""
    rows = stg_songs.select(
        "artist_id",
        "artist_name",
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return quality.enforce_not_null(rows, ["artist_id"], "artists")


def new_songs(songs: DataFrame, stg_songs: DataFrame) -> DataFrame:
    """Distinct staged songs whose song_id is not loaded yet."""
    return merge.insert_only(songs, song_rows(stg_songs), ["song_id"])[0]


def new_artists(artists: DataFrame, stg_songs: DataFrame) -> DataFrame:
    """Distinct staged artist variants whose artist_id is not loaded yet."""
    return merge.insert_only(artists, artist_rows(stg_songs), ["artist_id"])[0]


def known_user_events(stg_events: DataFrame) -> DataFrame:
    """Staged events that carry a user id (logged-out and guest events dropped)."""
    return stg_events.where(F.col("userid").isNotNull())


def staged_profiles(stg_events: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) of events with a user, any page."""
    return (
        known_user_events(stg_events)
        .select(
            F.col("userid").cast("bigint").alias("user_id"),
            "first_name",
            "last_name",
            "gender",
            "level",
        )
        .distinct()
    )


def next_users(users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Users as the load codes it: staged users' rows replaced by their profiles.

    Loaded rows and staged profiles are unioned and grouped per user once; a
    user keeps the loaded rows only when no profile of it was staged. Profiles
    are distinct, so even a very active user has only a handful of rows here.
    """
    both = users.withColumn("_new", F.lit(False)).unionByName(
        staged_profiles(stg_events).withColumn("_new", F.lit(True))
    )
    staged_user = F.max("_new").over(Window.partitionBy("user_id"))
    return both.withColumn("_staged", staged_user).where(F.col("_new") | ~F.col("_staged")).drop("_new", "_staged")


def next_users_level_only(users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Users as documented: known users take their latest staged level only."""
    events = stg_events.where(F.col("userid").isNotNull()).select(
        F.col("userid").cast("bigint").alias("user_id"),
        "level",
        tfn.ts_millis("ts").alias("_ms"),
    )
    updated = merge.update_from(
        users, events, ["user_id"], ["level"], F.struct(F.col("_ms"), F.col("level"))
    )
    inserted = merge.new_rows(staged_profiles(stg_events), users, ["user_id"])
    return updated.unionByName(inserted)


def with_calendar(seconds: DataFrame) -> DataFrame:
    """start_time with hour, day, week, month, year and weekday."""
    return seconds.select("start_time", *[c.alias(n) for n, c in tfn.calendar_parts(F.col("start_time")).items()])


def time_rows(stg_events: DataFrame) -> DataFrame:
    """One row per distinct event second of the staged events, with its parts."""
    return with_calendar(stg_events.select(tfn.strict_start_time("ts").alias("start_time")).distinct())


def new_times(time: DataFrame, stg_events: DataFrame) -> DataFrame:
    """New distinct start seconds of staged events, with calendar parts.

    Seconds are made distinct before the parts are derived (and fixed in a
    checkpoint); the time table is pruned to their days before the anti join.
    A NULL or non-numeric ts fails evaluation.
    """
    seconds = checkpointed(stg_events.select(tfn.strict_start_time("ts").alias("start_time")).distinct())
    added = merge.new_rows_by_time(seconds, time, ["start_time"], "start_time")
    return with_calendar(added)


def playable_songs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """What an event with a title is matched to: one row per (song with that title, artist row of that song)."""
    titled = songs.where(F.col("title").isNotNull()).select(F.col("title").alias("song_title"), "song_id", "artist_id")
    return titled.join(artists.select("artist_id"), "artist_id").select("song_title", "song_id", "artist_id")


def matched_plays(stg_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Staged events matched by exact title to songs, then to artists.

    One row per (event, song with that title, artist row of that song): shared
    titles and artists with two rows multiply rows; no page filter and no
    dedup. Songs meet their artists first, so the events are multiplied in the
    last join and the many matches are never shuffled. They come in order of
    their title, each event's songs in the same order, and so compress well.
    """
    events = stg_events.where(F.col("song_title").isNotNull()).select(
        tfn.start_time("ts").alias("start_time"),
        "userid",
        "level",
        "song_title",
        "sessionid",
        "location",
        "useragent",
    )
    return events.join(playable_songs(songs, artists).hint("merge"), "song_title").select(
        "start_time", "userid", "level", "song_id", "artist_id", "sessionid", "location", "useragent"
    )


#: Parquet options for writing plays. There are far more of them than events, but ids that
#: count on are stored as differences, and values that repeat from event to event compress well.
PLAY_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}
SONGPLAY_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def play_candidates(stg_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Matched plays shaped as songplays rows, without ids."""
    return matched_plays(stg_events, songs, artists).select(
        "start_time",
        F.col("userid").cast("bigint").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").cast("string").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def unloaded_plays(candidates: DataFrame, songplays: DataFrame, prune: bool = False) -> DataFrame:
    """Candidates whose (user, song, start second) is not loaded; repeats stay.

    With ``prune`` the loaded plays are first cut to the candidates' days (see
    :func:`encore.operators.merge.new_rows_by_time`); the candidates should
    then be cheap to read twice.
    """
    keys = ["user_id", "song_id", "start_time"]
    if prune:
        return merge.new_rows_by_time(candidates, songplays, keys, "start_time")
    return merge.new_rows(candidates, songplays, keys)


def play_events(stg_events: DataFrame) -> DataFrame:
    """Staged events with a title, shaped as songplays rows without a song."""
    return stg_events.where(F.col("song_title").isNotNull()).select(
        "song_title",
        tfn.start_time("ts").alias("start_time"),
        F.col("userid").cast("bigint").alias("user_id"),
        "level",
        F.col("sessionid").cast("string").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def new_songplays(
    songplays: DataFrame,
    stg_events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    start_id: int | None = None,
) -> DataFrame:
    """Plays to append, numbered on from the table's greatest songplay_id."""
    return appended_plays(songplays, [(play_events(stg_events), playable_songs(songs, artists))], start_id)


#: Rows that are sent to every task at most, so that the other side of a join is not shuffled.
SENT_ROWS = 1_000_000


def sent(rows: DataFrame) -> DataFrame:
    """``rows``, cheap to read twice, as one side of a join: sent to every task if they are few, else sorted."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows.hint("merge")


def undelivered(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``new`` events whose key no ``old`` one has. If they are few, as in a repeated delivery, only keys are shuffled."""
    fresh = checkpointed(merge.new_rows(new.select(*keys).distinct(), old.select(*keys).distinct(), keys))
    if fresh.count() > SENT_ROWS:
        return merge.new_rows(new, old, keys)
    return new.join(F.broadcast(fresh), _same(new, fresh, keys), "left_semi")


def loaded_matches(songplays: DataFrame, events: DataFrame, playable: DataFrame, keys: Sequence[str] = ("song_title",)) -> DataFrame:
    """The distinct (user, start second, song) of loaded plays that the events would give again, with the ``keys`` they match by.

    Loaded plays are cut to the events' days and to the songs that the events
    match. There can be far more of them than events, but those of one event
    become one row before they are shuffled to find the events loaded before.
    The events should be cheap to read twice.
    """
    near = merge.rows_near(songplays.select("user_id", "start_time", "song_id"), events, "start_time")
    songs = playable.select(*keys, "song_id").join(events.select(*keys).distinct(), list(keys), "left_semi").distinct()
    near, event = near.join(sent(checkpointed(songs)), "song_id"), ["user_id", "start_time", *keys]
    again = checkpointed(near.select(*event).distinct().join(events.hint("merge"), event, "left_semi"))
    return near.join(sent(again), event, "left_semi").distinct()


_SECOND = ["start_time", "user_id", "level"]
_DETAILS = ["session_id", "location", "user_agent"]


def _same(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> list[Column]:
    return [a[c].eqNullSafe(b[c]) for c in cols]


def appended_plays(
    songplays: DataFrame,
    parts: Sequence[tuple[DataFrame, DataFrame]],
    start_id: int | None = None,
    distinct: bool = False,
    appended: DataFrame | None = None,
) -> DataFrame:
    """The plays of ``parts`` that are not loaded yet, numbered in the order of SONGPLAY_ORDER.

    Each part has events and the songs that they are matched to. A popular title
    is shared by many songs and played often, so there are far more plays than
    events. Hence numbers are given to events: each takes as many as it has
    songs, and its plays count on from the first when the last join makes them.
    Only events that share a user's second with others, or of which some play is
    loaded, have their plays looked up and sorted one by one.

    With ``distinct``, equal plays become one, and those equal to a row of
    ``appended`` are left out.
    """
    # What is kept on the way is small on disk, but can hold many rows: the hints stop Spark from broadcasting it.
    title = ["_part", "song_title"]
    events = reduce(DataFrame.unionByName, [e.withColumn("_part", F.lit(i)) for i, (e, _) in enumerate(parts)])
    playable = reduce(DataFrame.unionByName, [p.withColumn("_part", F.lit(i)) for i, (_, p) in enumerate(parts)])
    playable = checkpointed(merge.with_position(playable.distinct() if distinct else playable, title, ["song_id", "artist_id"], "_at"))
    songs = playable.groupBy(*title).agg(F.count("*").alias("_songs"))
    copies = F.lit(1) if distinct else F.count("*")
    # A session's events share most of their details, so together they take less room in the shuffle.
    matched = events.join(sent(songs), title).repartition("user_id", "session_id")
    events = checkpointed(matched.groupBy(*title, "_songs", *_SECOND, *_DETAILS).agg(copies.cast("bigint").alias("_copies")))

    loaded = checkpointed(loaded_matches(songplays, events, playable, title))
    # The seconds to look into are found without the events' details.
    known = loaded.select("user_id", "start_time", *title).distinct()
    apart = events.groupBy(*_SECOND).count().where("count > 1").select(*_SECOND)
    apart = apart.union(events.join(sent(known), ["user_id", "start_time", *title], "left_semi").select(*_SECOND))
    if appended is not None:
        apart = apart.union(merge.rows_near(appended, events, "start_time").select(*_SECOND))
    apart = checkpointed(apart.distinct().withColumn("_apart", F.lit(True)))
    marked = events.join(sent(apart), _same(events, apart, _SECOND), "left").select(events["*"], F.coalesce("_apart", F.lit(False)).alias("_apart"))

    required = ["start_time", "user_id", "session_id"]
    each_copy = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias("_copy")
    found = merge.join_in_stretches(marked.where("_apart").select("*", each_copy), playable, title, "_at").select(*SONGPLAY_ORDER)
    found = merge.new_rows(found, sent(loaded), ["user_id", "song_id", "start_time"])
    if distinct:
        found = found.distinct()
    if appended is not None:
        found = found.join(appended, _same(found, appended, SONGPLAY_ORDER), "left_anti")
    order = [F.col(c).asc_nulls_last() for c in SONGPLAY_ORDER]
    place = F.row_number().over(Window.partitionBy(*_SECOND).orderBy(*order)) - 1
    found = checkpointed(quality.enforce_not_null(found, required, "songplays").withColumn("_place", place))

    if start_id is None:
        start_id = songplays.agg(ids.next_id(songplays, "songplay_id")).first()[0]
    whole = quality.enforce_not_null(marked.where("not _apart"), required, "songplays").withColumn("_width", F.col("_copies") * F.col("_songs"))
    shared = found.groupBy(*_SECOND).agg(F.count("*").alias("_width")).withColumn("_apart", F.lit(True))
    numbered = ids.assign_ids(whole.unionByName(shared, allowMissingColumns=True), order[:3], "_id", start_id, width="_width")
    plays = merge.join_in_stretches(numbered.where("not _apart").select("*", each_copy), playable, title, "_at")
    plays = plays.withColumn("songplay_id", F.col("_id") + F.col("_copies") * F.col("_at") + F.col("_copy"))
    first = numbered.where("_apart").select(*_SECOND, "_id")
    rest = found.join(sent(first), _same(found, first, _SECOND)).select(*[found[c] for c in SONGPLAY_ORDER], (F.col("_id") + F.col("_place")).alias("songplay_id"))
    columns = schemas.SONGPLAYS.fieldNames()
    return plays.select(*columns).unionByName(rest.select(*columns))
