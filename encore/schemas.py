"""Table schemas of the music-streaming star schema and its two raw feeds.

Every table has a fixed, declared schema; nothing is inferred from the data.
Whole-number measures that the warehouse declares as bare ``numeric`` are held
as ``decimal(18,0)``; timestamps carry no time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

NUM = T.DecimalType(18, 0)

# Raw feeds as delivered: one row per log line, one row per song file.
LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
SONG_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Activity feed JSON keys and the staging column each one fills, in staging
# column order (keys match case-sensitively).
EVENT_KEYS = [
    ("artist", "artist_name"),
    ("auth", "ev_auth"),
    ("firstName", "first_name"),
    ("gender", "gender"),
    ("itemInSession", "iteminsession"),
    ("lastName", "last_name"),
    ("length", "ev_length"),
    ("level", "level"),
    ("location", "location"),
    ("method", "method"),
    ("page", "page"),
    ("registration", "registration"),
    ("sessionId", "sessionid"),
    ("song", "song_title"),
    ("status", "status"),
    ("ts", "ts"),
    ("userAgent", "useragent"),
    ("userId", "userid"),
]

STG_EVENTS = T.StructType(
    [
        T.StructField("artist_name", T.StringType()),
        T.StructField("ev_auth", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("iteminsession", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("ev_length", NUM),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", NUM),
        T.StructField("sessionid", T.IntegerType()),
        T.StructField("song_title", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("userid", T.IntegerType()),
    ]
)

# Song feed JSON keys equal the staging column names.
STG_SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_latitude", NUM),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", NUM),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_longitude", NUM),
        T.StructField("artist_location", T.StringType()),
    ]
)
SONG_KEYS = [(f.name, f.name) for f in STG_SONGS.fields]

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", NUM),
    ]
)
ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", NUM),
        T.StructField("longitude", NUM),
    ]
)
USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)
TIME = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)
SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# Star tables: warehouse name -> (schema, declared key, required columns).
STAR = {
    "songs": (SONGS, ["song_id"], ["song_id"]),
    "artists": (ARTISTS, ["artist_id"], ["artist_id"]),
    "users": (USERS, ["user_id"], ["user_id"]),
    "time": (TIME, ["start_time"], ["start_time"]),
    "songplays": (
        SONGPLAYS,
        ["start_time", "user_id", "session_id"],
        ["songplay_id", "start_time", "user_id", "session_id"],
    ),
}
STAGING = {"stg_events": STG_EVENTS, "stg_songs": STG_SONGS}
STAGE_TABLE = {"stage_events": "stg_events", "stage_songs": "stg_songs"}

# Order in which a load merges its targets.
TARGET_ORDER = ["songs", "artists", "users", "time", "songplays"]

# Names of the already-loaded star tables as they are delivered to a load.
DELIVERED_STAR = {
    "songs": "song_dim",
    "artists": "artist_dim",
    "users": "user_dim",
    "time": "time_dim",
    "songplays": "songplay_fact",
}
