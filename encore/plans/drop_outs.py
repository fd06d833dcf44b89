"""Where listeners leave: songs they skip, and steps on the way to a paid plan that they don't take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import sequence
from encore.plans.activity import DAY_MS, NEXT_SONG, TIMED_EVENTS_SQL, user_events
from encore.plans.staging import activity_rows, staged_events_once
from encore.session import checkpointed


def skip_rates(stg_events: DataFrame) -> DataFrame:
    """Per song and artist, the plays that another play of the session follows, and those it cuts short.

    Identical rows count once. The next play is looked up among the session's
    distinct moments, so plays of the same moment all have the same next one.
    """
    plays = user_events(stg_events.distinct()).where((F.col("page") == NEXT_SONG) & (F.col("ev_length") > 0))
    plays = checkpointed(plays.select("userid", "sessionid", "_ms", "start_time", "ev_length", "song_title", "artist_name"))
    session = ["userid", "sessionid"]
    moments = plays.select(*session, "_ms", "start_time").distinct()
    moments = sequence.with_previous(moments, session, ["_ms"], F.floor(F.col("_ms") / DAY_MS), ["_ms"])
    following = moments.where("prev__ms is not null").select(
        F.struct("userid", "sessionid", F.col("prev__ms").alias("_ms")).alias("_moment"), F.col("start_time").alias("_next")
    )
    # Structs are equal where both hold NULL, so plays without a session id meet their next one too.
    followed = plays.withColumn("_moment", F.struct(*session, "_ms")).join(following, "_moment")
    skipped = F.expr("timestampdiff(SECOND, start_time, _next) < ev_length")
    counts = followed.groupBy("song_title", "artist_name").agg(F.count("*").alias("plays"), F.count_if(skipped).alias("skips"))
    return counts.withColumn("skip_rate", F.col("skips").cast("double") / F.col("plays"))


def song_skip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often listeners move on to another play before a song ends."""
    return skip_rates(activity_rows(spark, tables_dir))


def _first(events: DataFrame, step: Column, name: str, after: DataFrame | None = None) -> DataFrame:
    """Each user's first event of a step, as struct `name`, later than the last step in `after`, whose columns stay."""
    found = events.where(step).select("userid", F.struct("_ms", "start_time").alias(name))
    if after is None:
        return found.groupBy("userid").agg(F.min(name).alias(name))
    last = after.columns[-1]
    later = found.join(after.select("userid", last), "userid").where(F.col(f"{name}._ms") > F.col(f"{last}._ms"))
    return after.join(later.groupBy("userid").agg(F.min(name).alias(name)), "userid", "left")


def upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each free user who saw the upgrade page first did so, then submitted the upgrade, then used a paid plan."""
    events = user_events(staged_events_once(spark, tables_dir, "userid", "ts", "page", "level"))
    offered = _first(events, F.expr("page = 'Upgrade' and level = 'free'"), "offered")
    submitted = _first(events, F.col("page") == "Submit Upgrade", "submitted", offered)
    paid = _first(events, F.col("level") == "paid", "paid", submitted)
    times = [F.col(f"{step}.start_time").alias(f"{step}_at") for step in ("offered", "submitted", "paid")]
    return paid.select(F.col("userid").cast("bigint").alias("user_id"), *times)


# The same results in plain SQL (DuckDB dialect) over the delivered tables.

SONG_SKIP_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({TIMED_EVENTS_SQL}) WHERE page = 'NextSong' AND ev_length > 0),
n AS (SELECT song_title, artist_name, st, ev_length, min(st) OVER (
        PARTITION BY userid, sessionid ORDER BY ms RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_st FROM p)
SELECT song_title, artist_name, COUNT(*) AS plays, COUNT(*) FILTER (date_diff('second', st, next_st) < ev_length) AS skips,
       skips / plays AS skip_rate
FROM n WHERE next_st IS NOT NULL GROUP BY song_title, artist_name
"""

UPGRADE_FUNNEL_SQL = f"""
WITH e AS ({TIMED_EVENTS_SQL}),
o AS (SELECT userid, MIN(ms) AS oms, MIN(st) AS offered_at FROM e WHERE page = 'Upgrade' AND level = 'free' GROUP BY userid),
s AS (SELECT userid, MIN(ms) AS sms, MIN(st) AS submitted_at FROM e JOIN o USING (userid) WHERE page = 'Submit Upgrade' AND ms > oms GROUP BY userid),
p AS (SELECT userid, MIN(st) AS paid_at FROM e JOIN s USING (userid) WHERE level = 'paid' AND ms > sms GROUP BY userid)
SELECT CAST(userid AS BIGINT) AS user_id, offered_at, submitted_at, paid_at FROM o LEFT JOIN s USING (userid) LEFT JOIN p USING (userid)
"""
