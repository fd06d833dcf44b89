"""How many songs play at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import time as tfn
from encore.plans.staging import STAGED_EVENTS_SQL, activity_rows
from encore.session import checkpointed

_DAY, _BLOCK = 86_400, 3_600


def daily_peaks(plays: DataFrame) -> DataFrame:
    """For each date on which a play starts, the most plays that run during one second, and the first such second.

    `plays` has second (whole seconds since 1970, when a play starts) and length
    (the seconds that it runs, more than 0). Starts and ends are summed per
    second, so an hour has at most 3,600 rows. Running sums go over the seconds
    of each hour and over the sums of all hours, and never over all plays.
    """
    starts = plays.groupBy("second").agg(F.count("*").alias("change"))
    ends = plays.groupBy((F.col("second") + F.col("length")).cast("bigint").alias("second")).agg((-F.count("*")).alias("change"))
    # Plays may run on past midnight, so a date can have its peak there.
    midnights = starts.select(F.expr(f"second - pmod(second, {_DAY})").alias("second")).distinct().withColumn("change", F.lit(0))
    changes = starts.unionByName(ends).unionByName(midnights).groupBy("second").agg(F.sum("change").alias("change"))
    changes = checkpointed(changes.withColumn("hour", F.expr(f"second - pmod(second, {_BLOCK})")))
    # One row per hour in which anything starts or ends.
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    before = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("before"))
    running = F.col("before") + F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    day = F.expr(f"second - pmod(second, {_DAY})")
    dates = midnights.select(F.col("second").alias("day"))
    return (
        changes.join(before, "hour")
        .select("second", running.alias("running"), day.alias("day"))
        .join(dates, "day", "left_semi")
        .groupBy("day")
        .agg(F.max(F.struct("running", (-F.col("second")).alias("at"))).alias("peak"))
        .select(
            F.expr(f"timestampadd(SECOND, day, {tfn.EPOCH})").cast("date").alias("play_date"),
            F.col("peak.running").alias("peak_plays"),
            F.expr(f"timestampadd(SECOND, -peak.at, {tfn.EPOCH})").alias("peak_at"),
        )
    )


def peak_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily peaks of the activity feed; events delivered repeatedly count once."""
    played = activity_rows(spark, tables_dir).where("page = 'NextSong' and ev_length > 0").distinct()
    second = F.expr("try_cast(ts as bigint) div 1000")
    return daily_peaks(checkpointed(played.select(second.alias("second"), F.col("ev_length").alias("length")).where("second is not null")))


# The same peaks in plain SQL (DuckDB dialect): the plays of every second at which one starts, or a date begins, are counted.
PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH plays AS MATERIALIZED (
  SELECT TRY_CAST(ts AS BIGINT) // 1000 AS a, a + CAST(ev_length AS BIGINT) AS b
  FROM (SELECT DISTINCT * FROM ({STAGED_EVENTS_SQL})) WHERE page = 'NextSong' AND ev_length > 0 AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
moments AS (SELECT a AS t FROM plays UNION SELECT a // 86400 * 86400 FROM plays),
running AS (SELECT t, COUNT(*) AS n FROM moments JOIN plays ON a <= t AND t < b GROUP BY t)
SELECT CAST(make_timestamp(t // 86400 * 86400000000) AS DATE) AS play_date, MAX(n) AS peak_plays, make_timestamp(MIN(t * 1000000) FILTER (WHERE n = top)) AS peak_at
FROM (SELECT *, MAX(n) OVER (PARTITION BY t // 86400) AS top FROM running) GROUP BY t // 86400
"""
