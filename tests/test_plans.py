"""Plan shape: what Catalyst and the operators should and should not produce."""

from __future__ import annotations

import tempfile


from encore.plans import layout, star_analytics, staging, star_jobs
from encore.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_one_jvm_projection(spark, sf001):
    p = plan(staging.activity_rows(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("from_json") == 1


def test_spread_leaves_many_split_inputs_alone(spark, sf001):
    from encore.sources import feeds

    cores = spark.sparkContext.defaultParallelism
    many = tables.log_lines(spark, sf001).repartition(cores * 2)
    assert feeds.spread(many, ["file_name", "line_no"]) is many
    few = tables.log_lines(spark, sf001).coalesce(1)
    assert feeds.spread(few, ["file_name", "line_no"]).rdd.getNumPartitions() == cores


def test_spread_parts_stay_small_with_more_splits(spark, sf001):
    from encore.sources import feeds

    splits = spark.sparkContext.defaultParallelism - 1
    large = tables.log_lines(spark, sf001).repartition(splits)
    assert feeds.spread(large, ["file_name", "line_no"]).rdd.getNumPartitions() == 4 * splits


def test_matches_are_made_in_the_last_join(spark, sf001):
    with_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in plan(star_jobs.songplays_from_staging(spark, sf001)).splitlines() if "SortMergeJoin" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_threshold)
    assert len(joins) == 2 and "song_title" in joins[0] and "artist_id" in joins[1]


def test_scans_are_pruned(spark, sf001):
    p = plan(star_analytics.plays_by_hour(spark, sf001))
    assert "ReadSchema: struct<start_time:timestamp_ntz,user_id:bigint>" in p


def test_top_k_limits_before_single_partition(spark, sf001):
    p = plan(star_analytics.top_songs(spark, sf001))
    assert "TakeOrderedAndProject" in p or "WindowGroupLimit" in p


def test_bucketed_songs_and_artists_join_without_exchange(spark, sf001):
    frames = {t: tables.star_table(spark, sf001, t) for t in ["songs", "artists"]}
    names = layout.write_layout(spark, frames, tempfile.mkdtemp(prefix="encore-layout-") + "/db", 4)
    with_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(names["songs"]).join(spark.table(names["artists"]), "artist_id")
        p = plan(joined)
        assert "SortMergeJoin" in p and "Exchange" not in p
        assert joined.count() == frames["songs"].join(frames["artists"], "artist_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_threshold)


def test_layout_round_trip(spark, sf001):
    from encore import schemas

    frames = {t: tables.star_table(spark, sf001, t) for t in schemas.TARGET_ORDER}
    names = layout.write_layout(spark, frames, tempfile.mkdtemp(prefix="encore-layout-") + "/db", 3)
    for t, df in frames.items():
        back = spark.table(names[t]).select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, t
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {names['time']}").collect()
    info = {r.col_name: r.data_type for r in detail}
    assert info.get("Num Buckets") == "3" and "start_time" in info.get("Sort Columns", "")
