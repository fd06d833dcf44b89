"""Removing users' rows from loaded tables.

Only the files that hold such a row are written anew. All others stay as they
are and remain part of their table, so erasing a few users from a large fact
table costs one scan of its user column and a few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.merge import delete_matching
from encore.plans import load
from encore.plans.staging import STAGED_EVENTS_SQL
from encore.plans.star_jobs import fresh_warehouse
from encore.plans.warehouse import Change, Warehouse
from encore.session import checkpointed
from encore.sources import feeds, tables

#: The tables with rows of users, and the column that names the user.
USER_TABLES = {"stg_events": "userid", "users": "user_id", "songplays": "user_id"}
CANCELLED = "Cancellation Confirmation"


def _without(wh: Warehouse, table: str, column: str, user_ids: DataFrame) -> tuple[Change, int]:
    """The table without rows of these users, and how many such rows there were."""
    if not wh.folders(table):
        return Change([], 0, True), 0
    erased = user_ids.select(F.col("user_id").alias(column), F.lit(1).alias("_erased"))
    rows = wh.read(table).select(column, F.col("_metadata.file_path").alias("_file")).join(erased, column, "left")
    # One row per file, so this list is as long as the table's list of files.
    files = rows.groupBy("_file").agg(F.count("*"), F.count("_erased")).collect()
    kept, touched = [f for f, _, n in files if not n], [f for f, _, n in files if n]
    total, removed = sum(n for _, n, _ in files), sum(n for _, _, n in files)
    if touched:
        folder = wh.new_folder(table)
        delete_matching(wh.read(table, touched), erased, [column]).write.parquet(folder)
        kept.append(folder)
    return Change(kept, total - removed, True), removed


def erase_user_rows(wh: Warehouse, user_ids: DataFrame) -> dict[str, tuple[int, int]]:
    """Remove every row of the given users from staged events, users and songplays, in one step.

    `user_ids` has a column user_id. Returns the rows removed and kept by table.
    A table without such rows keeps its files, and a row without a user stays.
    Rejected log lines, which no user could be read from, are not looked at.
    The old files are no longer part of any table; delete them once no job that
    started earlier reads them.
    """
    user_ids = checkpointed(user_ids.select(F.col("user_id").cast("bigint")).where("user_id is not null").distinct())
    found = {table: _without(wh, table, column, user_ids) for table, column in USER_TABLES.items()}
    changes = {table: change for table, (change, removed) in found.items() if removed}
    wh.finish(max(wh.runs(), default=-1), "erase_users", changes)
    return {table: (removed, change.rows) for table, (change, removed) in found.items()}


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the activity feed, then erase all users who confirmed a cancellation; report each table's rows."""
    wh = fresh_warehouse(spark, tables_dir)
    load.stage_feed(wh, 0, "stage_events", feeds.parse_log_lines(tables.log_lines(spark, tables_dir)))
    left = wh.read("stg_events").where(F.col("page") == CANCELLED).select(F.col("userid").alias("user_id"))
    counts = [(table, *rows) for table, rows in erase_user_rows(wh, left).items()]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


# The same counts in plain SQL (DuckDB dialect).
_COUNTS = """SELECT '{0}' AS table_name, COUNT(*) FILTER (WHERE gone), COUNT(*) FILTER (WHERE NOT gone)
FROM (SELECT COALESCE({1} IN (SELECT userid FROM gone_users), false) AS gone FROM {2})"""
ERASE_USERS_SQL = f"""
WITH events AS MATERIALIZED ({STAGED_EVENTS_SQL}),
gone_users AS (SELECT DISTINCT userid FROM events WHERE page = '{CANCELLED}' AND userid IS NOT NULL)
{_COUNTS.format("stg_events", "userid", "events")} UNION ALL
{_COUNTS.format("users", "user_id", "user_dim")} UNION ALL
{_COUNTS.format("songplays", "user_id", "songplay_fact")}
"""
