"""Staging jobs over the delivered feeds.

Each job takes a SparkSession and the folder holding the delivered tables
(``log_lines``, ``song_files``, ...) and returns a DataFrame. The jobs that
stage or set aside records write them to a new folder of the session's shared
scratch location and return what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore import schemas
from encore.session import checkpointed, scratch_path
from encore.sources import feeds, tables
from encore.sources.json_paths import parse_json_paths, with_scale


class StagingRejected(RuntimeError):
    """More bad records than the staging load allows; nothing was staged."""


def write_by_status(
    parsed: DataFrame, schema: StructType, path: str, max_errors: int | None = None
) -> tuple[dict[str, int], dict[str, int]]:
    """Write parsed records once, good and rejected ones apart: their folders, each with its row count.

    Good records have the columns of ``schema``; rejected ones have file_name,
    line_no (if the feed has it), reason and body. With more than
    ``max_errors`` rejected records the call fails, and no folder should be
    used. The rows are counted from the written files' footers.
    """
    status = F.col(feeds.STATUS)
    rejected = status != feeds.OK
    key = [c for c in ("file_name", "line_no") if c in parsed.columns]
    columns = [*key, F.when(rejected, F.col("body")).alias("body"), F.when(rejected, status).alias("reason"), *schema.fieldNames(), status]
    parsed.where(status != feeds.BLANK).select(*columns).write.partitionBy(feeds.STATUS).parquet(path)
    written = parsed.sparkSession.read.schema(f"{feeds.STATUS} string").parquet(path)
    counts = {f"{path}/{feeds.STATUS}={name}": n for name, n in written.groupBy(feeds.STATUS).count().collect()}
    good = {folder: n for folder, n in counts.items() if folder.endswith(f"={feeds.OK}")}
    bad = {folder: n for folder, n in counts.items() if folder not in good}
    if max_errors is not None and sum(bad.values()) > max_errors:
        raise StagingRejected(f"{sum(bad.values())} bad records, more than max_errors={max_errors}")
    return good, bad


def _staged(parsed: DataFrame, schema: StructType, max_errors: int | None) -> DataFrame:
    spark = parsed.sparkSession
    good, _ = write_by_status(parsed, schema, scratch_path(spark, "staging"), max_errors)
    return spark.read.schema(schema).parquet(*good) if good else spark.createDataFrame([], schema)


def stage_activity_log(spark: SparkSession, tables_dir: str, max_errors: int | None = None) -> DataFrame:
    """Stage every good activity log line as a typed 18-column row, and set the bad lines aside."""
    return _staged(feeds.parse_log_lines(tables.log_lines(spark, tables_dir)), schemas.STG_EVENTS, max_errors)


def stage_song_metadata(spark: SparkSession, tables_dir: str, max_errors: int | None = None) -> DataFrame:
    """Stage every good song metadata file as a typed 10-column row, and set the bad files aside."""
    return _staged(feeds.parse_song_files(tables.song_files(spark, tables_dir)), schemas.STG_SONGS, max_errors)


def stage_by_json_paths(
    records: DataFrame, paths: Sequence[str], schema: StructType, table: str, numeric_scale: int = 0, max_errors: int | None = None
) -> DataFrame:
    """Append nested JSON records to the staging table in the folder `table`, and return all that it holds.

    `records` has file_name and body. The i-th path fills the i-th column of
    `schema`, whose decimals keep `numeric_scale` places. Good and bad records
    are told apart as in the other staging jobs and written at once; the bad ones
    stay in the folder with their body and reason, see `quarantined_records`.
    With more than `max_errors` of them the call fails and stages nothing.
    """
    spark, schema = records.sparkSession, with_scale(schema, numeric_scale)
    parsed = parse_json_paths(records, paths, schema).where(F.col(feeds.STATUS) != feeds.BLANK)
    rejected = F.col(feeds.STATUS) != feeds.OK
    if max_errors is not None and (bad := parsed.where(rejected).count()) > max_errors:
        raise StagingRejected(f"{bad} bad records, more than max_errors={max_errors}")
    columns = [F.when(rejected, F.col(c)).alias(f"_{c}") for c in ("file_name", "body")]
    parsed.select(*columns, *schema.fieldNames(), feeds.STATUS).write.mode("append").partitionBy(feeds.STATUS).parquet(table)
    staged = spark.read.schema(StructType([*schema.fields]).add(feeds.STATUS, "string")).parquet(table)
    return staged.where(~rejected).drop(feeds.STATUS)


def quarantined_records(spark: SparkSession, table: str) -> DataFrame:
    """The records that `stage_by_json_paths` has set aside in the folder `table`: file_name, reason and body."""
    rows = spark.read.schema(f"_file_name string, _body string, {feeds.STATUS} string").parquet(table).where(F.col(feeds.STATUS) != feeds.OK)
    return rows.select(F.col("_file_name").alias("file_name"), F.col(feeds.STATUS).alias("reason"), F.col("_body").alias("body"))


def activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging rows of the activity feed, for jobs that go on from them without writing them."""
    return feeds.staged_events(tables.log_lines(spark, tables_dir))


def song_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging rows of the song feed, for jobs that go on from them without writing them."""
    return feeds.staged_songs(tables.song_files(spark, tables_dir))


def staged_events_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Staged activity rows parsed once and kept in a reliable checkpoint.

    For jobs that read the staged events in several branches: each branch
    then reads typed columns instead of parsing the JSON again. Name the
    ``columns`` that the job needs, and only those are kept.
    """
    return checkpointed(activity_rows(spark, tables_dir).select(*columns or ["*"]))


def _quarantined(rejected: DataFrame) -> DataFrame:
    """Write rejected records with their bodies, and return them without."""
    path = scratch_path(rejected.sparkSession, "quarantine")
    rejected.write.parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path).drop("body")


def bad_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the log lines that staging rejects, and list them with the first reason that applies."""
    return _quarantined(feeds.rejected_rows(feeds.parse_log_lines(tables.log_lines(spark, tables_dir)), ["file_name", "line_no"]))


def bad_song_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the song files that staging rejects, and list them with the reason."""
    return _quarantined(feeds.rejected_rows(feeds.parse_song_files(tables.song_files(spark, tables_dir)), ["file_name"]))


def staging_counts(stg_events: DataFrame, stg_songs: DataFrame) -> DataFrame:
    """Rows in each staging table (one scan each, no shuffle of rows)."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return one(stg_events, "stg_events").unionByName(one(stg_songs, "stg_songs"))


# ---------------------------------------------------------------- plain SQL
# The staging rules stated in plain SQL (DuckDB dialect) over the delivered
# tables; the tests compare the jobs above with queries built on these.
_EVENT_COLUMNS = [
    ("artist", "artist_name", "varchar"),
    ("auth", "ev_auth", "varchar"),
    ("firstName", "first_name", "varchar"),
    ("gender", "gender", "varchar"),
    ("itemInSession", "iteminsession", "integer"),
    ("lastName", "last_name", "varchar"),
    ("length", "ev_length", "decimal(18,0)"),
    ("level", "level", "varchar"),
    ("location", "location", "varchar"),
    ("method", "method", "varchar"),
    ("page", "page", "varchar"),
    ("registration", "registration", "decimal(18,0)"),
    ("sessionId", "sessionid", "integer"),
    ("song", "song_title", "varchar"),
    ("status", "status", "integer"),
    ("ts", "ts", "varchar"),
    ("userAgent", "useragent", "varchar"),
    ("userId", "userid", "integer"),
]
_SONG_COLUMNS = [
    ("song_id", "song_id", "varchar"),
    ("num_songs", "num_songs", "integer"),
    ("title", "title", "varchar"),
    ("artist_name", "artist_name", "varchar"),
    ("artist_latitude", "artist_latitude", "decimal(18,0)"),
    ("year", "year", "integer"),
    ("duration", "duration", "decimal(18,0)"),
    ("artist_id", "artist_id", "varchar"),
    ("artist_longitude", "artist_longitude", "decimal(18,0)"),
    ("artist_location", "artist_location", "varchar"),
]


def _staging_sql(table: str, key: str, columns, gender: bool) -> str:
    raw = ",\n".join(
        f"    CASE WHEN is_object THEN json_extract_string(body, '$.{k}') END AS r_{c}" for k, c, _ in columns
    )
    typed = ",\n".join(
        f"    r_{c} AS {c}" if t == "varchar" else f"    TRY_CAST(NULLIF(r_{c}, '') AS {t.upper()}) AS {c}"
        for _, c, t in columns
    )
    misfit = " OR ".join(
        f"(r_{c} <> '' AND TRY_CAST(r_{c} AS {t.upper()}) IS NULL)" for _, c, t in columns if t != "varchar"
    )
    long_gender = "WHEN length(r_gender) > 1 THEN 'long_gender'" if gender else ""
    return f"""
SELECT {key}, body, CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN {misfit} THEN 'bad_value'
    {long_gender}
    ELSE 'ok' END AS staging_status,
{typed}
FROM (
  SELECT {key}, body, is_object,
{raw}
  FROM (
    SELECT {key}, body,
           json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'OBJECT' AS is_object
    FROM {table}
    WHERE NOT regexp_matches(body, '^\\s*$')
  )
)
"""


PARSED_EVENTS_SQL = _staging_sql("log_lines", "file_name, line_no", _EVENT_COLUMNS, True)
PARSED_SONGS_SQL = _staging_sql("song_files", "file_name", _SONG_COLUMNS, False)
EVENT_COLUMNS_SQL = ", ".join(c for _, c, _ in _EVENT_COLUMNS)
SONG_COLUMNS_SQL = ", ".join(c for _, c, _ in _SONG_COLUMNS)



STAGED_EVENTS_SQL = f"SELECT {EVENT_COLUMNS_SQL} FROM ({PARSED_EVENTS_SQL}) WHERE staging_status = 'ok'"
STAGED_SONGS_SQL = f"SELECT {SONG_COLUMNS_SQL} FROM ({PARSED_SONGS_SQL}) WHERE staging_status = 'ok'"
BAD_LOG_LINES_SQL = (
    f"SELECT DISTINCT file_name, line_no, staging_status AS reason FROM ({PARSED_EVENTS_SQL}) "
    "WHERE staging_status <> 'ok'"
)
BAD_SONG_FILES_SQL = (
    f"SELECT DISTINCT file_name, staging_status AS reason FROM ({PARSED_SONGS_SQL}) WHERE staging_status <> 'ok'"
)
