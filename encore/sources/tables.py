"""Reading delivered Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.session import table_path


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``, conformed to ``schema`` if given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, schema) if schema is not None else df


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered activity feed: (file_name, line_no, body)."""
    return read_table(spark, tables_dir, "log_lines", schemas.LOG_LINES)


def song_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered song feed: (file_name, body)."""
    return read_table(spark, tables_dir, "song_files", schemas.SONG_FILES)


def star_table(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """A delivered star table (song_dim, ..., songplay_fact) by warehouse name."""
    schema = schemas.STAR[target][0]
    return read_table(spark, tables_dir, schemas.DELIVERED_STAR[target], schema)
