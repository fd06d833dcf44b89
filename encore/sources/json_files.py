"""Reading the raw feed files: JSON lines of activity, one JSON object per song file.

Files may sit in nested folders (``log_data/2026/03/...``), have any name and be
compressed. Log files are read as splits of lines, so a large one is shared by
many tasks; a song file is one record and is read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_lines(files: DataFrame) -> DataFrame:
    """(file_name, value) whole files -> (file_name, line_no, body), 1-based.

    A final newline does not start an extra empty line.
    """
    text = F.regexp_replace("value", r"\r?\n$", "")
    return files.select("file_name", F.posexplode(F.split(text, r"\r?\n")).alias("pos", "body")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "body"
    )


def _text(spark: SparkSession, path: str, glob: str | None, **options) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    return (reader.option("pathGlobFilter", glob) if glob else reader).text(path, **options)


def read_log_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Activity log files under ``path`` as (file_name, line_no, body) rows; ``glob`` picks files by name.

    Lines are numbered from 1 in each file: the lines of the splits before,
    counted first, plus the place within the line's own split.
    """
    place = F.monotonically_increasing_id().alias("_place")
    split = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split")]
    lines = _text(spark, path, glob, lineSep="\n").select(*split, F.regexp_replace("value", r"\r$", "").alias("body"), place)
    splits = lines.groupBy("file_name", "_split").agg(F.count("*").alias("_lines"), F.min("_place").alias("_first"))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_split")) - F.col("_lines")
    numbered = lines.join(splits.withColumn("_before", before), ["file_name", "_split"])
    return numbered.select("file_name", (F.expr("_before + _place - _first") + 1).cast("int").alias("line_no"), "body")


def read_song_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Song metadata files under ``path`` as (file_name, body) rows; ``glob`` picks files by name."""
    return _text(spark, path, glob, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
