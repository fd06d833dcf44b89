"""Staging of the two raw JSON feeds into typed rows.

The activity feed arrives as log lines (file_name, line_no, body) and the
song feed as files (file_name, body). Each body is one JSON object. Parsing is
a narrow, per-row projection: no shuffle, so it runs at scan speed and splits
with the input files.

Every parsed row gets a ``_status``: ``ok``, ``blank`` (skipped), or the first
reason it is rejected: ``not_json``, ``bad_value`` or (events only)
``long_gender``. Staged rows and quarantined rows both come from this one
projection, so they always partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import parse

OK = "ok"
BLANK = "blank"
STATUS = "_status"


def spread(df: DataFrame, key: list[str]) -> DataFrame:
    """Give CPU-heavy parsing at least one task per core.

    A feed delivered as a few large files can arrive in fewer input splits
    than the cluster has cores; those rows are then hash-partitioned on their
    record key (deterministic, so a retried task gets the same rows), at least
    four parts for each split, so a part stays small however large the splits are. Inputs
    that already have enough splits -- any large feed -- are left alone, so
    this never adds a shuffle of a big table.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view (remote clients)
        return df
    if splits >= cores:
        return df
    return df.repartition(max(cores, 4 * splits), *key)


def _parse(df: DataFrame, keys: list[tuple[str, str]], schema, gender_check: bool) -> DataFrame:
    df = spread(df, [c for c in ("file_name", "line_no") if c in df.columns])
    body = F.col("body")
    # Parse once. The parsed value is referenced by many expressions below and
    # by filters that callers put on the status; producing it from a generator
    # (one output row per input row) keeps the optimizer from pushing those
    # filters beneath it, which would re-run the parser per reference.
    parsed_once = F.explode(F.array(parse.raw_fields(body, [k for k, _ in keys]))).alias("_raw")
    df = df.select(*df.columns, parsed_once)
    parsed = F.col("_raw.record")
    one_object = parse.is_one_object(F.col("_raw"))
    typed: list[Column] = []
    misfit = F.lit(False)
    for (key, column), field in zip(keys, schema.fields):
        raw = parsed.getField(key)
        value, bad = parse.typed_value(parse.as_written(body, key, raw) if column == "ts" else raw, field.dataType)
        typed.append(value.alias(column))
        misfit = misfit | bad
    gender_bad = F.length(parsed.getField("gender")) > 1 if gender_check else F.lit(False)
    status = (
        F.when(parse.is_blank(body), F.lit(BLANK))
        .when(~one_object, F.lit(parse.NOT_JSON))
        .when(misfit, F.lit(parse.BAD_VALUE))
        .when(gender_bad, F.lit(parse.LONG_GENDER))
        .otherwise(F.lit(OK))
    )
    passthrough = [c for c in df.columns if c not in ("body", "_raw")]
    return df.select(*passthrough, "body", status.alias(STATUS), *typed)


def parse_json_records(df: DataFrame, mapping: list[tuple[str, str]], schema, check_gender: bool = False) -> DataFrame:
    """Parse the ``body`` of each record into typed columns.

    ``mapping`` lists (JSON key, column) pairs in the order of ``schema``'s
    fields; keys match case-sensitively, missing keys give NULL and extra keys
    are ignored. Returns the input columns, ``_status`` and the typed columns.
    """
    return _parse(df, mapping, schema, check_gender)


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Activity log lines with their staging status and 18 typed columns."""
    return parse_json_records(log_lines, schemas.EVENT_KEYS, schemas.STG_EVENTS, check_gender=True)


def parse_song_files(song_files: DataFrame) -> DataFrame:
    """Song metadata files with their staging status and 10 typed columns."""
    return parse_json_records(song_files, schemas.SONG_KEYS, schemas.STG_SONGS)


def staged_rows(parsed: DataFrame, schema) -> DataFrame:
    """Rows that stage: every good record, repeats kept."""
    return parsed.where(F.col(STATUS) == OK).select(*schema.fieldNames())


def rejected_rows(parsed: DataFrame, key: list[str]) -> DataFrame:
    """Bad records, one per distinct key, with the first reason that applies."""
    return (
        parsed.where(~F.col(STATUS).isin(OK, BLANK))
        .select(*key, F.col(STATUS).alias("reason"), "body")
        .dropDuplicates(key)
    )


def staged_events(log_lines: DataFrame) -> DataFrame:
    """The typed 18-column staging rows of the activity feed."""
    return staged_rows(parse_log_lines(log_lines), schemas.STG_EVENTS)


def staged_songs(song_files: DataFrame) -> DataFrame:
    """The typed 10-column staging rows of the song feed."""
    return staged_rows(parse_song_files(song_files), schemas.STG_SONGS)


def bad_log_lines(log_lines: DataFrame) -> DataFrame:
    """Rejected log lines: file_name, line_no, reason."""
    return rejected_rows(parse_log_lines(log_lines), ["file_name", "line_no"]).drop("body")


def bad_song_files(song_files: DataFrame) -> DataFrame:
    """Rejected song files: file_name, reason."""
    return rejected_rows(parse_song_files(song_files), ["file_name"]).drop("body")
