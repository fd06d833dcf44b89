"""Incremental-merge operators, expressed as joins and unions.

Parquet tables have no UPDATE, DELETE or MERGE, so each merge computes the
table's next state (or the rows to append) declaratively. Equality joins never
match NULL keys, exactly like the warehouse's ``=`` predicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@contextmanager
def work_table(df: DataFrame) -> Iterator[DataFrame]:
    """A query result kept for the duration of one merge, then released.

    The rows are cached on the executors (spilling to disk as needed); a lost
    executor's blocks are recomputed from the lineage.
    """
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def distinct_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """``SELECT DISTINCT cols``: all columns compared, NULLs equal."""
    return df.select(*cols).distinct()


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not already in the target (left anti join).

    Batch duplicates and NULL keys are kept; only the target's key columns are
    read, so the scan of a wide target is pruned to its keys.
    """
    return batch.join(target.select(*keys), list(keys), "left_anti").select(*batch.columns)


def rows_near(target: DataFrame, batch: DataFrame, time_col: str) -> DataFrame:
    """Target rows of the days on which the batch has rows.

    A batch covers a few days while the target holds years. The target is cut
    to the batch's time range -- two scalars, pushed into the Parquet scan so
    files and row groups outside it are skipped -- and then to the batch's
    calendar days, a set bounded by the number of days in the range and so
    safe to broadcast.
    The batch should be cheap to read twice (a checkpoint or a table).
    """
    # Bounds travel as text and are cast back to the column's type, so no
    # time zone of the Python process or the session can shift them.
    dtype = target.schema[time_col].dataType
    lo, hi = batch.agg(F.min(time_col).cast("string"), F.max(time_col).cast("string")).first()
    if lo is None:
        return target.limit(0)
    days = batch.select(F.to_date(time_col).alias("_day")).distinct()
    return target.where(F.col(time_col).between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype))).join(
        days, F.to_date(F.col(time_col)) == F.col("_day"), "left_semi"
    )


def new_rows_by_time(batch: DataFrame, target: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """``new_rows`` for tables keyed (in part) by an event time: only target rows of the batch's days take part."""
    return new_rows(batch, rows_near(target.select(*keys), batch, time_col), keys)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], position: str) -> DataFrame:
    """Number the rows of each key from 0, for :func:`join_in_stretches`."""
    return df.withColumn(position, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)


def join_in_stretches(left: DataFrame, right: DataFrame, keys: Sequence[str], position: str, length: int = 256) -> DataFrame:
    """An inner join for keys with many rows on both sides, whose product would overload one task.

    ``right`` has each row's ``position`` within its key. Its rows are met in
    stretches of ``length``, each dealt out on its own, so a left row is sent
    once per stretch and one task makes at most ``length`` rows of it. Both
    sides are sorted by key, so the rows of a left row, and then those of the next
    one with its key, follow each other: written as Parquet, they take little space.
    """
    last = right.groupBy(*keys).agg(F.floor(F.max(position) / length).alias("_last"))
    sent = left.join(last, list(keys)).withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last"))).drop("_last")
    stretches = right.withColumn("_stretch", F.floor(F.col(position) / length)).hint("merge")
    return sent.join(stretches, [*keys, "_stretch"]).drop("_stretch")


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in the source (delete-join)."""
    return target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Column,
) -> DataFrame:
    """Matched target rows take ``cols`` from the source's latest row per key.

    The latest source row is chosen by ``order_by`` (greatest wins), its values
    are taken even when NULL, and the target's row count never changes. The
    source is reduced to one row per key before the join, so a hot key costs a
    partial aggregate, not a fan-out.
    """
    picked = source.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_by).alias("_new"),
        F.lit(True).alias("_matched"),
    )
    joined = target.join(picked, list(keys), "left")
    out = []
    for name in target.columns:
        if name in cols:
            out.append(
                F.when(F.col("_matched"), F.col("_new").getField(name)).otherwise(F.col(name)).alias(name)
            )
        else:
            out.append(F.col(name))
    return joined.select(*out)


def insert_only(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge: distinct batch rows with unseen keys.

    Returns ``(added, next_state)``; known keys keep their rows and ignore
    changes, while a new key staged with several variants gets one row per
    variant.
    """
    added = new_rows(batch.distinct(), target, keys)
    return added, target.unionByName(added)


def multiset_diff(after: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows added and removed between two states, counted as multisets."""
    return after.exceptAll(before), before.exceptAll(after)
