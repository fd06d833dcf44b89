"""Constraint checks: required columns, key audits and row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enforce_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Fail evaluation (and so the write) when a required column is NULL."""
    out = []
    for name in df.columns:
        if name in cols:
            out.append(
                F.when(
                    F.col(name).isNull(),
                    F.raise_error(F.lit(f"NOT NULL violated: {table}.{name}")),
                )
                .otherwise(F.col(name))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    return df.select(*out)


def key_text(col: Column) -> Column:
    """A key value as text: timestamps as yyyy-MM-dd HH:mm:ss, NULL as 'NULL'."""
    return F.coalesce(col.cast("string"), F.lit("NULL"))


def audit_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Key values held by more than one row, with their number of rows.

    NULL key parts group together. A partial count per task runs before the
    shuffle, so a hot key never ships more than one row per task.
    """
    text = [key_text(F.col(k)) for k in keys]
    value = text[0] if len(text) == 1 else F.concat_ws("|", *text)
    return (
        df.select(value.alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def null_counts(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """One row per column: NULL rows and total rows, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"_null_{i}") for i, c in enumerate(cols)
    ]
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows")) for i, c in enumerate(cols)]
    )
    return df.agg(*aggs).select(
        F.lit(table).alias("table_name"), F.inline(per_column), F.col("_total").alias("total_rows")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns."""
    return reduce(DataFrame.unionByName, frames)
