"""Merge primitives, key audits and the ordered-sequence operator on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from encore.operators import merge, quality
from encore.plans import merges
from tests.conftest import rows


def test_new_rows_keeps_null_keys_and_batch_duplicates(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, v int")
    target = spark.createDataFrame([("b",), (None,)], "k string")
    assert rows(merge.new_rows(batch, target, ["k"])) == [(None, 2), ("a", 1), ("a", 1)]


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("x", None), ("x", None)], "a string, b int")
    assert rows(merge.distinct_rows(df, ["a", "b"])) == [(None, 1), ("x", None)]


def test_update_from_takes_latest_even_null(spark):
    target = spark.createDataFrame([(1, "free"), (1, "paid"), (2, "free")], "id int, level string")
    source = spark.createDataFrame([(1, 5, None), (1, 3, "paid"), (3, 9, "paid")], "id int, t int, level string")
    got = rows(merge.update_from(target, source, ["id"], ["level"], F.col("t")))
    assert got == [(1, None), (1, None), (2, "free")]


def test_delete_matching_and_work_table(spark):
    target = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    source = spark.createDataFrame([(2,), (None,)], "id int")
    with merge.work_table(merge.delete_matching(target, source, ["id"])) as kept:
        assert rows(kept) == [(None,), (1,)]


def test_audit_keys_groups_null_parts(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), ("a", "y"), ("a", "z")], "k1 string, k2 string")
    assert rows(quality.audit_keys(df, ["k1", "k2"], "t")) == [("t", "NULL|x", 2)]
    assert rows(quality.audit_keys(df, ["k1"], "t")) == [("t", "NULL", 2), ("t", "a", 2)]


def test_enforce_not_null_fails_evaluation(spark):
    import pytest

    df = spark.createDataFrame([(1,), (None,)], "id int")
    with pytest.raises(Exception, match="NOT NULL"):
        quality.enforce_not_null(df, ["id"], "t").collect()


@pytest.mark.parametrize("sent", [0, 10])
def test_events_delivered_again_are_left_out(spark, monkeypatch, sent):
    monkeypatch.setattr(merges, "SENT_ROWS", sent)
    new = spark.createDataFrame([(None, 1, "a"), (1, 1, "b"), (1, 1, "b"), (2, 1, "c")], "user int, second int, level string")
    old = spark.createDataFrame([(2, 1), (None, 1)], "user int, second int")
    assert rows(merges.undelivered(new, old, ["user", "second"])) == [(None, 1, "a"), (1, 1, "b"), (1, 1, "b")]
