"""Upserts, folds and range deletes on small rows built by the tests, odd rows included."""

import datetime as dt

import pytest

from rollfold.operators.mutate import fold_upsert, latest_by_priority, merge_upsert
from rollfold.sinks.table import range_delete

SCHEMA = "k string, m long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_replaces_and_inserts(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    d = spark.createDataFrame([("a", 5), ("c", 7)], SCHEMA)
    assert rows(merge_upsert(t, d, ["k"], ["m"])) == [("a", 5), ("b", 2), ("c", 7)]


def test_upsert_null_measure_replaces(spark):
    t = spark.createDataFrame([("a", 1)], SCHEMA)
    d = spark.createDataFrame([("a", None)], SCHEMA)
    assert rows(merge_upsert(t, d, ["k"], ["m"])) == [("a", None)]


def test_null_matches_blank_text(spark):
    t = spark.createDataFrame([(None, 1)], SCHEMA)
    d = spark.createDataFrame([("", 5)], SCHEMA)
    assert rows(merge_upsert(t, d, ["k"], ["m"])) == [(None, 5)]
    empty = spark.createDataFrame([], SCHEMA)
    both = spark.createDataFrame([(None, 1), ("", 2)], SCHEMA)
    assert len(rows(merge_upsert(empty, both, ["k"], ["m"]))) == 2


def test_two_matches_fail(spark):
    t = spark.createDataFrame([(None, 1)], SCHEMA)
    d = spark.createDataFrame([(None, 3), ("", 4)], SCHEMA)
    with pytest.raises(Exception):
        merge_upsert(t, d, ["k"], ["m"]).collect()


def test_coarse_row_overwrites_finer(spark):
    t = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], "k string, j string, m long")
    d = spark.createDataFrame([("a", 9)], SCHEMA)
    assert rows(merge_upsert(t, d, ["k"], ["m"])) == [("a", "x", 9), ("a", "y", 9)]


def test_fast_path_equals_fold(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA)
    b = spark.createDataFrame([("b", 20), ("c", 30), (None, None)], SCHEMA)
    folded = fold_upsert(spark.createDataFrame([], SCHEMA), [(a, ["k"]), (b, ["k"])], ["m"], loose_text=False)
    union = a.withColumn("p", a.m * 0).unionByName(b.withColumn("p", b.m * 0 + 1).fillna({"p": 1}))
    fast = latest_by_priority(union, ["k"], ["m"], "p")
    assert rows(folded) == rows(fast)


def test_range_delete_keeps_null_times(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5), 1), (None, 2), (dt.datetime(2024, 2, 1), 3)],
                               "t timestamp_ntz, v long")
    got = rows(range_delete(df, "t", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)))
    assert [r[1] for r in got] == [3, 2]
