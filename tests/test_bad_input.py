"""Input that must not go unnoticed, and results that must not be cut. All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollfold.functions.clean import clean_count, clean_money
from rollfold.operators.hierarchy import flatten_hierarchy
from rollfold.plans.readiness import next_checkpoint
from rollfold.session import new_run_dir, read_if_written
from rollfold.sources import feeds

DAY = dt.datetime(2024, 1, 5)
FEED = "data_ts timestamp_ntz, provider_id long, account_id string, grain string, metrics string, currency string, attributes string"


def test_deep_chain_and_cycle(spark):
    deep = [(f"s{i:03}", f"s{i - 1:03}" if i else None) for i in range(150)]
    rows = spark.createDataFrame(deep + [("x", "y"), ("y", "x"), ("lost", "nowhere")], "name string, predecessor string")
    found = {r.name: r for r in flatten_hierarchy(rows).collect()}
    assert len(found) == 150 and found["s149"].level == 150
    assert found["s002"].path == " / s000 / s001 / s002" and found["s002"].label == "- - s002"


def test_counts_and_money_as_text(spark):
    row = spark.createDataFrame([("$1,234", "$0.0000004")], "n string, m string").select(
        clean_count(F.col("n")).cast("long").alias("n"), clean_money(F.col("m")).cast("double").alias("m")).first()
    assert (row.n, row.m) == (1234, 4e-7)


def _feed(spark, metrics):
    return spark.createDataFrame([(DAY, 13, "a", None, m, None, None) for m in metrics], FEED)


def test_small_amounts_add_up(spark):
    rows = feeds.clean_feed_rows(_feed(spark, ['{"spend": 0.0000004, "clicks": 1}'] * 10), [feeds.FEED_RULES[13]])
    total = feeds.presum(rows).first()
    assert total.spend_micros / 1e6 + total.spend_rest / 1e12 == pytest.approx(4e-6)


def test_broken_json_is_unreadable(spark):
    feed, rule = _feed(spark, ['{"spend": 1, "cli', '{"other": 1}', "{}"]), [feeds.FEED_RULES[13]]
    assert [r.bad_key for r in feeds.clean_feed_rows(feed, rule, strict=False).collect()] == ["metrics", None, None]
    with pytest.raises(Exception, match="not JSON"):
        feeds.clean_feed_rows(feed, rule).collect()


def test_unseen_source_holds_the_checkpoint(spark):
    ready = spark.createDataFrame([("a", DAY)], "source_name string, ready_time timestamp_ntz")
    old = dt.datetime(2024, 1, 1)
    assert next_checkpoint(ready, ["a"], old, "t").first().new_checkpoint == DAY
    assert next_checkpoint(ready, ["a", "never"], old, "t").first().new_checkpoint == old


def test_only_a_missing_path_counts_as_unwritten(spark):
    schema = spark.range(1).schema
    assert read_if_written(spark, new_run_dir(spark, "none"), schema) is None
    with pytest.raises(Exception):
        read_if_written(spark, "nosuchstore://x/y", schema)
