"""Hand-worked cases of masks, cleaning, time grid and share rules, with odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollfold.functions import shares as S
from rollfold.functions.clean import clean_count, clean_money
from rollfold.functions.mask import decode_mask, mask_from_names, mask_from_values, resolve_grain, stamp_grain
from rollfold.functions.timegrid import bucket_floor, bucket_nearest, default_ready_time
from rollfold.plans.rollup import chunk_starts


def test_mask_from_values_counts_zero_blank_null(spark):
    df = spark.createDataFrame([(1, 0, "", None, "0")], "a long, b long, c string, d string, e string")
    assert df.select(mask_from_values(df, ["a", "b", "c", "d", "e"])).first()[0] == 14


def test_mask_names_roundtrip():
    pattern = [f"c{i}" for i in range(21)]
    kept = ["c0", "c3", "c7", "c20"]
    m = mask_from_names(pattern, kept)
    assert decode_mask(m, pattern) == kept
    assert mask_from_names(pattern, kept + ["unknown"]) == m


@pytest.mark.parametrize("target,flex,source,expected", [(7, False, 3, 7), (7, False, 15, None), (256, True, 260, 260)])
def test_resolve_grain(target, flex, source, expected):
    assert resolve_grain(target, source, flex) == expected


def test_stamp_grain_ors_row_mask(spark):
    df = spark.createDataFrame([(130,)], "m long")
    assert df.select(stamp_grain(7, F.col("m"))).first()[0] == 135


def test_cleaning(spark):
    df = spark.createDataFrame([("$1,234.50", "12"), ("", ""), ("$", None), ("2,500,000", "2.5")], "m string, c string")
    got = df.select(clean_money(F.col("m")).cast("double"), clean_count(F.col("c")).cast("long")).collect()
    assert [tuple(r) for r in got[:3]] == [(1234.5, 12), (0.0, 0), (0.0, 0)]
    assert got[3][1] == 3
    micro = df.select(clean_money(F.col("m"), 1_000_000).cast("double")).collect()[3][0]
    assert micro == 2.5


def test_unreadable_money_fails_strict(spark):
    # "n/a" is made-up bad input for the test.
    df = spark.createDataFrame([("n/a",)], "m string")
    with pytest.raises(Exception):
        df.select(clean_money(F.col("m"))).collect()
    assert df.select(clean_money(F.col("m"), strict=False)).first()[0] is None


def test_nearest_and_floor_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 2, 59),), (dt.datetime(2024, 1, 1, 0, 3, 0),),
                                (dt.datetime(2024, 1, 1, 23, 58),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(bucket_nearest(F.col("t"), 5)).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 2, 0, 0)]
    fl = [r[0] for r in df.select(bucket_floor(F.col("t"), 5)).collect()]
    assert fl == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 23, 55)]


def test_chunk_starts():
    assert chunk_starts(dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9, 17), 5, "MINUTES") == [
        dt.datetime(2024, 1, 1, 9, 5), dt.datetime(2024, 1, 1, 9, 10), dt.datetime(2024, 1, 1, 9, 15)]
    assert chunk_starts(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3, 10), 1440, "DAILY") == [
        dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]
    assert chunk_starts(dt.datetime(2023, 12, 31), dt.datetime(2024, 5, 5), 131040, "DAILY") == [
        dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)]


def test_default_ready_time():
    assert default_ready_time(dt.datetime(2024, 5, 5)) == dt.datetime(2023, 12, 31)
    assert default_ready_time(dt.datetime(2024, 2, 15)) == dt.datetime(2023, 9, 30)


def _rules(spark, rows):
    return S.parse_rules(spark.createDataFrame(rows, "rule_id long, rule string"))


def test_flat_and_tiers(spark):
    r = _rules(spark, [(1, "0.7"), (2, '"0.7"'), (3, '[{"RANGE_LOWER":0,"RANGE_UPPER":100,"REVENUE_SHARE":0.5},'
                                                  '{"RANGE_LOWER":100,"RANGE_UPPER":0,"REVENUE_SHARE":0.6}]')])
    assert [x[0] for x in r.orderBy("rule_id").select(S.share_flat()).collect()] == [0.7, None, None]
    tiers = r.where("rule_id = 3")
    vals = [tiers.select(S.share_tiered(F.lit(v).cast("double"))).first()[0] for v in (99.9, 100.0, -1.0)]
    assert vals == [0.5, 0.6, None]


def test_keyed_shares(spark):
    r = _rules(spark, [(1, '{"US":0.8,"(OTHERS)":0.4}'), (2, '{"(Others)":0.3,"(OTHERS)":0.4}'),
                       (3, '{"US":"0.8","(OTHERS)":0.4}')])
    one = r.where("rule_id = 1")
    assert [one.select(S.share_keyed(F.lit(c).cast("string"))).first()[0] for c in ("us", "fr", None)] == [0.8, 0.4, 0.4]
    assert r.where("rule_id = 2").select(S.share_keyed(F.lit("fr"))).first()[0] is None
    assert r.where("rule_id = 3").select(S.share_keyed(F.lit("us"))).first()[0] is None


def test_device_shares(spark):
    r = _rules(spark, [(1, '[{"mobile":[0.6]},{"other":[0.2]}]'), (2, '[{"mobile":[0]},{"other":[0.2]}]'),
                       (3, '[{"mobile":[0]}]')])
    one = r.where("rule_id = 1")
    assert [one.select(S.share_by_device(F.lit(d))).first()[0] for d in ("Smart Phones", "tv")] == [0.6, 0.2]
    assert r.where("rule_id = 2").select(S.share_by_device(F.lit("phone"))).first()[0] == 0.2
    assert r.where("rule_id = 3").select(S.share_by_device(F.lit("phone"))).first()[0] == 0.0


def test_zip_map(spark):
    df = spark.createDataFrame([(["a", "b", "a"], ["x", "y", "z"]), (["a", "b"], ["x"])], "k array<string>, v array<string>")
    got = [r[0] for r in df.select(S.zip_map(F.col("k"), F.col("v"))).collect()]
    assert got == [{"a": "z", "b": "y"}, {}]
