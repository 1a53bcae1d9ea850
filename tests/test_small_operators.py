"""Small operators on rows built by the tests, with nulls, blanks and repeated keys."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.mask import decode_mask_col, mask_from_names_col
from rollfold.operators.aggregate import Measure, fill_template, grain_aggregate, staged_rollup
from rollfold.operators.filters import conform, drop_all_zero, map_columns, quarantine_split, source_gate, update_where
from rollfold.operators.hierarchy import flatten_hierarchy
from rollfold.operators.joins import align_facts, lookup_default, lookup_fallback, membership
from rollfold.operators.mutate import append_rows, delete_using, guarded_upsert, update_from
from rollfold.operators.reports import latest_per_key, recent_rows
from rollfold.plans.calendar import chunk_bounds
from rollfold.plans.rollup import custom_chunk_end
from rollfold.session import new_run_dir
from rollfold.sinks.snapshot import SnapshotTable
from rollfold.sinks.state import CheckpointStore
from rollfold.sinks.table import DateTable
from rollfold.sources.tables import transform_source


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_map_columns_and_gate(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    assert map_columns(df, ["k:x", "y"]).columns == ["k", "y"]
    assert [source_gate(e, t) for e, t in ((True, False), (False, False), (False, True), (None, True))] == \
        [True, False, True, False]


def test_conform_fills_and_rejects(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.LongType())])
    df = spark.createDataFrame([(1,), (None,)], "a long")
    assert rows(conform(df.where("a is not null"), schema, {"c": 7}, ["a"])) == [(1, None, 7)]
    with pytest.raises(Exception):
        conform(df, schema, required=["a"]).collect()
    ok, bad = quarantine_split(spark.createDataFrame([(1, None), (None, "x"), (2, "y")], "a long, b string"), ["a", "b"])
    assert rows(ok) == [(2, "y")]
    assert sorted(r["reason"] for r in bad.collect()) == ["a is null", "b is null"]


def test_drop_all_zero_and_update(spark):
    df = spark.createDataFrame([(0, None), (0, 1.0), (None, None), (2, 0.0)], "i long, s double")
    assert rows(drop_all_zero(df, ["i", "s"])) == [(0, 1.0), (2, 0.0)]
    up = update_where(df, {"i": F.lit(9)}, F.col("s").isNull())
    assert rows(up) == [(0, 1.0), (2, 0.0), (9, None), (9, None)]


def test_update_from_delete_using_guarded(spark):
    acc = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, 5)], "k string, p long, n long")
    defaults = spark.createDataFrame([(1, 10)], "p long, d long")
    filled = update_from(acc, defaults, ["p"], {"n": F.coalesce(F.col("n"), F.col("d"))})
    assert rows(filled) == [("a", 1, 10), ("a", 1, 10), ("b", 2, 5)]
    assert rows(delete_using(acc, spark.createDataFrame([("b",)], "k string"), ["k"])) == [("a", 1, None)] * 2
    changes = spark.createDataFrame([("a", 1), ("c", 1), ("d", 3)], "k string, p long")
    allowed = spark.createDataFrame([(1,)], "p long")
    out = guarded_upsert(acc, changes, ["k", "p"], allowed, ["p"])
    assert rows(out) == [("a", 1, None), ("a", 1, None), ("b", 2, 5), ("c", 1, None)]


def test_membership_three_valued(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    with_null = spark.createDataFrame([(1,), (None,)], "v long")
    got = {r[0]: r[1] for r in membership(df, ["v"], with_null, "hit").collect()}
    assert got == {1: True, 2: None, None: None}
    no_null = spark.createDataFrame([(1,)], "v long")
    got = {r[0]: r[1] for r in membership(df, ["v"], no_null, "hit").collect()}
    assert got == {1: True, 2: False, None: None}


def test_membership_of_pairs_with_unknown_parts(spark):
    """Every pair against every small list of pairs, by trying out all values that a null may stand for."""
    some = [1, 2, None]
    pairs = [(a, b) for a in some for b in some]
    df = spark.createDataFrame([*pairs, (1, 1)], "a long, b long")
    for members in ([], [(1, 1)], [(1, None)], [(None, 2), (2, 1)], [(None, None)]):
        could = lambda p, q: all(x is None or y is None or x == y for x, y in zip(p, q))
        expect = {p: True if None not in p and p in members else None if any(could(p, m) for m in members) else False for p in pairs}
        got = membership(df, ["a", "b"], spark.createDataFrame(members, "x long, y long"), "hit").collect()
        assert len(got) == 10 and {(r.a, r.b): r.hit for r in got} == expect, members


def test_lookups_and_alignment(spark):
    fact = spark.createDataFrame([("a", 1), ("z", 2)], "k string, n long")
    dim = spark.createDataFrame([("a", 1, 100)], "k string, n long, id long")
    assert rows(lookup_default(fact, dim, ["k", "n"], {"id": -1})) == [("a", 1, 100), ("z", 2, -1)]
    first = spark.createDataFrame([("a", 5)], "k string, net long")
    second = spark.createDataFrame([(1, 7), (2, 8)], "n long, net long")
    got = lookup_fallback(fact, first, ["k"], second, ["n"], "net")
    assert rows(got.select("k", "net")) == [("a", 5), ("z", 8)]
    a = spark.createDataFrame([(1, None, 1.0), (2, 1, 2.0)], "d long, k long, x double")
    b = spark.createDataFrame([(1, None, 3.0), (3, 1, 4.0)], "d long, k long, y double")
    assert rows(align_facts([a, b], ["d", "k"])) == [(1, None, 1.0, None), (1, None, None, 3.0),
                                                     (2, 1, 2.0, None), (3, 1, None, 4.0)]


def test_templates_and_grain(spark):
    assert fill_template("ROUND(AVG(?), 2) + LENGTH('?')", "v") == "ROUND(AVG(`v`), 2) + LENGTH('?')"
    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", 4.0), (2, "a", 6.0)], "d long, t string, v double")
    out = grain_aggregate(df, ["d", "t"], 1, [Measure("s", "v"), Measure("m", "v", "ROUND(AVG(?), 2)"),
                                             Measure("n", "v", "COUNT(?)")])
    assert rows(out) == [(1, 6.0, 3.0, 2), (2, 6.0, 6.0, 1)]
    fine = staged_rollup(df, ["d", "t"], None, [], ["d"], ["v"])
    assert rows(fine) == [(1, 6.0), (2, 6.0)]
    arr = spark.createDataFrame([(["a", "b", "c"], ["a", "c"])], "p array<string>, k array<string>")
    m = arr.select(mask_from_names_col(F.col("p"), F.col("k")).alias("m")).first()[0]
    assert m == 2
    assert arr.select(decode_mask_col(F.lit(2).cast("long"), F.col("p"))).first()[0] == ["a", "c"]


def test_hierarchy_skips_orphans_and_cycles(spark):
    nodes = spark.createDataFrame([("r", None), ("c1", "r"), ("c2", "c1"), ("o", "missing"), ("x", "y"), ("y", "x")],
                                  "name string, predecessor string")
    got = rows(flatten_hierarchy(nodes))
    assert got == [("c1", 2, " / r / c1", "- c1"), ("c2", 3, " / r / c1 / c2", "- - c2"), ("r", 1, " / r", "r")]


def test_latest_and_recent(spark):
    # one key holds most rows; the newest wins, ties broken by the larger id
    df = spark.createDataFrame([("hot", i % 7, i) for i in range(200)] + [("cold", 1, 1)], "k string, t long, id long")
    assert rows(latest_per_key(df, ["k"], ["t", "id"])) == [("cold", 1, 1), ("hot", 6, 195)]
    assert [r[2] for r in recent_rows(df, [F.col("t").desc(), F.col("id").desc()], 3).collect()] == [195, 188, 181]


def test_append_keeps_repeats(spark):
    t = spark.createDataFrame([("a", 1)], "k string, m long")
    r = spark.createDataFrame([("a", 1, "x")], "k string, m long, extra string")
    assert rows(append_rows(t, r)) == [("a", 1, "x"), ("a", 1, None)]


def test_transform_source_and_window_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10),), (dt.datetime(2024, 1, 2, 10),)], "ts timestamp_ntz")
    out = transform_source(spark, "SELECT * FROM {src} WHERE ts >= :lo AND ts < :hi",
                           dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), {"src": df})
    assert out.count() == 1
    end = custom_chunk_end(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2),
                           "timestampadd(MINUTE, :minutes * 2, :lo)")
    assert end == dt.datetime(2024, 1, 3)


def test_calendar_months_clamp():
    b = chunk_bounds(dt.datetime(2024, 1, 31), dt.datetime(2024, 5, 1), "MONTH", 1)
    assert [lo.date() for lo, _ in b] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
                                         dt.date(2024, 4, 30)]
    with pytest.raises(ValueError):
        chunk_bounds(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), "WEEKS", 1)


def test_date_table_range_replace(spark):
    schema = T.StructType([T.StructField("data_date", T.DateType()), T.StructField("v", T.LongType())])
    root = new_run_dir(spark, "test_table")
    t = DateTable(spark, f"{root}/t", schema)
    d = lambda n: dt.date(2024, 1, n)
    t.append(spark.createDataFrame([(d(1), 1), (d(2), 2), (d(3), 3), (d(4), 4)], schema))
    t.replace_range(spark.createDataFrame([(d(2), 20)], schema), d(2), d(4), f"{root}/s1")
    assert rows(t.read()) == [(d(1), 1), (d(2), 20), (d(4), 4)]
    with pytest.raises(ValueError):
        t.replace_range(spark.createDataFrame([(d(9), 9)], schema), d(2), d(4), f"{root}/s2")


def test_snapshot_publish_and_rollback(spark):
    root = new_run_dir(spark, "test_snap")
    s = SnapshotTable(spark, f"{root}/pub", columns=["data_date", "v"])
    first = s.publish(spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "data_date date, v long"))
    s.publish(spark.createDataFrame([(dt.date(2024, 1, 2), 2)], "data_date date, v long"))
    assert rows(s.read()) == [(dt.date(2024, 1, 2), 2)]
    assert s.previous() == first and rows(s.read(first)) == [(dt.date(2024, 1, 1), 1)]


def test_checkpoint_store_latest(spark):
    c = CheckpointStore(spark, f"{new_run_dir(spark, 'test_cp')}/cp")
    assert c.get("t") is None
    c.write("t", dt.datetime(2024, 1, 1))
    c.write("t", dt.datetime(2023, 12, 1))
    assert c.get("t") == dt.datetime(2023, 12, 1)


def test_source_window_end_widens_its_read(spark):
    from rollfold.operators.aggregate import Measure
    from rollfold.plans.rollup import load_sources
    from rollfold.plans.spec import SourceSpec, TargetSpec

    schema = T.StructType([T.StructField("data_date", T.DateType()), T.StructField("n", T.LongType())])
    target = TargetSpec("t", ("data_date",), 0, (Measure("n", "one", "COUNT(?)"),), schema)
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),), (dt.datetime(2024, 1, 2, 5),),
                                (dt.datetime(2024, 1, 3, 5),)], "ts timestamp_ntz")
    load = lambda lo, hi: df.where((F.col("ts") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                                   & (F.col("ts") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))) \
        .select(F.to_date("ts").alias("data_date"), F.lit(1).alias("one"))
    plain = SourceSpec("plain", load)
    wide = SourceSpec("wide", load, window_end="timestampadd(MINUTE, :minutes * 2, :lo)")
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    parts, _ = load_sources(target, [plain], lo, hi)
    assert parts[0].rows.count() == 1
    parts, _ = load_sources(target, [wide], lo, hi)
    assert parts[0].rows.count() == 2
