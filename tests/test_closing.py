"""Invoices, joint releases, change detection, stored distinct days and readiness by completeness, on small tables made up here."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from rollfold.jobs.closing import LEDGER_SCHEMA, apply_invoices, latest_rates
from rollfold.operators.aggregate import Measure
from rollfold.operators.grains import load_grains
from rollfold.plans.changes import changed_days, day_fingerprints
from rollfold.plans.distinct import DistinctDays
from rollfold.plans.readiness import complete_days, detect_for_sources, latest_complete_day
from rollfold.plans.spec import SourceSpec
from rollfold.session import new_run_dir, stage
from rollfold.sinks.release import ReleaseStore
from rollfold.sinks.table import DateTable

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_invoices_write_only_months_that_change(spark):
    row = lambda month, account, origin, spend: (dt.date(2024, month, 1), 12, dt.date(2024, month, 5), 1, account, 3, None, "EUR", 1.0, 0, 0, spend, origin)
    ledger = DateTable(spark, f"{new_run_dir(spark, 'test_invoices')}/l", LEDGER_SCHEMA, partition="month_start")
    ledger.append(spark.createDataFrame([row(1, 7, "feed", 5.0), row(1, 8, "feed", 6.0), row(2, 7, "feed", 7.0)], LEDGER_SCHEMA))
    invoices = spark.createDataFrame([row(1, 7, "invoice", 0.0), row(3, 9, "invoice", -1.0)], LEDGER_SCHEMA)
    settles = ["provider_id", "bi_account_id", "month_start"]
    apply = lambda: apply_invoices(ledger, invoices, settles, new_run_dir(spark, "test_invoices_run"))
    assert apply() == {dt.date(2024, 1, 1), dt.date(2024, 3, 1)}
    got = lambda: sorted((r.month_start.month, r.bi_account_id, r.origin, r.spend) for r in ledger.read().collect())
    assert got() == [(1, 7, "invoice", 0.0), (1, 8, "feed", 6.0), (2, 7, "feed", 7.0), (3, 9, "invoice", -1.0)]
    assert apply() == set() and len(got()) == 4


def test_release_shows_all_targets_or_none(spark):
    store = ReleaseStore(spark, new_run_dir(spark, "test_release"))
    rows = lambda n: spark.createDataFrame([(DAY, n)], "data_date date, n long")
    for n in (1, 2):
        release = store.begin()
        release.write("a", rows(n))
        assert (store.current() or (0,))[0] == n - 1  # nothing to see before all targets are published
        release.write("b", rows(n))
        release.publish()
    partial = store.begin()
    partial.write("a", rows(3))
    with pytest.raises(ValueError, match="lacks b"):
        partial.publish()
    assert {name: t.first().n for name, t in store.read().items()} == {"a": 2, "b": 2}
    assert {name: t.first().n for name, t in store.read(1).items()} == {"a": 1, "b": 1}
    with pytest.raises(ValueError):
        store.read(3)


def test_changed_days_of_any_table(spark):
    at = lambda n: dt.datetime.combine(day(n), dt.time(5))
    table = lambda rows: spark.createDataFrame(rows, "data_ts timestamp_ntz, a long, b long")
    names = lambda rows: spark.createDataFrame(rows, "k long, v string")
    old = [(at(0), 1, None), (at(1), 1, 1), (at(1), 2, 2), (at(2), 3, 3)]
    new = [(at(0), None, 1), (at(1), 2, 2), (at(1), 1, 1), (at(3), 3, 3)]  # a value moved, an order changed, a day moved
    prints = lambda rows, found: day_fingerprints({"t": table(rows), "names": names(found)})
    assert changed_days(prints(old, [(1, "x")]), prints(new, [(1, "x")])) == {day(0), day(2), day(3)}
    assert changed_days(prints(old, [(1, "x")]), prints(old, [(1, "y")])) == {None}


def test_distinct_members_from_stored_days(spark):
    """Counts over any range equal a full count, also after a day was loaded again and new members came."""
    root = new_run_dir(spark, "test_distinct")
    seen = DistinctDays(spark, root, T.StructField("g", T.LongType()), T.StructField("m", T.StringType()))
    first = [(day(d), g, f"{m}") for d in range(6) for g in (1, 2) for m in range(g * d, 40_000 if (d, g) == (3, 1) else 5 * g)]
    again = [(day(4), 1, "new"), (day(4), 1, "new"), (day(6), 2, "3"), (day(6), None, "x"), (day(6), 2, None)]
    schema = "data_date date, g long, m string"
    seen.load(spark.createDataFrame(first, schema).repartition(3), f"{root}/a")
    seen.load(spark.createDataFrame(again, schema), f"{root}/b")
    rows = [r for r in first if r[0] != day(4)] + [r for r in again if None not in r]
    got = {(r.g, r.data_date): (r.one, r.three) for r in seen.trailing(day(0), day(7), {"one": 1, "three": 3}).collect()}
    # A load replaces whole days, so day 4 holds only what came with the second one.
    count = lambda g, d, n: len({m for at, of, m in rows if of == g and d - dt.timedelta(days=n) < at <= d})
    assert got == {(g, day(d)): (count(g, day(d), 1), count(g, day(d), 3)) for g in (1, 2) for d in range(8)}


def test_half_delivered_day_is_not_ready(spark):
    at = lambda n: dt.datetime.combine(day(n), dt.time(5))
    rows = [("s", at(n)) for n in range(35) for _ in range(4 if n != 30 else 1)]
    feed = spark.createDataFrame(rows, "source string, data_ts timestamp_ntz")
    now = dt.datetime.combine(day(33), dt.time(1))
    found = {r.data_date: (r.rows, r.expected_rows, r.complete, r.ready) for r in complete_days(feed, "source", day(28), day(32), now).collect()}
    assert found[day(29)] == (4, 4.0, True, True) and found[day(30)] == (1, 4.0, False, False) and found[day(31)] == (4, 4.0, True, False)
    source = SourceSpec("s", None, ready=lambda t: latest_complete_day(feed, "source", day(28), t).drop("source_name"))
    assert detect_for_sources(spark, [source], now).first().ready_time == dt.datetime.combine(day(29), dt.time())


def test_grains_equal_separate_groupings(spark):
    rows = spark.createDataFrame([(i % 3 or None, i % 5, i % 2, float(i) if i % 7 else None) for i in range(200)], "a long, b long, c long, x double")
    templates = {"n": "COUNT(?)", "total": "SUM(?)", "mean": "avg( ? )", "low": "MIN(?)", "high": "MAX(?)"}
    measures = [*[Measure(n, "x", t) for n, t in templates.items()], Measure("kinds", "c", "COUNT(DISTINCT ?)")]
    grains = {"ab": ["a", "b"], "a": ["a"], "bc": ["b", "c"], "all": []}
    found = load_grains(rows, grains, measures, new_run_dir(spark, "test_grains"))
    for name, kept in grains.items():
        direct = rows.groupBy(*kept).agg(*[m.column() for m in measures])
        assert sorted(map(str, found[name].select(direct.columns).collect())) == sorted(map(str, direct.collect())), name
    empty = load_grains(rows.limit(0), {"all": []}, measures, new_run_dir(spark, "test_grains"))
    assert empty["all"].collect() == []
    with pytest.raises(ValueError, match="put together"):
        load_grains(rows, grains, [Measure("m", "x", "MEDIAN(?)")], "unused")


def test_latest_known_rate(spark):
    at = lambda n, h: dt.datetime.combine(day(n), dt.time(h))
    rates = spark.createDataFrame([("EUR", at(1, 3), 2.0), ("EUR", at(1, 9), 3.0), ("EUR", at(1, 9), 4.0), ("EUR", at(5, 0), 5.0)],
                                  "currency string, data_ts timestamp_ntz, rate double")
    days = stage(spark.createDataFrame([(day(n), c) for n in (0, 1, 4, 5, 6) for c in ("EUR", "XXX")], "data_date date, currency string"),
                 new_run_dir(spark, "test_rates"))
    got = {(r.data_date, r.currency): r.rate for r in latest_rates(days, rates).collect()}
    assert got == {(day(n), c): x if c == "EUR" else None for n, x in ((0, None), (1, 4.0), (4, 4.0), (5, 5.0), (6, 5.0)) for c in ("EUR", "XXX")}
