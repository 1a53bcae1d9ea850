"""Behaviour of refreshes on the sf0.001 tables: failures, checkpoints, repeat runs and the load log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.jobs.common import REFRESH_NOW, START_CHECKPOINT
from rollfold.jobs.spend_loads import run_refresh
from rollfold.operators.aggregate import Measure
from rollfold.plans.ledger import TextSource, load_windows
from rollfold.plans.rollup import TargetStore, refresh, refresh_chunk_by_chunk, retire_source
from rollfold.plans.spec import SourceSpec, TargetSpec
from rollfold.plans.spend import DEFAULT_ORDER, SPEND_TARGET, SpendInputs, spend_sources, spend_store, spend_target
from rollfold.session import new_run_dir
from rollfold.sinks.state import CheckpointStore, LoadLog, ReadinessStore
from rollfold.sinks.table import DateTable


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_continue_on_error_logs_and_holds(spark, small):
    root = new_run_dir(spark, "test_continue")
    store, events = run_refresh(spark, SpendInputs.from_folder(spark, small), root,
                                order=DEFAULT_ORDER + ("feed_47",), on_error="continue")
    failed = [n for n, st, _ in events if st == "FAIL"]
    assert failed == ["feed_47"]
    log = store.log.read()
    assert log.where((F.col("event_source") == "feed_47") & (F.col("event_status") == "FAIL")).count() == 3
    assert store.checkpoints.get(SPEND_TARGET) == START_CHECKPOINT
    plain, _ = run_refresh(spark, SpendInputs.from_folder(spark, small), new_run_dir(spark, "test_plain"))
    assert rows(store.table.read()) == rows(plain.table.read())


def test_strict_failure_writes_nothing(spark, small):
    root = new_run_dir(spark, "test_strict")
    store = spend_store(spark, root)
    store.checkpoints.write(SPEND_TARGET, START_CHECKPOINT)
    sources = spend_sources(SpendInputs.from_folder(spark, small), f"{root}/run", DEFAULT_ORDER + ("feed_47",))
    with pytest.raises(Exception):
        refresh(spend_target(), sources, store, REFRESH_NOW, f"{root}/run")
    assert not store.table.exists()
    assert store.checkpoints.get(SPEND_TARGET) == START_CHECKPOINT


def test_refresh_twice_equals_once(spark, small):
    root = new_run_dir(spark, "test_twice")
    inputs = SpendInputs.from_folder(spark, small)
    store, _ = run_refresh(spark, inputs, root)
    once = rows(store.table.read())
    store.checkpoints.write(SPEND_TARGET, START_CHECKPOINT)
    refresh(spend_target(), spend_sources(inputs, f"{root}/again"), store, REFRESH_NOW, f"{root}/again")
    assert rows(store.table.read()) == once


def test_no_pending_chunk_is_a_no_op(spark, small):
    root = new_run_dir(spark, "test_noop")
    store = spend_store(spark, root)
    store.checkpoints.write(SPEND_TARGET, dt.datetime(2024, 3, 31))
    events = refresh(spend_target(), spend_sources(SpendInputs.from_folder(spark, small), f"{root}/r"), store,
                     REFRESH_NOW, f"{root}/r")
    assert events == [] and not store.table.exists()


def test_retired_source_stays_out(spark, small):
    """Retiring a source twice changes nothing more, and a later refresh of all history skips it."""
    inputs = SpendInputs.from_folder(spark, small)
    root = new_run_dir(spark, "test_retire")
    store, _ = run_refresh(spark, inputs, root)
    retire = lambda tag: retire_source(spend_target(), spend_sources(inputs, f"{root}/{tag}"), store, "feed_12", f"{root}/{tag}")
    rows = lambda: sorted(map(str, store.table.read().collect()))
    full = rows()
    assert retire("first")
    after = rows()
    assert after != full
    assert retire("second") == set()
    store.checkpoints.write(SPEND_TARGET, START_CHECKPOINT)
    run_refresh(spark, inputs, root, tag="again")
    assert rows() == after


def test_windows_given_by_text_replace_only_themselves(spark):
    """Windows of growing length: each end is worked out from its own start, and a second load replaces one window."""
    d = dt.datetime
    schema = T.StructType([T.StructField("start", T.DateType()), T.StructField("source_name", T.StringType()),
                           T.StructField("k", T.LongType()), T.StructField("total", T.LongType())])
    table = DateTable(spark, f"{new_run_dir(spark, 'test_windows')}/t", schema, partition="start")
    source = TextSource("s", "SELECT * FROM {sales} WHERE ts >= :lo AND ts < :hi", ("k:item",), ("total",), ("amount",))
    sales = lambda rows: {"sales": spark.createDataFrame(rows, "ts timestamp_ntz, item long, amount long")}
    load = lambda rows, lo, hi: load_windows(table, [source], {"total": "SUM(?)"}, sales(rows), lo, hi, "date_add(:lo, day(:lo))")
    first = [(d(2024, 1, 1), 1, 5), (d(2024, 1, 2), 1, 7), (d(2024, 1, 3, 23), None, 1), (d(2024, 1, 4), 1, 9)]
    assert load(first, d(2024, 1, 1), d(2024, 1, 6)) == [
        (d(2024, 1, 1), d(2024, 1, 2)), (d(2024, 1, 2), d(2024, 1, 4)), (d(2024, 1, 4), d(2024, 1, 6))]
    load([(d(2024, 1, 2), 2, 3)], d(2024, 1, 2), d(2024, 1, 4))
    got = {(r.start.day, r.k, r.total) for r in table.read().collect()}
    assert got == {(1, 1, 5), (2, 2, 3), (4, 1, 9)}


@pytest.mark.parametrize("load", [refresh, refresh_chunk_by_chunk])
def test_window_end_serves_every_source_and_the_delete(spark, load):
    """A source that delivers a day ahead widens the window; other sources are read, and old rows replaced, up to its end."""
    d = dt.datetime
    schema = T.StructType([T.StructField("data_date", T.DateType()), T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    target = TargetSpec("t", ("data_date", "k"), 0, (Measure("n", "n"),), schema)
    rows = spark.createDataFrame([(dt.date(2024, 1, day), k, 1) for day in (1, 2, 3, 4) for k in (1, 2)], schema)
    read = lambda k: lambda lo, hi: rows.where((F.col("k") == k) & (F.col("data_date") >= lo.date()) & (F.col("data_date") < hi.date()))
    sources = [SourceSpec("plain", read(1)), SourceSpec("ahead", read(2), window_end="timestampadd(MINUTE, :minutes * 2, :lo)")]
    root = new_run_dir(spark, "test_window_end")
    store = TargetStore(DateTable(spark, f"{root}/t", schema), CheckpointStore(spark, f"{root}/c"), ReadinessStore(spark, f"{root}/r"),
                        LoadLog(spark, f"{root}/l"))
    store.table.append(spark.createDataFrame([(dt.date(2024, 1, 3), 9, 9), (dt.date(2024, 1, 4), 9, 9)], schema))
    store.checkpoints.write("t", d(2023, 12, 31))
    load(target, sources, store, d(2024, 1, 2), f"{root}/run")
    got = {(r.data_date.day, r.k, r.n) for r in store.table.read().collect()}
    assert got == {(day, k, 1) for day in (1, 2) for k in (1, 2)} | {(3, 9, 9), (4, 9, 9)}  # the first window holds both days
    log = {(r.event_source, r.chunk_start, r.rows_loaded) for r in store.log.read().collect()}
    assert log == {("plain", dt.date(2024, 1, 1), 2), ("ahead", dt.date(2024, 1, 1), 2)}


def test_calendar_windows_load_alike_at_once_and_one_by_one(spark):
    """Windows of uneven length, one of them shorter than a chunk: same rows and same log either way."""
    schema = T.StructType([T.StructField("data_date", T.DateType()), T.StructField("n", T.LongType())])
    target = TargetSpec("t", ("data_date",), 0, (Measure("n", "n"),), schema, chunk_size=1440 * 30)
    rows = spark.range(100).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("data_date"), F.col("id").alias("n"))
    read = lambda lo, hi: rows.where((F.col("data_date") >= lo.date()) & (F.col("data_date") < hi.date()))
    source = SourceSpec("s", read, window_end="trunc(add_months(:lo, 1), 'MONTH')")
    found = []
    for load in (refresh, refresh_chunk_by_chunk):
        root = new_run_dir(spark, "test_calendar_windows")
        store = TargetStore(DateTable(spark, f"{root}/t", schema), CheckpointStore(spark, f"{root}/c"),
                            ReadinessStore(spark, f"{root}/r"), LoadLog(spark, f"{root}/l"))
        store.checkpoints.write("t", dt.datetime(2024, 1, 14))
        load(target, [source], store, dt.datetime(2024, 3, 2, 5), f"{root}/run")
        found.append((sorted(map(tuple, store.table.read().collect())),
                      sorted((r.chunk_start, r.rows_loaded) for r in store.log.read().collect())))
    assert found[0] == found[1]
    assert found[0][1] == [(dt.date(2024, 1, 15), 17), (dt.date(2024, 2, 1), 29), (dt.date(2024, 3, 1), 31)]
