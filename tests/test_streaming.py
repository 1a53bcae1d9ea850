"""Streams over small files written by the tests: late rows, several batches and a restart."""

import datetime as dt
import os
import pathlib
import tempfile

from pyspark.sql import functions as F

from rollfold.jobs.streams import auction_daily_stream, five_minute_stream, read_stream
from rollfold.session import new_run_dir

SCHEMA = "data_ts timestamp_ntz, advertiser_id string, auction_id string, clicks long, win_cost_micros_usd long"


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _batch_rollup(rows):
    out = {}
    for ts, adv, _, clicks, cost in rows:
        k = (ts.date(), adv)
        n, c, s = out.get(k, (0, 0, 0))
        out[k] = (n + 1, c + clicks, s + cost)
    return {k: (n, c, s / 1_000_000) for k, (n, c, s) in out.items()}


def test_late_rows_and_restart(spark):
    src = tempfile.mkdtemp(prefix="rollfold-stream-src-")
    root = new_run_dir(spark, "test_stream")
    day = dt.datetime(2024, 1, 10)
    first = [(day + dt.timedelta(minutes=m), "adv1", f"a{m}", m % 2, 1000 * m) for m in range(10)]
    first.append((day, None, "anull", 1, 5))
    later = [(day + dt.timedelta(days=3, minutes=m), "adv2", f"b{m}", 1, 7) for m in range(5)]
    # the late file carries rows of the first day, arriving after a later day was seen
    late = [(day + dt.timedelta(minutes=1), "adv1", "a1", 0, 1000), (day, None, "anull2", 2, 9)]
    _write(spark, src, "f1", first)
    _write(spark, src, "f2", later)
    out = auction_daily_stream(_stream(spark, src), root)
    _write(spark, src, "f3", late)
    out = auction_daily_stream(_stream(spark, src), root)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in out.read().collect()}
    assert got == _batch_rollup(first + later + late)


def test_five_minute_windows_floor(spark):
    src = tempfile.mkdtemp(prefix="rollfold-stream-src-")
    root = new_run_dir(spark, "test_five")
    rows = [(dt.datetime(2024, 1, 1, 0, 4, 59), "a", "x1", 1, 1_000_000),
            (dt.datetime(2024, 1, 1, 0, 5, 0), "a", "x2", 0, 2_000_000)]
    _write(spark, src, "f1", rows[1:])
    _write(spark, src, "f2", rows[:1])
    out = five_minute_stream(_stream(spark, src), root).read().drop("window_date").orderBy("window_start")
    got = [tuple(r) for r in out.collect()]
    assert got == [(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 5), 1, 1, 1.0),
                   (dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 0, 10), 1, 0, 2.0)]


def _backlog(spark, files):
    """A folder with won auctions in ``files`` files, and their rows."""
    src, day = tempfile.mkdtemp(prefix="rollfold-stream-src-"), dt.datetime(2024, 1, 10)
    rows = [(day + dt.timedelta(minutes=5 * n), "adv1", f"a{n}", 1, 1_000_000 * n) for n in range(files)]
    for r in rows:
        spark.createDataFrame([r], SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/auction_events.parquet")
    return src, rows


def _batches(root):
    return len([f for f in os.listdir(f"{root.removeprefix('file:')}/checkpoint/commits") if f.isdigit()])


def test_many_small_files_are_one_batch(spark):
    src, rows = _backlog(spark, 4)
    for max_bytes, batches in (({}, 1), ({"max_bytes": 1}, 4)):
        root = new_run_dir(spark, "test_backlog")
        out = auction_daily_stream(read_stream(spark, src, "auction_events", **max_bytes), root)
        assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in out.read().collect()} == _batch_rollup(rows)
        assert _batches(root) == batches


def test_many_small_files_are_one_batch_of_windows(spark):
    src, rows = _backlog(spark, 4)
    root = new_run_dir(spark, "test_backlog")
    out = five_minute_stream(read_stream(spark, src, "auction_events"), root).read()
    assert sorted((r.window_start, r.auctions, r.cost_usd) for r in out.collect()) == [(r[0], 1, r[4] / 1_000_000) for r in rows]
    assert _batches(root) == 1


def test_restating_stream_takes_many_small_files_at_once(spark, data_dir):
    """Three files that each touch the same day restate it once."""
    from rollfold.jobs.streams import stream_spend_restate
    from rollfold.session import read_table, shared_dir

    src, day = tempfile.mkdtemp(prefix="rollfold-stream-src-"), dt.datetime(2024, 1, 10)
    schema = lambda name: read_table(spark, os.path.join(data_dir, "sf0.001"), name).schema
    rows = {"ad_accounts": [("A1", 14, 2, 77, 33, 1, "USD")]}
    for name in ("manual_spend", "auction_events", "ad_accounts", "provider_networks", "fx_rates"):
        spark.createDataFrame(rows.get(name, []), schema(name)).write.parquet(f"{src}/{name}.parquet")
    for n in range(3):
        row = (day, 14, "A1", None, '{"impressions": "10", "clicks": "1", "spent": 2.5}', "USD", None, day + dt.timedelta(days=n))
        spark.createDataFrame([row], schema("spend_feed")).coalesce(1).write.mode("append").parquet(f"{src}/spend_feed.parquet")
    runs = lambda: {str(p) for p in pathlib.Path(shared_dir(spark).removeprefix("file:"), "rollfold").glob("stream_spend_restate-*")}
    before = runs()
    found = stream_spend_restate(spark, src).select("data_date", "bi_account_id", "impressions", "clicks", "spend").collect()
    assert [tuple(r) for r in found] == [(day.date(), 77, 30, 3, 7.5)]
    [root] = runs() - before
    assert _batches(root) == 1


def test_restating_stream_reads_each_feed_row_once(spark, monkeypatch):
    """A late batch adds its sums to those stored for the day; rows of earlier batches are not cleaned again."""
    from rollfold.plans.spend import SPEND_SCHEMA, SpendInputs
    from rollfold.sinks.table import DateTable
    from rollfold.sources import feeds
    from rollfold.streaming.restate import restate_batches

    day, cleaned, clean = dt.datetime(2024, 1, 10), [], feeds.clean_feed_rows
    monkeypatch.setattr(feeds, "clean_feed_rows", lambda rows, *a, **k: cleaned.append(rows.count()) or clean(rows, *a, **k))
    # The text that is not JSON is made up for the test; provider 47 is not loaded, so it harms nothing.
    row = lambda n, provider=14, metrics='{"impressions": "10", "clicks": "1", "spent": 2.5}': (
        day + dt.timedelta(hours=n), provider, "A1", None, metrics, "USD", None, day)
    feed = lambda *rows: spark.createDataFrame(
        list(rows), "data_ts timestamp_ntz, provider_id long, account_id string, grain string, metrics string, currency string, "
        "attributes string, loaded_at timestamp_ntz")
    inputs = SpendInputs(
        feed(), spark.createDataFrame([], "data_ts timestamp_ntz, account_id string, network_name_id long, impressions long, "
                                          "clicks long, native_spend double"),
        spark.createDataFrame([], SCHEMA),
        spark.createDataFrame([("A1", 14, 2, 77, 33, 1, "USD")], "account_id string, provider_id long, product_line_id long, "
                              "bi_account_id long, network_name_id long, network_type_id long, currency_code string"),
        spark.createDataFrame([], "provider_id long, network_name_id long"),
        spark.createDataFrame([], "data_ts timestamp_ntz, currency string, rate double"))
    root = new_run_dir(spark, "test_restate_sums")
    table = DateTable(spark, f"{root}/spend_daily", SPEND_SCHEMA)
    restate = restate_batches(inputs, f"{root}/landing", table, f"{root}/work")
    restate(feed(row(0), row(1), row(2, 47, "{broken")), 0)
    restate(feed(row(3)), 1)
    found = table.read().select("data_date", "bi_account_id", "impressions", "clicks", "spend").collect()
    assert [tuple(r) for r in found] == [(day.date(), 77, 30, 3, 7.5)]
    assert cleaned == [3, 1]


def test_rows_of_a_busy_account_are_screened_by_several_tasks(spark, monkeypatch):
    from rollfold.streaming import quarantine

    monkeypatch.setattr(quarantine, "_TOGETHER", 50, raising=False)
    day = dt.datetime(2024, 1, 10)
    row = lambda n, account: (day + dt.timedelta(minutes=n), 13, account, None, '{"impressions": 1}', None, None, day)
    feed = spark.createDataFrame(
        [row(n, a) for a in ("busy", "unknown", None) for n in range(1000)] + [row(0, "calm")] * 2,
        "data_ts timestamp_ntz, provider_id long, account_id string, grain string, metrics string, currency string, "
        "attributes string, loaded_at timestamp_ntz")
    accounts = spark.createDataFrame([("busy", 13), ("busy", 13), ("calm", 13)], "account_id string, provider_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = quarantine.screen_feed(feed, accounts).groupBy("account_id", "reason", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    total = {}
    for r in found:
        total[r.account_id, r.reason] = total.get((r.account_id, r.reason), 0) + r["count"]
    assert total == {("busy", None): 1000, ("calm", None): 2, ("unknown", "no_account"): 1000, (None, "no_account"): 1000}
    assert max(r["count"] for r in found) < 500


def test_screening_reads_the_batch_once(spark, sf):
    from rollfold.session import read_table
    from rollfold.streaming.quarantine import screen_feed

    screened = screen_feed(read_table(spark, sf, "spend_feed"), read_table(spark, sf, "ad_accounts"))
    plan = screened._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # the batch and the accounts
    assert plan.count("trim(_spd") == 1  # each figure's text is cleaned once per row


def test_restating_stream_equals_batch_refresh(spark, data_dir):
    from rollfold.jobs.spend_loads import run_refresh
    from rollfold.plans.spend import SPEND_SCHEMA, SpendInputs
    from rollfold.sinks.table import DateTable
    from rollfold.streaming.restate import restate_batches

    small = os.path.join(data_dir, "sf0.001")
    inputs = SpendInputs.from_folder(spark, small)
    src = tempfile.mkdtemp(prefix="rollfold-feed-src-")
    cut = F.lit(dt.datetime(2024, 1, 15)).cast("timestamp_ntz")
    # two arrivals: everything loaded before mid-January, then the rest, late rows for older days included
    inputs.feed.where(F.col("loaded_at") < cut).coalesce(1).write.parquet(f"{src}/part1")
    inputs.feed.where(F.col("loaded_at") >= cut).coalesce(1).write.parquet(f"{src}/part2")
    root = new_run_dir(spark, "test_restate_stream")
    table = DateTable(spark, f"{root}/spend_daily", SPEND_SCHEMA)
    stream = spark.readStream.schema(inputs.feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    q = (stream.writeStream.foreachBatch(restate_batches(inputs, f"{root}/landing", table, f"{root}/work"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    batch, _ = run_refresh(spark, inputs, new_run_dir(spark, "test_restate_batch"))
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(tuple(r) for r in batch.table.read().collect())


def test_stop_halfway_through_a_write_loses_nothing(spark):
    """The second batch stores its sums, then half of the output is lost; running it again restores the whole day."""
    from rollfold.jobs.streams import AUCTION_DAILY_SCHEMA, cost_micros
    from rollfold.sinks.table import DateTable
    from rollfold.streaming.rollup import rollup_batches

    root = new_run_dir(spark, "test_halfway")
    day = dt.datetime(2024, 1, 10)
    first = [(day, "adv1", "a1", 1, 1_000_000), (day, "adv2", "a2", 0, 2_000_000)]
    second = [(day, "adv2", "a3", 1, 3_000_000), (day + dt.timedelta(days=1), None, "a4", 1, 5)]
    out = DateTable(spark, f"{root}/out", AUCTION_DAILY_SCHEMA)
    finish = lambda t: t.withColumn("spend", (F.col("cost_micros") / 1_000_000).cast("double"))
    write = lambda table: rollup_batches(
        [F.to_date("data_ts").alias("data_date"), F.col("advertiser_id")],
        [F.count("*").alias("impressions"), F.sum("clicks").alias("clicks"), cost_micros()], table, f"{root}/partials", finish)
    write(out)(spark.createDataFrame(first, SCHEMA), 0)

    class Stopped(DateTable):
        def write_days(self, rows):
            super().write_days(rows.where("false"))
            self.replace_days(rows.where("false"), {day.date()}, f"{root}/lost")  # the day's old files are gone already
            raise RuntimeError("stopped")

    try:
        write(Stopped(spark, f"{root}/out", AUCTION_DAILY_SCHEMA))(spark.createDataFrame(second, SCHEMA), 1)
    except RuntimeError:
        pass
    assert out.read().count() == 0
    write(out)(spark.createDataFrame(second, SCHEMA), 1)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in out.read().collect()}
    assert got == _batch_rollup(first + second)


def test_stored_parts_stay_few(spark, monkeypatch):
    """Batches merge level by level; a stop during a merge loses nothing, and batch 1,000 reads no more than a few folders."""
    from rollfold.streaming import parts
    from rollfold.streaming.parts import BatchParts

    some = BatchParts(spark, "unused", "d")
    assert max(len(some.holding(b)) for b in range(1100)) <= 27 and len(some.holding(999)) == 1
    monkeypatch.setattr(parts, "FAN", 3)
    add_up = lambda t: t.groupBy("d", "k").agg(F.sum("n").alias("n"))
    root = new_run_dir(spark, "test_parts")
    batch = lambda b: spark.createDataFrame([(dt.date(2024, 1, 1 + b % 2), "a", 1), (dt.date(2024, 1, 9), "b", b)], "d date, k string, n long")

    def stop(rows):
        raise RuntimeError("stopped")

    for b in range(10):
        if b == 8:  # completes parts of two levels
            try:
                BatchParts(spark, root, "d", stop).write(b, batch(b))
            except RuntimeError:
                pass
        BatchParts(spark, root, "d", add_up).write(b, batch(b))
    stored = BatchParts(spark, root, "d", add_up)
    assert len(stored.holding(9)) == 2
    got = {(r.d.day, r.k): r.n for r in add_up(stored.read(9, batch(0).schema)).collect()}
    assert got == {(1, "a"): 5, (2, "a"): 5, (9, "b"): 45}
    assert stored.read(8, batch(0).schema).count() == 3  # one merged part


def test_stored_batch_has_one_file_per_day(spark):
    """However many tasks hold rows of a day."""
    from rollfold.streaming.parts import BatchParts

    root = new_run_dir(spark, "test_part_files")
    rows = spark.range(0, 400, 1, 8).select(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int")).alias("d"), "id")
    BatchParts(spark, root, "d").write(0, rows)
    files = [p.parent.name for p in pathlib.Path(root.removeprefix("file:")).rglob("*.parquet")]
    assert sorted(files) == [f"d=2024-01-0{n}" for n in range(1, 6)]


def test_late_row_reads_only_its_own_day():
    from rollfold.plans.changes import day_spans

    d = dt.datetime
    assert day_spans({dt.date(2024, 1, 2), dt.date(2024, 1, 1), dt.date(2024, 3, 5)}) == [
        (d(2024, 1, 1), d(2024, 1, 3)), (d(2024, 3, 5), d(2024, 3, 6))]
