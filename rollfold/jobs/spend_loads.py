"""Load jobs of the daily spend target: refresh, restatement, backfill, chunk loop, trials and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.timegrid import ntz
from rollfold.jobs.common import REFRESH_NOW, START_CHECKPOINT
from rollfold.jobs.spend_feeds import NORMALIZE_AUCTION_FEED_SQL, NORMALIZE_MANUAL_SPEND_SQL, feed_sql
from rollfold.plans import readiness as rd
from rollfold.plans.rollup import backfill, refresh, refresh_chunk_by_chunk, restate, trial_load
from rollfold.plans.spend import (AUCTION_SOURCE, DEFAULT_ORDER, ENABLED_FEEDS, MANUAL_SOURCE, PARKED_FEEDS,
                                  SPEND_KEY, SPEND_SCHEMA, SPEND_TARGET, SpendInputs, spend_sources, spend_store, spend_target)
from rollfold.session import new_run_dir
from rollfold.sinks.snapshot import SnapshotTable
from rollfold.sources import feeds

ALL_SOURCES = (MANUAL_SOURCE, *[f"feed_{p}" for p in sorted(ENABLED_FEEDS + PARKED_FEEDS)], AUCTION_SOURCE)


def run_refresh(spark: SparkSession, inputs: SpendInputs, root: str, now: dt.datetime = REFRESH_NOW,
                checkpoint: dt.datetime = START_CHECKPOINT, order=DEFAULT_ORDER, on_error: str = "raise",
                tag: str = "refresh", detect: bool = False):
    """Refresh the spend target stored below ``root`` from ``checkpoint`` (when none is stored yet) to ``now``."""
    store = spend_store(spark, root)
    if store.checkpoints.get(SPEND_TARGET) is None:
        store.checkpoints.write(SPEND_TARGET, checkpoint)
    sources = spend_sources(inputs, f"{root}/{tag}", order, strict=on_error == "raise")
    if detect:
        store_readiness(store, sources, now)
    events = refresh(spend_target(), sources, store, now, f"{root}/{tag}", on_error=on_error)
    return store, events


def spend_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Catch the daily spend target up from its checkpoint; each key from the highest-priority source."""
    root = new_run_dir(spark, "spend_daily_refresh")
    store, _ = run_refresh(spark, SpendInputs.from_folder(spark, folder), root, detect=True)
    return store.table.read()


def spend_daily_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Re-run the refresh over a trailing 60-day range so late feed rows are absorbed."""
    root = new_run_dir(spark, "spend_daily_restate")
    inputs = SpendInputs.from_folder(spark, folder)
    store, _ = run_refresh(spark, inputs.loaded_before(dt.datetime(2024, 2, 15)), root, tag="earlier")
    restate(spend_target(), spend_sources(inputs, f"{root}/restate"), store, REFRESH_NOW, f"{root}/restate", 60)
    return store.table.read()


def spend_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rewind the checkpoint to 2023-11-30 and rebuild all later days from the feeds."""
    root = new_run_dir(spark, "spend_daily_backfill")
    inputs = SpendInputs.from_folder(spark, folder)
    store, _ = run_refresh(spark, inputs.loaded_before(dt.datetime(2023, 12, 15)), root, tag="earlier")
    backfill(spend_target(), spend_sources(inputs, f"{root}/backfill"), store, dt.datetime(2023, 11, 30),
             REFRESH_NOW, f"{root}/backfill")
    return store.table.read()


def refresh_by_chunk_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Load the spend target one 91-day chunk at a time, stopping after the first and resuming."""
    root = new_run_dir(spark, "refresh_by_chunk_loop")
    inputs = SpendInputs.from_folder(spark, folder)
    store = spend_store(spark, root)
    store.checkpoints.write(SPEND_TARGET, START_CHECKPOINT)
    target = spend_target()
    refresh_chunk_by_chunk(target, spend_sources(inputs, f"{root}/loop1"), store, REFRESH_NOW, f"{root}/loop1",
                           stop_after=1)
    refresh_chunk_by_chunk(target, spend_sources(inputs, f"{root}/loop2"), store, REFRESH_NOW, f"{root}/loop2")
    return store.table.read()


def refresh_continue_on_error(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh with the parked money-text feed enabled last; a failing feed is logged and skipped."""
    root = new_run_dir(spark, "refresh_continue_on_error")
    store, _ = run_refresh(spark, SpendInputs.from_folder(spark, folder), root,
                           order=DEFAULT_ORDER + ("feed_47",), on_error="continue")
    return store.table.read()


def trial_load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Try the parked spend-only feed on January 2024 without writing: rows it would insert or update."""
    root = new_run_dir(spark, "trial_load_sources")
    inputs = SpendInputs.from_folder(spark, folder)
    order = tuple(n for n in DEFAULT_ORDER if n != "feed_52")
    store, _ = run_refresh(spark, inputs, root, order=order)
    sources = spend_sources(inputs, f"{root}/trial", order=order, parked=("feed_52",))
    return trial_load(spend_target(), sources, store.table.read(), dt.datetime(2024, 1, 1),
                      dt.datetime(2024, 2, 1))


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The load-log rows one spend refresh appends: one per source and chunk with the rows loaded."""
    root = new_run_dir(spark, "load_audit_log")
    store, _ = run_refresh(spark, SpendInputs.from_folder(spark, folder), root)
    return store.log.read().select("event_target", "event_source", "chunk_start", "event_status",
                                   "rows_loaded", "event_time")


def publish_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a finished spend load in one switch, keeping the previous snapshot for rollback."""
    root = new_run_dir(spark, "publish_snapshot")
    inputs = SpendInputs.from_folder(spark, folder)
    snaps = SnapshotTable(spark, f"{root}/published", columns=SPEND_SCHEMA.fieldNames())
    store, _ = run_refresh(spark, inputs.loaded_before(dt.datetime(2024, 2, 15)), f"{root}/first", tag="load")
    snaps.publish(store.table.read())
    store2 = spend_store(spark, f"{root}/second")
    store2.table.append(snaps.read())
    store2.checkpoints.write(SPEND_TARGET, START_CHECKPOINT)
    refresh(spend_target(), spend_sources(inputs, f"{root}/second/load"), store2, REFRESH_NOW,
            f"{root}/second/load")
    snaps.publish(store2.table.read())
    return snaps.read()


def merge_upsert_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late-arriving provider 12 spend into an earlier load: matched keys replaced, new keys added."""
    from rollfold.operators.mutate import merge_upsert

    i = SpendInputs.from_folder(spark, folder)
    rule = [feeds.FEED_RULES[12]]
    cut = ntz(dt.datetime(2024, 2, 1))
    norm = lambda f: feeds.normalize_feeds(f, i.accounts, i.networks, i.rates, rule, dt.datetime(2023, 10, 1),
                                           dt.datetime(2024, 4, 1), with_provider=False)
    target = norm(i.feed.where(F.col("loaded_at") < cut))
    delta = norm(i.feed.where(F.col("loaded_at") >= cut))
    return merge_upsert(target, delta, SPEND_KEY, ["impressions", "clicks", "spend"], loose_text=True)


def detect_source_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Ready and check times of every spend source at 2024-02-15: the day before the latest day seen."""
    store = spend_store(spark, new_run_dir(spark, "detect_source_readiness"))
    found = spend_readiness(spark, SpendInputs.from_folder(spark, folder), dt.datetime(2024, 2, 15))
    store.readiness.write(found.withColumn("target_name", F.lit(SPEND_TARGET)))
    return store.readiness.read(SPEND_TARGET).select("source_name", "ready_time", "check_time")


def store_readiness(store, sources, now: dt.datetime) -> None:
    """Detect how far each source is complete and keep it in the target's state; the next checkpoint follows from it."""
    found = rd.detect_for_sources(store.table.spark, sources, now)
    store.readiness.write(found.withColumn("target_name", F.lit(SPEND_TARGET)))


def spend_readiness(spark: SparkSession, inputs: SpendInputs, now: dt.datetime) -> DataFrame:
    """Readiness of all spend sources (enabled and parked) at ``now``, from each source's own rule."""
    parked = tuple(n for n in ALL_SOURCES if n not in DEFAULT_ORDER)
    sources = spend_sources(inputs, new_run_dir(spark, "readiness"), parked=parked)
    by_name = {s.name: s for s in sources}
    return rd.detect_for_sources(spark, [by_name[n] for n in ALL_SOURCES], now)


def spend_parts_sql(feed: str = "spend_feed") -> list[str]:
    """DuckDB text of each source's rows with their priority, ``prio``."""
    parts = [f"SELECT 0 AS prio, * FROM ({NORMALIZE_MANUAL_SPEND_SQL})"]
    parts += [f"SELECT {k + 1} AS prio, * FROM ({feed_sql(p, feed)})" for k, p in enumerate(ENABLED_FEEDS)]
    parts += [f"SELECT {len(ENABLED_FEEDS) + 1} AS prio, * FROM ({NORMALIZE_AUCTION_FEED_SQL})"]
    return parts


def _spend_refresh_sql(feed: str = "spend_feed") -> str:
    return combined_sql(spend_parts_sql(feed))


def combined_sql(parts: list[str]) -> str:
    """DuckDB text of the target that sources with priorities give."""
    keys = ", ".join(SPEND_KEY)
    return f"""
WITH s AS ({" UNION ALL ".join(parts)})
SELECT data_date, product_line_id, bi_account_id, network_name_id, network_type_id, CAST(NULL AS BIGINT) AS contract_id,
       currency_code, conversion_rate, arg_max(impressions, prio) AS impressions, arg_max(clicks, prio) AS clicks,
       arg_max(spend, prio) AS spend
FROM s GROUP BY {keys}
"""


# DuckDB text of the whole spend target after a refresh over all rows.
SPEND_DAILY_REFRESH_SQL = _spend_refresh_sql()
REFRESH_BY_CHUNK_LOOP_SQL = SPEND_DAILY_REFRESH_SQL
REFRESH_CONTINUE_ON_ERROR_SQL = SPEND_DAILY_REFRESH_SQL
PUBLISH_SNAPSHOT_SQL = SPEND_DAILY_REFRESH_SQL


def _as_of_sql(loaded_before: str, keep_before: str) -> str:
    early = _spend_refresh_sql(f"(SELECT * FROM spend_feed WHERE loaded_at < TIMESTAMP '{loaded_before}')")
    return (f"SELECT * FROM ({early}) WHERE data_date < DATE '{keep_before}' UNION ALL "
            f"SELECT * FROM ({SPEND_DAILY_REFRESH_SQL}) WHERE data_date >= DATE '{keep_before}'")


# DuckDB text of the target after a restatement from 2024-02-01 over an earlier load.
SPEND_DAILY_RESTATE_SQL = _as_of_sql("2024-02-15", "2024-02-01")
# DuckDB text of the target after a backfill from 2023-12-01 over an earlier load.
SPEND_DAILY_BACKFILL_SQL = _as_of_sql("2023-12-15", "2023-12-01")


def _trial_sql() -> str:
    order = [p for p in ENABLED_FEEDS if p != 52]
    parts = [f"SELECT 0 AS prio, * FROM ({NORMALIZE_MANUAL_SPEND_SQL})"]
    parts += [f"SELECT {k + 1} AS prio, * FROM ({feed_sql(p)})" for k, p in enumerate(order)]
    parts += [f"SELECT {len(order) + 1} AS prio, * FROM ({NORMALIZE_AUCTION_FEED_SQL})"]
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in SPEND_KEY)
    return f"""
WITH t AS (SELECT DISTINCT {", ".join(SPEND_KEY)} FROM ({" UNION ALL ".join(parts)})),
s AS (SELECT * FROM ({feed_sql(52)}) WHERE data_date >= DATE '2024-01-01' AND data_date < DATE '2024-02-01')
SELECT CASE WHEN EXISTS (SELECT 1 FROM t WHERE {match}) THEN 'update' ELSE 'insert' END AS action, s.*
FROM s
"""


# DuckDB text of the rows a trial of the spend-only feed would load in January 2024.
TRIAL_LOAD_SOURCES_SQL = _trial_sql()


def _merge_sql() -> str:
    early = feed_sql(12, "(SELECT * FROM spend_feed WHERE loaded_at < TIMESTAMP '2024-02-01')")
    late = feed_sql(12, "(SELECT * FROM spend_feed WHERE loaded_at >= TIMESTAMP '2024-02-01')")
    key = lambda a, b, k: (f"NULLIF({a}.{k}, '') IS NOT DISTINCT FROM NULLIF({b}.{k}, '')" if k == "currency_code"
                           else f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}")
    match = " AND ".join(key("t", "d", k) for k in SPEND_KEY)
    return f"""
WITH t AS ({early}), d AS ({late})
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM d WHERE {match})
UNION ALL
SELECT t.data_date, t.product_line_id, t.bi_account_id, t.network_name_id, t.network_type_id, t.contract_id,
       t.currency_code, t.conversion_rate, d.impressions, d.clicks, d.spend FROM t JOIN d ON {match}
UNION ALL
SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM t WHERE {match})
"""


# DuckDB text of the earlier provider 12 load after the late rows are upserted.
MERGE_UPSERT_SPEND_SQL = _merge_sql()

# DuckDB text of the readiness of every spend source at 2024-02-15.
DETECT_SOURCE_READINESS_SQL = """
WITH seen AS (
  SELECT 'feed_' || provider_id AS source_name, MAX(CAST(data_ts AS DATE)) AS d FROM spend_feed
  WHERE loaded_at <= TIMESTAMP '2024-02-15' GROUP BY 1
  UNION ALL SELECT 'manual', MAX(CAST(data_ts AS DATE)) FROM manual_spend WHERE data_ts < TIMESTAMP '2024-02-15'
  UNION ALL SELECT 'auction', MAX(CAST(data_ts AS DATE)) FROM auction_events WHERE data_ts < TIMESTAMP '2024-02-15'),
names AS (SELECT unnest(['manual', 'feed_12', 'feed_13', 'feed_14', 'feed_16', 'feed_21', 'feed_23', 'feed_31',
                         'feed_34', 'feed_41', 'feed_44', 'feed_47', 'feed_52', 'auction']) AS source_name)
SELECT n.source_name, COALESCE(CAST(MAX(s.d) - 1 AS TIMESTAMP), TIMESTAMP '2023-09-30') AS ready_time,
       TIMESTAMP '2024-02-15' AS check_time
FROM names n LEFT JOIN seen s ON s.source_name = n.source_name GROUP BY n.source_name
"""
