"""How the priority of sources shapes the daily spend target: who supplied each figure, and what is left without a source."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.jobs.common import NEXT_MONTH, PERIOD_END, PERIOD_START, REFRESH_NOW
from rollfold.jobs.spend_loads import combined_sql, run_refresh, spend_parts_sql
from rollfold.plans.rollup import load_sources, refresh_chunk_by_chunk, retire_source, union_parts
from rollfold.plans.spend import (BILLED_SOURCE, DEFAULT_ORDER, ENABLED_FEEDS, MANUAL_SOURCE, SPEND_KEY, SPEND_TARGET, SpendInputs,
                                  spend_sources, spend_store, spend_target)
from rollfold.session import new_run_dir


def spend_by_source_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the spend target, with invoice lines as its last source, the source whose figures it holds."""
    sources = spend_sources(SpendInputs.with_billed(spark, folder), new_run_dir(spark, "spend_by_source_winner"),
                            (*DEFAULT_ORDER, BILLED_SOURCE))
    parts, _ = load_sources(spend_target(), sources, PERIOD_START, PERIOD_END)
    return winners(union_parts(parts))


def winners(rows: DataFrame) -> DataFrame:
    """The figures of the highest ``_priority`` per key, their ``_source``, and how many sources have the key."""
    figures = ["impressions", "clicks", "spend"]
    best = F.max_by(F.struct(F.col("_source").alias("source_name"), *figures), "_priority")
    return (rows.groupBy(*SPEND_KEY).agg(best.alias("best"), F.count("*").alias("sources"))
            .select(*SPEND_KEY, "best.source_name", "sources", *[f"best.{c}" for c in figures]))


def calendar_window_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Catch the spend target up month by month, stopping once on the way, and count what each source loaded and kept."""
    root = new_run_dir(spark, "calendar_window_refresh")
    store, inputs, loaded = spend_store(spark, root), SpendInputs.with_billed(spark, folder), []
    store.checkpoints.write(SPEND_TARGET, dt.datetime(2023, 11, 14))
    order = (*DEFAULT_ORDER, BILLED_SOURCE)
    for run, stop_after in (("first", 2), ("rest", None)):
        sources = [replace(s, window_end=NEXT_MONTH) for s in spend_sources(inputs, f"{root}/{run}", order)]
        loaded += refresh_chunk_by_chunk(spend_target(), sources, store, REFRESH_NOW, f"{root}/{run}", stop_after)
    return keys_by_source(spark, loaded, order)


def keys_by_source(spark: SparkSession, loaded: Sequence[tuple[dt.datetime, dt.datetime, DataFrame]], names: Sequence[str]) -> DataFrame:
    """Per loaded window and source: the keys that the source supplied, and those whose figures the target took from it."""
    every = spark.createDataFrame([(lo.date(), hi.date(), n) for lo, hi, _ in loaded for n in names],
                                  "window_start date, window_end date, source_name string")
    rows = reduce(DataFrame.unionByName, [staged.withColumn("window_start", F.lit(lo.date())) for lo, _, staged in loaded])
    best = F.max_by("_source", "_priority").alias("winner")
    keys = rows.groupBy("window_start", *SPEND_KEY).agg(best, F.collect_set("_source").alias("sources"))
    found = (keys.select("window_start", "winner", F.explode("sources").alias("source_name"))
             .groupBy("window_start", "source_name").agg(F.count("*").alias("keys_loaded"), F.count_if(F.col("winner") == F.col("source_name")).alias("keys_kept")))
    return every.join(found, ["window_start", "source_name"], "left").select(
        "window_start", "window_end", "source_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("keys_loaded", "keys_kept")])


def retire_spend_source(spark: SparkSession, folder: str) -> DataFrame:
    """The spend target after provider 12's feed was retired from it; invoice lines rank below every feed here."""
    root = new_run_dir(spark, "retire_spend_source")
    inputs = SpendInputs.with_billed(spark, folder)
    order = (MANUAL_SOURCE, BILLED_SOURCE, *DEFAULT_ORDER[1:])
    store, _ = run_refresh(spark, inputs, root, order=order)
    retire_source(spend_target(), spend_sources(inputs, f"{root}/retire", order), store, "feed_12", f"{root}/retire")
    return store.table.read()


# DuckDB text of the invoice lines as daily spend rows.
NORMALIZE_BILLED_SQL = """
WITH n AS (SELECT provider_id, MIN(network_name_id) AS network FROM provider_networks GROUP BY 1),
j AS (
  SELECT CAST(b.data_ts AS DATE) AS data_date, COALESCE(a.product_line_id, -1) AS product_line_id,
         COALESCE(a.bi_account_id, -1) AS bi_account_id, COALESCE(a.network_name_id, n.network) AS network_name_id,
         a.network_type_id, a.currency_code, COALESCE(impressions, 0) AS impressions, COALESCE(clicks, 0) AS clicks,
         CAST(COALESCE(billed_spend, 0) AS DECIMAL(38,6)) AS spend
  FROM billed_spend b JOIN ad_accounts a ON a.account_id = b.account_id AND a.provider_id = b.provider_id
  LEFT JOIN n ON n.provider_id = b.provider_id
  WHERE b.data_ts >= TIMESTAMP '2023-10-01' AND b.data_ts < TIMESTAMP '2024-04-01'
), r AS (SELECT CAST(data_ts AS DATE) AS rate_date, currency, rate FROM fx_rates)
SELECT data_date, product_line_id, bi_account_id, network_name_id, network_type_id, CAST(NULL AS BIGINT) AS contract_id,
       currency_code, COALESCE(r.rate, 1.0) AS conversion_rate, CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(spend) AS DOUBLE) AS spend
FROM j LEFT JOIN r ON r.rate_date = j.data_date AND r.currency = j.currency_code
GROUP BY ALL
"""

_NAMES = ["manual", *[f"feed_{p}" for p in ENABLED_FEEDS], "auction", "billed"]

# DuckDB text of the source behind each key's figures.
SPEND_BY_SOURCE_WINNER_SQL = f"""
WITH s AS ({" UNION ALL ".join([*spend_parts_sql(), f"SELECT {len(_NAMES) - 1} AS prio, * FROM ({NORMALIZE_BILLED_SQL})"])})
SELECT {", ".join(SPEND_KEY)}, [{", ".join(f"'{n}'" for n in _NAMES)}][MAX(prio) + 1] AS source_name, COUNT(*) AS sources,
       arg_max(impressions, prio) AS impressions, arg_max(clicks, prio) AS clicks, arg_max(spend, prio) AS spend
FROM s GROUP BY {", ".join(SPEND_KEY)}
"""

# DuckDB text of the target loaded from all sources but provider 12's feed.
RETIRE_SPEND_SOURCE_SQL = combined_sql(
    [p for k, p in enumerate(spend_parts_sql()) if _NAMES[k] != "feed_12"]
    + [f"SELECT 0.5 AS prio, * FROM ({NORMALIZE_BILLED_SQL})"])

# DuckDB text of the keys that each source supplied and kept per calendar window.
CALENDAR_WINDOW_REFRESH_SQL = f"""
WITH s AS ({" UNION ALL ".join([*spend_parts_sql(), f"SELECT {len(_NAMES) - 1} AS prio, * FROM ({NORMALIZE_BILLED_SQL})"])}),
w AS (SELECT *, MAX(prio) OVER (PARTITION BY {", ".join(SPEND_KEY)}) AS best,
             GREATEST(DATE '2023-11-15', CAST(DATE_TRUNC('month', data_date) AS DATE)) AS window_start
      FROM s WHERE data_date >= DATE '2023-11-15'),
windows AS (SELECT UNNEST([DATE '2023-11-15', DATE '2023-12-01', DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01']) AS window_start),
names AS (SELECT UNNEST(RANGE({len(_NAMES)})) AS prio)
SELECT windows.window_start, CAST(DATE_TRUNC('month', windows.window_start) + INTERVAL 1 MONTH AS DATE) AS window_end,
       [{", ".join(f"'{n}'" for n in _NAMES)}][names.prio + 1] AS source_name, COUNT(w.prio) AS keys_loaded,
       COUNT(*) FILTER (WHERE w.prio = w.best) AS keys_kept
FROM windows CROSS JOIN names LEFT JOIN w ON w.window_start = windows.window_start AND w.prio = names.prio
GROUP BY ALL
"""
