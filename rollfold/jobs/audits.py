"""Audits of the daily spend target: what a restatement changed, and spend counted without an exchange rate."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.jobs.common import PERIOD_START, REFRESH_NOW
from rollfold.jobs.spend_loads import SPEND_DAILY_REFRESH_SQL, _as_of_sql, _spend_refresh_sql, run_refresh, spend_daily_refresh
from rollfold.plans.changes import day_fingerprints, restate_changed
from rollfold.plans.rollup import restate
from rollfold.plans.spend import SPEND_KEY, SpendInputs, spend_sources, spend_target
from rollfold.session import new_run_dir, read_table, stage
from rollfold.sources.feeds import in_window


def restate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how far the spend restated over the last 60 days differs from the earlier load, and how many keys changed."""
    root = new_run_dir(spark, "restate_drift")
    inputs = SpendInputs.from_folder(spark, folder)
    store, _ = run_refresh(spark, inputs.loaded_before(dt.datetime(2024, 2, 15)), root, tag="earlier")
    before = stage(store.table.read(), f"{root}/before")  # the restatement overwrites what it was read from
    restate(spend_target(), spend_sources(inputs, f"{root}/restate"), store, REFRESH_NOW, f"{root}/restate", 60)
    return drift(before, store.table.read())


def restate_late_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """What hand-entered spend, auctions and exchange rates that arrive after a load change in the spend target, per day.

    The load keeps fingerprints of its inputs; only days on which they differ afterwards are loaded again.
    """
    root = new_run_dir(spark, "restate_late_inputs")
    inputs = SpendInputs.from_folder(spark, folder)
    without = lambda t, lo, hi: t.where(~in_window(F.col("data_ts"), lo, hi))
    early = replace(inputs, manual=without(inputs.manual, dt.date(2023, 11, 1), dt.date(2023, 12, 1)),
                    auctions=without(inputs.auctions, dt.date(2024, 1, 10), dt.date(2024, 1, 13)),
                    rates=without(inputs.rates, dt.date(2024, 2, 5), dt.date(2024, 2, 12)))
    store, _ = run_refresh(spark, early, root, tag="earlier")
    prints = stage(day_fingerprints(early.tables()), f"{root}/prints")
    before = stage(store.table.read(), f"{root}/before")
    restate_changed(inputs, prints, store.table, PERIOD_START.date(), dt.date(2024, 6, 30), f"{root}/restate")
    return day_differences(before, store.table.read()).where("keys_added + keys_removed + keys_changed > 0").select(
        "data_date", "keys_added", "keys_removed", "keys_changed", F.col("spend_before").alias("spend_usd_before"),
        F.col("spend_after").alias("spend_usd_after"))


def drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """``day_differences`` with the drift in spend, rounded to cents."""
    return day_differences(before, after).select(
        "data_date", "spend_before", "spend_after",
        F.round((F.col("spend_after") - F.col("spend_before")).cast("decimal(38,12)"), 2).cast("double").alias("drift"),
        "keys_added", "keys_changed")


def day_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Spend in US dollars per day in two versions of the target; keys found in one of them only, and keys that differ."""
    figures = ["impressions", "clicks", "spend"]
    side = lambda t, s: t.select(*SPEND_KEY, *[F.col(c).alias(f"{c}_{s}") for c in figures],
                                 (F.col("spend") / F.col("conversion_rate")).alias(f"usd_{s}"), F.lit(True).alias(f"in_{s}"))
    b, a = side(before, "before"), side(after, "after")
    both = b.join(a, reduce(lambda x, y: x & y, [b[k].eqNullSafe(a[k]) for k in SPEND_KEY]), "full").select(
        F.coalesce(b["data_date"], a["data_date"]).alias("data_date"), *[c for c in b.columns + a.columns if c not in SPEND_KEY])
    differs = (~F.col("impressions_before").eqNullSafe(F.col("impressions_after"))
               | ~F.col("clicks_before").eqNullSafe(F.col("clicks_after"))
               | (F.abs(F.col("spend_before") - F.col("spend_after")) > 0.000001))
    count = lambda c: F.count(F.when(c, 1))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (both.groupBy("data_date").agg(
        total("usd_before").alias("spend_before"), total("usd_after").alias("spend_after"),
        count(F.col("in_before").isNull()).alias("keys_added"), count(F.col("in_after").isNull()).alias("keys_removed"),
        count(F.col("in_before") & F.col("in_after") & differs).alias("keys_changed")))


def _drift_sql() -> str:
    early = _spend_refresh_sql("(SELECT * FROM spend_feed WHERE loaded_at < TIMESTAMP '2024-02-15')")
    match = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in SPEND_KEY)
    return f"""
WITH b AS ({early}), a AS ({_as_of_sql("2024-02-15", "2024-02-01")}),
j AS (SELECT COALESCE(b.data_date, a.data_date) AS d, b.spend / b.conversion_rate AS x, a.spend / a.conversion_rate AS y,
             b.data_date IS NULL AS added,
             b.data_date IS NOT NULL AND a.data_date IS NOT NULL AND (a.impressions <> b.impressions OR a.clicks <> b.clicks
             OR abs(a.spend - b.spend) > 0.000001) AS changed
      FROM b FULL JOIN a ON {match})
SELECT d AS data_date, COALESCE(SUM(x), 0) AS spend_before, COALESCE(SUM(y), 0) AS spend_after,
       ROUND(COALESCE(SUM(y), 0) - COALESCE(SUM(x), 0), 2) AS drift,
       COUNT(*) FILTER (added) AS keys_added, COUNT(*) FILTER (changed) AS keys_changed
FROM j GROUP BY d
"""


# DuckDB text of the drift between an earlier load and its restatement.
RESTATE_DRIFT_SQL = _drift_sql()


def unconverted_spend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, the spend that counts at a rate of 1 only because its day has no exchange rate."""
    return unconverted(spend_daily_refresh(spark, folder), read_table(spark, folder, "fx_rates"))


def unconverted(target: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows, spend and days without a rate per currency of the target; US dollars need none."""
    quoted = rates.select(F.col("currency").alias("currency_code"), F.to_date("data_ts").alias("data_date"),
                          F.lit(True).alias("quoted")).distinct()
    ever = rates.select(F.col("currency").alias("currency_code"), F.lit(True).alias("ever")).distinct()
    dollars = F.coalesce(F.upper(F.trim("currency_code")) == "USD", F.lit(False))
    missing = F.col("quoted").isNull() & ~dollars
    return (target.join(quoted, ["currency_code", "data_date"], "left").groupBy("currency_code").agg(
        F.count("*").alias("target_rows"), F.sum("spend").alias("spend"), F.count(F.when(missing, 1)).alias("unconverted_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("spend"))), F.lit(0.0)).alias("unconverted_spend"),
        F.countDistinct(F.when(missing, F.col("data_date"))).alias("unconverted_days"))
        .join(ever, "currency_code", "left")
        .select("currency_code", F.when(F.col("currency_code").isNotNull(), F.coalesce("ever", F.lit(False))).alias("has_rates"),
                "target_rows", "spend", "unconverted_rows", "unconverted_spend", "unconverted_days"))


# DuckDB text of the spend without an exchange rate.
UNCONVERTED_SPEND_AUDIT_SQL = f"""
WITH t AS (SELECT *, (currency_code IS NULL OR upper(trim(currency_code)) <> 'USD') AND NOT EXISTS (
             SELECT 1 FROM fx_rates r WHERE r.currency = s.currency_code AND CAST(r.data_ts AS DATE) = s.data_date) AS missing
           FROM ({SPEND_DAILY_REFRESH_SQL}) s)
SELECT currency_code, CASE WHEN currency_code IS NOT NULL THEN currency_code IN (SELECT currency FROM fx_rates) END AS has_rates,
       COUNT(*) AS target_rows, SUM(spend) AS spend, COUNT(*) FILTER (missing) AS unconverted_rows,
       COALESCE(SUM(spend) FILTER (missing), 0) AS unconverted_spend,
       COUNT(DISTINCT data_date) FILTER (missing) AS unconverted_days
FROM t GROUP BY currency_code
"""


def _late_inputs_sql() -> str:
    early = SPEND_DAILY_REFRESH_SQL
    for table, lo, hi in (("manual_spend", "2023-11-01", "2023-12-01"), ("auction_events", "2024-01-10", "2024-01-13"),
                          ("fx_rates", "2024-02-05", "2024-02-12")):
        early = early.replace(f"FROM {table}", f"FROM (FROM {table} WHERE NOT (data_ts >= TIMESTAMP '{lo}' AND data_ts < TIMESTAMP '{hi}'))")
    match = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in SPEND_KEY)
    return f"""
WITH b AS ({early}), a AS ({SPEND_DAILY_REFRESH_SQL}),
j AS (SELECT COALESCE(b.data_date, a.data_date) AS data_date, b.spend / b.conversion_rate AS x, a.spend / a.conversion_rate AS y,
             b.data_date IS NULL AS added, a.data_date IS NULL AS removed,
             b.data_date IS NOT NULL AND a.data_date IS NOT NULL AND (a.impressions <> b.impressions OR a.clicks <> b.clicks
             OR abs(a.spend - b.spend) > 0.000001) AS changed
      FROM b FULL JOIN a ON {match})
SELECT data_date, COUNT(*) FILTER (added), COUNT(*) FILTER (removed), COUNT(*) FILTER (changed), COALESCE(SUM(x), 0), COALESCE(SUM(y), 0)
FROM j GROUP BY data_date HAVING bool_or(added OR removed OR changed)
"""


# DuckDB text of what late inputs change per day.
RESTATE_LATE_INPUTS_SQL = _late_inputs_sql()
