"""Data-quality reports over the raw inputs: unreadable values, unmapped accounts, duplicates, gaps and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.timegrid import hours_between
from rollfold.operators.aggregate import load_profile
from rollfold.jobs.common import PERIOD_END, PERIOD_START
from rollfold.session import new_run_dir, read_table, stage
from rollfold.sources import feeds
from rollfold.sources.feeds import FEED_RULES


def clean_metric_rows(feed: DataFrame) -> DataFrame:
    """Every feed row cleaned by its provider's rule without failing: ``bad_key`` names an unreadable value.

    Provider 47 sends the same keys as provider 12 and its rule reads them alike.
    """
    return feeds.clean_feed_rows(feed, list(FEED_RULES.values()), strict=False)


def clean_feed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and day: rows, rows whose values cannot be read, and sums over the readable rows.

    Unreadable rows are written with the failing key to a quarantine table.
    """
    root = new_run_dir(spark, "clean_feed_metrics")
    bad = F.col("bad_key").isNotNull()
    raw = ["data_ts", "account_id", "metrics", "loaded_at"]
    # The JSON is parsed once; raw columns are stored only where a value cannot be read.
    rows = stage(clean_metric_rows(read_table(spark, folder, "spend_feed")).select(
        "provider_id", F.to_date("data_ts").alias("data_date"), "impressions", "clicks", "spend", "bad_key",
        *[F.when(bad, F.col(c)).alias(c) for c in raw]), f"{root}/cleaned")
    rows.where(bad).select("data_ts", "provider_id", "account_id", "metrics", "loaded_at", "bad_key").write.parquet(f"{root}/quarantine")
    good = F.col("bad_key").isNull()
    return rows.groupBy("provider_id", "data_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((~good).cast("long")).alias("bad_rows"),
        F.coalesce(F.sum(F.when(good, F.col("impressions"))), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum(F.when(good, F.col("clicks"))), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(good, F.col("spend"))), F.lit(0)).cast("double").alias("spend"))


def unmapped_feed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed accounts that match no account mapping of their provider, with row counts and first and last day."""
    feed = read_table(spark, folder, "spend_feed").select(
        "provider_id", feeds.feed_account().alias("account"), F.to_date("data_ts").alias("d"))
    per = feed.groupBy("provider_id", "account").agg(F.count(F.lit(1)).alias("rows"), F.min("d").alias("first_date"),
                                                      F.max("d").alias("last_date"))
    acc = read_table(spark, folder, "ad_accounts").select(F.col("account_id").alias("account"), "provider_id")
    return per.join(acc, ["account", "provider_id"], "left_anti").select(
        "provider_id", "account", "rows", "first_date", "last_date")


UNMAPPED_FEED_ACCOUNTS_SQL = """
WITH f AS (
  SELECT provider_id, CASE WHEN provider_id = 41 THEN COALESCE(json_extract_string(grain, '$.site'), 'Portal Unattributed')
         ELSE account_id END AS account, CAST(data_ts AS DATE) AS d FROM spend_feed)
SELECT provider_id, account, COUNT(*) AS rows, MIN(d) AS first_date, MAX(d) AS last_date FROM f
WHERE NOT EXISTS (SELECT 1 FROM ad_accounts a WHERE a.account_id = f.account AND a.provider_id = f.provider_id)
GROUP BY ALL
"""


def duplicate_account_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Account mappings listed more than once, with how many internal accounts and networks they name."""
    return (read_table(spark, folder, "ad_accounts").groupBy("account_id", "provider_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("bi_account_id").alias("bi_accounts"),
                 F.count_distinct("network_name_id").alias("networks"))
            .where(F.col("copies") > 1))


DUPLICATE_ACCOUNT_MAPPINGS_SQL = """
SELECT account_id, provider_id, COUNT(*) AS copies, COUNT(DISTINCT bi_account_id) AS bi_accounts,
       COUNT(DISTINCT network_name_id) AS networks
FROM ad_accounts GROUP BY ALL HAVING COUNT(*) > 1
"""


def period_days(lo: dt.date = PERIOD_START.date(), last: dt.date = PERIOD_END.date() - dt.timedelta(days=1)):
    """A generator column listing every day of ``[lo, last]`` as ``data_date``, one row each."""
    return F.explode(F.sequence(F.lit(lo), F.lit(last))).alias("data_date")


def missing_rate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a currency has no exchange rate, or more than one."""
    rates = read_table(spark, folder, "fx_rates")
    quotes = rates.groupBy("currency", F.to_date("data_ts").alias("data_date")).agg(F.count(F.lit(1)).alias("quotes"))
    grid = rates.select("currency").distinct().select("currency", period_days())
    return (grid.join(quotes, ["currency", "data_date"], "left")
            .select("currency", "data_date", F.coalesce(F.col("quotes"), F.lit(0)).alias("quotes"))
            .where(F.col("quotes") != 1))


MISSING_RATE_DAYS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS data_date FROM range(DATE '2023-10-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
c AS (SELECT DISTINCT currency FROM fx_rates),
q AS (SELECT currency, CAST(data_ts AS DATE) AS data_date, COUNT(*) AS quotes FROM fx_rates GROUP BY ALL)
SELECT c.currency, d.data_date, COALESCE(q.quotes, 0) AS quotes
FROM c CROSS JOIN d LEFT JOIN q ON q.currency = c.currency AND q.data_date = d.data_date
WHERE COALESCE(q.quotes, 0) <> 1
"""


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and day: rows, rows that arrived 2 or more days late, and the largest delay in hours."""
    feed = read_table(spark, folder, "spend_feed")
    late = F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(2), F.col("data_ts"))
    return feed.groupBy("provider_id", F.to_date("data_ts").alias("data_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(late.cast("long")).alias("late_rows"),
        F.max(hours_between(F.col("data_ts"), F.col("loaded_at"))).alias("max_delay_hours"))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT provider_id, CAST(data_ts AS DATE) AS data_date, COUNT(*) AS rows,
       SUM(CASE WHEN loaded_at >= data_ts + INTERVAL 2 DAY THEN 1 ELSE 0 END) AS late_rows,
       MAX(epoch_us(loaded_at) - epoch_us(data_ts)) / 3600000000.0 AS max_delay_hours
FROM spend_feed GROUP BY ALL
"""


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records delivered more than once for one provider, account and time, and how many versions differ."""
    feed = read_table(spark, folder, "spend_feed")
    grain = F.when(F.col("provider_id") == 41, F.col("grain"))
    # Texts are compared by two hashes, so that the shuffle carries 16 bytes a row instead of the whole text.
    version = F.when(F.col("metrics").isNotNull(), F.struct(F.xxhash64("metrics"), F.xxhash64(F.reverse("metrics"))))
    return (feed.groupBy("provider_id", "account_id", grain.alias("grain"), "data_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .where(F.col("copies") > 1))


REDELIVERED_RECORDS_SQL = """
SELECT provider_id, account_id, CASE WHEN provider_id = 41 THEN grain END AS grain, data_ts, COUNT(*) AS copies,
       COUNT(DISTINCT metrics) AS versions, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
FROM spend_feed GROUP BY ALL HAVING COUNT(*) > 1
"""


def provider_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the period on which a feed provider delivered nothing."""
    feed = read_table(spark, folder, "spend_feed")
    seen = feed.select("provider_id", F.to_date("data_ts").alias("data_date")).distinct()
    grid = feed.select("provider_id").distinct().select("provider_id", period_days())
    return grid.join(seen, ["provider_id", "data_date"], "left_anti")


PROVIDER_DAY_GAPS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS data_date FROM range(DATE '2023-10-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
p AS (SELECT DISTINCT provider_id FROM spend_feed),
s AS (SELECT DISTINCT provider_id, CAST(data_ts AS DATE) AS data_date FROM spend_feed)
SELECT p.provider_id, d.data_date FROM p CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.provider_id = p.provider_id AND s.data_date = d.data_date)
"""


def load_profile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 30 days of the raw feed: rows, distinct accounts and providers, and late rows."""
    feed = read_table(spark, folder, "spend_feed").withColumn("data_date", F.to_date("data_ts"))
    late = F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(2), F.col("data_ts"))
    return load_profile(feed, ["data_date"], [
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("provider_id").alias("providers"), F.sum(late.cast("long")).alias("late_rows")], newest=30)


LOAD_PROFILE_DAILY_SQL = """
SELECT CAST(data_ts AS DATE) AS data_date, COUNT(*) AS row_count, COUNT(DISTINCT account_id) AS accounts,
       COUNT(DISTINCT provider_id) AS providers,
       SUM(CASE WHEN loaded_at >= data_ts + INTERVAL 2 DAY THEN 1 ELSE 0 END) AS late_rows
FROM spend_feed GROUP BY ALL ORDER BY data_date DESC LIMIT 30
"""


def cleaned_feed_sql() -> str:
    """DuckDB text of every feed row with its cleaned figures and a ``bad`` flag, by each provider's rule."""
    def pick(attr):
        whens = " ".join(f"WHEN {r.provider_id} THEN json_extract_string(metrics, '$.\"{getattr(r, attr)}\"')"
                         for r in FEED_RULES.values() if getattr(r, attr))
        return f"CASE provider_id {whens} END"
    div = " ".join(f"WHEN {r.provider_id} THEN {r.spend_divisor}" for r in FEED_RULES.values())
    rnd = ", ".join(str(r.provider_id) for r in FEED_RULES.values() if r.round_spend)
    return f"""
WITH t AS (SELECT *, NULLIF({pick("impressions")}, '') AS it, NULLIF({pick("clicks")}, '') AS ct,
                  NULLIF(replace(trim({pick("spend")}, '$'), ',', ''), '') AS st,
                  CASE provider_id {div} END AS dv FROM spend_feed),
v AS (SELECT *, COALESCE(TRY_CAST(it AS DECIMAL(38,0)), CASE WHEN it IS NULL THEN 0 END) AS iv,
             COALESCE(TRY_CAST(ct AS DECIMAL(38,0)), CASE WHEN ct IS NULL THEN 0 END) AS cv,
             COALESCE(TRY_CAST(st AS DECIMAL(38,6)), CASE WHEN st IS NULL THEN 0 END) AS sv FROM t)
SELECT *, iv IS NULL OR cv IS NULL OR sv IS NULL AS bad,
       CASE WHEN provider_id IN ({rnd}) THEN CAST(ROUND(CAST(sv / dv AS DECIMAL(38,6)), 0) AS DECIMAL(38,6))
            ELSE CAST(sv / dv AS DECIMAL(38,6)) END AS spend
FROM v
"""


def _clean_metrics_sql() -> str:
    return f"""
WITH w AS ({cleaned_feed_sql()})
SELECT provider_id, CAST(data_ts AS DATE) AS data_date, COUNT(*) AS rows, SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS bad_rows,
       CAST(COALESCE(SUM(CASE WHEN NOT bad THEN iv END), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(CASE WHEN NOT bad THEN cv END), 0) AS BIGINT) AS clicks,
       CAST(COALESCE(SUM(CASE WHEN NOT bad THEN spend END), 0) AS DOUBLE) AS spend
FROM w GROUP BY ALL
"""


# DuckDB text of the per provider and day metric-cleaning counts.
CLEAN_FEED_METRICS_SQL = _clean_metrics_sql()
