"""Changes to stored tables: appends, range deletes, guarded upserts, deletes, re-keying and conformance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.timegrid import ntz
from rollfold.operators.filters import conform, quarantine_split, update_where
from rollfold.operators.mutate import guarded_upsert, rekey_migrate, update_from
from rollfold.session import new_run_dir, read_table
from rollfold.sinks.table import DateTable, range_delete
from rollfold.sources.feeds import AUCTION_PROVIDER, MANUAL_PROVIDER, feed_account

APPEND_SCHEMA = T.StructType([
    T.StructField("data_date", T.DateType()), T.StructField("account_id", T.StringType()),
    T.StructField("network_name_id", T.LongType()), T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("spend", T.DoubleType())])


def append_load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-entered rows of January 2024 appended to an empty target as mapped: no grouping, no matching."""
    rows = read_table(spark, folder, "manual_spend").where(
        (F.col("data_ts") >= ntz(dt.date(2024, 1, 1))) & (F.col("data_ts") < ntz(dt.date(2024, 2, 1))))
    mapped = rows.select(F.to_date("data_ts").alias("data_date"), "account_id", "network_name_id", "impressions",
                         "clicks", F.col("native_spend").alias("spend"))
    table = DateTable(spark, f"{new_run_dir(spark, 'append_load_feeds')}/target", APPEND_SCHEMA)
    table.append(mapped)
    return table.read()


APPEND_LOAD_FEEDS_SQL = """
SELECT CAST(data_ts AS DATE) AS data_date, account_id, network_name_id, impressions, clicks, native_spend AS spend
FROM manual_spend WHERE data_ts >= TIMESTAMP '2024-01-01' AND data_ts < TIMESTAMP '2024-02-01'
"""

REVENUE_RAW_SCHEMA = T.StructType([
    T.StructField("data_ts", T.TimestampNTZType()), T.StructField("product_line_id", T.LongType()),
    T.StructField("network_name_id", T.LongType()), T.StructField("country_code", T.StringType()),
    T.StructField("device_type", T.StringType()), T.StructField("bidded_searches", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("gross_revenue", T.DoubleType())])


def range_delete_target(spark: SparkSession, folder: str) -> DataFrame:
    """Delete January 2024 from a stored copy of the revenue table, rewriting only the affected day partitions."""
    root = new_run_dir(spark, "range_delete_target")
    schema = T.StructType(list(REVENUE_RAW_SCHEMA) + [T.StructField("data_date", T.DateType())])
    table = DateTable(spark, f"{root}/revenue", schema)
    rev = read_table(spark, folder, "revenue_daily")
    table.append(rev.withColumn("data_date", F.to_date("data_ts")))
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    affected = table.read().where((F.col("data_date") >= F.lit(lo)) & (F.col("data_date") < F.lit(hi)))
    kept = range_delete(affected, "data_ts", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
    table.replace_range(kept, lo, hi, f"{root}/staging")
    return table.read().select(*REVENUE_RAW_SCHEMA.fieldNames())


RANGE_DELETE_TARGET_SQL = """
SELECT * FROM revenue_daily WHERE NOT COALESCE(data_ts >= TIMESTAMP '2024-01-01' AND data_ts < TIMESTAMP '2024-02-01', FALSE)
"""

ACCOUNT_COLUMNS = ["account_id", "provider_id", "product_line_id", "bi_account_id", "network_name_id",
                   "network_type_id", "currency_code"]
# Providers whose new feed accounts may be registered automatically.
AUTO_REGISTER_PROVIDERS = (12, 21)


def guarded_account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Register feed accounts missing from the mapping, only for allowed providers; existing rows stay."""
    accounts = read_table(spark, folder, "ad_accounts")
    changes = read_table(spark, folder, "spend_feed").where(F.col("account_id").isNotNull()) \
        .select("account_id", "provider_id").distinct()
    allowed = spark.createDataFrame([(p,) for p in AUTO_REGISTER_PROVIDERS], "provider_id bigint")
    return guarded_upsert(accounts, changes, ["account_id", "provider_id"], F.broadcast(allowed),
                          ["provider_id"]).select(*ACCOUNT_COLUMNS)


GUARDED_ACCOUNT_UPSERT_SQL = """
SELECT * FROM ad_accounts
UNION ALL
SELECT DISTINCT f.account_id, f.provider_id, NULL, NULL, NULL, NULL, NULL FROM spend_feed f
WHERE f.account_id IS NOT NULL AND f.provider_id IN (12, 21)
  AND NOT EXISTS (SELECT 1 FROM ad_accounts a WHERE a.account_id = f.account_id AND a.provider_id = f.provider_id)
"""


def delete_retired_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete account mappings that no feed, hand entry or auction used during the whole period."""
    feed = read_table(spark, folder, "spend_feed").select(feed_account().alias("account_id"), "provider_id")
    manual = read_table(spark, folder, "manual_spend").select(
        "account_id", F.lit(MANUAL_PROVIDER).cast("bigint").alias("provider_id"))
    auction = read_table(spark, folder, "auction_events").select(
        F.col("advertiser_id").alias("account_id"), F.lit(AUCTION_PROVIDER).cast("bigint").alias("provider_id"))
    used = feed.unionByName(manual).unionByName(auction).where(F.col("account_id").isNotNull()).distinct()
    accounts = read_table(spark, folder, "ad_accounts")
    return accounts.join(used, ["account_id", "provider_id"], "left_semi").select(*ACCOUNT_COLUMNS)


DELETE_RETIRED_ACCOUNTS_SQL = """
WITH used AS (
  SELECT CASE WHEN provider_id = 41 THEN COALESCE(json_extract_string(grain, '$.site'), 'Portal Unattributed')
         ELSE account_id END AS account_id, provider_id FROM spend_feed
  UNION SELECT account_id, 7 FROM manual_spend
  UNION SELECT advertiser_id, 60 FROM auction_events)
SELECT a.* FROM ad_accounts a WHERE EXISTS (SELECT 1 FROM used u WHERE u.account_id = a.account_id AND u.provider_id = a.provider_id)
"""


def rekey_to_bi_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-entered spend copied into a schema keyed by internal account id; unmapped rows drop out."""
    manual = read_table(spark, folder, "manual_spend")
    accounts = read_table(spark, folder, "ad_accounts").where(F.col("provider_id") == MANUAL_PROVIDER)
    return rekey_migrate(manual, accounts, ["account_id"], "bi_account_id", renames={"native_spend": "spend"},
                         defaults={"source_name": "manual"}).select(
        "data_ts", "bi_account_id", "network_name_id", "impressions", "clicks", "spend", "source_name")


REKEY_TO_BI_ACCOUNTS_SQL = """
SELECT m.data_ts, a.bi_account_id, m.network_name_id, m.impressions, m.clicks, m.native_spend AS spend, 'manual' AS source_name
FROM manual_spend m JOIN ad_accounts a ON a.account_id = m.account_id AND a.provider_id = 7
"""

CONFORM_SCHEMA = T.StructType(list(APPEND_SCHEMA) + [T.StructField("contract_id", T.LongType()),
                                                     T.StructField("currency_code", T.StringType())])


def conform_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-entered spend cast to the target schema; rows lacking required values go to quarantine with a reason."""
    valid, rejected = quarantine_split(read_table(spark, folder, "manual_spend"), ["data_ts", "account_id", "network_name_id"])
    valid = valid.select(F.to_date("data_ts").alias("data_date"), "account_id", "network_name_id", "impressions", "clicks",
                         F.col("native_spend").alias("spend"))
    rejected.write.parquet(f"{new_run_dir(spark, 'conform_and_quarantine')}/quarantine")
    return conform(valid, CONFORM_SCHEMA, required=("data_date", "account_id", "network_name_id"))


CONFORM_AND_QUARANTINE_SQL = """
SELECT CAST(data_ts AS DATE), account_id, network_name_id, impressions, clicks, native_spend, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM manual_spend WHERE data_ts IS NOT NULL AND account_id IS NOT NULL AND network_name_id IS NOT NULL
"""


def fill_account_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Missing account networks filled from the provider's default network (smallest when listed twice)."""
    accounts = read_table(spark, folder, "ad_accounts")
    defaults = read_table(spark, folder, "provider_networks").groupBy("provider_id").agg(
        F.min("network_name_id").alias("default_network"))
    return update_from(accounts, defaults, ["provider_id"],
                       {"network_name_id": F.coalesce(F.col("network_name_id"), F.col("default_network"))}) \
        .select(*ACCOUNT_COLUMNS)


FILL_ACCOUNT_NETWORKS_SQL = """
SELECT a.account_id, a.provider_id, a.product_line_id, a.bi_account_id,
       COALESCE(a.network_name_id, (SELECT MIN(network_name_id) FROM provider_networks p WHERE p.provider_id = a.provider_id)),
       a.network_type_id, a.currency_code
FROM ad_accounts a
"""


def normalize_account_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Account currencies in lower case or with spaces rewritten to the upper-case codes of the rate table."""
    accounts = read_table(spark, folder, "ad_accounts")
    clean = F.upper(F.trim(F.col("currency_code")))
    return update_where(accounts, {"currency_code": clean}, F.col("currency_code") != clean).select(*ACCOUNT_COLUMNS)


NORMALIZE_ACCOUNT_CURRENCY_SQL = """
SELECT account_id, provider_id, product_line_id, bi_account_id, network_name_id, network_type_id, upper(trim(currency_code))
FROM ad_accounts
"""
