"""Reports over advertising accounts: how many are active, and whether their mappings are in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.jobs.common import PERIOD_END, PERIOD_START
from rollfold.operators.joins import membership
from rollfold.plans.distinct import DistinctDays
from rollfold.session import new_run_dir, read_table
from rollfold.sources.feeds import feed_account, in_window


def active_accounts_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and day: accounts active on the day, in its week and its 30 days, and those that joined or lapsed."""
    root = new_run_dir(spark, "active_accounts_trailing")
    feed = read_table(spark, folder, "spend_feed")
    seen = DistinctDays(spark, root, T.StructField("provider_id", T.LongType()), T.StructField("account", T.StringType()))
    inside = in_window(F.col("data_ts"), PERIOD_START, PERIOD_END)
    seen.load(feed.where(inside).select("provider_id", F.to_date("data_ts").alias("data_date"), feed_account().alias("account")), f"{root}/load")
    first, last = PERIOD_START.date(), (PERIOD_END - dt.timedelta(days=1)).date()
    counts = seen.trailing(first, last, {"active_1d": 1, "active_7d": 7, "active_30d": 30, "active_31d": 31})
    # The 31 days that end with a day are its own 30 days and those of the day before.
    days = feed.select("provider_id").distinct().withColumn("data_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    before = counts.select("provider_id", F.date_add("data_date", 1).alias("data_date"), F.col("active_30d").alias("before"))
    found = days.join(counts, ["provider_id", "data_date"], "left").join(before, ["provider_id", "data_date"], "left").na.fill(0)
    return found.select("provider_id", "data_date", "active_1d", "active_7d", "active_30d",
                        (F.col("active_31d") - F.col("before")).alias("joined"), (F.col("active_31d") - F.col("active_30d")).alias("lapsed"))


ACTIVE_ACCOUNTS_TRAILING_SQL = """
WITH s AS (SELECT DISTINCT provider_id AS p, CAST(data_ts AS DATE) AS d,
                  CASE WHEN provider_id = 41 THEN COALESCE(json_extract_string(grain, '$.site'), 'Portal Unattributed') ELSE account_id END AS a
           FROM spend_feed WHERE data_ts >= TIMESTAMP '2023-10-01' AND data_ts < TIMESTAMP '2024-04-01'),
days AS (SELECT p, CAST(d AS DATE) AS d FROM (SELECT DISTINCT provider_id AS p FROM spend_feed),
         UNNEST(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS t(d)),
near AS (SELECT days.p, days.d, s.a, MIN(days.d - s.d) AS newest, MAX(days.d - s.d) AS oldest
         FROM days JOIN s ON s.p = days.p AND s.a IS NOT NULL AND days.d - s.d BETWEEN 0 AND 30 GROUP BY ALL)
SELECT days.p, days.d, COUNT(a) FILTER (newest = 0), COUNT(a) FILTER (newest < 7), COUNT(a) FILTER (newest < 30),
       COUNT(a) FILTER (oldest = 0), COUNT(a) FILTER (newest = 30)
FROM days LEFT JOIN near USING (p, d) GROUP BY ALL
"""


def account_mapping_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per account mapping: whether feeds deliver it, invoices bill it, its currency has rates and its partner earns revenue."""
    t = lambda name: read_table(spark, folder, name)
    found = membership(t("ad_accounts"), ["provider_id", "account_id"], t("spend_feed").select("provider_id", feed_account()), "delivered")
    found = membership(found, ["provider_id", "account_id"], t("billed_spend").select("provider_id", "account_id"), "billed")
    found = membership(found, ["currency_code"], t("fx_rates").select("currency").dropna(), "has_rates")
    found = membership(found, ["product_line_id", "network_name_id"], t("revenue_daily").select("product_line_id", "network_name_id"),
                       "earns_revenue")
    sure = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return found.select("account_id", "provider_id", "bi_account_id", sure("delivered"), sure("billed"),
                        F.when(F.col("currency_code").isNotNull(), F.col("has_rates")).alias("has_rates"), "earns_revenue")


ACCOUNT_MAPPING_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT provider_id AS p,
                  CASE WHEN provider_id = 41 THEN COALESCE(json_extract_string(grain, '$.site'), 'Portal Unattributed') ELSE account_id END AS a
           FROM spend_feed),
r AS (SELECT DISTINCT product_line_id AS l, network_name_id AS n FROM revenue_daily)
SELECT account_id, provider_id, bi_account_id, EXISTS (FROM s WHERE p = provider_id AND a = account_id),
       EXISTS (FROM billed_spend b WHERE b.provider_id = ad_accounts.provider_id AND b.account_id = ad_accounts.account_id),
       CASE WHEN currency_code IS NOT NULL THEN EXISTS (FROM fx_rates WHERE currency = currency_code) END,
       CASE WHEN EXISTS (FROM r WHERE l = product_line_id AND n = network_name_id) THEN true
            WHEN EXISTS (FROM r WHERE COALESCE(l = product_line_id, true) AND COALESCE(n = network_name_id, true)) THEN NULL ELSE false END
FROM ad_accounts
"""
