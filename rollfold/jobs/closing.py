"""Closing a period: invoices replace estimated spend, profit is worked out per month, and the books are published together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.timegrid import ntz
from rollfold.jobs import finance
from rollfold.jobs.common import PERIOD_END, PERIOD_START
from rollfold.jobs.priorities import NORMALIZE_BILLED_SQL
from rollfold.jobs.shares import settle
from rollfold.jobs.spend_feeds import feed_sql
from rollfold.jobs.spend_loads import SPEND_DAILY_REFRESH_SQL
from rollfold.operators.mutate import delete_using
from rollfold.plans.changes import fingerprint
from rollfold.plans.spend import ENABLED_FEEDS, SPEND_SCHEMA, SpendInputs, spend_sources, spend_target
from rollfold.session import new_run_dir, read_table, stage
from rollfold.sinks.release import ReleaseStore
from rollfold.sinks.table import DateTable
from rollfold.sources import feeds

LEDGER_SCHEMA = T.StructType([
    T.StructField("month_start", T.DateType()), T.StructField("provider_id", T.LongType()),
    *[f for f in SPEND_SCHEMA if f.name != "contract_id"], T.StructField("origin", T.StringType())])


def apply_invoices(ledger: DateTable, invoices: DataFrame, settles: Sequence[str], run_dir: str) -> set[dt.date]:
    """Replace the ledger rows that match an invoice on ``settles`` by the invoice rows; returns the months that changed.

    ``settles`` includes the ledger's partition column. Both have the ledger's columns. Only months whose rows change are
    written, so the same invoices applied again write nothing.
    """
    month = ledger.partition
    invoices = stage(invoices, f"{run_dir}/invoices")
    months = sorted(r[0] for r in invoices.select(month).distinct().collect())  # as many as the calendar has
    before = ledger.read().where(F.col(month).isin(*months))
    after = stage(delete_using(before, invoices, settles).select(*invoices.columns).unionByName(invoices), f"{run_dir}/settled")
    prints = lambda t: dict(t.select(*invoices.columns).groupBy(month).agg(fingerprint(invoices)).collect())
    old, new = prints(before), prints(after)
    changed = {m for m in months if old.get(m) != new.get(m)}
    if changed:
        ledger.replace_days(after, changed, None)
    return changed


def invoice_true_up(spark: SparkSession, folder: str) -> DataFrame:
    """The spend ledger of all feeds after months were closed on invoices: an invoiced account's estimates are gone."""
    root = new_run_dir(spark, "invoice_true_up")
    i = SpendInputs.with_billed(spark, folder)
    rates = i.rates.select(F.to_date("data_ts").alias("data_ts"), "currency", "rate").distinct()  # a rate quoted twice is one
    month = F.trunc("data_date", "month").alias("month_start")
    shape = lambda t, origin: t.select(month, *[c for c in LEDGER_SCHEMA.fieldNames() if c not in ("month_start", "origin")],
                                       F.lit(origin).alias("origin"))
    rules = [feeds.FEED_RULES[p] for p in ENABLED_FEEDS]
    ledger = DateTable(spark, f"{root}/ledger", LEDGER_SCHEMA, partition="month_start")
    ledger.append(shape(feeds.normalize_feeds(i.feed, i.accounts, i.networks, rates, rules, PERIOD_START, PERIOD_END), "feed"))
    billed = i.billed.where(F.col("provider_id").isin(*ENABLED_FEEDS))
    billed = feeds.normalize_billed(billed, i.accounts, i.networks, rates, PERIOD_START, PERIOD_END, with_provider=True)
    apply_invoices(ledger, shape(billed, "invoice"), ["provider_id", "bi_account_id", "month_start"], f"{root}/true-up")
    names = [c for c in LEDGER_SCHEMA.fieldNames() if c not in ("month_start", "origin", "impressions", "clicks", "spend")]
    return ledger.read().select(*names, "origin", "impressions", "clicks", "spend")


def _true_up_sql() -> str:
    rates = "(SELECT DISTINCT CAST(data_ts AS DATE) AS data_ts, currency, rate FROM fx_rates) AS fx_rates"
    one = lambda sql: sql.replace("FROM fx_rates", f"FROM {rates}")
    ledger = " UNION ALL ".join(f"SELECT {p} AS provider_id, * FROM ({one(feed_sql(p))})" for p in ENABLED_FEEDS)
    bill = " UNION ALL ".join(f"SELECT {p} AS provider_id, * FROM ({one(NORMALIZE_BILLED_SQL).replace('FROM billed_spend b', f'FROM (FROM billed_spend WHERE provider_id = {p}) b')})"
                              for p in ENABLED_FEEDS)
    columns = ", ".join(c for c in LEDGER_SCHEMA.fieldNames() if c not in ("month_start", "origin", "impressions", "clicks", "spend"))
    return f"""
WITH f AS ({ledger}), b AS ({bill})
SELECT {columns}, 'feed' AS origin, impressions, clicks, spend FROM f
WHERE (provider_id, bi_account_id, date_trunc('month', data_date)) NOT IN (SELECT provider_id, bi_account_id, date_trunc('month', data_date) FROM b)
UNION ALL SELECT {columns}, 'invoice', impressions, clicks, spend FROM b
"""


# DuckDB text of the ledger after the true-up.
INVOICE_TRUE_UP_SQL = _true_up_sql()


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``days`` (data_date, currency; one row each) with the latest rate known on that day, null before the first.

    Of a currency's rates up to the end of the day the latest counts, of equally late ones the larger. There are at most as
    many rows as days and currencies, so a busy currency is no larger than others.
    """
    quoted = rates.groupBy(F.to_date("data_ts").alias("data_date"), "currency").agg(F.max_by("rate", F.struct("data_ts", "rate")).alias("rate"))
    both = days.join(quoted, ["data_date", "currency"], "full").withColumn("asked", F.lit(True))
    known = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency").orderBy("data_date"))
    return days.join(both.select("data_date", "currency", known.alias("rate")), ["data_date", "currency"])


def monthly_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per month and product line in US dollars: revenue less partner payouts, ad spend and commissions."""
    key = ["month_start", "product_line_id"]
    month = lambda c: F.trunc(c, "month").alias("month_start")
    partner = settle(read_table(spark, folder, "revenue_daily"), read_table(spark, folder, "share_rules"))
    partner = partner.groupBy(*key).agg(F.sum("revenue").alias("revenue"), F.sum("payout").alias("partner_payout"))
    commission = read_table(spark, folder, "commissions").groupBy(month("data_ts"), "product_line_id").agg(
        F.sum("commission_amount").alias("commission"))
    # A day with two quotes has each row once per quote; its spend counts once.
    spend = stage(finance.spend_target_rows(spark, folder).drop("conversion_rate").distinct()
                  .withColumn("currency", F.upper(F.trim("currency_code"))), f"{new_run_dir(spark, 'monthly_profit_and_loss')}/spend")
    rates = latest_rates(spend.select("data_date", "currency").dropna().distinct(), read_table(spark, folder, "fx_rates"))
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("rate"))
    spend = spend.join(rates, ["data_date", "currency"], "left").withColumn("rate", rate).groupBy(month("data_date"), "product_line_id").agg(
        F.sum(F.col("spend") / F.col("rate")).alias("spend_usd"), F.count_if(F.col("rate").isNull()).alias("unconverted_rows"))
    every = reduce(lambda a, b: a.join(b, key, "full"), [partner, commission, spend]).na.fill(0)
    return every.select(*key, "revenue", "partner_payout", "spend_usd", "commission",
                        (F.col("revenue") - F.col("partner_payout") - F.col("spend_usd") - F.col("commission")).alias("profit"), "unconverted_rows")


_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

# DuckDB text of what the rules and rates leave of each month's revenue; payouts come from the settlement, which SQL cannot read.
MONTHLY_SPEND_SQL = f"""
WITH s AS (SELECT DISTINCT * EXCLUDE (conversion_rate), upper(trim(currency_code)) AS c FROM ({SPEND_DAILY_REFRESH_SQL})),
r AS (SELECT s.*, CASE WHEN c = 'USD' THEN 1.0 ELSE (SELECT arg_max(rate, (data_ts, rate)) FROM fx_rates f
             WHERE f.currency = s.c AND CAST(f.data_ts AS DATE) <= s.data_date) END AS rate FROM s)
SELECT {_MONTH.format("data_date")} AS month_start, product_line_id, COALESCE(SUM(spend / rate), 0), COUNT(*) FILTER (rate IS NULL)
FROM r GROUP BY ALL
"""


def write_books(release, inputs: SpendInputs, revenue: DataFrame, commissions: DataFrame, run_dir: str) -> None:
    """Write the spend, revenue and commission targets of the whole period into a release."""
    release.write("spend", finance.pending_rows(spend_target(), spend_sources(inputs, run_dir)))
    for name, target, rows in (("revenue", finance.revenue_target(), revenue), ("commission", finance.commission_target(), commissions)):
        release.write(name, finance.pending_rows(target, [finance._daily_source(name, rows)]))


def publish_finance_release(spark: SparkSession, folder: str) -> DataFrame:
    """Two releases of spend, revenue and commissions read back per day; a third one failed midway and is not to be seen."""
    root = new_run_dir(spark, "publish_finance_release")
    store, inputs = ReleaseStore(spark, f"{root}/releases"), SpendInputs.from_folder(spark, folder)
    revenue, commissions = (read_table(spark, folder, t) for t in ("revenue_daily", "commissions"))
    early = lambda t: t.where(F.col("data_ts") < ntz(dt.datetime(2024, 3, 1)))
    first = replace(inputs, feed=early(inputs.feed), manual=early(inputs.manual), auctions=early(inputs.auctions))
    for tables in ((first, early(revenue), early(commissions)), (inputs, revenue, commissions)):
        release = store.begin()
        write_books(release, *tables, f"{root}/run")
        release.publish()
    try:
        write_books(store.begin(), inputs, revenue, commissions.drop("commission_amount"), f"{root}/run")
    except ValueError:
        pass  # without commissions the release is never published
    return release_report(store)


def release_report(store: ReleaseStore) -> DataFrame:
    """Revenue, spend in US dollars and commissions per day of every published release, and whether readers see it."""
    amounts = {"revenue": F.sum("gross_revenue"), "spend": F.sum(F.col("spend") / F.col("conversion_rate")), "commission": F.sum("commission_amount")}
    current, _ = store.current()
    found = []
    for number in range(1, current + 1):
        days = [t.groupBy("data_date").agg(amounts[name].alias("spend_usd" if name == "spend" else name)) for name, t in store.read(number).items()]
        found.append(reduce(lambda a, b: a.join(b, "data_date", "full"), days).select(
            F.lit(number).cast("long").alias("release_id"), "data_date", F.lit(number == current).alias("is_current"), "revenue", "spend_usd", "commission"))
    return reduce(DataFrame.unionByName, found)


def _release_sql() -> str:
    parts = []
    for number, current, cut in ((1, "false", " WHERE data_ts < TIMESTAMP '2024-03-01'"), (2, "true", "")):
        spend = SPEND_DAILY_REFRESH_SQL
        for t in ("spend_feed", "manual_spend", "auction_events"):
            spend = spend.replace(f"FROM {t}", f"FROM (FROM {t}{cut})")
        daily = lambda table, amount: f"SELECT CAST(data_ts AS DATE) AS data_date, SUM({amount}) AS x FROM {table}{cut} GROUP BY ALL"
        parts.append(f"SELECT {number} AS release_id, data_date, {current} AS is_current, r.x, s.x, c.x FROM ({daily('revenue_daily', 'gross_revenue')}) r "
                     f"FULL JOIN (SELECT data_date, SUM(spend / conversion_rate) AS x FROM ({spend}) GROUP BY ALL) s USING (data_date) "
                     f"FULL JOIN ({daily('commissions', 'commission_amount')}) c USING (data_date)")
    return " UNION ALL ".join(parts)


# DuckDB text of both releases, each worked out from the rows it was loaded from.
PUBLISH_FINANCE_RELEASE_SQL = _release_sql()
