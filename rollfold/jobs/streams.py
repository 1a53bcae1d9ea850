"""Streaming jobs: each reads its table as a stream, runs to the end of what is available and returns the output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.timegrid import bucket_floor
from rollfold.plans.spend import SPEND_SCHEMA, SpendInputs
from rollfold.session import read_if_written, new_run_dir, read_table
from rollfold.sinks.table import DateTable
from rollfold.sources.feeds import MICRO
from rollfold.streaming.quarantine import quarantine_batches
from rollfold.streaming.restate import restate_batches
from rollfold.streaming.rollup import run_to_end, stream_rollup


def cost_micros():
    return F.sum(F.col("win_cost_micros_usd").cast("decimal(38,0)")).alias("cost_micros")


def stream_path(path: str) -> str:
    """A path a file stream can watch: a table stored as one file is named by a glob matching only it."""
    if os.path.isfile(path):
        parent, base = os.path.split(path)
        return f"{parent}/[{base[0]}]{base[1:]}"
    return path


def read_stream(spark: SparkSession, folder: str, name: str, max_bytes: int | None = None) -> DataFrame:
    """A stored table read as a stream, in stored order, up to ``max_bytes`` of files per micro-batch, or all there are.

    Each batch may bring late rows for any earlier day, which is then worked out anew from all rows so far. A backlog
    taken as one batch does that once, so its cost grows with its rows and not with their square.
    """
    schema = read_table(spark, folder, name).schema
    stream = spark.readStream.schema(schema)
    return (stream if max_bytes is None else stream.option("maxBytesPerTrigger", max_bytes)) \
        .parquet(stream_path(f"{folder.rstrip('/')}/{name}.parquet"))


AUCTION_DAILY_SCHEMA = T.StructType([
    T.StructField("data_date", T.DateType()), T.StructField("advertiser_id", T.StringType()),
    T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType())])


def auction_daily_stream(stream: DataFrame, root: str) -> DateTable:
    """Run the continuous daily rollup of won auctions per advertiser into a table below ``root``."""
    out = DateTable(stream.sparkSession, f"{root}/auction_daily", AUCTION_DAILY_SCHEMA)
    q = stream_rollup(
        stream, [F.to_date("data_ts").alias("data_date"), F.col("advertiser_id")],
        [F.count(F.lit(1)).alias("impressions"), F.sum("clicks").alias("clicks"), cost_micros()], out,
        f"{root}/checkpoint", f"{root}/partials",
        finish=lambda b: b.withColumn("spend", (F.col("cost_micros") / F.lit(MICRO)).cast("double")))
    run_to_end(q)
    return out


def stream_auction_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Won auctions read as a stream and rolled up per day and advertiser, late rows included."""
    root = new_run_dir(spark, "stream_auction_rollup")
    return auction_daily_stream(read_stream(spark, folder, "auction_events"), root).read()


STREAM_AUCTION_ROLLUP_SQL = """
SELECT CAST(data_ts AS DATE) AS data_date, advertiser_id, COUNT(*) AS impressions, SUM(clicks) AS clicks,
       CAST(SUM(win_cost_micros_usd::DECIMAL(38,0)) / 1000000 AS DOUBLE) AS spend
FROM auction_events GROUP BY ALL
"""

FIVE_MINUTE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("auctions", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("cost_usd", T.DoubleType()), T.StructField("window_date", T.DateType())])


def five_minute_stream(stream: DataFrame, root: str) -> DateTable:
    """Run continuous 5-minute tumbling totals of won auctions into a table below ``root``."""
    out = DateTable(stream.sparkSession, f"{root}/five_minute", FIVE_MINUTE_SCHEMA, partition="window_date")
    q = stream_rollup(
        stream, [bucket_floor(F.col("data_ts"), 5).alias("window_start"), F.to_date("data_ts").alias("window_date")],
        [F.count(F.lit(1)).alias("auctions"), F.sum("clicks").alias("clicks"), cost_micros()], out,
        f"{root}/checkpoint", f"{root}/partials",
        finish=lambda b: b.select("window_start", F.timestamp_add("MINUTE", F.lit(5), F.col("window_start"))
                                  .alias("window_end"), "auctions", "clicks",
                                  (F.col("cost_micros") / F.lit(MICRO)).cast("double").alias("cost_usd"),
                                  "window_date"))
    run_to_end(q)
    return out


def stream_auction_five_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Won auctions read as a stream into 5-minute tumbling windows, late rows still counted."""
    root = new_run_dir(spark, "stream_auction_five_minute")
    out = five_minute_stream(read_stream(spark, folder, "auction_events"), root)
    return out.read().drop("window_date")


def stream_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed screened as it streams in; returns every quarantined row with its reason."""
    root = new_run_dir(spark, "stream_feed_quarantine")
    # Each batch stands alone and is kept at hand while its two outputs are written, so its size is bounded.
    stream = read_stream(spark, folder, "spend_feed", max_bytes=1 << 30)
    accounts = read_table(spark, folder, "ad_accounts")
    q = (stream.writeStream.foreachBatch(quarantine_batches(accounts, f"{root}/quarantine", f"{root}/loading"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return quarantined(spark, f"{root}/quarantine", stream.schema)


def quarantined(spark: SparkSession, path: str, feed: T.StructType) -> DataFrame:
    """The quarantine table at ``path``: feed rows and the reason; empty when nothing was written."""
    schema = T.StructType([*feed, T.StructField("reason", T.StringType())])
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.fieldNames())


def stream_spend_restate(spark: SparkSession, folder: str) -> DataFrame:
    """The daily spend target kept exact as feed rows stream in: each batch restates the days it touches."""
    root = new_run_dir(spark, "stream_spend_restate")
    inputs = SpendInputs.from_folder(spark, folder)
    table = DateTable(spark, f"{root}/spend_daily", SPEND_SCHEMA)
    stream = read_stream(spark, folder, "spend_feed")
    q = (stream.writeStream.foreachBatch(restate_batches(inputs, f"{root}/landing", table, f"{root}/work"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return table.read()


STREAM_AUCTION_FIVE_MINUTE_SQL = """
WITH m AS (SELECT date_diff('minute', TIMESTAMP '1970-01-01', date_trunc('minute', data_ts)) AS mins, clicks,
                  win_cost_micros_usd FROM auction_events)
SELECT TIMESTAMP '1970-01-01' + to_minutes(CAST(floor(mins / 5) * 5 AS BIGINT)) AS window_start,
       TIMESTAMP '1970-01-01' + to_minutes(CAST(floor(mins / 5) * 5 + 5 AS BIGINT)) AS window_end,
       COUNT(*) AS auctions, SUM(clicks) AS clicks, CAST(SUM(win_cost_micros_usd::DECIMAL(38,0)) / 1000000 AS DOUBLE) AS cost_usd
FROM m GROUP BY ALL
"""


def _restate_sql() -> str:
    from rollfold.jobs.spend_loads import SPEND_DAILY_REFRESH_SQL
    return SPEND_DAILY_REFRESH_SQL


# DuckDB text of the spend target once every feed row has streamed in: the refresh over all rows.
STREAM_SPEND_RESTATE_SQL = _restate_sql()



def _quarantine_sql() -> str:
    from rollfold.jobs.quality import cleaned_feed_sql
    return f"""
WITH w AS ({cleaned_feed_sql()}),
a AS (SELECT *, CASE WHEN provider_id = 41 THEN COALESCE(json_extract_string(grain, '$.site'), 'Portal Unattributed')
                     ELSE account_id END AS feed_account FROM w),
r AS (SELECT *, CASE WHEN feed_account IS NULL OR NOT EXISTS (SELECT 1 FROM ad_accounts x WHERE x.account_id = a.feed_account
                     AND x.provider_id = a.provider_id) THEN 'no_account' WHEN bad THEN 'bad_metric' END AS reason FROM a)
SELECT data_ts, provider_id, account_id, grain, metrics, currency, attributes, loaded_at, reason FROM r
WHERE reason IS NOT NULL
"""


# DuckDB text of every quarantined feed row with its reason.
STREAM_FEED_QUARANTINE_SQL = _quarantine_sql()
