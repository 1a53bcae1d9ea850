"""What the raw feeds deliver: whether days are complete, and whether the metrics are those that loads expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.shares import zip_map
from rollfold.plans.readiness import complete_days
from rollfold.session import read_table
from rollfold.sources.feeds import FEED_RULES

# Share of the usual rows from which on a day counts as delivered.
LEAST = 0.5


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and day of the 30 before the check: rows beside the usual number, and whether the day is ready to load."""
    return complete_days(read_table(spark, folder, "spend_feed"), "provider_id", dt.date(2024, 1, 16), dt.date(2024, 2, 14),
                         dt.datetime(2024, 2, 15, 3), arrival="loaded_at", share=LEAST).select(
        "provider_id", "data_date", "rows", "expected_rows", "complete", "ready")


DELIVERY_COMPLETENESS_SQL = """
WITH n AS (SELECT provider_id, CAST(data_ts AS DATE) AS d, COUNT(*) AS n FROM spend_feed
           WHERE loaded_at <= TIMESTAMP '2024-02-15 03:00' GROUP BY ALL),
days AS (SELECT provider_id, CAST(d AS DATE) AS d FROM (SELECT DISTINCT provider_id FROM spend_feed),
         UNNEST(generate_series(DATE '2024-01-16', DATE '2024-02-14', INTERVAL 1 DAY)) AS t(d)),
r AS (SELECT provider_id, d, COALESCE((SELECT n FROM n WHERE n.provider_id = days.provider_id AND n.d = days.d), 0) AS rows,
             (SELECT COALESCE(SUM(n), 0) FROM n WHERE n.provider_id = days.provider_id
              AND days.d - n.d IN (7, 14, 21, 28)) / 4 AS expected FROM days)
SELECT provider_id, d, rows, CAST(expected AS DOUBLE), rows >= 0.5 * expected AS complete,
       bool_and(rows >= 0.5 * expected) OVER (PARTITION BY provider_id ORDER BY d) AS ready
FROM r
"""


def expected_keys(spark: SparkSession) -> DataFrame:
    """provider_id, metric_key and the target_column that loads fill from it, one row per mapped metric of each provider."""
    columns = ("impressions", "clicks", "spend")
    named = [(r.provider_id, *zip(*[(c, getattr(r, c)) for c in columns if getattr(r, c)])) for r in FEED_RULES.values()]
    lists = spark.createDataFrame(named, "provider_id long, targets array<string>, metrics array<string>")
    return lists.select("provider_id", F.explode(zip_map(F.col("targets"), F.col("metrics"))).alias("target_column", "metric_key"))


def metric_keys_by_month(feed: DataFrame, expected: DataFrame) -> DataFrame:
    """Per month, provider and metric key, sent or expected: the rows that have it, those that lack it, and its kinds of values."""
    group = ["month_start", "provider_id"]
    rows = feed.select(F.trunc("data_ts", "month").alias("month_start"), "provider_id", F.try_parse_json("metrics").alias("metrics"))
    total = rows.groupBy(*group).agg(F.count("*").alias("all_rows"))
    is_object = F.schema_of_variant("metrics").startswith("OBJECT")
    sent = rows.where(is_object).select(*group, F.explode(F.col("metrics").cast("map<string,variant>")).alias("metric_key", "value"))
    kind = F.schema_of_variant("value")
    sent = sent.groupBy(*group, "metric_key").agg(
        F.count("*").alias("rows_with_key"), F.count_if(kind.rlike("INT|DECIMAL|DOUBLE|FLOAT") & ~kind.rlike("<")).alias("number_rows"),
        F.count_if(kind == "STRING").alias("text_rows"))
    every = total.join(expected, "provider_id")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (every.select(*group, "metric_key", "target_column").join(sent, [*group, "metric_key"], "full").join(total, group)
            .select(*group, "metric_key", "target_column", zero("rows_with_key"),
                    (F.col("all_rows") - F.coalesce("rows_with_key", F.lit(0))).alias("rows_without_key"), zero("number_rows"), zero("text_rows")))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The metric keys that each feed sent per month beside those that its loads expect."""
    return metric_keys_by_month(read_table(spark, folder, "spend_feed"), expected_keys(spark))


_MAPPED = ", ".join(f"({r.provider_id}, '{c}', '{getattr(r, c)}')" for r in FEED_RULES.values()
                    for c in ("impressions", "clicks", "spend") if getattr(r, c))

FEED_SCHEMA_DRIFT_SQL = f"""
WITH f AS (SELECT CAST(date_trunc('month', data_ts) AS DATE) AS m, provider_id AS p,
                  CASE WHEN json_valid(metrics) AND json_type(metrics) = 'OBJECT' THEN metrics::JSON END AS j FROM spend_feed),
total AS (SELECT m, p, COUNT(*) AS n FROM f GROUP BY ALL),
k AS (SELECT m, p, j, UNNEST(json_keys(j)) AS k FROM f WHERE j IS NOT NULL),
t AS (SELECT m, p, k, json_type(json_extract(j, '$."' || k || '"')) AS t FROM k),
sent AS (SELECT m, p, k, COUNT(*) AS n, COUNT(*) FILTER (t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS numbers,
                COUNT(*) FILTER (t = 'VARCHAR') AS texts FROM t GROUP BY ALL),
mapped AS (SELECT m, p, k, c FROM total JOIN (VALUES {_MAPPED}) AS v(q, c, k) ON p = q)
SELECT m, p, k, c, COALESCE(sent.n, 0), total.n - COALESCE(sent.n, 0), COALESCE(numbers, 0), COALESCE(texts, 0)
FROM mapped FULL JOIN sent USING (m, p, k) JOIN total USING (m, p)
"""
