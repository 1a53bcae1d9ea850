"""The monthly ledger of revenue and commissions, from sources described by text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollfold.jobs.common import NEXT_MONTH, PERIOD_END, PERIOD_START
from rollfold.plans.ledger import TextSource, load_windows
from rollfold.session import new_run_dir, read_table
from rollfold.sinks.table import DateTable

LEDGER_SCHEMA = T.StructType([
    T.StructField("month_start", T.DateType()), T.StructField("source_name", T.StringType()),
    T.StructField("product_line_id", T.LongType()), T.StructField("network_name_id", T.LongType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("mean_amount", T.DoubleType()),
    T.StructField("active_days", T.LongType()), T.StructField("row_count", T.LongType())])

TEMPLATES = {"total_amount": "SUM(?)", "mean_amount": "AVG(?)", "active_days": "COUNT(DISTINCT ?)", "row_count": "COUNT(?)"}

SOURCES = (
    TextSource("revenue", "SELECT *, CAST(data_ts AS DATE) AS day FROM {revenue_daily} WHERE data_ts >= :lo AND data_ts < :hi",
               ("product_line_id", "network_name_id:network_name_id"), tuple(TEMPLATES),
               ("gross_revenue", "gross_revenue", "day", "data_ts")),
    TextSource("commission", "SELECT product_line_id AS line, network_name_id AS network, commission_amount AS amount, data_ts, "
               "CAST(data_ts AS DATE) AS day FROM {commissions} WHERE data_ts >= :lo AND data_ts < :hi",
               ("product_line_id:line", "network_name_id:network"), tuple(TEMPLATES), ("amount", "amount", "day", "data_ts")),
)


def monthly_ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and commissions per month, product line and network, each month replaced as a whole."""
    table = DateTable(spark, f"{new_run_dir(spark, 'monthly_ledger_load')}/ledger", LEDGER_SCHEMA, partition="month_start")
    views = {n: read_table(spark, folder, n) for n in ("revenue_daily", "commissions")}
    load_windows(table, SOURCES, TEMPLATES, views, PERIOD_START, PERIOD_END, NEXT_MONTH)
    return table.read()


# DuckDB text of the monthly ledger.
MONTHLY_LEDGER_LOAD_SQL = """
WITH s AS (SELECT 'revenue' AS source_name, product_line_id, network_name_id, gross_revenue AS amount, data_ts FROM revenue_daily
           UNION ALL SELECT 'commission', product_line_id, network_name_id, commission_amount, data_ts FROM commissions)
SELECT CAST(date_trunc('month', data_ts) AS DATE) AS month_start, source_name, product_line_id, network_name_id,
       SUM(amount) AS total_amount, AVG(amount) AS mean_amount, COUNT(DISTINCT CAST(data_ts AS DATE)) AS active_days,
       COUNT(*) AS row_count
FROM s WHERE data_ts >= TIMESTAMP '2023-10-01' AND data_ts < TIMESTAMP '2024-04-01' GROUP BY ALL
"""
