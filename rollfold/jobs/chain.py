"""The scheduled hourly chain and the calendar chunk report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.timegrid import ntz
from rollfold.jobs import finance
from rollfold.jobs.common import PERIOD_END, PERIOD_START, REFRESH_NOW
from rollfold.jobs.spend_loads import run_refresh, spend_readiness
from rollfold.plans.calendar import calendar_chunks, chunk_index
from rollfold.plans.spend import SPEND_SCHEMA, SPEND_TARGET, SpendInputs
from rollfold.session import new_run_dir, read_table
from rollfold.sinks.snapshot import SnapshotTable


def calendar_chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month chunks of the period with the sell-side revenue rows and total in each."""
    plan = calendar_chunks(spark, PERIOD_START, PERIOD_END, "MONTH", 1, as_dates=True)
    rev = read_table(spark, folder, "revenue_daily").where(
        (F.col("data_ts") >= ntz(PERIOD_START))
        & (F.col("data_ts") < ntz(PERIOD_END)))
    sums = rev.groupBy(chunk_index(F.col("data_ts"), PERIOD_START, "MONTH", 1).alias("chunk_index")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("gross_revenue").cast("decimal(28,12)")).cast("double")
        .alias("gross_revenue"))
    return plan.join(sums, "chunk_index", "left").select(
        "chunk_start", "chunk_end", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), "gross_revenue")


CALENDAR_CHUNK_PLAN_SQL = """
WITH c AS (SELECT CAST(x AS DATE) AS chunk_start, CAST(x + INTERVAL 1 MONTH AS DATE) AS chunk_end
           FROM range(DATE '2023-10-01', DATE '2024-04-01', INTERVAL 1 MONTH) t(x))
SELECT chunk_start, chunk_end, COUNT(r.data_ts) AS rows, CAST(SUM(r.gross_revenue::DECIMAL(38,6)) AS DOUBLE) AS gross_revenue
FROM c LEFT JOIN revenue_daily r ON r.data_ts >= c.chunk_start AND r.data_ts < c.chunk_end GROUP BY ALL
"""


def hourly_refresh_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Detect readiness, then refresh and publish spend, revenue and commission one after another.

    Returns one row per target: what readers now see and the stored checkpoint.
    """
    root = new_run_dir(spark, "hourly_refresh_chain")
    now = REFRESH_NOW
    inputs = SpendInputs.from_folder(spark, folder)
    out = []
    spend_root = f"{root}/spend"
    from rollfold.plans.spend import spend_store
    store = spend_store(spark, spend_root)
    ready = spend_readiness(spark, inputs, now).withColumn("target_name", F.lit(SPEND_TARGET))
    store.readiness.write(ready)
    store, _ = run_refresh(spark, inputs, spend_root, now=now)
    snaps = SnapshotTable(spark, f"{root}/published/spend_daily", columns=SPEND_SCHEMA.fieldNames())
    snaps.publish(store.table.read())
    out.append((SPEND_TARGET, snaps.read().count(), store.checkpoints.get(SPEND_TARGET)))
    for target, table, name in ((finance.revenue_target(), "revenue_daily", "revenue"),
                                (finance.commission_target(), "commissions", "commission")):
        st = finance.refresh_daily(spark, f"{root}/{target.name}", target,
                                   finance._daily_source(name, read_table(spark, folder, table)), now, detect=True)
        snap = SnapshotTable(spark, f"{root}/published/{target.name}", columns=target.schema.fieldNames())
        snap.publish(st.table.read())
        out.append((target.name, snap.read().count(), st.checkpoints.get(target.name)))
    return spark.createDataFrame(out, "target_name string, published_rows long, checkpoint timestamp_ntz")
