"""Keeping the daily spend target exact as feed rows stream in.

The rows of each micro-batch are cleaned and summed per day and account once, and the sums are stored per batch id and
by day, with overwrite, so a replay replaces them.  The days the batch touches (a set bounded by the calendar) are then
recomputed by the refresh rules from the sums of all rows so far and the other stored sources, and replace exactly those
days of the target.  Late rows therefore restate their day, one late row reads no other day, and no row is parsed twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.plans.changes import reload_days
from rollfold.plans.spend import ENABLED_FEEDS, SpendInputs
from rollfold.sinks.table import DateTable
from rollfold.sources import feeds
from rollfold.streaming.parts import BatchParts


def batch_sums(batch: DataFrame) -> DataFrame:
    """Feed rows cleaned and summed as the spend target loads them; rows of feeds that it does not load keep only their day."""
    rules = [feeds.FEED_RULES[p] for p in ENABLED_FEEDS]
    rows = batch.withColumns({c: F.when(feeds.in_use(rules), F.col(c)) for c in ("provider_id", "account_id", "metrics")})
    return feeds.presum(feeds.clean_feed_rows(rows, rules))


def restate_batches(inputs: SpendInputs, landing: str, table: DateTable, work: str):
    """A ``foreachBatch`` function that stores the sums of a feed batch and recomputes the days it touches.

    The first batch also loads the days that only the stored sources have.
    """
    parts = BatchParts(table.spark, landing, "data_date", feeds.add_sums)
    day = F.to_date("data_ts")

    def restate(batch: DataFrame, batch_id: int) -> None:
        sums = batch_sums(batch)
        parts.write(batch_id, sums)
        dates = parts.batch(batch_id, sums.schema).select("data_date")
        if batch_id == 0:
            dates = dates.union(inputs.manual.select(day)).union(inputs.auctions.select(day))
        days = {r[0] for r in dates.distinct().collect()}
        stored = parts.read(batch_id, sums.schema).where(F.col("data_date").isin(*days))
        reload_days(replace(inputs, feed_sums=stored), days, table, f"{work}/batch={batch_id}")

    return restate
