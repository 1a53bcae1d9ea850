"""Finding and reloading the days of a target that changed input rows touch, whichever input they are in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.plans.rollup import combine_parts, load_sources
from rollfold.plans.spend import SpendInputs, spend_sources, spend_target
from rollfold.sinks.table import DateTable
from rollfold.sources.feeds import in_window


def fingerprint(df: DataFrame) -> F.Column:
    """An aggregate over rows of ``df`` that tells changed rows whatever their order: their number and the sum of their hashes."""
    # A hash skips nulls, so which columns are null counts as well.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return F.struct(F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("hashes"))


def day_fingerprints(tables: Mapping[str, DataFrame], time: str = "data_ts") -> DataFrame:
    """table_name, data_date and print of every day of each table; a table without a time has one print, without a date."""
    found = []
    for name, df in tables.items():
        day = F.to_date(time) if time in df.columns else F.lit(None).cast("date")
        found.append(df.groupBy(day.alias("data_date")).agg(fingerprint(df).alias("print")).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, found).select("table_name", "data_date", "print")


def changed_days(before: DataFrame, after: DataFrame) -> set[dt.date | None]:
    """Days on which two sets of fingerprints differ, at most one per calendar day; None when a table without days does."""
    both = before.withColumn("now", F.lit(0)).unionByName(after.withColumn("now", F.lit(1)))
    differ = both.groupBy("table_name", "data_date").agg(F.count("*").alias("n"), F.count_distinct("print").alias("prints"))
    return {r[0] for r in differ.where("n != 2 or prints != 1").select("data_date").distinct().collect()}


def day_spans(days: Iterable[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Runs of neighbouring days as half-open time ranges."""
    spans, one = [], dt.timedelta(days=1)
    for d in sorted(days):
        lo = dt.datetime.combine(d, dt.time())
        if spans and spans[-1][1] == lo:
            spans[-1] = (spans[-1][0], lo + one)
        else:
            spans.append((lo, lo + one))
    return spans


def reload_days(inputs: SpendInputs, days: set[dt.date], table: DateTable, run_dir: str) -> None:
    """Work out the given days of the spend target anew from all its inputs, and replace just those."""
    if not days:
        return
    spans = day_spans(days)
    touched = lambda t: t.where(reduce(F.Column.__or__, [in_window(F.col("data_ts"), *s) for s in spans]))
    some = replace(inputs, feed=touched(inputs.feed), manual=touched(inputs.manual), auctions=touched(inputs.auctions))
    parts, _ = load_sources(spend_target(), spend_sources(some, run_dir), spans[0][0], spans[-1][1])
    table.replace_days(combine_parts(spend_target(), parts), days, f"{run_dir}/rows")


def restate_changed(inputs: SpendInputs, prints: DataFrame, table: DateTable, lo: dt.date, hi: dt.date, run_dir: str) -> set[dt.date]:
    """Reload the days from ``lo`` up to ``hi`` whose inputs differ from their fingerprints ``prints``; returns those days.

    A change to a table without days, such as the account mapping, may alter any day, so all are reloaded.
    """
    days = changed_days(prints, day_fingerprints(inputs.tables()))
    if None in days:
        days = {lo + dt.timedelta(days=i) for i in range((hi - lo).days)}
    days = {d for d in days if lo <= d < hi}
    reload_days(inputs, days, table, run_dir)
    return days
