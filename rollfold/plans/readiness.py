"""Source readiness, the next checkpoint and the freshness report.

A source is ready up to the last complete day it has delivered: midnight of
the day before the latest day seen, since that latest day may still be
filling.  A source with nothing seen yet is ready at the day before the
previous quarter began.  Ready times do not limit a load; they only set the
next checkpoint, which may move backwards so that late rows are reloaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.timegrid import default_ready_time, ntz

READY_SCHEMA = T.StructType([T.StructField("source_name", T.StringType())])


def ready_from_days(latest_day: F.Column) -> F.Column:
    """Midnight of the day before the latest day seen."""
    return F.date_sub(latest_day, 1).cast("timestamp_ntz")


def detect_readiness(spark: SparkSession, observed: Sequence[DataFrame], source_names: Sequence[str],
                     now: dt.datetime) -> DataFrame:
    """One row per named source: ``source_name, ready_time, check_time``.

    ``observed`` frames hold ``source_name, latest_day`` for the sources that
    have counted rows; the others get the default ready time.
    """
    names = spark.createDataFrame([(n,) for n in source_names], READY_SCHEMA)
    seen = observed[0]
    for o in observed[1:]:
        seen = seen.unionByName(o)
    seen = seen.groupBy("source_name").agg(F.max("latest_day").alias("latest_day"))
    default = ntz(default_ready_time(now))
    return (names.join(seen, "source_name", "left")
            .select("source_name", F.coalesce(ready_from_days(F.col("latest_day")), default).alias("ready_time"),
                    ntz(now).alias("check_time")))


def latest_day(df: DataFrame, name: F.Column, now: dt.datetime, arrival: str | None = None,
               time: str = "data_ts") -> DataFrame:
    """``source_name, latest_day`` over rows that had arrived by ``now``.

    With an arrival column, rows loaded at or before ``now`` count; without
    one, rows whose own time is before ``now``.
    """
    n = ntz(now)
    cond = (F.col(arrival) <= n) if arrival else (F.col(time) < n)
    return df.where(cond).groupBy(name.alias("source_name")).agg(F.max(F.to_date(time)).alias("latest_day"))


def complete_days(df: DataFrame, name: str, first: dt.date, last: dt.date, now: dt.datetime, arrival: str | None = None,
                  time: str = "data_ts", weeks: int = 4, share: float = 0.5) -> DataFrame:
    """Per source (column ``name``) and day from ``first`` to ``last``: rows, expected_rows, complete and ready.

    Rows count once they had arrived by ``now``, as in :func:`latest_day`.  A day is expected to bring the mean of the same
    weekday in the ``weeks`` before it, is complete from ``share`` of that on, and ready while no listed day before it is
    incomplete.  Every source with any row is listed, also without a counted one.
    """
    start = first - dt.timedelta(days=7 * weeks)
    counted = (F.col(arrival) <= ntz(now)) if arrival else (F.col(time) < ntz(now))
    inside = counted & (F.col(time) >= ntz(start)) & (F.col(time) < ntz(last + dt.timedelta(days=1)))
    seen = df.groupBy(name, F.when(inside, F.to_date(time)).alias("data_date")).agg(F.count("*").alias("rows"))
    days = seen.select(name).distinct().withColumn("data_date", F.explode(F.sequence(F.lit(start), F.lit(last))))
    series = days.join(seen, [name, "data_date"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    in_order = Window.partitionBy(name).orderBy("data_date")
    usual = sum(F.lag("rows", 7 * k).over(in_order) for k in range(1, weeks + 1)) / weeks
    found = series.withColumn("expected_rows", usual).where(F.col("data_date") >= F.lit(first))
    found = found.withColumn("complete", F.col("rows") >= F.col("expected_rows") * share)
    return found.withColumn("ready", F.bool_and("complete").over(in_order))


def latest_complete_day(df: DataFrame, name: str, first: dt.date, now: dt.datetime, **rule) -> DataFrame:
    """``source_name, latest_day`` such that a source is ready up to its last day before ``now`` that is ready in ``complete_days``."""
    days = complete_days(df, name, first, now.date() - dt.timedelta(days=1), now, **rule)
    return days.where("ready").groupBy(F.col(name).alias("source_name")).agg(F.date_add(F.max("data_date"), 1).alias("latest_day"))


def next_checkpoint(readiness: DataFrame, enabled: Sequence[str], old: dt.datetime, target: str) -> DataFrame:
    """One row ``target_name, old_checkpoint, new_checkpoint``.

    The new checkpoint is the minimum over enabled sources of the ready time,
    an unknown ready time, or a source never seen, counting as the old checkpoint.
    """
    o = ntz(old)
    names = readiness.sparkSession.createDataFrame([(n,) for n in enabled], READY_SCHEMA)
    r = names.join(readiness, "source_name", "left")
    return r.agg(F.min(F.coalesce(F.col("ready_time"), o)).alias("new_checkpoint")).select(
        F.lit(target).alias("target_name"), o.alias("old_checkpoint"),
        F.coalesce(F.col("new_checkpoint"), o).alias("new_checkpoint"))


def freshness_report(readiness: DataFrame, enabled: Sequence[str], checkpoint: dt.datetime,
                     target: str) -> DataFrame:
    """Per source: enabled flag and ready time beside the checkpoint and the earliest enabled ready time."""
    en = F.col("source_name").isin(*enabled)
    earliest = readiness.where(en & F.col("ready_time").isNotNull()).agg(F.min("ready_time")).first()[0]
    return readiness.select(F.lit(target).alias("target_name"), "source_name", en.alias("enabled"),
                            ntz(checkpoint).alias("checkpoint"), "ready_time", "check_time",
                            ntz(earliest).alias("earliest_ready"))


def detect_for_sources(spark: SparkSession, sources: Sequence, now: dt.datetime) -> DataFrame:
    """Readiness of every listed source from its own rule: ``source_name, ready_time, check_time``.

    Members of a source group are observed together in one pass; sources
    without a rule, or with nothing seen, get the default ready time.
    """
    observed, groups = [], {}
    for s in sources:
        if s.group is not None and s.group.ready(now, [s.name]) is not None:
            groups.setdefault(id(s.group), (s.group, []))[1].append(s.name)
        elif s.ready is not None:
            observed.append(s.ready(now).select(F.lit(s.name).alias("source_name"), "latest_day"))
    for group, names in groups.values():
        observed.append(group.ready(now, names))
    if not observed:
        observed = [spark.createDataFrame([], "source_name string, latest_day date")]
    return detect_readiness(spark, observed, [s.name for s in sources], now)
