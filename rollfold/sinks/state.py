"""Append-only state tables: target checkpoints, source readiness and the load log.

Each write appends rows with a write time; readers take the newest row per
name.  Appends are committed by Spark's output protocol, so a lost executor
or a failed job never leaves half a state behind, and history stays for
inspection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.operators.reports import latest_per_key
from rollfold.session import read_if_written

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("target_name", T.StringType()),
    T.StructField("processed", T.TimestampNTZType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])

READINESS_SCHEMA = T.StructType([
    T.StructField("target_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("ready_time", T.TimestampNTZType()),
    T.StructField("check_time", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])

RETIRED_SCHEMA = T.StructType([
    T.StructField("target_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_target", T.StringType()),
    T.StructField("event_source", T.StringType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("event_status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("event_state", T.StringType()),
])


def _seq() -> int:
    return int(dt.datetime.now().timestamp() * 1_000_000)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(df, keys, ["seq"]).drop("seq")


class CheckpointStore:
    """Per-target restart points."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, target: str, processed: dt.datetime) -> None:
        now = dt.datetime.now().replace(microsecond=0)
        self.spark.createDataFrame([(target, processed, now, _seq())], CHECKPOINT_SCHEMA) \
            .write.mode("append").parquet(self.path)

    def read_all(self) -> DataFrame:
        return _latest(_read(self.spark, self.path, CHECKPOINT_SCHEMA), ["target_name"])

    def get(self, target: str) -> dt.datetime | None:
        rows = self.read_all().where(F.col("target_name") == target).select("processed").collect()
        return rows[0][0] if rows else None


class ReadinessStore:
    """Per-source ready and check times of a target."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, rows: DataFrame) -> None:
        """Append ``target_name, source_name, ready_time, check_time`` rows."""
        rows.select("target_name", "source_name", F.col("ready_time").cast("timestamp_ntz"),
                    F.col("check_time").cast("timestamp_ntz"), F.lit(_seq()).alias("seq")) \
            .write.mode("append").parquet(self.path)

    def read(self, target: str | None = None) -> DataFrame:
        df = _latest(_read(self.spark, self.path, READINESS_SCHEMA), ["target_name", "source_name"])
        return df if target is None else df.where(F.col("target_name") == target)


class RetiredSources:
    """Sources that a target no longer takes; refreshes skip them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, target: str, source: str) -> None:
        self.spark.createDataFrame([(target, source, dt.datetime.now().replace(microsecond=0))], RETIRED_SCHEMA) \
            .write.mode("append").parquet(self.path)

    def names(self, target: str) -> set[str]:
        rows = _read(self.spark, self.path, RETIRED_SCHEMA).where(F.col("target_name") == target)
        return {r[0] for r in rows.select("source_name").distinct().collect()}


class LoadLog:
    """Append-only record of load steps: one row per source and chunk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, rows: DataFrame | Iterable[tuple]) -> None:
        df = rows if isinstance(rows, DataFrame) else self.spark.createDataFrame(list(rows), LOG_SCHEMA)
        df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return _read(self.spark, self.path, LOG_SCHEMA)
