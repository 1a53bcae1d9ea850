"""A target stored as Parquet partitioned by a date column.

Parquet tables cannot be changed row by row, so every change is a pure
function that returns new rows, and the writer replaces whole date
partitions.  Rows are always staged in a new folder first: a plan must never
overwrite the path it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.timegrid import literal_for
from rollfold.session import read_if_written, stage


class DateTable:
    """A Parquet table at ``path`` partitioned by the date column ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str = "data_date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._exists: bool | None = None

    def exists(self) -> bool:
        """Whether the table has been written; remembered once known, so the path is listed at most once."""
        if self._exists is None:
            self._exists = read_if_written(self.spark, self.path, self.schema) is not None
        return self._exists

    def read(self) -> DataFrame:
        """Current rows in the declared column order; empty when nothing was written yet."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema])

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        """Rows grouped for writing: one file per day normally, while adaptive execution may split a
        day that is too large for one task (``REBALANCE`` rather than a plain repartition)."""
        return rows.hint("rebalance", self.partition)

    def _write_partitions(self, rows: DataFrame) -> None:
        (self._by_partition(rows).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition).parquet(self.path))
        self._exists = True

    def _clear(self, days: list[dt.date]) -> None:
        empty = self.spark.createDataFrame([], T.StructType([f for f in self.schema if f.name != self.partition]))
        for d in days:
            empty.write.mode("overwrite").parquet(f"{self.path}/{self.partition}={d.isoformat()}")

    def replace_range(self, rows: DataFrame, lo: dt.date, hi: dt.date | None, staging: str | None,
                      days: set[dt.date] | None = None) -> DataFrame:
        """Replace every partition in ``[lo, hi)`` (from ``lo`` on when ``hi`` is None) with ``rows``.

        ``rows`` must lie in the range.  Only touched partitions are written;
        a partition of the range left without rows is emptied.  ``rows`` is
        staged first unless ``staging`` is None, which the caller may pass
        only when ``rows`` does not read this table.  ``days``, when the caller
        already knows which days ``rows`` holds, saves a pass over the rows.
        """
        p = F.col(self.partition)
        in_range = (p >= F.lit(lo)) & (p < F.lit(hi)) if hi is not None else p >= F.lit(lo)
        shaped = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        staged = stage(shaped, staging) if staging else shaped
        new_days = set(days) if days is not None else {r[0] for r in staged.select(p).distinct().collect()}
        if any(d is None or d < lo or (hi is not None and d >= hi) for d in new_days):
            raise ValueError("rows outside the replaced range")
        old_days = set()
        if self.exists():
            old_days = {r[0] for r in self.spark.read.parquet(self.path).where(in_range).select(p).distinct().collect()}
        self._write_partitions(staged)
        self._clear(sorted(old_days - new_days))
        return staged

    def replace_days(self, rows: DataFrame, days: set[dt.date], staging: str | None) -> None:
        """Replace exactly the given day partitions with ``rows`` (which must lie in them).

        Days without rows are emptied; other partitions are not touched.
        """
        p = F.col(self.partition)
        shaped = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).where(p.isin(*sorted(days)))
        staged = stage(shaped, staging) if staging else shaped
        new_days = {r[0] for r in staged.select(p).distinct().collect()}
        self._write_partitions(staged)
        self._clear(sorted(set(days) - new_days))

    def write_days(self, rows: DataFrame) -> None:
        """Replace the day partitions that ``rows``, which must not read this table, holds; other days stay."""
        self._write_partitions(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]))

    def append(self, rows: DataFrame) -> None:
        """Add rows without touching existing ones."""
        (self._by_partition(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]))
         .write.mode("append").partitionBy(self.partition).parquet(self.path))
        self._exists = True

    def overwrite(self, rows: DataFrame, staging: str) -> None:
        """Replace the whole table; partitions absent from ``rows`` disappear.

        Readers of the path can see the table while it is being rewritten;
        publish through :class:`rollfold.sinks.snapshot.SnapshotTable` when
        they must switch from the old rows to the new ones in one step.
        """
        staged = stage(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]), staging)
        self._by_partition(staged).write.mode("overwrite").partitionBy(self.partition).parquet(self.path)
        self._exists = True


def range_delete(df: DataFrame, column: str, lo, hi=None) -> DataFrame:
    """Rows outside ``[lo, hi)`` (or before ``lo`` when ``hi`` is None); rows with a NULL time survive."""
    c = F.col(column)
    t = df.schema[column].dataType
    lo_c = literal_for(lo, t)
    in_range = (c >= lo_c) if hi is None else (c >= lo_c) & (c < literal_for(hi, t))
    return df.where(~F.coalesce(in_range, F.lit(False)))
