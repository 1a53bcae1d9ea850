"""Snapshots published to readers in one switch.

Each load is written to a new snapshot folder; a small pointer table, written
with Spark's atomic job commit, names the published snapshot.  Readers
resolve the pointer, so they see either the old or the new snapshot, never a
half-written one, and the previous snapshot stays for rollback.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.session import read_if_written

POINTER_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])


class SnapshotTable:
    """Published snapshots below ``root``: ``root/snapshots/<id>`` plus the append-only ``root/pointer``."""

    def __init__(self, spark: SparkSession, root: str, partition: str = "data_date",
                 columns: list[str] | None = None):
        self.spark, self.root, self.partition = spark, root.rstrip("/"), partition
        self.columns = columns

    def _pointers(self) -> DataFrame:
        found = read_if_written(self.spark, f"{self.root}/pointer", POINTER_SCHEMA)
        return self.spark.createDataFrame([], POINTER_SCHEMA) if found is None else found

    def history(self) -> list[str]:
        """Paths of the published snapshot and the one before it, newest first."""
        return [r[0] for r in self._pointers().orderBy(F.col("seq").desc()).select("snapshot").limit(2).collect()]

    def current(self) -> str | None:
        h = self.history()
        return h[0] if h else None

    def publish(self, rows: DataFrame) -> str:
        """Write ``rows`` as a new snapshot, then switch readers to it."""
        path = f"{self.root}/snapshots/{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(path)
        now = dt.datetime.now()
        self.spark.createDataFrame([(path, now.replace(microsecond=0), int(now.timestamp() * 1e6))],
                                   POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/pointer")
        return path

    def read(self, snapshot: str | None = None) -> DataFrame:
        """What readers see: the published snapshot, or a named earlier one for rollback."""
        path = snapshot or self.current()
        if path is None:
            raise ValueError("nothing published yet")
        df = self.spark.read.parquet(path)
        return df.select(*self.columns) if self.columns else df

    def previous(self) -> str | None:
        h = self.history()
        return h[1] if len(h) > 1 else None
