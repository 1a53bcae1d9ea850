"""Rows that a stream stores per batch, merged as batches add up so that few folders are ever read.

Every ten parts become one part of the next level, every ten of those one more. Which parts hold the batches so far follows
from the batch's number alone, so no list of them is kept: a batch that runs again after a stop, also halfway through a
merge, writes the same parts anew, and nothing reads a merged part before the batch that completes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAN = 10


class BatchParts:
    """Parts below ``path``, partitioned by ``partition``; ``merge`` turns the rows of several parts into those of one."""

    def __init__(self, spark: SparkSession, path: str, partition: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.partition, self.merge = spark, path.rstrip("/"), partition, merge

    def _part(self, level: int, number: int) -> str:
        return f"{self.path}/level={level}/part={number}"

    def holding(self, batch_id: int) -> list[str]:
        """Folders that together hold the batches from 0 to ``batch_id`` once each: fewer than ten per level."""
        found, level, done = [], 0, batch_id + 1
        while done:
            found += [self._part(level, n) for n in range(done // FAN * FAN, done)]
            level, done = level + 1, done // FAN
        return found

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        return rows.select(*schema.fieldNames())

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Store a batch, in place of what an earlier run of it stored, and merge the parts that it completes."""
        # Rows are dealt by day first, or every task would write a file for every day.
        save = lambda t, path: (t.hint("rebalance", self.partition).write.mode("overwrite")
                                .partitionBy(self.partition).parquet(path))
        save(rows, self._part(0, batch_id))
        level, done = 0, batch_id + 1
        while done % FAN == 0:
            parts = [self._part(level, n) for n in range(done - FAN, done)]
            level, done = level + 1, done // FAN
            save(self.merge(self._read(parts, rows.schema)), self._part(level, done - 1))

    def batch(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows of one batch as they were stored."""
        return self._read([self._part(0, batch_id)], schema)

    def read(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows of all batches up to ``batch_id``."""
        return self._read(self.holding(batch_id), schema)
