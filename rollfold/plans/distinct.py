"""Exact distinct counts over any range of days, from bitmaps stored per day.

Members such as accounts are numbered once.  A day keeps one bit per member seen, so the distinct members of a week or a
month come from the stored days of that range and the rows behind them are read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.session import read_if_written, stage
from rollfold.sinks.table import DateTable

# Numbers of one load begin at a multiple of this, the number of bits in a stored bitmap.
_BITS = 1 << 15


class DistinctDays:
    """Which members of each group were seen on each day, stored below ``root``.

    Groups and members are values of the columns ``group`` and ``member``; rows where either is null do not count.
    """

    def __init__(self, spark: SparkSession, root: str, group: T.StructField, member: T.StructField):
        self.spark, self.root, self.group, self.member = spark, root.rstrip("/"), group.name, member.name
        self.numbered = T.StructType([group, member, T.StructField("number", T.LongType())])
        self.days = DateTable(spark, f"{self.root}/days", T.StructType([
            T.StructField("data_date", T.DateType()), group, T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType())]))

    def _numbers(self) -> DataFrame:
        found = read_if_written(self.spark, f"{self.root}/members", self.numbered)
        return self.spark.createDataFrame([], self.numbered) if found is None else found

    def load(self, rows: DataFrame, run_dir: str) -> None:
        """Replace the days that ``rows`` (data_date, group and member) holds; members not seen before get new numbers."""
        seen = stage(rows.select("data_date", self.group, self.member).dropna().distinct(), f"{run_dir}/seen")
        known = self._numbers()
        used = known.agg(F.max("number")).first()[0]
        first = 0 if used is None else (used // _BITS + 1) * _BITS
        # Each task numbers its members one after another, so bitmaps are dense however many tasks there are.
        new = (seen.select(self.group, self.member).distinct().join(known, [self.group, self.member], "left_anti")
               .sortWithinPartitions(self.group).withColumn("number", F.monotonically_increasing_id() + first))
        new.write.mode("append").parquet(f"{self.root}/members")
        at = F.col("number") + 1  # the bitmap functions count from 1
        self.days.write_days(seen.join(self._numbers(), [self.group, self.member])
                             .groupBy("data_date", self.group, F.bitmap_bucket_number(at).alias("bucket"))
                             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))

    def trailing(self, first: dt.date, last: dt.date, lengths: Mapping[str, int]) -> DataFrame:
        """Per group ever stored and day from ``first`` to ``last``: distinct members over the days that end with it.

        ``lengths`` gives each result column its number of days.
        """
        stored = self.days.read()
        start = first - dt.timedelta(days=max(lengths.values()) - 1)
        days = F.explode(F.sequence(F.lit(start), F.lit(last))).alias("data_date")
        held = stored.select(self.group, "bucket").distinct().select("*", days).join(stored, ["data_date", self.group, "bucket"], "left")
        over = f"OVER (PARTITION BY `{self.group}`, bucket ORDER BY data_date ROWS BETWEEN {{}} PRECEDING AND CURRENT ROW)"
        counts = held.select("data_date", self.group, *[
            F.expr(f"bitmap_count(bitmap_or_agg(bits) {over.format(n - 1)})").alias(c) for c, n in lengths.items()])
        return counts.where(F.col("data_date") >= F.lit(first)).groupBy(self.group, "data_date").agg(*[F.sum(c).alias(c) for c in lengths])
