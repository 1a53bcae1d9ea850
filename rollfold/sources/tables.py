"""SQL transformations of source tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession



def transform_source(spark: SparkSession, sql: str, lo: dt.datetime, hi: dt.datetime,
                     views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """A source given as Spark SQL with the chunk bounds as named markers.

    ``:lo`` is the chunk start, ``:hi`` its end (both as zone-less timestamp
    text, which compares with ``timestamp_ntz`` columns without a time zone)
    and ``:minutes`` its size in minutes; ``views`` maps names used in the SQL
    to DataFrames.
    """
    minutes = int((hi - lo).total_seconds() // 60)
    return spark.sql(sql, args={"lo": lo.isoformat(sep=" "), "hi": hi.isoformat(sep=" "), "minutes": minutes},
                     **dict(views or {}))
