"""Projections, filters and schema conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T





def map_columns(df: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """Select and rename by ``target:source`` pairs (a bare name keeps its name)."""
    cols = []
    for p in pairs:
        target, _, source = p.partition(":")
        cols.append(F.col(source or target).alias(target))
    return df.select(*cols)


def source_gate(enabled: bool | None, trial: bool) -> bool:
    """Whether a source is loaded: normal runs take enabled ones, trials only parked ones, NULL never."""
    if enabled is None:
        return False
    return enabled != trial


def drop_all_zero(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Drop rows whose metrics are all zero or NULL."""
    keep = F.lit(False)
    for m in metrics:
        keep = keep | (F.coalesce(F.col(m), F.lit(0)) != 0)
    return df.where(keep)


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None,
            required: Sequence[str] = ()) -> DataFrame:
    """Cast to ``schema``, fill missing columns with NULL or a default, and fail on NULL in required columns."""
    defaults = dict(defaults or {})
    have = set(df.columns)
    cols = []
    for f in schema:
        if f.name in have:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(defaults.get(f.name)).cast(f.dataType)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required column {f.name} is NULL")).cast(f.dataType)) \
                .otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def quarantine_split(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid ones and rejected ones with ``reason`` naming the first NULL required column."""
    reason: Column = F.lit(None).cast("string")
    for c in reversed(list(required)):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Recompute columns on all rows, or only where ``cond`` holds."""
    if cond is None:
        return df.withColumns(dict(assignments))
    return df.withColumns({k: F.when(cond, v).otherwise(F.col(k)) for k, v in assignments.items()})
