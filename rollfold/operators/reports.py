"""Report operators: latest row per key, most recent rows, and the latest completion of a step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfold.functions.timegrid import literal_for


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """The newest row per key: the row with the greatest ``order_cols`` (compared in order).

    Written as a ``max_by`` aggregation, so partial aggregation runs before
    the shuffle and a key holding a large share of the rows never has to be
    sorted in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def recent_rows(df: DataFrame, order: Sequence[Column], n: int, where: Column | None = None) -> DataFrame:
    """The ``n`` first rows by ``order`` (a top-k: Spark keeps only ``n`` rows per task before merging).

    ``order`` should end with a unique tiebreak so the result is deterministic.
    """
    rows = df.where(where) if where is not None else df
    return rows.orderBy(*order).limit(n)


def last_completion(runs: DataFrame, name: str, lo, hi, time_col: str = "scheduled_time",
                    done_col: str = "completed_time", tiebreak: str = "run_id") -> DataFrame:
    """The run of one step scheduled in ``[lo, hi)`` with the latest completion; unfinished runs last."""
    t = runs.schema[time_col].dataType
    sel = runs.where((F.col("name") == name) & (F.col(time_col) >= literal_for(lo, t))
                     & (F.col(time_col) < literal_for(hi, t)))
    return recent_rows(sel, [F.col(done_col).desc_nulls_last(), F.col(tiebreak).desc()], 1)
