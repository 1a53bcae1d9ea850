"""Grain aggregation with templated measures."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfold.functions.mask import decode_mask

_QUOTED_OR_MARK = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|\?")


def fill_template(template: str, column: str) -> str:
    """Replace every ``?`` outside quotes in an aggregate template by the input column."""
    quoted = f"`{column}`"
    return _QUOTED_OR_MARK.sub(lambda m: quoted if m.group(0) == "?" else m.group(0), template)


@dataclass(frozen=True)
class Measure:
    """A target measure: its name, its input column and an aggregate template such as ``SUM(?)``."""

    name: str
    source: str
    template: str = "SUM(?)"

    def column(self) -> Column:
        return F.expr(fill_template(self.template, self.source)).alias(self.name)


def measure(template: str, column: str, name: str) -> Column:
    """Any aggregate expression with ``?`` replaced by the input column."""
    return Measure(name, column, template).column()


def grain_aggregate(df: DataFrame, pattern: Sequence[str], mask: int, measures: Sequence[Measure],
                    extra_keys: Sequence[str] = ()) -> DataFrame:
    """Group by the pattern columns a mask keeps (plus ``extra_keys``) and apply the measures.

    Spark plans a partial aggregate before the shuffle and a final one after it.
    """
    kept = decode_mask(mask, pattern)
    return df.groupBy(*kept, *extra_keys).agg(*[m.column() for m in measures])


def staged_rollup(df: DataFrame, fine_keys: Sequence[str], lookup: DataFrame | None, on: Sequence[str],
                  coarse_keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Aggregate at a fine grain, join a lookup, and aggregate again at a coarse grain."""
    fine = df.groupBy(*fine_keys).agg(*[F.sum(c).alias(c) for c in sums])
    if lookup is not None:
        fine = fine.join(lookup, list(on), "left")
    return fine.groupBy(*coarse_keys).agg(*[F.sum(c).alias(c) for c in sums])


def load_profile(df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], newest: int | None = None,
                 order: Sequence[Column] | None = None) -> DataFrame:
    """Counts per period, newest first, optionally only the newest ``newest`` periods."""
    out = df.groupBy(*keys).agg(*aggregates)
    out = out.orderBy(*(order or [F.col(k).desc() for k in keys]))
    return out.limit(newest) if newest else out


def filtered_rollup(df: DataFrame, other: DataFrame | None, on: Sequence[str] | Column | None, where: Column | None,
                    keys: Sequence[str], aggregates: Sequence[Column], having: Column | None = None,
                    order: Sequence[Column] = ()) -> DataFrame:
    """Join, filter, group, ``HAVING`` and sort."""
    x = df.join(other, on, "inner") if other is not None else df
    if where is not None:
        x = x.where(where)
    out = x.groupBy(*keys).agg(*aggregates)
    if having is not None:
        out = out.where(having)
    return out.orderBy(*order) if order else out
