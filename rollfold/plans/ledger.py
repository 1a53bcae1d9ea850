"""Loads described by text alone: SQL sources, column names, and windows whose end is an expression of their start.

One window serves for everything: its rows are read, the same range of the target is replaced, and the next window
starts where it ends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.operators.aggregate import measure
from rollfold.operators.filters import map_columns
from rollfold.plans.rollup import custom_chunk_end
from rollfold.sinks.table import DateTable
from rollfold.sources.tables import transform_source


@dataclass(frozen=True)
class TextSource:
    """A source given by text.

    ``sql`` names its tables in braces and may use ``:lo``, ``:hi`` and ``:minutes`` of the window.  ``dimensions`` are
    ``target:source`` column pairs, or one name for both.  ``measures`` and ``columns`` list the target's measures and
    the source's columns for them, matched by position.
    """

    name: str
    sql: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    columns: tuple[str, ...]

    def __post_init__(self):
        if len(self.measures) != len(self.columns):
            raise ValueError(f"{self.name}: {len(self.measures)} measures but {len(self.columns)} columns")


def load_text_source(table: DateTable, source: TextSource, templates: Mapping[str, str], views: Mapping[str, DataFrame],
                     lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """One window of a source, grouped by its dimensions; ``templates`` give each measure's aggregate, such as ``SUM(?)``."""
    rows = transform_source(table.spark, source.sql, lo, hi, {n: v for n, v in views.items() if f"{{{n}}}" in source.sql})
    inputs = [f"_in_{m}:{c}" for m, c in zip(source.measures, source.columns, strict=True)]
    grouped = map_columns(rows, [*source.dimensions, *inputs]).groupBy(*[d.split(":")[0] for d in source.dimensions]).agg(
        *[measure(templates[m], f"_in_{m}", m) for m in source.measures])
    return grouped.withColumn(table.partition, F.lit(lo.date())).withColumn("source_name", F.lit(source.name))


def load_windows(table: DateTable, sources: Sequence[TextSource], templates: Mapping[str, str], views: Mapping[str, DataFrame],
                 start: dt.datetime, stop: dt.datetime, window_end: str) -> list[tuple[dt.datetime, dt.datetime]]:
    """Load all windows from ``start`` to ``stop`` and return them.

    ``window_end`` is a Spark SQL expression of ``:lo``, worked out anew for each window.  The target's partition
    column holds the window's start.  Loading a window again replaces its rows and leaves other windows alone.
    """
    done, lo = [], start
    while lo < stop:
        hi = min(custom_chunk_end(lo, stop, window_end), stop)
        rows = None
        for s in sources:
            part = load_text_source(table, s, templates, views, lo, hi)
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        table.replace_range(rows, lo.date(), hi.date(), None, days={lo.date()})
        done.append((lo, hi))
        lo = hi
    return done
