"""Several summaries of the same rows, each at its own grain, from one pass over them.

Aggregates are split into parts that add up, such as the sum and the number behind a mean.  The rows are summed once at
the finest grain any summary needs; each coarser one is then added up from the smallest summary that holds its columns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfold.operators.aggregate import Measure
from rollfold.session import stage

_TEMPLATE = re.compile(r"\s*(SUM|COUNT|MIN|MAX|AVG|COUNT\s*\(\s*DISTINCT)\s*\(?\s*\?\s*\)\s*", re.IGNORECASE)


class _Parts:
    """How a measure is stored so that it can be added up: its parts from rows, how they merge, and the measure from them."""

    def __init__(self, m: Measure):
        found = _TEMPLATE.fullmatch(m.template)
        if not found:
            raise ValueError(f"{m.name}: {m.template} cannot be put together from parts")
        kind = found[1].upper()
        self.measure, self.distinct = m, m.source if "DISTINCT" in kind else None
        kinds = {"AVG": ("SUM", "COUNT")}.get(kind, () if self.distinct else (kind,))
        self.parts = {f"{m.name}_{k.lower()}": k for k in kinds}

    def of_rows(self) -> list[Column]:
        return [F.expr(f"{k}(`{self.measure.source}`)").alias(c) for c, k in self.parts.items()]

    def merged(self) -> list[Column]:
        return [F.expr(f"{'SUM' if k == 'COUNT' else k}(`{c}`)").alias(c) for c, k in self.parts.items()]

    def final(self) -> Column:
        if self.distinct:
            return F.count_distinct(self.distinct).alias(self.measure.name)
        total = [F.expr(f"{'SUM' if k == 'COUNT' else k}(`{c}`)") for c, k in self.parts.items()]
        return (total[0] if len(total) == 1 else total[0].cast("double") / total[1]).alias(self.measure.name)


def load_grains(rows: DataFrame, grains: Mapping[str, Sequence[str]], measures: Sequence[Measure], root: str) -> dict[str, DataFrame]:
    """Store one summary per entry of ``grains`` (name and the columns it keeps) below ``root`` and return them.

    Templates may be SUM, COUNT, MIN, MAX, AVG or COUNT(DISTINCT) of ``?``.  A column counted distinct is carried along as a
    column of the parts.  Each result equals grouping ``rows`` by itself; nulls are a group of their own, and a grain
    without columns has one row, or none when there are no rows.
    """
    parts = [_Parts(m) for m in measures]
    counted = {p.distinct for p in parts if p.distinct}
    needed = {name: sorted({*kept, *counted}) for name, kept in grains.items()}
    finest = sorted(set().union(*needed.values()))
    base = stage(rows.groupBy(*finest).agg(*[c for p in parts for c in p.of_rows()]), f"{root}/parts/finest")
    stored = [(base.count(), finest, base)]
    out = {}
    for name in sorted(grains, key=lambda n: -len(needed[n])):
        _, columns, source = min((s for s in stored if set(needed[name]) <= set(s[1])), key=lambda s: s[0])
        if columns != needed[name]:
            source = stage(source.groupBy(*needed[name]).agg(*[c for p in parts for c in p.merged()]), f"{root}/parts/{name}")
            stored.append((source.count(), needed[name], source))
        summary = source.groupBy(*grains[name]).agg(*[p.final() for p in parts], F.count("*").alias("_held")).where("_held > 0")
        out[name] = stage(summary.drop("_held"), f"{root}/{name}")
    return out
