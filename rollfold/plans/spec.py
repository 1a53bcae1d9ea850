"""Plain spec objects describing a target and the sources that feed it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollfold.functions.mask import MAX_COLUMNS, decode_mask
from rollfold.operators.aggregate import Measure

CADENCES = ("MINUTES", "HOURLY", "DAILY")


@dataclass(frozen=True)
class TargetSpec:
    """A summary table: pattern columns, grain mask, measures, schema and chunking.

    ``mask`` has one bit per pattern column, first column on top, 1 = absent.
    A ``flexible`` target coarsens to what each source supplies and labels rows
    in ``mask_column``; a strict one skips sources that cannot supply its grain.
    ``time_column`` is the target's date column; ``chunk_size`` is in minutes.
    """

    name: str
    pattern: tuple[str, ...]
    mask: int
    measures: tuple[Measure, ...]
    schema: T.StructType
    flexible: bool = False
    mask_column: str | None = None
    time_column: str = "data_date"
    chunk_size: int = 1440
    cadence: str = "DAILY"
    required: tuple[str, ...] = ()

    def __post_init__(self):
        if len(self.pattern) > MAX_COLUMNS:
            raise ValueError(f"at most {MAX_COLUMNS} pattern columns")
        if self.cadence not in CADENCES:
            raise ValueError(f"unknown cadence {self.cadence}")
        names = set(self.schema.fieldNames())
        for c in list(self.pattern) + [m.name for m in self.measures]:
            if c not in names:
                raise ValueError(f"{c} is not a column of target {self.name}")
        if self.mask_column and self.mask_column not in names:
            raise ValueError(f"mask column {self.mask_column} is not in the schema")

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    def kept(self, mask: int) -> list[str]:
        return decode_mask(mask, self.pattern)


@dataclass(frozen=True)
class SourceSpec:
    """One source of a target.

    ``load(lo, hi)`` returns the source's rows for ``[lo, hi)`` already in the
    target's vocabulary (the transformation and window filter applied).
    ``enabled`` is True (loaded), False (parked, tried by trial runs) or None
    (never loaded).  ``row_mask`` names a column holding each row's own mask
    for a flexible source.  ``check(lo, hi)`` may return an error message that
    fails the source before anything is written.  ``unique`` declares that
    the loaded rows already hold one row per key of the source's grain, so
    the rollup need not group them again.  ``window_end`` is an optional
    Spark SQL expression of ``:lo`` (chunk start) and ``:minutes`` (chunk
    size) giving the end of the window this source is read over, for sources
    whose data lag or lead the chunk.  Sources with the same ``group`` come
    from one shared frame: ``group.load(lo, hi, names)`` returns the rows of
    the named members with a ``_source`` column, so the rollup reads that
    frame once for all of them.  ``ready(now)`` returns one row with
    ``latest_day``, the latest day of data that had arrived by ``now``; the
    source's ready time is the day before it (see ``plans.readiness``).
    """

    name: str
    load: Callable[[dt.datetime, dt.datetime], DataFrame]
    mask: int = 0
    flexible: bool = False
    row_mask: str | None = None
    enabled: bool | None = True
    check: Callable[[dt.datetime, dt.datetime], str | None] | None = field(default=None, compare=False)
    unique: bool = False
    window_end: str | None = None
    group: "SourceGroup | None" = field(default=None, compare=False)
    ready: Callable[[dt.datetime], DataFrame] | None = field(default=None, compare=False)


class SourceGroup:
    """Several sources served by one frame; members are told apart by ``_source``."""

    def load(self, lo: dt.datetime, hi: dt.datetime, names: Sequence[str]) -> DataFrame:
        raise NotImplementedError

    def ready(self, now: dt.datetime, names: Sequence[str]) -> DataFrame | None:
        """``source_name, latest_day`` of the named members in one pass, or None when the group has no rule."""
        return None


def validate_source_frame(df: DataFrame, target: TargetSpec, kept: Sequence[str]) -> None:
    """Fail before any job runs when a source lacks a column it must supply."""
    names = set(df.columns)
    missing = [c for c in list(kept) + [m.source for m in target.measures] if c not in names]
    if missing:
        raise ValueError(f"source lacks columns {missing}")
