"""Grain masks.

A target lists its candidate dimensions in order (the pattern).  A mask has
one bit per pattern column, the first column being the top bit, and a set bit
means the column is absent.  This is the bit order of Spark's ``grouping_id()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_COLUMNS = 63


def bit_of(position: int, width: int) -> int:
    """The bit of pattern column ``position`` (from 0) in a pattern of ``width`` columns."""
    return 1 << (width - 1 - position)


def absent(c: Column, dtype: T.DataType) -> Column:
    """True when a value counts as absent: NULL, 0, NaN, false or exactly ``''``."""
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | (c == F.lit(0)) | F.isnan(c)
    if isinstance(dtype, T.NumericType):
        return c.isNull() | (c == F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return c.isNull() | ~c
    return c.isNull()


def mask_from_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Per-row mask of the given pattern columns: a bit is set for each absent value."""
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"a mask holds at most {MAX_COLUMNS} columns")
    types = {f.name: f.dataType for f in df.schema.fields}
    width = len(columns)
    parts = [F.when(absent(F.col(c), types[c]), F.lit(bit_of(i, width))).otherwise(F.lit(0))
             for i, c in enumerate(columns)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def mask_from_names(pattern: Sequence[str], kept: Sequence[str]) -> int:
    """Mask that keeps exactly the named pattern columns (case-sensitive; unknown names ignored)."""
    keep = set(kept)
    width = len(pattern)
    return sum(bit_of(i, width) for i, c in enumerate(pattern) if c not in keep)


def mask_from_names_col(pattern: Column, kept: Column) -> Column:
    """Column form of :func:`mask_from_names` over array columns."""
    width = F.size(pattern)
    return F.aggregate(
        F.transform(pattern, lambda c, i: F.when(F.array_contains(kept, c), F.lit(0))
                    .otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), width - 1 - i))),
        F.lit(0).cast("long"), lambda acc, x: acc + x)


def decode_mask(mask: int, pattern: Sequence[str]) -> list[str]:
    """The pattern columns a mask keeps, in pattern order."""
    width = len(pattern)
    return [c for i, c in enumerate(pattern) if not mask & bit_of(i, width)]


def decode_mask_col(mask: Column, pattern: Column) -> Column:
    """Column form of :func:`decode_mask`."""
    width = F.size(pattern)
    return F.filter(pattern, lambda c, i: F.call_function("shiftright", mask, width - 1 - i).bitwiseAND(F.lit(1)) == 0)


def resolve_grain(target_mask: int, source_mask: int, target_flexible: bool) -> int | None:
    """Effective grouping mask of a source, or None when a strict target must skip it.

    A strict target loads a source only when the source can supply every
    dimension the target keeps; a flexible target coarsens to what the source
    supplies.
    """
    combined = target_mask | source_mask
    if not target_flexible:
        return target_mask if combined == target_mask else None
    return combined


def stamp_grain(effective: int, row_mask: Column | None = None) -> Column:
    """The mask written on a row: the effective mask, ORed with the row's own when it has one."""
    if row_mask is None:
        return F.lit(effective).cast("long")
    return row_mask.cast("long").bitwiseOR(F.lit(effective).cast("long"))
