"""Cleaning of loosely typed metric values.

Feeds deliver figures as JSON numbers or as text such as ``"12"``,
``"$1,234.50"`` or ``"2,500,000"``.  Text is cleaned with built-in
expressions only: outer ``$`` stripped, commas removed, blank read as zero.
Values are carried as decimals so sums do not depend on partition order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,12)"
COUNT = "decimal(38,0)"


def money_text(c: Column) -> Column:
    """Money text with outer ``$`` stripped and all commas removed; blank is NULL."""
    # Most texts hold neither, and looking for them costs far less than removing them.
    plain = F.replace(F.btrim(c, F.lit("$")), F.lit(","), F.lit(""))
    return F.nullif(F.when(c.contains("$") | c.contains(","), plain).otherwise(c), F.lit(""))


def clean_count(c: Column, strict: bool = True) -> Column:
    """A count: outer ``$`` and commas removed, blank or missing gives 0, otherwise an integer.

    Text is cast through ``decimal(38,0)`` (so ``"2.5"`` rounds to 3).  With
    ``strict`` a value that is not a number fails the job; otherwise it is NULL.
    """
    return read_number(money_text(c), COUNT, strict)


def read_number(t: Column, kind: str, strict: bool = True) -> Column:
    """The number of type ``kind`` that a text cleaned by :func:`money_text` holds; NULL text gives 0."""
    return F.when(t.isNull(), F.lit(0).cast(kind)).otherwise(t.cast(kind) if strict else t.try_cast(kind))


def share_of(divisor: int) -> Column:
    """One part of ``divisor`` (up to a million) as a decimal; multiplying by it keeps more places than dividing."""
    return F.lit(Decimal(1) / divisor).cast("decimal(7,6)")


def clean_money(c: Column, divisor: int = 1, strict: bool = True) -> Column:
    """Money: outer ``$`` and commas removed, blank or missing gives 0.

    ``divisor`` turns micro-units into units (1,000,000).  With ``strict`` a
    value that is still not a number fails the job; otherwise it is NULL.
    """
    v = read_number(money_text(c), MONEY, strict)
    if divisor != 1:
        v = (v * share_of(divisor)).cast(MONEY)
    return v
