"""Joins: lookups with defaults and fallbacks, rate attachment, and fact alignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def lookup_default(fact: DataFrame, dim: DataFrame, on: Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Left join on a composite key; unmapped facts take the defaults (such as id -1)."""
    j = fact.join(dim, list(on), "left")
    return j.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def lookup_fallback(fact: DataFrame, first: DataFrame, first_on: Sequence[str], second: DataFrame,
                    second_on: Sequence[str], column: str) -> DataFrame:
    """Two left joins: the first lookup's value wins over the second's."""
    a = first.select(*first_on, F.col(column).alias("_first"))
    b = second.select(*second_on, F.col(column).alias("_second"))
    j = fact.join(a, list(first_on), "left").join(b, list(second_on), "left")
    return j.withColumn(column, F.coalesce(F.col("_first"), F.col("_second"))).drop("_first", "_second")


def align_facts(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chain full outer joins on the coalesced keys; NULL keys never match, so such rows stay apart."""
    keys = list(keys)
    out = frames[0]
    for n, f in enumerate(frames[1:], 1):
        r = f.select(*[F.col(k).alias(f"_r{n}_{k}") for k in keys], *[c for c in f.columns if c not in keys])
        cond = None
        for k in keys:
            e = out[k] == r[f"_r{n}_{k}"]
            cond = e if cond is None else cond & e
        j = out.join(r, cond, "full")
        out = j.select(*[F.coalesce(F.col(k), F.col(f"_r{n}_{k}")).alias(k) for k in keys],
                       *[c for c in j.columns if c not in keys and not c.startswith(f"_r{n}_")])
    return out


def membership(df: DataFrame, columns: Sequence[str], members: DataFrame, name: str) -> DataFrame:
    """``(columns) IN members`` as a three-valued column ``name``; rows and their number stay.

    True when a row of ``members``, which has as many columns, is equal.  Else null when one could be equal were the nulls
    on either side known, and false when none could.  No job runs before the result is read.
    """
    at, every = range(len(columns)), range(1 << len(columns))
    unknown = lambda cols: sum(F.col(c).isNull().cast("int") * (1 << i) for i, c in zip(at, cols, strict=True))
    # A value and a member can only differ where both are known, so each is looked up by those columns alone.
    known = lambda cols: [F.when(F.col("_value").bitwiseOR(F.col("_member")).bitwiseAND(F.lit(1 << i)) == 0, F.col(c)).alias(f"_k{i}") for i, c in zip(at, cols, strict=True)]
    keys = [f"_k{i}" for i in at]
    masks = F.explode(F.array(*map(F.lit, every)))
    members = members.toDF(*[f"_m{i}" for i in at])
    held = members.distinct().select("*", unknown(members.columns).alias("_member")).withColumn("_value", masks)
    held = held.select("_value", "_member", *known(members.columns)).distinct()
    values = df.select(*[F.col(c).alias(f"_v{i}") for i, c in zip(at, columns, strict=True)]).distinct()
    own = [f"_v{i}" for i in at]
    asked = values.select("*", unknown(own).alias("_value")).withColumn("_member", masks).select("*", *known(own))
    both = ["_value", "_member", *keys]
    asked, held = asked.alias("x"), held.alias("y")
    found = (asked.join(held, reduce(Column.__and__, [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in both]), "left_semi")
             .groupBy(*own).agg(F.max((F.col("_value").bitwiseOR(F.col("_member")) == 0)).alias("_equal")))
    same = reduce(Column.__and__, [df[c].eqNullSafe(found[f"_v{i}"]) for i, c in zip(at, columns, strict=True)])
    flag = F.when(F.col("_equal"), True).when(F.col("_equal").isNull(), False)
    return df.join(found, same, "left").select(*[df[c] for c in df.columns], flag.alias(name))
