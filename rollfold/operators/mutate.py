"""Row changes on immutable tables, expressed as functions that return the new table.

``merge_upsert`` replaces the measures of matched rows and inserts new keys;
``fold_upsert`` applies several sources in priority order; ``latest_by_priority``
is the one-shuffle form used when all sources share one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def match_key(df: DataFrame, column: str, loose_text: bool) -> Column:
    """The form of a key column used for matching: text keys read ``''`` as NULL when ``loose_text``."""
    c = F.col(column)
    if loose_text and isinstance(df.schema[column].dataType, T.StringType):
        return F.nullif(c, F.lit(""))
    return c


def merge_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 loose_text: bool = True) -> DataFrame:
    """Upsert ``delta`` into ``target`` on ``keys``.

    NULL equals NULL and, with ``loose_text``, NULL equals ``''`` on text keys.
    A matched target row takes the delta's measures (replaced, even by NULL);
    unmatched delta rows are inserted, with columns the delta lacks as NULL;
    other target rows stay.  A target row matching two delta rows fails the job.
    Keys are never rewritten, so a matched row keeps the target's spelling.
    """
    keys, measures = list(keys), list(measures)
    tcols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in tcols],
                      *[match_key(target, k, loose_text).alias(f"k_{i}") for i, k in enumerate(keys)],
                      F.lit(True).alias("t_hit"))
    dcols = [c for c in delta.columns]
    w = Window.partitionBy(*[f"j_{i}" for i in range(len(keys))])
    d = (delta.select(*[F.col(c).alias(f"d_{c}") for c in dcols],
                      *[match_key(delta, k, loose_text).alias(f"j_{i}") for i, k in enumerate(keys)],
                      F.lit(True).alias("d_hit"))
         .withColumn("d_copies", F.count(F.lit(1)).over(w)))
    cond = None
    for i in range(len(keys)):
        e = t[f"k_{i}"].eqNullSafe(d[f"j_{i}"])
        cond = e if cond is None else cond & e
    j = t.join(d, cond, "full")
    matched = F.col("t_hit") & F.col("d_hit")
    guard = F.when(matched & (F.col("d_copies") > 1),
                   F.raise_error(F.lit("a target row matches two incoming rows")))
    out = []
    for c in tcols:
        dt_ = target.schema[c].dataType
        if c in measures:
            v = F.when(F.col("d_hit"), F.col(f"d_{c}") if c in dcols else F.lit(None)).otherwise(F.col(f"t_{c}"))
        elif c in dcols:
            v = F.when(F.col("t_hit"), F.col(f"t_{c}")).otherwise(F.col(f"d_{c}"))
        else:
            v = F.col(f"t_{c}")
        if c == tcols[0]:
            v = F.when(guard.isNull(), v).otherwise(guard.cast(dt_))
        out.append(v.cast(dt_).alias(c))
    return j.select(*out)


def fold_upsert(target: DataFrame, sources: Sequence[tuple[DataFrame, Sequence[str]]], measures: Sequence[str],
                loose_text: bool = True, stage=None) -> DataFrame:
    """Upsert each ``(delta, keys)`` in order, later sources replacing earlier values on the keys they keep.

    ``stage`` (a ``DataFrame -> DataFrame`` that writes and reads back) keeps
    the plan from doubling with each step.
    """
    out = target
    for delta, keys in sources:
        out = merge_upsert(out, delta, keys, measures, loose_text)
        if stage is not None:
            out = stage(out)
    return out


def latest_by_priority(frames: DataFrame, keys: Sequence[str], measures: Sequence[str],
                       priority: str = "priority") -> DataFrame:
    """For each key, the measures of the highest ``priority`` row (NULL keys equal).

    Equivalent to folding upserts of sources that share one key, in a single
    shuffle: partial ``max_by`` runs before the exchange.
    """
    # Priorities are unique per key, so one max_by per measure picks them all from the same row,
    # and each aggregation buffer stays fixed-width.
    return frames.groupBy(*keys).agg(*[F.max_by(F.col(m), F.col(priority)).alias(m) for m in measures])


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Target plus the mapped rows, with no grouping or matching; equal keys stay separate."""
    return target.unionByName(rows, allowMissingColumns=True)


def update_from(df: DataFrame, other: DataFrame, on: Sequence[str], assignments: dict[str, Column]) -> DataFrame:
    """Update columns from a joined relation; unmatched rows stay.  ``other`` must be unique on ``on``."""
    o = other.withColumn("_hit", F.lit(True))
    j = df.join(o, list(on), "left")
    cols = [F.when(F.col("_hit"), assignments[c]).otherwise(df[c]).alias(c) if c in assignments else
            (F.col(c) if c in on else df[c]) for c in df.columns]
    return j.select(*cols)


def delete_using(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete the rows that match another table."""
    return df.join(other.select(*on).distinct(), list(on), "left_anti")


def guarded_upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str], allowed: DataFrame,
                   allowed_on: Sequence[str]) -> DataFrame:
    """Add change rows whose natural key is new, only where ``allowed`` lists them; existing rows stay."""
    ok = changes.join(allowed, list(allowed_on), "left_semi")
    new = ok.join(table.select(*keys), list(keys), "left_anti")
    return table.unionByName(new, allowMissingColumns=True)


def rekey_migrate(child: DataFrame, parent: DataFrame, natural_key: Sequence[str], parent_id: str,
                  renames: dict[str, str] | None = None, defaults: dict[str, object] | None = None,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Copy rows into a new schema keyed by the parent's id instead of a natural name key.

    Rows join the parent on ``natural_key``; orphans drop out and a parent
    listed twice yields two rows.  ``renames`` maps old to new column names,
    ``defaults`` adds constant columns, and ``drop`` removes columns (the
    natural key columns are replaced by ``parent_id``).
    """
    j = child.join(parent.select(*natural_key, parent_id), list(natural_key), "inner")
    renames, defaults = dict(renames or {}), dict(defaults or {})
    gone = set(natural_key) | set(drop)
    cols = []
    for c in child.columns:
        if c in natural_key:
            if c == natural_key[0]:
                cols.append(F.col(parent_id))
            continue
        if c not in gone:
            cols.append(F.col(c).alias(renames.get(c, c)))
    cols += [F.lit(v).alias(k) for k, v in defaults.items()]
    return j.select(*cols)
