"""The rollup of one time range, and the refresh, restatement, backfill and trial runs built on it.

A refresh computes every pending window in one job: the range from the first
window's start to the last one's end is loaded from all selected
sources at once, each source's aggregate is staged once (one scan per
source), the sources are combined by priority, and the target's date
partitions in the range are replaced.  The result equals a chunk-by-chunk
loop because every group lies inside one window: the target's time column is
a date and windows start at midnight.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.mask import resolve_grain, stamp_grain
from rollfold.functions.timegrid import from_minutes, minutes_since
from rollfold.operators.aggregate import grain_aggregate
from rollfold.operators.filters import conform, source_gate
from rollfold.operators.mutate import fold_upsert, latest_by_priority
from rollfold.plans.readiness import next_checkpoint as checkpoint_rule
from rollfold.plans.spec import SourceSpec, TargetSpec, validate_source_frame
from rollfold.session import stage
from rollfold.sinks.state import CheckpointStore, LoadLog, ReadinessStore, RetiredSources
from rollfold.sinks.table import DateTable

EPOCH = dt.datetime(1970, 1, 1)


class SourceError(RuntimeError):
    """A source failed its check or its load."""


# ---------------------------------------------------------------- chunk plans

def first_step(cadence: str, size: int) -> int:
    """Minutes from the checkpoint to the first chunk start."""
    return size if cadence == "MINUTES" else 60 if cadence == "HOURLY" else 1440


def last_allowed_start(now: dt.datetime, cadence: str, size: int) -> dt.datetime:
    """The latest chunk start not after ``now``: its hour, its day, or its ``size``-minute mark."""
    if cadence == "HOURLY":
        return now.replace(minute=0, second=0, microsecond=0)
    if cadence == "DAILY":
        return dt.datetime(now.year, now.month, now.day)
    m = int((now - EPOCH).total_seconds() // 60)
    return EPOCH + dt.timedelta(minutes=m - m % size)


def chunk_starts(processed: dt.datetime, now: dt.datetime, size: int, cadence: str) -> list[dt.datetime]:
    """Starts of the pending chunks: from the checkpoint plus one step, every ``size`` minutes, up to now."""
    if processed is None:
        raise ValueError("a checkpoint is required")
    first = processed + dt.timedelta(minutes=first_step(cadence, size))
    last = last_allowed_start(now, cadence, size)
    if first > last:
        return []
    n = int((last - first).total_seconds() // 60 // size) + 1
    return [first + dt.timedelta(minutes=size * k) for k in range(n)]


def chunk_plan(spark: SparkSession, processed: dt.datetime, now: dt.datetime, size: int,
               cadence: str) -> DataFrame:
    """The pending chunks as rows ``chunk_index, chunk_start, chunk_end`` (``timestamp_ntz``)."""
    starts = chunk_starts(processed, now, size, cadence)
    if not starts:
        return spark.range(0).select(F.col("id").alias("chunk_index"),
                                     F.lit(None).cast("timestamp_ntz").alias("chunk_start"),
                                     F.lit(None).cast("timestamp_ntz").alias("chunk_end"))
    base = int((starts[0] - EPOCH).total_seconds() // 60)
    idx = spark.range(len(starts)).select(F.col("id").alias("chunk_index"))
    start = from_minutes(F.lit(base) + F.col("chunk_index") * size)
    return idx.select("chunk_index", start.alias("chunk_start"),
                      F.timestamp_add("MINUTE", F.lit(size), start).alias("chunk_end"))


def chunk_assign(ts, first: dt.datetime, size: int):
    """Index of the chunk (counted from ``first``, ``size`` minutes long) that holds ``ts``."""
    base = int((first - EPOCH).total_seconds() // 60)
    return F.floor((minutes_since(ts) - F.lit(base)) / F.lit(size)).cast("long")


# --------------------------------------------------------------- the rollup

@dataclass
class SourcePart:
    """The aggregate of one source, or of a group of sources whose rows carry ``_source``."""

    name: str
    priority: int
    mask: int
    keys: list[str]
    rows: DataFrame
    members: dict[str, int] | None = None

    def member_rows(self) -> list[tuple[int, str, DataFrame]]:
        """``(priority, name, rows)`` of each source in the part."""
        if self.members is None:
            return [(self.priority, self.name, self.rows)]
        return [(pr, n, self.rows.where(F.col("_source") == n).drop("_source")) for n, pr in self.members.items()]


def custom_chunk_end(lo: dt.datetime, hi: dt.datetime, expression: str) -> dt.datetime:
    """Evaluate a window-end expression of ``:lo`` and ``:minutes`` for one chunk."""
    spark = SparkSession.getActiveSession()
    minutes = int((hi - lo).total_seconds() // 60)
    value = spark.sql(f"SELECT CAST({expression} AS TIMESTAMP_NTZ)", args={"lo": lo.isoformat(sep=" "), "minutes": minutes}).first()[0]
    if value is None or value <= lo:
        raise ValueError(f"window end {value} is not after the chunk start {lo}")
    return value


def load_sources(target: TargetSpec, sources: Sequence[SourceSpec], lo: dt.datetime, hi: dt.datetime,
                 trial: bool = False, on_error: str = "raise") -> tuple[list[SourcePart], list[tuple[str, str, str]]]:
    """Per selected source: check, load, coarsen to the grain it can supply, stamp and aggregate.

    Returns the lazy per-source aggregates and ``(source, status, message)``
    events: ``PASS``, ``SKIP`` (grain not available) or ``FAIL``.
    """
    parts, events = [], []
    grouped: dict[int, list[tuple[int, SourceSpec, int]]] = {}
    for priority, s in enumerate(sources):
        if not source_gate(s.enabled, trial):
            continue
        eff = resolve_grain(target.mask, s.mask, target.flexible)
        if eff is None:
            events.append((s.name, "SKIP", f"source mask {s.mask} cannot supply target mask {target.mask}"))
            continue
        try:
            msg = s.check(lo, hi) if s.check is not None else None
            if msg:
                raise SourceError(f"{s.name}: {msg}")
            if s.group is not None and s.unique and eff == s.mask and not target.mask_column and not s.window_end:
                grouped.setdefault(id(s.group), []).append((priority, s, eff))
                events.append((s.name, "PASS", ""))
                continue
            s_hi = custom_chunk_end(lo, hi, s.window_end) if s.window_end else hi
            df = s.load(lo, s_hi)
            kept = target.kept(eff)
            validate_source_frame(df, target, kept)
        except Exception as e:
            if on_error == "raise":
                raise
            events.append((s.name, "FAIL", str(e)))
            continue
        extra = []
        if target.mask_column:
            own = F.col(s.row_mask) if (s.flexible and s.row_mask) else None
            df = df.withColumn(target.mask_column, stamp_grain(eff, own))
            extra = [target.mask_column]
        if s.unique and eff == s.mask and not extra and not s.flexible:
            agg = df
        else:
            agg = grain_aggregate(df, target.pattern, eff, target.measures, extra)
        parts.append(SourcePart(s.name, priority, eff, target.kept(eff) + extra, conform(agg, target.schema)))
        events.append((s.name, "PASS", ""))
    with_source = T.StructType(list(target.schema) + [T.StructField("_source", T.StringType())])
    for members in grouped.values():
        first_priority, first, eff = members[0]
        names = [m[1].name for m in members]
        df = first.group.load(lo, hi, names)
        validate_source_frame(df, target, target.kept(eff))
        parts.append(SourcePart(first.name, first_priority, eff, target.kept(eff), conform(df, with_source),
                                members={m[1].name: m[0] for m in members}))
    parts.sort(key=lambda p: p.priority)
    return parts, events


def union_parts(parts: Sequence[SourcePart]) -> DataFrame:
    """All source aggregates in one frame with ``_source`` and ``_priority``."""
    frames = []
    for p in parts:
        if p.members is None:
            frames.append(p.rows.withColumn("_source", F.lit(p.name)).withColumn("_priority", F.lit(p.priority)))
        else:
            prio = None
            for n, pr in p.members.items():
                prio = F.when(F.col("_source") == n, F.lit(pr)) if prio is None else prio.when(
                    F.col("_source") == n, F.lit(pr))
            frames.append(p.rows.withColumn("_priority", prio))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def combine_parts(target: TargetSpec, parts: Sequence[SourcePart], staged: DataFrame | None = None,
                  loose_text: bool = False, stage_fn=None) -> DataFrame:
    """Combine source aggregates by priority: a later source replaces earlier values on the keys it keeps.

    When every source has the same effective grain the combination is one
    ``max_by`` aggregation; otherwise upserts are folded in order.
    """
    cols = target.schema.fieldNames()
    if len(parts) == 1 and parts[0].members is None:
        # One source: its aggregate already holds one row per key.
        rows = staged.drop("_source", "_priority") if staged is not None else parts[0].rows
        return rows.select(*cols)
    same_grain = len({tuple(p.keys) for p in parts}) == 1
    if same_grain and not loose_text:
        frames = staged if staged is not None else union_parts(parts)
        keys = parts[0].keys
        rest = [c for c in cols if c not in keys and c not in target.measure_names]
        best = latest_by_priority(frames, keys, target.measure_names, "_priority")
        return best.select(*[F.lit(None).cast(target.schema[c].dataType).alias(c) if c in rest else F.col(c)
                             for c in cols])
    spark = parts[0].rows.sparkSession
    empty = spark.createDataFrame([], target.schema)
    ordered = sorted((m + (p.keys,) for p in parts for m in p.member_rows()), key=lambda m: m[0])
    src = []
    for _, name, rows, keys in ordered:
        if staged is not None:
            rows = staged.where(F.col("_source") == name).drop("_source", "_priority")
        src.append((rows.select(*[c for c in keys + target.measure_names]), keys))
    return fold_upsert(empty, src, target.measure_names, loose_text, stage_fn).select(*cols)


def rollup_window(target: TargetSpec, sources: Sequence[SourceSpec], lo: dt.datetime, hi: dt.datetime,
                  trial: bool = False) -> DataFrame:
    """Load ``[lo, hi)`` from every selected source and combine them; nothing is written."""
    parts, _ = load_sources(target, sources, lo, hi, trial)
    if not parts:
        raise ValueError(f"no source of {target.name} can be loaded")
    return combine_parts(target, parts)


# ------------------------------------------------------------- state rules

@dataclass
class TargetStore:
    """Where a target lives: its table, checkpoints, readiness, load log and retired sources."""

    table: DateTable
    checkpoints: CheckpointStore
    readiness: ReadinessStore
    log: LoadLog
    retired: RetiredSources | None = None

    def in_use(self, target: TargetSpec, sources: Sequence[SourceSpec]) -> list[SourceSpec]:
        """The sources with those retired from the target switched off."""
        gone = self.retired.names(target.name) if self.retired else set()
        return [replace(s, enabled=None) if s.name in gone else s for s in sources]


def _day(t: dt.datetime) -> dt.date:
    if t != dt.datetime(t.year, t.month, t.day):
        raise ValueError(f"chunk bound {t} is not at midnight; the target's time column is a date")
    return t.date()


def pending_windows(target: TargetSpec, sources: Sequence[SourceSpec], processed: dt.datetime,
                    now: dt.datetime) -> tuple[list[tuple[dt.datetime, dt.datetime]], list[SourceSpec]]:
    """The windows still to load, one after another without a gap, and the sources to read over them.

    A window is a chunk long unless enabled sources give its end as an expression of its start; the latest such end then
    serves the delete and every source, so no source's rows are deleted without being reloaded.  The last window is the
    one that holds ``now``.
    """
    ends = sorted({s.window_end for s in sources if s.enabled and s.window_end})
    sources = [replace(s, window_end=None) for s in sources]
    size = dt.timedelta(minutes=target.chunk_size)
    starts = chunk_starts(processed, now, target.chunk_size, target.cadence)
    if not ends or not starts:
        return [(lo, lo + size) for lo in starts], sources
    windows, lo, last = [], starts[0], last_allowed_start(now, target.cadence, target.chunk_size)
    while lo <= last:
        windows.append((lo, max(custom_chunk_end(lo, lo + size, e) for e in ends)))
        lo = windows[-1][1]
    return windows, sources


def load_windows(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, windows: Sequence[tuple[dt.datetime, dt.datetime]],
                 run_dir: str, on_error: str = "raise", log_details: bool = True) -> tuple[list[tuple[str, str, str]], DataFrame | None]:
    """Delete and reload neighbouring windows of the target in one job, and log each source's rows per window.

    Returns the events of :func:`load_sources` and the rows of every source as they were stored for this load.
    """
    starts = [lo for lo, _ in windows]
    lo, hi = starts[0], windows[-1][1]
    parts, events = load_sources(target, sources, lo, hi, on_error=on_error)
    event_time = dt.datetime.now().replace(microsecond=0)
    log_rows, staged = [], None
    if parts:
        staged = stage(union_parts(parts), f"{run_dir}/sources")
        per_day = staged.groupBy("_source", target.time_column).count().collect()
        store.table.replace_range(combine_parts(target, parts, staged), _day(lo), _day(hi), None, days={r[1] for r in per_day})
        if log_details:
            counts: dict[tuple[str, int], int] = {}
            for name, day, n in per_day:
                i = bisect_right(starts, dt.datetime.combine(day, dt.time())) - 1
                counts[(name, i)] = counts.get((name, i), 0) + n
            log_rows = [(event_time, target.name, name, s.date(), "PASS", counts.get((name, i), 0), f"chunk {s.date()} loaded")
                        for name, status, _ in events if status == "PASS" for i, s in enumerate(starts)]
    log_rows += [(event_time, target.name, name, s.date(), status, 0, msg)
                 for name, status, msg in events if status != "PASS" for s in starts]
    if log_rows:
        store.log.append(log_rows)
    return events, staged


def refresh(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, now: dt.datetime,
            run_dir: str, on_error: str = "raise", hold_checkpoint: dt.datetime | None = None,
            log_details: bool = True) -> list[tuple[str, str, str]]:
    """Delete and reload every pending window of ``target`` at once, then store the next checkpoint.

    Older rows stay.  With ``on_error="continue"`` a failing source is logged
    as ``FAIL`` and skipped, and the checkpoint is held.  ``hold_checkpoint``
    stores that value instead of the readiness rule (used by restatement).
    """
    sources = store.in_use(target, sources)
    processed = store.checkpoints.get(target.name)
    windows, sources = pending_windows(target, sources, processed, now)
    if not windows:
        return []
    events, _ = load_windows(target, sources, store, windows, run_dir, on_error, log_details)
    if not any(status == "FAIL" for _, status, _ in events):
        if hold_checkpoint is not None:
            new = hold_checkpoint
        else:
            enabled = [s.name for s in sources if s.enabled]
            new = checkpoint_rule(store.readiness.read(target.name), enabled, processed, target.name) \
                .select("new_checkpoint").first()[0]
        store.checkpoints.write(target.name, new)
    return events


def restate(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, now: dt.datetime,
            run_dir: str, lookback_days: int = 60) -> list[tuple[str, str, str]]:
    """Recompute a trailing range so late rows are absorbed; the checkpoint stays at the lookback point."""
    hold = dt.datetime(now.year, now.month, now.day) - dt.timedelta(days=lookback_days)
    store.checkpoints.write(target.name, hold)
    return refresh(target, sources, store, now, run_dir, hold_checkpoint=hold)


def backfill(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, since: dt.datetime,
             now: dt.datetime, run_dir: str) -> list[tuple[str, str, str]]:
    """Rewind the checkpoint to ``since`` and rebuild all later history."""
    store.checkpoints.write(target.name, since)
    return refresh(target, sources, store, now, run_dir)


def refresh_chunk_by_chunk(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, now: dt.datetime, run_dir: str,
                           stop_after: int | None = None) -> list[tuple[dt.datetime, dt.datetime, DataFrame | None]]:
    """Load one window at a time in time order, storing the checkpoint after each.

    A later call resumes from the stored checkpoint.  Returns the windows
    loaded, each with its sources' stored rows; ``stop_after`` stops early (as
    a failure would).
    """
    sources = store.in_use(target, sources)
    step = dt.timedelta(minutes=first_step(target.cadence, target.chunk_size))
    windows, sources = pending_windows(target, sources, store.checkpoints.get(target.name), now)
    done = []
    for lo, hi in windows[:stop_after]:
        _, staged = load_windows(target, sources, store, [(lo, hi)], f"{run_dir}/chunk{len(done)}")
        store.checkpoints.write(target.name, hi - step)
        done.append((lo, hi, staged))
    return done


def retire_source(target: TargetSpec, sources: Sequence[SourceSpec], store: TargetStore, name: str, run_dir: str) -> set[dt.date]:
    """Switch a source off for good and take its figures out of the stored target; returns the days that changed.

    Keys that other sources supply too fall back to the last of those in priority order; keys that only this source
    supplied are deleted.  Days on which that changes nothing are not written.
    """
    if name not in store.retired.names(target.name):
        store.retired.add(target.name, name)
    day = target.time_column
    first, last = store.table.read().agg(F.min(day), F.max(day)).first()
    if first is None:
        return set()
    lo, hi = dt.datetime.combine(first, dt.time()), dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
    own, _ = load_sources(target, [replace(s, enabled=True) for s in sources if s.name == name], lo, hi)
    rest, _ = load_sources(target, store.in_use(target, sources), lo, hi)
    keys = own[0].keys
    supplied = stage(own[0].rows.select(keys).distinct(), f"{run_dir}/supplied")
    held = store.table.read()
    match = lambda a, b: reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])
    fresh = combine_parts(target, rest) if rest else held.where("false")
    fresh = stage(fresh.join(supplied, match(fresh, supplied), "left_semi"), f"{run_dir}/fallback")
    before = held.join(supplied, match(held, supplied), "left_semi")
    days = {r[0] for r in before.exceptAll(fresh).union(fresh.exceptAll(before)).select(day).distinct().collect()}
    if days:
        rows = held.join(supplied, match(held, supplied), "left_anti").unionByName(fresh)
        store.table.replace_days(rows, days, f"{run_dir}/rows")
    return days


def trial_load(target: TargetSpec, sources: Sequence[SourceSpec], current: DataFrame, lo: dt.datetime,
               hi: dt.datetime) -> DataFrame:
    """Rows parked sources would load on ``[lo, hi)``, labelled ``insert`` or ``update``; nothing is written."""
    parts, _ = load_sources(target, sources, lo, hi, trial=True)
    if not parts:
        raise ValueError("no parked source to try")
    rows = combine_parts(target, parts)
    keys = parts[0].keys
    have = current.select(*[F.col(k).alias(f"_h_{k}") for k in keys]).distinct().withColumn("_held", F.lit(True))
    cond = None
    for k in keys:
        e = rows[k].eqNullSafe(have[f"_h_{k}"])
        cond = e if cond is None else cond & e
    j = rows.join(have, cond, "left")
    action = F.when(F.col("_held"), F.lit("update")).otherwise(F.lit("insert")).alias("action")
    return j.select(action, *target.schema.fieldNames())
