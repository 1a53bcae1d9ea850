"""Reports over the scheduled steps, their run history and the load log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.timegrid import ntz, seconds_between, whole_seconds_between
from rollfold.operators.hierarchy import blocked_by_broken, flatten_hierarchy, paths_from_roots
from rollfold.operators.reports import last_completion as completion_of, latest_per_key, recent_rows
from rollfold.session import read_table

# Steps flagged as core in the status report.
CORE_TASKS = ("BIX.LOADING.BIRCH_LOAD_0001", "BIX.REPORTS.COBALT_SWAP_0002", "BIX.CTRL.DELTA_PUBLISH_0003")
STATUS_NOW = dt.datetime(2024, 4, 1)


def task_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """The forest of steps walked from its roots: level, path and indented label of each reachable step."""
    return flatten_hierarchy(read_table(spark, folder, "task_nodes"))


def latest_runs(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Per step, the latest run scheduled before ``now`` that is not still executing, with its duration."""
    kept = runs.where((F.col("scheduled_time") < ntz(now)) & (F.col("state") != "EXECUTING"))
    last = latest_per_key(kept, ["name"], ["scheduled_time", "run_id"])
    return last.select("name", "run_id", "state", "error_message", "scheduled_time", "completed_time",
                       "next_scheduled_time",
                       whole_seconds_between(F.col("scheduled_time"), F.col("completed_time"))
                       .cast("bigint").alias("duration_in_second"))


def latest_run_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """Latest finished or scheduled-past run of each step at 2024-04-01, with its duration in seconds."""
    return latest_runs(read_table(spark, folder, "task_runs"), STATUS_NOW)


LATEST_RUN_PER_TASK_SQL = """
SELECT name, run_id, state, error_message, scheduled_time, completed_time, next_scheduled_time,
       date_diff('second', date_trunc('second', scheduled_time), date_trunc('second', completed_time)) AS duration_in_second
FROM task_runs WHERE scheduled_time < TIMESTAMP '2024-04-01' AND state <> 'EXECUTING'
QUALIFY row_number() OVER (PARTITION BY name ORDER BY scheduled_time DESC, run_id DESC) = 1
"""


def task_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every step with its place in the hierarchy, its state and its latest run, in hierarchy order."""
    nodes = read_table(spark, folder, "task_nodes")
    tree = flatten_hierarchy(nodes)
    last = latest_runs(read_table(spark, folder, "task_runs"), STATUS_NOW)
    j = nodes.join(tree, "name", "left").join(
        last.select("name", F.col("state").alias("state_of_last_run"), "duration_in_second", "scheduled_time",
                    "completed_time", "next_scheduled_time", F.lit(True).alias("_ran")), "name", "left")
    core = F.when(~F.coalesce(F.col("_ran"), F.lit(False)), F.lit(None).cast("string")) \
        .when(F.col("name").isin(*CORE_TASKS), F.lit("YES")).otherwise(F.lit("   "))
    return j.select("name", "label", "level", "schedule", "state", "state_of_last_run", core.alias("core_task"),
                    "duration_in_second", "scheduled_time", "completed_time", "next_scheduled_time") \
        .orderBy(F.col("path").asc_nulls_last(), F.col("level"), F.col("name"))


def failure_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every suspended or failed step, how many steps it holds up, and which broken step above it to mend first."""
    nodes = read_table(spark, folder, "task_nodes")
    paths = paths_from_roots(nodes)
    last = latest_runs(read_table(spark, folder, "task_runs"), STATUS_NOW).select("name", F.col("state").alias("run_state"))
    reason = F.when(F.col("state") == "suspended", F.col("state")).when(F.col("run_state").isin("FAILED", "CANCELLED"), F.col("run_state"))
    broken = (nodes.select("name", "state").join(last, "name", "left").join(paths, "name")
              .select("name", F.size("names").cast("bigint").alias("level"), reason.alias("reason")).where("reason is not null"))
    return broken.join(blocked_by_broken(paths, broken), "name").select(
        "name", "level", "reason", "blocked_steps", "blocked_by", "root_cause")


FAILURE_IMPACT_REPORT_SQL = """
WITH RECURSIVE tree AS (
  SELECT name, [name] AS names FROM task_nodes WHERE predecessor IS NULL
  UNION ALL SELECT n.name, list_append(t.names, n.name) FROM task_nodes n JOIN tree t ON n.predecessor = t.name
), last AS (
  SELECT name, state FROM task_runs WHERE scheduled_time < TIMESTAMP '2024-04-01' AND state <> 'EXECUTING'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY scheduled_time DESC, run_id DESC) = 1
), broken AS (
  SELECT t.name, t.names, CASE WHEN n.state = 'suspended' THEN n.state ELSE l.state END AS reason
  FROM tree t JOIN task_nodes n USING (name) LEFT JOIN last l USING (name)
  WHERE n.state = 'suspended' OR l.state IN ('FAILED', 'CANCELLED')
)
SELECT name, CAST(len(names) AS BIGINT) AS level, reason,
       (SELECT COUNT(*) FROM tree t WHERE list_contains(t.names, b.name)) - 1 AS blocked_steps,
       (SELECT arg_max(o.name, len(o.names)) FROM broken o WHERE o.name <> b.name AND list_contains(b.names, o.name)) AS blocked_by,
       (SELECT arg_min(o.name, len(o.names)) FROM broken o WHERE list_contains(b.names, o.name)) AS root_cause
FROM broken b
"""


def last_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Latest completion of one step among its runs scheduled in the past day; unfinished runs last."""
    name, now = "BIX.CTRL.ALPHA_DETECT_0000", dt.datetime(2024, 3, 31, 12, 0)
    runs = read_table(spark, folder, "task_runs")
    return completion_of(runs, name, now - dt.timedelta(days=1), now).select(
        "name", "run_id", "state", "scheduled_time", "completed_time")


LAST_COMPLETION_SQL = """
SELECT name, run_id, state, scheduled_time, completed_time FROM task_runs
WHERE name = 'BIX.CTRL.ALPHA_DETECT_0000' AND scheduled_time >= TIMESTAMP '2024-03-30 12:00'
  AND scheduled_time < TIMESTAMP '2024-03-31 12:00'
ORDER BY completed_time DESC NULLS LAST, run_id DESC LIMIT 1
"""


def normalized_status(c):
    """Load-log status trimmed and upper-cased, with old spellings mapped: SUCCESS is PASS, ERROR is FAIL."""
    s = F.upper(F.trim(c))
    return F.when(s == "SUCCESS", F.lit("PASS")).when(s == "ERROR", F.lit("FAIL")).otherwise(s)


def recent_load_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most recent failed load steps across the status spellings of old and new loaders."""
    log = read_table(spark, folder, "load_log")
    fails = log.where(normalized_status(F.col("event_status")) == "FAIL")
    return recent_rows(fails, [F.col("event_time").desc(), F.col("event_id").desc()], 20).select(
        "event_id", "event_time", "event_target", "event_source", "event_status", "event_state")


RECENT_LOAD_FAILURES_SQL = """
SELECT event_id, event_time, event_target, event_source, event_status, event_state FROM load_log
WHERE upper(trim(event_status)) IN ('FAIL', 'ERROR') ORDER BY event_time DESC, event_id DESC LIMIT 20
"""


def load_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load-log steps counted per target, source and normalised status, with the latest time."""
    log = read_table(spark, folder, "load_log")
    return log.groupBy("event_target", "event_source", normalized_status(F.col("event_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("steps"), F.max("event_time").alias("last_time"))


LOAD_STATUS_SUMMARY_SQL = """
SELECT event_target, event_source,
       CASE upper(trim(event_status)) WHEN 'SUCCESS' THEN 'PASS' WHEN 'ERROR' THEN 'FAIL' ELSE upper(trim(event_status)) END
       AS status, COUNT(*) AS steps, MAX(event_time) AS last_time
FROM load_log GROUP BY ALL
"""


def run_duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per step: runs, failures, completed runs and their mean and longest duration in seconds."""
    runs = read_table(spark, folder, "task_runs")
    secs = seconds_between(F.col("scheduled_time"), F.col("completed_time"))
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum((F.col("state") == "FAILED").cast("long")).alias("failed"),
        F.count("completed_time").alias("completed"),
        F.round(F.avg(secs), 2).cast("double").alias("avg_seconds"),
        F.round(F.max(secs), 2).cast("double").alias("max_seconds"))


RUN_DURATION_SUMMARY_SQL = """
SELECT name, COUNT(*) AS runs, SUM(CASE WHEN state = 'FAILED' THEN 1 ELSE 0 END) AS failed, COUNT(completed_time) AS completed,
       CAST(ROUND(AVG((epoch_us(completed_time) - epoch_us(scheduled_time))::DECIMAL(38,6) / 1000000), 2) AS DOUBLE) AS avg_seconds,
       CAST(ROUND(MAX((epoch_us(completed_time) - epoch_us(scheduled_time))::DECIMAL(38,6) / 1000000), 2) AS DOUBLE) AS max_seconds
FROM task_runs GROUP BY ALL
"""


TASK_HIERARCHY_SQL = """
WITH RECURSIVE h(name, level, path) AS (
  SELECT name, 1, ' / ' || name FROM task_nodes WHERE predecessor IS NULL
  UNION ALL
  SELECT c.name, h.level + 1, h.path || ' / ' || c.name FROM task_nodes c JOIN h ON c.predecessor = h.name)
SELECT name, CAST(level AS BIGINT) AS level, path, repeat('- ', CAST(level - 1 AS INTEGER)) || name AS label FROM h
"""

TASK_STATUS_REPORT_SQL = f"""
WITH RECURSIVE h(name, level, path) AS (
  SELECT name, 1, ' / ' || name FROM task_nodes WHERE predecessor IS NULL
  UNION ALL
  SELECT c.name, h.level + 1, h.path || ' / ' || c.name FROM task_nodes c JOIN h ON c.predecessor = h.name),
last AS ({LATEST_RUN_PER_TASK_SQL})
SELECT n.name, repeat('- ', CAST(h.level - 1 AS INTEGER)) || n.name AS label, CAST(h.level AS BIGINT) AS level,
       n.schedule, n.state, last.state AS state_of_last_run,
       CASE WHEN last.name IS NULL THEN NULL WHEN n.name IN ('BIX.LOADING.BIRCH_LOAD_0001', 'BIX.REPORTS.COBALT_SWAP_0002',
            'BIX.CTRL.DELTA_PUBLISH_0003') THEN 'YES' ELSE '   ' END AS core_task,
       last.duration_in_second, last.scheduled_time, last.completed_time, last.next_scheduled_time
FROM task_nodes n LEFT JOIN h ON h.name = n.name LEFT JOIN last ON last.name = n.name
"""
