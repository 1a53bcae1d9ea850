"""Walking a forest of named steps linked by predecessor.

Every step first knows its parent. Each round joins a step to the ancestor it
knows, which doubles the distance covered, so the number of rounds grows with
the logarithm of the deepest chain. The walk ends when a round reaches no
further root. Steps on a cycle, or below a missing step, are never reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SEP = " / "
INDENT = "- "


def paths_from_roots(nodes: DataFrame, name: str = "name", parent: str = "predecessor") -> DataFrame:
    """Each reachable node with ``names``, the nodes from its root down to itself."""
    known = nodes.select(F.col(name).alias("name"), F.col(parent).alias("up"), F.array(name).alias("names"))
    reached = known.where("up is null").count()
    while True:
        above = known.select(F.col("name").alias("above"), F.col("up").alias("next"), F.col("names").alias("start"))
        known = known.where("up is null").unionByName(
            known.join(above, F.col("up") == F.col("above")).select(
                "name", F.col("next").alias("up"), F.concat("start", "names").alias("names"))).checkpoint(eager=True)
        now = known.where("up is null").count()
        if now == reached:
            break
        reached = now
    return known.where("up is null").select("name", "names")


def flatten_hierarchy(nodes: DataFrame, name: str = "name", parent: str = "predecessor") -> DataFrame:
    """Each reachable node with ``level`` (roots 1), ``path`` and indented ``label``."""
    return paths_from_roots(nodes, name, parent).select(
        "name", F.size("names").cast("bigint").alias("level"), F.concat(F.lit(PATH_SEP), F.array_join("names", PATH_SEP)).alias("path"),
        F.concat(F.repeat(F.lit(INDENT), F.size("names") - 1), F.col("name")).alias("label"))


def blocked_by_broken(paths: DataFrame, broken: DataFrame) -> DataFrame:
    """What each broken node (column ``name``) holds up: blocked_steps below it, blocked_by and root_cause above it.

    ``paths`` comes from :func:`paths_from_roots`.  blocked_by is the nearest broken node above, root_cause the topmost one
    on the path, the node itself included.
    """
    each = paths.select("name", F.posexplode("names").alias("at", "above"))
    below = each.groupBy("above").agg((F.count("*") - 1).alias("blocked_steps"))
    hit = each.join(broken.select("name"), "name", "left_semi").join(broken.select(F.col("name").alias("above")), "above")
    other = F.when(F.col("above") != F.col("name"), F.col("at"))
    causes = hit.groupBy("name").agg(F.max_by("above", other).alias("blocked_by"), F.min_by("above", "at").alias("root_cause"))
    return causes.join(below.withColumnRenamed("above", "name"), "name")
