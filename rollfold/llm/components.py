"""Connected components of links between rows, worked out by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.session import new_run_dir, stage


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """node and component (the smallest node it reaches) of every node in ``links`` with columns a and b.

    ``known`` is the result for earlier links; it stands in for them, so they need not be followed again.

    Each step points the neighbours of a node at the smallest node among them, first the larger ones, then the
    smaller ones, until nothing changes. Steps grow with the logarithm of the longest path.
    """
    spark = links.sparkSession
    if known is not None:
        links = links.select("a", "b").union(known.select("node", "component"))
    edges = links.select("a", "b").where("a != b")
    folder, seen, step = new_run_dir(spark, "components"), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Now b < a in every row; keep only the smallest b of each a and tie the others to it.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b")).distinct()
        edges = stage(edges, f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
