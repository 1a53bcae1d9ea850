"""Jobs: each takes a SparkSession and the folder holding the input tables, and returns a DataFrame.

Jobs that write (refreshes, snapshots, streams) keep their tables in a fresh
folder below ``spark.checkpoint.dir`` and return what readers would see.
"""
