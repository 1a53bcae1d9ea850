"""rollfold: keep daily summary tables up to date from many differently shaped sources.

A target is described by its pattern (candidate dimensions), a grain mask and
measures; each source maps onto it.  The library normalises the sources, rolls
them up over time ranges and replaces the affected date partitions, with
incremental refresh, backfill, late-data restatement, revenue-share rules and
reconciliation reports, in batch or with Structured Streaming.  Everything is
expressed with the public DataFrame and Spark SQL APIs.
"""

__version__ = "0.1.0"
