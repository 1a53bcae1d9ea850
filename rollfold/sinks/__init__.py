"""Sinks: date-partitioned targets, snapshots, append-only state and the load log."""
