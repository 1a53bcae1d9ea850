"""Plans: target specs, the rollup of one range, and refresh, restatement and backfill."""
