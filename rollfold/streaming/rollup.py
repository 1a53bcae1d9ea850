"""Continuous rollups whose late rows still count.

Each micro-batch is summed on its own and its sums are stored under the batch id, by day, with overwrite: a batch
that runs again after a stop replaces what it stored, and small parts are merged into larger ones.  The days the batch touches are then added up from the stored
sums of all batches and replaced whole in the output table.  The output is never read to compute its next version,
so a stop halfway through a write loses nothing, and the stream keeps no state besides its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfold.sinks.table import DateTable
from rollfold.streaming.parts import BatchParts


def rollup_batches(keys: Sequence[Column], sums: Sequence[Column], output: DateTable, partials: str, finish=None):
    """A ``foreachBatch`` function that stores a batch's sums and brings the days it touches up to date.

    ``keys`` include the output's partition column, a date that is never null.  ``sums`` are sums and counts, which add
    up over batches.  ``finish`` maps the totals to the output's columns.
    """
    spark, day = output.spark, output.partition

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*keys).agg(*sums)
        names = rows.columns[:len(keys)]
        add_up = lambda t: t.groupBy(*names).agg(*[F.sum(c).alias(c) for c in rows.columns[len(keys):]])
        parts = BatchParts(spark, partials, day, add_up)
        parts.write(batch_id, rows)
        days = [r[0] for r in parts.batch(batch_id, rows.schema).select(day).distinct().collect()]
        if not days:
            return
        totals = add_up(parts.read(batch_id, rows.schema).where(F.col(day).isin(*days)))
        output.write_days(finish(totals) if finish is not None else totals)

    return write


def stream_rollup(stream: DataFrame, keys: Sequence[Column], sums: Sequence[Column], output: DateTable, checkpoint: str,
                  partials: str, finish=None):
    """Start the continuous rollup of ``stream`` into ``output``; returns the started query."""
    return (stream.writeStream.foreachBatch(rollup_batches(keys, sums, output, partials, finish))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_to_end(query) -> None:
    """Wait until an ``availableNow`` query has processed everything available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
