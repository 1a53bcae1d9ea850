"""Screening the raw spend feed as it streams in.

Each micro-batch is split: rows whose account is unknown, or whose figures
cannot be read, go to the quarantine table with a reason; the others go on
to the loading table.  Both are written per batch id with overwrite, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.sources import feeds

_TOGETHER = 100_000  # rows of one account that one task joins


def screen_feed(batch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Feed rows with ``reason``: ``no_account``, ``bad_metric`` or NULL for rows that can be loaded."""
    rules = list(feeds.FEED_RULES.values())
    # Rows of a very busy account, or of none, are dealt over several pieces, so that no task joins them all. At most one
    # account per _TOGETHER rows is busy, so these are few; they are looked for once, though both sides of the join need them.
    busy = (batch.groupBy(feeds.feed_account().alias("_busy"), F.col("provider_id").alias("_from"))
            .agg(F.ceil(F.count("*") / _TOGETHER).alias("_pieces")).where("_pieces > 1"))
    busy = F.broadcast(batch.sparkSession.createDataFrame(busy.collect(), busy.schema))
    known = (accounts.select(F.col("account_id").alias("_acc"), F.col("provider_id").alias("_prov")).distinct()
             .join(busy, (F.col("_acc") == F.col("_busy")) & (F.col("_prov") == F.col("_from")), "left")
             .select("_acc", "_prov", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)).alias("_at"),
                     F.lit(True).alias("_known")))
    cleaned = (feeds.clean_feed_rows(batch, rules, strict=False)
               .join(busy, F.col("account").eqNullSafe(F.col("_busy")) & (F.col("provider_id") == F.col("_from")), "left")
               .withColumn("_piece", F.coalesce(F.pmod(F.xxhash64(*batch.columns), "_pieces"), F.lit(0))))
    j = cleaned.join(known, (F.col("account") == F.col("_acc")) & (F.col("provider_id") == F.col("_prov"))
                     & (F.col("_piece") == F.col("_at")), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("no_account"))
              .when(F.col("bad_key").isNotNull(), F.lit("bad_metric")))
    return j.select(*batch.columns, reason.alias("reason"))


def quarantine_batches(accounts: DataFrame, quarantine: str, loading: str):
    """A ``foreachBatch`` function writing each batch's rejected and accepted rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        screened = screen_feed(batch, accounts).persist()
        screened.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        screened.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
            .parquet(f"{loading}/batch={batch_id}")
        screened.unpersist()
    return write
