"""Revenue-share jobs: rules read once, paired with revenue rows on product line and network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollfold.functions import shares as S
from rollfold.session import read_table


def parsed_rules(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_rules(read_table(spark, folder, "share_rules"))


def share_flat_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule read as a flat share: a JSON number is the share, anything else has none."""
    return parsed_rules(spark, folder).select("rule_id", S.share_flat().alias("share"))


def share_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's shape, and whether it can never give a share."""
    return parsed_rules(spark, folder).select("rule_id", F.col("rule_shape").alias("shape"),
                                              F.col("rule_dead").alias("dead"))


def rule_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows paired with every rule of their product line and network (rules without text left out).

    Rules are parsed once, before the join; the join runs on the two keys and
    Spark broadcasts the rules when their size allows.
    """
    rules = parsed_rules(spark, folder).where(F.col("rule").isNotNull()).drop("valid_from")
    rev = read_table(spark, folder, "revenue_daily")
    return rev.join(rules, ["product_line_id", "network_name_id"], "inner")


def _per_rule(pairs: DataFrame, share: Column) -> DataFrame:
    p = pairs.withColumn("_share", share)
    amount = F.col("gross_revenue") * F.col("_share")
    return p.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.sum(F.col("_share").isNull().cast("long")).alias("null_share_rows"),
        F.sum(amount).alias("share_amount"))


def share_tiered_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Tiered rules applied to each row's revenue, totalled per rule."""
    pairs = rule_pairs(spark, folder)
    return _per_rule(pairs, S.share_tiered(F.col("gross_revenue")))


def share_keyed_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country-keyed rules with the ``(OTHERS)`` fallback, totalled per rule."""
    return _per_rule(rule_pairs(spark, folder), S.share_keyed(F.col("country_code")))


def share_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Device-keyed rules with the ``other`` fallback, totalled per rule."""
    return _per_rule(rule_pairs(spark, folder), S.share_by_device(F.col("device_type")))


def partner_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payout: revenue times the share each applicable rule gives, per day, product line and network."""
    p = rule_pairs(spark, folder).withColumn("_share", S.share_by_shape(F.col("gross_revenue"),
                                                                         F.col("country_code")))
    return p.groupBy(F.to_date("data_ts").alias("data_date"), "product_line_id", "network_name_id").agg(
        F.sum("gross_revenue").alias("revenue"), F.sum(F.col("gross_revenue") * F.col("_share")).alias("payout"),
        F.count_distinct("rule_id").alias("rules"))


def share_in_force() -> Column:
    """The share that a parsed rule gives one revenue row by the rule's shape; NULL for shapes that hold no share."""
    shape = F.col("rule_shape")
    return (F.when(shape == "number", F.col("flat_share")).when(shape == "tiers", S.share_tiered(F.col("gross_revenue")))
            .when(shape == "keyed", S.share_keyed(F.col("country_code")))
            .when(shape == "device", S.share_by_device(F.col("device_type"))))


def partner_settlement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, product line and network: revenue, the payout owed by the rule in force each day, and uncovered revenue."""
    return settle(read_table(spark, folder, "revenue_daily"), read_table(spark, folder, "share_rules"))


def settle(revenue: DataFrame, rules: DataFrame) -> DataFrame:
    """Revenue settled by the newest rule valid at its time; of rules valid from one moment, the largest rule_id counts.

    Each rule gets the time at which the next one replaces it, so a revenue row meets one rule at most.
    """
    key = ["product_line_id", "network_name_id"]
    newest = rules.groupBy(*key, "valid_from").agg(F.max_by(F.struct("rule_id", "rule"), "rule_id").alias("r"))
    until = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    spans = S.parse_rules(newest.select(*[F.col(k).alias(f"of_{k}") for k in key], "r.*", "valid_from", until.alias("valid_until")))
    ts = F.col("data_ts")
    held = revenue.join(spans, (F.col("product_line_id") == F.col("of_product_line_id"))
                        & (F.col("network_name_id") == F.col("of_network_name_id")) & (ts >= F.col("valid_from"))
                        & (F.col("valid_until").isNull() | (ts < F.col("valid_until"))), "left").withColumn("share", share_in_force())
    amount, share = F.col("gross_revenue"), F.col("share")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return held.groupBy(F.trunc("data_ts", "month").alias("month_start"), *key).agg(
        F.sum(amount).alias("revenue"), total(amount * share).alias("payout"),
        total(F.when(share.isNull(), amount)).alias("uncovered_revenue"),
        F.count_distinct(F.when(share.isNotNull(), F.col("rule_id"))).alias("rules"))


SHARE_FLAT_APPLY_SQL = """
SELECT rule_id, CASE WHEN json_type(rule::JSON) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rule AS DOUBLE) END AS share
FROM share_rules
"""
