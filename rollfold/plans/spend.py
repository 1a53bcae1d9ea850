"""The daily buy-side spend target and its sources.

Sources in priority order: hand-entered spend, the raw feed's providers, and
won auctions.  A later source replaces earlier values on a shared key.  All
feed providers are cleaned and summed per day and account in one scan of the
raw feed, staged once per loaded range, and each provider's source reads its
slice of that stage; a provider whose values cannot be read fails its check
before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.functions.mask import mask_from_names
from rollfold.functions.timegrid import ntz
from rollfold.operators.aggregate import Measure
from rollfold.plans.readiness import latest_day
from rollfold.plans.rollup import TargetStore
from rollfold.plans.spec import SourceGroup, SourceSpec, TargetSpec
from rollfold.session import read_table, stage
from rollfold.sinks.state import CheckpointStore, LoadLog, ReadinessStore, RetiredSources
from rollfold.sinks.table import DateTable
from rollfold.sources import feeds

SPEND_SCHEMA = T.StructType([
    T.StructField("data_date", T.DateType()),
    T.StructField("product_line_id", T.LongType()),
    T.StructField("bi_account_id", T.LongType()),
    T.StructField("network_name_id", T.LongType()),
    T.StructField("network_type_id", T.LongType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType()),
])

SPEND_PATTERN = ("data_date", "product_line_id", "bi_account_id", "network_name_id", "network_type_id",
                 "contract_id", "currency_code", "conversion_rate")
SPEND_KEY = [c for c in SPEND_PATTERN if c != "contract_id"]
SPEND_TARGET = "spend_daily"

# Enabled feed providers of the spend target in priority order, and the parked one.
ENABLED_FEEDS = (12, 13, 14, 16, 21, 23, 31, 34, 41, 44, 52)
PARKED_FEEDS = (47,)
MANUAL_SOURCE = "manual"
AUCTION_SOURCE = "auction"
BILLED_SOURCE = "billed"  # invoice lines, for targets that list it in their order
DEFAULT_ORDER = (MANUAL_SOURCE, *[f"feed_{p}" for p in ENABLED_FEEDS], AUCTION_SOURCE)

# Chunking of the spend target: 91-day chunks, refreshed daily.
CHUNK_MINUTES = 131_040


def spend_target(chunk_minutes: int = CHUNK_MINUTES) -> TargetSpec:
    """Daily grain by account, network, currency and rate; the contract id is not loaded."""
    return TargetSpec(
        name=SPEND_TARGET, pattern=SPEND_PATTERN,
        mask=mask_from_names(SPEND_PATTERN, SPEND_KEY),
        measures=(Measure("impressions", "impressions"), Measure("clicks", "clicks"), Measure("spend", "spend")),
        schema=SPEND_SCHEMA, chunk_size=chunk_minutes, cadence="DAILY", required=("data_date", "bi_account_id"))


@dataclass(frozen=True)
class SpendInputs:
    """The tables the spend sources read.

    ``feed_sums``, where given, is read in place of ``feed``: its rows already cleaned and summed by
    :func:`rollfold.sources.feeds.presum`.
    """

    feed: DataFrame
    manual: DataFrame
    auctions: DataFrame
    accounts: DataFrame
    networks: DataFrame
    rates: DataFrame
    billed: DataFrame | None = None
    feed_sums: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SpendInputs":
        t = lambda n: read_table(spark, folder, n)
        return cls(t("spend_feed"), t("manual_spend"), t("auction_events"), t("ad_accounts"),
                   t("provider_networks"), t("fx_rates"))

    @classmethod
    def with_billed(cls, spark: SparkSession, folder: str) -> "SpendInputs":
        """The same tables and the invoice lines."""
        return replace(cls.from_folder(spark, folder), billed=read_table(spark, folder, "billed_spend"))

    def tables(self) -> dict[str, DataFrame]:
        """The tables by name; invoice lines only where they are read."""
        return {f.name: t for f in fields(self) if (t := getattr(self, f.name)) is not None}

    def loaded_before(self, when: dt.datetime) -> "SpendInputs":
        """The feed as it stood when only rows loaded before ``when`` had arrived."""
        return replace(self, feed=self.feed.where(F.col("loaded_at") < ntz(when)))


class FeedStage:
    """All feed providers cleaned, summed per day and account and mapped to accounts, once per range.

    With ``strict`` (the default) the mapped rows stay lazy: an unreadable
    value fails the job that first reads them, which happens before the
    target is touched, and the providers' sources share one scan because
    Spark reuses the common exchange.  Otherwise the summed rows are
    staged once with the number of unreadable rows in each group, so each
    provider can be checked, and skipped, on its own.
    """

    def __init__(self, inputs: SpendInputs, providers: Sequence[int], run_dir: str, strict: bool = True):
        self.inputs = inputs
        self.providers = list(providers)
        self.rules = [feeds.FEED_RULES[p] for p in providers]
        self.run_dir = run_dir
        self.strict = strict
        self._frames: dict[tuple, DataFrame] = {}
        self._bad: dict[tuple, dict[int, int]] = {}

    def get(self, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        key = (lo, hi)
        if key not in self._frames and self.inputs.feed_sums is not None:
            self._frames[key] = self._map(self.inputs.feed_sums.where(feeds.in_window(F.col("data_date"), lo, hi)))
        if key not in self._frames:
            rows = feeds.clean_feed_rows(feeds.select_feed(self.inputs.feed, self.rules, lo, hi), self.rules,
                                         strict=self.strict)
            extra = [] if self.strict else [F.sum(F.col("bad_key").isNotNull().cast("long")).alias("bad_rows")]
            pre = feeds.presum(rows, extra)
            self._bad[key] = {}
            if not self.strict:
                pre = stage(pre, f"{self.run_dir}/feed_stage_{lo:%Y%m%d%H%M}_{hi:%Y%m%d%H%M}")
                bad = pre.where("bad_rows > 0").groupBy("provider_id").agg(F.sum("bad_rows")).collect()
                self._bad[key] = {r[0]: r[1] for r in bad}
                pre = pre.drop("bad_rows")
            self._frames[key] = self._map(pre)
        return self._frames[key]

    def _map(self, pre: DataFrame) -> DataFrame:
        return feeds.map_feed_accounts(feeds.drop_all_zero_groups(pre, self.rules), self.inputs.accounts,
                                       self.inputs.networks, self.inputs.rates, self.rules, with_provider=True)

    def check(self, provider: int, lo: dt.datetime, hi: dt.datetime) -> str | None:
        if self.strict:
            return None
        self.get(lo, hi)
        bad = self._bad[(lo, hi)].get(provider)
        return f"{bad} rows with metric values that are not numbers" if bad else None

    def load(self, provider: int, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        return self.get(lo, hi).where(F.col("provider_id") == provider).drop("provider_id")


class FeedGroup(SourceGroup):
    """The feed providers of a :class:`FeedStage` as one group of sources."""

    def __init__(self, feed_stage: FeedStage):
        self.feed_stage = feed_stage

    def load(self, lo: dt.datetime, hi: dt.datetime, names: Sequence[str]) -> DataFrame:
        ids = [int(n.split("_")[1]) for n in names]
        rows = self.feed_stage.get(lo, hi).where(F.col("provider_id").isin(*ids))
        return rows.withColumn("_source", F.concat(F.lit("feed_"), F.col("provider_id").cast("string"))) \
            .drop("provider_id")

    def ready(self, now: dt.datetime, names: Sequence[str]) -> DataFrame:
        """Latest day per provider among feed rows loaded by ``now``, in one pass over the feed."""
        ids = [int(n.split("_")[1]) for n in names]
        feed = self.feed_stage.inputs.feed.where(F.col("provider_id").isin(*ids))
        name = F.concat(F.lit("feed_"), F.col("provider_id").cast("string"))
        return latest_day(feed, name, now, arrival="loaded_at")


def spend_sources(inputs: SpendInputs, run_dir: str, order: Sequence[str] = DEFAULT_ORDER,
                  parked: Sequence[str] = tuple(f"feed_{p}" for p in PARKED_FEEDS),
                  strict: bool = True) -> list[SourceSpec]:
    """Sources of the spend target: ``order`` lists enabled ones by priority, ``parked`` those for trials.

    ``strict=False`` checks each feed provider on its own so that a refresh
    that continues on errors can skip just the failing one.
    """
    names = list(order) + [p for p in parked if p not in order]
    providers = [int(n.split("_")[1]) for n in names if n.startswith("feed_")]
    stage_ = FeedStage(inputs, providers, run_dir, strict)
    group = FeedGroup(stage_)
    # Every source supplies the whole key but no contract id.
    mask = mask_from_names(SPEND_PATTERN, SPEND_KEY)
    out = []
    for n in names:
        enabled = n in order
        if n == MANUAL_SOURCE:
            out.append(SourceSpec(n, lambda lo, hi: feeds.normalize_manual(
                inputs.manual, inputs.accounts, inputs.rates, lo, hi), mask=mask, enabled=enabled, unique=True,
                ready=lambda now: latest_day(inputs.manual, F.lit(MANUAL_SOURCE), now).drop("source_name")))
        elif n == AUCTION_SOURCE:
            out.append(SourceSpec(n, lambda lo, hi: feeds.normalize_auctions(
                inputs.auctions, inputs.accounts, inputs.rates, lo, hi), mask=mask, enabled=enabled, unique=True,
                ready=lambda now: latest_day(inputs.auctions, F.lit(AUCTION_SOURCE), now).drop("source_name")))
        elif n == BILLED_SOURCE:
            out.append(SourceSpec(n, lambda lo, hi: feeds.normalize_billed(
                inputs.billed, inputs.accounts, inputs.networks, inputs.rates, lo, hi), mask=mask, enabled=enabled, unique=True,
                ready=lambda now: latest_day(inputs.billed, F.lit(BILLED_SOURCE), now).drop("source_name")))
        else:
            p = int(n.split("_")[1])
            out.append(SourceSpec(n, lambda lo, hi, p=p: stage_.load(p, lo, hi), mask=mask, enabled=enabled,
                                  unique=True,
                                  check=lambda lo, hi, p=p: stage_.check(p, lo, hi), group=group))
    return out


def spend_store(spark: SparkSession, root: str) -> TargetStore:
    """The spend target's table, checkpoints, readiness and load log below ``root``."""
    return TargetStore(DateTable(spark, f"{root}/spend_daily", SPEND_SCHEMA),
                       CheckpointStore(spark, f"{root}/checkpoints"),
                       ReadinessStore(spark, f"{root}/readiness"),
                       LoadLog(spark, f"{root}/load_log"), RetiredSources(spark, f"{root}/retired"))
