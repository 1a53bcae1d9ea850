"""Normalisation of the buy-side spend sources into one daily shape.

Every source ends as rows of the daily spend target: date, product line,
internal account, network, network type, contract, currency, conversion
rate, impressions, clicks and spend.  The raw feed carries a dozen providers
in one table; each provider reads its figures from differently named JSON
keys, so the reading rules are a small settings table and all providers are
normalised in a single scan, with one ``CASE`` per figure.

Rows are summed per day and feed account before the account mapping is
joined, so a hot account (one may hold a tenth of all rows) becomes a few
rows per day before any shuffle, and the exchange rate is attached only to
the already summed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfold.functions.clean import COUNT, MONEY, money_text, read_number, share_of
from rollfold.functions.timegrid import bucket_floor, ntz

KEY = ["data_date", "product_line_id", "bi_account_id", "network_name_id", "network_type_id",
       "currency_code", "conversion_rate"]
MEASURES = ["impressions", "clicks", "spend"]
# Summed forms of the measures: counts and spend in micro-units, all exact 64-bit integers, so the
# aggregation buffers are fixed-width and sums do not depend on the order rows arrive in.
# Spend is summed as whole millionths and, apart from them, trillionths.
SUMMED = ["impressions", "clicks", "spend_micros", "spend_rest"]
SPEND_COLUMNS = ["data_date", "product_line_id", "bi_account_id", "network_name_id", "network_type_id",
                 "contract_id", "currency_code", "conversion_rate", "impressions", "clicks", "spend"]

# Account used for grain-keyed rows whose grain names no site.
UNATTRIBUTED = "Portal Unattributed"
# Value standing for an unmapped product line or internal account.
UNMAPPED = -1
MICRO = 1_000_000


@dataclass(frozen=True)
class FeedRule:
    """How one provider's rows of the raw feed are read.

    ``impressions``, ``clicks`` and ``spend`` name JSON keys of ``metrics``
    (None means the figure is fixed at 0).  ``default_network`` is used when
    the account has no network; None looks it up in the provider-network
    table.  ``currency_from`` names where a row may carry its own currency:
    ``"column"``, ``"attributes"`` (``advertiser_currency``) or ``"metrics"``
    (``currency``).  ``until`` is the cutover date from which another source
    replaces the feed.
    """

    provider_id: int
    impressions: str | None
    clicks: str | None
    spend: str | None
    default_network: int | None
    spend_divisor: int = 1
    currency_from: str | None = None
    round_spend: bool = False
    drop_all_zero: bool = False
    account_from_grain: bool = False
    keep_unmapped: bool = False
    until: dt.date | None = None

    @property
    def source_name(self) -> str:
        return f"feed_{self.provider_id}"


# Reading rules of the providers in the raw spend feed: provider, JSON keys of
# impressions / clicks / spend, default network, and the per-feed settings.
FEED_RULES: dict[int, FeedRule] = {r.provider_id: r for r in (
    FeedRule(12, "impressions", "inline_link_clicks", "spend", 31),
    FeedRule(13, "impressions", "clicks", "spend", 32),
    FeedRule(14, "impressions", "clicks", "spent", 33, currency_from="column"),
    FeedRule(16, "impressions", "clicks", "cost", 34, currency_from="attributes"),
    FeedRule(21, "impressions", "clicks", "spend_micro", 35, spend_divisor=MICRO),
    FeedRule(23, "impressions", None, "spend_micro", 36, spend_divisor=MICRO),
    FeedRule(31, "impressions", "clicks", "total spend", 37, currency_from="metrics"),
    FeedRule(34, "imps", "clicks", "spend", 38),
    FeedRule(41, "impressions", "clicks", "spend", None, round_spend=True, drop_all_zero=True,
             account_from_grain=True, keep_unmapped=True),
    FeedRule(44, None, "clicks", "spent", 39),
    FeedRule(47, "impressions", "inline_link_clicks", "spend", 40),
    FeedRule(52, None, None, "spend", 41, until=dt.date(2024, 2, 1)),
)}

# Default network of the hand-entered and the won-auction sources.
AUCTION_PROVIDER = 60
AUCTION_NETWORK = 42
MANUAL_PROVIDER = 7


def _case(provider: Column, rules: Sequence[FeedRule], setting: Callable[[FeedRule], object], value: Callable[[object], Column]) -> Column:
    """``value`` of each provider's ``setting``; providers with equal settings share a branch."""
    ids: dict[object, list[int]] = {}
    for r in rules:
        ids.setdefault(setting(r), []).append(r.provider_id)
    out = F
    for found, providers in ids.items():
        out = out.when(provider.isin(*providers), value(found))
    return out


def feed_account(provider: Column | None = None, grain_providers: Sequence[int] | None = None) -> Column:
    """The account a feed row belongs to: ``account_id``, or the grain's site for grain-keyed providers."""
    provider = F.col("provider_id") if provider is None else provider
    ids = [r.provider_id for r in FEED_RULES.values() if r.account_from_grain] if grain_providers is None \
        else list(grain_providers)
    site = F.coalesce(F.get_json_object(F.col("grain"), "$.site"), F.lit(UNATTRIBUTED))
    return F.when(provider.isin(*ids), site).otherwise(F.col("account_id")) if ids else F.col("account_id")


def metric_keys(rules: Sequence[FeedRule]) -> list[str]:
    """The JSON keys of ``metrics`` that the given rules read."""
    return sorted({k for r in rules for k in (r.impressions, r.clicks, r.spend) if k}
                  | ({"currency"} if any(r.currency_from == "metrics" for r in rules) else set()))


def clean_feed_rows(feed: DataFrame, rules: Sequence[FeedRule], strict: bool = True) -> DataFrame:
    """Per-row figures of the given providers, cleaned by each provider's rule.

    Adds ``account``, ``row_currency``, ``impressions``, ``clicks``, ``spend``
    (decimals) and ``bad_key`` (the first key whose value is unreadable, when
    not ``strict``).  With ``strict`` an unreadable value fails the job; else
    the row's figures are NULL and ``bad_key`` names the key.

    The needed JSON keys are read in one pass; each provider's raw text is
    picked with a small ``CASE``; the cleaning itself is one expression per
    figure, shared by all providers.
    """
    rules = list(rules)
    provider = F.col("provider_id")
    keys = metric_keys(rules)
    names = {k: f"_j{i}" for i, k in enumerate(keys)}
    # json_tuple reads every needed key in one pass over the text; as a generator it also keeps later
    # filters on the figures from being pushed below the parse.
    df = feed.select("*", F.json_tuple(F.col("metrics"), *keys).alias(*names.values()))
    null_text = F.lit(None).cast("string")

    def pick(attr):
        return _case(provider, rules, lambda r: getattr(r, attr), lambda k: F.col(names[k]) if k else null_text)

    currencies = {"column": lambda: F.col("currency"), "metrics": lambda: F.col(names["currency"]),
                  "attributes": lambda: F.get_json_object(F.col("attributes"), "$.advertiser_currency"), None: lambda: null_text}
    divisors = sorted({r.spend_divisor for r in rules})
    rounded = [r.provider_id for r in rules if r.round_spend]
    grain_ids = [r.provider_id for r in rules if r.account_from_grain]
    # Text that is not JSON reads as if every key were missing; the whole text is checked only then.
    broken = (F.coalesce(*[F.col(n) for n in names.values()]).isNull() & (F.btrim(F.col("metrics")) != "")
              & F.get_json_object(F.col("metrics"), "$").isNull())
    # Each step below is a projection of its own, so that what later ones use several times is worked out once per row.
    texts = df.select(*feed.columns, broken.alias("_broken"), feed_account(provider, grain_ids).alias("account"),
                      _case(provider, rules, lambda r: r.currency_from, lambda c: currencies[c]()).alias("row_currency"),
                      pick("impressions").alias("_imp"), pick("clicks").alias("_clk"), pick("spend").alias("_spd"))
    kept = [*feed.columns, "_broken", "account", "row_currency"]
    figures = {"_imp": COUNT, "_clk": COUNT, "_spd": MONEY}
    plain = texts.select(*kept, *[money_text(F.col(c)).alias(c) for c in figures])
    read = plain.select(*kept, *[read_number(F.col(c), kind, strict).alias(c) for c, kind in figures.items()])
    spend = F.col("_spd")
    if divisors != [1]:
        spend = (spend * _case(provider, rules, lambda r: r.spend_divisor, share_of)).cast(MONEY)
    if strict:
        bad = null_text
        fail = F.raise_error(F.concat(F.lit("metrics are not JSON: "), F.col("metrics"))).cast(MONEY)
        spend = F.when(F.col("_broken"), fail).otherwise(spend)
    else:  # a figure is NULL only where its text could not be read
        name = lambda attr: _case(provider, rules, lambda r: getattr(r, attr), lambda k: F.lit(k).cast("string"))
        bad = (F.when(F.col("_broken"), F.lit("metrics")).when(F.col("_imp").isNull(), name("impressions"))
               .when(F.col("_clk").isNull(), name("clicks")).when(F.col("_spd").isNull(), name("spend")))
    done = read.select(*feed.columns, "account", "row_currency", F.col("_imp").alias("impressions"),
                       F.col("_clk").alias("clicks"), spend.alias("spend"), bad.alias("bad_key"))
    if rounded:
        whole = F.when(provider.isin(*rounded), F.round("spend", 0).cast(MONEY)).otherwise(F.col("spend"))
        done = done.withColumn("spend", whole)
    return done


def in_window(ts: Column, lo: dt.datetime | dt.date, hi: dt.datetime | dt.date) -> Column:
    """``lo <= ts < hi`` on the raw column, so the range reaches the Parquet scan."""
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def in_use(rules: Sequence[FeedRule]) -> Column:
    """Whether a feed row is of one of the given providers and before that provider's cutover."""
    cond = F.col("provider_id").isin(*[r.provider_id for r in rules])
    for r in rules:
        if r.until is not None:
            cond = cond & ((F.col("provider_id") != r.provider_id) | (F.col("data_ts") < ntz(r.until)))
    return cond


def select_feed(feed: DataFrame, rules: Sequence[FeedRule], lo, hi) -> DataFrame:
    """Rows of the given providers inside ``[lo, hi)``, each provider also before its cutover."""
    return feed.where(in_window(F.col("data_ts"), lo, hi) & in_use(rules))


def daily_rates(rates: DataFrame) -> DataFrame:
    """Exchange rates by publication day: ``rate_date, rate_currency, rate``."""
    return rates.select(F.to_date("data_ts").alias("rate_date"), F.col("currency").alias("rate_currency"), "rate")


def attach_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: that exact day's rate of ``currency_code``, or 1.0 when there is none.

    Two quotes on one day give two rows.  Amounts are not converted.
    """
    r = daily_rates(rates)
    joined = df.join(r, (df["data_date"] == r["rate_date"]) & (df["currency_code"] == r["rate_currency"]), "left")
    return joined.withColumn("conversion_rate", F.coalesce(F.col("rate"), F.lit(1.0))).drop(
        "rate_date", "rate_currency", "rate")


def summed(rows: DataFrame) -> list:
    """Row figures in their summed form: counts as ``long``, spend as ``long`` micro-units."""
    return [F.col("impressions").cast("long").alias("impressions"), F.col("clicks").cast("long").alias("clicks"),
            *money_parts(F.col("spend"))]


def money_parts(amount: Column) -> list[Column]:
    """A decimal amount as whole millionths and the trillionths that remain, both as ``long``."""
    micros = amount * F.lit(MICRO)
    return [micros.cast("long").alias("spend_micros"), ((micros % 1) * F.lit(MICRO)).cast("long").alias("spend_rest")]


def _sums() -> list:
    return [F.sum(m).alias(m) for m in SUMMED]


def _finish(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Group by the target key and return the target's columns and types."""
    keys = list(extra) + KEY
    out = df.groupBy(*keys).agg(*_sums()).withColumn(
        "spend", F.col("spend_micros") / F.lit(float(MICRO)) + F.col("spend_rest") / F.lit(float(MICRO) ** 2))
    return out.select(
        *extra, "data_date", F.col("product_line_id").cast("bigint"), F.col("bi_account_id").cast("bigint"),
        F.col("network_name_id").cast("bigint"), F.col("network_type_id").cast("bigint"),
        F.lit(None).cast("bigint").alias("contract_id"), "currency_code",
        F.col("conversion_rate").cast("double"), F.col("impressions").cast("bigint"),
        F.col("clicks").cast("bigint"), F.col("spend").cast("double"))


def normalize_feeds(feed: DataFrame, accounts: DataFrame, networks: DataFrame, rates: DataFrame,
                    rules: Sequence[FeedRule], lo, hi, with_provider: bool = True,
                    strict: bool = True) -> DataFrame:
    """Daily spend rows of the given feed providers over ``[lo, hi)``.

    Each provider is normalised on its own (``provider_id`` is part of the
    result when ``with_provider``); accounts are matched exactly on text and
    provider, and a mapping listed twice counts its rows twice.
    """
    rules = list(rules)
    rows = clean_feed_rows(select_feed(feed, rules, lo, hi), rules, strict)
    pre = drop_all_zero_groups(presum(rows), rules)
    return map_feed_accounts(pre, accounts, networks, rates, rules, with_provider)


def presum(rows: DataFrame, extra: Sequence = ()) -> DataFrame:
    """Cleaned rows summed per provider, day, feed account and row currency.

    ``nonzero`` records whether any row of the group has a figure other than
    0, so providers that drop all-zero rows can drop such groups instead: the
    sums are the same, and the condition is checked on the summed rows rather
    than pushed below the JSON parse (where it would parse once per use).
    """
    nonzero = (F.col("impressions") != 0) | (F.col("clicks") != 0) | (F.col("spend") != 0)
    keys = ["provider_id", F.to_date("data_ts").alias("data_date"), "account", "row_currency"]
    return (rows.select(*keys, *summed(rows), nonzero.alias("_nonzero"), *[c for c in rows.columns if c == "bad_key"])
            .groupBy("provider_id", "data_date", "account", "row_currency")
            .agg(*_sums(), F.max("_nonzero").alias("nonzero"), *extra))


def add_sums(sums: DataFrame) -> DataFrame:
    """Rows of several :func:`presum` results added up to those of one."""
    return (sums.groupBy("provider_id", "data_date", "account", "row_currency")
            .agg(*_sums(), F.max("nonzero").alias("nonzero")))


def drop_all_zero_groups(pre: DataFrame, rules: Sequence[FeedRule]) -> DataFrame:
    """Drop groups made only of all-zero rows, for providers whose rule says so."""
    zero_drop = [r.provider_id for r in rules if r.drop_all_zero]
    if zero_drop:
        pre = pre.where(~F.col("provider_id").isin(*zero_drop) | F.coalesce(F.col("nonzero"), F.lit(False)))
    return pre.drop("nonzero")


def map_feed_accounts(pre: DataFrame, accounts: DataFrame, networks: DataFrame | None, rates: DataFrame,
                      rules: Sequence[FeedRule], with_provider: bool = True) -> DataFrame:
    """Map pre-summed feed rows (``provider_id, data_date, account, row_currency`` plus figures) to accounts.

    ``networks`` (provider default networks) is read only for rules without a
    fixed default network and may be None otherwise.
    """
    rules = list(rules)
    a = accounts.select(F.col("account_id").alias("a_account"), F.col("provider_id").alias("a_provider"),
                        F.col("product_line_id").alias("a_pl"), F.col("bi_account_id").alias("a_bi"),
                        F.col("network_name_id").alias("a_net"), F.col("network_type_id").alias("a_type"),
                        F.col("currency_code").alias("a_cur"), F.lit(True).alias("a_hit"))
    j = pre.join(a, (pre["account"] == a["a_account"]) & (pre["provider_id"] == a["a_provider"]), "left")
    keep = [r.provider_id for r in rules if r.keep_unmapped]
    j = j.where(F.col("a_hit") | F.col("provider_id").isin(*keep)) if keep else j.where(F.col("a_hit"))
    lookup = [r.provider_id for r in rules if r.default_network is None]
    default = _case(F.col("provider_id"), rules, lambda r: r.default_network, lambda n: F.lit(n).cast("bigint"))
    if lookup:
        if networks is None:
            raise ValueError("provider networks are needed for rules without a default network")
        pn = networks.where(F.col("provider_id").isin(*lookup)).select(
            F.col("provider_id").alias("pn_provider"), F.col("network_name_id").alias("pn_net"))
        j = j.join(pn, j["provider_id"] == pn["pn_provider"], "left")
        default = F.coalesce(default, F.col("pn_net"))
    mapped = j.select(
        "provider_id", "data_date",
        F.coalesce(F.col("a_pl"), F.lit(UNMAPPED)).alias("product_line_id"),
        F.coalesce(F.col("a_bi"), F.lit(UNMAPPED)).alias("bi_account_id"),
        F.coalesce(F.col("a_net"), default).alias("network_name_id"),
        F.col("a_type").alias("network_type_id"),
        F.coalesce(F.col("row_currency"), F.col("a_cur")).alias("currency_code"),
        *SUMMED)
    return _finish(attach_rate(mapped, rates), ["provider_id"] if with_provider else [])


def normalize_manual(manual: DataFrame, accounts: DataFrame, rates: DataFrame, lo, hi) -> DataFrame:
    """Daily spend rows of hand-entered figures.

    Rows match an account on account text and network (any provider); a NULL
    network matches nothing, unmatched rows are kept under -1, and NULL
    figures count as 0.
    """
    rows = manual.where(in_window(F.col("data_ts"), lo, hi))
    rows = rows.select("*", *money_parts(F.coalesce(F.col("native_spend"), F.lit(0.0)).cast(MONEY)))
    pre = (rows.groupBy(F.to_date("data_ts").alias("data_date"), "account_id", "network_name_id")
           .agg(F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("long").alias("impressions"),
                F.sum(F.coalesce(F.col("clicks"), F.lit(0))).cast("long").alias("clicks"),
                F.sum("spend_micros").alias("spend_micros"), F.sum("spend_rest").alias("spend_rest")))
    a = accounts.select(F.col("account_id").alias("a_account"), F.col("network_name_id").alias("a_net"),
                        F.col("product_line_id").alias("a_pl"), F.col("bi_account_id").alias("a_bi"),
                        F.col("network_type_id").alias("a_type"), F.col("currency_code").alias("a_cur"))
    j = pre.join(a, (pre["account_id"] == a["a_account"]) & (pre["network_name_id"] == a["a_net"]), "left")
    mapped = j.select(
        "data_date",
        F.coalesce(F.col("a_pl"), F.lit(UNMAPPED)).alias("product_line_id"),
        F.coalesce(F.col("a_bi"), F.lit(UNMAPPED)).alias("bi_account_id"),
        F.coalesce(F.col("network_name_id"), F.col("a_net")).alias("network_name_id"),
        F.col("a_type").alias("network_type_id"), F.col("a_cur").alias("currency_code"), *SUMMED)
    return _finish(attach_rate(mapped, rates))


def normalize_billed(billed: DataFrame, accounts: DataFrame, networks: DataFrame, rates: DataFrame, lo, hi,
                     with_provider: bool = False) -> DataFrame:
    """Daily spend rows of invoice lines of all providers.

    Lines match an account on account text and provider; others are left out.  An account without a network gets its
    provider's smallest one.  NULL figures count as 0, and providers with equal keys are summed unless ``with_provider``.
    """
    rows = billed.where(in_window(F.col("data_ts"), lo, hi))
    count = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
    pre = (rows.select("*", *money_parts(F.coalesce(F.col("billed_spend"), F.lit(0.0)).cast(MONEY)))
           .groupBy(F.to_date("data_ts").alias("data_date"), "provider_id", "account_id")
           .agg(count("impressions"), count("clicks"), F.sum("spend_micros").alias("spend_micros"),
                F.sum("spend_rest").alias("spend_rest")))
    default = networks.groupBy("provider_id").agg(F.min("network_name_id").alias("default_network"))
    mapped = pre.join(accounts, ["account_id", "provider_id"]).join(default, "provider_id", "left").select(
        "provider_id", "data_date", F.coalesce("product_line_id", F.lit(UNMAPPED)).alias("product_line_id"),
        F.coalesce("bi_account_id", F.lit(UNMAPPED)).alias("bi_account_id"),
        F.coalesce("network_name_id", "default_network").alias("network_name_id"), "network_type_id", "currency_code", *SUMMED)
    return _finish(attach_rate(mapped, rates), ["provider_id"] if with_provider else [])


def normalize_auctions(auctions: DataFrame, accounts: DataFrame, rates: DataFrame, lo, hi) -> DataFrame:
    """Daily spend rows of won auctions: impressions counted, clicks summed, cost from micro-dollars."""
    rows = auctions.where(in_window(F.col("data_ts"), lo, hi) & F.col("advertiser_id").isNotNull())
    pre = (rows.groupBy(F.to_date("data_ts").alias("data_date"), F.col("advertiser_id").alias("account"))
           .agg(F.count(F.lit(1)).alias("impressions"), F.sum("clicks").cast("long").alias("clicks"),
                F.sum("win_cost_micros_usd").cast("long").alias("spend_micros"), F.lit(0).cast("long").alias("spend_rest"))
           .withColumn("provider_id", F.lit(AUCTION_PROVIDER).cast("bigint"))
           .withColumn("row_currency", F.lit(None).cast("string")))
    rule = FeedRule(AUCTION_PROVIDER, None, None, None, AUCTION_NETWORK)
    return map_feed_accounts(pre, accounts, networks=None, rates=rates, rules=[rule],
                             with_provider=False)


def staged_daily(feed_rows: DataFrame) -> DataFrame:
    """Sum cleaned hourly rows by hour and account first, then by day.

    The two-step sum equals one daily sum; it lets an hourly feed be loaded
    per hour and still roll up exactly.
    """
    rows = feed_rows.select("provider_id", bucket_floor(F.col("data_ts"), 60).alias("hour_ts"), "account",
                            "row_currency", *summed(feed_rows))
    hourly = rows.groupBy("provider_id", "hour_ts", "account", "row_currency").agg(*_sums())
    return (hourly.groupBy("provider_id", F.to_date("hour_ts").alias("data_date"), "account", "row_currency")
            .agg(*_sums()))
