"""Revenue-share rules held as JSON text in several shapes.

A rule is a JSON number (the share itself), an array of tiers
``{"RANGE_LOWER", "RANGE_UPPER", "REVENUE_SHARE"}``, an object keyed by
upper-case country with an ``(OTHERS)`` fallback, or an array or object keyed
by device whose values are lists.  A quoted number is text, not a share.

:func:`parse_rules` reads each rule once into typed columns (a rule table is
small next to the revenue it is applied to); the ``share_*`` functions then
evaluate a rule for one revenue row with cheap array and map functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names that schema_of_variant gives for JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# Keys of the country fallback: the upper-case one is the fallback share, the
# mixed-case one switches the fallback off.
OTHERS = "(OTHERS)"
OTHERS_MIXED = "(Others)"

# Device names folded into 'mobile', and the fallback device key.
MOBILE_ALIASES = ("phone", "smart phones")
OTHER_DEVICE = "other"


def is_number(v: Column) -> Column:
    """True when a variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.lit(False))


def as_double(v: Column) -> Column:
    """The number in a variant as a double, NULL when it is not a number."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def _kind(v: Column) -> Column:
    sch = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit("missing"))
            .when(sch == "VOID", F.lit("null"))
            .when(sch.rlike(NUMBER_TYPES), F.lit("number"))
            .when(sch == "STRING", F.lit("string"))
            .when(sch.startswith("ARRAY"), F.lit("array"))
            .when(sch.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))


def _as_map(v: Column) -> Column:
    """An object variant as an ordered ``map<string,variant>``; NULL for anything else."""
    return F.when(_kind(v) == "object", F.from_json(F.to_json(v), "map<string,variant>"))


def _first_number_of_list(v: Column) -> Column:
    """The first item of a JSON list when it is a number."""
    return F.when(_kind(v) == "array", as_double(F.try_variant_get(v, "$[0]", "variant")))


def parse_rules(rules: DataFrame, rule_col: str = "rule") -> DataFrame:
    """Add the typed reading of each rule.

    Added columns: ``rule_kind``; ``flat_share`` (the rule when it is a
    number); ``tiers`` (array of ``lower, upper, share``; ``lower`` NULL when
    not numeric, ``upper`` NULL when open); ``country_shares`` (map of key to
    share, NULL share for non-numbers, keys held with JSON null left out so
    they fall back like missing keys); ``others_mixed`` and ``others_share``;
    ``device_hits`` (per element in order, a map of device to the first list
    item when numeric); ``rule_shape`` and ``rule_dead`` for audits.
    """
    text = F.col(rule_col)
    v = F.try_parse_json(text)
    kind = _kind(v)
    arr = F.when(kind == "array", F.from_json(text, "array<variant>"))
    obj = F.when(kind == "object", F.from_json(text, "map<string,variant>"))
    first = F.try_element_at(arr, F.lit(1))
    first_map = _as_map(first)
    elem_maps = F.transform(arr, lambda e: _as_map(e))

    tier = lambda m: F.struct(
        as_double(F.try_element_at(m, F.lit("RANGE_LOWER"))).alias("lower"),
        F.try_element_at(m, F.lit("RANGE_UPPER")).alias("upper_v"),
        as_double(F.try_element_at(m, F.lit("REVENUE_SHARE"))).alias("share"))
    tiers_raw = F.transform(elem_maps, tier)
    tiers = F.transform(tiers_raw, lambda t: F.struct(
        t["lower"].alias("lower"),
        F.when(_kind(t["upper_v"]).isin("missing", "null"), F.lit(None).cast("double"))
         .when(is_number(t["upper_v"]) & (as_double(t["upper_v"]) == 0), F.lit(None).cast("double"))
         .when(is_number(t["upper_v"]), as_double(t["upper_v"]))
         .otherwise(F.lit(float("-inf"))).alias("upper"),
        t["share"].alias("share")))

    present = F.map_filter(obj, lambda k, x: _kind(x) != "null")
    country = F.transform_values(present, lambda k, x: as_double(x))

    device_elems = F.coalesce(arr, F.map_values(obj))
    device_hits = F.transform(device_elems, lambda e: F.transform_values(
        F.map_filter(_as_map(e), lambda k, x: _first_number_of_list(x).isNotNull()),
        lambda k, x: _first_number_of_list(x)))

    elems_are_list_objects = F.forall(device_elems, lambda e: F.coalesce(
        F.exists(F.map_values(_as_map(e)), lambda x: _kind(x) == "array"), F.lit(False)))
    obj_values_are_lists = F.forall(F.map_values(obj), lambda x: _kind(x) == "array")
    first_is_object = _kind(first) == "object"
    shape = (F.when(text.isNull() | (kind == "null"), F.lit("empty"))
             .when(kind == "number", F.lit("number"))
             .when(kind == "string", F.lit("text"))
             .when((kind == "array") & first_is_object
                   & F.coalesce(F.map_contains_key(first_map, F.lit("RANGE_LOWER")), F.lit(False)), F.lit("tiers"))
             .when((kind == "array") & (F.size(arr) > 0) & elems_are_list_objects, F.lit("device"))
             .when((kind == "object") & (F.size(obj) > 0) & (elems_are_list_objects | obj_values_are_lists),
                   F.lit("device"))
             .when(kind == "object", F.lit("keyed"))
             .otherwise(F.lit("other")))
    numbers_elsewhere = F.exists(
        F.map_entries(F.map_filter(obj, lambda k, x: ~k.isin(OTHERS, OTHERS_MIXED))),
        lambda e: is_number(e["value"]))
    keyed_dead = F.coalesce(F.map_contains_key(obj, F.lit(OTHERS_MIXED)), F.lit(False)) & ~F.coalesce(
        numbers_elsewhere, F.lit(False))
    dead = F.when(shape.isin("text", "empty", "other"), F.lit(True)).when(
        shape == "keyed", keyed_dead).otherwise(F.lit(False))

    return (rules
            .withColumn("rule_kind", F.coalesce(kind, F.lit("empty")))
            .withColumn("flat_share", F.when(kind == "number", F.try_variant_get(v, "$", "double")))
            .withColumn("tiers", F.when(first_is_object, tiers))
            .withColumn("country_shares", country)
            .withColumn("others_mixed", F.map_contains_key(obj, F.lit(OTHERS_MIXED)))
            .withColumn("others_share", as_double(F.try_element_at(present, F.lit(OTHERS))))
            .withColumn("device_hits", device_hits)
            .withColumn("rule_shape", shape)
            .withColumn("rule_dead", dead))


def share_flat() -> Column:
    """A rule read as a flat share: the number, or NULL for any other shape."""
    return F.col("flat_share")


def share_tiered(value: Column) -> Column:
    """Share of the first tier with ``lower <= value < upper`` (open upper bound when missing, NULL or 0).

    A numeric rule is its own share.  Tiers without a numeric lower bound never
    match; no match gives NULL.
    """
    hit = F.try_element_at(F.filter(F.col("tiers"), lambda t: t["lower"].isNotNull() & (t["lower"] <= value) & (
        t["upper"].isNull() | (t["upper"] > value))), F.lit(1))
    return F.when(F.col("rule_kind") == "number", F.col("flat_share")).otherwise(hit["share"])


def share_keyed(key: Column) -> Column:
    """Share looked up by upper-cased key, falling back to ``(OTHERS)``.

    A key held with a non-number gives NULL; a missing key falls back unless
    the rule also holds the mixed-case ``(Others)``.  A numeric rule is its own
    share; arrays and text give NULL.
    """
    k = F.upper(key)
    shares = F.col("country_shares")
    held = F.when(k.isNotNull(), F.map_contains_key(shares, k)).otherwise(F.lit(False))
    keyed = (F.when(held, F.try_element_at(shares, k))
             .when(F.col("others_mixed"), F.lit(None).cast("double"))
             .otherwise(F.col("others_share")))
    return (F.when(F.col("rule_kind") == "number", F.col("flat_share"))
            .when(F.col("rule_kind") == "object", keyed))


def normalize_device(device: Column) -> Column:
    """Lower-cased device, with the phone spellings folded into ``mobile``."""
    d = F.lower(device)
    return F.when(d.isin(*MOBILE_ALIASES), F.lit("mobile")).otherwise(d)


def _first_device_hit(device: Column) -> Column:
    found = F.filter(F.transform(F.col("device_hits"), lambda m: F.try_element_at(m, device)),
                     lambda x: x.isNotNull())
    return F.try_element_at(found, F.lit(1))


def share_by_device(device: Column) -> Column:
    """Share of the first element whose list for the device starts with a number.

    When none is found, or the found share is 0, the ``other`` key is tried the
    same way; when that finds nothing a found 0 stays 0.  A numeric rule is its
    own share.
    """
    d = normalize_device(device)
    hit = F.when(d.isNotNull(), _first_device_hit(d))
    other = _first_device_hit(F.lit(OTHER_DEVICE))
    chosen = F.coalesce(F.nullif(hit, F.lit(0.0)), other, hit)
    return (F.when(F.col("rule_kind") == "number", F.col("flat_share"))
            .when(F.col("rule_kind").isin("array", "object"), chosen))


def share_by_shape(value: Column, country: Column) -> Column:
    """The share a rule gives by its shape: number, tier array, or country object."""
    return (F.when(F.col("rule_kind") == "number", F.col("flat_share"))
            .when(F.col("tiers").isNotNull(), share_tiered(value))
            .when(F.col("rule_kind") == "object", share_keyed(country)))


def zip_map(keys: Column, values: Column) -> Column:
    """Zip two name lists into a map; unequal or missing lists give an empty map; the last duplicate key wins."""
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last = F.filter(pairs, lambda p, i: ~F.exists(F.slice(keys, i + 2, F.size(keys) + 1), lambda k: k == p["k"]))
    ok = keys.isNotNull() & values.isNotNull() & (F.size(keys) == F.size(values))
    entries = F.transform(last, lambda p: F.struct(p["k"].alias("key"), p["v"].alias("value")))
    return F.when(ok, F.map_from_entries(entries)).otherwise(F.create_map().cast("map<string,string>"))
