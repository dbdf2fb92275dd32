"""The star schema's checks: keys, label uniqueness, group id mapping, group
totals and attack slot counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.functions.columns import cleared_slots
from stellate.operators.validation import check_key, check_mapping, reconcile
from stellate.plans.star import ATTACK_SLOTS, Star

# The key of each dimension and of the fact.
TABLE_KEYS = [
    ("dim_dates", "date"),
    ("dim_countries", "country_id"),
    ("dim_regions", "region_id"),
    ("dim_states", "state_id"),
    ("dim_cities", "city_id"),
    ("dim_attack_types", "attack_type_id"),
    ("dim_target_type", "target_type_id"),
    ("dim_target_subtype", "target_subtype_id"),
    ("dim_weapon_type", "weap_type_id"),
    ("dim_weapon_subtype", "weap_subtype_id"),
    ("dim_prop_dam_extent", "prop_dam_extent_id"),
    ("dim_hostkid_outcome", "hostkid_outcome_id"),
    ("dim_group_names", "group_name_id"),
    ("fact_incidents", "incident_id"),
]
# The fact's columns that refer to a dimension, with its table and key.
FACT_REFERENCES = {
    "date": ("dim_dates", "date"),
    "country_id": ("dim_countries", "country_id"),
    "region_id": ("dim_regions", "region_id"),
    "state_id": ("dim_states", "state_id"),
    "city_id": ("dim_cities", "city_id"),
    "attack_type_id": ("dim_attack_types", "attack_type_id"),
    "attack_type2_id": ("dim_attack_types", "attack_type_id"),
    "attack_type3_id": ("dim_attack_types", "attack_type_id"),
    "target_type_id": ("dim_target_type", "target_type_id"),
    "target_subtype_id": ("dim_target_subtype", "target_subtype_id"),
    "group_name": ("dim_group_names", "group_name"),
    "weap_type1_id": ("dim_weapon_type", "weap_type_id"),
    "weap_subtype1_id": ("dim_weapon_subtype", "weap_subtype_id"),
    "weap_type2_id": ("dim_weapon_type", "weap_type_id"),
    "weap_subtype2_id": ("dim_weapon_subtype", "weap_subtype_id"),
    "prop_dam_extent_id": ("dim_prop_dam_extent", "prop_dam_extent_id"),
    "hostkid_outcome_id": ("dim_hostkid_outcome", "hostkid_outcome_id"),
}


def key_violations(star: Star) -> DataFrame:
    """One row per table and offending key value."""
    parts = [check_key(star[name], key, name) for name, key in TABLE_KEYS]
    return reduce(DataFrame.unionByName, parts)


def group_mapping_check(star: Star) -> DataFrame:
    """Distinct group names of the kept incidents and the group id each reaches."""
    return check_mapping(star.kept, star["dim_group_names"], "group_name", "group_name_id")


def group_totals_reconcile(star: Star) -> DataFrame:
    """Incidents and deaths per group recomputed and compared with the dimension."""
    actual = star.kept.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("long").alias("actual_incidents"), F.sum("n_kills").cast("long").alias("actual_deaths")
    )
    expected = star["dim_group_names"].select(
        "group_name",
        F.col("n_terror_attacks").alias("expected_incidents"),
        F.col("n_deaths").alias("expected_deaths"),
    )
    return reconcile(
        actual, expected, "group_name",
        [("actual_incidents", "expected_incidents"), ("actual_deaths", "expected_deaths")],
    ).select("group_name", "actual_incidents", "actual_deaths", "expected_incidents", "expected_deaths", "agrees")


def attack_slot_count_check(star: Star) -> DataFrame:
    """Filled attack slots (after clearing repeats) against attack-bridge rows.

    They differ exactly when some incident has no primary attack type, since
    the bridge always keeps slot 1.
    """
    cleared = star.kept.select(*cleared_slots(ATTACK_SLOTS))
    filled = cleared.agg(
        reduce(lambda a, b: a + b, [F.count(c) for c in ATTACK_SLOTS]).cast("long").alias("filled_slots")
    )
    bridge_rows = star["fact_all_attack_types"].agg(F.count(F.lit(1)).cast("long")).scalar()
    return filled.select(
        "filled_slots", bridge_rows.alias("bridge_rows"), (F.col("filled_slots") == bridge_rows).alias("matches")
    )


def star_integrity_report(star: Star) -> DataFrame:
    """One verdict per check; failures are reported, never raised."""
    spark = star.spark
    names = spark.createDataFrame([(f"key:{n}",) for n, _ in TABLE_KEYS], "check string")
    key_counts = key_violations(star).groupBy(F.concat(F.lit("key:"), "table_name").alias("check")).agg(
        F.count(F.lit(1)).cast("long").alias("violations")
    )
    keys = names.join(key_counts, "check", "left").select(
        "check", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )
    mapping = group_mapping_check(star).filter(F.col("group_name").isNotNull())
    per_name = mapping.groupBy("group_name").agg(F.count("group_name_id").alias("_ids"))
    mapping_bad = per_name.agg(
        F.lit("group_mapping").alias("check"), F.count(F.when(F.col("_ids") != 1, 1)).cast("long").alias("violations")
    )
    totals_bad = group_totals_reconcile(star).agg(
        F.lit("group_totals").alias("check"), F.count(F.when(~F.col("agrees"), 1)).cast("long").alias("violations")
    )
    slots_bad = attack_slot_count_check(star).select(
        F.lit("attack_slots").alias("check"), F.when(F.col("matches"), 0).otherwise(1).cast("long").alias("violations")
    )
    report = keys.unionByName(mapping_bad).unionByName(totals_bad).unionByName(slots_bad)
    return report.withColumn("passed", F.col("violations") == 0)


def reference_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference of the fact: fact rows whose value its dimension lacks.

    The fact is read once and counted per (reference, value); only these
    counts are compared with the dimensions' keys.
    """
    refs = [F.struct(F.lit(c).alias("ref"), F.col(c).cast("string").alias("value")) for c in FACT_REFERENCES]
    used = tables["fact_incidents"].select(F.inline(F.array(*refs))).groupBy("ref", "value").agg(F.count("*").alias("n"))
    known = [tables[t].select(F.lit(c).alias("ref"), F.col(k).cast("string").alias("value")) for c, (t, k) in FACT_REFERENCES.items()]
    lost = used.filter("value IS NOT NULL").join(reduce(DataFrame.unionByName, known), ["ref", "value"], "left_anti")
    return lost.groupBy(F.concat(F.lit("ref:"), "ref").alias("check")).agg(F.sum("n").alias("violations"))


def _attack_codes_apart(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Incidents of the fact whose attack codes differ from those in the bridge."""
    both = fact.select("incident_id", F.array(*ATTACK_SLOTS).alias("in_fact"), F.lit(None).cast("array<int>").alias("in_bridge")).union(
        bridge.select("incident_id", F.lit(None).cast("array<int>"), F.array("attack_type_id"))
    )
    sets = both.groupBy("incident_id").agg(F.collect_set("in_fact").alias("fact"), F.collect_set("in_bridge").alias("bridge"))
    codes = [F.array_sort(F.array_distinct(F.array_compact(F.flatten(c)))) for c in ("fact", "bridge")]
    return sets.filter((F.size("fact") > 0) & (codes[0] != codes[1]))


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One verdict per check of a stored star, from its tables alone: keys, the
    fact's references, group totals, and attack codes in fact and bridge."""
    spark = tables["fact_incidents"].sparkSession
    keys = reduce(DataFrame.unionByName, [check_key(tables[name], key, name) for name, key in TABLE_KEYS])
    key_counts = keys.groupBy(F.concat(F.lit("key:"), "table_name").alias("check")).agg(F.count("*").alias("violations"))
    actual = tables["fact_incidents"].groupBy("group_name").agg(F.count("*").alias("rows"), F.sum("n_kills").alias("kills"))
    expected = tables["dim_group_names"].select("group_name", "n_terror_attacks", "n_deaths")
    totals = reconcile(actual, expected, "group_name", [("rows", "n_terror_attacks"), ("kills", "n_deaths")])
    groups = totals.filter(~F.col("agrees")).agg(F.lit("group_totals").alias("check"), F.count("*").alias("violations"))
    apart = _attack_codes_apart(tables["fact_incidents"], tables["fact_all_attack_types"])
    slots = apart.agg(F.lit("attack_slots").alias("check"), F.count("*").alias("violations"))
    found = reduce(DataFrame.unionByName, [key_counts, reference_violations(tables), groups, slots])
    names = [f"key:{name}" for name, _ in TABLE_KEYS] + [f"ref:{c}" for c in FACT_REFERENCES] + ["group_totals", "attack_slots"]
    checks = spark.createDataFrame([(name,) for name in names], "check string")
    report = checks.join(found, "check", "left").select("check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return report.withColumn("passed", F.col("violations") == 0)
