"""The star schema: calendar, 13 dimensions, the incident fact, two slot
bridges and two worst-incident summaries, all derived from one kept-incident
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate import captions, schema
from stellate.functions.columns import cleared_slots
from stellate.functions.dates import CALENDAR_DAYS, CALENDAR_START
from stellate.operators.dimensions import (
    attach_key,
    calendar,
    code_dimension,
    name_dimension,
    prevalent_value,
    rank_by_count,
    ranked_dimension,
)
from stellate.operators.groups import top_per_group
from stellate.operators.slots import unpivot_slots
from stellate.sources.tables import read_run_table, write_tables
NO_SUMMARY = captions.NO_SUMMARY
MASKED = captions.MASKED

ATTACK_SLOTS = ["attack_type_id", "attack_type2_id", "attack_type3_id"]


def dim_dates(spark: SparkSession) -> DataFrame:
    return calendar(spark, CALENDAR_START, CALENDAR_DAYS)


def dim_countries(kept: DataFrame) -> DataFrame:
    """Distinct (country_id, country) pairs with the code's rank by incidents."""
    dim = code_dimension(kept, [("country_id", "country")], "country_id", "country", drop_null=False)
    ranked = rank_by_count(dim, kept, "country_id", "rank_terror_attacks")
    return ranked.select("country_id", "country", "rank_terror_attacks")


def dim_regions(kept: DataFrame) -> DataFrame:
    return code_dimension(kept, [("region_id", "region")], "region_id", "region", drop_null=False)


def dim_states(kept: DataFrame) -> DataFrame:
    return name_dimension(kept, "state", "state_id")


def dim_cities(kept: DataFrame) -> DataFrame:
    return name_dimension(kept, "city", "city_id")


def scoped_city_dimension(kept: DataFrame) -> DataFrame:
    """Cities keyed by (country_id, city), so namesakes in different countries stay apart."""
    return name_dimension(kept, "city", "city_id", scope=["country_id"]).select("country_id", "city", "city_id")


def dim_attack_types(kept: DataFrame) -> DataFrame:
    slots = [("attack_type_id", "attack_type"), ("attack_type2_id", "attack_type2"), ("attack_type3_id", "attack_type3")]
    return code_dimension(kept, slots, "attack_type_id", "attack_type")


def dim_target_type(kept: DataFrame) -> DataFrame:
    return code_dimension(kept, [("target_type_id", "target_type")], "target_type_id", "target_type", drop_null=False)


def dim_target_subtype(kept: DataFrame) -> DataFrame:
    return code_dimension(kept, [("target_subtype_id", "target_subtype")], "target_subtype_id", "target_subtype")


def dim_weapon_type(kept: DataFrame) -> DataFrame:
    slots = [("weap_type1_id", "weap_type1"), ("weap_type2_id", "weap_type2")]
    return code_dimension(kept, slots, "weap_type_id", "weap_type")


def dim_weapon_subtype(kept: DataFrame) -> DataFrame:
    slots = [("weap_subtype1_id", "weap_subtype1"), ("weap_subtype2_id", "weap_subtype2")]
    return code_dimension(kept, slots, "weap_subtype_id", "weap_subtype")


def dim_prop_dam_extent(kept: DataFrame) -> DataFrame:
    return code_dimension(kept, [("prop_dam_extent_id", "prop_dam_extent")], "prop_dam_extent_id", "prop_dam_extent")


def dim_hostkid_outcome(kept: DataFrame) -> DataFrame:
    return code_dimension(kept, [("hostkid_outcome_id", "hostkid_outcome")], "hostkid_outcome_id", "hostkid_outcome")


def dim_group_names(kept: DataFrame, countries: DataFrame) -> DataFrame:
    """Per group name (NULL and 'Unknown' included): incidents, deaths, unique
    positions by each, and the country label with most of its incidents."""
    groups = ranked_dimension(
        kept, "group_name", "group_name_id", "n_terror_attacks", "n_kills", "n_deaths",
        "rank_n_terror_attacks", "rank_n_deaths",
    )
    # An incident counts under every label of its country code.
    labelled = kept.select("group_name", "country_id").join(countries.select("country_id", "country"), "country_id")
    prevalent = prevalent_value(
        labelled, "group_name", "country", "prevalent_country", exclude=[schema.UNKNOWN]
    ).withColumnRenamed("group_name", "_prevalent_group")
    joined = groups.join(prevalent, groups["group_name"] == prevalent["_prevalent_group"], "left")
    return joined.select(
        "group_name_id", "group_name", "n_terror_attacks", "n_deaths",
        "rank_n_terror_attacks", "rank_n_deaths", "prevalent_country",
    )


def keyed_incidents(kept: DataFrame, states: DataFrame, cities: DataFrame) -> DataFrame:
    """Kept incidents with state_id and city_id attached by exact name."""
    with_state = attach_key(kept, states, "state", "state_id", spread="src_row_id")
    return attach_key(with_state, cities, "city", "city_id", spread="src_row_id")


def fact_incidents(keyed: DataFrame) -> DataFrame:
    """The incident fact: 35 columns, attack slots as reported (repeats kept)."""
    return keyed.select(*[F.col(src).alias(out) for out, src in schema.FACT_COLUMNS])


def _cleared(fact: DataFrame) -> DataFrame:
    slots = cleared_slots(ATTACK_SLOTS)
    return fact.select(*[c for c in fact.columns if c not in ATTACK_SLOTS], *slots)


def fact_all_attack_types(fact: DataFrame) -> DataFrame:
    """One row per incident and distinct filled attack slot; slot 1 always."""
    cleared = _cleared(fact)
    return unpivot_slots(
        cleared,
        ["country_id", "city_id", "incident_id"],
        [{"attack_type_id": s} for s in ATTACK_SLOTS],
        [None, F.col("attack_type2_id").isNotNull(), F.col("attack_type3_id").isNotNull()],
    )


def fact_all_weap_types(fact: DataFrame) -> DataFrame:
    """(type, subtype) weapon pairs; the second slot is gated on the cleared
    second attack slot, so it may add NULL pairs and miss real second weapons."""
    cleared = _cleared(fact)
    return unpivot_slots(
        cleared,
        ["city_id", "weap_detail"],
        [
            {"weap_type_id": "weap_type1_id", "weap_subtype_id": "weap_subtype1_id"},
            {"weap_type_id": "weap_type2_id", "weap_subtype_id": "weap_subtype2_id"},
        ],
        [None, F.col("attack_type2_id").isNotNull()],
    ).select("city_id", "weap_type_id", "weap_subtype_id", F.col("weap_detail"))


def fact_all_weap_types_corrected(fact: DataFrame) -> DataFrame:
    """Weapon pairs with the second slot gated on its own weapon code, with
    the incident id and slot number kept."""
    return unpivot_slots(
        fact,
        ["incident_id"],
        [
            {"city_id": "city_id", "weap_type_id": "weap_type1_id", "weap_subtype_id": "weap_subtype1_id",
             "weap_detail": "weap_detail"},
            {"city_id": "city_id", "weap_type_id": "weap_type2_id", "weap_subtype_id": "weap_subtype2_id",
             "weap_detail": "weap_detail"},
        ],
        [None, F.col("weap_type2_id").isNotNull()],
        slot_col="slot",
    ).select("incident_id", "slot", "city_id", "weap_type_id", "weap_subtype_id", "weap_detail")


def attack_slots(kept: DataFrame) -> DataFrame:
    """The attack-bridge rows without the city id: one row per incident and
    distinct filled attack slot, with the incident's country."""
    cleared = _cleared(kept.select("country_id", "incident_id", *ATTACK_SLOTS))
    return unpivot_slots(
        cleared,
        ["country_id", "incident_id"],
        [{"attack_type_id": s} for s in ATTACK_SLOTS],
        [None, F.col("attack_type2_id").isNotNull(), F.col("attack_type3_id").isNotNull()],
    )


def fact_deadliest_terror_attacks(
    kept: DataFrame,
    countries: DataFrame,
    attack_types: DataFrame,
    weapon_types: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Each country label's deadliest incident, with no-death countries masked.

    Candidates match the country, city, attack type and weapon type
    dimensions (``how='inner'``: unmatched incidents drop; ``'left'``: they stay
    with NULL labels). An incident matches the city dimension exactly when
    its city is not NULL (that dimension holds every non-NULL city of the same
    kept incidents, one row each), so the city name is read from the incident
    and no id lookup is needed. The winner has most deaths (NULL last), then
    the lowest incident id, then the smallest attack label.

    The winners are found by numbers alone; dates and texts are read for them only.
    The dimensions are code lists and there is one winner a country, so both are
    small enough to be sent to every task.
    """
    incidents = kept.select("incident_id", "country_id", "city", "attack_type_id", "weap_type1_id", "date",
                            "summary", "group_name", "n_kills")
    rated = incidents
    if how == "inner":
        weapons = weapon_types.select(F.col("weap_type_id").alias("weap_type1_id"))
        rated = (
            incidents.filter(F.col("city").isNotNull())
            .join(F.broadcast(attack_types.select("attack_type_id")), "attack_type_id", "left_semi")
            .join(F.broadcast(weapons), "weap_type1_id", "left_semi")
        )
    labelled = rated.select("incident_id", "country_id", "n_kills").join(
        F.broadcast(countries.select("country_id", "country")), "country_id"
    )
    firsts = labelled.groupBy("country", "n_kills").agg(F.min("incident_id").alias("incident_id"))
    winners = top_per_group(firsts, ["country"], [F.col("n_kills").desc_nulls_last(), F.col("incident_id").asc()])
    candidates = incidents.join(F.broadcast(winners.select("incident_id", "country")), "incident_id").join(
        F.broadcast(attack_types.select("attack_type_id", "attack_type")), "attack_type_id", how
    )
    top = top_per_group(candidates, ["country"], [F.col("attack_type").asc_nulls_first()])
    picked = top.select(
        "country_id", "country", "date", "city",
        F.coalesce(F.col("summary"), F.lit(NO_SUMMARY)).alias("summary"), "attack_type", "group_name", "n_kills",
    )
    no_deaths = F.col("n_kills") == 0
    masked = picked.withColumns(
        {
            "date": F.when(no_deaths, F.lit(None).cast("date")).otherwise(F.col("date")),
            "city": F.when(no_deaths, F.lit(MASKED)).otherwise(F.col("city")),
            "summary": F.when(no_deaths, F.lit(MASKED)).otherwise(F.col("summary")),
            "attack_type": F.when(no_deaths, F.lit(MASKED)).otherwise(F.col("attack_type")),
            "group_name": F.when(no_deaths, F.lit(MASKED)).otherwise(F.col("group_name")),
        }
    )
    return masked.withColumn("n_kills", F.coalesce(F.col("n_kills"), F.lit(0)))


LEADING_COLUMNS = ["incident_id", "country_id", "date", "city", "n_kills", "summary"]


def deadliest_of_groups(incidents: DataFrame) -> DataFrame:
    """Each group name's deadliest incident; NULL deaths come last and stay NULL."""
    order = [F.col("n_kills").desc_nulls_last(), F.col("incident_id").asc()]
    return top_per_group(incidents.select(*LEADING_COLUMNS, "group_name"), ["group_name"], order)


def deadliest_by_group_named(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group id's deadliest incident with its city name. A name has one id,
    so the top incident is taken per name, and only these rows are looked up;
    incidents without a group name have no id."""
    top = deadliest_of_groups(kept)
    return attach_key(top, groups, "group_name", "group_name_id").select("group_name_id", *LEADING_COLUMNS)


def fact_deadliest_attacks_by_group(named: DataFrame, cities: DataFrame) -> DataFrame:
    """The deadliest incident per group with the city id of its city name."""
    with_id = attach_key(named, cities, "city", "city_id")
    return with_id.select("group_name_id", "incident_id", "country_id", "date", "city_id", "n_kills", "summary")


class Star:
    """The star tables over one kept-incident table, each built on first use.

    Tables that depend on others (the fact on the state and city dimensions,
    the group summary on the group and city dimensions) reuse the same
    DataFrames, so one job never derives a table twice.
    """

    def __init__(self, spark: SparkSession, kept: DataFrame, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.kept = kept
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        k = self.kept
        simple = {
            "dim_countries": dim_countries,
            "dim_regions": dim_regions,
            "dim_states": dim_states,
            "dim_cities": dim_cities,
            "dim_attack_types": dim_attack_types,
            "dim_target_type": dim_target_type,
            "dim_target_subtype": dim_target_subtype,
            "dim_weapon_type": dim_weapon_type,
            "dim_weapon_subtype": dim_weapon_subtype,
            "dim_prop_dam_extent": dim_prop_dam_extent,
            "dim_hostkid_outcome": dim_hostkid_outcome,
            "scoped_city_dimension": scoped_city_dimension,
        }
        if name in simple:
            return simple[name](k)
        if name == "dim_dates":
            return dim_dates(self.spark)
        if name == "dim_group_names":
            return dim_group_names(k, self["dim_countries"])
        if name == "keyed_incidents":
            return keyed_incidents(k, self["dim_states"], self["dim_cities"])
        if name == "fact_incidents":
            return fact_incidents(self["keyed_incidents"])
        if name == "fact_all_attack_types":
            return fact_all_attack_types(self["fact_incidents"])
        if name == "fact_all_weap_types":
            return fact_all_weap_types(self["fact_incidents"])
        if name == "fact_all_weap_types_corrected":
            return fact_all_weap_types_corrected(self["fact_incidents"])
        if name in ("fact_deadliest_terror_attacks", "fact_deadliest_terror_attacks_left"):
            return fact_deadliest_terror_attacks(
                k, self["dim_countries"], self["dim_attack_types"], self["dim_weapon_type"],
                how="inner" if name == "fact_deadliest_terror_attacks" else "left",
            )
        if name == "attack_slots":
            return attack_slots(k)
        if name == "deadliest_by_group_named":
            return deadliest_by_group_named(k, self["dim_group_names"])
        if name == "fact_deadliest_attacks_by_group":
            return fact_deadliest_attacks_by_group(self["deadliest_by_group_named"], self["dim_cities"])
        raise KeyError(name)


DIMENSION_TABLES = [
    "dim_dates", "dim_countries", "dim_regions", "dim_states", "dim_cities", "dim_attack_types",
    "dim_target_type", "dim_target_subtype", "dim_weapon_type", "dim_weapon_subtype", "dim_prop_dam_extent",
    "dim_hostkid_outcome", "dim_group_names",
]
DERIVED_TABLES = [
    "fact_all_attack_types", "fact_all_weap_types", "fact_deadliest_terror_attacks", "fact_deadliest_attacks_by_group",
]


def build_star_tables(spark: SparkSession, kept: DataFrame, root: str, run_id: str) -> dict[str, int]:
    """Write the 18 star tables into one run, in three stages that each read
    the tables written before them: the dimensions, then the fact (its ids
    looked up in the written state and city dimensions), then the bridges from
    the written fact and the summaries from the kept rows and the written
    dimensions. Each table is computed once; returns the row counts. The
    caller commits the run."""
    first = Star(spark, kept)
    counts = dict(write_tables({name: first[name] for name in DIMENSION_TABLES}, root, run_id))
    written = {name: read_run_table(spark, root, run_id, name) for name in DIMENSION_TABLES}
    second = Star(spark, kept, written)
    counts.update(write_tables({"fact_incidents": second["fact_incidents"]}, root, run_id))
    written["fact_incidents"] = read_run_table(spark, root, run_id, "fact_incidents")
    third = Star(spark, kept, written)
    counts.update(write_tables({name: third[name] for name in DERIVED_TABLES}, root, run_id))
    return {name: counts[name] for name in STAR_TABLES}


STAR_TABLES = [
    "dim_dates", "dim_countries", "dim_regions", "dim_states", "dim_cities", "dim_attack_types",
    "dim_target_type", "dim_target_subtype", "dim_weapon_type", "dim_weapon_subtype", "dim_prop_dam_extent",
    "dim_hostkid_outcome", "dim_group_names", "fact_incidents", "fact_all_attack_types", "fact_all_weap_types",
    "fact_deadliest_terror_attacks", "fact_deadliest_attacks_by_group",
]
