"""Partial sums of the kept incidents, from which the dashboard's views are derived.

A cell holds all incidents with the same country, group, year, attack types and
target type: how many there are, their deaths, hostage outcomes and attack-bridge
rows, and the deadliest of them in full. Cells of any part of the incidents can be
added up to coarser ones, so a view or a saved selection reads the stored cells and
never an incident. Their number is bounded by the combinations that occur and soon
stops growing with the incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.columns import cleared_slots
from stellate.operators.dimensions import code_dimension
from stellate.plans import star

ATTACK_LABELS = ["attack_type", "attack_type2", "attack_type3"]
KEYS = ["country_id", "country", "group_name", *star.ATTACK_SLOTS, *ATTACK_LABELS, "target_type_id", "target_type"]
SUMS = ["incidents", "deaths", "kidnapped", "bridge_rows"]
# What a card about a deadliest incident can show.
SHOWN = ["incident_id", "country_id", "group_name", "date", "city", "summary", "attack_type_id", "weap_type1_id", "n_kills"]


def filled_slots() -> Column:
    """An incident's number of attack-bridge rows: its attack slots, repeats cleared."""
    slots = cleared_slots(star.ATTACK_SLOTS)
    return F.lit(1) + slots[1].isNotNull().cast("int") + slots[2].isNotNull().cast("int")


def build_cells(kept: DataFrame) -> DataFrame:
    """One row per cell of the kept incidents, in a single pass over them."""
    # The least of these is the incident with most deaths (unknown ones last), then the lowest id.
    ranked = F.struct(F.col("n_kills").isNull().alias("unknown"), (-F.col("n_kills")).alias("order"), *SHOWN)
    described = F.col("city").isNotNull() & F.col("attack_type_id").isNotNull() & F.col("weap_type1_id").isNotNull()
    return kept.groupBy(*KEYS, F.year("date").alias("year")).agg(
        F.count("*").alias("incidents"), F.sum("n_kills").cast("long").alias("deaths"),
        F.count("hostkid_outcome_id").alias("kidnapped"), F.sum(filled_slots()).cast("long").alias("bridge_rows"),
        F.min(ranked).alias("deadliest"), F.min(F.when(described, ranked)).alias("deadliest_described"),
    )


class ViewTables:
    """The small tables behind the dashboard's views, all derived from cells."""

    def __init__(self, cells: DataFrame):
        self.cells = cells
        self.countries = code_dimension(cells, [("country_id", "country")], "country_id", "country", drop_null=False)
        self.attack_types = star.dim_attack_types(cells)
        self.target_types = star.dim_target_type(cells)
        self.groups = cells.select("group_name").distinct()

    def deadliest_by_country(self) -> DataFrame:
        """Each country label's deadliest incident among fully described ones."""
        leading = self.cells.select("deadliest_described.*").filter("incident_id IS NOT NULL")
        weapons = leading.select(F.col("weap_type1_id").alias("weap_type_id")).distinct()
        return star.fact_deadliest_terror_attacks(leading, self.countries, self.attack_types, weapons)

    def deadliest_by_group(self) -> DataFrame:
        """Each named group's deadliest incident."""
        return star.deadliest_of_groups(self.cells.select("deadliest.*"))
