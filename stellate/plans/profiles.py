"""Dashboard views as tables with one row per entity: the global view, every
country and every group, each with its measures, cards and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate import captions as C
from stellate.functions.text import share_percent, text
from stellate.plans import measures as M
from stellate.plans.cells import SUMS, ViewTables
from stellate.plans.star import Star

SCOPE = "scope"


def country_measures(cells: DataFrame, attack_types: DataFrame, target_types: DataFrame, by: list[str]) -> DataFrame:
    """Totals, kidnapping share and leading attack and target types per entity."""
    deaths = cells.withColumn("n_kills", F.col("deaths"))
    attack_ranks = M.member_death_ranks(deaths, attack_types, by, M.ATTACK)
    target_ranks = M.member_death_ranks(deaths, target_types, by, M.TARGET)
    totals = cells.groupBy(*by).agg(*[F.sum(s).alias(s) for s in SUMS])
    totals = totals.withColumn("kidnapping_pct", share_percent(F.col("kidnapped"), F.col("bridge_rows")))
    top_attack = M.top_member(attack_ranks, attack_types, by, M.ATTACK, "top_attack", "top_attack_pct")
    top_target = M.top_member(target_ranks, target_types, by, M.TARGET, "top_target", "top_target_pct")
    top_two = M.top_two_members(attack_ranks, target_ranks, attack_types, by)
    return totals.join(top_attack, by, "left").join(top_two, by, "left").join(top_target, by, "left")


def country_view_profiles(tables: ViewTables) -> DataFrame:
    """One row per country code."""
    countries = tables.countries
    labels = countries.groupBy("country_id").agg(F.when(F.count(F.lit(1)) == 1, F.max("country")).alias("country"))
    body = country_measures(tables.cells, tables.attack_types, tables.target_types, ["country_id"])
    cards = M.deadliest_cards(tables.deadliest_by_country(), countries)
    joined = labels.join(body, "country_id", "left").join(cards, "country_id", "left")
    c = F.col("country")
    return joined.select(
        "country_id", "country", "incidents", "deaths", "kidnapping_pct", "top_attack", "top_attack_pct",
        "top2_attack_pct", "top2_attacks", "top_target", "top_target_pct", "worst_title", "worst_city",
        "worst_date", "worst_deaths",
        text(C.COUNTRY_TITLE, c).alias("country_title"),
        text(C.IN_COUNTRY, c, C.BY_CITY).alias("city_title"),
        text(C.IN_COUNTRY, c, C.BY_YEAR).alias("year_title"),
    )


def scoped(df: DataFrame) -> DataFrame:
    """The whole table as one entity.

    The entity key is generated per row rather than written as a literal: a
    literal key would be constant-folded and the joins between the one-row
    aggregates planned as nested-loop joins instead of hash joins on the key.
    """
    return df.withColumn(SCOPE, F.explode(F.array(F.lit(1))))


def global_view_profile(tables: ViewTables) -> DataFrame:
    """One row over all kept incidents."""
    by = [SCOPE]
    body = country_measures(scoped(tables.cells), tables.attack_types, tables.target_types, by)
    visible = scoped(tables.countries).groupBy(SCOPE).agg(
        F.count(F.lit(1)).alias("_rows"), F.when(F.count_distinct("country") == 1, F.max("country")).alias("_country")
    )
    many = F.col("_rows") > 1
    joined = body.join(visible, by, "left")
    return joined.select(
        "incidents", "deaths", "kidnapping_pct", "top_attack", "top_attack_pct", "top2_attack_pct",
        "top2_attacks", "top_target", "top_target_pct",
        F.when(many, F.lit(C.GLOBAL_BY_CITY))
        .otherwise(text(C.IN_COUNTRY, F.col("_country"), C.BY_CITY)).alias("city_title"),
        F.when(many, F.lit(C.GLOBAL_BY_YEAR))
        .otherwise(text(C.IN_COUNTRY, F.col("_country"), C.BY_YEAR)).alias("year_title"),
    )


def group_view_profiles(star: Star) -> DataFrame:
    """One row per row of the group dimension, 'Unknown' and NULL included."""
    groups = star["dim_group_names"]
    cards = M.group_deadliest_cards(star["deadliest_by_group_named"], groups)
    joined = groups.join(cards, "group_name_id", "left")
    g = F.col("group_name")
    return joined.select(
        "group_name_id", "group_name", F.col("n_terror_attacks").alias("incidents"),
        F.col("n_deaths").alias("deaths"), "group_worst_title", "group_worst_city", "group_worst_date",
        "group_worst_deaths", "group_worst_summary",
        text(g, C.GROUP_TITLE).alias("group_title"),
        text(g, C.GROUP_BY_YEAR).alias("group_year_title"),
    )
