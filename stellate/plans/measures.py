"""Dashboard measures, evaluated for every entity of a grouping at once.

Each function takes kept incidents (or star tables) and ``by``, the grouping
columns (``["country_id"]`` for the country view; the global view groups by a
literal scope column), and returns one row per entity. Numbers come beside
their dashboard text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate import captions as C
from stellate.functions.text import iso_date_text, share_percent, text, whole_percent_text
from stellate.operators.members import label_at_rank, ranked_members

ATTACK = ("attack_type_id", "attack_type", "attack_rank")
TARGET = ("target_type_id", "target_type", "target_rank")


def kidnapping(kept: DataFrame, bridge: DataFrame, by: list[str]) -> DataFrame:
    """Incidents with a hostage outcome over attack-bridge rows, times 100.

    Numerator and denominator are aggregated on their own tables and only
    then joined, so the bridge never inflates the numerator.
    """
    num = kept.groupBy(*by).agg(F.count("hostkid_outcome_id").cast("long").alias("kidnapped"))
    den = bridge.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("bridge_rows"))
    joined = num.join(den, by, "left")
    joined = joined.withColumn("bridge_rows", F.coalesce(F.col("bridge_rows"), F.lit(0)).cast("long"))
    return joined.withColumn("kidnapping_pct", share_percent(F.col("kidnapped"), F.col("bridge_rows")))


def member_death_ranks(kept: DataFrame, dim: DataFrame, by: list[str], member: tuple[str, str, str],
                       entities: DataFrame | None = None) -> DataFrame:
    """Deaths of every member code of ``dim`` within each entity and the code's rank."""
    code, _, rank_name = member
    deaths = kept.filter(F.col(code).isNotNull()).groupBy(*by, code).agg(
        F.sum("n_kills").cast("long").alias("deaths")
    )
    if entities is None:
        entities = kept.select(*by).distinct()
    return ranked_members(deaths, entities, dim, by, code, "deaths", rank_name)


def top_member(ranks: DataFrame, dim: DataFrame, by: list[str], member: tuple[str, str, str],
               name: str, pct_name: str) -> DataFrame:
    """The greatest label at rank 1 and the largest share of deaths as
    whole-percent text ending in '% '."""
    code, label, rank_name = member
    shares = ranks.groupBy(*by).agg(F.max("deaths").alias("_m"), F.sum("deaths").alias("_t"))
    shares = shares.select(*by, whole_percent_text(F.col("_m"), F.col("_t"), C.SHARE_SUFFIX).alias(pct_name))
    top = label_at_rank(ranks, dim, by, code, label, rank_name, 1, name)
    return shares.join(top, by, "left")


def top_two_members(attack_ranks: DataFrame, target_ranks: DataFrame, dim: DataFrame, by: list[str]) -> DataFrame:
    """Deaths of the attack types at rank 1 and 2 over all deaths by target
    type ('97%'), and the two leading labels joined by ' Or '."""
    code, label, rank_name = ATTACK
    top2 = attack_ranks.groupBy(*by).agg(
        F.sum(F.when(F.col(rank_name) <= 2, F.col("deaths"))).alias("_top2")
    )
    denominator = target_ranks.groupBy(*by).agg(F.sum("deaths").alias("_den"))
    first = label_at_rank(attack_ranks, dim, by, code, label, rank_name, 1, "_first")
    second = label_at_rank(attack_ranks, dim, by, code, label, rank_name, 2, "_second")
    joined = top2.join(denominator, by, "left").join(first, by, "left").join(second, by, "left")
    return joined.select(
        *by,
        whole_percent_text(F.col("_top2"), F.col("_den"), C.TOP_TWO_SUFFIX).alias("top2_attack_pct"),
        text(F.col("_first"), C.TOP_TWO_JOIN, F.col("_second")).alias("top2_attacks"),
    )


def deadliest_cards(deadliest: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code: the cards over its worst-incident rows, each card
    taking its column's own maximum."""
    labels = countries.groupBy("country_id").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("country")).alias("_label")
    )
    cards = deadliest.groupBy("country_id").agg(
        F.max("city").alias("_city"), F.max("date").alias("_date"), F.max("n_kills").alias("_deaths")
    )
    joined = labels.join(cards, "country_id", "left")
    return joined.select(
        "country_id",
        text(C.WORST_IN, F.col("_label")).alias("worst_title"),
        text(C.CITY_CARD, F.col("_city")).alias("worst_city"),
        text(C.DATE_CARD, iso_date_text(F.col("_date"))).alias("worst_date"),
        text(C.DEATHS_CARD, F.col("_deaths")).alias("worst_deaths"),
    )


def group_deadliest_cards(named: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group id: the cards over its worst-incident rows, which carry their
    city name (the city dimension's name of their city id)."""
    cards = named.groupBy("group_name_id").agg(
        F.max("city").alias("_city"), F.max("date").alias("_date"), F.max("n_kills").alias("_deaths"),
        F.max("summary").alias("group_worst_summary"),
    )
    joined = groups.select("group_name_id", "group_name").join(cards, "group_name_id", "left")
    return joined.select(
        "group_name_id",
        text(C.WORST_BY, F.col("group_name")).alias("group_worst_title"),
        text(C.CITY_CARD, F.col("_city")).alias("group_worst_city"),
        text(C.DATE_CARD, iso_date_text(F.col("_date"))).alias("group_worst_date"),
        "group_worst_summary",
        text(C.DEATHS_CARD, F.col("_deaths")).alias("group_worst_deaths"),
    )
