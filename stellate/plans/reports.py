"""Report queries: totals, trends, breakdowns, leaders, drill-downs, estimates.

All of them aggregate first and rank or roll up the aggregates, so only
small tables reach the windows and grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate import schema
from stellate.functions.columns import cleared_slots
from stellate.functions.dates import calendar_year, in_calendar
from stellate.operators.sequence import competition_rank
from stellate.operators.slots import unpivot_slots
from stellate.plans.clean import dated_reports
from stellate.plans.star import ATTACK_SLOTS

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def _measures() -> list[Column]:
    return [F.count(F.lit(1)).cast("long").alias("incidents"), F.sum("n_kills").cast("long").alias("deaths")]


def with_calendar_year(df: DataFrame) -> DataFrame:
    """Add ``year``: the calendar's year of the incident date (NULL outside it)."""
    return df.withColumn("year", calendar_year(F.col("date")))


def totals_by_country(kept: DataFrame) -> DataFrame:
    return kept.groupBy("country_id").agg(*_measures())


def global_yearly_trend(kept: DataFrame) -> DataFrame:
    return with_calendar_year(kept).groupBy("year").agg(*_measures())


def yearly_trend_by_country(kept: DataFrame) -> DataFrame:
    return with_calendar_year(kept).groupBy("country_id", "year").agg(*_measures())


def group_yearly_trend(kept: DataFrame) -> DataFrame:
    return with_calendar_year(kept).groupBy("group_name", "year").agg(*_measures())


def group_country_activity(kept: DataFrame) -> DataFrame:
    return kept.groupBy("group_name", "country_id").agg(*_measures())


def deaths_by_country_year_attack(kept: DataFrame) -> DataFrame:
    return with_calendar_year(kept).groupBy("country_id", "year", "attack_type_id").agg(*_measures())


def incidents_by_place(kept: DataFrame) -> DataFrame:
    """Incidents and deaths per region, country, state name and city name, with one
    report's id each. Ids of states and cities are then looked up once a place
    instead of once an incident."""
    one_report = F.min("src_row_id").alias("src_row_id")
    return kept.groupBy("region_id", "country_id", "state", "city").agg(*_measures(), one_report)


def city_breakdown_by_country(places: DataFrame, cities: DataFrame) -> DataFrame:
    """Incidents and deaths per (country, city id), with the city's name."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("incidents", "deaths")]
    counts = places.groupBy("country_id", "city_id").agg(*sums)
    named = counts.join(cities.select("city_id", "city"), "city_id", "left")
    return named.select("country_id", "city_id", "city", "incidents", "deaths")


def weapon_type_breakdown_by_country(kept: DataFrame, weapon_types: DataFrame) -> DataFrame:
    """Incidents and deaths per (country, primary weapon code), with the code's greatest label."""
    counts = kept.groupBy("country_id", "weap_type1_id").agg(*_measures())
    labels = weapon_types.groupBy(F.col("weap_type_id").alias("weap_type1_id")).agg(F.max("weap_type").alias("weap_type"))
    named = counts.join(labels, "weap_type1_id", "left")
    return named.select("country_id", "weap_type1_id", "weap_type", "incidents", "deaths")


def attack_type_deaths_via_bridge(kept: DataFrame) -> DataFrame:
    """Incidents and deaths per (country, attack type) over every distinct
    attack slot of an incident. The bridge rows are generated with the
    incident's deaths on them, so no join back to the incidents is needed;
    slots are distinct per incident, so counting rows counts incidents."""
    cleared = kept.select("country_id", "incident_id", "n_kills", *cleared_slots(ATTACK_SLOTS))
    bridge = unpivot_slots(
        cleared,
        ["country_id", "incident_id", "n_kills"],
        [{"attack_type_id": s} for s in ATTACK_SLOTS],
        [None, F.col("attack_type2_id").isNotNull(), F.col("attack_type3_id").isNotNull()],
    )
    return bridge.groupBy("country_id", "attack_type_id").agg(*_measures())


def leaders(counts: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (1 + rows with strictly more) is at most k.

    The k-th largest value is found with a top-k (each task keeps its own top
    k) and used as a threshold; only rows at or above it are ranked, and
    every row that outranks a candidate is itself a candidate.
    """
    kth = counts.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_kth")).scalar()
    candidates = counts.filter(F.col(value) >= kth)
    return competition_rank(candidates, F.col(value), rank_name).filter(F.col(rank_name) <= k)


def top_countries_by_incidents(kept: DataFrame, k: int = 10) -> DataFrame:
    counts = kept.groupBy("country_id").agg(*_measures())
    return leaders(counts, "incidents", k).select("country_id", "incidents", "deaths", "rank")


def top_groups_by_incidents(kept: DataFrame, k: int = 10) -> DataFrame:
    named = kept.filter(F.col("group_name").isNotNull() & (F.col("group_name") != schema.UNKNOWN))
    counts = named.groupBy("group_name").agg(*_measures())
    return leaders(counts, "incidents", k).select("group_name", "incidents", "deaths", "rank")


def yearly_country_ranks(kept: DataFrame) -> DataFrame:
    """Countries ranked by incidents within each calendar year; a window per
    year over at most one row per country."""
    counts = with_calendar_year(kept).groupBy("year", "country_id").agg(F.count(F.lit(1)).cast("long").alias("incidents"))
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("long"))


def _drilldown(finest: DataFrame, levels: list[str]) -> DataFrame:
    """Roll up pre-aggregated (levels, incidents, deaths) rows into every
    prefix of the hierarchy; level k keeps the first k columns."""
    rolled = finest.rollup(*levels).agg(
        F.sum("incidents").cast("long").alias("incidents"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.grouping_id(*levels).alias("_gid"),
    )
    # A rolled-up column sets its bit; the level counts the kept columns.
    n = len(levels)
    level = F.lit(n) - F.bit_count(F.col("_gid"))
    return rolled.select(level.cast("int").alias("level"), *levels, "incidents", "deaths")


def geography_drilldown(places: DataFrame) -> DataFrame:
    return _drilldown(places, ["region_id", "country_id", "state_id", "city_id"])


def calendar_drilldown(kept: DataFrame) -> DataFrame:
    parts = kept.select(
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"), "n_kills"
    )
    levels = ["year", "month", "day"]
    finest = parts.groupBy(*levels).agg(*_measures())
    return _drilldown(finest, levels)


def incidents_by_weekday(kept: DataFrame, dates: DataFrame) -> DataFrame:
    """Incidents and deaths per weekday of the calendar; weekdays without
    incidents show 0 incidents."""
    weekdays = dates.groupBy("weekday_num").agg(F.max("weekday_name").alias("weekday_name"))
    counts = (
        kept.filter(in_calendar(F.col("date")))
        .groupBy(F.dayofweek("date").alias("weekday_num"))
        .agg(*_measures())
    )
    joined = weekdays.join(counts, "weekday_num", "left")
    return joined.select(
        "weekday_num", "weekday_name", F.coalesce(F.col("incidents"), F.lit(0)).cast("long").alias("incidents"),
        "deaths",
    )


def approx_distinct_cities_by_country(kept: DataFrame) -> DataFrame:
    """A HyperLogLog++ estimate of the distinct city names per country."""
    return kept.groupBy("country_id").agg(
        F.approx_count_distinct("city", SKETCH_RSD).cast("double").alias("cities_estimate")
    )


def approx_distinct_groups_by_year(kept: DataFrame) -> DataFrame:
    """A HyperLogLog++ estimate of the distinct group names per calendar year."""
    return with_calendar_year(kept).groupBy("year").agg(
        F.approx_count_distinct("group_name", SKETCH_RSD).cast("double").alias("groups_estimate")
    )


def regional_yearly_casualties(kept: DataFrame) -> DataFrame:
    """Per (region, calendar year): incidents, deaths, wounded and successful incidents."""
    return with_calendar_year(kept).groupBy("region_id", "year").agg(
        *_measures(),
        F.sum("n_wounded").cast("long").alias("wounded"),
        F.count(F.when(F.col("success") == 1, 1)).cast("long").alias("successful"),
    )


def attack_success_rates(kept: DataFrame) -> DataFrame:
    """Per primary attack type: incidents, successful and suicide incidents,
    and the successful share in percent."""
    counts = kept.groupBy("attack_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.count(F.when(F.col("success") == 1, 1)).cast("long").alias("successful"),
        F.count(F.when(F.col("suicide") == 1, 1)).cast("long").alias("suicide"),
    )
    return counts.withColumn("success_pct", F.col("successful") / F.col("incidents") * 100.0)


def group_activity_span(kept: DataFrame) -> DataFrame:
    """Per group name (NULL and 'Unknown' included): first and last incident
    date, the number of distinct calendar years and countries it was active
    in, and its incidents."""
    return with_calendar_year(kept).groupBy("group_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("year").cast("long").alias("active_years"),
        F.count_distinct("country_id").cast("long").alias("countries"),
        F.count(F.lit(1)).cast("long").alias("incidents"),
    )


def property_damage_by_country(kept: DataFrame, extents: DataFrame) -> DataFrame:
    """Per (country, property damage extent code, NULL included): incidents,
    incidents with a known property value, the sum of known values, and the
    code's greatest label."""
    counts = kept.groupBy("country_id", "prop_dam_extent_id").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.count("prop_value").cast("long").alias("valued"),
        F.sum("prop_value").alias("prop_value_sum"),
    )
    labels = extents.groupBy("prop_dam_extent_id").agg(F.max("prop_dam_extent").alias("prop_dam_extent"))
    return counts.join(labels, "prop_dam_extent_id", "left").select(
        "country_id", "prop_dam_extent_id", "prop_dam_extent", "incidents", "valued", "prop_value_sum"
    )


def target_subtype_breakdown_by_country(kept: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Incidents and deaths per (country, target subtype code, NULL included),
    with the code's greatest label."""
    counts = kept.groupBy("country_id", "target_subtype_id").agg(*_measures())
    labels = subtypes.groupBy("target_subtype_id").agg(F.max("target_subtype").alias("target_subtype"))
    return counts.join(labels, "target_subtype_id", "left").select(
        "country_id", "target_subtype_id", "target_subtype", "incidents", "deaths"
    )


def weapon_pairs_by_group(kept: DataFrame) -> DataFrame:
    """Incidents per group name and (weapon type, subtype) pair over both
    weapon slots, the second slot counting when its weapon code is set. An
    incident whose two slots carry the same pair counts once: its pairs are
    made distinct before they are exploded, so no distinct aggregation runs."""
    first = F.struct(F.col("weap_type1_id").alias("weap_type_id"), F.col("weap_subtype1_id").alias("weap_subtype_id"))
    second = F.struct(F.col("weap_type2_id").alias("weap_type_id"), F.col("weap_subtype2_id").alias("weap_subtype_id"))
    pairs = F.when(F.col("weap_type2_id").isNotNull(), F.array(first, second)).otherwise(F.array(first))
    exploded = kept.select("group_name", F.inline(F.array_distinct(pairs)))
    return exploded.groupBy("group_name", "weap_type_id", "weap_subtype_id").agg(
        F.count(F.lit(1)).cast("long").alias("incidents")
    )


# Bands of deaths per incident, in order: (label, lowest deaths, highest deaths).
SEVERITY_BANDS = [("none", 0, 0), ("1-10", 1, 10), ("11-100", 11, 100), ("over 100", 101, None)]
UNKNOWN_SEVERITY = "unknown"


def severity_band(kills: Column) -> Column:
    """The band of an incident's deaths; 'unknown' when the deaths are unknown."""
    band = F.when(kills.isNull(), F.lit(UNKNOWN_SEVERITY))
    for label, low, high in SEVERITY_BANDS:
        test = kills >= low if high is None else kills.between(low, high)
        band = band.when(test, F.lit(label))
    return band


def casualty_severity_bands(kept: DataFrame) -> DataFrame:
    """Incidents and deaths per country and band of deaths per incident."""
    return kept.groupBy("country_id", severity_band(F.col("n_kills")).alias("band")).agg(*_measures())


def repeat_target_cities(kept: DataFrame) -> DataFrame:
    """(group name, city) pairs with incidents in two or more calendar years:
    the years (a list bounded by the calendar's 52 years), their number and
    the incidents. Unknown groups and cities are left out."""
    named = with_calendar_year(kept).filter(
        F.col("group_name").isNotNull() & (F.col("group_name") != schema.UNKNOWN) & F.col("city").isNotNull()
    )
    pairs = named.groupBy("group_name", "city").agg(
        F.array_sort(F.collect_set("year")).alias("years"),
        F.count(F.lit(1)).cast("long").alias("incidents"),
    )
    return pairs.withColumn("n_years", F.size("years").cast("long")).filter(F.col("n_years") >= 2).select(
        "group_name", "city", "years", "n_years", "incidents"
    )


def attack_type_trend_by_region(kept: DataFrame) -> DataFrame:
    """Incidents and deaths per region, calendar year and primary attack type."""
    return with_calendar_year(kept).groupBy("region_id", "year", "attack_type_id").agg(*_measures())


def group_rivalry_by_country(kept: DataFrame) -> DataFrame:
    """The named groups active in each country and calendar year, ranked by
    incidents, with their share of all incidents of that country and year."""
    counts = with_calendar_year(kept).groupBy("country_id", "year", "group_name").agg(
        F.count(F.lit(1)).cast("long").alias("incidents")
    )
    year = Window.partitionBy("country_id", "year")
    shares = counts.withColumn("pct_of_year", F.col("incidents") / F.sum("incidents").over(year) * 100)
    named = shares.filter(F.col("group_name").isNotNull() & (F.col("group_name") != schema.UNKNOWN))
    rank = F.rank().over(year.orderBy(F.col("incidents").desc())).cast("long")
    return named.select("country_id", "year", "group_name", "incidents", rank.alias("rank"), "pct_of_year")


def yearly_figure_revisions(raw: DataFrame) -> DataFrame:
    """Incidents and deaths per year as known at the end of every load year.

    An incident is
    known from the first year in which any copy of it was loaded; its date,
    place and deaths are part of the key that makes reports copies, so it never
    changes afterwards. Only counts per (first load year, year) are carried on
    to the later load years.
    """
    load_year = F.year(F.to_utc_timestamp("loaded_at", F.current_timezone()))
    load_years = raw.agg(F.collect_set(load_year)).scalar()
    dated = dated_reports(raw.withColumn("load_year", load_year))
    located = dated.filter(F.col("country_id").isNotNull() & F.col("region_id").isNotNull())
    firsts = located.groupBy(*schema.INCIDENT_KEY).agg(F.min("load_year").alias("first_loaded"))
    added = firsts.groupBy("first_loaded", F.year("date").alias("year")).agg(*_measures())
    known = added.withColumn("as_of_year", F.explode(load_years)).filter(F.col("as_of_year") >= F.col("first_loaded"))
    is_new = F.col("as_of_year") == F.col("first_loaded")
    return known.groupBy("as_of_year", "year").agg(
        F.sum("incidents").alias("incidents"), F.sum("deaths").alias("deaths"),
        F.sum(F.when(is_new, F.col("incidents")).otherwise(0)).alias("added_incidents"),
    )


def name_spelling_map(kept: DataFrame) -> DataFrame:
    """Every state, city and group name with the most frequent of the spellings
    that differ from it only in letter case and trailing spaces."""
    names = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("state", "city", "group_name")]
    counts = kept.select(F.inline(F.array(*names))).filter("name IS NOT NULL").groupBy("kind", "name").agg(
        F.count(F.lit(1)).cast("long").alias("incidents")
    )
    # Two letters whose lower case would depend on their neighbours or take two characters.
    alike = F.lower(F.translate(F.rtrim("name"), "\u03a3\u0130", "\u03c3i"))
    group = Window.partitionBy("kind", "_alike")
    likeliest = F.min(F.struct(-F.col("incidents"), F.col("name"))).over(group)["name"]
    missing = (F.col("kind") != "group_name") & (F.col("_alike") == schema.UNKNOWN.lower())
    return counts.withColumn("_alike", alike).select(
        "kind", "name", F.when(~missing, likeliest).alias("merged_name"), "incidents",
        F.sum("incidents").over(group).alias("merged_incidents"),
    )
