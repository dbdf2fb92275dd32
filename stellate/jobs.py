"""Jobs over a folder of source tables.

Each job takes a session and the folder that holds the source tables
(``incident_reports``, ``report_exports``, ``view_selections`` as Parquet) and
returns its result as a DataFrame. Jobs that must store what they compute
write into a fresh run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import IGNORE_CASE, collated
from stellate.operators.dimensions import attach_key
from stellate.plans import attribution, clean, distinct, hotspots, integrity, measures, profiles, reports, same_incident, selections, slices
from stellate.plans import star as star_plans
from stellate.plans.cells import ViewTables, build_cells
from stellate.plans.star import Star
from stellate.session import new_run_id, published_folder, run_folder, work_root
from stellate.sources import exports
from stellate.sources.large_csv import large_file_records
from stellate.sources.snapshots import input_fingerprint
from stellate.sources.tables import commit, latest_run, latest_run_or_none, load, publish, read_published, run_manifest, table_path


def incident_reports(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "incident_reports")


def repaired_incident_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report's repaired date, with status ok / missing / impossible."""
    return clean.repaired_incident_dates(incident_reports(spark, root))


def impossible_date_reports(spark: SparkSession, root: str) -> DataFrame:
    """Raw reports whose parts form no calendar date; they stay out of the star."""
    return clean.impossible_date_reports(incident_reports(spark, root))


def duplicate_report_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Each dated report mapped to the survivor of its copy group."""
    return clean.duplicate_report_survivors(incident_reports(spark, root))


def unlocated_reports(spark: SparkSession, root: str) -> DataFrame:
    """Surviving reports dropped for a missing country or region code."""
    return clean.unlocated_reports(incident_reports(spark, root))


def incident_sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free incident ids in date order."""
    return clean.incident_sequence_ids(incident_reports(spark, root))


def kept_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The numbered kept incidents of the raw table under ``root``.

    Every table derives from this one snapshot. It is stored by
    ``clean_incidents`` under a fingerprint of the raw files and reused
    while they are unchanged, so the deduplication shuffle runs once, not
    once per derived table.
    """
    out = _clean_folder(spark, root)
    run_id = latest_run_or_none(spark, out)
    if run_id is not None:
        return read_published(spark, out, "kept_incidents", run_id)
    return clean_incidents(spark, root)


def _clean_folder(spark: SparkSession, root: str) -> str:
    return f"{work_root(spark)}/clean_incidents/{input_fingerprint(spark, table_path(root, 'incident_reports'))}"


def view_tables(spark: SparkSession, root: str) -> ViewTables:
    """The tables behind the dashboard's views, from the cells stored beside the kept incidents."""
    out = f"{_clean_folder(spark, root)}/cells"
    run_id = latest_run_or_none(spark, out) or publish({"cells": build_cells(kept_incidents(spark, root))}, out)
    return ViewTables(read_published(spark, out, "cells", run_id))


def star(spark: SparkSession, root: str) -> Star:
    """The star tables over the kept incidents of ``root``, built on demand."""
    return Star(spark, kept_incidents(spark, root))


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Star(spark, kept_incidents(spark, root))[name]


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """The daily calendar, 1970-01-02 to 2021-12-31."""
    return star_plans.dim_dates(spark)


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries of the kept incidents with their rank by incidents."""
    return _dimension(spark, root, "dim_countries")


def dim_regions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct region codes and labels."""
    return _dimension(spark, root, "dim_regions")


def dim_states(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state names with rank-by-name ids."""
    return _dimension(spark, root, "dim_states")


def dim_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city names with rank-by-name ids."""
    return _dimension(spark, root, "dim_cities")


def scoped_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Cities keyed by country and name."""
    return _dimension(spark, root, "scoped_city_dimension")


def dim_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """Attack types from all three attack slots."""
    return _dimension(spark, root, "dim_attack_types")


def dim_target_type(spark: SparkSession, root: str) -> DataFrame:
    """Target types; a NULL code stays as a row."""
    return _dimension(spark, root, "dim_target_type")


def dim_target_subtype(spark: SparkSession, root: str) -> DataFrame:
    """Target subtypes."""
    return _dimension(spark, root, "dim_target_subtype")


def dim_weapon_type(spark: SparkSession, root: str) -> DataFrame:
    """Weapon types from both weapon slots."""
    return _dimension(spark, root, "dim_weapon_type")


def dim_weapon_subtype(spark: SparkSession, root: str) -> DataFrame:
    """Weapon subtypes from both weapon slots."""
    return _dimension(spark, root, "dim_weapon_subtype")


def dim_prop_dam_extent(spark: SparkSession, root: str) -> DataFrame:
    """Property damage extents after the minor-damage recode."""
    return _dimension(spark, root, "dim_prop_dam_extent")


def dim_hostkid_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Hostage and kidnapping outcomes."""
    return _dimension(spark, root, "dim_hostkid_outcome")


def dim_group_names(spark: SparkSession, root: str) -> DataFrame:
    """Groups with incidents, deaths, positions and prevalent country."""
    return _dimension(spark, root, "dim_group_names")


def fact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The incident fact with state and city ids."""
    return star(spark, root)["fact_incidents"]


def fact_all_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """The attack type bridge."""
    return star(spark, root)["fact_all_attack_types"]


def fact_all_weap_types(spark: SparkSession, root: str) -> DataFrame:
    """The weapon bridge, second slot gated on the second attack slot."""
    return star(spark, root)["fact_all_weap_types"]


def fact_all_weap_types_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The weapon bridge, second slot gated on its own weapon code."""
    return star(spark, root)["fact_all_weap_types_corrected"]


def fact_deadliest_terror_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deadliest incident among fully described incidents."""
    return star(spark, root)["fact_deadliest_terror_attacks"]


def fact_deadliest_terror_attacks_left(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deadliest incident over all its incidents."""
    return star(spark, root)["fact_deadliest_terror_attacks_left"]


def fact_deadliest_attacks_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Each group's deadliest incident."""
    return star(spark, root)["fact_deadliest_attacks_by_group"]


def totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Kept incidents and deaths per country."""
    return reports.totals_by_country(_kept_rows(spark, root))


def kidnapping_pct_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: incidents with a hostage outcome over attack-bridge rows."""
    s = star(spark, root)
    return measures.kidnapping(s.kept, s["attack_slots"], ["country_id"])


def attack_type_death_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every attack type ranked by deaths within each country."""
    s = Star(spark, kept_incidents(spark, root))
    ranks = measures.member_death_ranks(s.kept, s["dim_attack_types"], ["country_id"], measures.ATTACK)
    return ranks.select("country_id", "attack_type_id", "deaths", "attack_rank")


def target_type_death_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every target type ranked by deaths within each country."""
    s = Star(spark, kept_incidents(spark, root))
    ranks = measures.member_death_ranks(s.kept, s["dim_target_type"], ["country_id"], measures.TARGET)
    return ranks.select("country_id", "target_type_id", "deaths", "target_rank")


def top_attack_type_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deadliest attack type and its share of deaths, as text."""
    s = Star(spark, kept_incidents(spark, root))
    dim = s["dim_attack_types"]
    ranks = measures.member_death_ranks(s.kept, dim, ["country_id"], measures.ATTACK)
    return measures.top_member(ranks, dim, ["country_id"], measures.ATTACK, "top_attack", "top_attack_pct").select(
        "country_id", "top_attack", "top_attack_pct"
    )


def top_target_type_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deadliest target type and its share of deaths, as text."""
    s = Star(spark, kept_incidents(spark, root))
    dim = s["dim_target_type"]
    ranks = measures.member_death_ranks(s.kept, dim, ["country_id"], measures.TARGET)
    return measures.top_member(ranks, dim, ["country_id"], measures.TARGET, "top_target", "top_target_pct").select(
        "country_id", "top_target", "top_target_pct"
    )


def top_two_attack_types_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's two deadliest attack types and their joint share."""
    s = Star(spark, kept_incidents(spark, root))
    attack = measures.member_death_ranks(s.kept, s["dim_attack_types"], ["country_id"], measures.ATTACK)
    target = measures.member_death_ranks(s.kept, s["dim_target_type"], ["country_id"], measures.TARGET)
    return measures.top_two_members(attack, target, s["dim_attack_types"], ["country_id"])


def deadliest_cards_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deadliest-incident cards."""
    s = star(spark, root)
    return measures.deadliest_cards(s["fact_deadliest_terror_attacks"], s["dim_countries"])


def group_deadliest_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each group's deadliest-incident cards."""
    s = star(spark, root)
    return measures.group_deadliest_cards(s["deadliest_by_group_named"], s["dim_group_names"])


def global_view_profile(spark: SparkSession, root: str) -> DataFrame:
    """The global dashboard view."""
    return profiles.global_view_profile(view_tables(spark, root))


def country_view_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The country dashboard view for every country."""
    return profiles.country_view_profiles(view_tables(spark, root))


def group_view_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The group dashboard view for every group."""
    return profiles.group_view_profiles(star(spark, root))


def _kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return kept_incidents(spark, root)


def _keyed_places(s: Star) -> DataFrame:
    """Incidents and deaths per place, with the ids of its state and city."""
    return star_plans.keyed_incidents(reports.incidents_by_place(s.kept), s["dim_states"], s["dim_cities"])


def global_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per calendar year."""
    return reports.global_yearly_trend(_kept_rows(spark, root))


def yearly_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country and calendar year."""
    return reports.yearly_trend_by_country(_kept_rows(spark, root))


def group_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per group and calendar year."""
    return reports.group_yearly_trend(_kept_rows(spark, root))


def group_country_activity(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per group and country."""
    return reports.group_country_activity(_kept_rows(spark, root))


def deaths_by_country_year_attack(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country, calendar year and primary attack type."""
    return reports.deaths_by_country_year_attack(_kept_rows(spark, root))


def city_breakdown_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per city within each country."""
    s = Star(spark, _kept_rows(spark, root))
    return reports.city_breakdown_by_country(_keyed_places(s), s["dim_cities"])


def weapon_type_breakdown_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country and primary weapon type."""
    s = Star(spark, _kept_rows(spark, root))
    return reports.weapon_type_breakdown_by_country(s.kept, s["dim_weapon_type"])


def attack_type_deaths_via_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country and attack type over all attack slots."""
    return reports.attack_type_deaths_via_bridge(kept_incidents(spark, root))


def top_countries_by_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with most incidents, ties included."""
    return reports.top_countries_by_incidents(_kept_rows(spark, root))


def top_groups_by_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The ten named groups with most incidents, ties included."""
    return reports.top_groups_by_incidents(_kept_rows(spark, root))


def yearly_country_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by incidents within every calendar year."""
    return reports.yearly_country_ranks(_kept_rows(spark, root))


def geography_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths at every level of region, country, state, city."""
    return reports.geography_drilldown(_keyed_places(star(spark, root)))


def calendar_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths at every level of year, month, day."""
    return reports.calendar_drilldown(_kept_rows(spark, root))


def incidents_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per weekday of the calendar."""
    return reports.incidents_by_weekday(_kept_rows(spark, root), star_plans.dim_dates(spark))


def approx_distinct_cities_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cities per country."""
    return reports.approx_distinct_cities_by_country(_kept_rows(spark, root))


def approx_distinct_groups_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct groups per calendar year."""
    return reports.approx_distinct_groups_by_year(_kept_rows(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated keys of every dimension and the fact."""
    return integrity.key_violations(star(spark, root))


def group_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Group names of the kept incidents and the group id each reaches."""
    return integrity.group_mapping_check(Star(spark, _kept_rows(spark, root)))


def group_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Group totals recomputed and compared with the group dimension."""
    return integrity.group_totals_reconcile(Star(spark, _kept_rows(spark, root)))


def attack_slot_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Filled attack slots against attack-bridge rows."""
    return integrity.attack_slot_count_check(star(spark, root))


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every star check in one job, one verdict per check."""
    return integrity.star_integrity_report(star(spark, root))


def clean_incidents(spark: SparkSession, root: str, out: str | None = None, collation: str | None = None) -> DataFrame:
    """Clean the raw table, store the kept incidents beside the set-aside
    impossible-date reports, and return the stored kept table. Text is compared
    exactly, or under a ``collation``, which then needs an ``out`` folder of its own.

    ``out`` defaults to ``clean_incidents/<fingerprint of the raw files>``
    under the shared work folder; each run publishes a new version there and
    readers see the newest one.
    """
    raw = incident_reports(spark, root)
    raw = collated(raw, collation) if collation else raw
    out = out or _clean_folder(spark, root)
    run_id = publish(
        {"kept_incidents": clean.clean_incidents(raw), "impossible_date_reports": clean.impossible_date_reports(raw)},
        out,
    )
    return read_published(spark, out, "kept_incidents", run_id)


def star_schema_build(spark: SparkSession, root: str, out: str | None = None, kept: DataFrame | None = None) -> DataFrame:
    """Build all 18 star tables from one kept-incident snapshot, publish them
    together, and return each table's name and row count.

    ``out`` defaults to ``star_schema`` under the shared work folder, and ``kept``,
    the stored incidents to build from, to those of ``root``. A run that stops
    before its commit leaves the previous version current.
    """
    out = out or published_folder(spark, "star_schema", root)
    run_id = new_run_id()
    kept = kept_incidents(spark, root) if kept is None else kept
    counts = star_plans.build_star_tables(spark, kept, out, run_id)
    commit(spark, out, run_id, counts)
    return run_manifest(spark, out, run_id)


def case_insensitive_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the reports and build the star with text compared without regard to case
    and trailing spaces, publish its 18 tables, and return every kept incident's ids."""
    out = out or published_folder(spark, "case_insensitive_star", root)
    kept, run_id = clean_incidents(spark, root, f"{out}/clean", IGNORE_CASE), new_run_id()
    commit(spark, out, run_id, star_plans.build_star_tables(spark, kept, out, run_id))
    fact, groups = (read_published(spark, out, name, run_id) for name in ("fact_incidents", "dim_group_names"))
    named = attach_key(kept.select("incident_id", "src_row_id", "group_name"), groups, "group_name", "group_name_id", spread="src_row_id")
    places = fact.select("incident_id", "state_id", "city_id")
    return named.join(places, "incident_id").select("incident_id", "src_row_id", "state_id", "city_id", "group_name_id")


def fact_slice_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the incident fact for slices by country or year, and tell how many of its
    files each of them opens."""
    folder = run_folder(spark, "fact_slices")
    slices.write_grid(fact_incidents(spark, root), folder)
    return slices.files_per_slice(spark.read.parquet(folder))


def drilldown_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cities and groups at every level of place and year, from
    sketches stored beside the kept incidents."""
    out = f"{_clean_folder(spark, root)}/name_sketches"
    run_id = latest_run_or_none(spark, out) or publish({"name_sketches": distinct.name_sketches(kept_incidents(spark, root))}, out)
    return distinct.drilldown_distinct_counts(read_published(spark, out, "name_sketches", run_id))


def second_report_groups(spark: SparkSession, root: str) -> DataFrame:
    """Kept incidents that are likely reports of one incident, found by their summaries."""
    return same_incident.second_report_groups(kept_incidents(spark, root))


def incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Connected areas where incidents concentrate."""
    return hotspots.incident_hotspots(kept_incidents(spark, root))


def unknown_group_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest group of incidents whose group is unknown. A tenth of the named
    incidents is held out of learning and gets a suggestion too, to measure how often it is right."""
    return attribution.unknown_group_attribution(kept_incidents(spark, root), F.col("src_row_id") % 10 == 0)


def report_exports(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "report_exports")


def csv_export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV export records that cannot be loaded, with the reason."""
    return exports.rejected_records(exports.typed_records(report_exports(spark, root)))


def csv_exports_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every CSV export file, publish the loaded records and the rejects
    as two Parquet tables of one run, and return the loaded records.

    ``out`` defaults to ``csv_exports`` under the shared work folder. The
    parsed records are kept on executors while both tables are written, so
    each file is decoded once.
    """
    out = out or published_folder(spark, "csv_exports", root)
    typed = exports.typed_records(report_exports(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_id = publish(
            {
                "incident_exports": exports.loaded_records(typed),
                "export_rejects": exports.rejected_records(typed, with_file_name=True),
            },
            out,
        )
    finally:
        typed.unpersist()
    return read_published(spark, out, "incident_exports", run_id)


def single_file_export_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load one CSV export of any size, read by many tasks: publish its typed records
    and the rejected ones in the folder ``out`` and return the loaded records."""
    typed = exports.with_types(large_file_records(spark, path), ["record_no"])
    parsed = run_folder(spark, "typed_csv_records")
    typed.write.parquet(parsed)
    typed = spark.read.parquet(parsed)
    loaded = typed.filter("reason IS NULL").drop("reason", "n_fields")
    rejected = typed.filter("reason IS NOT NULL").select("record_no", "reason", "n_fields")
    return read_published(spark, out, "incident_exports", publish({"incident_exports": loaded, "export_rejects": rejected}, out))


def view_selections(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "view_selections")


def selection_totals(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, deaths and kidnapping share of every saved selection."""
    sel = selections.normalized_selections(view_selections(spark, root))
    return selections.selection_totals(view_tables(spark, root).cells, sel)


def selection_titles(spark: SparkSession, root: str) -> DataFrame:
    """The single selected country, group and year of every saved selection, and the titles."""
    sel = selections.normalized_selections(view_selections(spark, root))
    s = Star(spark, _kept_rows(spark, root))
    return selections.selection_titles(sel, s["dim_countries"], s["dim_group_names"], s["dim_dates"])


def selection_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard card and caption of every saved selection."""
    return selections.selection_cards(view_tables(spark, root), view_selections(spark, root), star_plans.dim_dates(spark))


def regional_yearly_casualties(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, deaths, wounded and successful incidents per region and calendar year."""
    return reports.regional_yearly_casualties(_kept_rows(spark, root))


def attack_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Successful and suicide incidents per primary attack type."""
    return reports.attack_success_rates(_kept_rows(spark, root))


def group_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Each group's first and last incident date, active years and countries."""
    return reports.group_activity_span(_kept_rows(spark, root))


def property_damage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and known property values per country and damage extent."""
    s = Star(spark, _kept_rows(spark, root))
    return reports.property_damage_by_country(s.kept, s["dim_prop_dam_extent"])


def target_subtype_breakdown_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country and target subtype."""
    s = Star(spark, _kept_rows(spark, root))
    return reports.target_subtype_breakdown_by_country(s.kept, s["dim_target_subtype"])


def selection_breakdown_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per city for every saved selection."""
    sel = selections.normalized_selections(view_selections(spark, root))
    return selections.selection_breakdown_by_city(_kept_rows(spark, root), sel)


def weapon_pairs_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per group and weapon (type, subtype) pair."""
    return reports.weapon_pairs_by_group(_kept_rows(spark, root))


def casualty_severity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per country and band of deaths per incident."""
    return reports.casualty_severity_bands(_kept_rows(spark, root))


def repeat_target_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities a group hit in several calendar years."""
    return reports.repeat_target_cities(_kept_rows(spark, root))


def attack_type_trend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and deaths per region, calendar year and primary attack type."""
    return reports.attack_type_trend_by_region(_kept_rows(spark, root))


def group_rivalry_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Groups ranked by incidents within every country and calendar year."""
    return reports.group_rivalry_by_country(_kept_rows(spark, root))


def yearly_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each year's incidents and deaths as known at the end of every load year."""
    return reports.yearly_figure_revisions(incident_reports(spark, root))


def name_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """One spelling for state, city and group names that differ in case or trailing spaces."""
    return reports.name_spelling_map(_kept_rows(spark, root))


def selection_charts(spark: SparkSession, root: str) -> DataFrame:
    """The chart data of every saved selection."""
    sel = selections.normalized_selections(view_selections(spark, root))
    return selections.selection_charts(_kept_rows(spark, root), sel)


def selection_attack_ranks_via_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Attack types ranked by deaths in every saved selection, all attack types of an incident counting."""
    sel = selections.normalized_selections(view_selections(spark, root))
    s = star(spark, root)
    return selections.selection_attack_ranks_via_bridge(s.kept, sel, s["dim_attack_types"])


def export_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The column types of the CSV exports, inferred from their values."""
    return exports.infer_schema(report_exports(spark, root))


def audit_published_star(spark: SparkSession, published: str) -> DataFrame:
    """Check the newest star published in the folder ``published``, from its stored tables alone."""
    run_id = latest_run(spark, published)
    return integrity.audit_tables({name: read_published(spark, published, name, run_id) for name in star_plans.STAR_TABLES})


def combined_incident_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw reports and the records of all CSV exports as one table, so
    that copies are found between them, publish the kept incidents beside the
    impossible-date rows of both, and return the kept ones.

    The exports are parsed and stored first, with their rejected records beside them.
    """
    out = out or published_folder(spark, "combined_incidents", root)
    received = report_exports(spark, root).select("export_id", F.col("received_at").alias("loaded_at"))
    records = csv_exports_to_parquet(spark, root).join(received, "export_id")
    raw = clean.with_sources(incident_reports(spark, root), records)
    impossible = clean.with_repaired_date(raw).filter(F.col("date_status") == "impossible")
    tables = {
        "combined_incidents": clean.combined_incidents(raw),
        "impossible_date_rows": impossible.select("source", *clean.SOURCE_IDS, "year", "month", "day"),
    }
    return read_published(spark, out, "combined_incidents", publish(tables, out))
