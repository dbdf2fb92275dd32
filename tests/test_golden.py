"""A hand-sized case whose results were derived by hand: eight reports that
pin the date repair, copies, 'Unknown' handling, rank-by-name ids, slot
clearing, the weapon gate, masking and the percentage rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden_rows import golden_raw
from stellate.plans import clean, measures, profiles
from stellate.plans.cells import ViewTables, build_cells
from stellate.plans.star import Star


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark)


@pytest.fixture(scope="module")
def star(spark, raw):
    return Star(spark, clean.clean_incidents(raw))


def test_cleaned_rows(star):
    kept = {r.src_row_id: r for r in star.kept.collect()}
    assert sorted(kept) == [1, 3, 4, 5, 6, 8]
    assert [kept[i].incident_id for i in (1, 3, 4, 5, 6, 8)] == [1, 2, 3, 4, 5, 6]
    assert kept[1].date == dt.date(1970, 1, 1)
    assert kept[1].prop_value == 0.0 and kept[1].prop_dam_extent_id == 3
    assert kept[5].date == dt.date(1990, 7, 1)


def test_calendar_misses_first_day(star):
    first = star["dim_dates"].agg(F.min("date")).first()[0]
    assert first == dt.date(1970, 1, 2)


def test_country_ranks(star):
    ranks = {r.country: r.rank_terror_attacks for r in star["dim_countries"].collect()}
    assert ranks == {"A": 1, "B": 2, "C": 3}


def test_rank_by_name_ids_have_gaps(star):
    assert {r.state: r.state_id for r in star["dim_states"].collect()} == {"East": 1, "North": 2, "South": 4, "West": 5}
    assert {r.city: r.city_id for r in star["dim_cities"].collect()} == {"Alpha": 1, "Beta": 4}


def test_group_dimension(star):
    got = {r.group_name: (r.group_name_id, r.n_terror_attacks, r.n_deaths, r.prevalent_country)
           for r in star["dim_group_names"].collect()}
    assert got == {"Red": (1, 3, 60, "A"), "Blue": (2, 2, 20, "A"), "Unknown": (3, 1, None, None)}


def test_attack_bridge(star):
    pairs = sorted((r.incident_id, r.attack_type_id) for r in star["fact_all_attack_types"].collect())
    assert pairs == sorted([(1, 1), (2, 2), (3, 2), (3, 1), (4, 3), (5, 3), (6, 1), (6, 3)])


def test_weapon_bridge_gates(star):
    gated = [r.weap_type_id for r in star["fact_all_weap_types"].collect()]
    corrected = [r for r in star["fact_all_weap_types_corrected"].collect() if r.slot == 2]
    assert len(gated) == 8 and sorted(gated, key=lambda v: (v is None, v)).count(None) == 1
    assert sorted(gated, key=lambda v: (v is None, v)).count(6) == 3
    assert sorted((r.incident_id, r.weap_type_id) for r in corrected) == [(3, 6), (4, 5)]


def test_deadliest_by_country(star):
    rows = {r.country: r for r in star["fact_deadliest_terror_attacks"].collect()}
    assert rows["A"].n_kills == 20 and rows["A"].summary == "No Summary Available"
    assert rows["B"].date is None and rows["B"].city == "N/A" and rows["B"].n_kills == 0
    assert rows["C"].n_kills == 0 and rows["C"].city == "Alpha" and rows["C"].summary == "s6"


def test_deadliest_by_country_with_missing_data(star):
    rows = {r.country: r for r in star["fact_deadliest_terror_attacks_left"].collect()}
    assert (rows["A"].n_kills, rows["A"].city, rows["A"].attack_type) == (50, None, "Attack 2")


def test_country_profile_and_cards(star):
    rows = {r.country: r for r in profiles.country_view_profiles(ViewTables(build_cells(star.kept))).collect()}
    a, b = rows["A"], rows["B"]
    assert (a.incidents, a.deaths, a.worst_title) == (3, 80, "Deadliest Terror Attack in A")
    assert (a.worst_city, a.worst_date, a.worst_deaths) == ("City: Alpha", " 1980-05-03", "Deaths: 20")
    assert (b.worst_city, b.worst_date, b.worst_deaths) == ("City: N/A", " ", "Deaths: 0")
    assert a.country_title == "Terrorism Analysis in A"


def test_deadliest_by_group(star):
    groups = {r.group_name_id: r.group_name for r in star["dim_group_names"].collect()}
    rows = {groups[r.group_name_id]: (r.incident_id, r.n_kills) for r in star["fact_deadliest_attacks_by_group"].collect()}
    assert rows == {"Red": (2, 50), "Blue": (3, 20), "Unknown": (5, None)}


def test_global_measures(star):
    row = profiles.global_view_profile(ViewTables(build_cells(star.kept))).first()
    assert (row.incidents, row.deaths, row.kidnapping_pct) == (6, 80, 12.5)
    assert row.top_attack == "Attack 2" and row.top_attack_pct == "88% "
    assert row.top2_attack_pct == "100%" and row.top2_attacks == "Attack 2 Or Attack 1"
    assert row.top_target == "Target 2" and row.top_target_pct == "63% "


def test_attack_ranks_tie_and_blank(spark):
    # Two codes tied first: no code has rank 2, so the second label is empty.
    kept = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 5), (1, 3, 1)], "country_id int, attack_type_id int, n_kills int"
    )
    dim = spark.createDataFrame([(1, "A1"), (2, "A2"), (3, "A3"), (4, "A4")], "attack_type_id int, attack_type string")
    targets = spark.createDataFrame([(1, 1, 11)], "country_id int, target_type_id int, n_kills int")
    tdim = spark.createDataFrame([(1, "T1")], "target_type_id int, target_type string")
    ranks = measures.member_death_ranks(kept, dim, ["country_id"], measures.ATTACK)
    got = {r.attack_type_id: (r.deaths, r.attack_rank) for r in ranks.collect()}
    assert got == {1: (5, 1), 2: (5, 1), 3: (1, 3), 4: (None, 4)}
    trank = measures.member_death_ranks(targets, tdim, ["country_id"], measures.TARGET)
    two = measures.top_two_members(ranks, trank, dim, ["country_id"]).first()
    assert two.top2_attacks == "A2 Or " and two.top2_attack_pct == "91%"
