"""Stored slices of the fact and distinct-count sketches, against exact counts."""

from collections import defaultdict

import pytest

from stellate import jobs
from support import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slices_open_few_files(spark, scale):
    rows = jobs.fact_slice_store(spark, scale_dir(scale)).collect()
    kept = jobs.kept_incidents(spark, scale_dir(scale)).select("country_id", "date").collect()
    expected = defaultdict(int)
    for r in kept:
        expected["country", r.country_id] += 1
        if r.date is not None:
            expected["year", r.date.year] += 1
    assert {(r["slice"], r.member): r.incidents for r in rows} == expected
    for name in ("country", "year"):
        files = [r.files / r.files_total for r in rows if r["slice"] == name]
        assert min(files) > 0 and sum(files) / len(files) <= 0.25
    assert {r.files_total for r in rows} == {100}


def test_estimates_are_within_five_percent_at_every_level(spark):
    kept = jobs.kept_incidents(spark, scale_dir("sf0.1")).select("region_id", "country_id", "state", "city", "group_name", "date").collect()
    cities, groups = defaultdict(set), defaultdict(set)
    for r in kept:
        place, year = (r.region_id, r.country_id, r.state), r.date and r.date.year
        for level in range(4):
            member = (level, *(v if i < level else None for i, v in enumerate(place)))
            for key in ((*member, True, None), (*member, False, year)):
                cities[key] |= {r.city} - {None}
                groups[key] |= {r.group_name} - {None}
    found = {tuple(r)[:6]: (r.cities_estimate, r.groups_estimate) for r in jobs.drilldown_distinct_counts(spark, scale_dir("sf0.1")).collect()}
    assert found.keys() == cities.keys()
    for key, (n_cities, n_groups) in found.items():
        assert abs(n_cities - len(cities[key])) <= 0.05 * len(cities[key])
        assert abs(n_groups - len(groups[key])) <= 0.05 * len(groups[key])
