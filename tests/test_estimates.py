"""Distinct-count estimates stay within 5% of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate import jobs
from stellate.plans import clean, reports
from stellate.sources.tables import load
from support import scale_dir


def test_city_estimates_within_bound(spark):
    root = scale_dir("sf0.01")
    kept = clean.kept_unnumbered(load(spark, root, "incident_reports"))
    exact = {r.country_id: r.n for r in kept.groupBy("country_id").agg(F.count_distinct("city").alias("n")).collect()}
    for r in jobs.approx_distinct_cities_by_country(spark, root).collect():
        assert abs(r.cities_estimate - exact[r.country_id]) <= 0.05 * exact[r.country_id]


def test_group_estimates_within_bound(spark):
    root = scale_dir("sf0.01")
    kept = reports.with_calendar_year(clean.kept_unnumbered(load(spark, root, "incident_reports")))
    exact = {r.year: r.n for r in kept.groupBy("year").agg(F.count_distinct("group_name").alias("n")).collect()}
    for r in jobs.approx_distinct_groups_by_year(spark, root).collect():
        assert abs(r.groups_estimate - exact[r.year]) <= 0.05 * exact[r.year]
