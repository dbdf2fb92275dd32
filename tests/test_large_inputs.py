"""Whole reports are long: jobs must not sort them."""

from __future__ import annotations

import re

from golden_rows import golden_raw
from pyspark.sql import functions as F

from stellate import jobs, schema
from stellate.plans import clean, reports
from stellate.plans.star import Star


def _nodes(df, kind: str) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if re.search(rf"(^|[ *)]){kind}\b", line)]


def test_cleaning_shuffles_whole_reports_once_and_never_sorts_them(spark):
    cleaned = clean.clean_incidents(golden_raw(spark))
    assert _nodes(cleaned, "ShuffledHashJoin") and not _nodes(cleaned, "Sort") and not _nodes(cleaned, "Window")
    assert len(_nodes(cleaned, "Exchange")) == 2 and cleaned.columns == schema.kept_columns()


def test_worst_incidents_are_ranked_without_their_texts(spark):
    star = Star(spark, clean.clean_incidents(golden_raw(spark)).localCheckpoint())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        for name in ("fact_deadliest_terror_attacks", "fact_deadliest_terror_attacks_left"):
            assert _nodes(star[name], "BroadcastHashJoin") and not _nodes(star[name], "SortMergeJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_two_versions_are_cleaned_with_one_shuffle_of_whole_reports(spark):
    raw = golden_raw(spark)
    middle = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY src_row_id)")).first()[0]
    for early in (F.col("src_row_id") <= middle, F.col("src_row_id") > middle):
        versions = clean.clean_versions(raw, early)
        assert len(_nodes(versions, "ShuffledHashJoin")) == 1 and not _nodes(versions, "SortMergeJoin")
        versions = versions.localCheckpoint()
        for number, reports_then in (("incident_id", raw), ("early_id", raw.filter(early))):
            expected = clean.clean_incidents(reports_then).orderBy("incident_id").collect()
            assert expected and clean.version_of(versions, number).orderBy("incident_id").collect() == expected


def test_places_are_looked_up_once_and_not_per_incident(spark):
    kept = clean.clean_incidents(golden_raw(spark)).localCheckpoint()
    places = reports.incidents_by_place(kept.union(kept))
    assert places.count() == kept.select("region_id", "country_id", "state", "city").distinct().count()
    star = Star(spark, kept)
    found = reports.geography_drilldown(jobs._keyed_places(star)).filter("level = 4")
    levels = ["region_id", "country_id", "state_id", "city_id"]
    expected = star["fact_incidents"].groupBy(*levels).agg(F.count("*"), F.sum("n_kills"))
    assert sorted(map(str, found.drop("level").collect())) == sorted(map(str, expected.toDF(*found.columns[1:]).collect()))
