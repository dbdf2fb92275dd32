"""Physical-plan checks: no Python in batch queries, pruned and pushed-down
scans, map-side limits for top-1 and dedup windows, no single-partition
exchange over incident rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from stellate import jobs
from support import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [jobs.clean_incidents, jobs.country_view_profiles, jobs.selection_totals, jobs.csv_export_rejects,
     jobs.geography_drilldown, jobs.top_groups_by_incidents],
    ids=lambda j: j.__name__,
)
def test_batch_queries_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    from stellate.plans import clean, reports
    from stellate.sources.tables import load

    raw = load(spark, scale_dir("sf0.001"), "incident_reports")
    plan = _plan(reports.totals_by_country(clean.kept_unnumbered(raw)))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("motive" not in s and "loaded_at" not in s for s in read_schemas)
    assert "PushedFilters: [IsNotNull(country_id), IsNotNull(region_id)]" in plan


def test_dedup_limits_each_group_before_the_shuffle(spark):
    from stellate.plans import clean
    from stellate.sources.tables import load

    plan = _plan(clean.surviving_reports(load(spark, scale_dir("sf0.001"), "incident_reports")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_single_partition_exchange_over_incidents(spark):
    plan = _plan(jobs.incident_sequence_ids(spark, scale_dir("sf0.001")))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job", [jobs.global_view_profile, jobs.selection_totals, jobs.selection_cards, jobs.country_view_profiles],
    ids=lambda j: j.__name__,
)
def test_views_read_stored_cells_and_no_incident(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    assert "kept_incidents" not in plan and "/cells" in plan


def test_cells_take_one_pass_over_the_incidents(spark):
    from stellate.plans.cells import build_cells

    plan = _plan(build_cells(jobs.kept_incidents(spark, scale_dir("sf0.001"))))
    assert plan.count("Location: ") == 1 and plan.count("Exchange\n") <= 2


@pytest.mark.parametrize(
    "job", [jobs.global_view_profile, jobs.selection_totals, jobs.selection_cards, jobs.country_view_profiles],
    ids=lambda j: j.__name__,
)
def test_no_cross_products(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
