"""Reports and CSV exports cleaned together equal a clean of one table that
holds the rows of both in the same order."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stellate import jobs
from stellate.plans import clean
from stellate.sources.tables import load
from support import normalized, scale_dir


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_combined_load_equals_one_clean(spark, name):
    root = scale_dir(name)
    found = jobs.combined_incident_load(spark, root)
    reports = load(spark, root, "incident_reports")
    last = reports.agg(F.max("src_row_id")).first()[0]
    place = F.row_number().over(Window.orderBy("export_id", "record_no")) + last
    received = load(spark, root, "report_exports").selectExpr("export_id", "received_at AS loaded_at")
    records = jobs.csv_exports_to_parquet(spark, root).join(received, "export_id").withColumn("src_row_id", place)
    expected = clean.clean_incidents(reports.unionByName(records.drop("export_id", "record_no")))
    columns = [c for c in expected.columns if c != "src_row_id"]
    assert normalized(found.select(columns).collect()) == normalized(expected.select(columns).collect())
    assert found.filter("(source = 'report') != (src_row_id IS NOT NULL AND export_id IS NULL)").count() == 0
    assert found.filter("source = 'export'").count() == expected.filter(F.col("src_row_id") > last).count() > 0
