"""The command-line runner writes a job's result as a Parquet table."""

from __future__ import annotations

import os

from stellate.__main__ import job_names, main
from support import scale_dir


def test_runner_writes_a_job_result(spark, out_dir):
    assert "country_view_profiles" in job_names() and "kept_incidents" not in job_names()
    target = os.path.join(out_dir, "regions")
    assert main(["dim_regions", scale_dir("sf0.001"), "--write", target]) == 0
    assert spark.read.parquet(target).columns == ["region_id", "region"]
