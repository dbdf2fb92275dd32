"""Published tables: a stopped run stays invisible, a rerun replaces the
previous version whole, and rebuilding gives identical tables."""

from __future__ import annotations

import csv
import io
import os

from stellate import jobs
from stellate.plans.star import STAR_TABLES
from stellate.sources.tables import latest_run, publish, read_published, write_tables
from support import scale_dir


def test_texts_are_stored_in_less_than_the_default_space(spark, out_dir):
    texts = spark.range(0, 20_000, 1, 1).selectExpr("sha2(string(id), 256) AS t")
    run = publish({"t": texts}, out_dir)
    texts.write.parquet(f"{out_dir}/default", compression="snappy")

    def size(folder: str) -> int:
        return sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet"))

    assert size(f"{out_dir}/runs/{run}/t") < 0.8 * size(f"{out_dir}/default")


def test_uncommitted_run_is_invisible(spark, out_dir):
    first = spark.createDataFrame([(1,)], "v int")
    run = publish({"t": first}, out_dir, run_id="0001")
    # A later run that writes its table but stops before its commit.
    write_tables({"t": spark.createDataFrame([(2,)], "v int")}, out_dir, "0002")
    assert latest_run(spark, out_dir) == run
    assert [r.v for r in read_published(spark, out_dir, "t").collect()] == [1]
    publish({"t": spark.createDataFrame([(3,)], "v int")}, out_dir, run_id="0003")
    assert [r.v for r in read_published(spark, out_dir, "t").collect()] == [3]


def test_star_rebuild_is_identical(spark, out_dir):
    root = scale_dir("sf0.001")
    a, b = os.path.join(out_dir, "a"), os.path.join(out_dir, "b")
    jobs.star_schema_build(spark, root, out=a)
    jobs.star_schema_build(spark, root, out=b)
    for name in STAR_TABLES:
        left = read_published(spark, a, name)
        right = read_published(spark, b, name)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0, name


def test_fingerprint_follows_the_files(spark, out_dir):
    from stellate.sources.snapshots import input_fingerprint

    table = os.path.join(out_dir, "t")
    spark.createDataFrame([(1,)], "v int").write.parquet(table)
    first = input_fingerprint(spark, table)
    assert input_fingerprint(spark, table) == first
    spark.createDataFrame([(2,)], "v int").write.mode("append").parquet(table)
    assert input_fingerprint(spark, table) != first


def test_jobs_store_what_they_set_aside(spark, out_dir):
    root = scale_dir("sf0.1")
    kept = jobs.clean_incidents(spark, root, out=os.path.join(out_dir, "clean"))
    impossible = read_published(spark, os.path.join(out_dir, "clean"), "impossible_date_reports")
    raw = spark.read.parquet(os.path.join(root, "incident_reports.parquet"))
    assert kept.count() + impossible.count() <= raw.count()
    assert impossible.join(kept, "src_row_id").count() == 0
    loaded = jobs.csv_exports_to_parquet(spark, root, out=os.path.join(out_dir, "csv"))
    rejects = read_published(spark, os.path.join(out_dir, "csv"), "export_rejects")
    assert rejects.columns == ["export_id", "file_name", "record_no", "reason", "n_fields"]
    assert rejects.filter("file_name is null").count() == 0
    assert loaded.join(rejects, ["export_id", "record_no"]).count() == 0
    records = 0
    for row in spark.read.parquet(os.path.join(root, "report_exports.parquet")).collect():
        text = bytes(row.content).decode("latin-1")
        records += len(list(csv.reader(io.StringIO(text, newline="")))) - 1
    assert loaded.count() + rejects.count() == records


def test_published_folders_are_stable_and_apart(spark):
    from stellate.session import published_folder, work_root

    assert published_folder(spark, "star_schema", "/data/a") == published_folder(spark, "star_schema", "/data/a/")
    assert published_folder(spark, "star_schema", "/data/a") != published_folder(spark, "star_schema", "/data/b")
    session_folder = (spark.sparkContext.getCheckpointDir() or "").rsplit("/", 1)[-1]
    assert session_folder not in work_root(spark)
