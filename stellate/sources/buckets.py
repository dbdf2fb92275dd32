"""Tables kept in buckets, so that an update rewrites only the buckets it touches.

Every run writes the buckets it changed into its own folder and commits a list that
says in which run the newest version of each bucket lies. Nothing is overwritten:
a run that stops half way leaves the list, and so the table, as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import new_run_id
from stellate.sources.tables import latest_run_or_none, publish, read_published, run_path


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, 0 to ``buckets`` - 1, of the rows with one key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_runs(spark: SparkSession, out: str, name: str) -> dict[int, str]:
    """The run that holds each bucket's newest version: one entry for every bucket in use."""
    run_id = latest_run_or_none(spark, out)
    return dict(read_published(spark, out, f"{name}_buckets", run_id).collect()) if run_id else {}


def read_buckets(spark: SparkSession, out: str, name: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The current rows of the given buckets (all, without a list); None if they hold none."""
    runs = bucket_runs(spark, out, name)
    wanted = [b for b in sorted(runs) if buckets is None or b in buckets]
    paths = [f"{run_path(out, runs[b])}/{name}/bucket={b}" for b in wanted]
    return spark.read.parquet(*paths) if paths else None


def touched_buckets(df: DataFrame) -> list[int]:
    return sorted(row[0] for row in df.select("bucket").distinct().collect())


def replace_buckets(df: DataFrame, out: str, name: str, tables: dict[str, DataFrame] | None = None) -> str:
    """Make ``df`` (with its column bucket) the newest version of the buckets it holds,
    publish ``tables`` in the same run, and return the run's id."""
    spark, run_id = df.sparkSession, new_run_id()
    folder = f"{run_path(out, run_id)}/{name}"
    # Rebalancing writes few files a bucket and splits a bucket that is too large for one task.
    df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    written = touched_buckets(spark.read.schema(df.schema).parquet(folder))
    runs = bucket_runs(spark, out, name) | dict.fromkeys(written, run_id)
    listed = spark.createDataFrame(sorted(runs.items()), "bucket int, run_id string")
    return publish({f"{name}_buckets": listed, **(tables or {})}, out, run_id)
