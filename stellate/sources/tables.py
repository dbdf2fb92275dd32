"""Reading tables and publishing a run's tables.

A run writes each table into a folder of its own and then commits the run with
a small marker; readers take the newest committed run. Nothing is ever deleted
or overwritten, so a run that stops half way leaves the published tables as
they were, and the next run replaces them all at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import new_run_id, run_folder

# Most bytes of the stored tables are texts, which this stores smaller than Spark's default.
COMPRESSION = "zstd"


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def load(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Scan a whole Parquet table stored as ``root/name<suffix>``."""
    return spark.read.parquet(table_path(root, name, suffix))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor re-reads files instead of computing
    the table again, and Spark knows the table's real size when it later
    chooses how to join it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str, run_id: str, parallelism: int = 8) -> dict[str, int]:
    """Write tables into a run's folder (not yet committed) and return their
    row counts, read back from the written files.

    Tables are written by up to ``parallelism`` concurrent jobs, so small
    tables share the cluster instead of each holding it in turn.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    base = run_path(root, run_id)

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        df.write.mode("errorifexists").parquet(f"{base}/{name}", compression=COMPRESSION)
        return name, spark.read.parquet(f"{base}/{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(write, tables.items()))


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def read_run_table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    """A table written in a run, committed or not (for later stages of the same run)."""
    return spark.read.parquet(f"{run_path(root, run_id)}/{name}")


def commit(spark: SparkSession, root: str, run_id: str, counts: dict[str, int]) -> None:
    """Commit a run: its tables become the published version."""
    rows = [(run_id, name, count) for name, count in counts.items()]
    marker = spark.createDataFrame(rows, "run_id string, table_name string, row_count long")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/commits/{run_id}")


def publish(tables: dict[str, DataFrame], root: str, run_id: str | None = None, parallelism: int = 8) -> str:
    """Write every table of one run, then commit the run; returns the run id."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    counts = write_tables(tables, root, run_id, parallelism)
    commit(spark, root, run_id, counts)
    return run_id


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per (committed run, table) with the table's row count."""
    return spark.read.schema("run_id string, table_name string, row_count long").json(
        f"{root.rstrip('/')}/commits/*"
    )


def latest_run_or_none(spark: SparkSession, root: str) -> str | None:
    """The newest committed run under ``root``, or None when there is none."""
    try:
        return latest_run(spark, root)
    except (AnalysisException, FileNotFoundError):
        return None


def has_committed_run(spark: SparkSession, root: str) -> bool:
    """Whether any run under ``root`` has been committed."""
    return latest_run_or_none(spark, root) is not None


def latest_run(spark: SparkSession, root: str) -> str:
    """The id of the newest committed run."""
    row = committed_runs(spark, root).agg(F.max("run_id").alias("run_id")).first()
    if row is None or row["run_id"] is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return row["run_id"]


def read_published(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """A table of the given (default: newest) committed run."""
    run_id = run_id or latest_run(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run_id}/{name}")


def run_manifest(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The (table_name, row_count) rows of one committed run."""
    return committed_runs(spark, root).filter(F.col("run_id") == run_id).select("table_name", "row_count")
