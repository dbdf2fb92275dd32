"""The incident fact stored so that a slice by country or by year opens few files.

Rows are first cut into slabs of neighbouring countries, then every slab into strips
of neighbouring dates: a grid of files with equal numbers of rows. Parquet keeps each
file's smallest and largest values, so a filter on country or date, or both, skips the
files of other slabs and strips.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.sequence import sequence_key

LEAST_SIDE = 10
ROWS_PER_FILE = 2_000_000


def with_grid_cell(fact: DataFrame) -> DataFrame:
    """Add ``cell``, the file that a fact row belongs to. Both cuts count rows, so
    a country or a date with very many of them spreads over several files."""
    rows = fact.count()
    side = max(LEAST_SIDE, math.ceil(math.sqrt(rows / ROWS_PER_FILE)))
    by_country = sequence_key(fact, [F.col("country_id").asc_nulls_first(), F.col("date").asc_nulls_first(), F.col("incident_id")], "_rank")
    slabs = by_country.withColumn("_slab", F.expr(f"(_rank - 1) * {side} div {max(rows, 1)}")).drop("_rank")
    by_date = sequence_key(slabs, [F.col("_slab"), F.col("date").asc_nulls_first(), F.col("incident_id")], "_rank")
    return by_date.withColumn("cell", F.expr(f"(_rank - 1) * {side * side} div {max(rows, 1)}")).drop("_rank", "_slab")


def write_grid(fact: DataFrame, path: str) -> None:
    """Write the fact to ``path``, one file for every cell of the grid."""
    with_grid_cell(fact).repartition("cell").write.partitionBy("cell").parquet(path)


def files_per_slice(stored: DataFrame) -> DataFrame:
    """For every country and every year of the stored fact: its incidents, the files
    whose smallest and largest values allow for it, and the number of all files."""
    years = F.year("date")
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("country_id").alias("c0"), F.max("country_id").alias("c1"), F.min(years).alias("y0"), F.max(years).alias("y1")
    )
    counts = stored.select(F.inline(F.array(
        F.struct(F.lit("country").alias("slice"), F.col("country_id").alias("member")), F.struct(F.lit("year").alias("slice"), years.alias("member"))
    ))).filter("member IS NOT NULL").groupBy("slice", "member").agg(F.count("*").alias("incidents"))
    # A file's range of codes or years becomes one row a value, for an equi-join with the members.
    spans = files.select(F.inline(F.array(
        F.struct(F.lit("country").alias("slice"), F.col("c0").alias("low"), F.col("c1").alias("high")),
        F.struct(F.lit("year").alias("slice"), F.col("y0").alias("low"), F.col("y1").alias("high")),
    ))).filter("low IS NOT NULL")
    opened = spans.select("slice", F.explode(F.sequence("low", "high")).alias("member")).groupBy("slice", "member").agg(F.count("*").alias("files"))
    total = files.agg(F.count("*").alias("n")).scalar()
    return counts.join(opened, ["slice", "member"]).select("slice", "member", "incidents", "files", total.alias("files_total"))
