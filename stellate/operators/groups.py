"""Top rows per group and copy groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str | Column], order_by: list[Column], n: int = 1) -> DataFrame:
    """Keep the first ``n`` rows of each group in the order ``order_by``.

    Written as row_number() <= n, which Spark plans as a window group limit:
    every map task keeps only its local top rows before the shuffle, so a hot
    group sends at most n rows per task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_top_rn", F.row_number().over(w)).filter(F.col("_top_rn") <= n).drop("_top_rn")


def deduplicate(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one row per key (NULLs equal), the first in ``order_by``."""
    return top_per_group(df, keys, order_by, 1)


def copy_groups(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """For each row: the lowest ``row_id`` of the rows equal to it in ``keys``
    (NULLs equal) and the number of such rows.

    The groups are aggregated with map-side combining, then joined back on the
    key as one struct; adaptive execution splits a hot key on the row side.
    """
    keyed = df.select(F.col(row_id), F.struct(*keys).alias("_copy_key"))
    groups = keyed.groupBy("_copy_key").agg(
        F.min(row_id).alias("survivor_id"), F.count(F.lit(1)).alias("copies")
    )
    return keyed.join(groups, keyed["_copy_key"].eqNullSafe(groups["_copy_key"])).select(
        keyed[row_id], "survivor_id", "copies"
    )
