"""Integrity checks that return their findings as DataFrames instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row.

    problem is 'null_key' or 'repeated_key'; n_rows counts the rows with the
    value. On a code dimension a repeated key means one code with two labels.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    bad = counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("problem"),
        "n_rows",
    )


def check_mapping(df: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Distinct names of ``df`` with the id of the dimension row of the same
    name (exact equality, so NULL matches nothing) and whether one was found."""
    names = df.select(on).distinct()
    lookup = dim.select(F.col(on).alias("_map_on"), key)
    joined = names.join(lookup, names[on] == lookup["_map_on"], "left")
    return joined.select(on, key, F.col(key).isNotNull().alias("matched"))


def reconcile(actual: DataFrame, expected: DataFrame, key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Full outer join on ``key`` (NULL-safe) and whether every (actual,
    expected) column pair agrees, NULLs equal."""
    a = actual.withColumnRenamed(key, "_a_key")
    e = expected.withColumnRenamed(key, "_e_key")
    joined = a.join(e, a["_a_key"].eqNullSafe(e["_e_key"]), "full")
    agrees = None
    for left, right in pairs:
        test = F.col(left).eqNullSafe(F.col(right))
        agrees = test if agrees is None else (agrees & test)
    return joined.select(
        F.coalesce(F.col("_a_key"), F.col("_e_key")).alias(key),
        *[c for c in actual.columns if c != key],
        *[c for c in expected.columns if c != key],
        agrees.alias("agrees"),
    )
