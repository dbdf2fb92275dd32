"""Building dimensions and attaching their keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.groups import top_per_group
from stellate.operators.sequence import competition_rank, running_total, sequence_key


def calendar(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """One row per day from ``start``: date, year, month, day, weekday number
    (Sunday = 1) and full weekday name."""
    dates = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("weekday_num"),
        F.date_format("date", "EEEE").alias("weekday_name"),
    )


def code_dimension(
    df: DataFrame, slots: list[tuple[str, str]], id_name: str, label_name: str, drop_null: bool = True
) -> DataFrame:
    """Distinct (code, label) pairs taken from one or more slot column pairs.

    All slots are read in one scan (inline of an array of structs) and the
    pairs are made distinct with map-side combining. A code with two labels
    gives two rows.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.col(i).alias(id_name), F.col(l).alias(label_name)) for i, l in slots]))
    )
    if drop_null:
        pairs = pairs.filter(F.col(id_name).isNotNull())
    return pairs.distinct()


def rank_by_count(dim: DataFrame, facts: DataFrame, key: str, name: str, bounded: bool = True) -> DataFrame:
    """Attach to every dimension row the rank of its code by number of fact rows,
    highest first; tied codes share a rank and the next rank is skipped.

    The ranking window sees one row per code. For a code list of bounded size
    (countries, regions) one window over the counts is cheapest; with
    ``bounded=False`` the counts are ranked by range partitioning instead.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if bounded:
        ranked = counts.select(key, F.rank().over(Window.orderBy(F.col("_n").desc())).cast("long").alias(name))
    else:
        ranked = competition_rank(counts, F.col("_n"), name).select(key, name)
    return dim.join(ranked, key, "left")


def name_dimension(
    df: DataFrame, col: str, key: str, scope: list[str] | None = None, dense: bool = False
) -> DataFrame:
    """Distinct non-NULL names (within ``scope`` columns, if given) with
    id = 1 + the number of rows whose (scope, name) sorts strictly before.

    Ids have gaps where a name repeats: names A, A, B get 1 and 3; with
    ``dense`` they are 1, 2, ... over the distinct names instead. The names
    are counted first, so only distinct names are range-partitioned.
    """
    scope = scope or []
    counts = df.filter(F.col(col).isNotNull()).groupBy(*scope, col).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(c).asc_nulls_first() for c in scope] + [F.col(col).asc()]
    if dense:
        return sequence_key(counts, order, key).select(*scope, col, key)
    numbered = running_total(counts, order, "_n", "_before", exclusive=True)
    return numbered.select(*scope, col, (F.col("_before") + 1).cast("long").alias(key))


def ranked_dimension(
    df: DataFrame, col: str, key: str, count_name: str, sum_col: str, sum_name: str, count_rank: str, sum_rank: str
) -> DataFrame:
    """One row per distinct value of ``col`` (NULL included): row count, sum of
    ``sum_col`` and unique positions by each, highest first, ties by value
    ascending with NULL first. The key equals the position by count."""
    groups = df.groupBy(col).agg(
        F.count(F.lit(1)).cast("long").alias(count_name), F.sum(sum_col).cast("long").alias(sum_name)
    )
    tie = F.col(col).asc_nulls_first()
    by_count = sequence_key(groups, [F.col(count_name).desc(), tie], count_rank)
    by_both = sequence_key(by_count, [F.col(sum_name).desc_nulls_last(), tie], sum_rank)
    return by_both.withColumn(key, F.col(count_rank))


def prevalent_value(df: DataFrame, key: str, value: str, name: str, exclude: list[str] | None = None) -> DataFrame:
    """Per ``key``, the ``value`` with most rows, ties by value ascending.

    Rows whose key is NULL or in ``exclude`` get no value. Counting comes
    first, so the top-1 window sees one row per (key, value) pair.
    """
    rows = df.filter(F.col(key).isNotNull())
    if exclude:
        rows = rows.filter(~F.col(key).isin(*exclude))
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    top = top_per_group(counts, [key], [F.col("_n").desc(), F.col(value).asc_nulls_first()])
    return top.select(key, F.col(value).alias(name))


def attach_key(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    key: str,
    dim_on: str | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Add ``key`` from the dimension row whose ``dim_on`` equals ``on`` exactly;
    NULL when ``on`` is NULL or unmatched.

    With ``spread`` (a column unique per row, such as a row id) the lookup is
    one left join on (name is NULL, name or row id): rows with a NULL name get
    distinct keys that match nothing, so the NULL name, often the largest
    group, is spread over all partitions and the input is read once. Without
    it, rows with a NULL name skip the join and are unioned back.
    """
    dim_on = dim_on or on
    if spread:
        kind = df.schema[on].dataType  # a name, with its collation
        lookup = dim.select(F.struct(F.lit(False).alias("n"), F.col(dim_on).cast(kind).alias("v")).alias("_attach_on"), key)
        probe = F.struct(F.col(on).isNull().alias("n"), F.coalesce(F.col(on), F.col(spread).cast(kind)).alias("v"))
        keyed = df.withColumn("_attach_probe", probe)
        joined = keyed.join(lookup, keyed["_attach_probe"] == lookup["_attach_on"], "left")
        return joined.drop("_attach_probe", "_attach_on")
    lookup = dim.select(F.col(dim_on).alias("_attach_on"), F.col(key))
    named = df.filter(F.col(on).isNotNull())
    found = named.join(lookup, named[on] == lookup["_attach_on"], "left").drop("_attach_on")
    unnamed = df.filter(F.col(on).isNull()).withColumn(key, F.lit(None).cast(lookup.schema[key].dataType))
    return found.unionByName(unnamed)
