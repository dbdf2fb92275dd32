"""Ranking the members of a small code dimension within each entity.

A dashboard ranks every member of a dimension (every attack type, every
target type) by a measure, members without rows counting as 0. The members
form a small, bounded code list, so each entity is expanded to all members by
exploding that list, taken as an uncorrelated scalar subquery; no join multiplies data rows. Ranks are then computed in
a window per entity, whose size is the member count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def member_codes(dim: DataFrame, code: str) -> Column:
    """The distinct non-NULL codes of a dimension as one sorted array."""
    codes = dim.filter(F.col(code).isNotNull()).agg(F.array_sort(F.collect_set(code)).alias("codes"))
    return codes.scalar()


def expand_members(entities: DataFrame, dim: DataFrame, code: str) -> DataFrame:
    """Every entity row paired with every distinct non-NULL code of ``dim``."""
    return entities.withColumn(code, F.explode(member_codes(dim, code)))


def ranked_members(
    values: DataFrame,
    entities: DataFrame,
    dim: DataFrame,
    by: list[str],
    code: str,
    value: str,
    rank_name: str,
) -> DataFrame:
    """Per entity and member code: the measure (NULL when the entity has no
    rows for the code) and its rank among all members, highest first, NULL
    counting as 0, ties sharing a rank and skipping the next."""
    grid = expand_members(entities.select(*by).distinct(), dim, code)
    joined = grid.join(values.select(*by, code, value), [*by, code], "left")
    w = Window.partitionBy(*by).orderBy(F.coalesce(F.col(value), F.lit(0)).desc())
    return joined.withColumn(rank_name, F.rank().over(w).cast("long"))


def label_at_rank(ranked: DataFrame, dim: DataFrame, by: list[str], code: str, label: str, rank_col: str,
                  rank: int, name: str) -> DataFrame:
    """Per entity: the greatest label among dimension rows whose code has the given rank."""
    at_rank = ranked.filter(F.col(rank_col) == rank).select(*by, code)
    labelled = at_rank.join(dim.select(code, label), code)
    return labelled.groupBy(*by).agg(F.max(label).alias(name))
