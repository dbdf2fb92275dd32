"""Global numbering and running totals without a single-partition window.

A window with an ORDER BY and no PARTITION BY runs in one task. Instead the
rows are range-partitioned on the ordering (the sampler balances the ranges,
and the ordering is total, so even one hot value is spread over many
partitions), each partition is numbered or summed locally, and the per
partition totals (one number per partition, so bounded by the partition
count) are turned into offsets that every row picks up by its partition id.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they are numbered. The totals and the rows then read the very same
stored partitions, so a recomputed task, a lost executor or a differently
coalesced upstream stage cannot shift a row into another partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.session import work_root

_PART = "_seq_part"
_LOCAL = "_seq_local"


def _ranged(df: DataFrame, order_by: list[Column], n: int | None, sort: bool) -> DataFrame:
    """Range-partition, optionally sort, and checkpoint. Without ``n``,
    adaptive execution merges adjacent small ranges (order is kept), so a
    small input is not spread over thousands of nearly empty partitions; the
    checkpoint then fixes whatever layout was chosen."""
    work_root(df.sparkSession)  # the checkpoint goes to the shared work folder
    ranged = df.repartitionByRange(n, *order_by) if n else df.repartitionByRange(*order_by)
    if sort:
        ranged = ranged.sortWithinPartitions(*order_by)
    return ranged.checkpoint(eager=True).withColumn(_PART, F.spark_partition_id())


def _with_offset(ranged: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: per partition, the sum of ``value`` over all earlier
    partitions. The totals, one number per partition, travel inside the plan."""
    totals = dict(ranged.groupBy(_PART).agg(F.sum(value).alias("t")).collect())
    n = ranged.rdd.getNumPartitions()
    running, offsets = 0, []
    for part in range(n):
        offsets.append(running)
        running += int(totals.get(part) or 0)
    array = F.array(*[F.lit(o).cast("long") for o in offsets])
    return ranged.withColumn(name, F.element_at(array, F.col(_PART) + 1))


def sequence_key(df: DataFrame, order_by: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps in the order ``order_by``.

    ``order_by`` must be a total order (end it with a unique column), so the
    numbers do not depend on how the input is split, and a recomputed task
    gives the same numbers.
    """
    n = num_partitions
    # Within a partition the generated id counts rows from part_id << 33.
    ranged = _ranged(df, order_by, n, sort=True).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    shifted = _with_offset(ranged, F.lit(1), "_seq_offset")
    return shifted.withColumn(name, (F.col("_seq_offset") + F.col(_LOCAL) + F.lit(1)).cast("long")).drop(
        _PART, _LOCAL, "_seq_offset"
    )


def running_total(
    df: DataFrame,
    order_by: list[Column],
    value: str,
    name: str,
    exclusive: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one (exclusive)
    or up to and including it, in the total order ``order_by``; NULL counts as 0."""
    ranged = _ranged(df, order_by, num_partitions, sort=False)
    ranged = _with_offset(ranged, F.coalesce(F.col(value), F.lit(0)), "_seq_offset")
    end = -1 if exclusive else 0
    w = Window.partitionBy(_PART).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    local = F.coalesce(F.sum(F.coalesce(F.col(value), F.lit(0))).over(w), F.lit(0))
    return ranged.withColumn(name, (F.col("_seq_offset") + local).cast("long")).drop(_PART, "_seq_offset")


def competition_rank(df: DataFrame, value: Column, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of rows whose ``value`` is strictly greater.

    Ties share a rank and the next rank is skipped. Rows are first counted per
    distinct value, so only the distinct values are range-partitioned.
    """
    counted = df.groupBy(value.alias("_rank_value")).agg(F.count(F.lit(1)).alias("_rank_n"))
    ranked = running_total(
        counted, [F.col("_rank_value").desc_nulls_last()], "_rank_n", "_rank_before", True, num_partitions
    ).select(F.col("_rank_value").alias("_rank_match"), (F.col("_rank_before") + 1).alias(name))
    return (
        df.withColumn("_rank_value", value)
        .join(ranked, F.col("_rank_value").eqNullSafe(F.col("_rank_match")))
        .drop("_rank_value", "_rank_match")
    )
