"""What changed between two published versions of the same tables.

Rows fall into parts by a hash over all their columns, the same part in both
versions. A part's count and sum of hashes do not depend on the order of its rows; where
both agree it has not changed. In the other parts, hashes tell whether the versions
can have a row in common. Where they cannot, all rows have changed and are passed on as
they are; only the rows of the remaining parts are shuffled and compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.sources.tables import latest_run, publish, read_published

PARTS = 1 << 16


def _marked(rows: DataFrame) -> DataFrame:
    digest = F.xxhash64(*rows.columns)
    return rows.withColumn("_hash", digest).withColumn("_part", F.pmod("_hash", F.lit(PARTS)))


def unequal_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The parts in which two versions of a table, given with their marks, differ."""
    def summary(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy("_part").agg((F.count("*") * sign).alias("n"), (F.sum(F.col("_hash").cast("decimal(38,0)")) * sign).alias("hashes"))

    both = summary(old, 1).union(summary(new, -1)).groupBy("_part").agg(F.sum("n").alias("n"), F.sum("hashes").alias("hashes"))
    return both.filter("n != 0 OR hashes != 0").select("_part")


def shared_parts(old: DataFrame, new: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of the ``parts`` in which both versions have a row with the same hash."""
    def hashes(rows: DataFrame, version: int) -> DataFrame:
        return rows.join(F.broadcast(parts), "_part", "left_semi").select("_part", "_hash", F.lit(version).alias("_version"))

    found = hashes(old, 0).union(hashes(new, 1)).groupBy("_part", "_hash").agg(F.min("_version").alias("first"), F.max("_version").alias("last"))
    return found.filter("first != last").select("_part").distinct()


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every row that only one version has, with ``change`` removed or added. Equal
    rows are paired one to one, so a row that repeats more often in one version counts."""
    columns, old, new = old.columns, _marked(old), _marked(new.select(*old.columns))
    parts = unequal_parts(old, new)
    shared = shared_parts(old, new, parts)
    # There are at most PARTS parts, few enough to be sent to every task.
    apart = F.broadcast(parts.join(F.broadcast(shared), "_part", "left_anti"))
    change = F.when(F.col("_count") > 0, "removed").otherwise("added").alias("change")

    def rows_of(chosen: DataFrame) -> DataFrame:
        signed = [rows.join(chosen, "_part", "left_semi").select(*columns, F.lit(sign).alias("_count")) for rows, sign in ((old, 1), (new, -1))]
        return signed[0].union(signed[1])

    surplus = rows_of(F.broadcast(shared)).groupBy(*columns).agg(F.sum("_count").alias("_count")).filter("_count != 0")
    each = surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_count"))))
    return rows_of(apart).select(change, *columns).union(each.select(change, *columns))


def compare_versions(spark: SparkSession, old: str, new: str, tables: list[str], out: str) -> DataFrame:
    """Compare the newest tables published in the folders ``old`` and ``new``: publish
    each table's changed rows in ``out`` and return one row of counts a table."""
    runs = latest_run(spark, old), latest_run(spark, new)
    pairs = {name: (read_published(spark, old, name, runs[0]), read_published(spark, new, name, runs[1])) for name in tables}
    run_id = publish({name: changed_rows(*pair) for name, pair in pairs.items()}, out)
    counts = None
    for name, pair in pairs.items():
        changes = read_published(spark, out, name, run_id)
        kinds = [df.select(F.lit(kind).alias("kind")) for df, kind in zip(pair, ("old", "new"))]
        rows = kinds[0].union(kinds[1]).union(changes.select("change")).select(F.lit(name).alias("table_name"), "kind")
        counts = rows if counts is None else counts.union(rows)
    # Tables without any row appear too.
    listed = spark.createDataFrame([(name,) for name in tables], "table_name string")
    number = [F.count(F.when(F.col("kind") == k, 1)).alias(c) for k, c in
              (("old", "old_rows"), ("new", "new_rows"), ("removed", "removed_rows"), ("added", "added_rows"))]
    return listed.join(counts.groupBy("table_name").agg(*number), "table_name", "left").fillna(0)
