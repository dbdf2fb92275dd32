"""Appending feeds to a table with declared columns.

A feed may bring only some columns, in an order of its own; they are matched by
name, whatever the letter case. A feed that arrives again replaces its rows, so
nothing is counted twice, and the order of arrival does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stellate.sources.buckets import bucket_of, read_buckets, replace_buckets, touched_buckets
from stellate.sources.csv_files import conform

TABLE = "feed_rows"


def append(feed: DataFrame, out: str, schema: str, feed_id: str, buckets: int = 16) -> None:
    """Append the rows of one or more feeds, told apart by the column ``feed_id``, to
    the table stored in ``out`` with the columns ``schema``. Only the buckets of these
    feeds are rewritten."""
    spark = feed.sparkSession
    rows = conform(feed, T.StructType.fromDDL(schema)).withColumn("bucket", bucket_of(feed_id, buckets))
    stored = read_buckets(spark, out, TABLE, touched_buckets(rows))
    if stored is not None:
        others = stored.join(rows.select(feed_id).distinct(), feed_id, "left_anti").select(*stored.columns)
        rows = others.withColumn("bucket", bucket_of(feed_id, buckets)).unionByName(rows)
    replace_buckets(rows, out, TABLE)


def appended(spark: SparkSession, out: str) -> DataFrame:
    """All rows appended to the table in ``out``."""
    return read_buckets(spark, out, TABLE)
