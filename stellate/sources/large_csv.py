"""One large CSV file, read by many tasks.

A CSV file with line breaks inside quoted fields cannot simply be cut at a line
feed, as nobody can tell from there whether a quoted field is open. So every line is
judged twice: how it leaves the quotes if none is open before it, and if one is. Some
lines end alike in both cases, some keep the state, some turn it around. Each
block of the file adds its lines up to such a rule of its own. Followed from block to
block, one small row each, the rules tell how every block begins, and with that
where every record starts. All text is then parsed at once.

Blocks are the pieces in which Spark reads a file; where it cuts makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.session import run_folder
from stellate.sources.exports import ENCODING, record_fields, unquoted_fields

# A line whose last field is quoted and not closed. Each field follows a comma.
CLOSED_QUOTES = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+'
ENDS_OPEN = rf'^(?:,(?:{CLOSED_QUOTES}|[^",][^,]*+|(?=,|\z)))*+,"[^"]*+(?:""[^"]*+)*+\z'


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file with its block's first byte and its order within the
    block, and whether a quoted field is open behind it: if none was open before
    (after_closed) and if one was (after_open)."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line"),
    )
    return lines.withColumns({
        "after_closed": F.concat(F.lit(","), "line").rlike(ENDS_OPEN), "after_open": F.concat(F.lit(',"'), "line").rlike(ENDS_OPEN),
    })


def with_states(lines: DataFrame) -> DataFrame:
    """Add, for either state at the start of the line's block (0 closed, 1 open),
    whether a field is open before and behind the line, and the number of records begun so far."""
    before = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    turned = F.coalesce(F.sum((F.col("after_closed") & ~F.col("after_open")).cast("int")).over(before), F.lit(0))
    lines = lines.withColumn("turns", turned)
    # The last line before this one that ends the same way in any case, with the turns up to it.
    settles = F.col("after_closed") == F.col("after_open")
    settled = F.last(F.when(settles, F.struct(F.col("after_closed").alias("open"), "turns")), ignorenulls=True).over(before)
    lines = lines.withColumn("settled", settled)
    blank = F.col("line").isin("", "\r")
    for start in (0, 1):
        known = F.when(F.col("settled").isNotNull(), F.col("settled.open").cast("int")).otherwise(start)
        turns = F.col("turns") - F.coalesce("settled.turns", F.lit(0))
        is_open = (known + turns) % 2 == 1
        lines = lines.withColumn(f"open_{start}", is_open)
        lines = lines.withColumn(f"left_{start}", F.when(is_open, F.col("after_open")).otherwise(F.col("after_closed")))
        begun = F.sum((~F.col(f"open_{start}") & ~blank).cast("long")).over(so_far)
        lines = lines.withColumn(f"begun_{start}", begun)
    return lines.drop("turns", "settled", "after_closed", "after_open")


def block_starts(lines: DataFrame) -> list[tuple[int, int, int]]:
    """For every block in order: its first byte, its state at the start and the
    records begun before it. The driver sees one small row a block."""
    last = F.max_by(F.struct("left_0", "left_1", "begun_0", "begun_1"), "at").alias("end")
    found, state, records = [], 0, 0
    for row in lines.groupBy("block").agg(last).orderBy("block").toLocalIterator():
        found.append((row["block"], state, records))
        records += row["end"][f"begun_{state}"]
        state = int(row["end"][f"left_{state}"])
    return found


def large_file_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a large CSV file: record_no (from 1, the header
    excluded), the header's column names and the record's fields as text."""
    folder = run_folder(spark, "csv_lines")
    with_states(file_lines(spark, path)).write.parquet(folder)
    lines = spark.read.parquet(folder)
    starts = spark.createDataFrame(block_starts(lines), "block long, state int, records long")

    def of_start(name: str) -> Column:
        return F.when(F.col("state") == 1, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    placed = lines.join(starts, "block").select(
        "block", "at", "line", of_start("open").alias("open"), (F.col("records") + of_start("begun") - 1).alias("record_no")
    )
    in_record = placed.filter(F.col("open") | ~F.col("line").isin("", "\r"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "line"))), lambda x: x["line"]), "\n")
    records = in_record.groupBy("record_no").agg(F.regexp_replace(text, r"\r\z", "").alias("record"))
    head = placed.filter("record_no = 0").groupBy("record_no").agg(F.regexp_replace(text, r"\r\z", "").alias("record")).first()
    names = head and spark.range(1).select(unquoted_fields(F.lit(head["record"])).alias("h")).first()["h"]
    return records.filter("record_no > 0").select(
        F.col("record_no").cast("int"), F.array(*[F.lit(n) for n in names or []]).cast("array<string>").alias("header"),
        record_fields(F.col("record")).alias("fields"),
    )
