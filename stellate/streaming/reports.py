"""Incident reports read as a stream.

Reports arrive as Parquet files in a landing folder, one file per arrival
batch, oldest first. Every job here checkpoints its progress and state in a
folder the caller names (a shared folder on a cluster), so a restarted job
neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate import schema
from stellate.operators.groups import deduplicate
from stellate.operators.sequence import running_total, sequence_key
from stellate.plans import clean
from stellate.session import new_run_id
from stellate.sources.buckets import bucket_of, read_buckets, replace_buckets, touched_buckets
from stellate.sources.tables import has_committed_run, publish, read_published, run_path

# Into how many buckets, by date, a job spreads what it stores. More buckets mean
# less to rewrite for a small batch; a table keeps the number it began with.
BUCKETS = 64


def arrivals(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the report files in ``landing``, taken oldest first. Without
    ``files_per_batch``, all files that have arrived make one batch."""
    files = f"{landing.rstrip('/')}/*/*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- first report of every incident ------------------------------------------------

def append_first_reports(spark: SparkSession, batch: DataFrame, out: str, buckets: int = BUCKETS) -> None:
    """Of one arrival batch, keep the first report of every incident (impossible
    dates left out) that no earlier batch has reported.

    First means the earliest loaded_at, then the lowest src_row_id. A batch that
    is repeated after a stop finds its incidents reported and adds nothing. Copies
    share their date, so only the buckets of the batch's dates are read and written.
    """
    _, stored = first_seen(spark, clean.dated_reports(batch), ["src_row_id", "loaded_at"], out, buckets)
    replace_buckets(stored, out, "first_reports")


def first_seen(spark: SparkSession, dated: DataFrame, keep: list[str], out: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Of one batch's dated reports, the first of every incident that ``out`` does not
    hold yet, with the columns ``keep``; and the new contents of the buckets concerned."""
    keyed = clean.with_equal_zeros(dated).withColumn("incident", clean.incident_digest())
    order = [F.col("loaded_at").asc(), F.col("src_row_id").asc()]
    new = deduplicate(keyed, ["incident"], order).select("date", "incident", *keep).checkpoint(eager=True)
    bucket = bucket_of("date", buckets)
    stored = read_buckets(spark, out, "first_reports", touched_buckets(new.select(bucket.alias("bucket"))))
    if stored is None:
        return new, new.withColumn("bucket", bucket)
    new = new.join(stored.select("incident"), "incident", "left_anti").select(*new.columns)
    return new, stored.unionByName(new).withColumn("bucket", bucket)


def write_first_reports(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Store the first reports of every arrival batch and return all of them."""
    spark = stream.sparkSession
    _run(stream.writeStream.foreachBatch(lambda batch, epoch: append_first_reports(spark, batch, out)), checkpoint)
    return read_buckets(spark, out, "first_reports").select("src_row_id", "loaded_at")


# --- running totals per country and year -----------------------------------------


def country_year_totals(stream: DataFrame) -> DataFrame:
    """Running incidents and deaths per (country, year of date) over kept
    incidents. Copies are dropped by their incident key in the state store
    (every copy carries the same country, date and deaths, so whichever
    arrives first counts); rows are never dropped for arriving late."""
    dated = clean.with_equal_zeros(clean.dated_reports(stream))
    unique = dated.dropDuplicates(schema.INCIDENT_KEY)
    kept = unique.filter(F.col("country_id").isNotNull() & F.col("region_id").isNotNull())
    return kept.groupBy("country_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("incidents"), F.sum("n_kills").cast("long").alias("deaths")
    )


def write_country_year_totals(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Publish the complete totals after every batch and return the newest."""
    spark = stream.sparkSession

    def publish_batch(batch: DataFrame, epoch: int) -> None:
        publish({"country_year_totals": batch}, out)

    _run(country_year_totals(stream).writeStream.outputMode("complete").foreachBatch(publish_batch), checkpoint)
    return read_published(spark, out, "country_year_totals")


# --- leading groups per year --------------------------------------------------------

# Items a year's summary tracks: counts are off by less than 0.03% of the year's incidents.
TRACKED_GROUPS = 20_000
# A year has at most 200 groups with half a percent of its incidents, beside the unnamed ones.
MOST_LEADERS = 202


def merge_leading_groups(spark: SparkSession, batch: DataFrame, out: str, buckets: int = BUCKETS) -> None:
    """Add one arrival batch to the yearly summaries of groups.

    A summary of frequent items keeps a bounded number of groups, however many there
    are, and two summaries can be united. Only incidents not seen before count; they are
    stored in the same run as the summaries, so a repeated batch adds nothing.
    """
    located = clean.dated_reports(batch).filter("country_id IS NOT NULL AND region_id IS NOT NULL")
    new, stored = first_seen(spark, located, ["group_name"], out, buckets)
    summary = F.expr(f"approx_top_k_accumulate(group_name, {TRACKED_GROUPS})")
    years = new.groupBy(F.year("date").alias("year")).agg(F.count("*").alias("incidents"), summary.alias("groups"))
    if has_committed_run(spark, out):
        both = years.unionByName(read_published(spark, out, "year_groups"))
        years = both.groupBy("year").agg(F.sum("incidents").alias("incidents"), F.expr("approx_top_k_combine(groups)").alias("groups"))
    replace_buckets(stored, out, "first_reports", {"year_groups": years})


def leading_groups(spark: SparkSession, out: str, min_share: float = 0.0075) -> DataFrame:
    """The named groups with about ``min_share`` of a year's incidents or more."""
    top = F.expr(f"approx_top_k_estimate(groups, {MOST_LEADERS})")
    found = read_published(spark, out, "year_groups").select("year", "incidents", F.inline(top))
    named = found.filter(F.col("item").isNotNull() & (F.col("item") != schema.UNKNOWN) & (F.col("count") >= min_share * F.col("incidents")))
    return named.select("year", F.col("item").alias("group_name"), F.col("count").cast("double").alias("incidents_estimate"))


def write_leading_groups(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Add every arrival batch to the yearly summaries and return the leading groups."""
    spark = stream.sparkSession
    _run(stream.writeStream.foreachBatch(lambda batch, epoch: merge_leading_groups(spark, batch, out)), checkpoint)
    return leading_groups(spark, out)


# --- kept incidents kept current batch by batch ----------------------------------


def merge_batch(spark: SparkSession, batch: DataFrame, out: str, buckets: int = BUCKETS) -> None:
    """Merge one arrival batch into the stored incidents.

    The reports themselves are stored once, when they arrive, marked with their arrival.
    What later batches can change is kept apart: one short row for each copy group, with the
    report that stands for it, the one with the lowest src_row_id. These rows lie in buckets by
    date. Copies share their date, so only the buckets of the batch's dates are read, merged and written. A row
    keeps its number within its date, and a small table the number of incidents before each date.
    Together they make the incident id, which late reports move without a rewrite. A repeated
    batch changes nothing: the first arrival of a report is kept.
    """
    arrival = new_run_id()
    located = clean.located_reports(batch)
    keyed = clean.with_equal_zeros(located).withColumn("incident", clean.incident_digest())
    fresh = keyed.groupBy("date", "incident").agg(F.min("src_row_id").alias("src_row_id"))
    fresh = fresh.withColumn("arrival", F.lit(arrival)).withColumn("bucket", bucket_of("date", buckets)).checkpoint(eager=True)
    touched = touched_buckets(fresh)
    stored = read_buckets(spark, out, "incidents", touched)
    if stored is not None:
        known = stored.drop("number").withColumn("bucket", bucket_of("date", buckets))
        fresh = deduplicate(known.unionByName(fresh), ["date", "incident"], [F.col("src_row_id").asc(), F.col("arrival").asc()])

    ranked = sequence_key(fresh, clean.incident_order(), "_rank")
    dates = ranked.groupBy("date", "bucket").agg(F.min("_rank").alias("_first"), F.count("*").alias("incidents")).checkpoint(eager=True)
    firsts = dates.select(F.col("date").alias("_date"), "_first")
    numbered = ranked.join(firsts, F.col("date").eqNullSafe(F.col("_date"))).withColumn("number", F.col("_rank") - F.col("_first") + 1)

    counts = dates.select("date", "bucket", "incidents")
    if has_committed_run(spark, out):
        others = read_published(spark, out, "dates").filter(~F.col("bucket").isin(touched)).select(*counts.columns)
        counts = counts.unionByName(others)
    counts = running_total(counts, [F.col("date").asc_nulls_first()], "incidents", "before")
    replace_buckets(
        numbered.drop("_rank", "_first", "_date"), out, "incidents",
        {"reports": located.withColumn("arrival", F.lit(arrival)), "dates": counts,
         "impossible_date_reports": clean.impossible_date_reports(batch)},
    )


def current_incidents(spark: SparkSession, out: str) -> DataFrame:
    """The kept incidents after the last merged batch, as a full clean would number them."""
    before = read_published(spark, out, "dates").select(F.col("date").alias("_date"), "before")
    numbers = read_buckets(spark, out, "incidents").join(before, F.col("date").eqNullSafe(F.col("_date")))
    ids = numbers.select("src_row_id", "arrival", (F.col("before") + F.col("number")).alias("incident_id"))
    # Reports of a run that stopped half way have an arrival that no number refers to.
    stored = spark.read.parquet(run_path(out, "*") + "/reports")
    return clean.finish_survivors(stored).join(ids.hint("shuffle_hash"), ["src_row_id", "arrival"]).select(*schema.kept_columns())


def write_incremental_load(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Merge every arrival batch into the stored incidents and return the kept ones
    after the last batch."""
    spark = stream.sparkSession
    _run(stream.writeStream.foreachBatch(lambda batch, epoch: merge_batch(spark, batch, out)), checkpoint)
    return current_incidents(spark, out)
