"""From raw reports to the kept-incident table.

Order of the steps: month 0 and day 0 become 1; the date is formed, and reports
whose parts form no date are set aside; copies of a report (equal in the
incident key, NULLs equal) collapse to the lowest src_row_id; 'Unknown' states
and cities become NULL; reports without a country or region code are dropped;
negative property values become 0; minor damage is recoded by its label; the
unused columns are dropped; incidents are numbered 1..N by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate import schema
from stellate.functions.columns import clamp_min, null_sentinel, recode_by_label
from stellate.functions.dates import date_from_parts, date_status, repaired_part
from stellate.operators.groups import copy_groups, deduplicate
from stellate.operators.sequence import sequence_key

# What names a row within its source: a report's id, or an export file and record.
SOURCE_IDS = ["src_row_id", "export_id", "record_no"]


def incident_order() -> list:
    """Date ascending with NULL first, ties by src_row_id: a total order."""
    return [F.col("date").asc_nulls_first(), F.col("src_row_id").asc()]


def with_repaired_date(raw: DataFrame) -> DataFrame:
    """Raw reports with month and day repaired, plus ``date`` and ``date_status``."""
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    return (
        raw.withColumns({"month": repaired_part("month"), "day": repaired_part("day")})
        .withColumn("date", date_from_parts(year, month, day))
        .withColumn("date_status", date_status(year, month, day, F.col("date")))
    )


def repaired_incident_dates(raw: DataFrame) -> DataFrame:
    """Every raw report's repaired date and whether a date could be formed."""
    return with_repaired_date(raw).select("src_row_id", "date", F.col("date_status").alias("status"))


def impossible_date_reports(raw: DataFrame) -> DataFrame:
    """Reports whose repaired year, month and day form no calendar date."""
    return (
        with_repaired_date(raw)
        .filter(F.col("date_status") == "impossible")
        .select("src_row_id", "year", "month", "day")
    )


def dated_reports(raw: DataFrame) -> DataFrame:
    """Reports that can enter the star: a date was formed or a part is missing."""
    return with_repaired_date(raw).filter(F.col("date_status") != "impossible").drop("date_status")


def duplicate_report_survivors(raw: DataFrame) -> DataFrame:
    """Each dated report, the lowest src_row_id of its copy group and the group size."""
    return copy_groups(dated_reports(raw), schema.INCIDENT_KEY, "src_row_id")


def surviving_reports(raw: DataFrame) -> DataFrame:
    """One report per copy group: the one with the lowest src_row_id."""
    return deduplicate(dated_reports(raw), schema.INCIDENT_KEY, [F.col("src_row_id").asc()])


def unlocated_reports(raw: DataFrame) -> DataFrame:
    """Surviving reports dropped for a missing country or region code."""
    return (
        surviving_reports(raw)
        .filter(F.col("country_id").isNull() | F.col("region_id").isNull())
        .select("src_row_id", "country_id", "region_id", "country")
    )


def kept_unnumbered(raw: DataFrame) -> DataFrame:
    """Surviving, located, repaired reports, before incident ids are assigned."""
    return finish_survivors(surviving_reports(raw))


def finish_survivors(survivors: DataFrame) -> DataFrame:
    """The steps after deduplication: sentinels to NULL, unlocated rows out,
    property value clamped, minor damage recoded, unused columns dropped."""
    return (
        survivors
        .withColumns(
            {
                "state": null_sentinel("state", schema.UNKNOWN),
                "city": null_sentinel("city", schema.UNKNOWN),
            }
        )
        .filter(F.col("country_id").isNotNull() & F.col("region_id").isNotNull())
        .withColumns(
            {
                "prop_value": clamp_min("prop_value", 0.0),
                "prop_dam_extent_id": recode_by_label(
                    "prop_dam_extent_id", "prop_dam_extent", schema.MINOR_DAMAGE_LABEL, schema.MINOR_DAMAGE_CODE
                ),
            }
        )
        .drop(*schema.UNUSED_COLUMNS)
    )


def with_equal_zeros(dated: DataFrame) -> DataFrame:
    """Dated reports whose incident key has one zero only: as bytes, which digests
    and streaming state compare, 0.0 and -0.0 differ."""
    kinds = dict(dated.dtypes)
    return dated.withColumns({c: F.col(c) + F.lit(0.0) for c in schema.INCIDENT_KEY if kinds[c] == "double"})


def incident_digest() -> Column:
    """The incident key as a digest: NULLs equal, report texts not carried along."""
    return F.md5(F.to_json(F.struct(*schema.INCIDENT_KEY)))


def located_reports(raw: DataFrame) -> DataFrame:
    """Dated reports with a country and a region code. Copies share both, so this
    filter may come before or after copies are dropped."""
    return dated_reports(raw).filter(F.col("country_id").isNotNull() & F.col("region_id").isNotNull())


def incident_sequence_ids(raw: DataFrame) -> DataFrame:
    """Gap-free incident ids 1..N by date (NULL first), ties by src_row_id.

    Copies are found by a digest of the incident key, so that only ids, dates and
    digests are shuffled and sorted. Text under a collation is grouped as it is,
    since equal text can then differ in its bytes.
    """
    located = with_equal_zeros(located_reports(raw))
    as_bytes = not any("collate" in kind for _, kind in located.select(*schema.INCIDENT_KEY).dtypes)
    key = ["date", incident_digest().alias("_incident")] if as_bytes else schema.INCIDENT_KEY
    survivors = located.groupBy(*key).agg(F.min("src_row_id").alias("src_row_id")).select("src_row_id", "date")
    return sequence_key(survivors, incident_order(), "incident_id").select("src_row_id", "incident_id", "date")


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The kept-incident table every star table derives from.

    The whole reports are shuffled once, to meet the ids of those that are kept,
    and never sorted: a hash table of the ids of each partition is enough.
    """
    ids = incident_sequence_ids(raw).select("src_row_id", "incident_id").hint("shuffle_hash")
    return finish_survivors(dated_reports(raw)).join(ids, "src_row_id").select(*schema.kept_columns())


def clean_versions(raw: DataFrame, early: Column) -> DataFrame:
    """The kept incidents of all reports and those that the ``early`` reports alone give,
    in one table, so that each whole report is shuffled and stored once for both.

    ``incident_id`` numbers the former and ``early_id`` the latter; a report that is
    not kept in one of them has no number there.
    """
    ids = incident_sequence_ids(raw).select("src_row_id", "incident_id", F.lit(None).cast("long").alias("early_id"))
    early_ids = incident_sequence_ids(raw.filter(early)).select("src_row_id", F.lit(None).cast("long"), "incident_id")
    numbers = ids.union(early_ids).groupBy("src_row_id").agg(F.max("incident_id").alias("incident_id"), F.max("early_id").alias("early_id"))
    whole = finish_survivors(dated_reports(raw)).join(numbers.hint("shuffle_hash"), "src_row_id")
    return whole.select(*schema.kept_columns(), "early_id")


def version_of(versions: DataFrame, number: str) -> DataFrame:
    """The kept incidents numbered by one of the two columns of ``clean_versions``."""
    kept = versions.filter(F.col(number).isNotNull()).withColumn("incident_id", F.col(number))
    return kept.select(*schema.kept_columns())


def with_sources(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Raw reports and records of CSV exports as one raw table, each row with its
    ``source`` and the ids it has there."""
    return reports.withColumn("source", F.lit("report")).unionByName(
        records.withColumn("source", F.lit("export")), allowMissingColumns=True
    )


def combined_incidents(raw: DataFrame) -> DataFrame:
    """The kept incidents of a table made by ``with_sources``. Of copies, and among
    incidents of one date, reports come first, then export records in file order."""
    order = [F.col("source").desc(), *[F.col(c).asc_nulls_first() for c in SOURCE_IDS]]
    survivors = deduplicate(dated_reports(raw), schema.INCIDENT_KEY, order)
    numbered = sequence_key(finish_survivors(survivors), [F.col("date").asc_nulls_first(), *order], "incident_id")
    first = ["incident_id", "source", *SOURCE_IDS]
    return numbered.select(*first, *[c for c in schema.kept_columns() if c not in first])
