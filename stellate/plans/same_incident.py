"""Reports of one incident that the exact incident key misses.

Two incidents are linked when they lie in one country, at most ``max_days`` apart,
and their summaries share most of their words. Links carry on to whole groups.

Incidents with equal words on one day are merged first. Of the others, a pair that
shares enough words shares one of the rarest few of each summary, so summaries meet
under these words alone, in their country and within their days. How rare a word is
comes from a table of fixed size: words that fall into one slot are counted together,
which can lengthen the search and loses no pair.

Words are held as 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.components import components
from stellate.sources.tables import stored

SLOTS = 1 << 14


def word_set(text: Column) -> Column:
    """The distinct words of a text, as sorted hashes. A word is a run of letters and
    digits; each letter is lower-cased on its own, a capital sigma like any other."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(F.lower(F.translate(w, "Σ", "σ"))))))


def _slot(word: Column) -> Column:
    return F.pmod(word, F.lit(SLOTS)).cast("int")


def slot_counts(sets: DataFrame) -> Column:
    """How many of the ``words`` fall into each slot, as one constant array."""
    counted = sets.select(F.explode("words").alias("word")).groupBy(_slot(F.col("word")).alias("slot")).count()
    counts = dict(counted.collect())  # SLOTS rows at most
    return F.split(F.lit(",".join(str(counts.get(i, 0)) for i in range(SLOTS))), ",").cast("array<long>")


def rarest_words(words: Column, counts: Column, min_percent: int) -> Column:
    """So many of the rarest words that two sets which share ``min_percent`` of all
    their words have one of these in common."""
    ranked = F.array_sort(F.transform(words, lambda w: F.struct(F.get(counts, _slot(w)).alias("n"), w.alias("word"))))
    needed = F.ceil(F.size(words) * min_percent / 100)
    return F.slice(ranked, F.lit(1), (F.size(words) - needed + 1).cast("int"))["word"]


def second_report_groups(kept: DataFrame, max_days: int = 3, min_percent: int = 80) -> DataFrame:
    """incident_id, same_as (the lowest incident_id of its group) and group_size of
    every kept incident that has another report. Without a date or a word in its
    summary an incident has none."""
    told = kept.filter("date IS NOT NULL AND summary IS NOT NULL").select(
        "incident_id", "country_id", "date", word_set(F.col("summary")).alias("words")
    ).filter(F.size("words") > 0)
    same = ["country_id", "date", "words"]
    told = stored(told, "incident_words")
    merged = stored(told.groupBy(*same).agg(F.min("incident_id").alias("node"), F.count("*").alias("copies")), "distinct_summaries")

    day = F.unix_date("date")
    span = F.floor(day / (max_days + 1))
    rare = merged.select("node", "country_id", day.alias("day"), span.alias("span"), F.size("words").alias("size"),
                         F.explode(rarest_words(F.col("words"), slot_counts(merged), min_percent)).alias("word"))
    # Days at most max_days apart lie in one span or in neighbouring ones.
    index = rare.select(F.xxhash64("country_id", "span", "word").alias("key"), *[F.col(c).alias(f"a_{c}") for c in ("node", "day", "size")])
    probes = rare.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")).select(
        F.xxhash64("country_id", F.col("span") + F.col("ahead"), "word").alias("key"), "ahead",
        *[F.col(c).alias(f"b_{c}") for c in ("node", "day", "size")],
    )
    met = index.join(probes, "key").filter(
        ((F.col("ahead") == 1) | (F.col("a_node") < F.col("b_node"))) & (F.abs(F.col("a_day") - F.col("b_day")) <= max_days)
        & (F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * min_percent)
    )
    pairs = stored(met.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), "summary_pairs")
    sets = merged.select("node", "country_id", "words")
    both = pairs.join(sets.toDF("a", "a_country", "a_words"), "a").join(sets.toDF("b", "b_country", "b_words"), "b")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    either = F.size("a_words") + F.size("b_words") - shared
    links = stored(both.filter((F.col("a_country") == F.col("b_country")) & (shared * 100 >= either * min_percent)).select("a", "b"), "summary_links")

    labelled = merged.join(components(links), "node", "left")
    labelled = labelled.withColumn("same_as", F.coalesce("component", "node"))
    sizes = labelled.groupBy("same_as").agg(F.sum("copies").alias("group_size")).filter("group_size > 1")
    groups = stored(labelled.join(sizes, "same_as").select(*same, "same_as", "group_size"), "second_report_groups")
    return told.join(groups, same).select("incident_id", "same_as", "group_size")
