"""What each filter of a chain removes that no other would, in every order of the chain.

The ids of the documents that fail a filter are kept as sorted lists, one for every
filter, part of the corpus and range of ids. What a filter removes after others is
its list less the union of theirs. One galloping merge over the lists of a range
gives the sizes of all such unions and differences at once: it counts the ids that
stand in exactly these lists and in no other, and leaps over stretches that belong
to one list alone. Sizes are summed over the ranges; no text is read again for
another order.

A range holds a bounded number of documents, so a part with a third of the corpus
is merged by many tasks.

Results for odd input: a NULL text counts as empty, a NULL part as the part ''; rows that
repeat a doc_id count one by one; an empty table has no parts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stellate.operators.sequence import sequence_key
from stellate.sources.tables import stored

RANGE_IDS = 1 << 16
BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source) and whether the text fails each of five filters: A
    under 200 words, B under half of the words distinct, C over 2% capital letters, D
    a symbol of #$%&*|, E equal to the text of a smaller doc_id."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.array_remove(F.split("text", BLANKS), "").alias("words"), capitals.alias("capitals"),
        F.length("text").alias("chars"), F.col("text").rlike("[#$%&*|]").alias("D"), F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    flags = stored(
        read.select("doc_id", "part", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
                    "capitals", "chars", "D", "digest"),
        "filter_flags",
    )
    copies = flags.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_same")).filter("n_same > 1")
    joined = flags.join(stored(copies.drop("n_same"), "equal_texts"), "digest", "left")
    return joined.select(
        "doc_id", "part", (F.col("n") < 200).alias("A"), (100 * F.col("n_distinct") < 50 * F.col("n")).alias("B"),
        (100 * F.col("capitals") > 2 * F.col("chars")).alias("C"), "D",
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"),
    )


def failing_ids(flagged: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """The sorted lists of failing ids: one row per part and range of ids, with its
    number of documents ``size`` and a list for every filter; the lists of ``marks``
    hold the marked ones among the failing. An id is a document's rank by part and doc_id."""
    order = [F.col(c).asc_nulls_first() for c in ["part", "doc_id", *filters, *marks]]
    # Rows equal in all of these columns may swap ranks; no size depends on it.
    ranked = sequence_key(flagged.select("part", "doc_id", *filters, *marks), order, "id")
    fails_any = F.greatest(*[F.col(f) for f in filters])
    chosen = {f: F.col(f) for f in filters} | {m: F.col(m) & fails_any for m in marks}
    lists = [F.array_sort(F.collect_list(F.when(c, F.col("id")))).alias(name) for name, c in chosen.items()]
    return stored(
        ranked.groupBy("part", F.expr(f"id div {RANGE_IDS}").alias("id_range")).agg(F.count("*").alias("size"), *lists), "failing_ids"
    )


def leap(ids: list[int], at: int, bound: int) -> int:
    """The first place from ``at`` on whose id is not below ``bound``: the stride
    doubles until it is too long, then the last stride is searched."""
    stride = 1
    while at + stride < len(ids) and ids[at + stride] < bound:
        stride *= 2
    return bisect_left(ids, bound, at + stride // 2, min(at + stride, len(ids)))


def exact_sizes(lists: list[list[int]]) -> list[int]:
    """How many ids stand in exactly the lists whose bits make up the index."""
    sizes, at = [0] * (1 << len(lists)), [0] * len(lists)
    open_lists = [k for k, ids in enumerate(lists) if ids]
    while open_lists:
        heads = [lists[k][at[k]] for k in open_lists]
        lowest = min(heads)
        first = [k for k, head in zip(open_lists, heads) if head == lowest]
        if len(first) == 1:
            others = [head for head in heads if head != lowest]
            end = leap(lists[first[0]], at[first[0]], min(others)) if others else len(lists[first[0]])
            sizes[1 << first[0]] += end - at[first[0]]
            at[first[0]] = end
        else:
            sizes[sum(1 << k for k in first)] += 1
            for k in first:
                at[k] += 1
        open_lists = [k for k in open_lists if at[k] < len(lists[k])]
    return sizes


@F.pandas_udf(ArrayType(LongType()))
def _merged(ranges: pd.DataFrame) -> pd.Series:
    return pd.Series([exact_sizes([ids.tolist() for ids in row]) for row in ranges.itertuples(index=False)], dtype="object")


def overlaps(lists: DataFrame, names: list[str]) -> DataFrame:
    """Per part: its number of documents ``size`` and ``regions``, the number of ids
    ``n`` in exactly the lists whose bits are set in ``within``."""
    merged = stored(lists.select("part", "size", _merged(F.struct(*names)).alias("sizes")), "overlap_sizes")
    regions = merged.select("part", F.posexplode("sizes").alias("within", "n")).filter("n > 0").groupBy("part", "within").agg(F.sum("n").alias("n"))
    by_part = regions.groupBy("part").agg(F.collect_list(F.struct("within", "n")).alias("regions"))
    sizes = merged.groupBy("part").agg(F.sum("size").alias("size"))
    none = F.array().cast("array<struct<within: int, n: bigint>>")
    return sizes.join(by_part, "part", "left").withColumn("regions", F.coalesce("regions", none))


def interactions(flagged: DataFrame, filters: str, marks: dict[str, str]) -> DataFrame:
    """For every part, order of the filters and step: documents kept after the step,
    removed by it, failing but removed before, failing no other filter, and those
    removed that bear a mark; ``marks`` gives the column of each mark its name in the
    result. ``shapley`` sums what the step's filter removes over all orders.

    ``filters`` has one letter for each filter, the name of its boolean column.
    """
    parts = overlaps(failing_ids(flagged, filters, list(marks)), [*filters, *marks])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "name"))

    def bit(name: Column) -> Column:
        return F.pow(F.lit(2), F.position(name, F.lit(filters)) - 1).cast("int")

    before = F.aggregate(F.slice(F.split("filter_order", ""), 1, F.col("at")), F.lit(0), lambda bits, name: bits + bit(name))
    steps = steps.withColumns({"own": bit(F.col("name")), "before": before})
    every = (1 << len(filters)) - 1
    own, before = F.col("own"), F.col("before")

    def total(counts, weight=lambda within: F.lit(1)) -> Column:
        """Ids of the regions that ``counts`` accepts."""
        return F.aggregate("regions", F.lit(0).cast("long"), lambda n, r: n + F.when(counts(r["within"]), r["n"] * weight(r["within"])).otherwise(0))

    def fails(within: Column) -> Column:
        return within.bitwiseAND(own) != 0

    def gone(within: Column) -> Column:
        return within.bitwiseAND(before) != 0

    def first_in(within: Column) -> Column:
        """In how many orders one filter comes before all others that a document fails."""
        return F.lit(math.factorial(len(filters))) / F.bit_count(within.bitwiseAND(F.lit(every)))

    lost = [
        total(lambda w, k=k: fails(w) & ~gone(w) & (w.bitwiseAND(F.lit(1 << (len(filters) + k))) != 0)).alias(name)
        for k, name in enumerate(marks.values())
    ]
    return steps.select(
        "part", "filter_order", (F.col("at") + 1).alias("step"), (F.col("size") - total(lambda w: fails(w) | gone(w))).alias("kept"),
        total(lambda w: fails(w) & ~gone(w)).alias("removed"), total(lambda w: fails(w) & gone(w)).alias("redundant"),
        total(lambda w: w.bitwiseAND(F.lit(every)) == own).alias("unique_fails"), *lost,
        total(fails, lambda w: first_in(w).cast("long")).alias("shapley"),
    )
