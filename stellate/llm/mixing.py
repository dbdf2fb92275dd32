"""Mixing sources to target weights by repeating or thinning their documents.

The words of every source are summed, each source gets a target in proportion
to its weight, and target / words is the rate at which its documents are taken:
each one floor(rate) times, plus once more with the remaining fraction as
probability, drawn from a hash of its doc_id. No source is stretched beyond
``max_repeats`` times its words; what it can't take goes to the others.

The draw is seeded per source. Of ``SEEDS`` seeds the one whose draw comes
nearest to the target is used, so a source of few or very uneven documents is
met closely, too. Reruns draw alike.

Results for odd input: a NULL source is a source of its own, sorted last; a
NULL or blank text has no words and is taken as often as its source's rate
says; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.sequence import sequence_key
from stellate.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def _draw(seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on doc_id and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(F.col("doc_id"), seed.cast("int")), F.lit(1 << 52)) / float(1 << 52)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words (``size``) of every document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, NULL last."""
    numbered = sequence_key(sources, [F.col("source").asc_nulls_last()], "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.withColumn("weight", F.get(cycle, F.pmod(F.col("_rank") - 1, len(weights)).cast("int"))).drop("_rank")


def share_out(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words of all sources
    shared by weight, none above ``max_repeats`` times its own.

    Every turn caps the sources whose share is too large and shares the excess
    among the others, until none is above; a turn is one sum over the sources.
    """
    most = F.col("source_size") * float(max_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, last = 0.0, -1.0
    while per_weight != last:
        full = most <= F.col("weight") * per_weight
        capped, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        last = per_weight
        if open_weight:
            per_weight = max(last, (total - (capped or 0.0)) / open_weight)
    return sources.withColumn("target", F.least(most, F.col("weight") * per_weight))


def mixing_plan(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Per source: source_size, target, whole (copies every document gets),
    fraction (probability of one more) and the seed of its draw."""
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sources")
    shared = share_out(stored(cycled_weights(sources, weights), "mix_weights"), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rates = stored(
        shared.withColumn("whole", F.floor(rate).cast("int")).withColumn("fraction", rate - F.floor(rate)), "mix_rates"
    )
    drawn = _with_plan(sizes, rates).groupBy("source").agg(
        *[F.sum(F.when(_draw(k) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"_s{k}") for k in range(SEEDS)]
    )
    missed = [
        F.struct(F.abs(F.col(f"_s{k}") - F.col("fraction") * F.col("source_size")).alias("by"), F.lit(k).alias("seed"))
        for k in range(SEEDS)
    ]
    return stored(
        _with_plan(drawn, rates).withColumn("seed", F.array_min(F.array(*missed))["seed"]).select(*rates.columns, "seed"),
        "mix_plan",
    )


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to their source's line of the plan; a NULL source matches NULL."""
    renamed = plan.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _copies() -> Column:
    return F.col("whole") + (_draw(F.col("seed")) < F.col("fraction")).cast("int")


def mix_sizes(docs: DataFrame, weights: list[float], max_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size,
    target (of its source), copies and taken (words, repeats counted)."""
    sizes = stored(document_sizes(docs), "mix_sizes")
    planned = _with_plan(sizes, mixing_plan(sizes, weights, max_repeats)).withColumn("copies", _copies())
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, weights: list[float], max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its
    own columns and ``mix_copy``, numbered from 1."""
    sizes = stored(document_sizes(docs), "mix_sizes")
    plan = mixing_plan(sizes, weights, max_repeats).select(
        F.struct("whole", "fraction", "seed").alias("_mix"), F.col("source").alias("_source")
    )
    planned = docs.join(plan, docs["source"].eqNullSafe(F.col("_source")))
    draw = F.pmod(F.xxhash64(docs["doc_id"], F.col("_mix.seed")), F.lit(1 << 52)) / float(1 << 52)
    copies = F.col("_mix.whole") + (draw < F.col("_mix.fraction")).cast("int")
    numbers = F.filter(F.sequence(F.lit(0), copies), lambda n: n > 0)
    return planned.withColumn("mix_copy", F.explode(numbers)).select(*[docs[c] for c in docs.columns], "mix_copy")
