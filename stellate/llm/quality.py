"""Quality rules whose cutoffs are certified not to reject many good documents.

A document is measured by a few signals (its share of symbols, of repeated lines
and words, the length of its words) and rejected if one of them exceeds a cutoff.
Half of the labelled documents propose cutoffs: ever stricter levels, each with the
signals that tell bad documents from good ones there. The other half, held out, tests
them in every stratum, a source for example: going from the loosest level to
the strictest, the exact binomial tail tells how likely so few false rejections are
if the true rate were above ``max_false_rejection``. The last level before the
first that is not proven applies. As levels are tested in a fixed order, only the
number of strata needs correction: each gets an equal part of the error ``alpha``.
So with probability 1 - alpha, no stratum loses more good documents than allowed.

Results for odd input: a NULL text has no words; a stratum with too few labelled
documents for a proof has no cutoffs, only the basic rules; a NULL stratum is
one of its own; a document labelled twice counts as bad if one label says so; without
any labels only the basic rules apply; rows that repeat a doc_id are judged one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stellate.sources.tables import stored


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
# Shares of good documents that one signal may reject at each level, loosest first.
LEVELS = [0.0, 0.0005, 0.001, 0.002, 0.004]


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of WINDOW words found twice or more.

    Windows get names, equal for equal windows only: those of twice the length are
    named by their two halves.
    """
    known: dict[bytes, int] = {}
    names = np.fromiter((known.setdefault(w, len(known)) for w in words), "i8", len(words))
    size = 1
    while size < WINDOW:
        if len(names) <= size:
            return 0
        halves = names[:-size] * (names.max() + 1) + names[size:]
        distinct, names = np.unique(halves, return_inverse=True)
        if len(distinct) == len(names):
            return 0
        size *= 2
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(words) + 1, "i8")
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # at ASCII blanks only
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


def fails_basics() -> Column:
    """Under 20 words, or over 30% of the words repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def signals() -> dict[str, Column]:
    """What is measured on every document; high values are suspicious."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """The probability of at most so many successes, each having the chance ``rate``."""
    odds = float(np.log(rate / (1 - rate)))

    def step(state: Column, i: Column) -> Column:
        ratio = F.when(i == 0, 0.0).otherwise(F.log((trials - i + 1) / F.greatest(i, F.lit(1))) + odds)
        term = state["log"] + ratio
        return F.struct(term.alias("log"), (state["total"] + F.exp(term)).alias("total"))

    start = F.struct((trials * float(np.log1p(-rate))).alias("log"), F.lit(0.0).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), successes), start, step)["total"]


def exceeds(level: int) -> Column:
    """Whether a signal exceeds its cutoff of a level; one without a cutoff never does."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(s) > F.get(f"{s}_cutoffs", F.lit(level)), F.lit(False)) for s in signals()])


def propose_cutoffs(labelled: DataFrame, min_lift: float) -> DataFrame:
    """For every stratum the cutoffs of each signal, one a level, from labelled
    documents (stratum, good and the signals). A signal has a cutoff where it rejects a
    share of the bad documents over ``min_lift`` times that of the good ones."""
    names = list(signals())
    shares = [1 - q for q in LEVELS]
    quantiles = stored(labelled.groupBy("stratum").agg(
        *[F.percentile_approx(F.when(F.col("good"), F.col(s)), shares, 100_000).alias(f"{s}_cutoffs") for s in names]
    ), "signal_quantiles")

    def share(signal: str, level: int, good: bool) -> Column:
        above = (F.col(signal) > F.get(f"{signal}_cutoffs", F.lit(level))).cast("double")
        return F.avg(F.when(F.col("good") == good, above))

    cutoffs = {
        s: F.array(*[
            F.when(share(s, i, False) > min_lift * share(s, i, True), F.first(F.get(f"{s}_cutoffs", F.lit(i)))) for i in range(len(LEVELS))
        ]) for s in names
    }
    return with_stratum(labelled, quantiles).groupBy("stratum").agg(*[c.alias(f"{s}_cutoffs") for s, c in cutoffs.items()])


def with_stratum(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """The rows with the columns of their stratum, NULL being a stratum too."""
    renamed = strata.withColumnRenamed("stratum", "_stratum")
    return rows.join(renamed, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").drop("_stratum")


def certify(held_out: DataFrame, cutoffs: DataFrame, max_false_rejection: float, alpha: float) -> DataFrame:
    """The cutoffs and the number of proven levels (``proven``) of every stratum."""
    levels = range(len(LEVELS))
    good = with_stratum(held_out.filter("good"), cutoffs).groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count(F.when(exceeds(i), 1)).alias(f"lost_{i}") for i in levels]
    )
    counts = stored(good, "holdout_counts")
    error = alpha / max(cutoffs.count(), 1)
    # A rate as high as the allowed one proves nothing; its long tail need not be summed.
    proofs = [
        F.when(F.col(f"lost_{i}") >= max_false_rejection * F.col("n"), False)
        .otherwise(binomial_tail(F.col(f"lost_{i}"), F.col("n"), max_false_rejection) <= error)
        for i in levels
    ]
    first_failure = F.array_position(F.array(*proofs, F.lit(False)), False)
    return with_stratum(cutoffs, counts.select("stratum", (first_failure - 1).cast("int").alias("proven")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "source", max_false_rejection: float = 0.02,
          alpha: float = 0.05, min_lift: float = 5.0) -> DataFrame:
    """doc_id, the COUNTS, base_failed (by the basic rules) and kept of every document.
    ``labels`` has doc_id and quality, 1 for good documents and 0 for bad ones."""
    measured = docs.select("doc_id", F.col(stratum).alias("stratum"), _counts("text").alias("c")).select("doc_id", "stratum", "c.*")
    measured = stored(measured.withColumn("base_failed", fails_basics()).withColumns(signals()), "text_measures")
    verdicts = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    labelled = stored(measured.filter("NOT base_failed").join(verdicts, "doc_id"), "labelled_measures")
    proposes = F.xxhash64("doc_id") % 2 == 0
    cutoffs = stored(propose_cutoffs(labelled.filter(proposes), min_lift), "proposed_cutoffs")
    certified = stored(certify(labelled.filter(~proposes), cutoffs, max_false_rejection, alpha), "certified_cutoffs")
    rejected = reduce(lambda a, b: a | b, [(F.col("proven") == i + 1) & exceeds(i) for i in range(len(LEVELS))])
    kept = ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))
    return with_stratum(measured, certified).select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
