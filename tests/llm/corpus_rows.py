"""Small made-up corpora for the operators' tests. Names, addresses and card
numbers in them are invented."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names an operator may use itself.
CLASHING = ["fp", "line", "name", "size", "copies", "score", "hash", "key"]


def frame(spark, texts, langs=None, sources=None):
    """Documents numbered from 0; a text may be None."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashes(df):
    """The same rows with extra columns that operators might trip over."""
    from pyspark.sql import functions as F

    return df.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])


def words(rng: random.Random, count: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(count))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "a", "a", None, "x" * 5000, "é\t\x0bß  ü", "...", "word " * 3000]


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
