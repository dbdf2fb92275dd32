"""Language identification with multinomial naive Bayes over hashed character n-grams.

Every text is lower-cased and cut into overlapping runs of one to three
characters, each hashed into one of ``BUCKETS`` buckets. Training counts the
buckets per language in Spark; the resulting table of log-probabilities has a
fixed size per language and is broadcast. Scoring looks up the buckets that
occur in a text and adds their rows, in numpy, over the whole text.

Results for odd input: a text that is NULL or has no letter is ``und`` with
score 0, as is every text when no labelled text was given; rows whose label is
NULL are not learned from; texts of any length are read in bounded pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
LONGEST_GRAM = 3
UNDETERMINED = "und"
# Characters handled at once; bounds the memory of a task whatever the texts' lengths.
PIECE_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """log_probs[b, k]: log-probability of bucket b in languages[k]."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _pieces(texts: list[str], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``limit`` characters: code points, where each piece
    starts, and the index of the text each piece belongs to. Pieces begin with
    blanks, so no n-gram reaches from one text into the next."""
    pad = " " * (LONGEST_GRAM - 1)

    def block(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        joined = "".join(pieces) + pad
        return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), starts, np.array(owners)

    pieces, owners, size = [], [], 0
    for i, text in enumerate(texts):
        low = text.lower()
        for at in range(0, len(low), limit):
            pieces.append(pad + low[at : at + limit])
            owners.append(i)
            size += len(pieces[-1])
            if size >= limit:
                yield block(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield block(pieces, owners)


def _gram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For n = 1, 2, 3: the bucket of the n-gram that starts at each character."""
    count = len(codes) - LONGEST_GRAM + 1
    hashed = np.zeros(count, "u4")
    for n in range(LONGEST_GRAM):
        hashed = (hashed ^ codes[n : n + count]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        yield (hashed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts per language over one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(BUCKETS, "i8"))
            for codes, _, _ in _pieces(texts.tolist(), PIECE_CHARS):
                for buckets in _gram_buckets(codes):
                    total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used.astype("i4"), "n": total[used]})


def train(labelled: DataFrame, documents_per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on the columns (doc_id, text, lang) of ``labelled``.

    Of a language with more than ``documents_per_language`` documents, a sample
    of about that many is read, chosen by a hash of doc_id; its prior is its
    share of all labelled documents. What reaches the driver is one row per
    language and bucket.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), "f4"))
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(draw < F.element_at(rates, F.col("lang"))).select("lang", "text")
    grams = sample.mapInPandas(_count_grams, "lang string, bucket int, n long")
    totals = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()

    languages = sorted(sizes)
    counts = np.zeros((BUCKETS, len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    counts[totals["bucket"].to_numpy("i8"), totals["lang"].map(column).to_numpy("i8")] = totals["n"]
    counts += smoothing
    priors = np.array([sizes[lang] for lang in languages], "f8")
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=0)).astype("f4"))


def score_texts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The index of each text's likeliest language and its posterior probability."""
    scores = np.tile(model.log_priors, (len(texts), 1))
    # A block holds one row of log-probabilities per character.
    limit = max(1 << 12, PIECE_CHARS * 4 // max(4, len(model.languages)))
    for codes, starts, owners in _pieces(texts, limit):
        for buckets in _gram_buckets(codes):
            sums = np.add.reduceat(model.log_probs[buckets], starts, axis=0, dtype="f8")
            np.add.at(scores, owners, sums)
    best = scores.argmax(axis=1)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return best, 1 / odds.sum(axis=1)


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for a text column."""
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        there = texts.notna().to_numpy()
        if there.any():
            best, score = score_texts(texts[there].tolist(), known)
            out.loc[there, "lang_pred"] = np.array(known.languages, object)[best]
            out.loc[there, "score"] = score
        return out

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, scored(F.when(has_letter, text))).otherwise(undetermined)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of every document, learned from ``labelled``."""
    prediction = predict(docs.sparkSession, F.col("text"), train(labelled))
    return docs.select("doc_id", prediction.alias("p")).select("doc_id", "p.lang_pred", "p.score")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with their own columns: those
    that are ``und`` or score under ``min_score`` go."""
    columns = docs.columns
    prediction = predict(docs.sparkSession, F.col("text"), train(docs))
    scored = docs.withColumn("_language", prediction)
    return scored.filter(
        (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= min_score)
    ).select(*columns)
