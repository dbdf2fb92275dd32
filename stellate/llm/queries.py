"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import chunks, decontamination, exact, filter_audit, language, licenses, lines, manifest, mixing, personal_data, quality, simhash, substrings
from stellate.sources.tables import load

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    return decontamination.find_items(load(spark, root, "documents"), load(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, those in repeated passages, and those to remove."""
    docs = load(spark, root, "documents")
    found = chunks.repeated_passages(docs)
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    counts = found.select("doc_id", "n_repeated", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"))
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(counts, "doc_id", "left").fillna(0, ["n_repeated", "n_removed", "n_spans"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by the weights 5, 2, 1 in turn takes of every document."""
    return mixing.mix_sizes(load(spark, root, "documents"), SOURCE_WEIGHTS)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the spans in a fixed
    format, and all spans, those found by their context among them."""
    found = personal_data.find_personal_data(load(spark, root, "documents"))

    def number(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda span: span["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    digest = F.sha2(personal_data.span_text("fixed"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.span_text("spans").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document. A fifth of the documents is
    held out of training, so that accuracy can be measured on it."""
    docs = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact.exact_duplicates(load(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    return lines.repeats_by_document(load(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many of them stand in strings of 200 bytes that
    occur elsewhere, and the digest of the rest."""
    found = substrings.remove_repeated_bytes(load(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(load(spark, root, "documents"), words_per_shingle=4, max_bits=4)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents name or grant."""
    return licenses.find_licenses(load(spark, root, "documents"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle tree of all documents: every document's leaf, its source's root, the
    table's root and a digest of the proof, and whether the proof still holds when the
    texts of about a fifth of the documents are tampered with (put in lower case)."""
    docs = load(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    presented = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
        manifest.record_digest([tampered if f == "text" else F.col(f) for f in fields]),
    )
    found = manifest.proofs(docs, fields, carry={"presented": presented})
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.folded(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source in every order of the
    five, and how many good and toxic documents go with it."""
    labels = load(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flagged = filter_audit.text_failures(load(spark, root, "documents")).join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filter_audit.interactions(flagged, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the basic and the certified quality rules."""
    found = quality.judge(load(spark, root, "documents"), load(spark, root, "labels"))
    return found.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept")
