"""Near-duplicate documents by SimHash fingerprints within a few bits.

A document's 64-bit fingerprint sums up its word shingles. Two documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form a component.

Search. The 64 bits are cut into a ring of segments. Fingerprints within
``max_bits`` of each other agree on at least segments - max_bits of them, so
equal fingerprints are merged first and the distinct ones meet under every such
choice of segments. Pairs that meet must then pass the pigeonring test: from
some segment on, every chain of consecutive segments keeps its differences
within its share of the allowed bits. Only the rest is compared in full.

Where very many fingerprints agree on a choice, they leave it and meet again under
choices from more and shorter segments, which have more bits in common. With
MOST_SEGMENTS a choice leaves so few bits open that no group outgrows a task.

Results for odd input: a text without words (or NULL) has fingerprint 0 and is
linked like any other; a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.components import components
from stellate.sources.tables import stored

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
# Runs of this many fingerprints under one key are compared pair by pair.
SHORT_RUN = 16
# With four bits allowed to differ, 12 segments leave 22 bits open.
MOST_SEGMENTS = 12


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text: a bit is set when over half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(words_per_shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = [digest(joined[s:e], 42) for s, e in zip(starts[at:], ends[at : at + SHINGLES_AT_ONCE])]
        octets = np.array(part, "<u8").view("u1").reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t if isinstance(t, str) else None, words_per_shingle) for t in texts]
        return pd.Series(np.array(values, "u8").view("i8"))

    return simhash(text)


def segment_masks(segments: int) -> list[int]:
    """One bit mask for each of ``segments`` nearly equal parts of the 64 bits."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]


def within(differing: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Which of the XORed fingerprint pairs differ in at most ``max_bits`` bits:
    the pigeonring test on the segments first, then the full count."""
    m = len(masks)
    parts = np.stack([np.bitwise_count(differing & np.uint64(mask)) for mask in masks]).astype("i4")
    around = np.concatenate([parts, parts])
    viable = np.zeros(len(differing), bool)
    for first in range(m):
        chain, good = np.zeros(len(differing), "i4"), np.ones(len(differing), bool)
        for length in range(1, m + 1):
            chain += around[first + length - 1]
            good &= chain * m <= length * max_bits
        viable |= good
    found = np.zeros(len(differing), bool)
    found[viable] = np.bitwise_count(differing[viable]) <= max_bits
    return found


def _spanning_links(run: np.ndarray, masks: list[int], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within reach in a run of distinct
    fingerprints, one for each newly reached one, not one for each pair."""
    rest = run
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = within(rest ^ here, masks, max_bits)
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            yield np.full(len(found), here), found


def _run_links(keys: np.ndarray, prints: np.ndarray, masks: list[int], max_bits: int) -> pd.DataFrame:
    """Links between fingerprints that share a key; keys are sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    left, right = [], []
    for step in range(1, SHORT_RUN):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        if not len(same):
            break
        same = same[within(prints[same] ^ prints[same + step], masks, max_bits)]
        left.append(prints[same])
        right.append(prints[same + step])
    for at, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        for a, b in _spanning_links(prints[at : at + size], masks, max_bits):
            left.append(a)
            right.append(b)
    a, b = (np.concatenate(x or [np.zeros(0, "u8")]).astype("u8").view("i8") for x in (left, right))
    return pd.DataFrame({"a": a, "b": b})


def near_fingerprints(prints: DataFrame, max_bits: int, segments: int, crowd: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fp``)
    within ``max_bits`` of each other, directly or through others. More than
    ``crowd`` of them under one choice of segments are parted by more segments."""
    masks = segment_masks(segments)
    choices = [
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(sum(masks[k] for k in kept)))).alias("bits"))
        for i, kept in enumerate(combinations(range(segments), segments - max_bits))
    ]
    met = prints.select("fp", F.explode(F.array(*choices)).alias("k")).select(F.xxhash64("k").alias("key"), "fp")
    finer = None
    if segments < MOST_SEGMENTS:
        crowded = stored(met.groupBy("key").count().filter(F.col("count") > crowd).select("key"), "crowded_choices")
        if not crowded.isEmpty():
            members = stored(met.join(crowded, "key", "left_semi").select("fp").distinct(), "crowded_fingerprints")
            finer = near_fingerprints(members, max_bits, min(segments + 2, MOST_SEGMENTS), crowd)
            met = met.join(crowded, "key", "left_anti")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, found = np.zeros(0, "i8"), np.zeros(0, "u8")
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy("i8")])
            found = np.concatenate([found, batch["fp"].to_numpy("i8").view("u8")])
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])  # the last run may go on in the next batch
                if whole:
                    yield _run_links(keys[:whole], found[:whole], masks, max_bits)
                    keys, found = keys[whole:], found[whole:]
        if len(keys):
            yield _run_links(keys, found, masks, max_bits)

    found = met.repartition("key").sortWithinPartitions("key").mapInPandas(links, "a long, b long")
    return (found if finer is None else found.union(finer)).distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, segments: int = 6
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that can be reached over links, of every document.

    More ``segments`` make the search keys longer and more numerous.
    """
    if segments <= max_bits:
        raise ValueError("segments must exceed max_bits")
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fp")), "fingerprints")
    merged = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = stored(near_fingerprints(merged.select("fp"), max_bits, segments), "fingerprint_links")
    groups = components(links).withColumnRenamed("node", "fp")
    labelled = merged.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = stored(labelled.join(smallest, "component").select("fp", "component_id"), "fingerprint_components")
    return marked.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without their near-duplicates: of each component, the one
    with the smallest doc_id stays, with its own columns."""
    groups = near_duplicates(docs, words_per_shingle, max_bits)
    gone = stored(groups.filter("doc_id != component_id").select("doc_id"), "near_duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
