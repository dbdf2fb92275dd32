"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash's
leading bits are zero. As the hash sees 32 bytes only, equal passages fall into
equal chunks again soon after they begin, whatever stands before them. Chunks
are compared by digest over the whole corpus; a run of neighbouring chunks that
all occur elsewhere, ``min_run`` bytes or longer, is a repeated passage. The
chunk's first place, by doc_id and position, keeps it; every later one loses it.

Results for odd input: a NULL or empty text has no chunk; a text without a
boundary is one chunk; repetition within one document counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm import bitmaps
from stellate.sources.tables import stored

GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype="u4")
WINDOW = 32
# A chunk ends at one byte in 2**BOUNDARY_BITS on average.
BOUNDARY_BITS = 5
# A boundary this close behind another is none; long runs of one byte stay whole.
MIN_GAP = 8
BYTES_AT_ONCE = 1 << 20
SLOT_BITS = 27


def boundaries(octets: np.ndarray) -> np.ndarray:
    """Where chunks end, the end of the text included."""
    cuts = []
    for at in range(0, len(octets), BYTES_AT_ONCE):
        behind = min(at, WINDOW - 1)
        rolled = GEAR[octets[at - behind : at + BYTES_AT_ONCE]]
        step = 1
        while step < WINDOW:  # doubles the bytes each hash has seen
            rolled[step:] += rolled[:-step] << np.uint32(step)
            step *= 2
        cuts.append(np.flatnonzero(rolled[behind:] >> np.uint32(32 - BOUNDARY_BITS) == 0) + at + 1)
    found = np.concatenate(cuts) if cuts else np.zeros(0, "i8")
    found = found[found < len(octets)]
    found = found[octets[found] & 0xC0 != 0x80]  # never inside a character
    found = found[np.diff(found, prepend=-MIN_GAP) >= MIN_GAP]
    return np.append(found, len(octets))


def chunk_digests(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit digest of every chunk of a text."""
    data = text.encode("utf-8", "surrogatepass")
    ends = boundaries(np.frombuffer(data, "u1"))
    starts = np.append(0, ends[:-1])
    digest = xxhash.xxh3_64_intdigest
    return starts, ends, np.array([digest(data[s:e]) for s, e in zip(starts.tolist(), ends.tolist())], "u8")


def _all_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text in batch["text"]:
            yield pd.DataFrame({"hash": chunk_digests(text)[2].view("i8")})


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, from_byte, to_byte and later (whether an earlier place keeps it)
    of every chunk that occurs more than once."""
    texts = docs.filter("doc_id IS NOT NULL AND text != ''").select("doc_id", "text")
    counts = texts.select("text").mapInPandas(_all_digests, "hash long").groupBy("hash").count()
    repeated = stored(counts.filter("count > 1").select("hash"), "repeated_digests")
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps.build(repeated, SLOT_BITS))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                starts, ends, digests = chunk_digests(text)
                hit = bitmaps.contains(shared.value, digests)
                yield pd.DataFrame(
                    {"doc_id": doc_id, "from_byte": starts[hit], "to_byte": ends[hit], "hash": digests[hit].view("i8")}
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInPandas(places, f"doc_id {kind}, from_byte long, to_byte long, hash long")
    found = stored(found.join(repeated, "hash", "left_semi"), "repeated_chunks")
    first = found.groupBy("hash").agg(F.min(F.struct("doc_id", "from_byte")).alias("first"))
    return found.join(stored(first, "first_chunks"), "hash").select(
        "doc_id", "from_byte", "to_byte", (F.struct("doc_id", "from_byte") != F.col("first")).alias("later")
    )


def long_runs(starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Which of a document's repeated chunks, in order, stand in a run of
    neighbouring ones of at least ``least`` bytes."""
    run = np.cumsum(np.append(True, starts[1:] != ends[:-1])) - 1
    return np.bincount(run, ends - starts)[run] >= least


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Spans in order, those that touch as one."""
    apart = starts[1:] != ends[:-1]
    return starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist()


def repeated_passages(docs: DataFrame, min_run: int = 96) -> DataFrame:
    """For documents with repeated passages: doc_id, n_repeated (bytes in
    passages that occur elsewhere, too) and the byte spans starts, ends of what
    an earlier place keeps."""
    chunk = F.struct("from_byte", "to_byte", "later")
    by_doc = repeated_chunks(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(chunk)).alias("chunks"))

    @F.pandas_udf("n_repeated long, starts array<long>, ends array<long>")
    def passages(starts: pd.Series, ends: pd.Series, later: pd.Series) -> pd.DataFrame:
        rows = []
        for s, e, gone in zip(starts, ends, later):
            whole = long_runs(s, e, min_run)
            gone = gone.astype(bool) & whole
            rows.append((int((e - s)[whole].sum()), *(merged_spans(s[gone], e[gone]) if gone.any() else ([], []))))
        return pd.DataFrame(rows, columns=["n_repeated", "starts", "ends"])

    found = by_doc.select("doc_id", passages("chunks.from_byte", "chunks.to_byte", "chunks.later").alias("p"))
    return found.select("doc_id", "p.*").filter("n_repeated > 0")


def drop_repeated_passages(docs: DataFrame, min_run: int = 96) -> DataFrame:
    """The documents without the passages that stand at an earlier place, with their own columns."""
    spans = stored(repeated_passages(docs, min_run).select("doc_id", F.struct("starts", "ends").alias("_spans")), "passages")

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.DataFrame) -> pd.Series:
        kept = []
        for text, starts, ends in zip(texts, spans["starts"], spans["ends"]):
            if text is None or starts is None or not len(starts):
                kept.append(text)
                continue
            data = text.encode("utf-8", "surrogatepass")
            parts = zip([0, *ends], [*starts, len(data)])
            kept.append(b"".join(data[a:b] for a, b in parts).decode("utf-8", "surrogatepass"))
        return pd.Series(kept, dtype=object)

    joined = docs.join(spans, "doc_id", "left")
    return joined.select(*[without("text", "_spans").alias(c) if c == "text" else F.col(c) for c in docs.columns])
