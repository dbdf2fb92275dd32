"""Finding benchmark items inside documents.

An item is found in a document that holds at least ``threshold`` of the item's
distinct word shingles, wherever they stand and however long the document is.

Search. Of an item with n shingles, at most (1 - threshold) * n may be missing
from such a document, so one of its floor((1 - threshold) * n) + 1 smallest
shingle hashes is always there. These hashes are the item's MinHash sketch, its
length set by the item's size. Documents are read once: those that hold no
sketch hash of any item are passed over, the others hand on the shingles they
share with items, and the joined counts give each pair's exact containment.

What tasks receive of the items are two bitmaps of a fixed size. A larger
benchmark fills them more, which lets more shingles through to the join, and
changes no result.

Words are runs of letters and digits, lower-cased; in scripts that write no
blanks between words every character counts as one. Results for odd input: an
item of fewer words than a shingle is searched as one shorter shingle, reported
where it stands, and no reason to drop a document, as a few words can stand
anywhere; an item without words is never found; a NULL or empty text holds
nothing; repeated items give one row per item_id, and repeated rows of a
document count as one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm import bitmaps
from stellate.sources.tables import stored

NOT_WORD = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WORDS_AT_ONCE = 1 << 16
SLOT_BITS = 26
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    bases = (BASE, pow(BASE, -1, 1 << 64))
    steps = np.ones((2, size + 1), "u8")
    steps[:, 1:] = np.array(bases, "u8")[:, None]
    return tuple(np.multiply.accumulate(steps, axis=1))


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return NOT_WORD.sub(" ", text.lower()).encode("utf-8", "surrogatepass").split()


def shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a text: its words joined by blanks, and where each shingle of
    ``width`` words starts and ends in them, with its 64-bit hash."""
    for at in range(0, len(words) - width + 1, WORDS_AT_ONCE):
        joined = b" ".join(words[at : at + WORDS_AT_ONCE + width - 1])
        octets = np.frombuffer(joined, "u1")
        powers, inverses = _powers(1 << max(16, len(octets).bit_length()))
        sums = np.concatenate((np.zeros(1, "u8"), np.cumsum((octets + np.uint64(1)) * powers[: len(octets)])))
        blanks = np.flatnonzero(octets == 32)
        starts, ends = np.append(0, blanks + 1), np.append(blanks, len(octets))
        starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
        hashed = (sums[ends] - sums[starts]) * inverses[starts]
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9), (32, 1)):
            hashed = (hashed ^ (hashed >> np.uint64(shift))) * np.uint64(factor)
        yield joined, starts, ends, hashed


def _item_shingles(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """The distinct shingles of every item, with their words (width), their number
    (n_shingles) and whether they are in the item's sketch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text_key, text in zip(batch["item_id"], batch["text_key"], batch["text"]):
                words = words_of(text)
                own_width = min(width, len(words))
                for joined, starts, ends, hashed in shingles(words, own_width) if words else ():
                    yield pd.DataFrame({
                        "item_id": item_id, "text_key": text_key, "width": own_width, "hash": hashed.view("i8"),
                        "shingle": [joined[s:e] for s, e in zip(starts.tolist(), ends.tolist())],
                    })

    kind = items.schema["item_id"].dataType.simpleString()
    texts = items.filter("text IS NOT NULL").select("item_id", F.md5("text").alias("text_key"), "text").distinct()
    rows = texts.mapInPandas(cut, f"item_id {kind}, text_key string, width int, hash long, shingle binary").distinct()
    item = [F.col("item_id"), F.col("text_key")]
    counted = rows.withColumn("n_shingles", F.count("*").over(Window.partitionBy(*item)))
    rank = F.row_number().over(Window.partitionBy(*item).orderBy("hash", "shingle"))
    return counted.withColumn("in_sketch", rank <= F.floor((1 - threshold) * F.col("n_shingles") + 1e-9) + 1)


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, item_id, n_shared, n_shingles, containment and width (words in a
    shingle) for every document and benchmark item (item_id, text) it contains."""
    known = stored(_item_shingles(items, width, threshold), "item_shingles")
    widths = [r["width"] for r in known.select("width").distinct().collect()]  # ``width`` rows at most
    context = docs.sparkSession.sparkContext
    sketch, every = (context.broadcast(bitmaps.build(known.filter(c), SLOT_BITS)) for c in ("in_sketch", "true"))

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own, sketched, words = set(), False, words_of(text)
                for joined, starts, ends, hashed in chain.from_iterable(shingles(words, w) for w in widths):
                    hits = np.flatnonzero(bitmaps.contains(every.value, hashed))
                    if len(hits):
                        sketched = sketched or bool(bitmaps.contains(sketch.value, hashed[hits]).any())
                        own.update(joined[s:e] for s, e in zip(starts[hits].tolist(), ends[hits].tolist()))
                if sketched:
                    ids += [doc_id] * len(own)
                    found += own
            yield pd.DataFrame({"doc_id": ids, "shingle": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.filter("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
    held = texts.mapInPandas(shared, f"doc_id {kind}, shingle binary").distinct()
    pairs = held.join(known, "shingle").groupBy("doc_id", "item_id", "text_key").agg(
        F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles"), F.first("width").alias("width"), F.max("in_sketch").alias("met")
    )
    contained = pairs.filter("met").withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    best = F.max(F.struct("containment", "n_shared", "n_shingles", "width")).alias("best")
    return contained.filter(F.col("containment") >= threshold - 1e-9).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_shared", "best.n_shingles", "best.containment", "best.width"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """The documents that contain no benchmark item of ``width`` words or more, with their own columns."""
    found = find_items(docs, items, threshold, width).filter(F.col("width") == width)
    leaks = stored(found.select("doc_id").distinct(), "contaminated")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
