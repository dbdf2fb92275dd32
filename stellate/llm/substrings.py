"""Byte strings that occur more than once, found by sorting suffixes.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else in the corpus is repeated. To find them, suffixes are sorted by their first
``LENGTH`` bytes, and equal neighbours are repeats.

Spreading the sort. Each string of LENGTH bytes is assigned the smallest hash of
the GRAM-byte strings inside it. Equal strings have the same one, so they meet
in one group, and a text falls into few fragments of neighbouring strings with
the same smallest hash. A hash that occurs once in the corpus can't belong to a
repeat and is left out; what is left are the surroundings of repeats. Equal
fragments are merged before they are sent on. A hash that occurs very often, as in
a phrase of very many texts, would make a group too large for one task. Its
fragments are cut into all their strings of LENGTH bytes, which Spark counts by digest.

Sorting a group is deep-shallow: multikey quicksort on eight bytes at a time
down to SHALLOW bytes, then a blind trie for every set of suffixes that is still
tied, which looks only at the bytes where its members part.

Results for odd input: NULL counts as the empty text; texts shorter than LENGTH
bytes have no repeats; a text that repeats itself counts, overlaps included.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm import bitmaps
from stellate.sources.tables import stored

LENGTH = 200
GRAM = 64
SHALLOW = 16
GRAM_WORDS = np.random.default_rng(8).integers(0, 1 << 64, 256, dtype="u8")
BYTES_AT_ONCE = 1 << 20
SUFFIXES_AT_ONCE = 1 << 18
SLOT_BITS = 27
# Each occurrence of a hash brings at most LENGTH - GRAM + 1 suffixes into its group.
CROWD = 2000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _spread(hashes: np.ndarray) -> np.ndarray:
    """The smallest hashes, which crowd near zero, as evenly spread 64-bit keys."""
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def _blocks(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text: offset, hash of the GRAM bytes from each position on,
    and the smallest hash within the LENGTH bytes from each position on."""
    octets = np.frombuffer(data, "u1")
    for at in range(0, len(octets) - LENGTH + 1, BYTES_AT_ONCE):
        hashed = GRAM_WORDS[octets[at : at + BYTES_AT_ONCE + LENGTH - 1]]
        step = 1
        while step < GRAM:  # doubles the bytes each hash has seen
            hashed[step:] += hashed[:-step] << np.uint64(step)
            step *= 2
        hashed = hashed[GRAM - 1 :]
        yield at, hashed, _sliding(hashed, LENGTH - GRAM + 1, np.minimum)


def anchors(data: bytes) -> Iterator[np.ndarray]:
    """The hashes that are the smallest of some LENGTH bytes, once per position."""
    around = LENGTH - GRAM
    for _, hashed, smallest in _blocks(data):
        padded = np.concatenate([np.zeros(around, "u8"), smallest, np.zeros(around, "u8")])
        yield _spread(hashed[hashed == _sliding(padded, around + 1, np.maximum)])


def fragments(data: bytes, wanted: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(key of the smallest hash, start, end) of the fragments whose hash is in the bitmap ``wanted``."""
    for at, _, smallest in _blocks(data):
        starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        ends = np.append(starts[1:], len(smallest)) + LENGTH - 1
        keys = _spread(smallest[starts])
        hit = bitmaps.contains(wanted, keys)
        yield from zip(keys[hit].view("i8").tolist(), (starts[hit] + at).tolist(), (ends[hit] + at).tolist())


def blind_trie(text: bytes, suffixes: list[int]) -> list[list[int]]:
    """The suffixes in order of their first LENGTH bytes, equal ones together.

    An inner node is [depth, children by the byte at that depth]; a leaf is the
    list of equal suffixes. A new suffix first follows the bytes at the nodes'
    depths without looking at those between, then is compared once with the
    leaf it reaches to see where it parts.
    """
    root: list | tuple = (suffixes[:1],)
    for suffix in suffixes[1:]:
        node = root
        while len(node) == 2:
            node = node[1].get(text[suffix + node[0]]) or next(iter(node[1].values()))
        leaf = node[0]
        own, other = text[suffix : suffix + LENGTH], text[leaf[0] : leaf[0] + LENGTH]
        if own == other:
            leaf.append(suffix)
            continue
        low, high = 0, LENGTH - 1
        while low < high:  # the first byte at which they differ
            middle = (low + high) // 2
            low, high = (middle + 1, high) if own[low : middle + 1] == other[low : middle + 1] else (low, middle)
        parent, node = None, root
        while len(node) == 2 and node[0] < low:
            parent, node = node, node[1][own[node[0]]]
        if len(node) == 2 and node[0] == low:
            node[1][own[low]] = ([suffix],)
            continue
        fork = (low, {other[low]: node, own[low]: ([suffix],)})
        if parent is None:
            root = fork
        else:
            parent[1][own[parent[0]]] = fork
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if len(node) == 1:
            ordered.append(node[0])
        else:
            waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
    return ordered


def repeated_suffixes(text: bytes, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes share their first LENGTH bytes with another of their group."""
    octets = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, "u1"), 8)
    repeated = np.zeros(len(suffixes), bool)
    left = np.arange(len(suffixes))
    for depth in range(0, SHALLOW, 8):
        word = np.ascontiguousarray(octets[suffixes[left] + depth]).view(">u8")[:, 0].astype("u8")
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))
        tied = ~(new & np.append(new[1:], True))
        left, group = left[tied], np.cumsum(new)[tied]
        if not len(left):
            return repeated
    bounds = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist()
    places, back = suffixes[left].tolist(), dict(zip(suffixes[left].tolist(), left.tolist()))
    for a, b in zip(bounds, bounds[1:]):
        for equal in blind_trie(text, places[a:b]):
            if len(equal) > 1:
                repeated[[back[p] for p in equal]] = True
    return repeated


def _sort_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From fragments ordered by hash: the spans of repeats in each distinct one."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch])
        if waiting["fragment"].map(len).sum() >= SUFFIXES_AT_ONCE:
            open_group = waiting["hash"] == waiting["hash"].iloc[-1]  # it may go on in the next batch
            yield _repeats(waiting[~open_group])
            waiting = waiting[open_group]
    if waiting is not None:
        yield _repeats(waiting)


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.groupby(["hash", "digest"], sort=False, as_index=False).agg({"fragment": "first", "copies": "sum"})
    texts = rows["fragment"].tolist()
    counts = np.array([len(t) - LENGTH + 1 for t in texts], "i8")
    # Strings of a fragment that occurs twice are repeats already; they are sorted for the others' sake.
    repeated = np.repeat(rows["copies"].to_numpy() > 1, counts)
    alone = ~(rows["hash"].duplicated(keep=False).to_numpy()) & (rows["copies"].to_numpy() > 1)
    begins = np.cumsum([0] + [len(t) for t in texts])[:-1]
    firsts = np.cumsum(counts) - counts
    suffixes = np.repeat(begins - firsts, counts) + np.arange(counts.sum())
    sort = ~np.repeat(alone, counts)
    if sort.any():
        group = np.repeat(pd.factorize(rows["hash"])[0], counts)
        repeated[sort] |= repeated_suffixes(b"".join(texts), suffixes[sort], group[sort])
    out = []
    for digest, first, count in zip(rows["digest"], firsts.tolist(), counts.tolist()):
        edges = np.flatnonzero(np.diff(repeated[first : first + count], prepend=False, append=False))
        if len(edges):
            out.append((digest, edges[::2].tolist(), (edges[1::2] + LENGTH - 1).tolist()))
    return pd.DataFrame(out, columns=["digest", "starts", "ends"])


def _count_strings(found: DataFrame) -> DataFrame:
    """Like _sort_groups, but without bringing a group together: equal strings meet by their digest."""
    merged = found.groupBy("digest").agg(F.first("fragment").alias("fragment"), F.sum("copies").alias("copies"))
    begins = F.sequence(F.lit(0), F.octet_length("fragment") - LENGTH)
    strings = merged.select("digest", "fragment", "copies", F.explode(begins).alias("at")).select(
        "digest", "copies", "at", F.unhex(F.md5(F.substring("fragment", F.col("at") + 1, F.lit(LENGTH)))).alias("string")
    )
    repeated = stored(strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string"), "counted_strings")
    places = strings.join(repeated, "string", "left_semi").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.col("at").cast("long"))).alias("at")
    )
    at = F.col("at")
    starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
    lasts = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1))
    return places.select("digest", starts.alias("starts"), F.transform(lasts, lambda x: x + LENGTH).alias("ends"))


def repeated_bytes(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id and the byte spans (from_byte, to_byte) covered by repeated
    strings; spans of one document may overlap. Groups around a hash that occurs
    more than ``crowd`` times are not sorted in one task."""
    texts = docs.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                for found in anchors(text.encode("utf-8", "surrogatepass")):
                    yield pd.DataFrame({"hash": found.view("i8")})

    counts = texts.select("text").mapInPandas(smallest, "hash long").groupBy("hash").count()
    shared = stored(counts.filter("count > 1"), "shared_anchors")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmaps.build(shared.select("hash"), SLOT_BITS))

    def cut(batch: pd.DataFrame) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = text.encode("utf-8", "surrogatepass")
            for key, start, end in fragments(data, wanted.value):
                part = data[start:end]
                yield doc_id, key, start, part, hashlib.blake2b(part, digest_size=16).digest()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Equal fragments of a batch as one row."""
        for batch in batches:
            found, copies = {}, Counter()
            for _, key, _, part, digest in cut(batch):
                found[digest] = (key, digest, part)
                copies[digest] += 1
            rows = [(*row, copies[row[1]]) for row in found.values()]
            yield pd.DataFrame(rows, columns=["hash", "digest", "fragment", "copies"])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(digest, doc_id, at) for doc_id, _, at, _, digest in cut(batch)]
            yield pd.DataFrame(rows, columns=["digest", "doc_id", "at"])

    distinct = texts.mapInPandas(merged, "hash long, digest binary, fragment binary, copies long")
    crowded = stored(shared.filter(F.col("count") > crowd).select("hash"), "crowded_anchors")
    counted = None
    if not crowded.isEmpty():
        distinct = stored(distinct, "fragments")
        counted = _count_strings(stored(distinct.join(crowded, "hash", "left_semi"), "crowded_fragments"))
        distinct = distinct.join(crowded, "hash", "left_anti")
    ordered = distinct.repartition("hash").sortWithinPartitions("hash")
    repeats = ordered.mapInPandas(_sort_groups, "digest binary, starts array<long>, ends array<long>")
    repeats = stored(repeats if counted is None else repeats.union(counted), "repeated_strings")
    places = texts.mapInPandas(placed, f"digest binary, doc_id {kind}, at long")
    spans = places.join(repeats, "digest").select("doc_id", "at", F.inline(F.arrays_zip("starts", "ends")))
    return spans.select("doc_id", (F.col("at") + F.col("starts")).alias("from_byte"), (F.col("at") + F.col("ends")).alias("to_byte"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes) of every document."""
    spans = repeated_bytes(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("from_byte", "to_byte"))).alias("spans"))
    spans = stored(spans.select("doc_id", F.col("spans.from_byte").alias("starts"), F.col("spans.to_byte").alias("ends")), "repeated_spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            data = (text if isinstance(text, str) else "").encode("utf-8", "surrogatepass")
            if start is None:
                rows.append((len(data), 0, 0, data))
                continue
            reach = np.maximum.accumulate(end)
            apart = start[1:] > reach[:-1]
            start, end = start[np.append(True, apart)].tolist(), reach[np.append(apart, True)].tolist()
            kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
            rows.append((len(data), len(data) - len(kept), len(start), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", without("text", "starts", "ends").alias("r")).select("doc_id", "r.*")
