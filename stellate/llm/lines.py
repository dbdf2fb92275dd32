"""Removing lines that repeat an earlier line of the corpus, exactly or but for an edit.

Equal lines of any length are merged first. The distinct ones of ``min_chars``
characters or more are joined by segments: a line is split into max_edits + 1
segments, so one within ``max_edits`` of it holds at least one segment unchanged,
shifted by no more than the edits before and after it allow. Segments are indexed
with the line's length; a line probes, for its own and every slightly smaller
length, only the substrings that can fit. Pairs that meet must have nearly the
same letter counts, as an edit changes two at most; the texts of the rest are
fetched and verified with a banded bit-parallel edit distance: one bit per
diagonal of the band, one bit vector per number of edits, all lines in one pass.

A template with very many variants crowds one segment. Comparing its lines in
pairs would cost the square of their number, so the part that may differ is
halved again and again instead, until it is a single character and every group
holds only lines that are one edit apart. This holds for one edit; with more,
crowded segments are compared in pairs too.

Only DataFrame functions are used. A line under ``min_chars`` characters repeats
only an equal one, as an edit can make it another word or number.

Results for odd input: blank lines are no repeats and stay; a NULL or empty text
has no line to remove; of repeated
rows with one doc_id, lines of the same number count as one; lines end at a line
feed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm import bitmaps
from stellate.sources.tables import stored

# Common letters whose counts tell unlike lines apart.
LETTERS = "etanoihr"


def _segment_key(line: Column, length: Column, number: int, segments: int, shift: int) -> Column:
    """Hash of the substring that would be segment ``number`` of a line of
    ``length`` characters, moved by ``shift``."""
    start = F.floor(length * number / segments)
    size = F.floor(length * (number + 1) / segments) - start
    part = F.substring(line, (start + 1 + shift).cast("int"), size.cast("int"))
    return F.xxhash64(F.lit(number), length, part)


def probe_keys(line: Column, shorter_by: int, max_edits: int) -> list[Column]:
    """Keys under which lines ``shorter_by`` characters shorter can meet this one;
    among those for equal length are the keys of its own segments, unmoved.

    With i segments before it and the rest behind it, an unchanged segment has
    moved by at most i edits from the left and, seen from the right end, by at
    most the edits left for what follows.
    """
    length = F.length(line) - shorter_by
    return [_segment_key(line, length, i, max_edits + 1, shift) for i, shift in shifts(shorter_by, max_edits)]


def shifts(shorter_by: int, max_edits: int) -> list[tuple[int, int]]:
    """(segment, shift) of the substrings that ``probe_keys`` looks up."""
    return [
        (i, shift)
        for i in range(max_edits + 1)
        for shift in range(max(-i, shorter_by - max_edits + i), min(i, shorter_by + max_edits - i) + 1)
    ]


def letter_counts(line: Column) -> Column:
    """How often each of LETTERS occurs, modulo 256, as the eight bytes of one integer."""
    counts = [(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))).cast("long") for c in LETTERS]
    return reduce(lambda x, y: x.bitwiseOR(y), [F.shiftleft(n.bitwiseAND(F.lit(255)), 8 * i) for i, n in enumerate(counts)])


def counts_apart(a: Column, b: Column) -> Column:
    """The sum of the differences between two lines' letter counts."""
    apart = []
    for i in range(len(LETTERS)):
        first, second = (F.shiftright(x, 8 * i).bitwiseAND(F.lit(255)) for x in (a, b))
        difference = F.abs(first - second)
        apart.append(F.least(difference, F.lit(256) - difference))
    return reduce(lambda x, y: x + y, apart)


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two strings are at most ``max_edits`` insertions, deletions or
    substitutions apart.

    Walks along ``b``. Bit d + max_edits of r<e> says that the prefixes ending
    at this character of ``b`` and d characters further in ``a`` are at most e
    edits apart.
    """
    band = range(-max_edits, max_edits + 1)
    inside = (1 << len(band)) - 1
    chars = F.struct(F.regexp_extract_all(a, F.lit("(?s)."), F.lit(0)).alias("a"),
                     F.regexp_extract_all(b, F.lit("(?s)."), F.lit(0)).alias("b"))

    def states(values: list[Column]) -> Column:
        return F.struct(*[v.cast("int").alias(f"r{e}") for e, v in enumerate(values)])

    def step(c: Column, state: Column, at: Column) -> Column:
        here = F.get(c["b"], at)
        match = reduce(
            lambda x, y: x.bitwiseOR(y),
            [F.when(F.get(c["a"], at + d) == here, 1 << (d + max_edits)).otherwise(0) for d in band],
        )
        after = [state["r0"].bitwiseAND(match)]
        for e in range(1, max_edits + 1):
            fewer = state[f"r{e - 1}"]
            reached = state[f"r{e}"].bitwiseAND(match).bitwiseOR(fewer)
            reached = reached.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(after[-1], 1))
            after.append(reached.bitwiseAND(F.lit(inside)))
        return states(after)

    first = states([F.lit(((1 << (e + 1)) - 1) << max_edits & inside) for e in range(max_edits + 1)])
    ahead = F.length(a) - F.length(b)
    # A one-element array binds the characters once for every step.
    reached = F.transform(
        F.array(chars),
        lambda c: F.aggregate(F.sequence(F.lit(0), F.length(b) - 1), first, lambda s, at: step(c, s, at)),
    )[0][f"r{max_edits}"]
    at_end = F.shiftrightunsigned(reached, 0).bitwiseAND(
        F.element_at(F.array(*[F.lit(1 << (d + max_edits)) for d in band]), ahead + max_edits + 1)
    )
    return F.when((F.abs(ahead) > max_edits), False).when(F.length(b) == 0, True).otherwise(at_end != 0)


def picked_lines(numbers: Column, pick: Callable[[Column, Column], Column]) -> Column:
    """``pick`` applied to the lines of the text and each of the ``numbers``. The
    array of one element binds the lines, so that the text is split once."""
    return F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(numbers, lambda n: pick(lines, n)))[0]


def _line_texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines (line) that stand at ``places`` (place)."""
    wanted = places.groupBy("place.doc_id").agg(F.collect_list("place.line_no").alias("wanted"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select(
        "doc_id", picked_lines(F.col("wanted"), lambda lines, n: F.struct(n.alias("line_no"), F.get(lines, n).alias("line"))).alias("found")
    )
    return stored(
        texts.select("doc_id", F.inline("found")).select(F.struct("doc_id", "line_no").alias("place"), "line"), "line_texts"
    )


def one_edit_from_earlier(lines: DataFrame) -> DataFrame:
    """Places (late) of distinct lines (place, line) that are one edit from an
    earlier one, found without comparing pairs.

    Each line takes part as it is (gap 0) and with one of its characters left out
    (gap 1), at a position between ``low`` and ``high``. Lines that agree outside
    this range share a key. Ranges of lines that share none are dropped, the rest
    are halved. Once a range is one position, all lines of a key are one edit apart.
    """
    size = F.length("line") - F.col("gap")
    ranges = lines.select("place", "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("gap"))
    ranges = ranges.select("*", F.lit(0).alias("low"), size.alias("high"))
    low, high, middle = F.col("low"), F.col("high"), F.expr("(low + high) div 2").cast("int")
    halves = F.when(low == high, F.array(F.struct("low", "high"))).otherwise(
        F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    )
    outside = [F.substring("line", F.lit(1), low), F.substring("line", high + F.col("gap") + 1, F.length("line"))]
    near = [lines.limit(0).select(F.col("place").alias("late"))]
    while not ranges.isEmpty():
        keyed = ranges.select("place", "line", "gap", F.inline(halves)).withColumn("key", F.xxhash64(size, "low", "high", *outside))
        shared = keyed.groupBy("key").agg(
            F.count("*").alias("members"), F.min(F.when(low == high, F.struct("place", "line"))).alias("first")
        )
        level = stored(keyed.join(shared.filter("members > 1"), "key").drop("key", "members"), "line_ranges")
        near.append(
            level.filter((low == high) & (F.col("place") > F.col("first.place")) & within_edits(F.col("line"), F.col("first.line"), 1))
            .select(F.col("place").alias("late"))
        )
        ranges = level.filter(low < high).drop("first")
    return reduce(DataFrame.union, near).distinct()


def _near_lines(firsts: DataFrame, docs: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Places (late) of distinct lines that are within ``max_edits`` of an earlier one."""
    # Most keys belong to one line alone. Counting them takes little, and only shared ones go on.
    keys = firsts.select("place", "letters", F.posexplode("keys").alias("nth", "key"))
    shared = stored(keys.groupBy("key").count().filter("count > 1").select("key"), "shared_segments")
    keys = stored(keys.join(shared, "key", "left_semi"), "segment_keys")
    same = shifts(0, max_edits)
    unmoved = [n for n, (_, shift) in enumerate(same) if shift == 0]
    index = keys.filter(F.col("nth").isin(unmoved)).select("key", F.col("place").alias("a"), F.col("letters").alias("a_letters"))
    probes = keys.select("key", "nth", F.col("place").alias("b"), F.col("letters").alias("b_letters"))
    near = []
    if max_edits == 1:
        crowded = stored(index.groupBy("key").count().filter(F.col("count") > crowd).select("key"), "crowded_segments")
        if not crowded.isEmpty():
            members = probes.join(crowded, "key", "left_semi").select(F.col("b").alias("place")).distinct()
            near.append(one_edit_from_earlier(_line_texts(members, docs)))
            index = index.join(crowded, "key", "left_anti")
    met = index.join(probes, (index["key"] == probes["key"]) & (F.col("a") != F.col("b"))
                     & ((F.col("nth") >= len(same)) | (F.col("a") < F.col("b")))
                     & (counts_apart(F.col("a_letters"), F.col("b_letters")) <= 2 * max_edits))
    pairs = stored(met.select(F.least("a", "b").alias("early"), F.greatest("a", "b").alias("late")).distinct(), "line_pairs")
    line = _line_texts(pairs.select(F.explode(F.array("early", "late")).alias("place")).distinct(), docs)
    both = pairs.join(line.toDF("early", "early_line"), "early").join(line.toDF("late", "late_line"), "late")
    near.append(both.filter(within_edits(F.col("early_line"), F.col("late_line"), max_edits)).select("late"))
    return reduce(DataFrame.union, near).distinct()


def repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 24, crowd: int = 1000) -> DataFrame:
    """doc_id and line_no (from 0) of every line that repeats an earlier line,
    in the order of doc_id and line number: exactly or, from ``min_chars``
    characters on, within ``max_edits`` edits. Segments that more than ``crowd`` distinct lines share are not compared in pairs."""
    line = F.col("line")
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.filter(line.rlike(r"[^\s\p{Z}]"))
    keys = [key for by in range(max_edits + 1) for key in probe_keys(line, by, max_edits)]
    keyed = lines.select(
        F.struct("doc_id", "line_no").alias("place"), F.unhex(F.md5("line")).alias("digest"),
        # Without keys, shorter lines take no part in the join by segments.
        F.when(F.length("line") >= min_chars, F.struct(
            F.array(*keys).alias("keys"), letter_counts(line).alias("letters"),
        )).alias("keys"),
    )
    firsts = stored(
        keyed.groupBy("digest").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
        .select("digest", "place", "copies", "keys.*"),
        "distinct_lines",
    )
    near = stored(_near_lines(firsts, docs, max_edits, crowd), "near_lines")
    marked = firsts.join(near, F.col("place") == F.col("late"), "left").select(
        "digest", F.col("place").alias("first"), "copies", F.col("late").isNotNull().alias("near")
    )
    classes = stored(marked.filter("near OR copies > 1"), "repeated_lines")
    return keyed.select("place", "digest").join(classes, "digest").filter("near OR place != first").select("place.*").distinct()


def repeats_by_document(docs: DataFrame, max_edits: int = 1, min_chars: int = 24) -> DataFrame:
    """doc_id and the sorted numbers of its repeated lines, for documents that have any."""
    found = repeated_lines(docs, max_edits, min_chars)
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 24) -> DataFrame:
    """The documents without repeated lines, with their own columns. A document
    of which no line is left goes."""
    repeats = stored(repeats_by_document(docs, max_edits, min_chars), "repeats_by_document")
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), F.col("_repeated"))
    left = F.array_join(picked_lines(F.col("_kept"), F.get), "\n")
    # Documents without a repeated line take no part in the join.
    concerned, others = bitmaps.split_by_membership(docs, repeats, "doc_id")
    joined = concerned.join(repeats.withColumnRenamed("repeated", "_repeated"), "doc_id", "left").withColumn("_kept", kept)
    cleaned = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(left)
    return joined.filter(F.col("_repeated").isNull() | (F.size("_kept") > 0)).select(
        *[cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    ).union(others)
