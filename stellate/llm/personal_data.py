"""Personal data: fixed formats, and more found by bootstrapping from their contexts.

E-mail and IP addresses, card and phone numbers are recognised by format. They
are the seeds of a bootstrapping: the words before a seed form a lexical
pattern, and every other token that looks like an identifier is an instance of
the patterns it stands in. Spark scores this graph in turns: a pattern is as
good as the mean score of its distinct instances, an unseen instance as good as
its best pattern. Instances of patterns that end above ``min_score`` are
personal data of the seeds' kind, whatever their format. They are seeds in turn
for all patterns they stand in, until no pattern is new.

Results for odd input: a NULL or empty text has no spans; positions count code
points, the end exclusive; a kind's spans never overlap among the fixed formats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.sources.tables import stored


KINDS = ["email", "ip", "card", "phone"]
# Possessive runs keep the search linear: where a run fails, so does its every part.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IDENTIFIER = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
EDGES = ".,;:!?()[]{}<>\"'"
CONTEXT_CHARS = 80
CONTEXT_WORDS = 2
LEAST_IDENTIFIER = 6

SPAN = "struct<start: int, kind: int, end: int>"
SEEN = "struct<pattern: string, instance: string, kind: int, start: int, end: int>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans in one of the fixed formats, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if m[1] and all(map(_small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _pattern(text: str, start: int) -> str:
    """The words before a position, without punctuation; blank at the start of a text."""
    words = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-CONTEXT_WORDS:]
    return " ".join(w.strip(EDGES) for w in words)


def identifiers(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[str, str, int, int, int]]:
    """(pattern, instance, kind, start, end) of all seeds and, with kind -1, of
    the other tokens that look like an identifier."""
    seen = [(_pattern(text, s), text[s:e], kind, s, e) for s, kind, e in fixed]
    next_fixed = 0
    for m in IDENTIFIER.finditer(text):
        while next_fixed < len(fixed) and fixed[next_fixed][2] <= m.start():
            next_fixed += 1
        if next_fixed < len(fixed) and fixed[next_fixed][0] < m.end():
            continue
        token = m[0].strip(EDGES)
        if len(token) >= LEAST_IDENTIFIER:
            start = m.start() + m[0].index(token)
            seen.append((_pattern(text, start), token, -1, start, start + len(token)))
    return seen


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fixed, seen = [], []
        for text in batch["text"]:
            there = isinstance(text, str) and re.search("[0-9@]", text) is not None
            fixed.append(fixed_formats(text) if there else [])
            seen.append(identifiers(text, fixed[-1]) if there else [])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "fixed": fixed, "seen": seen})


def _passing_patterns(edges: DataFrame, known: DataFrame, min_score: float, min_seeds: int, turns: int) -> DataFrame:
    """(pattern, kind) of the patterns whose score passes, with the ``known`` (instance, kind) as seeds."""
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    seeds = edges.join(known, "instance").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    scored = seeds.filter(F.col("seeds") >= min_seeds).join(sizes, "pattern")
    scored = stored(scored.withColumn("score", F.col("seeds") / F.col("instances")), "pattern_scores")
    unseen = stored(edges.join(known, "instance", "left_anti"), "unseen_instances")
    for _ in range(turns):
        best = unseen.join(scored, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("own"))
        lent = unseen.join(best, "instance").groupBy("pattern", "kind").agg(F.sum("own").alias("lent"))
        score = (F.col("seeds") + F.coalesce("lent", F.lit(0.0))) / F.col("instances")
        scored = stored(
            scored.join(lent, ["pattern", "kind"], "left").select("pattern", "kind", "seeds", "instances", score.alias("score")),
            "pattern_scores",
        )
    return scored.filter(F.col("score") >= min_score).select("pattern", "kind")


def trusted_patterns(seen: DataFrame, min_score: float, min_seeds: int, turns: int) -> DataFrame:
    """(pattern, kind) of the patterns that introduce personal data.

    ``seen`` has one row per occurrence. A pattern needs ``min_seeds`` distinct
    seeds of a kind; its other instances count with their own score. Instances of
    trusted patterns are seeds of the next search, which ends when it adds none."""
    named = stored(seen.filter("pattern != ''").select("pattern", "instance", "kind").distinct(), "pattern_instances")
    edges = stored(named.select("pattern", "instance").distinct(), "pattern_instances")
    known = stored(named.filter("kind >= 0").select("instance", "kind").distinct(), "known_instances")
    trusted = stored(_passing_patterns(edges, known, min_score, min_seeds, turns), "trusted_patterns")
    new = trusted
    while not new.isEmpty():
        known = stored(known.union(edges.join(new, "pattern").select("instance", "kind")).distinct(), "known_instances")
        passing = _passing_patterns(edges, known, min_score, min_seeds, turns)
        new = stored(passing.join(trusted, ["pattern", "kind"], "left_anti"), "new_patterns")
        trusted = stored(trusted.union(new), "trusted_patterns")
    return trusted


def find_personal_data(
    docs: DataFrame, min_score: float = 0.8, min_seeds: int = 3, turns: int = 3
) -> DataFrame:
    """doc_id, fixed (spans in a fixed format) and spans (these and the ones
    found by context) of every document, each span as (start, kind, end)."""
    scanned = stored(
        docs.select("doc_id", "text").mapInPandas(
            _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fixed array<{SPAN}>, seen array<{SEEN}>"
        ),
        "scanned_identifiers",
    )
    seen = scanned.select("doc_id", F.inline("seen"))
    trusted = trusted_patterns(seen, min_score, min_seeds, turns)
    unseen = seen.filter("kind < 0").drop("kind").join(trusted, "pattern")
    added = unseen.groupBy("doc_id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    spans = F.array_sort(F.concat("fixed", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return scanned.join(added, "doc_id", "left").select("doc_id", "fixed", spans.alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
