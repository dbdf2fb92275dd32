"""All addresses and numbers here are made up for the tests."""

import random
import re

from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import personal_data


def plain(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_fixed_formats_equal_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", ".", "1", "25", "255", "256", "-", " ", "+", "(", ")", "é", "4111111111111111", "x@y.zz", "1.2.3.4", "\n"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert personal_data.fixed_formats(text) == plain(text), text
        found += len(plain(text))
    assert found > 5000


def test_long_runs_take_linear_time():
    for run in ("a" * 10**6, "1" * 10**6, "1." * 10**5, "+1 " * 10**5):
        personal_data.identifiers(run, personal_data.fixed_formats(run))


def test_contexts_find_unseen_identifiers(spark):
    rng = random.Random(2)
    texts = [f"{words(rng, 9)} please call +49 30 {rng.randrange(10**6, 10**7)} {words(rng, 5)}" for _ in range(8)]
    texts += ["so please call 030-1234567, thanks", "see part 030-7654321 there", *odd_texts()]
    found = {r["doc_id"]: r for r in rows(personal_data.find_personal_data(with_clashes(frame(spark, texts))))}
    assert len(found) == len(texts)
    assert [tuple(s.values()) for s in found[8]["spans"]] == [(15, 3, 26)] and found[8]["fixed"] == []
    assert found[9]["spans"] == []
    for i, text in enumerate(texts):
        assert [tuple(s.values()) for s in found[i]["fixed"]] == plain(text or "")


def test_found_identifiers_teach_further_contexts(spark):
    """Customer numbers stand among phone numbers, then alone in a second and a third context."""
    texts = [f"so please call +49 30 {1234500 + i}" for i in range(16)]
    texts += [f"so please call K-10000{i}" for i in range(4)]
    texts += [f"his customer number K-10000{i}" for i in range(5)]
    texts += [f"her account holder K-10000{i}" for i in range(1, 6)]
    texts += ["see spare part K-200000"]
    found = {r["doc_id"]: r["spans"] for r in rows(personal_data.find_personal_data(frame(spark, texts)))}
    assert [i for i in found if not found[i]] == [len(texts) - 1]


def test_empty_table(spark):
    assert personal_data.find_personal_data(frame(spark, ["a"]).limit(0)).count() == 0
