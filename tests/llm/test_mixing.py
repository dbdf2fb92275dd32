import random
import re
from collections import defaultdict

import pytest
from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import mixing

WEIGHTS = [5.0, 2.0, 1.0]


def targets(sizes, weights, most=3):
    """Share out by weight; whoever is above its limit gets the limit, the rest is shared anew."""
    total, result, left = sum(sizes.values()), {}, dict(weights)
    while left:
        share = (total - sum(result.values())) / sum(left.values())
        over = [s for s in left if left[s] * share > most * sizes[s]]
        if not over:
            return result | {s: w * share for s, w in left.items()}
        for s in over:
            result[s] = most * sizes[s]
            del left[s]
    return result


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    texts = odd_texts() + [words(rng, rng.choice([3, 30, 400])) for _ in range(600)]
    names = ["b", "a", "é", None, "B", "tiny"]
    sources = [names[5] if i == 40 else names[min(4, int(rng.expovariate(0.9)))] for i in range(len(texts))]
    found = rows(mixing.mix_sizes(frame(spark, texts, sources=sources), WEIGHTS))
    sizes = defaultdict(int)
    for t, s in zip(texts, sources):
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = targets(sizes, {s: WEIGHTS[i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(found) == len(texts)
    for s in order:
        if s != "tiny":
            assert taken[s] == pytest.approx(expected[s], rel=0.05)


def test_mix_repeats_documents_as_counted(spark):
    rng = random.Random(5)
    docs = with_clashes(frame(spark, [words(rng, 20) for _ in range(50)] + [None], sources=["a", "b", None] * 17))
    counted = {r["doc_id"]: r["copies"] for r in rows(mixing.mix_sizes(docs, WEIGHTS))}
    mixed = mixing.mix(docs, WEIGHTS)
    assert mixed.columns == [*docs.columns, "mix_copy"]
    emitted = defaultdict(list)
    for r in rows(mixed):
        emitted[r["doc_id"]].append(r["mix_copy"])
    assert {d: list(range(1, n + 1)) for d, n in counted.items() if n} == {d: sorted(c) for d, c in emitted.items()}


def test_empty_and_wordless_tables(spark):
    docs = frame(spark, [None, "", " "])
    assert mixing.mix(docs.limit(0), WEIGHTS).count() == 0
    assert {r["taken"] for r in rows(mixing.mix_sizes(docs, WEIGHTS))} == {0}
