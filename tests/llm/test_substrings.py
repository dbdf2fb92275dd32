import random
from collections import Counter

import numpy as np
from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import substrings


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[k] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))
    return result


def corpus():
    rng = random.Random(1)
    passage, page = words(rng, 90), words(rng, 400)
    texts = odd_texts() + ["ab" * 150, "Lean " * 60, "x" * 199, "x" * 200, page, page, page.replace("w1", "é"), passage]
    for _ in range(12):
        at = rng.randrange(200)
        texts.append(f"{words(rng, 40)} {passage[at : at + rng.choice([190, 198, 199, 200, 201, 260])]} {words(rng, 40)}")
        copy = page.split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts + [words(rng, 100) for _ in range(5)]


def test_equals_comparing_all_strings(spark):
    texts = corpus()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in rows(substrings.remove_repeated_bytes(with_clashes(frame(spark, texts))))}
    assert found == plain(texts, 200)


def test_crowded_groups_are_counted_not_sorted(spark, monkeypatch):
    """With every shared hash taken for crowded, no group is sorted and the result is the same."""
    def refuse(batches):
        assert all(batch.empty for batch in batches)
        return iter(())

    monkeypatch.setattr(substrings, "_sort_groups", refuse)
    texts = corpus()
    gone = {i: set() for i in range(len(texts))}
    for r in substrings.repeated_bytes(frame(spark, texts), crowd=1).collect():
        gone[r["doc_id"]].update(range(r["from_byte"], r["to_byte"]))
    assert {i: len(g) for i, g in gone.items()} == {i: removed for i, (_, removed, _, _) in plain(texts, 200).items()}


def test_blocks_cover_every_string_once(monkeypatch):
    monkeypatch.setattr(substrings, "BYTES_AT_ONCE", 300)
    everything = np.full(1 << 10, 255, "u1")
    for text in [t.encode() for t in corpus() if t and len(t) >= 200]:
        starts = [i for _, a, b in substrings.fragments(text, everything) for i in range(a, b - 199)]
        assert starts == list(range(len(text) - 199))
        found = {h for part in substrings.anchors(text) for h in part.view("i8").tolist()}
        assert {value for value, _, _ in substrings.fragments(text, everything)} == found


def test_blind_trie_sorts_and_joins_equal_suffixes():
    rng = random.Random(2)
    for _ in range(200):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(5, 40))) * rng.randrange(8, 80) + b"c" * 200
        suffixes = rng.sample(range(len(text) - 199), min(40, len(text) - 199))
        ordered = substrings.blind_trie(text, suffixes)
        keys = [{text[p : p + 200] for p in equal} for equal in ordered]
        assert all(len(k) == 1 for k in keys)
        flat = [k.pop() for k in keys]
        assert flat == sorted(set(flat)) and sum(map(len, ordered)) == len(suffixes)


def test_empty_table(spark):
    assert substrings.remove_repeated_bytes(frame(spark, ["a"]).limit(0)).count() == 0
