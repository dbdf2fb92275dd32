import random

import numpy as np
from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import chunks


def test_boundaries_resist_insertions():
    rng = random.Random(1)
    text = words(rng, 2000).encode()
    plain, shifted = (chunks.boundaries(np.frombuffer(t, "u1")) for t in (text, b"inserted " + text))
    assert len(plain) > 100
    assert len(set((shifted - 9).tolist()) & set(plain.tolist())) >= len(plain) - 2


def test_boundaries_do_not_depend_on_blocks(monkeypatch):
    octets = np.frombuffer(words(random.Random(2), 2000).encode(), "u1")
    whole = chunks.boundaries(octets).tolist()
    monkeypatch.setattr(chunks, "BYTES_AT_ONCE", 777)
    assert chunks.boundaries(octets).tolist() == whole


def test_repeated_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    passage = words(rng, 80)
    clean = [words(rng, 150, 10**6) for _ in range(20)]
    texts = clean + [f"{words(rng, 60, 10**6)} {passage} {words(rng, 60, 10**6)}" for _ in range(6)] + odd_texts()
    docs = with_clashes(frame(spark, texts))
    found = {r["doc_id"]: r["n_repeated"] for r in rows(chunks.repeated_passages(docs))}
    assert all(i not in found for i in range(20))
    assert all(len(passage) - 150 <= found[i] <= len(passage) for i in range(20, 26))
    kept = chunks.drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in rows(kept)}
    assert all(left[i] == texts[i] for i in range(21))
    assert all(len(left[i]) == len(texts[i]) - found[i] for i in range(21, 26))
    assert chunks.drop_repeated_passages(docs.limit(0)).count() == 0


def test_copies_lose_all_but_the_first(spark):
    text = "ßü " + words(random.Random(4), 100)
    found = {r["doc_id"]: r["text"] for r in rows(chunks.drop_repeated_passages(frame(spark, [text, text, text])))}
    assert found == {0: text, 1: "", 2: ""}
