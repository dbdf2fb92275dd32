import random

import numpy as np
import pytest
import xxhash
from corpus_rows import frame, odd_texts, rows, with_clashes, words
from pyspark.sql import functions as F

from stellate.llm import simhash
from stellate.operators.components import components


def plain_fingerprint(text, width=4):
    tokens = [t for t in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
              .replace("\n", " ").replace("\x0b", " ").replace("\r", " ").replace("\x0c", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def corpus():
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(6):
        base = words(rng, 150).split()
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_fingerprints_and_components_equal_brute_force(spark):
    texts = corpus()
    prints = [plain_fingerprint(t) for t in texts]
    label = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows(simhash.near_duplicates(frame(spark, texts)))}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in range(len(texts))}
    assert len(set(label.values())) < len(texts) - 20


def test_shingle_hash_equals_the_built_in_one(spark):
    built_in = spark.range(1).select(F.xxhash64(F.lit("a b é d"))).first()[0]
    assert xxhash.xxh64_intdigest("a b é d".encode(), 42) == built_in % (1 << 64)


@pytest.mark.parametrize("crowd", [100_000, 30])
def test_links_connect_dense_runs_like_all_pairs(spark, crowd):
    rng = random.Random(5)
    prints = set()
    for _ in range(3):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(70)}
    prints = sorted(prints)
    df = spark.createDataFrame([(int(np.uint64(p).astype("i8")),) for p in prints], "fp long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in rows(simhash.near_fingerprints(df, 4, 6, crowd))]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    by_links = {frozenset(p) for p in links}
    assert smallest_reachable(prints, lambda a, b: frozenset((a, b)) in by_links) == smallest_reachable(
        prints, lambda a, b: (a ^ b).bit_count() <= 4
    )


def test_pigeonring_keeps_every_close_pair():
    rng = random.Random(7)
    masks = simhash.segment_masks(6)
    differing = [sum({1 << rng.randrange(64) for _ in range(k)}) for k in range(9) for _ in range(300)]
    assert simhash.within(np.array(differing, "u8"), masks, 4).tolist() == [d.bit_count() <= 4 for d in differing]


def test_one_of_each_component_stays(spark):
    docs = with_clashes(frame(spark, ["a b c d e", "a b c d e", "quite another text here", None, ""]))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in rows(kept)) == [0, 2, 3]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=4, segments=4)


def test_components_of_a_long_path(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in rows(components(edges))}
    assert found == {**{n: 0 for n in order}, 100: 100, 101: 100}
