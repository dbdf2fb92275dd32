import math
import random
import re

from corpus_rows import frame, odd_texts, rows, with_clashes, words
from pyspark.sql import functions as F

from stellate.llm import quality


def plain_counts(text):
    text = text or ""
    split = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(split[i : i + 8]) for i in range(len(split) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines))


def test_counts_equal_a_plain_count():
    rng = random.Random(6)
    texts = odd_texts()[:-1] + [" a b c\x1cd", "a\n a\na\n\n\x0b\na", "x " * 8, "x " * 9]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "%"]) for _ in range(rng.randrange(200))) for _ in range(150)]
    texts += [words(rng, 40) + " " + w + " " + words(rng, 9) + "\n" + w for w in (words(rng, n) for n in range(5, 20))]
    assert [quality.text_counts(t) for t in texts] == [plain_counts(t) for t in texts]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 300), (3, 300), (40, 1000), (7, 7)]
    df = spark.createDataFrame(cases, "k long, n long")
    for rate in (0.02, 0.5):
        found = df.select(quality.binomial_tail(F.col("k"), F.col("n"), rate)).collect()
        for (k, n), (p,) in zip(cases, found):
            assert math.isclose(p, sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def corpus(rng, count):
    """Made-up documents: bad ones hold symbols, and so do a few good ones of source 'noisy'."""
    texts, sources, labels = [], [], []
    for i in range(count):
        source, good = rng.choice(["plain", "noisy", None]), rng.random() < 0.8
        symbols = not good or source == "noisy" and rng.random() < 0.1
        texts.append(words(rng, 40) + (" " + "#|%<>" * rng.randrange(2, 9) if symbols else ""))
        sources.append(source)
        labels.append((i, int(good)))
    return texts, sources, labels


def test_cutoffs_hold_in_every_stratum(spark):
    texts, sources, labels = corpus(random.Random(3), 4000)
    docs = with_clashes(frame(spark, texts, sources=sources))
    known = spark.createDataFrame(labels[:3000], "doc_id long, quality int")
    lost, caught = {}, {}
    for r in rows(quality.judge(docs, known)):
        good, source = labels[r["doc_id"]][1], sources[r["doc_id"]]
        (lost if good else caught).setdefault(source, []).append(not r["kept"])
    # Symbols tell bad documents where good ones have none; in 'noisy' only very many do.
    for source in ("plain", None):
        assert sum(lost[source]) <= 0.02 * len(lost[source]) and all(caught[source])
    assert sum(lost["noisy"]) <= 0.02 * len(lost["noisy"])


def test_without_proof_only_the_basic_rules_apply(spark):
    texts = odd_texts() + ["one two three four five six seven eight nine ten " * 3, words(random.Random(1), 50) + "#" * 99]
    docs = frame(spark, texts)
    few = spark.createDataFrame([(0, None), (1, 1), (1, 0), (99, 1)], "doc_id long, quality int")
    for labels in (few, few.limit(0)):
        found = {r["doc_id"]: r for r in rows(quality.judge(docs, labels))}
        assert [i for i, r in found.items() if r["kept"]] == [len(texts) - 1]
        assert all(r["kept"] != r["base_failed"] for r in found.values())
    assert quality.judge(docs.limit(0), few).count() == 0
