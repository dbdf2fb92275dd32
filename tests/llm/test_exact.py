import hashlib
import random
import re
from collections import defaultdict

from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import exact


def expected(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(plain):
        groups[t].append(i)
    return {
        i: (groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain)
    }


def found(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows(df)}


def test_equals_grouping_by_text(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_CHARS", 50)  # many blocks, so several rounds of pairs
    monkeypatch.setattr(exact, "EDGE_CHARS", 5)
    rng = random.Random(1)
    long = words(rng, 300)
    texts = odd_texts() + [long, long.replace(" ", "\n"), long[:700] + "#" + long[701:], words(rng, 20), long + " ", long]
    texts += [words(rng, 5, 2) for _ in range(60)]
    assert found(exact.exact_duplicates(frame(spark, texts))) == expected(texts)


def test_extra_columns_and_empty_table(spark):
    docs = frame(spark, ["a b", "a  b", None])
    assert found(exact.exact_duplicates(with_clashes(docs))) == expected(["a b", "a  b", None])
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_names_are_equal_for_equal_content_only(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate("abcab")], "i int, c string")
    names = {r["i"]: r["n"] for r in rows(exact.named(df, ["c"], "n"))}
    assert names == {0: 1, 1: 2, 2: 3, 3: 1, 4: 2}


def test_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_CHARS", 50)
    texts = ["short", "short", "long " * 40, "long " * 40]
    docs = frame(spark, texts)
    repeated = docs.union(docs.filter("doc_id IN (0, 2)"))
    assert found(exact.exact_duplicates(repeated)) == expected(texts)
