import hashlib
import random
import zlib

import pytest
from corpus_rows import frame, rows, with_clashes, words
from pyspark.sql import functions as F

from stellate.llm import manifest, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def tree(digests):
    """The root of a list of digests and, for each, the siblings on its way: (before, after) by level."""
    ways, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            parents.append((h(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], ways


def expected(table):
    """doc_id, leaf, subroot, root and way of every row, worked out one by one."""
    sources = sorted({r["source"] for r in table}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in table if r["source"] == s), key=lambda r: (r["doc_id"], leaf_of(r))) for s in sources]
    trees = [tree([leaf_of(r) for r in part]) for part in parts]
    root, upper = tree([t[0] for t in trees])
    return [
        (r["doc_id"], leaf_of(r), subroot, root, way + above)
        for part, (subroot, ways), above in zip(parts, trees, upper) for r, way in zip(part, ways)
    ]


def fold(leaf, way):
    for before, after in way:
        leaf = h(before, leaf, after)
    return leaf


def corpus(spark, sources):
    rng = random.Random(2)
    texts = [rng.choice([None, "", "É \x00 ß", "Some Words", words(rng, 30)]) for _ in sources]
    return frame(spark, texts, langs=[rng.choice(["en", None]) for _ in sources], sources=sources)


@pytest.mark.parametrize("sources", [
    ["big"] * 600 + [None] * 17 + [""] * 16 + ["é", "Z", "a"],
    [f"s{i % 40}" for i in range(300)], ["one"], ["one"] * 2, ["a", "b"],
])
def test_proofs_equal_a_plain_tree(spark, sources):
    docs = corpus(spark, sources)
    docs = docs.union(docs.limit(1))  # a repeated row is a leaf of its own
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [(s["before"], s["after"]) for s in r["proof"]])
             for r in manifest.proofs(with_clashes(docs), FIELDS).collect()]
    assert sorted(found) == sorted(expected(rows(docs)))


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.proofs(corpus(spark, ["a"]).limit(0), FIELDS).count() == 0


def test_tampered_documents_are_told_apart(spark, tmp_path):
    docs = corpus(spark, [f"s{i % 3}" for i in range(200)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plain = {r["doc_id"]: r for r in rows(docs)}
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = []
    for doc_id, leaf, subroot, root, way in expected(list(plain.values())):
        row = dict(plain[doc_id])
        if zlib.crc32(str(doc_id).encode()) % 5 == 0 and row["text"] is not None:
            row["text"] = row["text"].translate(lower)
        end = fold(leaf_of(row), way)
        want.append((doc_id, leaf, subroot, root, h(*[a + b for a, b in way]), end, end == root))
    found = sorted(tuple(r) for r in queries.manifest_proofs(spark, str(tmp_path)).collect())
    assert found == sorted(want) and {r[-1] for r in found} == {True, False}


def test_digest_tells_null_from_empty_and_fields_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c"), ("-", "c")], "x string, y string")
    digests = df.select(manifest.record_digest([F.col("x"), F.col("y")]).alias("d")).distinct()
    assert digests.count() == 5
