import random
import re
from itertools import permutations

import pytest
from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import filter_audit, queries


def failures(table):
    """The filters that each row fails, worked out one by one."""
    found = []
    for r in table:
        text = r["text"] or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(split) < 200, "B": 100 * len(set(split)) < 50 * len(split),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((o["text"] or "") == text and o["doc_id"] < r["doc_id"] for o in table),
        }
        found.append({f for f, failed in tests.items() if failed})
    return found


def expected(table, labels):
    fails = failures(table)
    result = []
    for part in {r["source"] or "" for r in table}:
        docs = [(r["doc_id"], f) for r, f in zip(table, fails) if (r["source"] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_by[name] += len(gone)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))
                failing = sum(name in f for _, f in docs)
                steps.append((name, (part, "".join(order), step, len(left), len(gone), failing - len(gone),
                                     sum(f == {name} for _, f in docs), good, toxic)))
        result += [(*row, removed_by[name]) for name, row in steps]
    return sorted(result)


def test_every_order_equals_applying_the_filters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 16)  # several ranges in one part
    rng = random.Random(8)
    pool = odd_texts() + [words(rng, n, v) for n in (150, 250) for v in (40, 4000) for _ in range(6)] + ["A% bC " * 90, "ÀÉ x"]
    texts = [rng.choice(pool) for _ in range(120)]
    docs = with_clashes(frame(spark, texts, sources=[rng.choice(["a", "a", "b", "", None]) for _ in texts]))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 130, 2)}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = sorted(tuple(r) for r in queries.filter_interactions(spark, str(tmp_path)).collect())
    assert found == expected(rows(docs), labels)


def test_an_empty_table_has_no_parts(spark):
    flagged = filter_audit.text_failures(frame(spark, ["a"]).limit(0))
    assert filter_audit.interactions(flagged, "ABCDE", {}).count() == 0


@pytest.mark.parametrize("density", [0.01, 0.5, 0.99])
def test_merge_counts_every_combination(density):
    rng = random.Random(1)
    sets = [{i for i in range(700) if rng.random() < d} for d in (density, 0.5, 0.02, 0)]
    sizes = filter_audit.exact_sizes([sorted(s) for s in sets])
    assert sizes[0] == 0 and sum(sizes) == len(set().union(*sets))
    for bits in range(1, 16):
        assert sizes[bits] == sum(all((i in s) == bool(bits >> k & 1) for k, s in enumerate(sets)) for i in range(700))
