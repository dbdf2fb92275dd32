"""The corpus queries over tables with odd rows, against plain evaluations."""

import hashlib
import re
from collections import Counter

from corpus_rows import rows
from support import scale_dir
from test_personal_data import plain

from stellate.llm import queries
from stellate.sources.tables import load

KINDS = ["email", "ip", "card", "phone"]


def texts_of(spark):
    return {r["doc_id"]: r["text"] or "" for r in load(spark, scale_dir("odd"), "documents").select("doc_id", "text").collect()}


def test_personal_data(spark):
    found = {r["doc_id"]: r for r in rows(queries.personal_data_spans(spark, scale_dir("odd")))}
    texts, counted = texts_of(spark), Counter()
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = plain(text), found[doc_id]
        kinds = Counter(KINDS[k] for _, k, _ in spans)
        joined = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert [row[f"n_{k}"] for k in KINDS] == [kinds[k] for k in KINDS]
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert not set(filter(None, joined.split(","))) - set(row["spans"].split(","))
        counted += kinds
    assert len(set(counted.values())) > 1


def test_exact_duplicates(spark):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_of(spark).items()}
    groups = {}
    for doc_id, text in sorted(texts.items()):
        groups.setdefault(text, []).append(doc_id)
    expected = {
        i: (groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    }
    found = rows(queries.exact_duplicates(spark, scale_dir("odd")))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected


def test_languages_of_held_out_documents(spark):
    known = {r["doc_id"]: r["lang"] for r in load(spark, scale_dir("odd"), "documents").collect()}
    texts = texts_of(spark)
    held_out = [r for r in rows(queries.document_languages(spark, scale_dir("odd"))) if r["held_out"]]
    told = [r for r in held_out if re.search(r"[^\W\d_]", texts[r["doc_id"]]) and known[r["doc_id"]]]
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in told) >= 0.97 * len(told) > 50
    assert all(0 <= r["score"] <= 1 for r in held_out)


def test_repeated_passages_and_strings(spark):
    sizes = {i: len(t.encode()) for i, t in texts_of(spark).items()}
    by_chunk = {r["doc_id"]: r for r in rows(queries.repeated_passages(spark, scale_dir("odd")))}
    by_string = {r["doc_id"]: r for r in rows(queries.repeated_strings(spark, scale_dir("odd")))}
    assert {i: r["n_bytes"] for i, r in by_chunk.items()} == sizes == {i: r["n_bytes"] for i, r in by_string.items()}
    assert all(0 <= r["n_removed"] <= r["n_repeated"] <= r["n_bytes"] for r in by_chunk.values())
    whole = [i for i, r in by_string.items() if r["n_bytes"] and r["n_removed"] == r["n_bytes"]]
    assert whole and all(by_chunk[i]["n_repeated"] for i in whole)
