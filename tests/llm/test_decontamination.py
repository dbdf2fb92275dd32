import random
import re

from corpus_rows import frame, odd_texts, rows, with_clashes, words

from stellate.llm import decontamination


def shingle_set(text, width=5):
    spaced = "".join(f" {c} " if "\u3040" <= c <= "\u9fff" or "\u0e00" <= c <= "\u0e7f" else c for c in text or "")
    tokens = re.sub(r"[\W_]+", " ", spaced.lower()).split()
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}, len(tokens)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (5, 8, 14, 30, 60, 200)] + ["too short", "Short!", None, "", "東京は日本の首都です", "ข้อสอบ"]
    texts = odd_texts()
    for item in items[:6]:
        tokens = item.split()
        for changed in (0, 1, 3):
            copy = list(tokens)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(words(rng, rng.choice([0, 50, 5000])) + "\n" + "!! ".join(copy).upper() + "*** " + words(rng, 40))
    texts += ["It is TOO  short.", "too, long or short", "問題：東京は日本の首都です。", "東京は首都", "ทำข้อสอบแล้ว"]
    docs, table = frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            width = min(5, shingle_set(item)[1])
            wanted = shingle_set(item, width)[0] if width else set()
            share = len(wanted & shingle_set(text, width)[0]) / len(wanted) if wanted else 0
            if share >= 0.8:
                expected[i, k] = share
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in rows(decontamination.find_items(docs, table))}
    assert found == expected and len(found) >= 11


def test_repeated_items_clashing_columns_and_empty_tables(spark):
    docs = with_clashes(frame(spark, ["one two three four five six", "clean text", None]))
    items = spark.createDataFrame([(1, "two three four five six"), (1, "two three four five six"), (None, "clean")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in sorted(rows(decontamination.find_items(docs, items)), key=lambda r: r["doc_id"])] == [(0, 1), (1, None)]
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in rows(kept)) == [1, 2]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3
    assert decontamination.find_items(docs.limit(0), items).count() == 0


def test_long_texts_are_cut_in_blocks(spark, monkeypatch):
    text = decontamination.words_of(words(random.Random(8), 900))
    whole = {h for *_, hashed in decontamination.shingles(text, 5) for h in hashed.tolist()}
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", 64)
    assert {h for *_, hashed in decontamination.shingles(text, 5) for h in hashed.tolist()} == whole
    assert len(whole) == 896
