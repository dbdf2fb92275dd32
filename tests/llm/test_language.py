import random

from corpus_rows import frame, odd_texts, rows, with_clashes

from stellate.llm import language

# Made-up syllables stand for two languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schü", "gen", "ßer", "lich"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_accuracy_on_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(["aa", "bb"]) for _ in range(200)]
    docs = frame(spark, [text(rng, lang) for lang in langs], langs)
    found = rows(language.identify_languages(docs.filter("doc_id >= 100"), docs.filter("doc_id < 100")))
    assert len(found) == 100
    assert all(r["lang_pred"] == langs[r["doc_id"]] and 0 <= r["score"] <= 1 for r in found)


def test_odd_texts_and_missing_labels(spark):
    texts = odd_texts() + ["ka to mi", "gen lich"]
    docs = with_clashes(frame(spark, texts, [None] * (len(texts) - 2) + ["aa", "bb"]))
    found = {r["doc_id"]: r for r in rows(language.identify_languages(docs, docs))}
    for i, t in enumerate(texts):
        assert (found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in t or ""))
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in rows(kept)} <= {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    unlabelled = language.identify_languages(docs, docs.filter("lang IS NULL"))
    assert {(r["lang_pred"], r["score"]) for r in rows(unlabelled)} == {("und", 0.0)}
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_long_texts_are_scored_in_pieces(spark, monkeypatch):
    rng = random.Random(2)
    model = language.train(frame(spark, [text(rng, lang) for lang in ("aa", "bb") * 5], ["aa", "bb"] * 5))
    texts = [text(rng, "aa", 4000), "", text(rng, "bb", 3), text(rng, "bb", 5000)]
    whole = language.score_texts(texts, model)
    monkeypatch.setattr(language, "PIECE_CHARS", 1000)
    assert whole[0].tolist() == language.score_texts(texts, model)[0].tolist() == [0, 0, 1, 1]
