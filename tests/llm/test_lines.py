import random

import pytest
from corpus_rows import frame, odd_texts, rows, with_clashes, words
from pyspark.sql import functions as F

from stellate.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "#" + line[at + 1 :]])
    return line


@pytest.mark.parametrize("most", [1, 2, 3])
def test_bit_parallel_distance_equals_the_table(spark, most):
    rng = random.Random(most)
    pairs = [("", ""), ("", "a"), ("abc", ""), ("a", "b"), ("😀b", "b")]
    for _ in range(250):
        line = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 30)))
        pairs.append((line, edited(rng, line, rng.randrange(5)) if len(line) > 6 else line[::-1]))
    df = spark.createDataFrame(pairs, "a string, b string")
    found = df.select("a", "b", lines.within_edits(F.col("a"), F.col("b"), most).alias("near")).collect()
    assert all(r["near"] == (distance(r["a"], r["b"]) <= most) for r in found)


@pytest.mark.parametrize("most, crowd", [(1, 1000), (1, 2), (2, 1000)])
def test_equals_comparing_all_lines(spark, most, crowd):
    rng = random.Random(9)
    bases = ["".join(rng.choice("abcdef ") for _ in range(rng.randrange(24, 60))) for _ in range(12)]
    texts = odd_texts()
    for _ in range(25):
        texts.append("\n".join(edited(rng, rng.choice(bases), rng.randrange(4)) for _ in range(rng.randrange(1, 6))))
    places = [(i, n, x) for i, t in enumerate(texts) if t is not None for n, x in enumerate(t.split("\n")) if x.strip()]
    expected = {(i, n) for k, (i, n, x) in enumerate(places) if any(
        x == y or min(len(x), len(y)) >= 24 and abs(len(x) - len(y)) <= most and distance(x, y) <= most for _, _, y in places[:k]
    )}
    found = {(r["doc_id"], r["line_no"]) for r in rows(lines.repeated_lines(frame(spark, texts), most, crowd=crowd))}
    assert found == expected and len(found) > 10


def test_many_variants_of_one_template(spark):
    """Lines of a made-up log that differ in a number: every edit is found, and no pair is made."""
    rng = random.Random(4)
    numbers = [str(n) for n in rng.sample(range(100_000), 300)]
    texts = [f"Visitor number {n} has signed the guest book today" for n in numbers]
    expected = {i for i, n in enumerate(numbers) if any(distance(n, m) == 1 for m in numbers[:i])}
    places = spark.createDataFrame([((i, 0), t) for i, t in enumerate(texts)], "place struct<doc_id: long, line_no: int>, line string")
    assert {r["late"]["doc_id"] for r in lines.one_edit_from_earlier(places).collect()} == expected and expected
    assert {r["doc_id"] for r in lines.repeated_lines(frame(spark, texts), crowd=20).collect()} == expected


def test_letter_counts_allow_every_edit(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(200):
        line = "".join(rng.choice("etanoihrrrr xyz") for _ in range(rng.choice([20, 500, 1000])))
        pairs.append((line, edited(rng, line, 2)))
    df = spark.createDataFrame(pairs, "a string, b string")
    apart = df.select(lines.counts_apart(lines.letter_counts(F.col("a")), lines.letter_counts(F.col("b"))).alias("n"))
    assert 0 < max(r["n"] for r in apart.collect()) <= 4


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["All rights reserved.\n\nPage 1\n \n}", "Page 2\n\nAll rights reserved.\n \n\u00a0\n}", "\u00a0\nAll rights reserved"]
    assert {tuple(r) for r in lines.repeated_lines(frame(spark, texts)).collect()} == {(1, 2), (1, 5)}


def test_lines_are_taken_out(spark):
    first, second = "this line stands in many documents", "a line that is here only once, really"
    docs = with_clashes(frame(spark, [f"{first}\nshort\n{first}", f"short\n{first}.\n{second}", first, None, "", "short"]))
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in rows(kept)} == {0: f"{first}\nshort", 1: second, 3: None, 4: ""}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_very_long_document_is_split_once(spark):
    """60,000 made-up lines, every second one repeated: seconds, where splitting for every line takes hours."""
    rng = random.Random(7)
    distinct = [words(rng, 6, 1 << 30) for _ in range(30_000)]
    kept = lines.drop_repeated_lines(frame(spark, ["\n".join(x for line in distinct for x in (line, line))]))
    assert kept.first()["text"].split("\n") == distinct
