"""Scalable operators against brute-force answers on small built inputs,
with a hot value holding a third of the rows and odd rows (NULLs, ties)."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stellate.functions.columns import cleared_slots, clamp_min
from stellate.operators.groups import copy_groups, deduplicate, top_per_group
from stellate.operators.sequence import competition_rank, running_total, sequence_key


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key value; some keys are NULL.
        key = 5 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(0, 200))
        rows.append((i * 3 + 1, key, rng.randint(0, 4)))
    return rows


def test_sequence_key_is_gap_free_and_split_independent(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k int, v int")
    order = [F.col("k").asc_nulls_first(), F.col("id").asc()]
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0])))}
    for parts in (1, 5, 13):
        got = {r.id: r.n for r in sequence_key(df.repartition(parts), order, "n", num_partitions=7).collect()}
        assert got == expected


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, i % 4, None if i % 11 == 0 else i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int, v int")
    order = [F.col("g").asc(), F.col("id").asc()]
    got = {r.id: r.t for r in running_total(df, order, "v", "t", exclusive=True, num_partitions=6).collect()}
    running, expected = 0, {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[r[0]] = running
        running += r[2] or 0
    assert got == expected


def test_competition_rank_matches_rank_window(spark):
    rows = [(i, [3, 3, 1, 7, 7, 7, 0][i % 7]) for i in range(70)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r.id: r.rk for r in competition_rank(df, F.col("v"), "rk", num_partitions=3).collect()}
    values = [v for _, v in rows]
    expected = {i: 1 + sum(1 for w in values if w > v) for i, v in rows}
    assert got == expected


def test_top_per_group_with_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k int, v int")
    got = {r.k: r.id for r in top_per_group(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    best = {}
    for i, k, v in rows:
        if k not in best or (-v, i) < (-best[k][1], best[k][0]):
            best[k] = (i, v)
    assert got == {k: i for k, (i, _) in best.items()}


def test_deduplicate_and_copy_groups_treat_nulls_as_equal(spark):
    rows = [(1, None, "a"), (2, None, "a"), (3, 1, None), (4, 1, None), (5, 1, "a"), (6, None, None)]
    df = spark.createDataFrame(rows, "id long, x int, s string")
    kept = sorted(r.id for r in deduplicate(df, ["x", "s"], [F.col("id").asc()]).collect())
    assert kept == [1, 3, 5, 6]
    groups = {r.id: (r.survivor_id, r.copies) for r in copy_groups(df, ["x", "s"], "id").collect()}
    assert groups == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1)}


def test_cleared_slots_do_not_move_up(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 2, 1), (None, 1, 1), (2, None, 2)], "a int, b int, c int")
    got = [tuple(r) for r in df.select(*cleared_slots(["a", "b", "c"])).collect()]
    assert got == [(1, None, None), (1, 2, None), (1, 2, None), (None, 1, None), (2, None, None)]


def test_clamp_keeps_nulls(spark):
    df = spark.createDataFrame([(-5.0,), (None,), (3.0,)], "v double")
    assert [r.v for r in df.select(clamp_min("v", 0.0).alias("v")).collect()] == [0.0, None, 3.0]


def test_rank_window_reference(spark):
    # Ties share a rank and skip the next, as the dashboard ranks do.
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 1)], "id int, v int")
    ranks = [r.rk for r in df.select(F.rank().over(Window.orderBy(F.col("v").desc())).alias("rk")).collect()]
    assert sorted(ranks) == [1, 1, 3]


def test_offsets_over_many_partitions(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "id long, k int, v int")
    got = sorted(r.n for r in sequence_key(df, [F.col("id").asc()], "n", num_partitions=9).collect())
    assert got == list(range(1, 601))
    totals = running_total(df, [F.col("id").asc()], "v", "t", exclusive=False, num_partitions=9)
    expected, running = {}, 0
    for i, _, v in sorted(rows):
        running += v
        expected[i] = running
    assert {r.id: r.t for r in totals.collect()} == expected


def test_dense_name_ids_and_conform(spark):
    from pyspark.sql import types as T

    from stellate.operators.dimensions import name_dimension
    from stellate.sources.csv_files import conform

    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,), ("C",)], "city string")
    assert {r.city: r.city_id for r in name_dimension(df, "city", "city_id").collect()} == {"A": 1, "B": 3, "C": 4}
    assert {r.city: r.city_id for r in name_dimension(df, "city", "city_id", dense=True).collect()} == {
        "A": 1, "B": 2, "C": 3}
    target = T.StructType([T.StructField("city", T.StringType()), T.StructField("year", T.IntegerType())])
    conformed = conform(df, target)
    assert conformed.schema == target and conformed.filter("year is not null").count() == 0


def test_ranks_over_a_long_code_list(spark):
    from stellate.operators.members import ranked_members

    dim = spark.range(12_000).select(F.col("id").cast("int").alias("code"))
    values = spark.createDataFrame([(1, 5, 9), (1, 11_000, 20)], "entity int, code int, v long")
    ranked = ranked_members(values, values.select("entity"), dim, ["entity"], "code", "v", "rk")
    assert ranked.count() == 12_000
    assert {r.code: r.rk for r in ranked.filter("rk < 3").collect()} == {11_000: 1, 5: 2}
