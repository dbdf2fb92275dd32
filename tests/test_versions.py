from collections import Counter

import pytest

from stellate.plans import versions


@pytest.mark.parametrize("old, new", [
    ([(1, "a"), (1, "a"), (2, None), (3, "c")], [(1, "a"), (2, None), (2, None), (4, None), (3, "C")]),
    ([], [(1, "a")]), ([(1, "a")] * 3, []), ([(i, "x") for i in range(500)], [(i, "x") for i in range(1, 501)]),
])
def test_changes_pair_equal_rows_one_to_one(spark, old, new):
    before, after = (spark.createDataFrame(rows, "n int, t string").repartition(3) for rows in (old, new))
    found = Counter(map(tuple, versions.changed_rows(before, after).collect()))
    lost, gained = Counter(old) - Counter(new), Counter(new) - Counter(old)
    assert found == Counter({("removed", *r): c for r, c in lost.items()}) + Counter({("added", *r): c for r, c in gained.items()})
    assert versions.changed_rows(before, before.repartition(2)).count() == 0


def test_only_parts_that_differ_are_compared(spark):
    old = spark.range(10_000).selectExpr("id", "id % 7 AS v")
    new = old.filter("id != 77")
    assert versions.unequal_parts(versions._marked(old), versions._marked(new)).count() == 1


def test_whole_rows_are_shuffled_only_where_versions_can_share_one(spark):
    old, new = (spark.range(n, n + 2_000).selectExpr("id", "id % 7 AS v") for n in (0, 2_000))
    marked = versions._marked(old), versions._marked(new)
    assert versions.shared_parts(*marked, versions.unequal_parts(*marked)).count() == 0
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        changes = versions.changed_rows(old, new)
        assert "SortMergeJoin" not in changes._jdf.queryExecution().executedPlan().toString()
        assert Counter(r.change for r in changes.collect()) == {"removed": 2_000, "added": 2_000}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
