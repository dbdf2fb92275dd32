"""Feeds with some columns only, appended in any order and more than once."""

from stellate.sources import feeds

SCHEMA = "feed long, n int, city string, share double"


def test_feeds_match_by_name_and_repeat_without_effect(spark, out_dir):
    # Made-up feeds: one in reverse order without a share, one in capitals with numbers as text.
    first = spark.createDataFrame([("Öln ", 1, 7), (None, 2, 7)], "city string, n int, feed long")
    second = spark.createDataFrame([("8", "3", "-0.1", "x")], "FEED string, N string, SHARE string, extra string")
    expected = [(7, 1, "Öln ", None), (7, 2, None, None), (8, 3, None, -0.1)]
    for name, order in (("a", [first, second, first]), ("b", [second, first, second])):
        for feed in order:
            feeds.append(feed, f"{out_dir}/{name}", SCHEMA, "feed")
        table = feeds.appended(spark, f"{out_dir}/{name}")
        assert table.dtypes == [("feed", "bigint"), ("n", "int"), ("city", "string"), ("share", "double")]
        assert sorted(map(tuple, table.collect()), key=str) == sorted(expected, key=str)
