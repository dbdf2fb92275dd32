"""Streaming jobs over built arrival batches: a restart after new files land
neither loses nor repeats rows, later copies never replace the first report,
and late rows still count."""

from __future__ import annotations

import datetime as dt
import os

from stellate import schema
from stellate.plans import clean
from stellate.sources.buckets import bucket_runs, read_buckets
from stellate.streaming import reports


def _report(rid, loaded_hour, year, country, kills, summary="s", month=1, day=1):
    row = {n: None for n in schema.RAW_NAMES}
    row.update(year=year, month=month, day=day, country_id=country, country=f"C{country}", region_id=1,
               region="R1", summary=summary, attack_type_id=1, target_type_id=1, n_kills=kills)
    return (rid, *[row[n] for n in schema.RAW_NAMES], dt.datetime(2021, 1, 1) + dt.timedelta(hours=loaded_hour))


# Batches in arrival order. Report 6 copies report 1 and arrives later; report
# 7 arrives late with an early date; report 8 has an impossible date.
BATCHES = [
    [_report(1, 1, 2000, 10, 5), _report(2, 2, 2001, 10, None, "t"), _report(3, 3, 2001, 20, 0, "u")],
    [_report(4, 4, 2002, 20, 2, "v"), _report(6, 5, 2000, 10, 5)],
    [_report(7, 6, 1980, 10, 1, "w"), _report(8, 7, 2001, 20, 9, "x", month=2, day=30)],
]


def _land(spark, landing, batches):
    for i, batch in enumerate(batches):
        path = os.path.join(landing, f"batch_{i:05d}")
        if not os.path.exists(path):
            spark.createDataFrame(batch, schema.raw_schema()).coalesce(1).write.parquet(path)


def test_first_reports_survive_restart(spark, out_dir):
    landing, table, ckpt = (os.path.join(out_dir, p) for p in ("landing", "first", "ckpt"))
    _land(spark, landing, BATCHES[:2])
    reports.write_first_reports(reports.arrivals(spark, landing), table, ckpt)
    _land(spark, landing, BATCHES)
    got = reports.write_first_reports(reports.arrivals(spark, landing), table, ckpt)
    assert sorted(r.src_row_id for r in got.collect()) == [1, 2, 3, 4, 7]


def test_country_year_totals_count_late_rows_once(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "totals", "ckpt"))
    _land(spark, landing, BATCHES[:1])
    reports.write_country_year_totals(reports.arrivals(spark, landing), out, ckpt)
    _land(spark, landing, BATCHES)
    got = reports.write_country_year_totals(reports.arrivals(spark, landing), out, ckpt)
    totals = {(r.country_id, r.year): (r.incidents, r.deaths) for r in got.collect()}
    assert totals == {(10, 2000): (1, 5), (10, 2001): (1, None), (20, 2001): (1, 0), (20, 2002): (1, 2),
                      (10, 1980): (1, 1)}


def test_incremental_load_equals_full_clean(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "kept", "ckpt"))
    _land(spark, landing, BATCHES[:2])
    reports.write_incremental_load(reports.arrivals(spark, landing), out, ckpt)
    _land(spark, landing, BATCHES)
    got = reports.write_incremental_load(reports.arrivals(spark, landing), out, ckpt)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schema.raw_schema())
    expected = clean.clean_incidents(everything)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert sorted((r.src_row_id, r.incident_id) for r in got.collect()) == [(1, 2), (2, 3), (3, 4), (4, 5), (7, 1)]


def test_positive_and_negative_zero_are_equal_in_every_job(spark, out_dir):
    """Made-up copies that differ in the sign of a zero latitude and arrive in two batches."""
    at = 1 + schema.RAW_NAMES.index("latitude")
    first, second = (list(_report(i, i, 2000, 10, 5)) for i in (1, 2))
    first[at], second[at] = 0.0, -0.0
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, [[tuple(first)], [tuple(second)]])
    stream = reports.arrivals(spark, landing)
    kept = reports.write_incremental_load(stream, f"{out_dir}/kept", f"{out_dir}/c1")
    unique = reports.write_first_reports(reports.arrivals(spark, landing), f"{out_dir}/first", f"{out_dir}/c2")
    totals = reports.write_country_year_totals(reports.arrivals(spark, landing), f"{out_dir}/totals", f"{out_dir}/c3")
    assert [r.src_row_id for r in kept.collect()] == [1] == [r.src_row_id for r in unique.collect()]
    assert [r.incidents for r in totals.collect()] == [1]


def test_a_small_batch_rewrites_only_its_buckets(spark, out_dir):
    """Made-up reports of 60 days, then one late report and one copy with a lower id."""
    many = [_report(100 + i, i, 2000, 10, i, f"s{i}", month=1 + i // 28, day=1 + i % 28) for i in range(60)]
    late = [_report(500, 70, 2000, 20, 1, "late", month=1, day=5), _report(7, 71, 2000, 10, 40, "s40", month=2, day=13)]
    first, second = (spark.createDataFrame(rows, schema.raw_schema()) for rows in (many, late))
    reports.merge_batch(spark, first, out_dir)
    before = bucket_runs(spark, out_dir, "incidents")
    reports.merge_batch(spark, second, out_dir)
    after = bucket_runs(spark, out_dir, "incidents")
    assert len(before) > 20 and 1 <= sum(after[b] != before[b] for b in before) <= 2 and after.keys() == before.keys()
    expected = clean.clean_incidents(first.union(second)).collect()
    for _ in range(2):  # a repeated batch changes nothing
        assert sorted(map(tuple, reports.current_incidents(spark, out_dir).collect())) == sorted(map(tuple, expected))
        reports.merge_batch(spark, second, out_dir)


def test_whole_reports_are_stored_once(spark, out_dir):
    """Later batches rewrite ids and digests only, though they bring the same dates."""
    for batch in BATCHES:
        reports.merge_batch(spark, spark.createDataFrame(batch, schema.raw_schema()), out_dir)
    stored = spark.read.parquet(f"{out_dir}/runs/*/reports")
    assert sorted(r.src_row_id for r in stored.collect()) == [1, 2, 3, 4, 6, 7]
    assert "summary" not in read_buckets(spark, out_dir, "incidents").columns


def test_first_report_is_the_earliest_in_any_time_zone(spark, out_dir):
    # 05:30 and 06:30 UTC on the day New York sets its clocks back show the same local hour.
    hours = (dt.datetime(2021, 11, 7, 5, 30) - dt.datetime(2021, 1, 1)).total_seconds() / 3600
    batch = [_report(2, hours, 2000, 10, 5), _report(1, hours + 1, 2000, 10, 5)]
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, [batch])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = reports.write_first_reports(reports.arrivals(spark, landing), f"{out_dir}/first", f"{out_dir}/ckpt")
        assert [r.src_row_id for r in got.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_leading_groups_count_every_incident_once(spark, out_dir):
    """Made-up reports of 400 groups in one year; half of them arrive twice."""
    at = 1 + schema.RAW_NAMES.index("group_name")
    names = ["Red"] * 300 + ["Blue"] * 60 + ["Unknown"] * 90 + [None] * 50 + [f"g{i}" for i in range(400)]

    def rows(picked, first_id):
        made = [list(_report(first_id + i, first_id + i, 2000, 10, 1, f"s{i}")) for i in picked]
        return [tuple(r[:at] + [names[i]] + r[at + 1 :]) for i, r in zip(picked, made)]

    batches = [rows(range(0, 600), 0), rows(range(300, 900), 2000)]
    for batch in (*batches, batches[1]):
        reports.merge_leading_groups(spark, spark.createDataFrame(batch, schema.raw_schema()), out_dir)
    assert sorted(map(tuple, reports.leading_groups(spark, out_dir).collect())) == [(2000, "Blue", 60.0), (2000, "Red", 300.0)]
