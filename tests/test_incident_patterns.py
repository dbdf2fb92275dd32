"""Second reports, hotspots and suggested groups, against plain evaluations."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from math import floor

import pytest

from stellate import jobs
from stellate.plans import attribution, hotspots, same_incident
from support import scale_dir


def grouped(nodes, linked):
    """The lowest node that each one can reach over the links."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def expected_groups(rows):
    told = [(r.incident_id, r.country_id, r.date, frozenset(
        "".join(c.lower() for c in w) for w in re.findall(r"[^\W_]+", r.summary or ""))) for r in rows]
    told = [t for t in told if t[2] and t[3]]
    near = defaultdict(list)
    for t in told:
        near[t[1], t[2]].append(t)
    linked = [(a[0], b[0]) for a in told for d in range(4) for b in near[a[1], a[2] + dt.timedelta(days=d)]
              if a[0] != b[0] and len(a[3] & b[3]) * 100 >= 80 * len(a[3] | b[3])]
    reached = grouped([t[0] for t in told], linked)
    sizes = Counter(reached.values())
    return {(n, low, sizes[low]) for n, low in reached.items() if sizes[low] > 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_second_reports_of_the_source_tables(spark, scale):
    found = {tuple(r) for r in jobs.second_report_groups(spark, scale_dir(scale)).collect()}
    assert found == expected_groups(jobs.kept_incidents(spark, scale_dir(scale)).select("incident_id", "country_id", "date", "summary").collect())


def test_second_reports_with_few_common_words(spark):
    """Made-up summaries over a small vocabulary, with chains, odd letters and missing values."""
    rng = random.Random(5)
    vocabulary = ["Bomb", "ΟΔΟΣ", "city", "İzmir", "x2", "fire", "élan", "gun", "a", "b", "c", "d"]
    rows = []
    for i in range(700):
        words = rng.sample(vocabulary, rng.randrange(0, 12))
        summary = rng.choice([" ", ", ", "--"]).join(rng.choice([w, w.upper(), w]) if w.isascii() else w for w in words)
        date = rng.choice([None] + [dt.date(1969, 12, 28) + dt.timedelta(days=d) for d in range(40)])
        rows.append((i, rng.randrange(3), date, rng.choice([summary, summary, summary, None])))
    kept = spark.createDataFrame(rows, "incident_id long, country_id int, date date, summary string")
    found = {tuple(r) for r in same_incident.second_report_groups(kept).collect()}
    assert found == expected_groups(kept.collect()) and len(found) > 50
    assert same_incident.second_report_groups(kept.limit(0)).count() == 0


def expected_hotspots(rows):
    cells = defaultdict(list)
    for r in rows:
        if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            cells[floor(r.latitude * 10), floor((-180 if r.longitude == 180 else r.longitude) * 10)].append(r)
    average = sum(map(len, cells.values())) / max(1, len(cells))
    hot = {c: held for c, held in cells.items() if len(held) >= 3 * average}
    linked = [(c, d) for c in hot for a in (-1, 0, 1) for b in (-1, 0, 1) if (d := (c[0] + a, (c[1] + b + 1800) % 3600 - 1800)) in hot]
    areas = defaultdict(list)
    for cell, low in grouped(hot, linked).items():
        areas[low].append(cell)
    found = set()
    for area in areas.values():
        held = [r for c in area for r in hot[c]]
        kills = [r.n_kills for r in held if r.n_kills is not None]
        top = min(area, key=lambda c: (-len(hot[c]), c))
        found.add((min(r.incident_id for r in held), len(area), len(held), sum(kills) if kills else None,
                   round(top[0] / 10 + 0.05, 6), round(top[1] / 10 + 0.05, 6)))
    return found


def hotspot_rows(df):
    return {(*tuple(r)[:4], round(r.latitude, 6), round(r.longitude, 6)) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotspots_of_the_source_tables(spark, scale):
    kept = jobs.kept_incidents(spark, scale_dir(scale)).select("incident_id", "latitude", "longitude", "n_kills").collect()
    assert hotspot_rows(jobs.incident_hotspots(spark, scale_dir(scale))) == expected_hotspots(kept)


def test_hotspots_reach_far_and_across_the_date_line(spark):
    places = [(10.05, -179.95 + i / 10) for i in range(25)] + [(10.15, 179.95), (10.0, 180.0), (-89.95, 3.0)]
    rows = [(lat, lon, k % 3 or None) for k, (lat, lon) in enumerate(places) for _ in range(9)]
    rows += [(i / 4 - 60, i / 3 - 100, 1) for i in range(200)] + [(91.0, 0.0, 1), (None, 5.0, 1), (float("nan"), 1.0, 1)]
    kept = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "incident_id long, latitude double, longitude double, n_kills int")
    found = hotspot_rows(hotspots.incident_hotspots(kept))
    assert found == expected_hotspots(kept.collect()) and max(r[1] for r in found) == 26
    assert hotspots.incident_hotspots(kept.limit(0)).count() == 0


def test_suggested_groups_beat_the_country_s_leading_group(spark):
    root = scale_dir("sf0.1")
    kept = jobs.kept_incidents(spark, root).select("incident_id", "src_row_id", "country_id", "group_name").collect()
    named = [r for r in kept if r.group_name not in (None, "Unknown")]
    leading = defaultdict(Counter)
    for r in named:
        if r.src_row_id % 10:
            leading[r.country_id][r.group_name] += 1
    held_out = {r.incident_id: r for r in named if r.src_row_id % 10 == 0}
    found = {r.incident_id: r for r in jobs.unknown_group_attribution(spark, root).collect()}
    assert found.keys() == held_out.keys() | {r.incident_id for r in kept if r.group_name in (None, "Unknown")}
    assert all(r.suggested_group and 0 <= r.probability <= 1 and r.held_out == (i in held_out) for i, r in found.items())
    right = [found[i].suggested_group == r.group_name for i, r in held_out.items()]
    plain = [bool(leading[r.country_id]) and leading[r.country_id].most_common(1)[0][0] == r.group_name for r in held_out.values()]
    print(sum(right) / len(right), sum(plain) / len(plain), sum(found[i].probability for i in held_out) / len(right))
    assert sum(right) >= sum(plain)
    assert abs(sum(found[i].probability for i in held_out) - sum(right)) <= 0.1 * len(right)


def test_shares_of_narrow_settings_lean_on_wider_ones(spark):
    rows = [("r", "x", "A")] * 6 + [("r", "y", "B")] * 2 + [("r", None, None), ("q", "z", None)]
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "region string, place string, name string")
    best = {tuple(r.setting): (r.best.value, round(r.best.share, 4)) for r in attribution.likeliest(df, F.col("name"), ["region", "place"], [2.0]).collect()}
    # In region r A has (6 + 2 * 6/8) / (8 + 2) = 0.75, and B (2 + 2 * 2/8) / 10 = 0.25.
    assert best == {("r", "x"): ("A", 0.9375), ("r", "y"): ("B", 0.625), ("r", None): ("A", 0.75), ("q", "z"): ("A", 0.75)}
    assert attribution.likeliest(df.filter("name IS NULL"), F.col("name"), ["region"], [2.0]) is None
