"""Chart data, group ranks, spellings, revisions, inferred types and the audit,
each against a plain evaluation over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pytest

from stellate import jobs
from stellate.plans import clean
from stellate.plans.star import STAR_TABLES
from stellate.sources import exports
from stellate.sources.tables import load, publish, read_published
from support import normalized, scale_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def kept(spark, root):
    return [r.asDict() for r in jobs.kept_incidents(spark, root).collect()]


def _year(row):
    return row["date"].year if row["date"] else None


def _deaths(rows):
    known = [r["n_kills"] for r in rows if r["n_kills"] is not None]
    return sum(known) if known else None


def _meets(selection, row, lists):
    values = {"country_ids": row["country_id"], "group_names": row["group_name"], "years": _year(row),
              "target_type_ids": row["target_type_id"], "attack_type_ids": row["attack_type_id"]}
    return all(selection[name] is None or (values[name] is not None and values[name] in selection[name]) for name in lists)


ALL_LISTS = ["country_ids", "group_names", "years", "target_type_ids", "attack_type_ids"]


def test_selection_charts(spark, root, kept):
    columns = {"country": lambda r: r["country_id"], "group": lambda r: r["group_name"], "year": _year,
               "attack_type": lambda r: r["attack_type_id"], "target_type": lambda r: r["target_type_id"]}
    expected = []
    for selection in load(spark, root, "view_selections").collect():
        bars = defaultdict(list)
        for row in kept:
            if _meets(selection, row, ALL_LISTS):
                for chart, value in columns.items():
                    member = value(row)
                    bars[chart, None if member is None else str(member)].append(row)
        expected += [(selection["selection_id"], *bar, len(rows), _deaths(rows)) for bar, rows in bars.items()]
    assert normalized(jobs.selection_charts(spark, root).collect()) == normalized(expected)


def test_selection_attack_ranks_via_bridge(spark, root, kept):
    slots = ["attack_type_id", "attack_type2_id", "attack_type3_id"]
    codes = {row[s] for row in kept for s in slots} - {None}
    expected = []
    for selection in load(spark, root, "view_selections").collect():
        met = defaultdict(list)
        for row in kept:
            if _meets(selection, row, ALL_LISTS[:4]):
                for code in {row[s] for s in slots} - {None}:
                    met[code].append(row)
        deaths = {code: _deaths(met[code]) for code in codes}
        visible = {c for c in codes if selection["attack_type_ids"] is None or c in selection["attack_type_ids"]}
        total = sum(deaths[c] or 0 for c in visible)
        for code in codes:
            rank = 1 + sum((deaths[c] or 0) > (deaths[code] or 0) for c in codes)
            share = deaths[code] / total * 100 if code in visible and deaths[code] is not None and total else None
            expected.append((selection["selection_id"], code, len(met[code]), deaths[code], rank, code in visible, share))
    assert normalized(jobs.selection_attack_ranks_via_bridge(spark, root).collect()) == normalized(expected)


def test_group_rivalry_by_country(spark, root, kept):
    def calendar_year(row):
        return _year(row) if row["date"] and dt.date(1970, 1, 2) <= row["date"] <= dt.date(2021, 12, 31) else None

    totals = Counter((r["country_id"], calendar_year(r)) for r in kept)
    named = Counter((r["country_id"], calendar_year(r), r["group_name"]) for r in kept if r["group_name"] not in (None, "Unknown"))
    expected = [
        (*key, n, 1 + sum(m > n for other, m in named.items() if other[:2] == key[:2]), n / totals[key[:2]] * 100)
        for key, n in named.items()
    ]
    assert normalized(jobs.group_rivalry_by_country(spark, root).collect()) == normalized(expected)


def test_yearly_figure_revisions(spark, root):
    """The figures of a load year are those of a clean of the reports loaded until its end."""
    raw = load(spark, root, "incident_reports")
    years = sorted({r["loaded_at"].year for r in raw.select("loaded_at").collect()})
    expected, before = [], {}
    for as_of in years:
        loaded = raw.filter(f"year(loaded_at) <= {as_of}")
        rows = defaultdict(list)
        for row in clean.kept_unnumbered(loaded).select("date", "n_kills").collect():
            rows[_year(row)].append(row)
        expected += [(as_of, y, len(r), _deaths(r), len(r) - before.get(y, 0)) for y, r in rows.items()]
        before = {y: len(r) for y, r in rows.items()}
    assert normalized(jobs.yearly_figure_revisions(spark, root).collect()) == normalized(expected)


def test_name_spelling_map(spark, root, kept):
    expected = []
    for kind in ("state", "city", "group_name"):
        counts = Counter(r[kind] for r in kept if r[kind] is not None)
        alike = defaultdict(list)
        for name in counts:
            alike["".join(c.lower() for c in name.rstrip(" "))].append(name)
        for key, names in alike.items():
            best = None if kind != "group_name" and key == "unknown" else min(names, key=lambda n: (-counts[n], n))
            expected += [(kind, n, best, counts[n], sum(counts[m] for m in names)) for n in names]
    assert normalized(jobs.name_spelling_map(spark, root).collect()) == normalized(expected)


def _inferred(values):
    if values and all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    decimal = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return "double" if values and all(re.fullmatch(decimal, v) for v in values) else "string"


def test_export_schema_inference(spark, root):
    columns, position = defaultdict(list), {}
    for export in load(spark, root, "report_exports").collect():
        header, *records = csv.reader(io.StringIO(bytes(export["content"]).decode("latin-1"), newline=""))
        position |= {name: i for i, name in enumerate(header, 1)}
        for record in records:
            if len(record) == len(header):
                for name, value in zip(header, record):
                    columns[name].append(value)
    expected = []
    for name, at in position.items():
        values = [v for v in columns[name] if v not in ("", "NA", "N/A")]
        expected.append((name, at, _inferred(values), len(values), len(columns[name]) - len(values)))
    assert normalized(jobs.export_schema_inference(spark, root).collect()) == normalized(expected)


def test_inferred_types_of_unusual_values(spark):
    """Made-up values: a number over 64 bits, a suffix, a blank, and a file without records."""
    text = "whole,big,suffix,blank,none\n+5,9223372036854775808,1d, 5,NA\n-7,1,2,3,\n1,2\n"
    files = [(1, bytearray(text.encode())), (2, bytearray(b"late\n"))]
    found = exports.infer_schema(spark.createDataFrame(files, "export_id long, content binary"))
    assert {r["column_name"]: (r["inferred_type"], r["n_values"], r["n_missing"]) for r in found.collect()} == {
        "whole": ("bigint", 2, 0), "big": ("double", 2, 0), "suffix": ("string", 2, 0), "blank": ("string", 2, 0),
        "none": ("string", 0, 2), "late": ("string", 0, 0),
    }


def test_audit_finds_damage_after_publishing(spark, root, out_dir):
    jobs.star_schema_build(spark, root, f"{out_dir}/star")
    intact = jobs.audit_published_star(spark, f"{out_dir}/star")
    sound = {r["check"]: r["violations"] for r in intact.collect()}
    tables = {name: read_published(spark, f"{out_dir}/star", name) for name in STAR_TABLES}
    fact = tables["fact_incidents"]
    outside = fact.filter("date NOT BETWEEN '1970-01-02' AND '2021-12-31'").count()
    lost = {check: n for check, n in sound.items() if n and not check.startswith("key:")}
    assert lost == ({"ref:date": outside} if outside else {})

    first = fact.filter("date BETWEEN '1970-01-02' AND '2021-12-31'").first()
    city = fact.filter("city_id IS NOT NULL").first()["city_id"]
    in_city = fact.filter(f"city_id = {city}").count() + (first["city_id"] == city)
    tables["fact_incidents"] = fact.union(fact.filter(f"incident_id = {first['incident_id']}"))
    tables["dim_cities"] = tables["dim_cities"].filter(f"city_id != {city}")
    coded = fact.filter("attack_type_id IS NOT NULL").first()["incident_id"]
    tables["fact_all_attack_types"] = tables["fact_all_attack_types"].filter(f"incident_id != {coded}")
    publish(tables, f"{out_dir}/damaged")
    found = {r["check"]: r["violations"] for r in jobs.audit_published_star(spark, f"{out_dir}/damaged").collect()}
    changed = {check: n - sound[check] for check, n in found.items() if n != sound[check]}
    assert changed == {"key:fact_incidents": 1, "ref:city_id": in_city, "group_totals": 1, "attack_slots": 1}
