"""Saved selections against a brute-force evaluation on built rows, with a
NULL list, an empty list, repeated values and codes no incident has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stellate.plans import selections

KEPT = [
    # country, group, date, attack, target, deaths, hostage outcome, attack slots 2 and 3
    (1, "Red", dt.date(2001, 1, 1), 1, 1, 5, None, None, None),
    (1, "Blue", dt.date(2002, 1, 1), 2, 1, None, 1, 3, 3),
    (2, "Red", dt.date(2001, 6, 1), 1, 2, 3, None, 1, None),
    (2, None, None, 3, 2, 0, 2, None, 4),
    (3, "Unknown", dt.date(2003, 1, 1), 2, 3, 10, None, 2, None),
]
SELECTIONS = [
    (1, "global", None, None, None, None, None),
    (2, "country", [1, 1, 2], None, None, None, None),
    (3, "group", None, ["Red"], [2001], None, None),
    (4, "country", [2], None, None, [], None),
    (5, "global", None, None, [1999], None, None),
    (6, "country", [99], None, None, None, [1, 2]),
    (7, "global", None, None, None, [1, 2], [1]),
]


def _brute(sel):
    _, _, countries, groups, years, attacks, targets = sel
    chosen = [
        k for k in KEPT
        if (countries is None or k[0] in countries) and (groups is None or k[1] in groups)
        and (years is None or (k[2] is not None and k[2].year in years))
        and (attacks is None or k[3] in attacks) and (targets is None or k[4] in targets)
    ]
    if not chosen:
        return None, None, None
    deaths = [k[5] for k in chosen if k[5] is not None]
    bridge = sum(1 + (k[7] is not None and k[7] != k[3]) + (k[8] is not None and k[8] not in (k[3], k[7]))
                 for k in chosen)
    kidnapped = sum(1 for k in chosen if k[6] is not None)
    return len(chosen), (sum(deaths) if deaths else None), kidnapped / bridge * 100


def test_selection_totals_match_brute_force(spark):
    kept = spark.createDataFrame(
        KEPT,
        "country_id int, group_name string, date date, attack_type_id int, target_type_id int, n_kills int, "
        "hostkid_outcome_id int, attack_type2_id int, attack_type3_id int",
    )
    sel = spark.createDataFrame(
        SELECTIONS,
        "selection_id long, view string, country_ids array<int>, group_names array<string>, years array<int>, "
        "attack_type_ids array<int>, target_type_ids array<int>",
    )
    got = {r.selection_id: (r.incidents, r.deaths, r.kidnapping_pct)
           for r in selections.selection_totals(selections.incident_cells(kept),
                                                selections.normalized_selections(sel)).collect()}
    assert got == {s[0]: _brute(s) for s in SELECTIONS}


def test_slice_incidents_lifts_and_reads_bridge(spark):
    kept = spark.createDataFrame(
        KEPT,
        "country_id int, group_name string, date date, attack_type_id int, target_type_id int, n_kills int, "
        "hostkid_outcome_id int, attack_type2_id int, attack_type3_id int",
    ).withColumn("incident_id", F.monotonically_increasing_id())
    def ids(df):
        return sorted((r.country_id, r.attack_type_id) for r in df.collect())

    assert ids(selections.slice_incidents(kept, {"country_id": [1, 2], "attack_type_id": [1]})) == [(1, 1), (2, 1)]
    assert ids(selections.slice_incidents(kept, {"attack_type_id": [3]}, attack_via="bridge")) == [(1, 2), (2, 3)]
    assert ids(selections.slice_incidents(kept, {"attack_type_id": [3], "year": [2002]}, ignore=("attack_type_id",))) == [(1, 2)]
    assert selections.slice_incidents(kept, {"group_name": []}).count() == 0
    assert selections.slice_incidents(kept, {"group_name": None}).count() == len(KEPT)
