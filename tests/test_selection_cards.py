"""Selection cards against a brute-force evaluation over the golden rows:
attack cards rank every attack type with the attack list lifted and show only
listed types; target cards likewise; totals use every list."""

from __future__ import annotations

import math

import pytest

from stellate.plans import clean, selections
from stellate.plans.cells import ViewTables, build_cells
from stellate.plans.star import Star
from golden_rows import golden_raw

SELECTIONS = [
    (1, "global", None, None, None, None, None),
    (2, "country", [1], None, None, None, None),
    (3, "country", [1, 2], None, None, [1, 3], None),
    (4, "group", None, ["Red"], None, None, [1]),
    (5, "global", None, None, [1980, 1990], None, None),
    (6, "country", [2], None, None, [], None),
]


def _pct(part, total, suffix):
    if total in (None, 0) or part is None:
        return suffix
    value = part / total * 100
    return f"{math.floor(value + 0.5):,}{suffix}"


def _brute(kept, attack_labels, target_labels, sel):
    _, _, countries, groups, years, attacks, targets = sel

    def keep(k, lift=()):
        return ((countries is None or "c" in lift or k.country_id in countries)
                and (groups is None or "g" in lift or k.group_name in groups)
                and (years is None or "y" in lift or (k.date is not None and k.date.year in years))
                and (attacks is None or "a" in lift or k.attack_type_id in attacks)
                and (targets is None or "t" in lift or k.target_type_id in targets))

    def cards(code_of, labels, visible, lift):
        deaths = {code: None for code in labels}
        for k in kept:
            if keep(k, lift) and code_of(k) is not None:
                d = deaths[code_of(k)]
                deaths[code_of(k)] = (d or 0) + k.n_kills if k.n_kills is not None else d
        rank = {c: 1 + sum(1 for o in deaths if (deaths[o] or 0) > (deaths[c] or 0)) for c in deaths}
        shown = [c for c in deaths if visible is None or c in visible]
        top = max((lab for c in shown if rank[c] == 1 for lab in labels[c]), default=None)
        known = [deaths[c] for c in shown if deaths[c] is not None]
        pct = _pct(max(known) if known else None, sum(known) if known else None, "% ")
        return deaths, rank, shown, top, pct

    a_deaths, a_rank, a_shown, top_attack, top_attack_pct = cards(
        lambda k: k.attack_type_id, attack_labels, attacks, ("a",))
    _, _, _, top_target, top_target_pct = cards(lambda k: k.target_type_id, target_labels, targets, ("t",))
    chosen = [k for k in kept if keep(k)]
    incidents = len(chosen) or None
    return incidents, top_attack, top_attack_pct, top_target, top_target_pct


@pytest.fixture(scope="module")
def cards(spark):
    star = Star(spark, clean.clean_incidents(golden_raw(spark)))
    sel = spark.createDataFrame(
        SELECTIONS,
        "selection_id long, view string, country_ids array<int>, group_names array<string>, years array<int>, "
        "attack_type_ids array<int>, target_type_ids array<int>",
    )
    kept = star.kept.collect()
    attack_labels, target_labels = {}, {}
    for r in star["dim_attack_types"].collect():
        attack_labels.setdefault(r.attack_type_id, []).append(r.attack_type)
    for r in star["dim_target_type"].collect():
        if r.target_type_id is not None:
            target_labels.setdefault(r.target_type_id, []).append(r.target_type)
    got = {r.selection_id: r for r in selections.selection_cards(ViewTables(build_cells(star.kept)), sel, star["dim_dates"]).collect()}
    return kept, attack_labels, target_labels, got


@pytest.mark.parametrize("sel", SELECTIONS, ids=[str(s[0]) for s in SELECTIONS])
def test_cards_match_brute_force(cards, sel):
    kept, attack_labels, target_labels, got = cards
    row = got[sel[0]]
    assert (row.incidents, row.top_attack, row.top_attack_pct, row.top_target, row.top_target_pct) == _brute(
        kept, attack_labels, target_labels, sel
    )
