"""Eight hand-sized raw reports whose star tables and measures were worked
out by hand; shared by the golden-case tests."""

from __future__ import annotations

import datetime as dt

from stellate import schema

# (src_row_id, y, m, d, country id, country, region, state, city, summary,
#  attack slots, target, weapon slots, group, n_kills, hostage outcome)
ROWS = [
    (1, 1970, 0, 0, 1, "A", 1, "North", "Alpha", "s1", (1, None, None), 1, (5, None), "Red", 10, None),
    (2, 1970, 1, 1, 1, "A", 1, "North", "Alpha", "s1", (1, None, None), 1, (5, None), "Red", 10, None),
    (3, 1980, 5, 2, 1, "A", 1, "North", "Unknown", "s3", (2, 2, 2), 2, (5, None), "Red", 50, None),
    (4, 1980, 5, 3, 1, "A", 1, "South", "Alpha", None, (2, 1, 1), 1, (5, 6), "Blue", 20, 1),
    (5, 1990, 7, 0, 2, "B", 1, "Unknown", "Beta", "s5", (3, None, None), 2, (6, 5), "Blue", 0, None),
    (6, 1991, 1, 1, 3, "C", 2, "West", "Alpha", "s6", (3, None, None), 1, (6, None), "Unknown", None, None),
    (7, 1992, 1, 1, None, None, 2, "West", "Gamma", "s7", (1, None, None), 1, (5, None), "Red", 99, None),
    (8, 1993, 3, 3, 2, "B", 1, "East", "Beta", "s8", (1, 3, None), 1, (5, None), "Red", None, None),
]


def _label(prefix, code):
    return None if code is None else f"{prefix} {code}"


def golden_raw(spark):
    """The eight hand-sized raw reports as a DataFrame."""
    records = []
    for (rid, y, m, d, cid, cname, reg, state, city, summary, attacks, target, weapons, group, kills,
         outcome) in ROWS:
        row = {n: None for n in schema.RAW_NAMES}
        row.update(
            year=y, month=m, day=d, country_id=cid, country=cname, region_id=reg, region=f"R{reg}",
            state=state, city=city, summary=summary, attack_type_id=attacks[0], attack_type=_label("Attack", attacks[0]),
            attack_type2_id=attacks[1], attack_type2=_label("Attack", attacks[1]), attack_type3_id=attacks[2],
            attack_type3=_label("Attack", attacks[2]), target_type_id=target, target_type=_label("Target", target),
            weap_type1_id=weapons[0], weap_type1=_label("Weapon", weapons[0]), weap_type2_id=weapons[1],
            weap_type2=_label("Weapon", weapons[1]), group_name=group, n_kills=kills, hostkid_outcome_id=outcome,
            hostkid_outcome=_label("Outcome", outcome),
        )
        if rid in (1, 2):
            row.update(prop_value=-99.0, prop_dam_extent_id=4, prop_dam_extent=schema.MINOR_DAMAGE_LABEL)
        records.append(
            (rid, *[row[n] for n in schema.RAW_NAMES], dt.datetime(2020, 1, 1) + dt.timedelta(hours=rid))
        )
    return spark.createDataFrame(records, schema.raw_schema())
