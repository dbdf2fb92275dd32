"""Reference SQL (DuckDB dialect) for the integrity checks."""

from stellate.plans.star_sql import STAR_CTE

_KEYS = [
    ("dim_dates", "date"),
    ("dim_countries", "country_id"),
    ("dim_regions", "region_id"),
    ("dim_states", "state_id"),
    ("dim_cities", "city_id"),
    ("dim_attack_types", "attack_type_id"),
    ("dim_target_type", "target_type_id"),
    ("dim_target_subtype", "target_subtype_id"),
    ("dim_weapon_type", "weap_type_id"),
    ("dim_weapon_subtype", "weap_subtype_id"),
    ("dim_prop_dam_extent", "prop_dam_extent_id"),
    ("dim_hostkid_outcome", "hostkid_outcome_id"),
    ("dim_group_names", "group_name_id"),
    ("fact_incidents", "incident_id"),
]

_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
    CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem, count(*) AS n_rows
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in _KEYS
)

CHECKS_CTE = (
    STAR_CTE
    + f""",
key_violations AS ({_VIOLATIONS}),
group_mapping AS (
    SELECT DISTINCT k.group_name, g.group_name_id, g.group_name_id IS NOT NULL AS matched
    FROM kept k LEFT JOIN dim_group_names g ON k.group_name = g.group_name
),
actual_groups AS (
    SELECT group_name, count(*) AS actual_incidents, CAST(sum(n_kills) AS BIGINT) AS actual_deaths
    FROM kept GROUP BY group_name
),
group_totals AS (
    SELECT coalesce(a.group_name, g.group_name) AS group_name, a.actual_incidents, a.actual_deaths,
        g.n_terror_attacks AS expected_incidents, g.n_deaths AS expected_deaths,
        (a.actual_incidents IS NOT DISTINCT FROM g.n_terror_attacks)
            AND (a.actual_deaths IS NOT DISTINCT FROM g.n_deaths) AS agrees
    FROM actual_groups a FULL JOIN dim_group_names g ON a.group_name IS NOT DISTINCT FROM g.group_name
),
slot_check AS (
    SELECT f.filled_slots, b.bridge_rows, f.filled_slots = b.bridge_rows AS matches
    FROM (SELECT count(attack_type_id) + count(attack_type2_id) + count(attack_type3_id) AS filled_slots
          FROM cleared) f,
         (SELECT count(*) AS bridge_rows FROM fact_all_attack_types) b
)"""
)

KEY_VIOLATIONS_SQL = f"WITH {CHECKS_CTE}\nSELECT * FROM key_violations"

GROUP_MAPPING_CHECK_SQL = f"WITH {CHECKS_CTE}\nSELECT * FROM group_mapping"

GROUP_TOTALS_RECONCILE_SQL = f"WITH {CHECKS_CTE}\nSELECT * FROM group_totals"

ATTACK_SLOT_COUNT_CHECK_SQL = f"WITH {CHECKS_CTE}\nSELECT * FROM slot_check"

_KEY_NAMES = ", ".join(f"('key:{t}')" for t, _ in _KEYS)

STAR_INTEGRITY_REPORT_SQL = f"""WITH {CHECKS_CTE},
checks AS (
    SELECT n."check", coalesce(v.violations, 0) AS violations
    FROM (VALUES {_KEY_NAMES}) n("check")
    LEFT JOIN (SELECT 'key:' || table_name AS "check", count(*) AS violations FROM key_violations GROUP BY 1) v
        ON n."check" = v."check"
    UNION ALL
    SELECT 'group_mapping', count(*) FILTER (WHERE n_ids <> 1)
    FROM (SELECT group_name, count(group_name_id) AS n_ids FROM group_mapping
          WHERE group_name IS NOT NULL GROUP BY group_name)
    UNION ALL
    SELECT 'group_totals', count(*) FILTER (WHERE NOT agrees) FROM group_totals
    UNION ALL
    SELECT 'attack_slots', CASE WHEN matches THEN 0 ELSE 1 END FROM slot_check
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""
