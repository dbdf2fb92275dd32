"""Reference SQL (DuckDB dialect) for the cleaning queries.

Written in the direct form, with global windows, so that it checks the
scalable forms of the Spark plans independently. Each constant is a complete
query over the raw table ``incident_reports``. Fragments ending in ``_CTE``
are shared WITH clauses.
"""

# Repaired parts, date and status of every raw report.
REPAIRED_CTE = """
repaired AS (
    SELECT * REPLACE (
        CASE WHEN month = 0 THEN 1 ELSE month END AS month,
        CASE WHEN day = 0 THEN 1 ELSE day END AS day)
    FROM incident_reports
),
dated_all AS (
    SELECT *,
        try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
    FROM repaired
),
statused AS (
    SELECT *,
        CASE WHEN date IS NOT NULL THEN 'ok'
             WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing'
             ELSE 'impossible' END AS status
    FROM dated_all
)"""

KEY_LIST = """date, country_id, region_id, state, city, latitude, longitude, summary,
    attack_type_id, attack_type2_id, attack_type3_id, target_type_id, target_subtype_id,
    group_name, weap_type1_id, weap_subtype1_id, weap_type2_id, weap_subtype2_id,
    weap_detail, n_kills, n_wounded, prop_dam_extent_id, prop_value, hostkid_outcome_id"""

KEPT_COLUMN_LIST = """incident_id, src_row_id, date, year, month, day, country_id, country,
    region_id, region, state, city, latitude, longitude, location_description, summary,
    success, suicide, attack_type_id, attack_type, attack_type2_id, attack_type2,
    attack_type3_id, attack_type3, target_type_id, target_type, target_subtype_id,
    target_subtype, group_name, motive, guncertain1, individual, n_perps, n_perps_captured,
    weap_type1_id, weap_type1, weap_subtype1_id, weap_subtype1, weap_type2_id, weap_type2,
    weap_subtype2_id, weap_subtype2, weap_detail, n_kills, n_wounded, prop_dam,
    prop_dam_extent_id, prop_dam_extent, prop_value, prop_dam_desc, hostkid_outcome_id,
    hostkid_outcome, loaded_at"""

# Surviving reports, then the kept incidents with their ids.
KEPT_CTE = (
    REPAIRED_CTE
    + f""",
ranked_copies AS (
    SELECT *, row_number() OVER (PARTITION BY {KEY_LIST} ORDER BY src_row_id) AS copy_rn
    FROM statused WHERE status <> 'impossible'
),
survivors AS (SELECT * EXCLUDE (copy_rn, status) FROM ranked_copies WHERE copy_rn = 1),
kept_unnumbered AS (
    SELECT * EXCLUDE (country2_id, country2, hostkid, alternative_id, alternative) REPLACE (
        CASE WHEN state = 'Unknown' THEN NULL ELSE state END AS state,
        CASE WHEN city = 'Unknown' THEN NULL ELSE city END AS city,
        CASE WHEN prop_value < 0 THEN 0.0 ELSE prop_value END AS prop_value,
        CASE WHEN prop_dam_extent = 'Minor (likely < $1 million)' THEN 3
             ELSE prop_dam_extent_id END AS prop_dam_extent_id)
    FROM survivors
    WHERE country_id IS NOT NULL AND region_id IS NOT NULL
),
kept AS (
    SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST, src_row_id) AS incident_id, *
    FROM kept_unnumbered
)"""
)

REPAIRED_INCIDENT_DATES_SQL = "WITH " + REPAIRED_CTE + "\nSELECT src_row_id, date, status FROM statused"

IMPOSSIBLE_DATE_REPORTS_SQL = (
    "WITH " + REPAIRED_CTE + "\nSELECT src_row_id, year, month, day FROM statused WHERE status = 'impossible'"
)

DUPLICATE_REPORT_SURVIVORS_SQL = (
    "WITH "
    + REPAIRED_CTE
    + f"""
SELECT src_row_id,
    min(src_row_id) OVER (PARTITION BY {KEY_LIST}) AS survivor_id,
    count(*) OVER (PARTITION BY {KEY_LIST}) AS copies
FROM statused WHERE status <> 'impossible'"""
)

UNLOCATED_REPORTS_SQL = (
    "WITH "
    + KEPT_CTE
    + """
SELECT src_row_id, country_id, region_id, country FROM survivors
WHERE country_id IS NULL OR region_id IS NULL"""
)

INCIDENT_SEQUENCE_IDS_SQL = "WITH " + KEPT_CTE + "\nSELECT src_row_id, incident_id, date FROM kept"

CLEAN_INCIDENTS_SQL = "WITH " + KEPT_CTE + f"\nSELECT {KEPT_COLUMN_LIST} FROM kept"
