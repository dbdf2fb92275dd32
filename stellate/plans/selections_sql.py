"""Reference SQL (DuckDB dialect) for the saved-selection queries: every
selection joined with every kept incident on its list conditions."""

from stellate.plans.star_sql import STAR_CTE

SELECTION_TOTALS_SQL = f"""WITH {STAR_CTE},
bridge_counts AS (SELECT incident_id, count(*) AS bridge_rows FROM fact_all_attack_types GROUP BY incident_id),
matched AS (
    SELECT s.selection_id, k.incident_id, k.n_kills, k.hostkid_outcome_id, b.bridge_rows
    FROM view_selections s
    JOIN kept k ON (s.country_ids IS NULL OR list_contains(s.country_ids, k.country_id))
        AND (s.group_names IS NULL OR list_contains(s.group_names, k.group_name))
        AND (s.years IS NULL OR list_contains(s.years, CAST(year(k.date) AS INTEGER)))
        AND (s.attack_type_ids IS NULL OR list_contains(s.attack_type_ids, k.attack_type_id))
        AND (s.target_type_ids IS NULL OR list_contains(s.target_type_ids, k.target_type_id))
    LEFT JOIN bridge_counts b ON b.incident_id = k.incident_id
)
SELECT s.selection_id, nullif(count(m.incident_id), 0) AS incidents, CAST(sum(m.n_kills) AS BIGINT) AS deaths,
    CAST(count(m.hostkid_outcome_id) AS DOUBLE) / nullif(CAST(sum(m.bridge_rows) AS DOUBLE), 0) * 100
        AS kidnapping_pct
FROM view_selections s LEFT JOIN matched m ON s.selection_id = m.selection_id
GROUP BY s.selection_id"""

SELECTION_TITLES_SQL = f"""WITH {STAR_CTE},
visible AS (
    SELECT s.selection_id, count(c.country_id) AS n_rows,
        CASE WHEN count(DISTINCT c.country)
            + max(CASE WHEN c.country_id IS NOT NULL AND c.country IS NULL THEN 1 ELSE 0 END) = 1
            THEN max(c.country) END AS country
    FROM view_selections s
    LEFT JOIN dim_countries c ON s.country_ids IS NULL OR list_contains(s.country_ids, c.country_id)
    GROUP BY s.selection_id
),
one_group AS (
    SELECT s.selection_id, CASE WHEN count(DISTINCT g.group_name) = 1 THEN max(g.group_name) END AS group_name
    FROM view_selections s LEFT JOIN dim_group_names g ON list_contains(s.group_names, g.group_name)
    GROUP BY s.selection_id
),
one_year AS (
    SELECT s.selection_id, CASE WHEN count(DISTINCT d.year) = 1 THEN max(d.year) END AS year
    FROM view_selections s LEFT JOIN (SELECT DISTINCT year FROM dim_dates) d ON list_contains(s.years, d.year)
    GROUP BY s.selection_id
)
SELECT v.selection_id, v.country, g.group_name, CAST(y.year AS INTEGER) AS year,
    'Terrorism Analysis in ' || coalesce(v.country, '') AS country_title,
    coalesce(g.group_name, '') || ' Analysis' AS group_title,
    CASE WHEN v.n_rows > 1 THEN 'Terror Attacks Globally by City'
        ELSE 'Terror Attacks in ' || coalesce(v.country, '') || ' by City' END AS city_title,
    CASE WHEN v.n_rows > 1 THEN 'Terror Attacks Globally by Year'
        ELSE 'Terror Attacks in ' || coalesce(v.country, '') || ' by Year' END AS year_title,
    CASE WHEN v.n_rows > 1 THEN coalesce(g.group_name, '') || ' Deaths and Terror Attacks by Year'
        ELSE 'Terror Attacks in ' || coalesce(v.country, '') || ' by Year' END AS group_year_title
FROM visible v JOIN one_group g ON v.selection_id = g.selection_id JOIN one_year y ON v.selection_id = y.selection_id"""

SELECTION_BREAKDOWN_BY_CITY_SQL = f"""WITH {STAR_CTE}
SELECT s.selection_id, k.city, count(*) AS incidents, CAST(sum(k.n_kills) AS BIGINT) AS deaths
FROM view_selections s
JOIN kept k ON (s.country_ids IS NULL OR list_contains(s.country_ids, k.country_id))
    AND (s.group_names IS NULL OR list_contains(s.group_names, k.group_name))
    AND (s.years IS NULL OR list_contains(s.years, CAST(year(k.date) AS INTEGER)))
    AND (s.attack_type_ids IS NULL OR list_contains(s.attack_type_ids, k.attack_type_id))
    AND (s.target_type_ids IS NULL OR list_contains(s.target_type_ids, k.target_type_id))
GROUP BY s.selection_id, k.city"""
