"""Reference SQL (DuckDB dialect) for the dashboard measures and views.

Direct form: every entity is paired with every member code by a cross join,
and ranks are plain RANK() windows."""

from stellate.plans.star_sql import STAR_CTE


def pct_text(part: str, total: str, suffix: str) -> str:
    """Whole-percent text of part / total * 100 with thousands separators."""
    return (
        f"coalesce(format('{{:,}}', CAST(round(CAST({part} AS DOUBLE) / nullif(CAST({total} AS DOUBLE), 0) * 100) "
        f"AS BIGINT)), '') || '{suffix}'"
    )


def measure_ctes(key: str, kept: str, fact: str, bridge: str, entities: str) -> str:
    """Per-entity measure CTEs; ``key`` names the entity column of each source."""
    return f""",
m_entities AS ({entities}),
m_attack_ranks AS (
    SELECT e.{key}, a.attack_type_id, d.deaths,
        rank() OVER (PARTITION BY e.{key} ORDER BY coalesce(d.deaths, 0) DESC) AS attack_rank
    FROM m_entities e
    CROSS JOIN (SELECT DISTINCT attack_type_id FROM dim_attack_types WHERE attack_type_id IS NOT NULL) a
    LEFT JOIN (
        SELECT {key}, attack_type_id, CAST(sum(n_kills) AS BIGINT) AS deaths FROM {kept}
        WHERE attack_type_id IS NOT NULL GROUP BY {key}, attack_type_id
    ) d ON d.{key} = e.{key} AND d.attack_type_id = a.attack_type_id
),
m_target_ranks AS (
    SELECT e.{key}, t.target_type_id, d.deaths,
        rank() OVER (PARTITION BY e.{key} ORDER BY coalesce(d.deaths, 0) DESC) AS target_rank
    FROM m_entities e
    CROSS JOIN (SELECT DISTINCT target_type_id FROM dim_target_type WHERE target_type_id IS NOT NULL) t
    LEFT JOIN (
        SELECT {key}, target_type_id, CAST(sum(n_kills) AS BIGINT) AS deaths FROM {kept}
        WHERE target_type_id IS NOT NULL GROUP BY {key}, target_type_id
    ) d ON d.{key} = e.{key} AND d.target_type_id = t.target_type_id
),
m_totals AS (
    SELECT {key}, count(*) AS incidents, CAST(sum(n_kills) AS BIGINT) AS deaths FROM {kept} GROUP BY {key}
),
m_kidnapping AS (
    SELECT n.{key}, n.kidnapped, coalesce(b.bridge_rows, 0) AS bridge_rows,
        CAST(n.kidnapped AS DOUBLE) / nullif(CAST(b.bridge_rows AS DOUBLE), 0) * 100 AS kidnapping_pct
    FROM (SELECT {key}, count(hostkid_outcome_id) AS kidnapped FROM {fact} GROUP BY {key}) n
    LEFT JOIN (SELECT {key}, count(*) AS bridge_rows FROM {bridge} GROUP BY {key}) b ON n.{key} = b.{key}
),
m_top_attack AS (
    SELECT s.{key}, l.top_attack, {pct_text('s.m', 's.t', '% ')} AS top_attack_pct
    FROM (SELECT {key}, max(deaths) AS m, sum(deaths) AS t FROM m_attack_ranks GROUP BY {key}) s
    LEFT JOIN (
        SELECT r.{key}, max(d.attack_type) AS top_attack FROM m_attack_ranks r
        JOIN dim_attack_types d ON r.attack_type_id = d.attack_type_id WHERE r.attack_rank = 1 GROUP BY r.{key}
    ) l ON s.{key} = l.{key}
),
m_top_target AS (
    SELECT s.{key}, l.top_target, {pct_text('s.m', 's.t', '% ')} AS top_target_pct
    FROM (SELECT {key}, max(deaths) AS m, sum(deaths) AS t FROM m_target_ranks GROUP BY {key}) s
    LEFT JOIN (
        SELECT r.{key}, max(d.target_type) AS top_target FROM m_target_ranks r
        JOIN dim_target_type d ON r.target_type_id = d.target_type_id WHERE r.target_rank = 1 GROUP BY r.{key}
    ) l ON s.{key} = l.{key}
),
m_top_two AS (
    SELECT a.{key}, {pct_text('a.top2', 'n.den', '%')} AS top2_attack_pct,
        coalesce(f.label, '') || ' Or ' || coalesce(s.label, '') AS top2_attacks
    FROM (SELECT {key}, sum(CASE WHEN attack_rank <= 2 THEN deaths END) AS top2 FROM m_attack_ranks GROUP BY {key}) a
    LEFT JOIN (SELECT {key}, sum(deaths) AS den FROM m_target_ranks GROUP BY {key}) n ON a.{key} = n.{key}
    LEFT JOIN (
        SELECT r.{key}, max(d.attack_type) AS label FROM m_attack_ranks r
        JOIN dim_attack_types d ON r.attack_type_id = d.attack_type_id WHERE r.attack_rank = 1 GROUP BY r.{key}
    ) f ON a.{key} = f.{key}
    LEFT JOIN (
        SELECT r.{key}, max(d.attack_type) AS label FROM m_attack_ranks r
        JOIN dim_attack_types d ON r.attack_type_id = d.attack_type_id WHERE r.attack_rank = 2 GROUP BY r.{key}
    ) s ON a.{key} = s.{key}
)"""


COUNTRY_CTE = STAR_CTE + measure_ctes(
    "country_id", "kept", "fact_incidents", "fact_all_attack_types", "SELECT DISTINCT country_id FROM kept"
)

CARDS_CTE = """,
country_labels AS (
    SELECT country_id, CASE WHEN count(*) = 1 THEN max(country) END AS country FROM dim_countries GROUP BY country_id
),
group_cards AS (
    SELECT g.group_name_id,
        'Deadliest Terror Attack by ' || coalesce(g.group_name, '') AS group_worst_title,
        'City: ' || coalesce(c.city, '') AS group_worst_city,
        ' ' || coalesce(strftime(c.date, '%Y-%m-%d'), '') AS group_worst_date,
        c.summary AS group_worst_summary,
        'Deaths: ' || coalesce(CAST(c.deaths AS VARCHAR), '') AS group_worst_deaths
    FROM dim_group_names g
    LEFT JOIN (
        SELECT b.group_name_id, max(ci.city) AS city, max(b.date) AS date, max(b.n_kills) AS deaths,
            max(f.summary) AS summary
        FROM fact_deadliest_attacks_by_group b
        LEFT JOIN dim_cities ci ON b.city_id = ci.city_id
        LEFT JOIN fact_incidents f ON b.incident_id = f.incident_id
        GROUP BY b.group_name_id
    ) c ON g.group_name_id = c.group_name_id
)"""

TOTALS_BY_COUNTRY_SQL = f"WITH {COUNTRY_CTE}\nSELECT country_id, incidents, deaths FROM m_totals"

KIDNAPPING_PCT_BY_COUNTRY_SQL = (
    f"WITH {COUNTRY_CTE}\nSELECT country_id, kidnapped, bridge_rows, kidnapping_pct FROM m_kidnapping"
)

ATTACK_TYPE_DEATH_RANKS_SQL = (
    f"WITH {COUNTRY_CTE}\nSELECT country_id, attack_type_id, deaths, attack_rank FROM m_attack_ranks"
)

TARGET_TYPE_DEATH_RANKS_SQL = (
    f"WITH {COUNTRY_CTE}\nSELECT country_id, target_type_id, deaths, target_rank FROM m_target_ranks"
)

TOP_ATTACK_TYPE_BY_COUNTRY_SQL = f"WITH {COUNTRY_CTE}\nSELECT country_id, top_attack, top_attack_pct FROM m_top_attack"

TOP_TARGET_TYPE_BY_COUNTRY_SQL = f"WITH {COUNTRY_CTE}\nSELECT country_id, top_target, top_target_pct FROM m_top_target"

TOP_TWO_ATTACK_TYPES_BY_COUNTRY_SQL = (
    f"WITH {COUNTRY_CTE}\nSELECT country_id, top2_attack_pct, top2_attacks FROM m_top_two"
)

GROUP_DEADLIEST_CARDS_SQL = (
    f"WITH {STAR_CTE}{CARDS_CTE}\nSELECT group_name_id, group_worst_title, group_worst_city, group_worst_date, "
    "group_worst_summary, group_worst_deaths FROM group_cards"
)

GLOBAL_VIEW_PROFILE_SQL = f"""WITH {STAR_CTE},
kept_s AS (SELECT *, 1 AS scope FROM kept),
fact_s AS (SELECT *, 1 AS scope FROM fact_incidents),
bridge_s AS (SELECT *, 1 AS scope FROM fact_all_attack_types){measure_ctes(
    "scope", "kept_s", "fact_s", "bridge_s", "SELECT 1 AS scope"
)}
SELECT t.incidents, t.deaths, k.kidnapping_pct, a.top_attack, a.top_attack_pct, w.top2_attack_pct,
    w.top2_attacks, g.top_target, g.top_target_pct,
    CASE WHEN (SELECT count(*) FROM dim_countries) > 1 THEN 'Terror Attacks Globally by City'
        ELSE 'Terror Attacks in ' || coalesce((SELECT CASE WHEN count(DISTINCT country) = 1 THEN max(country) END
            FROM dim_countries), '') || ' by City' END AS city_title,
    CASE WHEN (SELECT count(*) FROM dim_countries) > 1 THEN 'Terror Attacks Globally by Year'
        ELSE 'Terror Attacks in ' || coalesce((SELECT CASE WHEN count(DISTINCT country) = 1 THEN max(country) END
            FROM dim_countries), '') || ' by Year' END AS year_title
FROM m_totals t
LEFT JOIN m_kidnapping k ON t.scope = k.scope
LEFT JOIN m_top_attack a ON t.scope = a.scope
LEFT JOIN m_top_two w ON t.scope = w.scope
LEFT JOIN m_top_target g ON t.scope = g.scope"""

GROUP_VIEW_PROFILES_SQL = f"""WITH {STAR_CTE}{CARDS_CTE}
SELECT g.group_name_id, g.group_name, g.n_terror_attacks AS incidents, g.n_deaths AS deaths,
    c.group_worst_title, c.group_worst_city, c.group_worst_date, c.group_worst_deaths, c.group_worst_summary,
    coalesce(g.group_name, '') || ' Analysis' AS group_title,
    coalesce(g.group_name, '') || ' Deaths and Terror Attacks by Year' AS group_year_title
FROM dim_group_names g LEFT JOIN group_cards c ON g.group_name_id = c.group_name_id"""
