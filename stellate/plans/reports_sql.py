"""Reference SQL (DuckDB dialect) for the report queries; calendar years come
from a join with the calendar, ranks from global RANK() windows, drill-downs
from ROLLUP."""

from stellate.plans.star_sql import STAR_CTE

YEARED_CTE = (
    STAR_CTE
    + """,
kept_y AS (SELECT k.*, d.year AS cal_year FROM kept k LEFT JOIN dim_dates d ON k.date = d.date)"""
)

MEASURES = "count(*) AS incidents, CAST(sum(n_kills) AS BIGINT) AS deaths"

GLOBAL_YEARLY_TREND_SQL = f"WITH {YEARED_CTE}\nSELECT cal_year AS year, {MEASURES} FROM kept_y GROUP BY cal_year"

YEARLY_TREND_BY_COUNTRY_SQL = (
    f"WITH {YEARED_CTE}\nSELECT country_id, cal_year AS year, {MEASURES} FROM kept_y GROUP BY country_id, cal_year"
)

GROUP_YEARLY_TREND_SQL = (
    f"WITH {YEARED_CTE}\nSELECT group_name, cal_year AS year, {MEASURES} FROM kept_y GROUP BY group_name, cal_year"
)

GROUP_COUNTRY_ACTIVITY_SQL = (
    f"WITH {STAR_CTE}\nSELECT group_name, country_id, {MEASURES} FROM kept GROUP BY group_name, country_id"
)

DEATHS_BY_COUNTRY_YEAR_ATTACK_SQL = (
    f"WITH {YEARED_CTE}\nSELECT country_id, cal_year AS year, attack_type_id, {MEASURES} FROM kept_y "
    "GROUP BY country_id, cal_year, attack_type_id"
)

CITY_BREAKDOWN_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT f.country_id, f.city_id, c.city, count(*) AS incidents, CAST(sum(f.n_kills) AS BIGINT) AS deaths
FROM fact_incidents f LEFT JOIN dim_cities c ON f.city_id = c.city_id
GROUP BY f.country_id, f.city_id, c.city"""

WEAPON_TYPE_BREAKDOWN_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT k.country_id, k.weap_type1_id, w.weap_type, count(*) AS incidents, CAST(sum(k.n_kills) AS BIGINT) AS deaths
FROM kept k
LEFT JOIN (SELECT weap_type_id, max(weap_type) AS weap_type FROM dim_weapon_type GROUP BY weap_type_id) w
    ON k.weap_type1_id = w.weap_type_id
GROUP BY k.country_id, k.weap_type1_id, w.weap_type"""

ATTACK_TYPE_DEATHS_VIA_BRIDGE_SQL = f"""WITH {STAR_CTE}
SELECT b.country_id, b.attack_type_id, count(DISTINCT b.incident_id) AS incidents,
    CAST(sum(k.n_kills) AS BIGINT) AS deaths
FROM fact_all_attack_types b JOIN kept k ON b.incident_id = k.incident_id
GROUP BY b.country_id, b.attack_type_id"""

TOP_COUNTRIES_BY_INCIDENTS_SQL = f"""WITH {STAR_CTE}
SELECT * FROM (
    SELECT country_id, {MEASURES}, rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM kept GROUP BY country_id
) WHERE rank <= 10"""

TOP_GROUPS_BY_INCIDENTS_SQL = f"""WITH {STAR_CTE}
SELECT * FROM (
    SELECT group_name, {MEASURES}, rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM kept WHERE group_name IS NOT NULL AND group_name <> 'Unknown' GROUP BY group_name
) WHERE rank <= 10"""

YEARLY_COUNTRY_RANKS_SQL = f"""WITH {YEARED_CTE}
SELECT cal_year AS year, country_id, count(*) AS incidents,
    rank() OVER (PARTITION BY cal_year ORDER BY count(*) DESC) AS rank
FROM kept_y GROUP BY cal_year, country_id"""

GEOGRAPHY_DRILLDOWN_SQL = f"""WITH {STAR_CTE}
SELECT CAST(4 - grouping(region_id) - grouping(country_id) - grouping(state_id) - grouping(city_id) AS INTEGER)
        AS level,
    region_id, country_id, state_id, city_id, {MEASURES}
FROM fact_incidents GROUP BY ROLLUP (region_id, country_id, state_id, city_id)"""

CALENDAR_DRILLDOWN_SQL = f"""WITH {STAR_CTE},
parts AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, n_kills FROM kept)
SELECT CAST(3 - grouping(year) - grouping(month) - grouping(day) AS INTEGER) AS level, year, month, day, {MEASURES}
FROM parts GROUP BY ROLLUP (year, month, day)"""

INCIDENTS_BY_WEEKDAY_SQL = f"""WITH {STAR_CTE}
SELECT w.weekday_num, w.weekday_name, count(k.incident_id) AS incidents, CAST(sum(k.n_kills) AS BIGINT) AS deaths
FROM (SELECT DISTINCT weekday_num, weekday_name FROM dim_dates) w
LEFT JOIN dim_dates d ON d.weekday_num = w.weekday_num
LEFT JOIN kept k ON k.date = d.date
GROUP BY w.weekday_num, w.weekday_name"""

REGIONAL_YEARLY_CASUALTIES_SQL = f"""WITH {YEARED_CTE}
SELECT region_id, cal_year AS year, {MEASURES}, CAST(sum(n_wounded) AS BIGINT) AS wounded,
    count(*) FILTER (WHERE success = 1) AS successful
FROM kept_y GROUP BY region_id, cal_year"""

ATTACK_SUCCESS_RATES_SQL = f"""WITH {STAR_CTE}
SELECT attack_type_id, count(*) AS incidents, count(*) FILTER (WHERE success = 1) AS successful,
    count(*) FILTER (WHERE suicide = 1) AS suicide,
    CAST(count(*) FILTER (WHERE success = 1) AS DOUBLE) / count(*) * 100 AS success_pct
FROM kept GROUP BY attack_type_id"""

GROUP_ACTIVITY_SPAN_SQL = f"""WITH {YEARED_CTE}
SELECT group_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT cal_year) AS active_years,
    count(DISTINCT country_id) AS countries, count(*) AS incidents
FROM kept_y GROUP BY group_name"""

PROPERTY_DAMAGE_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT k.country_id, k.prop_dam_extent_id, e.prop_dam_extent, count(*) AS incidents,
    count(k.prop_value) AS valued, sum(k.prop_value) AS prop_value_sum
FROM kept k
LEFT JOIN (SELECT prop_dam_extent_id, max(prop_dam_extent) AS prop_dam_extent FROM dim_prop_dam_extent
           GROUP BY prop_dam_extent_id) e ON k.prop_dam_extent_id = e.prop_dam_extent_id
GROUP BY k.country_id, k.prop_dam_extent_id, e.prop_dam_extent"""

TARGET_SUBTYPE_BREAKDOWN_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT k.country_id, k.target_subtype_id, t.target_subtype, {MEASURES}
FROM kept k
LEFT JOIN (SELECT target_subtype_id, max(target_subtype) AS target_subtype FROM dim_target_subtype
           GROUP BY target_subtype_id) t ON k.target_subtype_id = t.target_subtype_id
GROUP BY k.country_id, k.target_subtype_id, t.target_subtype"""

WEAPON_PAIRS_BY_GROUP_SQL = f"""WITH {STAR_CTE},
pairs AS (
    SELECT incident_id, group_name, weap_type1_id AS weap_type_id, weap_subtype1_id AS weap_subtype_id FROM kept
    UNION
    SELECT incident_id, group_name, weap_type2_id, weap_subtype2_id FROM kept WHERE weap_type2_id IS NOT NULL
)
SELECT group_name, weap_type_id, weap_subtype_id, count(*) AS incidents
FROM pairs GROUP BY group_name, weap_type_id, weap_subtype_id"""

CASUALTY_SEVERITY_BANDS_SQL = f"""WITH {STAR_CTE}
SELECT country_id,
    CASE WHEN n_kills IS NULL THEN 'unknown' WHEN n_kills = 0 THEN 'none' WHEN n_kills <= 10 THEN '1-10'
         WHEN n_kills <= 100 THEN '11-100' ELSE 'over 100' END AS band,
    {MEASURES}
FROM kept GROUP BY ALL"""

REPEAT_TARGET_CITIES_SQL = f"""WITH {YEARED_CTE}
SELECT group_name, city, list_sort(list(DISTINCT cal_year) FILTER (WHERE cal_year IS NOT NULL)) AS years,
    count(DISTINCT cal_year) AS n_years, count(*) AS incidents
FROM kept_y
WHERE group_name IS NOT NULL AND group_name <> 'Unknown' AND city IS NOT NULL
GROUP BY group_name, city
HAVING count(DISTINCT cal_year) >= 2"""

ATTACK_TYPE_TREND_BY_REGION_SQL = (
    f"WITH {YEARED_CTE}\nSELECT region_id, cal_year AS year, attack_type_id, {MEASURES} FROM kept_y "
    "GROUP BY region_id, cal_year, attack_type_id"
)
