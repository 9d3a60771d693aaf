"""Reference SQL (DuckDB dialect) for the analytical jobs, used by the tests.

Each statement restates one job's result over the raw tables registered as
views under their own names, building on the cleaning SQL.
"""

from plantpulse.plans.curation_sql import CURATED_CTES, MISSING_SQL, _instant, _number


def _half_up(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero to ``places`` decimals, exact on integers; NULL if den is 0."""
    scale = 10 ** places
    return (f"CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs(({num})::HUGEINT) * {scale} + abs(({den})::HUGEINT))"
            f" // (2 * abs(({den})::HUGEINT)))::DOUBLE / {scale} * sign({den}) END")


DAILY_LINE_QUALITY_SQL = CURATED_CTES + """
SELECT date_key, factory_id, line_id, SUM(defect_count)::BIGINT AS total_defects,
       SUM(defect_cost)::DECIMAL(24,2) AS total_defect_cost
FROM curated_defects GROUP BY ALL
"""

FACTORY_DAILY_DEFECTS_SQL = CURATED_CTES + """
SELECT date_key, factory_id, SUM(defect_count)::BIGINT AS total_defects FROM curated_defects GROUP BY ALL
"""

DEFECTS_BY_FACTORY_SQL = CURATED_CTES + """
SELECT factory_id, SUM(defect_count)::BIGINT AS total_defects FROM curated_defects GROUP BY ALL
"""

REAGGREGATE_LINE_QUALITY_SQL = CURATED_CTES + """
SELECT date_key, factory_id, line_id, SUM(defect_count)::BIGINT AS defects
FROM curated_defects WHERE date_key >= 20240101 GROUP BY ALL
"""

QUALITY_DRILL_DOWN_SQL = CURATED_CTES + """
SELECT CASE GROUPING(factory_id, line_id, machine_id) WHEN 7 THEN 'total' WHEN 3 THEN 'factory'
            WHEN 1 THEN 'line' ELSE 'machine' END AS level,
       factory_id, line_id, machine_id, COUNT(*)::BIGINT AS defect_rows, SUM(defect_count)::BIGINT AS defect_count,
       SUM(defect_cost)::DECIMAL(24,2) AS defect_cost
FROM curated_defects WHERE factory_id IS NOT NULL
GROUP BY GROUPING SETS ((), (factory_id), (factory_id, line_id), (factory_id, line_id, machine_id))
"""

LINE_DEFECTS_IN_RANGE_SQL = CURATED_CTES + """
SELECT date_key, factory_id, line_id, defect_count FROM curated_defects
WHERE date_key BETWEEN 20240101 AND 20240131 AND factory_id = 'F001' AND line_id = 'L01'
"""

FACTORY_MOVING_AVERAGE_SQL = CURATED_CTES + """
, f AS (SELECT date_key, factory_id, SUM(defect_count)::BIGINT AS total_defects FROM curated_defects GROUP BY ALL)
SELECT date_key, factory_id, total_defects,
       AVG(total_defects) OVER (PARTITION BY factory_id ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS ma_7d_defects
FROM f
"""

CALENDAR_MOVING_AVERAGE_SQL = CURATED_CTES + """
, f AS (SELECT date_key, factory_id, SUM(defect_count)::BIGINT AS total_defects,
               strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d FROM curated_defects GROUP BY ALL)
SELECT date_key, factory_id, total_defects,
       AVG(total_defects) OVER (PARTITION BY factory_id ORDER BY d
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS ma_7d_calendar
FROM f
"""

DEFECT_SPIKE_DAYS_SQL = CURATED_CTES + """
, l AS (SELECT date_key, factory_id, line_id, SUM(defect_count)::BIGINT AS t,
               strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d
        FROM curated_defects WHERE factory_id IS NOT NULL GROUP BY ALL),
  firsts AS (SELECT factory_id, line_id, MIN(d) AS first_d FROM l GROUP BY ALL),
  s AS (SELECT a.date_key, a.factory_id, a.line_id, a.t, a.d,
               COALESCE(SUM(b.t), 0)::HUGEINT AS s, COALESCE(SUM(b.t * b.t), 0)::HUGEINT AS q
        FROM l a LEFT JOIN l b ON a.factory_id = b.factory_id AND a.line_id = b.line_id
             AND b.d >= a.d - INTERVAL 28 DAYS AND b.d < a.d
        GROUP BY ALL)
SELECT s.date_key, s.factory_id, s.line_id, s.t AS total_defects, s.s / 28.0 AS baseline_mean,
       sqrt(greatest((28 * s.q - s.s * s.s)::DOUBLE, 0)) / 28.0 AS baseline_std
FROM s JOIN firsts USING (factory_id, line_id)
WHERE date_diff('day', firsts.first_d, s.d) >= 28
  AND 28 * s.t - s.s > 0 AND (28 * s.t - s.s) * (28 * s.t - s.s) > 9 * (28 * s.q - s.s * s.s)
"""

CATEGORY_PARETO_SQL = CURATED_CTES + f"""
, v AS (SELECT c.category_name, SUM(d.defect_count)::BIGINT AS defect_volume
        FROM curated_defects d JOIN (SELECT DISTINCT defect_code, category_name FROM defect_catalog) c
          ON d.defect_code = c.defect_code GROUP BY ALL),
  r AS (SELECT *, SUM(defect_volume) OVER ()::BIGINT AS total_defect_volume,
               SUM(defect_volume) OVER (ORDER BY defect_volume DESC, category_name
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM v)
SELECT category_name, defect_volume, total_defect_volume,
       {_half_up('100 * defect_volume', 'total_defect_volume', 2)} AS pct_of_total,
       {_half_up('100 * running', 'total_defect_volume', 2)} AS cumulative_pct
FROM r ORDER BY defect_volume DESC, category_name
"""

DOWNTIME_REASON_PARETO_SQL = f"""
WITH v AS (SELECT reason_code, COUNT(*)::BIGINT AS incidents, COALESCE(SUM(downtime_minutes), 0)::BIGINT AS m
           FROM downtime_log WHERE downtime_type = 'UNPLANNED' GROUP BY ALL),
  r AS (SELECT *, SUM(m) OVER ()::BIGINT AS total_minutes,
               SUM(m) OVER (ORDER BY m DESC, reason_code NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM v)
SELECT reason_code, incidents, m AS downtime_minutes, total_minutes,
       {_half_up('100 * m', 'total_minutes', 2)} AS pct_of_total,
       {_half_up('100 * running', 'total_minutes', 2)} AS cumulative_pct
FROM r ORDER BY m DESC, reason_code NULLS LAST
"""

MACHINE_MTTR_SQL = """
SELECT machine_id, COUNT(*)::BIGINT AS incidents, AVG(downtime_minutes) AS avg_repair_minutes,
       quantile_cont(downtime_minutes::DOUBLE, 0.9) AS p90_repair_minutes
FROM downtime_log WHERE downtime_type = 'UNPLANNED' GROUP BY ALL
"""

_NUM_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _reading(path: str) -> str:
    raw = f"json_extract_string(sensor_payload, '{path}')"
    return (f"CASE WHEN json_valid(sensor_payload) AND regexp_full_match({raw}, '{_NUM_RE}') "
            f"THEN TRY_CAST({raw} AS DOUBLE) END")


SENSOR_READINGS_SQL = f"""
SELECT defect_event_id, {_reading('$.temperature')} AS temperature, {_reading('$.vibration')} AS vibration,
       {_reading('$.camera.confidence')} AS ai_confidence
FROM defect_log WHERE sensor_payload IS NOT NULL
"""

SENSOR_ANOMALIES_SQL = f"""
WITH t AS (SELECT defect_event_id, machine_id, {_reading('$.temperature')} AS temperature
           FROM defect_log WHERE sensor_payload IS NOT NULL AND machine_id IS NOT NULL),
  s AS (SELECT *, AVG(temperature) OVER (PARTITION BY machine_id) AS machine_mean,
               stddev_pop(temperature) OVER (PARTITION BY machine_id) AS machine_std
        FROM t WHERE temperature IS NOT NULL)
SELECT defect_event_id, machine_id, temperature, machine_mean, machine_std,
       (temperature - machine_mean) / machine_std AS z_score
FROM s WHERE machine_std > 0 AND abs(temperature - machine_mean) > 3 * machine_std
"""

APPROX_TOP_DEFECT_CODES_SQL = CURATED_CTES + """
, c AS (SELECT date_key // 100 AS month_key, defect_code, SUM(defect_count)::BIGINT AS count_approx
        FROM curated_defects WHERE defect_code IS NOT NULL GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY month_key ORDER BY count_approx DESC, defect_code) AS rank FROM c)
SELECT month_key::INTEGER AS month_key, rank::INTEGER AS rank, defect_code, count_approx FROM r WHERE rank <= 10
"""

WEEKLY_FACTORY_QUALITY_SQL = CURATED_CTES + """
, u AS (SELECT isoyear(event_date) AS y, week(event_date) AS w, factory_id, units_produced AS units, 0 AS defects
        FROM curated_production WHERE factory_id IS NOT NULL
        UNION ALL
        SELECT isoyear(event_ts::DATE), week(event_ts::DATE), factory_id, 0, defect_count
        FROM curated_defects WHERE factory_id IS NOT NULL),
  a AS (SELECT y, w, factory_id, SUM(units)::BIGINT AS units_produced, SUM(defects)::BIGINT AS defect_count
        FROM u GROUP BY ALL)
SELECT y::INTEGER AS iso_year, w::INTEGER AS iso_week, factory_id, units_produced, defect_count,
       defect_count / NULLIF(units_produced, 0)::DOUBLE AS defect_rate,
       defect_count * 1000000.0 / NULLIF(units_produced, 0)::DOUBLE AS dpmo
FROM a
"""

MONTHLY_FACTORY_SCORECARD_SQL = CURATED_CTES + """
, u AS (SELECT date_key // 100 AS m, factory_id, units_produced AS units, 0 AS defects, 0 AS incidents,
               NULL::BIGINT AS minutes FROM curated_production WHERE factory_id IS NOT NULL
        UNION ALL
        SELECT date_key // 100, factory_id, 0, defect_count, 0, NULL FROM curated_defects WHERE factory_id IS NOT NULL
        UNION ALL
        SELECT year(event_ts) * 100 + month(event_ts), factory_id, 0, 0, 1, downtime_minutes FROM downtime_log
        WHERE downtime_type = 'UNPLANNED' AND event_ts IS NOT NULL AND factory_id IS NOT NULL)
SELECT m::INTEGER AS month_key, factory_id, SUM(units)::BIGINT AS units_produced,
       SUM(defects)::BIGINT AS defect_count,
       SUM(defects) * 1000000.0 / NULLIF(SUM(units), 0)::DOUBLE AS dpmo,
       SUM(incidents)::BIGINT AS incidents, AVG(minutes) AS mean_repair_minutes
FROM u GROUP BY ALL
"""

_KPI_CTE = """
, kp AS (SELECT date_key, factory_id, line_id, SUM(units_produced) AS units FROM curated_production
         WHERE factory_id IS NOT NULL GROUP BY ALL),
  kd AS (SELECT date_key, factory_id, line_id, SUM(defect_count) AS defects FROM curated_defects
         WHERE factory_id IS NOT NULL GROUP BY ALL),
  kpis AS (SELECT kp.date_key, kp.factory_id, kp.line_id, kp.units AS units_produced,
                  COALESCE(kd.defects, 0) AS defect_count
           FROM kp LEFT JOIN kd USING (date_key, factory_id, line_id)),
  ml AS (SELECT date_key // 100 AS month_key, factory_id, line_id, SUM(units_produced)::BIGINT AS units_produced,
                SUM(defect_count)::BIGINT AS defect_count FROM kpis GROUP BY ALL)
"""

WORST_LINES_BY_DPMO_SQL = CURATED_CTES + _KPI_CTE + """
, r AS (SELECT *, defect_count * 1000000.0 / units_produced AS dpmo,
               row_number() OVER (PARTITION BY month_key ORDER BY defect_count * 1000000.0 / units_produced DESC,
                                  factory_id, line_id) AS rank
        FROM ml WHERE units_produced > 0)
SELECT month_key::INTEGER AS month_key, rank::INTEGER AS rank, factory_id, line_id, units_produced, defect_count, dpmo
FROM r WHERE rank <= 10
"""

FIRST_PASS_YIELD_SQL = CURATED_CTES + _KPI_CTE + """
SELECT month_key::INTEGER AS month_key, factory_id, line_id, units_produced, defect_count,
       greatest(units_produced - defect_count, 0) / NULLIF(units_produced, 0)::DOUBLE AS first_pass_yield
FROM ml
"""

SHIFT_QUALITY_SQL = CURATED_CTES + """
, u AS (SELECT r.shift_code, 0 AS units, d.defect_count AS defects FROM curated_defects d
        LEFT JOIN operator_roster r ON d.operator_id = r.operator_id
        UNION ALL
        SELECT r.shift_code, p.units_produced, 0 FROM curated_production p
        LEFT JOIN operator_roster r ON p.operator_id = r.operator_id)
SELECT shift_code, SUM(units)::BIGINT AS units_produced, SUM(defects)::BIGINT AS defect_count,
       SUM(defects) / NULLIF(SUM(units), 0)::DOUBLE AS defect_rate
FROM u GROUP BY ALL
"""

DEFECT_COST_BY_FAMILY_SQL = CURATED_CTES + f"""
, f AS (SELECT d.date_key // 100 AS month_key, p.family_code, SUM(d.defect_count)::BIGINT AS defect_count,
               SUM(d.defect_cost)::DECIMAL(24,2) AS defect_cost
        FROM curated_defects d LEFT JOIN product_master p ON d.sku = p.sku GROUP BY ALL),
  t AS (SELECT *, SUM(defect_cost) OVER (PARTITION BY month_key) AS month_cost FROM f)
SELECT month_key::INTEGER AS month_key, family_code, defect_count, defect_cost,
       {_half_up('100 * (defect_cost * 100)::HUGEINT', '(month_cost * 100)::HUGEINT', 2)} AS cost_share_pct
FROM t
"""

LINE_TOP_DEFECT_TYPES_SQL = CURATED_CTES + """
, c AS (SELECT d.factory_id, d.line_id, k.category_name, SUM(d.defect_count)::BIGINT AS defect_count
        FROM curated_defects d JOIN defect_catalog k ON d.defect_code = k.defect_code
        WHERE d.factory_id IS NOT NULL GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY factory_id, line_id ORDER BY defect_count DESC, category_name) AS rank
        FROM c)
SELECT factory_id, line_id, rank::INTEGER AS rank, category_name, defect_count FROM r WHERE rank <= 3
"""


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN {MISSING_SQL} THEN NULL ELSE {col} END"


_SELECTED_DEFECTS = f"""
sel AS (SELECT {_missing('factory_id')} AS factory_id, {_missing('line_id')} AS line_id,
               {_missing('defect_type')} AS defect_type, {_instant(_missing('event_ts'))} AS ts,
               {_number(_missing('defect_count'))} AS n
        FROM defect_log),
sd AS (SELECT * FROM sel WHERE factory_id IS NOT NULL AND line_id IS NOT NULL)
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH {_SELECTED_DEFECTS},
sp AS (SELECT {_number(_missing('units_produced'))} AS u FROM production_log
       WHERE {_missing('factory_id')} IN (SELECT factory_id FROM sd)
         AND {_missing('line_id')} IN (SELECT line_id FROM sd)),
t AS (SELECT (SELECT COALESCE(SUM(n), 0) FROM sd)::BIGINT AS total_defects,
             (SELECT COALESCE(SUM(u), 0) FROM sp)::BIGINT AS total_units)
SELECT total_defects, total_units,
       CASE WHEN total_units = 0 THEN 0.0 ELSE total_defects / total_units::DOUBLE END AS defect_rate,
       format('{{:,}}', total_defects) AS total_defects_text, format('{{:,}}', total_units) AS total_units_text,
       printf('%.2f', CASE WHEN total_units = 0 THEN 0.0 ELSE total_defects / total_units::DOUBLE END * 100) || '%'
         AS defect_rate_text
FROM t
"""

DASHBOARD_DEFECT_TREND_SQL = f"""
WITH {_SELECTED_DEFECTS}
SELECT ts::DATE AS event_date, COALESCE(SUM(n), 0)::BIGINT AS defect_count FROM sd WHERE ts IS NOT NULL
GROUP BY ALL ORDER BY event_date
"""

DASHBOARD_DEFECTS_BY_TYPE_SQL = f"""
WITH {_SELECTED_DEFECTS}
SELECT defect_type, COALESCE(SUM(n), 0)::BIGINT AS defect_count FROM sd WHERE defect_type IS NOT NULL
GROUP BY ALL ORDER BY defect_count DESC, defect_type
"""

DASHBOARD_DEFECTS_BY_LINE_SQL = f"""
WITH {_SELECTED_DEFECTS}
SELECT line_id, COALESCE(SUM(n), 0)::BIGINT AS defect_count FROM sd GROUP BY ALL
"""

DASHBOARD_FILTER_OPTIONS_SQL = f"""
SELECT DISTINCT 'factory' AS option_kind, {_missing('factory_id')} AS code FROM defect_log
WHERE {_missing('factory_id')} IS NOT NULL
UNION
SELECT DISTINCT 'line', {_missing('line_id')} FROM defect_log WHERE {_missing('line_id')} IS NOT NULL
ORDER BY option_kind, code
"""

TOP_EXPENSIVE_QUERIES_SQL = """
SELECT query_id, query_text, total_elapsed_time, bytes_scanned, partitions_scanned, start_time
FROM query_log
WHERE start_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAYS AND database_name = 'MFG_QUALITY_DW'
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
"""

APPROX_DISTINCT_MACHINES_EXACT_SQL = CURATED_CTES + """
SELECT date_key, factory_id, COUNT(DISTINCT machine_id)::BIGINT AS machines
FROM curated_defects WHERE factory_id IS NOT NULL GROUP BY ALL
"""
