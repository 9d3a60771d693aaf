"""Reference SQL (DuckDB dialect) for the cleaning rules.

These statements restate the cleaning rules in plain SQL over the raw tables
registered as views under their own names. Tests run them in DuckDB and
compare with the Spark jobs; they are not used by the jobs themselves.
"""

# Missing-value tokens as an SQL list.
MISSING_SQL = "('', 'NA', 'N/A', 'n/a', 'null', 'NaN')"

_INSTANT_RE = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
_DATE_RE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"
_NUMBER_RE = r"\s*([+-]?\d+)(\.0+)?\s*"


def _nullify(col: str) -> str:
    return f"CASE WHEN {col} IN {MISSING_SQL} THEN NULL ELSE {col} END"


def _instant(col: str) -> str:
    """UTC instant (naive TIMESTAMP) of ISO text, NULL when it does not follow the rule."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_INSTANT_RE}') THEN "
        f"TRY_CAST(substr({col}, 1, 10) || ' ' || regexp_extract({col}, '[ T](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)', 1) AS TIMESTAMP)"
        f" - CASE WHEN regexp_matches({col}, '[+-]\\d{{2}}:\\d{{2}}$') THEN "
        f"(CASE WHEN substr({col}, -6, 1) = '+' THEN 1 ELSE -1 END) * "
        f"(CAST(substr({col}, -5, 2) AS INTEGER) * 60 + CAST(substr({col}, -2, 2) AS INTEGER)) * INTERVAL 1 MINUTE "
        f"ELSE INTERVAL 0 MINUTE END END"
    )


def _date(col: str) -> str:
    """UTC date of date or date-time text, NULL when it does not follow the rule."""
    with_time = _instant(col)
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({col} AS DATE) "
        f"WHEN regexp_full_match({col}, '{_DATE_RE}') THEN CAST({with_time} AS DATE) END"
    )


def _number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_NUMBER_RE}') THEN "
        f"TRY_CAST(regexp_extract({col}, '{_NUMBER_RE}', 1) AS BIGINT) END"
    )


def _date_key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


PARSED_DEFECTS_SQL = f"""
SELECT defect_event_id,
       {_instant(_nullify('event_ts'))} AS event_ts,
       {_nullify('factory_id')} AS factory_id,
       {_nullify('line_id')} AS line_id,
       {_nullify('machine_id')} AS machine_id,
       {_nullify('sku')} AS sku,
       {_nullify('operator_id')} AS operator_id,
       {_nullify('defect_code')} AS defect_code,
       {_nullify('defect_type')} AS defect_type,
       {_number(_nullify('defect_count'))} AS defect_count,
       defect_cost,
       {_nullify('sensor_payload')} AS sensor_payload,
       ingested_at
FROM defect_log
"""

# Curated defects: parsed, incomplete rows dropped, counts clipped, UTC date key added.
CURATED_DEFECTS_SQL = f"""
SELECT defect_event_id, event_ts, factory_id, line_id, machine_id, sku, operator_id, defect_code,
       defect_type, greatest(defect_count, 0) AS defect_count, defect_cost, sensor_payload, ingested_at,
       {_date_key('event_ts')} AS date_key
FROM ({PARSED_DEFECTS_SQL}) p
WHERE event_ts IS NOT NULL AND line_id IS NOT NULL AND defect_count IS NOT NULL
"""

# Curated production: parsed, incomplete rows dropped, units clipped, date key added.
CURATED_PRODUCTION_SQL = f"""
SELECT record_id, event_date, factory_id, line_id, shift_code, sku, operator_id,
       greatest(units_produced, 0) AS units_produced, run_time_minutes, planned_downtime_m,
       unplanned_downtime_m, ingested_at, {_date_key('event_date')} AS date_key
FROM (
  SELECT record_id,
         {_date(_nullify('event_date'))} AS event_date,
         {_nullify('factory_id')} AS factory_id,
         {_nullify('line_id')} AS line_id,
         {_nullify('shift_code')} AS shift_code,
         {_nullify('sku')} AS sku,
         {_nullify('operator_id')} AS operator_id,
         {_number(_nullify('units_produced'))} AS units_produced,
         run_time_minutes, planned_downtime_m, unplanned_downtime_m, ingested_at
  FROM production_log
) p
WHERE event_date IS NOT NULL AND line_id IS NOT NULL AND units_produced IS NOT NULL
"""

# Prefix that names both curated inputs as CTEs for the queries built on them.
CURATED_CTES = f"WITH curated_defects AS ({CURATED_DEFECTS_SQL}), curated_production AS ({CURATED_PRODUCTION_SQL})"

QUARANTINED_DEFECTS_SQL = f"""
SELECT r.*, CASE
    WHEN {_instant(_nullify('r.event_ts'))} IS NULL THEN 'bad_event_ts'
    WHEN {_nullify('r.line_id')} IS NULL THEN 'missing_line_id'
    WHEN {_number(_nullify('r.defect_count'))} IS NULL THEN 'bad_defect_count'
  END AS reject_reason
FROM defect_log r
WHERE {_instant(_nullify('r.event_ts'))} IS NULL OR {_nullify('r.line_id')} IS NULL
   OR {_number(_nullify('r.defect_count'))} IS NULL
"""

DEDUPED_DEFECTS_SQL = CURATED_DEFECTS_SQL.replace(
    "FROM defect_log",
    "FROM (SELECT * FROM defect_log QUALIFY row_number() OVER (PARTITION BY defect_event_id "
    "ORDER BY ingested_at DESC) = 1) defect_log",
)

DAILY_QUALITY_KPIS_SQL = CURATED_CTES + """
, p AS (SELECT date_key, factory_id, line_id, SUM(units_produced) AS units FROM curated_production
        WHERE factory_id IS NOT NULL GROUP BY ALL),
  d AS (SELECT date_key, factory_id, line_id, SUM(defect_count) AS defects FROM curated_defects
        WHERE factory_id IS NOT NULL GROUP BY ALL)
SELECT p.date_key, p.factory_id, p.line_id, CAST(p.units AS BIGINT) AS units_produced,
       CAST(COALESCE(d.defects, 0) AS BIGINT) AS defect_count,
       COALESCE(d.defects, 0) / NULLIF(p.units, 0)::DOUBLE AS defect_rate,
       COALESCE(d.defects, 0) * 1000000.0 / NULLIF(p.units, 0)::DOUBLE AS dpmo
FROM p LEFT JOIN d USING (date_key, factory_id, line_id)
"""

UNMATCHED_DEFECT_DAYS_SQL = CURATED_CTES + """
SELECT date_key, factory_id, line_id, COUNT(*)::BIGINT AS defect_rows, SUM(defect_count)::BIGINT AS defect_count
FROM curated_defects d
WHERE factory_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM curated_production p WHERE p.factory_id = d.factory_id AND p.line_id = d.line_id
    AND p.date_key = d.date_key)
GROUP BY ALL
"""

BATCH_DAILY_KPIS_SQL = f"""
WITH d AS (
  SELECT strftime({_instant('event_ts')}, '%Y%m%d') AS date_key, factory_id, line_id,
         SUM({_number('defect_count')}) AS total_defects
  FROM defect_log GROUP BY ALL),
p AS (
  SELECT strftime({_date('event_date')}, '%Y%m%d') AS date_key, factory_id, line_id,
         SUM({_number('units_produced')}) AS total_units
  FROM production_log GROUP BY ALL)
SELECT p.date_key, p.factory_id, p.line_id, p.total_units::BIGINT AS total_units,
       COALESCE(d.total_defects, 0)::BIGINT AS total_defects,
       COALESCE(d.total_defects, 0) / NULLIF(p.total_units, 0)::DOUBLE AS defect_rate,
       COALESCE(d.total_defects, 0) * 1000000.0 / NULLIF(p.total_units, 0)::DOUBLE AS dpmo
FROM p LEFT JOIN d ON p.date_key = d.date_key AND p.factory_id = d.factory_id AND p.line_id = d.line_id
"""

LINE_DAILY_DPMO_SQL = CURATED_CTES + """
, p AS (SELECT date_key, factory_id, line_id, SUM(units_produced) AS units FROM curated_production GROUP BY ALL),
  d AS (SELECT date_key, factory_id, line_id, SUM(defect_count) AS defects FROM curated_defects GROUP BY ALL),
  j AS (SELECT p.date_key, p.factory_id, p.line_id, p.units::HUGEINT AS u, COALESCE(d.defects, 0)::HUGEINT AS n
        FROM p LEFT JOIN d ON p.date_key = d.date_key AND p.factory_id = d.factory_id AND p.line_id = d.line_id)
SELECT date_key, factory_id, line_id, u::BIGINT AS units_produced, n::BIGINT AS defects,
       CASE WHEN u <> 0 THEN ((2 * n * 1000000 + u) // (2 * u))::DOUBLE / 1000000 END AS defect_rate,
       CASE WHEN u <> 0 THEN ((2 * n * 100000000 + u) // (2 * u))::DOUBLE / 100 END AS dpmo
FROM j
"""
