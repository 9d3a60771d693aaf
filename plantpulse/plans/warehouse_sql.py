"""Reference SQL (DuckDB dialect) for integrity checks, role views, history and stream replays."""

from plantpulse.plans.curation_sql import CURATED_CTES, MISSING_SQL, _instant, _number

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS key_value, COUNT(*)::BIGINT AS row_count "
    f"FROM {t} GROUP BY {c} HAVING {c} IS NULL OR COUNT(*) > 1"
    for t, c in [
        ("defect_log", "defect_event_id"), ("production_log", "record_id"), ("downtime_log", "downtime_id"),
        ("machine_master", "machine_code"), ("product_master", "sku"), ("defect_catalog", "defect_code"),
        ("operator_roster", "operator_id"),
    ]
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relationship, {cv} AS child_value, COUNT(*)::BIGINT AS orphan_rows FROM {ct} c "
    f"WHERE {cv} IS NOT NULL AND {cv} NOT IN (SELECT {pv} FROM {pt} WHERE {pv} IS NOT NULL) GROUP BY ALL"
    for rel, ct, cv, pt, pv in [
        ("defect_log.defect_code->defect_catalog.defect_code", "defect_log", "c.defect_code", "defect_catalog",
         "defect_code"),
        ("defect_log.machine_id->machine_master.machine_code", "defect_log", "c.machine_id", "machine_master",
         "machine_code"),
        ("defect_log.sku->product_master.sku", "defect_log", "c.sku", "product_master", "sku"),
        ("defect_log.operator_id->operator_roster.operator_id", "defect_log", "c.operator_id", "operator_roster",
         "operator_id"),
        ("machine_master.(factory_code,line_code)->line_changes.(factory_code,line_code)", "machine_master",
         "c.factory_code || '|' || c.line_code", "line_changes", "factory_code || '|' || line_code"),
        ("line_changes.factory_code->factory_changes.factory_code", "line_changes", "c.factory_code",
         "factory_changes", "factory_code"),
    ]
)


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN {MISSING_SQL} THEN NULL ELSE {col} END"


def _scorecard(table: str, columns: list[str], rules: dict[str, str]) -> str:
    parts = []
    for c in columns:
        bad = rules.get(c, "FALSE")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS row_count, "
            f"(COUNT(*) - COUNT({c}))::BIGINT AS null_count, COUNT(DISTINCT {c}::VARCHAR)::BIGINT AS distinct_count, "
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({bad}))::BIGINT AS invalid_count FROM {table}")
    return " UNION ALL ".join(parts)


DATA_QUALITY_SCORECARD_SQL = " UNION ALL ".join([
    _scorecard("defect_log", ["defect_event_id", "event_ts", "factory_id", "line_id", "machine_id", "sku",
                              "operator_id", "defect_code", "defect_type", "defect_count", "defect_cost",
                              "sensor_payload", "ingested_at"],
               {"event_ts": f"{_instant(_missing('event_ts'))} IS NULL",
                "defect_count": f"{_number(_missing('defect_count'))} IS NULL"}),
    _scorecard("production_log", ["record_id", "event_date", "factory_id", "line_id", "shift_code", "sku",
                                  "operator_id", "units_produced", "run_time_minutes", "planned_downtime_m",
                                  "unplanned_downtime_m", "ingested_at"],
               {"event_date": "NOT regexp_full_match(event_date, '\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:\\d{2}"
                              "(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?') OR TRY_CAST(substr(event_date, 1, 10) AS DATE) "
                              f"IS NULL OR (length(event_date) > 10 AND {_instant('event_date')} IS NULL)",
                "units_produced": f"{_number(_missing('units_produced'))} IS NULL"}),
    _scorecard("downtime_log", ["downtime_id", "event_ts", "factory_id", "line_id", "machine_id", "downtime_type",
                                "downtime_minutes", "reason_code"], {}),
])

MASKED_OPERATOR_ROSTER_SQL = """
SELECT operator_id, 'REDACTED' AS operator_name, certification_level, shift_code, hire_date, home_factory
FROM operator_roster
"""

SCOPED_DEFECTS_ENGINEER_SQL = CURATED_CTES + """
SELECT * FROM curated_defects WHERE factory_id IN ('F001', 'F002')
"""

OPERATOR_QUALITY_MASKED_SQL = CURATED_CTES + """
SELECT d.operator_id, 'REDACTED' AS operator_name, COUNT(*)::BIGINT AS defect_rows,
       SUM(d.defect_count)::BIGINT AS defect_count
FROM curated_defects d GROUP BY ALL
"""

PRODUCTION_AS_OF_SQL = """
SELECT production_id, event_date, factory_id, line_id, units_produced, changed_at, change_seq
FROM (SELECT *, row_number() OVER (PARTITION BY production_id ORDER BY changed_at DESC, change_seq DESC) AS r
      FROM production_changes WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
WHERE r = 1 AND op <> 'delete'
"""

_WATERMARKED = """
WITH d AS (SELECT arrived_at, MAX(event_ts) AS m FROM inspection_feed GROUP BY ALL),
  w AS (SELECT arrived_at, MAX(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTES AS watermark FROM d),
  f AS (SELECT i.*, w.watermark FROM inspection_feed i JOIN w USING (arrived_at)),
  timely AS (SELECT * FROM f WHERE event_ts IS NOT NULL AND (watermark IS NULL OR event_ts >= watermark)),
  counted AS (SELECT * FROM f WHERE event_ts IS NOT NULL
              AND (watermark IS NULL OR time_bucket(INTERVAL 5 MINUTES, event_ts) + INTERVAL 5 MINUTES > watermark)),
  final AS (SELECT MAX(event_ts) - INTERVAL 10 MINUTES AS fin FROM inspection_feed)
"""

STREAM_DEFECT_WINDOWS_SQL = _WATERMARKED + """
, g AS (SELECT time_bucket(INTERVAL 5 MINUTES, event_ts) AS window_start, factory_id, line_id, defect_type,
               SUM(defect_count)::BIGINT AS defect_events FROM counted GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, factory_id, line_id, defect_type, defect_events
FROM g, final WHERE window_start + INTERVAL 5 MINUTES <= final.fin
"""

BATCH_DEFECT_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTES, event_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTES, event_ts) + INTERVAL 5 MINUTES AS window_end,
       factory_id, line_id, defect_type, SUM(defect_count)::BIGINT AS defect_events
FROM inspection_feed WHERE event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_LATE_INSPECTIONS_SQL = _WATERMARKED + """
SELECT source_file, arrived_at, event_ts, factory_id, line_id, machine_id, defect_type, defect_count, watermark
FROM f WHERE time_bucket(INTERVAL 5 MINUTES, event_ts) + INTERVAL 5 MINUTES <= watermark
"""

STREAM_DEDUP_INSPECTIONS_SQL = _WATERMARKED + """
SELECT event_ts, factory_id, line_id, machine_id, defect_type, defect_count, MIN(arrived_at) AS arrived_at
FROM timely GROUP BY ALL
"""

STREAM_SPIKE_ALERTS_SQL = _WATERMARKED + """
, g AS (SELECT time_bucket(INTERVAL 5 MINUTES, event_ts) AS window_start, factory_id, line_id,
               SUM(defect_count)::BIGINT AS defect_events FROM counted GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, factory_id, line_id, defect_events
FROM g, final WHERE window_start + INTERVAL 5 MINUTES <= final.fin AND defect_events >= 20
"""

STREAM_DAILY_LINE_TOTALS_SQL = """
SELECT (year(event_ts) * 10000 + month(event_ts) * 100 + day(event_ts))::INTEGER AS date_key, factory_id, line_id,
       COALESCE(SUM(defect_count), 0)::BIGINT AS defect_count
FROM inspection_feed WHERE event_ts IS NOT NULL GROUP BY ALL
"""
