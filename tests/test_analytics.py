"""Analytical, integrity, history and stream-replay jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, duck_for, sf_dir
from plantpulse.plans import analytics, storage_jobs, streams, warehouse
from plantpulse.plans import analytics_sql as A
from plantpulse.plans import warehouse_sql as W

CASES = [
    ("daily_line_quality", analytics.daily_line_quality, A.DAILY_LINE_QUALITY_SQL, False),
    ("factory_daily_defects", analytics.factory_daily_defects, A.FACTORY_DAILY_DEFECTS_SQL, False),
    ("defects_by_factory", analytics.defects_by_factory, A.DEFECTS_BY_FACTORY_SQL, False),
    ("reaggregate_line_quality", storage_jobs.reaggregate_line_quality, A.REAGGREGATE_LINE_QUALITY_SQL, False),
    ("quality_drill_down", analytics.quality_drill_down, A.QUALITY_DRILL_DOWN_SQL, False),
    ("line_defects_in_range", analytics.line_defects_in_range, A.LINE_DEFECTS_IN_RANGE_SQL, False),
    ("factory_moving_average", analytics.factory_moving_average, A.FACTORY_MOVING_AVERAGE_SQL, False),
    ("calendar_moving_average", analytics.calendar_moving_average, A.CALENDAR_MOVING_AVERAGE_SQL, False),
    ("defect_spike_days", analytics.defect_spike_days, A.DEFECT_SPIKE_DAYS_SQL, False),
    ("category_pareto", analytics.category_pareto, A.CATEGORY_PARETO_SQL, True),
    ("downtime_reason_pareto", analytics.downtime_reason_pareto, A.DOWNTIME_REASON_PARETO_SQL, True),
    ("machine_mttr", analytics.machine_mttr, A.MACHINE_MTTR_SQL, False),
    ("sensor_readings", analytics.sensor_readings, A.SENSOR_READINGS_SQL, False),
    ("sensor_anomalies", analytics.sensor_anomalies, A.SENSOR_ANOMALIES_SQL, False),
    ("approx_top_defect_codes", analytics.approx_top_defect_codes, A.APPROX_TOP_DEFECT_CODES_SQL, False),
    ("weekly_factory_quality", analytics.weekly_factory_quality, A.WEEKLY_FACTORY_QUALITY_SQL, False),
    ("monthly_factory_scorecard", analytics.monthly_factory_scorecard, A.MONTHLY_FACTORY_SCORECARD_SQL, False),
    ("worst_lines_by_dpmo", analytics.worst_lines_by_dpmo, A.WORST_LINES_BY_DPMO_SQL, False),
    ("first_pass_yield", analytics.first_pass_yield, A.FIRST_PASS_YIELD_SQL, False),
    ("shift_quality", analytics.shift_quality, A.SHIFT_QUALITY_SQL, False),
    ("defect_cost_by_family", analytics.defect_cost_by_family, A.DEFECT_COST_BY_FAMILY_SQL, False),
    ("line_top_defect_types", analytics.line_top_defect_types, A.LINE_TOP_DEFECT_TYPES_SQL, False),
    ("dashboard_summary", analytics.dashboard_summary, A.DASHBOARD_SUMMARY_SQL, False),
    ("dashboard_defect_trend", analytics.dashboard_defect_trend, A.DASHBOARD_DEFECT_TREND_SQL, True),
    ("dashboard_defects_by_type", analytics.dashboard_defects_by_type, A.DASHBOARD_DEFECTS_BY_TYPE_SQL, True),
    ("dashboard_defects_by_line", analytics.dashboard_defects_by_line, A.DASHBOARD_DEFECTS_BY_LINE_SQL, False),
    ("dashboard_filter_options", analytics.dashboard_filter_options, A.DASHBOARD_FILTER_OPTIONS_SQL, True),
    ("top_expensive_queries", analytics.top_expensive_queries, A.TOP_EXPENSIVE_QUERIES_SQL, True),
    ("primary_key_violations", warehouse.primary_key_violations, W.PRIMARY_KEY_VIOLATIONS_SQL, False),
    ("foreign_key_orphans", warehouse.foreign_key_orphans, W.FOREIGN_KEY_ORPHANS_SQL, False),
    ("data_quality_scorecard", warehouse.data_quality_scorecard, W.DATA_QUALITY_SCORECARD_SQL, False),
    ("masked_operator_roster", warehouse.masked_operator_roster, W.MASKED_OPERATOR_ROSTER_SQL, False),
    ("scoped_defects", warehouse.scoped_defects, W.SCOPED_DEFECTS_ENGINEER_SQL, False),
    ("operator_quality_masked", warehouse.operator_quality_masked, W.OPERATOR_QUALITY_MASKED_SQL, False),
    ("production_as_of", storage_jobs.production_as_of, W.PRODUCTION_AS_OF_SQL, False),
    ("stream_defect_windows", streams.stream_defect_windows, W.STREAM_DEFECT_WINDOWS_SQL, False),
    ("batch_defect_windows", streams.batch_defect_windows, W.BATCH_DEFECT_WINDOWS_SQL, False),
    ("stream_late_inspections", streams.stream_late_inspections, W.STREAM_LATE_INSPECTIONS_SQL, False),
    ("stream_dedup_inspections", streams.stream_dedup_inspections, W.STREAM_DEDUP_INSPECTIONS_SQL, False),
    ("stream_spike_alerts", streams.stream_spike_alerts, W.STREAM_SPIKE_ALERTS_SQL, False),
    ("stream_daily_line_totals", streams.stream_daily_line_totals, W.STREAM_DAILY_LINE_TOTALS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, ordered):
    path = sf_dir(folder)
    assert_matches_sql(job(spark, path), duck_for(path), sql, ordered=ordered)
