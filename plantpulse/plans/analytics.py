"""Analytical jobs over the curated logs: rollups, trends, Pareto tables, KPIs by period.

Each job takes the Spark session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.parsing import MISSING_TOKENS
from plantpulse.operators import approx, pareto, periodic, recurring_queries, repair, restatements, rollups, sensors, stops, trends
from plantpulse.operators.curation import curate_defects as curate_defect_rows, dedup_defect_events
from plantpulse.operators import kpis as kpi_ops
from plantpulse.operators.reports import Selection
from plantpulse.operators import reports
from plantpulse.operators.warehouse import dim_line, revised_changes
from plantpulse.plans.etl import curated_defects, curated_production
from plantpulse.plans.warehouse import current_dimension
from plantpulse.session import prepare
from plantpulse.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark, data_dir)
    return read_table(spark, data_dir, name)


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_ops.daily_quality_kpis(curated_defects(spark, data_dir), curated_production(spark, data_dir))


def daily_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects and defect cost per day, factory and line."""
    return rollups.daily_line_quality(curated_defects(spark, data_dir))


def factory_daily_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily defect totals per factory."""
    return rollups.factory_daily_defects(curated_defects(spark, data_dir))


def defects_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time defect total per factory."""
    return rollups.defects_by_factory(curated_defects(spark, data_dir))


def quality_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect totals at total, factory, line and machine level."""
    return rollups.quality_drill_down(curated_defects(spark, data_dir))


def line_defects_in_range(spark: SparkSession, data_dir: str, lo: int = 20240101, hi: int | None = 20240131,
                          factory_id: str = "F001", line_id: str = "L01") -> DataFrame:
    """Defect rows of one line within an inclusive date range.

    The line's codes are real codes, not missing-value tokens, so comparing
    them with the raw columns selects the same rows as comparing after
    cleaning; applied before cleaning, the equality filters reach the Parquet
    scan and skip row groups of other lines.
    """
    raw = _raw(spark, data_dir, "defect_log")
    if factory_id not in MISSING_TOKENS and line_id not in MISSING_TOKENS:
        raw = raw.where((F.col("factory_id") == F.lit(factory_id)) & (F.col("line_id") == F.lit(line_id)))
    return rollups.line_defects_in_range(curate_defect_rows(raw), lo, hi, factory_id, line_id)


def factory_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of daily defects per factory."""
    return trends.factory_moving_average(factory_daily_defects(spark, data_dir))


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily defects per factory."""
    return trends.calendar_moving_average(factory_daily_defects(spark, data_dir))


def defect_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-days whose defects exceed the trailing four-week mean by three deviations."""
    return trends.defect_spike_days(daily_line_quality(spark, data_dir))


def p_chart_revised_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revised p-chart centre line per line."""
    return trends.p_chart_revised_limits(_kpis(spark, data_dir))


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto of defect volume by category name."""
    return pareto.category_pareto(curated_defects(spark, data_dir), _raw(spark, data_dir, "defect_catalog"))


def downtime_reason_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto of unplanned downtime minutes by reason code."""
    return pareto.downtime_reason_pareto(_raw(spark, data_dir, "downtime_log"))


def machine_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair statistics per machine over unplanned downtime."""
    return repair.machine_mttr(_raw(spark, data_dir, "downtime_log"))


def machine_repair_p90_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair statistics per machine with an approximate 90th percentile."""
    return repair.machine_repair_p90_approx(_raw(spark, data_dir, "downtime_log"))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric readings from each defect's sensor payload."""
    return sensors.sensor_readings(_raw(spark, data_dir, "defect_log"))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect events whose temperature is a 3-sigma outlier for their machine."""
    return sensors.sensor_anomalies(_raw(spark, data_dir, "defect_log"))


def approx_distinct_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct machines with defects per factory and day."""
    return approx.approx_distinct_machines(curated_defects(spark, data_dir))


def approx_top_defect_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten most frequent defect codes by defect count."""
    return approx.top_defect_codes(curated_defects(spark, data_dir))


def weekly_factory_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly KPIs per factory by ISO week."""
    return periodic.weekly_factory_quality(curated_defects(spark, data_dir), curated_production(spark, data_dir))


def monthly_factory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factory scorecard of production, defects and unplanned downtime."""
    return periodic.monthly_factory_scorecard(curated_defects(spark, data_dir), curated_production(spark, data_dir),
                                              _raw(spark, data_dir, "downtime_log"))


def worst_lines_by_dpmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten lines with the highest DPMO."""
    return periodic.worst_lines_by_dpmo(_kpis(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass yield per line and month."""
    return periodic.first_pass_yield(_kpis(spark, data_dir))


def shift_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect rate per operator shift."""
    return periodic.shift_quality(curated_defects(spark, data_dir), curated_production(spark, data_dir),
                                  _raw(spark, data_dir, "operator_roster"))


def defect_cost_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly defect cost per product family with its share."""
    return periodic.defect_cost_by_family(curated_defects(spark, data_dir), _raw(spark, data_dir, "product_master"))


def line_top_defect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three defect categories per line."""
    return periodic.line_top_defect_types(curated_defects(spark, data_dir), _raw(spark, data_dir, "defect_catalog"))


def dashboard_summary(spark: SparkSession, data_dir: str, factories: list[str] | None = None,
                      lines: list[str] | None = None) -> DataFrame:
    """Dashboard headline for a selection (default: every code in the defect log)."""
    return reports.dashboard_summary(_raw(spark, data_dir, "defect_log"), _raw(spark, data_dir, "production_log"),
                                     Selection(factories, lines))


def dashboard_defect_trend(spark: SparkSession, data_dir: str, factories: list[str] | None = None,
                           lines: list[str] | None = None) -> DataFrame:
    """Dashboard daily defect trend for a selection."""
    return reports.dashboard_defect_trend(_raw(spark, data_dir, "defect_log"), Selection(factories, lines))


def dashboard_defects_by_type(spark: SparkSession, data_dir: str, factories: list[str] | None = None,
                              lines: list[str] | None = None) -> DataFrame:
    """Dashboard defects per defect type for a selection."""
    return reports.dashboard_defects_by_type(_raw(spark, data_dir, "defect_log"), Selection(factories, lines))


def dashboard_defects_by_line(spark: SparkSession, data_dir: str, factories: list[str] | None = None,
                              lines: list[str] | None = None) -> DataFrame:
    """Dashboard defects per line code for a selection."""
    return reports.dashboard_defects_by_line(_raw(spark, data_dir, "defect_log"), Selection(factories, lines))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard filter choices from the defect log."""
    return reports.dashboard_filter_options(_raw(spark, data_dir, "defect_log"))


def recurring_query_costs(spark: SparkSession, data_dir: str, database: str = "MFG_QUALITY_DW") -> DataFrame:
    """Queries that recur with other values, by total cost: candidates for a stored aggregate."""
    return recurring_queries.recurring_query_costs(_raw(spark, data_dir, "query_log"), database)


def top_expensive_queries(spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 1, 1),
                          database: str = "MFG_QUALITY_DW", days: int = 7, k: int = 20) -> DataFrame:
    """The slowest warehouse queries of the last days in one database."""
    return reports.top_expensive_queries(_raw(spark, data_dir, "query_log"), now, database, days, k)


def daily_line_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall equipment effectiveness per line and day."""
    return periodic.daily_line_oee(curated_defects(spark, data_dir), curated_production(spark, data_dir),
                                   current_dimension(spark, data_dir, "dim_line"))


def rerated_line_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment effectiveness per line and day by the ratings as later revised, with the line version used."""
    changes = revised_changes(_raw(spark, data_dir, "line_changes"), _raw(spark, data_dir, "line_revisions"),
                              ["factory_code", "line_code"])
    lines = dim_line(changes, current_dimension(spark, data_dir, "dim_factory"))
    return periodic.rated_line_oee(curated_defects(spark, data_dir), curated_production(spark, data_dir), lines)


def predictive_maintenance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day unplanned-stop probability per machine for each day of 1-24 December 2024."""
    from plantpulse.operators import models
    return models.predictive_maintenance(curated_defects(spark, data_dir), _raw(spark, data_dir, "downtime_log"),
                                         _raw(spark, data_dir, "machine_master"))


def learned_defect_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned spike scores and alerts per line and day."""
    from plantpulse.operators import models
    return models.defect_spike_scores(daily_line_quality(spark, data_dir), _kpis(spark, data_dir))


def machine_daily_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """True downtime and availability per machine and day."""
    return stops.machine_daily_downtime(_raw(spark, data_dir, "downtime_log"))


def defects_around_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects in the day before and after unplanned stops, per reason code."""
    return stops.defects_around_stops(dedup_defect_events(_raw(spark, data_dir, "defect_log")), _raw(spark, data_dir, "downtime_log"))


def kpi_restatements(spark: SparkSession, data_dir: str, delay_days: int = 2) -> DataFrame:
    """Line-days whose figures changed after they were first reported."""
    return restatements.kpi_restatements(_raw(spark, data_dir, "defect_log"), _raw(spark, data_dir, "production_log"), delay_days)
