"""Jobs over the stored warehouse: KPI reports, the audit of the defect load, and loads of later deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import defect_versions, fact_reports
from plantpulse.operators.warehouse import FACT_DEFECT_COLUMNS, dim_line, revised_changes
from plantpulse.plans.warehouse import (
    DEFAULT_LOAD_TIME,
    DEFECT_DIMENSIONS,
    WAREHOUSE_TABLES,
    load_dimensions,
    load_fact_defects,
    warehouse_load_run,
)
from plantpulse.session import prepare
from plantpulse.sinks.storage import job_dir, publish_table
from plantpulse.sources.tables import read_table

#: Load time stamped on facts of the second delivery when the caller gives none.
DEFAULT_UPDATE_TIME = datetime(2025, 3, 1)


def warehouse_kpi_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Line DPMO, factory trend, category Pareto and repair times from the stored facts and dimensions.

    Each report is stored as a table of its own (``report_*``); the result lists the measures of all four. The
    warehouse is loaded first if a table of it is not there yet.
    """
    prepare(spark, data_dir)
    if not all(spark.catalog.tableExists(name) for name in WAREHOUSE_TABLES):
        warehouse_load_run(spark, data_dir, output_dir=output_dir)
    base = job_dir(spark, "reports", root=output_dir)
    t = spark.table
    dpmo = publish_table(spark, fact_reports.line_dpmo(t("fact_defects"), t("fact_production"), t("dim_line")), "report_line_dpmo", base)
    trend = publish_table(spark, fact_reports.factory_trend(t("fact_defects"), t("dim_factory")), "report_factory_trend", base)
    shares = publish_table(spark, fact_reports.category_pareto(t("fact_defects"), t("dim_defect"), t("dim_defect_category")),
                           "report_category_pareto", base)
    repairs = publish_table(spark, fact_reports.machine_mttr(t("fact_downtime"), t("dim_machine")), "report_machine_mttr", base)
    line = F.concat("factory_code", F.lit("/"), "line_code")
    return (
        fact_reports.as_measures(dpmo, "line_dpmo", ["units_produced", "defects", "defect_rate", "dpmo"], line, "effective_from", "date_key")
        .unionByName(fact_reports.as_measures(trend, "factory_trend", ["total_defects", "ma_7d_defects"], F.col("factory_code"),
                                              "effective_from", "date_key"))
        .unionByName(fact_reports.as_measures(shares, "category_pareto", ["defect_volume", "total_defect_volume", "pct_of_total",
                                                                          "cumulative_pct"], F.col("category_name")))
        .unionByName(fact_reports.as_measures(repairs, "machine_mttr", ["incidents", "avg_repair_minutes", "p90_repair_minutes"],
                                              F.col("machine_code")))
    )


def defect_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every raw defect row, checked against the stored fact table, which is brought up to date first."""
    facts = load_fact_defects(spark, data_dir)
    return fact_reports.defect_flow(read_table(spark, data_dir, "defect_log"), facts)


def load_defect_versions(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME, output_dir: str | None = None,
                         dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """First load: store the defect log's events as table ``fact_defect_versions``, ready for later deliveries."""
    dims = dims or load_dimensions(spark, data_dir, DEFECT_DIMENSIONS, output_dir)
    rows = defect_versions.delivered_versions(read_table(spark, data_dir, "defect_log"), dims, now, load_no=1)
    return publish_table(spark, rows, "fact_defect_versions", job_dir(spark, "warehouse", root=output_dir))


def load_defect_updates(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_UPDATE_TIME, output_dir: str | None = None) -> DataFrame:
    """Second load: merge ``defect_updates`` and the revised lines into the stored events, and return the facts.

    The defect log is not read again, unless the first load has not run yet. Line versions known before keep their
    keys; the revised dimension is stored as ``dim_line_revised``. The merged table replaces the earlier one only
    when it is written, and merging the same delivery again changes no row.
    """
    dims = load_dimensions(spark, data_dir, DEFECT_DIMENSIONS, output_dir)
    if not spark.catalog.tableExists("fact_defect_versions"):
        load_defect_versions(spark, data_dir, output_dir=output_dir, dims=dims)
    base = job_dir(spark, "warehouse", root=output_dir)
    changes = revised_changes(read_table(spark, data_dir, "line_changes"), read_table(spark, data_dir, "line_revisions"),
                              ["factory_code", "line_code"])
    known = "dim_line_revised" if spark.catalog.tableExists("dim_line_revised") else "dim_line"
    lines = publish_table(spark, dim_line(changes, dims["dim_factory"], spark.table(known)), "dim_line_revised", base)
    delivered = defect_versions.delivered_versions(read_table(spark, data_dir, "defect_updates"), {**dims, "dim_line": lines}, now, load_no=2)
    merged = defect_versions.merged_versions(spark.table("fact_defect_versions"), delivered)
    stored = publish_table(spark, defect_versions.by_line_version(merged, lines), "fact_defect_versions", base)
    return stored.where("is_fact").select(*FACT_DEFECT_COLUMNS, "load_no", "line_valid_from")
