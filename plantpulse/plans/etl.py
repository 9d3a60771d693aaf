"""Cleaning ETL and batch KPI jobs over the raw plant logs.

Each job takes the Spark session and the folder holding the raw tables,
writes what the job is meant to store, and returns the stored result. Output
folders default to the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import curation, kpis
from plantpulse.session import prepare, utc_session
from plantpulse.sinks.storage import job_dir, new_version_name, publish_table
from plantpulse.sinks.table_sets import TableSet
from plantpulse.sinks.writers import EXACT_TEXT, write_single_csv
from plantpulse.sources.tables import RAW_DEFECT_COLUMNS, RAW_PRODUCTION_COLUMNS, read_defect_csv, read_production_csv, read_table

KPI_REPORT_SCHEMA = (
    "date_key string, factory_id string, line_id string, total_units bigint, total_defects bigint, "
    "defect_rate double, dpmo double"
)


def curated_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated defect rows (lazy, not stored)."""
    prepare(spark, data_dir)
    return curation.curate_defects(read_table(spark, data_dir, "defect_log"))


def curated_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated production rows (lazy, not stored)."""
    prepare(spark, data_dir)
    return curation.curate_production(read_table(spark, data_dir, "production_log"))


def curate_defects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the defect log and store it as table ``curated_defects``."""
    out = job_dir(spark, "etl", root=output_dir)
    return publish_table(spark, curated_defects(spark, data_dir), "curated_defects", out)


def curate_production(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the production log and store it as table ``curated_production``."""
    out = job_dir(spark, "etl", root=output_dir)
    return publish_table(spark, curated_production(spark, data_dir), "curated_production", out)


def quarantine_defect_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the raw defect rows cleaning drops, with the reason, as ``quarantined_defects``."""
    prepare(spark, data_dir)
    out = job_dir(spark, "etl", root=output_dir)
    rejected = curation.quarantine_defects(read_table(spark, data_dir, "defect_log"))
    return publish_table(spark, rejected, "quarantined_defects", out)


def dedup_defect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each defect event, cleaned."""
    prepare(spark, data_dir)
    return curation.dedup_defect_events(read_table(spark, data_dir, "defect_log"))


def etl_daily_quality_kpis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning ETL end to end.

    Checks both inputs' columns before any work, then writes curated defects,
    curated production and the daily KPIs. The three tables move to the new
    run in one step after all are written, so readers never see outputs of
    different runs side by side.
    """
    prepare(spark, data_dir)
    raw_defects = read_table(spark, data_dir, "defect_log")
    raw_production = read_table(spark, data_dir, "production_log")
    missing = [f"defect_log.{c}" for c in RAW_DEFECT_COLUMNS if c not in raw_defects.columns]
    missing += [f"production_log.{c}" for c in RAW_PRODUCTION_COLUMNS if c not in raw_production.columns]
    if missing:
        raise ValueError(f"Missing columns: {missing}")
    return _store_kpi_run(spark, raw_defects, raw_production, output_dir)


def csv_etl_run(spark: SparkSession, defects_csv: str, production_csv: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning ETL on CSV exports with a header row; columns are found by name.

    Each path is a file or a folder of files. Missing columns fail with the path
    before anything is written.
    """
    utc_session(spark)
    return _store_kpi_run(spark, read_defect_csv(spark, defects_csv), read_production_csv(spark, production_csv), output_dir)


def _store_kpi_run(spark: SparkSession, raw_defects: DataFrame, raw_production: DataFrame, output_dir: str | None) -> DataFrame:
    run = TableSet(spark, "etl", job_dir(spark, root=output_dir))
    defects = run.write("defects_curated", curation.curate_defects(raw_defects))
    production = run.write("production_curated", curation.curate_production(raw_production))
    run.write("daily_quality_kpis", kpis.daily_quality_kpis(defects, production))
    run.switch()
    return spark.table("daily_quality_kpis")


def daily_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per factory line over curated inputs (lazy, not stored)."""
    return kpis.daily_quality_kpis(curated_defects(spark, data_dir), curated_production(spark, data_dir))


def batch_daily_kpis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """KPIs over the uncleaned logs, exported as one CSV file with a header."""
    prepare(spark, data_dir)
    report = kpis.batch_daily_kpis(read_table(spark, data_dir, "defect_log"),
                                   read_table(spark, data_dir, "production_log"))
    path = os.path.join(job_dir(spark, "batch_kpis", root=output_dir), new_version_name())
    write_single_csv(report, path)
    return spark.read.schema(KPI_REPORT_SCHEMA).options(header=True, **EXACT_TEXT).csv(path)


def unmatched_defect_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects on line-days without production, which the daily KPIs leave out."""
    return kpis.unmatched_defect_days(curated_defects(spark, data_dir), curated_production(spark, data_dir))


def line_daily_dpmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded daily KPIs per factory line as the warehouse reports them."""
    return kpis.line_daily_dpmo(curated_defects(spark, data_dir), curated_production(spark, data_dir))
