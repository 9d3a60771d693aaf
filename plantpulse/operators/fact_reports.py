"""Reports over the stored facts and dimensions: KPIs by surrogate key, and the lineage of the defect load.

Facts are aggregated by key first, so that dimensions are joined to short results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators import kpis, pareto, repair, trends
from plantpulse.operators.curation import defect_reject_reason


def line_dpmo(fact_defects: DataFrame, fact_production: DataFrame, dim_line: DataFrame) -> DataFrame:
    """Daily units, defects, defect rate and DPMO per line version."""
    daily = kpis.line_daily_dpmo(fact_defects, fact_production, ["date_key", "line_key"])
    return daily.join(dim_line.select("line_key", "factory_code", "line_code", "effective_from"), "line_key", "left")


def factory_trend(fact_defects: DataFrame, dim_factory: DataFrame) -> DataFrame:
    """Daily defects per factory version with their seven-row moving average."""
    daily = fact_defects.groupBy("date_key", "factory_key").agg(F.sum("defect_count").cast("bigint").alias("total_defects"))
    trend = trends.factory_moving_average(daily, factory="factory_key")
    return trend.join(dim_factory.select("factory_key", "factory_code", "effective_from"), "factory_key", "left")


def category_pareto(fact_defects: DataFrame, dim_defect: DataFrame, dim_defect_category: DataFrame) -> DataFrame:
    """Defect volume by category name with shares, largest first; facts without a known code are left out."""
    per_defect = fact_defects.groupBy("defect_key").agg(F.sum("defect_count").alias("defect_count"))
    named = per_defect.join(dim_defect, "defect_key").join(dim_defect_category, "defect_category_key")
    volumes = named.groupBy("category_name").agg(F.sum("defect_count").cast("bigint").alias("defect_volume"))
    return pareto.pareto_shares(volumes, "category_name", "defect_volume", "total_defect_volume")


def machine_mttr(fact_downtime: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Repair statistics of unplanned stops per machine."""
    repairs = repair.machine_mttr(fact_downtime, machine="machine_key")
    return repairs.join(dim_machine.select("machine_key", "machine_code"), "machine_key", "left")


def as_measures(report: DataFrame, name: str, measures: list[str], member: Column, valid_from: str | None = None,
                date_key: str | None = None) -> DataFrame:
    """A report with one row per group and measure: ``report, date_key, member, valid_from, measure, value``."""
    groups = report.select(
        F.lit(name).alias("report"), (F.col(date_key) if date_key else F.lit(None)).cast("int").alias("date_key"),
        member.alias("member"), (F.col(valid_from) if valid_from else F.lit(None)).cast("timestamp").alias("valid_from"),
        *[F.col(m).cast("double").alias(m) for m in measures])
    return groups.unpivot(["report", "date_key", "member", "valid_from"], measures, "measure", "value")


def defect_flow(defect_log: DataFrame, fact_defects: DataFrame) -> DataFrame:
    """What became of every raw defect row, per day of arrival.

    A row is a copy, superseded by a later version of its event, rejected by cleaning,
    loaded, or missing: clean and the latest, yet without a fact. Payloads are not read.
    """
    versions = defect_log.withColumn("_rejected", defect_reject_reason(defect_log).isNotNull()).groupBy(
        "defect_event_id", "ingested_at").agg(F.count(F.lit(1)).alias("_rows"), F.max("_rejected").alias("_rejected"))
    last = F.max("ingested_at").over(Window.partitionBy("defect_event_id"))
    facts = fact_defects.select("defect_event_id", F.lit(True).alias("_stored"), F.col("defect_count").alias("_defects"))
    traced = versions.withColumn("_latest", F.col("ingested_at") == last).join(facts, "defect_event_id", "left")
    clean = F.col("_latest") & ~F.col("_rejected")
    loaded = clean & F.col("_stored").isNotNull()
    return traced.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.sum("_rows").alias("raw_rows"),
        F.sum(F.col("_rows") - 1).alias("copies"),
        F.count_if(~F.col("_latest")).alias("superseded"),
        F.count_if(F.col("_latest") & F.col("_rejected")).alias("rejected"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(clean & F.col("_stored").isNull()).alias("missing"),
        F.coalesce(F.sum(F.when(loaded, F.col("_defects"))), F.lit(0)).cast("bigint").alias("loaded_defects"))
