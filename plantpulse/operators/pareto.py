"""Pareto tables: volume per category with share and cumulative share.

The grand total and the running sum are window functions over the already
aggregated categories, so the single-partition global window only ever sees
one row per category, never the raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.ratios import rounded_ratio
from plantpulse.operators.lookups import attach_by_code


def pareto_shares(volumes: DataFrame, key: str, measure: str, total_name: str = "total") -> DataFrame:
    """Add the grand total, share and cumulative share (percent, 2 places half up).

    Order is ``measure`` descending, ties by ``key`` ascending with nulls last,
    both in the running sum and in the returned rows.
    """
    order = [F.col(measure).desc(), F.col(key).asc_nulls_last()]
    everything = Window.partitionBy()
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        volumes.withColumn(total_name, F.sum(measure).over(everything).cast("bigint"))
        .withColumn("_running", F.sum(measure).over(running))
        .withColumn("pct_of_total", rounded_ratio(measure, total_name, 2, scale=100))
        .withColumn("cumulative_pct", rounded_ratio("_running", total_name, 2, scale=100))
        .drop("_running")
        .orderBy(*order)
    )


def category_pareto(curated_defects: DataFrame, defect_catalog: DataFrame) -> DataFrame:
    """Defect volume by category name; codes sharing a name merge.

    Rows whose code is null or not in the catalog are left out (inner join).
    """
    catalog = defect_catalog.select("defect_code", "category_name").dropDuplicates(["defect_code"])
    tagged = attach_by_code(curated_defects.select("defect_code", "defect_count"), catalog, ["defect_code"], "inner")
    volumes = tagged.groupBy("category_name").agg(F.sum("defect_count").cast("bigint").alias("defect_volume"))
    return pareto_shares(volumes, "category_name", "defect_volume", "total_defect_volume").select(
        "category_name", "defect_volume", "total_defect_volume", "pct_of_total", "cumulative_pct")


def downtime_reason_pareto(downtime_log: DataFrame) -> DataFrame:
    """Unplanned downtime minutes by reason code, largest first (null reason is its own group)."""
    unplanned = downtime_log.where(F.col("downtime_type") == F.lit("UNPLANNED"))
    volumes = unplanned.groupBy("reason_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0)).cast("bigint").alias("downtime_minutes"),
    )
    return pareto_shares(volumes, "reason_code", "downtime_minutes", "total_minutes").select(
        "reason_code", "incidents", "downtime_minutes", "total_minutes", "pct_of_total", "cumulative_pct")
