"""Defect rollups at the grains dashboards and warehouse queries read.

All are single ``groupBy`` aggregations: Spark aggregates partially on each
input partition before the shuffle, so a hot machine or line only adds one
partial row per partition, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_line_quality(curated_defects: DataFrame) -> DataFrame:
    """Defects and exact defect cost per day, factory and line (null factory is its own group)."""
    return curated_defects.groupBy("date_key", "factory_id", "line_id").agg(
        F.sum("defect_count").cast("bigint").alias("total_defects"),
        F.sum("defect_cost").cast("decimal(24,2)").alias("total_defect_cost"),
    )


def factory_daily_defects(curated_defects: DataFrame) -> DataFrame:
    """Daily defect totals per factory, the series behind the moving averages."""
    return curated_defects.groupBy("date_key", "factory_id").agg(
        F.sum("defect_count").cast("bigint").alias("total_defects"))


def defects_by_factory(curated_defects: DataFrame) -> DataFrame:
    """All-time defect total per factory."""
    return curated_defects.groupBy("factory_id").agg(F.sum("defect_count").cast("bigint").alias("total_defects"))


def reaggregate_line_quality(line_quality: DataFrame, since: int = 20240101) -> DataFrame:
    """Defects per day and line from ``since`` on, read from the stored daily aggregate.

    The date filter is a plain column predicate, so it reaches the Parquet scan
    (and partition pruning when the aggregate is partitioned by month).
    """
    return (
        line_quality.where(F.col("date_key") >= F.lit(since))
        .groupBy("date_key", "factory_id", "line_id")
        .agg(F.sum("total_defects").cast("bigint").alias("defects"))
    )


def quality_drill_down(curated_defects: DataFrame) -> DataFrame:
    """Defect totals at total, factory, line and machine level in one result.

    Uses ``rollup`` so all four levels come out of one aggregation; the
    grouping id tells a rolled-up null from a null machine code.
    """
    keyed = curated_defects.where(F.col("factory_id").isNotNull())
    agg = keyed.rollup("factory_id", "line_id", "machine_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("defect_rows"),
        F.sum("defect_count").alias("defect_count"),
        F.sum("defect_cost").alias("defect_cost"),
    )
    level = (
        F.when(F.col("_gid") == 7, "total").when(F.col("_gid") == 3, "factory")
        .when(F.col("_gid") == 1, "line").otherwise("machine")
    )
    return agg.select(
        level.alias("level"), "factory_id", "line_id", "machine_id",
        F.col("defect_rows").cast("bigint"), F.col("defect_count").cast("bigint"),
        F.col("defect_cost").cast("decimal(24,2)"),
    )


def line_defects_in_range(curated_defects: DataFrame, lo: int = 20240101, hi: int | None = 20240131,
                          factory_id: str = "F001", line_id: str = "L01") -> DataFrame:
    """Defect rows of one line within an inclusive date range; ``hi=None`` leaves it open."""
    cond = (F.col("date_key") >= F.lit(lo)) & (F.col("factory_id") == F.lit(factory_id)) & (
        F.col("line_id") == F.lit(line_id))
    if hi is not None:
        cond = cond & (F.col("date_key") <= F.lit(hi))
    return curated_defects.where(cond).select("date_key", "factory_id", "line_id", "defect_count")
