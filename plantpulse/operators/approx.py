"""Approximate and top-k aggregates that keep memory bounded per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.parsing import month_key


def approx_distinct_machines(curated_defects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct machines per factory and day (HyperLogLog++, relative error ``rsd``)."""
    return (
        curated_defects.where(F.col("factory_id").isNotNull())
        .groupBy("date_key", "factory_id")
        .agg(F.approx_count_distinct("machine_id", rsd).cast("bigint").alias("machines_approx"))
    )


def top_defect_codes(curated_defects: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` defect codes with the highest defect counts.

    Counts per (month, code) come from a single map-side combined aggregation,
    which is exact and one pass over the data; the ranking window then sees
    one row per code and month, bounded by the code vocabulary.
    """
    counts = (
        curated_defects.where(F.col("defect_code").isNotNull())
        .groupBy(month_key("date_key").alias("month_key"), "defect_code")
        .agg(F.sum("defect_count").cast("bigint").alias("count_approx"))
    )
    w = Window.partitionBy("month_key").orderBy(F.col("count_approx").desc(), F.col("defect_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month_key", "rank", "defect_code", "count_approx")
    )
