"""Daily and periodic quality KPIs: units, defects, defect rate and DPMO.

All KPI variants share one shape: aggregate each side to the reporting grain
first (partial aggregation happens map-side), then join the two small
aggregates on the same keys. Joining raw facts would multiply both sums, and
because both aggregates are hash-partitioned on the join keys, the join adds
no further shuffle of its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.parsing import date_key_text, parse_date_text, parse_instant, parse_whole_number
from plantpulse.functions.ratios import defect_rate, dpmo, rounded_ratio

LINE_DAY = ["date_key", "factory_id", "line_id"]


def daily_defects(defects: DataFrame, keys: list[str] = LINE_DAY, measure: str = "defect_count",
                  alias: str = "defect_count") -> DataFrame:
    """Sum of defect counts per grain."""
    return defects.groupBy(*keys).agg(F.sum(measure).alias(alias))


def daily_production(production: DataFrame, keys: list[str] = LINE_DAY, measure: str = "units_produced",
                     alias: str = "units_produced") -> DataFrame:
    """Sum of units per grain."""
    return production.groupBy(*keys).agg(F.sum(measure).alias(alias))


def daily_quality_kpis(curated_defects: DataFrame, curated_production: DataFrame) -> DataFrame:
    """Unrounded daily KPIs per factory line over curated inputs.

    Rows with a null factory are left out. One row per production group;
    defects on a line and day without production are not reported (see
    :func:`unmatched_defect_days`). Rate and DPMO are null when units are 0.
    """
    d = daily_defects(curated_defects.where(F.col("factory_id").isNotNull()))
    p = daily_production(curated_production.where(F.col("factory_id").isNotNull()))
    return (
        p.join(d, LINE_DAY, "left")
        .select(
            *LINE_DAY,
            F.col("units_produced").cast("bigint").alias("units_produced"),
            F.coalesce(F.col("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"),
        )
        .withColumns({
            "defect_rate": defect_rate("defect_count", "units_produced"),
            "dpmo": dpmo("defect_count", "units_produced"),
        })
    )


def unmatched_defect_days(curated_defects: DataFrame, curated_production: DataFrame) -> DataFrame:
    """Line-days with curated defects but no production report.

    These are the defects the daily KPIs leave out; a ``left_anti`` join
    against the distinct production line-days finds them.
    """
    d = (
        curated_defects.where(F.col("factory_id").isNotNull())
        .groupBy(*LINE_DAY)
        .agg(F.count(F.lit(1)).alias("defect_rows"), F.sum("defect_count").alias("defect_count"))
    )
    p = curated_production.where(F.col("factory_id").isNotNull()).select(*LINE_DAY).distinct()
    return d.join(p, LINE_DAY, "left_anti").select(
        *LINE_DAY, F.col("defect_rows").cast("bigint"), F.col("defect_count").cast("bigint"))


def batch_daily_kpis(defect_log: DataFrame, production_log: DataFrame) -> DataFrame:
    """Unrounded daily KPIs over uncleaned logs with a text ``date_key``.

    Nothing is dropped or clipped: unparsed values are null, a null key forms
    its own group, and defects match production only on equal non-null keys.
    """
    d = defect_log.select(
        date_key_text(parse_instant("event_ts")).alias("date_key"), "factory_id", "line_id",
        parse_whole_number("defect_count").alias("defect_count"),
    ).groupBy(*LINE_DAY).agg(F.sum("defect_count").alias("total_defects"))
    p = production_log.select(
        date_key_text(parse_date_text("event_date")).alias("date_key"), "factory_id", "line_id",
        parse_whole_number("units_produced").alias("units_produced"),
    ).groupBy(*LINE_DAY).agg(F.sum("units_produced").alias("total_units"))
    return (
        p.join(d, LINE_DAY, "left")
        .select(
            *LINE_DAY,
            F.col("total_units").cast("bigint").alias("total_units"),
            F.coalesce(F.col("total_defects"), F.lit(0)).cast("bigint").alias("total_defects"),
        )
        .withColumns({
            "defect_rate": defect_rate("total_defects", "total_units"),
            "dpmo": dpmo("total_defects", "total_units"),
        })
    )


def line_daily_dpmo(curated_defects: DataFrame, curated_production: DataFrame, keys: list[str] = LINE_DAY) -> DataFrame:
    """Daily KPIs per factory line, rounded half up as warehouse reports show them.

    Production groups keep null keys; defects match on equal non-null keys.
    Rate is rounded to 6 places and DPMO to 2, both from exact quotients.
    """
    d = daily_defects(curated_defects, keys, alias="defects")
    p = daily_production(curated_production, keys)
    return (
        p.join(d, keys, "left")
        .select(
            *keys,
            F.col("units_produced").cast("bigint").alias("units_produced"),
            F.coalesce(F.col("defects"), F.lit(0)).cast("bigint").alias("defects"),
        )
        .withColumns({
            "defect_rate": rounded_ratio("defects", "units_produced", 6),
            "dpmo": rounded_ratio("defects", "units_produced", 2, scale=1_000_000),
        })
    )
