"""Weekly, monthly, per-shift and per-line KPIs built on the curated logs.

Where a result needs rows "found in either input", the inputs are unioned
into one measure layout and aggregated once, which costs one shuffle instead
of a full outer join of separately aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.parsing import date_key, month_key
from plantpulse.functions.ratios import defect_rate, dpmo, rounded_decimal_share, safe_ratio
from plantpulse.operators.kpis import daily_defects, daily_production, LINE_DAY
from plantpulse.operators.lookups import attach_by_code, attach_valid_version
from plantpulse.operators.repair import unplanned


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def iso_week_parts(date_col: str | Column) -> list[Column]:
    """ISO 8601 week-numbering year and week of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"), F.weekofyear(d).cast("int").alias("iso_week")]


def weekly_factory_quality(curated_defects: DataFrame, curated_production: DataFrame) -> DataFrame:
    """Units, defects, rate and DPMO per factory and ISO week; defects count even without production."""
    p = curated_production.where(F.col("factory_id").isNotNull()).select(
        *iso_week_parts("event_date"), "factory_id", F.col("units_produced").alias("units"), _zero().alias("defects"))
    d = curated_defects.where(F.col("factory_id").isNotNull()).select(
        *iso_week_parts(F.to_date("event_ts")), "factory_id", _zero().alias("units"),
        F.col("defect_count").alias("defects"))
    agg = p.unionByName(d).groupBy("iso_year", "iso_week", "factory_id").agg(
        F.sum("units").cast("bigint").alias("units_produced"), F.sum("defects").cast("bigint").alias("defect_count"))
    return agg.withColumns({
        "defect_rate": defect_rate("defect_count", "units_produced"),
        "dpmo": dpmo("defect_count", "units_produced"),
    })


def monthly_factory_scorecard(curated_defects: DataFrame, curated_production: DataFrame,
                              downtime_log: DataFrame) -> DataFrame:
    """Monthly units, defects, DPMO, unplanned incidents and mean repair minutes per factory."""
    cols = ["month_key", "factory_id", "units", "defects", "incidents", "minutes", "timed"]
    p = curated_production.where(F.col("factory_id").isNotNull()).select(
        month_key("date_key").alias("month_key"), "factory_id", F.col("units_produced").alias("units"),
        _zero().alias("defects"), _zero().alias("incidents"), F.lit(None).cast("bigint").alias("minutes"),
        _zero().alias("timed"))
    d = curated_defects.where(F.col("factory_id").isNotNull()).select(
        month_key("date_key").alias("month_key"), "factory_id", _zero().alias("units"),
        F.col("defect_count").alias("defects"), _zero().alias("incidents"),
        F.lit(None).cast("bigint").alias("minutes"), _zero().alias("timed"))
    stops = unplanned(downtime_log).where(F.col("factory_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        month_key(date_key("event_ts")).alias("month_key"), "factory_id", _zero().alias("units"),
        _zero().alias("defects"), F.lit(1).cast("bigint").alias("incidents"),
        F.col("downtime_minutes").alias("minutes"),
        F.col("downtime_minutes").isNotNull().cast("bigint").alias("timed"))
    agg = p.select(*cols).unionByName(d.select(*cols)).unionByName(stops.select(*cols)).groupBy(
        "month_key", "factory_id").agg(
        F.sum("units").cast("bigint").alias("units_produced"),
        F.sum("defects").cast("bigint").alias("defect_count"),
        F.sum("incidents").cast("bigint").alias("incidents"),
        F.sum("minutes").alias("_minutes"), F.sum("timed").alias("_timed"))
    return agg.select(
        "month_key", "factory_id", "units_produced", "defect_count",
        dpmo("defect_count", "units_produced").alias("dpmo"), "incidents",
        safe_ratio("_minutes", "_timed").alias("mean_repair_minutes"))


def monthly_line_totals(kpis: DataFrame) -> DataFrame:
    """Units and defects per month and line from daily KPI rows."""
    return kpis.groupBy(month_key("date_key").alias("month_key"), "factory_id", "line_id").agg(
        F.sum("units_produced").cast("bigint").alias("units_produced"),
        F.sum("defect_count").cast("bigint").alias("defect_count"))


def worst_lines_by_dpmo(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` lines with the highest DPMO; lines with no units that month are left out.

    The rank filter lets Spark cut each month to ``k`` rows per task before
    the window's shuffle (window group limit).
    """
    m = monthly_line_totals(kpis).where(F.col("units_produced") > 0).withColumn(
        "dpmo", dpmo("defect_count", "units_produced"))
    w = Window.partitionBy("month_key").orderBy(F.col("dpmo").desc(), F.col("factory_id").asc(),
                                                F.col("line_id").asc())
    return m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "month_key", "rank", "factory_id", "line_id", "units_produced", "defect_count", "dpmo")


def first_pass_yield(kpis: DataFrame) -> DataFrame:
    """Share of a month's units taken to pass without a defect, one defect spoiling one unit."""
    m = monthly_line_totals(kpis)
    good = F.greatest(F.col("units_produced") - F.col("defect_count"), F.lit(0))
    return m.withColumn("first_pass_yield", safe_ratio(good, "units_produced"))


def shift_quality(curated_defects: DataFrame, curated_production: DataFrame, roster: DataFrame) -> DataFrame:
    """Units, defects and defect rate per roster shift of the recording operator.

    Both sides are first reduced to one row per operator, so the roster lookup
    joins a few thousand rows whatever the volume of defects.
    """
    d = curated_defects.groupBy("operator_id").agg(
        _zero().alias("units"), F.sum("defect_count").cast("bigint").alias("defects"))
    p = curated_production.groupBy("operator_id").agg(
        F.sum("units_produced").cast("bigint").alias("units"), _zero().alias("defects"))
    shifts = roster.select("operator_id", "shift_code").dropDuplicates(["operator_id"])
    per_operator = attach_by_code(d.unionByName(p), shifts, ["operator_id"], "left")
    agg = per_operator.groupBy("shift_code").agg(
        F.sum("units").cast("bigint").alias("units_produced"), F.sum("defects").cast("bigint").alias("defect_count"))
    return agg.withColumn("defect_rate", defect_rate("defect_count", "units_produced"))


def rated_line_oee(curated_defects: DataFrame, curated_production: DataFrame, dim_line: DataFrame) -> DataFrame:
    """OEE per line and day with production, and the line version that it was rated by.

    The rated speed is the ``max_throughput_hr`` of the line version valid at
    00:00 UTC of the day, looked up on the aggregated line-days.
    """
    prod = curated_production.where(F.col("factory_id").isNotNull()).groupBy(*LINE_DAY).agg(
        F.sum("run_time_minutes").alias("run"), F.sum("unplanned_downtime_m").alias("unplanned"),
        F.sum("units_produced").alias("units"), F.first("event_date").alias("_day"))
    defects = daily_defects(curated_defects.where(F.col("factory_id").isNotNull()), alias="defects")
    days = prod.join(defects, LINE_DAY, "left").withColumn("defects", F.coalesce("defects", F.lit(0)))
    days = days.withColumn("_at", F.col("_day").cast("timestamp"))
    rated = attach_valid_version(days, dim_line, ["factory_id", "line_id"], ["factory_code", "line_code"], "_at",
                                 {"max_throughput_hr": "max_throughput_hr", "effective_from": "version_from"})
    availability = safe_ratio("run", F.col("run") + F.col("unplanned"))
    performance = safe_ratio("units", F.col("run").cast("double") / F.lit(60.0) * F.col("max_throughput_hr").cast("double"))
    quality = safe_ratio(F.col("units") - F.col("defects"), "units")
    return rated.select(
        *LINE_DAY, "version_from", "max_throughput_hr", availability.alias("availability"), performance.alias("performance"),
        quality.alias("quality")).withColumn(
        "oee", F.col("availability") * F.col("performance") * F.col("quality"))


def daily_line_oee(curated_defects: DataFrame, curated_production: DataFrame, dim_line: DataFrame) -> DataFrame:
    """Availability, performance, quality and OEE per line and day with production."""
    return rated_line_oee(curated_defects, curated_production, dim_line).drop("version_from", "max_throughput_hr")


def defect_cost_by_family(curated_defects: DataFrame, product_master: DataFrame) -> DataFrame:
    """Monthly defect count and exact cost per product family with each family's cost share."""
    per_sku = curated_defects.groupBy(month_key("date_key").alias("month_key"), "sku").agg(
        F.sum("defect_count").alias("defect_count"), F.sum("defect_cost").alias("defect_cost"))
    families = product_master.select("sku", "family_code").dropDuplicates(["sku"])
    tagged = attach_by_code(per_sku, families, ["sku"], "left")
    fam = tagged.groupBy("month_key", "family_code").agg(
        F.sum("defect_count").cast("bigint").alias("defect_count"),
        F.sum("defect_cost").cast("decimal(24,2)").alias("defect_cost"))
    month_total = F.sum("defect_cost").over(Window.partitionBy("month_key"))
    return fam.withColumn("cost_share_pct", rounded_decimal_share("defect_cost", month_total, 2))


def line_top_defect_types(curated_defects: DataFrame, defect_catalog: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` defect categories per line by defect count, ties by category name."""
    per_code = curated_defects.where(F.col("factory_id").isNotNull() & F.col("defect_code").isNotNull()).groupBy(
        "factory_id", "line_id", "defect_code").agg(F.sum("defect_count").alias("defect_count"))
    catalog = defect_catalog.select("defect_code", "category_name").dropDuplicates(["defect_code"])
    tagged = attach_by_code(per_code, catalog, ["defect_code"], "inner")
    per_cat = tagged.groupBy("factory_id", "line_id", "category_name").agg(
        F.sum("defect_count").cast("bigint").alias("defect_count"))
    w = Window.partitionBy("factory_id", "line_id").orderBy(F.col("defect_count").desc(), F.col("category_name").asc())
    return per_cat.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "factory_id", "line_id", "rank", "category_name", "defect_count")
