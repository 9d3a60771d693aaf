"""Dimensional model: calendar, effective-dated dimensions, surrogate keys and fact loads.

Dimensions come from the reference tables, whose size does not grow with the
fact volume; they are versioned with ``lag``/``lead`` windows per natural
key and numbered in natural-key order, which makes keys reproducible. Facts
look their keys up with checked-size broadcast joins, so loading a fact is a
map-only pass over its rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.parsing import date_key, instant_literal
from plantpulse.operators.lookups import attach_by_code, attach_valid_version


def date_dimension(days: DataFrame) -> DataFrame:
    """Calendar attributes for a column ``full_date`` of dates."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        (F.weekday(d) + 1).cast("string").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.year(d).cast("int").alias("year_number"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def build_date_dimension(spark: SparkSession, start: date | str | Column | None, end: date | str | Column | None,
                         bounds: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Without explicit bounds, ``bounds`` must be a one-row frame with columns
    ``start`` and ``end``; the days are generated from it inside Spark.
    """
    if bounds is None:
        bounds = spark.range(1).select(F.lit(str(start)).cast("date").alias("start"),
                                       F.lit(str(end)).cast("date").alias("end"))
    days = bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return date_dimension(days)


def effective_versions(changes: DataFrame, natural_key: list[str], attributes: list[str],
                       changed_at: str = "changed_at") -> DataFrame:
    """Type 2 versions: drop copies and unchanged versions, date the rest [from, to).

    A version is kept when any attribute differs (nulls equal nulls) from the
    previous change of the same natural key; comparing with the immediate
    predecessor is enough, because a dropped version equals the kept one
    before it.
    """
    distinct = changes.select(*natural_key, *attributes, changed_at).distinct()
    by_key = Window.partitionBy(*natural_key).orderBy(changed_at)
    same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.lag(a).over(by_key)) for a in attributes])
    first = F.lag(changed_at).over(by_key).isNull()
    kept = distinct.withColumn("_keep", first | ~same).where("_keep").drop("_keep")
    return kept.select(
        *natural_key, *attributes,
        F.col(changed_at).alias("effective_from"),
        F.lead(changed_at).over(by_key).alias("effective_to"),
    )


def assign_surrogate_keys(incoming: DataFrame, natural_key: list[str], key_col: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Give each member a bigint key: existing members keep theirs, new ones follow the maximum.

    New members are numbered in natural-key order, so a load of the same input
    always yields the same keys. Numbering is a single ordered window over
    the dimension's new members; dimensions here are bounded by the reference
    tables, never by fact volume.
    """
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    if existing is None:
        return incoming.withColumn(key_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    known = existing.select(*natural_key, key_col)
    kept = incoming.join(known, natural_key, "inner")
    fresh = incoming.join(known, natural_key, "left_anti")
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top"))
    numbered = fresh.withColumn("_n", F.row_number().over(Window.orderBy(*order))).crossJoin(top).withColumn(
        key_col, (F.col("_top") + F.col("_n")).cast("bigint")).drop("_n", "_top")
    return kept.unionByName(numbered)


FACTORY_ATTRIBUTES = ["factory_name", "country", "region", "plant_type", "is_active"]
LINE_ATTRIBUTES = ["line_name", "line_type", "max_throughput_hr", "is_active"]


def dim_factory(factory_changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Effective-dated factory versions with surrogate keys."""
    v = effective_versions(factory_changes, ["factory_code"], FACTORY_ATTRIBUTES)
    keyed = assign_surrogate_keys(v, ["factory_code", "effective_from"], "factory_key", existing)
    return keyed.select("factory_key", "factory_code", *FACTORY_ATTRIBUTES, "effective_from", "effective_to")


def dim_line(line_changes: DataFrame, factories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Effective-dated line versions, each linked to the factory version valid when it starts."""
    v = effective_versions(line_changes, ["factory_code", "line_code"], LINE_ATTRIBUTES)
    keyed = assign_surrogate_keys(v, ["factory_code", "line_code", "effective_from"], "line_key", existing)
    linked = attach_valid_version(keyed, factories, ["factory_code"], ["factory_code"], "effective_from",
                                  {"factory_key": "factory_key"})
    return linked.select("line_key", "factory_key", "factory_code", "line_code", *LINE_ATTRIBUTES,
                         "effective_from", "effective_to")


def revised_changes(changes: DataFrame, revisions: DataFrame, natural_key: list[str]) -> DataFrame:
    """A change list with later revisions; a revision replaces the change of the same member and time."""
    return changes.join(revisions, [*natural_key, "changed_at"], "left_anti").unionByName(revisions.select(changes.columns))


def dim_machine(machine_master: DataFrame, lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per machine, linked to the current version of its line."""
    machines = machine_master.dropDuplicates(["machine_code"])
    keyed = assign_surrogate_keys(machines, ["machine_code"], "machine_key", existing)
    current = lines.where(F.col("effective_to").isNull()).select("factory_code", "line_code", "line_key")
    linked = attach_by_code(keyed, current, ["factory_code", "line_code"], "left")
    return linked.select("machine_key", "line_key", "machine_code", "machine_name", "machine_model",
                         "criticality_tier", "install_date")


def dim_product_family(product_master: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per family code; the name is the family's most frequent non-null name."""
    counts = product_master.where(F.col("family_name").isNotNull()).groupBy("family_code", "family_name").count()
    best = counts.groupBy("family_code").agg(
        F.min_by("family_name", F.struct(-F.col("count"), F.col("family_name"))).alias("product_family_name"))
    families = product_master.select("family_code").distinct().join(best, "family_code", "left").withColumnRenamed(
        "family_code", "product_family_code")
    keyed = assign_surrogate_keys(families, ["product_family_code"], "product_family_key", existing)
    return keyed.select("product_family_key", "product_family_code", "product_family_name")


def dim_product(product_master: DataFrame, families: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per SKU, linked to its family."""
    products = product_master.dropDuplicates(["sku"])
    keyed = assign_surrogate_keys(products, ["sku"], "product_key", existing)
    fam = families.select(F.col("product_family_code").alias("family_code"), "product_family_key")
    linked = attach_by_code(keyed, fam, ["family_code"], "left")
    return linked.select("product_key", "product_family_key", "sku", "product_name", "revision",
                         F.col("unit_cost").cast("decimal(12,2)"))


def dim_defect_category(defect_catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per category code; disagreeing rows resolve to the smallest name and rank."""
    cats = defect_catalog.groupBy("category_code").agg(
        F.min("category_name").alias("category_name"), F.min("severity_rank").cast("bigint").alias("severity_rank"))
    keyed = assign_surrogate_keys(cats, ["category_code"], "defect_category_key", existing)
    return keyed.select("defect_category_key", "category_code", "category_name", "severity_rank")


def dim_defect(defect_catalog: DataFrame, categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per defect code, linked to its category."""
    defects = defect_catalog.dropDuplicates(["defect_code"])
    keyed = assign_surrogate_keys(defects, ["defect_code"], "defect_key", existing)
    linked = attach_by_code(keyed, categories.select("category_code", "defect_category_key"), ["category_code"],
                            "left")
    return linked.select("defect_key", "defect_category_key", "defect_code", "defect_name", "root_cause_group")


def dim_operator(roster: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per operator id; names stay as stored (masking happens in role views)."""
    ops = roster.dropDuplicates(["operator_id"])
    keyed = assign_surrogate_keys(ops, ["operator_id"], "operator_key", existing)
    return keyed.select("operator_key", "operator_id", "operator_name", "certification_level", "shift_code",
                        "hire_date")


def _code_key(facts: DataFrame, dim: DataFrame, fact_code: str, dim_code: str, key: str) -> DataFrame:
    return attach_by_code(facts, dim.select(F.col(dim_code).alias(fact_code), key), [fact_code], "left")


def _versioned_keys(facts: DataFrame, factories: DataFrame, lines: DataFrame, at: str) -> DataFrame:
    with_factory = attach_valid_version(facts, factories, ["factory_id"], ["factory_code"], at,
                                        {"factory_key": "factory_key"})
    return attach_valid_version(with_factory, lines, ["factory_id", "line_id"], ["factory_code", "line_code"], at,
                                {"line_key": "line_key"})


FACT_DEFECT_COLUMNS = [
    "defect_event_id", "date_key", "factory_key", "line_key", "machine_key", "product_key", "operator_key", "defect_key",
    "defect_count", "defect_cost", "event_ts", "sensor_payload", "ingestion_ts",
]


def keyed_defects(events: DataFrame, dims: dict[str, DataFrame], now: datetime | str) -> DataFrame:
    """Defect events with the keys valid at event time beside their codes; unmatched codes give null keys."""
    f = _versioned_keys(events, dims["dim_factory"], dims["dim_line"], "event_ts")
    f = _code_key(f, dims["dim_machine"], "machine_id", "machine_code", "machine_key")
    f = _code_key(f, dims["dim_product"], "sku", "sku", "product_key")
    f = _code_key(f, dims["dim_operator"], "operator_id", "operator_id", "operator_key")
    f = _code_key(f, dims["dim_defect"], "defect_code", "defect_code", "defect_key")
    return f.withColumn("ingestion_ts", instant_literal(now))


def fact_defects(events: DataFrame, dims: dict[str, DataFrame], now: datetime | str) -> DataFrame:
    """Defect facts: the keys valid at event time and the measures, without the codes."""
    return keyed_defects(events, dims, now).select(*FACT_DEFECT_COLUMNS)


def fact_production(curated: DataFrame, dims: dict[str, DataFrame], now: datetime | str) -> DataFrame:
    """Production facts, one per record id, with keys valid at 00:00 UTC of the production date."""
    records = curated.dropDuplicates(["record_id"]).withColumn("_at", F.col("event_date").cast("timestamp"))
    f = _versioned_keys(records, dims["dim_factory"], dims["dim_line"], "_at")
    f = _code_key(f, dims["dim_product"], "sku", "sku", "product_key")
    f = _code_key(f, dims["dim_operator"], "operator_id", "operator_id", "operator_key")
    return f.select(
        F.col("record_id").alias("production_id"), "date_key", "factory_key", "line_key",
        F.lit(None).cast("bigint").alias("machine_key"), "product_key", "operator_key", "units_produced",
        "run_time_minutes", "planned_downtime_m", "unplanned_downtime_m", instant_literal(now).alias("ingestion_ts"))


def fact_downtime(downtime_log: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Downtime facts with keys valid at the stop's time, values copied as stored."""
    f = _versioned_keys(downtime_log, dims["dim_factory"], dims["dim_line"], "event_ts")
    f = _code_key(f, dims["dim_machine"], "machine_id", "machine_code", "machine_key")
    return f.select(
        "downtime_id", date_key("event_ts").alias("date_key"), "factory_key", "line_key", "machine_key",
        "downtime_type", "downtime_minutes", "reason_code", "event_ts")
