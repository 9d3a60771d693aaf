"""Warehouse jobs: dimension and fact loads, the full load run, integrity checks and role views."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.parsing import is_missing, parse_date_text, parse_instant, parse_whole_number
from plantpulse.operators import curation, governance, integrity
from plantpulse.operators import warehouse as wh
from plantpulse.plans.etl import curated_defects, curated_production
from plantpulse.session import prepare
from plantpulse.sinks.storage import job_dir, publish_table
from plantpulse.sinks.table_sets import TableSet, fingerprints
from plantpulse.sources.tables import read_table

# Default load time stamped on facts when the caller gives none.
DEFAULT_LOAD_TIME = datetime(2025, 1, 1)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark, data_dir)
    return read_table(spark, data_dir, name)


def _existing(spark: SparkSession, name: str) -> DataFrame | None:
    return spark.table(name) if spark.catalog.tableExists(name) else None


def build_date_dimension(spark: SparkSession, data_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Calendar rows from ``start`` to ``end``; by default the span of the curated defects."""
    if start is not None and end is not None:
        return wh.build_date_dimension(spark, start, end)
    bounds = curated_defects(spark, data_dir).agg(
        F.min(F.to_date("event_ts")).alias("start"), F.max(F.to_date("event_ts")).alias("end"))
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(end).cast("date"))
    return wh.build_date_dimension(spark, None, None, bounds)


#: Each dimension's source table, the dimension its rows refer to, and its build, in load order.
DIMENSIONS = {
    "dim_factory": ("factory_changes", None, wh.dim_factory),
    "dim_line": ("line_changes", "dim_factory", wh.dim_line),
    "dim_machine": ("machine_master", "dim_line", wh.dim_machine),
    "dim_product_family": ("product_master", None, wh.dim_product_family),
    "dim_product": ("product_master", "dim_product_family", wh.dim_product),
    "dim_defect_category": ("defect_catalog", None, wh.dim_defect_category),
    "dim_defect": ("defect_catalog", "dim_defect_category", wh.dim_defect),
    "dim_operator": ("operator_roster", None, wh.dim_operator),
}
DEFECT_DIMENSIONS = ["dim_factory", "dim_line", "dim_machine", "dim_product", "dim_operator", "dim_defect"]
PRODUCTION_DIMENSIONS = ["dim_factory", "dim_line", "dim_product", "dim_operator"]
DOWNTIME_DIMENSIONS = ["dim_factory", "dim_line", "dim_machine"]
FACT_IDS = {"fact_defects": "defect_event_id", "fact_production": "production_id", "fact_downtime": "downtime_id"}
#: Ids in a part of a fact table, and the column that does not tell facts apart.
FACT_PART_IDS = 1_000_000
LOAD_TIME = ("ingestion_ts",)


def current_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A dimension as its sources give it now (lazy, not stored); stored members keep their keys."""
    source, parent, build = DIMENSIONS[name]
    parents = [current_dimension(spark, data_dir, parent)] if parent else []
    return build(_raw(spark, data_dir, source), *parents, existing=_existing(spark, name))


def load_dimensions(spark: SparkSession, data_dir: str, names: list[str], output_dir: str | None = None) -> dict[str, DataFrame]:
    """Store the named dimensions and those they refer to, each once, and return them by name.

    Members already stored keep their keys, and new ones get keys above the largest.
    """
    prepare(spark, data_dir)
    base = job_dir(spark, "warehouse", root=output_dir)
    loaded: dict[str, DataFrame] = {}

    def load(name: str) -> DataFrame:
        source, parent, build = DIMENSIONS[name]
        parents = [loaded[parent]] if parent else []
        return publish_table(spark, build(_raw(spark, data_dir, source), *parents, existing=_existing(spark, name)), name, base)

    missing = set(names)
    while wider := {DIMENSIONS[name][1] for name in missing} - missing - {None}:
        missing |= wider
    while missing:
        ready = sorted(name for name in missing if DIMENSIONS[name][1] not in missing)
        loaded |= zip(ready, _at_once([partial(load, name) for name in ready]))
        missing -= set(ready)
    return loaded


def _at_once(jobs: list[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Runs loads that don't depend on one another together. Small tables cost waiting more than work."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def load_dim_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store effective-dated factory versions with surrogate keys."""
    return load_dimensions(spark, data_dir, ["dim_factory"])["dim_factory"]


def load_dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store effective-dated line versions linked to the factory version valid at their start."""
    return load_dimensions(spark, data_dir, ["dim_line"])["dim_line"]


def load_dim_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store machines linked to their line's current version."""
    return load_dimensions(spark, data_dir, ["dim_machine"])["dim_machine"]


def load_dim_product_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store product families with their most frequent name."""
    return load_dimensions(spark, data_dir, ["dim_product_family"])["dim_product_family"]


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store products linked to their family."""
    return load_dimensions(spark, data_dir, ["dim_product"])["dim_product"]


def load_dim_defect_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store defect categories from the catalog."""
    return load_dimensions(spark, data_dir, ["dim_defect_category"])["dim_defect_category"]


def load_dim_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store defect codes linked to their category."""
    return load_dimensions(spark, data_dir, ["dim_defect"])["dim_defect"]


def load_dim_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store operators with surrogate keys; names as in the roster."""
    return load_dimensions(spark, data_dir, ["dim_operator"])["dim_operator"]


def _store_facts(spark: SparkSession, name: str, facts: DataFrame, output_dir: str | None) -> DataFrame:
    """Brings the stored facts to those given: parts whose rows differ are written anew, others are left alone.

    A part holds a range of ids. New events come with new ids, so a load writes the
    last parts and those with corrections. The load time alone makes no difference.
    """
    tables = TableSet(spark, name, job_dir(spark, "warehouse", root=output_dir))
    facts = facts.withColumn("part", F.floor(F.col(FACT_IDS[name]) / FACT_PART_IDS))
    stored = tables.current(name)
    changed = None
    if stored:
        given = fingerprints(facts, LOAD_TIME)
        changed = [part for part in {*stored, *given} if stored.get(part) != given.get(part)]
        facts = facts.where(F.col("part").isin(changed))
    if changed != []:
        tables.write(name, facts, changed, LOAD_TIME)
        tables.switch()
    return spark.table(name)


def load_fact_defects(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME, output_dir: str | None = None,
                      dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge the deduplicated defect events, with keys valid at event time, into ``fact_defects``."""
    dims = dims or load_dimensions(spark, data_dir, DEFECT_DIMENSIONS, output_dir)
    events = curation.dedup_defect_events(_raw(spark, data_dir, "defect_log"))
    return _store_facts(spark, "fact_defects", wh.fact_defects(events, dims, now), output_dir)


def load_fact_production(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME, output_dir: str | None = None,
                         dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge the production records, with keys valid on the production date, into ``fact_production``."""
    dims = dims or load_dimensions(spark, data_dir, PRODUCTION_DIMENSIONS, output_dir)
    return _store_facts(spark, "fact_production", wh.fact_production(curated_production(spark, data_dir), dims, now), output_dir)


def load_fact_downtime(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge the machine stops, with keys valid at the stop's time, into ``fact_downtime``."""
    dims = dims or load_dimensions(spark, data_dir, DOWNTIME_DIMENSIONS, output_dir)
    return _store_facts(spark, "fact_downtime", wh.fact_downtime(_raw(spark, data_dir, "downtime_log"), dims), output_dir)


WAREHOUSE_TABLES = ["dim_date", *DIMENSIONS, *FACT_IDS]


def warehouse_load_run(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME,
                       start: str | None = None, end: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Load every dimension, then every fact, storing each under its name; report row counts.

    Dimensions reuse the keys of the stored version, so a rerun keeps every
    surrogate key. Facts follow their source: new ids are added, corrected ones replaced, and those that no longer
    pass cleaning removed, by writing only the parts that differ. Each table is written to
    a new folder and switched in the catalog afterwards, so a failed run
    leaves the previous tables readable. Later loads read the stored
    dimensions by name.
    """
    prepare(spark, data_dir)
    publish_table(spark, build_date_dimension(spark, data_dir, start, end), "dim_date", job_dir(spark, "warehouse", root=output_dir))
    dims = load_dimensions(spark, data_dir, list(DIMENSIONS), output_dir)
    _at_once([
        partial(load_fact_defects, spark, data_dir, now, output_dir, dims), partial(load_fact_production, spark, data_dir, now, output_dir, dims),
        partial(load_fact_downtime, spark, data_dir, output_dir, dims)])
    counts = [(name, spark.table(name).count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


PRIMARY_KEYS = [
    ("defect_log", "defect_event_id"), ("production_log", "record_id"), ("downtime_log", "downtime_id"),
    ("machine_master", "machine_code"), ("product_master", "sku"), ("defect_catalog", "defect_code"),
    ("operator_roster", "operator_id"),
]


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated identifiers in the tables where they should identify a row."""
    tables = {t: _raw(spark, data_dir, t) for t, _ in PRIMARY_KEYS}
    return integrity.primary_key_violations(tables, PRIMARY_KEYS)


# Declared child -> parent relationships between the raw tables.
FOREIGN_KEYS = [
    ("defect_log", ["defect_code"], "defect_catalog", ["defect_code"]),
    ("defect_log", ["machine_id"], "machine_master", ["machine_code"]),
    ("defect_log", ["sku"], "product_master", ["sku"]),
    ("defect_log", ["operator_id"], "operator_roster", ["operator_id"]),
    ("machine_master", ["factory_code", "line_code"], "line_changes", ["factory_code", "line_code"]),
    ("line_changes", ["factory_code"], "factory_changes", ["factory_code"]),
]


def _relationship_name(child: str, child_cols: list[str], parent: str, parent_cols: list[str]) -> str:
    def side(t: str, cols: list[str]) -> str:
        return f"{t}.{cols[0]}" if len(cols) == 1 else f"{t}.({','.join(cols)})"
    return f"{side(child, child_cols)}->{side(parent, parent_cols)}"


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child codes with no parent entry, per declared relationship. Each child table is read once for all of its own."""
    by_child: dict[str, list[integrity.Relationship]] = {}
    for child, child_cols, parent, parent_cols in FOREIGN_KEYS:
        by_child.setdefault(child, []).append(
            (_relationship_name(child, child_cols, parent, parent_cols), child_cols, _raw(spark, data_dir, parent), parent_cols))
    return reduce(DataFrame.unionByName, [integrity.orphans(_raw(spark, data_dir, child), keys) for child, keys in by_child.items()])


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and parse failures per raw column."""
    defects = _raw(spark, data_dir, "defect_log")
    production = _raw(spark, data_dir, "production_log")
    downtime = _raw(spark, data_dir, "downtime_log")
    d_rules = {
        "event_ts": F.col("event_ts").isNotNull() & (is_missing("event_ts") | parse_instant("event_ts").isNull()),
        "defect_count": F.col("defect_count").isNotNull() & (
            is_missing("defect_count") | parse_whole_number("defect_count").isNull()),
    }
    p_rules = {
        "event_date": F.col("event_date").isNotNull() & (
            is_missing("event_date") | parse_date_text("event_date").isNull()),
        "units_produced": F.col("units_produced").isNotNull() & (
            is_missing("units_produced") | parse_whole_number("units_produced").isNull()),
    }
    return (
        integrity.column_scorecard(defects, "defect_log", d_rules)
        .unionByName(integrity.column_scorecard(production, "production_log", p_rules))
        .unionByName(integrity.column_scorecard(downtime, "downtime_log"))
    )


def masked_operator_roster(spark: SparkSession, data_dir: str, role: str = governance.ANALYST) -> DataFrame:
    """The operator roster as a role sees it."""
    return governance.mask_operator_names(_raw(spark, data_dir, "operator_roster"), role)


def visible_factories(spark: SparkSession, data_dir: str, role: str = governance.ENGINEER) -> DataFrame:
    """Factory dimension rows a role may see."""
    return governance.visible_factories(current_dimension(spark, data_dir, "dim_factory"), role)


def scoped_defects(spark: SparkSession, data_dir: str, role: str = governance.ENGINEER) -> DataFrame:
    """Curated defects of the factories a role may see."""
    return governance.scoped_defects(curated_defects(spark, data_dir), role)


def operator_quality_masked(spark: SparkSession, data_dir: str, role: str = governance.ANALYST) -> DataFrame:
    """Defects per operator with the name shown or masked by role."""
    return governance.operator_quality_masked(curated_defects(spark, data_dir),
                                              _raw(spark, data_dir, "operator_roster"), role)
