"""Jobs that store tables in a chosen layout, refresh them, or read history."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.parsing import instant_literal, month_key
from plantpulse.operators import history, layout, rollups
from plantpulse.plans.etl import curated_defects, curated_production
from plantpulse.session import prepare
from plantpulse.sinks.storage import job_dir, new_version_name, point_table, publish_table
from plantpulse.sinks.table_sets import TableSet
from plantpulse.sources.tables import read_table

CURATED_DEFECT_COLUMNS = [
    "defect_event_id", "event_ts", "factory_id", "line_id", "machine_id", "sku", "operator_id", "defect_code",
    "defect_type", "defect_count", "defect_cost", "sensor_payload", "ingested_at", "date_key",
]


def clustered_defects_rewrite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite curated defects clustered by date, factory and line, partitioned by month.

    The new layout is written to a fresh folder and the ``clustered_defects``
    table is switched to it only when the write has completed.
    """
    path = os.path.join(job_dir(spark, "layout", "clustered_defects", root=output_dir), new_version_name())
    layout.clustered_write(curated_defects(spark, data_dir), path)
    point_table(spark, "clustered_defects", path, partition_by=["month_key"])
    return spark.table("clustered_defects").select(*CURATED_DEFECT_COLUMNS)


def clustered_production_rewrite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite curated production clustered by date, factory and line, and switch ``clustered_production`` to it."""
    path = os.path.join(job_dir(spark, "layout", "clustered_production", root=output_dir), new_version_name())
    rows = curated_production(spark, data_dir)
    layout.clustered_write(rows, path)
    point_table(spark, "clustered_production", path, partition_by=["month_key"])
    return spark.table("clustered_production").select(*rows.columns)


def layout_audit(spark: SparkSession, data_dir: str, key: str = "date_key", output_dir: str | None = None) -> DataFrame:
    """Per-file key ranges and overlaps of the clustered defect table (written first if absent)."""
    if not spark.catalog.tableExists("clustered_defects"):
        clustered_defects_rewrite(spark, data_dir, output_dir)
    return layout.layout_audit(spark.table("clustered_defects"), key)


def store_defects_by_machine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store curated defects for lookups by machine and time as table ``defects_by_machine``."""
    path = os.path.join(job_dir(spark, "layout", "defects_by_machine", root=output_dir), new_version_name())
    layout.lookup_write(curated_defects(spark, data_dir), path)
    point_table(spark, "defects_by_machine", path)
    return spark.table("defects_by_machine")


def machine_event_lookup(spark: SparkSession, data_dir: str, machine_id: str | None = None,
                         event_ts: datetime | str | None = None, output_dir: str | None = None) -> DataFrame:
    """Defect events of one machine at one exact instant, from a lookup-friendly copy.

    Without explicit values the probe is the machine and time of the curated
    event with the smallest id, so the lookup always has something to find. The copy is
    written by the first lookup; :func:`store_defects_by_machine` brings it up to date.
    """
    prepare(spark, data_dir)
    if not spark.catalog.tableExists("defects_by_machine"):
        store_defects_by_machine(spark, data_dir, output_dir)
    stored = spark.table("defects_by_machine")
    if machine_id is None or event_ts is None:
        probe = (stored.where(F.col("machine_id").isNotNull()).orderBy("defect_event_id")
                 .select("machine_id", "event_ts").limit(1).collect())
        if not probe:
            return stored.where(F.lit(False)).select(
                "defect_event_id", "event_ts", "machine_id", "defect_code", "defect_count", "date_key")
        machine_id = machine_id if machine_id is not None else probe[0]["machine_id"]
        ts = instant_literal(event_ts) if event_ts is not None else F.lit(probe[0]["event_ts"])
    else:
        ts = instant_literal(event_ts)
    return stored.where((F.col("machine_id") == F.lit(machine_id)) & (F.col("event_ts") == ts)).select(
        "defect_event_id", "event_ts", "machine_id", "defect_code", "defect_count", "date_key")


def _line_quality_tables(spark: SparkSession, output_dir: str | None) -> TableSet:
    return TableSet(spark, "line_quality", job_dir(spark, root=output_dir))


def _latest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "defect_log").agg(F.max("ingested_at").alias("latest"))


def store_line_quality(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the daily line aggregate as table ``daily_line_quality``, one part per month, and the latest arrival it covers."""
    prepare(spark, data_dir)
    tables = _line_quality_tables(spark, output_dir)
    arrival = tables.write("line_quality_arrival", _latest_arrival(spark, data_dir))
    covered = curated_defects(spark, data_dir).join(F.broadcast(arrival), F.col("ingested_at") <= F.col("latest"))
    tables.write("daily_line_quality", _by_month(rollups.daily_line_quality(covered)))
    tables.switch()
    return spark.table("daily_line_quality")


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", month_key("date_key")).repartition("part")


def daily_line_quality_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily aggregate for dashboards, written and read back by name."""
    return store_line_quality(spark, data_dir)


def reaggregate_line_quality(spark: SparkSession, data_dir: str, since: int = 20240101, output_dir: str | None = None) -> DataFrame:
    """Defects per day and line from ``since``, read from the stored daily aggregate (stored first if absent)."""
    prepare(spark, data_dir)
    if not spark.catalog.tableExists("daily_line_quality"):
        store_line_quality(spark, data_dir, output_dir)
    return rollups.reaggregate_line_quality(spark.table("daily_line_quality"), since)


def refresh_line_quality(spark: SparkSession, data_dir: str, changed_dates: list[int] | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Recompute only the changed dates of the stored aggregate from the current defect log.

    By default these are the dates of all rows that arrived since the last store or
    refresh; those of its last instant are taken again, as more may have come with
    it. Pass ``changed_dates`` where rows were changed or removed in place. Only the
    months of changed dates are written, their other dates as stored, and all switch
    together; a changed date with no rows left is gone from the table. Without a
    stored table the whole aggregate is stored first.
    """
    prepare(spark, data_dir)
    tables = _line_quality_tables(spark, output_dir)
    if not spark.catalog.tableExists("daily_line_quality"):
        return store_line_quality(spark, data_dir, output_dir)
    log = curated_defects(spark, data_dir)
    if changed_dates is None:
        latest = spark.table("line_quality_arrival").first()["latest"]
        arrived = log if latest is None else log.where(F.col("ingested_at") >= F.lit(latest))
        changed_dates = [r[0] for r in arrived.select("date_key").distinct().collect()]
        tables.write("line_quality_arrival", _latest_arrival(spark, data_dir))
    if changed_dates:
        months = sorted({date // 100 for date in changed_dates})
        changed = F.col("date_key").isin(changed_dates)
        others = spark.table("daily_line_quality").where(F.floor(F.col("date_key") / 100).isin(months) & ~changed)
        tables.write("daily_line_quality", _by_month(rollups.daily_line_quality(log.where(changed)).unionByName(others)), months)
        tables.switch()
    return spark.table("daily_line_quality")


def production_as_of(spark: SparkSession, data_dir: str, as_of: datetime | str = datetime(2024, 7, 1)) -> DataFrame:
    """Production records as they stood at ``as_of``, rebuilt from the change log."""
    prepare(spark, data_dir)
    return history.production_as_of(read_table(spark, data_dir, "production_changes"), as_of)


def production_preview_as_of(spark: SparkSession, data_dir: str, now: datetime | str = datetime(2025, 1, 1),
                             n: int = 100) -> DataFrame:
    """Any ``n`` production records as they stood two hours before ``now``."""
    prepare(spark, data_dir)
    return history.production_preview_as_of(read_table(spark, data_dir, "production_changes"), now, n)


def apply_production_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the change log into the curated production reports by record id.

    The whole log is applied to the reports as they are now, so that later reports appear too.

    The merged table is written to a new folder and the ``production_merged``
    table switched to it, so a failed run leaves the previous table readable
    and a rerun with the same log yields the same rows.
    """
    prepare(spark, data_dir)
    base = job_dir(spark, "production_merge", root=output_dir)
    merged = history.apply_production_changes(curated_production(spark, data_dir), read_table(spark, data_dir, "production_changes"))
    return publish_table(spark, merged, "production_merged", base)
