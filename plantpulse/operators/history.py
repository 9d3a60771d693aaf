"""Record history from a change log: as-of reads and upserts.

The latest change per record is found with ``max_by`` over a struct of
(changed_at, change_seq), a plain aggregation that Spark combines map-side,
rather than a sort of every change of a record.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.parsing import date_key, instant_literal

CHANGE_VALUES = ["op", "event_date", "factory_id", "line_id", "units_produced", "changed_at", "change_seq"]
STATE_COLUMNS = ["production_id", "event_date", "factory_id", "line_id", "units_produced", "changed_at", "change_seq"]


def latest_changes(changes: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per production_id, the change with the greatest (changed_at, change_seq), optionally up to ``as_of``."""
    log = changes if as_of is None else changes.where(F.col("changed_at") <= instant_literal(as_of))
    order = F.struct("changed_at", "change_seq")
    latest = log.groupBy("production_id").agg(F.max_by(F.struct(*CHANGE_VALUES), order).alias("c"))
    return latest.select("production_id", "c.*")


def production_as_of(changes: DataFrame, as_of: datetime | str = datetime(2024, 7, 1)) -> DataFrame:
    """Each record as it stood at ``as_of``: its latest change then, unless that change is a delete."""
    return latest_changes(changes, as_of).where(F.col("op") != F.lit("delete")).select(*STATE_COLUMNS)


def production_preview_as_of(changes: DataFrame, now: datetime | str = datetime(2025, 1, 1), n: int = 100,
                             hours_back: int = 2) -> DataFrame:
    """Any ``n`` records as they stood ``hours_back`` hours before ``now``."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    return production_as_of(changes, now - timedelta(hours=hours_back)).limit(n)


TARGET_COLUMNS = ["record_id", "event_date", "factory_id", "line_id", "shift_code", "sku", "operator_id",
                  "units_produced", "run_time_minutes", "planned_downtime_m", "unplanned_downtime_m", "ingested_at",
                  "date_key"]


def apply_production_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change log into curated production rows by record id.

    The latest change of an id decides: a delete removes the id's rows, any
    other op replaces them with one row carrying the change's values and the
    target's other columns. Ids absent from the log keep their rows as they
    are. Applying the same log again gives the same rows.
    """
    latest = latest_changes(changes).withColumnRenamed("production_id", "record_id")
    untouched = target.join(latest.select("record_id"), "record_id", "left_anti")
    carried = target.select("record_id", "shift_code", "sku", "operator_id", "run_time_minutes",
                            "planned_downtime_m", "unplanned_downtime_m", "ingested_at").dropDuplicates(["record_id"])
    upserts = latest.where(F.col("op") != F.lit("delete")).select(
        "record_id", "event_date", "factory_id", "line_id", "units_produced").join(carried, "record_id", "left")
    upserts = upserts.withColumn("date_key", date_key("event_date"))
    return untouched.select(*TARGET_COLUMNS).unionByName(upserts.select(*TARGET_COLUMNS))
