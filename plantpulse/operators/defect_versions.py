"""Defect facts that take later deliveries: which version of an event counts, and under which line version.

Beside the facts, the stored rows keep each event's codes and time of delivery, and
one short row for every event whose latest version failed cleaning. So a later
delivery is merged without reading earlier ones again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.curation import curate_defects, latest_defect_versions, quarantine_defects
from plantpulse.operators.lookups import attach_valid_version
from plantpulse.operators.warehouse import FACT_DEFECT_COLUMNS, keyed_defects

VERSION_COLUMNS = [*FACT_DEFECT_COLUMNS, "load_no", "line_valid_from", "factory_id", "line_id", "ingested_at", "is_fact"]


def delivered_versions(raw: DataFrame, dims: dict[str, DataFrame], now: datetime | str, load_no: int) -> DataFrame:
    """The latest version of each event in one delivery; those that fail cleaning have ``is_fact`` false and no measures."""
    latest = latest_defect_versions(raw)
    facts = keyed_defects(curate_defects(latest), dims, now).select(*FACT_DEFECT_COLUMNS, "factory_id", "line_id", "ingested_at")
    failed = quarantine_defects(latest).select("defect_event_id", "ingested_at")
    rows = facts.withColumn("is_fact", F.lit(True)).unionByName(failed.withColumn("is_fact", F.lit(False)), allowMissingColumns=True)
    return by_line_version(rows.withColumn("load_no", F.lit(load_no)), dims["dim_line"])


def by_line_version(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows with the key and start of the line version valid at event time, as ``lines`` has it."""
    take = {"line_key": "line_key", "effective_from": "line_valid_from"}
    bare = rows.drop(*take.values())
    return attach_valid_version(bare, lines, ["factory_id", "line_id"], ["factory_code", "line_code"], "event_ts", take).select(*VERSION_COLUMNS)


def merged_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per event: the version delivered last; on a tie, that of the later load.

    Only ids and times of the stored rows are compared. A delivery that was merged before changes nothing.
    """
    held = stored.select("defect_event_id", F.col("ingested_at").alias("_held_at"), F.col("load_no").alias("_held_load"))
    newer = (F.col("ingested_at") > F.col("_held_at")) | (
        (F.col("ingested_at") == F.col("_held_at")) & (F.col("load_no") > F.col("_held_load")))
    fresh = delivered.join(held, "defect_event_id", "left").where(F.col("_held_at").isNull() | newer).select(*VERSION_COLUMNS)
    return stored.join(fresh.select("defect_event_id"), "defect_event_id", "left_anti").select(*VERSION_COLUMNS).unionByName(fresh)
