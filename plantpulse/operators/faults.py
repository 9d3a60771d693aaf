"""Machine faults: bursts of defects on one machine, found in the inspection feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_FIELDS = ["event_ts", "factory_id", "line_id", "machine_id", "defect_type", "defect_count"]


def fault_episodes(feed: DataFrame, gap: str = "5 minutes", threshold: int = 20) -> DataFrame:
    """``machine_id, fault_start, fault_end, events, defect_count`` of every fault.

    A machine's events form an episode while each comes at most ``gap`` after the one
    before. Episodes with at least ``threshold`` defects are faults. Events delivered
    again, equal in all fields, count once; rows without time or machine are left out.

    Events of one machine and instant are summed first. The episodes are session
    windows, which Spark merges on both sides of the shuffle, so a machine with many
    events sends few rows.
    """
    events = feed.where(F.col("event_ts").isNotNull() & F.col("machine_id").isNotNull()).select(*EVENT_FIELDS).distinct()
    instants = events.groupBy("machine_id", "event_ts").agg(F.count("*").alias("events"), F.sum("defect_count").alias("defect_count"))
    episodes = instants.groupBy("machine_id", F.session_window("event_ts", gap)).agg(
        F.min("event_ts").alias("fault_start"), F.max("event_ts").alias("fault_end"), F.sum("events").alias("events"), F.sum("defect_count").alias("defect_count"))
    return episodes.where(F.col("defect_count") >= threshold).select("machine_id", "fault_start", "fault_end", "events", "defect_count")
