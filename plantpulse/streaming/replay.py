"""Batch replay of the inspection stream: what the stream jobs hold once the feed has been consumed.

The feed table records each row's delivery (``arrived_at``). Replaying it in
arrival order gives every row the watermark it met on arrival: the greatest
event time of all earlier deliveries minus the delay. That needs only a
running maximum over one summary row per delivery, so the replay is exact
whatever batches a live run would have formed, and it scales with the feed:
rows are aggregated or joined by key, and only the per-delivery summary
(never the rows) is ordered in a single window.

Use it to backfill the stream sinks, or to check a live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.parsing import date_key

EVENT_FIELDS = ["event_ts", "factory_id", "line_id", "machine_id", "defect_type", "defect_count"]


def with_watermark(feed: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Each feed row with the watermark in force when its delivery arrived (null before any data)."""
    deliveries = feed.groupBy("arrived_at").agg(F.max("event_ts").alias("_delivery_max"))
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = deliveries.select(
        "arrived_at",
        (F.max("_delivery_max").over(earlier) - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("watermark"))
    return feed.join(marks, "arrived_at")


def _window_closed(feed: DataFrame, delay_minutes: int, size: str) -> DataFrame:
    """Feed rows with a time, and whether their window had closed when they arrived (``_closed``)."""
    marked = with_watermark(feed, delay_minutes).where(F.col("event_ts").isNotNull())
    return marked.withColumn("_closed", F.coalesce(F.window("event_ts", size)["end"] <= F.col("watermark"), F.lit(False)))


def late_rows(feed: DataFrame, delay_minutes: int = 10, size: str = "5 minutes") -> DataFrame:
    """Rows the window stream ignores as their window had closed, with the watermark they missed."""
    return _window_closed(feed, delay_minutes, size).where("_closed").select("source_file", "arrived_at", *EVENT_FIELDS, "watermark")


def counted_rows(feed: DataFrame, delay_minutes: int = 10, size: str = "5 minutes") -> DataFrame:
    """Rows the window stream counts: those that arrived while their window was open, even behind the watermark."""
    return _window_closed(feed, delay_minutes, size).where("not _closed")


def timely_rows(feed: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Rows with a time that was not behind the watermark on arrival."""
    return with_watermark(feed, delay_minutes).where(
        F.col("event_ts").isNotNull() & (F.col("watermark").isNull() | (F.col("event_ts") >= F.col("watermark"))))


def _windows(rows: DataFrame, groups: list[str], size: str) -> DataFrame:
    return rows.groupBy(F.window("event_ts", size), *groups).agg(
        F.sum("defect_count").alias("defect_events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *groups,
        "defect_events")


def _closed(windows: DataFrame, feed: DataFrame, delay_minutes: int) -> DataFrame:
    """Windows whose end is at or before the final watermark (latest event time minus the delay)."""
    final = feed.agg((F.max("event_ts") - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("_final"))
    return windows.crossJoin(final).where(F.col("window_end") <= F.col("_final")).drop("_final")


def defect_windows(feed: DataFrame, size: str = "5 minutes", delay_minutes: int = 10,
                   groups: tuple[str, ...] = ("factory_id", "line_id", "defect_type")) -> DataFrame:
    """Closed windows the stream appends: counted rows only, windows ending by the final watermark."""
    return _closed(_windows(counted_rows(feed, delay_minutes, size), list(groups), size), feed, delay_minutes)


def backfill_windows(feed: DataFrame, size: str = "5 minutes",
                     groups: tuple[str, ...] = ("factory_id", "line_id", "defect_type")) -> DataFrame:
    """Every window of the whole feed read as a table: nothing is late, open windows included."""
    return _windows(feed.where(F.col("event_ts").isNotNull()), list(groups), size)


def spike_alerts(feed: DataFrame, threshold: int = 20, size: str = "5 minutes", delay_minutes: int = 10) -> DataFrame:
    """Closed windows in which a line's counted defects reach ``threshold``."""
    per_line = defect_windows(feed, size, delay_minutes, ("factory_id", "line_id"))
    return per_line.where(F.col("defect_events") >= F.lit(threshold))


def dedup_events(feed: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """One row per distinct event (nulls equal) that was not behind the watermark, with the arrival of its first copy."""
    return timely_rows(feed, delay_minutes).groupBy(*EVENT_FIELDS).agg(F.min("arrived_at").alias("arrived_at"))


def daily_line_totals(feed: DataFrame) -> DataFrame:
    """Running totals per UTC day and line after the whole feed; nothing is late here."""
    return feed.where(F.col("event_ts").isNotNull()).groupBy(
        date_key("event_ts").alias("date_key"), "factory_id", "line_id").agg(
        F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"))
