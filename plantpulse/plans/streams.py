"""Stream results over the stored inspection feed.

These jobs give the state the inspection stream jobs reach once the whole
feed has been consumed, computed as an exact batch replay in arrival order
(see :mod:`plantpulse.streaming.replay`). Use them for backfills and for
checking live runs; the live jobs are in :mod:`plantpulse.streaming.inspections`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import faults
from plantpulse.session import prepare
from plantpulse.sources.tables import read_table
from plantpulse.streaming import replay


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark, data_dir)
    return read_table(spark, data_dir, "inspection_feed")


def stream_defect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-minute windows per factory, line and defect type, late rows ignored."""
    return replay.defect_windows(_feed(spark, data_dir))


def batch_defect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5-minute window of the whole feed read as a table."""
    return replay.backfill_windows(_feed(spark, data_dir))


def stream_late_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the stream ignores as late, with the watermark they missed."""
    return replay.late_rows(_feed(spark, data_dir))


def stream_dedup_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct counted event with its first arrival."""
    return replay.dedup_events(_feed(spark, data_dir))


def stream_spike_alerts(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Closed windows in which a line's defects reach the threshold."""
    return replay.spike_alerts(_feed(spark, data_dir), threshold)


def stream_daily_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily defect totals per line after the whole feed."""
    return replay.daily_line_totals(_feed(spark, data_dir))


def machine_fault_episodes(spark: SparkSession, data_dir: str, gap: str = "5 minutes", threshold: int = 20) -> DataFrame:
    """Bursts of defects on one machine, each as one incident."""
    return faults.fault_episodes(_feed(spark, data_dir), gap, threshold)
