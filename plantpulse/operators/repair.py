"""Repair statistics per machine over unplanned downtime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNPLANNED = "UNPLANNED"


def unplanned(downtime_log: DataFrame) -> DataFrame:
    """Stops whose type is exactly UNPLANNED; other spellings are not unplanned."""
    return downtime_log.where(F.col("downtime_type") == F.lit(UNPLANNED))


def machine_mttr(downtime_log: DataFrame, machine: str = "machine_id") -> DataFrame:
    """Incidents, mean and exact 90th percentile (linear interpolation) of repair minutes.

    ``percentile`` keeps a value-to-count map per machine and merges partial
    maps, so its memory grows with distinct minute values, not with incidents.
    """
    return unplanned(downtime_log).groupBy(machine).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.avg("downtime_minutes").alias("avg_repair_minutes"),
        F.percentile(F.col("downtime_minutes").cast("double"), F.lit(0.9)).alias("p90_repair_minutes"),
    )


def machine_repair_p90_approx(downtime_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`machine_mttr` with a bounded-memory approximate 90th percentile.

    ``percentile_approx`` keeps a fixed-size quantile summary per machine; with
    ``accuracy`` 10,000 its rank error is at most n / 10,000, well inside 1%.
    """
    return unplanned(downtime_log).groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.avg("downtime_minutes").alias("avg_repair_minutes"),
        F.percentile_approx("downtime_minutes", 0.9, accuracy).cast("double").alias("p90_repair_minutes_approx"),
    )
