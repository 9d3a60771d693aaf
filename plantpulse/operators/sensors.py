"""Sensor payloads: numeric readings and per-machine outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON number, or a string holding a decimal number.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Payload paths of the three readings (case-sensitive).
READING_PATHS = {"temperature": "$.temperature", "vibration": "$.vibration", "ai_confidence": "$.camera.confidence"}

END_MARK = "end of payload"


def reading(payload: str | Column, path: str) -> Column:
    """The value at ``path`` as a double: numbers and numeric strings; anything else, and text that is not JSON, null.

    The parser stops at the end of the first value and would not see text after it.
    So the payload is parsed in a list with an end mark, which must come second.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.try_parse_json(F.concat(F.lit("["), p, F.lit(f', "{END_MARK}"]')))
    raw = F.try_variant_get(parsed, path.replace("$", "$[0]", 1), "string")
    whole = F.try_variant_get(parsed, "$[1]", "string") == END_MARK
    return F.when(whole & raw.rlike(NUMBER_TEXT), raw.try_cast("double"))


def sensor_readings(defect_log: DataFrame) -> DataFrame:
    """One row per defect row with a payload: temperature, vibration and camera confidence."""
    return defect_log.where(F.col("sensor_payload").isNotNull()).select(
        "defect_event_id", *[reading("sensor_payload", path).alias(name) for name, path in READING_PATHS.items()])


def sensor_anomalies(defect_log: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings whose temperature is more than ``sigmas`` population deviations from the machine mean.

    Machine statistics come from one partial aggregation; they have one row
    per machine and are joined back to the readings.
    """
    temps = defect_log.where(F.col("sensor_payload").isNotNull() & F.col("machine_id").isNotNull()).select(
        "defect_event_id", "machine_id", reading("sensor_payload", READING_PATHS["temperature"]).alias("temperature"),
    ).where(F.col("temperature").isNotNull())
    stats = temps.groupBy("machine_id").agg(
        F.avg("temperature").alias("machine_mean"), F.stddev_pop("temperature").alias("machine_std"))
    joined = temps.join(stats, "machine_id")
    return joined.where(
        (F.col("machine_std") > 0)
        & (F.abs(F.col("temperature") - F.col("machine_mean")) > F.lit(sigmas) * F.col("machine_std"))
    ).select(
        "defect_event_id", "machine_id", "temperature", "machine_mean", "machine_std",
        ((F.col("temperature") - F.col("machine_mean")) / F.col("machine_std")).alias("z_score"),
    )
