"""Line-days whose figures changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.ratios import dpmo
from plantpulse.operators.curation import curate_defects, curate_production
from plantpulse.operators.kpis import LINE_DAY
from plantpulse.operators.trends import key_date


def _first_and_final(raw: DataFrame, record: str, curate, measure: str, name: str, delay_days: int) -> DataFrame:
    """Sums per line-day as first reported and as known now.

    A version of a record counts from its arrival until the next one's. Versions
    are ranked before cleaning, so that an unusable correction still replaces
    what it corrects.
    """
    versions = Window.partitionBy(record).orderBy("ingested_at")
    rows = raw.dropDuplicates([record, "ingested_at"]).withColumn("_replaced_at", F.lead("ingested_at").over(versions))
    reported = F.date_add(key_date("date_key"), delay_days).cast("timestamp")
    at_first = (F.col("ingested_at") < reported) & (F.col("_replaced_at").isNull() | (F.col("_replaced_at") >= reported))
    return curate(rows).where(F.col("factory_id").isNotNull()).groupBy(*LINE_DAY).agg(
        F.sum(F.when(at_first, F.col(measure)).otherwise(0)).alias(f"first_{name}"),
        F.sum(F.when(F.col("_replaced_at").isNull(), F.col(measure)).otherwise(0)).alias(f"final_{name}"))


def kpi_restatements(defect_log: DataFrame, production_log: DataFrame, delay_days: int = 2) -> DataFrame:
    """Line-days whose units or defects differ between the first report and now.

    A date is first reported at 00:00 UTC, ``delay_days`` after it.
    """
    units = _first_and_final(production_log, "record_id", curate_production, "units_produced", "units", delay_days)
    defects = _first_and_final(defect_log, "defect_event_id", curate_defects, "defect_count", "defects", delay_days)
    both = units.join(defects, LINE_DAY, "full").na.fill(0, ["first_units", "final_units", "first_defects", "final_defects"])
    return both.where("first_units <> final_units or first_defects <> final_defects").select(
        *LINE_DAY, "first_units", "final_units", "first_defects", "final_defects",
        dpmo("first_defects", "first_units").alias("first_dpmo"), dpmo("final_defects", "final_units").alias("final_dpmo"))
