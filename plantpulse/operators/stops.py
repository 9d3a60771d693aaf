"""Machine stops as spans of time: true downtime per day, and defects before and after repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.repair import unplanned

DAY = 86_400_000_000
MINUTE = 60_000_000


def _day(instant: str | Column) -> Column:
    """Day number of a time in microseconds."""
    return F.floor((F.col(instant) if isinstance(instant, str) else instant) / DAY)


def machine_daily_downtime(downtime_log: DataFrame) -> DataFrame:
    """Minutes per machine and UTC date that at least one stop covers, and the stops that cover some.

    Stops are cut at midnight first, so that overlaps are merged within one
    machine's day. Stops without time, machine or positive minutes are left out.
    """
    stops = downtime_log.where(F.col("event_ts").isNotNull() & F.col("machine_id").isNotNull() & (F.col("downtime_minutes") > 0)).select(
        "machine_id", F.unix_micros("event_ts").alias("start"), (F.unix_micros("event_ts") + F.col("downtime_minutes") * MINUTE).alias("end"))
    parts = stops.withColumn("day", F.explode(F.sequence(_day("start"), _day(F.col("end") - 1)))).select(
        "machine_id", "day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end"))
    earlier = Window.partitionBy("machine_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), "start")))
    return parts.withColumn("fresh", fresh).groupBy("machine_id", "day").agg(
        F.sum("fresh").alias("down"), F.count(F.lit(1)).alias("stops")).select(
        "machine_id", F.date_from_unix_date(F.col("day").cast("int")).alias("stop_date"), (F.col("down") / MINUTE).alias("down_minutes"),
        "stops", (1 - F.col("down") / DAY).alias("availability"))


def defects_around_stops(defects: DataFrame, downtime_log: DataFrame) -> DataFrame:
    """Defects on a machine in the day before each unplanned stop and the day after it, summed per reason code.

    Every stop asks for its machine's running defect total at four instants, and
    the differences are its sums. So no stop is paired with single defects, and
    the totals build up per machine and day first, however many rows a machine has.
    """
    minutes = F.col("downtime_minutes")
    stops = unplanned(downtime_log).where(F.col("event_ts").isNotNull() & F.col("machine_id").isNotNull() & (minutes >= 0)).select(
        "downtime_id", "machine_id", "reason_code", F.unix_micros("event_ts").alias("start"), (F.unix_micros("event_ts") + minutes * MINUTE).alias("end"))
    # A defect exactly at an instant comes after it: each period includes its start and not its end.
    instants = F.array(*[F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after")) for at, before, after in [
        (F.col("start") - DAY, -1, 0), (F.col("start"), 1, 0), (F.col("end"), 0, -1), (F.col("end") + DAY, 0, 1)]])
    asked = stops.select("downtime_id", "machine_id", "reason_code", F.explode(instants).alias("i")).select(
        "downtime_id", "machine_id", "reason_code", "i.*", F.lit(0).alias("is_defect"), F.lit(0).cast("bigint").alias("defect_count"))
    made = defects.where(F.col("machine_id").isNotNull()).groupBy("machine_id", F.unix_micros("event_ts").alias("at")).agg(
        F.sum("defect_count").alias("defect_count")).withColumn("is_defect", F.lit(1))
    line = asked.unionByName(made, allowMissingColumns=True).withColumn("day", _day("at"))
    days = line.groupBy("machine_id", "day").agg(F.sum("defect_count").alias("of_day"))
    days = days.select("machine_id", "day", (F.sum("of_day").over(Window.partitionBy("machine_id").orderBy("day")) - F.col("of_day")).alias("until_day"))
    within = Window.partitionBy("machine_id", "day").orderBy("at", "is_defect").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("until_day") + F.col("in_day")
    sums = line.withColumn("in_day", F.sum("defect_count").over(within)).where("is_defect = 0").join(days, ["machine_id", "day"]).groupBy(
        "downtime_id", "reason_code").agg(F.sum(total * F.col("before")).alias("before"), F.sum(total * F.col("after")).alias("after"))
    return sums.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("before").alias("defects_before"), F.sum("after").alias("defects_after"),
        F.count_if(F.col("after") < F.col("before")).alias("improved_stops"))
