"""Trend and statistical process control over daily defect series.

Windows are partitioned by factory or line and ordered by day, so one window
partition holds one series: its size is bounded by the number of calendar
days, not by the number of defect rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The grouped pandas function below travels to the Python workers by value,
# so executors need only pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def key_date(date_key: str | Column) -> Column:
    """The date of a yyyymmdd key. Built from its parts, as the text of an early year has too few digits to parse."""
    c = (F.col(date_key) if isinstance(date_key, str) else date_key).cast("int")
    return F.make_date((c / 10000).cast("int"), (c / 100).cast("int") % 100, c % 100)


def day_number(date_key_col: str | Column) -> Column:
    """Days since 1970-01-01 of a yyyymmdd key, so ranges cross month and year ends."""
    c = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    return F.datediff(key_date(c), F.lit("1970-01-01").cast("date"))


def factory_moving_average(factory_daily: DataFrame, rows: int = 7, factory: str = "factory_id") -> DataFrame:
    """Mean of this row and up to ``rows - 1`` earlier rows of the same factory.

    The frame counts rows, not days: days without defects are skipped.
    """
    w = Window.partitionBy(factory).orderBy("date_key").rowsBetween(-(rows - 1), 0)
    return factory_daily.select("date_key", factory, "total_defects",
                                F.avg("total_defects").over(w).alias("ma_7d_defects"))


def calendar_moving_average(factory_daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the factory's daily totals within the ``days`` calendar days ending on each row."""
    w = Window.partitionBy("factory_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (
        factory_daily.withColumn("_day", day_number("date_key"))
        .select("date_key", "factory_id", "total_defects",
                F.avg("total_defects").over(w).alias("ma_7d_calendar"))
    )


def defect_spike_days(line_quality: DataFrame, baseline_days: int = 28, sigmas: int = 3) -> DataFrame:
    """Days on which a line's defects exceed its trailing baseline by more than ``sigmas`` deviations.

    The baseline covers the ``baseline_days`` days before each day, with days
    without a row counted as 0; mean and population deviation come from
    window sums over a day-number range. The spike test is evaluated on exact
    integers: t > m + k*s  <=>  N*t - S > k*sqrt(N*Q - S^2), with S and Q the
    baseline sum and sum of squares.
    """
    n = baseline_days
    lines = line_quality.where(F.col("factory_id").isNotNull()).select(
        "date_key", "factory_id", "line_id", F.col("total_defects").cast("bigint").alias("t"),
        day_number("date_key").alias("_day"))
    by_line = Window.partitionBy("factory_id", "line_id")
    w = by_line.orderBy("_day").rangeBetween(-n, -1)
    stats = lines.select(
        "*",
        F.coalesce(F.sum("t").over(w), F.lit(0)).cast("bigint").alias("s"),
        F.coalesce(F.sum(F.col("t") * F.col("t")).over(w), F.lit(0)).cast("bigint").alias("q"),
        F.min("_day").over(by_line).alias("_first"),
    ).where(F.col("_day") - F.col("_first") >= n)
    lhs = F.lit(n) * F.col("t") - F.col("s")
    var_n2 = F.lit(n) * F.col("q") - F.col("s") * F.col("s")
    spike = (lhs > 0) & (lhs.cast("decimal(38,0)") * lhs.cast("decimal(38,0)")
                         > F.lit(sigmas * sigmas) * var_n2.cast("decimal(38,0)"))
    return stats.where(spike).select(
        "date_key", "factory_id", "line_id", F.col("t").alias("total_defects"),
        (F.col("s") / F.lit(float(n))).alias("baseline_mean"),
        (F.sqrt(F.greatest(var_n2.cast("double"), F.lit(0.0))) / F.lit(float(n))).alias("baseline_std"),
    )


P_CHART_SCHEMA = (
    "factory_id string, line_id string, center_line double, days_total bigint, days_excluded bigint, passes int"
)


def _revise_limits(days: pd.DataFrame) -> pd.DataFrame:
    """Iteratively drop out-of-control days of one line and return its final centre line."""
    defects = days["defect_count"].to_numpy(dtype="float64")
    units = days["units_produced"].to_numpy(dtype="float64")
    keep = [True] * len(days)
    passes = 0
    pbar = None
    while True:
        passes += 1
        idx = [i for i, k in enumerate(keep) if k]
        if not idx:
            pbar = None
            break
        pbar = float(defects[idx].sum() / units[idx].sum())
        removed = 0
        if 0.0 < pbar < 1.0:
            for i in idx:
                p = defects[i] / units[i]
                sigma = math.sqrt(pbar * (1.0 - pbar) / units[i])
                if p > pbar + 3.0 * sigma or p < pbar - 3.0 * sigma:
                    keep[i] = False
                    removed += 1
        if removed == 0:
            break
    total = len(days)
    return pd.DataFrame({
        "factory_id": [days["factory_id"].iloc[0]], "line_id": [days["line_id"].iloc[0]],
        "center_line": [pbar], "days_total": [total], "days_excluded": [total - sum(keep)],
        "passes": [passes],
    })


def p_chart_revised_limits(kpis: DataFrame) -> DataFrame:
    """Revised p-chart centre line per line after removing out-of-control days until stable.

    The removal loop is inherently iterative per line, so it runs as a grouped
    pandas function. Each group is one line's daily rows, bounded by the
    number of days, and lines spread across tasks.
    """
    days = kpis.where(F.col("units_produced") > 0).select("factory_id", "line_id", "defect_count", "units_produced")
    return days.groupBy("factory_id", "line_id").applyInPandas(_revise_limits, P_CHART_SCHEMA)
