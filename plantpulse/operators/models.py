"""Learned models: unplanned-stop risk per machine and day, and defect spike scores per line and day.

Features are rolling sums over daily aggregates, built with window frames
partitioned by machine or line and ordered by day number; a window partition
therefore holds one calendar series, never raw rows, even for the machine
that carries a tenth of all defects. Models are Spark ML estimators, trained
across the cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.repair import unplanned
from plantpulse.operators.sensors import READING_PATHS, reading
from plantpulse.operators.trends import day_number, key_date

EPOCH = date(1970, 1, 1)


def _day(ts_col: str):
    return F.datediff(F.to_date(F.col(ts_col)), F.lit(EPOCH))


def _rolling(df: DataFrame, key: str, column: str, lo: int, hi: int, name: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("day").rangeBetween(lo, hi)
    return df.withColumn(name, F.coalesce(F.sum(column).over(w), F.lit(0)).cast("double"))


MAINTENANCE_FEATURES = [
    "defects_7d", "defects_28d", "defect_rows_7d", "stops_7d", "stops_28d", "stops_90d", "stop_minutes_28d",
    "temp_sum_7d", "temp_n_7d", "tier_a", "tier_b", "stops_all", "stop_rate", "log_stops_all", "age_years",
    "age_known",
]


def machine_day_features(curated_defects: DataFrame, downtime_log: DataFrame, machine_master: DataFrame,
                         first_day: date, last_day: date) -> DataFrame:
    """One row per machine and day with trailing defect, sensor and stop history and the 7-day label.

    History for day d uses events up to the end of d. Stops from before the
    days laid out here count in the totals, however long ago. The label is 1 when an
    unplanned stop of the machine falls on days d+1 to d+7.
    """
    defects = curated_defects.where(F.col("machine_id").isNotNull()).select(
        F.col("machine_id").alias("machine"), _day("event_ts").alias("day"), "defect_count",
        reading("sensor_payload", READING_PATHS["temperature"]).alias("temperature"))
    d_daily = defects.groupBy("machine", "day").agg(
        F.sum("defect_count").alias("d_count"), F.count(F.lit(1)).alias("d_rows"),
        F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"))
    stops = unplanned(downtime_log).where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        F.col("machine_id").alias("machine"), _day("event_ts").alias("day"), "downtime_minutes")
    s_daily = stops.groupBy("machine", "day").agg(
        F.count(F.lit(1)).alias("s_count"), F.sum("downtime_minutes").alias("s_minutes"))
    lo = (first_day - date(1970, 1, 1)).days
    hi = (last_day - date(1970, 1, 1)).days
    grid = machine_master.select(
        F.col("machine_code").alias("machine"),
        (F.col("criticality_tier") == "A").cast("double").alias("tier_a"),
        (F.col("criticality_tier") == "B").cast("double").alias("tier_b"),
        F.col("install_date"),
        F.explode(F.sequence(F.lit(lo - 90), F.lit(hi + 7))).alias("day"))
    earlier = s_daily.where(F.col("day") < lo - 90).groupBy("machine").agg(
        F.sum("s_count").alias("stops_before"), F.min("day").alias("first_stop_day"))
    grid = grid.join(earlier, "machine", "left").join(d_daily, ["machine", "day"], "left").join(s_daily, ["machine", "day"], "left")
    grid = grid.na.fill(0, ["d_count", "d_rows", "t_sum", "t_n", "s_count", "s_minutes"]).na.fill(
        0.0, ["tier_a", "tier_b"])
    for column, window_lo, name in [
        ("d_count", -6, "defects_7d"), ("d_count", -27, "defects_28d"), ("d_rows", -6, "defect_rows_7d"),
        ("s_count", -6, "stops_7d"), ("s_count", -27, "stops_28d"), ("s_count", -89, "stops_90d"),
        ("s_minutes", -27, "stop_minutes_28d"), ("t_sum", -6, "temp_sum_7d"), ("t_n", -6, "temp_n_7d"),
    ]:
        grid = _rolling(grid, "machine", column, window_lo, 0, name)
    history = Window.partitionBy("machine").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    seen = F.col("day") - F.least(F.lit(lo - 90), "first_stop_day") + 1
    grid = grid.withColumns({
        "stops_all": (F.coalesce(F.sum("s_count").over(history), F.lit(0)) + F.coalesce("stops_before", F.lit(0))).cast("double"),
        "age_years": F.coalesce(F.datediff(F.date_add(F.lit(EPOCH), F.col("day").cast("int")), F.col("install_date"))
                                / F.lit(365.25), F.lit(0.0)),
        "age_known": F.col("install_date").isNotNull().cast("double"),
    }).withColumns({
        "stop_rate": F.col("stops_all") / seen.cast("double"),
        "log_stops_all": F.log1p(F.col("stops_all")),
    })
    grid = _rolling(grid, "machine", "s_count", 1, 7, "_future_stops")
    return grid.where(F.col("day").between(lo, hi)).select(
        F.col("machine").alias("machine_id"), F.date_add(F.lit(EPOCH), F.col("day").cast("int")).alias("score_date"),
        *MAINTENANCE_FEATURES, (F.col("_future_stops") > 0).cast("double").alias("label"))


def predictive_maintenance(curated_defects: DataFrame, downtime_log: DataFrame, machine_master: DataFrame,
                           train_until: date = date(2024, 12, 1), score_from: date = date(2024, 12, 1),
                           score_to: date = date(2024, 12, 24), train_from: date = date(2024, 1, 1)) -> DataFrame:
    """Probability of an unplanned stop within seven days, per machine and scoring date.

    A logistic regression is fitted on machine-days whose label ends before ``train_until``
    and applied to every machine for each date from ``score_from`` to
    ``score_to``.
    """
    feats = machine_day_features(curated_defects, downtime_log, machine_master, train_from, score_to)
    train = feats.where(F.col("score_date") < F.date_sub(F.lit(train_until), 7))
    score = feats.where(F.col("score_date").between(F.lit(score_from), F.lit(score_to)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MAINTENANCE_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("machine_id", "score_date",
                         vector_to_array("probability")[1].alias("p_unplanned_7d"))


SPIKE_FEATURES = ["mean_7d", "mean_28d", "log_units", "weekend"]


def defect_spike_scores(line_quality: DataFrame, kpis: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Learned spike scores per line and day.

    A Poisson regression learns each line-day's expected defects from the
    line's trailing 7- and 28-day means, its units produced and the weekday.
    The score is the Pearson residual (actual - expected) / sqrt(expected);
    days scoring above ``threshold`` are flagged as alerts.
    """
    lines = line_quality.where(F.col("factory_id").isNotNull()).select(
        "date_key", "factory_id", "line_id", F.col("total_defects").cast("double").alias("actual"))
    units = kpis.select("date_key", "factory_id", "line_id", "units_produced")
    df = lines.join(units, ["date_key", "factory_id", "line_id"], "left").withColumn("day", day_number("date_key"))
    by_line = Window.partitionBy("factory_id", "line_id").orderBy("day")
    df = df.withColumns({
        "mean_7d": F.coalesce(F.avg("actual").over(by_line.rangeBetween(-7, -1)), F.lit(0.0)),
        "mean_28d": F.coalesce(F.avg("actual").over(by_line.rangeBetween(-28, -1)), F.lit(0.0)),
        "log_units": F.log1p(F.coalesce(F.col("units_produced"), F.lit(0)).cast("double")),
        "weekend": F.dayofweek(key_date("date_key")).isin(1, 7).cast("double"),
    })
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SPIKE_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features", labelCol="actual",
                                    predictionCol="expected", maxIter=25, regParam=0.01),
    ]).fit(df)
    scored = model.transform(df)
    score = (F.col("actual") - F.col("expected")) / F.sqrt(F.greatest(F.col("expected"), F.lit(1e-9)))
    return scored.select(
        "date_key", "factory_id", "line_id", F.col("actual").cast("bigint").alias("total_defects"),
        "expected", score.alias("spike_score"), (score > F.lit(threshold)).alias("is_alert"))
