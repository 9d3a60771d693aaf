"""Values that are easy to get slightly wrong: early dates, code text in CSV, half-way percentages, broken JSON; and what reloads keep."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from plantpulse.functions.ratios import format_percent
from plantpulse.operators import layout, models, trends, warehouse
from plantpulse.operators.sensors import reading
from plantpulse.sinks.storage import point_table
from plantpulse.sinks.writers import EXACT_TEXT, write_single_csv


def test_day_numbers_of_early_years(spark):
    keys = [240105, 20240301, 19691231]
    rows = spark.createDataFrame([(k,) for k in keys], "k int").select(trends.day_number("k").alias("d")).collect()
    assert [r["d"] for r in rows] == [(date(k // 10000, k // 100 % 100, k % 100) - date(1970, 1, 1)).days for k in keys]


def test_percentages_round_the_exact_double(spark):
    rates = [107 / 4000, 0.125 / 100, 0.5, 1 / 3, 0.0, 12.345678] + [n / 8000 for n in range(0, 8000, 37)]
    rows = spark.createDataFrame([(r,) for r in rates], "r double").select("r", format_percent("r").alias("t")).collect()
    assert all(r["t"] == f"{r['r'] * 100:.2f}%" for r in rows)


def test_csv_report_keeps_codes(spark, tmp_path):
    rows = [("F001 ", 1), ("F001", 2), ("", 3), (None, 4), (" a,b", 5)]
    write_single_csv(spark.createDataFrame(rows, "code string, n int"), f"{tmp_path}/report")
    read = spark.read.schema("code string, n int").options(header=True, **EXACT_TEXT).csv(f"{tmp_path}/report")
    assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == rows


def test_broken_payloads_have_no_reading(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = {'{"temperature": 71.2}': 71.2, '{"temperature": "7e1"}': 70.0, '{"temperature": 71.2} x': None, "{'temperature': 71.2}": None,
                '{"temperature": 71.2}, {}': None, '{"temperature": 71.2': None, "": None, "null": None, '{"temperature": "hot"}': None}
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select("p", reading("p", "$.temperature").alias("t")).collect()
    assert {r["p"]: r["t"] for r in rows} == payloads


def test_clustered_files_are_sorted(spark, tmp_path):
    rows = spark.range(5000).select(
        (F.lit(20240100) + F.floor(F.rand(3) * 3) * 100 + 1 + F.floor(F.rand(1) * 28)).cast("int").alias("date_key"),
        F.concat(F.lit("F"), F.floor(F.rand(2) * 9).cast("string")).alias("factory_id"), F.lit("L1").alias("line_id"))
    layout.clustered_write(rows, f"{tmp_path}/t", files=4)
    files = spark.read.parquet(f"{tmp_path}/t").select("_metadata.file_path", "date_key", "factory_id").collect()
    last: dict[str, tuple] = {}
    for r in files:
        assert last.get(r[0], (0, "")) <= (r[1], r[2])
        last[r[0]] = (r[1], r[2])


def test_table_is_repointed_in_place(spark, tmp_path):
    for n in (3, 5):
        spark.range(n).write.parquet(f"{tmp_path}/v{n}")
        point_table(spark, "repointed", f"{tmp_path}/v{n}")
        assert spark.table("repointed").count() == n
    spark.sql("DROP TABLE repointed")


def test_old_stops_count_in_the_totals(spark):
    day = datetime(2024, 6, 1, 12)
    stops = [(1, day - timedelta(days=900), "F", "L", "M1", "UNPLANNED", 10, "R"), (2, day, "F", "L", "M1", "UNPLANNED", 10, "R")]
    downtime = spark.createDataFrame(
        stops, "downtime_id long, event_ts timestamp, factory_id string, line_id string, machine_id string, downtime_type string, downtime_minutes long, reason_code string")
    machines = spark.createDataFrame([("M1", "A", date(2020, 1, 1))], "machine_code string, criticality_tier string, install_date date")
    defects = spark.createDataFrame([], "machine_id string, event_ts timestamp, defect_count long, sensor_payload string")
    found = models.machine_day_features(defects, downtime, machines, date(2024, 6, 2), date(2024, 6, 2)).first()
    assert (found["stops_all"], found["stops_90d"]) == (2.0, 1.0)
