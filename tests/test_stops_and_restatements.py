"""Downtime per day, defects around stops, restated figures, and the ETL on CSV files, on small hand-built cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from plantpulse.operators import restatements, stops
from plantpulse.plans import etl

STOP = "downtime_id long, event_ts timestamp, machine_id string, downtime_type string, downtime_minutes long, reason_code string"


def stop(n: int, at: datetime | None, minutes: int | None, kind: str = "UNPLANNED", machine: str | None = "M1", reason: str | None = "R") -> tuple:
    return n, at, machine, kind, minutes, reason


def test_overlapping_stops_count_once_and_split_at_midnight(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [stop(1, datetime(2024, 5, 1, 22), 240), stop(2, datetime(2024, 5, 1, 23), 30), stop(3, datetime(2024, 5, 2, 1), 120, "PLANNED"),
            stop(4, datetime(2024, 5, 3), 1440), stop(5, None, 5), stop(6, datetime(2024, 5, 1), 0), stop(7, datetime(2024, 5, 1), 9, machine=None)]
    found = stops.machine_daily_downtime(spark.createDataFrame(rows, STOP)).orderBy("stop_date").collect()
    assert [(r["stop_date"], r["down_minutes"], r["stops"]) for r in found] == [
        (date(2024, 5, 1), 120.0, 2), (date(2024, 5, 2), 180.0, 2), (date(2024, 5, 3), 1440.0, 1)]
    assert found[2]["availability"] == 0.0


def test_defects_before_and_after_a_stop(spark):
    start = datetime(2024, 5, 2, 12)
    defects = spark.createDataFrame(
        [("M1", datetime(2024, 5, 1, 12), 1), ("M1", datetime(2024, 5, 1, 11, 59), 50), ("M1", start, 7), ("M1", datetime(2024, 5, 2, 13), 2),
         ("M1", datetime(2024, 5, 3, 13), 60), ("M2", datetime(2024, 5, 2, 11), 70), (None, datetime(2024, 5, 2, 11), 80)],
        "machine_id string, event_ts timestamp, defect_count long")
    rows = [stop(1, start, 60), stop(2, start, 0), stop(3, start, 60, "PLANNED"), stop(4, datetime(2024, 9, 1), 10, reason=None)]
    found = {r["reason_code"]: tuple(r)[1:] for r in stops.defects_around_stops(defects, spark.createDataFrame(rows, STOP)).collect()}
    assert found == {"R": (2, 2, 2 + 9, 0), None: (1, 0, 0, 0)}


def test_restated_line_days(spark):
    defects = spark.createDataFrame(
        [(1, "2024-05-01 08:00:00", "4", datetime(2024, 5, 1, 9)), (1, "2024-05-01 08:00:00", "6", datetime(2024, 5, 9)), (1, "2024-05-01 08:00:00", "6", datetime(2024, 5, 9)),
         (2, "2024-05-02 08:00:00", "3", datetime(2024, 5, 2, 9)), (3, "2024-05-02 08:00:00", "2", datetime(2024, 5, 2, 9)), (3, "2024-05-02 08:00:00", "x", datetime(2024, 5, 8))],
        "defect_event_id long, event_ts string, defect_count string, ingested_at timestamp").selectExpr("*", "'F' factory_id", "'L' line_id", "'M' machine_id", "'T' defect_type")
    production = spark.createDataFrame(
        [(1, "2024-05-01", "100", datetime(2024, 5, 1, 20)), (2, "2024-05-03", "50", datetime(2024, 5, 6))],
        "record_id long, event_date string, units_produced string, ingested_at timestamp").selectExpr("*", "'F' factory_id", "'L' line_id")
    found = restatements.kpi_restatements(defects, production).orderBy("date_key").collect()
    assert [tuple(r) for r in found] == [
        (20240501, "F", "L", 100, 100, 4, 6, 40000.0, 60000.0), (20240502, "F", "L", 0, 0, 5, 3, None, None), (20240503, "F", "L", 0, 50, 0, 0, None, 0.0)]


def test_etl_on_csv_with_other_column_order(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d/1.csv").write_text('note,line_id,factory_id,defect_count,event_ts,machine_id,defect_type\n"two\nlines ""q""",L1,F1 ,2,2024-05-01 08:00:00,M,T\n')
    (tmp_path / "p.csv").write_text("units_produced,extra,line_id,factory_id,event_date\n1000,x,L1,F1 ,2024-05-01\n")
    rows = etl.csv_etl_run(spark, f"{tmp_path}/d/1.csv", f"{tmp_path}/p.csv", f"{tmp_path}/out").collect()
    assert [tuple(r) for r in rows] == [(20240501, "F1 ", "L1", 1000, 2, 0.002, 2000.0)]
    with pytest.raises(ValueError, match="units_produced"):
        etl.csv_etl_run(spark, f"{tmp_path}/d/1.csv", f"{tmp_path}/d/1.csv")
