"""Stored facts: later deliveries, revised lines, the lineage audit and reports by surrogate key."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from conftest import sf_dir
from plantpulse.operators import defect_versions, fact_reports, periodic, warehouse
from plantpulse.operators.defect_versions import VERSION_COLUMNS
from plantpulse.plans import fact_jobs, storage_jobs

LINE_CHANGES = ("factory_code string, line_code string, line_name string, line_type string, max_throughput_hr bigint, "
                "is_active boolean, changed_at timestamp")


def _line(rate: int, at: datetime) -> tuple:
    return "F001", "L01", "Line", "press", rate, True, at


def test_a_revised_rate_counts_from_the_next_midnight(spark):
    changes = spark.createDataFrame([_line(999, datetime(2024, 1, 1))], LINE_CHANGES)
    revisions = spark.createDataFrame([_line(200, datetime(2024, 1, 1)), _line(250, datetime(2024, 5, 10, 9))], LINE_CHANGES)
    factories = spark.createDataFrame([], "factory_code string, factory_key bigint, effective_from timestamp, effective_to timestamp")
    lines = warehouse.dim_line(warehouse.revised_changes(changes, revisions, ["factory_code", "line_code"]), factories)
    days = [(20240510, date(2024, 5, 10)), (20240511, date(2024, 5, 11))]
    production = spark.createDataFrame(
        [(key, "F001", "L01", day, 400, 100, 1000) for key, day in days],
        "date_key int, factory_id string, line_id string, event_date date, run_time_minutes bigint, unplanned_downtime_m bigint, units_produced bigint")
    defects = spark.createDataFrame([(key, "F001", "L01", 50) for key, _ in days],
                                    "date_key int, factory_id string, line_id string, defect_count bigint")
    got = periodic.rated_line_oee(defects, production, lines).orderBy("date_key").collect()
    assert [(r.max_throughput_hr, r.availability, round(r.performance, 9), r.quality, round(r.oee, 9)) for r in got] == [
        (200, 0.8, 0.75, 0.95, 0.57), (250, 0.8, 0.6, 0.95, 0.456)]


def _versions(spark, rows: list[tuple]):
    given = spark.createDataFrame(rows, "defect_event_id bigint, defect_count bigint, ingested_at timestamp, load_no int, is_fact boolean")
    types = {"line_valid_from": "timestamp", "factory_id": "string", "line_id": "string"}
    missing = [c for c in VERSION_COLUMNS if c not in given.columns]
    return given.withColumns({c: F.lit(None).cast(types.get(c, "string")) for c in missing}).select(*VERSION_COLUMNS)


def test_the_version_delivered_last_counts(spark):
    early, late = datetime(2024, 5, 1), datetime(2024, 6, 1)
    stored = _versions(spark, [(1, 10, early, 1, True), (2, 20, late, 1, True), (3, 30, early, 1, True), (4, 40, early, 1, True),
                               (5, None, late, 1, False)])
    delivered = _versions(spark, [(1, 11, late, 2, True), (2, 21, early, 2, True), (3, 31, early, 2, True), (4, None, late, 2, False),
                                  (5, 51, early, 2, True), (6, 60, early, 2, True)])
    merged = defect_versions.merged_versions(stored, delivered)
    facts = {r.defect_event_id: (r.defect_count, r.load_no) for r in merged.where("is_fact").collect()}
    assert facts == {1: (11, 2), 2: (20, 1), 3: (31, 2), 6: (60, 2)}
    again = defect_versions.merged_versions(merged, delivered)
    assert sorted(map(tuple, again.select("defect_event_id", "defect_count").collect()), key=str) == sorted(
        map(tuple, merged.select("defect_event_id", "defect_count").collect()), key=str)


def test_every_raw_defect_is_accounted_for_once(spark):
    day = datetime(2024, 5, 1, 12)
    log = spark.createDataFrame(
        [(1, "2024-05-01 08:00:00", "L01", "2", day), (1, "2024-05-01 08:00:00", "L01", "2", day),
         (2, "2024-05-01 08:00:00", "L01", "2", day), (2, "2024-05-01 08:00:00", "L01", "9", datetime(2024, 5, 2)),
         (3, "not recorded", "L01", "2", day), (4, "2024-05-01 08:00:00", "L01", "5", day)],
        "defect_event_id bigint, event_ts string, line_id string, defect_count string, ingested_at timestamp")
    facts = spark.createDataFrame([(1, 2), (2, 9)], "defect_event_id bigint, defect_count bigint")
    got = [tuple(r) for r in fact_reports.defect_flow(log, facts).orderBy("ingest_date").collect()]
    assert got == [(date(2024, 5, 1), 5, 1, 1, 1, 1, 1, 2), (date(2024, 5, 2), 1, 0, 0, 0, 1, 0, 9)]


def test_reports_over_the_stored_warehouse(spark, tmp_path):
    rows = fact_jobs.warehouse_kpi_reports(spark, sf_dir("sf0.001"), str(tmp_path))
    sums = {(r.report, r.measure): r.total for r in rows.groupBy("report", "measure").agg(F.sum("value").alias("total")).collect()}
    facts = spark.table("fact_defects")
    assert sums["factory_trend", "total_defects"] == facts.agg(F.sum("defect_count")).first()[0]
    assert sums["category_pareto", "defect_volume"] == facts.where("defect_key is not null").agg(F.sum("defect_count")).first()[0]
    assert sums["line_dpmo", "units_produced"] == spark.table("fact_production").agg(F.sum("units_produced")).first()[0]
    assert sums["machine_mttr", "incidents"] == spark.table("fact_downtime").where("downtime_type = 'UNPLANNED'").count()
    assert rows.count() == rows.select("report", "date_key", "member", "valid_from", "measure").distinct().count()


def test_a_refresh_brings_changed_dates_only(spark, tmp_path):
    folder = str(tmp_path / "plant")
    log = spark.read.parquet(f"{sf_dir('sf0.001')}/defect_log.parquet")
    log.write.parquet(f"{folder}/defect_log.parquet")
    before = {tuple(r) for r in storage_jobs.store_line_quality(spark, folder, str(tmp_path)).collect()}
    added = log.limit(1).withColumns({"event_ts": F.lit("2024-05-10 08:00:00"), "factory_id": F.lit("F999"), "line_id": F.lit("L01"),
                                      "defect_count": F.lit("7"), "defect_cost": F.lit(1).cast("decimal(14,2)")})
    added.write.mode("append").parquet(f"{folder}/defect_log.parquet")
    spark.catalog.refreshByPath(f"{folder}/defect_log.parquet")
    unchanged = {tuple(r) for r in storage_jobs.refresh_line_quality(spark, folder, [20240511], str(tmp_path)).collect()}
    assert unchanged == before
    after = {tuple(r) for r in storage_jobs.refresh_line_quality(spark, folder, [20240510], str(tmp_path)).collect()}
    assert [r[:4] for r in after - before] == [(20240510, "F999", "L01", 7)] and before <= after
