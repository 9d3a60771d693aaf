"""Behaviour on small hand-built inputs: cleaning rules, golden KPI samples, role matrix,
history, key stability, partition refresh and the live inspection stream."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir, spark_rows
from plantpulse.operators import curation, governance, history, kpis, layout, pareto, repair, trends, warehouse
from plantpulse.operators.reports import Selection, dashboard_summary
from plantpulse.plans import storage_jobs
from plantpulse.plans import warehouse as wh_plans
from plantpulse.streaming import replay

DEFECT_COLS = ("defect_event_id bigint, event_ts string, factory_id string, line_id string, machine_id string, "
               "sku string, operator_id string, defect_code string, defect_type string, defect_count string, "
               "defect_cost decimal(14,2), sensor_payload string, ingested_at timestamp")


def _defects(spark, rows):
    full = [(i, ts, f, ln, "M01", None, None, None, t, c, None, None, datetime(2024, 1, 5)) for i, (ts, f, ln, t, c)
            in enumerate(rows)]
    return spark.createDataFrame(full, DEFECT_COLS)


def test_cleaning_rules(spark):
    raw = _defects(spark, [
        ("2024-01-01T23:00:00-05:00", "F001", "L01", "Scratch", "2.0"),
        ("2024-01-01 08:00:00", None, "L01", "Scratch", " 3"),
        ("2024-02-30 10:00:00", "F001", "L01", "Scratch", "1"),
        ("2024-01-01 08:00:00", "F001", "NA", "Scratch", "1"),
        ("2024-01-01 08:00:00", "F001", "L01", "Scratch", "2.5"),
        ("2024-01-01 08:00:00", "F001", "L01", "Scratch", "x"),
        ("2024-01-01 08:00:00.123Z", "F001", "L01", "Scratch", "-3"),
    ])
    kept = curation.curate_defects(raw).orderBy("defect_event_id").collect()
    assert [r.defect_event_id for r in kept] == [0, 1, 6]
    assert kept[0].date_key == 20240102 and kept[0].defect_count == 2
    assert kept[1].factory_id is None and kept[1].defect_count == 3
    assert kept[2].defect_count == 0
    reasons = {r.defect_event_id: r.reject_reason for r in curation.quarantine_defects(raw).collect()}
    assert reasons == {2: "bad_event_ts", 3: "missing_line_id", 4: "bad_defect_count", 5: "bad_defect_count"}


def test_missing_required_columns_are_all_named(spark):
    raw = _defects(spark, [("2024-01-01 08:00:00", "F001", "L01", "Scratch", "1")]).drop("machine_id", "defect_type")
    with pytest.raises(ValueError, match="machine_id.*defect_type"):
        curation.curate_defects(raw)


# The sample plant data of the original dashboard: seven defect rows and five production rows.
SAMPLE_DEFECTS = [
    ("2024-01-01 08:10:00", "F001", "L01", "Scratch", "4"), ("2024-01-01 09:25:00", "F001", "L01", "Dent", "2"),
    ("2024-01-01 11:40:00", "F001", "L02", "Alignment", "1"), ("2024-01-02 10:15:00", "F002", "L03", "Scratch", "3"),
    ("2024-01-02 13:00:00", "F002", "L03", "Crack", "2"), ("2024-01-03 07:45:00", "F001", "L02", "Contamination", "5"),
    ("2024-01-03 12:30:00", "F001", "L01", "Scratch", "2"),
]
SAMPLE_PRODUCTION = [
    ("2024-01-01", "F001", "L01", "1200"), ("2024-01-01", "F001", "L02", "850"), ("2024-01-02", "F002", "L03", "940"),
    ("2024-01-03", "F001", "L01", "1300"), ("2024-01-03", "F001", "L02", "900"),
]


def _production(spark, rows):
    return spark.createDataFrame(rows, "event_date string, factory_id string, line_id string, units_produced string")


def test_golden_sample_kpis_and_pareto(spark):
    d = curation.curate_defects(_defects(spark, SAMPLE_DEFECTS))
    p = curation.curate_production(_production(spark, SAMPLE_PRODUCTION))
    rows = {(r.date_key, r.line_id): r for r in kpis.line_daily_dpmo(d, p).collect()}
    assert rows[(20240101, "L02")].dpmo == 1176.47 and rows[(20240101, "L02")].defect_rate == 0.001176
    assert rows[(20240103, "L02")].dpmo == 5555.56
    head = dashboard_summary(_defects(spark, SAMPLE_DEFECTS), _production(spark, SAMPLE_PRODUCTION),
                             Selection()).collect()[0]
    assert (head.total_defects, head.total_units_text, head.defect_rate_text) == (19, "5,190", "0.37%")
    catalog = spark.createDataFrame([(t, t) for t in ["Scratch", "Dent", "Alignment", "Crack", "Contamination"]],
                                    "defect_code string, category_name string")
    tagged = d.withColumn("defect_code", F.col("defect_type"))
    table = [(r.category_name, r.pct_of_total, r.cumulative_pct) for r in pareto.category_pareto(tagged, catalog).collect()]
    assert table == [("Scratch", 47.37, 47.37), ("Contamination", 26.32, 73.68), ("Crack", 10.53, 84.21),
                     ("Dent", 10.53, 94.74), ("Alignment", 5.26, 100.0)]


def test_empty_selection_gives_zero_headline(spark):
    head = dashboard_summary(_defects(spark, SAMPLE_DEFECTS), _production(spark, SAMPLE_PRODUCTION),
                             Selection([], None)).collect()[0]
    assert (head.total_defects, head.total_units, head.defect_rate) == (0, 0, 0.0)


def test_moving_averages_rows_versus_calendar(spark):
    daily = spark.createDataFrame([(20240101, "F001", 10), (20240301, "F001", 20)],
                                  "date_key int, factory_id string, total_defects bigint")
    assert [r.ma_7d_defects for r in trends.factory_moving_average(daily).orderBy("date_key").collect()] == [10, 15]
    assert [r.ma_7d_calendar for r in trends.calendar_moving_average(daily).orderBy("date_key").collect()] == [10, 20]


def test_mttr_percentile(spark):
    stops = spark.createDataFrame(
        [("M1", "UNPLANNED", m) for m in (10, 20, 30, 100, None)] + [("M1", "PLANNED", 500), ("M1", "Unplanned", 7)],
        "machine_id string, downtime_type string, downtime_minutes bigint")
    r = repair.machine_mttr(stops).collect()[0]
    assert r.incidents == 5 and r.avg_repair_minutes == 40.0 and abs(r.p90_repair_minutes - 79.0) < 1e-9


def test_role_matrix(spark):
    dim = spark.createDataFrame([(1, "F001"), (2, "F002"), (3, "F003")], "factory_key bigint, factory_code string")
    seen = {role: governance.visible_factories(dim, role).count()
            for role in [governance.ADMIN, governance.ENGINEER, governance.ANALYST, governance.AUDITOR, "nobody"]}
    assert list(seen.values()) == [3, 2, 1, 0, 0]
    # Made-up operator names for the test.
    roster = spark.createDataFrame([("O1", " Ana "), ("O2", None)], "operator_id string, operator_name string")
    clear = governance.mask_operator_names(roster, governance.ENGINEER).orderBy("operator_id").collect()
    hidden = governance.mask_operator_names(roster, governance.ANALYST).orderBy("operator_id").collect()
    assert [r.operator_name for r in clear] == [" Ana ", None]
    assert [r.operator_name for r in hidden] == ["REDACTED", "REDACTED"]


CHANGES = "change_seq bigint, production_id bigint, op string, changed_at timestamp, event_date date, " \
          "factory_id string, line_id string, units_produced bigint"


def test_as_of_insert_update_delete(spark):
    log = spark.createDataFrame([
        (1, 7, "insert", datetime(2024, 1, 1, 8), date(2024, 1, 1), "F001", "L01", 100),
        (2, 7, "update", datetime(2024, 1, 1, 9), date(2024, 1, 1), "F001", "L01", 120),
        (3, 7, "delete", datetime(2024, 1, 1, 10), None, None, None, None),
    ], CHANGES)
    assert history.production_as_of(log, "2024-01-01 08:30:00").collect()[0].units_produced == 100
    assert history.production_as_of(log, "2024-01-01 09:00:00").collect()[0].units_produced == 120
    assert history.production_as_of(log, "2024-01-01 10:00:00").count() == 0


def test_apply_changes_is_idempotent(spark):
    target = curation.curate_production(_production(spark, SAMPLE_PRODUCTION)).withColumn(
        "record_id", F.monotonically_increasing_id())
    for c in ["shift_code", "sku", "operator_id"]:
        target = target.withColumn(c, F.lit(None).cast("string"))
    for c in ["run_time_minutes", "planned_downtime_m", "unplanned_downtime_m"]:
        target = target.withColumn(c, F.lit(None).cast("bigint"))
    target = target.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    first_id = target.agg(F.min("record_id")).collect()[0][0]
    log = spark.createDataFrame([
        (1, first_id, "delete", datetime(2024, 2, 1), None, None, None, None),
        (2, 999, "insert", datetime(2024, 2, 1), date(2024, 1, 9), "F001", "L09", 5),
    ], CHANGES)
    once = history.apply_production_changes(target, log)
    twice = history.apply_production_changes(once, log)
    assert once.count() == 5
    assert_same_rows(spark_rows(once), spark_rows(twice))


def test_versions_and_stable_keys(spark):
    changes = spark.createDataFrame([
        ("F001", "A", "X", "R", None, True, datetime(2024, 1, 1)),
        ("F001", "A", "X", "R", None, True, datetime(2024, 2, 1)),
        ("F001", "B", "X", "R", None, True, datetime(2024, 3, 1)),
        ("F001", "B", "X", "R", None, True, datetime(2024, 3, 1)),
        ("F002", "C", "Y", "R", "p", False, datetime(2024, 1, 1)),
    ], "factory_code string, factory_name string, country string, region string, plant_type string, "
       "is_active boolean, changed_at timestamp")
    dim = warehouse.dim_factory(changes)
    rows = dim.orderBy("factory_code", "effective_from").collect()
    assert [(r.factory_code, r.factory_name) for r in rows] == [("F001", "A"), ("F001", "B"), ("F002", "C")]
    assert rows[0].effective_to == datetime(2024, 3, 1) and rows[1].effective_to is None
    again = warehouse.dim_factory(changes, existing=dim)
    assert_same_rows(spark_rows(again), spark_rows(dim))
    facts = spark.createDataFrame([("F001", datetime(2024, 3, 1)), ("F001", datetime(2024, 2, 28)),
                                   ("F009", datetime(2024, 3, 1))], "factory_id string, event_ts timestamp")
    from plantpulse.operators.lookups import attach_valid_version
    keyed = attach_valid_version(facts, dim, ["factory_id"], ["factory_code"], "event_ts",
                                 {"factory_key": "factory_key"}).collect()
    assert [r.factory_key for r in keyed] == [rows[1].factory_key, rows[0].factory_key, None]


def test_new_members_follow_the_largest_key(spark):
    existing = spark.createDataFrame([("M2", 10)], "machine_code string, machine_key bigint")
    incoming = spark.createDataFrame([("M1",), ("M2",), ("M3",)], "machine_code string")
    keys = dict(warehouse.assign_surrogate_keys(incoming, ["machine_code"], "machine_key", existing)
                .select("machine_code", "machine_key").collect())
    assert keys == {"M1": 11, "M2": 10, "M3": 12}


def test_layout_audit_counts_overlaps(spark):
    path = tempfile.mkdtemp(prefix="pp-layout-")
    rows = [(20240101, "a"), (20240105, "a"), (20240103, "b"), (20240110, "b"), (20240111, "c"), (None, "d")]
    df = spark.createDataFrame(rows, "date_key int, part string")
    df.repartition(1).write.partitionBy("part").parquet(os.path.join(path, "t"))
    audit = {os.path.basename(os.path.dirname(r.file)): r for r in
             layout.layout_audit(spark.read.parquet(os.path.join(path, "t"))).collect()}
    assert audit["part=a"].overlapping_files == 1 and audit["part=b"].overlapping_files == 1
    assert audit["part=c"].overlapping_files == 0 and audit["part=d"].overlapping_files == 0
    assert audit["part=d"].min_key is None


def test_incremental_refresh_equals_rebuild(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="pp-refresh-")
    stored = storage_jobs.store_line_quality(spark, folder, out)
    dates = [r[0] for r in stored.select("date_key").distinct().limit(3).collect()]
    refreshed = storage_jobs.refresh_line_quality(spark, folder, dates, out)
    assert_same_rows(spark_rows(refreshed), spark_rows(stored))
    gone = storage_jobs.refresh_line_quality(spark, folder, [19990101], out)
    assert gone.count() == stored.count()


def _write_feed(folder: str, files: list[list[tuple]]) -> None:
    # Made-up inspection messages for the test, one file per delivery.
    for i, events in enumerate(files):
        path = os.path.join(folder, f"{i:03d}.jsonl")
        with open(path, "w") as fh:
            for ts, kind, n in events:
                fh.write(json.dumps({"event_ts": f"2024-01-05T{ts}:00Z", "factory_id": "F001", "line_id": "L01",
                                     "machine_id": "M01", "defect_type": kind, "defect_count": n}) + "\n")
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))


FEED = [
    [("10:00", "Scratch", 2), ("10:02", "Dent", 1)],
    [("10:01", "Scratch", 3), ("10:05", "Scratch", 7)],
    [("10:16", "Crack", 1)],
    [("10:17", "Crack", 1)],
    [("10:03", "Scratch", 100)],
]


def _as_table(spark, files: list[list[tuple]]):
    rows = [(f"{i:03d}.jsonl", datetime.fromtimestamp(1_700_000_000 + 60 * i, timezone.utc), datetime.fromisoformat(f"2024-01-05 {ts}:00+00:00"),
             "F001", "L01", "M01", kind, n) for i, events in enumerate(files) for ts, kind, n in events]
    return spark.createDataFrame(rows, "source_file string, arrived_at timestamp, event_ts timestamp, factory_id string, line_id string, "
                                       "machine_id string, defect_type string, defect_count int")


def test_replay_matches_the_stream_example(spark):
    feed = _as_table(spark, FEED)
    got = sorted((r.defect_type, r.defect_events) for r in replay.defect_windows(feed).collect())
    assert got == [("Dent", 1), ("Scratch", 5)]
    late = replay.late_rows(feed).collect()
    assert [(r.defect_count, r.watermark) for r in late] == [(100, datetime(2024, 1, 5, 10, 7))]


#: The third delivery moves the watermark to 10:07. The window of 10:06 is still open then, that of 10:04 is not.
LATE_FEED = [[("10:00", "Dent", 1)], [("10:17", "Dent", 2)], [("10:06", "Dent", 40), ("10:04", "Dent", 80), ("10:06", "Dent", 40)], [("10:40", "Dent", 1)]]


def test_warehouse_rerun_keeps_keys(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="pp-wh-")
    first = dict(wh_plans.warehouse_load_run(spark, folder, output_dir=out).collect())
    keys = sorted(map(tuple, spark.table("dim_line").select("line_key", "factory_code", "line_code",
                                                             "effective_from").collect()))
    second = dict(wh_plans.warehouse_load_run(spark, folder, output_dir=out).collect())
    assert first == second
    assert keys == sorted(map(tuple, spark.table("dim_line").select("line_key", "factory_code", "line_code",
                                                                     "effective_from").collect()))
    assert spark.table("fact_defects").groupBy("defect_event_id").count().where("count > 1").count() == 0
