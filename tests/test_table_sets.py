"""Tables that switch together, facts stored by ranges of ids, and the refresh by arrival."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir, spark_rows
from plantpulse.operators.curation import dedup_defect_events
from plantpulse.operators.sensors import reading
from plantpulse.plans import etl, storage_jobs, warehouse


def _rows(spark, low: int, high: int, value: str):
    return spark.range(low, high).select("id", F.lit(value).alias("v"), F.floor(F.col("id") / 10).alias("part"))


def _plant(spark, tmp_path) -> str:
    folder = str(tmp_path / "plant")
    for path in (tmp_path / "source", tmp_path / "plant"):
        path.mkdir(exist_ok=True)
    for name in ("production_log", "factory_changes", "line_changes", "machine_master", "product_master", "defect_catalog", "operator_roster"):
        shutil.copy(f"{sf_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf_dir('sf0.001')}/defect_log.parquet").write.parquet(f"{folder}/defect_log.parquet")
    return folder


def _append(spark, folder: str, event: int | None = None, **values) -> int:
    """Adds a later copy of a row, by default of the one with the largest id, with other values."""
    log = spark.read.parquet(f"{folder}/defect_log.parquet")
    event = event or log.agg(F.max("defect_event_id")).first()[0]
    row = log.where(F.col("defect_event_id") == event).orderBy(F.desc("ingested_at")).limit(1)
    later = log.agg((F.max("ingested_at") + F.expr("INTERVAL 1 HOUR")).alias("t")).first()["t"]
    row.withColumns({**values, "ingested_at": F.lit(later)}).write.mode("append").parquet(f"{folder}/defect_log.parquet")
    spark.catalog.refreshByPath(f"{folder}/defect_log.parquet")
    return event


def test_a_correction_rewrites_its_part_of_the_facts_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_PART_IDS", 500)
    folder, out = _plant(spark, tmp_path), str(tmp_path / "out")
    facts = warehouse.load_fact_defects(spark, folder, output_dir=out)
    event = facts.agg(F.min("defect_event_id")).first()[0]

    def versions() -> dict[int, str]:
        return {r.part: r.version for r in spark.table("fact_defects_current").collect()}

    first = versions()
    warehouse.load_fact_defects(spark, folder, output_dir=out)
    assert versions() == first and len(first) > 2
    # The corrected count is no number, so the event is no fact any more.
    _append(spark, folder, event, defect_count=F.lit("void"))
    facts = warehouse.load_fact_defects(spark, folder, output_dir=out)
    second = versions()
    assert [p for p in first if first[p] != second[p]] == [event // 500]
    assert facts.where(F.col("defect_event_id") == event).isEmpty()
    expected = dedup_defect_events(spark.read.parquet(f"{folder}/defect_log.parquet")).select("defect_event_id", "defect_count")
    assert_same_rows(spark_rows(facts.select("defect_event_id", "defect_count")), spark_rows(expected))


def test_a_refresh_finds_the_dates_of_new_arrivals(spark, tmp_path):
    folder, out = _plant(spark, tmp_path), str(tmp_path / "out")
    before = {tuple(r) for r in storage_jobs.store_line_quality(spark, folder, out).collect()}
    _append(spark, folder, event_ts=F.lit("2024-05-10 08:00:00"), factory_id=F.lit("F999"), line_id=F.lit("L01"), defect_count=F.lit("7"))
    after = {tuple(r) for r in storage_jobs.refresh_line_quality(spark, folder, output_dir=out).collect()}
    assert [r[:4] for r in after - before] == [(20240510, "F999", "L01", 7)] and before <= after
    assert {tuple(r) for r in storage_jobs.store_line_quality(spark, folder, out).collect()} == after


def test_text_after_a_payload_makes_it_invalid(spark):
    texts = ['{"temperature": 71.2}', '{"temperature": 71.2}] x', '{"temperature": 71.2}, null', '{"temperature": 71.2} x', '{"temperature": 71.2', "null", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(reading("p", "$.temperature")).collect()
    assert [r[0] for r in rows] == [71.2, None, None, None, None, None, None]
