"""Machine faults against SQL and on hand-built events."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from conftest import assert_matches_sql, duck_for, sf_dir
from plantpulse.operators import faults
from plantpulse.plans import streams


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_faults_match_sql(spark, folder):
    sql = Path(faults.__file__).with_suffix(".sql").read_text("utf-8")
    assert_matches_sql(streams.machine_fault_episodes(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


def test_pauses_repeats_and_midnight(spark):
    start = datetime(2024, 5, 1, 23, 55)

    def event(seconds: float, count: int | None, machine: str | None = "M1") -> tuple:
        return start + timedelta(seconds=seconds), "F1", "L1", machine, "Dent", count

    rows = [event(0, 10), event(300, 10), event(300, 10), event(600, None), event(900.000001, 19), event(1300, 30), event(1300, 99, None), event(0, 19, "M2")]
    feed = spark.createDataFrame(rows, "event_ts timestamp, factory_id string, line_id string, machine_id string, defect_type string, defect_count int")
    got = sorted(tuple(r) for r in faults.fault_episodes(feed).collect())
    assert got == [("M1", start, start + timedelta(seconds=600), 3, 20), ("M1", start + timedelta(seconds=1300), start + timedelta(seconds=1300), 1, 30)]
