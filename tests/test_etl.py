"""Cleaning ETL and daily KPIs against the reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, duck_for, sf_dir
from plantpulse.plans import curation_sql, etl

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("curated_defects", etl.curated_defects, curation_sql.CURATED_DEFECTS_SQL),
    ("curated_production", etl.curated_production, curation_sql.CURATED_PRODUCTION_SQL),
    ("quarantine", etl.quarantine_defect_rows, curation_sql.QUARANTINED_DEFECTS_SQL),
    ("dedup", etl.dedup_defect_events, curation_sql.DEDUPED_DEFECTS_SQL),
    ("daily_kpis", etl.daily_quality_kpis, curation_sql.DAILY_QUALITY_KPIS_SQL),
    ("etl_kpis", etl.etl_daily_quality_kpis, curation_sql.DAILY_QUALITY_KPIS_SQL),
    ("batch_kpis", etl.batch_daily_kpis, curation_sql.BATCH_DAILY_KPIS_SQL),
    ("unmatched", etl.unmatched_defect_days, curation_sql.UNMATCHED_DEFECT_DAYS_SQL),
    ("line_dpmo", etl.line_daily_dpmo, curation_sql.LINE_DAILY_DPMO_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = sf_dir(folder)
    assert_matches_sql(job(spark, path), duck_for(path), sql)
