"""Recurring queries against SQL and on hand-built texts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck_for, sf_dir
from plantpulse.operators import recurring_queries
from plantpulse.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recurring_queries_match_sql(spark, folder):
    sql = Path(recurring_queries.__file__).with_suffix(".sql").read_text("utf-8")
    assert_matches_sql(analytics.recurring_query_costs(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql, ordered=True)


def test_query_shapes(spark):
    same = ["/*" + " *x" * 30000 + "*/ select a from T where b in (1, 2)", "SELECT a -- it's a note\nFROM t WHERE b IN ('x''y', 3.5e7, 'z')", "select/* '*/a from t where b in(9)"]
    other = ['select "A" from t where b in (1)', 'select "a" from t where b in (1)', "select a from t where b in (1) and c", "select a1 from t where b in (1)",
             "select a from t where b in ('open", "select a from t where b in (-1)", "/* open select a", "", "'" + "''" * 20000, "1 2"]
    rows = spark.createDataFrame([(t,) for t in same + other], "t string").select(recurring_queries.query_shape(F.col("t")))
    shapes = [r[0] for r in rows.collect()]
    assert len(set(shapes[:3])) == 1 and len(set(shapes)) == 1 + len(other) - 1
    log = spark.createDataFrame([("b", "x 1", "MFG_QUALITY_DW", 5, None), ("a", "X 2", "MFG_QUALITY_DW", 6, None), ("0", "x 3", "mfg_quality_dw", 1, 1)],
                                "query_id string, query_text string, database_name string, total_elapsed_time long, bytes_scanned long")
    assert [tuple(r) for r in recurring_queries.recurring_query_costs(log).collect()] == [("a", "X 2", 2, 11, None)]
