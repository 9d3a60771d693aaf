"""Dashboard queries for a factory and line selection, and the slow-query report.

A selection is two code lists. By default they are every code seen in the
defect log; that default is applied as ``left_semi`` joins against the
distinct codes, so no code list is collected to the driver. Explicit lists
are small, user-typed filters and become ``isin`` predicates that reach the
Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.parsing import instant_literal, parse_instant, parse_whole_number
from plantpulse.functions.ratios import format_percent, format_thousands
from plantpulse.operators.curation import null_missing_text


class Selection:
    """Factory and line codes to include; ``None`` means every code seen in the defect log."""

    def __init__(self, factories: list[str] | None = None, lines: list[str] | None = None):
        self.factories = factories
        self.lines = lines

    def apply(self, df: DataFrame, defect_codes: DataFrame | None = None) -> DataFrame:
        """Rows whose factory_id is in the factories and line_id in the lines, exactly.

        ``defect_codes`` supplies the default codes; ``None`` means ``df`` is the
        defect log itself, where the default reduces to non-null codes and needs
        no join.
        """
        out = df
        for column, chosen in (("factory_id", self.factories), ("line_id", self.lines)):
            if chosen is None and defect_codes is None:
                out = out.where(F.col(column).isNotNull())
            elif chosen is None:
                seen = defect_codes.select(column).where(F.col(column).isNotNull()).distinct()
                out = out.join(seen, column, "left_semi")
            elif len(chosen) == 0:
                out = out.where(F.lit(False))
            else:
                out = out.where(F.col(column).isin(list(chosen)))
        return out


def _counted(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, parse_whole_number(column))


def dashboard_summary(defect_log: DataFrame, production_log: DataFrame, selection: Selection) -> DataFrame:
    """Headline totals and rate with display strings; the rate is 0 when there are no units."""
    defects = null_missing_text(defect_log)
    production = null_missing_text(production_log)
    d = _counted(selection.apply(defects), "defect_count").agg(
        F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("total_defects"))
    p = _counted(selection.apply(production, defects), "units_produced").agg(
        F.coalesce(F.sum("units_produced"), F.lit(0)).cast("bigint").alias("total_units"))
    rate = F.when(F.col("total_units") == 0, F.lit(0.0)).otherwise(
        F.col("total_defects").cast("double") / F.col("total_units").cast("double"))
    return d.crossJoin(p).select(
        "total_defects", "total_units", rate.alias("defect_rate"),
    ).select(
        "*",
        format_thousands("total_defects").alias("total_defects_text"),
        format_thousands("total_units").alias("total_units_text"),
        format_percent("defect_rate").alias("defect_rate_text"),
    )


def _selected_defects(defect_log: DataFrame, selection: Selection) -> DataFrame:
    defects = null_missing_text(defect_log)
    return _counted(selection.apply(defects), "defect_count")


def dashboard_defect_trend(defect_log: DataFrame, selection: Selection) -> DataFrame:
    """Defects per UTC calendar day in date order; unparsed times are left out, gaps not filled."""
    d = _selected_defects(defect_log, selection).withColumn("event_date", F.to_date(parse_instant("event_ts")))
    return (
        d.where(F.col("event_date").isNotNull()).groupBy("event_date")
        .agg(F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"))
        .orderBy("event_date")
    )


def dashboard_defects_by_type(defect_log: DataFrame, selection: Selection) -> DataFrame:
    """Defects per defect type as typed, largest first, ties by type."""
    d = _selected_defects(defect_log, selection).where(F.col("defect_type").isNotNull())
    return (
        d.groupBy("defect_type")
        .agg(F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"))
        .orderBy(F.col("defect_count").desc(), F.col("defect_type").asc())
    )


def dashboard_defects_by_line(defect_log: DataFrame, selection: Selection) -> DataFrame:
    """Defects per line code; the same code in different factories is one row."""
    d = _selected_defects(defect_log, selection).where(F.col("line_id").isNotNull())
    return d.groupBy("line_id").agg(F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"))


def dashboard_filter_options(defect_log: DataFrame) -> DataFrame:
    """Distinct non-null factory and line codes from the defect log, sorted within each kind."""
    d = null_missing_text(defect_log.select("factory_id", "line_id"))
    factories = d.select(F.lit("factory").alias("option_kind"), F.col("factory_id").alias("code"))
    lines = d.select(F.lit("line").alias("option_kind"), F.col("line_id").alias("code"))
    return factories.unionByName(lines).where(F.col("code").isNotNull()).distinct().orderBy("option_kind", "code")


def top_expensive_queries(query_log: DataFrame, now: datetime = datetime(2025, 1, 1), database: str = "MFG_QUALITY_DW",
                          days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` slowest queries of the last ``days`` days in one database, slowest first.

    ``orderBy`` next to ``limit`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only its k best rows, so nothing is fully sorted.
    """
    since = instant_literal(now - timedelta(days=days))
    return (
        query_log.where((F.col("start_time") >= since) & (F.col("database_name") == F.lit(database)))
        .orderBy(F.col("total_elapsed_time").desc(), F.col("query_id").asc())
        .limit(k)
        .select("query_id", "query_text", "total_elapsed_time", "bytes_scanned", "partitions_scanned", "start_time")
    )
