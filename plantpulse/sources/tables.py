"""Readers for the raw plant logs and reference tables.

Raw tables are Parquet folders named after the table under one data
directory. Readers only declare the scan; column pruning and filter pushdown
are left to Catalyst, so callers should select what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_DEFECT_COLUMNS = ["event_ts", "factory_id", "line_id", "machine_id", "defect_type", "defect_count"]
RAW_PRODUCTION_COLUMNS = ["event_date", "factory_id", "line_id", "units_produced"]


#: How exported text is quoted.
CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: list[str], source: str) -> DataFrame:
    """Fail with one ValueError naming every required column the input lacks.

    Names compare case-sensitively; extra columns are kept and order does not
    matter, because every later step binds columns by name.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"Missing columns in {source}: {missing}")
    return df


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header as all-text columns, bound by header name.

    No schema inference: inference costs an extra pass over the data and a
    CSV schema would bind by position. Callers parse the columns they need.
    Quotes inside a value are doubled, white space is kept, and a quoted value
    may run over several lines, for which a file is read by one task: export
    large tables as many files.
    """
    return spark.read.options(header=True, multiLine=True, **CSV_TEXT).csv(path)


def read_defect_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw defect observations from CSV, checked for the required columns."""
    return require_columns(read_csv_strings(spark, path), RAW_DEFECT_COLUMNS, path)


def read_production_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw production reports from CSV, checked for the required columns."""
    return require_columns(read_csv_strings(spark, path), RAW_PRODUCTION_COLUMNS, path)
