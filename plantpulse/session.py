"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Plant timestamps without an offset mean UTC, and date keys are UTC dates,
    so every job runs its time arithmetic in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The default timestamp format of Parquet files has no min/max values, so filters on it would skip nothing.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "plantpulse",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed join
    partitions split at run time; the web UI is off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def source_database(data_dir: str) -> str:
    """Catalog database that holds the tables derived from one source folder."""
    import hashlib
    import os

    folder = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"plantpulse_{digest}"


def prepare(spark: SparkSession, data_dir: str) -> SparkSession:
    """UTC session whose current database belongs to ``data_dir``.

    Stored tables (curated logs, warehouse dimensions and facts, aggregates)
    are read and written by plain name; giving each source folder its own
    database keeps runs over different sources from reusing each other's
    tables or surrogate keys.
    """
    utc_session(spark)
    db = source_database(data_dir)
    if spark.catalog.currentDatabase() != db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        spark.catalog.setCurrentDatabase(db)
    return spark
