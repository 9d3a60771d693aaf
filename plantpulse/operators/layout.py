"""Physical layout of stored tables: clustering, lookup-friendly files, audits and partition refresh.

Stored tables are external catalog tables. A rewrite goes to a fresh folder
and the catalog is switched afterwards, so readers always see a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.parsing import month_key

CLUSTER_KEYS = ["date_key", "factory_id", "line_id"]


def clustered_write(df: DataFrame, path: str, keys: list[str] = CLUSTER_KEYS, month_partitions: bool = True,
                    files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys`` so each file covers a narrow key range.

    Range partitioning samples the keys to pick boundaries, so tasks get
    balanced slices even when one line is hot; Parquet min/max statistics of
    the sorted files then let range and line filters skip most files. With
    ``month_partitions`` the folders are also split by month of ``date_key``.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not month_partitions:
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("error").parquet(path)
        return
    # Spark sorts a partitioned write by its folders unless the rows already are, and would lose the keys' order.
    rows = df.withColumn("month_key", month_key("date_key"))
    rows.repartitionByRange(n, *keys).sortWithinPartitions("month_key", *keys).write.mode("error").partitionBy("month_key").parquet(path)


def lookup_write(df: DataFrame, path: str, keys: tuple[str, str] = ("machine_id", "event_ts"),
                 files: int | None = None) -> None:
    """Write for equality lookups: sorted on the keys, with Parquet bloom filters on both.

    Sorting gives each file a narrow machine range for min/max skipping; the
    bloom filters let a reader skip row groups whose range covers the value
    but that do not hold it.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("error")
    for k in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true")
    writer.parquet(path)


def file_key_ranges(stored: DataFrame, key: str = "date_key") -> DataFrame:
    """Rows and key range per data file of a stored table, from the hidden file metadata column."""
    return stored.select(F.col("_metadata.file_path").alias("file"), F.col(key).alias("_k")).groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("_k").cast("int").alias("min_key"), F.max("_k").cast("int").alias("max_key"))


def layout_audit(stored: DataFrame, key: str = "date_key") -> DataFrame:
    """Per data file: rows, key range and how many other files' ranges intersect it.

    Overlaps are counted without pairing files: for file i the count is
    #{j: min_j <= max_i} - #{j: max_j < min_i} - 1, both running counts over
    the sorted file summary (one row per file, never per data row).
    """
    files = file_key_ranges(stored, key)
    ranged = files.where(F.col("min_key").isNotNull())
    starts = ranged.select(F.col("min_key").alias("v"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("file"))
    probes_a = ranged.select(F.col("max_key").alias("v"), F.lit(1).alias("kind"), "file")
    upto = Window.orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = starts.unionByName(probes_a).withColumn("_starts", F.sum(1 - F.col("kind")).over(upto)).where(
        F.col("kind") == 1).select("file", F.col("_starts").alias("a"))
    ends = ranged.select(F.col("max_key").alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("file"))
    probes_b = ranged.select(F.col("min_key").alias("v"), F.lit(0).alias("kind"), "file")
    b = ends.unionByName(probes_b).withColumn("_ends", F.sum("kind").over(upto)).where(
        F.col("kind") == 0).select("file", F.col("_ends").alias("b"))
    overlaps = a.join(b, "file").select("file", (F.col("a") - F.col("b") - 1).cast("bigint").alias("overlapping_files"))
    return files.join(overlaps, "file", "left").select(
        "file", "row_count", "min_key", "max_key",
        F.coalesce("overlapping_files", F.lit(0)).cast("bigint").alias("overlapping_files"))
