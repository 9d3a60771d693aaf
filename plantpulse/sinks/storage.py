"""Where jobs keep what they write, and how they replace it safely.

Outputs live under the shared folder that the session names, unless the caller
passes an explicit location. Tables are written to a fresh
versioned folder first and only then published, so a failed run leaves the
previous version readable.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


#: Session setting for the home of stored tables. They outlive the application, unlike what the checkpoint folder is for.
STORAGE_SETTING = "spark.plantpulse.storage.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder for outputs that the driver and all executors reach.

    The storage setting comes first, then ``spark.checkpoint.dir``. Without
    either, a local session gets a temporary folder, as its executors share the
    driver's disk; on a cluster the call fails.
    """
    sc = spark.sparkContext
    root = spark.conf.get(STORAGE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError(
            f"No output location: set {STORAGE_SETTING} or spark.checkpoint.dir to a folder all executors share, "
            "or pass an explicit output path"
        )
    root = tempfile.mkdtemp(prefix="plantpulse-")
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """A folder for one job's outputs under ``root`` or the shared folder."""
    base = root if root is not None else os.path.join(shared_root(spark), "plantpulse")
    return os.path.join(base, *parts)


def new_version_name() -> str:
    """A sortable, unique name for one write of a table."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def publish_table(spark: SparkSession, df: DataFrame, name: str, base_dir: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new version folder, then point table ``name`` at it.

    Readers of ``name`` see either the old or the new version, never a half
    written one. Earlier version folders are left in place for the caller's
    retention policy. Returns the table as stored.
    """
    if not _SAFE_NAME.match(name):
        raise ValueError(f"Not a plain table name: {name!r}")
    path = os.path.join(base_dir, name, new_version_name())
    writer = df.write.mode("error").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    point_table(spark, name, path, partition_by)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Register an external Parquet table at ``path``, or point the existing one there.

    An existing table moves in one catalog change, so it is never missing.
    Only a table with partitions or with other columns than before is made anew.
    """
    if not partition_by and spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a published table currently reads, or None if it is not published."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None
