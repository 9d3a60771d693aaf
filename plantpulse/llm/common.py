"""Helpers the corpus operators share: input columns, stored intermediates, text keys, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.sinks.storage import shared_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table under a data folder; the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder path below the one that the driver and all executors share."""
    return f"{shared_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read back.

    Cuts the lineage with files that outlive any executor, and gives the
    optimizer the table's true size for its choice of join.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """128-bit key of a text. Results that depend on the text alone are joined by it, so that null or
    repeated ids do no harm and exact copies share their work."""
    return F.unhex(F.md5(text.cast("binary")))


def nested(docs: DataFrame) -> DataFrame:
    """``row, key``: each row of ``docs`` whole in one column, with the key of its text.

    Columns joined beside ``row`` can't clash with those inside; ``row.*`` restores them.
    """
    return docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
