"""Integrity checks for keys and codes, and a per-column data quality scorecard.

Each check is an aggregation: repeated or null keys come from one
``groupBy`` with partial aggregation, orphans from a ``left_anti`` join of
the distinct child codes against the parent codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` that are null or occur on more than one row, with their row counts."""
    return (
        df.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("_key").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("_key").cast("string").alias("key_value"), F.col("row_count").cast("bigint"))
    )


def primary_key_violations(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Null or repeated identifiers for each (table, key column)."""
    parts = [key_violations(tables[t], t, c) for t, c in keys]
    return reduce(DataFrame.unionByName, parts)


def _code(df: DataFrame, columns: list[str]) -> Column:
    """A single text code; several columns are joined with |, null if any part is null."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    parts = [F.col(c).cast("string") for c in columns]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    return F.when(~any_null, F.concat_ws("|", *parts))


#: A name, the child's columns, the parent table and its columns.
Relationship = tuple[str, list[str], DataFrame, list[str]]


def orphans(child: DataFrame, relationships: list[Relationship]) -> DataFrame:
    """Non-null child codes with no exactly equal parent code, and how many child rows carry them, for all relationships of a table.

    The child is read once. Its codes are counted per relationship before they are
    shuffled, and all parents' codes are matched in one join.
    """
    codes = [F.struct(F.lit(name).alias("relationship"), _code(child, columns).alias("child_value")) for name, columns, _, _ in relationships]
    kids = child.select(F.explode(F.array(*codes)).alias("c")).select("c.*").where(F.col("child_value").isNotNull()).groupBy(
        "relationship", "child_value").agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
    parents = reduce(DataFrame.unionByName, [
        parent.select(F.lit(name).alias("relationship"), _code(parent, columns).alias("child_value")) for name, _, parent, columns in relationships])
    return kids.join(parents.distinct(), ["relationship", "child_value"], "left_anti")


def column_scorecard(df: DataFrame, table: str, invalid_rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows, nulls, distinct values and rule failures for every column of one table.

    The table is unpivoted into (column, value) pairs and aggregated twice:
    first per distinct value (map-side combined, so repeated values shrink
    before the shuffle), then per column. This counts exact distinct values
    for all columns in one pass instead of one distinct aggregation each.
    """
    invalid_rules = invalid_rules or {}
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (invalid_rules[c] if c in invalid_rules else F.lit(False)).alias("invalid"))
        for c in df.columns
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("invalid").cast("bigint")).alias("bad"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("invalid_count"),
    )
    return per_column.select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
                             "distinct_count", "invalid_count")
