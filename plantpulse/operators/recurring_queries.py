"""Warehouse queries that recur with other values, by what they cost together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comments, texts and quoted names up to their end or that of the query, numbers, names, and any other character alone.
TOKEN = (r"""(--[^\n]*+|/\*(?s:.)*?(?:\*/|\z)|'(?:[^']++|'')*+(?:'|\z)|"[^"]*+(?:"|\z)|[0-9][\p{L}0-9_.]*+|[\p{L}_][\p{L}0-9_]*+|\S)""")
#: Stands for any literal, and between two tokens. Neither occurs in a query.
LITERAL, BETWEEN = "\x01", "\x02"


def query_shape(text: Column) -> Column:
    """A query without its values: equal for queries that differ in literals, lengths of value lists, comments, white space and case only."""
    def plain(token: Column) -> Column:
        return F.when(token.rlike("^['0-9]"), LITERAL).when(token.startswith('"'), token).otherwise(F.lower(token))

    tokens = F.filter(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(1)), lambda t: ~(t.startswith("--") | t.startswith("/*")))
    joined = F.array_join(F.transform(tokens, plain), BETWEEN)
    return F.regexp_replace(joined, f"{LITERAL}(?:{BETWEEN},{BETWEEN}{LITERAL})++", LITERAL)


def recurring_query_costs(query_log: DataFrame, database: str = "MFG_QUALITY_DW") -> DataFrame:
    """``query_id, query_text, runs, total_elapsed_time, bytes_scanned`` per shape that two or more queries of ``database`` have.

    The smallest id stands for its group; most expensive groups come first. Query texts
    can be long, so shapes are grouped by hash and only the texts shown travel.
    """
    queries = query_log.where(F.col("database_name") == database)
    groups = queries.groupBy(F.sha2(query_shape(F.col("query_text")), 256).alias("shape")).agg(
        F.min("query_id").alias("query_id"), F.count("*").alias("runs"), F.sum("total_elapsed_time").alias("total_elapsed_time"),
        F.sum("bytes_scanned").alias("bytes_scanned")).where("runs > 1").drop("shape")
    return groups.join(queries.select("query_id", "query_text"), "query_id").select(
        "query_id", "query_text", "runs", "total_elapsed_time", "bytes_scanned").orderBy(F.desc("total_elapsed_time"), "query_id")
