"""Fact-to-dimension lookups: by code, and by code plus validity interval.

Spark picks the join from the dimension's size: it is broadcast while small, and
shuffled beyond that, where adaptive execution splits the partitions of hot codes
(one machine can carry a tenth of all rows). Lookups never drop or repeat fact rows when the dimension has
one row per code (or one valid version per instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_by_code(facts: DataFrame, dim: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join dimension columns onto facts on equal codes (nulls never match)."""
    return facts.join(dim, keys, how)


def attach_valid_version(facts: DataFrame, versions: DataFrame, fact_codes: list[str], version_codes: list[str],
                         at: str, take: dict[str, str]) -> DataFrame:
    """Attach columns of the version whose [effective_from, effective_to) contains ``at``.

    ``take`` maps version columns to output names. A null instant or code, or
    no valid version, gives nulls; each fact keeps exactly one row because
    versions of one code do not overlap.
    """
    v = versions.select(
        *[F.col(c).alias(f"_v_{c}") for c in version_codes],
        F.col("effective_from").alias("_v_from"), F.col("effective_to").alias("_v_to"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    cond = None
    for fc, vc in zip(fact_codes, version_codes):
        c = facts[fc] == v[f"_v_{vc}"]
        cond = c if cond is None else cond & c
    cond = cond & (facts[at] >= v["_v_from"]) & (v["_v_to"].isNull() | (facts[at] < v["_v_to"]))
    joined = facts.join(v, cond, "left")
    return joined.drop(*[f"_v_{c}" for c in version_codes], "_v_from", "_v_to")
