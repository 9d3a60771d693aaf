"""Role-based views: masked operator names and factory row scopes.

Spark has no notion of the current warehouse role, so the role is an
argument. These views shape what a role is shown; they do not stop anyone
who can read the underlying files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN = "ROLE_QUALITY_ADMIN"
ENGINEER = "ROLE_QUALITY_ENGINEER"
ANALYST = "ROLE_QUALITY_ANALYST"
AUDITOR = "ROLE_QUALITY_AUDITOR"

# Roles that see operator names in clear text.
NAME_READERS = [ADMIN, ENGINEER]

# Factory codes each role may see; the admin sees every factory, other roles none.
FACTORY_SCOPE = {ENGINEER: ["F001", "F002"], ANALYST: ["F001"]}

MASK = "REDACTED"


def masked(column: str, role: str) -> Column:
    """The column's value for roles allowed to read names, else the mask text (also for nulls)."""
    return F.col(column) if role in NAME_READERS else F.lit(MASK)


def mask_operator_names(roster: DataFrame, role: str) -> DataFrame:
    """The roster with ``operator_name`` masked unless the role may read names."""
    return roster.withColumn("operator_name", masked("operator_name", role))


def factory_scope(role: str, column: str) -> Column:
    """Row predicate of the factories a role may see (exact role names, unknown roles see none)."""
    if role == ADMIN:
        return F.lit(True)
    codes = FACTORY_SCOPE.get(role)
    if not codes:
        return F.lit(False)
    return F.col(column).isin(codes)


def visible_factories(dim_factory: DataFrame, role: str) -> DataFrame:
    """Factory dimension rows the role may see, unchanged."""
    return dim_factory.where(factory_scope(role, "factory_code"))


def scoped_defects(curated_defects: DataFrame, role: str) -> DataFrame:
    """Curated defects of the factories the role may see; the admin also sees null factories."""
    return curated_defects.where(factory_scope(role, "factory_id"))


def operator_quality_masked(curated_defects: DataFrame, roster: DataFrame, role: str) -> DataFrame:
    """Defect rows and counts per operator, with the roster name shown or masked by role.

    Aggregating first leaves one row per operator, so the roster join works on
    small inputs whatever the defect volume.
    """
    per_operator = curated_defects.groupBy("operator_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("defect_rows"),
        F.sum("defect_count").cast("bigint").alias("defect_count"))
    names = roster.select("operator_id", "operator_name").dropDuplicates(["operator_id"])
    joined = per_operator.join(names, "operator_id", "left")
    return joined.select("operator_id", masked("operator_name", role).alias("operator_name"),
                         "defect_rows", "defect_count")
