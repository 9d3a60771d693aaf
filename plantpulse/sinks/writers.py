"""File sinks for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Keeps white space in codes, and tells null from empty text, when writing and when reading back.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": r"\N"}


def write_single_csv(report: DataFrame, path: str) -> None:
    """Write a small report as one CSV part file with a header into a new folder.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the upstream aggregation
    parallel and funnels only the final, already aggregated rows into the one
    writing task. Use it for reports, never for fact-sized data.
    """
    report.repartition(1).write.mode("error").options(header=True, **EXACT_TEXT).csv(path)
