"""Cleaning of the raw defect and production logs.

Each cleaning step is a narrow transformation (no shuffle): text columns get
their missing-value tokens nulled, times and counts are parsed, incomplete
rows are dropped and negative measures clipped. The same classification
drives the quarantine side output, so every raw row lands in exactly one of
the curated table or the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantpulse.functions.parsing import (
    clip_non_negative,
    date_key,
    is_missing,
    null_if_missing,
    parse_date_text,
    parse_instant,
    parse_whole_number,
)
from plantpulse.sources.tables import RAW_DEFECT_COLUMNS, RAW_PRODUCTION_COLUMNS, require_columns

REJECT_BAD_EVENT_TS = "bad_event_ts"
REJECT_MISSING_LINE = "missing_line_id"
REJECT_BAD_DEFECT_COUNT = "bad_defect_count"


def null_missing_text(df: DataFrame) -> DataFrame:
    """Null the missing-value tokens in every text column, keeping column order."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df
    return df.withColumns({c: null_if_missing(c) for c in text_cols})


def _as_text(df: DataFrame, name: str) -> Column:
    return F.col(name) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast("string")


def _parsed_instant(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, StringType):
        return parse_instant(name)
    return F.col(name).cast("timestamp")


def _parsed_count(df: DataFrame, name: str) -> Column:
    return parse_whole_number(_as_text(df, name))


def curate_defects(raw: DataFrame, source: str = "defect_log") -> DataFrame:
    """Clean raw defect rows.

    Parses ``event_ts`` (ISO 8601, offsets converted to UTC) and
    ``defect_count`` (whole numbers only), drops rows with no time, line or
    count, clips negative counts to 0 and adds the UTC ``date_key``. A null
    factory survives; repeated rows stay. Columns keep their input order with
    ``date_key`` appended.
    """
    require_columns(raw, RAW_DEFECT_COLUMNS, source)
    df = null_missing_text(raw)
    df = df.withColumns({
        "event_ts": _parsed_instant(raw, "event_ts"),
        "defect_count": _parsed_count(raw, "defect_count"),
    })
    df = df.where(F.col("event_ts").isNotNull() & F.col("line_id").isNotNull() & F.col("defect_count").isNotNull())
    return df.withColumns({
        "defect_count": clip_non_negative("defect_count"),
        "date_key": date_key("event_ts"),
    })


def curate_production(raw: DataFrame, source: str = "production_log") -> DataFrame:
    """Clean raw production reports.

    Parses ``event_date`` (a date, or a date with a time whose UTC date is
    taken) and ``units_produced``, drops rows with no date, line or units,
    clips negative units to 0 and adds ``date_key``.
    """
    require_columns(raw, RAW_PRODUCTION_COLUMNS, source)
    df = null_missing_text(raw)
    ev = parse_date_text("event_date") if isinstance(raw.schema["event_date"].dataType, StringType) \
        else F.to_date(F.col("event_date"))
    df = df.withColumns({"event_date": ev, "units_produced": _parsed_count(raw, "units_produced")})
    df = df.where(F.col("event_date").isNotNull() & F.col("line_id").isNotNull()
                  & F.col("units_produced").isNotNull())
    return df.withColumns({
        "units_produced": clip_non_negative("units_produced"),
        "date_key": date_key("event_date"),
    })


def defect_reject_reason(raw: DataFrame) -> Column:
    """The first cleaning rule a raw defect row fails, or null if it is kept."""
    ts_text = null_if_missing(_as_text(raw, "event_ts"))
    count_text = null_if_missing(_as_text(raw, "defect_count"))
    return (
        F.when(_parsed_instant(raw, "event_ts").isNull() | ts_text.isNull(), F.lit(REJECT_BAD_EVENT_TS))
        .when(is_missing(_as_text(raw, "line_id")), F.lit(REJECT_MISSING_LINE))
        .when(parse_whole_number(count_text).isNull(), F.lit(REJECT_BAD_DEFECT_COUNT))
    )


def quarantine_defects(raw: DataFrame, source: str = "defect_log") -> DataFrame:
    """Raw defect rows that cleaning drops, as stored, with the first failing rule.

    Together with :func:`curate_defects` this partitions the input: every row
    is either curated or quarantined.
    """
    require_columns(raw, RAW_DEFECT_COLUMNS, source)
    return raw.withColumn("reject_reason", defect_reject_reason(raw)).where(F.col("reject_reason").isNotNull())


def latest_defect_versions(raw: DataFrame) -> DataFrame:
    """One raw row per ``defect_event_id``: the version with the latest ``ingested_at``.

    Rows equal in id and ingestion time are copies, so any one of them stays.
    The ranking window is partitioned by id; a re-sent id has a handful of
    versions, so no partition grows with the data.
    """
    w = Window.partitionBy("defect_event_id").orderBy(F.col("ingested_at").desc())
    return raw.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def dedup_defect_events(raw: DataFrame) -> DataFrame:
    """Latest version of each defect event, then cleaned as :func:`curate_defects`."""
    return curate_defects(latest_defect_versions(raw))
