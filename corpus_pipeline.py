"""The corpus pipeline: from raw documents to a training mix.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns the documents it keeps. All stages but
the last return the columns of ``docs``. ``run`` writes every stage's result to
the shared folder and hands it to the next from there, so a lost executor costs
part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.llm.common import read, stored
from plantpulse.llm.decontamination import without_benchmark
from plantpulse.llm.minhash import without_near_duplicates
from plantpulse.llm.mixing import mixed_documents
from plantpulse.llm.pii import sanitised
from plantpulse.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return good_documents(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    return sanitised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
