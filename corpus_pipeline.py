"""Prepares the documents table for language-model training, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run`` writes the result
of each stage as Parquet and gives the written copy to the next one.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yorumflow.llm.corpus import documents
from yorumflow.llm.decontaminate import benchmark_of, clean_documents
from yorumflow.llm.line_quality import good_documents, labels_of
from yorumflow.llm.pieces import default_model, encode_texts
from yorumflow.llm.secret_scan import without_secrets
from yorumflow.llm.simhash import keep_one_per_group
from yorumflow.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the line model rejects."""
    return good_documents(docs, labels_of(spark, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return clean_documents(docs, benchmark_of(spark, folder))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the piece ids of each text."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
