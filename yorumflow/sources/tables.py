"""Declared-schema readers for the capture and state tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yorumflow import schemas as S


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared, not inferred, schema."""
    return spark.read.schema(schema).parquet(path)


@dataclass
class ScanResult:
    """Valid response rows, and the rows left out as malformed."""

    rows: DataFrame
    invalid: DataFrame


def scan_responses(spark: SparkSession, path: str, sources=None, report: Observation | None = None) -> ScanResult:
    """Read captured responses with a fixed schema, optionally for some sources.

    The source filter is a plain predicate, so it reaches the Parquet scan
    (and prunes partitions when the table is partitioned by source).  Rows
    whose kind is unknown or whose capture id, source, url or attempt is
    NULL are set aside instead of failing later parsing.  With ``report``, reading ``rows``
    also counts both kinds, as ``n_valid`` and ``n_invalid``; filters set on the
    result then no longer reach the Parquet scan.
    """
    df = read_table(spark, path, S.RESPONSES_SCHEMA)
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    valid = (
        F.col("kind").isin(list(S.PAGE_KINDS))
        & F.col("capture_id").isNotNull()
        & F.col("source").isNotNull()
        & F.col("url").isNotNull()
        & F.col("attempt").isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    seen = df if report is None else df.observe(report, F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_invalid"))
    return ScanResult(rows=seen.where(valid), invalid=df.where(~valid))


@dataclass
class CaptureTables:
    """The input tables of one capture store, read lazily from one folder.

    ``root`` holds ``responses``, ``captures``, ``searches``, ``cutoffs``,
    ``sources`` and ``review_store`` as Parquet.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @cached_property
    def responses(self) -> DataFrame:
        return scan_responses(self.spark, self.path("responses")).rows

    @cached_property
    def captures(self) -> DataFrame:
        """One row per capture: announced-twice captures are identical copies."""
        return read_table(self.spark, self.path("captures"), S.CAPTURES_SCHEMA).dropDuplicates(["capture_id"])

    @cached_property
    def searches(self) -> DataFrame:
        return read_table(self.spark, self.path("searches"), S.SEARCHES_SCHEMA)

    @cached_property
    def cutoffs(self) -> DataFrame:
        return read_table(self.spark, self.path("cutoffs"), S.CUTOFFS_SCHEMA)

    @cached_property
    def sources(self) -> DataFrame:
        return read_table(self.spark, self.path("sources"), S.SOURCES_SCHEMA)

    @cached_property
    def review_store(self) -> DataFrame:
        return read_table(self.spark, self.path("review_store"), S.STORE_SCHEMA)

    @cached_property
    def tracked_captures(self) -> DataFrame:
        """Earlier crawls of a fixed list of models, one row each."""
        columns = "capture_id string, source string, as_of date, started_at timestamp_ntz, finished_at timestamp_ntz"
        return read_table(self.spark, self.path("tracked_captures"), columns).dropDuplicates(["capture_id"])

    @cached_property
    def tracked_reviews(self) -> DataFrame:
        """What the tracked crawls stored; ``run_id`` is the capture."""
        return read_table(self.spark, self.path("tracked_reviews"), S.STORE_SCHEMA)


SCAN_RESPONSES_SQL = """
SELECT capture_id, source, kind, url, attempt, status, body, fetched_at FROM responses
WHERE kind IN ('listing', 'product', 'reviews') AND capture_id IS NOT NULL AND source IS NOT NULL
  AND url IS NOT NULL AND attempt IS NOT NULL
"""
