"""Choosing the response the crawler would have used for each captured URL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ("capture_id", "source", "kind", "url", "attempt", "status", "body", "fetched_at")


@dataclass
class UsableResult:
    rows: DataFrame      # one usable response per (capture_id, url)
    rejects: DataFrame   # (capture_id, source, url, pos, reason) for URLs without one


def is_lenient(source, kind):
    """Trendyol review pages are read whatever their HTTP status."""
    return (source == "Trendyol") & (kind == "reviews")


def usable_flag(df: DataFrame):
    """Whether an attempt may be used at all."""
    lenient = is_lenient(F.col("source"), F.col("kind"))
    return F.when(lenient, F.col("body").isNotNull()).otherwise(F.coalesce(F.col("status") == 200, F.lit(False)))


def spread_by_url(responses: DataFrame) -> DataFrame:
    """Partition attempts by (capture_id, url), leaving the bodies of unusable attempts behind.

    The grouping below and joins by URL reuse this partitioning, so each usable body is
    shuffled once.  Adaptive execution sizes the partitions by their data.
    """
    return responses.withColumn("body", F.when(usable_flag(responses), F.col("body"))).repartition("capture_id", "url")


def usable_responses(responses: DataFrame) -> UsableResult:
    """Per (capture_id, url): the qualifying attempt with the smallest number.

    A qualifying attempt has HTTP 200; for Trendyol review pages it is any
    attempt with a body.  This is one shuffle keyed by (capture_id, url) (with
    the URL's source and kind carried as grouping keys) and no key can be hot,
    because a URL has only a handful of attempts.
    """
    cand = F.when(
        usable_flag(responses),
        F.struct(*[F.col(c) for c in ("attempt", "status", "body", "fetched_at")]),
    )
    # source and kind follow from the URL; keeping them as grouping keys lets
    # per-source filters downstream reach the scan below the aggregation.
    per_url = spread_by_url(responses).groupBy("capture_id", "source", "kind", "url").agg(F.min(cand).alias("pick"))
    rows = per_url.where(F.col("pick").isNotNull()).select(
        "capture_id",
        "source",
        "kind",
        "url",
        F.col("pick.attempt").alias("attempt"),
        F.col("pick.status").alias("status"),
        F.col("pick.body").alias("body"),
        F.col("pick.fetched_at").alias("fetched_at"),
    )
    rejects = per_url.where(F.col("pick").isNull()).select(
        "capture_id",
        "source",
        "url",
        F.lit(None).cast("int").alias("pos"),
        F.lit("no_usable_response").alias("reason"),
    )
    return UsableResult(rows=rows, rejects=rejects)


def usable_urls(responses: DataFrame) -> DataFrame:
    """Each URL with a usable response, once, without its body: enough for counting."""
    return responses.where(usable_flag(responses)).select("capture_id", "source", "kind", "url").distinct()


# The same choice stated as SQL over the raw table.
USABLE_RESPONSES_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM responses
  WHERE kind IN ('listing', 'product', 'reviews') AND capture_id IS NOT NULL AND source IS NOT NULL
    AND url IS NOT NULL AND attempt IS NOT NULL),
q AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, url ORDER BY attempt) AS rn
  FROM d
  WHERE CASE WHEN source = 'Trendyol' AND kind = 'reviews' THEN body IS NOT NULL
             ELSE coalesce(status = 200, false) END)
SELECT capture_id, source, kind, url, attempt, status, body, fetched_at FROM q WHERE rn = 1
"""
