"""Fetch monitoring: how well captures were fetched, and what arrived late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yorumflow.sources.responses import usable_flag


#: One fetch attempt; rows equal in these are copies.
ATTEMPT = ["capture_id", "url", "attempt"]


def _local_micros(stamp: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970, whatever the session's time zone."""
    days = F.date_diff(stamp.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(stamp)) * 3600 + F.minute(stamp) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), stamp) * 1_000_000).cast("long")


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per source and page kind: attempts, retries, timeouts and URLs never usable.

    Exact duplicate rows count once.  One aggregation per URL, then one per
    (source, kind), both with map-side partial aggregation.
    """
    r = responses.select("source", "kind", "capture_id", "url", "attempt", "status", usable_flag(responses).alias("usable")) \
        .dropDuplicates(ATTEMPT)  # page bodies stay out of the shuffle
    per_url = r.groupBy("source", "kind", "capture_id", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(((F.col("attempt") == 1) & F.coalesce(F.col("status") == 200, F.lit(False))).cast("int")).alias("first_ok"),
        F.max(F.col("usable").cast("int")).alias("usable"),
        F.sum(F.col("status").isNull().cast("long")).alias("timeouts"),
    )
    out = per_url.groupBy("source", "kind").agg(
        F.sum("n").cast("long").alias("n_attempts"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("first_ok").cast("long").alias("n_first_ok"),
        F.sum((F.col("n") > 1).cast("long")).alias("n_retried"),
        F.sum("timeouts").cast("long").alias("n_timeouts"),
        F.sum((F.col("usable") == 0).cast("long")).alias("n_unusable"),
    )
    return out.withColumn("ok_share", F.col("n_first_ok") / F.col("n_urls"))


FETCH_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
u AS (
  SELECT source, kind, capture_id, url, count(*) AS n,
         max(CASE WHEN attempt = 1 AND status = 200 THEN 1 ELSE 0 END) AS first_ok,
         max(CASE WHEN (CASE WHEN source = 'Trendyol' AND kind = 'reviews' THEN body IS NOT NULL
                             ELSE coalesce(status = 200, false) END) THEN 1 ELSE 0 END) AS usable,
         sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS timeouts
  FROM d GROUP BY source, kind, capture_id, url)
SELECT source, kind,
       CAST(sum(n) AS BIGINT) AS n_attempts,
       CAST(count(*) AS BIGINT) AS n_urls,
       CAST(sum(first_ok) AS BIGINT) AS n_first_ok,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_retried,
       CAST(sum(timeouts) AS BIGINT) AS n_timeouts,
       CAST(sum(CASE WHEN usable = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_unusable,
       sum(first_ok) / count(*) AS ok_share
FROM u GROUP BY source, kind
"""


def late_responses(responses: DataFrame, captures: DataFrame) -> DataFrame:
    """Attempts recorded after their (finished) capture ended, with the delay in seconds."""
    r = responses.select("capture_id", "url", "attempt", "status", "fetched_at").dropDuplicates(ATTEMPT)
    caps = captures.dropDuplicates(["capture_id"]).where(F.col("finished_at").isNotNull()) \
        .select("capture_id", "finished_at")
    late = r.join(caps, "capture_id").where(F.col("fetched_at") > F.col("finished_at"))
    micros = _local_micros(F.col("fetched_at")) - _local_micros(F.col("finished_at"))
    return late.select("capture_id", "url", "attempt", "status", "fetched_at", "finished_at",
                       F.floor(micros / 1_000_000).cast("long").alias("late_seconds"))


LATE_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
c AS (SELECT DISTINCT capture_id, finished_at FROM captures WHERE finished_at IS NOT NULL)
SELECT d.capture_id, d.url, d.attempt, d.status, d.fetched_at, c.finished_at,
       CAST(floor((epoch_us(d.fetched_at) - epoch_us(c.finished_at)) / 1000000) AS BIGINT) AS late_seconds
FROM d JOIN c ON d.capture_id = c.capture_id
WHERE d.fetched_at > c.finished_at
"""
