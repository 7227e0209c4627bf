"""Keeping a review store in order: repair after stopped or repeated crawls, and import of comment files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.functions import dates as D
from yorumflow.schemas import NE, RECORD_COLUMNS
from yorumflow.sources.store import EXPORT_READ_OPTIONS, append_reviews, read_export


@dataclass
class Repaired:
    """The rows that belong in a store, and the others with their ``reason``."""

    kept: DataFrame
    quarantined: DataFrame


def repair_store(store: DataFrame, captures: DataFrame) -> Repaired:
    """Keep what the latest write of each finished capture stored; quarantine every other row.

    A row's ``run_id`` names its capture, and the rows of one write share ``written_at``.  Reasons are
    ``unknown_capture``, ``unfinished`` and ``superseded``.  Repeated rows of a write all stay, and repairing
    the kept rows again changes nothing.  Rows meet only a small table with a line per run.
    """
    known = captures.groupBy(F.col("capture_id").alias("run_id")).agg(F.max("finished_at").isNotNull().alias("finished"))
    runs = store.groupBy("run_id").agg(F.max("written_at").alias("latest")).join(known, "run_id", "left")
    reason = (
        F.when(F.col("finished").isNull(), F.lit("unknown_capture"))
        .when(~F.col("finished"), F.lit("unfinished"))
        .when(F.col("written_at") < F.col("latest"), F.lit("superseded"))
    )
    judged = store.join(runs, "run_id").withColumn("reason", reason)
    return Repaired(judged.where(F.col("reason").isNull()).select(*store.columns),
                    judged.where(F.col("reason").isNotNull()).select(*store.columns, "reason"))


def _dated(source: str, raw) -> tuple:
    """The date key and day that a source's own rule reads from a stored date; a NULL key is a rejected date."""
    if source == "Amazon":
        return D.turkish_date(F.when(raw != NE, raw))
    if source == "N11":
        return D.dayfirst_date(raw)
    return D.iso_timestamp(raw)[:2] if source == "Trendyol" else D.iso_day(raw)


def has_record_header(spark: SparkSession, path: str) -> bool:
    """Whether a comment file names the 15 record columns in order."""
    return spark.read.options(**EXPORT_READ_OPTIONS).csv(path).columns == list(RECORD_COLUMNS)


def import_reviews(spark: SparkSession, files: dict[str, str], store: str) -> list[str]:
    """Load one comment file per source, as :func:`~yorumflow.sources.store.export_reviews` writes them, into a store.

    Every file is a run of its own, named after the source and the file, so importing it again replaces its rows.
    A date that the source's rule rejects leaves the row without a date key.  Files with another header are
    rejected whole; their sources are returned.
    """
    rejected = []
    for source, path in files.items():
        if not has_record_header(spark, path):
            rejected.append(source)
            continue
        key, day = _dated(source, F.col("date"))
        rows = read_export(spark, path).select("*", F.lit(source).alias("source"), F.lit(None).alias("page_url"), F.lit(None).alias("pos"),
                                               key.alias("date_key"), day.alias("review_date"))
        append_reviews(rows, store, run_id=f"import-{source}-{path.rstrip('/').rsplit('/', 1)[-1]}")
    return rejected
