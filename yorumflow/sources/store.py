"""The review store: the committed reviews of a run folder, and its delimited export.

Appending a run replaces the rows that the run stored before and no others, so
replaying a run after a failure leaves the store exactly as one successful run
would, even when the replay has fewer rows or none.  Readers see a run's old
rows or its new ones, never a mixture (see :mod:`yorumflow.sources.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.schemas import RECORD_COLUMNS, REVIEW_SCHEMA, STORE_SCHEMA
from yorumflow.sources.runs import RunFolder, exists, new_attempt, read_or_empty


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A store with all columns: a run folder, or a plain Parquet table of reviews.  A missing one is empty."""
    folder = RunFolder(path)
    return folder.read(spark, "reviews") if exists(spark, folder.log_path) else read_or_empty(spark, path, STORE_SCHEMA)


def open_store(spark: SparkSession, path: str, sources=None) -> DataFrame:
    """Stored reviews with the record schema; a missing store is an empty table."""
    df = read_store(spark, path)
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    return df.select(*REVIEW_SCHEMA.fieldNames())


def append_reviews(reviews: DataFrame, path: str, run_id: str | None = None,
                   max_rows: int | None = None, written_at=None) -> None:
    """Append reviews of one run or several, replacing what those runs stored before.

    ``run_id`` (when given) overrides the rows' run id, and clears that run if there are
    no rows; ``max_rows`` bounds rows per file and changes nothing else.  Rows that hold
    ``written_at`` keep it unless one is given.
    """
    df = reviews
    if run_id is not None:
        df = df.withColumn("run_id", F.lit(run_id))
    if written_at is not None or "written_at" not in df.columns:
        stamp = F.lit(written_at).cast("timestamp_ntz") if written_at is not None else F.localtimestamp()
        df = df.withColumn("written_at", stamp)
    folder, attempt = RunFolder(path), new_attempt()
    folder.write("reviews", df, attempt, max_rows)
    written = folder.read(df.sparkSession, "reviews", attempt).select("run_id").distinct() if run_id is None \
        else df.sparkSession.createDataFrame([(run_id,)], "run_id string")
    folder.record(written.withColumn("committed", F.lit(True)), attempt)


# Delimited export: quotes doubled inside quoted fields, NULL written as an
# unquoted empty field and the empty string as "".  On reading, a NUL
# character stands for NULL, so quoted empty fields stay empty strings.
EXPORT_WRITE_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8",
                        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EXPORT_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                       "nullValue": "\u0000"}


def export_reviews(store: DataFrame, source: str, path: str | None = None) -> DataFrame:
    """One source's stored records, 15 columns in order; optionally written as CSV."""
    rows = store.where(F.col("source") == source).select(*RECORD_COLUMNS)
    if path is not None:
        rows.write.mode("overwrite").options(**EXPORT_WRITE_OPTIONS).csv(path)
    return rows


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the record schema."""
    from yorumflow.schemas import RECORD_SCHEMA
    return spark.read.schema(RECORD_SCHEMA).options(**EXPORT_READ_OPTIONS).csv(path)


OPEN_STORE_SQL = """
SELECT productTitle, commentTitle, buyerName, date, comment, votesLike, votesDislike, rating, buyerAge, seller,
       verification, color, buyerLocation, totalRating, productURL, source, run_id, page_url, pos, date_key, review_date
FROM review_store
"""

# The export of HepsiBurada's stored records.
EXPORT_HEPSIBURADA_SQL = """
SELECT productTitle, commentTitle, buyerName, date, comment, votesLike, votesDislike, rating, buyerAge, seller,
       verification, color, buyerLocation, totalRating, productURL
FROM review_store WHERE source = 'HepsiBurada'
"""
