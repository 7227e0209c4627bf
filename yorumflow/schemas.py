"""Declared schemas and shared constants of the review data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Missing-value markers of the review record: a field the source never
# provides, and a field this particular review lacks.
NA = "n/a"
NE = "NE"

# Cutoff used when a source has no state yet.
DEFAULT_CUTOFF = "1900-01-01"

# The four marketplaces that carry data.
SOURCES = ("HepsiBurada", "Amazon", "N11", "Trendyol")

# The review record, in its fixed column order.
RECORD_COLUMNS = (
    "productTitle", "commentTitle", "buyerName", "date", "comment",
    "votesLike", "votesDislike", "rating", "buyerAge", "seller",
    "verification", "color", "buyerLocation", "totalRating", "productURL",
)

# Columns that follow the record in review tables.
REVIEW_EXTRA = (
    ("source", T.StringType()),
    ("run_id", T.StringType()),
    ("page_url", T.StringType()),
    ("pos", T.IntegerType()),
    ("date_key", T.StringType()),
    ("review_date", T.DateType()),
)

REVIEW_COLUMNS = RECORD_COLUMNS + tuple(n for n, _ in REVIEW_EXTRA)


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORD_SCHEMA = _struct([(c, T.StringType()) for c in RECORD_COLUMNS])
REVIEW_SCHEMA = _struct([(c, T.StringType()) for c in RECORD_COLUMNS] + list(REVIEW_EXTRA))
STORE_SCHEMA = _struct(
    [(c, T.StringType()) for c in RECORD_COLUMNS]
    + list(REVIEW_EXTRA)
    + [("written_at", T.TimestampNTZType())]
)

RESPONSES_SCHEMA = _struct([
    ("capture_id", T.StringType()),
    ("source", T.StringType()),
    ("kind", T.StringType()),
    ("url", T.StringType()),
    ("attempt", T.IntegerType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
    ("fetched_at", T.TimestampNTZType()),
])

CAPTURES_SCHEMA = _struct([
    ("capture_id", T.StringType()),
    ("source", T.StringType()),
    ("search_id", T.LongType()),
    ("as_of", T.DateType()),
    ("started_at", T.TimestampNTZType()),
    ("finished_at", T.TimestampNTZType()),
    ("path", T.StringType()),
])

SEARCHES_SCHEMA = _struct([
    ("search_id", T.LongType()),
    ("source", T.StringType()),
    ("query", T.StringType()),
    ("url", T.StringType()),
    ("created_at", T.TimestampNTZType()),
])

CUTOFFS_SCHEMA = _struct([
    ("source", T.StringType()),
    ("run_id", T.StringType()),
    ("cutoff", T.DateType()),
])

SOURCES_SCHEMA = _struct([
    ("source", T.StringType()),
    ("listing_url", T.StringType()),
    ("review_url", T.StringType()),
    ("page_size", T.IntegerType()),
    ("query_page", T.IntegerType()),
])

REJECTS_SCHEMA = _struct([
    ("capture_id", T.StringType()),
    ("source", T.StringType()),
    ("url", T.StringType()),
    ("pos", T.IntegerType()),
    ("reason", T.StringType()),
])

PENDING_SCHEMA = _struct([
    ("capture_id", T.StringType()),
    ("source", T.StringType()),
    ("kind", T.StringType()),
    ("url", T.StringType()),
    ("reason", T.StringType()),
])

PAGE_KINDS = ("listing", "product", "reviews")
