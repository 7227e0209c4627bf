"""From per-page review items to 15-column records.

Every source produces the same intermediate shape:

* ``items``: one row per review on a parsed page, keyed by
  (capture_id, page_url, pos), with the record fields the page itself
  carries, ``date_key``/``review_date`` and two reject columns:
  ``date_reject`` (checked before the new-review rule) and ``field_reject``
  (checked after it, only on rows that would reach the output);
* ``occurrences``: one row per listing occurrence that planned a page, keyed
  by (capture_id, page_url), with the fields copied from the listing.

:func:`assemble` applies the rule, the reject checks and the occurrence join.
The new-review rule runs on page rows *before* the occurrence join, so a
product listed twice never mixes two copies of a page in one window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.operators import cutoff as C
from yorumflow.schemas import NA, RECORD_COLUMNS, REVIEW_SCHEMA

PAGE_KEYS = ["capture_id", "page_url"]

# Record fields each source never provides; they are written as the n/a marker.
NEVER_PROVIDED = {
    "HepsiBurada": ("commentTitle",),
    "Amazon": ("votesDislike", "buyerAge", "seller", "buyerLocation"),
    "N11": ("votesDislike", "buyerAge", "seller", "verification", "color", "buyerLocation", "totalRating"),
    "Trendyol": ("votesDislike", "buyerAge", "color", "buyerLocation", "totalRating"),
}


def fill_markers(df: DataFrame, source: str) -> DataFrame:
    """Write the n/a marker into the fields ``source`` never provides."""
    for c in NEVER_PROVIDED.get(source, ()):
        df = df.withColumn(c, F.lit(NA))
    return df

# How an ingest run decides which reviews are new.
RULE_NONE = "none"          # no cutoff filtering
RULE_PARITY = "parity"      # the source's crawler rule
RULE_LEADING = "leading"    # per page, the reviews before the first old one, for every source
RULE_COMPLETE = "complete"  # every review after the cutoff and before the run day


@dataclass
class SourceFlow:
    source: str
    items_of: Callable[[DataFrame | None], DataFrame]   # review items; given cutoffs per capture, the leading new ones
    occurrences: DataFrame
    planned: DataFrame          # capture_id, source, kind, url
    page_rejects: DataFrame     # capture_id, source, url, pos, reason
    take_while: bool            # crawler stops a page at the first old review
    parts: dict = field(default_factory=dict)   # named intermediate tables
    plan_rows: DataFrame | None = None          # planned (capture_id, url, kind), repeats kept

    @cached_property
    def items(self) -> DataFrame:
        """Every review on the planned pages."""
        return self.items_of(None)


def reject_rows(df: DataFrame, source: str, url_col: str, pos_col, reason_col) -> DataFrame:
    pos = F.col(pos_col) if isinstance(pos_col, str) else pos_col
    reason = F.col(reason_col) if isinstance(reason_col, str) else reason_col
    return df.select(
        "capture_id",
        F.lit(source).alias("source"),
        F.col(url_col).alias("url"),
        pos.cast("int").alias("pos"),
        reason.alias("reason"),
    )


def sound_items(items: DataFrame, rule: str) -> DataFrame:
    """Items whose date is not rejected; without a rule, an unreadable day that still compares as text stays too."""
    return items.where(F.col("date_reject").isNull() | (F.lit(rule == RULE_NONE) & F.col("date_key").isNotNull()))


def assemble(flow: SourceFlow, rule: str = RULE_NONE, cutoffs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the new-review rule, reject checks and the listing join.

    ``cutoffs`` holds capture_id, as_of and cutoff, a row per capture.
    Returns (records with the 21 review columns, item rejects).
    """
    date_rejects = reject_rows(flow.items.where(F.col("date_reject").isNotNull()),
                               flow.source, "page_url", "pos", "date_reject")
    if rule == RULE_LEADING or (rule == RULE_PARITY and flow.take_while):
        ok = sound_items(flow.items_of(cutoffs), rule)
    else:
        ok = sound_items(flow.items, rule)
        if rule != RULE_NONE:
            ok = ok.join(cutoffs, "capture_id").where(F.col("date_key") > C.cutoff_text(F.col("cutoff")))
        if rule == RULE_COMPLETE:  # a NULL day is dropped
            ok = ok.where((F.col("review_date") > F.col("cutoff")) & (F.col("review_date") < F.col("as_of")))
    field_rejects = reject_rows(ok.where(F.col("field_reject").isNotNull()),
                                flow.source, "page_url", "pos", "field_reject")
    ok = ok.where(F.col("field_reject").isNull())

    occ = flow.occurrences
    filled = [c for c in occ.columns if c in RECORD_COLUMNS]
    occ = occ.select(*PAGE_KEYS, *[F.col(c).alias(f"_occ_{c}") for c in filled])
    joined = ok.join(occ, PAGE_KEYS, "inner")
    cols = []
    for c in RECORD_COLUMNS:
        cols.append((F.col(f"_occ_{c}") if c in filled else F.col(c)).cast("string").alias(c))
    records = joined.select(
        *cols,
        F.lit(flow.source).alias("source"),
        F.col("capture_id").alias("run_id"),
        "page_url",
        F.col("pos").cast("int").alias("pos"),
        "date_key",
        "review_date",
    )
    return conform(fill_markers(records, flow.source)), date_rejects.unionByName(field_rejects)


def conform(df: DataFrame) -> DataFrame:
    """Select the 21 review columns in order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])
