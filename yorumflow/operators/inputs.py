"""What every source job reads: usable pages plus the capture manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.operators.specs import doc_column

# Trendyol product links in listings are site-relative; this is the site
# they are resolved against.
TRENDYOL_SITE = "https://www.ty.example.com"


@dataclass
class Inputs:
    parsed: DataFrame      # one parsed usable response per (capture_id, url)
    captures: DataFrame    # one row per capture
    searches: DataFrame    # saved searches (Amazon, Trendyol listings)
    sources: DataFrame     # configured marketplaces and their base URLs
    trendyol_site: str = TRENDYOL_SITE

    def docs(self, source: str, kind: str) -> DataFrame:
        """(capture_id, url, doc, ok) of one page kind: the parsed fields, no body."""
        col = doc_column(source, kind)
        rows = self.parsed.where((F.col("source") == source) & (F.col("kind") == kind))
        return rows.select("capture_id", "url", F.col(col).alias("doc"),
                           F.coalesce(F.col("ok"), F.lit(True)).alias("ok"))

    @property
    def usable_urls(self) -> DataFrame:
        return self.parsed.select("capture_id", "url")

    def source_captures(self, source: str) -> DataFrame:
        """Captures of one source with that source's configured base URLs."""
        conf = self.sources.where(F.col("source") == source)
        return self.captures.where(F.col("source") == source).join(conf, "source", "inner")

    def search_captures(self, source: str) -> DataFrame:
        """Captures of a search-driven source with their search URL."""
        s = self.searches.where(F.col("source") == source).select(
            "search_id", F.col("url").alias("search_url"))
        return self.source_captures(source).join(s, "search_id", "inner")


def with_cutoffs(pages: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Pages with their capture's ``cutoff``, or as they are without cutoffs."""
    return pages if cutoffs is None else pages.join(cutoffs.select("capture_id", "cutoff"), "capture_id")


def attach_pages(plan: DataFrame, pages: DataFrame, cols=("doc", "ok")) -> DataFrame:
    """Planned (capture_id, url) rows matched exactly to usable responses."""
    return plan.join(pages.select("capture_id", "url", *cols), ["capture_id", "url"], "inner")
