"""Amazon: HTML listing walk -> product pages -> review walks -> records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.functions.dates import turkish_date
from yorumflow.operators.cutoff import leading_new
from yorumflow.operators.inputs import Inputs, attach_pages, with_cutoffs
from yorumflow.operators.pages import page_number, planned_rows, walk
from yorumflow.operators.records import SourceFlow, reject_rows
from yorumflow.schemas import NE
from yorumflow.session import materialize

SOURCE = "Amazon"



def site(inp: Inputs) -> DataFrame:
    """Per capture: the site base that relative links are appended to."""
    return inp.source_captures(SOURCE).select("capture_id", F.col("review_url").alias("site"))


def listing_pages(inp: Inputs) -> DataFrame:
    return inp.docs(SOURCE, "listing").withColumn("page_no", page_number(F.col("url"), "page"))


def listing_walk(inp: Inputs, listings: DataFrame | None = None):
    """Listing pages from 1 through the first with a disabled next control.

    Returns (kept pages, next page to capture for walks that never end).
    """
    listings = listing_pages(inp) if listings is None else listings
    by_page = listings.select("capture_id", "page_no", "url", F.col("doc.is_last").alias("ends"))
    kept, nxt = walk(by_page.drop("url"), ["capture_id"])
    kept = kept.join(by_page.select("capture_id", "page_no", "url"), ["capture_id", "page_no"])
    base = inp.search_captures(SOURCE).select("capture_id", "search_url")
    nxt = nxt.join(base, "capture_id").select(
        "capture_id", "page_no",
        F.concat(F.col("search_url"), F.lit("&page="), F.col("page_no").cast("string")).alias("url"))
    return kept.select("capture_id", "page_no", "url", "is_last"), nxt


def listing_root(inp: Inputs) -> DataFrame:
    return inp.search_captures(SOURCE).select(
        "capture_id", F.concat(F.col("search_url"), F.lit("&page=1")).alias("url"))


def products(inp: Inputs, listings: DataFrame, kept: DataFrame) -> DataFrame:
    """Product links of the walked listing pages, in document order."""
    pages = listings.join(kept.select("capture_id", "url"), ["capture_id", "url"])
    return pages.join(site(inp), "capture_id").select(
        "capture_id", F.col("page_no").alias("listing_page"), "site",
        F.posexplode("doc.hrefs").alias("product_pos", "href"),
    ).select(
        "capture_id", "listing_page", "product_pos", "href",
        F.concat(F.col("site"), F.lit("/"), F.col("href")).alias("product_url"),
    )


def review_links(inp: Inputs, prods: DataFrame) -> DataFrame:
    """The newest-first all-reviews link of each product; products without one drop out."""
    urls = prods.select("capture_id", F.col("product_url").alias("url")).distinct()
    pages = attach_pages(urls, inp.docs(SOURCE, "product"))
    found = pages.where(F.col("doc.has_link") & F.col("doc.href").isNotNull()).select(
        "capture_id", F.col("url").alias("product_url"), F.col("doc.href").alias("href"))
    return prods.drop("href").join(found, ["capture_id", "product_url"]).join(site(inp), "capture_id").select(
        "capture_id", "listing_page", "product_pos", "product_url",
        F.concat(F.col("site"), F.lit("/"), F.col("href"), F.lit("&sortBy=recent")).alias("review_link"),
    )


def review_pages(inp: Inputs, links: DataFrame) -> DataFrame:
    """Usable review pages of linked products, each parsed once."""
    m = F.regexp_extract(F.col("url"), r"^(.*)&pageNumber=(\d+)$", 1)
    pages = inp.docs(SOURCE, "reviews").withColumn("review_link", m).withColumn(
        "page_no", page_number(F.col("url"), "pageNumber"))
    wanted = links.select("capture_id", "review_link").distinct()
    return pages.join(wanted, ["capture_id", "review_link"])


def review_walk(parsed: DataFrame, links: DataFrame):
    """Per review link, pages 1 through the first without a bar or with a disabled last item."""
    ends = (~F.col("doc.has_bar")) | F.col("doc.is_last")
    by_page = parsed.select("capture_id", "review_link", "page_no", ends.alias("ends"))
    kept, nxt = walk(by_page, ["capture_id", "review_link"])
    kept = kept.join(parsed.select("capture_id", "review_link", "page_no", "url"),
                     ["capture_id", "review_link", "page_no"])
    nxt = nxt.select("capture_id", "review_link", "page_no",
                     F.concat(F.col("review_link"), F.lit("&pageNumber="), F.col("page_no").cast("string")).alias("url"))
    return kept.select("capture_id", "review_link", "page_no", "url", "is_last"), nxt


def required_text(c) -> F.Column:
    """Text of a required element: empty becomes NE (absence is a reject)."""
    return F.when(c == "", F.lit(NE)).otherwise(c)


def review_items(parsed: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reviews of the walked pages, and the pages that lack a required text.

    Pages with a ``cutoff`` give the reviews before the first that is not new.
    """
    pages = parsed.join(kept.select("capture_id", "url").distinct(), ["capture_id", "url"])
    missing = F.col("doc.total_rating").isNull() | F.col("doc.product_title").isNull()
    rejects = reject_rows(pages.where(missing), SOURCE, "url", F.lit(None), F.lit("missing_field"))
    b = F.col("b")
    key, day = turkish_date(b["date"])
    blocks = F.col("doc.blocks")
    if "cutoff" in pages.columns:
        blocks = leading_new(blocks, lambda e: turkish_date(e["date"])[0], lambda e: F.lit(False))
    items = pages.where(~missing).select(
        "capture_id", F.col("url").alias("page_url"),
        F.col("doc.total_rating").alias("total_rating"), F.col("doc.product_title").alias("product_title"),
        F.posexplode(blocks).alias("pos", "b"),
    ).select(
        "capture_id", "page_url", "pos",
        required_text(F.col("product_title")).alias("productTitle"),
        F.coalesce(b["commentTitle"], F.lit(NE)).alias("commentTitle"),
        F.coalesce(b["buyerName"], F.lit(NE)).alias("buyerName"),
        F.coalesce(b["date"], F.lit(NE)).alias("date"),
        F.coalesce(b["comment"], F.lit(NE)).alias("comment"),
        F.coalesce(b["votesLike"], F.lit(NE)).alias("votesLike"),
        F.lit(None).cast("string").alias("votesDislike"),
        F.coalesce(b["rating"], F.lit(NE)).alias("rating"),
        F.lit(None).cast("string").alias("buyerAge"),
        F.lit(None).cast("string").alias("seller"),
        F.coalesce(b["verification"], F.lit(NE)).alias("verification"),
        F.when(b["color"].isNull(), F.lit(NE)).otherwise(F.substring(b["color"], 7, 1 << 30)).alias("color"),
        F.lit(None).cast("string").alias("buyerLocation"),
        required_text(F.col("total_rating")).alias("totalRating"),
        F.col("page_url").alias("productURL"),
        b["date"].alias("raw_date"),
        key.alias("date_key"),
        day.alias("review_date"),
        F.lit(None).cast("string").alias("date_reject"),
        F.lit(None).cast("string").alias("field_reject"),
    )
    return items, rejects


def flow(inp: Inputs, full: bool = False) -> SourceFlow:
    listings = listing_pages(inp)
    lkept, lnext = listing_walk(inp, listings)
    prods = materialize(products(inp, listings, lkept))
    links = materialize(review_links(inp, prods))
    parsed = materialize(review_pages(inp, links))
    rkept, rnext = review_walk(parsed, links)
    rejects = review_items(parsed, rkept)[1]
    occurrences = rkept.select("capture_id", "review_link", F.col("url").alias("page_url")).join(
        links.select("capture_id", "review_link", "listing_page", "product_pos"), ["capture_id", "review_link"]
    ).drop("review_link")
    first_review = links.select(
        "capture_id", F.concat(F.col("review_link"), F.lit("&pageNumber=1")).alias("url"))
    planned = (
        planned_rows(listing_root(inp), SOURCE, "listing")
        .unionByName(planned_rows(lkept, SOURCE, "listing"))
        .unionByName(planned_rows(lnext, SOURCE, "listing"))
        .unionByName(planned_rows(prods.select("capture_id", F.col("product_url").alias("url")), SOURCE, "product"))
        .unionByName(planned_rows(first_review, SOURCE, "reviews"))
        .unionByName(planned_rows(rkept, SOURCE, "reviews"))
        .unionByName(planned_rows(rnext, SOURCE, "reviews"))
        .distinct()
    )
    plan_rows = (
        lkept.select("capture_id", "url", F.lit("listing").alias("kind"))
        .unionByName(prods.select("capture_id", F.col("product_url").alias("url"), F.lit("product").alias("kind")))
        .unionByName(rkept.select("capture_id", "url", F.lit("reviews").alias("kind")))
    )
    first_page = links.select("capture_id", "review_link", F.concat(F.col("review_link"), F.lit("&pageNumber=1")).alias("url"))
    page_products = first_page.unionByName(rkept.select("capture_id", "review_link", "url")) \
        .unionByName(rnext.select("capture_id", "review_link", "url")) \
        .select("capture_id", "url", F.col("review_link").alias("productURL"))
    parts = {"listings": listings, "listing_walk": lkept, "products": prods, "review_links": links,
             "review_pages": parsed, "review_walk": rkept, "page_products": page_products}
    return SourceFlow(SOURCE, lambda cutoffs: review_items(with_cutoffs(parsed, cutoffs), rkept)[0], occurrences, planned, rejects, take_while=True,
                      parts=parts, plan_rows=plan_rows)
