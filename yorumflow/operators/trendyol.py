"""Trendyol: search listings -> review keys -> planned review pages -> records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.functions.dates import iso_timestamp
from yorumflow.operators.cutoff import leading_new
from yorumflow.operators.inputs import Inputs, attach_pages, with_cutoffs
from yorumflow.operators.pages import int_range, page_number, planned_rows
from yorumflow.operators.records import SourceFlow, reject_rows
from yorumflow.session import materialize

SOURCE = "Trendyol"
DEFAULT_QUERY_PAGE = 21
PAGE_CAP = 100
FAILED_PAGE_COUNT = 3
REVIEW_QUERY = "&storefrontId=1&culture=tr-TR&order=5&page="


def listing_plan(searches: DataFrame, sources: DataFrame, query_page: int | None = None) -> DataFrame:
    """Pages 1..query_page-1 of every Trendyol search."""
    conf = sources.where(F.col("source") == SOURCE).select("source", "query_page")
    bound = F.lit(query_page) if query_page is not None else F.coalesce(F.col("query_page"), F.lit(DEFAULT_QUERY_PAGE))
    s = searches.where(F.col("source") == SOURCE).join(conf, "source", "left")
    return s.select("search_id", "url", F.explode(int_range(F.lit(1), bound - 1)).alias("page_no")).select(
        "search_id", "page_no", F.concat(F.col("url"), F.lit("&pi="), F.col("page_no").cast("string")).alias("url"))


def capture_listing_plan(inp: Inputs) -> DataFrame:
    caps = inp.source_captures(SOURCE).select("capture_id", "search_id")
    return caps.join(listing_plan(inp.searches, inp.sources), "search_id").select("capture_id", "page_no", "url")


def listing_pages(inp: Inputs) -> DataFrame:
    return inp.docs(SOURCE, "listing").withColumn("page_no", page_number(F.col("url"), "pi"))


def products(inp: Inputs, listings: DataFrame) -> DataFrame:
    return listings.where("ok").select(
        "capture_id", F.col("page_no").alias("listing_page"),
        F.posexplode("doc.result.products").alias("product_pos", "p"),
    ).select(
        "capture_id", "listing_page", "product_pos", F.col("p.name").alias("name"),
        F.concat(F.lit(inp.trendyol_site), F.col("p.url")).alias("product_url"),
    )


def content_id(url) -> F.Column:
    """Text after the last '-' up to the first '?boutiqueId'; without it, up to one before the end."""
    n = F.length(url)
    rev_dash = F.instr(F.reverse(url), "-")
    start = F.when(rev_dash == 0, F.lit(0)).otherwise(n - rev_dash + 1)  # 0-based start
    idx = F.instr(url, "?boutiqueId") - 1
    end = F.when(idx >= 0, idx).otherwise(n - 1)
    return F.when(end > start, F.substring(url, start + 1, end - start)).otherwise(F.lit(""))


def merchant_id(url) -> F.Column:
    """Text after the last '='; the whole URL when there is none."""
    return F.substring_index(url, "=", -1)


def review_keys(inp: Inputs, prods: DataFrame) -> DataFrame:
    conf = inp.source_captures(SOURCE).select("capture_id", F.col("review_url").alias("base"))
    keyed = prods.join(conf, "capture_id").select(
        "capture_id", "listing_page", "product_pos", "name", "product_url", "base",
        content_id(F.col("product_url")).alias("content_id"),
        merchant_id(F.col("product_url")).alias("merchant_id"),
    )
    return keyed.withColumn(
        "review_base",
        F.concat(F.col("base"), F.col("content_id"), F.lit("?merchantId="), F.col("merchant_id"), F.lit(REVIEW_QUERY)),
    ).withColumn("review_url_page0", F.concat(F.col("review_base"), F.lit("0"))).drop("base")


def review_pages(inp: Inputs, urls: DataFrame) -> DataFrame:
    """Review pages decoded as they are (no markup removal), each once."""
    return attach_pages(urls.select("capture_id", "url").distinct(), inp.docs(SOURCE, "reviews"))


def review_plan(keys: DataFrame, page0: DataFrame, full: bool = False) -> DataFrame:
    """Page 0 always; then the crawler's page choice from page 0's total.

    n is ``totalPages`` when page 0's in-body status is 200, else 3.  The
    crawler then reads 1..99 when n > 100 and 2..n-2 otherwise; ``full``
    plans 0..min(n, 100)-1.  A page 0 without a usable response plans only
    itself.
    """
    p0 = page0.select("capture_id", F.col("url").alias("review_url_page0"),
                      F.when(F.col("ok") & (F.col("doc.statusCode") == 200),
                             F.coalesce(F.col("doc.result.productReviews.totalPages"), F.lit(0)))
                      .otherwise(F.lit(FAILED_PAGE_COUNT)).alias("n"))
    k = keys.join(p0, ["capture_id", "review_url_page0"], "left")
    n = F.col("n")

    def full_range(p):
        return (p == 0) | (p < F.least(n, F.lit(PAGE_CAP)))

    def crawler_range(p):
        return (p == 0) | F.when(n > PAGE_CAP, (p >= 1) & (p <= PAGE_CAP - 1)).otherwise((p >= 2) & (p <= n - 2))

    pages = F.when(n.isNull(), F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.lit(PAGE_CAP - 1)), full_range if full else crawler_range))
    return k.select("capture_id", "listing_page", "product_pos", "review_base", F.explode(pages).alias("page_no")).select(
        "capture_id", "listing_page", "product_pos", "page_no",
        F.concat(F.col("review_base"), F.col("page_no").cast("string")).alias("url"))


def ok_payloads(pages: DataFrame) -> DataFrame:
    """Decoded review pages whose in-body status is 200."""
    return pages.where(F.col("ok") & (F.col("doc.statusCode") == 200))


def review_items(pages: DataFrame) -> DataFrame:
    """The reviews of each page; pages with a ``cutoff`` give those before the first that is not new."""
    c = F.col("c")
    key, day, reason = iso_timestamp(c["commentDateISOtype"])
    content = F.col("doc.result.productReviews.content")
    if "cutoff" in pages.columns:
        content = leading_new(content, lambda e: iso_timestamp(e["commentDateISOtype"])[0],
                              lambda e: iso_timestamp(e["commentDateISOtype"])[2].isNotNull())
    return ok_payloads(pages).select(
        "capture_id", F.col("url").alias("page_url"), F.posexplode(content).alias("pos", "c"),
    ).select(
        "capture_id", "page_url", "pos",
        F.lit(None).cast("string").alias("productTitle"),
        c["commentTitle"].alias("commentTitle"),
        c["userFullName"].alias("buyerName"),
        c["commentDateISOtype"].alias("date"),
        c["comment"].alias("comment"),
        c["reviewLikeCount"].alias("votesLike"),
        F.lit(None).cast("string").alias("votesDislike"),
        c["rate"].alias("rating"),
        F.lit(None).cast("string").alias("buyerAge"),
        c["sellerName"].alias("seller"),
        c["trusted"].alias("verification"),
        F.lit(None).cast("string").alias("color"),
        F.lit(None).cast("string").alias("buyerLocation"),
        F.lit(None).cast("string").alias("totalRating"),
        F.lit(None).cast("string").alias("productURL"),
        c["commentDateISOtype"].alias("raw_date"),
        key.alias("date_key"),
        day.alias("review_date"),
        reason.alias("date_reject"),
        F.lit(None).cast("string").alias("field_reject"),
    )


def flow(inp: Inputs, full: bool = False) -> SourceFlow:
    lplan = capture_listing_plan(inp)
    listings = listing_pages(inp)
    prods = products(inp, listings)
    keys = materialize(review_keys(inp, prods))
    page0 = review_pages(inp, keys.select("capture_id", F.col("review_url_page0").alias("url")))
    plan = materialize(review_plan(keys, page0, full=full))
    rpages = review_pages(inp, plan)
    occurrences = plan.select("capture_id", "listing_page", "product_pos", F.col("url").alias("page_url")).join(
        prods.select("capture_id", "listing_page", "product_pos", F.col("name").alias("productTitle"),
                     F.col("product_url").alias("productURL")),
        ["capture_id", "listing_page", "product_pos"])
    planned = (
        planned_rows(lplan, SOURCE, "listing")
        .unionByName(planned_rows(plan, SOURCE, "reviews"))
        .distinct()
    )
    bad = listings.where(~F.col("ok")).select("capture_id", "url").unionByName(
        rpages.where(~F.col("ok")).select("capture_id", "url"))
    page_rejects = reject_rows(bad, SOURCE, "url", F.lit(None), F.lit("bad_json"))
    plan_rows = (
        lplan.select("capture_id", "url", F.lit("listing").alias("kind"))
        .unionByName(plan.select("capture_id", "url", F.lit("reviews").alias("kind")))
    )
    page_products = plan.join(prods.select("capture_id", "listing_page", "product_pos", "product_url"),
                              ["capture_id", "listing_page", "product_pos"]) \
        .select("capture_id", "url", F.col("product_url").alias("productURL"))
    parts = {"listings": listings, "products": prods, "review_keys": keys, "review_plan": plan,
             "review_pages": rpages, "page_products": page_products}
    return SourceFlow(SOURCE, lambda cutoffs: review_items(with_cutoffs(rpages, cutoffs)), occurrences, planned, page_rejects, take_while=True,
                      parts=parts, plan_rows=plan_rows)


TRENDYOL_LISTING_PLAN_SQL = """
WITH s AS (
  SELECT s.search_id, s.url, coalesce(c.query_page, 21) AS qp
  FROM searches AS s LEFT JOIN sources AS c ON c.source = s.source
  WHERE s.source = 'Trendyol')
SELECT search_id, CAST(n AS INTEGER) AS page_no, url || '&pi=' || CAST(n AS VARCHAR) AS url
FROM s, LATERAL (SELECT unnest(range(1, qp)) AS n)
"""
