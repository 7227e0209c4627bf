"""N11: one HTML listing -> product ids -> page counts -> review items -> records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yorumflow.functions.dates import dayfirst_date
from yorumflow.operators.cutoff import leading_new
from yorumflow.operators.inputs import Inputs, attach_pages, with_cutoffs
from yorumflow.operators.pages import int_range, planned_rows
from yorumflow.operators.records import SourceFlow, reject_rows
from yorumflow.schemas import NE
from yorumflow.session import materialize

SOURCE = "N11"



def listing_root(inp: Inputs) -> DataFrame:
    """The single listing page each capture reads: the configured listing URL."""
    return inp.source_captures(SOURCE).select("capture_id", F.col("listing_url").alias("url"))


def products(inp: Inputs) -> DataFrame:
    """Listing tiles: title and link of each tile's first anchor."""
    parsed = attach_pages(listing_root(inp), inp.docs(SOURCE, "listing"))
    return parsed.select("capture_id", F.posexplode("doc.tiles").alias("product_pos", "t")).select(
        "capture_id", "product_pos", F.col("t.title").alias("title"), F.col("t.link").alias("link"))


def product_pages(inp: Inputs, prods: DataFrame) -> DataFrame:
    urls = prods.where(F.col("link").isNotNull()).select("capture_id", F.col("link").alias("url")).distinct()
    return attach_pages(urls, inp.docs(SOURCE, "product"))


def product_ids(inp: Inputs, prods: DataFrame, pages: DataFrame) -> DataFrame:
    """Product id from each product page and the URL of its first review page."""
    conf = inp.source_captures(SOURCE).select("capture_id", F.col("review_url").alias("base"))
    found = pages.where(F.col("doc.has_id") & F.col("doc.product_id").isNotNull()).select(
        "capture_id", F.col("url").alias("link"), F.col("doc.product_id").alias("product_id"))
    return prods.join(found, ["capture_id", "link"]).join(conf, "capture_id").select(
        "capture_id", "product_pos", "product_id",
        F.concat(F.col("base"), F.lit("?page=1&productId="), F.col("product_id")).alias("first_review_url"),
    )


def review_url(base, page_no, product_id) -> F.Column:
    return F.concat(base, F.lit("?page="), page_no.cast("string"), F.lit("&productId="), product_id)


def review_pages(inp: Inputs) -> DataFrame:
    """Every usable review page parsed once: page count and comment items."""
    return inp.docs(SOURCE, "reviews")


def review_plan(inp: Inputs, ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pages 1..pageCount from the first review page; no count plans nothing."""
    conf = inp.source_captures(SOURCE).select("capture_id", F.col("review_url").alias("base"))
    firsts = ids.select("capture_id", "product_id", F.col("first_review_url").alias("url")).distinct()
    counted = firsts.join(parsed.select("capture_id", "url", F.col("doc.page_count").alias("page_count")),
                          ["capture_id", "url"])
    n = F.col("page_count").try_cast("int")
    return counted.join(conf, "capture_id").select(
        "capture_id", "product_id", "base",
        F.explode(int_range(F.lit(1), F.coalesce(n, F.lit(0)))).alias("page_no"),
    ).select("capture_id", "product_id", "page_no",
             review_url(F.col("base"), F.col("page_no"), F.col("product_id")).alias("url"))


def dated_items(items: Column) -> Column:
    """A page's comment items that carry a date; positions count these only."""
    return F.filter(items, lambda it: it["has_date"])


def review_items(parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """The dated items of each planned page; pages with a ``cutoff`` give those before the first that is not new."""
    dated = dated_items(F.col("doc.items"))
    if "cutoff" in parsed.columns:
        dated = leading_new(dated, lambda e: dayfirst_date(e["date"])[0], lambda e: dayfirst_date(e["date"])[0].isNull())
    pages = parsed.join(plan.select("capture_id", "url").distinct(), ["capture_id", "url"])
    it = F.col("it")
    key, day = dayfirst_date(it["date"])
    field_reject = F.when(it["buyerName"].isNull() | ~it["has_rating"], F.lit("missing_field"))
    return pages.select(
        "capture_id", F.col("url").alias("page_url"), F.posexplode(dated).alias("pos", "it")
    ).select(
        "capture_id", "page_url", "pos",
        F.lit(None).cast("string").alias("productTitle"),
        F.coalesce(it["commentTitle"], F.lit(NE)).alias("commentTitle"),
        it["buyerName"].alias("buyerName"),
        it["date"].alias("date"),
        F.coalesce(it["comment"], F.lit(NE)).alias("comment"),
        F.coalesce(it["votesLike"], F.lit(NE)).alias("votesLike"),
        F.lit(None).cast("string").alias("votesDislike"),
        F.array_join(it["rating_classes"], " ").alias("rating"),
        F.lit(None).cast("string").alias("buyerAge"),
        F.lit(None).cast("string").alias("seller"),
        F.lit(None).cast("string").alias("verification"),
        F.lit(None).cast("string").alias("color"),
        F.lit(None).cast("string").alias("buyerLocation"),
        F.lit(None).cast("string").alias("totalRating"),
        F.lit(None).cast("string").alias("productURL"),
        it["date"].alias("raw_date"),
        key.alias("date_key"),
        day.alias("review_date"),
        F.when(key.isNull(), F.lit("bad_date")).alias("date_reject"),
        field_reject.alias("field_reject"),
    )


def flow(inp: Inputs, full: bool = False) -> SourceFlow:
    prods = products(inp)
    ppages = product_pages(inp, prods)
    ids = materialize(product_ids(inp, prods, ppages))
    parsed = review_pages(inp)
    plan = materialize(review_plan(inp, ids, parsed))
    occurrences = plan.select("capture_id", "product_id", F.col("url").alias("page_url")).join(
        ids.select("capture_id", "product_id", "product_pos"), ["capture_id", "product_id"]
    ).join(prods.select("capture_id", "product_pos", F.col("title").alias("productTitle"),
                        F.col("link").alias("productURL")), ["capture_id", "product_pos"]).drop("product_id")
    planned = (
        planned_rows(listing_root(inp), SOURCE, "listing")
        .unionByName(planned_rows(prods.where(F.col("link").isNotNull())
                                  .select("capture_id", F.col("link").alias("url")), SOURCE, "product"))
        .unionByName(planned_rows(ids.select("capture_id", F.col("first_review_url").alias("url")), SOURCE, "reviews"))
        .unionByName(planned_rows(plan, SOURCE, "reviews"))
        .distinct()
    )
    no_id = ppages.where(~(F.col("doc.has_id") & F.col("doc.product_id").isNotNull()))
    page_rejects = reject_rows(no_id, SOURCE, "url", F.lit(None), F.lit("missing_field"))
    plan_rows = (
        listing_root(inp).select("capture_id", "url", F.lit("listing").alias("kind"))
        .unionByName(prods.where(F.col("link").isNotNull()).select("capture_id", F.col("link").alias("url"), F.lit("product").alias("kind")))
        .unionByName(plan.select("capture_id", "url", F.lit("reviews").alias("kind")))
    )
    page_products = (
        ids.select("capture_id", "product_id", "product_pos", F.col("first_review_url").alias("url"))
        .unionByName(plan.select("capture_id", "product_id", "url")
                     .join(ids.select("capture_id", "product_id", "product_pos"), ["capture_id", "product_id"]))
        .join(prods.select("capture_id", "product_pos", F.col("link").alias("productURL")), ["capture_id", "product_pos"])
        .select("capture_id", "url", "productURL")
    )
    parts = {"products": prods, "product_ids": ids, "review_plan": plan, "review_pages": parsed,
             "page_products": page_products}
    return SourceFlow(SOURCE, lambda cutoffs: review_items(with_cutoffs(parsed, cutoffs), plan), occurrences, planned, page_rejects, take_while=False,
                      parts=parts, plan_rows=plan_rows)
