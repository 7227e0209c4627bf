"""HepsiBurada: JSON listing -> products -> variants -> review offsets -> records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yorumflow.functions.dates import iso_day
from yorumflow.operators.cutoff import leading_new
from yorumflow.operators.inputs import Inputs, attach_pages, with_cutoffs
from yorumflow.operators.pages import int_range, page_number, planned_rows
from yorumflow.operators.records import SourceFlow, reject_rows
from yorumflow.schemas import NE
from yorumflow.session import materialize

SOURCE = "HepsiBurada"
REVIEW_PAGE_SIZE = 10


def listing_pages(inp: Inputs) -> DataFrame:
    """Usable listing pages, decoded, with their page number."""
    return inp.docs(SOURCE, "listing").withColumn("page_no", page_number(F.col("url"), "page"))


def listing_root(inp: Inputs) -> DataFrame:
    """Page 1 of each capture's listing, always planned."""
    return inp.source_captures(SOURCE).select(
        "capture_id", F.concat(F.col("listing_url"), F.lit("&page=1")).alias("url"))


def listing_plan(inp: Inputs, listings: DataFrame | None = None) -> DataFrame:
    """Pages 1..ceil(total / min(pageSize, total)) from page 1's totals; none for 0."""
    listings = listing_pages(inp) if listings is None else listings
    roots = listing_root(inp).join(
        inp.source_captures(SOURCE).select("capture_id", "listing_url"), "capture_id")
    first = roots.join(listings.where("ok"), ["capture_id", "url"], "inner")
    total = F.col("doc.totalProductCount")
    size = F.least(F.col("doc.pageSize"), total)
    n = F.when(total > 0, F.ceil(total / size).cast("int")).otherwise(F.lit(0))
    return first.select(
        "capture_id", "listing_url", F.explode(int_range(F.lit(1), n)).alias("page_no")
    ).select(
        "capture_id", "page_no",
        F.concat(F.col("listing_url"), F.lit("&page="), F.col("page_no").cast("string")).alias("url"),
    )


def products(listings: DataFrame) -> DataFrame:
    """First min(pageSize, remaining) products of each listing page."""
    doc = F.col("doc")
    remaining = doc["totalProductCount"] - (F.col("page_no") - 1) * doc["pageSize"]
    n = F.least(doc["pageSize"], remaining)
    picked = F.when(n > 0, F.slice(doc["products"], 1, n))
    return listings.where("ok").select(
        "capture_id", F.col("page_no").alias("listing_page"), F.posexplode(picked).alias("product_pos", "p")
    ).select(
        "capture_id", "listing_page", "product_pos",
        F.col("p.name").alias("product_name"),
        F.col("p.url").alias("product_url"),
        F.col("p.customerReviewCount").alias("review_count"),
        F.col("p.customerReviewRating").alias("total_rating"),
        F.col("p.variantList").alias("variant_list"),
    )


def variants(prods: DataFrame) -> DataFrame:
    """One row per variant (SKU) with its colour, or NE when it has none."""
    return prods.select(
        "capture_id", "listing_page", "product_pos", "review_count", "total_rating",
        F.posexplode("variant_list").alias("variant_pos", "v"),
    ).select(
        "capture_id", "listing_page", "product_pos", "variant_pos",
        F.col("v.sku").alias("sku"),
        F.coalesce(F.col("v.properties.Renk.displayValue"), F.lit(NE)).alias("color"),
        "review_count", "total_rating",
    )


def review_plan(inp: Inputs, vars_: DataFrame) -> DataFrame:
    """Offsets 0, 10, ... below the product's review count, per variant occurrence."""
    conf = inp.source_captures(SOURCE).select("capture_id", "review_url")
    n = F.coalesce(F.col("review_count"), F.lit(0))
    last = (F.ceil(n / REVIEW_PAGE_SIZE).cast("int") - 1) * REVIEW_PAGE_SIZE
    offsets = F.when(n > 0, F.sequence(F.lit(0), last, F.lit(REVIEW_PAGE_SIZE))).otherwise(F.array().cast("array<int>"))
    return vars_.join(conf, "capture_id").select(
        "capture_id", "listing_page", "product_pos", "variant_pos", "sku", "color", "total_rating", "review_url",
        F.explode(offsets).alias("offset"),
    ).select(
        "capture_id", "listing_page", "product_pos", "variant_pos", "offset",
        F.concat(F.col("review_url"), F.col("sku"), F.lit("&from="), F.col("offset").cast("string"),
                 F.lit(f"&size={REVIEW_PAGE_SIZE}&sortField=createdAt")).alias("url"),
        "color", "total_rating",
    )


def review_pages(inp: Inputs, plan: DataFrame) -> DataFrame:
    """Each planned review page decoded once, however many variants planned it."""
    urls = plan.select("capture_id", "url").distinct()
    return attach_pages(urls, inp.docs(SOURCE, "reviews"))


def bad_day(created: Column) -> Column:
    """Whether a creation stamp gives no real day."""
    return iso_day(created)[1].isNull()


def review_entries(pages: DataFrame, captures: DataFrame, counted_only: bool = True) -> DataFrame:
    """The entries of each page, with as_of; with ``counted_only`` the first ``currentItemCount`` of them.

    Pages with a ``cutoff`` give the entries before the first that is not new.
    """
    lst = F.col("doc.data.approvedUserContent.approvedUserContentList")
    n = F.least(F.coalesce(F.col("doc.currentItemCount"), F.lit(0)), F.coalesce(F.size(lst), F.lit(0)))
    picked = F.when(n > 0, F.slice(lst, 1, n)) if counted_only else lst
    if "cutoff" in pages.columns:
        picked = leading_new(picked, lambda e: iso_day(e["createdAt"])[0], lambda e: bad_day(e["createdAt"]))
    return pages.where("ok").join(captures.select("capture_id", "as_of"), "capture_id").select(
        "capture_id", F.col("url").alias("page_url"), "as_of", F.posexplode(picked).alias("pos", "e"),
    )


def buyer_name(e) -> F.Column:
    """``name surname`` with a NULL part written as the word None."""
    return F.concat(F.coalesce(e["customer"]["name"], F.lit("None")), F.lit(" "),
                    F.coalesce(e["customer"]["surname"], F.lit("None")))


def buyer_age(e, as_of) -> F.Column:
    """Whole years between the birth year and the run year, birthday ignored."""
    birth = e["customer"]["birthDate"]
    years = (F.year(as_of) - F.substring(birth, 1, 4).try_cast("int")).cast("string")
    return F.when(birth.isNull(), F.lit(NE)).otherwise(years)


def votes(e, key: str) -> F.Column:
    """Reaction count: NE without reactions, 0 for an absent key, NULL for a null value."""
    r = e["reactions"]
    return (
        F.when(r.isNull(), F.lit(NE))
        .when(F.map_contains_key(r, key), F.try_element_at(r, F.lit(key)))
        .otherwise(F.lit("0"))
    )


def review_items(entries: DataFrame) -> DataFrame:
    e = F.col("e")
    order = e["order"]
    key, day = iso_day(e["createdAt"])
    return entries.select(
        "capture_id", "page_url", "pos",
        e["product"]["name"].alias("productTitle"),
        F.lit(None).cast("string").alias("commentTitle"),
        buyer_name(e).alias("buyerName"),
        F.substring(e["createdAt"], 1, 10).alias("date"),
        F.when(e["contentType"] == 1, e["review"]["content"]).otherwise(F.lit(NE)).alias("comment"),
        votes(e, "clap").alias("votesLike"),
        votes(e, "thumbsdown").alias("votesDislike"),
        e["star"].alias("rating"),
        buyer_age(e, F.col("as_of")).alias("buyerAge"),
        F.when(order.isNull(), F.lit(NE)).otherwise(order["merchantName"]).alias("seller"),
        e["isPurchaseVerified"].alias("verification"),
        F.lit(None).cast("string").alias("color"),
        F.when(order.isNull(), F.lit(NE)).otherwise(order["shippingAddressCity"]).alias("buyerLocation"),
        F.lit(None).cast("string").alias("totalRating"),
        e["product"]["url"].alias("productURL"),
        e["createdAt"].alias("raw_date"),
        key.alias("date_key"),
        day.alias("review_date"),
        F.when(bad_day(e["createdAt"]), F.lit("bad_date")).alias("date_reject"),
        F.lit(None).cast("string").alias("field_reject"),
    )


def flow(inp: Inputs, full: bool = False) -> SourceFlow:
    listings = listing_pages(inp)
    lplan = materialize(listing_plan(inp, listings))
    prods = products(listings)
    vars_ = variants(prods)
    rplan = materialize(review_plan(inp, vars_))
    rpages = review_pages(inp, rplan)
    occurrences = rplan.select(
        "capture_id", F.col("url").alias("page_url"), "listing_page", "product_pos", "variant_pos",
        "color", F.col("total_rating").alias("totalRating"),
    )
    planned = (
        planned_rows(listing_root(inp), SOURCE, "listing")
        .unionByName(planned_rows(lplan, SOURCE, "listing"))
        .unionByName(planned_rows(rplan, SOURCE, "reviews"))
        .distinct()
    )
    bad = listings.where(~F.col("ok")).select("capture_id", "url").unionByName(
        rpages.where(~F.col("ok")).select("capture_id", "url"))
    page_rejects = reject_rows(bad, SOURCE, "url", F.lit(None), F.lit("bad_json"))
    plan_rows = (
        lplan.select("capture_id", "url", F.lit("listing").alias("kind"))
        .unionByName(rplan.select("capture_id", "url", F.lit("reviews").alias("kind")))
    )
    page_products = rplan.join(prods.select("capture_id", "listing_page", "product_pos", "product_url"),
                               ["capture_id", "listing_page", "product_pos"]) \
        .select("capture_id", "url", F.col("product_url").alias("productURL"))
    parts = {"listings": listings, "listing_plan": lplan, "variants": vars_, "review_plan": rplan,
             "review_pages": rpages, "page_products": page_products}
    return SourceFlow(SOURCE, lambda cutoffs: review_items(review_entries(with_cutoffs(rpages, cutoffs), inp.captures)), occurrences, planned, page_rejects, take_while=True,
                      parts=parts, plan_rows=plan_rows)
