"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``responses``, ``captures``, ``searches``, ``cutoffs``,
``sources`` and ``review_store`` as Parquet.  Every job reads the whole of
the tables it needs and returns a DataFrame; jobs that write (store appends,
cutoff state, exports, history) write below the session's checkpoint folder
unless a target is given.
"""

from __future__ import annotations

import secrets
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yorumflow.functions import dates as D
from yorumflow.operators import amazon, cutoff as C, hepsiburada as HB, n11 as N11, trendyol as TY
from yorumflow.operators.inputs import Inputs
from yorumflow.operators.parsed import parse_usable
from yorumflow.operators.records import RULE_LEADING, RULE_NONE, RULE_PARITY, assemble
from yorumflow.plans import ingest as I
from yorumflow.plans import insights as IN
from yorumflow.plans import listings as L
from yorumflow.plans import monitoring as M
from yorumflow.plans import privacy as PR
from yorumflow.plans import store_analytics as A
from yorumflow.plans import upkeep as UP
from yorumflow.schemas import CUTOFFS_SCHEMA, NA, NE, RECORD_COLUMNS, REVIEW_SCHEMA, SOURCES
from yorumflow.session import materialize, scratch_path
from yorumflow.sources import store as ST
from yorumflow.sources.responses import usable_responses, usable_urls
from yorumflow.sources.runs import RunFolder, read_or_empty
from yorumflow.sources.tables import CaptureTables, scan_responses


class Workspace:
    """Lazily built, shared pieces of one job over one table folder."""

    def __init__(self, spark: SparkSession, root: str, capture_ids=None, finished_only: bool = False,
                 full: bool = False, sources=None):
        self.spark = spark
        self.tables = CaptureTables(spark, root)
        self.capture_ids = capture_ids
        self.finished_only = finished_only
        self.full = full
        self.sources = list(sources) if sources is not None else None

    @cached_property
    def _inputs(self):
        # Only the chosen sources' responses are read and parsed.
        return I.make_inputs(self.tables, self.capture_ids, self.finished_only, sources=self.sources)

    @property
    def inputs(self) -> Inputs:
        return self._inputs[0]

    @property
    def responses(self) -> DataFrame:
        return self._inputs[1]

    @cached_property
    def usable(self):
        return usable_responses(self.tables.responses)

    @cached_property
    def cutoffs(self) -> DataFrame:
        return C.load_cutoffs(self.tables.cutoffs, self.tables.sources)

    @cached_property
    def flows(self) -> dict:
        return {}

    def flow(self, source: str):
        if source not in self.flows:
            self.flows[source] = I.FLOWS[source](self.inputs, full=self.full)
        return self.flows[source]

    @cached_property
    def capture_cutoffs(self) -> DataFrame:
        return I.current_cutoffs(self.tables, self.inputs.captures)

    def reviews(self, source: str, rule: str = RULE_NONE) -> DataFrame:
        return assemble(self.flow(source), rule, self.capture_cutoffs if rule != RULE_NONE else None)[0]

    def all_reviews(self, rule: str = RULE_NONE) -> DataFrame:
        out = None
        for s in SOURCES:
            r = self.reviews(s, rule)
            out = r if out is None else out.unionByName(r)
        return out


def first_capture(tables: CaptureTables, source: str) -> DataFrame:
    """The earliest capture of a source by run date (ties by id), as a one-row frame."""
    c = tables.captures.where(F.col("source") == source)
    return c.orderBy("as_of", "capture_id").limit(1)


def first_capture_id(tables: CaptureTables, source: str) -> str | None:
    rows = first_capture(tables, source).select("capture_id").collect()
    return rows[0][0] if rows else None


# ---- sources and responses ------------------------------------------------

def scan_responses_job(spark, root, sources=None, report: Observation | None = None):
    """Valid response rows with the fixed schema, optionally of some sources only.

    The scan itself counts valid and malformed rows.  Once the rows have been read, ``report.get`` holds
    ``n_valid`` and ``n_invalid``.
    """
    return scan_responses(spark, f"{root}/responses.parquet", sources, report or Observation("scan_responses")).rows


def usable_responses_job(spark, root, rejects_path: str | None = None):
    """The usable response per captured URL; URLs without one are written as rejects."""
    res = usable_responses(CaptureTables(spark, root).responses)
    res.rejects.write.mode("overwrite").parquet(rejects_path or scratch_path(spark, "usable-rejects"))
    return res.rows


def decode_json_pages(spark, root):
    """Decode status of every usable JSON page of the two JSON marketplaces."""
    t = CaptureTables(spark, root)
    usable = usable_responses(t.responses).rows.where(F.col("source").isin("HepsiBurada", "Trendyol"))
    parsed = parse_usable(usable.where(F.col("kind").isin("listing", "reviews")))
    items = (
        F.when((F.col("source") == "HepsiBurada") & (F.col("kind") == "listing"), F.size("hb_listing.products"))
        .when((F.col("source") == "HepsiBurada") & (F.col("kind") == "reviews"),
              F.size("hb_reviews.data.approvedUserContent.approvedUserContentList"))
        .when((F.col("source") == "Trendyol") & (F.col("kind") == "listing"), F.size("ty_listing.result.products"))
        .when((F.col("source") == "Trendyol") & (F.col("kind") == "reviews"),
              F.size("ty_reviews.result.productReviews.content"))
    )
    status = F.when((F.col("source") == "Trendyol") & (F.col("kind") == "reviews"), F.col("ty_reviews.statusCode"))
    ok = F.coalesce("is_object", F.lit(False))
    return parsed.select(
        "capture_id", "url", "source", "kind", ok.alias("ok"),
        F.when(ok, F.coalesce(items, F.lit(0))).cast("int").alias("n_items"),
        F.when(ok, status).cast("int").alias("status_code"),
    )


def page_text_job(spark, root):
    """Plain text of every captured body (markup removed, entities decoded)."""
    from yorumflow.functions.html import page_texts
    r = spark.read.schema("capture_id string, url string, attempt int, body string").parquet(f"{root}/responses.parquet")
    return page_texts(r)


# Selector used by the registered element-explosion job: N11 review items.
EXPLODE_SELECTOR = ("li", "class", "comment", "class")


def explode_elements(spark, root, tag=EXPLODE_SELECTOR[0], attr=EXPLODE_SELECTOR[1],
                     value=EXPLODE_SELECTOR[2], out_attr=EXPLODE_SELECTOR[3]):
    """One row per matching element of every usable HTML page: position, text, one attribute."""
    from yorumflow.functions import html as H
    t = CaptureTables(spark, root)
    pages = usable_responses(t.responses).rows.where(F.col("source").isin("Amazon", "N11"))
    return H.explode_elements(pages, tag, attr, value, out_attr)


def extract_fields(spark, root):
    """Page-level fields of every usable Amazon review page, read in one pass."""
    from yorumflow.functions.html import extract_fields as extract
    t = CaptureTables(spark, root)
    pages = usable_responses(t.responses).rows.where((F.col("source") == "Amazon") & (F.col("kind") == "reviews"))
    spec = [
        ("total_rating", ("span", "class", "a-size-medium a-color-base"), "text", None),
        ("product_title", ("a", "data-hook", "product-link"), "text", None),
        ("has_bar", ("div", "id", "cm_cr-pagination_bar"), "exists", None),
        ("is_last", ("li", "class", "a-disabled a-last"), "exists", None),
        ("n_blocks", ("div", "class", "a-section celwidget"), "count", None),
    ]
    return extract(pages, spec).select(
        "capture_id", "url",
        amazon.required_text(F.col("total_rating")).alias("total_rating"),
        amazon.required_text(F.col("product_title")).alias("product_title"),
        "has_bar", "is_last", "n_blocks",
    )


# ---- listings, products and plans ----------------------------------------

def hepsiburada_products(spark, root):
    ws = Workspace(spark, root, sources=["HepsiBurada"])
    return HB.products(HB.listing_pages(ws.inputs)).drop("variant_list")


def hepsiburada_variants(spark, root):
    return Workspace(spark, root, sources=["HepsiBurada"]).flow("HepsiBurada").parts["variants"]


def hepsiburada_listing_plan(spark, root):
    return Workspace(spark, root, sources=["HepsiBurada"]).flow("HepsiBurada").parts["listing_plan"]


def hepsiburada_review_plan(spark, root):
    p = Workspace(spark, root, sources=["HepsiBurada"]).flow("HepsiBurada").parts["review_plan"]
    return p.select("capture_id", "listing_page", "product_pos", "variant_pos", "offset", "url")


def amazon_listing_walk(spark, root):
    return Workspace(spark, root, sources=["Amazon"]).flow("Amazon").parts["listing_walk"]


def amazon_products(spark, root):
    return Workspace(spark, root, sources=["Amazon"]).flow("Amazon").parts["products"]


def amazon_review_links(spark, root):
    return Workspace(spark, root, sources=["Amazon"]).flow("Amazon").parts["review_links"]


def amazon_review_walk(spark, root):
    return Workspace(spark, root, sources=["Amazon"]).flow("Amazon").parts["review_walk"]


def n11_products(spark, root):
    return Workspace(spark, root, sources=["N11"]).flow("N11").parts["products"]


def n11_product_ids(spark, root):
    return Workspace(spark, root, sources=["N11"]).flow("N11").parts["product_ids"]


def n11_review_plan(spark, root):
    return Workspace(spark, root, sources=["N11"]).flow("N11").parts["review_plan"]


def trendyol_listing_plan(spark, root):
    t = CaptureTables(spark, root)
    return TY.listing_plan(t.searches, t.sources)


def trendyol_products(spark, root):
    return Workspace(spark, root, sources=["Trendyol"]).flow("Trendyol").parts["products"]


def trendyol_review_keys(spark, root):
    k = Workspace(spark, root, sources=["Trendyol"]).flow("Trendyol").parts["review_keys"]
    return k.select("capture_id", "listing_page", "product_pos", "content_id", "merchant_id", "review_url_page0")


def trendyol_review_plan(spark, root, full: bool = False):
    return Workspace(spark, root, full=full, sources=["Trendyol"]).flow("Trendyol").parts["review_plan"]


def ok_payloads_job(spark, root):
    """Usable Trendyol review pages whose in-body status is 200, with their body."""
    t = CaptureTables(spark, root)
    pages = usable_responses(t.responses).rows.where((F.col("source") == "Trendyol") & (F.col("kind") == "reviews"))
    from yorumflow.functions import json_feeds as J
    status = J.decode(F.col("body"), J.IN_BODY_STATUS)["statusCode"]
    return pages.where(J.is_object(F.col("body")) & (status == 200)).select("capture_id", "url", "body")


# ---- review records --------------------------------------------------------

def hepsiburada_reviews(spark, root):
    return Workspace(spark, root, sources=["HepsiBurada"]).reviews("HepsiBurada")


def amazon_reviews(spark, root):
    return Workspace(spark, root, sources=["Amazon"]).reviews("Amazon")


def n11_reviews(spark, root):
    return Workspace(spark, root, sources=["N11"]).reviews("N11")


def trendyol_reviews(spark, root):
    return Workspace(spark, root, sources=["Trendyol"]).reviews("Trendyol")


def iso_day_dates(spark, root):
    """Day keys of every entry of every usable HepsiBurada review page."""
    ws = Workspace(spark, root, sources=["HepsiBurada"])
    pages = ws.inputs.docs("HepsiBurada", "reviews")
    entries = HB.review_entries(pages, ws.inputs.captures, counted_only=False)
    key, day = D.iso_day(F.col("e.createdAt"))
    return entries.where(F.col("e.createdAt").isNotNull()).select(
        "capture_id", "page_url", F.col("pos").cast("int"), F.col("e.createdAt").alias("raw"),
        key.alias("date_key"), day.alias("review_date"))


def turkish_dates(spark, root):
    """Day keys of every review block of every usable Amazon review page."""
    ws = Workspace(spark, root, sources=["Amazon"])
    pages = ws.inputs.docs("Amazon", "reviews")
    b = pages.select("capture_id", F.col("url").alias("page_url"), F.posexplode("doc.blocks").alias("pos", "b"))
    key, day = D.turkish_date(F.col("b.date"))
    return b.select("capture_id", "page_url", F.col("pos").cast("int"), F.col("b.date").alias("raw"),
                    key.alias("date_key"), day.alias("review_date"))


def dayfirst_dates(spark, root):
    """Day keys of dated comment items of every usable N11 review page; bad dates left out."""
    ws = Workspace(spark, root, sources=["N11"])
    pages = ws.inputs.docs("N11", "reviews")
    it = pages.select("capture_id", F.col("url").alias("page_url"), F.posexplode(N11.dated_items(F.col("doc.items"))).alias("pos", "it"))
    key, day = D.dayfirst_date(F.col("it.date"))
    return it.select("capture_id", "page_url", F.col("pos").cast("int"), F.col("it.date").alias("raw"),
                     key.alias("date_key"), day.alias("review_date")).where(F.col("date_key").isNotNull())


def iso_timestamps(spark, root):
    """Keys of every review on Trendyol pages with in-body status 200; zoned or bad values left out."""
    ws = Workspace(spark, root, sources=["Trendyol"])
    pages = TY.ok_payloads(ws.inputs.docs("Trendyol", "reviews"))
    c = pages.select("capture_id", F.col("url").alias("page_url"),
                     F.posexplode("doc.result.productReviews.content").alias("pos", "c"))
    key, day, reason = D.iso_timestamp(F.col("c.commentDateISOtype"))
    return c.where(reason.isNull()).select(
        "capture_id", "page_url", F.col("pos").cast("int"), F.col("c.commentDateISOtype").alias("raw"),
        key.alias("date_key"), day.alias("review_date"))


def _hb_entries(ws: Workspace) -> DataFrame:
    pages = ws.inputs.docs("HepsiBurada", "reviews")
    return HB.review_entries(pages, ws.inputs.captures, counted_only=False)


def buyer_profiles(spark, root):
    ws = Workspace(spark, root, sources=["HepsiBurada"])
    e = F.col("e")
    return _hb_entries(ws).select(
        "capture_id", "page_url", F.col("pos").cast("int"),
        HB.buyer_name(e).alias("buyer_name"), HB.buyer_age(e, F.col("as_of")).alias("buyer_age"))


def vote_counts(spark, root):
    ws = Workspace(spark, root, sources=["HepsiBurada"])
    e = F.col("e")
    return _hb_entries(ws).select(
        "capture_id", "page_url", F.col("pos").cast("int"),
        HB.votes(e, "clap").alias("votes_like"), HB.votes(e, "thumbsdown").alias("votes_dislike"))


def marker_profile(spark, root):
    """Per source and record column: rows, 'n/a', 'NE', NULL and empty counts."""
    rows = Workspace(spark, root).all_reviews()
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RECORD_COLUMNS
    ]))
    v = F.col("m.value")
    return rows.select("source", stack.alias("m")).groupBy("source", F.col("m.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((v == NA).cast("long")).alias("n_na"),
        F.sum((v == NE).cast("long")).alias("n_ne"),
        F.sum(v.isNull().cast("long")).alias("n_null"),
        F.sum((v == "").cast("long")).alias("n_empty"),
    ).select("source", "column_name", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                         for c in ("n_rows", "n_na", "n_ne", "n_null", "n_empty")])


# ---- cutoff rules and joins --------------------------------------------------

def load_cutoffs_job(spark, root):
    t = CaptureTables(spark, root)
    return C.load_cutoffs(t.cutoffs, t.sources)


def cutoff_history_job(spark, root):
    """The sequence of committed cutoffs per source, with reused run ids marked."""
    return C.cutoff_history(CaptureTables(spark, root).cutoffs)


def attach_cutoff_job(spark, root):
    ws = Workspace(spark, root)
    out = C.attach_cutoff(ws.all_reviews(), ws.cutoffs)
    return out.select("source", F.col("run_id").alias("capture_id"), "page_url", "pos", "date_key", "cutoff", "is_new")


def newer_than_cutoff_job(spark, root):
    ws = Workspace(spark, root)
    return C.newer_than_cutoff(ws.all_reviews(), ws.cutoffs).select(*REVIEW_SCHEMA.fieldNames(), "cutoff")


def take_while_new_job(spark, root):
    ws = Workspace(spark, root)
    return C.attach_cutoff(ws.all_reviews(RULE_LEADING), ws.cutoffs).select(*REVIEW_SCHEMA.fieldNames(), "cutoff")


def attach_pages_job(spark, root):
    """Every planned page row matched to its usable response body."""
    ws = Workspace(spark, root)
    plans = None
    for s in SOURCES:
        pr = ws.flow(s).plan_rows
        plans = pr if plans is None else plans.unionByName(pr)
    usable = ws.usable.rows.select("capture_id", "url", "body")
    return plans.join(usable, ["capture_id", "url"], "inner").select("capture_id", "url", "kind", "body")


def attach_product_job(spark, root):
    """Trendyol: listing product fields attached to every review of the pages it planned."""
    ws = Workspace(spark, root, sources=["Trendyol"])
    f = ws.flow("Trendyol")
    plan = f.parts["review_plan"]
    prods = f.parts["products"]
    items = f.items.select("capture_id", "page_url", "pos")
    return (
        plan.select("capture_id", "listing_page", "product_pos", F.col("url").alias("page_url"))
        .join(items, ["capture_id", "page_url"])
        .join(prods.select("capture_id", "listing_page", "product_pos", F.col("name").alias("product_title"),
                           "product_url"), ["capture_id", "listing_page", "product_pos"])
        .select("capture_id", "listing_page", "product_pos", "page_url", F.col("pos").cast("int"),
                "product_title", "product_url")
    )


# ---- ingest jobs --------------------------------------------------------------

def _ingest(spark, root, capture_id: str | None, default_source: str, sources, complete: bool, target: str | None) -> DataFrame:
    tables = CaptureTables(spark, root)
    capture_id = capture_id or first_capture_id(tables, default_source)
    if capture_id is None:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    folder = RunFolder(target or scratch_path(spark, "run"))
    return I.run_capture(tables, capture_id, folder, sources=sources, complete=complete).records


def ingest_hepsiburada_capture(spark, root, capture_id: str | None = None, target: str | None = None):
    """Run one HepsiBurada capture (default: the earliest) into the run folder ``target``; returns its records."""
    return _ingest(spark, root, capture_id, "HepsiBurada", ["HepsiBurada"], False, target)


def ingest_amazon_capture(spark, root, capture_id: str | None = None, target: str | None = None):
    """Run one Amazon capture (default: the earliest) into the run folder ``target``; returns its records."""
    return _ingest(spark, root, capture_id, "Amazon", ["Amazon"], False, target)


def ingest_n11_capture(spark, root, capture_id: str | None = None, target: str | None = None):
    """Run one N11 capture (default: the earliest) into the run folder ``target``; returns its records."""
    return _ingest(spark, root, capture_id, "N11", ["N11"], False, target)


def ingest_trendyol_capture(spark, root, capture_id: str | None = None, target: str | None = None):
    """Run one Trendyol capture (default: the earliest) into the run folder ``target``; returns its records."""
    return _ingest(spark, root, capture_id, "Trendyol", ["Trendyol"], False, target)


def ingest_capture(spark, root, capture_id: str | None = None, sources=SOURCES, complete: bool = False, target: str | None = None):
    """Ingest one capture (default: the earliest Trendyol capture) with source dispatch."""
    return _ingest(spark, root, capture_id, "Trendyol", sources, complete, target)


def ingest_capture_complete(spark, root, capture_id: str | None = None, target: str | None = None):
    """Ingest one capture and keep every review after the cutoff and before the run day."""
    return ingest_capture(spark, root, capture_id, complete=True, target=target)


def union_reviews(spark, root):
    """Records of every finished capture, each against its source's current cutoff."""
    ws = Workspace(spark, root, finished_only=True)
    return ws.all_reviews(RULE_PARITY)


def pending_pages_job(spark, root):
    """Planned pages of every capture that have no usable response."""
    return I.crawl(CaptureTables(spark, root)).pending


def capture_completeness_job(spark, root):
    """Whether each capture has every planned page, which lets its run commit."""
    return I.crawl(CaptureTables(spark, root)).completeness


def capture_rejects_job(spark, root):
    """What the runs of all captures could not turn into records."""
    tables = CaptureTables(spark, root)
    pages = I.crawl(tables)
    rejects = pages.records(RULE_PARITY, I.current_cutoffs(tables, pages.captures))[1]
    return rejects.select("capture_id", "source", "url", "pos", "reason").distinct()


def advance_cutoffs_job(spark, root, state_path: str | None = None):
    """Cutoff rows of every committed capture, written to the state table partitioned by run."""
    pages = I.crawl(CaptureTables(spark, root))
    path = state_path or scratch_path(spark, "cutoff-state")
    C.advance_cutoffs(pages.captures, pages.completeness).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    return read_or_empty(spark, path, CUTOFFS_SCHEMA).select("source", "run_id", "cutoff")


# ---- store jobs -------------------------------------------------------------------

def open_store_job(spark, root):
    return ST.open_store(spark, f"{root}/review_store.parquet")


def append_reviews_job(spark, root):
    """The store after appending the earliest Trendyol run, written for real and read back."""
    t = CaptureTables(spark, root)
    base = scratch_path(spark, "store")
    ST.append_reviews(t.review_store, base)
    cid = first_capture_id(t, "Trendyol")
    if cid is not None:
        ST.append_reviews(I.ingest_capture(t, cid).records, base, run_id=cid)
    return ST.open_store(spark, base)


def count_reviews(spark, root):
    t = CaptureTables(spark, root)
    return A.count_reviews(t.review_store, t.sources)


def export_reviews_job(spark, root, source: str = "HepsiBurada"):
    """One source's stored records, written as delimited text and read back."""
    t = CaptureTables(spark, root)
    path = scratch_path(spark, "export")
    ST.export_reviews(t.review_store, source, path)
    return ST.read_export(spark, path)


# ---- store analytics ------------------------------------------------------------

def _store(spark, root) -> DataFrame:
    return CaptureTables(spark, root).review_store


def typed_reviews(spark, root):
    return A.typed_reviews(_store(spark, root))


def dedup_store(spark, root):
    return A.dedup_store(_store(spark, root))


def store_run_summary(spark, root):
    return A.store_run_summary(_store(spark, root))


def product_rating_summary(spark, root):
    return A.product_rating_summary(_store(spark, root))


def seller_rating_summary(spark, root):
    return A.seller_rating_summary(_store(spark, root))


def daily_review_volume(spark, root):
    return A.daily_review_volume(_store(spark, root))


def top_products_by_reviews(spark, root):
    return A.top_products_by_reviews(_store(spark, root))


def buyer_location_counts(spark, root):
    return A.buyer_location_counts(_store(spark, root))


def verified_share_by_product(spark, root):
    return A.verified_share_by_product(_store(spark, root))


def rating_by_color(spark, root):
    return A.rating_by_color(_store(spark, root))


def review_length_stats(spark, root):
    return A.review_length_stats(_store(spark, root))


def buyer_age_bands(spark, root):
    return A.buyer_age_bands(_store(spark, root))


def repeat_buyers(spark, root):
    return A.repeat_buyers(_store(spark, root))


def approx_distinct_buyers(spark, root):
    return A.approx_distinct_buyers(_store(spark, root))


def approx_comment_length_quantiles(spark, root):
    return A.approx_comment_length_quantiles(_store(spark, root))


def compare_marketplaces(spark, root):
    """How each appliance model of the tracked crawls is rated on one marketplace against the others."""
    return A.compare_marketplaces(CaptureTables(spark, root).tracked_reviews)


def review_rating_drift(spark, root):
    """How a product's average rating changes from one tracked crawl to the next."""
    t = CaptureTables(spark, root)
    return A.review_rating_drift(t.tracked_reviews, t.tracked_captures)


def complaint_words(spark, root):
    """Words that buyers use more in low-star reviews than in others."""
    return IN.complaint_words(_store(spark, root))


def typical_reviews(spark, root):
    """The complaint and the other comment to quote for each tracked product."""
    return IN.typical_reviews(CaptureTables(spark, root).tracked_reviews)


def model_turning_points(spark, root):
    """The day on which the ratings of each tracked appliance model turned."""
    return IN.model_turning_points(CaptureTables(spark, root).tracked_reviews)


# ---- store upkeep ---------------------------------------------------------------

def repair_store(spark, root, target: str | None = None, quarantine: str | None = None):
    """The tracked store as each finished crawl last wrote it, written anew; the other rows go to ``quarantine``."""
    t = CaptureTables(spark, root)
    repaired = UP.repair_store(t.tracked_reviews, t.tracked_captures)
    repaired.quarantined.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "quarantine"))
    path = target or scratch_path(spark, "repaired")
    ST.append_reviews(repaired.kept, path)
    return ST.read_store(spark, path)


def pseudonymise_store(spark, root, target: str | None = None, secret: str | None = None):
    """A copy of the tracked store for outside analysts, without its buyers' identities.

    Without a ``secret``, each run makes up its own and forgets it, so pseudonyms differ between runs.
    """
    path = target or scratch_path(spark, "pseudonymised")
    key = secret.encode() if secret else secrets.token_bytes(32)
    copy = PR.pseudonymise_store(CaptureTables(spark, root).tracked_reviews, key)
    copy.hint("rebalance", "source", "run_id").write.partitionBy("source", "run_id").parquet(path)
    return spark.read.schema(copy.schema).parquet(path).select(*copy.columns)


def import_reviews(spark, root, store: str | None = None):
    """Stored reviews exported to a comment file per source and imported into ``store``."""
    t = CaptureTables(spark, root)
    base, store = scratch_path(spark, "comment-files"), store or scratch_path(spark, "imported")
    files = {s: f"{base}/{s}.csv" for s in SOURCES}
    for source, path in files.items():
        ST.export_reviews(t.review_store, source, path)
    UP.import_reviews(spark, files, store)
    return ST.read_store(spark, store).select(*RECORD_COLUMNS, "source", "run_id", "date_key", "review_date")


# ---- listings and failed pages -----------------------------------------------------

def listing_history(spark, root):
    """When each search began and ceased to list a product."""
    return L.listing_history(I.crawl(CaptureTables(spark, root)))


def duplicate_listing_occurrences(spark, root):
    """Products that a capture lists more than once, and the reviews stored again for them."""
    return L.duplicate_listings(I.crawl(CaptureTables(spark, root)))


def seller_response_pages(spark, root):
    """Trendyol review pages to capture again because the site answered without reviews."""
    t = CaptureTables(spark, root)
    return L.failed_review_pages(t.responses, I.crawl(t, sources=["Trendyol"]).flows["Trendyol"].parts["review_keys"])


# ---- fetch monitoring --------------------------------------------------------------

def fetch_health(spark, root):
    return M.fetch_health(CaptureTables(spark, root).responses)


def late_responses(spark, root):
    t = CaptureTables(spark, root)
    return M.late_responses(t.responses, t.captures)


def product_code(source: Column, url: Column) -> Column:
    """The product a review-page URL belongs to, read from the URL."""
    return (
        F.when(source == "HepsiBurada", F.regexp_extract(url, r"[?&]skuList=([^&]+)", 1))
        .when(source == "Trendyol", F.regexp_extract(url, r"/reviews/([^?]+)", 1))
        .when(source == "N11", F.regexp_extract(url, r"[?&]productId=([^&]+)", 1))
        .when(source == "Amazon", F.regexp_extract(url, r"/product-reviews/([^/?]+)", 1))
    )


def approx_heavy_products(spark, root, share: float = 0.01):
    """Products holding at least ``share`` of all usable review-page responses.

    Counts are exact (a partial-aggregated group count); the total is one
    scalar brought to the driver.
    """
    t = CaptureTables(spark, root)
    pages = usable_urls(t.responses).where(F.col("kind") == "reviews")
    counts = pages.groupBy("source", product_code(F.col("source"), F.col("url")).alias("product_code")).agg(
        F.count(F.lit(1)).alias("n_pages_est"))
    counts = materialize(counts)
    total = counts.agg(F.sum("n_pages_est")).collect()[0][0] or 0
    return counts.where(F.col("n_pages_est") >= F.lit(share * total))


# ---- streaming ----------------------------------------------------------------------

def stream_captures(spark, root):
    """Final committed rows after streaming the capture manifest through ingestion."""
    from yorumflow.streaming import captures as SC
    t = CaptureTables(spark, root)
    folder = RunFolder(scratch_path(spark, "capture-stream"))
    SC.run_capture_stream(spark, t, f"{root}/captures.parquet", folder)
    return SC.committed_rows(spark, folder)


def stream_review_counts(spark, root):
    """Committed captures, rows and rejects per source and run date, from the capture stream."""
    from yorumflow.streaming import captures as SC
    t = CaptureTables(spark, root)
    folder = RunFolder(scratch_path(spark, "capture-stream"))
    SC.run_capture_stream(spark, t, f"{root}/captures.parquet", folder)
    return SC.review_counts(spark, folder)


def stream_usable_responses(spark, root):
    """Usable response per URL maintained from the response landings read as a stream."""
    from yorumflow.streaming import responses as SR
    base = scratch_path(spark, "usable-stream")
    SR.run_response_stream(spark, f"{root}/responses.parquet", f"{base}/table", f"{base}/_checkpoint")
    return SR.current_usable(spark, f"{base}/table")


# ---- text jobs ----------------------------------------------------------------------

def copy_rings(spark, root):
    from yorumflow.plans import text as TX
    return TX.copy_rings(_store(spark, root))


def near_duplicate_comments(spark, root):
    from yorumflow.plans import text as TX
    return TX.near_duplicate_comments(_store(spark, root))


def rating_from_text(spark, root):
    from yorumflow.plans import text as TX
    return TX.rating_from_text(_store(spark, root))


# ---- history ----------------------------------------------------------------------

def rebuild_history(spark, root, target: str | None = None):
    """Rebuild the review history and write it partitioned by source."""
    from yorumflow.plans import history as H
    ws = Workspace(spark, root, finished_only=True)
    hist = H.rebuild_history(ws.all_reviews(RULE_NONE), ws.inputs.captures, ws.tables.review_store)
    path = target or scratch_path(spark, "history")
    hist.write.mode("overwrite").partitionBy("source").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*H.HISTORY_IDENTITY, "first_seen", "last_seen", "in_store")


def vanished_reviews(spark, root):
    from yorumflow.plans import history as H
    ws = Workspace(spark, root, finished_only=True, full=True)
    page_products = None
    for s_ in SOURCES:
        pp = ws.flow(s_).parts["page_products"]
        page_products = pp if page_products is None else page_products.unionByName(pp)
    return H.vanished_reviews(ws.all_reviews(RULE_NONE), ws.inputs.captures, page_products, ws.inputs.usable_urls)
