"""Queries compared with SQL stating the same result, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from yorumflow import jobs
from yorumflow.operators.cutoff import LOAD_CUTOFFS_SQL
from yorumflow.plans import monitoring as M
from yorumflow.plans import store_analytics as A
from yorumflow.operators.trendyol import TRENDYOL_LISTING_PLAN_SQL
from yorumflow.sources.responses import USABLE_RESPONSES_SQL
from yorumflow.sources.store import EXPORT_HEPSIBURADA_SQL, OPEN_STORE_SQL
from yorumflow.sources.tables import SCAN_RESPONSES_SQL

SCALE = "sf0.01"

TABLES = ("responses", "captures", "searches", "cutoffs", "sources", "review_store")

CASES = {
    "scan_responses": (jobs.scan_responses_job, SCAN_RESPONSES_SQL),
    "open_store": (jobs.open_store_job, OPEN_STORE_SQL),
    "export_reviews": (jobs.export_reviews_job, EXPORT_HEPSIBURADA_SQL),
    "trendyol_listing_plan": (jobs.trendyol_listing_plan, TRENDYOL_LISTING_PLAN_SQL),
    "stream_usable_responses": (jobs.stream_usable_responses, USABLE_RESPONSES_SQL),
    "usable_responses": (jobs.usable_responses_job, USABLE_RESPONSES_SQL),
    "load_cutoffs": (jobs.load_cutoffs_job, LOAD_CUTOFFS_SQL),
    "count_reviews": (jobs.count_reviews, A.COUNT_REVIEWS_SQL),
    "dedup_store": (jobs.dedup_store, A.DEDUP_STORE_SQL),
    "store_run_summary": (jobs.store_run_summary, A.STORE_RUN_SUMMARY_SQL),
    "daily_review_volume": (jobs.daily_review_volume, A.DAILY_REVIEW_VOLUME_SQL),
    "seller_rating_summary": (jobs.seller_rating_summary, A.SELLER_RATING_SUMMARY_SQL),
    "rating_by_color": (jobs.rating_by_color, A.RATING_BY_COLOR_SQL),
    "product_rating_summary": (jobs.product_rating_summary, A.PRODUCT_RATING_SUMMARY_SQL),
    "review_length_stats": (jobs.review_length_stats, A.REVIEW_LENGTH_STATS_SQL),
    "buyer_age_bands": (jobs.buyer_age_bands, A.BUYER_AGE_BANDS_SQL),
    "top_products_by_reviews": (jobs.top_products_by_reviews, A.TOP_PRODUCTS_BY_REVIEWS_SQL),
    "typed_reviews": (jobs.typed_reviews, A.TYPED_REVIEWS_SQL),
    "verified_share_by_product": (jobs.verified_share_by_product, A.VERIFIED_SHARE_BY_PRODUCT_SQL),
    "buyer_location_counts": (jobs.buyer_location_counts, A.BUYER_LOCATION_COUNTS_SQL),
    "repeat_buyers": (jobs.repeat_buyers, A.REPEAT_BUYERS_SQL),
    "fetch_health": (jobs.fetch_health, M.FETCH_HEALTH_SQL),
    "late_responses": (jobs.late_responses, M.LATE_RESPONSES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v if v is None else str(v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{SCALE}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, data_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, f"{data_dir}/{SCALE}")
    got = _rows(df.collect())
    rel = duck.sql(sql)
    want = _rows(rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want
