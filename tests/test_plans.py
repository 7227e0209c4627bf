"""Physical plans: no cartesian products, Python only where pages are parsed, pushdown."""

import pytest

from yorumflow import jobs
from yorumflow.sources.tables import scan_responses

JOBS = [jobs.union_reviews, jobs.capture_rejects_job, jobs.hepsiburada_reviews, jobs.amazon_reviews,
        jobs.n11_reviews, jobs.trendyol_reviews, jobs.fetch_health, jobs.top_products_by_reviews,
        jobs.pending_pages_job, jobs.marker_profile]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_and_no_python_after_parsing(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Pages are parsed once into a written table; record plans run in the JVM.
    assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan


def test_source_filter_reaches_the_scan(spark, data_dir):
    df = scan_responses(spark, f"{data_dir}/sf0.001/responses.parquet", ["Trendyol"]).rows.select("url")
    plan = _plan(df)
    assert "PushedFilters" in plan and "Trendyol" in plan
    assert "body" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_counting_queries_move_no_bodies(spark, data_dir):
    from yorumflow import jobs
    for job in (jobs.fetch_health, jobs.late_responses):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        above_scan = [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]
        assert above_scan and not any("body" in line for line in above_scan)
