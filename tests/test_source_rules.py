"""Source rules: URL cutting, page plans, buyer fields and votes."""

from pyspark.sql import functions as F

from yorumflow.operators import hepsiburada as HB
from yorumflow.operators import trendyol as TY


def test_trendyol_content_and_merchant_ids(spark):
    df = spark.createDataFrame([("/b/oven-p-123?boutiqueId=61&merchantId=9",), ("/b/oven-p-123",)], "u string")
    got = df.select(TY.content_id(F.col("u")).alias("c"), TY.merchant_id(F.col("u")).alias("m")).collect()
    assert (got[0].c, got[0].m) == ("123", "9")
    assert (got[1].c, got[1].m) == ("12", "/b/oven-p-123")


def _plan(spark, total_pages, status=200, full=False, missing=False):
    keys = spark.createDataFrame([("c", 1, 0, "base&page=", "base&page=0")],
                                 "capture_id string, listing_page int, product_pos int, review_base string, "
                                 "review_url_page0 string")
    schema = "capture_id string, url string, ok boolean, doc struct<statusCode:int, result:struct<productReviews:struct<totalPages:int>>>"
    rows = [] if missing else [("c", "base&page=0", True, (status, ((total_pages,),)))]
    page0 = spark.createDataFrame(rows, schema)
    return sorted(r.page_no for r in TY.review_plan(keys, page0, full=full).collect())


def test_trendyol_review_plan_skips(spark):
    for n in (0, 1, 2, 3):
        assert _plan(spark, n) == [0]
    assert _plan(spark, 4) == [0, 2]
    assert _plan(spark, 6) == [0, 2, 3, 4]
    assert _plan(spark, 100) == [0] + list(range(2, 99))
    assert _plan(spark, 101) == list(range(0, 100))
    assert _plan(spark, 50, status=404) == [0]
    assert _plan(spark, 50, missing=True) == [0]
    assert _plan(spark, 6, full=True) == [0, 1, 2, 3, 4, 5]
    assert _plan(spark, 150, full=True) == list(range(100))


def test_hepsiburada_buyer_fields_and_votes(spark):
    schema = ("e struct<customer:struct<name:string,surname:string,birthDate:string>,"
              "reactions:map<string,string>>, as_of date")
    rows = [((("Deniz", None, "1990-12-31T00:00:00"), None), "2022-01-01"),
            ((("A", "B", None), {}), "2022-01-01"),
            ((("A", "B", "19x0"), {"clap": None}), "2022-01-01")]
    df = spark.createDataFrame([(r[0], __import__("datetime").date.fromisoformat(r[1])) for r in rows], schema)
    e = F.col("e")
    got = df.select(HB.buyer_name(e).alias("n"), HB.buyer_age(e, F.col("as_of")).alias("a"),
                    HB.votes(e, "clap").alias("l"), HB.votes(e, "thumbsdown").alias("d")).collect()
    assert (got[0].n, got[0].a, got[0].l, got[0].d) == ("Deniz None", "32", "NE", "NE")
    assert (got[1].a, got[1].l, got[1].d) == ("NE", "0", "0")
    assert (got[2].a, got[2].l, got[2].d) == (None, None, "0")
