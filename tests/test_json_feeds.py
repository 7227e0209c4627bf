"""Decoding of JSON pages: white space, number spelling and malformed bodies (all made up)."""

import json

from pyspark.sql import functions as F

from yorumflow.functions import json_feeds as J


def _decoded(spark, body, schema=J.TRENDYOL_REVIEWS):
    doc = J.decode(F.col("body"), schema)
    return spark.createDataFrame([(body,)], "body string").select(
        doc.alias("doc"), (J.is_object(F.col("body")) & J.fits(doc)).alias("ok"), J.is_object(F.col("body")).alias("is_object")).first()


def test_white_space_around_an_object_is_fine(spark):
    got = _decoded(spark, ' \n{"statusCode": 200, "result": null}\n')
    assert got.ok and got.doc.statusCode == 200


def test_numbers_may_be_text(spark):
    got = _decoded(spark, '{"statusCode":"200","result":{"productReviews":{"totalPages":"7","content":[]}}}')
    assert got.ok and (got.doc.statusCode, got.doc.result.productReviews.totalPages) == (200, 7)


def test_numbers_keep_their_spelling(spark):
    body = '{"statusCode":200,"result":{"productReviews":{"totalPages":1,"content":[{"rate":4.50,"reviewLikeCount":1e2,"comment":"a\\": 5, b"}]}}}'
    entry = _decoded(spark, body).doc.result.productReviews.content[0]
    assert (entry.rate, entry.reviewLikeCount, entry.comment) == ("4.50", "1e2", 'a": 5, b')


def test_only_one_object_is_accepted(spark):
    for body in ('{"statusCode":200} {"statusCode":200}', '{"statusCode":200},{"a":1}', '{"a":1}] {}', "[1]", '{"statusCode":', "", None):
        assert not _decoded(spark, body).is_object


def test_text_that_looks_like_keys_and_numbers_stays(spark):
    comments = (":5, cok iyi", ": 3,", ":5}", '": 4, "', "a\\", "\\\": 7}", "\u0131" * 20_000)
    entries = [{"comment": c, "rate": 5} for c in comments]
    body = json.dumps({"statusCode": 200, "result": {"productReviews": {"totalPages": 1, "content": entries}}})
    got = _decoded(spark, body)
    assert got.ok
    assert [(e.comment, e.rate) for e in got.doc.result.productReviews.content] == [(c, "5") for c in comments]


def test_an_object_of_another_shape_is_still_an_object(spark):
    got = _decoded(spark, '{"statusCode":200,"result":"none"}')
    assert got.is_object and not got.ok and got.doc.statusCode == 200
