"""Store writes: replay safety, partitions, and a lossless delimited export."""

import tempfile

from pyspark.sql import functions as F

from yorumflow.schemas import RECORD_COLUMNS, REVIEW_SCHEMA
from yorumflow.sources import store as ST
from yorumflow.sources.runs import RunFolder


def _reviews(spark, run_id, texts):
    rows = []
    for i, t in enumerate(texts):
        rec = [None] * len(RECORD_COLUMNS)
        rec[0] = "Ürün"
        rec[4] = t
        rows.append(tuple(rec) + ("Trendyol", run_id, "u", i, "2023-01-01", None))
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_replaying_a_run_replaces_it(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    ST.append_reviews(_reviews(spark, "r1", ["a", "b"]), path)
    ST.append_reviews(_reviews(spark, "r2", ["c"]), path)
    ST.append_reviews(_reviews(spark, "r1", ["a", "b"]), path)
    got = ST.open_store(spark, path)
    assert got.count() == 3
    assert {r.run_id: r["count"] for r in got.groupBy("run_id").count().collect()} == {"r1": 2, "r2": 1}


def test_missing_store_is_empty(spark):
    got = ST.open_store(spark, tempfile.mkdtemp(prefix="none-") + "/absent")
    assert got.count() == 0
    assert got.columns == list(REVIEW_SCHEMA.fieldNames())


def test_export_round_trip_keeps_quotes_newlines_null_and_empty(spark):
    # Made-up comment texts for the test, chosen for quoting and NULL handling.
    texts = ['say "hi"', "two\nlines", "", None, "şekerli, ılık"]
    store = _reviews(spark, "r1", texts)
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    ST.export_reviews(store, "Trendyol", path)
    back = ST.read_export(spark, path)
    assert back.columns == list(RECORD_COLUMNS)
    assert sorted(map(repr, (r.comment for r in back.collect()))) == sorted(map(repr, texts))
    assert back.where(F.col("commentTitle").isNotNull()).count() == 0


def test_replay_without_rows_clears_the_run(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    ST.append_reviews(_reviews(spark, "r1", ["a", "b"]), path, run_id="r1")
    ST.append_reviews(_reviews(spark, "r2", ["c"]), path, run_id="r2")
    ST.append_reviews(_reviews(spark, "r1", []), path, run_id="r1")
    assert [(r.run_id, r.comment) for r in ST.open_store(spark, path).collect()] == [("r2", "c")]


def test_an_attempt_counts_as_a_whole_once_recorded(spark):
    folder = RunFolder(tempfile.mkdtemp(prefix="runs-"))
    rows = spark.createDataFrame([("r1", "X", "u1", 1, "bad_date"), ("r2", "X", "u2", 1, "bad_date")],
                                 "run_id string, source string, url string, pos int, reason string").withColumn("capture_id", F.col("run_id"))

    def rejects():
        return {(r.run_id, r.url) for r in folder.read(spark, "rejects").collect()}

    folder.write("rejects", rows, "first")
    assert rejects() == set()
    folder.record(rows.select("run_id"), "first")
    assert rejects() == {("r1", "u1"), ("r2", "u2")}
    folder.write("rejects", rows.withColumn("url", F.lit("new")), "crashed")
    assert rejects() == {("r1", "u1"), ("r2", "u2")}
    folder.record(rows.select("run_id").where("run_id = 'r1'"), "without rows")
    assert rejects() == {("r2", "u2")}


def test_export_keeps_outer_white_space(spark):
    # Made-up comment texts for the test.
    texts = [" lead trail ", "\nline"]
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    ST.export_reviews(_reviews(spark, "r1", texts), "Trendyol", path)
    assert sorted(r.comment for r in ST.read_export(spark, path).collect()) == sorted(texts)
