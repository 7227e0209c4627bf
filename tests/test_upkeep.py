"""Store repair, imports and tracked models on small tables made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from yorumflow.plans import store_analytics as A
from yorumflow.plans import upkeep as UP
from yorumflow.schemas import RECORD_COLUMNS, STORE_SCHEMA
from yorumflow.sources import store as ST

CAPTURES = "capture_id string, source string, as_of date, started_at timestamp_ntz, finished_at timestamp_ntz"


def at(day):
    return datetime.datetime(2023, 1, day)


def stored(spark, rows):
    """Store rows from (run_id, day of write, fields)."""
    full = []
    for run_id, day, fields in rows:
        record = {"source": "Trendyol", "run_id": run_id, "written_at": at(day), "pos": 0, "date_key": "", "productTitle": "Oven", **fields}
        full.append(tuple(record.get(f.name) for f in STORE_SCHEMA))
    return spark.createDataFrame(full, STORE_SCHEMA)


def captures(spark, rows):
    return spark.createDataFrame([(c, "Trendyol", at(day).date(), at(day), at(day) if done else None) for c, day, done in rows], CAPTURES)


def test_repair_keeps_the_last_write_of_finished_captures(spark):
    store = stored(spark, [
        ("a", 1, {"comment": "old"}), ("a", 2, {"comment": "twice"}), ("a", 2, {"comment": "twice"}), ("a", 2, {"comment": None}),
        ("b", 1, {"comment": "stopped"}), ("B", 1, {"comment": "other case"}), ("c", 3, {"comment": "once"})])
    known = captures(spark, [("a", 1, True), ("a", 1, True), ("b", 1, False), ("c", 1, True), ("empty", 1, True)])
    repaired = UP.repair_store(store, known)
    assert sorted(str(r.comment) for r in repaired.kept.collect()) == ["None", "once", "twice", "twice"]
    assert {(r.comment, r.reason) for r in repaired.quarantined.collect()} == {
        ("old", "superseded"), ("stopped", "unfinished"), ("other case", "unknown_capture")}
    again = UP.repair_store(repaired.kept, known)
    assert again.kept.count() == 4 and again.quarantined.count() == 0


@pytest.fixture
def files(spark, tmp_path):
    dates = {"HepsiBurada": ["2023-01-02", "soon", None], "Amazon": ["Türkiye'de 5 Mart 2023 tarihinde değerlendirildi", "NE", "?"],
             "N11": ["04/03/2023 20:07", "31.02.2023"], "Trendyol": ["2023-03-04T10:20:30", "2023-03-04T10:20:30+03:00"]}
    rows = [("r", 1, {"source": s, "date": d, "comment": f' "{i}",\n', "seller": ""}) for s, own in dates.items() for i, d in enumerate(own)]
    paths = {s: f"{tmp_path}/{s}.csv" for s in dates}
    for source, path in paths.items():
        ST.export_reviews(stored(spark, rows), source, path)
    return paths


def test_imported_files_keep_their_text_and_get_their_sources_dates(spark, tmp_path, files):
    store = f"{tmp_path}/store"
    assert UP.import_reviews(spark, files, store) == []
    once = sorted(map(repr, ST.open_store(spark, store).collect()))
    assert UP.import_reviews(spark, files, store) == []
    rows = ST.open_store(spark, store).collect()
    assert sorted(map(repr, rows)) == once and len(rows) == 10
    assert all(r.comment.startswith(' "') and r.comment.endswith('",\n') and r.seller == "" and r.color is None for r in rows)
    day = datetime.date
    assert {(r.source, r.date, r.date_key, r.review_date) for r in rows} == {
        ("HepsiBurada", "2023-01-02", "2023-01-02", day(2023, 1, 2)), ("HepsiBurada", "soon", "soon", None), ("HepsiBurada", None, None, None),
        ("Amazon", "Türkiye'de 5 Mart 2023 tarihinde değerlendirildi", "2023-03-05", day(2023, 3, 5)),
        ("Amazon", "NE", "1900-01-01", day(1900, 1, 1)), ("Amazon", "?", None, None),
        ("N11", "04/03/2023 20:07", "2023-03-04", day(2023, 3, 4)), ("N11", "31.02.2023", None, None),
        ("Trendyol", "2023-03-04T10:20:30", "2023-03-04T10:20:30", day(2023, 3, 4)), ("Trendyol", "2023-03-04T10:20:30+03:00", None, None)}


def test_a_file_with_another_header_is_rejected_whole(spark, tmp_path, files):
    spark.read.text(files["N11"]).select(F.regexp_replace("value", "^productTitle,", "title,")).write.text(f"{tmp_path}/renamed")
    assert UP.import_reviews(spark, {"N11": f"{tmp_path}/renamed", "Trendyol": files["Trendyol"]}, f"{tmp_path}/store") == ["N11"]
    assert {r.source for r in ST.open_store(spark, f"{tmp_path}/store").collect()} == {"Trendyol"}


def test_models_are_compared_whatever_their_spelling(spark):
    def review(source, title, rating, comment="x", page=1):
        return ("r", 1, {"source": source, "productTitle": title, "rating": rating, "comment": comment, "productURL": f"u&pageNumber={page}"})

    store = stored(spark, [
        review("Trendyol", "Oven VF-4154", "5"), review("Trendyol", "vf4154 oven", "3"), review("Trendyol", "vf4154 oven", "3", page=2),
        review("HepsiBurada", "Set (vF4154, AB-1234)", "2"), review("HepsiBurada", "VF4154", None), review("N11", "VF4154S", "rating r80"),
        review("N11", "XVF4154 ıVF4154 VF41545 4154", "rating r80"), review("Amazon", "AB1234", None)])
    got = {(r.model, r.source): tuple(r)[2:] for r in A.compare_marketplaces(store).collect()}
    assert got == {("VF4154", "Trendyol"): (2, 2, 4.0, 2.0, 2.0), ("VF4154", "HepsiBurada"): (2, 1, 2.0, 4.0, -2.0),
                   ("VF4154S", "N11"): (1, 1, 4.0, None, None), ("AB1234", "Amazon"): (1, 0, None, None, None)}


def test_drift_follows_finished_captures(spark):
    assert "productURL" in RECORD_COLUMNS
    store = stored(spark, [(run, 1, {"rating": rating, "comment": comment, "productURL": "u"}) for run, rating, comment in (
        ("a", "4", "x"), ("a", "4", "x"), ("a", "2", "y"), ("stopped", "1", "x"), ("unrated", None, "x"), ("b", "5", "x"), ("c", "1", "x"))])
    known = captures(spark, [("c", 3, True), ("a", 1, True), ("stopped", 2, False), ("unrated", 2, True), ("b", 3, True), ("b", 3, True)])
    got = [(r.capture_id, r.previous_capture_id, r.n_rated, r.avg_rating, r.previous_avg, r.change)
           for r in A.review_rating_drift(store, known).orderBy("capture_id").collect()]
    assert got == [("b", "a", 1, 5.0, 3.0, 2.0), ("c", "b", 1, 1.0, 5.0, -4.0)]
