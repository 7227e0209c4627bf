"""Complaint words, turning points, pseudonymised copies and review history on rows made up for the tests."""

import datetime
import statistics
from collections import Counter

import pytest

from yorumflow import jobs
from yorumflow.plans.insights import complaint_words, model_turning_points, typical_reviews
from yorumflow.plans.privacy import pseudonymise_store
from yorumflow.schemas import STORE_SCHEMA


def day(n):
    return datetime.date(2023, 1, n)


def stored(spark, rows):
    base = {"source": "Trendyol", "run_id": "a", "pos": 0, "date_key": "", "productTitle": "Oven"}
    return spark.createDataFrame([tuple((base | row).get(f.name) for f in STORE_SCHEMA) for row in rows], STORE_SCHEMA)


def test_complaint_words_count_each_review_once(spark):
    rows = [{"rating": "1", "comment": "Bozuk ISI, bozuk geldi"}, {"rating": "2", "comment": "görüntü bozuk"},
            {"rating": "5", "comment": "görüntü İyi 10/10"}, {"rating": "5", "comment": "NE"}, {"rating": None, "comment": "bozuk"},
            {"rating": "4", "comment": None}, {"rating": "3", "comment": ""}, {"rating": "5", "comment": "iyi", "source": "HepsiBurada"}]
    found = complaint_words(stored(spark, rows + rows[:1])).collect()
    assert {(r.source, r.word): (r.n_low, r.n_rest, r.low_share, r.rest_share, r.excess) for r in found} == {
        ("Trendyol", "bozuk"): (2, 0, 1, 0, 1), ("Trendyol", "ısı"): (1, 0, 0.5, 0, 0.5), ("Trendyol", "geldi"): (1, 0, 0.5, 0, 0.5),
        ("Trendyol", "görüntü"): (1, 1, 0.5, 1, -0.5), ("Trendyol", "iyi"): (0, 1, 0, 1, -1), ("HepsiBurada", "iyi"): (0, 1, 0, 1, -1)}
    assert complaint_words(stored(spark, [])).count() == 0


def test_typical_comments_are_nearest_to_all_others(spark):
    low = ["bozuk geldi", "Geldi bozuk!", "bozuk ve ses yapıyor", "kargo geç geldi", "bozuk geldi", "ses"]
    rest = ["güzel ürün", "çok güzel", "güzel", "10/10", "hızlı kargo"]
    rows = [{"rating": str(stars), "comment": c, "buyerName": str(i), "productURL": "p&pageNumber=2"}
            for stars, texts in ((2, low), (4, rest)) for i, c in enumerate(texts)]
    odd = [{"rating": "1", "comment": "tek", "productURL": "q"}, {"rating": None, "comment": "ses", "productURL": "q"},
           {"rating": "5", "comment": None, "productURL": "q"}, {"rating": "5", "comment": "NE", "productURL": "q"}, {"rating": "1", "comment": "ses"}]
    want = {("q", "low"): (1, "tek", None)}
    for tone, texts in (("low", low), ("rest", rest)):
        sets = [(t, set(t.lower().replace("!", "").split())) for t in texts if t != "10/10"]
        means = [(statistics.mean(len(a & b) / (len(a) * len(b)) ** 0.5 for j, (_, b) in enumerate(sets) if j != i), t) for i, (t, a) in enumerate(sets)]
        top = max(means)[0]
        want["p", tone] = (len(sets), min(t for m, t in means if m >= top - 1e-9), pytest.approx(top))
    found = typical_reviews(stored(spark, rows + odd + rows[:2])).collect()
    assert {(r.product_key, r.tone): (r.n_comments, r.comment, r.score) for r in found} == want
    assert typical_reviews(stored(spark, [])).count() == 0


def turn_by_hand(ratings):
    """The day with the farthest sum, from the definition, for (day, stars) pairs."""
    mean = statistics.mean(s for _, s in ratings)
    days = sorted({d for d, _ in ratings})[1:]
    sums = {d: abs(sum(s - mean for other, s in ratings if other < d)) for d in days}
    turn = min(d for d in days if sums[d] >= max(sums.values()) - 1e-9)
    before, after = [s for d, s in ratings if d < turn], [s for d, s in ratings if d >= turn]
    strength = sums[turn] / (len(ratings) ** 0.5 * statistics.pstdev(s for _, s in ratings))
    return [day(turn), len(before), len(after), *map(pytest.approx, (
        statistics.mean(before), statistics.mean(after), statistics.mean(after) - statistics.mean(before), strength))]


def test_ratings_turn_on_the_day_with_the_farthest_sum(spark):
    models = {"AB-1234": [(1, 5), (2, 4), (2, 5), (5, 1), (6, 2), (6, 1), (9, 4)], "CD5678": [(1, 3), (2, 5), (3, 3), (4, 5)],
              "EF1111": [(1, 5), (1, 2)], "GH2222": [(1, 4), (3, 4)]}
    rows = [{"productTitle": f"Oven {m}", "buyerName": str(i), "rating": str(s), "review_date": day(d)}
            for m, ratings in models.items() for i, (d, s) in enumerate(ratings)]
    rows += [{"productTitle": "Oven AB1234", "rating": "1"}, {"productTitle": "Oven", "rating": "1", "review_date": day(1)}]
    found = {r.model: list(r)[1:] for r in model_turning_points(stored(spark, rows + rows[:3])).collect()}
    assert found == {"AB1234": turn_by_hand(models["AB-1234"]), "CD5678": turn_by_hand(models["CD5678"])}


def test_pseudonymised_rows_hide_buyers_and_rare_places(spark):
    rows = [{"buyerName": f"Can {x}", "buyerAge": "34", "buyerLocation": " İzmir", "pos": i} for i, x in enumerate("ABC")]
    rows += [{"buyerName": "Can A", "buyerAge": "39", "buyerLocation": "izmir", "pos": 3, "comment": "Can A, Can Ali. (Can A)", "commentTitle": "Can A"},
             {"buyerName": "a\\E.*", "buyerAge": "35", "buyerLocation": "Van", "pos": 4, "comment": "by a\\E.* and all"},
             {"buyerName": "NE", "buyerAge": "n/a", "buyerLocation": "n/a", "pos": 5, "comment": "NE"},
             {"buyerName": None, "buyerAge": "?", "buyerLocation": None, "pos": 6}]
    rows += [{"buyerName": f"Ece {x}", "buyerAge": "31", "buyerLocation": "Muş", "pos": 7 + i} for i, x in enumerate("AB")]
    store = stored(spark, rows + rows[:1])
    copy = pseudonymise_store(store, b"made-up secret", k=3)
    assert copy.columns == store.columns and copy.count() == len(rows) + 1
    out = {r.pos: r for r in copy.collect()}
    assert [(out[i].buyerAge, out[i].buyerLocation) for i in range(8)] == [
        *[("30", "izmir")] * 4, ("30", "NE"), ("n/a", "n/a"), ("NE", "NE"), ("30", "NE")]
    assert (out[3].comment, out[3].commentTitle, out[4].comment) == ("[buyer], Can Ali. ([buyer])", "[buyer]", "by [buyer] and all")
    assert out[0].buyerName == out[3].buyerName != out[1].buyerName and len(out[0].buyerName) == 64
    assert (out[5].buyerName, out[5].comment, out[6].buyerName) == ("NE", "NE", None)
    assert "made-up secret" not in copy._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymise_store(store, b"")


def test_pseudonymised_copy_keeps_every_row(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/tracked_reviews.parquet")
    copy = jobs.pseudonymise_store(spark, folder, f"{tmp_path}/copy", "made-up secret")
    kept = ["source", "run_id", "page_url", "pos", "productURL", "rating", "date", "written_at"]
    assert Counter(map(tuple, copy.select(kept).collect())) == Counter(map(tuple, rows.select(kept).collect()))
    assert any(p.name.startswith("run_id=") for p in (tmp_path / "copy").glob("source=*/*"))


CAPTURES = "capture_id string, source string, as_of date, finished_at timestamp"


def crawls(spark):
    """Two finished crawls of one marketplace; the second one shows fewer reviews."""
    captures = spark.createDataFrame([(c, "Amazon", day(n), datetime.datetime(2023, 1, n)) for c, n in (("a", 1), ("b", 8))], CAPTURES)
    shown = {"a": [("x", 2, "p&pageNumber=1"), ("y", 5, "p&pageNumber=1"), ("old", 1, "p&pageNumber=2"), ("z", 5, "q")],
             "b": [("x", 2, "p&pageNumber=2"), ("new", 7, "p&pageNumber=1"), ("r", 5, "q")]}
    rows = [{"source": "Amazon", "run_id": c, "buyerName": b, "review_date": day(d), "productURL": u} for c, own in shown.items() for b, d, u in own]
    return captures, stored(spark, rows)
