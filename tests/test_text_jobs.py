"""Copy rings against a brute-force grouping, and near-copy groups on built rows."""

from pyspark.sql import functions as F

from yorumflow.plans import text as TX
from yorumflow.schemas import RECORD_COLUMNS, STORE_SCHEMA


def _store(spark, rows):
    out = []
    for i, (source, buyer, product, comment) in enumerate(rows):
        rec = {c: None for c in RECORD_COLUMNS}
        rec.update(productTitle="P", buyerName=buyer, productURL=product, comment=comment, rating="5")
        out.append(tuple(rec[c] for c in RECORD_COLUMNS) + (source, "r1", "u", i, "2023-01-01", None, None))
    return spark.createDataFrame(out, STORE_SCHEMA)


# Made-up review texts for the tests, long enough to count as pasted copies.
PASTE_A = "bu ürünü herkese tavsiye ederim, çok kaliteli ve hızlı geldi gerçekten"
PASTE_B = "kargo çok geç geldi ve kutu hasarlıydı, bir daha asla almam bu satıcıdan"


def _brute_rings(rows, min_chars=40):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_text = {}
    for source, buyer, _, comment in rows:
        if comment and comment != "NE" and len(comment) >= min_chars and buyer is not None:
            by_text.setdefault(comment, set()).add(f"{source}|{buyer}")
    for group in by_text.values():
        group = sorted(group)
        for g in group[1:]:
            parent[find(g)] = find(group[0])
    comps = {}
    for n in parent:
        comps.setdefault(find(n), set()).add(n)
    out = set()
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_copy_rings_match_brute_force(spark):
    rows = [
        ("Trendyol", "A", "p1", PASTE_A), ("Trendyol", "B", "p2", PASTE_A), ("Trendyol", "C", "p3", PASTE_B),
        ("Trendyol", "B", "p4", PASTE_B), ("Amazon", "D", "p5", PASTE_B), ("Trendyol", "E", "p6", "kısa yorum"),
        ("Trendyol", "F", "p7", "kısa yorum"), ("Trendyol", "G", "p8", "NE"), ("Trendyol", "H", "p9", "NE"),
        ("Trendyol", "A", "p1", PASTE_A), ("N11", "Z", "p1", PASTE_A + " farklı"),
    ]
    got = {(f"{r.source}|{r.buyer}", r.ring_id, r.ring_size) for r in TX.copy_rings(_store(spark, rows)).collect()}
    assert got == _brute_rings(rows)
    assert {g[1] for g in got} == {"Amazon|D"}


def test_near_copies_group_edited_pastes(spark):
    base = "ürün çok güzel paketleme harika kargo hızlı satıcıya teşekkürler herkese öneririm"
    rows = [
        ("Trendyol", "A", "p1", base),
        ("Trendyol", "B", "p2", base + " gerçekten"),
        ("Amazon", "C", "p3", base.replace("harika", "süper")),
        ("Trendyol", "D", "p4", "berbat bir ürün iki gün sonra bozuldu iade etmek zorunda kaldım"),
    ]
    out = TX.near_duplicate_comments(_store(spark, rows)).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.group_id, set()).add(r.buyerName)
    assert {"A", "B"} <= max(groups.values(), key=len)
    assert all("D" not in g for g in groups.values())


def test_copies_with_a_third_of_their_word_pairs_changed_are_found(spark):
    # Made-up comments: 15 of 23 word pairs are shared.
    rows = []
    for i in range(12):
        words = [f"kelime{i}x{k}" for k in range(20)]
        rows += [("Trendyol", f"{i}a", "p1", " ".join(words)), ("Trendyol", f"{i}b", "p2", " ".join([*words[:16], *"abcd"]))]
    groups = {}
    for r in TX.near_duplicate_comments(_store(spark, rows)).collect():
        groups.setdefault(r.group_id, set()).add(r.buyerName)
    assert sorted(map(sorted, groups.values())) == sorted([f"{i}a", f"{i}b"] for i in range(12))


def _links_of_a_bucket(spark, sets):
    docs = spark.createDataFrame(sets, "doc string, grams array<long>")
    rows = docs.select(F.lit(0).alias("band"), F.lit(1).alias("key"), "doc")
    return sorted(map(tuple, TX._bucket_links(rows, docs, 0.6).collect()))


def test_comments_unlike_the_first_of_their_bucket_are_linked(spark):
    found = _links_of_a_bucket(spark, [("a", [1, 2, 3]), ("b", [3, 4, 5, 6]), ("c", [3, 4, 5, 6, 7]), ("d", [1, 2, 3, 8])])
    assert found == [("c", "b"), ("d", "a")]


def test_comments_that_resemble_different_others_are_linked_too(spark):
    # A chain: a-c, c-d and d-b are similar, all other pairs are not.
    sets = [("a", [1, 2, 3, 4, 5, 6]), ("c", [2, 3, 4, 5, 6, 7]), ("d", [3, 4, 5, 6, 7, 8]), ("b", [4, 5, 6, 7, 8, 9])]
    assert _links_of_a_bucket(spark, sets) == [("c", "a"), ("d", "b"), ("d", "c")]


def test_words_of_a_single_review_count(spark):
    # Made-up reviews: each telling word occurs once before the split day.
    store = _store(spark, [("Trendyol", f"B{i}", f"p{i}", word) for i, word in enumerate(["harika", "berbat"] * 2)])
    late = F.col("pos") >= 2
    store = store.withColumn("rating", F.when(F.col("comment") == "harika", "5").otherwise("1")) \
        .withColumn("review_date", F.when(late, "2022-12-15").otherwise("2022-01-15").cast("date"))
    assert sorted((r.stars, r.predicted) for r in TX.rating_from_text(store).collect()) == [(1, 1), (5, 5)]


def test_ratings_beat_the_most_frequent_one(spark, data_dir):
    store = spark.read.schema(STORE_SCHEMA).parquet(f"{data_dir}/sf0.1/review_store.parquet")
    before = F.coalesce(F.col("review_day") < F.lit(TX.TRAIN_BEFORE).cast("date"), F.lit(False))
    usual = TX.labelled_reviews(store).where(before).groupBy("stars").count().orderBy(F.desc("count")).first().stars
    rows = TX.rating_from_text(store).collect()
    right = sum(r.stars == r.predicted for r in rows) / len(rows)
    assert right >= sum(r.stars == usual for r in rows) / len(rows) + 0.05
