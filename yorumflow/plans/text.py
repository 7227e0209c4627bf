"""Text jobs over stored comments: copy rings, near copies and a rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.plans.graph import connected_components
from yorumflow.plans.store_analytics import distinct_typed, present, turkish_lower
from yorumflow.schemas import NE
from yorumflow.session import materialize

MIN_RING_COMMENT = 40


def _buyer_node(source, buyer):
    return F.concat(source, F.lit("|"), buyer)


def copy_rings(store: DataFrame, min_chars: int = MIN_RING_COMMENT) -> DataFrame:
    """Buyers linked by posting the identical comment, grouped transitively into rings.

    Each comment group links its buyers to the group's smallest buyer id (a
    star), never all pairs; rings are the connected components with at least
    two buyers, named by their smallest ``source|buyerName``.
    """
    d = distinct_typed(store).where(
        F.col("comment").isNotNull() & (F.col("comment") != NE)
        & (F.char_length("comment") >= min_chars) & F.col("buyerName").isNotNull())
    posts = d.select("comment", _buyer_node(F.col("source"), F.col("buyerName")).alias("node"),
                     "source", F.col("buyerName").alias("buyer")).distinct()
    heads = posts.groupBy("comment").agg(F.min("node").alias("head"), F.countDistinct("node").alias("n"))
    edges = posts.join(heads.where(F.col("n") >= 2), "comment").where(F.col("node") != F.col("head")) \
        .select(F.col("node").alias("src"), F.col("head").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    names = posts.select("node", "source", "buyer").distinct()
    return comps.join(sizes.where(F.col("ring_size") >= 2), "component").join(names, "node").select(
        "source", "buyer", F.col("component").alias("ring_id"), F.col("ring_size").cast("long"))


def _words(text):
    return F.regexp_extract_all(turkish_lower(text), F.lit(r"(?U)\w+"), 0)


def _bucket_links(rows: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (src, dst) that join all similar comments (doc) of a bucket (band, key), with their ``sets`` (doc, grams).

    Comments are first compared with the smallest one of their bucket.  Those linked so form parts, and then
    only comments of different parts are compared, starting from those outside the bucket's largest part.
    Crowded buckets of copies are therefore neither gathered in one task nor expanded into pairs.
    """
    def similar(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("a", "b"))
        return pairs.join(sets.toDF("src", "a"), "src").join(sets.toDF("dst", "b"), "dst") \
            .where(both / (F.size("a") + F.size("b") - both) >= threshold).select("src", "dst")

    filed = rows.select(F.xxhash64("band", "key").alias("bucket"), "doc")
    heads = filed.groupBy("bucket").agg(F.min("doc").alias("dst"), F.max("doc").alias("last")).where(F.col("dst") < F.col("last"))
    met = materialize(filed.join(heads, "bucket").select("bucket", "doc", "dst"))
    near = materialize(similar(met.where(F.col("doc") != F.col("dst")).select(F.col("doc").alias("src"), "dst").distinct()))
    parts = connected_components(near)
    entries = materialize(met.join(parts, F.col("doc") == F.col("node"), "left").select("bucket", "doc", F.coalesce("component", "doc").alias("part")))
    largest = entries.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    entries = entries.join(largest, "bucket")
    across = entries.where(F.col("part") != F.col("main")).alias("a").join(entries.alias("b"), "bucket").where(
        (F.col("a.part") != F.col("b.part")) & ((F.col("b.part") == F.col("b.main")) | (F.col("a.doc") < F.col("b.doc"))))
    return near.unionByName(similar(across.select(F.greatest("a.doc", "b.doc").alias("src"), F.least("a.doc", "b.doc").alias("dst")).distinct()))


def near_duplicate_comments(store: DataFrame, num_hashes: int = 72, bands: int = 24,
                            threshold: float = 0.6) -> DataFrame:
    """Groups of distinct stored comments that are near copies of each other.

    Comments become sets of word bigrams, or the whole text below two words.  Equal sets are
    linked directly.  Of the others, those that share a band of their ``num_hashes`` MinHash
    values meet in a bucket, which 99.7 % of the pairs at a similarity of 0.6 do.  There all comments
    with a Jaccard similarity of ``threshold`` or more are linked.  Groups are the connected
    components of those links.
    Returns one row per grouped comment with its group id and size.
    """
    rows = num_hashes // bands
    d = distinct_typed(store).where(present(F.col("comment")))
    d = d.withColumn("doc", F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0002"))
                                                           for c in ("source", "productURL", "buyerName",
                                                                     "date", "comment")]), 256))
    w = d.select("doc", _words(F.col("comment")).alias("w"), F.col("comment"))
    grams = F.when(F.size("w") < 2, F.array("comment")).otherwise(
        F.expr("transform(sequence(1, greatest(size(w) - 1, 1)), i -> concat(get(w, i - 1), ' ', get(w, i)))"))
    sets = materialize(w.select("doc", F.array_sort(F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))).alias("grams")))
    firsts = materialize(sets.groupBy("grams").agg(F.min("doc").alias("head")))
    equal = sets.join(firsts, "grams").where(F.col("doc") != F.col("head")).select(F.col("doc").alias("src"), F.col("head").alias("dst"))
    sigs = firsts.select(F.col("head").alias("doc"), F.expr(
        f"transform(sequence(0, {num_hashes - 1}), i -> array_min(transform(grams, g -> xxhash64(i, g))))").alias("sig"))
    band_rows = sigs.select("doc", F.posexplode(F.expr(
        f"transform(sequence(0, {bands - 1}), b -> xxhash64(b, slice(sig, b * {rows} + 1, {rows})))")).alias("band", "key"))
    edges = equal.unionByName(_bucket_links(band_rows, firsts.select(F.col("head").alias("doc"), "grams"), threshold))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").join(d, comps["node"] == d["doc"]).select(
        "source", "productURL", "buyerName", "date", "comment",
        F.col("component").alias("group_id"), F.col("group_size").cast("long"))


TRAIN_BEFORE = "2022-09-01"


def labelled_reviews(store: DataFrame) -> DataFrame:
    """Distinct reviews with a whole-star rating 1-5 and a comment, with their text."""
    d = distinct_typed(store)
    r = F.col("rating_value")
    text = F.concat_ws(" ", F.when(present(F.col("commentTitle")), F.col("commentTitle")), F.col("comment"))
    return d.where(r.isNotNull() & (r == F.floor(r)) & (r >= 1) & (r <= 5)
                   & F.col("comment").isNotNull() & (F.col("comment") != NE) & (F.col("comment") != "")) \
        .withColumn("stars", r.cast("int")).withColumn("text", turkish_lower(text))


def rating_from_text(store: DataFrame, train_before: str = TRAIN_BEFORE, num_features: int = 1 << 18,
                     max_iter: int = 40, reg: float = 0.001) -> DataFrame:
    """Predict whole-star ratings from comment and title words.

    A Spark ML pipeline (word tokens, hashed word counts scaled to unit length, so that long
    comments weigh no more than short ones, multinomial logistic regression) is fitted on every labelled review dated before ``train_before`` and
    applied to the rest, which are returned with their true and predicted
    stars.  Every word counts, however rare; words whose hashes agree in
    ``num_features`` places share a weight.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer

    # Fitting reads the rows many times, so they are written once.
    data = materialize(labelled_reviews(store).select(
        "source", "rep", "stars", "text", "review_day", (F.col("stars") - 1).cast("double").alias("label")))
    day = F.col("review_day")
    is_train = day.isNotNull() & (day < F.lit(train_before).cast("date"))
    train = data.where(is_train)
    test = data.where(~is_train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        Normalizer(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg, standardization=False),
    ])
    model = pipeline.fit(train)
    out = model.transform(test)
    return out.select("source", F.col("rep.run_id").alias("run_id"), F.col("rep.page_url").alias("page_url"),
                      F.col("rep.pos").alias("pos"), "stars", (F.col("prediction") + 1).cast("int").alias("predicted"))
