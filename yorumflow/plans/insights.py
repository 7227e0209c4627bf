"""What stored reviews say about products: words of complaints, typical comments and days on which ratings turn."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yorumflow.plans.store_analytics import IDENTITY, MODEL_CODE, product_key, turkish_lower, typed_rating
from yorumflow.schemas import NE
from yorumflow.session import materialize

LOW = 2  # stars; reviews rated so or lower are complaints
TIE = 1e-9  # sums of ratings that differ by less are equal


def comment_words(comment: Column) -> Column:
    """The different words of a comment: runs of letters, composed and in Turkish lower case."""
    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return F.array_distinct(F.regexp_extract_all(turkish_lower(composed(comment)), F.lit(r"\p{L}+"), 0))


def complaint_words(store: DataFrame) -> DataFrame:
    """How much more often each word occurs in low-star reviews than in others, per marketplace.

    Each review counts once, however often it was stored, and each word once per review.  Reviews without
    a rating or a comment are left out.  A share is 0 where a marketplace has no reviews of that group.
    """
    reviews = store.select(*IDENTITY).distinct().select("source", typed_rating(F.col("source"), F.col("rating")).alias("stars"), "comment") \
        .where(F.col("stars").isNotNull() & F.col("comment").isNotNull() & ~F.col("comment").isin(NE, ""))
    low, rest = F.count_if(F.col("stars") <= LOW), F.count_if(F.col("stars") > LOW)
    sizes = reviews.groupBy(F.col("source").alias("of")).agg(low.alias("all_low"), rest.alias("all_rest"))  # a row per marketplace
    words = reviews.select("source", "stars", F.explode(comment_words(F.col("comment"))).alias("word")) \
        .groupBy("source", "word").agg(low.alias("n_low"), rest.alias("n_rest"))

    def share(n: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(0.0)

    return words.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "word", "n_low", "n_rest", share("n_low", "all_low").alias("low_share"), share("n_rest", "all_rest").alias("rest_share")
    ).withColumn("excess", F.col("low_share") - F.col("rest_share"))


def model_turning_points(store: DataFrame) -> DataFrame:
    """The day from which an appliance model was rated differently than before, over all marketplaces.

    On that day the ratings before it, each less the model's mean, add up farthest from 0; of equal days the
    first is taken.  ``strength`` scales that sum by the ratings' number and spread.  Above 1.36 it is
    unlikely to be chance.  Models rated on a single day, or always alike, have no such day.
    """
    code = F.upper(F.regexp_replace(F.regexp_extract("productTitle", MODEL_CODE, 0), "-", ""))
    reviews = store.withColumn("productURL", product_key(F.col("productURL"))).groupBy(*IDENTITY).agg(F.max("review_date").alias("day"))
    rated = reviews.select(code.alias("model"), "day", typed_rating(F.col("source"), F.col("rating")).alias("stars")) \
        .where("model != '' and day is not null and stars is not null")
    days = rated.groupBy("model", "day").agg(
        F.count("stars").alias("n"), F.sum("stars").alias("total"), F.sum(F.col("stars") * F.col("stars")).alias("squares"),
        F.min("stars").alias("least"), F.max("stars").alias("most"))
    model = Window.partitionBy("model")  # a row per day with reviews
    earlier = model.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    summed = days.select(
        "model", "day", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
        F.sum("n").over(model).alias("n"), F.sum("total").over(model).alias("total"), F.sum("squares").over(model).alias("squares"),
        (F.min("least").over(model) < F.max("most").over(model)).alias("differ")).where("differ and n_before is not null")
    mean = F.col("total") / F.col("n")
    apart = summed.withColumn("apart", F.abs(F.col("before") - F.col("n_before") * mean))
    farthest = apart.withColumn("strongest", F.max("apart").over(model)).where(F.col("apart") >= F.col("strongest") - TIE)
    turns = farthest.groupBy("model").agg(F.min_by(F.struct(*farthest.columns[1:]), "day").alias("turn")).select("model", "turn.*")
    n_after, spread = F.col("n") - F.col("n_before"), F.sqrt(F.col("squares") / F.col("n") - mean * mean)
    return turns.select(
        "model", F.col("day").alias("turn_day"), "n_before", n_after.alias("n_after"), (F.col("before") / F.col("n_before")).alias("avg_before"),
        ((F.col("total") - F.col("before")) / n_after).alias("avg_after"), (F.col("strongest") / (F.sqrt("n") * spread)).alias("strength")
    ).select("model", "turn_day", "n_before", "n_after", "avg_before", "avg_after", (F.col("avg_after") - F.col("avg_before")).alias("change"), "strength")


def typical_reviews(store: DataFrame) -> DataFrame:
    """For each product, the complaint and the other comment that are most like the rest of their kind.

    Two comments are as similar as the cosine of their sets of words.  The mean similarity of a comment to all
    others follows from one sum per word, so comments are never compared in pairs.  Of equally typical
    comments the smallest text is taken.  ``score`` is null for a lone comment.
    """
    reviews = store.withColumn("productURL", product_key(F.col("productURL"))).select(*IDENTITY).distinct()
    stars = typed_rating(F.col("source"), F.col("rating"))
    said = reviews.select("source", F.col("productURL").alias("product_key"), F.when(stars <= LOW, "low").when(stars > LOW, "rest").alias("tone"), "comment") \
        .where(F.col("tone").isNotNull() & F.col("product_key").isNotNull() & F.col("comment").isNotNull() & ~F.col("comment").isin(NE, ""))
    kind = ["source", "product_key", "tone"]
    # Comments of the same words count as one from here on; written once, so that their ids stay.
    alike = materialize(said.withColumn("words", F.array_sort(comment_words(F.col("comment")))).where(F.size("words") > 0)
                        .groupBy(*kind, "words").agg(F.min("comment").alias("comment"), F.count(F.lit(1)).alias("n"))
                        .withColumn("id", F.monotonically_increasing_id()))
    words = alike.select("id", *kind, "n", (1 / F.sqrt(F.size("words"))).alias("weight"), F.explode("words").alias("word"))
    sums = words.groupBy(*kind, "word").agg(F.sum(F.col("n") * F.col("weight")).alias("total"))
    near = words.join(sums, [*kind, "word"]).groupBy("id").agg(F.sum(F.col("weight") * F.col("total")).alias("near"))  # 1 of it is the comment itself
    sizes = alike.groupBy(*kind).agg(F.sum("n").alias("n_comments"))
    scored = alike.select("id", *kind, "comment").join(near, "id").join(sizes, kind) \
        .withColumn("score", F.when(F.col("n_comments") > 1, (F.col("near") - 1) / (F.col("n_comments") - 1)))
    best = scored.groupBy(*kind).agg(F.max("score").alias("best"))
    return scored.join(best, kind).where(F.col("score").isNull() | (F.col("score") >= F.col("best") - TIE)) \
        .groupBy(*kind, "n_comments").agg(F.min_by(F.struct("comment", "score"), "comment").alias("chosen")).select(*kind, "n_comments", "chosen.*")
