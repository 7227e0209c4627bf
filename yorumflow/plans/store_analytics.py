"""Analytics over the review store: typed values, duplicates and summaries.

The store keeps every record as raw source text, duplicates included (runs
replayed, products listed twice).  These jobs first collapse repeated reviews
to one row (same source and same 15 record columns, NULL equal to NULL), then
read typed ratings, likes and verification across the four sources' formats.
All aggregations are hash aggregations with map-side partial combining; the
one per-source ranking is done in two phases over hash buckets so that a
large source never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yorumflow.schemas import NA, NE, RECORD_COLUMNS

IDENTITY = ["source", *RECORD_COLUMNS]
MISSING_MARKERS = (NA, NE)


def product_key(url: Column) -> Column:
    """A product's URL without any ``&pageNumber=`` suffix (Amazon review pages)."""
    return F.substring_index(url, "&pageNumber=", 1)


def typed_rating(source: Column, rating: Column) -> Column:
    """Star rating as a number from each source's raw format."""
    amazon = F.regexp_replace(F.regexp_extract(rating, r"(\d+(?:,\d+)?)", 1), ",", ".").try_cast("double")
    n11 = F.regexp_extract(rating, r" r(\d+)", 1).try_cast("double") / 20.0
    return (
        F.when(source == "Amazon", amazon)
        .when(source == "N11", n11)
        .otherwise(rating.try_cast("double"))
    )


def typed_likes(source: Column, votes: Column) -> Column:
    """Leading integer of the like text; Amazon's missing-marker counts as 0."""
    lead = F.regexp_extract(votes, r"^\s*(\d+)", 1).try_cast("int")
    return F.when((source == "Amazon") & (votes == NE), F.lit(0)).otherwise(lead)


def typed_verified(source: Column, verification: Column) -> Column:
    """'true'/'false' as boolean; Amazon's badge text is true and its marker false."""
    amazon = F.when(verification == NE, F.lit(False)).when(verification == NA, F.lit(None)) \
        .when(verification.isNotNull(), F.lit(True))
    plain = F.when(F.lower(verification) == "true", F.lit(True)).when(F.lower(verification) == "false", F.lit(False))
    return F.when(source == "Amazon", amazon).otherwise(plain)


def count_reviews(store: DataFrame, sources: DataFrame) -> DataFrame:
    """Stored rows per configured source (duplicates included), zero for a source with none."""
    counts = store.groupBy("source").agg(F.count(F.lit(1)).alias("n_reviews"))
    return sources.select("source").distinct().join(counts, "source", "left").select(
        "source", F.coalesce(F.col("n_reviews"), F.lit(0).cast("long")).alias("n_reviews"))


def typed_reviews(store: DataFrame) -> DataFrame:
    """One row per stored row with typed rating, likes, verified flag and day."""
    s = F.col("source")
    return store.select(
        "source", "run_id", "page_url", "pos", "productTitle",
        typed_rating(s, F.col("rating")).alias("rating"),
        typed_likes(s, F.col("votesLike")).alias("likes"),
        typed_verified(s, F.col("verification")).alias("verified"),
        F.col("review_date").alias("review_day"),
    )


def dedup_store(store: DataFrame) -> DataFrame:
    """Distinct reviews with copy counts, the runs holding them and the first write."""
    return store.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("run_id").alias("n_runs"),
        F.min("written_at").alias("first_written"),
    )


def distinct_typed(store: DataFrame) -> DataFrame:
    """Distinct reviews, typed, with their product key; the base of the summaries."""
    d = store.groupBy(*IDENTITY).agg(
        F.max("review_date").alias("review_day"),
        F.max("written_at").alias("written_at"),
        F.min(F.struct("run_id", "page_url", "pos")).alias("rep"),
    )
    s = F.col("source")
    return d.select(
        *IDENTITY, "review_day", "written_at", "rep",
        product_key(F.col("productURL")).alias("product_key"),
        typed_rating(s, F.col("rating")).alias("rating_value"),
        typed_likes(s, F.col("votesLike")).alias("likes"),
        typed_verified(s, F.col("verification")).alias("verified"),
    )


def present(c: Column) -> Column:
    """A value that is neither a marker, NULL nor empty."""
    return c.isNotNull() & ~c.isin(*MISSING_MARKERS) & (c != "")


def stars(rating: Column) -> Column:
    """Rating rounded half up to a whole star."""
    return F.round(rating, 0).cast("int")


def product_rating_summary(store: DataFrame) -> DataFrame:
    d = distinct_typed(store)
    r = F.col("rating_value")
    star_counts = [F.sum((stars(r) == k).cast("long")).alias(f"n_{k}") for k in range(1, 6)]
    out = d.groupBy("source", "product_key").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(r).alias("n_rated"),
        F.avg(r).alias("avg_rating"),
        *star_counts,
        F.max("review_day").alias("last_day"),
    )
    return out.select("source", "product_key", "n_reviews", "n_rated", "avg_rating",
                      *[F.coalesce(F.col(f"n_{k}"), F.lit(0).cast("long")).alias(f"n_{k}") for k in range(1, 6)],
                      "last_day")


#: A maker's model code: two letters, four digits and perhaps a letter, standing alone.
MODEL_CODE = r"(?<![\p{L}\p{Nd}])[A-Za-z]{2}-?[0-9]{4}[A-Za-z]?(?![\p{L}\p{Nd}])"


def compare_marketplaces(store: DataFrame) -> DataFrame:
    """How each appliance model is rated on one marketplace against all others.

    Reviews are matched by the first model code in the product's title, however it is spelled; those without
    one are left out.  Each review counts once, on whichever review page it was stored.
    """
    code = F.upper(F.regexp_replace(F.regexp_extract("productTitle", MODEL_CODE, 0), "-", ""))
    reviews = store.withColumn("productURL", product_key(F.col("productURL"))).select(*IDENTITY).distinct()
    rated = reviews.select("source", code.alias("model"), typed_rating(F.col("source"), F.col("rating")).alias("stars")).where("model != ''")
    own = rated.groupBy("model", "source").agg(F.count(F.lit(1)).alias("n_reviews"), F.count("stars").alias("n_rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("total"))
    model = Window.partitionBy("model")  # a row per marketplace
    others = F.sum("n_rated").over(model) - F.col("n_rated")
    means = own.select("model", "source", "n_reviews", "n_rated", F.when(F.col("n_rated") > 0, F.col("total") / F.col("n_rated")).alias("avg_rating"),
                       F.when(others > 0, (F.sum("total").over(model) - F.col("total")) / others).alias("other_avg"))
    return means.withColumn("gap", F.col("avg_rating") - F.col("other_avg"))


def review_rating_drift(store: DataFrame, captures: DataFrame) -> DataFrame:
    """Per product and finished capture, its new reviews' average rating against the capture before.

    ``run_id`` names the capture that stored a row.  Reviews that a capture stored twice count once, and
    captures without rated reviews of the product are skipped.
    """
    finished = captures.where(F.col("finished_at").isNotNull()).groupBy(F.col("capture_id").alias("run_id")).agg(F.max("as_of").alias("as_of"))
    rated = store.select("run_id", *IDENTITY).distinct().select(
        "run_id", "source", product_key(F.col("productURL")).alias("product_key"), typed_rating(F.col("source"), F.col("rating")).alias("stars"))
    means = rated.where(F.col("product_key").isNotNull() & F.col("stars").isNotNull()).groupBy("source", "product_key", "run_id").agg(
        F.count("stars").alias("n_rated"), F.avg("stars").alias("avg_rating")).join(finished, "run_id")
    order = Window.partitionBy("source", "product_key").orderBy("as_of", "run_id")  # a row per capture
    return means.select(
        "source", "product_key", F.col("run_id").alias("capture_id"), "as_of", F.lag("run_id").over(order).alias("previous_capture_id"),
        "n_rated", "avg_rating", F.lag("avg_rating").over(order).alias("previous_avg")) \
        .where(F.col("previous_capture_id").isNotNull()).withColumn("change", F.col("avg_rating") - F.col("previous_avg"))


def seller_rating_summary(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(present(F.col("seller")))
    v = F.col("verified")
    return d.groupBy("source", "seller").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating_value").alias("avg_rating"),
        (F.sum(v.cast("long")) / F.count(v)).alias("verified_share"),
    )


def daily_review_volume(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(F.col("review_day").isNotNull())
    return d.groupBy("source", "review_day").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating_value").alias("avg_rating"))


def top_products_by_reviews(store: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most reviewed products of each source.

    Ranking runs first inside (source, hash bucket) groups and then over the
    at most ``k * buckets`` survivors per source, so no task holds a whole
    source.
    """
    d = distinct_typed(store)
    counts = d.groupBy("source", "product_key").agg(F.count(F.lit(1)).alias("n_reviews"))
    order = [F.col("n_reviews").desc(), F.col("product_key").asc()]
    bucket = F.pmod(F.hash("product_key"), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("source", "_b").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy(*order))) \
        .where(F.col("rank") <= k)
    raw = store.select("source", product_key(F.col("productURL")).alias("product_key"), "productTitle", "written_at")
    latest = raw.groupBy("source", "product_key").agg(F.max("written_at").alias("_w"))
    titles = raw.join(latest, ["source", "product_key"]).where(
        (F.col("written_at") == F.col("_w")) | (F.col("written_at").isNull() & F.col("_w").isNull())
    ).groupBy("source", "product_key").agg(F.min("productTitle").alias("productTitle"))
    return ranked.join(titles, ["source", "product_key"], "left").select(
        "source", F.col("rank").cast("int"), "product_key", "productTitle", "n_reviews")


def turkish_lower(c: Column) -> Column:
    """Lower case with Turkish dotted and dotless I."""
    return F.lower(F.replace(F.replace(c, F.lit("İ"), F.lit("i")), F.lit("I"), F.lit("ı")))


def strip_space(c: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def buyer_location_counts(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(present(F.col("buyerLocation")))
    d = d.withColumn("city", turkish_lower(strip_space(F.col("buyerLocation")))).where(F.col("city") != "")
    return d.groupBy("source", "city").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating_value").alias("avg_rating"))


def verified_share_by_product(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(F.col("verified").isNotNull())
    v = F.col("verified")
    r = F.col("rating_value")
    out = d.groupBy("source", "product_key").agg(
        F.sum(v.cast("long")).alias("n_verified"),
        F.sum((~v).cast("long")).alias("n_unverified"),
        F.avg(F.when(v, r)).alias("avg_verified"),
        F.avg(F.when(~v, r)).alias("avg_unverified"),
    )
    return out.select("source", "product_key", "n_verified", "n_unverified",
                      (F.col("n_verified") / (F.col("n_verified") + F.col("n_unverified"))).alias("verified_share"),
                      "avg_verified", "avg_unverified")


def rating_by_color(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(present(F.col("color")))
    return d.groupBy("source", "product_key", "color").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating_value").alias("avg_rating"))


def comment_length(comment: Column) -> Column:
    """Characters of a comment; NULL when the comment is missing ('NE' or NULL)."""
    return F.when(comment.isNotNull() & (comment != NE), F.char_length(comment))


def review_length_stats(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).withColumn("_len", comment_length(F.col("comment")))
    ln = F.col("_len")
    return d.groupBy("source", stars(F.col("rating_value")).alias("stars")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(ln.isNull().cast("long")).alias("n_missing"),
        F.coalesce(F.sum((ln == 0).cast("long")), F.lit(0)).alias("n_empty"),
        F.avg(ln).alias("avg_len"),
        F.max(ln).cast("int").alias("max_len"),
    )


def buyer_age_bands(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).where(F.col("buyerAge").rlike(r"^-?\d+$"))
    age = F.col("buyerAge").try_cast("int")
    d = d.where(age.isNotNull()).withColumn("band", (F.floor(age / 10) * 10).cast("int"))
    return d.groupBy("source", "band").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating_value").alias("avg_rating"))


def repeat_buyers(store: DataFrame) -> DataFrame:
    d = distinct_typed(store).withColumn("buyer", strip_space(F.col("buyerName"))).where(present(F.col("buyer")))
    out = d.groupBy("source", "buyer").agg(
        F.countDistinct("product_key").alias("n_products"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating_value").alias("avg_rating"),
    )
    return out.where(F.col("n_products") >= 2)


def store_run_summary(store: DataFrame) -> DataFrame:
    per_review = store.groupBy("source", "run_id", *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    distinct_counts = per_review.groupBy("source", "run_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    totals = store.groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("review_date").alias("min_day"),
        F.max("review_date").alias("max_day"),
        F.max("written_at").alias("written_at"),
    )
    return totals.join(distinct_counts, ["source", "run_id"]).select(
        "source", "run_id", "n_rows", "n_distinct", "min_day", "max_day", "written_at")


def approx_distinct_buyers(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer names per product; review counts exact."""
    d = distinct_typed(store)
    buyer = F.when(present(F.col("buyerName")), F.col("buyerName"))
    out = d.groupBy("source", "product_key").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct(buyer, rsd).alias("n_buyers_est"),
        F.count(buyer).alias("_n_named"),
    )
    return out.where(F.col("_n_named") > 0).select("source", "product_key", "n_reviews",
                                                   F.col("n_buyers_est").cast("long"))


def approx_comment_length_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of comment length per source (rank error 1/accuracy)."""
    d = distinct_typed(store).withColumn("_len", comment_length(F.col("comment"))).where(F.col("_len").isNotNull())
    q = F.percentile_approx("_len", [0.5, 0.9], accuracy)
    out = d.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("source", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


# ---- the same summaries stated as SQL over the raw store -------------------

_RECORD_LIST = ", ".join(RECORD_COLUMNS)

_TYPED_RATING_SQL = """CASE
    WHEN source = 'Amazon' THEN TRY_CAST(replace(regexp_extract(rating, '(\\d+(,\\d+)?)', 1), ',', '.') AS DOUBLE)
    WHEN source = 'N11' THEN TRY_CAST(regexp_extract(rating, ' r(\\d+)', 1) AS DOUBLE) / 20
    ELSE TRY_CAST(rating AS DOUBLE) END"""

_DISTINCT_SQL = f"""
WITH d AS (
  SELECT source, {_RECORD_LIST}, max(review_date) AS review_day
  FROM review_store GROUP BY source, {_RECORD_LIST}),
t AS (SELECT *, {_TYPED_RATING_SQL} AS rating_value FROM d)
"""

COUNT_REVIEWS_SQL = """
SELECT s.source, coalesce(c.n, 0) AS n_reviews
FROM (SELECT DISTINCT source FROM sources) AS s
LEFT JOIN (SELECT source, CAST(count(*) AS BIGINT) AS n FROM review_store GROUP BY source) AS c
  ON s.source = c.source
"""

DEDUP_STORE_SQL = f"""
SELECT source, {_RECORD_LIST}, CAST(count(*) AS BIGINT) AS n_copies,
       CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs, min(written_at) AS first_written
FROM review_store GROUP BY source, {_RECORD_LIST}
"""

STORE_RUN_SUMMARY_SQL = f"""
WITH g AS (SELECT source, run_id, {_RECORD_LIST} FROM review_store GROUP BY source, run_id, {_RECORD_LIST}),
n AS (SELECT source, run_id, CAST(count(*) AS BIGINT) AS n_distinct FROM g GROUP BY source, run_id)
SELECT r.source, r.run_id, CAST(count(*) AS BIGINT) AS n_rows, any_value(n.n_distinct) AS n_distinct,
       min(review_date) AS min_day, max(review_date) AS max_day, max(written_at) AS written_at
FROM review_store AS r JOIN n ON r.source = n.source AND r.run_id = n.run_id
GROUP BY r.source, r.run_id
"""

DAILY_REVIEW_VOLUME_SQL = _DISTINCT_SQL + """
SELECT source, review_day, CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating
FROM t WHERE review_day IS NOT NULL GROUP BY source, review_day
"""

SELLER_RATING_SUMMARY_SQL = _DISTINCT_SQL + """
, v AS (SELECT *, CASE WHEN lower(verification) = 'true' THEN 1 WHEN lower(verification) = 'false' THEN 0 END AS ver
        FROM t WHERE source <> 'Amazon')
SELECT source, seller, CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating,
       sum(ver) / count(ver) AS verified_share
FROM v WHERE seller IS NOT NULL AND seller NOT IN ('n/a', 'NE', '') GROUP BY source, seller
"""

RATING_BY_COLOR_SQL = _DISTINCT_SQL + """
SELECT source, split_part(productURL, '&pageNumber=', 1) AS product_key, color,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating
FROM t WHERE color IS NOT NULL AND color NOT IN ('n/a', 'NE', '') GROUP BY ALL
"""

PRODUCT_RATING_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT source, split_part(productURL, '&pageNumber=', 1) AS product_key,
       CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(rating_value) AS BIGINT) AS n_rated,
       avg(rating_value) AS avg_rating,
       CAST(sum(CASE WHEN round(rating_value) = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_1,
       CAST(sum(CASE WHEN round(rating_value) = 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_2,
       CAST(sum(CASE WHEN round(rating_value) = 3 THEN 1 ELSE 0 END) AS BIGINT) AS n_3,
       CAST(sum(CASE WHEN round(rating_value) = 4 THEN 1 ELSE 0 END) AS BIGINT) AS n_4,
       CAST(sum(CASE WHEN round(rating_value) = 5 THEN 1 ELSE 0 END) AS BIGINT) AS n_5,
       max(review_day) AS last_day
FROM t GROUP BY ALL
"""

REVIEW_LENGTH_STATS_SQL = _DISTINCT_SQL + """
, l AS (SELECT *, CASE WHEN comment IS NOT NULL AND comment <> 'NE' THEN length(comment) END AS len FROM t)
SELECT source, CAST(round(rating_value) AS INTEGER) AS stars, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(sum(CASE WHEN len IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_missing,
       CAST(sum(CASE WHEN len = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
       avg(len) AS avg_len, CAST(max(len) AS INTEGER) AS max_len
FROM l GROUP BY ALL
"""

BUYER_AGE_BANDS_SQL = _DISTINCT_SQL + """
SELECT source, CAST(floor(CAST(buyerAge AS INTEGER) / 10) * 10 AS INTEGER) AS band,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating
FROM t WHERE regexp_full_match(buyerAge, '-?[0-9]+') GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVIEWS_SQL = f"""
WITH d AS (SELECT source, {_RECORD_LIST} FROM review_store GROUP BY source, {_RECORD_LIST}),
c AS (SELECT source, split_part(productURL, '&pageNumber=', 1) AS product_key, count(*) AS n_reviews
      FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n_reviews DESC, product_key) AS rank FROM c),
w AS (SELECT source, split_part(productURL, '&pageNumber=', 1) AS product_key, productTitle, written_at,
             max(written_at) OVER (PARTITION BY source, split_part(productURL, '&pageNumber=', 1)) AS last_w
      FROM review_store),
ti AS (SELECT source, product_key, min(productTitle) AS productTitle FROM w
       WHERE written_at = last_w OR (written_at IS NULL AND last_w IS NULL) GROUP BY ALL)
SELECT r.source, CAST(r.rank AS INTEGER) AS rank, r.product_key, ti.productTitle, CAST(r.n_reviews AS BIGINT) AS n_reviews
FROM r LEFT JOIN ti ON r.source = ti.source AND r.product_key = ti.product_key
WHERE r.rank <= 10
"""

_TYPED_VERIFIED_SQL = """CASE
    WHEN source = 'Amazon' THEN (CASE WHEN verification = 'NE' THEN false WHEN verification = 'n/a' THEN NULL
                                      WHEN verification IS NOT NULL THEN true END)
    ELSE (CASE WHEN lower(verification) = 'true' THEN true WHEN lower(verification) = 'false' THEN false END) END"""

_TYPED_LIKES_SQL = """CASE WHEN source = 'Amazon' AND votesLike = 'NE' THEN 0
    ELSE TRY_CAST(regexp_extract(votesLike, '^\\s*(\\d+)', 1) AS INTEGER) END"""

TYPED_REVIEWS_SQL = f"""
SELECT source, run_id, page_url, pos, productTitle, {_TYPED_RATING_SQL} AS rating,
       {_TYPED_LIKES_SQL} AS likes, {_TYPED_VERIFIED_SQL} AS verified, review_date AS review_day
FROM review_store
"""

VERIFIED_SHARE_BY_PRODUCT_SQL = _DISTINCT_SQL + f"""
, v AS (SELECT *, {_TYPED_VERIFIED_SQL} AS ver FROM t)
SELECT source, split_part(productURL, '&pageNumber=', 1) AS product_key,
       CAST(sum(CASE WHEN ver THEN 1 ELSE 0 END) AS BIGINT) AS n_verified,
       CAST(sum(CASE WHEN NOT ver THEN 1 ELSE 0 END) AS BIGINT) AS n_unverified,
       sum(CASE WHEN ver THEN 1 ELSE 0 END) / count(*) AS verified_share,
       avg(CASE WHEN ver THEN rating_value END) AS avg_verified,
       avg(CASE WHEN NOT ver THEN rating_value END) AS avg_unverified
FROM v WHERE ver IS NOT NULL GROUP BY ALL
"""

BUYER_LOCATION_COUNTS_SQL = _DISTINCT_SQL + """
, c AS (SELECT *, lower(replace(replace(regexp_replace(buyerLocation, '^\\s+|\\s+$', '', 'g'), 'İ', 'i'), 'I', 'ı'))
                  AS city
        FROM t WHERE buyerLocation IS NOT NULL AND buyerLocation NOT IN ('n/a', 'NE', ''))
SELECT source, city, CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating
FROM c WHERE city <> '' GROUP BY ALL
"""

REPEAT_BUYERS_SQL = _DISTINCT_SQL + """
, b AS (SELECT *, regexp_replace(buyerName, '^\\s+|\\s+$', '', 'g') AS buyer,
               split_part(productURL, '&pageNumber=', 1) AS product_key FROM t)
SELECT source, buyer, CAST(count(DISTINCT product_key) AS BIGINT) AS n_products,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(rating_value) AS avg_rating
FROM b WHERE buyer IS NOT NULL AND buyer NOT IN ('n/a', 'NE', '')
GROUP BY ALL HAVING count(DISTINCT product_key) >= 2
"""
