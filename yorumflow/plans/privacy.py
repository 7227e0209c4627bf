"""A copy of the review store that does not show who wrote the reviews."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yorumflow.plans.store_analytics import present, strip_space, turkish_lower
from yorumflow.schemas import NA, NE

MIN_SHARING = 5  # buyers


def _pseudonyms(secret: bytes, identity: Column) -> Column:
    """Keyed hashes.  The secret stays inside the function, so that no query plan or event log shows it."""
    @F.pandas_udf("string")
    def sign(values: pd.Series) -> pd.Series:
        return values.map(lambda value: hmac.new(secret, value.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return sign(identity)


def pseudonymise_store(store: DataFrame, secret: bytes, k: int = MIN_SHARING) -> DataFrame:
    """The rows of ``store`` with pseudonyms for buyers and with coarser ages and cities.

    Equal names of a source get equal pseudonyms, in every run with the same secret.  A buyer's own name in
    the review becomes ``[buyer]``.  Ages become ten-year bands and cities are spelled alike.  A city is hidden
    where fewer than ``k`` different names of the source share it together with the age, and then the age where that
    is still so.  ``n/a`` stays everywhere, since it tells nothing about a buyer.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    name = F.when(present(F.col("buyerName")) & (strip_space(F.col("buyerName")) != ""), F.col("buyerName"))
    age, place = F.col("buyerAge"), strip_space(F.col("buyerLocation"))
    years = F.when(age.rlike(r"^-?\d+$"), age.try_cast("int"))
    coarse = store.withColumns({
        "buyerAge": F.when(age == NA, NA).otherwise(F.coalesce((F.floor(years / 10) * 10).cast("int").cast("string"), F.lit(NE))),
        "buyerLocation": F.when(F.col("buyerLocation") == NA, NA)
        .when(present(F.col("buyerLocation")) & (place != ""), turkish_lower(place)).otherwise(NE)})

    def hide_rare(rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with ``column`` hidden where too few names share the pair of age and city."""
        pairs = rows.groupBy("source", "buyerAge", "buyerLocation").agg(F.countDistinct(name).alias("sharing")) \
            .toDF("of", "age", "city", "sharing")
        same = F.col("source").eqNullSafe(F.col("of")) & (F.col("buyerAge") == F.col("age")) & (F.col("buyerLocation") == F.col("city"))
        rare = (F.col("sharing") < k) & (F.col(column) != NA)
        return rows.join(pairs, same).withColumn(column, F.when(rare, NE).otherwise(F.col(column))).select(*store.columns)

    hidden = hide_rare(hide_rare(coarse, "buyerLocation"), "buyerAge")
    quoted = F.concat(F.lit(r"(?<!\p{L})\Q"), F.replace(strip_space(name), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\p{L})"))

    def without_name(text: str) -> Column:
        return F.when(name.isNotNull(), F.regexp_replace(F.col(text), quoted, F.lit("[buyer]"))).otherwise(F.col(text))

    signed = _pseudonyms(secret, F.when(name.isNotNull(), F.to_json(F.struct("source", "buyerName"))))
    return hidden.withColumns({
        "commentTitle": without_name("commentTitle"), "comment": without_name("comment"), "buyerName": F.coalesce(signed, F.col("buyerName"))})
