"""Page bookkeeping shared by the sources: page numbers, walks and plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_number(url: Column, param: str) -> Column:
    """The integer value of query parameter ``param`` in a URL, else NULL."""
    return F.regexp_extract(url, rf"[?&]{param}=(\d+)", 1).try_cast("int")


def int_range(start: Column, stop: Column) -> Column:
    """``start..stop`` inclusive, empty when ``stop < start`` (never counting down)."""
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))


def walk(pages: DataFrame, keys, ends: str = "ends"):
    """Pages a crawler visits from page 1 until a page that ends the walk.

    ``pages`` has the ``keys`` columns, ``page_no`` and a boolean ``ends``
    column, one row per usable page.  The walk keeps pages 1..E where E is the
    first ending page reached before any gap; if no page ends it, E is the
    last page of the unbroken run from 1 and page E+1 is still to capture.

    Computed with aggregations and an anti-join on (keys, page_no), never a
    window per group, so a product with a very long page history does not
    land in one task.  Returns (kept pages with ``is_last``, next pages).
    """
    keys = list(keys)
    p = pages.select(*keys, "page_no", F.col(ends).alias("_ends")).where(F.col("page_no") >= 1)
    successor = p.select(*keys, (F.col("page_no") - 1).alias("page_no"))
    run_ends = p.join(successor, keys + ["page_no"], "left_anti")
    bounds = (
        p.groupBy(*keys).agg(
            F.min(F.when(F.col("_ends"), F.col("page_no"))).alias("_first_end"),
            F.max((F.col("page_no") == 1).cast("int")).alias("_has_first"),
        )
        .where(F.col("_has_first") == 1)
        .join(run_ends.groupBy(*keys).agg(F.min("page_no").alias("_run_end")), keys)
        .withColumn("_closed", F.coalesce(F.col("_first_end") <= F.col("_run_end"), F.lit(False)))
        .withColumn("_end", F.when(F.col("_closed"), F.col("_first_end")).otherwise(F.col("_run_end")))
    )
    kept = (
        p.join(bounds, keys)
        .where(F.col("page_no") <= F.col("_end"))
        .select(*keys, "page_no", (F.col("_closed") & (F.col("page_no") == F.col("_end"))).alias("is_last"))
    )
    nxt = bounds.where(~F.col("_closed")).select(*keys, (F.col("_run_end") + 1).alias("page_no"))
    return kept, nxt


def planned_rows(df: DataFrame, source: str, kind: str) -> DataFrame:
    """Normalise a plan to (capture_id, source, kind, url)."""
    return df.select("capture_id", F.lit(source).alias("source"), F.lit(kind).alias("kind"), "url")
