"""Cutoff state and the two new-review rules.

A review is *new* when its textual ``date_key`` is greater than the source's
cutoff written ``yyyy-MM-dd``.  ``newer_than_cutoff`` keeps every new row;
``take_while_new`` keeps, per page, the rows before the first one that is
not new, which is how the crawler stops reading a page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yorumflow.schemas import DEFAULT_CUTOFF


def default_cutoff() -> Column:
    return F.lit(DEFAULT_CUTOFF).cast("date")


def cutoff_text(cutoff: Column) -> Column:
    return F.date_format(cutoff, "yyyy-MM-dd")


def cutoff_history(cutoffs: DataFrame) -> DataFrame:
    """Each source's committed cutoffs in order, with the runs that set them.

    State recorded twice counts once, and empty state is no commit.  ``run_id_reused`` marks a
    run id that stands with several cutoffs, under whichever source.
    """
    commits = cutoffs.where(F.col("cutoff").isNotNull()).select("source", "run_id", "cutoff").distinct()
    reused = commits.groupBy("run_id").agg((F.countDistinct("cutoff") > 1).alias("run_id_reused"))
    order = Window.partitionBy("source").orderBy("cutoff", "run_id")
    return commits.join(reused, "run_id").select(
        "source", F.row_number().over(order).alias("seq"), "run_id", "cutoff",
        F.lag("cutoff").over(order).alias("previous_cutoff"), "run_id_reused")


def load_cutoffs(cutoffs: DataFrame, sources: DataFrame) -> DataFrame:
    """Current cutoff per configured source: the latest non-NULL one, else 1900-01-01.

    Repeated state rows and NULL (empty-state) rows do not matter.  The
    result has one row per configured source, so it is safe to broadcast.
    """
    latest = cutoffs.groupBy("source").agg(F.max("cutoff").alias("cutoff"))
    return (
        sources.select("source").distinct()
        .join(latest, "source", "left")
        .select("source", F.coalesce(F.col("cutoff"), default_cutoff()).alias("cutoff"))
    )


def attach_cutoff(reviews: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``cutoff`` (default 1900-01-01) and ``is_new`` to each review row.

    ``current`` holds one row per configured source (see :func:`load_cutoffs`),
    a size fixed by configuration, so it is broadcast and the review side is
    never shuffled for this join.
    """
    cur = F.broadcast(current.select("source", F.col("cutoff").alias("_cutoff")))
    out = reviews.join(cur, "source", "left")
    cutoff = F.coalesce(F.col("_cutoff"), default_cutoff())
    return (
        out.withColumn("cutoff", cutoff)
        .withColumn("is_new", F.col("date_key") > cutoff_text(F.col("cutoff")))
        .drop("_cutoff")
    )


def capture_cutoffs(captures: DataFrame, current: DataFrame) -> DataFrame:
    """Per capture: capture_id, as_of and its source's current cutoff."""
    return captures.join(current.select("source", "cutoff"), "source", "left").select(
        "capture_id", "as_of", F.coalesce("cutoff", default_cutoff()).alias("cutoff"))


def chained_cutoffs(runs: DataFrame, current: DataFrame) -> DataFrame:
    """Per capture the cutoff it has when captures run one after another: capture_id, as_of, cutoff.

    ``runs`` holds capture_id, source, as_of and complete, a row per capture.  A complete capture leaves its
    run date as cutoff to those after it in its source, by run date and id; before the first, ``current`` holds.
    """
    earlier = Window.partitionBy("source").orderBy("as_of", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.last(F.when(F.col("complete"), F.col("as_of")), ignorenulls=True).over(earlier)
    return runs.withColumn("left", left).join(current.select("source", "cutoff"), "source", "left").select(
        "capture_id", "as_of", F.coalesce("left", "cutoff", default_cutoff()).alias("cutoff"))


def newer_than_cutoff(reviews: DataFrame, current: DataFrame) -> DataFrame:
    """Keep every row strictly newer than its source's cutoff (NULL keys dropped)."""
    return attach_cutoff(reviews, current).where(F.col("is_new")).drop("is_new")


def leading_new(entries: Column, key: Callable[[Column], Column], passed_over: Callable[[Column], Column]) -> Column:
    """The entries of a page's array before the first that is not new, judged by the row's ``cutoff``.

    ``key`` gives an entry's date key; a NULL key is not new.  Entries that ``passed_over`` marks, those with a
    rejected date, end nothing.  The array is cut before it is exploded, so no review text is shuffled.
    """
    ends = F.transform(entries, lambda e: ~passed_over(e) & ~F.coalesce(key(e) > cutoff_text(F.col("cutoff")), F.lit(False)))
    end = F.array_position(ends, F.lit(True)).cast("int")
    return F.when(end > 0, F.slice(entries, 1, F.greatest(end - 1, F.lit(0)))).otherwise(entries)


def take_while_new(reviews: DataFrame, current: DataFrame, page_cols=("run_id", "page_url")) -> DataFrame:
    """Per page, keep rows positioned before the first row that is not new.

    A NULL key counts as not new.  This is the rule for tables that hold a row per review; pages
    that are still arrays are cut by :func:`leading_new`, without a shuffle.
    """
    marked = attach_cutoff(reviews, current)
    stop = F.min(F.when(~F.coalesce(F.col("is_new"), F.lit(False)), F.col("pos"))).over(
        Window.partitionBy(*page_cols)
    )
    return (
        marked.withColumn("_stop", stop)
        .where(F.col("_stop").isNull() | (F.col("pos") < F.col("_stop")))
        .drop("_stop", "is_new")
    )


def advance_cutoffs(captures: DataFrame, completeness: DataFrame, minus_one_day: bool = False) -> DataFrame:
    """New cutoff rows of committed captures: their run date, new rows or not.

    Complete mode stores the day before the run, because it only admitted
    reviews dated before the run day.
    """
    done = completeness.where(F.col("complete")).select("capture_id")
    as_of = F.col("as_of")
    return (
        captures.join(done, "capture_id", "inner")
        .select(
            "source",
            F.col("capture_id").alias("run_id"),
            (F.date_sub(as_of, 1) if minus_one_day else as_of).alias("cutoff"),
        )
    )


LOAD_CUTOFFS_SQL = """
SELECT s.source, coalesce(c.cutoff, DATE '1900-01-01') AS cutoff
FROM (SELECT DISTINCT source FROM sources) AS s
LEFT JOIN (SELECT source, max(cutoff) AS cutoff FROM cutoffs GROUP BY source) AS c ON s.source = c.source
"""
