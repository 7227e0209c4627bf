"""Repeated crawls as a stream: each finished capture is ingested exactly once.

The capture manifest is read with Structured Streaming.  A micro-batch parses all its new captures
together, which tells the complete ones.  Their cutoffs then follow in one step from the run
folder's log: a capture's cutoff is the run date of the last complete capture before it in its
source, or else the recorded state.  The batch is written as one attempt and recorded at once.

Captures may arrive in any order.  A new one changes the cutoff of the committed capture
right after it, so that one is ingested again with the batch.  Any batching and any
restart therefore end with the same rows: recorded captures are skipped, and a batch that
was not recorded left nothing that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yorumflow.operators.cutoff import chained_cutoffs, load_cutoffs
from yorumflow.operators.records import RULE_PARITY
from yorumflow.plans import ingest as I
from yorumflow.schemas import CAPTURES_SCHEMA, REVIEW_SCHEMA, SOURCES
from yorumflow.session import materialize, stream_source
from yorumflow.sources.runs import RunFolder
from yorumflow.sources.tables import CaptureTables


def _followers(done: DataFrame, new: DataFrame) -> DataFrame:
    """Recorded committed captures that come right after a new one in their source."""
    order = Window.partitionBy("source").orderBy("as_of", "capture_id")
    both = done.where("complete").select("capture_id", "source", "as_of", F.lit(False).alias("new")) \
        .unionByName(new.select("capture_id", "source", "as_of", F.lit(True).alias("new")))
    return both.withColumn("after_new", F.lag("new").over(order)).where(F.col("after_new") & ~F.col("new")).drop("new", "after_new")


def process_batch(spark: SparkSession, tables: CaptureTables, folder: RunFolder, batch: DataFrame, sources=SOURCES) -> None:
    """Ingest the finished captures of one manifest batch that are not recorded yet."""
    columns = [F.col("run_id").alias("capture_id"), "source", "as_of", F.col("committed").alias("complete")]
    done = materialize(folder.log(spark).select(*columns))
    finished = batch.where(F.col("finished_at").isNotNull() & F.col("source").isin(list(sources))).dropDuplicates(["capture_id"])
    new = materialize(finished.select("capture_id", "source", "as_of").join(done, "capture_id", "left_anti"))
    if new.isEmpty():
        return
    chosen = materialize(new.unionByName(_followers(done, new)))
    pages = I.crawl(tables, chosen, sources)
    runs = done.join(chosen, "capture_id", "left_anti").unionByName(pages.completeness.select("capture_id", "source", "as_of", "complete"))
    cutoffs = chained_cutoffs(runs, load_cutoffs(tables.cutoffs, tables.sources))
    I.write_runs(pages, folder, RULE_PARITY, materialize(cutoffs.join(chosen, "capture_id", "left_semi")))


def run_capture_stream(spark: SparkSession, tables: CaptureTables, manifest_path: str, folder: RunFolder,
                       sources=SOURCES, max_files_per_trigger: int | None = None) -> None:
    """Drain the manifest stream once (available-now trigger) and stop."""
    manifest = stream_source(spark, CAPTURES_SCHEMA, manifest_path, max_files_per_trigger)
    query = (
        manifest.writeStream
        .foreachBatch(lambda df, _id: process_batch(spark, tables, folder, df, sources))
        .option("checkpointLocation", f"{folder.root.rstrip('/')}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_rows(spark: SparkSession, folder: RunFolder) -> DataFrame:
    """Every committed row the stream has written so far."""
    return folder.read(spark, "reviews").select(*REVIEW_SCHEMA.fieldNames())


def review_counts(spark: SparkSession, folder: RunFolder) -> DataFrame:
    """Committed captures, rows and rejects per source and run date."""
    runs = folder.log(spark).where("committed").select("run_id", "source", "as_of")
    reviews = folder.read(spark, "reviews").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    rejects = folder.read(spark, "rejects").select("run_id", "url", "pos", "reason").distinct() \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rejects"))
    return runs.join(reviews, "run_id", "left").join(rejects, "run_id", "left").groupBy("source", "as_of").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
        F.coalesce(F.sum("n_rejects"), F.lit(0)).alias("n_rejects"))
