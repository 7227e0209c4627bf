"""Contiguous shards of nearly equal bytes, cut by global prefix sums.

Documents are ordered by doc_id and dealt into many small blocks of that order.  Only
the byte and row totals of the blocks are gathered; their prefix sums say how many bytes
lie before each block.  A running sum inside the block completes the position of each
document, and equal byte targets cut the order into shards.  Text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, texts
from yorumflow.session import scratch_path


def ordered_blocks(docs: DataFrame, block_bytes: int, least: int = 1) -> tuple[Column, int]:
    """A column that numbers blocks of the doc_id order, and how many blocks there are.

    Blocks hold about ``block_bytes`` of text each, and there are ``least`` at least.
    Only the bounds between blocks come to the driver.  Rows without doc_id go to block 0.
    """
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = max(least, -(-total // block_bytes))
    shares = [i / blocks for i in range(1, blocks)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * blocks)).first()[0] if shares else None
    bounds = np.unique(np.array(found or [], dtype=np.int64))

    @F.pandas_udf("int")
    def block(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for own in ids:
            known = own.notna().to_numpy()
            out = np.zeros(len(own), dtype=np.int32)
            out[known] = np.searchsorted(bounds, own[known].to_numpy().astype(np.int64), side="left")
            yield pd.Series(out)

    return block("doc_id"), len(bounds) + 1


def write_shards(docs: DataFrame, path: str, shards: int, block_bytes: int = 64 << 20) -> DataFrame:
    """Write documents to ``path`` as one folder per shard, and return the table read back.

    Columns: shard, position (row in the doc_id order, from 0), size (UTF-8 bytes of the
    text, none for null, plus 1) and document (a struct of all input columns, whatever their
    names).  A document belongs to the shard in which the middle of its bytes falls, so each cut is off its target by
    half a document at most.  Rows without doc_id come first; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    number, blocks = ordered_blocks(docs, block_bytes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sized = docs.select(
        number.alias("block"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    totals = sized.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    totals = totals.sort_values("block")
    total = int(totals["bytes"].sum())
    before = pd.DataFrame({
        "block": totals["block"].astype("int32"), "bytes_before": (totals["bytes"].cumsum() - totals["bytes"]).astype("int64"),
        "rows_before": (totals["rows"].cumsum() - totals["rows"]).astype("int64")})
    offsets = spark.createDataFrame(before, "block int, bytes_before long, rows_before long")
    order = Window.partitionBy("block").orderBy("document.doc_id", "document.text")
    placed = sized.withColumns({
        "sum": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)), "row": F.row_number().over(order),
    }).join(F.broadcast(offsets), "block")  # one row per block
    middle = 2 * (F.col("bytes_before") + F.col("sum")) - F.col("size")
    placed.select(
        F.floor(middle / F.lit(2 * max(total, 1)) * shards).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row") - 1).alias("position"), "size", "document",
    ).write.partitionBy("shard").parquet(path)
    schema = f"position long, size long, document {sized.schema['document'].dataType.simpleString()}, shard int"
    return spark.read.schema(schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, read from the written shards."""
    docs = texts(documents(spark, folder))
    written = write_shards(docs, scratch_path(spark, "shards"), shards)
    firsts = written.groupBy("shard").agg(F.min("position").alias("first"))
    return written.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "document.doc_id", "size", F.crc32(F.col("document.text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", (F.col("position") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
