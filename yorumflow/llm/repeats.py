"""Removal of long passages that occur more than once in the corpus.

A passage of ``length`` bytes is repeated when the same bytes start anywhere else.  One
suffix array over a whole corpus would not fit a machine, so the text is first dealt out by
content.  Each window of ``length`` bytes picks its smallest hashed gram as its anchor; equal
windows pick equal anchors.  Anchors that occur once are dropped.  The text around the others
meets by anchor, and there suffixes are put in order by their first ``length`` bytes.

In that order equal windows are neighbours, sorted by position.  The previous and the next
smaller position of the longest-previous-factor method therefore reduce to the entry before:
if it is equal, the window is a later copy, and if the entry after is equal, it is an earlier one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, texts
from yorumflow.session import scratch_path

LENGTH = 200  # bytes
GRAM = 32  # bytes hashed for an anchor
PIECE = 1 << 22  # windows handled at once
GATHER = 2 << 20  # bytes of text put in order at once
KEY = ["key1", "key2"]  # 128 bits of hash name a text


def _mix(a: np.ndarray) -> np.ndarray:
    a = a * np.uint64(0x9E3779B97F4A7C15)
    return a ^ (a >> np.uint64(29))


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, and the first and last window start that each of them covers."""
    parts = []
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        x = np.frombuffer(data[at:at + PIECE + length - 1], dtype=np.uint8).astype(np.uint64)
        for size in (1, 2, 4):  # 8 bytes as one number
            x = x[:-size] | x[size:] << np.uint64(8 * size)
        for size in (8, 16):  # then 16 and 32 bytes
            x = _mix(x[:-size] + (_mix(x[size:]) >> np.uint64(7)))
        place = np.uint64((1 << 24) - 1)
        low = (x & ~place) | np.arange(len(x), dtype=np.uint64)
        wide, size = length - GRAM + 1, 1
        while 2 * size <= wide:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if wide > size:
            low = np.minimum(low[:size - wide], low[wide - size:])
        chosen = (low & place).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        parts.append((x[chosen[first]].view(np.int64), first + at, last + at))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def copies(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For window starts in ascending order: is the window a later copy, and is it an earlier one?

    Suffixes get their rank by the first 8, 16, 32 ... bytes in turn, up to ``length``.
    """
    x = np.append(data, np.zeros(length, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):
        x = x[:-size] << np.uint64(8 * size) | x[size:]
    rank, size = x[:len(data)], 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if size == length:
            break
        step = min(size, length - size)
        after = np.append(rank[step:], np.zeros(step, np.uint64))
        rank, size = rank << np.uint64(32) | after, size + step
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    same = rank[order][1:] == rank[order][:-1]
    later, earlier = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    later[order[1:]] = same
    earlier[order[:-1]] = same
    return later, earlier


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes covered by windows at sorted ``starts``, as maximal runs (first, end)."""
    if not len(starts):
        return starts, starts
    breaks = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + length


def _anchor_rows(pages: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [anchors(d, length) for d in part["data"]]
                own = np.repeat(part[KEY].to_numpy(), [len(f[0]) for f in found], axis=0)
                rows = np.hstack([own, np.stack([np.concatenate(c) for c in zip(*found, strict=True)], axis=1)]) if found else np.zeros((0, 5), int)
                yield pd.DataFrame(rows, columns=[*KEY, "anchor", "first", "last"])

    return pages.select(*KEY, "data").mapInPandas(find, "key1 long, key2 long, anchor long, first long, last long")


def _repeated(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Runs of repeated bytes (key1, key2, first, end) from segments sorted by anchor."""

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        """Equal segments are copies as a whole; only one of each has to be compared with others."""
        again = rows.duplicated(["anchor", "segment"]).to_numpy()
        whole = again if keep_first else rows.duplicated(["anchor", "segment"], keep=False).to_numpy()
        several = rows[~again].duplicated("anchor", keep=False).to_numpy()
        equal = rows[whole]
        found = pd.DataFrame({"key1": equal["key1"], "key2": equal["key2"], "first": equal["first"],
                              "end": equal["first"] + equal["segment"].map(len)})
        return pd.concat([found, compare(rows[~again][several])]) if several.any() else found

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["segment"].map(len).to_numpy()
        windows = sizes - length + 1
        offsets = np.cumsum(sizes) - sizes
        inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        later, earlier = copies(np.frombuffer(b"".join(rows["segment"]), np.uint8), np.repeat(offsets, windows) + inside, length)
        hit = later if keep_first else later | earlier
        # Hits in a row within a segment form one run.
        begin = hit & ~(np.append(False, hit[:-1]) & (inside > 0))
        number = np.repeat(np.arange(len(rows)), windows)
        group = np.cumsum(begin)[hit]
        first = np.flatnonzero(begin)
        counts = np.bincount(group, minlength=len(first) + 1)[1:]
        own = rows.iloc[number[first]]
        start = own["first"].to_numpy() + inside[first]
        return pd.DataFrame({"key1": own["key1"].to_numpy(), "key2": own["key2"].to_numpy(), "first": start, "end": start + counts - 1 + length})

    def by_anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["segment"].map(len).sum())
            if size >= GATHER:
                rows = pd.concat(held, ignore_index=True)
                whole = (rows["anchor"] != rows["anchor"].iloc[-1]).to_numpy()  # the last anchor may go on
                if whole.any():
                    yield judge(rows[whole])
                held = [rows[~whole]]
                size = int(held[0]["segment"].map(len).sum())
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield judge(rows)

    return segments.repartition("anchor").sortWithinPartitions("anchor", "first_id", *KEY, "first") \
        .mapInPandas(by_anchor, "key1 long, key2 long, first long, end long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes that stay).

    Matches never cross documents, and all are judged on the texts as given.  With
    ``keep_first``, the first copy of a passage by doc_id stays; otherwise every copy goes.
    Repeated rows are copies of each other; rows that share a doc_id too are all
    treated as the first.  A null text is empty, and texts shorter than ``length`` stay.
    """
    spark = docs.sparkSession
    keyed = texts(docs).select("doc_id", F.xxhash64("text").alias("key1"), F.xxhash64(F.lit(1), "text").alias("key2"), "text")
    table = f"repeats_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucketed by text, so that the joins below do not move the texts again.
    keyed.groupBy(*KEY).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("text").cast("binary").alias("data")) \
        .write.bucketBy(buckets, *KEY).option("path", scratch_path(spark, "texts")).saveAsTable(table)
    pages = spark.table(table)
    long_pages = pages.where(F.length("data") >= length)
    found = _anchor_rows(long_pages, length)
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    ranges = found.join(shared, "anchor", "left_semi").groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("ranges"))
    segments = long_pages.join(ranges.hint("shuffle_hash"), KEY).select("first_id", *KEY, "data", F.explode("ranges").alias("r")).select(
        "first_id", *KEY, F.col("r.anchor").alias("anchor"), F.col("r.first").alias("first"),
        F.expr("substring(data, cast(r.first + 1 as int), cast(r.last - r.first as int) + " + str(length) + ")").alias("segment"))
    runs = _repeated(segments, length, keep_first).groupBy(*KEY).agg(F.collect_list(F.struct("first", "end")).alias("runs"))

    @F.pandas_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(data: pd.Series, runs: pd.Series, whole: pd.Series) -> pd.DataFrame:
        out = []
        for text, found, all_of_it in zip(data, runs, whole, strict=True):
            if all_of_it:
                out.append((len(text), 1, b""))
                continue
            kept, at, removed, spans = [], 0, 0, 0
            for first, end in sorted((r["first"], r["end"]) for r in (found if found is not None else ())):
                spans += first > at or not spans
                kept.append(text[at:max(at, first)])
                removed += max(0, end - max(at, first))
                at = max(at, end)
            out.append((removed, spans, b"".join([*kept, text[at:]])))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    copied = (F.col("copies") > 1) & (F.length("data") >= length)
    results = pages.join(runs.hint("shuffle_hash"), KEY, "left").select(
        *KEY, "first_id", copied.alias("copied"), F.length("data").cast("long").alias("n_bytes"),
        cut("data", "runs", copied & F.lit(not keep_first)).alias("cut"))
    rows = keyed.select("doc_id", *KEY).join(results, KEY)
    gone = F.col("copied") & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return rows.select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.col("cut.n_removed")).alias("n_removed"),
        F.when(gone, 1).otherwise(F.col("cut.n_spans")).cast("long").alias("n_spans"),
        F.when(gone, F.lit(b"")).otherwise(F.col("cut.kept")).alias("kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once all repeated passages are gone."""
    return remove_repeats(documents(spark, folder), keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
