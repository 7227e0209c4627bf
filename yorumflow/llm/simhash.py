"""SimHash near-duplicates, found by multi-index hashing.

A fingerprint sums the bits of a text's word shingles.  Two fingerprints within three
bits of each other have a half that differs in one bit at most.  So each fingerprint looks
up its own halves, with every single bit flipped in turn, in a table of all halves, and a
complete bit distance confirms each match.

Many fingerprints may share a half, as in a large family of near copies.  Comparing all of
those with each other would grow with the square of the family.  Above ``CROWD`` they
meet at common centres instead: two fingerprints are within three bits exactly when some
64-bit value lies within one bit of the one and two bits of the other.  At each centre,
everything is linked to one fingerprint within a bit of it, which loses no component and
links nothing farther apart than three bits.

Both lookups multiply the rows of a small table.  The planner sizes a join by the table before
that and would broadcast the multiplied side, so these joins ask for a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, fresh_name, texts
from yorumflow.plans.graph import connected_components
from yorumflow.session import materialize

SHINGLE = 3  # words
MAX_BITS = 3
CROWD = 200
SEED = 42
HALVES = (0, 32)  # how far each half is shifted


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text; zero for one without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return of_batch(text)


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def _flips(bits: int) -> Column:
    """Zero, and the values with one of the lowest ``bits`` bits set."""
    return F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), _bit))


def _centre_links(crowd: DataFrame) -> DataFrame:
    """Links (src, dst) among all fingerprints within three bits, by common centres."""
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62)), lambda i: F.transform(
        F.sequence(i + 1, F.lit(63)), lambda j: _bit(i).bitwiseOR(_bit(j)))))
    near = crowd.select("fp", F.explode(_flips(64)).alias("mask"), F.lit(True).alias("core"))
    rim = crowd.select("fp", F.explode(pairs).alias("mask"), F.lit(False).alias("core"))
    met = near.unionByName(rim).select(F.col("fp").bitwiseXOR(F.col("mask")).alias("centre"), "fp", "core")
    heads = met.where("core").groupBy("centre").agg(F.min("fp").alias("head"))
    return met.join(heads.hint("merge"), "centre").where("fp != head").select(F.col("fp").alias("src"), F.col("head").alias("dst")).distinct()


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints (column fp) within three bits.

    All links are returned except inside crowded halves, where enough of them are
    returned to keep the same components.
    """
    half = F.transform(F.array(*[F.lit(i) for i in HALVES]), lambda i: F.struct(
        i.alias("shift"), F.call_function("shiftrightunsigned", F.col("fp"), i).bitwiseAND(F.lit(0xFFFFFFFF)).alias("half")))
    table = prints.select("fp", F.inline(half))
    crowded = table.groupBy("shift", "half").count().where(F.col("count") > crowd).select("shift", "half", F.lit(True).alias("crowded"))
    table = materialize(table.join(crowded, ["shift", "half"], "left").select(
        "shift", "half", "fp", F.coalesce("crowded", F.lit(False)).alias("crowded")))
    probes = table.select("shift", F.col("fp").alias("src"), F.col("crowded").alias("from_crowd"), "half", F.explode(_flips(32)).alias("mask")) \
        .select("shift", "src", "from_crowd", F.col("half").bitwiseXOR(F.col("mask")).alias("half"))
    links = probes.join(table.hint("merge"), ["shift", "half"]).where(
        (F.col("src") < F.col("fp")) & ~(F.col("from_crowd") & F.col("crowded"))
        & (F.bit_count(F.col("src").bitwiseXOR(F.col("fp"))) <= MAX_BITS)).select("src", F.col("fp").alias("dst"))
    members = table.where("crowded").select("fp").distinct()
    if members.limit(1).count():
        links = links.unionByName(_centre_links(members))
    return links


def near_groups(prints: DataFrame) -> DataFrame:
    """The group of every distinct fingerprint in ``prints`` (doc_id, fp).

    Columns: fp, component_id (smallest doc_id of the group, null if it has none) and
    head (the fingerprint of that document).  Null ids come after all others.
    """
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(near_links(nodes.select("fp"))).select(F.col("node").alias("fp"), "component")
    joined = nodes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    heads = joined.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fp")).alias("first"))
    return joined.join(heads, "component").select("fp", F.col("first.doc_id").alias("component_id"), F.col("first.fp").alias("head"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document, by doc_id, of each near-duplicate group.

    Repeated rows count as copies.  All columns stay as they are.
    """
    mark, head, first = (fresh_name(docs, x) for x in ("fp", "head", "first_id"))
    marked = materialize(docs.withColumn(mark, fingerprint_column(F.col("text"))))
    heads = near_groups(marked.select("doc_id", F.col(mark).alias("fp"))).where("fp = head") \
        .select(F.col("head").alias(head), F.col("component_id").alias(first))
    kept = marked.join(heads, F.col(mark).eqNullSafe(F.col(head)) & F.col("doc_id").eqNullSafe(F.col(first)))
    return kept.dropDuplicates([mark, "doc_id"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = materialize(texts(documents(spark, folder)).select("doc_id", fingerprint_column(F.col("text")).alias("fp")))
    return prints.join(near_groups(prints), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
