"""Links documents whose sets of word shingles are similar, by a size-aware join.

A set is made of the distinct runs of five words of a text, in which A-Z count as lower case; a
shorter text is one run, and a text without words has an empty set.  Two sets are linked when
their common shingles are at least 80 % of all their shingles.

The join treats small and large sets in two ways:

* Each set's shingles are put into one order, the same for all documents: rare ones first.  Similar
  sets then have ``l`` shingles in common near the start of both, for any ``l`` up to their overlap.
* A small set is filed under every pair (``l`` = 2) of its first shingles.  Only sets that share a
  pair meet.
* A large set has too many pairs.  It is filed under each of its first shingles (``l`` = 1) and
  meets all sets in their lists.
* The size that parts small from large is where the pairs to file and the list entries to scan
  together cost least.

Groups of thousands of copies are never expanded into pairs.  Equal sets count as one.  Each set is
first compared with one head that shares most of its keys, and sets linked that way form parts.
Then only sets of different parts are compared under a key, each against those of other parts.
Every link between two parts is found, so the components are exact.

Edited copies of one text may all share most keys and still differ too much from each other.  Sets with
the same head, a family, are therefore told apart by their edits, which are the shingles that only
the set or only the head has.  Two similar sets of which one is not similar to the head have edits
in common, and so many that sets with edits of their own need not be compared.

Shingles and sets are told apart by hashes of 64 and 128 bits.  Rows with equal texts, null texts and
empty tables need no care: a null text has an empty set, and empty sets are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents
from yorumflow.plans.graph import connected_components
from yorumflow.session import materialize

#: Words in a shingle.
WORDS = 5
#: Two sets are linked from this share of common shingles on, in percent.
PERCENT = 80
#: Shingles held by at least so many sets have their frequency looked up when they are put in order.
FREQUENT = 32
#: First shingles, rare and frequent ones each, under which a set looks for a head.
HEAD_KEYS = 6
#: How often sets without a link look for a head.  More rounds save comparisons later; the result is the same.
HEAD_ROUNDS = 2
#: Shingles counted together in memory.
COUNTED_AT_ONCE = 1_000_000
#: Tables of up to so many rows of one or two numbers are sent to all tasks; larger ones are joined by a shuffle.
SENT_ROWS = 2_000_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingle_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
    found = text.lower().split()
    if not found:
        return np.empty(0, dtype=np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], dtype=np.uint64).view(np.int64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    runs = np.zeros(len(ids) - words + 1, dtype=np.uint64)
    for k in range(words):
        runs = (runs ^ (runs >> np.uint64(29))) * _FACTORS[k % len(_FACTORS)] + ids[k:len(ids) - words + 1 + k]
    runs = (runs ^ (runs >> np.uint64(32))) * _FACTORS[0]
    return np.unique((runs ^ (runs >> np.uint64(29))).view(np.int64))


def _sent(table: DataFrame, limit: int) -> DataFrame:
    """``table`` marked to be sent to all tasks if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def set_sizes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles and a digest of its set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, digests = [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py() or b"", words)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                                             names=["doc_id", "n_shingles", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        measure, "doc_id long, n_shingles long, digest binary")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds at once."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list for each array of whole numbers."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _from_sets(docs: DataFrame, wanted: DataFrame, words: int, make: Callable[[pa.Array, list[np.ndarray]], dict], schema: str) -> DataFrame:
    """What ``make`` returns for the ids and sets of the documents in ``wanted``, some hundred at a time."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_pydict(make(batch.column(0), [shingle_set(text.as_py() or b"", words) for text in batch.column(1)]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(wanted, "doc_id", "left_semi").mapInArrow(build, schema)


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The sets of the documents in ``wanted``: doc_id and shingles."""
    return _from_sets(docs, wanted, words, lambda ids, sets: {"doc_id": ids, "shingles": _lists(sets)}, "doc_id long, shingles array<long>")


def _folded(shingles: np.ndarray) -> np.ndarray:
    """Places in the frequency table; shingles share a place by chance, which only changes their order."""
    return shingles & ((1 << 31) - 1)


def _frequencies(docs: DataFrame, wanted: DataFrame, words: int, total: int, frequent_from: int) -> DataFrame:
    """How many sets hold the shingles of a place, for places with at least ``frequent_from``.

    Tasks count some sets at a time and send sorted runs of places, cut into ranges of about
    :data:`COUNTED_AT_ONCE` shingles, so that a row holds many shingles and each range fits in memory.
    """
    ranges = max(1, total // COUNTED_AT_ONCE)

    def count(_: pa.Array, sets: list[np.ndarray]) -> dict:
        places, held = np.unique(_folded(np.concatenate(sets)), return_counts=True)
        ends = pa.array(np.searchsorted(places, [(i << 31) // ranges for i in range(ranges + 1)]), pa.int32())
        return {"range": pa.array(range(ranges), pa.int32()), "places": pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                "held": pa.ListArray.from_arrays(ends, pa.array(held, pa.int32()))}

    def add(rows: pa.Table) -> pa.Table:
        places, at = np.unique(rows["places"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        held = np.bincount(at, weights=rows["held"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        often = held >= frequent_from
        return pa.table({"place": places[often].astype(np.int64), "held": held[often]})

    return _from_sets(docs, wanted, words, count, "range int, places array<int>, held array<int>") \
        .groupBy("range").applyInArrow(add, "place long, held long")


def _starts(docs: DataFrame, wanted: DataFrame, words: int, counts: DataFrame, percent: int, sent_rows: int) -> DataFrame:
    """Per set: doc_id, size, its first shingles in the common order, how many of them are rare, and how long the
    lists under them are for ``l`` = 1.

    The order is by frequency, then by hash; shingles missing in ``counts`` are rare.
    """
    if counts.limit(sent_rows + 1).count() <= sent_rows:
        table = counts.toPandas().sort_values("place")
        known = docs.sparkSession.sparkContext.broadcast((table["place"].to_numpy(np.int64), table["held"].to_numpy(np.int64)))

        def order(ids: pa.Array, sets: list[np.ndarray]) -> dict:
            places, held = known.value
            first, first_held = [], []
            for shingles in sets:
                n, own = len(shingles), np.ones(len(shingles), dtype=np.int64)
                if len(places):
                    at = np.minimum(np.searchsorted(places, _folded(shingles)), len(places) - 1)
                    own = np.where(places[at] == _folded(shingles), held[at], 1)
                chosen = np.lexsort((shingles, own))[:n - -(-n * percent // 100) + 2]
                first.append(shingles[chosen])
                first_held.append(own[chosen])
            return {"doc_id": ids, "size": pa.array(map(len, sets), pa.int32()), "first": _lists(first), "held": _lists(first_held)}

        ordered = _from_sets(docs, wanted, words, order, "doc_id long, size int, first array<long>, held array<long>")
    else:
        size = F.size("shingles")
        each = _sets(docs, wanted, words).select("doc_id", size.alias("size"), F.explode("shingles").alias("shingle"))
        each = each.join(counts, F.col("shingle").bitwiseAND(F.lit((1 << 31) - 1)) == F.col("place"), "left")
        entry = F.struct(F.coalesce("held", F.lit(1)).alias("held"), "shingle")
        length = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 2
        ordered = each.groupBy("doc_id", "size").agg(F.array_sort(F.collect_list(entry)).alias("all")) \
            .select("doc_id", "size", F.slice("all", 1, length).alias("s")) \
            .select("doc_id", "size", F.col("s.shingle").alias("first"), F.col("s.held").alias("held"))
    # The last shingle serves pairs only.
    listed = F.aggregate(F.slice("held", 1, F.size("held") - 1), F.lit(0).cast("long"), lambda total, held: total + held)
    return ordered.select("doc_id", "size", "first", F.size(F.filter("held", lambda h: h == 1)).alias("rare"), listed.alias("listed"))


def _boundary(starts: DataFrame) -> int:
    """The size from which sets count as large: a power of two at which filing and scanning cost least."""
    k = F.size("first").cast("long")
    costs = starts.groupBy(F.floor(F.log2("size")).cast("int").alias("step")) \
        .agg(F.sum(k * (k - 1) / 2).alias("pairs"), F.sum("listed").alias("listed")).orderBy("step").collect()  # a row per power of two
    totals = [(sum(r.pairs for r in costs[:i]) + sum(r.listed for r in costs[i:]), i) for i in range(len(costs) + 1)]
    cut = min(totals)[1]
    return 1 << (costs[cut].step if cut < len(costs) else costs[-1].step + 1 if costs else 0)


def _filed(starts: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Each set under its keys: key, doc_id, size, position of the key in the set's order (null for pairs), large."""
    large = F.col("size") >= boundary
    pairs = starts.where(~large).select("doc_id", "size", F.explode(F.expr(
        "flatten(transform(sequence(2, size(first)), i -> transform(slice(first, 1, i - 1), a -> xxhash64(a, first[i - 1]))))")).alias("key")) \
        .select("key", "doc_id", "size", F.lit(None).cast("int").alias("position"), F.lit(True).alias("large"))
    # A large set can only be similar to sets of nearly its size, so no others need to be in the lists.
    lists = starts.where(F.col("size") * 100 >= boundary * percent).select(
        "doc_id", "size", large.alias("large"), F.posexplode(F.slice("first", 1, F.size("first") - 1)).alias("position", "key")) \
        .select("key", "doc_id", "size", "position", "large")
    return pairs.unionByName(lists)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets under one key can be similar, judged by their sizes and the key's positions.

    If the key is the first shingle that both have, their overlap ends with what follows it in both.
    Similar sets pass at that key.  The large mark is set on all entries of pair keys.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    after = F.least(size_a - F.coalesce(f"{a}.position", F.lit(0)), size_b - F.coalesce(f"{b}.position", F.lit(0)))
    return ((F.col(f"{a}.large") | F.col(f"{b}.large")) & (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (after * (100 + percent) >= (size_a + size_b) * percent))


def _with_sets(pairs: DataFrame, docs: DataFrame, words: int, sent_rows: int) -> DataFrame:
    """The pairs (src, dst) with the sets ``a`` and ``b`` of both."""
    def sets(end: str) -> DataFrame:
        ids = pairs.select(F.col(end).alias("doc_id")).distinct()
        return _sets(docs, _sent(ids, sent_rows), words).withColumnRenamed("doc_id", end)

    one = sets("src").withColumnRenamed("shingles", "a").join(_sent(pairs, sent_rows), "src")
    return one.join(sets("dst").withColumnRenamed("shingles", "b"), "dst")


def _similar(common: Column, percent: int) -> Column:
    """Whether ``common`` shingles make the sets ``a`` and ``b`` similar."""
    return common * (100 + percent) >= (F.size("a") + F.size("b")) * percent


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int, sent_rows: int) -> DataFrame:
    """The pairs (src, dst) whose sets are similar."""
    both = F.size(F.array_intersect("a", "b"))
    return _with_sets(pairs, docs, words, sent_rows).where(_similar(both, percent)).select("src", "dst")


def _best_heads(starts: DataFrame, compared: DataFrame | None = None) -> DataFrame:
    """For each set the head that it shares most of a few keys with.

    The keys are the set's first rare and first frequent shingles: small groups of copies meet under the
    former, large ones under the latter.  A key's head is its smallest document.  Once sets were
    ``compared`` with heads, those without a link look again, and then a key's head is the one that most of
    its sets are similar to; heads that no set was similar to do not stand again.
    """
    keys = F.array_union(F.slice("first", 1, HEAD_KEYS), F.slice("first", F.col("rare") + 1, HEAD_KEYS))
    filed = starts.select(F.explode(keys).alias("key"), "doc_id")
    if compared is None:
        heads = filed.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where(F.col("head") < F.col("last"))
        met = filed.join(heads, "key").where(F.col("doc_id") != F.col("head"))
    else:
        served = compared.groupBy("dst").agg(F.bool_or("similar").alias("served"))
        linked = compared.where("similar").select("src", F.col("dst").alias("to"))
        entries = filed.join(linked, F.col("doc_id") == F.col("src"), "left").join(served, F.col("doc_id") == served["dst"], "left") \
            .select("key", "doc_id", F.coalesce("to", F.when(F.coalesce("served", F.lit(True)), F.col("doc_id"))).alias("head"),
                    (F.col("to").isNull() & ~F.coalesce("served", F.lit(False))).alias("loose"))
        heads = entries.where("head is not null").groupBy("key", "head").agg(F.count(F.lit(1)).alias("n")) \
            .groupBy("key").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("head"))
        met = entries.where("loose").select("key", "doc_id").join(heads, "key").where(F.col("doc_id") != F.col("head")) \
            .join(compared.select(F.col("src").alias("doc_id"), F.col("dst").alias("head")), ["doc_id", "head"], "left_anti")
    shared = met.groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("keys"))
    return shared.groupBy("doc_id").agg(F.max_by("head", F.struct("keys", -F.col("head"))).alias("dst")).select(F.col("doc_id").alias("src"), "dst")


def _compared_with_heads(starts: DataFrame, docs: DataFrame, words: int, percent: int, sent_rows: int) -> DataFrame:
    """Sets (src) with their heads (dst): whether both are similar, the share of common shingles, and the set's edits.

    ``edits`` counts them and ``first`` holds the first ones, those missing in the head before those
    missing in the set.  A similar set lacks at most (100 - percent) / percent of the set's size of them,
    so the first edit in common is among these.
    """
    compared = None
    for _ in range(HEAD_ROUNDS):
        pairs = _with_sets(materialize(_best_heads(starts, compared)), docs, words, sent_rows)
        added, gone = F.array_except("a", "b"), F.array_except("b", "a")
        common = F.size("a") - F.size("added")
        kept = F.floor(F.size("a") * (100 - percent) / percent).cast("int") + 1
        found = materialize(pairs.withColumns({"added": added, "gone": gone}).select(
            "src", "dst", _similar(common, percent).alias("similar"), (common / (F.size("b") + F.size("added"))).alias("share"),
            F.size("a").alias("size"), (F.size("added") + F.size("gone")).alias("edits"),
            F.slice(F.concat("added", "gone"), 1, kept).alias("first")))
        compared = compared.unionByName(found) if compared else found
    return compared


def _share_edits(a: str, b: str, percent: int) -> Column:
    """Whether two sets of a family can be similar if this is the first edit that they have in common."""
    after = F.least(F.col(f"{a}.edits") - F.col(f"{a}.position"), F.col(f"{b}.edits") - F.col(f"{b}.position"))
    apart = F.col(f"{a}.edits") + F.col(f"{b}.edits") - 2 * after
    return apart * (100 + percent) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)


def _across(entries: DataFrame, may_link: Callable[[str, str, int], Column], percent: int, sent_rows: int) -> DataFrame:
    """Pairs of sets that share a key and lie in different parts and different groups.

    Of two groups under a key, one is not the key's largest.  Starting from the sets outside the
    largest group therefore meets every such pair, and never a pair within a group of copies.
    """
    mixed = entries.groupBy("key").agg(F.min("group").alias("one"), F.max("group").alias("other")).where(F.col("one") < F.col("other")).select("key")
    entries = materialize(entries.join(_sent(materialize(mixed), sent_rows), "key"))
    largest = entries.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
    entries = entries.join(largest, "key")
    outside = entries.where(F.col("group") != F.col("main")).alias("a")
    met = outside.join(entries.alias("b"), "key").where(
        (F.col("a.group") != F.col("b.group")) & (F.col("a.part") != F.col("b.part"))
        & ((F.col("b.group") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id"))) & may_link("a", "b", percent))
    return met.select(F.least("a.doc_id", "b.doc_id").alias("src"), F.greatest("a.doc_id", "b.doc_id").alias("dst")).distinct()


def _between_parts(filed: DataFrame, compared: DataFrame, parts: DataFrame, percent: int, sent_rows: int) -> DataFrame:
    """Pairs of sets of different parts that can be similar: by their edits within a family, by their keys otherwise."""
    best = materialize(compared.groupBy("src").agg(F.max_by(F.struct("dst", "size", "edits", "first"), F.struct("share", -F.col("dst"))).alias("head"))
                       .select("src", "head.*").join(parts, F.col("src") == parts["node"], "full")
                       .select(F.coalesce("src", "node").alias("id"), F.coalesce("component", "src").alias("part"), "dst", "size", "edits", "first"))
    known = best.select("id", "part", F.coalesce("dst", "id").alias("group"))  # a head without a head is in its own family
    by_key = filed.join(_sent(known, sent_rows), filed["doc_id"] == known["id"], "left").select(
        "key", "doc_id", "size", "position", "large", F.coalesce("part", "doc_id").alias("part"), F.coalesce("group", "doc_id").alias("group"))
    by_edit = best.where("dst is not null").select(F.col("id").alias("doc_id"), "part", F.col("part").alias("group"), "size", "edits", "dst", F.posexplode("first").alias("position", "edit")) \
        .select(F.xxhash64("dst", "edit").alias("key"), "doc_id", "part", "group", "size", "edits", "position")
    return _across(by_key, _may_link, percent, sent_rows).unionByName(_across(by_edit, _share_edits, percent, sent_rows)).distinct()


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, frequent_from: int = FREQUENT,
                      sent_rows: int = SENT_ROWS, boundary: int | None = None) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest document that its links lead to.

    ``docs`` needs doc_id (an integer) and text; ``percent`` must be above 50.  ``boundary`` fixes the size from which sets count as
    large, which is otherwise chosen by cost; the result does not depend on it.
    """
    sizes = materialize(set_sizes(docs, words))
    firsts = sizes.where(F.col("n_shingles") > 0).groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n"))
    firsts = materialize(firsts)
    # A set of one shingle is similar to equal sets only.
    wanted = firsts.where(F.col("n") > 1)
    total = wanted.agg(F.sum("n")).first()[0] or 0
    wanted = _sent(wanted.select(F.col("first").alias("doc_id")), sent_rows)
    counts = materialize(_frequencies(docs, wanted, words, total, frequent_from))
    starts = materialize(_starts(docs, wanted, words, counts, percent, sent_rows))
    compared = _compared_with_heads(starts, docs, words, percent, sent_rows)
    parts = connected_components(compared.where("similar"))
    filed = _filed(starts, boundary if boundary is not None else _boundary(starts), percent)
    across = _links(materialize(_between_parts(filed, compared, parts, percent, sent_rows)), docs, words, percent, sent_rows)
    joined = connected_components(parts.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(across))
    classes = firsts.join(joined, firsts["first"] == joined["node"], "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sizes.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with the size of their set and the smallest document they are linked to."""
    return similar_documents(documents(spark, folder))
