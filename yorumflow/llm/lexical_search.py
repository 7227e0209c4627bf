"""Ranks all documents for each item of a list by the words they share: exact search in ball trees.

A term is a run of letters, digits and characters beyond ASCII; only A-Z count as lower case.  A
document's score for an item is the inner product of two sparse vectors: the item's term weights,
and the document's term counts damped by its length (:func:`damped`).  All scores are integers.

Documents are dealt into blocks, and each block becomes a ball tree.  A node holds the centre and the
radius of its documents' vectors, and by the Cauchy-Schwarz inequality no document in it can score more than
``item . centre + |item| * radius``.  Each item visits the nodes with the highest bound first,
scores documents exactly at the leaves, and stops when no node can reach its k-th best score.
Bounds are computed in floating point and raised by more than their rounding error, so no
document is lost.

Items with equal ids are answered one by one.  Null and empty texts have no terms: such an item finds
nothing, and such a document is not found.  Equal scores are ordered by doc_id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents
from yorumflow.session import materialize

#: Documents found for each item.
FOUND = 20
#: Items answered in one pass over the documents.
ITEMS_AT_ONCE = 1_000
#: Documents in a tree and in a leaf.
TREE, LEAF = 8_192, 32
#: Bounds are raised by this share and by one; their rounding error is below a billionth of it all.
SLACK = 1 + 1e-9

_BREAKS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_BREAKS).split()


def damped(counts: np.ndarray, length: np.ndarray, texts: int, total: int) -> np.ndarray:
    """A document vector's entries: counts damped by the document's length against the mean of ``total / texts``."""
    size = 100 - 25 + 25 * length * texts // total
    return 1_000_000_000 * counts // (1000 * counts + 12 * size)


def weight(texts: int, holding: int) -> int:
    """A term's weight by the number of texts that hold it."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))


@dataclass
class Vectors:
    """Sparse rows: row i has the entries ``starts[i]`` to ``starts[i + 1]`` of terms and values."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dot(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """The inner products of some rows with a dense vector, in its number type."""
        at, starts = self.entries(rows)
        return np.add.reduceat(self.values[at] * dense[self.terms[at]], starts)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows' entries, and where each row begins among them.  Every row has entries."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins


@dataclass
class Node:
    """A ball that holds the vectors of ``rows``; a leaf has no parts."""

    rows: np.ndarray
    terms: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[int, ...] = ()


def ball_tree(vectors: Vectors, width: int, leaf: int = LEAF) -> list[Node]:
    """The nodes of a tree over all vectors, the root first."""
    squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts[:-1])
    nodes: list[Node] = []

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares[rows] - 2 * vectors.dot(rows, point) + point @ point, 0))

    def add(rows: np.ndarray) -> int:
        at, _ = vectors.entries(rows)
        centre = np.bincount(vectors.terms[at], weights=vectors.values[at], minlength=width) / len(rows)
        far = distances(rows, centre)
        held = np.flatnonzero(centre)
        # Taking the difference of squares loses digits; the largest squares bound the loss.
        lost = 1e-6 * math.sqrt(squares[rows].max())
        nodes.append(Node(rows, held, centre[held], float(far.max()) * SLACK + lost))
        here = len(nodes) - 1
        if len(rows) > leaf:
            def dense(row: int) -> np.ndarray:
                point = np.zeros(width)
                own = slice(vectors.starts[row], vectors.starts[row + 1])
                point[vectors.terms[own]] = vectors.values[own]
                return point

            to_one = distances(rows, dense(rows[far.argmax()]))
            nearer = to_one < distances(rows, dense(rows[to_one.argmax()]))
            if not nearer.any() or nearer.all():  # equal vectors are halved
                nearer = np.arange(len(rows)) % 2 == 0
            nodes[here].parts = (add(rows[nearer]), add(rows[~nearer]))
        return here

    add(np.arange(len(vectors.ids)))
    return nodes


def search_tree(vectors: Vectors, nodes: list[Node], items: np.ndarray, best: list[list[tuple[int, int]]], k: int) -> None:
    """Adds a tree's documents to the ``k`` best (score, -doc_id) of each item, kept as heaps."""
    lengths = np.sqrt((items.astype(float) ** 2).sum(axis=1))
    bounds = np.stack([items[:, n.terms] @ n.centre + lengths * n.radius for n in nodes], axis=1) * SLACK + 1
    for item, bound, found in zip(items, bounds.tolist(), best, strict=True):
        ahead = [(-bound[0], 0)]
        while ahead:
            reach, at = heapq.heappop(ahead)
            if len(found) == k and -reach < found[0][0]:
                break
            if nodes[at].parts:
                for part in nodes[at].parts:
                    heapq.heappush(ahead, (-bound[part], part))
                continue
            rows = nodes[at].rows
            scores = vectors.dot(rows, item)
            good = np.flatnonzero(scores >= max(found[0][0] if len(found) == k else 0, 1))
            for entry in zip(scores[good].tolist(), (-vectors.ids[rows[good]]).tolist(), strict=True):
                if len(found) < k:
                    heapq.heappush(found, entry)
                else:
                    heapq.heappushpop(found, entry)


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: doc_id, its length in terms, and its counts of the vocabulary's terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = terms(text.as_py())
                if found:
                    held = Counter(map(number, found))
                    held.pop(None, None)
                    rows.append((doc_id, len(found), list(held), list(held.values())))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>")


def _answers(bags: DataFrame, items: np.ndarray, texts: int, total: int, k: int, tree: int) -> DataFrame:
    """Each task's best documents for each item: item number, doc_id and score."""
    asked = bags.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = asked.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, batch.num_rows, tree):
                part = batch.slice(start, tree)
                ids, length = part.column(0).to_numpy(), part.column(1).to_numpy()
                sizes = part.column(2).value_lengths().to_numpy()
                held, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                vectors = Vectors(ids, np.concatenate([[0], np.cumsum(sizes)]), held,
                                  damped(counts, np.repeat(length, sizes), texts, total))
                search_tree(vectors, ball_tree(vectors, wanted.shape[1]), wanted, best, k)
        found = [(item, -entry[1], entry[0]) for item, entries in enumerate(best) for entry in entries]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found, strict=True)) or [(), (), ()]],
                                         names=["item", "doc_id", "score"])

    return bags.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def _best(answers: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _found(docs: DataFrame, items: list, k: int, tree: int) -> DataFrame:
    """The best documents for a bounded list of (item_id, terms)."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, own in items for t in own}))}
    bags = materialize(_bags(docs, vocabulary))
    texts, total = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the items
    vectors = np.zeros((len(items), max(len(vocabulary), 1)), dtype=np.int64)
    weights = {term: weight(texts, holding.get(i, 0)) for term, i in vocabulary.items()}
    for row, (_, own) in zip(vectors, items, strict=True):
        for term in own:
            row[vocabulary[term]] += weights[term]
    answers = _answers(bags, vectors, texts, total, k, tree)
    # Two steps, so that no task gets the answers of all tasks for an item.
    answers = _best(answers.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item", "share"], k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return _best(answers.drop("rank", "share"), ["item"], k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = FOUND, at_once: int = ITEMS_AT_ONCE, tree: int = TREE) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank from 1, doc_id and score, above 0 only.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Items are read ``at_once`` at a time, and
    each such block is answered in one pass over all documents.
    """
    result, block = None, []

    def answered(done: DataFrame | None) -> DataFrame:
        found = _found(docs, block, k, tree)
        return found if done is None else done.unionByName(found)

    for item in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        block.append((item[0], terms(item[1])))
        if len(block) == at_once:
            result, block = answered(result), []
    return answered(result) if block or result is None else result


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder for each benchmark item in it."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
