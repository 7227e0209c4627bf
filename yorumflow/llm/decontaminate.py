"""Benchmark passages in training text, found by rare seeds and confirmed by alignment.

A copy may be edited, so the Smith-Waterman score of item and passage decides.  Seeds find
every passage that can reach the limit.  A match counts 2 and an edit costs 1, so a high score
leaves few edits, and a certain number of the item's words, and of its pairs of neighbouring
words, must then survive.  If k of an item's n pairs survive in any such copy, then any n - k + 1 of
them include a survivor.  Each item therefore uses its rarest words or its rarest pairs in the
corpus as seeds, whichever occur less often, and no common ones.

The items are the queries.  They go to the executors in blocks of ``block`` items, two scans
of the documents for each block, so a benchmark of any size takes bounded memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, texts
from yorumflow.session import materialize

MIN_SCORE = 0.6  # of the score of an exact copy
EXACT = 8  # items of fewer words must be copied exactly
TELLING = 4  # items of fewer words say nothing about where a text comes from
BLOCK = 10_000  # items

WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _runs(words: list[str], size: int) -> Iterable[str | tuple[str, str]]:
    """Single words, or pairs of neighbouring words."""
    return words if size == 1 else zip(words, words[1:], strict=False)


def survivors(n: int, size: int, limit: float) -> int:
    """How many words (``size`` 1) or pairs (2) of an ``n``-word item stay in any copy that scores ``limit``."""
    # m words stay and 2 m - edits >= 2 n limit; each edit parts at most one more pair.
    least = n * limit if size == 1 else n - 2 * n * (1 - limit) - 1
    return max(0, math.ceil(least - 1e-9))


def _best(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment score and the first place in the passage where it is reached."""
    ramp, row, best, end = np.arange(len(passage) + 1), np.zeros(len(passage) + 1, dtype=int), 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(step + ramp) - ramp  # words added in a row cost 1 each
        at = int(row.argmax())
        if (row[at], -at) > (best, -end):
            best, end = int(row[at]), at
    return best, end


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman score of two arrays of word codes, and where the copy starts and ends in the passage.

    The score is a share of the item's score against itself.  A match counts 2; a changed, added
    or missing word costs 1.
    """
    best, end = _best(item, passage)
    length = _best(item[::-1], passage[:end][::-1])[1]
    return best / (2 * len(item)), end - length, end


class Item:
    """A benchmark item with its words as codes, and the tests that a passage has to pass."""

    def __init__(self, words: list[str], min_score: float):
        self.codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
        self.words = np.array([self.codes[w] for w in words])
        self.limit = min_score if len(words) >= EXACT else 1.0
        self.slack = int(2 * len(words) * (1 - self.limit))  # words that a copy may add
        self.least = [survivors(len(words), size, self.limit) for size in (1, 2)]
        self.pairs = list(zip(self.words.tolist(), self.words[1:].tolist(), strict=False))

    def seeds(self, words: list[str], counts: dict) -> list[tuple]:
        """Seeds with their places in the item: the choice that occurs least in the corpus."""
        choices = []
        for size, least in zip((1, 2), self.least, strict=True):
            runs = list(_runs(words, size))
            if least:
                rare = sorted(range(len(runs)), key=lambda at: (counts.get(runs[at], 0), at))[:len(runs) - least + 1]
                choices.append((sum(counts.get(runs[at], 0) for at in rare), size, [(runs[at], at) for at in rare]))
        return min(choices)[2]

    def possible(self, passage: list[int]) -> bool:
        held, pairs = set(passage), set(zip(passage, passage[1:], strict=False))
        return (sum(map(held.__contains__, self.words.tolist())) >= self.least[0]
                and sum(map(pairs.__contains__, self.pairs)) >= self.least[1])


def _seed_counts(docs: DataFrame, items: dict[int, list[str]]) -> dict[str | tuple[str, str], int]:
    """How often the words and pairs of the items occur in all documents: a row per word or pair of the items."""
    wanted = {run for words in items.values() for size in (1, 2) for run in _runs(words, size)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                for size in (1, 2):
                    found.update(filter(wanted.__contains__, _runs(words, size)))
        if found:
            yield pd.DataFrame({"run": [[run] if isinstance(run, str) else list(run) for run in found], "n": list(found.values())})

    counted = texts(docs).select("text").mapInPandas(count, "run array<string>, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return {tuple(row["run"]) if len(row["run"]) > 1 else row["run"][0]: row["n"] for row in counted.collect()}


def _scored(docs: DataFrame, items: dict[int, list[str]], min_score: float) -> DataFrame:
    """Copied passages: document, item, where the copy starts and its score."""
    known = {key: Item(words, min_score) for key, words in items.items()}
    counts, index = _seed_counts(docs, items), ({}, {})
    for key, words in items.items():
        for seed, at in known[key].seeds(words, counts):
            index[isinstance(seed, tuple)].setdefault(seed, []).append((key, at))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(5_000)
        def copies(key: int, passage: bytes) -> list[tuple[int, float]]:
            """Start and score of each copy: the best one, then those before and after it."""
            item, parts, found = known[key], [(0, np.frombuffer(passage, dtype=np.int32))], []
            while parts:
                start, part = parts.pop()
                if item.possible(part.tolist()):
                    score, first, end = align(item.words, part)
                    if score >= item.limit:
                        found.append((start + first, score))
                        parts += [(start, part[:first]), (start + end, part[end:])]
            return found

        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"]):
                words, hits = words_of(text), defaultdict(list)
                for size, seeds in enumerate(index, 1):
                    for at, run in enumerate(_runs(words, size) if seeds else ()):
                        if run in seeds:
                            for key, inside in seeds[run]:
                                hits[key].append(at - inside)
                for key, found in hits.items():
                    item, found = known[key], sorted(found)
                    reach, start, last = len(item.words) + item.slack, found[0], found[0]
                    for hit in [*found[1:], None]:
                        if hit is not None and hit - item.slack <= last + reach:  # the passages touch
                            last = hit
                            continue
                        first = max(0, start - item.slack)
                        codes = [item.codes.get(w, -1) for w in words[first:last + reach]]
                        if item.possible(codes):
                            rows += [(doc, key, first + at, score)
                                     for at, score in copies(key, np.array(codes, dtype=np.int32).tobytes())]
                        start = last = hit
            found = pd.DataFrame(rows, columns=["doc", "item", "first_word", "score"])
            own = batch[["doc_id", "text_key"]].iloc[found["doc"].to_numpy(dtype=int)].reset_index(drop=True)
            yield pd.concat([own, found.drop(columns="doc")], axis=1)

    keyed = texts(docs).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInPandas(find, f"doc_id {kind}, text_key long, item long, first_word long, score double")


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block: int = BLOCK) -> DataFrame:
    """One row per copied passage: doc_id, text_key (hash of the text), item_id, item_words, first_word, score.

    ``benchmark`` has item_id and text.  Every passage that scores ``min_score`` is found.  Items
    of fewer than ``EXACT`` words must be copied exactly, since few words are left
    after an edit.  Items without words, null ones included, are never found.  A document that
    holds an item twice has two rows, and so have repeated items and repeated documents.
    """
    found, items, ids = [], {}, []
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def search() -> None:
        scored = materialize(_scored(docs, dict(items), min_score))
        names = docs.sparkSession.createDataFrame(ids, f"item long, item_id {kind}, item_words int")
        found.append(scored.join(names, "item").select("doc_id", "text_key", "item_id", "item_words", "first_word", "score"))
        items.clear()
        ids.clear()

    for number, row in enumerate(benchmark.select("item_id", "text").toLocalIterator()):
        words = words_of(row["text"])
        if words:
            items[number] = words
            ids.append((number, row["item_id"], len(words)))
        if len(items) == block:
            search()
    if items or not found:
        search()
    return reduce(DataFrame.unionByName, found)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage of at least ``TELLING`` words."""
    bad = leaks(docs, benchmark).where(F.col("item_words") >= TELLING).select("doc_id", "text_key").distinct().toDF("leaked_id", "leaked_key")
    own = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["leaked_id"]) & (own == bad["leaked_key"]), "left_anti")


def benchmark_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents, with their alignment scores."""
    return leaks(documents(spark, folder), benchmark_of(spark, folder)).drop("text_key")
