"""Ranked search against scoring every document; all texts are made up."""

import math
import random
import re

import numpy as np
import pytest
from odd_documents import ODD_TEXTS, odd_documents

from yorumflow.llm.lexical_search import LEAF, Vectors, ball_tree, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, k):
    bags = [words(t) for t in texts]
    held = sum(map(bool, bags))
    total = sum(map(len, bags))
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in enumerate(bags):
            score = 0
            for term in words(text):
                tf = bag.count(term)
                if tf:
                    df = sum(term in b for b in bags)
                    m = 75 + 25 * len(bag) * held // total
                    score += math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("at_once", [100, 3])
def test_ranks_equal_scoring_everything(spark, at_once):
    rng = random.Random(1)
    vocabulary = ["ÉTÉ", "été", "Été2", *(f"t{i}" for i in range(60))]
    texts = [*ODD_TEXTS, *(rng.choice((" ", "-", ". ")).join(rng.choices(vocabulary, k=rng.choice((1, 5, 20, 80)))) for _ in range(400))]
    texts += texts[20:60]  # equal scores
    items = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(6)] + [(6, None), (7, "nowhere"), (8, "T1 t1 t1 t2")]
    got = search(odd_documents(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7, at_once=at_once, tree=90)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(texts, items, 7)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(odd_documents(spark, []), items).collect() == []
    assert search(odd_documents(spark, ["a b"]), items.limit(0)).collect() == []


def test_balls_hold_their_documents():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 9, 500)
    terms = np.concatenate([rng.choice(40, n, replace=False) for n in sizes])
    vectors = Vectors(np.arange(500), np.concatenate([[0], np.cumsum(sizes)]), terms, rng.integers(1, 10**6, len(terms)))
    for node in ball_tree(vectors, 40):
        centre = np.zeros(40)
        centre[node.terms] = node.centre
        for row in node.rows:
            point = np.zeros(40)
            own = slice(vectors.starts[row], vectors.starts[row + 1])
            point[vectors.terms[own]] = vectors.values[own]
            assert np.linalg.norm(point - centre) <= node.radius
        assert node.parts or len(node.rows) <= LEAF
