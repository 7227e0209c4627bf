"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line itself and the lines before and
after it, and the chain learns how often neighbouring lines agree.  Forward and backward
passes give each line's probability of being good.  Their mean, weighted by line length, is
the document's share of good text, which a logistic curve turns into a score.

Only labels of whole documents exist, so all lines of a training document carry its label.
Training uses at most ``sample`` labelled documents, chosen by a hash of doc_id; everything
else covers all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents

SAMPLE = 4000  # labelled documents that training reads at most
GOOD_FROM = 0.3
FOLDS = 5

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#$%&*<>|=~^_\\{}@"
ENDS = (b".", b"!", b"?", b":", b";", b'"', b")")
OWN = 10  # features of the line itself


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines; an empty text is one empty line."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        n = len(line)
        size, words = max(n, 1), line.split()
        distinct = len(set(words))
        rows.append((
            1.0, (n - len(line.translate(None, UPPER))) / size, (n - len(line.translate(None, SYMBOLS))) / size,
            10 * line.count(b"!") / size, (n - len(line.translate(None, DIGITS))) / size,
            distinct / max(len(words), 1), min(n / max(len(words), 1), 40) / 10, min(n, 2000) / 2000,
            float(line.rstrip().endswith(ENDS)), float(n > 0 and line in seen)))
        seen.add(line)
        sizes.append(n + 1)
    own = np.array(rows)
    edge = np.zeros((1, OWN))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array(sizes, dtype=float)


class Chains:
    """Lines of many documents laid out step by step, so that one pass serves all documents."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        starts = (ends - lengths)[self.order]
        ordered = lengths[self.order]
        steps = int(lengths.max(initial=0))
        active = np.searchsorted(-ordered, -np.arange(steps), side="left")
        self.rows = [starts[:n] + t for t, n in enumerate(active)]

    def marginals(self, good: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of links by type.

        ``good`` scores the good state of each line against the bad one; ``links[i, j]`` scores
        state i followed by state j.
        """
        node = np.stack([np.zeros_like(good), good], axis=1)
        ahead, back = np.empty_like(node), np.zeros_like(node)
        for t, rows in enumerate(self.rows):
            ahead[rows] = node[rows]
            if t:
                before = ahead[self.rows[t - 1][: len(rows)]]
                ahead[rows] += np.logaddexp(before[:, :1] + links[0], before[:, 1:] + links[1])
        expected = np.zeros((2, 2))
        for t in range(len(self.rows) - 1, 0, -1):
            rows = self.rows[t]
            before = self.rows[t - 1][: len(rows)]
            after = node[rows] + back[rows]
            back[before] = np.logaddexp(after[:, :1] + links[:, 0], after[:, 1:] + links[:, 1])
            joint = ahead[before][:, :, None] + links + after[:, None, :]
            joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))
            expected += joint.sum(axis=0)
        total = ahead + back
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), expected


@dataclass
class LineModel:
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, texts: list[str | None]) -> np.ndarray:
        """Share of each text that stands in good lines."""
        if not texts:
            return np.zeros(0)
        features, sizes = zip(*map(line_features, texts), strict=True)
        return self.shares(np.vstack(features), np.concatenate(sizes), np.array([len(s) for s in sizes]))

    def shares(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        good, _ = Chains(lengths).marginals(features @ self.weights, self.links)
        starts = np.cumsum(lengths) - lengths
        return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (shares - 0.5) + self.shift)))


def fit(features: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, rounds: int = 200) -> LineModel:
    """Fit the chain to labelled documents, then the curve from good share to score.

    Without documents of both labels nothing can be learned, and every text scores 1.
    """
    model = LineModel(np.zeros(3 * OWN), np.zeros((2, 2)))
    if len(np.unique(labels)) < 2:
        return LineModel(model.weights, model.links, 0.0, 50.0)
    lengths = np.array([len(s) for s in sizes])
    x, size = np.vstack(features), np.concatenate(sizes)
    line_labels = np.repeat(labels, lengths)
    seen = np.diag([(lengths - 1)[labels == k].sum() for k in (0, 1)]).astype(float)
    chains, n = Chains(lengths), len(x)
    at = np.zeros(3 * OWN + 4)
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):  # Adam on the penalised likelihood
        good, expected = chains.marginals(x @ at[:-4], at[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (line_labels - good), (seen - expected).ravel()]) / n - 1e-4 * at
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model = LineModel(at[:-4], at[-4:].reshape(2, 2))
    curve = np.stack([model.shares(x, size, lengths) - 0.5, np.ones(len(labels))], axis=1)
    ab = np.zeros(2)
    for _ in range(30):  # Newton steps of a penalised logistic regression
        p = 1 / (1 + np.exp(-curve @ ab))
        hessian = (curve * (p * (1 - p))[:, None]).T @ curve + np.diag([1e-2, 1e-2])
        ab += np.linalg.solve(hessian, curve.T @ (labels - p) - 1e-2 * ab)
    return LineModel(model.weights, model.links, max(float(ab[0]), 0.0), float(ab[1]))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """A model learned from at most ``sample`` documents that have a quality label and are not held out."""
    chosen = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").limit(sample)  # one row per sampled label

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(x) for x in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"], "features": [f.astype("float32").tobytes() for f, _ in found],
                                "sizes": [s.tobytes() for _, s in found]})

    got = rows.mapInPandas(describe, "quality double, features binary, sizes binary").toPandas()
    features = [np.frombuffer(f, dtype="float32").reshape(-1, 3 * OWN).astype(float) for f in got["features"]]
    return fit(features, [np.frombuffer(s) for s in got["sizes"]], got["quality"].to_numpy())


def quality_score(text: Column, model: LineModel) -> Column:
    """Score from 0 to 1 of a text, higher for better; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.scores(model.good_share(list(batch[i:i + 500]))) for i in range(0, len(batch), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def labels_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, with all their columns."""
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= GOOD_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether training could have seen it."""
    docs = documents(spark, folder)
    scored = docs.select("doc_id", quality_score(F.col("text"), train(docs, labels_of(spark, folder))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
