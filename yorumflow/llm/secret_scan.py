"""Secrets in text: known key formats, and credential values that are hard to guess.

Formats find assignments to names such as ``token``, access keys and long hex strings.
They miss a password with punctuation in it.  So every value in a credential context is
also rated by the number of guesses an attacker needs.  A dynamic program splits the value
into common words, dates, repeated characters, keyboard walks and brute-force characters so
that the total cost is least.  Values that cost enough are secrets; placeholders such as
``password: required`` are cheap and stay.

Common words are those of the corpus itself, ranked by how often it uses them, after a short list of
words that people use in passwords.  So "the secret: maybe rest more" holds no secret in a corpus of
such prose.  Null and empty texts hold no secrets, an empty table gives no rows, and repeated rows
get equal results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, texts
from yorumflow.session import materialize

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESSES = 6.0  # decimal digits of the number of guesses
DICTIONARY = 1_000_000  # a word used less than once in so many words takes about as many guesses as a secret
LONGEST = 24  # characters of a word

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential name, then a quoted value or one up to the next white space.
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?)["']?[ \t]*[:=][ \t]*"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.ASCII)
NAMES = ("pass", "pwd", "secret", "token", "api", "credential")

#: Words that people use in passwords or as placeholders, the most common first.
WORDS = (
    "password pass admin user login welcome letmein qwerty secret token key test demo example sample default root guest "
    "master changeme change none null true false required optional missing hidden redacted your enter here value string "
    "text name email account access api client server public private the and for with love baby angel princess dragon "
    "monkey shadow sunshine summer winter spring autumn football baseball soccer hockey superman batman iloveyou ninja "
    "hello world computer internet google mustang michael jordan charlie thomas george daniel jessica ashley andrew "
    "joshua matthew robert pepper cookie cheese coffee orange purple yellow silver golden flower tiger lion eagle "
    "happy lucky money power magic star trust freedom family friend house home work office company monday friday january "
    "march april june july august october november december"
).split()
RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
#: Neighbouring keys, and the runs of letters and digits that people type in order.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "0123456789", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
LEET = str.maketrans("0134578@$!", "oleastbasi")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _brute(char: str) -> float:
    """Decimal digits of the choices for one character."""
    return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)


def common_words(docs: DataFrame, size: int = DICTIONARY) -> dict[str, int]:
    """The rank of each word that people guess first: ``WORDS``, then those of the documents by frequency.

    Words count if they are used twice and at least once in ``size`` words, so there are at most ``size`` of them.
    """
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<![\p{{L}}\d])\p{{L}}{{3,{LONGEST}}}(?![\p{{L}}\d])"), 0))
    counted = materialize(docs.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where((F.col("n") > 1) & (F.col("n") >= total / size)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return RANKS | {word: rank for rank, word in enumerate(common["word"], 1 + len(RANKS)) if word not in RANKS}


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Decimal digits of the least number of guesses that reach ``value``, given the ranks of common words."""
    lower, n = value.lower(), len(value)
    plain = lower.translate(LEET) if len(lower) == n else lower
    cost = [0.0] + [math.inf] * n
    same = walk = 0  # where the current run of one character, or along the keyboard, began
    for end in range(1, n + 1):
        last = end - 1
        best = cost[last] + _brute(value[last])
        if last and value[last] != value[last - 1]:
            same = last
        if last and (lower[last - 1:last], lower[last:end]) not in STEPS:
            walk = last
        if end - same >= 3:
            best = min(best, cost[same] + _brute(value[last]) + math.log10(end - same))
        if end - walk >= 3:
            best = min(best, cost[walk] + math.log10(40 * (end - walk)))
        for start in range(max(0, end - LONGEST), end - 2):
            rank = ranks.get(lower[start:end]) or ranks.get(plain[start:end])
            if rank:
                varied = value[start:end] != lower[start:end] or lower[start:end] not in ranks
                best = min(best, cost[start] + math.log10(rank + 1) + varied * math.log10(4))
        for size in (4, 8, 10):
            if end >= size and value[last].isdigit() and DATE.fullmatch(value, end - size, end):
                best = min(best, cost[end - size] + math.log10(100 if size == 4 else 40_000))
        cost[end] = best
    return cost[n]


def find_secrets(text: str | None, ranks: dict[str, int] = RANKS, min_guesses: float = MIN_GUESSES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind.

    Offsets count code points and ends are exclusive.  A ``guess`` span holds the value alone,
    so it may lie inside an ``assign`` span.
    """
    text = text or ""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 3:
                end = start + len(m[3].rstrip(".,;:)]}>")) or end
            if guess_cost(text[start:end], ranks) >= min_guesses:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, ranks: dict[str, int] = RANKS, min_guesses: float = MIN_GUESSES) -> Column:
    """The secrets of a text as an array of structs (kind, start, end)."""

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x, ranks, min_guesses)] for x in batch], dtype=object)

    return find(text)


def redact(text: str | None, ranks: dict[str, int] = RANKS, mark: str = "[secret]") -> str | None:
    """The text with each run of overlapping secrets replaced by ``mark``."""
    if not text or not (spans := find_secrets(text, ranks)):
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in their texts replaced; all other columns stay."""
    ranks = common_words(docs)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([redact(x, ranks) for x in batch], dtype=object)

    return docs.withColumn("text", clean("text"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, with counts by kind."""
    docs = documents(spark, folder)
    found = texts(docs).select("doc_id", secret_spans(F.col("text"), common_words(docs)).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), count("guess"))
