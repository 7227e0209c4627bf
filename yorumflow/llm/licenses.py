"""License notices in text, by an exact set-similarity join with license templates.

Each block of text is a set of words.  Blocks are the lines, and also
overlapping runs of words across them, since notices are often wrapped.  A template is found in
a block that holds at least ``threshold`` of its words, wherever they stand in a line, but within
the template's length in a run, where other lines would add stray words.  Words are ordered
by how many documents of the corpus hold them, the rarest first.  A template with m words, of
which k must match, then shares one of its first m - k + 1 words with every block that matches
it (prefix filter); the block needs k template words in all (length filter); and after its first
shared word enough words must be left on both sides (positional filter).  Only blocks that pass
are compared in full.

Templates that differ in one word match the same notice.  A match therefore counts only if some
of its shared words are not among those of fuller matches in its block.

Exact phrases are looked up as well, with their places.  Everything is DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, let, texts

THRESHOLD = 0.8
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: all ASCII but letters and digits
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that settle a license wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Words of the file headers that the GNU licenses recommend.
GNU_HEADER = (
    "you can redistribute it and or modify it under the terms of the gnu {name} as published by "
    "the free software foundation either version {version} of the license or at your option any later version")

#: Notices as projects write them, with their license.
TEMPLATES = (
    ("gpl-2", GNU_HEADER.format(name="general public license", version="2")),
    ("gpl-3", GNU_HEADER.format(name="general public license", version="3")),
    ("lgpl-2.1", GNU_HEADER.format(name="lesser general public license", version="2 1")),
    ("lgpl-3", GNU_HEADER.format(name="lesser general public license", version="3")),
    ("agpl-3", GNU_HEADER.format(name="affero general public license", version="3")),
    ("gpl-2", "spdx license identifier gpl 2 0"),
    ("gpl-3", "spdx license identifier gpl 3 0"),
    ("lgpl-2.1", "spdx license identifier lgpl 2 1"),
    ("lgpl-3", "spdx license identifier lgpl 3 0"),
    ("agpl-3", "spdx license identifier agpl 3 0"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("mit", "spdx license identifier mit"),
    ("bsd", "spdx license identifier bsd 2 clause"),
    ("bsd", "spdx license identifier bsd 3 clause"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text, in order."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BREAKS, -1), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another, counted from 0."""
    first, *rest = phrase.split()
    found = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())

    def goes_on(i: Column) -> Column:
        return reduce(lambda a, b: a & b, [F.get(words, i + n).eqNullSafe(F.lit(word)) for n, word in enumerate(rest, 1)])

    return F.filter(found, goes_on) if rest else found


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of the templates by how many documents hold them, the rarest first."""
    held = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # a row per template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _runs(words: Column, size: int) -> Column:
    """Overlapping runs of words, so that any ``size`` words in a row lie within one of them."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size, F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.slice(words, at, 2 * size))


def template_matches(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """All pairs of block and template that meet the threshold: doc_id, text_key, block, license, score, shared (words)."""
    sets = [(name, sorted(set(text.split())), len(text.split())) for name, text in templates]
    order = word_order(docs.select(words_of(F.col("text")).alias("words")), sorted({w for _, s, _ in sets for w in s}))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for name, words, length in sets:
        words = sorted(words, key=rank.__getitem__)
        need = math.ceil(threshold * len(words) - 1e-9)
        index += [(name, words, need, length, at, word) for at, word in enumerate(words[:len(words) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(index, "license string, template array<string>, need int, length int, place int, word string")
    rare = sorted({row[5] for row in index})
    # A document without any prefix word has no match.
    held = docs.where(F.translate("text", UPPER, LOWER).rlike("|".join(rare)))
    longest = max(length for _, _, length in sets)

    def blocks(lines: Column) -> Column:
        runs = let(F.flatten(lines), lambda words: _runs(words, longest))
        return F.concat(F.transform(lines, lambda line: F.struct(line.alias("body"), F.lit(None).cast("array<string>").alias("run"))),
                        F.transform(runs, lambda run: F.struct(run.alias("body"), run.alias("run"))))

    lines = F.transform(F.split("text", "\n", -1), words_of)
    found = held.select("doc_id", "text_key", F.posexplode(let(lines, blocks)).alias("block", "piece"))
    # array_intersect keeps the order of its first argument: the block's template words, the rarest first.
    ordered = found.select("doc_id", "text_key", "block", "piece.run", F.array_intersect(F.array(*map(F.lit, order)), F.col("piece.body")).alias("words"))
    shared = ordered.where(F.size("words") >= min(row[2] for row in index)) \
        .select("*", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word")  # at most a row per template word
    possible = shared.where(
        (F.size("words") >= F.col("need"))
        & (F.size(F.array_intersect(F.slice("words", F.lit(1), F.col("at")), "template")) == 0)  # each pair once, at its first shared word
        & (F.least(F.size("words") - F.col("at"), F.size("template") - F.col("place")) >= F.col("need")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("run") - F.col("length") + 1, F.lit(1)))
    close = F.transform(starts, lambda at: F.array_intersect(F.col("template"), F.slice("run", at, F.col("length"))))
    most = F.array_max(F.transform(close, lambda words: F.struct(F.size(words).alias("n"), words.alias("words"))))["words"]
    shared = F.when(F.col("run").isNull(), F.array_intersect("words", "template")).otherwise(most)
    return possible.withColumn("shared", shared).where(F.size("shared") >= F.col("need")).select(
        "doc_id", "text_key", "block", "license", (F.size("shared") / F.size("template")).alias("score"), "shared")


def _fullest(matches: Column) -> Column:
    """The matches of a block that share words with it which no fuller match shares."""
    def others(own: Column) -> Column:
        def fuller(m: Column) -> Column:
            more = F.size(m["shared"]) - F.size(own["shared"])
            return (more > 0) | ((more == 0) & (m["score"] > own["score"]))

        return F.flatten(F.transform(F.filter(matches, fuller), lambda m: m["shared"]))

    return F.filter(matches, lambda own: F.size(F.array_except(own["shared"], others(own))) > 0)


def scan_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its word count, phrase places, licenses and best score.

    Columns: doc_id, n_words, places (of all phrases), base_labels and labels (sorted arrays),
    and score (share of the best template found, 1 for a phrase, else 0).  Null and empty texts
    have no words and no labels.  Repeated rows get equal results.
    """
    keyed = texts(docs).withColumn("text_key", F.xxhash64("text"))
    pattern = "(?i)" + "|".join(f"{BREAKS}".join(p.split()) for p in PHRASES)

    def places(words: Column) -> Column:
        return F.array(*[_places(words, p) for p in PHRASES])

    counted = keyed.select("doc_id", "text_key", F.col("text").rlike(pattern).alias("likely"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("likely"), let(F.col("words"), places)).alias("places"))
    names = F.array(*map(F.lit, PHRASES.values()))
    based = counted.select(
        "doc_id", "text_key", "n_words", F.coalesce(F.flatten("places"), F.array().cast("array<int>")).alias("places"),
        F.coalesce(F.filter(F.zip_with("places", names, lambda p, n: F.when(F.size(p) > 0, n)), lambda n: n.isNotNull()),
                   F.array().cast("array<string>")).alias("base_labels"))
    per_block = template_matches(keyed, threshold=threshold).groupBy("doc_id", "text_key", "block") \
        .agg(F.collect_set(F.struct("license", "score", "shared")).alias("matches"))
    found = per_block.select("doc_id", "text_key", F.explode(_fullest(F.col("matches"))).alias("match")).groupBy("doc_id", "text_key").agg(
        F.collect_set("match.license").alias("found"), F.max("match.score").alias("best")).toDF("found_id", "found_key", "found", "best")
    none = F.array().cast("array<string>")
    return based.join(found, based["doc_id"].eqNullSafe(found["found_id"]) & (based["text_key"] == found["found_key"]), "left").select(
        "doc_id", "n_words", "places", F.array_sort("base_labels").alias("base_labels"),
        F.array_sort(F.array_union("base_labels", F.coalesce("found", none))).alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
