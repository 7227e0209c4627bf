"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Every line is judged on its own by three rules.

* Punctuation: a line of prose ends with a terminal mark, or holds two finished sentences,
  and is not full of symbols or exclamation marks.
* Navigation: a line is not a row of menu entries between separators.
* Boilerplate: a line holds no site notice such as a cookie or script message.

Lines that fail are removed.  A document is rejected when the removed lines held more
than ``max_lost`` of its characters, when it has fewer than ``MIN_WORDS`` words, or when
more than ``MAX_REPEATED`` percent of its words stand in repeated runs of words.  All of
it is column expressions over one scan: no shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import documents, let, texts

MIN_WORDS = 20
MAX_REPEATED = 30  # percent
RUN = 8  # words in a repeated run; a power of two

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: A line may end with these marks, and a closing quote or bracket may follow them.
TERMINAL = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
#: Two finished sentences make a line prose even if its last one is cut off.
SENTENCES = r"[.!?] [^.!?]*[.!?] "
#: Entries of a menu stand between these; a line with three or more is a menu.
SEPARATORS = ("|", "»", "›", "•")
#: Notices that sites add to their pages.
BOILERPLATE = (
    "(?i)(enable javascript|cookie policy|use of cookies|uses cookies|privacy policy|terms of (use|service)"
    "|all rights reserved|lorem ipsum|click here to|sign up for our|subscribe to our)"
)


def line_passes(line: Column) -> Column:
    """True for a line that no rule removes."""
    most = 0.05 * F.char_length(line)
    menu = reduce(or_, [F.contains(line, F.lit(x)) for x in SEPARATORS]) & (F.regexp_count(line, F.lit(f"[{''.join(SEPARATORS)}]")) >= 3)
    return (
        (line.rlike(TERMINAL) | line.rlike(SENTENCES)) & (F.regexp_count(line, F.lit(SYMBOLS)) <= most)
        & (F.char_length(line) - F.char_length(F.replace(line, F.lit("!"), F.lit(""))) <= most)
        & ~menu & ~line.rlike(BOILERPLATE)
    )


def word_runs(words: Column) -> Column:
    """A 64-bit hash of the run of ``RUN`` words that starts at each word, where one fits.

    Hashes of neighbouring runs are joined into those of runs twice as long.
    """
    runs, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < RUN:
        runs = let(runs, lambda x: F.zip_with(x, F.slice(x, F.lit(length + 1), F.size(x)), lambda a, b: F.xxhash64(a, b)))
        length *= 2
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - (RUN - 1), F.lit(0)))


def repeated_runs(runs: Column) -> Column:
    """The runs with their places, equal ones side by side; null if no run occurs twice."""
    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(placed))


def covered_words(ordered: Column) -> Column:
    """How many words stand in a run that has an equal neighbour in ``ordered``."""

    def starts(ordered: Column) -> Column:
        twins = F.transform(ordered, lambda x, i: F.when(
            (x["run"] == F.get(ordered, i - 1)["run"]) | (x["run"] == F.get(ordered, i + 1)["run"]), x["at"]))
        return F.sort_array(F.filter(twins, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(RUN), F.get(starts, i + 1) - at)),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return F.coalesce(let(let(ordered, starts), covered), F.lit(0).cast("long"))


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """One row per document: doc_id, clean_text, the counts behind the verdict, and ``kept``.

    ``clean_text`` holds the lines that pass.  An empty or null text has no words and is
    rejected.  Repeated rows are judged alike.
    """
    parts = texts(docs).select(
        "doc_id", F.split("text", "\n", -1).alias("lines"), F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.filter(F.split("text", SPACES, -1), lambda w: w != "").alias("words"))
    worded = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rated = parts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"), word_runs(F.col("words")).alias("runs"),
        worded.alias("worded"), F.filter(worded, line_passes).alias("good")
    ).withColumn("runs", repeated_runs(F.col("runs"))).withColumn("n_repeat_words", covered_words(F.col("runs")))
    counted = rated.select(
        "doc_id", F.array_join("good", "\n").alias("clean_text"), "n_words", "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.char_length(F.array_join("worded", "")).alias("all_chars"),
        F.char_length(F.array_join("good", "")).alias("good_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.select(
        "doc_id", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good_chars") >= (1 - max_lost) * F.col("all_chars"))).alias("kept"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return clean_lines(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.char_length("clean_text").cast("long").alias("clean_chars"))
