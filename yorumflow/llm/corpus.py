"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, with an empty text in place of a null."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fresh_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


@cache
def char_class(kind: str) -> str:
    """The characters below U+10000 that match ``kind``, such as ``\\p{L}``, as ranges for a class of ``re``.

    ``re`` has no such names, but searches faster than ``regex``.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", characters))
