"""Spark wrappers around the element tree: one parse per page, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from yorumflow.functions import markup

_MODE_TYPES = {
    "text": T.StringType(),
    "span_text": T.StringType(),
    "attr": T.StringType(),
    "child_attr": T.StringType(),
    "span_classes": T.ArrayType(T.StringType()),
    "all_text": T.ArrayType(T.StringType()),
    "all_attr": T.ArrayType(T.StringType()),
    "has_span": T.BooleanType(),
    "exists": T.BooleanType(),
    "count": T.IntegerType(),
}

#: Pages whose bodies and trees a Python worker holds as objects at one time.
PAGES_AT_ONCE = 32


def few_pages(batches, rows: int = PAGES_AT_ONCE):
    """The same Arrow batches (or arrays) in slices of a few pages.

    A parsed page takes many times the room of its text, so a worker must not turn a whole
    Arrow batch of pages into Python objects.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def spec_schema(fields, blocks=None) -> T.StructType:
    """Spark type of what :func:`markup.extract` returns for a spec."""
    out = [T.StructField(name, _MODE_TYPES[mode]) for name, _, mode, _ in fields]
    if blocks is not None:
        name, _, block_fields = blocks
        inner = T.StructType([T.StructField(n, _MODE_TYPES[m]) for n, _, m, _ in block_fields])
        out.append(T.StructField(name, T.ArrayType(inner)))
    return T.StructType(out)


def parse_pages(df: DataFrame, fields, blocks=None, body: str = "body",
                keep=("capture_id", "url"), out: str = "doc") -> DataFrame:
    """Parse each page body once and return ``keep`` columns plus a struct.

    The body column is dropped from the result, so nothing downstream carries
    whole pages.  Column pruning does not pass through Python, hence the
    explicit select before the Arrow map.
    """
    keep = list(keep)
    src = df.select(*keep, body)
    out_schema = T.StructType(
        [src.schema[k] for k in keep] + [T.StructField(out, spec_schema(fields, blocks))]
    )
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        for batch in few_pages(batches):
            cols = batch.to_pydict()
            data = {k: cols[k] for k in keep}
            data[out] = [markup.extract(b, fields, blocks) for b in cols[body]]
            yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)


@F.arrow_udf(T.StringType())
def _page_text_udf(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for few in few_pages(bodies):
        yield pa.array([markup.page_text(b) for b in few.to_pylist()], pa.string())


def page_text(body: Column) -> Column:
    """Strip markup and decode entities across a whole body.

    Bodies with neither ``<`` nor ``&`` pass through unchanged and are cheap
    inside the Python worker; empty bodies give empty text, NULL gives NULL.
    """
    return _page_text_udf(body)


def explode_elements(pages: DataFrame, tag: str, attr: str | None = None, value: str | None = None,
                     out_attr: str | None = None, keep=("capture_id", "url")) -> DataFrame:
    """One row per element matching the selector, in document order per page.

    Returns ``keep`` columns, ``elem_pos`` (0-based), the element's text and
    the value of ``out_attr`` (NULL when absent).
    """
    spec = [("els", (tag, attr, value), "all_text", None), ("attrs", (tag, attr, value), "all_attr", out_attr)]
    parsed = parse_pages(pages, spec, keep=keep)
    pairs = F.arrays_zip(F.col("doc.els").alias("text"), F.col("doc.attrs").alias("attr"))
    return parsed.select(*keep, F.posexplode(pairs).alias("elem_pos", "e")).select(
        *keep, F.col("elem_pos").cast("int"), F.col("e.text").alias("text"), F.col("e.attr").alias("attr"))


def extract_fields(pages: DataFrame, fields, keep=("capture_id", "url")) -> DataFrame:
    """One row per page with one column per field, each read by selector and mode in one parse."""
    parsed = parse_pages(pages, fields, keep=keep)
    return parsed.select(*keep, *[F.col(f"doc.{name}").alias(name) for name, _, _, _ in fields])


def page_texts(pages: DataFrame, keep=("capture_id", "url", "attempt")) -> DataFrame:
    """Plain text of every page with a body, markup removed and entities decoded."""
    return pages.where(F.col("body").isNotNull()).select(*keep, page_text(F.col("body")).alias("text"))
