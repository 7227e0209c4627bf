"""One parse of every usable page, shared by all downstream plans.

Each usable response is parsed exactly once, by the spec of its (source,
kind): HTML pages go through the element tree in one Arrow pass, JSON feeds
are decoded by ``from_json`` in the JVM (after markup removal where the feed
needs it).  The result holds typed fields only, never whole bodies, and is
checkpointed to the session's checkpoint folder, which cuts the lineage so
walks, plans and records never re-run Python over pages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from yorumflow.functions import json_feeds as J
from yorumflow.functions import markup
from yorumflow.functions.html import few_pages, spec_schema
from yorumflow.operators.specs import HTML_SPECS, JSON_SPECS

KEYS = ("capture_id", "source", "kind", "url")


def _python_pass(pages: DataFrame) -> DataFrame:
    """HTML specs and markup removal for the HTML-wrapped JSON feeds, in one Arrow map."""
    html_cols = {k: (name, fields, blocks) for k, (name, fields, blocks) in HTML_SPECS.items()}
    strip = {k for k, (_, _, via_html) in JSON_SPECS.items() if via_html}
    fields = [T.StructField(c, T.StringType()) for c in KEYS]
    fields += [T.StructField(name, spec_schema(f, b)) for name, f, b in html_cols.values()]
    fields += [T.StructField("json_text", T.StringType())]
    out_schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(out_schema)
    names = [name for name, _, _ in html_cols.values()]

    def run(batches):
        for batch in few_pages(batches):
            cols = batch.to_pydict()
            data = {k: cols[k] for k in KEYS}
            for n in names:
                data[n] = [None] * batch.num_rows
            texts = [None] * batch.num_rows
            for i, (src, kind, body) in enumerate(zip(cols["source"], cols["kind"], cols["body"])):
                spec = html_cols.get((src, kind))
                if spec is not None:
                    data[spec[0]][i] = markup.extract(body, spec[1], spec[2])
                elif (src, kind) in strip:
                    texts[i] = markup.page_text(body)
            data["json_text"] = texts
            yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return pages.select(*KEYS, "body").mapInArrow(run, out_schema)


def parse_usable(usable: DataFrame) -> DataFrame:
    """Parse every usable page once.

    JSON rows get a typed doc, ``is_object`` (the text is one JSON object) and ``ok`` (it also has the
    shape of its feed).
    """
    is_json_raw = (F.col("source") == "Trendyol") & (F.col("kind") == "reviews")
    python_side = _python_pass(usable.where(~is_json_raw))
    html_names = [name for name, _, _ in HTML_SPECS.values()]
    raw_side = usable.where(is_json_raw).select(
        *KEYS, *[F.lit(None).cast(python_side.schema[n].dataType).alias(n) for n in html_names],
        F.col("body").alias("json_text"))
    both = python_side.unionByName(raw_side)
    text = F.col("json_text")
    is_json = F.struct("source", "kind").isin([F.struct(F.lit(s), F.lit(k)) for s, k in JSON_SPECS])
    json_cols, fits = [], []
    for (src, kind), (name, schema, _) in JSON_SPECS.items():
        hit = (F.col("source") == src) & (F.col("kind") == kind)
        doc = F.when(hit, J.decode(text, schema))
        json_cols.append(doc.alias(name))
        fits.append(F.when(hit, J.fits(F.col(name))))
    parsed = both.select(*KEYS, *html_names, *json_cols, F.when(is_json, J.is_object(text)).alias("is_object"))
    return parsed.withColumn("ok", F.coalesce(*fits) & F.col("is_object"))
