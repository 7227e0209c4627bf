"""Typed shapes of the JSON feeds and their decoding from page bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


S, I = T.StringType(), T.IntegerType()


def _st(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


CORRUPT = "_corrupt"

# HepsiBurada listing page: one page of a category listing.
HEPSIBURADA_LISTING = _st(
    ("pageSize", I),
    ("totalProductCount", I),
    ("products", T.ArrayType(_st(
        ("name", S),
        ("url", S),
        ("customerReviewCount", I),
        ("customerReviewRating", S),
        ("variantList", T.ArrayType(_st(
            ("sku", S),
            ("properties", _st(("Renk", _st(("displayValue", S))))),
        ))),
    ))),
    (CORRUPT, S),
)

# HepsiBurada review page: up to ten approved reviews of one SKU.
HEPSIBURADA_REVIEWS = _st(
    ("currentItemCount", I),
    ("data", _st(("approvedUserContent", _st(("approvedUserContentList", T.ArrayType(_st(
        ("createdAt", S),
        ("contentType", I),
        ("star", S),
        ("isPurchaseVerified", S),
        ("product", _st(("name", S), ("url", S))),
        ("customer", _st(("name", S), ("surname", S), ("birthDate", S))),
        ("review", _st(("content", S))),
        ("reactions", T.MapType(S, S, True)),
        ("order", _st(("merchantName", S), ("shippingAddressCity", S))),
    ))))))),
    (CORRUPT, S),
)

# Trendyol search listing page.
TRENDYOL_LISTING = _st(
    ("result", _st(("products", T.ArrayType(_st(("name", S), ("url", S)))))),
    (CORRUPT, S),
)

# Trendyol review page of one product.
TRENDYOL_REVIEWS = _st(
    ("statusCode", I),
    ("result", _st(("productReviews", _st(
        ("totalPages", I),
        ("content", T.ArrayType(_st(
            ("commentTitle", S),
            ("userFullName", S),
            ("commentDateISOtype", S),
            ("comment", S),
            ("reviewLikeCount", S),
            ("rate", S),
            ("sellerName", S),
            ("trusted", S),
        ))),
    )))),
    (CORRUPT, S),
)

# The status that a Trendyol review page reports in its body.
IN_BODY_STATUS = _st(("statusCode", I), (CORRUPT, S))


#: A key with a bare number, or else a whole string.  Strings are passed over as a whole, so what they
#: hold never counts as a key.  The key's own quote is captured to put it around the number.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_KEYED_NUMBER_OR_STRING = (
    r'((")(?:[^"\\]|\\.)*+"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}])|(' + _STRING + ")")


def _as_text(kind: T.DataType) -> T.DataType:
    """The same shape with every number as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_text(kind.elementType))
    return S if kind == I else kind


def decode(text: Column, schema: T.StructType) -> Column:
    """Decode text into ``schema``; failures leave a struct with ``_corrupt`` set, or null.

    Numbers keep their spelling where the schema has text, and numbers that a feed
    writes as text are read as numbers where the schema has them.
    """
    spelled = F.regexp_replace(text, _KEYED_NUMBER_OR_STRING, "$1$2$3$2$4")
    doc = F.from_json(spelled, _as_text(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return doc.try_cast(schema)


def is_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, whatever its fields, with or without white space around it."""
    # Between brackets and before an end mark, one object gives a list of two.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), T.ArrayType(S))
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(listed) == 2), F.lit(False))


def fits(doc: Column) -> Column:
    """True when a text was decoded without a field of another shape than the schema's."""
    return doc.isNotNull() & doc[CORRUPT].isNull()
