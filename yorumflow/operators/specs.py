"""What is read from each kind of captured page.

HTML pages are described by field specs for the element tree (selector,
mode, argument; see :mod:`yorumflow.functions.markup`); JSON feeds by their
declared schema and whether markup is removed before decoding.  The
selectors are the marketplaces' own class names and attributes.
"""

from __future__ import annotations

from yorumflow.functions import json_feeds as J

# ---- Amazon -------------------------------------------------------------
PRODUCT_LINK_CLASS = "a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal"
NEXT_DISABLED_CLASS = "s-pagination-item s-pagination-next s-pagination-disabled"
ALL_REVIEWS_CLASS = "a-link-emphasis a-text-bold"

AMAZON_LISTING_FIELDS = [
    ("hrefs", ("a", "class", PRODUCT_LINK_CLASS), "all_attr", "href"),
    ("is_last", ("span", "class", NEXT_DISABLED_CLASS), "exists", None),
]
AMAZON_PRODUCT_FIELDS = [
    ("has_link", ("a", "class", ALL_REVIEWS_CLASS), "exists", None),
    ("href", ("a", "class", ALL_REVIEWS_CLASS), "attr", "href"),
]
AMAZON_REVIEW_PAGE_FIELDS = [
    ("total_rating", ("span", "class", "a-size-medium a-color-base"), "text", None),
    ("product_title", ("a", "data-hook", "product-link"), "text", None),
    ("has_bar", ("div", "id", "cm_cr-pagination_bar"), "exists", None),
    ("is_last", ("li", "class", "a-disabled a-last"), "exists", None),
]
AMAZON_REVIEW_BLOCK_FIELDS = [
    ("commentTitle", ("a", "class", "a-size-base a-link-normal review-title a-color-base review-title-content a-text-bold"), "span_text", None),
    ("buyerName", ("span", "class", "a-profile-name"), "text", None),
    ("date", ("span", "data-hook", "review-date"), "text", None),
    ("comment", ("span", "class", "a-size-base review-text review-text-content"), "span_text", None),
    ("votesLike", ("span", "class", "a-size-base a-color-tertiary cr-vote-text"), "text", None),
    ("rating", ("span", "class", "a-icon-alt"), "text", None),
    ("verification", ("span", "class", "a-size-mini a-color-state a-text-bold"), "text", None),
    ("color", ("a", "class", "a-size-mini a-link-normal a-color-secondary"), "text", None),
]
AMAZON_REVIEW_BLOCKS = ("blocks", ("div", "class", "a-section celwidget"), AMAZON_REVIEW_BLOCK_FIELDS)

# ---- N11 ----------------------------------------------------------------
N11_TILE_FIELDS = [
    ("title", ("a", None, None), "attr", "title"),
    ("link", ("a", None, None), "attr", "href"),
]
N11_TILES = ("tiles", ("li", "class", "column"), N11_TILE_FIELDS)
N11_PRODUCT_FIELDS = [
    ("has_id", ("input", "id", "productId"), "exists", None),
    ("product_id", ("input", "id", "productId"), "attr", "value"),
]
N11_REVIEW_PAGE_FIELDS = [
    ("page_count", ("span", "class", "pageCount"), "text", None),
]
N11_ITEM_FIELDS = [
    ("has_date", ("span", "class", "commentDate"), "exists", None),
    ("date", ("span", "class", "commentDate"), "text", None),
    ("commentTitle", ("h5", "class", "commentTitle"), "text", None),
    ("buyerName", ("span", "class", "userName"), "text", None),
    ("comment", ("p", None, None), "text", None),
    ("votesLike", ("em", None, None), "text", None),
    ("has_rating", ("div", "class", "ratingCont"), "has_span", None),
    ("rating_classes", ("div", "class", "ratingCont"), "span_classes", None),
]
N11_ITEMS = ("items", ("li", "class", "comment"), N11_ITEM_FIELDS)

# ---- page kinds -> parsed column -----------------------------------------

# HTML page kinds: (column, page fields, repeated blocks).
HTML_SPECS = {
    ("Amazon", "listing"): ("amazon_listing", AMAZON_LISTING_FIELDS, None),
    ("Amazon", "product"): ("amazon_product", AMAZON_PRODUCT_FIELDS, None),
    ("Amazon", "reviews"): ("amazon_reviews", AMAZON_REVIEW_PAGE_FIELDS, AMAZON_REVIEW_BLOCKS),
    ("N11", "listing"): ("n11_listing", [], N11_TILES),
    ("N11", "product"): ("n11_product", N11_PRODUCT_FIELDS, None),
    ("N11", "reviews"): ("n11_reviews", N11_REVIEW_PAGE_FIELDS, N11_ITEMS),
}

# JSON feeds: (column, schema, whether markup is removed before decoding).
JSON_SPECS = {
    ("HepsiBurada", "listing"): ("hb_listing", J.HEPSIBURADA_LISTING, True),
    ("HepsiBurada", "reviews"): ("hb_reviews", J.HEPSIBURADA_REVIEWS, True),
    ("Trendyol", "listing"): ("ty_listing", J.TRENDYOL_LISTING, True),
    ("Trendyol", "reviews"): ("ty_reviews", J.TRENDYOL_REVIEWS, False),
}


def doc_column(source: str, kind: str):
    spec = HTML_SPECS.get((source, kind)) or JSON_SPECS.get((source, kind))
    return spec[0] if spec else None
