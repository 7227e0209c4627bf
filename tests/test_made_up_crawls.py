"""Small crawls of Amazon, N11 and Trendyol with every listed product, plan and record written out.

All pages, names and reviews are made up for these tests.
"""

import datetime
import json

import pytest

from yorumflow import jobs
from yorumflow import schemas as S
from yorumflow.plans import ingest as I
from yorumflow.sources.tables import CaptureTables

DAY = datetime.date(2023, 5, 1)
STAMP = datetime.datetime(2023, 5, 1, 12)
AMAZON, N11, TRENDYOL = "https://www.amz.example.com", "https://www.n11.example.com/render", "https://api.ty.example.com/reviews/"
LINK = "a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal"
QUERY = "&storefrontId=1&culture=tr-TR&order=5&page="


def amazon_listing(hrefs, last):
    end = '<span class="s-pagination-item s-pagination-next s-pagination-disabled">Next</span>' if last else ""
    return "<html>" + "".join(f'<a class="{LINK}" href="{h}">x</a><a class="other" href="no">y</a>' for h in hrefs) + end + "</html>"


def amazon_reviews(blocks, more):
    bar = '<div id="cm_cr-pagination_bar"><li class="a-last">Next</li></div>' if more else ""
    return ('<html><a data-hook="product-link">Oven &amp; Hob</a><span class="a-size-medium a-color-base">4,1 üzerinden 5</span>'
            + "".join(f'<div class="a-section celwidget">{b}</div>' for b in blocks) + bar + "</html>")


FULL_BLOCK = """<span class="a-profile-name">Ada</span>
<a class="a-size-base a-link-normal review-title a-color-base review-title-content a-text-bold"><span>Good</span></a>
<span data-hook="review-date">Türkiye'de 5 Mart 2023 tarihinde değerlendirildi</span>
<span class="a-size-base review-text review-text-content"><span> Heats :5, well </span></span>
<span class="a-size-base a-color-tertiary cr-vote-text">3 kişi bunu faydalı buldu</span><span class="a-icon-alt">5,0 üzerinden 5 yıldız</span>
<span class="a-size-mini a-color-state a-text-bold">Doğrulanmış Alışveriş</span>
<a class="a-size-mini a-link-normal a-color-secondary">Renk: Bej</a>"""


def n11_item(date, name="Can", rating='<div class="ratingCont"><span class="rating r80"></span></div>', more=""):
    head = f'<span class="commentDate">{date}</span>' if date else ""
    return f'<li class="comment">{head}<span class="userName">{name}</span>{rating}{more}</li>' if name else f'<li class="comment">{head}{rating}</li>'


def trendyol_page(total, content, status=200):
    return json.dumps({"statusCode": status, "result": {"productReviews": {"totalPages": total, "content": content}}}, ensure_ascii=False)


def trendyol_review(date, comment="Fine", rate=5):
    return {"commentTitle": None, "userFullName": "E** A**", "commentDateISOtype": date, "comment": comment, "reviewLikeCount": 2,
            "rate": rate, "sellerName": "Shop", "trusted": True}


PAGES = {
    ("Amazon", "listing"): {
        f"{AMAZON}/s?k=oven&page=1": amazon_listing(["/a/dp/1", "/b/dp/2"], False),
        f"{AMAZON}/s?k=oven&page=2": amazon_listing(["/a/dp/1"], True),
        f"{AMAZON}/s?k=oven&page=3": amazon_listing(["/late"], True)},
    ("Amazon", "product"): {
        f"{AMAZON}//a/dp/1": '<a class="a-link-emphasis a-text-bold" href="/product-reviews/1?x=1">All</a>',
        f"{AMAZON}//b/dp/2": "<h1>No reviews</h1>"},
    ("Amazon", "reviews"): {
        f"{AMAZON}//product-reviews/1?x=1&sortBy=recent&pageNumber=1": amazon_reviews([FULL_BLOCK, ""], True),
        f"{AMAZON}//product-reviews/1?x=1&sortBy=recent&pageNumber=2": amazon_reviews([], False),
        f"{AMAZON}//product-reviews/1?x=1&sortBy=recent&pageNumber=3": amazon_reviews([FULL_BLOCK], False)},
    ("N11", "listing"): {
        "https://n11/list": '<li class="column"><a href="https://n11/p1" title="Pan">x</a></li><li class="column"><a href="https://n11/p2" title="Lid">y</a></li>'},
    ("N11", "product"): {"https://n11/p1": '<input id="productId" value="77">', "https://n11/p2": "<h1>Gone</h1>"},
    ("N11", "reviews"): {
        f"{N11}?page=1&productId=77": '<span class="pageCount">2</span>' + n11_item("") + n11_item("04/03/2023 20:07", more=(
            '<h5 class="commentTitle">Nice</h5><p>Solid</p><em>4</em>')) + n11_item("31.02.2023") + n11_item("5/3/2023"),
        f"{N11}?page=2&productId=77": n11_item("02.01.2023", name="") + n11_item("01.01.2023", rating="") + n11_item("01.01.2023")},
    ("Trendyol", "listing"): {
        "https://ty/search?q=pan&pi=1": json.dumps({"result": {"products": [{"name": "Pan &amp; Lid", "url": "/b/pan-p-55?boutiqueId=6&merchantId=9"}]}})},
    ("Trendyol", "reviews"): {
        f"{TRENDYOL}55?merchantId=9{QUERY}0": trendyol_page(5, [
            trendyol_review("2023-03-04T10:20:30", ":5, &amp; good", 4.50), trendyol_review("2023-03-04T10:20:30+03:00"),
            trendyol_review(None), trendyol_review("2023-03-02T00:00:00")]),
        f"{TRENDYOL}55?merchantId=9{QUERY}1": trendyol_page(5, [trendyol_review("2023-03-01")]),
        f"{TRENDYOL}55?merchantId=9{QUERY}2": trendyol_page(5, [trendyol_review("2023-03-01")], status=404),
        f"{TRENDYOL}55?merchantId=9{QUERY}3": trendyol_page(5, [trendyol_review("2023-01-01T08:00")])},
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawls"))
    searches = {"Amazon": 1, "Trendyol": 2}
    tables = {
        "responses": (S.RESPONSES_SCHEMA, [(source.lower(), source, kind, url, 1, 200, body, STAMP)
                                           for (source, kind), pages in PAGES.items() for url, body in pages.items()]),
        "captures": (S.CAPTURES_SCHEMA, [(s.lower(), s, searches.get(s), DAY, STAMP, STAMP, "x") for s in ("Amazon", "N11", "Trendyol")]),
        "searches": (S.SEARCHES_SCHEMA, [(1, "Amazon", "oven", f"{AMAZON}/s?k=oven", STAMP), (2, "Trendyol", "pan", "https://ty/search?q=pan", STAMP)]),
        "cutoffs": (S.CUTOFFS_SCHEMA, [(s, "r", datetime.date(2023, 3, 1)) for s in ("Amazon", "N11", "Trendyol")]),
        "sources": (S.SOURCES_SCHEMA, [("Amazon", None, AMAZON, None, None), ("N11", "https://n11/list", N11, None, 1),
                                       ("Trendyol", "https://ty/search", TRENDYOL, None, 3)]),
        "review_store": (S.STORE_SCHEMA, []),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def pages(spark, root):
    """All pages, parsed once for all tests."""
    return I.crawl(CaptureTables(spark, root))


@pytest.fixture(scope="module")
def kept(spark, root, pages):
    """Records and rejects without a rule and by each crawler's rule."""
    cutoffs = I.current_cutoffs(CaptureTables(spark, root), pages.captures)
    return {rule: tuple(df.collect() for df in pages.records(rule, cutoffs)) for rule in ("none", "parity")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def records(kept, rule, source):
    """Every field of a source's records by name, without those that say n/a."""
    return sorted(({k: v for k, v in r.asDict().items() if v != "n/a" and k not in ("source", "run_id")} for r in kept[rule][0] if r.source == source),
                  key=lambda r: (r["page_url"], r["pos"], r["productTitle"]))


def test_amazon(spark, root, pages, kept):
    parts = pages.flows["Amazon"].parts
    walk = [(f"{AMAZON}/s?k=oven&page={n}", n, n == 2) for n in (1, 2)]
    assert {(r.url, r.page_no, r.is_last) for r in parts["listing_walk"].collect()} == set(walk)
    assert [(r.listing_page, r.product_pos, r.href, r.product_url) for r in parts["products"].orderBy("listing_page", "product_pos").collect()] == [
        (1, 0, "/a/dp/1", f"{AMAZON}//a/dp/1"), (1, 1, "/b/dp/2", f"{AMAZON}//b/dp/2"), (2, 0, "/a/dp/1", f"{AMAZON}//a/dp/1")]
    link = f"{AMAZON}//product-reviews/1?x=1&sortBy=recent"
    assert [(r.listing_page, r.review_link) for r in parts["review_links"].orderBy("listing_page").collect()] == [(1, link), (2, link)]
    page = f"{link}&pageNumber=1"
    full = {"productTitle": "Oven & Hob", "commentTitle": "Good", "buyerName": "Ada", "date": "Türkiye'de 5 Mart 2023 tarihinde değerlendirildi",
            "comment": " Heats :5, well ", "votesLike": "3 kişi bunu faydalı buldu", "rating": "5,0 üzerinden 5 yıldız",
            "verification": "Doğrulanmış Alışveriş", "color": "Bej", "totalRating": "4,1 üzerinden 5", "productURL": page, "page_url": page,
            "pos": 0, "date_key": "2023-03-05", "review_date": datetime.date(2023, 3, 5)}
    bare = full | dict.fromkeys(("commentTitle", "buyerName", "date", "comment", "votesLike", "rating", "verification", "color"), "NE") | {
        "pos": 1, "date_key": "1900-01-01", "review_date": datetime.date(1900, 1, 1)}
    assert records(kept, "none", "Amazon") == [full, full, bare, bare]  # the product is listed twice
    assert records(kept, "parity", "Amazon") == [full, full]


def test_n11(spark, root, pages, kept):
    parts = pages.flows["N11"].parts
    assert rows(parts["products"]) == [("n11", 0, "Pan", "https://n11/p1"), ("n11", 1, "Lid", "https://n11/p2")]
    assert rows(parts["product_ids"]) == [("n11", 0, "77", f"{N11}?page=1&productId=77")]
    assert rows(parts["review_plan"]) == [("n11", "77", n, f"{N11}?page={n}&productId=77") for n in (1, 2)]
    first = {"productTitle": "Pan", "commentTitle": "Nice", "buyerName": "Can", "date": "04/03/2023 20:07", "comment": "Solid", "votesLike": "4",
             "rating": "rating r80", "productURL": "https://n11/p1", "page_url": f"{N11}?page=1&productId=77", "pos": 0,
             "date_key": "2023-03-04", "review_date": datetime.date(2023, 3, 4)}  # items without a date have no position
    last = first | dict.fromkeys(("commentTitle", "comment", "votesLike"), "NE") | {
        "date": "01.01.2023", "page_url": f"{N11}?page=2&productId=77", "pos": 2, "date_key": "2023-01-01", "review_date": datetime.date(2023, 1, 1)}
    assert records(kept, "none", "N11") == [first, last]
    assert records(kept, "parity", "N11") == [first]


def test_trendyol(spark, root, pages, kept):
    parts = pages.flows["Trendyol"].parts
    assert rows(jobs.trendyol_listing_plan(spark, root)) == [(2, n, f"https://ty/search?q=pan&pi={n}") for n in (1, 2)]
    product = "https://www.ty.example.com/b/pan-p-55?boutiqueId=6&merchantId=9"
    assert rows(parts["products"]) == [("trendyol", 1, 0, "Pan & Lid", product)]
    page = f"{TRENDYOL}55?merchantId=9{QUERY}"
    assert rows(parts["review_keys"].select("content_id", "merchant_id", "review_url_page0")) == [("55", "9", page + "0")]
    assert [r.page_no for r in parts["review_plan"].orderBy("page_no").collect()] == [0, 2, 3]
    first = {"productTitle": "Pan & Lid", "commentTitle": None, "buyerName": "E** A**", "date": "2023-03-04T10:20:30", "comment": ":5, &amp; good",
             "votesLike": "2", "rating": "4.5", "seller": "Shop", "verification": "true", "productURL": product, "page_url": page + "0", "pos": 0,
             "date_key": "2023-03-04T10:20:30", "review_date": datetime.date(2023, 3, 4)}
    day = first | {"date": "2023-03-02T00:00:00", "comment": "Fine", "rating": "5", "pos": 3, "date_key": "2023-03-02", "review_date": datetime.date(2023, 3, 2)}
    old = day | {"date": "2023-01-01T08:00", "page_url": page + "3", "pos": 0, "date_key": "2023-01-01T08:00:00", "review_date": datetime.date(2023, 1, 1)}
    assert records(kept, "none", "Trendyol") == [first, day, old]
    assert records(kept, "parity", "Trendyol") == [first, day]  # rejected dates end nothing
    attached = rows(jobs.attach_product_job(spark, root))
    assert attached == [("trendyol", 1, 0, page + n, pos, "Pan & Lid", product) for n, pos in (("0", 0), ("0", 1), ("0", 2), ("0", 3), ("3", 0))]


def test_rejects_and_pages_to_capture(spark, root, pages, kept):
    assert {(r.source, r.pos, r.reason) for r in kept["parity"][1]} == {
        ("N11", None, "missing_field"), ("N11", 1, "bad_date"), ("N11", 2, "bad_date"),
        ("Trendyol", 1, "zoned_timestamp"), ("Trendyol", 2, "bad_date")}
    assert [(r.source, r.url) for r in pages.pending.collect()] == [("Trendyol", "https://ty/search?q=pan&pi=2")]
    assert {(r.capture_id, r.n_planned, r.n_usable, r.complete) for r in pages.completeness.collect()} == {
        ("amazon", 6, 6, True), ("n11", 5, 5, True), ("trendyol", 5, 4, False)}
    planned = jobs.attach_pages_job(spark, root)
    assert planned.count() == 2 + 3 + 2 + 1 + 2 + 2 + 1 + 3  # listings, products and review pages of each source


def test_scan_counts_malformed_rows_while_reading(spark, root, tmp_path):
    from pyspark.sql import Observation
    good = spark.read.parquet(f"{root}/responses.parquet").where("source = 'N11'")
    bad = good.limit(1).selectExpr("capture_id", "source", "'other' AS kind", "url", "attempt", "status", "body", "fetched_at")
    good.unionByName(bad).unionByName(spark.read.parquet(f"{root}/responses.parquet").where("source = 'Amazon'")).write.parquet(f"{tmp_path}/responses.parquet")
    report = Observation()
    assert rows(jobs.scan_responses_job(spark, str(tmp_path), ["N11"], report)) == rows(good)
    assert report.get == {"n_valid": good.count(), "n_invalid": 1}


def test_listing_history_has_a_row_per_stretch(spark, tmp_path):
    listed = {1: "ab", 2: "a", 3: None, 4: "ab", 5: "b"}  # the third listing was never answered
    captures = [(f"c{d}", "N11", None, DAY.replace(day=d), STAMP, STAMP, "x") for d in listed]
    pages = [(f"c{d}", "N11", "listing", "https://n11/list", 1, 200 if names else 503, "".join(
        f'<li class="column"><a href="https://n11/{n}" title="{n}">x</a></li>' for n in names or ""), STAMP) for d, names in listed.items()]
    tables = {"captures": (S.CAPTURES_SCHEMA, captures * 2), "responses": (S.RESPONSES_SCHEMA, pages), "searches": (S.SEARCHES_SCHEMA, []),
              "sources": (S.SOURCES_SCHEMA, [("N11", "https://n11/list", N11, None, 1)])}
    for name, (schema, own) in tables.items():
        spark.createDataFrame(own, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    day = {d: DAY.replace(day=d) for d in listed}
    assert {tuple(r)[2:] for r in jobs.listing_history(spark, str(tmp_path)).collect()} == {
        ("https://n11/a", "c1", day[1], day[4], 3, day[5]), ("https://n11/b", "c1", day[1], day[1], 1, day[2]),
        ("https://n11/b", "c4", day[4], day[5], 2, None)}
