"""HTML operators over a pages frame agree with the element tree page by page."""

import pyarrow as pa

from yorumflow.functions import html as H
from yorumflow.functions import markup

# Made-up pages for the test: unclosed tags, comments, scripts, entities and void elements.
PAGES = [
    ("c1", "u1", '<ul><li class="comment x">a &amp; b<li class="comment">nested</ul><!-- <li class="comment">no</li> -->'),
    ("c1", "u2", '<div><li class="comment" data-k="1">one<br>two</li><script>"<li class=comment>"</script></div>'),
    ("c2", "u1", "<p>no items</p>"),
    ("c2", "u3", ""),
]


def test_explode_elements_matches_the_tree(spark):
    pages = spark.createDataFrame(PAGES, "capture_id string, url string, body string")
    got = sorted(tuple(r) for r in H.explode_elements(pages, "li", "class", "comment", "data-k").collect())
    want = []
    for cid, url, body in PAGES:
        for i, e in enumerate(markup.parse(body).find_all("li", "class", "comment")):
            want.append((cid, url, i, e.text, e.attrs.get("data-k")))
    assert got == sorted(want)
    assert ("c1", "u1", 0, "a & bnested", None) in got


def test_extract_fields_and_page_texts(spark):
    pages = spark.createDataFrame([(c, u, 1, b) for c, u, b in PAGES] + [("c3", "u9", 1, None)],
                                  "capture_id string, url string, attempt int, body string")
    fields = [("n", ("li", None, None), "count", None), ("first", ("li", "class", "comment"), "text", None)]
    rows = {(r.capture_id, r.url): (r.n, r.first) for r in H.extract_fields(pages.drop("attempt"), fields).collect()}
    assert rows[("c1", "u2")] == (1, "onetwo")
    assert rows[("c2", "u1")] == (0, None)
    texts = {(r.capture_id, r.url): r.text for r in H.page_texts(pages).collect()}
    assert texts[("c2", "u3")] == ""
    assert ("c3", "u9") not in texts
    assert texts[("c1", "u2")] == "onetwo"


def test_a_worker_turns_only_a_few_pages_into_objects():
    batch = pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(2 * H.PAGES_AT_ONCE + 1)]})
    slices = list(H.few_pages([batch, batch.slice(0, 0)]))
    assert [s.num_rows for s in slices] == [H.PAGES_AT_ONCE, H.PAGES_AT_ONCE, 1]
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))


def test_pages_beyond_one_slice_keep_their_own_values(spark):
    n = 2 * H.PAGES_AT_ONCE + 1
    pages = spark.createDataFrame([("c", str(i), 1, f"<p>{i}</p>") for i in range(n)],
                                  "capture_id string, url string, attempt int, body string").coalesce(1)
    want = {str(i): str(i) for i in range(n)}
    assert {r.url: r.text for r in H.page_texts(pages).collect()} == want
    assert {r.url: r.p for r in H.extract_fields(pages, [("p", ("p", None, None), "text", None)]).collect()} == want
