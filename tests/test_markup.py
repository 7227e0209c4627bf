"""Element tree rules: matching, recovery from broken markup, text and modes.

All pages here are small made-up snippets, written for the test.
"""

from yorumflow.functions import markup as M


def test_class_matching_single_and_multi_word():
    root = M.parse('<div class="a  b c">x</div><div class="b">y</div>')
    assert [e.text for e in root.find_all("div", "class", "b")] == ["x", "y"]
    assert [e.text for e in root.find_all("div", "class", "a b c")] == ["x"]
    assert root.find_all("div", "class", "a b") == []


def test_other_attributes_compare_exactly():
    root = M.parse('<span data-hook="review-date">d</span><span data-hook="review-date x">e</span>')
    assert [e.text for e in root.find_all("span", "data-hook", "review-date")] == ["d"]


def test_unclosed_tag_runs_to_end_of_parent():
    root = M.parse("<div><b>bold <i>it</div><p>after</p>")
    b = root.find("b")
    assert b.text == "bold it"
    assert root.find("p").text == "after"


def test_void_elements_hold_nothing():
    root = M.parse('<div><input id="productId" value="42"><br>text</div>')
    assert root.find("input").children == []
    assert root.find("div").text == "text"
    assert root.find("input", "id", "productId").attrs["value"] == "42"


def test_comments_scripts_and_entities():
    html = "<html><head><script>var x='</div>';</script><style>p{}</style></head>" \
           "<body><!-- <li class=\"column\">old</li> -->A &amp; B &lt;3&gt;</body></html>"
    root = M.parse(html)
    assert root.find_all("li") == []
    assert root.text == "A & B <3>"
    assert M.page_text(html) == "A & B <3>"


def test_page_text_passthrough_and_json_values():
    assert M.page_text("plain text") == "plain text"
    assert M.page_text("") == ""
    assert M.page_text(None) is None
    assert M.page_text('{"v": "<b>iyi</b> &amp; ucuz"}') == '{"v": "iyi & ucuz"}'


def test_text_is_not_trimmed_and_keeps_whitespace():
    root = M.parse("<span class='x'>  a\n b </span>")
    assert root.find("span", "class", "x").text == "  a\n b "


def test_field_modes():
    html = ('<div class="blk"><a class="t"><i><span>star</span></i><span>title</span></a>'
            '<a class="c">Renk: Gri</a><div class="ratingCont"><span class="rating r80"></span></div></div>'
            '<div class="blk"><a class="t"></a></div>')
    fields = [
        ("title", ("a", "class", "t"), "span_text", None),
        ("color", ("a", "class", "c"), "text", None),
        ("stars", ("div", "class", "ratingCont"), "span_classes", None),
        ("has_rating", ("div", "class", "ratingCont"), "has_span", None),
        ("missing", ("em", None, None), "text", None),
    ]
    out = M.extract(html, [("n", ("div", "class", "blk"), "count", None)], ("blocks", ("div", "class", "blk"), fields))
    assert out["n"] == 2
    first, second = out["blocks"]
    assert first["title"] == "star"  # first span inside the link is the star text
    assert first["color"][6:] == "Gri"
    assert first["stars"] == ["rating", "r80"]
    assert first["has_rating"] is True
    assert first["missing"] is None
    assert second["title"] is None and second["has_rating"] is False
