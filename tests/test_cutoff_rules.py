"""The two new-review rules, cutoff state and page walks."""

from hypothesis import given, settings
from hypothesis import strategies as st

from yorumflow.operators import cutoff as C
from yorumflow.operators.pages import walk

SCHEMA = "source string, run_id string, page_url string, pos int, date_key string"


def _cut(spark, day="2022-12-21"):
    return spark.createDataFrame([("X", day)], "source string, cutoff string").selectExpr(
        "source", "cast(cutoff as date) as cutoff")


def test_take_while_stops_per_page(spark):
    rows = [("X", "r", "p1", 0, "2023-01-03"), ("X", "r", "p1", 1, "2022-01-01"), ("X", "r", "p1", 2, "2023-01-05"),
            ("X", "r", "p2", 0, "2023-02-01")]
    df = spark.createDataFrame(rows, SCHEMA)
    tw = {(r.page_url, r.pos) for r in C.take_while_new(df, _cut(spark)).collect()}
    nw = {(r.page_url, r.pos) for r in C.newer_than_cutoff(df, _cut(spark)).collect()}
    assert tw == {("p1", 0), ("p2", 0)}
    assert nw == {("p1", 0), ("p1", 2), ("p2", 0)}


def test_equal_to_cutoff_and_null_are_not_new(spark):
    rows = [("X", "r", "p", 0, "2022-12-21"), ("X", "r", "q", 0, None), ("X", "r", "q", 1, "2023-01-01")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert C.newer_than_cutoff(df, _cut(spark)).count() == 1
    assert C.take_while_new(df, _cut(spark)).count() == 0


def test_textual_comparison_of_malformed_keys(spark):
    rows = [("X", "r", "p", 0, "2023-00-05"), ("X", "r", "p", 1, "Mart-00-Krallık'ta")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert C.newer_than_cutoff(df, _cut(spark, "2022-12-31")).count() == 2


def test_load_cutoffs_defaults(spark):
    sources = spark.createDataFrame([("A",), ("B",), ("C",)], "source string")
    cuts = spark.createDataFrame([("A", "r1", "2022-01-01"), ("A", "r2", "2022-03-01"), ("B", "r3", None)],
                                 "source string, run_id string, cutoff string").selectExpr(
        "source", "run_id", "cast(cutoff as date) as cutoff")
    got = {r.source: str(r.cutoff) for r in C.load_cutoffs(cuts, sources).collect()}
    assert got == {"A": "2022-03-01", "B": "1900-01-01", "C": "1900-01-01"}


def _brute_walk(pages):
    """Reference walk: follow page numbers from 1 as a crawler would."""
    present = dict(pages)
    kept, p = [], 1
    while p in present:
        kept.append(p)
        if present[p]:
            return kept, None
        p += 1
    return kept, (p if kept else None)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.booleans()), max_size=8, unique_by=lambda t: t[0]))
def test_walk_matches_a_crawler(spark, pages):
    df = spark.createDataFrame([("c", p, e) for p, e in pages] or [("c", 0, False)],
                               "capture_id string, page_no int, ends boolean")
    kept, nxt = walk(df, ["capture_id"])
    want_kept, want_next = _brute_walk(pages)
    assert sorted(r.page_no for r in kept.collect()) == want_kept
    assert [r.page_no for r in nxt.collect()] == ([want_next] if want_next else [])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["2022-12-20", "2022-12-21", "2022-12-22", "2023-01-01", None]), max_size=6))
def test_take_while_is_subset_and_equal_when_sorted(spark, keys):
    rows = [("X", "r", "p", i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows or [("X", "r", "p", 0, None)], SCHEMA)
    tw = {r.pos for r in C.take_while_new(df, _cut(spark)).collect()}
    nw = {r.pos for r in C.newer_than_cutoff(df, _cut(spark)).collect()}
    assert tw <= nw
    ordered = sorted([k for k in keys if k is not None], reverse=True)
    df2 = spark.createDataFrame([("X", "r", "p", i, k) for i, k in enumerate(ordered)] or [("X", "r", "p", 0, None)],
                                SCHEMA)
    assert C.take_while_new(df2, _cut(spark)).count() == C.newer_than_cutoff(df2, _cut(spark)).count()
