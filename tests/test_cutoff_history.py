"""The order of committed cutoffs and the marking of reused run ids."""

from datetime import date

from yorumflow.operators.cutoff import cutoff_history


def test_history_orders_commits_and_marks_reuse(spark):
    a, b, c = date(2022, 1, 1), date(2022, 2, 1), date(2022, 3, 1)
    rows = [("N11", "r2", b), ("N11", "r1", a), ("N11", "r1", a), ("N11", "r0", None), ("Amazon", "r2", c), ("Amazon", "r3", c)]
    got = cutoff_history(spark.createDataFrame(rows, "source string, run_id string, cutoff date")).orderBy("source", "seq")
    assert [tuple(r) for r in got.collect()] == [
        ("Amazon", 1, "r2", c, None, True), ("Amazon", 2, "r3", c, c, False),
        ("N11", 1, "r1", a, None, False), ("N11", 2, "r2", b, a, True)]
