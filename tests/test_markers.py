"""Missing-value markers: fields a source never provides are n/a on every row."""

from yorumflow import jobs
from yorumflow.operators.records import NEVER_PROVIDED


def test_never_provided_fields_are_always_na(spark, data_dir):
    prof = jobs.marker_profile(spark, f"{data_dir}/sf0.01").collect()
    by = {(r.source, r.column_name): r for r in prof}
    for source, cols in NEVER_PROVIDED.items():
        for c in cols:
            r = by[(source, c)]
            assert r.n_na == r.n_rows > 0
    assert all(r.n_na == 0 for (s, c), r in by.items() if c not in NEVER_PROVIDED[s])
