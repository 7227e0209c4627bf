"""Complete mode: reviews strictly between the cutoff day and the run day; cutoff is the day before."""

import datetime
import tempfile

from pyspark.sql import functions as F

from yorumflow import jobs
from yorumflow.plans import ingest as I
from yorumflow.sources.runs import RunFolder
from yorumflow.sources.tables import CaptureTables


def test_complete_run_window_and_stored_cutoff(spark, data_dir):
    t = CaptureTables(spark, f"{data_dir}/sf0.001")
    cid = jobs.first_capture_id(t, "HepsiBurada")
    cap = t.captures.where(F.col("capture_id") == cid).first()
    cut = [r.cutoff for r in I.load_cutoffs(t.cutoffs, t.sources).collect() if r.source == "HepsiBurada"][0]
    folder = RunFolder(tempfile.mkdtemp(prefix="complete-"))
    out = I.run_capture(t, cid, folder, complete=True)
    rows = out.records.collect()
    assert rows
    assert all(r.review_date is not None and cut < r.review_date < cap.as_of for r in rows)
    parity = {(r.page_url, r.pos) for r in I.ingest_capture(t, cid).records.collect()}
    assert parity - {(r.page_url, r.pos) for r in rows} <= {
        (r.page_url, r.pos) for r in I.ingest_capture(t, cid).records.collect()
        if r.review_date is None or not (cut < r.review_date < cap.as_of)}
    assert out.committed
    state = folder.cutoffs(spark).collect()
    assert [(r.run_id, r.cutoff) for r in state] == [(cid, cap.as_of - datetime.timedelta(days=1))]
