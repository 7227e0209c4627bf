"""Whole runs: commit gate, replay safety, unknown captures and the capture stream."""

import tempfile

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from yorumflow import jobs
from yorumflow.operators import cutoff as C
from yorumflow.plans import ingest as I
from yorumflow.schemas import CAPTURES_SCHEMA
from yorumflow.sources import store as ST
from yorumflow.sources.runs import RunFolder
from yorumflow.sources.tables import CaptureTables
from yorumflow.streaming import captures as SC


def _tables(spark, data_dir):
    return CaptureTables(spark, f"{data_dir}/sf0.001")


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_replayed_run_leaves_the_same_store(spark, data_dir):
    t = _tables(spark, data_dir)
    cid = jobs.first_capture_id(t, "HepsiBurada")
    folder = RunFolder(tempfile.mkdtemp(prefix="run-"))
    first = I.run_capture(t, cid, folder)
    assert first.committed
    once = _sorted(ST.open_store(spark, folder.root))
    I.run_capture(t, cid, folder)
    assert _sorted(ST.open_store(spark, folder.root)) == once
    assert len(once) == first.records.count() > 0
    state = folder.cutoffs(spark).collect()
    as_of = t.captures.where(F.col("capture_id") == cid).first().as_of
    assert [(r.run_id, r.cutoff) for r in state] == [(cid, as_of)]


def test_incomplete_capture_commits_nothing(spark, data_dir):
    t = _tables(spark, data_dir)
    comp = {r.capture_id: r for r in jobs.capture_completeness_job(spark, f"{data_dir}/sf0.001").collect()}
    blocked = [c for c, r in comp.items() if not r.complete]
    assert blocked
    folder = RunFolder(tempfile.mkdtemp(prefix="run-"))
    out = I.run_capture(t, blocked[0], folder)
    assert not out.committed
    assert ST.open_store(spark, folder.root).count() == 0 == folder.cutoffs(spark).count()
    pend = folder.read(spark, "pending").where(F.col("run_id") == blocked[0])
    assert pend.count() == comp[blocked[0]].n_missing + comp[blocked[0]].n_failed


def test_unknown_capture_is_a_reject(spark, data_dir):
    t = _tables(spark, data_dir)
    res = I.ingest_capture(t, "no-such-capture")
    assert res.records.count() == 0
    assert [r.reason for r in res.rejects.collect()] == ["unknown_capture"]


def test_source_outside_the_list_gives_nothing(spark, data_dir):
    t = _tables(spark, data_dir)
    cid = jobs.first_capture_id(t, "N11")
    assert I.ingest_capture(t, cid, sources=["Amazon"]).records.count() == 0


def _landed(spark, tables, cuts):
    """A manifest folder that is filled in steps; ``cuts`` splits the captures, latest run dates first."""
    captures = tables.captures.orderBy(F.desc("as_of"), F.desc("capture_id")).collect()
    landing = tempfile.mkdtemp(prefix="manifest-")
    for start, end in zip([0, *cuts], [*cuts, len(captures)], strict=True):
        spark.createDataFrame(captures[start:end], CAPTURES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        yield landing


def test_stream_in_any_order_with_a_crash_matches_one_run(spark, data_dir, monkeypatch):
    t = _tables(spark, data_dir)
    whole = RunFolder(tempfile.mkdtemp(prefix="stream-"))
    SC.run_capture_stream(spark, t, f"{data_dir}/sf0.001/captures.parquet", whole)
    once = _sorted(SC.committed_rows(spark, whole))

    # Run one by one in date order, each with the cutoff that the one before left.
    want, left = [], {r.source: r.cutoff for r in C.load_cutoffs(t.cutoffs, t.sources).collect()}
    pages = I.crawl(t)
    for c in pages.completeness.where("complete").orderBy("as_of", "capture_id").collect():
        cut = spark.createDataFrame([(c.capture_id, c.as_of, left[c.source])], "capture_id string, as_of date, cutoff date")
        want += _sorted(pages.records("parity", cut)[0].where(F.col("run_id") == c.capture_id))
        left[c.source] = c.as_of
    assert once == sorted(want) and once

    # The latest captures arrive first; the second batch crashes just before it is recorded.
    split = RunFolder(tempfile.mkdtemp(prefix="stream-"))
    record, calls = RunFolder.record, []

    def crash_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        record(*args)

    monkeypatch.setattr(RunFolder, "record", crash_once)
    for landing in _landed(spark, t, [3, 6]):
        try:
            SC.run_capture_stream(spark, t, landing, split)
        except StreamingQueryException:
            assert len(calls) == 2
            SC.run_capture_stream(spark, t, landing, split)
    assert _sorted(SC.committed_rows(spark, split)) == once
    assert _sorted(SC.review_counts(spark, split)) == _sorted(SC.review_counts(spark, whole))
    assert sum(r.n_reviews for r in SC.review_counts(spark, whole).collect()) == len(once)
