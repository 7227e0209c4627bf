"""Ingesting captures: records, rejects, pending pages and the commit gate.

A capture is one crawl of one source.  :func:`crawl` parses the pages of a set of captures once
and works out what their runs need, whatever the cutoffs:

* ``planned`` / ``pending``: pages the runs need and those without a usable
  response, which hold back the commit;
* ``completeness``: per capture, whether every planned page was usable.

:meth:`Crawl.records` then gives the 21-column review rows that a new-review rule keeps, and
rejects: items and pages that could not become records, with a reason.

:func:`write_runs` writes all of this for any number of captures and records it at once.  Only
complete captures are committed, which shows their reviews and advances their source's
cutoff.  A replayed run changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.operators import amazon, hepsiburada, n11, trendyol
from yorumflow.operators.cutoff import capture_cutoffs, load_cutoffs
from yorumflow.operators.inputs import TRENDYOL_SITE, Inputs
from yorumflow.operators.parsed import parse_usable
from yorumflow.operators.records import RULE_COMPLETE, RULE_NONE, RULE_PARITY, SourceFlow, assemble
from yorumflow.schemas import PENDING_SCHEMA, REJECTS_SCHEMA, REVIEW_SCHEMA, SOURCES
from yorumflow.session import materialize
from yorumflow.sources.responses import usable_responses
from yorumflow.sources.runs import RunFolder, new_attempt
from yorumflow.sources.tables import CaptureTables

FLOWS = {
    "HepsiBurada": hepsiburada.flow,
    "Amazon": amazon.flow,
    "N11": n11.flow,
    "Trendyol": trendyol.flow,
}


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def make_inputs(tables: CaptureTables, capture_ids=None, finished_only: bool = False,
                trendyol_site: str = TRENDYOL_SITE, sources=None) -> tuple[Inputs, DataFrame]:
    """Usable pages and manifest rows for the chosen captures (all when None).

    ``capture_ids`` is a list of ids, which reaches the responses scan as a predicate, or a
    table with capture_id.  Returns (inputs, the chosen responses).
    """
    responses = tables.responses
    captures = tables.captures
    if sources is not None:
        responses = responses.where(F.col("source").isin(list(sources)))
        captures = captures.where(F.col("source").isin(list(sources)))
    if isinstance(capture_ids, DataFrame):
        responses = responses.join(capture_ids.select("capture_id"), "capture_id", "left_semi")
        captures = captures.join(capture_ids.select("capture_id"), "capture_id", "left_semi")
    elif capture_ids is not None:
        ids = list(capture_ids)
        responses = responses.where(F.col("capture_id").isin(ids))
        captures = captures.where(F.col("capture_id").isin(ids))
    if finished_only:
        captures = captures.where(F.col("finished_at").isNotNull())
        responses = responses.join(captures.select("capture_id"), "capture_id", "left_semi")
    parsed = materialize(parse_usable(usable_responses(responses).rows))
    inp = Inputs(parsed=parsed, captures=captures, searches=tables.searches, sources=tables.sources,
                 trendyol_site=trendyol_site)
    return inp, responses


def pending_pages(planned: DataFrame, usable: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned URLs without a usable response: 'missing' (never tried) or 'failed'."""
    have = usable.select("capture_id", "url")
    tried = responses.select("capture_id", "url").distinct().withColumn("_tried", F.lit(True))
    return (
        planned.join(have, ["capture_id", "url"], "left_anti")
        .join(tried, ["capture_id", "url"], "left")
        .select("capture_id", "source", "kind", "url",
                F.when(F.col("_tried"), F.lit("failed")).otherwise(F.lit("missing")).alias("reason"))
    )


def capture_completeness(captures: DataFrame, planned: DataFrame, pending: DataFrame) -> DataFrame:
    """Per capture: planned, usable and pending page counts, and the commit gate."""
    n_planned = planned.groupBy("capture_id").agg(F.countDistinct("url").alias("n_planned"))
    n_pending = pending.groupBy("capture_id").agg(
        F.countDistinct("url").alias("n_pending"),
        F.sum((F.col("reason") == "missing").cast("long")).alias("n_missing"),
        F.sum((F.col("reason") == "failed").cast("long")).alias("n_failed"),
    )
    out = (
        captures.select("capture_id", "source", "as_of", F.col("finished_at").isNotNull().alias("finished"))
        .join(n_planned, "capture_id", "left").join(n_pending, "capture_id", "left")
        .na.fill(0, ["n_planned", "n_pending", "n_missing", "n_failed"])
    )
    return out.select(
        "capture_id", "source", "as_of", "finished", "n_planned", (F.col("n_planned") - F.col("n_pending")).alias("n_usable"),
        "n_missing", "n_failed", (F.col("finished") & (F.col("n_pending") == 0)).alias("complete"),
    )


def in_parallel(tasks: dict) -> dict:
    """Run independent Spark actions from driver threads; Spark schedules them together."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def flows_for(inp: Inputs, sources, full: bool) -> dict[str, SourceFlow]:
    """Build the source flows; their staged tables are independent, so they are built concurrently."""
    wanted = [s for s in sources if s in FLOWS]
    return in_parallel({s: (lambda s=s: FLOWS[s](inp, full=full)) for s in wanted})


@dataclass
class Crawl:
    """The parsed pages of some captures and what follows from them without cutoffs."""

    inputs: Inputs
    responses: DataFrame
    flows: dict[str, SourceFlow]

    @property
    def captures(self) -> DataFrame:
        return self.inputs.captures

    @cached_property
    def planned(self) -> DataFrame:
        spark = self.captures.sparkSession
        return union_all([f.planned for f in self.flows.values()], empty(spark, PENDING_SCHEMA).drop("reason"))

    @cached_property
    def pending(self) -> DataFrame:
        """Planned pages without a usable response; written once, as the commit gate reads them again."""
        return materialize(pending_pages(self.planned, self.inputs.usable_urls, self.responses))

    @cached_property
    def completeness(self) -> DataFrame:
        return materialize(capture_completeness(self.captures, self.planned, self.pending))

    def records(self, rule: str = RULE_PARITY, cutoffs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Review records and rejects.

        ``rule`` is ``parity`` (each crawler's rule), ``complete`` (every review after the cutoff and before the
        run day) or ``none``; ``cutoffs`` holds capture_id, as_of and cutoff.
        """
        spark = self.captures.sparkSession
        made = [assemble(f, rule=rule, cutoffs=cutoffs) for f in self.flows.values()]
        rejects = [own for _, own in made] + [f.page_rejects for f in self.flows.values()]
        return (union_all([own for own, _ in made], empty(spark, REVIEW_SCHEMA)),
                union_all([r.select(*REJECTS_SCHEMA.fieldNames()) for r in rejects], empty(spark, REJECTS_SCHEMA)))


def crawl(tables: CaptureTables, capture_ids=None, sources=SOURCES, full: bool = False, finished_only: bool = False,
          trendyol_site: str = TRENDYOL_SITE) -> Crawl:
    """Parse the pages of the chosen captures of the chosen sources; ``full`` plans every Trendyol review page."""
    sources = [s for s in sources if s in FLOWS]
    inputs, responses = make_inputs(tables, capture_ids, finished_only, trendyol_site, sources=sources)
    return Crawl(inputs, responses, flows_for(inputs, sources, full=full))


def current_cutoffs(tables: CaptureTables, captures: DataFrame) -> DataFrame:
    """Per capture the last recorded cutoff of its source."""
    return materialize(capture_cutoffs(captures, load_cutoffs(tables.cutoffs, tables.sources)))


def union_all(frames, default: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return default if out is None else out


@dataclass
class IngestResult:
    records: DataFrame
    rejects: DataFrame


def ingest_capture(tables: CaptureTables, capture_id: str, sources=SOURCES, complete: bool = False) -> IngestResult:
    """The records and rejects of one capture of any source; a source outside ``sources`` gives nothing.

    An unknown capture id gives no rows and one ``unknown_capture`` reject.
    """
    pages, rule = _one_capture(tables, capture_id, sources, complete)
    records, rejects = pages.records(rule, current_cutoffs(tables, pages.captures))
    return IngestResult(records, rejects.unionByName(_unknown(tables, capture_id)))


def _one_capture(tables: CaptureTables, capture_id: str, sources, complete: bool) -> tuple[Crawl, str]:
    own = [r.source for r in tables.captures.where(F.col("capture_id") == capture_id).select("source").collect()]
    pages = crawl(tables, [capture_id], [s for s in sources if s in own], full=complete)
    return pages, RULE_COMPLETE if complete else RULE_PARITY


def _unknown(tables: CaptureTables, capture_id: str) -> DataFrame:
    """A reject if the manifest lacks the capture."""
    known = tables.captures.where(F.col("capture_id") == capture_id).select("capture_id")
    return tables.spark.createDataFrame([(capture_id,)], "capture_id string").join(known, "capture_id", "left_anti").select(
        "capture_id", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("int").alias("pos"), F.lit("unknown_capture").alias("reason"))


def write_runs(pages: Crawl, folder: RunFolder, rule: str, cutoffs: DataFrame, more_rejects: DataFrame | None = None) -> str:
    """Write the runs of all captures in ``pages`` as one attempt and record it; returns the attempt.

    The record commits complete captures.  Each leaves its run date as cutoff, new reviews or not; under the
    ``complete`` rule the day before, because only reviews dated before the run day were admitted.
    """
    attempt = new_attempt()
    records, rejects = pages.records(rule, cutoffs)
    rejects = rejects if more_rejects is None else rejects.unionByName(more_rejects)
    by_run = F.col("capture_id").alias("run_id")
    in_parallel({
        "reviews": lambda: folder.write("reviews", records.withColumn("written_at", F.localtimestamp()), attempt),
        "rejects": lambda: folder.write("rejects", rejects.select("*", by_run), attempt),
        "pending": lambda: (folder.write("pending", pages.pending.select("*", by_run), attempt), pages.completeness),
    })
    left = F.date_sub("as_of", 1) if rule == RULE_COMPLETE else F.col("as_of")
    used = cutoffs.select("capture_id", F.col("cutoff").alias("used_cutoff"))
    folder.record(pages.completeness.join(used, "capture_id", "left").select(
        by_run, "source", "as_of", F.col("complete").alias("committed"), F.when(F.col("complete"), left).alias("cutoff"), "used_cutoff"), attempt)
    return attempt


@dataclass
class RunOutcome:
    run_id: str
    committed: bool
    records: DataFrame


def run_capture(tables: CaptureTables, capture_id: str, folder: RunFolder, sources=SOURCES, complete: bool = False) -> RunOutcome:
    """Ingest one capture into a run folder and commit it when every planned page was usable.

    The outcome's records are the run's, committed or not.
    """
    pages, rule = _one_capture(tables, capture_id, sources, complete)
    attempt = write_runs(pages, folder, rule, current_cutoffs(tables, pages.captures), _unknown(tables, capture_id))
    committed = pages.completeness.where("complete").limit(1).count() > 0
    return RunOutcome(capture_id, committed, folder.read(tables.spark, "reviews", attempt).select(*REVIEW_SCHEMA.fieldNames()))
