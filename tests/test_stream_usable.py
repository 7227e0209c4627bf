"""The streamed usable-response table equals the batch choice, across batches and restarts."""

import tempfile

from pyspark.sql import functions as F

from yorumflow.schemas import RESPONSES_SCHEMA
from yorumflow.sources.responses import usable_responses
from yorumflow.streaming import responses as SR


def test_stream_matches_batch_with_late_attempts_and_restart(spark, data_dir):
    src = spark.read.schema(RESPONSES_SCHEMA).parquet(f"{data_dir}/sf0.01/responses.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Later attempts land first and first attempts last, so choices must be replaced.
    late_first = src.where(F.col("attempt") > 1)
    early = src.where(F.col("attempt") == 1)
    late_first.repartition(3).write.mode("append").parquet(landing)
    out = tempfile.mkdtemp(prefix="usable-")
    table, ckpt = f"{out}/table", f"{out}/_checkpoint"
    SR.run_response_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    early.union(early.limit(20)).repartition(2).write.mode("append").parquet(landing)
    SR.run_response_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = sorted(map(repr, (tuple(r) for r in SR.current_usable(spark, table).collect())))
    want = sorted(map(repr, (tuple(r) for r in usable_responses(src).rows.collect())))
    assert got == want
