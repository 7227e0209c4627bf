"""The usable response per captured URL, maintained while attempts stream in.

Attempts arrive in any order, late ones included.  Each micro-batch adds its own best attempt per
(capture_id, url) to the table, in a folder named after the batch, and touches nothing else.  Readers
take the best of all batches, so a late attempt with a smaller number replaces an earlier choice.
A batch that is run again after a failure writes the same folder again; a crash can
only leave behind the batch that the restart repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yorumflow.schemas import RESPONSES_SCHEMA
from yorumflow.session import stream_source
from yorumflow.sources.responses import usable_flag, usable_responses
from yorumflow.sources.runs import read_or_empty


def add_batch(batch: DataFrame, table: str, name: str) -> None:
    """Write the best attempts of one batch; repeated rows and unusable attempts are left out."""
    usable_responses(batch.where(usable_flag(batch))).rows.write.mode("overwrite").parquet(f"{table}/batch={name}")


def run_response_stream(spark: SparkSession, responses_path: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Drain the response landings once (available-now trigger) into ``table``."""
    stream = stream_source(spark, RESPONSES_SCHEMA, responses_path, max_files_per_trigger)

    def add(batch: DataFrame, number: int) -> None:
        # The query's id stays the same across restarts from one checkpoint.
        add_batch(batch, table, f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}")

    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_usable(spark: SparkSession, table: str) -> DataFrame:
    """The usable response per captured URL over all batches so far."""
    return usable_responses(read_or_empty(spark, table, RESPONSES_SCHEMA)).rows
