"""Run folders: what runs wrote, visible only once a run is recorded.

A run writes its reviews, rejects and pending pages as an *attempt* of its own, below
``<table>/source=/run_id=/attempt=``, and changes no other file.  Last, one file in the folder's
log records the attempt for every table at once.  Readers take the attempts that the log
names.  Until the record stands they see the run's earlier attempt as a whole, from then on the
new one, and what a crash left behind is never read.  Replaced attempts stay on disk.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yorumflow.schemas import PENDING_SCHEMA, REJECTS_SCHEMA, STORE_SCHEMA

#: One row per recorded attempt of a run.  ``cutoff`` is the cutoff that the run leaves behind and
#: ``used_cutoff`` the one it judged reviews by; only committed attempts show reviews and cutoffs.
LOG_SCHEMA = ("run_id string, source string, as_of date, committed boolean, cutoff date, used_cutoff date, "
              "attempt string, recorded long")
TABLES = {"reviews": STORE_SCHEMA, "rejects": REJECTS_SCHEMA, "pending": PENDING_SCHEMA}
PLACE = ("source", "run_id", "attempt")


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table at ``path`` read with ``schema``; an empty table when it is absent."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class RunFolder:
    """The tables that runs write to, below one folder."""

    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/log"

    def log(self, spark: SparkSession, committed: bool = False) -> DataFrame:
        """The last recorded attempt of each run; with ``committed``, the last one that was committed."""
        log = read_or_empty(spark, self.log_path, LOG_SCHEMA)
        if committed:
            log = log.where("committed")
        last = F.max_by(F.struct(*[c for c in log.columns if c != "run_id"]), F.struct("recorded", "attempt"))
        return log.groupBy("run_id").agg(last.alias("last")).select("run_id", "last.*")

    def write(self, table: str, rows: DataFrame, attempt: str, max_rows: int | None = None) -> None:
        """Write rows, which hold source and run_id, as part of an attempt that is yet to be recorded."""
        schema = T.StructType([f for f in TABLES[table].fields if f.name not in PLACE])
        writer = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema], "source", "run_id", F.lit(attempt).alias("attempt")) \
            .write.mode("append").partitionBy(*PLACE)
        if max_rows:
            writer = writer.option("maxRecordsPerFile", int(max_rows))
        writer.parquet(f"{self.root.rstrip('/')}/{table}")

    def record(self, entries: DataFrame, attempt: str) -> None:
        """Make an attempt count for the runs in ``entries`` (run_id and any of the log's other columns)."""
        kinds = {c.split()[0]: c.split()[1] for c in LOG_SCHEMA.split(", ")}
        known = {"attempt": F.lit(attempt), "recorded": F.lit(time.time_ns())}
        columns = [known.get(c, F.col(c) if c in entries.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        entries.select(*columns).coalesce(1).write.mode("append").parquet(self.log_path)  # one file appears as a whole

    def read(self, spark: SparkSession, table: str, attempt: str | None = None) -> DataFrame:
        """The rows of the attempts that count, or those of one attempt, whether it counts or not."""
        own = [f for f in TABLES[table].fields if f.name not in PLACE]
        schema = T.StructType([*own, *[T.StructField(c, T.StringType()) for c in PLACE]])
        rows = read_or_empty(spark, f"{self.root.rstrip('/')}/{table}", schema)
        if attempt is None:
            rows = rows.join(self.log(spark, committed=table == "reviews").select("run_id", "attempt"), ["run_id", "attempt"], "left_semi")
        else:
            rows = rows.where(F.col("attempt") == attempt)
        return rows.select(*dict.fromkeys([*TABLES[table].fieldNames(), "run_id"]))

    def cutoffs(self, spark: SparkSession) -> DataFrame:
        """The cutoffs that committed runs left behind: source, run_id, cutoff."""
        return self.log(spark, committed=True).where(F.col("cutoff").isNotNull()).select("source", "run_id", "cutoff")


def new_attempt() -> str:
    return uuid.uuid4().hex
