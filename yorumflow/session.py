"""Session helpers: where jobs keep lineage-cutting tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a private folder, registered so
    that later calls reuse it.  On a cluster such a folder would be invisible
    to the other machines, so there the missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="yorumflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder, unique to this call.

    The file system removes it when the application ends; lazy results may
    read it until then.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{path}/data"


def materialize(df):
    """Write ``df`` as a table in the checkpoint folder and continue from it.

    Used at stage boundaries of the ingest plans (parsed pages, walks, product
    lists, page plans).  It cuts the lineage, so a lost executor recomputes
    from the written copy; the written table also carries real size
    statistics, so the planner broadcasts the small ones.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stream_source(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None):
    """A streaming Parquet reader for a landing folder or for one file in it.

    File streams watch folders; a single file is watched through its folder
    with a name filter, so other tables beside it are ignored.
    """
    import os

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = os.path.split(path.rstrip("/"))
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.isFile(hpath):
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
