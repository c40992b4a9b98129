"""Where a job may put files that every executor can see, and small-side checks for joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output, from ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder all executors reach (HDFS, S3, ...). Only a
    local-mode session without the setting gets a fresh folder of its own, which is then set as
    the session's checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="marketlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/marketlake/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 128 << 20) -> DataFrame:
    """Hint a broadcast of a dimension table only after checking its rows and its bytes.

    The check runs ``df``, so it is meant for tables that are cheap to read, not for computed
    results. It stops reading after ``max_rows + 1`` rows. Above a bound the frame is returned unchanged and Spark plans a shuffle join (with AQE able to
    switch to a broadcast at run time if the side turns out small).
    """
    text = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    width = sum(text, F.lit(8 * len(df.columns))).cast("bigint")
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
