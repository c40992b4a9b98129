"""The ingestion run log: append-only Parquet, one entry per dataset run or per entity.

The log folder holds one subfolder per dataset, so runs of different datasets can append at the
same time without sharing an output folder; the whole log is read as ``<log>/*``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.datasets import SCHEMA_VERSION

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("dataset", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("error_message", T.StringType()), T.StructField("schema_version", T.StringType()),
    T.StructField("input_id", T.StringType()),
])


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_entries(entries: DataFrame, log_path: str, part: str) -> None:
    """Append entries to the log's ``part`` subfolder; existing entries are never rewritten."""
    entries.write.option("compression", "snappy").mode("append").parquet(f"{log_path.rstrip('/')}/{part}")


def log_run(spark: SparkSession, log_path: str, dataset: str, status: str,
            row_count: int | None = None, error: str | None = None, ticker: str | None = None,
            run_id: str | None = None, input_id: str | None = None) -> None:
    """Append one entry for one run of one dataset; ``input_id`` names the input that it read."""
    row = (run_id or new_run_id(), dt.datetime.now(), dataset, ticker, status, row_count, error,
           SCHEMA_VERSION, input_id)
    append_entries(spark.createDataFrame([row], LOG_SCHEMA), log_path, dataset)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every entry of the log, all datasets."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{log_path.rstrip('/')}/*")


def batch_entries(batch: DataFrame, dataset: str, entity: str, run_col: str, token: str) -> DataFrame:
    """One success entry per (run, entity) of a load, counting the entity's input rows.

    ``run_col`` splits the load into runs (for daily prices, the load batch), whose ids begin with ``token``. Counting is a
    grouped aggregation with map-side partial counts, so a hot entity costs no more than others.
    """
    counts = batch.groupBy(run_col, entity).agg(F.count(F.lit(1)).alias("row_count"))
    run_id = F.concat_ws("-", F.lit(token), F.col(run_col).cast("string"))
    return (counts
            .select(run_id.alias("run_id"), F.current_timestamp().alias("timestamp"), F.lit(dataset).alias("dataset"),
                    F.col(run_col), F.col(entity), F.lit("success").alias("status"),
                    F.col("row_count").cast("bigint"), F.lit(SCHEMA_VERSION).alias("schema_version")))
