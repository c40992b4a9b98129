"""Jobs over the ingestion run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit
from marketlake.operators.market import ticker_mapping as _ticker_mapping
from marketlake.plans.common import raw_table
from marketlake.session import run_folder
from marketlake.sources.parquet import write_table
from marketlake.sources.run_log import append_entries, batch_entries, new_run_id


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per dataset and normalised status, with the time of the latest entry."""
    return audit.run_log_summary(raw_table(spark, data_dir, "run_log"))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed entries with dataset, ticker and the full error message."""
    return audit.failed_runs(raw_table(spark, data_dir, "run_log"))


def write_ticker_mapping(spark: SparkSession, tickers: DataFrame, path: str) -> DataFrame:
    """Write the raw-to-normalised ticker mapping as a table and return it read back."""
    write_table(spark, _ticker_mapping(tickers), path)
    return spark.read.parquet(path)


def ticker_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw run-log tickers mapped to normalised tickers with delisted status, stored as a table."""
    path = f"{run_folder(spark, 'ticker_mapping')}/ticker_mapping"
    return write_ticker_mapping(spark, raw_table(spark, data_dir, "run_log"), path)


def log_daily_load(spark: SparkSession, daily: DataFrame, log_path: str,
                   dataset: str = "equities.daily") -> DataFrame:
    """Append one success entry per (load batch, security) of a daily-price load, with the
    security's input row count; returns the appended entries. The log is only appended to."""
    token = new_run_id()
    append_entries(batch_entries(daily, dataset, "permno", "batch_no", token), log_path, dataset)
    log = spark.read.option("mergeSchema", True).parquet(f"{log_path.rstrip('/')}/{dataset}")
    return log.where(F.col("run_id").startswith(token))


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries for a daily-price load of every batch of the raw table, appended to a log."""
    log_path = f"{run_folder(spark, 'append_run_log')}/run_log"
    out = log_daily_load(spark, raw_table(spark, data_dir, "stock_daily"), log_path)
    return out.select("run_id", "timestamp", "dataset", "batch_no", "permno", "status", "row_count",
                      "schema_version")
