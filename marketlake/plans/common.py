"""Reading the raw tables of one data folder, and their merged (stored) form without writing it.

Each job takes the folder holding the raw tables (one Parquet table per name). Reports over a
stored dataset plan the merge in the same query instead of reading a written copy: conform,
cast, then one row per key. The plan is the one the ingest job writes, so a report over the
raw folder equals the same report over the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.datasets import RAW_TABLES
from marketlake.operators.conform import validate_table, with_year


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` merged by its dataset's rules: one row per key, declared types,
    plus ``year`` for year-partitioned datasets."""
    spec = RAW_TABLES[name]
    return with_year(validate_table(raw_table(spark, data_dir, name), spec), spec)
