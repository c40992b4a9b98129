"""Jobs that keep more than the newest rows: every version of the daily table, coverage summaries by year, and differences
between two stored versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.datasets import BOND_TRADES, OPTION_QUOTES, STOCK_DAILY, TREASURIES, DatasetSpec
from marketlake.operators.conform import conform_batch, with_year
from marketlake.operators.merge import last_per_key, union_by_name
from marketlake.operators.versions import as_of_batch, changed_keys, range_checksums, version_runs
from marketlake.plans.common import raw_table
from marketlake.plans.ingest import ingest_batch, table_path
from marketlake.session import broadcast_if_small, run_folder
from marketlake.sources.parquet import open_for_update, scan_or_empty, touched_years, upsert_table, write_years, year_filter

DAILY_VALUES = [c for c in STOCK_DAILY.columns if c not in STOCK_DAILY.key]

DAILY_HISTORY = DatasetSpec(
    "equities.daily_history",
    T.StructType([*(STOCK_DAILY.schema[c] for c in STOCK_DAILY.key), T.StructField("from_batch", T.IntegerType()),
                  T.StructField("to_batch", T.IntegerType()), *(STOCK_DAILY.schema[c] for c in DAILY_VALUES)]),
    (*STOCK_DAILY.key, "from_batch"), year_column="date",
)


def add_to_history(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Apply load batches, in ascending order of ``batch_no``, to the stored history at ``path``; returns it read back.

    New versions are added and the ones they replace get their ``to_batch``; nothing else changes. Only
    the years that the batches touch are read and written. Versions that a key already had are passed over, so a
    batch can be applied again after a failure.
    """
    sent = with_year(conform_batch(rows, STOCK_DAILY), DAILY_HISTORY).withColumnRenamed("batch_no", "from_batch")
    sent = last_per_key(sent, DAILY_HISTORY.key, ["row_seq"], rest=False).drop("row_seq")
    years = touched_years(sent)
    if years:
        stored = open_for_update(spark, path, DAILY_HISTORY).where(year_filter(years))
        standing = stored.where("to_batch is null").drop("to_batch")
        versions = union_by_name(standing.withColumn("_known", F.col("from_batch")), sent)
        known = F.max("_known").over(Window.partitionBy(*STOCK_DAILY.key))
        versions = versions.withColumn("_last", known).where("_known is not null or _last is null or from_batch > _last").drop("_known", "_last")
        after = union_by_name(stored.where("to_batch is not null"), version_runs(versions, STOCK_DAILY.key, DAILY_VALUES))
        laid_out = after.select(*DAILY_HISTORY.columns, "year").repartitionByRange("year", *STOCK_DAILY.key)
        write_years(spark, laid_out.sortWithinPartitions("year", *DAILY_HISTORY.key), path)
    return scan_or_empty(spark, path, DAILY_HISTORY)


def daily_as_of_batch(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """The daily table as it stood after load batch ``batch``, from the stored history."""
    return as_of_batch(scan_or_empty(spark, path, DAILY_HISTORY), batch).select(*STOCK_DAILY.columns, "year")


def stock_daily_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every version of the daily table's rows with the load batches between which it stood, stored by year."""
    return add_to_history(spark, raw_table(spark, data_dir, "stock_daily"), path or f"{run_folder(spark, 'stock_daily_history')}/history")


COVERAGE = DatasetSpec(
    "coverage_by_year",
    T.StructType([T.StructField("dataset", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("n_rows", T.LongType()),
                  T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()), T.StructField("entities", T.BinaryType())]),
    ("dataset", "year"),
)

#: 2 ** 16 registers a sketch: counts of distinct entities have a standard error of 0.4 percent.
SKETCH_SIZE = 16

YEARLY_TABLES = {"stock_daily": STOCK_DAILY, "bond_trades": BOND_TRADES, "treasury_quotes": TREASURIES, "option_quotes": OPTION_QUOTES}


def ingest_with_coverage(spark: SparkSession, batch: DataFrame, warehouse: str, spec: DatasetSpec) -> None:
    """Upsert a batch, then renew the stored summaries of the years that it touches from the stored table."""
    years = touched_years(with_year(conform_batch(batch, spec), spec))
    table = ingest_batch(spark, batch, warehouse, spec)
    summaries = table.where(year_filter(years)).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(spec.slice_date).alias("first_date"), F.max(spec.slice_date).alias("last_date"),
        F.hll_sketch_agg(spec.key[0], SKETCH_SIZE).alias("entities"))
    upsert_table(spark, summaries.select(F.lit(spec.name).alias("dataset"), "*"), table_path(warehouse, COVERAGE.name), COVERAGE)


def coverage_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, dates and entities of each dataset and year, and entities to date, from the stored summaries alone."""
    to_date = Window.partitionBy("dataset").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return scan_or_empty(spark, table_path(warehouse, COVERAGE.name), COVERAGE).select(
        "dataset", "year", "n_rows", "first_date", "last_date", F.hll_sketch_estimate("entities").alias("n_entities"),
        F.hll_sketch_estimate(F.hll_union_agg("entities").over(to_date)).alias("n_entities_to_date"))


def coverage_by_year(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the year-partitioned datasets and report their coverage per year and to date."""
    warehouse = warehouse or run_folder(spark, "coverage_by_year")
    for table, spec in YEARLY_TABLES.items():
        ingest_with_coverage(spark, raw_table(spark, data_dir, table), warehouse, spec)
    return coverage_report(spark, warehouse)


IDS_IN_A_RANGE = 64


def differing_rows(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Every (permno, date) in which two stored versions of the daily table differ, at the paths ``old`` and ``new``.

    Each table is first summed up to a checksum for every year and range of securities, without moving its rows. Rows are then compared
    only in ranges whose checksums disagree; whole years that agree aren't read again.
    """
    tables = [scan_or_empty(spark, path, STOCK_DAILY).withColumn("ids", F.floor(F.col("permno") / IDS_IN_A_RANGE)) for path in (old, new)]
    sums = [range_checksums(t, ["year", "ids"], STOCK_DAILY.columns) for t in tables]
    same = [a.eqNullSafe(b) for a, b in ((F.col(f"old.{c}"), F.col(f"new.{c}")) for c in ("year", "ids", "n", "x", "s"))]
    either = sums[0].alias("old").join(sums[1].alias("new"), same[0] & same[1], "full").where(~(same[2] & same[3] & same[4]))
    found = f"{run_folder(spark, 'differing_ranges')}/ranges"
    either.select(F.coalesce("old.year", "new.year").alias("year"), F.coalesce("old.ids", "new.ids").alias("ids")).write.parquet(found)
    ranges = spark.read.parquet(found)
    years = year_filter(touched_years(ranges))
    parts = [t.where(years).join(broadcast_if_small(ranges), ["year", "ids"], "left_semi") for t in tables]
    return changed_keys(*parts, STOCK_DAILY.key, DAILY_VALUES)


def stored_table_diff(spark: SparkSession, data_dir: str, last_old_batch: int = 5) -> DataFrame:
    """Rows in which the daily table after load batch ``last_old_batch`` differs from the newest one."""
    raw, run = raw_table(spark, data_dir, "stock_daily"), run_folder(spark, "stored_table_diff")
    upsert_table(spark, raw.where(F.col("batch_no") <= last_old_batch), f"{run}/old", STOCK_DAILY)
    upsert_table(spark, raw, f"{run}/new", STOCK_DAILY)
    return differing_rows(spark, f"{run}/old", f"{run}/new")
