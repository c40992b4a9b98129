"""Structured Streaming versions of the ingest jobs.

Each job reads a folder of arriving Parquet files with a declared schema, keeps its progress in
a checkpoint folder, and writes every micro-batch with the batch ingest rules. Writes go
through ``foreachBatch``; a batch id already applied (recorded under the checkpoint) is
skipped, so a batch replayed after a restart changes nothing. ``trigger(availableNow=True)``
processes what has arrived and stops, which suits scheduled runs; a long-running job passes
another trigger.

Large tables get each micro-batch as waiting changes (:mod:`marketlake.sources.changes`), so a micro-batch
writes as much as it holds, however many years its rows belong to. ``read_with_changes`` shows
the table with them, and ``merge_changes`` moves them into it, once a day for example.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.datasets import BOND_TRADES, SERIES_LATEST, SERIES_PAGES_SCHEMA, STOCK_DAILY, DatasetSpec
from marketlake.functions.text import normalized_status
from marketlake.operators.market import report_timing
from marketlake.operators.merge import union_by_name
from marketlake.plans.series import latest_rows
from marketlake.sources.changes import (
    append_changes,
    changes_in,
    mark_merged,
    merge_changes,
    read_with_changes,
    waiting_batches,
    with_changes,
)
from marketlake.sources.parquet import path_exists, restore, scan_or_empty, upsert_table, write_table


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Arriving Parquet files in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def once_per_batch(spark: SparkSession, checkpoint: str, apply: Callable[[DataFrame, int], None]):
    """Call ``apply`` for batches not applied yet. It should read its batch once, or persist it: each read works out the state anew."""
    marker_root = f"{checkpoint.rstrip('/')}/applied"

    def handle(batch: DataFrame, batch_id: int) -> None:
        marker = f"{marker_root}/{batch_id}"
        if path_exists(spark, marker):
            return
        apply(batch, batch_id)
        spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.parquet(marker)

    return handle


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(stream: DataFrame, checkpoint: str, handle, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start the query with its state, if it has any, on executors' disks rather than in their memory."""
    writer = (stream.writeStream.foreachBatch(handle).outputMode(mode)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/source"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()  # a query keeps the settings it was started with
    finally:
        conf.set(STATE_STORE, before)


def upsert_stream(spark: SparkSession, stream: DataFrame, path: str, spec: DatasetSpec, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch to the changes of the stored table at ``path``; within a batch the
    dataset's order columns decide, and a later batch replaces rows of its keys."""
    handle = once_per_batch(spark, checkpoint, lambda b, _: append_changes(spark, b, path, spec))
    return start_stream(stream, checkpoint, handle, trigger=trigger)


STOCK_DAILY_STREAM_SCHEMA = T.StructType(STOCK_DAILY.schema.fields + [
    T.StructField("batch_no", T.IntegerType()), T.StructField("row_seq", T.LongType())])


def stock_daily_upsert(spark: SparkSession, source: str, path: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Daily-price rows arriving in ascending ``row_seq`` upserted into the year-partitioned table."""
    stream = read_stream(spark, source, STOCK_DAILY_STREAM_SCHEMA, files_per_batch)
    return upsert_stream(spark, stream, path, STOCK_DAILY, checkpoint, trigger)


BOND_TRADES_STREAM_SCHEMA = T.StructType(BOND_TRADES.schema.fields + [T.StructField("msg_seq", T.LongType())])

LATEST_REPORTS = DatasetSpec(
    "fixed_income.latest_reports",
    T.StructType(BOND_TRADES.schema.fields + [T.StructField("msg_seq", T.LongType())]),
    BOND_TRADES.key, year_column="trd_exctn_dt",
)


def bond_trades_clean(spark: SparkSession, source: str, path: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep, per execution key, the report with the largest ``msg_seq`` seen so far.

    The per-key maximum lives in the streaming state store; each micro-batch emits the keys it
    changed (update mode), which are appended to the stored table's changes, so the table with its changes
    always holds the deciding report of every key. Valid trades are its rows with status T
    (:func:`valid_from_latest`). Nothing is dropped for lateness.
    """
    s = read_stream(spark, source, BOND_TRADES_STREAM_SCHEMA, files_per_batch)
    rest = [c for c in BOND_TRADES.columns if c not in BOND_TRADES.key]
    latest = (s.groupBy(*BOND_TRADES.key)
              .agg(F.max(F.struct("msg_seq", *rest)).alias("r"))
              .select(*BOND_TRADES.key, "r.msg_seq", *[f"r.{c}" for c in rest]))
    handle = once_per_batch(spark, checkpoint, lambda b, _: append_changes(spark, b, path, LATEST_REPORTS))
    return start_stream(latest, checkpoint, handle, mode="update", trigger=trigger)


def valid_from_latest(spark: SparkSession, path: str) -> DataFrame:
    t = read_with_changes(spark, path, LATEST_REPORTS).where(F.col("trc_st") == "T")
    return t.select("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr", "yld_pt", "side",
                    "asof_cd", report_timing(F.col("asof_cd")).alias("report_timing"))


RUN_LOG_STREAM_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("dataset", T.StringType()),
    T.StructField("ticker", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("error_message", T.StringType()),
    T.StructField("schema_version", T.StringType()),
])

FAILURES = DatasetSpec(
    "ingest.failures_per_day",
    T.StructType([T.StructField("dataset", T.StringType()), T.StructField("day", T.DateType()),
                  T.StructField("failures", T.LongType())]),
    ("dataset", "day"),
)


def run_log_failures(spark: SparkSession, source: str, path: str, checkpoint: str,
                     files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Failed runs per dataset and day, counted once per entry id however late it arrives.

    Entry ids are deduplicated in state, counts per (dataset, day) are kept in state, and each
    micro-batch's changed counts replace their rows in the stored table.
    """
    s = read_stream(spark, source, RUN_LOG_STREAM_SCHEMA, files_per_batch)
    failed = s.where(normalized_status(F.col("status")) == "failed").select("entry_id", "dataset", "timestamp")
    counts = (failed.dropDuplicates(["entry_id"])
              .groupBy("dataset", F.to_date("timestamp").alias("day"))
              .agg(F.count(F.lit(1)).alias("failures")))
    handle = once_per_batch(spark, checkpoint, lambda b, _: upsert_table(spark, b, path, FAILURES))
    return start_stream(counts, checkpoint, handle, mode="update", trigger=trigger)


SERIES_WITHDRAWN = DatasetSpec(
    "series.withdrawn",
    T.StructType([T.StructField("series_code", T.StringType()), T.StructField("field", T.StringType()),
                  T.StructField("bad_text", T.StringType())]),
    ("series_code",),
)


def _withdrawn_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_withdrawn_series"


def _pages_path(warehouse: str) -> str:
    """Names the change log that all series tables of a warehouse share."""
    return f"{warehouse.rstrip('/')}/latest_series"


def series_pages_latest(spark: SparkSession, source: str, catalog: DataFrame, warehouse: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving latest-value pages to the changes of the per-dataset series tables under ``warehouse``.

    Each micro-batch is read by the batch rules (missing markers dropped, newest fetch per date,
    catalog labels). A series showing unreadable text is recorded as withdrawn: from then on
    :func:`read_series_tables` leaves it out, and :func:`merge_series_tables` drops its rows.
    """
    s = read_stream(spark, source, SERIES_PAGES_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        try:
            rows, bad = latest_rows(batch, catalog)
            append_changes(spark, bad, _withdrawn_path(warehouse), SERIES_WITHDRAWN)
            append_changes(spark, rows, _pages_path(warehouse), SERIES_LATEST)
        finally:
            batch.unpersist()

    return start_stream(s, checkpoint, once_per_batch(spark, checkpoint, apply), trigger=trigger)


def read_series_tables(spark: SparkSession, warehouse: str, datasets: list[str]) -> DataFrame:
    """The named series tables with their waiting changes and without withdrawn series."""
    batches = waiting_batches(spark, _pages_path(warehouse))
    rows = union_by_name(*[scan_or_empty(spark, f"{warehouse.rstrip('/')}/{dataset}", SERIES_LATEST) for dataset in datasets])
    if batches:
        changes = changes_in(spark, _pages_path(warehouse), SERIES_LATEST, batches)
        rows = with_changes(rows, changes.where(F.col("dataset").isin(datasets)), SERIES_LATEST)
    withdrawn = read_with_changes(spark, _withdrawn_path(warehouse), SERIES_WITHDRAWN).select("series_code")
    return rows.join(withdrawn, "series_code", "left_anti").select(*SERIES_LATEST.columns)


def merge_series_tables(spark: SparkSession, warehouse: str, catalog: DataFrame) -> None:
    """Write the series tables of all the catalog's datasets anew, with their waiting changes and without withdrawn series.

    A batch ingest into the same tables should follow such a merge, or older waiting changes would hide its rows.
    """
    batches = waiting_batches(spark, _pages_path(warehouse))
    merge_changes(spark, _withdrawn_path(warehouse), SERIES_WITHDRAWN)
    for (dataset,) in catalog.select("dataset").where("dataset is not null").distinct().collect():  # a catalog has few
        path = f"{warehouse.rstrip('/')}/{dataset}"
        restore(spark, path)
        write_table(spark, read_series_tables(spark, warehouse, [dataset]), path)
    if batches:
        mark_merged(spark, _pages_path(warehouse), batches)
