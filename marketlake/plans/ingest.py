"""Ingest jobs: validate a raw batch against its dataset and upsert it into the stored table,
logging every run.

The stored tables live under a warehouse folder; each dataset is one folder named after it,
and the run log is ``<warehouse>/run_log``. Running a job again with the same batch changes
nothing; a failing batch leaves its table as it was and logs a failed run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import (
    BOND_ISSUES,
    BOND_TRADES,
    DELISTINGS,
    DISTRIBUTIONS,
    FUNDAMENTALS_ANNUAL,
    FUNDAMENTALS_QUARTERLY,
    INDEX_SPELLS,
    OPTION_QUOTES,
    SECURITY_NAMES,
    SERIES_LATEST,
    SERIES_VINTAGES,
    STOCK_DAILY,
    TREASURIES,
    DatasetSpec,
)
from marketlake.operators.audit import table_coverage
from marketlake.operators.merge import union_by_name
from marketlake.plans.common import raw_table
from marketlake.plans.series import MACRO_PREFIX, latest_rows, read_catalog, read_pages, vintage_rows
from marketlake.session import run_folder
from marketlake.sources.pages import read_json_pages
from marketlake.sources.changes import upsert_after_changes
from marketlake.sources.parquet import files_identity, path_exists, scan_or_empty, upsert_table
from marketlake.sources.run_log import append_entries, log_run, new_run_id, read_log


def table_path(warehouse: str, dataset: str) -> str:
    return f"{warehouse.rstrip('/')}/{dataset}"


def log_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/run_log"


def _logged(spark: SparkSession, warehouse: str, dataset: str, work: Callable[[], DataFrame],
            input_id: str | None = None) -> tuple[DataFrame, int]:
    """Do ``work``, which writes and returns a stored table, and log the run either way."""
    try:
        out = work()
        n = out.count()
    except Exception as exc:
        log_run(spark, log_path(warehouse), dataset, "failed", None, error=str(exc), input_id=input_id)
        raise
    log_run(spark, log_path(warehouse), dataset, "success", n, input_id=input_id)
    return out, n


def ingest_batch(spark: SparkSession, batch: DataFrame | Callable[[], DataFrame], warehouse: str, spec: DatasetSpec,
                 dataset: str | None = None) -> DataFrame:
    """Upsert ``batch`` (a frame, or a function that opens it) into the stored table of ``spec`` and log the run.

    An input that can't be opened, missing declared columns and lossy casts fail the run before the
    stored table is touched; the failure is logged with its message and raised again.
    """
    name = dataset or spec.name
    read = batch if callable(batch) else lambda: batch
    return _logged(spark, warehouse, name, lambda: upsert_after_changes(spark, read(), table_path(warehouse, name), spec))[0]


def _fresh(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


def _job(table: str, spec: DatasetSpec) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
        wh = warehouse or _fresh(spark, f"ingest_{table}")
        return ingest_batch(spark, lambda: raw_table(spark, data_dir, table), wh, spec)

    run.__name__ = f"ingest_{table}"
    run.__doc__ = (f"Upsert the raw ``{table}`` table into the stored ``{spec.name}`` dataset "
                   f"(key {', '.join(spec.key)}); returns the stored table read back.")
    return run


ingest_stock_daily = _job("stock_daily", STOCK_DAILY)
ingest_distributions = _job("distributions", DISTRIBUTIONS)
ingest_delistings = _job("delistings", DELISTINGS)
ingest_security_names = _job("security_names", SECURITY_NAMES)
ingest_index_spells = _job("index_spells", INDEX_SPELLS)
ingest_fundamentals_annual = _job("fundamentals_annual", FUNDAMENTALS_ANNUAL)
ingest_bond_issues = _job("bond_issues", BOND_ISSUES)
ingest_bond_trades = _job("bond_trades", BOND_TRADES)
ingest_option_quotes = _job("option_quotes", OPTION_QUOTES)
ingest_fundamentals_quarterly = _job("fundamentals_quarterly", FUNDAMENTALS_QUARTERLY)
ingest_treasury_quotes = _job("treasury_quotes", TREASURIES)


def _series_entries(spark, written: DataFrame, bad: DataFrame, dataset_of: DataFrame, run_id: str,
                    suffix: str) -> DataFrame:
    ok = written.groupBy("series_code", "dataset").agg(F.count(F.lit(1)).alias("row_count")).select(
        "series_code", F.concat("dataset", F.lit(suffix)).alias("dataset"), F.lit("success").alias("status"),
        "row_count", F.lit(None).cast("string").alias("error_message"))
    failed = bad.join(dataset_of, "series_code").select(
        "series_code", F.concat("dataset", F.lit(suffix)).alias("dataset"), F.lit("failed").alias("status"),
        F.lit(None).cast("bigint").alias("row_count"),
        F.concat(F.lit("unreadable "), F.col("field"), F.lit(": "), F.coalesce("bad_text", F.lit("NULL")))
        .alias("error_message"))
    both = ok.unionByName(failed)
    return both.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("timestamp"), "dataset",
                       F.col("series_code").alias("ticker"), "status", F.col("row_count").cast("bigint"),
                       "error_message", F.lit("1.0.0").alias("schema_version"))


def _ingest_series(spark: SparkSession, warehouse: str, rows: DataFrame, bad: DataFrame, catalog: DataFrame,
                   spec: DatasetSpec, datasets: list[str], suffix: str,
                   input_id: str | None = None) -> dict[str, tuple[DataFrame, int] | Exception]:
    """Upsert series rows into one stored table per dataset, and log each dataset and each series.

    Each dataset is its own table folder, so their upserts are independent and run side by side; the
    catalog names only a handful. One that fails is returned as its exception and stops no other.
    """
    rows = rows.persist()
    try:
        def one(ds: str) -> tuple[DataFrame, int] | Exception:
            path = table_path(warehouse, ds + suffix)
            try:
                return _logged(spark, warehouse, ds + suffix,
                               lambda: upsert_table(spark, rows.where(F.col("dataset") == ds), path, spec), input_id)
            except Exception as exc:
                return exc

        with ThreadPoolExecutor(max_workers=min(8, max(1, len(datasets)))) as pool:
            outcomes = dict(zip(datasets, pool.map(one, datasets)))
        written = [ds for ds, o in outcomes.items() if not isinstance(o, Exception)]
        entries = _series_entries(spark, rows.where(F.col("dataset").isin(written)), bad,
                                  catalog.select("series_code", "dataset"), new_run_id(), suffix)
        append_entries(entries, log_path(warehouse), f"series{suffix or '.latest'}")
    finally:
        rows.unpersist()
    return outcomes


def _all_written(outcomes: dict[str, tuple[DataFrame, int] | Exception]) -> DataFrame:
    for outcome in outcomes.values():
        if isinstance(outcome, Exception):
            raise outcome
    return union_by_name(*[table for table, _ in outcomes.values()])


def _datasets(catalog: DataFrame, prefix: str = "") -> list[str]:
    # the catalog names a handful of datasets; only their distinct names reach the driver
    names = [r[0] for r in catalog.select("dataset").distinct().collect()]
    return sorted(n for n in names if n.startswith(prefix))


def store_latest_values(spark: SparkSession, pages: DataFrame, catalog: DataFrame, warehouse: str) -> DataFrame:
    """Latest-value pages into one long stored table per dataset, labelled from the catalog; series
    with unreadable text are left out and logged as failed."""
    rows, bad = latest_rows(pages, catalog)
    return _all_written(_ingest_series(spark, warehouse, rows, bad, catalog, SERIES_LATEST, _datasets(catalog), ""))


def store_revisions(spark: SparkSession, pages: DataFrame, catalog: DataFrame, warehouse: str) -> DataFrame:
    """Every published revision of each macro series into one revisions table per dataset."""
    rows, bad = vintage_rows(pages, catalog)
    macro = catalog.where(F.col("dataset").startswith(MACRO_PREFIX))
    return _all_written(_ingest_series(spark, warehouse, rows, bad, macro, SERIES_VINTAGES, _datasets(macro), ".vintages"))


def ingest_series_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed latest-value pages of a folder, stored."""
    return store_latest_values(spark, read_pages(spark, data_dir), read_catalog(spark, data_dir),
                               warehouse or _fresh(spark, "ingest_series_latest"))


def ingest_series_vintages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed revision pages of a folder, stored."""
    return store_revisions(spark, read_pages(spark, data_dir), read_catalog(spark, data_dir),
                           warehouse or _fresh(spark, "ingest_series_vintages"))


def ingest_series_responses(spark: SparkSession, landing: str, catalog: DataFrame, warehouse: str) -> DataFrame:
    """JSON responses of the series API in the folder ``landing``, stored as latest values and revisions.

    Returns the stored rows of both kinds, ``request_kind`` telling them apart.
    """
    pages = read_json_pages(spark, landing)
    latest = store_latest_values(spark, pages, catalog, warehouse).withColumn("request_kind", F.lit("latest"))
    revisions = store_revisions(spark, pages, catalog, warehouse).withColumn("request_kind", F.lit("vintage"))
    return union_by_name(revisions, latest).select("request_kind", *SERIES_VINTAGES.columns)


# dataset name in the run log, raw table and spec of every single-table or year-partitioned job
CATALOG_JOBS: tuple[tuple[str, str, DatasetSpec], ...] = (
    ("equities.daily", "stock_daily", STOCK_DAILY),
    ("equities.events", "distributions", DISTRIBUTIONS),
    ("equities.delistings", "delistings", DELISTINGS),
    ("equities.names", "security_names", SECURITY_NAMES),
    ("index_membership.members", "index_spells", INDEX_SPELLS),
    ("equities.fundamentals_annual", "fundamentals_annual", FUNDAMENTALS_ANNUAL),
    ("fixed_income.issues", "bond_issues", BOND_ISSUES),
    ("fixed_income.trades", "bond_trades", BOND_TRADES),
    ("options.daily", "option_quotes", OPTION_QUOTES),
)


def _done(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """For each dataset whose last ingest in this warehouse succeeded, the identity of its input.

    Entries without an identity record loads of other kinds and don't count.
    """
    lp = log_path(warehouse)
    if not path_exists(spark, lp):
        return {}
    log = read_log(spark, lp).where(F.col("ticker").isNull() & F.col("input_id").isNotNull())
    last = log.groupBy("dataset").agg(F.max_by(F.struct("status", "input_id"), "timestamp").alias("last"))
    return {r.dataset: r.last.input_id for r in last.collect() if r.last.status == "success"}


def ingest_all(spark: SparkSession, data_dir: str, warehouse: str, force: bool = False) -> DataFrame:
    """Run every dataset's ingest job into ``warehouse`` and report the outcome per dataset.

    A failing dataset is logged and does not stop the others. A dataset is passed over only if its
    last run here succeeded on the very files that are there now, so new batches are always taken,
    and a rerun after a stop finishes what was not written; ``force`` runs all. Series datasets
    are written per catalog dataset (and per macro dataset for revisions), each reported under its
    own name. Jobs write to separate folders and log folders, so they run side by side.
    """
    done = {} if force else _done(spark, warehouse)
    raw = lambda name: f"{data_dir.rstrip('/')}/{name}.parquet"

    def stored_rows(dataset: str, spec: DatasetSpec) -> int:
        return scan_or_empty(spark, table_path(warehouse, dataset), spec).count()

    def table_job(job: tuple[str, str, DatasetSpec]) -> list[tuple[str, str, int | None]]:
        dataset, table, spec = job
        try:
            input_id = files_identity(spark, raw(table))
            if done.get(dataset) == input_id:
                return [(dataset, "success", stored_rows(dataset, spec))]
        except Exception:
            input_id = None  # the ingest below fails on the same files and logs why
        try:
            work = lambda: upsert_after_changes(spark, raw_table(spark, data_dir, table), table_path(warehouse, dataset), spec)
            return [(dataset, "success", _logged(spark, warehouse, dataset, work, input_id)[1])]
        except Exception:
            return [(dataset, "failed", None)]

    catalog = read_catalog(spark, data_dir)

    def series_job(kind: tuple[str, DatasetSpec, str, str]) -> list[tuple[str, str, int | None]]:
        request_kind, spec, prefix, suffix = kind
        names = _datasets(catalog, prefix)
        try:
            input_id = files_identity(spark, raw("series_pages"), raw("series_catalog"))
            todo = [n for n in names if done.get(n + suffix) != input_id]
            outcomes = {}
            if todo:
                own = catalog.where(F.col("dataset").isin(todo))
                rows, bad = (latest_rows if request_kind == "latest" else vintage_rows)(read_pages(spark, data_dir), own)
                outcomes = _ingest_series(spark, warehouse, rows, bad, own, spec, todo, suffix, input_id)
        except Exception as exc:
            for n in names:
                log_run(spark, log_path(warehouse), n + suffix, "failed", None, error=str(exc))
            return [(n + suffix, "failed", None) for n in names]
        return [(n + suffix, "failed", None) if isinstance(outcomes.get(n), Exception) else
                (n + suffix, "success", outcomes[n][1] if n in outcomes else stored_rows(n + suffix, spec)) for n in names]

    series_kinds = (("latest", SERIES_LATEST, "", ""), ("vintage", SERIES_VINTAGES, MACRO_PREFIX, ".vintages"))
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(series_job, k) for k in series_kinds] + [pool.submit(table_job, j) for j in CATALOG_JOBS]
        results = [r for f in futures for r in f.result()]
    return spark.createDataFrame(results, "dataset STRING, status STRING, row_count BIGINT")


def ingest_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset's ingest over the raw tables into a new warehouse, with the outcome per dataset."""
    return ingest_all(spark, data_dir, _fresh(spark, "ingest_all_datasets"))


def dataset_coverage(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows, distinct entities (securities, companies, bonds, series) and date range of every stored dataset.

    Ingests what is new first, then reads the stored tables. An entity is the first column of a
    table's key, its dates the key's first date column.
    """
    wh = warehouse or _fresh(spark, "dataset_coverage")
    ingest_all(spark, data_dir, wh)
    ingest_fundamentals_quarterly(spark, data_dir, wh)
    ingest_treasury_quotes(spark, data_dir, wh)
    catalog = read_catalog(spark, data_dir)
    tables = [(dataset, spec) for dataset, _, spec in CATALOG_JOBS] + [
        (spec.name, spec) for spec in (FUNDAMENTALS_QUARTERLY, TREASURIES)] + [
        (n, SERIES_LATEST) for n in _datasets(catalog)] + [(n + ".vintages", SERIES_VINTAGES) for n in _datasets(catalog, MACRO_PREFIX)]
    return union_by_name(*[table_coverage(scan_or_empty(spark, table_path(wh, dataset), spec), spec.key[0], spec.slice_date)
                           .select(F.lit(dataset).alias("dataset"), "*") for dataset, spec in tables])
