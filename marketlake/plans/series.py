"""Jobs over landed API pages of economic series and the series catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import SERIES_CATALOG_SCHEMA, SERIES_PAGES_SCHEMA
from marketlake.functions.dates import date_bounds
from marketlake.operators.merge import last_per_key
from marketlake.operators.point_in_time import revisions_as_of
from marketlake.operators.series import (
    flatten_pages,
    label_series,
    latest_page_copies,
    missing_pages,
    month_end_values,
    parse_observations,
    pending_requests,
    realtime_panel,
    rejected_elements,
    revision_history,
    stitched_revisions,
    vintage_windows,
)
from marketlake.session import broadcast_if_small

LATEST_FIELDS = ("date", "value")
VINTAGE_FIELDS = ("date", "value", "realtime_start", "realtime_end")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages, read with the declared nested schema."""
    return spark.read.schema(SERIES_PAGES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/series_pages.parquet")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SERIES_CATALOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/series_catalog.parquet")


def catalogued_elements(pages: DataFrame, catalog: DataFrame, kind: str) -> tuple[DataFrame, bool]:
    """Elements of all landed pages of ``kind`` for catalogued series, and whether
    the catalog passed the broadcast size check (which then bounds any set of its series)."""
    codes = catalog.select("series_code")
    known = broadcast_if_small(codes)
    p = pages.where(F.col("request_kind") == kind).join(known, "series_code", "left_semi")
    return flatten_pages(p), known is not codes


def split_malformed(flat: DataFrame, fields: tuple[str, ...], small_catalog: bool) -> tuple[DataFrame, DataFrame]:
    """Elements of readable series, and one row per series holding unreadable text (with the
    first offending field and text), which is then left out whole. The malformed series are a
    subset of the catalog, so they are broadcast when the catalog is small."""
    bad = rejected_elements(flat, fields)
    bad_series = last_per_key(bad.select("series_code", "field", "bad_text", "seq", "page_offset"),
                              ["series_code"], [], rest=True).select("series_code", "field", "bad_text")
    codes = bad_series.select("series_code")
    good = flat.join(F.broadcast(codes) if small_catalog else codes, "series_code", "left_anti")
    return good, bad_series


def _with_fields(elements: tuple[DataFrame, bool], fields: tuple[str, ...]):
    flat, small = elements
    return flat, fields, small


def latest_rows(pages: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long table of latest values (one row per series and date, newest fetch winning,
    missing markers dropped, catalog labels attached) and the series left out as malformed."""
    good, bad = split_malformed(*_with_fields(catalogued_elements(pages, catalog, "latest"), LATEST_FIELDS))
    parsed = parse_observations(good, with_realtime=False).select("series_code", "date", "value", "fetched_at")
    one = last_per_key(parsed, ["series_code", "date"], ["fetched_at"]).drop("fetched_at")
    return label_series(one, catalog), bad


MACRO_PREFIX = "macro."


def vintage_rows(pages: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every revision of the macro series (one row per series, date and revision start) and
    the macro series left out as malformed."""
    catalog = catalog.where(F.col("dataset").startswith(MACRO_PREFIX))
    good, bad = split_malformed(*_with_fields(catalogued_elements(pages, catalog, "vintage"), VINTAGE_FIELDS))
    parsed = parse_observations(good, with_realtime=True).select(
        "series_code", "date", "realtime_start", "realtime_end", "value", "fetched_at")
    one = last_per_key(parsed, ["series_code", "date", "realtime_start"], ["fetched_at"]).drop("fetched_at")
    return label_series(one, catalog), bad


def series_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(read_pages(spark, data_dir), read_catalog(spark, data_dir))[0]


def series_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage_rows(read_pages(spark, data_dir), read_catalog(spark, data_dir))[0]


def series_observations_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation element of every landed page, in page order, text as sent."""
    return flatten_pages(read_pages(spark, data_dir))


def series_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of elements whose date, value or realtime text cannot be read."""
    flat = flatten_pages(latest_page_copies(read_pages(spark, data_dir)))
    return rejected_elements(flat).select("series_code", "request_kind", "window_no", "page_offset",
                                          "position", "field", "bad_text")


def series_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page offsets that landed requests call for but that never landed."""
    return missing_pages(read_pages(spark, data_dir))


def pending_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the catalog calls for with no landed page at all."""
    return pending_requests(read_catalog(spark, data_dir), read_pages(spark, data_dir))


def vintage_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' revision dates cut into request windows of at most 2,000 dates."""
    return vintage_windows(read_catalog(spark, data_dir))


def series_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2010-06-30") -> DataFrame:
    """Each macro series as it was known on ``as_of``, from the revision current then."""
    return revisions_as_of(series_vintages(spark, data_dir), as_of)


def series_realtime_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each revision date of each macro series: the newest observation then published and
    its value as of that date."""
    return realtime_panel(series_vintages(spark, data_dir), read_catalog(spark, data_dir))


def series_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest series resampled to months by its last observation in each month."""
    return month_end_values(series_latest(spark, data_dir))


def series_observation_range(spark: SparkSession, data_dir: str, start_date="2000-01-01",
                             end_date="2009-12-31") -> DataFrame:
    """Latest series values dated within [start_date, end_date]; a None bound is open."""
    return series_latest(spark, data_dir).where(date_bounds(F.col("date"), start_date, end_date))


def series_revisions_in_range(spark: SparkSession, data_dir: str, start_date="2000-01-01",
                              end_date="2009-12-31") -> DataFrame:
    """All revisions of macro observations dated within [start_date, end_date]; a None bound is open."""
    return series_vintages(spark, data_dir).where(date_bounds(F.col("date"), start_date, end_date))


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each macro observation was revised: first and latest release and the change."""
    return revision_history(series_vintages(spark, data_dir))


def series_revisions_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real change of the macro observations: stored revisions that only repeat a value are joined."""
    return stitched_revisions(series_vintages(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: observations, date range and the missing markers the source sent for
    dates that have no stored value."""
    pages, catalog = read_pages(spark, data_dir), read_catalog(spark, data_dir)
    rows, _ = latest_rows(pages, catalog)
    per = rows.groupBy("series_code", "dataset").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    flat, _ = catalogued_elements(pages, catalog, "latest")
    markers = (flat.where(F.col("value") == ".")
               .select("series_code", F.try_to_date("date", "yyyy-MM-dd").alias("date")).distinct())
    unfilled = markers.join(rows.select("series_code", "date"), ["series_code", "date"], "left_anti")
    n_missing = unfilled.groupBy("series_code").agg(F.count(F.lit(1)).alias("n_missing"))
    return per.join(n_missing, "series_code", "left").select(
        "series_code", "dataset", "n_obs", "first_date", "last_date",
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))
