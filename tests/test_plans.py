"""Physical plans: filters reach the scan, years are pruned, temporal joins are hash joins and
deduplication is reduced before its shuffle."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marketlake.datasets import STOCK_DAILY
from marketlake.operators.series import month_end_panel, realtime_panel
from marketlake.plans import bonds, equities
from marketlake.plans.common import raw_table
from marketlake.sources.parquet import scan_or_empty, upsert_table, year_filter


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_slice_pushes_the_date_range(spark, data_dir):
    plan = _plan(equities.year_slice(spark, data_dir))
    assert "GreaterThanOrEqual(date,1997-01-01)" in plan and "LessThan(date,1998-01-01)" in plan


def test_touched_years_are_pruned(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/daily"
    upsert_table(spark, raw_table(spark, small_dir, "stock_daily"), path, STOCK_DAILY)
    plan = _plan(scan_or_empty(spark, path, STOCK_DAILY).where(year_filter([1997])))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan and "= 1997)" in plan


def test_temporal_joins_are_hash_joins(spark, data_dir):
    for df in (equities.members_as_of(spark, data_dir), equities.names_as_of(spark, data_dir)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and ("BroadcastHashJoin" in plan or "SortMergeJoin" in plan)


def test_dedup_reduces_before_the_shuffle(spark, data_dir):
    plan = _plan(bonds.valid_bond_trades(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_coverage_scans_only_needed_columns(spark, data_dir):
    plan = _plan(equities.daily_coverage_after_merge(spark, data_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "prc" not in scan.split("]")[0] and "cfacshr" not in scan.split("]")[0]


def test_bond_aggregates_combine_map_side(spark, data_dir):
    plan = _plan(bonds.bond_daily_vwap(spark, data_dir).select("cusip_id", "n_trades"))
    assert "partial_count" in plan


def _stored_revisions(spark, path):
    """2,000 weekly observations of each of three series, all published a month later and never revised."""
    date = F.date_add(F.lit("1980-01-01").cast("date"), (F.col("id") * 7).cast("int"))
    rows = spark.range(2000).select(F.explode(F.array(F.lit("A"), F.lit("B"), F.lit("C"))).alias("series_code"), date.alias("date"), F.rand(1).alias("value"))
    rows = rows.withColumns({"realtime_start": F.date_add("date", 30), "realtime_end": F.lit("9999-12-31").cast("date"), "dataset": F.lit("macro.rates")})
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _broadcast_joins(df) -> list[int]:
    """How many keys each broadcast join has."""
    return [len(keys.split(",")) for keys in re.findall(r"BroadcastHashJoin \[([^\]]*)\]", _plan(df))]


def test_series_dates_are_not_broadcast(spark, scratch_dir):
    revisions = _stored_revisions(spark, f"{scratch_dir}/revisions")
    revisions.groupBy("series_code").agg(F.collect_list(F.col("realtime_start").cast("string")).alias("vintage_dates")).write.parquet(f"{scratch_dir}/catalog")
    panel = realtime_panel(revisions, spark.read.parquet(f"{scratch_dir}/catalog"))
    assert set(_broadcast_joins(panel)) <= {1}  # tables with one row for each series are joined by its code alone
    assert panel.count() == 6000


def test_month_end_panel_does_not_broadcast_revisions(spark, scratch_dir):
    panel = month_end_panel(_stored_revisions(spark, f"{scratch_dir}/revisions"))
    assert set(_broadcast_joins(panel)) <= {1}
    assert panel.where("value_12m_ago is not null").count() > 1000
