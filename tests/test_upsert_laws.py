"""Laws of the stored tables: reruns change nothing, batch-by-batch equals all at once, a batch
rewrites only its years, and a failing batch leaves the table as it was."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake.datasets import DELISTINGS, STOCK_DAILY
from marketlake.plans.common import raw_table
from marketlake.plans.ingest import ingest_all, ingest_batch
from marketlake.sources.parquet import scan_or_empty, upsert_table
from marketlake.sources.run_log import read_log
from tests.compare import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_changes_nothing(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "stock_daily")
    path = f"{scratch_dir}/daily"
    first = _rows(upsert_table(spark, raw, path, STOCK_DAILY))
    second = _rows(upsert_table(spark, raw, path, STOCK_DAILY))
    assert first == second
    keys = scan_or_empty(spark, path, STOCK_DAILY).groupBy("permno", "date").count()
    assert keys.where("count > 1").count() == 0


def test_batches_one_by_one_equal_all_at_once(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "stock_daily")
    together = upsert_table(spark, raw, f"{scratch_dir}/together", STOCK_DAILY)
    batches = sorted(r[0] for r in raw.select("batch_no").distinct().collect())
    for b in batches:
        one_by_one = upsert_table(spark, raw.where(F.col("batch_no") == b), f"{scratch_dir}/stepwise", STOCK_DAILY)
    assert_same(one_by_one, together.toPandas())


def test_input_partitioning_does_not_matter(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "stock_daily")
    a = upsert_table(spark, raw.repartition(1), f"{scratch_dir}/a", STOCK_DAILY)
    b = upsert_table(spark, raw.repartition(7, "row_seq").orderBy(F.rand(3)), f"{scratch_dir}/b", STOCK_DAILY)
    assert_same(a, b.toPandas())


def _year_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("year="):
            for f in os.listdir(f"{path}/{d}"):
                out[f"{d}/{f}"] = os.stat(f"{path}/{d}/{f}").st_mtime_ns
    return out


def test_batch_rewrites_only_its_years(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "stock_daily")
    path = f"{scratch_dir}/daily"
    upsert_table(spark, raw, path, STOCK_DAILY)
    before = _year_files(path)
    years = sorted({k.split("/")[0] for k in before})
    target = years[len(years) // 2]
    y = int(target.split("=")[1])
    batch = raw.where((F.col("date") >= dt.date(y, 1, 1)) & (F.col("date") < dt.date(y + 1, 1, 1))) \
        .withColumn("row_seq", F.col("row_seq") + 10**12).withColumn("ret", F.lit(0.01))
    upsert_table(spark, batch, path, STOCK_DAILY)
    after = _year_files(path)
    untouched = {k: v for k, v in before.items() if not k.startswith(target + "/")}
    assert {k: after.get(k) for k in untouched} == untouched
    stored_year = scan_or_empty(spark, path, STOCK_DAILY).where(F.col("year") == y)
    assert stored_year.where(F.col("ret") != 0.01).count() == 0


def test_failed_batch_leaves_single_table_unchanged(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "delistings")
    path = f"{scratch_dir}/delistings"
    before = _rows(upsert_table(spark, raw, path, DELISTINGS))
    bad = raw.withColumn("dlstcd", F.lit(1.5))  # not a whole number: the cast must fail
    with pytest.raises(Exception, match="lossy cast"):
        upsert_table(spark, bad, path, DELISTINGS)
    assert _rows(scan_or_empty(spark, path, DELISTINGS)) == before


def test_failed_batch_leaves_year_table_unchanged(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "stock_daily")
    path = f"{scratch_dir}/daily"
    before = _rows(upsert_table(spark, raw, path, STOCK_DAILY))
    bad = raw.withColumn("permno", F.col("permno") + 0.5)
    with pytest.raises(Exception, match="lossy cast"):
        upsert_table(spark, bad, path, STOCK_DAILY)
    assert _rows(scan_or_empty(spark, path, STOCK_DAILY)) == before


def test_failed_run_is_logged(spark, small_dir, scratch_dir):
    raw = raw_table(spark, small_dir, "delistings").drop("dlret")
    with pytest.raises(ValueError, match="dlret"):
        ingest_batch(spark, raw, scratch_dir, DELISTINGS)
    log = read_log(spark, f"{scratch_dir}/run_log").collect()
    assert [(r.dataset, r.status) for r in log] == [("equities.delistings", "failed")]
    assert "dlret" in log[0].error_message


def test_absent_table_reads_empty_with_declared_schema(spark, scratch_dir):
    df = scan_or_empty(spark, f"{scratch_dir}/nothing", STOCK_DAILY)
    assert df.count() == 0 and df.schema == STOCK_DAILY.stored_schema


def test_ingest_all_reruns_only_what_is_missing(spark, small_dir, scratch_dir):
    first = {r.dataset: (r.status, r.row_count) for r in ingest_all(spark, small_dir, scratch_dir).collect()}
    assert all(s == "success" for s, _ in first.values())
    n_log = read_log(spark, f"{scratch_dir}/run_log").where(F.col("ticker").isNull()).count()
    again = {r.dataset: (r.status, r.row_count) for r in ingest_all(spark, small_dir, scratch_dir).collect()}
    assert again == first
    assert read_log(spark, f"{scratch_dir}/run_log").where(F.col("ticker").isNull()).count() == n_log


def test_ingest_all_continues_past_a_failed_dataset(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/raw"
    for name in ("stock_daily", "distributions", "delistings", "security_names", "index_spells",
                 "fundamentals_annual", "bond_issues", "bond_trades", "option_quotes", "series_catalog",
                 "series_pages"):
        t = raw_table(spark, small_dir, name)
        if name == "delistings":
            t = t.drop("dlret")  # made incomplete on purpose for this test
        t.write.parquet(f"{data}/{name}.parquet")
    out = {r.dataset: (r.status, r.row_count) for r in ingest_all(spark, data, f"{scratch_dir}/wh").collect()}
    assert out["equities.delistings"] == ("failed", None)
    assert all(s == "success" for d, (s, _) in out.items() if d != "equities.delistings")
    log = read_log(spark, f"{scratch_dir}/wh/run_log").where(F.col("ticker").isNull())
    failed = log.where(F.col("status") == "failed").collect()
    assert [r.dataset for r in failed] == ["equities.delistings"] and "dlret" in failed[0].error_message
