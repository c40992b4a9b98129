"""Stored tables survive failing writes, and ingests take every new batch and every observation."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.datasets import SERIES_CATALOG_SCHEMA, SERIES_LATEST, SERIES_PAGES_SCHEMA, DELISTINGS, INDEX_SPELLS, SECURITY_NAMES, STOCK_DAILY
from marketlake.functions.casts import guarded_cast
from marketlake.functions.text import is_decimal_text
from marketlake.operators.bonds import clean_price, solve_yield
from marketlake.operators.returns import rolling_beta, size_deciles
from marketlake.plans import bonds, ingest, research
from marketlake.plans.runlog import log_daily_load
from marketlake.plans.series import latest_rows
from marketlake.sources import parquet
from marketlake.streaming import jobs

DAY = dt.date(2020, 1, 1)


def delistings(spark, *permnos):
    return spark.createDataFrame([(p, DAY, 500, 0.1, 1.0) for p in permnos], DELISTINGS.schema)


def daily(spark, *rows):
    return spark.createDataFrame([(p, dt.date(y, 1, 2), ret, ret, 1.0, 1.0, 1.0, 1.0, 0, i) for i, (p, y, ret) in enumerate(rows)],
                                 "permno int, date date, ret double, retx double, prc double, vol double, shrout double, "
                                 "cfacshr double, batch_no int, row_seq long")


def rows_at(spark, path, spec):
    return sorted(map(tuple, parquet.scan_or_empty(spark, path, spec).select(*spec.columns).collect()))


@pytest.mark.parametrize("failing", range(1, 8))
@pytest.mark.parametrize("spec", [DELISTINGS, STOCK_DAILY], ids=["single", "years"])
def test_a_failing_rename_leaves_the_old_rows(spark, scratch_dir, monkeypatch, spec, failing):
    path = f"{scratch_dir}/table"
    make = (lambda *p: delistings(spark, *p)) if spec is DELISTINGS else (lambda *p: daily(spark, *[(x, 2000 + x % 3, 0.5 * len(p)) for x in p]))
    parquet.upsert_table(spark, make(1, 2), path, spec)
    before, calls, rename = rows_at(spark, path, spec), [0], parquet.rename

    def sometimes(spark_, old, new):
        calls[0] += 1
        if calls[0] == failing:
            raise OSError("no such luck")
        rename(spark_, old, new)

    monkeypatch.setattr(parquet, "rename", sometimes)
    try:
        parquet.upsert_table(spark, make(1, 2, 3), path, spec)
        failed = False
    except OSError:
        failed = True
    monkeypatch.setattr(parquet, "rename", rename)
    now = rows_at(spark, path, spec)
    if failed:
        assert {r[:2] for r in before} <= {r[:2] for r in now}
        assert now == before or calls[0] >= 3  # the last rename only puts the old version away
    parquet.upsert_table(spark, make(1, 2, 3), path, spec)
    assert len(rows_at(spark, path, spec)) == 3


@pytest.mark.parametrize("spec", [DELISTINGS, STOCK_DAILY], ids=["single", "years"])
def test_reads_between_all_renames_see_whole_versions(spark, scratch_dir, monkeypatch, spec):
    path, rename, seen = f"{scratch_dir}/table", parquet.rename, []
    keys = lambda: {r[0] for r in rows_at(spark, path, spec)}
    make = (lambda *p: delistings(spark, *p)) if spec is DELISTINGS else (lambda *p: daily(spark, *[(x, 2000 + x % 3, 0.5 * len(p)) for x in p]))
    parquet.upsert_table(spark, make(1, 2, 3), path, spec)

    def watched(spark_, old, new):
        seen.append(keys())
        rename(spark_, old, new)
        seen.append(keys())

    monkeypatch.setattr(parquet, "rename", watched)
    parquet.upsert_table(spark, make(1, 2, 3, 4, 5), path, spec)
    assert len(seen) >= 6 and all({1, 2, 3} <= s <= {1, 2, 3, 4, 5} for s in seen)
    assert keys() == {1, 2, 3, 4, 5} and len(rows_at(spark, path, spec)) == 5


def test_a_run_that_died_between_renames_is_put_right(spark, scratch_dir):
    for spec, part, batch in ((DELISTINGS, "", delistings(spark, 1)), (STOCK_DAILY, "/year=2001", daily(spark, (1, 2001, 0.5)))):
        path = f"{scratch_dir}/{spec.name}"
        parquet.upsert_table(spark, batch, path, spec)
        before = rows_at(spark, path, spec)
        os.makedirs(os.path.dirname(f"{scratch_dir}/_held/{spec.name}{part}"), exist_ok=True)
        os.rename(path + part, f"{scratch_dir}/_held/{spec.name}{part}")
        assert rows_at(spark, path, spec) == before and len(before) == 1
        assert not os.path.exists(path + part)  # reading moves nothing
        parquet.upsert_table(spark, batch, path, spec)
        assert rows_at(spark, path, spec) == before and os.path.exists(path + part)


def series_tables(spark, folder, pages):
    """One series of invented values; each page is (fetched day, {date: value})."""
    data = [("X", "latest", None, 0, 2, 100, dt.datetime(2024, 1, fetched), [(d, v, "2024-01-01", "2024-01-01") for d, v in obs.items()])
            for fetched, obs in pages]
    spark.createDataFrame(data, SERIES_PAGES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/series_pages.parquet")
    catalog = [("X", "fx.spot", "x", "The X", "D", "u", None), ("Y", "macro.rates", "y", "The Y", "D", "u", ["2024-01-01"])]
    spark.createDataFrame(catalog, SERIES_CATALOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/series_catalog.parquet")
    return spark.read.schema(SERIES_PAGES_SCHEMA).parquet(f"{folder}/series_pages.parquet")


def test_a_new_fetch_keeps_other_dates(spark, scratch_dir):
    fetches = [(1, {"2020-01-01": "1", "2020-01-02": "2"}), (2, {"2020-01-02": "3", "2020-01-03": "4"}), (3, {"2020-01-03": "."})]
    expected = [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 3.0), (dt.date(2020, 1, 3), 4.0)]
    pages = series_tables(spark, scratch_dir, fetches)
    catalog = spark.read.parquet(f"{scratch_dir}/series_catalog.parquet")
    at_once = latest_rows(pages, catalog)[0]
    assert sorted((r.date, r.value) for r in at_once.collect()) == expected
    for n, fetch in enumerate(fetches):
        series_tables(spark, f"{scratch_dir}/one{n}", [fetch])
        stored = ingest.ingest_series_latest(spark, f"{scratch_dir}/one{n}", f"{scratch_dir}/wh")
    assert sorted((r.date, r.value) for r in stored.collect()) == expected
    for n in range(3):
        spark.read.parquet(f"{scratch_dir}/one{n}/series_pages.parquet").write.mode("append").parquet(f"{scratch_dir}/landing")
        jobs.series_pages_latest(spark, f"{scratch_dir}/landing", catalog, f"{scratch_dir}/stream", f"{scratch_dir}/ckpt").awaitTermination()
    streamed = lambda: sorted((r.date, r.value) for r in jobs.read_series_tables(spark, f"{scratch_dir}/stream", ["fx.spot"]).collect())
    assert streamed() == expected
    jobs.merge_series_tables(spark, f"{scratch_dir}/stream", catalog)
    stored = parquet.scan_or_empty(spark, f"{scratch_dir}/stream/fx.spot", SERIES_LATEST)
    assert streamed() == sorted((r.date, r.value) for r in stored.collect()) == expected
    series_tables(spark, f"{scratch_dir}/bad", [(9, {"2020-01-01": "#N/A"})]).write.mode("append").parquet(f"{scratch_dir}/landing")
    jobs.series_pages_latest(spark, f"{scratch_dir}/landing", catalog, f"{scratch_dir}/stream", f"{scratch_dir}/ckpt").awaitTermination()
    assert streamed() == []  # withdrawn at once, and its rows go with the next merge
    jobs.merge_series_tables(spark, f"{scratch_dir}/stream", catalog)
    assert parquet.scan_or_empty(spark, f"{scratch_dir}/stream/fx.spot", SERIES_LATEST).count() == 0


def test_malformed_text_in_an_older_copy_counts_too(spark, scratch_dir):
    pages = series_tables(spark, scratch_dir, [(1, {"2020-01-01": "#N/A"}), (2, {"2020-01-01": "5"})])
    rows, bad = latest_rows(pages, spark.read.parquet(f"{scratch_dir}/series_catalog.parquet"))
    assert rows.count() == 0 and [r.series_code for r in bad.collect()] == ["X"]


def test_ingest_all_takes_new_batches_and_isolates_failures(spark, scratch_dir, monkeypatch):
    raw, wh = f"{scratch_dir}/raw", f"{scratch_dir}/wh"
    series_tables(spark, raw, [(1, {"2020-01-01": "1"})])
    daily(spark, (1, 2001, 0.5)).write.parquet(f"{raw}/stock_daily.parquet")
    log_daily_load(spark, daily(spark, (1, 2001, 0.5)), ingest.log_path(wh))
    outcome = lambda: {r.dataset: (r.status, r.row_count) for r in ingest.ingest_all(spark, raw, wh).collect()}
    first = outcome()
    assert first["equities.daily"] == ("success", 1)  # a logged load is no ingest
    assert first["fx.spot"] == ("success", 1) and first["equities.events"] == ("failed", None)
    log = ingest.read_log(spark, ingest.log_path(wh))
    assert log.where("dataset = 'equities.events' and status = 'failed'").count() == 1
    daily(spark, (1, 2001, 0.5), (2, 2001, 0.1)).write.mode("append").parquet(f"{raw}/stock_daily.parquet")
    upsert, written = parquet.upsert_table, []

    def not_fx(spark_, batch, path, spec):
        written.append(path.rpartition("/")[2])
        if path.endswith("/fx.spot"):
            raise OSError("disk full")
        return upsert(spark_, batch, path, spec)

    monkeypatch.setattr(ingest, "upsert_table", not_fx)
    assert outcome()["equities.daily"] == ("success", 2) and "fx.spot" not in written
    series_tables(spark, raw, [(2, {"2020-01-02": "1"})])
    third = outcome()
    assert third["fx.spot"] == ("failed", None) and third["macro.rates"] == ("success", 0) and third["equities.daily"] == ("success", 2)


def test_appended_log_entries_are_those_of_the_call(spark, scratch_dir):
    load = daily(spark, (1, 2001, 0.5), (1, 2002, 0.5), (2, 2001, 0.1))
    for _ in range(2):
        entries = log_daily_load(spark, load, f"{scratch_dir}/log").collect()
        assert sorted((r.permno, r.row_count) for r in entries) == [(1, 2), (2, 1)]


def test_text_and_casts_are_exact(spark):
    texts = spark.createDataFrame([("1.5",), ("1.5\n",), ("",), ("1e5",)], "t string")
    assert [r[0] for r in texts.select(is_decimal_text(F.col("t"))).collect()] == [True, False, False, True]
    longs = spark.createDataFrame([(2**53,), (-5,), (2**60,)], "n long")
    cast = lambda df: df.select(guarded_cast(F.col("n"), df.schema["n"].dataType, STOCK_DAILY.schema["ret"].dataType, "n")).collect()
    assert [r[0] for r in cast(longs)] == [2.0**53, -5.0, 2.0**60]
    with pytest.raises(Exception, match="lossy cast"):
        cast(spark.createDataFrame([(2**53 + 1,)], "n long"))


def test_a_day_without_par_has_no_average_price(spark, scratch_dir):
    trade = ("C", DAY, "10:00:00", 0.0, 99.0, None, "B", None, "T", 1)
    schema = "cusip_id string, trd_exctn_dt date, trd_exctn_tm string, entrd_vol_qt double, rptd_pr double, yld_pt double, side string, " \
             "asof_cd string, trc_st string, msg_seq long"
    spark.createDataFrame([trade], schema).write.parquet(f"{scratch_dir}/bond_trades.parquet")
    (row,) = bonds.bond_daily_vwap(spark, scratch_dir).collect()
    assert row.vwap is None and row.n_trades == 1


def test_every_price_has_a_yield():
    price, coupon, years = np.array([50.0, 100.0, 80.0, 0.5, 400.0]), np.array([5.0, 4.0, 0.0, 9.0, 3.0]), np.array([0.05, 250.0, 250.0, 3.0, 1.2])
    y = solve_yield(price, coupon, years)
    assert np.isfinite(y).all() and np.allclose(clean_price(y / 100, coupon, years), price, rtol=1e-6)
    assert np.isnan(solve_yield(np.array([0.0, np.nan]), np.array([1.0, 1.0]), np.array([1.0, 1.0]))).all()


def test_beta_of_a_constant_market_is_null(spark):
    rows = [(1, DAY + dt.timedelta(i), 0.01 * (i % 5)) for i in range(60)]
    held = spark.createDataFrame(rows, "permno int, date date, ret double")
    market = spark.createDataFrame([(d, 0.1 if i < 30 else 0.01 * (i % 7)) for i, (_, d, _) in enumerate(rows)], "date date, ew_ret double")
    got = [r.beta for r in rolling_beta(held, market, 20, 5).orderBy("date").collect()]
    r, m = np.array([x[2] for x in rows]), np.array([0.1 if i < 30 else 0.01 * (i % 7) for i in range(60)])
    assert got[:30] == [None] * 30
    for i in range(31, 60):
        low = max(0, i - 19)
        assert np.isclose(got[i], np.cov(r[low:i + 1], m[low:i + 1])[0, 1] / np.var(m[low:i + 1], ddof=1))


def test_an_infinite_return_leaves_beta_with_its_window(spark):
    rng = np.random.default_rng(4)
    r, m = rng.normal(0, 0.01, 90), rng.normal(0, 0.01, 90)
    r[7], r[40] = np.inf, 1e9
    held = spark.createDataFrame([(1, DAY + dt.timedelta(i), float(x)) for i, x in enumerate(r)], "permno int, date date, ret double")
    market = spark.createDataFrame([(DAY + dt.timedelta(i), float(x)) for i, x in enumerate(m)], "date date, ew_ret double")
    got = [x.beta for x in rolling_beta(held, market, 20, 5).orderBy("date").collect()]
    for i in [*range(4, 7), *range(27, 90)]:
        low = max(0, i - 19)
        assert np.isclose(got[i], np.cov(r[low:i + 1], m[low:i + 1])[0, 1] / np.var(m[low:i + 1], ddof=1), rtol=1e-9)


def test_the_research_panel_replaces_the_one_before(spark, scratch_dir):
    daily(spark, (1, 2001, 0.5), (1, 2002, 0.1), (2, 2002, 0.2)).write.parquet(f"{scratch_dir}/stock_daily.parquet")
    delistings(spark).write.parquet(f"{scratch_dir}/delistings.parquet")
    spark.createDataFrame([], SECURITY_NAMES.schema).write.parquet(f"{scratch_dir}/security_names.parquet")
    for first, years in ((2001, [2001, 2002]), (2002, [2002]), (2005, [])):
        spells = spark.createDataFrame([(1, dt.date(first, 1, 1), None)], INDEX_SPELLS.schema)
        spells.write.mode("overwrite").parquet(f"{scratch_dir}/index_spells.parquet")
        panel = research.build_research_panel(spark, scratch_dir, f"{scratch_dir}/out/panel")
        assert sorted(r.year for r in panel.collect()) == years


def test_deciles_rank_across_value_ranges(spark):
    rows = [(p, DAY, float(v), 1.0) for p, v in enumerate([0, 0, 1, 1, 5, 9, 80, 700, 700, 6000, 1e9])]
    got = {r.permno: r.decile for r in size_deciles(spark.createDataFrame(rows, "permno int, date date, prc double, shrout double")).collect()}
    assert got == {p: 10 * p // len(rows) + 1 for p in range(len(rows))}
