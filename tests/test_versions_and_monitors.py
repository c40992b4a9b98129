"""Histories, differences, coverage summaries, adjusted prices and monitoring streams on small invented rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from marketlake.datasets import DISTRIBUTIONS, SERIES_VINTAGES, STOCK_DAILY
from marketlake.operators.market import event_adjusted_prices
from marketlake.operators.point_in_time import membership_changes
from marketlake.operators.series import stitched_revisions
from marketlake.plans import ingest, stored
from marketlake.sources.parquet import scan_or_empty, upsert_table
from tests.compare import rows_of

DAY = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
RAW = "permno int, date date, ret double, retx double, prc double, vol double, shrout double, cfacshr double, batch_no int, row_seq long"


def same_rows(a, b):
    return sorted(rows_of(a.toPandas()), key=repr) == sorted(rows_of(b.toPandas()), key=repr)


def test_two_splits_and_a_dividend(spark):
    """100 shares at 80 become 200 at 40 and then 20 at 400; between them each pays 10."""
    prices = {0: 80.0, 1: 40.0, 2: -40.0, 4: 30.0, 5: 300.0, 6: None}
    daily = spark.createDataFrame([(1, DAY(n), None, None, p, None, None, None) for n, p in prices.items()] + [(2, DAY(0), None, None, 7.0, None, None, None)],
                                  STOCK_DAILY.schema)
    events = [(1, DAY(1), 5523, None, 1.0, 1.0), (1, DAY(3), 1232, 10.0, None, 0.0), (1, DAY(5), 5523, 0.0, -0.9, -0.9),
              (1, DAY(0), 1232, 5.0, 0.0, 0.0), (1, DAY(9), 1232, 900.0, 0.0, 0.0), (3, DAY(1), 5523, None, 1.0, 1.0)]
    got = {(r.permno, r.date): r for r in event_adjusted_prices(daily, spark.createDataFrame(events, DISTRIBUTIONS.schema)).collect()}
    adjusted = [got[1, DAY(n)].adj_prc for n in prices]
    assert adjusted == pytest.approx([400.0, 400.0, 400.0, 300.0, 300.0, None])
    assert [got[1, DAY(n)].dividend_factor for n in prices] == pytest.approx([0.75, 0.75, 0.75, 1, 1, 1])
    assert got[1, DAY(0)].total_prc == pytest.approx(300.0) and (got[2, DAY(0)].adj_prc, got[2, DAY(0)].total_prc) == (7.0, 7.0)


def loads(spark, *rows):
    """(batch, permno, day, ret) in order of arrival."""
    return spark.createDataFrame([(p, DAY(d), ret, None, 1.0, 1.0, 1.0, 1.0, b, i) for i, (b, p, d, ret) in enumerate(rows)], RAW)


ROWS = [(0, 1, 0, 0.1), (0, 1, 400, 0.1), (0, 2, 0, None), (1, 1, 0, 0.1), (1, 1, 400, 0.3), (1, 1, 400, 0.2), (3, 1, 400, 0.1), (3, 3, 0, 0.5),
        (4, 2, 0, 0.0), (5, 2, 0, None)]


def test_history_gives_the_table_after_any_batch(spark, scratch_dir):
    at_once = stored.add_to_history(spark, loads(spark, *ROWS), f"{scratch_dir}/at-once")
    for batch, rows in itertools.groupby(ROWS, key=lambda r: r[0]):
        for _ in range(2):  # applying a batch again changes nothing
            one_by_one = stored.add_to_history(spark, loads(spark, *rows), f"{scratch_dir}/one-by-one") if (rows := list(rows)) else one_by_one
    assert same_rows(at_once, one_by_one)
    assert sorted((r.from_batch, r.to_batch) for r in at_once.where(f"permno = 1 and date = '{DAY(400)}'").collect()) == [(0, 1), (1, 3), (3, None)]
    for batch in range(6):
        upto = loads(spark, *ROWS).where(F.col("batch_no") <= batch)
        assert same_rows(stored.daily_as_of_batch(spark, f"{scratch_dir}/at-once", batch), upsert_table(spark, upto, f"{scratch_dir}/b{batch}", STOCK_DAILY))


def test_differences_of_two_tables(spark, scratch_dir):
    old = [(0, p, d, 0.1) for p in (1, 2, 200, 300) for d in (0, 1, 400)]
    new = [r for r in old if r[1:3] != (2, 1)] + [(1, 200, 400, None), (1, 999, 800, 0.1)]
    for name, rows in (("old", old), ("new", new)):
        upsert_table(spark, loads(spark, *rows), f"{scratch_dir}/{name}", STOCK_DAILY)
    found = lambda a, b: {(r.permno, r.date): (r.change, r.changed_columns) for r in stored.differing_rows(spark, f"{scratch_dir}/{a}", f"{scratch_dir}/{b}").collect()}
    assert found("old", "new") == {(2, DAY(1)): ("removed", None), (200, DAY(400)): ("changed", "ret"), (999, DAY(800)): ("added", None)}
    assert found("new", "old") == {(2, DAY(1)): ("added", None), (200, DAY(400)): ("changed", "ret"), (999, DAY(800)): ("removed", None)}
    assert found("old", "old") == {}


def test_coverage_is_renewed_for_touched_years_only(spark, scratch_dir, monkeypatch):
    first = loads(spark, *[(0, p, d, 0.1) for p in range(500) for d in (0, 400)])
    second = loads(spark, *[(1, p, 401, 0.1) for p in range(400, 900)])
    stored.ingest_with_coverage(spark, first, scratch_dir, STOCK_DAILY)
    read, renewed = ingest.upsert_table, []
    monkeypatch.setattr(stored, "upsert_table", lambda s, b, *more: (renewed.extend(r.year for r in b.collect()), read(s, b, *more))[1])
    stored.ingest_with_coverage(spark, second, scratch_dir, STOCK_DAILY)
    stored.ingest_with_coverage(spark, second, scratch_dir, STOCK_DAILY)
    assert renewed == [2021, 2021]
    got = {r.year: r for r in stored.coverage_report(spark, scratch_dir).collect()}
    assert [(got[y].n_rows, got[y].first_date, got[y].last_date) for y in (2020, 2021)] == [(500, DAY(0), DAY(0)), (1000, DAY(400), DAY(401))]
    for estimate, exact in ((got[2020].n_entities, 500), (got[2021].n_entities, 900), (got[2020].n_entities_to_date, 500), (got[2021].n_entities_to_date, 900)):
        assert abs(estimate - exact) <= 0.05 * exact


def test_sketched_counts_of_the_given_tables(spark, data_dir):
    for row in stored.coverage_by_year(spark, data_dir).where("dataset = 'fixed_income.trades'").collect():
        trades = spark.read.parquet(f"{data_dir}/bond_trades.parquet")
        exact = lambda when: trades.where(when).select("cusip_id").distinct().count()
        for estimate, n in ((row.n_entities, exact(F.year("trd_exctn_dt") == row.year)), (row.n_entities_to_date, exact(F.year("trd_exctn_dt") <= row.year))):
            assert abs(estimate - n) <= 0.05 * n


def test_membership_sweep(spark):
    spells = [(1, 0, 9), (1, 5, 12), (1, 13, 20), (1, 22, None), (1, 22, None), (2, 0, None), (3, 5, 4), (4, 10, 12), (5, 13, 13)]
    table = spark.createDataFrame([(p, DAY(a), None if b is None else DAY(b)) for p, a, b in spells], "permno int, start date, ending date")
    got = {r.date: (r.n_members, r.n_joined, r.n_left) for r in membership_changes(table).collect()}
    expected, before = {}, set()
    for n in range(40):
        now = {p for p, a, b in spells if a <= n and (b is None or n <= b)}
        if now != before:
            expected[DAY(n)] = (len(now), len(now - before), len(before - now))
        before = now
    assert got == expected


def test_stitched_revisions(spark):
    end = dt.date(9999, 12, 31)
    revisions = [(0, 9, 1.0), (10, 19, 1.0), (20, 29, 2.0), (25, 26, 3.0), (31, 40, 2.0), (41, None, 2.0), (50, 45, 9.0)]
    rows = [("X", DAY(0), DAY(a), end if b is None else DAY(b), v, "x", "The X", "macro.rates") for a, b, v in revisions]
    got = sorted((r.valid_from, r.valid_to, r.value) for r in stitched_revisions(spark.createDataFrame(rows, SERIES_VINTAGES.schema)).collect())
    assert got == [(DAY(0), DAY(19), 1.0), (DAY(20), DAY(24), 2.0), (DAY(25), DAY(26), 3.0), (DAY(27), DAY(29), 2.0), (DAY(31), end, 2.0)]


AT = lambda minute: dt.datetime(2024, 3, 10, 1, 0) + dt.timedelta(minutes=minute)
