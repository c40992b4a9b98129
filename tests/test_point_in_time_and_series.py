"""Point-in-time laws, page audits, vintage windows, text checks, tickers and the yield solver."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marketlake.datasets import SERIES_PAGES_SCHEMA
from marketlake.functions.text import is_decimal_text, is_iso_date_text
from marketlake.operators.bonds import clean_price, solve_yield
from marketlake.operators.market import ticker_mapping
from marketlake.operators.series import expected_offsets, vintage_windows
from marketlake.plans import equities, series
from marketlake.plans.common import raw_table


def test_members_never_use_a_spell_starting_later(spark, data_dir):
    members = equities.members_as_of(spark, data_dir)
    spells = raw_table(spark, data_dir, "index_spells")
    first_start = spells.groupBy("permno").agg(F.min("start").alias("s0"))
    assert members.join(first_start, "permno").where(F.col("date") < F.col("s0")).count() == 0


def test_names_never_come_from_the_future(spark, data_dir):
    n = equities.names_as_of(spark, data_dir)
    assert n.where(F.col("namedt") > F.col("date")).count() == 0
    assert n.count() == equities.merged_daily(spark, data_dir).count()


def test_series_as_of_uses_no_later_revision(spark, data_dir):
    out = series.series_as_of(spark, data_dir, "2010-06-30")
    assert out.where(F.col("realtime_start") > F.lit(dt.date(2010, 6, 30))).count() == 0


def _pages(spark, rows):
    return spark.createDataFrame(rows, SERIES_PAGES_SCHEMA)


def test_page_offsets_expected_from_count_and_limit(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", "latest", None, 0, 0, 25, t, []), ("B", "latest", None, 0, 25, 25, t, []),
            ("C", "vintage", 0, 0, 26, 25, t, [])]
    got = {(r.series_code, r.page_offset) for r in expected_offsets(_pages(spark, rows)).collect()}
    assert got == {("A", 0), ("B", 0), ("C", 0), ("C", 25)}


def test_vintage_windows_of_4001_dates(spark):
    dates = [(dt.date(1990, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(4001)]
    cat = spark.createDataFrame([("S", dates + dates[:10])], "series_code string, vintage_dates array<string>")
    got = sorted((r.window_no, r.n_dates) for r in vintage_windows(cat).collect())
    assert got == [(0, 2000), (1, 2000), (2, 1)]


def test_number_and_date_text(spark):
    # made-up values covering each rule of the source's number and date formats
    vals = ["1.5", "-2", "+.5", "3.", "1e-3", "2E+10", " 1", "1,000", "#N/A", "NaN", "1.2.3", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.ok for r in df.select("v", is_decimal_text(F.col("v")).alias("ok")).collect()}
    assert [v for v in vals if got[v]] == ["1.5", "-2", "+.5", "3.", "1e-3", "2E+10"]
    dates = ["2024-02-29", "2023-02-29", "9999-12-31", "2024-1-05", "20240105", "2024-13-01"]
    dd = spark.createDataFrame([(v,) for v in dates], "v string")
    ok = {r.v: r.ok for r in dd.select("v", is_iso_date_text(F.col("v")).alias("ok")).collect()}
    assert [v for v in dates if ok[v]] == ["2024-02-29", "9999-12-31"]


def test_ticker_suffix_only_at_the_end(spark):
    df = spark.createDataFrame([("AAPL.US_old",), ("A_old.US",), ("ABC.US",), (None,), ("AAPL.US_old",)], "ticker string")
    got = {r.raw_ticker: (r.ticker, r.is_delisted) for r in ticker_mapping(df).collect()}
    assert got == {"AAPL.US_old": ("AAPL.US", True), "A_old.US": ("A_old.US", False), "ABC.US": ("ABC.US", False)}


def test_yield_solve_round_trips_the_price():
    rng = np.random.default_rng(7)
    y = rng.uniform(0.0, 0.15, 500)
    c = rng.uniform(0.0, 12.0, 500)
    t = rng.uniform(0.05, 30.0, 500)
    price = clean_price(y, c, t)
    solved = solve_yield(price, c, t) / 100.0
    assert np.allclose(solved, y, atol=1e-9)


def test_yield_solver_matches_brute_force_coupon_sum():
    y, c, t = np.array([0.05]), np.array([6.0]), np.array([3.3])
    n = int(np.ceil(t[0] * 2))
    f = t[0] * 2 - (n - 1)
    v = 1 / (1 + y[0] / 2)
    brute = sum(3.0 * v ** (f + k) for k in range(n)) + 100 * v ** (f + n - 1) - 3.0 * (1 - f)
    assert np.isclose(clean_price(y, c, t)[0], brute)


def test_unsolvable_inputs_give_null():
    out = solve_yield(np.array([0.0, 100.0, np.nan]), np.array([5.0, 5.0, 5.0]), np.array([1.0, -1.0, 2.0]))
    assert np.isnan(out).all()


def test_dyadic_blocks_cover_each_range_exactly(spark):
    from marketlake.operators.series import dyadic_blocks

    rng = np.random.default_rng(11)
    ranges = [(int(a), int(a + w)) for a, w in zip(rng.integers(0, 200000, 300), rng.integers(0, 5000, 300))]
    ranges += [(0, 0), (5, 5), (7, 8), (1, 2**19 - 2)]
    df = spark.createDataFrame(ranges, "lo long, hi long")
    for r in df.select("lo", "hi", dyadic_blocks(F.col("lo"), F.col("hi")).alias("b")).collect():
        covered = []
        for b in r.b:
            covered.extend(range(b.block << b.level, (b.block + 1) << b.level))
        assert sorted(covered) == list(range(r.lo, r.hi + 1))
        assert all(sum(1 for b in r.b if b.level == lvl) <= 2 for lvl in range(20))


def test_realtime_panel_on_hand_built_revisions(spark):
    from marketlake.operators.series import realtime_panel

    d = dt.date.fromisoformat
    catalog = spark.createDataFrame(
        [("S", ["2020-01-10", "2020-02-10", "2020-03-10", "2020-04-10"])], "series_code string, vintage_dates array<string>")
    rev = spark.createDataFrame([
        ("S", d("2019-12-31"), 1.0, d("2020-01-10"), d("2020-02-09")),
        ("S", d("2019-12-31"), 1.5, d("2020-02-10"), d("9999-12-31")),
        ("S", d("2020-01-31"), 2.0, d("2020-02-10"), d("2020-03-09")),  # withdrawn by a gap
        ("S", d("2020-03-31"), 3.0, d("2020-04-10"), d("9999-12-31")),
    ], "series_code string, date date, value double, realtime_start date, realtime_end date")
    got = sorted(tuple(r) for r in realtime_panel(rev, catalog).collect())
    assert got == [("S", d("2020-01-10"), d("2019-12-31"), 1.0), ("S", d("2020-02-10"), d("2020-01-31"), 2.0),
                   ("S", d("2020-03-10"), d("2019-12-31"), 1.5), ("S", d("2020-04-10"), d("2020-03-31"), 3.0)]


def test_chunked_rolling_window_equals_brute_force(spark):
    from statistics import stdev

    from marketlake.operators.returns import rolling_volatility

    rng = np.random.default_rng(5)
    rows = []
    # one security trading once a year for 30 years, so a window reaches back many years;
    # one dense security; one with a NULL return among its rows
    for k in range(30):
        rows.append((1, dt.date(1990 + k, 6, 1), float(rng.normal(0, 0.02))))
    for k in range(400):
        rows.append((2, dt.date(2000, 1, 3) + dt.timedelta(days=k), float(rng.normal(0, 0.02))))
    rows.append((3, dt.date(2001, 1, 2), None))
    rows += [(3, dt.date(2001, 1, 3) + dt.timedelta(days=k), 0.01 * k) for k in range(6)]
    df = spark.createDataFrame(rows, "permno int, date date, ret double")
    got = {(r.permno, r.date): (r.n_obs, r.vol_5d) for r in rolling_volatility(df, 5, 3).collect()}
    by_sec = {}
    for p, d, r in sorted(rows, key=lambda x: (x[0], x[1])):
        by_sec.setdefault(p, []).append((d, r))
    for p, hist in by_sec.items():
        for i, (d, _) in enumerate(hist):
            vals = [r for _, r in hist[max(0, i - 4): i + 1] if r is not None]
            n, v = got[(p, d)]
            assert n == len(vals)
            if len(vals) >= 3:
                assert np.isclose(v, stdev(vals))
            else:
                assert v is None


def test_split_check_reaches_across_years(spark):
    from marketlake.operators.returns import split_factor_check

    d = dt.date
    daily = spark.createDataFrame([(1, d(2001, 12, 28), 4.0), (1, d(2004, 1, 5), None), (1, d(2004, 3, 1), 2.0)],
                                  "permno int, date date, cfacshr double")
    splits = spark.createDataFrame([
        (1, d(2002, 6, 3), 5000, 1.0),   # year with no daily rows: before 2001, after 2004
        (1, d(2004, 1, 5), 5001, 1.0),   # same day as a daily row: after is that row (NULL factor)
        (1, d(2004, 3, 2), 5002, 1.0),   # after the last row: no after
        (1, d(2000, 1, 3), 5003, 1.0),   # before the first row: no before
    ], "permno int, date date, distcd int, facshr double")
    got = {r.distcd: (r.cfacshr_before, r.cfacshr_after, r.consistent)
           for r in split_factor_check(splits, daily).collect()}
    assert got == {5000: (4.0, None, None), 5001: (4.0, None, None), 5002: (2.0, None, None),
                   5003: (None, 4.0, None)}
