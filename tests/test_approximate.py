"""Approximate reports stay within their stated error of the exact figures."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlake.plans import bonds, equities
from marketlake.plans.common import raw_table


def test_distinct_securities_within_five_percent(spark, data_dir):
    approx = {r.year: r.n_securities for r in equities.approx_distinct_securities_by_year(spark, data_dir).collect()}
    raw = raw_table(spark, data_dir, "stock_daily")
    exact = {r.year: r.n for r in raw.groupBy(F.year("date").alias("year"))
             .agg(F.count_distinct("permno").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = next(i for i, v in enumerate(values, 1) if v == got)
    hi = max(i for i, v in enumerate(values, 1) if v == got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_return_quantiles_within_rank_error(spark, data_dir):
    m = equities.merged_daily(spark, data_dir).where(F.col("ret").isNotNull())
    by_year = {}
    for r in m.select("year", "ret").collect():
        by_year.setdefault(r.year, []).append(r.ret)
    for r in equities.approx_return_quantiles_by_year(spark, data_dir).collect():
        vals = by_year[r.year]
        assert r.n_returns == len(vals)
        assert _rank_ok(vals, 0.01, r.q01) and _rank_ok(vals, 0.5, r.q50) and _rank_ok(vals, 0.99, r.q99)


def test_top_traded_bonds_meet_the_bounds(spark, data_dir):
    v = bonds.valid_bond_trades(spark, data_dir).withColumn("year", F.year("trd_exctn_dt"))
    exact = {}
    for r in v.groupBy("year", "cusip_id").count().collect():
        exact.setdefault(r.year, {})[r.cusip_id] = r["count"]
    top = {}
    for r in bonds.approx_top_traded_bonds(spark, data_dir).collect():
        top.setdefault(r.year, {})[r.cusip_id] = r.approx_trades
    for year, counts in exact.items():
        n = sum(counts.values())
        got = top[year]
        assert len(got) <= 10
        assert all(c in got for c, k in counts.items() if k > 0.1 * n)
        assert all(abs(got[c] - counts[c]) <= 0.01 * n for c in got)
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        assert all(counts[c] >= tenth - 0.02 * n for c in got)


def test_trade_size_quantiles_within_rank_error(spark, data_dir):
    v = bonds.valid_bond_trades(spark, data_dir).withColumn("year", F.year("trd_exctn_dt"))
    by_year = {}
    for r in v.select("year", "entrd_vol_qt").collect():
        by_year.setdefault(r.year, []).append(r.entrd_vol_qt)
    for r in bonds.approx_trade_size_quantiles(spark, data_dir).collect():
        vals = by_year[r.year]
        assert r.n_trades == len(vals)
        assert _rank_ok(vals, 0.5, r.q50) and _rank_ok(vals, 0.9, r.q90)
