"""Interest dates, yield curves and factor premia on small invented rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketlake.operators.bonds import with_interest_dates, yield_curve
from marketlake.plans import integrity
from marketlake.plans.research import monthly_premia

D = dt.date


def test_interest_is_paid_every_half_year_back_from_maturity(spark):
    cases = [(D(2020, 8, 31), D(2019, 2, 27), D(2018, 8, 31), D(2019, 2, 28)), (D(2020, 8, 31), D(2019, 2, 28), D(2019, 2, 28), D(2019, 8, 31)),
             (D(2020, 8, 15), D(2020, 8, 14), D(2020, 2, 15), D(2020, 8, 15)), (D(2020, 8, 15), D(2020, 8, 15), None, None), (None, D(2020, 1, 1), None, None)]
    rows = with_interest_dates(spark.createDataFrame([c[:2] for c in cases], "maturity date, day date"), "day").collect()
    assert [(r.last_interest, r.next_interest) for r in rows] == [c[2:] for c in cases]


def test_yields_are_interpolated_and_never_extended(spark):
    day = D(2020, 11, 30)
    quotes = [(day, D(2021, 2, 28), 1.0), (day, D(2021, 2, 28), 3.0), (day, D(2022, 11, 20), 4.0), (day, D(2022, 12, 20), 7.0), (day, day, 99.0), (day, D(2040, 1, 1), None)]
    row = yield_curve(spark.createDataFrame(quotes, "caldt date, tdmat date, tdyld double"), {"quarter": 3, "two_years": 24, "ten_years": 120}).first()
    assert (row.quarter, row.two_years, row.ten_years) == (2.0, pytest.approx(5.0), None)


def test_premia_are_those_of_least_squares(spark):
    rng, months, securities = np.random.default_rng(5), 30, 12
    returns = {(p, t): float(r) for (p, t), r in np.ndenumerate(rng.normal(0, 0.1, (securities, months))) if not (p == 3 and t == 20)}
    caps = {k: float(np.exp(rng.normal(10, 1))) for k in returns}
    caps[5, 15] = 0.0
    month = lambda t: D(2000 + t // 12, t % 12 + 1, 1)
    got = monthly_premia(spark.createDataFrame([(p, month(t), r) for (p, t), r in returns.items()], "permno int, month date, ret_month double"),
                         spark.createDataFrame([(month(t), p, c) for (p, t), c in caps.items()], "month date, permno int, market_cap double")).collect()
    got = {r.month: (r.constant, r["size"], r.momentum) for r in got}
    for held in range(12, months):
        known = [p for p in range(securities) if all((p, t) in returns for t in range(held - 12, held + 1)) and caps[p, held - 1] > 0]
        x = [[1, np.log(caps[p, held - 1]), np.prod([1 + returns[p, t] for t in range(held - 12, held - 1)]) - 1] for p in known]
        assert got.pop(month(held)) == pytest.approx(tuple(np.linalg.lstsq(np.array(x), np.array([returns[p, held] for p in known]), rcond=None)[0]), rel=1e-6)
    assert not got


def test_rows_that_break_a_rule_are_stored(spark, odd_dir, scratch_dir):
    for name, spec in integrity.AUDITED.items():
        integrity.ingest_batch(spark, integrity.raw_table(spark, odd_dir, name), f"{scratch_dir}/tables", spec)
    result = {r.check_name: r.n_failed for r in integrity.audit_warehouse(spark, f"{scratch_dir}/tables", f"{scratch_dir}/findings").collect()}
    assert len(result) == 8 and sum(result.values()) > 0
    for name, n in result.items():
        _, failing = integrity.broken_rules(spark, f"{scratch_dir}/tables")[name]
        assert spark.read.schema(failing.schema).parquet(f"{scratch_dir}/findings/{name}").exceptAll(failing).count() == 0 and failing.count() == n
