"""Bond arithmetic: yield to maturity from a clean price, solved per trade.

The solve is a vectorised bisection over one Arrow batch of trades at a time (a Pandas UDF);
every other step of the bond jobs is plain DataFrame work.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIODS_PER_YEAR = 2
DAYS_PER_YEAR = 365.25


def clean_price(y: np.ndarray, coupon: np.ndarray, years: np.ndarray) -> np.ndarray:
    """Clean price per 100 of par at annual yield ``y`` (fraction) for a bond paying
    ``coupon`` percent a year in two payments, ``years`` before maturity.

    The next coupon falls ``f`` periods away, ``0 < f <= 1``, and ``n`` coupons remain. With the
    per-period discount factor ``v``, the coupons are worth ``c * v**f * (1 - v**n) / (1 - v)``
    (or ``c * n * v**f`` at zero yield), the principal ``100 * v**(f + n - 1)``; accrued interest,
    the part of the current coupon already earned, is ``(1 - f) * c``. In the last coupon period
    the market discounts by simple interest instead.
    """
    m = PERIODS_PER_YEAR
    t = years * m
    n = np.maximum(np.ceil(t), 1.0)
    f = t - (n - 1)
    c = coupon / m
    v = 1.0 / (1.0 + y / m)
    flat = np.abs(1.0 - v) < 1e-12
    annuity = np.where(flat, n, (1.0 - v ** n) / np.where(flat, 1.0, 1.0 - v))
    coupons = c * v ** f * annuity
    principal = 100.0 * v ** (f + n - 1)
    last = (100.0 + c) / (1 + f * y / m)
    return np.where(t <= 1, last, coupons + principal) - c * (1 - f)


def last_period_yield(price: np.ndarray, coupon: np.ndarray, years: np.ndarray) -> np.ndarray:
    """Annual yield (fraction) in the last coupon period, where the market uses simple interest."""
    m = PERIODS_PER_YEAR
    rest, c = years * m, coupon / m
    return m / rest * ((100.0 + c) / (price + (1 - rest) * c) - 1)


def solve_yield(price: np.ndarray, coupon: np.ndarray, years: np.ndarray, iters: int = 100) -> np.ndarray:
    """Annual yield in percent whose clean price equals ``price``; NaN where the inputs are unusable.

    The price falls as the yield rises, so any positive price has one yield. The search starts
    between -m and m (m payments a year) and doubles the upper end until it holds the solution.
    """
    out = np.full(price.shape, np.nan)
    ok = np.isfinite(price) & np.isfinite(coupon) & np.isfinite(years) & (price > 0) & (years > 0) & (coupon >= 0)
    last = ok & (years * PERIODS_PER_YEAR <= 1)
    out[last] = last_period_yield(price[last], coupon[last], years[last])
    rest = ok & ~last
    p, c, t = price[rest], coupon[rest], years[rest]
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        lo, hi = np.full(p.shape, -float(PERIODS_PER_YEAR)), np.full(p.shape, float(PERIODS_PER_YEAR))
        while (low := clean_price(hi, c, t) > p).any():
            hi = np.where(low, hi * 2, hi)
        for _ in range(iters):
            mid = (lo + hi) / 2
            # near the lower end a long bond's price overflows, which also means "above"
            above = ~(clean_price(mid, c, t) <= p)
            lo, hi = np.where(above, mid, lo), np.where(above, hi, mid)
    out[rest] = (lo + hi) / 2
    return out * 100.0


@F.pandas_udf(T.DoubleType())
def yield_from_price(price: pd.Series, coupon: pd.Series, years: pd.Series) -> pd.Series:
    """Yield to maturity in percent from a clean price in percent of par."""
    y = solve_yield(price.to_numpy(dtype=float, na_value=np.nan), coupon.to_numpy(dtype=float, na_value=np.nan),
                    years.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(y).where(~np.isnan(y), None)


def years_between(start, end):
    return F.datediff(end, start) / DAYS_PER_YEAR


def nearest_maturity(maturities: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each (day, maturity), the treasury quote of that day whose own maturity is nearest.

    ``quotes`` has caldt, tdmat, kycrspid and tdyld, none of them NULL but the yield. Equal distances
    go to the earlier maturity, equal maturities to the smallest id. Wanted maturities and quotes
    are put on one line per day, on which each maturity sees the last quote before and the first
    after it; a day's distinct maturities are few however many bonds trade.
    """
    quote = F.struct("tdmat", "kycrspid", "tdyld")
    offered = quotes.groupBy(F.col("caldt").alias("day"), F.col("tdmat").alias("maturity")).agg(
        F.min_by(quote, "kycrspid").alias("quote"))
    line = maturities.select("day", "maturity").where("maturity is not null").distinct().unionByName(offered, allowMissingColumns=True)
    of_day = Window.partitionBy("day")  # with an order, a frame runs up to all rows of the same maturity
    before = F.last("quote", ignorenulls=True).over(of_day.orderBy("maturity"))
    after = F.last("quote", ignorenulls=True).over(of_day.orderBy(F.desc("maturity")))
    seen = line.withColumns({"before": before, "after": after}).where("quote is null")
    nearer_after = F.col("before").isNull() | (
        F.datediff("after.tdmat", "maturity") < F.datediff("maturity", "before.tdmat"))
    return seen.select("day", "maturity", F.when(nearer_after, F.col("after")).otherwise(F.col("before")).alias("quote"))


def with_interest_dates(rows: DataFrame, day: str, maturity: str = "maturity") -> DataFrame:
    """Add ``half_years``, ``last_interest`` and ``next_interest``: the interest dates around ``day``.

    Interest is paid at maturity and every 6 months before it, on the same day of the month or its last. ``half_years`` numbers
    the payments back from maturity; all are NULL from maturity on.
    """
    day, maturity = F.col(day), F.col(maturity)
    months = 12 * (F.year(maturity) - F.year(day)) + F.month(maturity) - F.month(day)
    paid = lambda number: F.add_months(maturity, -6 * number)
    number = F.floor(months / 6).cast("int")
    rows = rows.withColumn("half_years", F.when(day < maturity, F.when(paid(number) > day, number + 1).otherwise(number)))
    return rows.withColumns({"last_interest": paid(F.col("half_years")), "next_interest": paid(F.col("half_years") - 1)})


def yield_curve(quotes: DataFrame, months: dict[str, int]) -> DataFrame:
    """Yields of each ``caldt`` at constant maturities, each so many months ahead, named by the keys of ``months``.

    A yield is interpolated in days between the nearest maturities around its target day, and NULL beyond the ends.
    """
    points = quotes.where("tdyld is not null and tdmat > caldt").groupBy("caldt", "tdmat").agg(F.avg("tdyld").alias("y"))
    point = F.struct(F.col("tdmat").alias("day"), "y")
    target = {name: F.add_months("caldt", n) for name, n in months.items()}
    around = points.groupBy("caldt").agg(*[
        side(F.when(F.col("tdmat") <= t if side is F.max else F.col("tdmat") >= t, point)).alias(f"{name}_{side.__name__}")
        for name, t in target.items() for side in (F.max, F.min)])

    def at(name: str):
        low, high = F.col(f"{name}_max"), F.col(f"{name}_min")
        part = F.date_diff(target[name], low["day"]) / F.nullif(F.date_diff(high["day"], low["day"]), F.lit(0))
        return F.when(high["day"] == low["day"], low["y"]).otherwise(low["y"] + (high["y"] - low["y"]) * part)

    return around.select("caldt", *[at(name).alias(name) for name in months])
