"""Reading rules of the stored market fields: signed prices, split factors, delisting returns,
bond trade status, tickers and corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import strip_delisted_suffix


def decode_prices(daily: DataFrame) -> DataFrame:
    """True price, midpoint flag, dividend part of the return and market capitalisation.

    A negative ``prc`` is a bid/ask midpoint, so the price is its absolute value; ``ret``
    includes dividends and ``retx`` does not; ``shrout`` is in thousands of shares.
    """
    price = F.abs("prc")
    return daily.select(
        "permno", "date",
        price.alias("price"),
        (F.col("prc") < 0).alias("is_midpoint"),
        (F.col("ret") - F.col("retx")).alias("div_return"),
        (price * F.col("shrout") * 1000).alias("market_cap"),
    )


def split_adjust(daily: DataFrame) -> DataFrame:
    """Shares, volume and price on a split-consistent basis via the cumulative share factor."""
    f = F.col("cfacshr")
    return daily.select(
        "permno", "date",
        F.when(f != 0, F.abs("prc") / f).alias("adj_prc"),
        (F.col("vol") * f).alias("adj_vol"),
        (F.col("shrout") * f).alias("adj_shrout"),
    )


def combine_returns(ret, dlret):
    """Compound a daily and a delisting return; either alone when the other is missing."""
    return (F.when(ret.isNotNull() & dlret.isNotNull(), (1 + ret) * (1 + dlret) - 1)
            .otherwise(F.coalesce(ret, dlret)))


def delisting_adjusted_returns(daily: DataFrame, delistings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per security-day in the daily table or the delisting table, with ``ret_adj``.

    Both inputs hold one row per key. The merge of the daily table has already dealt its rows out
    by (permno, date), and the full outer join on that key uses the same partitioning. ``carry``
    names daily columns to keep alongside (NULL on delisting-only rows).
    """
    d = delistings.select("permno", F.col("dlstdt").alias("date"), "dlret")
    m = daily.select("permno", "date", "ret", *carry, F.lit(True).alias("_m"))
    both = m.join(d, ["permno", "date"], "full").withColumn("from_delisting", F.col("_m").isNull())
    return both.select("permno", "date", "ret", "dlret",
                       combine_returns(F.col("ret"), F.col("dlret")).alias("ret_adj"), "from_delisting", *carry)


REPORT_TIMING = {None: "same_day", "A": "late", "W": "when_issued"}


def report_timing(asof_cd):
    """Decode the bond report timing flag: NULL same day, A late, W when-issued."""
    return (F.when(asof_cd.isNull(), "same_day").when(asof_cd == "A", "late")
            .when(asof_cd == "W", "when_issued"))


def valid_trades(latest_reports: DataFrame) -> DataFrame:
    """Trades whose latest report is a trade (T): a later cancel or reversal of the same
    execution key has already replaced it in ``latest_reports`` and so removes it here."""
    return (latest_reports.where(F.col("trc_st") == "T")
            .select("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr", "yld_pt",
                    "side", "asof_cd", report_timing(F.col("asof_cd")).alias("report_timing")))


def ticker_mapping(tickers: DataFrame, col: str = "ticker") -> DataFrame:
    """Raw exchange-style tickers to normalised tickers and delisted status."""
    raw = tickers.select(F.col(col).alias("raw_ticker")).where(F.col("raw_ticker").isNotNull()).distinct()
    return raw.select("raw_ticker", strip_delisted_suffix(F.col("raw_ticker")).alias("ticker"),
                      F.col("raw_ticker").endswith("_old").alias("is_delisted"))


def action_flags(events: DataFrame) -> DataFrame:
    """Flag cash dividends (divamt > 0) and splits (facshr set and non-zero, reverse splits too)."""
    return events.withColumns({
        "is_dividend": F.coalesce(F.col("divamt") > 0, F.lit(False)),
        "is_split": F.coalesce(F.col("facshr") != 0, F.lit(False)),
    })


def event_adjusted_prices(daily: DataFrame, distributions: DataFrame) -> DataFrame:
    """Prices on one basis across splits and dividends, from the distribution events alone.

    An event changes the days before its ex-date: a split divides their prices by ``1 + facpr``, and the dividends of an
    ex-date, together d, multiply them by ``1 - d / p``, where p is the last price before it. A dividend without such a
    price, or not below it, changes nothing. Days and events of a security are put in one line, which is
    bounded by the calendar: going forward each ex-date meets its last price, going backward each day
    collects the factors of all later events.
    """
    factor = F.product(1 + F.coalesce("facpr", F.lit(0.0)))
    events = distributions.groupBy("permno", "date").agg(factor.alias("split"), F.sum(F.coalesce("divamt", F.lit(0.0))).alias("paid"))
    line = daily.select("permno", "date", F.abs("prc").alias("price"), F.lit(True).alias("is_day")).unionByName(
        events.withColumn("is_day", F.lit(False)), allowMissingColumns=True)
    forward = Window.partitionBy("permno").orderBy("date", "is_day").rowsBetween(Window.unboundedPreceding, -1)
    line = line.withColumn("before", F.last("price", ignorenulls=True).over(forward))
    kept = F.when((F.col("paid") > 0) & (F.col("paid") < F.col("before")), 1 - F.col("paid") / F.col("before"))
    backward = Window.partitionBy("permno").orderBy(F.desc("date"), F.desc("is_day")).rowsBetween(Window.unboundedPreceding, 0)
    later = lambda factors: F.coalesce(F.product(factors).over(backward), F.lit(1.0))
    line = line.withColumn("kept", kept).withColumns({"price_factor": later(F.col("split")), "dividend_factor": later(F.col("kept"))})
    adjusted = F.try_divide("price", "price_factor")
    return line.where("is_day").select("permno", "date", "price_factor", adjusted.alias("adj_prc"), "dividend_factor",
                                       (adjusted * F.col("dividend_factor")).alias("total_prc"))
