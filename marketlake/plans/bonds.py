"""Jobs over bond trade reports and the bond issue master.

One bond may carry a large share of all reports, so every per-bond figure is a grouped
aggregation (partial aggregation map-side) keyed at least by bond and day or year; no job
collects one bond's reports into a single window or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start
from marketlake.operators.bonds import nearest_maturity, with_interest_dates, years_between, yield_curve, yield_from_price
from marketlake.operators.market import valid_trades
from marketlake.operators.merge import last_per_key
from marketlake.plans.common import raw_table, stored
from marketlake.session import broadcast_if_small


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per execution key, the report with the largest message sequence (cancels included)."""
    return stored(spark, data_dir, "bond_trades")


def valid_bond_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades still valid after cancels and reversals are applied, with decoded report timing."""
    return valid_trades(latest_reports(spark, data_dir))


def bond_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bond and day: trades, par volume, volume-weighted price and the last trade's price."""
    v = valid_bond_trades(spark, data_dir)
    par = F.sum("entrd_vol_qt")
    last = F.max(F.struct("trd_exctn_tm", "rptd_pr"))["rptd_pr"]
    return v.groupBy("cusip_id", "trd_exctn_dt").agg(
        F.count(F.lit(1)).alias("n_trades"), par.alias("total_par"),
        F.try_divide(F.sum(F.col("rptd_pr") * F.col("entrd_vol_qt")), par).alias("vwap"),
        last.alias("last_price"))


def _issues_by_cusip(spark: SparkSession, data_dir: str, newest: bool = True) -> DataFrame:
    issues = stored(spark, data_dir, "bond_issues")
    if not newest:
        return issues.groupBy("cusip").agg(F.min_by("maturity", "issue_id").alias("maturity"))
    return last_per_key(issues.select("cusip", "bond_type", "coupon", "maturity", "issue_id"), ["cusip"], ["issue_id"])


def bond_volume_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trades, par volume and bonds traded per bond type from the issue master."""
    v = valid_bond_trades(spark, data_dir)
    issues = broadcast_if_small(_issues_by_cusip(spark, data_dir).select(F.col("cusip").alias("cusip_id"), "bond_type"))
    j = v.join(issues, "cusip_id", "left")
    return j.groupBy("bond_type", month_start(F.col("trd_exctn_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("entrd_vol_qt").alias("total_par"),
        F.count_distinct("cusip_id").alias("n_bonds"))


def bond_report_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly feed quality of the raw reports: trades, cancels, reversals, late, re-sent, valid."""
    raw = raw_table(spark, data_dir, "bond_trades").withColumn("year", F.year("trd_exctn_dt").cast("int"))
    s = F.col("trc_st")
    per_year = raw.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(s == "T").alias("n_trades"), F.count_if(s == "C").alias("n_cancels"),
        F.count_if(s == "R").alias("n_reversals"), F.count_if(F.col("asof_cd") == "A").alias("n_late"),
        (F.count(F.lit(1)) - F.count_distinct("msg_seq")).alias("n_resent"))
    valid = (valid_bond_trades(spark, data_dir).groupBy(F.year("trd_exctn_dt").cast("int").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_valid")))
    return per_year.join(valid, "year", "left").select(
        "year", "n_reports", "n_trades", "n_cancels", "n_reversals", "n_late", "n_resent",
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"))


def approx_top_traded_bonds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most traded bonds per year from valid trades.

    Counts per (year, bond) come from a grouped count with map-side partial aggregation,
    which is exact and as cheap as a sketch here, so the reported counts carry no error.
    """
    v = valid_bond_trades(spark, data_dir)
    counts = v.groupBy(F.year("trd_exctn_dt").cast("int").alias("year"), "cusip_id").agg(
        F.count(F.lit(1)).alias("approx_trades"))
    w = Window.partitionBy("year").orderBy(F.col("approx_trades").desc(), F.col("cusip_id"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of traded par per year from valid trades."""
    v = valid_bond_trades(spark, data_dir)
    q = F.percentile_approx("entrd_vol_qt", [0.5, 0.9], 10000)
    out = v.groupBy(F.year("trd_exctn_dt").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_trades"), q.alias("_q"))
    return out.select("year", "n_trades", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def bond_yield_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades with missing yields filled by solving the yield to maturity.

    ``yld_filled`` is the reported yield where there is one, else the annual yield (percent,
    semi-annual coupons) whose clean price equals the trade price, from the issue's coupon and
    maturity; ``yld_source`` says which (``reported``, ``solved``, or NULL when neither).
    """
    v = valid_bond_trades(spark, data_dir)
    issues = broadcast_if_small(_issues_by_cusip(spark, data_dir).select(
        F.col("cusip").alias("cusip_id"), "coupon", "maturity"))
    j = v.join(issues, "cusip_id", "left")
    need = F.col("yld_pt").isNull() & F.col("coupon").isNotNull() & (F.col("maturity") > F.col("trd_exctn_dt"))
    # rows that need no solve pass NULL inputs, which the solver skips without work
    solved = F.when(need, yield_from_price(F.when(need, F.col("rptd_pr")), F.when(need, F.col("coupon")),
                                           F.when(need, years_between(F.col("trd_exctn_dt"), F.col("maturity")))))
    out = j.withColumn("_solved", solved)
    filled = F.coalesce(F.col("yld_pt"), F.col("_solved"))
    source = (F.when(F.col("yld_pt").isNotNull(), "reported")
              .when(F.col("_solved").isNotNull(), "solved"))
    return out.select("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr", "yld_pt",
                      "coupon", "maturity", filled.alias("yld_filled"), source.alias("yld_source"))


def bond_credit_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trade's yield over that of the treasury issue nearest in maturity on the same day."""
    issues = _issues_by_cusip(spark, data_dir, newest=False).select(F.col("cusip").alias("cusip_id"), "maturity")
    trades = valid_bond_trades(spark, data_dir).join(issues, "cusip_id", "left")
    quotes = stored(spark, data_dir, "treasury_quotes").where("tdyld is not null and tdmat is not null")
    nearest = nearest_maturity(trades.select(F.col("trd_exctn_dt").alias("day"), "maturity"), quotes)
    found = trades.join(nearest.withColumnRenamed("day", "trd_exctn_dt"), ["trd_exctn_dt", "maturity"], "left")
    return found.select("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr", "yld_pt", "maturity",
                        F.col("quote.kycrspid").alias("benchmark_id"), F.col("quote.tdyld").alias("benchmark_yield"),
                        (F.col("yld_pt") - F.col("quote.tdyld")).alias("spread"))


def bond_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return of each bond in each month that it traded in and in the month before.

    A month's price is the average of its last day with trades. Interest accrues between half-yearly payments; those
    since the earlier price count as income. From maturity on, or without its terms, a bond has no return.
    """
    days = bond_daily_vwap(spark, data_dir).withColumn("month", month_start(F.col("trd_exctn_dt")))
    prices = days.groupBy("cusip_id", "month").agg(F.max("trd_exctn_dt").alias("price_date"), F.max_by("vwap", "trd_exctn_dt").alias("price"))
    terms = stored(spark, data_dir, "bond_issues").groupBy(F.col("cusip").alias("cusip_id")).agg(
        F.min_by(F.struct("maturity", "coupon"), "issue_id").alias("t")).select("cusip_id", "t.*")
    dated = with_interest_dates(prices.join(broadcast_if_small(terms), "cusip_id", "left"), "price_date")
    share = F.date_diff("price_date", "last_interest") / F.date_diff("next_interest", "last_interest")
    valued = dated.withColumn("accrued", F.col("coupon") / 2 * share)
    before = F.lag(F.struct("month", "half_years", (F.col("price") + F.col("accrued")).alias("worth"))).over(Window.partitionBy("cusip_id").orderBy("month"))
    interest = F.col("coupon") / 2 * (F.col("before.half_years") - F.col("half_years"))
    return valued.withColumn("before", before).where(F.col("before.month") == F.add_months("month", -1)).withColumn("interest", interest).select(
        "cusip_id", "month", "price_date", "price", "accrued", "interest",
        (F.try_divide(F.col("price") + F.col("accrued") + F.col("interest"), F.col("before.worth")) - 1).alias("ret"))


CURVE_MONTHS = {"y_3m": 3, "y_2y": 24, "y_5y": 60, "y_10y": 120, "y_30y": 360}


def treasury_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily treasury yields at five constant maturities, with the slopes from 2 years and 3 months to 10 years."""
    curve = yield_curve(stored(spark, data_dir, "treasury_quotes"), CURVE_MONTHS)
    return curve.select("*", (F.col("y_10y") - F.col("y_2y")).alias("slope_10y_2y"), (F.col("y_10y") - F.col("y_3m")).alias("slope_10y_3m"))
