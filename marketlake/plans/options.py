"""Jobs over end-of-day option quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.common import stored


def stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per (secid, date, exdate, cp_flag, strike_price), declared types, with year."""
    return stored(spark, data_dir, "option_quotes")


def option_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and day: quotes, call and put volume and open interest, put-call ratio."""
    q = stored_quotes(spark, data_dir)
    call, put = F.col("cp_flag") == "C", F.col("cp_flag") == "P"

    def total(col, side):
        return F.coalesce(F.sum(F.when(side, F.col(col))), F.lit(0.0))

    out = q.groupBy("secid", "date").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        total("volume", call).alias("call_volume"), total("volume", put).alias("put_volume"),
        total("open_interest", call).alias("call_oi"), total("open_interest", put).alias("put_oi"))
    return out.withColumn("pc_volume_ratio",
                          F.when(F.col("call_volume") != 0, F.col("put_volume") / F.col("call_volume")))


def option_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of crossed markets, zero bids and missing implied volatility."""
    q = stored_quotes(spark, data_dir)
    return q.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_if(F.col("best_bid") > F.col("best_offer")).alias("n_crossed"),
        F.count_if(F.col("best_bid") == 0).alias("n_zero_bid"),
        F.count_if(F.col("impl_volatility").isNull()).alias("n_missing_iv"))


def option_atm_iv_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, day and expiry: the call nearest 0.5 delta and its implied volatility."""
    q = stored_quotes(spark, data_dir).where(
        (F.col("cp_flag") == "C") & F.col("impl_volatility").isNotNull() & F.col("delta").isNotNull())
    w = Window.partitionBy("secid", "date", "exdate").orderBy(F.abs(F.col("delta") - 0.5), F.col("strike_price"))
    best = q.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select("secid", "date", "exdate",
                       F.datediff("exdate", "date").cast("int").alias("days_to_expiry"),
                       (F.col("strike_price") / 1000).alias("atm_strike"),
                       F.col("delta").alias("atm_delta"), F.col("impl_volatility").alias("atm_iv"))


def option_volatility_index(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Volatility that the prices of all out-of-the-money options imply for the next ``days`` days, per underlying and day.

    The forward price of an expiry comes from the strike whose call and put cost most nearly the same. Below it puts
    count and above it calls, each by the strikes that it stands for. The variances of the two expiries around ``days`` are interpolated.
    """
    expiry = ("secid", "date", "exdate")
    quotes = stored_quotes(spark, data_dir).where("exdate > date and strike_price > 0 and 0 < best_bid and best_bid <= best_offer")
    side = lambda flag: F.max(F.when(F.col("cp_flag") == flag, (F.col("best_bid") + F.col("best_offer")) / 2))
    strikes = quotes.groupBy(*expiry, (F.col("strike_price") / 1000).alias("k")).agg(side("C").alias("call"), side("P").alias("put"))
    whole, apart = Window.partitionBy(*expiry), F.col("call") - F.col("put")
    forward = F.min(F.when(apart.isNotNull(), F.struct(F.round(F.abs(apart), 6).alias("apart"), "k", (F.col("k") + apart).alias("forward")))).over(whole)
    strikes = strikes.withColumn("forward", forward["forward"])
    strikes = strikes.withColumn("k0", F.max(F.when(apart.isNotNull() & (F.col("k") <= F.col("forward")), F.col("k"))).over(whole))
    price = F.when(F.col("k") < F.col("k0"), F.col("put")).when(F.col("k") > F.col("k0"), F.col("call")).otherwise((F.col("call") + F.col("put")) / 2)
    used = strikes.where("k0 is not null").withColumn("price", price).where("price is not null")
    below, above = F.lag("k").over(whole.orderBy("k")), F.lead("k").over(whole.orderBy("k"))
    width = F.coalesce((above - below) / 2, above - F.col("k"), F.col("k") - below)
    terms = used.withColumn("term", width * F.col("price") / F.col("k") ** 2).where("term is not null")
    variance = 2 * F.sum("term") - (F.first("forward") / F.first("k0") - 1) ** 2
    expiries = terms.groupBy(*expiry).agg(variance.alias("v")).withColumn("days", F.date_diff("exdate", "date"))
    point = F.struct("days", "v")
    around = expiries.groupBy("secid", "date").agg(F.max(F.when(F.col("days") <= days, point)).alias("a"), F.min(F.when(F.col("days") > days, point)).alias("b"))
    v = F.col("a.v") + (F.col("b.v") - F.col("a.v")) * (days - F.col("a.days")) / (F.col("b.days") - F.col("a.days"))
    return around.where("a is not null and b is not null").withColumn("v", v).select(
        "secid", "date", F.when(F.col("v") >= 0, 100 * F.sqrt(F.col("v") * 365 / days)).alias("vol_index"))
