"""Tables for research: the backtest panel, a momentum backtest and fundamental ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.market import delisting_adjusted_returns
from marketlake.operators.point_in_time import members_as_of, names_as_of
from marketlake.operators.series import month_end_panel
from marketlake.plans.common import raw_table, stored
from marketlake.plans.equities import merged_daily, monthly_security_returns, size_deciles_monthly
from marketlake.plans.ingest import ingest_series_vintages
from marketlake.session import run_folder
from marketlake.sources.parquet import write_table


def build_research_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every index member-day with its full return, price, market value and the identity then in force,
    stored by year at ``path`` in place of any earlier panel and read back. Nothing in a row depends on what came after its date."""
    path = path or f"{run_folder(spark, 'research_panel')}/panel"
    returns = delisting_adjusted_returns(merged_daily(spark, data_dir), stored(spark, data_dir, "delistings"), carry=("prc", "shrout"))
    members = members_as_of(returns, raw_table(spark, data_dir, "index_spells"))
    panel = names_as_of(members, stored(spark, data_dir, "security_names")).select(
        "permno", "date", "ret_adj", F.abs("prc").alias("price"), (F.abs("prc") * F.col("shrout") * 1000).alias("market_cap"),
        "ticker", "comnam", "exchcd", "shrcd", "siccd", F.year("date").alias("year"))
    write_table(spark, panel.repartitionByRange("year", "permno").sortWithinPartitions("year", "permno"), path, partition_by=("year",))
    return spark.read.schema(panel.schema).parquet(path)


def momentum_decile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's mean return of index members grouped into deciles by their past year's return.

    The latest month is left out of the signal. Securities that leave the index or are delisted
    while held keep their returns.
    """
    number = F.year("month") * 12 + F.month("month")
    returns = monthly_security_returns(spark, data_dir).select("permno", "month", "ret_month", number.alias("no"))
    history = Window.partitionBy("permno").orderBy("no")
    past = F.collect_list(F.struct("no", "ret_month")).over(history.rangeBetween(-11, -1))
    signal = F.round(F.aggregate(F.sort_array("past"), F.lit(1.0), lambda so_far, r: so_far * (1 + r["ret_month"])) - 1, 9)
    held = F.when(F.lead("no").over(history) == F.col("no") + 1, F.lead("ret_month").over(history))
    whole = returns.withColumns({"past": past, "held": held}).where(F.size("past") == 11).select(
        "permno", "month", F.last_day("month").alias("date"), signal.alias("signal"), "held")
    candidates = members_as_of(whole, raw_table(spark, data_dir, "index_spells"))
    of_month = Window.partitionBy("month")  # at most as many rows as the index has members
    rank = F.row_number().over(of_month.orderBy("signal", "permno"))
    decile = F.floor(10 * (rank - 1) / F.count(F.lit(1)).over(of_month)) + 1
    ranked = candidates.select(F.add_months("month", 1).alias("month"), decile.cast("int").alias("decile"), "held")
    return ranked.groupBy("month", "decile").agg(
        F.count(F.lit(1)).alias("n_selected"), F.count("held").alias("n_returns"), F.avg("held").alias("ew_ret")).where("n_returns > 0")


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-year sales and income, market value and ratios of every stored quarterly statement.

    A trailing year needs four quarters within twelve calendar months, each with its value; a
    missing quarter is neither bridged nor scaled up.
    """
    number = F.year("datadate") * 12 + F.month("datadate")
    year = Window.partitionBy("gvkey", "indfmt").orderBy("no").rangeBetween(-11, 0)
    statements = stored(spark, data_dir, "fundamentals_quarterly").withColumn("no", number)
    around = statements.withColumn("around", F.collect_list(F.struct("datadate", "saleq", "niq")).over(year))
    known = around.withColumn("quarters", F.filter("around", lambda q: q["datadate"] <= F.col("datadate")))

    def total(field: str):
        return F.when(F.size("quarters") == 4, F.aggregate("quarters", F.lit(0.0), lambda so_far, q: so_far + q[field]))

    sums = known.select("gvkey", "datadate", "indfmt", F.size("quarters").alias("n_quarters"), total("saleq").alias("sale_ttm"),
                        total("niq").alias("ni_ttm"), (F.col("prccq") * F.col("cshoq")).alias("market_cap"), "ceqq")
    ratios = {"net_margin": ("ni_ttm", "sale_ttm"), "roe": ("ni_ttm", "ceqq"), "pe": ("market_cap", "ni_ttm"), "pb": ("market_cap", "ceqq")}
    return sums.select("gvkey", "datadate", "indfmt", "n_quarters", "sale_ttm", "ni_ttm", "market_cap",
                       *[F.try_divide(a, b).alias(name) for name, (a, b) in ratios.items()])


def monthly_premia(returns: DataFrame, sizes: DataFrame) -> DataFrame:
    """(month, constant, size, momentum): each month's regression of returns on the logarithm of market value and on momentum.

    Both are as of the month before; momentum compounds the 11 months before that one. The coefficients follow from
    the month's variances and covariances, which Spark sums up in parts, so no task holds a month.
    """
    number = lambda month: F.year(month) * 12 + F.month(month)
    history = Window.partitionBy("permno").orderBy("no")
    numbered = returns.select("permno", "month", "ret_month", number("month").alias("no"))
    past = history.rangeBetween(-12, -2)
    known = numbered.withColumns({"n_past": F.count("ret_month").over(past), "momentum": F.product(1 + F.col("ret_month")).over(past) - 1,
                                  "held": F.count(F.lit(1)).over(history.rangeBetween(-1, -1))}).where("n_past = 11 and held = 1")
    size = sizes.where("market_cap > 0").select("permno", (number("month") + 1).alias("no"), F.log("market_cap").alias("size"))
    rows = known.join(size, ["permno", "no"])
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = rows.where(finite("ret_month") & finite("momentum") & finite("size"))
    both = {"ss": ("size", "size"), "mm": ("momentum", "momentum"), "sm": ("size", "momentum"), "sr": ("size", "ret_month"), "mr": ("momentum", "ret_month")}
    sums = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *[F.covar_samp(*pair).alias(name) for name, pair in both.items()],
                                     *[F.avg(c).alias(f"mean_{c}") for c in ("size", "momentum", "ret_month")])
    det = F.col("ss") * F.col("mm") - F.col("sm") ** 2
    solved = sums.where(F.col("n") > 3).withColumn("det", det).where(F.col("det") > 1e-12 * F.col("ss") * F.col("mm")).withColumns({
        "size": (F.col("mm") * F.col("sr") - F.col("sm") * F.col("mr")) / F.col("det"),
        "momentum": (F.col("ss") * F.col("mr") - F.col("sm") * F.col("sr")) / F.col("det")})
    constant = F.col("mean_ret_month") - F.col("size") * F.col("mean_size") - F.col("momentum") * F.col("mean_momentum")
    return solved.select("month", constant.alias("constant"), "size", "momentum")


def characteristic_premia(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """What size and momentum earn: the mean of each coefficient over all months, with its t-statistic.

    The coefficients of every month are stored at ``path``.
    """
    path = path or f"{run_folder(spark, 'characteristic_premia')}/coefficients"
    monthly = monthly_premia(monthly_security_returns(spark, data_dir), size_deciles_monthly(spark, data_dir))
    write_table(spark, monthly, path)
    stored_months = spark.read.schema(monthly.schema).parquet(path)
    names = ["constant", "size", "momentum"]
    figures = stored_months.agg(*[F.struct(F.count(c).alias("n_months"), F.avg(c).alias("premium"), F.stddev_samp(c).alias("spread")).alias(c) for c in names])
    rows = figures.select(F.explode(F.array(*[F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("f")) for c in names])).alias("r"))
    return rows.select("r.characteristic", "r.f.n_months", "r.f.premium",
                       F.try_divide(F.col("r.f.premium"), F.col("r.f.spread") / F.sqrt("r.f.n_months")).alias("t_stat"))


def build_macro_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Month-end values and yearly growth of every macro series exactly as known on that day, stored at ``path`` and read back."""
    path = path or f"{run_folder(spark, 'macro_panel')}/panel"
    panel = month_end_panel(ingest_series_vintages(spark, data_dir))
    write_table(spark, panel, path)
    return spark.read.schema(panel.schema).parquet(path)
