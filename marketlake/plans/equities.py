"""Jobs over the security tables: daily prices, distributions, delistings, names, index spells
and annual fundamentals. Each takes (spark, data_dir) and returns a DataFrame; parameters
beyond the folder have defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.datasets import FUNDAMENTALS_ANNUAL, STOCK_DAILY
from marketlake.functions.casts import nan_to_null
from marketlake.functions.dates import month_start, year_range
from marketlake.operators.conform import conform_batch
from marketlake.operators.market import (
    action_flags,
    decode_prices,
    delisting_adjusted_returns as _delisting_adjusted,
    event_adjusted_prices as _event_adjusted_prices,
    split_adjust,
)
from marketlake.operators import audit
from marketlake.operators.merge import last_per_key, preview_upsert
from marketlake.operators.point_in_time import (
    members_as_of as _members_as_of,
    membership_changes,
    name_spells as _name_spells,
    names_as_of as _names_as_of,
    select_universe,
)
from marketlake.operators.returns import (
    calendar_gaps as _calendar_gaps,
    index_returns,
    lagged_weight,
    monthly_returns,
    rolling_beta,
    rolling_volatility,
    size_deciles,
    split_factor_check as _split_factor_check,
)
from marketlake.plans.common import raw_table, stored

VALUE_COLUMNS = ("ret", "retx", "prc", "vol", "shrout", "cfacshr")


def merged_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price table after all load batches are merged (newest version per security-day)."""
    return stored(spark, data_dir, "stock_daily")


def daily_coverage_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security after merging every correction batch: rows, date range, missing returns and
    volumes, and how many of its rows came from a batch after the initial load."""
    raw = raw_table(spark, data_dir, "stock_daily")
    merged = last_per_key(conform_batch(raw, STOCK_DAILY), STOCK_DAILY.key, STOCK_DAILY.order, rest=False)
    return merged.groupBy("permno").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("ret").isNull()).alias("missing_ret"),
        F.count_if(F.col("vol").isNull()).alias("missing_vol"),
        F.count_if(F.col("batch_no") >= 1).alias("from_new_batch"),
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and year of the merged daily table, in long form."""
    long = audit.missing_value_report(merged_daily(spark, data_dir), VALUE_COLUMNS, ["year"])
    return long.select(F.col("year").cast("int"), "column_name", "n_rows", "n_missing")


def decoded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, midpoint flag, dividend return and market capitalisation of every stored row."""
    return decode_prices(merged_daily(spark, data_dir))


def split_adjusted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price, volume and shares on a split-consistent basis."""
    return split_adjust(merged_daily(spark, data_dir))


def extreme_returns(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Stored security-days whose return exceeds ``threshold`` in absolute value, for review."""
    m = merged_daily(spark, data_dir)
    return m.where(F.abs("ret") > threshold).select("permno", "date", "ret", "prc")


def _stored_delistings(spark, data_dir):
    return stored(spark, data_dir, "delistings")


def delisting_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns combined with delisting returns on the delisting day; delisting-only days
    are kept so that the final return of a delisted security is not lost."""
    return _delisting_adjusted(merged_daily(spark, data_dir), _stored_delistings(spark, data_dir))


def members_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows on days their security was an index member."""
    return _members_as_of(merged_daily(spark, data_dir), raw_table(spark, data_dir, "index_spells"))


def universe_daily(spark: SparkSession, data_dir: str, permnos: Iterable[int] | None = None) -> DataFrame:
    """All stored daily rows of securities ever in the index (or of ``permnos``), every day."""
    return select_universe(merged_daily(spark, data_dir), raw_table(spark, data_dir, "index_spells"), permnos)


def name_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-dated name records closed into spells with an end date."""
    return _name_spells(stored(spark, data_dir, "security_names"))


def names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored security-day with the name record in force that day."""
    m = merged_daily(spark, data_dir).select("permno", "date")
    out = _names_as_of(m, stored(spark, data_dir, "security_names"))
    return out.select("permno", "date", "namedt", "ticker", "comnam", "exchcd", "shrcd", "siccd", "ncusip")


def pending_securities(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Index securities with no stored daily prices yet (all of them when ``force``), with the
    number of membership rows each has, so a rerun fetches only what is missing."""
    spells = raw_table(spark, data_dir, "index_spells")
    per = spells.groupBy("permno").agg(F.count(F.lit(1)).alias("n_spells"))
    if force:
        return per
    have = raw_table(spark, data_dir, "stock_daily").select("permno").distinct()
    return per.join(have, "permno", "left_anti")


def stock_daily_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security-days delivered more than once, with the number of distinct versions and the
    first and last batch that sent one.

    Versions are counted in two aggregation steps (per version, then per key), both with
    map-side partial aggregation, so heavily re-sent keys are reduced before any shuffle.
    """
    raw = raw_table(spark, data_dir, "stock_daily")
    per_version = raw.groupBy("permno", "date", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("batch_no").alias("_b0"), F.max("batch_no").alias("_b1"))
    per_key = per_version.groupBy("permno", "date").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_b0").alias("first_batch"), F.max("_b1").alias("last_batch"))
    return per_key.where(F.col("n_rows") > 1).select(
        "permno", "date", F.col("n_rows").cast("bigint"), "n_versions", "first_batch", "last_batch")


def upsert_preview(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Dry run of merging load batch ``k`` into the table stored from the batches before it:
    counts of inserted, updated, unchanged and retained keys. Writes nothing."""
    raw = raw_table(spark, data_dir, "stock_daily")
    key, order = list(STOCK_DAILY.key), list(STOCK_DAILY.order)
    s = last_per_key(conform_batch(raw.where(F.col("batch_no") < k), STOCK_DAILY), key, order, rest=False).drop(*order)
    i = last_per_key(conform_batch(raw.where(F.col("batch_no") == k), STOCK_DAILY), key, order, rest=False).drop(*order)
    i = i.select(*key, *[nan_to_null(F.col(c)).alias(c) for c in VALUE_COLUMNS])
    counts = preview_upsert(s, i, key, VALUE_COLUMNS)
    return counts.select(F.lit(k).cast("int").alias("batch_no"), "n_inserted", "n_updated", "n_unchanged",
                         "n_retained")


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, market trading days inside its stored date range on which it has no row."""
    # the merge never removes a date, so the calendar comes from the raw rows without merging them again
    return _calendar_gaps(merged_daily(spark, data_dir).select("permno", "date"),
                          raw_table(spark, data_dir, "stock_daily").select("date"))


def monthly_security_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month returns per security, compounded from delisting-adjusted daily returns."""
    return monthly_returns(delisting_adjusted_returns(spark, data_dir))


def index_constituent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delisting-adjusted daily returns of index members, kept only on their member days."""
    dar = delisting_adjusted_returns(spark, data_dir)
    return _members_as_of(dar, raw_table(spark, data_dir, "index_spells")).select("permno", "date", "ret_adj")


def index_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal- and capitalisation-weighted index returns from point-in-time constituents;
    weights are the previous day's market value, so no same-day information is used."""
    dar = _delisting_adjusted(merged_daily(spark, data_dir), _stored_delistings(spark, data_dir),
                              carry=("prc", "shrout"))
    weighted = lagged_weight(dar)
    members = _members_as_of(weighted, raw_table(spark, data_dir, "index_spells"))
    return index_returns(members)


def rolling_volatility_21d(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-trading-day rolling return volatility on every stored security-day."""
    return rolling_volatility(merged_daily(spark, data_dir), 21, 15)


def rolling_beta_252d(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year rolling beta of each security against the equal-weighted index."""
    return rolling_beta(merged_daily(spark, data_dir), index_daily_returns(spark, data_dir), 252, 100)


def size_deciles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-capitalisation decile of every security at each month end."""
    return size_deciles(merged_daily(spark, data_dir))


def industry_returns_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted monthly returns by two-digit industry, the industry being the code in
    force on the security's last stored day of the month."""
    r = monthly_security_returns(spark, data_dir)
    n = names_as_of(spark, data_dir).select("permno", "date", "siccd")
    w = Window.partitionBy("permno", "month").orderBy(F.col("date").desc())
    last_code = (n.withColumn("month", month_start(F.col("date")))
                 .withColumn("_r", F.row_number().over(w)).where("_r = 1")
                 .select("permno", "month", F.expr("CAST(siccd DIV 100 AS INT)").alias("sic2")))
    joined = r.join(last_code, ["permno", "month"], "left")
    return joined.groupBy("sic2", "month").agg(F.count(F.lit(1)).alias("n_securities"),
                                               F.avg("ret_month").alias("ew_ret"))


def exchange_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored security-days and securities per exchange (the code in force each day) and year."""
    n = names_as_of(spark, data_dir)
    return n.groupBy("exchcd", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("permno").alias("n_securities"))


def split_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored split event against the jump of the cumulative share factor at its ex-date."""
    e = stored(spark, data_dir, "distributions")
    splits = e.where(F.col("facshr").isNotNull() & (F.col("facshr") != 0))
    return _split_factor_check(splits, merged_daily(spark, data_dir).select("permno", "date", "cfacshr"))


def annual_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total of cash dividends per share by security and calendar year."""
    e = stored(spark, data_dir, "distributions").where(F.col("divamt") > 0)
    return e.groupBy("permno", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_dividends"), F.sum("divamt").alias("total_divamt"))


def corporate_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored distribution events per security, split into dividends and splits."""
    e = action_flags(stored(spark, data_dir, "distributions"))
    return e.groupBy("permno").agg(F.count(F.lit(1)).alias("n_events"),
                                   F.count_if("is_dividend").alias("n_dividends"),
                                   F.count_if("is_split").alias("n_splits"))


def delisting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored delistings by year and reason: count, missing returns and mean return."""
    d = _stored_delistings(spark, data_dir)
    return d.groupBy(F.year("dlstdt").cast("int").alias("year"), "dlstcd").agg(
        F.count(F.lit(1)).alias("n_delistings"),
        F.count_if(F.col("dlret").isNull()).alias("n_missing_dlret"),
        F.avg("dlret").alias("mean_dlret"))


def membership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored membership spells, current members and securities ever included, in one row."""
    s = stored(spark, data_dir, "index_spells")
    return s.agg(F.count(F.lit(1)).alias("n_spells"), F.count_if(F.col("ending").isNull()).alias("n_current"),
                 F.count_distinct("permno").alias("n_securities"))


def latest_statements(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every company and industry format, its ``n`` most recent annual statements."""
    f = stored(spark, data_dir, "fundamentals_annual")
    w = Window.partitionBy("gvkey", "indfmt").orderBy(F.col("datadate").desc())
    return (f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("gvkey", "indfmt", F.col("rank").cast("int"), "datadate", "fyear", "sale", "ni"))


def fundamentals_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement keys delivered in more than one version, with the spread of sales and income.

    Distinct versions are counted in two aggregation steps with map-side partial aggregation.
    """
    raw = raw_table(spark, data_dir, "fundamentals_annual")
    key = list(FUNDAMENTALS_ANNUAL.key)
    rest = [c for c in FUNDAMENTALS_ANNUAL.columns if c not in key]
    per_version = raw.groupBy(*key, *[F.col(f"`{c}`") for c in rest]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("sale").alias("sale_min"), F.max("sale").alias("sale_max"),
        F.min("ni").alias("ni_min"), F.max("ni").alias("ni_max"))
    return per_key.where(F.col("n_versions") >= 2).select(
        *key, F.col("n_rows").cast("bigint"), "n_versions", "sale_min", "sale_max", "ni_min", "ni_max")


def approx_distinct_securities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct securities with daily rows per year (HyperLogLog++, 1% error)."""
    raw = raw_table(spark, data_dir, "stock_daily")
    return raw.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.approx_count_distinct("permno", 0.01).alias("n_securities"))


def approx_return_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of merged daily returns per year."""
    m = merged_daily(spark, data_dir).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], 10000)
    out = m.groupBy("year").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    return out.select("year", "n_returns", F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q99"))


def year_slice(spark: SparkSession, data_dir: str, dataset: str = "stock_daily", year: int = 1997) -> DataFrame:
    """Every raw row of ``dataset`` dated in calendar ``year`` by the first date of its key,
    as the year-by-year source pull takes it. Fails for a dataset without a date in its key."""
    from marketlake.datasets import RAW_TABLES

    spec = RAW_TABLES[dataset]
    date_col = spec.slice_date
    if date_col is None:
        raise ValueError(f"{dataset}: its key holds no date column to slice by year")
    return raw_table(spark, data_dir, dataset).where(year_range(F.col(date_col), year))



def event_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored daily prices on one basis across splits and dividends, from the stored distribution events."""
    return _event_adjusted_prices(merged_daily(spark, data_dir), stored(spark, data_dir, "distributions"))


def index_size_and_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, joiners and leavers of the index for every day on which its membership changes."""
    return membership_changes(raw_table(spark, data_dir, "index_spells"))
