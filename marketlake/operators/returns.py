"""Return arithmetic over the merged daily table: compounding, index returns, rolling
statistics, size deciles and trading-calendar checks.

Per-security windows partition by ``permno``. After the merge a security holds at most one
row per trading day, so a window group is bounded by the length of the calendar (about 10,500
weekdays over 1985-2024), however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start
from marketlake.session import broadcast_if_small


def monthly_returns(adjusted: DataFrame) -> DataFrame:
    """Compound non-NULL daily ``ret_adj`` into calendar-month returns per security."""
    r = adjusted.where(F.col("ret_adj").isNotNull())
    return (r.groupBy("permno", month_start(F.col("date")).alias("month"))
            .agg(F.count("ret_adj").alias("n_days"), (F.product(1 + F.col("ret_adj")) - 1).alias("ret_month")))


def lagged_weight(adjusted: DataFrame) -> DataFrame:
    """Add ``weight``: abs(prc) * shrout of the security's latest daily row strictly before
    each row's date (NULL when there is none, or when that row's price or shares are NULL).

    ``adjusted`` carries ``prc`` and ``shrout`` from the daily rows. Delisting-only rows take
    the weight of the last daily row before them; wrapping the weight in a struct lets a NULL
    weight of the latest daily row stay NULL instead of reaching back to an earlier row.
    """
    wrapped = F.when(~F.col("from_delisting"), F.struct((F.abs("prc") * F.col("shrout")).alias("w")))
    before = Window.partitionBy("permno").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return adjusted.withColumn("weight", F.last(wrapped, ignorenulls=True).over(before)["w"])


def index_returns(constituents: DataFrame) -> DataFrame:
    """Equal- and capitalisation-weighted returns per date over constituent rows carrying
    ``ret_adj`` and ``weight``. Dates whose returns are all NULL give no row."""
    r = F.col("ret_adj")
    wt = F.when(r.isNotNull(), F.col("weight"))
    sw = F.sum(wt)
    vw = F.sum(wt * r) / sw
    return (constituents.groupBy("date")
            .agg(F.count(r).alias("n_members"), F.avg(r).alias("ew_ret"),
                 F.when(sw != 0, vw).alias("vw_ret"))
            .where(F.col("n_members") > 0))


def rolling_volatility(daily: DataFrame, window: int = 21, min_obs: int = 15) -> DataFrame:
    """Sample standard deviation of ``ret`` over each row and its ``window - 1`` predecessors.

    ``daily`` holds one row per (permno, date).
    """
    w = Window.partitionBy("permno").orderBy("date").rowsBetween(-(window - 1), 0)
    n = F.count("ret").over(w)
    return daily.select("permno", "date", n.cast("int").alias("n_obs"),
                        F.when(n >= min_obs, F.stddev_samp("ret").over(w)).alias(f"vol_{window}d"))


def rolling_beta(daily: DataFrame, market: DataFrame, window: int = 252, min_pairs: int = 100) -> DataFrame:
    """Beta of ``ret`` against the market return ``ew_ret`` over each row and its
    ``window - 1`` predecessors: sample covariance over sample variance of the market, using
    days where both returns exist; NULL below ``min_pairs`` pairs or with zero variance.

    A security's rows are cut into blocks as long as the window, so each window is the end of one block and the
    start of the next. Sums run from both ends of each block, so a row costs the same however long the window, and
    no value counts outside the windows that hold it. Rounding could hide a constant market, so that case is decided exactly:
    days with both returns are numbered by runs of equal market returns, and a window whose
    first and last such day are in one run has no variance.
    """
    x = daily.select("permno", "date", "ret").join(market.select("date", "ew_ret"), "date", "left")
    both = F.col("ret").isNotNull() & F.col("ew_ret").isNotNull()
    along = Window.partitionBy("permno").orderBy("date")
    until_now = along.rowsBetween(Window.unboundedPreceding, 0)
    x = x.select("permno", "date", F.when(both, F.col("ret")).alias("r"), F.when(both, F.col("ew_ret")).alias("m"))
    x = x.withColumn("before", F.last("m", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1)))
    changed = F.when(F.col("m").isNotNull() & ~F.col("m").eqNullSafe(F.col("before")), 1).otherwise(0)
    terms = {"n": F.when(F.col("m").isNotNull(), 1).otherwise(0), "sr": F.coalesce("r", F.lit(0.0)), "sm": F.coalesce("m", F.lit(0.0)),
             "srm": F.coalesce(F.col("r") * F.col("m"), F.lit(0.0)), "smm": F.coalesce(F.col("m") * F.col("m"), F.lit(0.0))}
    x = x.select("permno", "date", "m", F.sum(changed).over(until_now).alias("run"), (F.row_number().over(along) - 1).alias("at"),
                 *[t.alias(k) for k, t in terms.items()]).withColumn("block", F.floor(F.col("at") / window))
    of_block = Window.partitionBy("permno", "block")
    so_far = of_block.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    to_the_end = of_block.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    x = x.select("permno", "date", "m", "run", "at", *[F.sum(k).over(so_far).alias(k) for k in terms],
                 *[F.sum(k).over(to_the_end).alias(f"{k}_left") for k in terms])
    inside = along.rowsBetween(-(window - 1), 0)
    run = F.when(F.col("m").isNotNull(), F.col("run"))
    # the last row of a block needs nothing of the block before
    earlier = {k: F.when(F.col("at") % window < window - 1, F.lag(f"{k}_left", window - 1).over(along)) for k in terms}
    x = x.select("permno", "date", *[(F.col(k) + F.coalesce(e, F.lit(0))).alias(k) for k, e in earlier.items()],
                 (F.min(run).over(inside) == F.max(run).over(inside)).alias("constant"))
    n = F.nullif(F.col("n"), F.lit(0))
    beta = F.try_divide(F.col("srm") - F.col("sr") * F.col("sm") / n, F.col("smm") - F.col("sm") * F.col("sm") / n)
    return x.select("permno", "date", F.col("n").cast("int").alias("n_pairs"), F.when((n >= min_pairs) & ~F.col("constant"), beta).alias("beta"))


def size_deciles(daily: DataFrame) -> DataFrame:
    """Market-capitalisation decile of each security at each month end, from its last row in
    the month; securities without a capitalisation that month are left out.

    Securities are ranked within ranges of capitalisation, an eighth of a doubling each, and the
    numbers in all lower ranges of the month are added, so no task sorts a whole month.
    """
    month = month_start(F.col("date"))
    last_in_month = Window.partitionBy("permno", "_month").orderBy(F.col("date").desc())
    last = (daily.withColumn("_month", month)
            .withColumn("_r", F.row_number().over(last_in_month)).where("_r = 1")
            .select(F.col("_month").alias("month"), "permno",
                    (F.abs("prc") * F.col("shrout") * 1000).alias("market_cap"))
            .where(F.col("market_cap").isNotNull()))
    last = last.withColumn("_range", F.coalesce(F.floor(8 * F.log2("market_cap")), F.lit(-(1 << 40))))
    ranges = last.groupBy("month", "_range").agg(F.count(F.lit(1)).alias("_own"))
    by_month = Window.partitionBy("month")
    lower = F.sum("_own").over(by_month.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_own")
    ranges = ranges.select("month", "_range", lower.alias("_lower"), F.sum("_own").over(by_month).alias("_n"))
    in_range = F.row_number().over(Window.partitionBy("month", "_range").orderBy("market_cap", "permno"))
    ranked = last.withColumn("_rank", in_range - 1).join(ranges, ["month", "_range"])
    decile = F.floor(10 * (F.col("_lower") + F.col("_rank")) / F.col("_n")) + 1
    return ranked.select("month", "permno", "market_cap", decile.cast("int").alias("decile"))


def calendar_index(dates: DataFrame) -> DataFrame:
    """Number the distinct dates of a trading calendar 0, 1, 2, ... in date order.

    Dates are ranked within their year (at most 366 per group) and offset by the count of
    earlier years, so no task ever holds the whole calendar.
    """
    d = dates.select("date").where(F.col("date").isNotNull()).distinct().withColumn("_y", F.year("date"))
    per_year = d.groupBy("_y").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_year.select("_y", (F.sum("_n").over(Window.orderBy("_y")) - F.col("_n")).alias("_off"))
    in_year = F.row_number().over(Window.partitionBy("_y").orderBy("date")) - 1
    return (d.withColumn("_i", in_year).join(F.broadcast(offsets), "_y")
            .select("date", (F.col("_off") + F.col("_i")).alias("day_no")))


def calendar_gaps(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Per security, market trading days between its first and last row on which it has none.

    ``daily`` holds one row per (permno, date), and ``dates`` the dates of the market calendar,
    repeated or not. With each date numbered, the
    calendar days in [first, last] are a difference of two numbers, so the count needs only a
    per-security aggregate and two lookups in the (calendar-sized, checked) date index.
    """
    per_sec = daily.groupBy("permno").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))
    idx = broadcast_if_small(calendar_index(dates))
    a = idx.select(F.col("date").alias("first_date"), F.col("day_no").alias("_a"))
    b = idx.select(F.col("date").alias("last_date"), F.col("day_no").alias("_b"))
    return (per_sec.join(a, "first_date", "left").join(b, "last_date", "left")
            .select("permno", "first_date", "last_date", "n_rows",
                    F.coalesce(F.col("_b") - F.col("_a") + 1 - F.col("n_rows"), F.lit(0))
                    .cast("bigint").alias("missing_days")))


def split_factor_check(splits: DataFrame, daily: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare each split's expected share ratio ``1 + facshr`` with the jump in ``cfacshr``
    between the last daily row before the ex-date and the first on or after it.

    Events are merged into each security's daily rows per (security, year); on a shared date
    the event sorts first, so "before" is strictly earlier and "after" includes the ex-date.
    When the year holds no such row, the nearest earlier or later year's last or first daily
    row comes from a table of one row per security-year. Only securities with a split are read.
    """
    daily = daily.join(splits.select("permno").distinct(), "permno", "left_semi")
    ev = splits.select("permno", "date", "distcd", "facshr", F.lit(0).alias("_kind"),
                       F.lit(None).cast("double").alias("cfacshr"))
    dd = daily.select("permno", "date", F.lit(None).cast("smallint").alias("distcd"),
                      F.lit(None).cast("double").alias("facshr"), F.lit(1).alias("_kind"), "cfacshr")
    line = ev.unionByName(dd).withColumn("_y", F.year("date"))
    is_daily = F.col("_kind") == 1
    wrapped = F.when(is_daily, F.struct(F.col("cfacshr").alias("f")))
    line = line.withColumn("_wrapped", wrapped)
    forward = Window.partitionBy("permno", "_y").orderBy("date", "_kind")
    backward = Window.partitionBy("permno", "_y").orderBy(F.col("date").desc(), F.col("_kind").desc())
    # both frames grow from the group start, so each is computed in one pass
    before = F.last("_wrapped", ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last("_wrapped", ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1))
    line = line.withColumn("_before", before).withColumn("_after", after)
    day = F.when(is_daily, F.col("date"))
    per_year = line.groupBy("permno", "_y").agg(F.max_by("_wrapped", day).alias("_last"),
                                                F.min_by("_wrapped", day).alias("_first"))
    by_year = Window.partitionBy("permno").orderBy("_y")
    by_year_desc = Window.partitionBy("permno").orderBy(F.col("_y").desc())
    per_year = per_year.select(
        "permno", "_y",
        F.last("_last", ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
        F.last("_first", ignorenulls=True).over(by_year_desc.rowsBetween(Window.unboundedPreceding, -1)).alias("_next"))
    events = line.where(F.col("_kind") == 0).join(per_year, ["permno", "_y"])
    out = events.select("permno", "date", "distcd", "facshr",
                        F.coalesce("_before", "_prev")["f"].alias("cfacshr_before"),
                        F.coalesce("_after", "_next")["f"].alias("cfacshr_after"))
    exp = 1 + F.col("facshr")
    b, a = F.col("cfacshr_before"), F.col("cfacshr_after")
    consistent = F.when(b.isNotNull() & a.isNotNull() & (a != 0),
                        F.abs(b / a - exp) <= tolerance * F.abs(exp))
    return out.select("permno", "date", "distcd", "facshr", "cfacshr_before", "cfacshr_after",
                      exp.alias("expected_ratio"), consistent.alias("consistent"))
