"""Landed API pages of economic series: flattening, validation, completeness audits,
vintage request windows and the long series tables.

A page is one row holding an array of observation elements, all text as sent. A request is
(series_code, request_kind, window_no), window_no being NULL for latest-value requests; the
same page can land more than once, the later copy having a later ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.datasets import VINTAGE_WINDOW
from marketlake.functions.text import is_decimal_text, is_iso_date_text, is_missing_marker
from marketlake.operators.merge import last_per_key

REQUEST = ("series_code", "request_kind", "window_no")
PAGE = REQUEST + ("page_offset",)
OBS_FIELDS = ("date", "value", "realtime_start", "realtime_end")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per observation element: its 0-based ``position`` in the page and ``seq``, its
    place in the request (page offset plus position); fields stay text as sent."""
    exploded = pages.select(*PAGE, "fetched_at", F.posexplode("observations").alias("position", "obs"))
    return exploded.select(
        *PAGE, "fetched_at", F.col("position").cast("int"),
        (F.col("page_offset") + F.col("position")).alias("seq"),
        *[F.col(f"obs.{f}").alias(f) for f in OBS_FIELDS])


def latest_page_copies(pages: DataFrame) -> DataFrame:
    """Keep the latest landed copy of each page (series, kind, window, offset)."""
    return last_per_key(pages, PAGE, ["fetched_at"], rest=False)


def _date_ok(c: Column) -> Column:
    return F.coalesce(is_iso_date_text(c), F.lit(False))


def _value_ok(c: Column) -> Column:
    return F.coalesce(is_missing_marker(c) | is_decimal_text(c), F.lit(False))


def first_bad_field(fields: tuple[str, ...] = OBS_FIELDS) -> Column:
    """Name of the first field whose text is unreadable (a date not YYYY-MM-DD, a value neither
    the missing marker nor decimal text), or NULL when all are readable."""
    out = F.lit(None).cast("string")
    for f in reversed(fields):
        ok = _value_ok(F.col(f)) if f == "value" else _date_ok(F.col(f))
        out = F.when(~ok, F.lit(f)).otherwise(out)
    return out


def rejected_elements(flat: DataFrame, fields: tuple[str, ...] = OBS_FIELDS) -> DataFrame:
    """Elements with unreadable text: which field failed first and its text as sent."""
    bad = flat.withColumn("field", first_bad_field(fields)).where(F.col("field").isNotNull())
    text = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in fields])
    return bad.withColumn("bad_text", text)


def parse_observations(flat: DataFrame, with_realtime: bool) -> DataFrame:
    """Drop missing markers and parse the rest: value to double, dates to dates."""
    kept = flat.where(~is_missing_marker(F.col("value")))
    cols = {"date": F.try_to_date("date", "yyyy-MM-dd"), "value": F.col("value").try_cast("double")}
    if with_realtime:
        cols["realtime_start"] = F.try_to_date("realtime_start", "yyyy-MM-dd")
        cols["realtime_end"] = F.try_to_date("realtime_end", "yyyy-MM-dd")
    return kept.withColumns(cols)


def expected_offsets(pages: DataFrame) -> DataFrame:
    """Page offsets each landed request calls for: 0, limit, 2*limit, ... below its count, taken
    from the request's latest page (a count of 0 expects offset 0 only)."""
    latest = last_per_key(pages.select(*REQUEST, "fetched_at", "total_count", "page_limit"),
                          REQUEST, ["fetched_at"], rest=True)
    last = F.greatest(F.col("total_count") - 1, F.lit(0))
    offsets = F.when(F.col("page_limit") > 0, F.sequence(F.lit(0).cast("bigint"), last, F.col("page_limit"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    return latest.select(*REQUEST, F.explode(offsets).alias("page_offset"))


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def missing_pages(pages: DataFrame) -> DataFrame:
    """Expected page offsets of landed requests for which no page landed."""
    exp = expected_offsets(pages)
    have = pages.select(*PAGE).distinct()
    return exp.join(have, null_safe_on(exp, have, PAGE), "left_anti")


def vintage_windows(catalog: DataFrame, size: int = VINTAGE_WINDOW) -> DataFrame:
    """Cut each series' distinct revision dates, ascending, into windows of at most ``size``:
    window number, first and last date and the number of dates."""
    dates = F.array_sort(F.array_distinct(F.col("vintage_dates")))
    exploded = (catalog.where(F.col("vintage_dates").isNotNull())
                .select("series_code", F.posexplode(dates).alias("pos", "d")))
    return (exploded.groupBy("series_code", F.floor(F.col("pos") / size).cast("int").alias("window_no"))
            .agg(F.min("d").alias("_first"), F.max("d").alias("_last"), F.count(F.lit(1)).cast("int").alias("n_dates"))
            .select("series_code", "window_no", F.try_to_date("_first", "yyyy-MM-dd").alias("first_date"),
                    F.try_to_date("_last", "yyyy-MM-dd").alias("last_date"), "n_dates"))


def expected_requests(catalog: DataFrame, size: int = VINTAGE_WINDOW) -> DataFrame:
    """Requests the catalog calls for: one latest request per series, and one vintage request
    per window of its revision dates."""
    latest = catalog.select("series_code", F.lit("latest").alias("request_kind"),
                            F.lit(None).cast("int").alias("window_no"))
    n = F.size(F.array_distinct(F.col("vintage_dates")))
    windows = (catalog.where(F.col("vintage_dates").isNotNull() & (F.size("vintage_dates") > 0))
               .select("series_code", F.lit("vintage").alias("request_kind"),
                       F.explode(F.sequence(F.lit(0), F.ceil(n / size).cast("int") - 1)).alias("window_no")))
    return latest.unionByName(windows)


def pending_requests(catalog: DataFrame, pages: DataFrame, size: int = VINTAGE_WINDOW) -> DataFrame:
    """Expected requests with no landed page at all (NULL window matching NULL)."""
    exp = expected_requests(catalog, size)
    have = pages.select(*REQUEST).distinct()
    return exp.join(have, null_safe_on(exp, have, REQUEST), "left_anti")


def label_series(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog labels: series_name = description, category = short name, dataset."""
    labels = catalog.select("series_code", F.col("description").alias("series_name"),
                            F.col("name").alias("category"), "dataset")
    return obs.join(labels, "series_code")


def revision_history(vintages: DataFrame) -> DataFrame:
    """Per observation: revisions, first release and value, latest start and value, change."""
    first = F.min_by(F.col("value"), F.col("realtime_start"))
    last = F.max_by(F.col("value"), F.col("realtime_start"))
    out = vintages.groupBy("series_code", "date").agg(
        F.count_distinct("realtime_start").alias("n_revisions"),
        F.min("realtime_start").alias("first_release"), first.alias("first_value"),
        F.max("realtime_start").alias("latest_start"), last.alias("latest_value"))
    return out.withColumn("total_revision",
                          F.when(F.col("n_revisions") == 1, F.lit(0.0))
                          .otherwise(F.col("latest_value") - F.col("first_value")))


def month_end_values(latest: DataFrame) -> DataFrame:
    """Last available observation of each series in each calendar month."""
    month = F.trunc("date", "month")
    w = Window.partitionBy("series_code", "month").orderBy(F.col("date").desc())
    return (latest.withColumn("month", month).withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("series_code", "month", "date", "value"))


# Day numbers count from this date; LEVELS dyadic levels cover 2**LEVELS days (to year 3135).
DAY_ZERO = "1700-01-01"
LEVELS = 19


def _day(c: Column) -> Column:
    return F.datediff(c, F.lit(DAY_ZERO).cast("date"))


def dyadic_blocks(lo: Column, hi: Column, levels: int = LEVELS) -> Column:
    """Aligned blocks exactly covering the day range [lo, hi]: at most two per level, each
    a struct (level, block), block ``k`` of level ``L`` spanning days [k * 2**L, (k+1) * 2**L).

    The classic bottom-up interval split, written as one ``aggregate`` over the levels so it
    runs inside the JVM as an ordinary column expression.
    """
    block = T.StructType([T.StructField("level", T.IntegerType()), T.StructField("block", T.LongType())])
    empty = F.array().cast(T.ArrayType(block))

    def one(n, lvl):
        return F.array(F.struct(lvl.alias("level"), n.cast("long").alias("block")))

    def step(acc, lvl):
        l, r, out = acc["l"], acc["r"], acc["out"]
        live = l < r
        take_l = live & (l % 2 == 1)
        l2 = F.when(take_l, l + 1).otherwise(l)
        take_r = live & (r % 2 == 1)
        r2 = F.when(take_r, r - 1).otherwise(r)
        out2 = F.concat(out, F.when(take_l, one(l, lvl)).otherwise(empty),
                        F.when(take_r, one(r - 1, lvl)).otherwise(empty))
        return F.struct(F.shiftright(l2, 1).alias("l"), F.shiftright(r2, 1).alias("r"), out2.alias("out"))

    start = F.struct(lo.cast("long").alias("l"), (hi + 1).cast("long").alias("r"), empty.alias("out"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), start, step, lambda acc: acc["out"])


def realtime_panel(vintages: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each series and each of its revision dates: the newest observation then published and its value."""
    dates = (catalog.where(F.col("vintage_dates").isNotNull())
             .select("series_code", F.explode(F.array_distinct("vintage_dates")).alias("v"))
             .select("series_code", F.try_to_date("v", "yyyy-MM-dd").alias("vintage_date"))
             .where(F.col("vintage_date").isNotNull()).distinct())
    return newest_known(vintages, dates)


def newest_known(vintages: DataFrame, dates: DataFrame) -> DataFrame:
    """For each (series_code, vintage_date) of ``dates``: the largest observation date with
    a revision valid on that day, and that observation's value as published then.

    Each revision's validity [realtime_start, realtime_end], clipped to the series' dates asked for,
    is split into aligned day blocks that keep the largest observation date; each
    date then looks up its one enclosing block per level. Only equi-joins and grouped
    aggregates, so no revision is paired with every date it covers.

    The joins are merges because Spark's size estimate leaves out the rows that ``explode`` adds:
    it would take millions of dates for a small table and broadcast them through the driver.
    """
    span = dates.groupBy("series_code").agg(F.min("vintage_date").alias("_v0"), F.max("vintage_date").alias("_v1"))
    rev = vintages.select("series_code", "date", "value", "realtime_start", "realtime_end")
    clipped = rev.join(span, "series_code").select(
        "series_code", "date",
        _day(F.greatest("realtime_start", "_v0")).alias("_lo"), _day(F.least("realtime_end", "_v1")).alias("_hi"))
    blocks = (clipped.where(F.col("_lo") <= F.col("_hi"))
              .select("series_code", "date", F.explode(dyadic_blocks(F.col("_lo"), F.col("_hi"))).alias("b"))
              .groupBy("series_code", F.col("b.level").alias("level"), F.col("b.block").alias("block"))
              .agg(F.max("date").alias("_best")))
    probes = dates.select("series_code", "vintage_date",
                          F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    probes = (probes.withColumn("_dv", _day(F.col("vintage_date")).cast("long"))
              .withColumn("block", F.expr("shiftright(_dv, level)")).drop("_dv"))
    newest = (probes.hint("merge").join(blocks, ["series_code", "level", "block"])
              .groupBy("series_code", "vintage_date").agg(F.max("_best").alias("obs_date")))
    valid = (newest.hint("merge").join(rev.withColumnRenamed("date", "obs_date"), ["series_code", "obs_date"])
             .where((F.col("realtime_start") <= F.col("vintage_date")) & (F.col("vintage_date") <= F.col("realtime_end"))))
    w = Window.partitionBy("series_code", "vintage_date").orderBy(F.col("realtime_start").desc())
    return (valid.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("series_code", "vintage_date", "obs_date", "value"))


def stitched_revisions(vintages: DataFrame) -> DataFrame:
    """One row for each stretch of days on which an observation was published with one value.

    A stored revision covers the days from ``realtime_start`` to ``realtime_end``; where several do, the latest start
    counts. Revisions of an observation, which are few, are cut at every start and end, each piece takes the
    value in force, and neighbouring pieces of equal value are joined. Days without a value separate rows.
    """
    observation = Window.partitionBy("series_code", "date").orderBy("valid_from")
    valid = vintages.where("realtime_start <= realtime_end")
    revisions = valid.groupBy("series_code", "date", "dataset").agg(F.sort_array(F.collect_list(F.struct(
        F.col("realtime_start").alias("start"), F.col("realtime_end").alias("end"), "value"))).alias("revisions"))
    edges = F.array_sort(F.array_distinct(F.concat(
        F.transform("revisions", lambda r: r["start"]), F.transform("revisions", lambda r: F.date_add(r["end"], 1)))))
    cut = revisions.withColumn("edges", edges).select("series_code", "date", "dataset", "revisions", "edges", F.posexplode("edges").alias("at", "valid_from"))
    in_force = F.try_element_at(F.filter("revisions", lambda r: (r["start"] <= F.col("valid_from")) & (F.col("valid_from") <= r["end"])), F.lit(-1))
    # the last edge is the day after everything and has no value
    pieces = cut.select("series_code", "date", "dataset", "valid_from", F.date_sub(F.get("edges", F.col("at") + 1), 1).alias("valid_to"),
                        in_force.alias("r")).where("r is not null")
    joins = (F.lag("valid_to").over(observation) == F.date_sub("valid_from", 1)) & (F.lag("r.value").over(observation).eqNullSafe(F.col("r.value")))
    runs = pieces.withColumn("is_new", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("is_new").over(observation))
    return runs.groupBy("series_code", "date", "run", "dataset").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("r.value").alias("value")).select(
        "series_code", "date", "valid_from", "valid_to", "value", "dataset")


def month_end_panel(vintages: DataFrame) -> DataFrame:
    """Each series' newest observation at every month end, and that of a year before, both as known on that day.

    Month ends run from a series' first revision to the newest revision of all. The observation of a year before is the newest dated
    12 to 13 months earlier; only revisions of those two months are looked at. They are joined by a merge, since compressed files
    of millions of revisions look small enough to broadcast.
    """
    newest_start = vintages.agg(F.max("realtime_start")).first()[0]
    series = vintages.groupBy("series_code", "dataset").agg(F.min("realtime_start").alias("first"))
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.lit(newest_start).cast("date"), "month"), F.expr("interval 1 month"))
    ends = series.select("series_code", F.explode(months).alias("month")).select("series_code", F.last_day("month").alias("vintage_date"))
    known = newest_known(vintages, ends.where(F.col("vintage_date") <= F.lit(newest_start)))
    after, upto = F.add_months("obs_date", -13), F.add_months("obs_date", -12)
    wanted = known.select("series_code", "vintage_date", after.alias("after"), upto.alias("upto"),
                          F.explode(F.array_distinct(F.array(F.trunc(after, "month"), F.trunc(upto, "month")))).alias("month"))
    dated = vintages.select("series_code", F.trunc("date", "month").alias("month"), "date", "realtime_start", "realtime_end", "value")
    then = wanted.hint("merge").join(dated, ["series_code", "month"]).where(
        "after < date and date <= upto and realtime_start <= vintage_date and vintage_date <= realtime_end")
    then = then.groupBy("series_code", "vintage_date").agg(F.max_by("value", F.struct("date", "realtime_start")).alias("value_12m_ago"))
    growth = F.try_divide("value", "value_12m_ago") - 1
    return known.join(then, ["series_code", "vintage_date"], "left").join(series, "series_code").select(
        F.col("vintage_date").alias("month_end"), "series_code", "dataset", "obs_date", "value", "value_12m_ago", growth.alias("growth_12m"))
