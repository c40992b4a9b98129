"""Point-in-time reads: index membership, name records and series revisions as known on a date.

Every temporal join keeps the security key as an equality, so Spark plans a hash join (a
broadcast one when the dimension side is checked to be small) with the date range as a
residual condition; no nested-loop join and no look-ahead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import broadcast_if_small


def _on_member_day(spells: DataFrame, rows: DataFrame, date_col: str):
    return ((rows["permno"] == spells["_sp_permno"]) & (spells["_sp_start"] <= rows[date_col])
            & (spells["_sp_ending"].isNull() | (rows[date_col] <= spells["_sp_ending"])))


def members_as_of(rows: DataFrame, spells: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose security was an index member on ``date_col``: some spell with
    ``start <= d`` and (``ending`` NULL or ``d <= ending``); the ending day is a member day.

    A semi join, so overlapping or repeated spells never duplicate a row.
    """
    sp = spells.select(F.col("permno").alias("_sp_permno"), F.col("start").alias("_sp_start"),
                       F.col("ending").alias("_sp_ending")).distinct()
    sp = broadcast_if_small(sp)
    return rows.join(sp, _on_member_day(sp, rows, date_col), "left_semi")


def select_universe(rows: DataFrame, spells: DataFrame, permnos: Iterable[int] | None = None) -> DataFrame:
    """Every row of every security that was ever an index member (or of a given list),
    on every date, whether or not it was a member that day or was delisted later."""
    if permnos is not None:
        return rows.where(F.col("permno").isin(list(permnos)))
    ever = broadcast_if_small(spells.select("permno").distinct())
    return rows.join(ever, "permno", "left_semi")


NAME_ATTRS = ("ticker", "comnam", "exchcd", "shrcd", "siccd", "ncusip")


def name_spells(names: DataFrame) -> DataFrame:
    """Close each effective-dated name record: it ends the day before the next record starts.

    ``names`` holds one record per (permno, namedt). The latest record has a NULL end, meaning
    still in force. The window covers one security's name history, a small group.
    """
    w = Window.partitionBy("permno").orderBy("namedt")
    nxt = F.lead("namedt").over(w)
    return names.select("permno", "namedt", F.date_sub(nxt, 1).alias("nameenddt"), *NAME_ATTRS)


def names_as_of(rows: DataFrame, names: DataFrame, date_col: str = "date") -> DataFrame:
    """Attach to each row the name record in force on its date: the record of the same permno
    with the largest ``namedt <= date``. Rows before the first record get NULL attributes.

    A backward as-of join expressed as an equi-join on permno with the record's validity
    interval [namedt, next namedt) as residual; each row matches at most one record.
    """
    spells = name_spells(names)
    sp = spells.select(F.col("permno").alias("_n_permno"), "namedt", F.col("nameenddt").alias("_n_end"),
                       *NAME_ATTRS)
    sp = broadcast_if_small(sp)
    cond = ((rows["permno"] == sp["_n_permno"]) & (sp["namedt"] <= rows[date_col])
            & (sp["_n_end"].isNull() | (rows[date_col] <= sp["_n_end"])))
    return rows.join(sp, cond, "left").drop("_n_permno", "_n_end")


def revisions_as_of(vintages: DataFrame, as_of, open_end: str = "9999-12-31") -> DataFrame:
    """Each (series_code, date) as known on ``as_of``: the revision valid then
    (``realtime_start <= as_of <= realtime_end``), the latest start if several are."""
    d = F.lit(as_of).cast("date")
    valid = vintages.where((F.col("realtime_start") <= d) & (d <= F.col("realtime_end")))
    w = Window.partitionBy("series_code", "date").orderBy(F.col("realtime_start").desc(), F.col("value").desc_nulls_last())
    return (valid.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("series_code", "date", "value", "realtime_start"))


def membership_changes(spells: DataFrame) -> DataFrame:
    """Members, joiners and leavers on every day on which an index's membership changes.

    Repeated, overlapping and adjoining spells of a security are first made one stay. A stay adds a member on its first
    day and takes one away on the day after its last, so members are a running sum over the days with a
    change, of which the calendar has few, and no spell is ever spelled out in days.
    """
    valid = spells.where(F.col("ending").isNull() | (F.col("ending") >= F.col("start"))).select(
        "permno", "start", F.coalesce("ending", F.lit("9999-12-31").cast("date")).alias("ending"))
    so_far = Window.partitionBy("permno").orderBy("start", "ending")
    reached = F.max("ending").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.coalesce(F.date_diff("start", reached) > 1, F.lit(True))
    numbered = valid.withColumn("is_new", is_new.cast("int")).withColumn("stay", F.sum("is_new").over(so_far))
    stays = numbered.groupBy("permno", "stay").agg(F.min("start").alias("start"), F.max("ending").alias("ending"))
    changes = stays.select(F.explode(F.array(
        F.struct(F.col("start").alias("date"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(F.when(F.col("ending") < "9999-12-31", F.date_add("ending", 1)).alias("date"), F.lit(0).alias("joined"), F.lit(1).alias("left")),
    )).alias("c")).select("c.*").where("date is not null")
    days = changes.groupBy("date").agg(F.sum("joined").alias("n_joined"), F.sum("left").alias("n_left"))
    members = F.sum(F.col("n_joined") - F.col("n_left")).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("date", members.alias("n_members"), "n_joined", "n_left")
