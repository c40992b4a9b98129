"""Versions of keyed tables: which rows held from which load batch on, and where two tables differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_runs(versions: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Validity of each version of a key, in load batches: ``from_batch`` and ``to_batch``, the batch that ended it.

    ``versions`` has one row per key and batch that sent it, with the batch as ``from_batch``. A version equal to the one
    before it is no new one. ``to_batch`` is NULL for what still stands.
    """
    in_order = Window.partitionBy(*key).orderBy("from_batch")
    row = F.struct(*values)
    started = versions.withColumn("_same", F.lag(row).over(in_order).eqNullSafe(row)).where("not _same")
    return started.drop("_same").withColumn("to_batch", F.lead("from_batch").over(in_order))


def as_of_batch(history: DataFrame, batch: int) -> DataFrame:
    """The rows of a history that stood after load batch ``batch``."""
    return history.where((F.col("from_batch") <= batch) & (F.col("to_batch").isNull() | (F.col("to_batch") > batch)))


def range_checksums(table: DataFrame, ranges: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Rows and a checksum of all rows, in whatever order, for each of some ranges of a table."""
    row = F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])
    return table.groupBy(*ranges).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(row.cast("decimal(38,0)")).alias("s"))


def changed_keys(old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys that one of two tables lacks or whose values differ, with ``change`` and the names of ``changed_columns``.

    Both tables have one row per key. NULL equals NULL.
    """
    side = lambda t, name: t.select(*key, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), list(key), "full")
    names = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(names) > 0, "changed")
    return both.select(*key, change.alias("change"), F.when(change == "changed", F.array_join(names, ",")).alias("changed_columns")).where(
        "change is not null")
