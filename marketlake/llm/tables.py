"""Intermediate tables that more than one later step reads."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import marketlake
from marketlake.session import broadcast_if_small, run_folder


def let_tasks_import(spark: SparkSession) -> None:
    """Tell Python tasks where the driver found this package, for machines that see the same folders.

    On other clusters the package has to be installed, or shipped with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(marketlake.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and return the stored copy.

    Later steps read the files instead of computing ``df`` again, a lost executor costs only
    the steps after the write, and Spark knows the table's true size when it plans joins.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_NO_ID = -(1 << 63)


def joinable_id(column: str) -> Column:
    """An id as a long that also joins where it is null; ``plain_id`` turns it back."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NO_ID))


def plain_id(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(_NO_ID)).alias(column)


def number_rows(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """A stored copy of ``rows`` with ``position`` in its group, from 0, and ``in_group``, the group's size.

    Rows are laid out by ranges of (group, order), so a group of any size is shared by many tasks.
    Spark numbers the rows of each task's range; only where a group begins in each range, and how
    many rows it has there, is summed up. Nulls come first. ``rows`` is read twice, so it should be
    a stored table; ``order`` should tell all different rows apart.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    stored = write_once(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("_at", F.monotonically_increasing_id()), name)
    # Spark's row ids hold the number of the partition above bit 33
    pieces = stored.groupBy(F.shiftright("_at", 33).alias("_range"), F.col(group).alias("_group")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"))
    of_group = Window.partitionBy("_group")
    so_far = of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = write_once(pieces.select("_range", "_group", (F.sum("_n").over(so_far) - F.col("_n") - F.col("_first")).alias("_shift"),
                                      F.sum("_n").over(of_group).alias("in_group")), f"{name}-ranges")
    same = (F.shiftright("_at", 33) == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))
    return stored.join(broadcast_if_small(pieces), same).withColumn("position", F.col("_at") + F.col("_shift")).drop(
        "_at", "_range", "_group", "_shift")
