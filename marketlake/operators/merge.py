"""Union, last-row-per-key deduplication and keyed merges.

Spark rows have no order, so "last" is made explicit: rows rank by the caller's order
columns (larger is later), then by every remaining column, descending with NULLs last, so the
choice is deterministic even where the source gave no order. ``row_number() == 1`` over the
key plans as a partial top-1 before the shuffle and a final one after it, so repeated copies
of one key are reduced map-side and never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return not isinstance(dtype, (T.MapType, T.VariantType))


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = (),
                 rest: bool = True) -> DataFrame:
    """Keep one whole row per ``key``: the largest by ``order``, ties broken by the other columns.

    NULL key parts group together, as ``groupBy`` does. No column of the kept row is filled in
    from another row.
    """
    others = [c for c in df.columns if c not in key and c not in order and _orderable(df, c)]
    ranking = [_q(c).desc_nulls_last() for c in order]
    if rest:
        ranking += [_q(c).desc_nulls_last() for c in others]
    if not ranking:
        ranking = [F.lit(1)]
    w = Window.partitionBy(*[_q(k) for k in key]).orderBy(*ranking)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column absent from one frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def preview_upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Dry run of merging ``batch`` into ``stored`` (both one row per key): how many keys would
    be inserted, updated (some value differs, NULL equal to NULL), unchanged, or retained.

    One full outer join on the key and one global aggregate; nothing is written.
    """
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_in_s"))
    i = batch.select(*key, *[F.col(c).alias(f"_i_{c}") for c in values], F.lit(True).alias("_in_i"))
    j = s.join(i, list(key), "full")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_i_{c}"))
    both = F.col("_in_s").isNotNull() & F.col("_in_i").isNotNull()
    return j.agg(
        F.count_if(F.col("_in_s").isNull()).alias("n_inserted"),
        F.count_if(both & differs).alias("n_updated"),
        F.count_if(both & ~differs).alias("n_unchanged"),
        F.count_if(F.col("_in_i").isNull()).alias("n_retained"),
    )
