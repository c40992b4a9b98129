"""Bring a raw batch to its declared shape: exact columns, declared types, one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import DatasetSpec
from marketlake.functions.casts import guarded_cast
from marketlake.operators.merge import last_per_key


def _q(name: str) -> str:
    return f"`{name}`"


def conform_columns(df: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Select the declared columns in declared order; raise naming any that are missing.

    Names match case-sensitively. Extra columns are dropped, except those in ``keep`` (such
    as arrival-order columns needed for ranking), which stay at the end.
    """
    present = set(df.columns)
    missing = [c for c in spec.columns if c not in present]
    if missing:
        raise ValueError(f"{spec.name}: batch lacks declared column(s): {', '.join(missing)}")
    return df.select(*[F.col(_q(c)) for c in spec.columns], *[F.col(_q(k)) for k in keep])


def cast_to_schema(df: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every declared column to its declared type with :func:`guarded_cast`."""
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = [guarded_cast(F.col(_q(f.name)), source[f.name], f.dataType, f.name).alias(f.name)
            for f in spec.schema.fields]
    return df.select(*cols, *[F.col(_q(k)) for k in keep])


def order_columns(df: DataFrame, spec: DatasetSpec) -> list[str]:
    """The dataset's arrival-order columns that this frame carries."""
    return [c for c in spec.order if c in df.columns]


def conform_batch(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Declared columns and types, still one row per input row, arrival-order columns kept."""
    keep = order_columns(df, spec)
    return cast_to_schema(conform_columns(df, spec, keep), spec, keep)


def validate_table(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Conform, cast, then keep the last row of each key, compared as declared types.

    Casting before deduplicating matters: keys that differ as text may be equal as dates or
    numbers, and the stored table must hold one row per declared-type key.
    """
    keep = order_columns(df, spec)
    # where arrival order is carried, rows equal in it are copies, so it alone decides and
    # the scan needs no other column for ranking
    return last_per_key(conform_batch(df, spec), spec.key, keep, rest=not keep).drop(*keep)


def with_year(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add ``year``, the calendar year of the dataset's partition date."""
    if spec.year_column is None:
        return df
    return df.withColumn("year", F.year(F.col(spec.year_column)).cast("int"))
