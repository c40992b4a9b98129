"""Changes of stored tables that are written down first and merged later.

Rewriting a year for every few late rows costs more than the rows themselves. A frequent writer, such as
a stream, therefore appends each batch's rows to the table's change log, which costs as much as the batch is
large. Readers lay the waiting changes over the stored table, and a scheduled :func:`merge_changes`
moves them into it, rewriting each touched year once however many batches touched it.

The log of ``<folder>/<table>`` is ``<folder>/_changes/<table>``, with a folder for each batch. A batch appears there
whole, by a rename. Merged batches stay until someone deletes them; nothing reads them again. A table has one
writer at a time, for appending and for merging each.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.datasets import DatasetSpec
from marketlake.operators.conform import validate_table, with_year
from marketlake.operators.merge import last_per_key, union_by_name
from marketlake.session import broadcast_if_small
from marketlake.sources.parquet import beside, leave_mark, names_in, rename, scan_or_empty, upsert_table


def _log(path: str) -> str:
    return beside(path, "_changes")


def _numbers(spark: SparkSession, path: str, kind: str) -> list[int]:
    return sorted(int(name.removeprefix(kind)) for name in names_in(spark, path, kind))


def _last_merged(spark: SparkSession, path: str) -> int:
    return max(_numbers(spark, f"{_log(path)}/_merged", "upto="), default=-1)


def waiting_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the appended batches that are not merged yet."""
    merged = _last_merged(spark, path)
    return [n for n in _numbers(spark, _log(path), "batch=") if n > merged]


def append_changes(spark: SparkSession, batch: DataFrame, path: str, spec: DatasetSpec) -> None:
    """Add the newest row of each key of ``batch`` to the change log of the table at ``path``.

    The batch is checked and cast as an upsert would do it. Appending it again changes nothing that readers see,
    unless another batch came in between.
    """
    log = _log(path)
    written = f"{log}/_writing-{uuid.uuid4().hex[:12]}"
    with_year(validate_table(batch, spec), spec).write.option("compression", "snappy").parquet(written)
    last = max(_last_merged(spark, path), *_numbers(spark, log, "batch="), -1)
    rename(spark, written, f"{log}/batch={last + 1}")


def changes_in(spark: SparkSession, path: str, spec: DatasetSpec, batches: list[int]) -> DataFrame:
    """All rows of some appended batches, with the number of their ``batch``."""
    schema = T.StructType(spec.stored_schema.fields + [T.StructField("batch", T.LongType())])
    folders = [f"{_log(path)}/batch={n}" for n in batches]
    return spark.read.schema(schema).option("basePath", _log(path)).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _newest(changes: DataFrame, spec: DatasetSpec) -> DataFrame:
    return last_per_key(changes, spec.key, ["batch"], rest=False).drop("batch")


def with_changes(stored: DataFrame, changes: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Stored rows, with the newest of ``changes`` in place of those with the same key.

    Stored rows are not shuffled while the keys of the changes are few enough to broadcast.
    """
    keys = broadcast_if_small(changes.select(*[F.col(k).alias(f"_{k}") for k in spec.key]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.key])
    return union_by_name(stored.join(keys, same, "left_anti"), _newest(changes, spec))


def read_with_changes(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """The stored table as it will be once all waiting changes are merged."""
    batches = waiting_batches(spark, path)  # before the table: what is merged in between is then read twice, not missed
    stored = scan_or_empty(spark, path, spec)
    return with_changes(stored, changes_in(spark, path, spec, batches), spec) if batches else stored


def mark_merged(spark: SparkSession, path: str, batches: list[int]) -> None:
    """Note that the stored table holds these batches and all before them."""
    leave_mark(spark, f"{_log(path)}/_merged/upto={max(batches)}")


def merge_changes(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """Upsert all waiting changes into the stored table at ``path`` at once, and return it.

    A run that fails leaves the changes waiting; merging them again changes nothing.
    """
    batches = waiting_batches(spark, path)
    if batches:
        upsert_table(spark, _newest(changes_in(spark, path, spec, batches), spec), path, spec)
        mark_merged(spark, path, batches)
    return scan_or_empty(spark, path, spec)


def upsert_after_changes(spark: SparkSession, batch: DataFrame, path: str, spec: DatasetSpec) -> DataFrame:
    """Upsert ``batch`` into a table that may have waiting changes. They are older, so they are merged first."""
    if waiting_batches(spark, path):
        merge_changes(spark, path, spec)
    return upsert_table(spark, batch, path, spec)
