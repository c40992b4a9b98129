"""Stored Parquet tables: scans, safe replacement and keyed upserts.

A new version is always written in full beside the stored one, which is where every cast guard
fires, and only then do the two change places by renaming. The version before stays in the spare
place until the next write replaces it, so rows that were stored are never deleted before newer
ones are in place. A failed write or rename leaves or puts back the old version, and a run that
ended between two renames is put right when the table is next written.

Readers never change a file. While a version is between places, its old rows are read where they are held.

* single table: the whole table is one version.
* year-partitioned: each year folder is. Only the years a batch touches are read, merged and
  rewritten. A key never changes year, because the year comes from a key column.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import DatasetSpec
from marketlake.operators.conform import conform_batch, order_columns, with_year
from marketlake.operators.merge import last_per_key, union_by_name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def files_identity(spark: SparkSession, *paths: str) -> str:
    """A checksum of the names, sizes and modification times of all files under ``paths``."""
    seen = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:32]


def beside(path: str, place: str) -> str:
    """Where ``place``, a folder next to the table at ``path``, holds what belongs to this table."""
    parent, _, base = path.rstrip("/").rpartition("/")
    return f"{parent}/{place}/{base}"


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = _fs(spark, old)
    target = _fs(spark, new)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {old} to {new}")


def names_in(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that begin with ``prefix``, sorted; none if there is no folder."""
    fs, p = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if name.startswith(prefix))


def _years_in(spark: SparkSession, path: str) -> list[str]:
    return names_in(spark, path, "year=")


def leave_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, unless there is one."""
    fs, p = _fs(spark, path)
    fs.createNewFile(p)


def _change_places(spark: SparkSession, path: str, spare: str, held: str) -> None:
    """Put the version at ``spare`` in place of the one at ``path``, which becomes the spare one."""
    there = path_exists(spark, path)
    if there:
        rename(spark, path, held)
    try:
        rename(spark, spare, path)
    except Exception:
        if there:
            rename(spark, held, path)
        raise
    if there:
        rename(spark, held, spare)


def restore(spark: SparkSession, path: str) -> None:
    """Finish or undo a replacement that was cut off between two renames. Only a table's writer may do so."""
    held, spare = beside(path, "_held"), beside(path, "_spare")
    if not path_exists(spark, held):
        return
    years = _years_in(spark, held)
    fs, p = _fs(spark, held)
    single = [""] if not years and len(fs.listStatus(p)) else []
    for part in [f"/{y}" for y in years] or single:
        rename(spark, held + part, (spare if path_exists(spark, path + part) else path) + part)


def scan_or_empty(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """The stored table at ``path`` with its declared schema; no table gives an empty frame.

    A table, or a year of it, that a writer is just replacing is read from the place where it is held.
    """
    schema, held = spec.stored_schema, beside(path, "_held")
    read = spark.read.schema(schema)
    if spec.year_column is None:
        # the last look is for a new version that has taken its place since the first
        place = next((p for p in (path, held, path) if path_exists(spark, p)), None)
        return read.parquet(place) if place else spark.createDataFrame([], schema)
    while True:
        there = _years_in(spark, path)
        between = sorted(set(_years_in(spark, held)) - set(there))
        if there == _years_in(spark, path):
            break
    tables = [read.parquet(path)] if path_exists(spark, path) else []
    tables += [read.option("basePath", held).parquet(*[f"{held}/{year}" for year in between])] if between else []
    return union_by_name(*tables) if tables else spark.createDataFrame([], schema)


def open_for_update(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """The stored table for a job that will replace it: a replacement that was cut off is put right first."""
    restore(spark, path)
    return scan_or_empty(spark, path, spec)


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the whole Snappy Parquet table at ``path``, replacing it only on success.

    ``df`` may read the stored table itself, as opened by :func:`open_for_update`.
    """
    restore(spark, path)
    spare = beside(path, "_spare")
    df.write.option("compression", "snappy").mode("overwrite").partitionBy(*partition_by).parquet(spare)
    _change_places(spark, path, spare, beside(path, "_held"))


def write_years(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the year folders that ``df`` has rows of; if one can't be replaced, none is."""
    restore(spark, path)
    spare, held, done = beside(path, "_spare"), beside(path, "_held"), []
    df.write.option("compression", "snappy").mode("overwrite").partitionBy("year").parquet(spare)
    try:
        for year in _years_in(spark, spare):
            new = not path_exists(spark, f"{path}/{year}")
            _change_places(spark, f"{path}/{year}", f"{spare}/{year}", f"{held}/{year}")
            done.append((year, new))
    except Exception:
        for year, new in done:
            if new:
                rename(spark, f"{path}/{year}", f"{spare}/{year}")
            else:
                _change_places(spark, f"{path}/{year}", f"{spare}/{year}", f"{held}/{year}")
        raise


def _merge(stored: DataFrame, batch: DataFrame, spec: DatasetSpec, keep: list[str]) -> DataFrame:
    tagged = union_by_name(stored.withColumn("_batch", F.lit(0)), batch.withColumn("_batch", F.lit(1)))
    return last_per_key(tagged, spec.key, ["_batch", *keep], rest=not keep).drop("_batch", *keep)


def upsert_table(spark: SparkSession, batch: DataFrame, path: str, spec: DatasetSpec) -> DataFrame:
    """Merge ``batch`` into the single stored table at ``path``; the newest row of a key wins.

    The batch is checked and cast on its own before the union, so keys compare as declared
    types; one shuffle on the key then merges stored and incoming rows. Rerunning with the same
    batch changes nothing. Returns the stored table read back.
    """
    if spec.year_column is not None:
        return upsert_by_year(spark, batch, path, spec)
    keep = order_columns(batch, spec)
    incoming = conform_batch(batch, spec)
    stored = open_for_update(spark, path, spec)
    write_table(spark, _merge(stored, incoming, spec, keep), path)
    return scan_or_empty(spark, path, spec)


def touched_years(batch: DataFrame) -> list[int | None]:
    """Distinct years of a batch; bounded by the calendar, so safe to bring to the driver."""
    return [r[0] for r in batch.select("year").distinct().collect()]


def year_filter(years: list[int | None]):
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(known) if known else F.lit(False)
    if any(y is None for y in years):
        cond = cond | F.col("year").isNull()
    return cond


def upsert_by_year(spark: SparkSession, batch: DataFrame, path: str, spec: DatasetSpec) -> DataFrame:
    """Merge ``batch`` into the year-partitioned table at ``path``, rewriting touched years only.

    Stored rows are read for the touched years only (partition pruning on ``year``). The merged
    rows are range-partitioned by year and key before the write, so each task writes few year
    folders and files stay clustered by key. Returns the whole stored table read back.
    """
    keep = order_columns(batch, spec)
    incoming = with_year(conform_batch(batch, spec), spec)
    years = touched_years(incoming)
    if years:
        stored = open_for_update(spark, path, spec).where(year_filter(years))
        merged = _merge(stored, incoming, spec, keep)
        laid_out = merged.repartitionByRange("year", *spec.key).sortWithinPartitions("year", *spec.key)
        write_years(spark, laid_out, path)
    return scan_or_empty(spark, path, spec)
