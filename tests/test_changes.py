"""Appended changes give the table that upserting every batch at once gives, before and after they are merged."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from marketlake.datasets import DELISTINGS, STOCK_DAILY
from marketlake.sources import changes
from marketlake.sources.parquet import scan_or_empty, upsert_table
from tests.compare import rows_of

RAW = "permno int, date date, ret double, retx double, prc double, vol double, shrout double, cfacshr double, batch_no int, row_seq long"


def invented_batches(spark, n, seed):
    """Few keys over three years, so batches replace each other's rows; some keys have a null part, some values are null."""
    rng = random.Random(seed)
    for batch in range(n):
        rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, *[dt.date(y, 1, d) for y in (2001, 2002, 2003) for d in (1, 2)]]),
                 rng.choice([None, float("nan"), rng.random()]), None, 1.0, 1.0, 1.0, 1.0, batch, i) for i in range(rng.choice([0, 1, 12]))]
        yield spark.createDataFrame(rows, RAW)


def same(a, b):
    return sorted(rows_of(a.toPandas()), key=repr) == sorted(rows_of(b.toPandas()), key=repr)


def files_under(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names}


@pytest.mark.parametrize("seed", range(2))
def test_changes_equal_upserts(spark, scratch_dir, seed):
    plain, logged = f"{scratch_dir}/plain", f"{scratch_dir}/logged"
    for n, batch in enumerate(invented_batches(spark, 6, seed)):
        upsert_table(spark, batch, plain, STOCK_DAILY)
        stored = files_under(logged)
        changes.append_changes(spark, batch, logged, STOCK_DAILY)
        assert files_under(logged) == stored  # the table itself is left alone
        expected = scan_or_empty(spark, plain, STOCK_DAILY)
        assert same(changes.read_with_changes(spark, logged, STOCK_DAILY), expected)
        if n in (2, 3, 5):
            assert same(changes.merge_changes(spark, logged, STOCK_DAILY), expected)
            assert not changes.waiting_batches(spark, logged)
            assert same(changes.read_with_changes(spark, logged, STOCK_DAILY), expected)


def test_a_merge_cut_off_before_its_mark_is_repeated(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    rows = lambda reason: spark.createDataFrame([(1, dt.date(2020, 1, 1), reason, 0.1, 1.0)], DELISTINGS.schema)
    changes.append_changes(spark, rows(500), path, DELISTINGS)
    changes.append_changes(spark, rows(501), path, DELISTINGS)

    def cut_off(*_):
        raise OSError("the machine is gone")

    with monkeypatch.context() as broken:
        broken.setattr(changes, "leave_mark", cut_off)
        with pytest.raises(OSError):
            changes.merge_changes(spark, path, DELISTINGS)
    assert changes.waiting_batches(spark, path) == [0, 1]
    for read in (changes.read_with_changes, changes.merge_changes):
        assert [r[2] for r in read(spark, path, DELISTINGS).collect()] == [501]
    changes.append_changes(spark, rows(502), path, DELISTINGS)
    assert changes.waiting_batches(spark, path) == [2]
    assert [r[2] for r in changes.read_with_changes(spark, path, DELISTINGS).collect()] == [502]
    changes.upsert_after_changes(spark, rows(503), path, DELISTINGS)  # newer than what waited
    assert [r[2] for r in changes.read_with_changes(spark, path, DELISTINGS).collect()] == [503]
