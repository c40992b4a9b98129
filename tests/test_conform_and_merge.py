"""Declared-type casts, column checks and last-row-per-key merges on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from marketlake.datasets import DatasetSpec
from marketlake.operators.conform import conform_columns, validate_table
from marketlake.operators.merge import last_per_key
from marketlake.sources.parquet import upsert_table

SPEC = DatasetSpec("test.daily", T.StructType([
    T.StructField("permno", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("ret", T.DoubleType()), T.StructField("code", T.ShortType()),
]), ("permno", "date"), order=("seq",))

D1 = dt.date(2020, 1, 2)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_lossy_casts_raise(spark):
    bad_int = _df(spark, [(1.5, D1, 0.1, 1, 1)], "permno double, date date, ret double, code int, seq int")
    with pytest.raises(Exception, match="lossy cast of column 'permno'"):
        validate_table(bad_int, SPEC).collect()
    too_big = _df(spark, [(1, D1, 0.1, 40000, 1)], "permno int, date date, ret double, code int, seq int")
    with pytest.raises(Exception, match="lossy cast of column 'code'"):
        validate_table(too_big, SPEC).collect()


def test_exact_casts_pass_and_nan_becomes_null(spark):
    rows = _df(spark, [(2.0, "2020-01-02", float("nan"), 7, 1)], "permno double, date string, ret double, code bigint, seq int")
    out = validate_table(rows, SPEC).collect()
    assert out == [T.Row(permno=2, date=D1, ret=None, code=7)]


def test_timestamp_key_equals_date_after_cast(spark, scratch_dir):
    stored = _df(spark, [(1, D1, 10.0, 1, 0)], "permno int, date date, ret double, code int, seq int")
    incoming = _df(spark, [(1, dt.datetime(2020, 1, 2), 11.0, 1, 1)], "permno int, date timestamp_ntz, ret double, code int, seq int")
    upsert_table(spark, stored, f"{scratch_dir}/table", SPEC)
    out = upsert_table(spark, incoming, f"{scratch_dir}/table", SPEC).collect()
    assert [(r.permno, r.date, r.ret) for r in out] == [(1, D1, 11.0)]


def test_missing_column_is_named_and_extra_dropped(spark):
    df = _df(spark, [(1, D1, 0.1, "x")], "permno int, date date, ret double, foo string")
    with pytest.raises(ValueError, match="code"):
        conform_columns(df, SPEC)
    ok = _df(spark, [(1, D1, 0.1, 1, "x")], "permno int, date date, ret double, code int, foo string")
    assert conform_columns(ok, SPEC).columns == ["permno", "date", "ret", "code"]


def test_last_row_wins_null_keys_group_and_null_overwrites(spark):
    rows = [(1, D1, 10.0, 1, 1), (1, D1, 11.0, 1, 2), (1, D1, None, 1, 3),  # a later NULL replaces a value
            (None, D1, 5.0, 1, 1), (None, D1, 6.0, 1, 2)]  # NULL keys compare equal
    df = _df(spark, rows, "permno int, date date, ret double, code int, seq int")
    out = {r.permno: r.ret for r in last_per_key(df, SPEC.key, ["seq"]).collect()}
    assert out == {1: None, None: 6.0}


def test_padded_text_key_is_kept(spark):
    spec = DatasetSpec("t", T.StructType([T.StructField("gvkey", T.StringType()),
                                          T.StructField("x", T.DoubleType())]), ("gvkey",))
    out = validate_table(_df(spark, [("001690", 1.0)], "gvkey string, x double"), spec).collect()
    assert out[0].gvkey == "001690"


def test_ties_without_order_pick_the_same_row_every_time(spark):
    rows = [(1, D1, 0.5, 2, 0), (1, D1, 0.7, 1, 0), (1, D1, None, 3, 0)]
    df = _df(spark, rows, "permno int, date date, ret double, code int, seq int")
    picks = {tuple(last_per_key(df.repartition(n), SPEC.key, []).drop("seq").collect()[0]) for n in (1, 3, 5)}
    assert picks == {(1, D1, 0.7, 1)}


def test_nan_in_integer_column_is_null(spark):
    df = _df(spark, [(1, D1, 0.1, float("nan"), 1)], "permno int, date date, ret double, code double, seq int")
    out = validate_table(df, SPEC).collect()[0]
    assert out.code is None and not (isinstance(out.ret, float) and math.isnan(out.ret))
