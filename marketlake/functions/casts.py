"""Casts to declared types that fail instead of losing information.

Spark's own casts truncate 1.5 to 1 and turn unreadable text into NULL (or raise a generic
error), so each declared column is built as one expression that

* turns NaN into NULL (a missing float is NULL in the stored table),
* raises, naming the column and value, when a value cannot be represented exactly,
* otherwise casts.

The guard is part of the value expression itself, so Catalyst cannot prune it while the
column is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGE = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}

_FLOATS = (T.FloatType, T.DoubleType)
_INTEGRAL = tuple(_INT_RANGE)


def _fail(name: str, target: T.DataType, value: Column) -> Column:
    return F.raise_error(F.concat(
        F.lit(f"lossy cast of column '{name}' to {target.simpleString()}: "),
        F.coalesce(value.cast("string"), F.lit("NULL"))))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def guarded_cast(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``c`` from ``source`` to ``target``; NaN becomes NULL and lossy values raise."""
    if isinstance(source, _FLOATS):
        c = nan_to_null(c)
    if type(source) is type(target):
        return c
    if isinstance(target, _INTEGRAL):
        lo, hi = _INT_RANGE[type(target)]
        if isinstance(source, _FLOATS) or isinstance(source, T.DecimalType):
            ok = (c == F.floor(c)) & (c >= F.lit(lo)) & (c <= F.lit(hi))
            return F.when(c.isNull(), F.lit(None).cast(target)) \
                .when(ok, c.cast(target)).otherwise(_fail(name, target, c).cast(target))
        if isinstance(source, _INTEGRAL):
            ok = (c >= F.lit(lo)) & (c <= F.lit(hi))
            return F.when(c.isNull() | ok, c.try_cast(target)).otherwise(_fail(name, target, c).cast(target))
        if isinstance(source, T.StringType):
            as_dec = F.trim(c).try_cast(T.DecimalType(38, 0))
            exact = F.trim(c).try_cast(T.DecimalType(38, 10))
            ok = as_dec.isNotNull() & (exact == as_dec) & (as_dec >= F.lit(lo)) & (as_dec <= F.lit(hi))
            return F.when(c.isNull(), F.lit(None).cast(target)) \
                .when(ok, as_dec.cast(target)).otherwise(_fail(name, target, c).cast(target))
    if isinstance(target, _FLOATS):
        if isinstance(source, (T.StringType,) + _INTEGRAL) or isinstance(source, (_FLOATS, T.DecimalType)):
            out = c.try_cast(target)
            exact = out.isNotNull()
            if isinstance(source, _INTEGRAL):  # beyond 2**53 not every integer has a double
                exact = exact & (out < F.lit(2.0**63)) & (out.cast("bigint") == c)
            return F.when(c.isNull(), F.lit(None).cast(target)) \
                .when(exact, nan_to_null(out)).otherwise(_fail(name, target, c).cast(target))
    if isinstance(target, T.DateType):
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)):
            out = c.cast(target)
            ok = out.cast(source) == c
            return F.when(c.isNull() | ok, out).otherwise(_fail(name, target, c).cast(target))
        if isinstance(source, T.StringType):
            out = F.try_to_date(c, "yyyy-MM-dd")
            return F.when(c.isNull() | out.isNotNull(), out).otherwise(_fail(name, target, c).cast(target))
    if isinstance(target, T.StringType):
        return c.cast(target)
    if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return c.cast(target)
    if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        out = c.try_cast(target)
        return F.when(c.isNull() | out.isNotNull(), out).otherwise(_fail(name, target, c).cast(target))
    raise TypeError(f"column '{name}': no safe cast from {source.simpleString()} to {target.simpleString()}")
