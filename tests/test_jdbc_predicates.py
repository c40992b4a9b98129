"""Year predicates of the JDBC pull cover every row exactly once and quote names."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from marketlake.datasets import BOND_ISSUES
from marketlake.sources.jdbc import quote_name, scan_jdbc, year_predicates


def test_predicates_partition_the_rows():
    con = duckdb.connect()
    con.execute('CREATE TABLE t ("date" DATE)')
    days = [dt.date(1984, 12, 31), dt.date(1985, 1, 1), dt.date(1996, 12, 31), dt.date(1997, 1, 1),
            dt.date(2024, 12, 31), dt.date(2025, 1, 1), None]
    con.executemany("INSERT INTO t VALUES (?)", [(d,) for d in days])
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0]
              for p in year_predicates("date", 1985, 2024)]
    assert sum(counts) == len(days)
    assert counts[1997 - 1985] == 1


def test_names_are_quoted():
    assert quote_name('a"b') == '"a""b"'


def test_year_slice_of_a_dataset_without_a_date_key_fails(spark):
    with pytest.raises(ValueError, match="no date"):
        scan_jdbc(spark, "jdbc:none", "fisd", BOND_ISSUES, {}, 2024, year=1997)
