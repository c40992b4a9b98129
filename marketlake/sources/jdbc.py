"""Pull a dataset from a SQL database over JDBC, one read partition per calendar year.

Each executor task opens its own connection and reads one year of the first date column of
the dataset's key; one more partition takes rows whose date is NULL or outside the years, so
the partitions together cover the table exactly once. Names are quoted and years are integers,
so no text from outside reaches the SQL unescaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.datasets import DatasetSpec


def quote_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def year_clause(date_col: str, year: int) -> str:
    """Rows of one calendar year, half-open: [year-01-01, (year+1)-01-01)."""
    y = int(year)
    c = quote_name(date_col)
    return f"{c} >= DATE '{y:04d}-01-01' AND {c} < DATE '{y + 1:04d}-01-01'"


def year_predicates(date_col: str, first_year: int, last_year: int) -> list[str]:
    """One predicate per year from ``first_year`` to ``last_year``, plus one for the rest."""
    c = quote_name(date_col)
    preds = [year_clause(date_col, y) for y in range(int(first_year), int(last_year) + 1)]
    preds.append(f"{c} IS NULL OR {c} < DATE '{int(first_year):04d}-01-01' "
                 f"OR {c} >= DATE '{int(last_year) + 1:04d}-01-01'")
    return preds


def scan_jdbc(spark: SparkSession, url: str, table: str, spec: DatasetSpec, properties: dict[str, str],
              last_year: int, year: int | None = None) -> DataFrame:
    """The declared columns of ``table``, in declared order.

    With ``year``, only that calendar year of the dataset's slice date (an error for a dataset
    whose key holds no date). Without it, the whole table, split by year from the dataset's
    start year to ``last_year`` when it is year-partitioned.
    """
    date_col = spec.slice_date
    if year is not None:
        if date_col is None:
            raise ValueError(f"{spec.name}: its key holds no date column to slice by year")
        preds = [year_clause(date_col, year)]
    elif date_col is not None and spec.start_year is not None:
        preds = year_predicates(date_col, spec.start_year, last_year)
    else:
        preds = None
    src = quote_name(table) if "." not in table else ".".join(quote_name(p) for p in table.split("."))
    df = spark.read.jdbc(url, src, predicates=preds, properties=properties)
    return df.select(*spec.columns)
