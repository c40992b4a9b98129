"""Checks that the stored tables agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import (
    BOND_ISSUES,
    BOND_TRADES,
    DELISTINGS,
    DISTRIBUTIONS,
    INDEX_SPELLS,
    OPTION_QUOTES,
    SECURITY_NAMES,
    STOCK_DAILY,
)
from marketlake.operators.market import valid_trades
from marketlake.plans.common import raw_table
from marketlake.plans.ingest import ingest_batch, table_path
from marketlake.session import run_folder
from marketlake.sources.parquet import scan_or_empty, write_table

AUDITED = {"stock_daily": STOCK_DAILY, "distributions": DISTRIBUTIONS, "delistings": DELISTINGS, "security_names": SECURITY_NAMES,
           "index_spells": INDEX_SPELLS, "bond_trades": BOND_TRADES, "bond_issues": BOND_ISSUES, "option_quotes": OPTION_QUOTES}


def _against(rows: DataFrame, bounds: DataFrame, key: str, bound, fails: str) -> DataFrame:
    """Rows for which ``fails`` is true of ``bound``, one figure for each ``key`` of another table, or NULL if it has none."""
    return rows.join(bounds.groupBy(key).agg(bound.alias("bound")), key, "left").where(fails).drop("bound")


def broken_rules(spark: SparkSession, warehouse: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each rule the rows that it is about and those that break it."""
    table = {name: scan_or_empty(spark, table_path(warehouse, spec.name), spec) for name, spec in AUDITED.items()}
    prices, issues, spells = table["stock_daily"], table["bond_issues"].withColumnRenamed("cusip", "cusip_id"), table["index_spells"]
    trades, days = valid_trades(table["bond_trades"]), table["stock_daily"].select("permno", "date")
    on_member_day = (spells.permno == days.permno) & (days.date >= spells.start) & (days.date <= F.coalesce(spells.ending, days.date))
    return {
        "price_without_name": (prices, _against(prices, table["security_names"], "permno", F.min("namedt"), "bound is null or bound > date")),
        "price_after_delisting": (prices, _against(prices, table["delistings"], "permno", F.max("dlstdt"), "date > bound")),
        "event_without_price": (table["distributions"], table["distributions"].join(days, ["permno", "date"], "left_anti")),
        "delisting_without_price": (table["delistings"], _against(table["delistings"], days, "permno", F.min("date"), "bound is null or bound > dlstdt")),
        "member_without_price": (spells, spells.join(days, on_member_day, "left_anti")),
        "trade_without_issue": (trades, trades.join(issues, "cusip_id", "left_anti")),
        "trade_after_maturity": (trades, _against(trades, issues, "cusip_id", F.max("maturity"), "trd_exctn_dt > bound")),
        "quote_after_expiry": (table["option_quotes"], table["option_quotes"].where("date > exdate")),
    }


def audit_warehouse(spark: SparkSession, warehouse: str, findings: str) -> DataFrame:
    """Check every rule on the stored tables and store the rows that break it under ``findings``, one table a rule.

    The audited tables are only read. Returns for each rule how many rows were checked and how many failed.
    """
    counts = []
    for name, (checked, failing) in broken_rules(spark, warehouse).items():
        write_table(spark, failing, f"{findings}/{name}")
        counts.append((name, checked.count(), spark.read.schema(failing.schema).parquet(f"{findings}/{name}").count()))
    return spark.createDataFrame(counts, "check_name string, n_checked long, n_failed long")


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the market tables and check them against each other."""
    run = run_folder(spark, "audit_stored_tables")
    for name, spec in AUDITED.items():
        ingest_batch(spark, raw_table(spark, data_dir, name), f"{run}/warehouse", spec)
    return audit_warehouse(spark, f"{run}/warehouse", f"{run}/findings")
