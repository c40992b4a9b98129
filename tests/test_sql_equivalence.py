"""Every job with SQL stating its result returns exactly that, checked on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlake.plans import bonds, bonds_sql, equities, equities_sql, ingest, integrity, options, research, research_sql, runlog, series, series_sql, stored, stored_sql
from tests.compare import assert_same, duck

CASES = [
    (bonds.valid_bond_trades, bonds_sql.VALID_BOND_TRADES),
    (bonds.bond_daily_vwap, bonds_sql.BOND_DAILY_VWAP),
    (bonds.bond_volume_by_type_month, bonds_sql.BOND_VOLUME_BY_TYPE_MONTH),
    (bonds.bond_report_status_summary, bonds_sql.BOND_REPORT_STATUS_SUMMARY),
    (bonds.bond_credit_spreads, bonds_sql.BOND_CREDIT_SPREADS),
    (options.option_daily_summary, bonds_sql.OPTION_DAILY_SUMMARY),
    (options.option_quote_quality, bonds_sql.OPTION_QUOTE_QUALITY),
    (options.option_atm_iv_term, bonds_sql.OPTION_ATM_IV_TERM),
    (ingest.ingest_bond_trades, bonds_sql.INGEST_BOND_TRADES),
    (ingest.ingest_bond_issues, bonds_sql.INGEST_BOND_ISSUES),
    (ingest.ingest_option_quotes, bonds_sql.INGEST_OPTION_QUOTES),
    (equities.daily_coverage_after_merge, equities_sql.DAILY_COVERAGE_AFTER_MERGE),
    (equities.missing_value_report, equities_sql.MISSING_VALUE_REPORT),
    (equities.corporate_action_counts, equities_sql.CORPORATE_ACTION_COUNTS),
    (equities.index_constituent_returns, equities_sql.INDEX_CONSTITUENT_RETURNS),
    (equities.index_daily_returns, equities_sql.INDEX_DAILY_RETURNS),
    (equities.monthly_security_returns, equities_sql.MONTHLY_SECURITY_RETURNS),
    (equities.size_deciles_monthly, equities_sql.SIZE_DECILES_MONTHLY),
    (equities.rolling_volatility_21d, equities_sql.ROLLING_VOLATILITY_21D),
    (equities.rolling_beta_252d, equities_sql.ROLLING_BETA_252D),
    (equities.annual_dividends, equities_sql.ANNUAL_DIVIDENDS),
    (equities.members_as_of, equities_sql.MEMBERS_AS_OF),
    (equities.names_as_of, equities_sql.NAMES_AS_OF),
    (equities.universe_daily, equities_sql.UNIVERSE_DAILY),
    (equities.pending_securities, equities_sql.PENDING_SECURITIES),
    (equities.delisting_adjusted_returns, equities_sql.DELISTING_ADJUSTED_RETURNS),
    (equities.decoded_prices, equities_sql.DECODED_PRICES),
    (equities.split_adjusted_daily, equities_sql.SPLIT_ADJUSTED_DAILY),
    (equities.name_spells, equities_sql.NAME_SPELLS),
    (equities.membership_summary, equities_sql.MEMBERSHIP_SUMMARY),
    (equities.stock_daily_conflicts, equities_sql.STOCK_DAILY_CONFLICTS),
    (equities.upsert_preview, equities_sql.UPSERT_PREVIEW),
    (equities.extreme_returns, equities_sql.EXTREME_RETURNS),
    (equities.calendar_gaps, equities_sql.CALENDAR_GAPS),
    (equities.split_factor_check, equities_sql.SPLIT_FACTOR_CHECK),
    (equities.exchange_coverage_by_year, equities_sql.EXCHANGE_COVERAGE_BY_YEAR),
    (equities.industry_returns_monthly, equities_sql.INDUSTRY_RETURNS_MONTHLY),
    (equities.fundamentals_restatements, equities_sql.FUNDAMENTALS_RESTATEMENTS),
    (equities.latest_statements, equities_sql.LATEST_STATEMENTS),
    (equities.delisting_summary, equities_sql.DELISTING_SUMMARY),
    (equities.year_slice, equities_sql.YEAR_SLICE),
    (ingest.ingest_stock_daily, equities_sql.INGEST_STOCK_DAILY),
    (ingest.ingest_distributions, equities_sql.INGEST_DISTRIBUTIONS),
    (ingest.ingest_delistings, equities_sql.INGEST_DELISTINGS),
    (ingest.ingest_security_names, equities_sql.INGEST_SECURITY_NAMES),
    (ingest.ingest_index_spells, equities_sql.INGEST_INDEX_SPELLS),
    (ingest.ingest_fundamentals_annual, equities_sql.INGEST_FUNDAMENTALS_ANNUAL),
    (ingest.ingest_fundamentals_quarterly, equities_sql.INGEST_FUNDAMENTALS_QUARTERLY),
    (ingest.ingest_treasury_quotes, bonds_sql.INGEST_TREASURY_QUOTES),
    (research.build_research_panel, research_sql.BUILD_RESEARCH_PANEL),
    (research.build_macro_panel, research_sql.BUILD_MACRO_PANEL),
    (research.momentum_decile_backtest, research_sql.MOMENTUM_DECILE_BACKTEST),
    (research.fundamental_ratios, research_sql.FUNDAMENTAL_RATIOS),
    (runlog.run_log_summary, series_sql.RUN_LOG_SUMMARY),
    (runlog.failed_runs, series_sql.FAILED_RUNS),
    (runlog.ticker_mapping, series_sql.TICKER_MAPPING),
    (series.series_observations_flat, series_sql.SERIES_OBSERVATIONS_FLAT),
    (series.series_value_rejects, series_sql.SERIES_VALUE_REJECTS),
    (series.series_missing_pages, series_sql.SERIES_MISSING_PAGES),
    (series.pending_series_requests, series_sql.PENDING_SERIES_REQUESTS),
    (series.vintage_request_windows, series_sql.VINTAGE_REQUEST_WINDOWS),
    (series.series_as_of, series_sql.SERIES_AS_OF),
    (series.series_month_end, series_sql.SERIES_MONTH_END),
    (series.series_observation_range, series_sql.SERIES_OBSERVATION_RANGE),
    (series.series_revisions_in_range, series_sql.SERIES_REVISIONS_IN_RANGE),
    (series.series_revision_history, series_sql.SERIES_REVISION_HISTORY),
    (series.series_coverage, series_sql.SERIES_COVERAGE),
    (series.series_realtime_panel, series_sql.SERIES_REALTIME_PANEL),
    (series.series_revisions_stitched, series_sql.SERIES_REVISIONS_STITCHED),
    (equities.event_adjusted_prices, equities_sql.EVENT_ADJUSTED_PRICES),
    (equities.index_size_and_turnover, equities_sql.INDEX_SIZE_AND_TURNOVER),
    (stored.stock_daily_history, stored_sql.STOCK_DAILY_HISTORY),
    (stored.stored_table_diff, stored_sql.STORED_TABLE_DIFF),
    (bonds.treasury_yield_curve, bonds_sql.TREASURY_YIELD_CURVE),
    (options.option_volatility_index, bonds_sql.OPTION_VOLATILITY_INDEX),
    (bonds.bond_monthly_returns, bonds_sql.BOND_MONTHLY_RETURNS),
    (integrity.audit_stored_tables, stored_sql.AUDIT_STORED_TABLES),
    (ingest.ingest_series_latest, series_sql.INGEST_SERIES_LATEST),
    (ingest.ingest_series_vintages, series_sql.INGEST_SERIES_VINTAGES),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    expected = duck(d).execute(sql).fetchdf()
    assert_same(job(spark, d), expected)
