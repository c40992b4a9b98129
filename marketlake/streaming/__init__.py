"""Structured Streaming ingest: arriving files applied micro-batch by micro-batch."""

from marketlake.streaming.jobs import (
    bond_trades_clean,
    merge_series_tables,
    read_series_tables,
    read_stream,
    run_log_failures,
    series_pages_latest,
    stock_daily_upsert,
    upsert_stream,
    valid_from_latest,
)

__all__ = ["bond_trades_clean", "merge_series_tables", "read_series_tables", "read_stream",
           "run_log_failures",
           "series_pages_latest", "stock_daily_upsert", "upsert_stream", "valid_from_latest"]
