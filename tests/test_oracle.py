"""Each report against an independent DuckDB statement over the same tables.

The statements use inequality joins where the Spark plans use windows and
balance segments, so agreement checks the plan, not just the arithmetic.
Runs on the smallest scale and on the copy with nulls, repeats and odd keys.
"""

from __future__ import annotations

import inspect

import pytest

from helpers import assert_same_rows, duck, duck_rows, rows_of
from marketbook.operators import changes, dimension, incremental, ledger, quality, returns
from marketbook.plans import jobs, warehouse
from marketbook.sources import payloads
from marketbook.streaming import jobs as stream_jobs

AS_OF = "2024-07-05 18:00:00"  # the run that the statements describe


def report(spark, root, name):
    run = getattr(warehouse, name)
    return run(spark, root, as_of=AS_OF) if "as_of" in inspect.signature(run).parameters else run(spark, root)


CASES = {
    "daily_trade_totals": ledger.DAILY_TRADE_TOTALS_SQL,
    "cumulative_position": ledger.CUMULATIVE_POSITION_SQL,
    "traded_tickers": ledger.TRADED_TICKERS_SQL,
    "calendar_bounds": ledger.CALENDAR_BOUNDS_SQL,
    "date_bounds": ledger.DATE_BOUNDS_SQL,
    "calendar_spine": ledger.CALENDAR_SPINE_SQL,
    "ticker_universe": dimension.TICKER_UNIVERSE_SQL,
    "traded_without_info": dimension.TRADED_WITHOUT_INFO_SQL,
    "high_water_mark": incremental.HIGH_WATER_MARK_SQL,
    "check_ledger_nulls": quality.CHECK_LEDGER_NULLS_SQL,
    "duplicate_quotes": quality.DUPLICATE_QUOTES_SQL,
    "duplicate_news": quality.DUPLICATE_NEWS_SQL,
    "stale_tickers": quality.STALE_TICKERS_SQL,
    "quote_coverage": quality.QUOTE_COVERAGE_SQL,
    "trades_after_last_quote": quality.TRADES_AFTER_LAST_QUOTE_SQL,
    "trades_outside_day_range": quality.TRADES_OUTSIDE_DAY_RANGE_SQL,
    "news_volume_daily": quality.NEWS_VOLUME_DAILY_SQL,
    "latest_news_per_ticker": quality.LATEST_NEWS_PER_TICKER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = report(spark, root, name)
    names, expected = duck_rows(duck(root), CASES[name])
    assert df.columns == names
    assert_same_rows(rows_of(df), expected)


LANDED_CASES = {
    "decode_quote_history": payloads.DECODE_QUOTE_HISTORY_SQL,
    "decode_stock_info": payloads.DECODE_STOCK_INFO_SQL,
    "decode_news": payloads.DECODE_NEWS_SQL,
    "decode_asset_catalog": payloads.DECODE_ASSET_CATALOG_SQL,
    "quote_refresh_changes": changes.QUOTE_REFRESH_CHANGES_SQL,
    "unpromoted_quotes": changes.UNPROMOTED_QUOTES_SQL,
    "late_news_lost": changes.LATE_NEWS_LOST_SQL,
    "load_audit": changes.LOAD_AUDIT_SQL,
    "failed_fetches": changes.FAILED_FETCHES_SQL,
    "info_snapshot_changes": changes.INFO_SNAPSHOT_CHANGES_SQL,
    "asset_catalog_changes": changes.ASSET_CATALOG_CHANGES_SQL,
    "load_quotes": jobs.LOAD_QUOTES_SQL,
}


@pytest.mark.parametrize("name", sorted(LANDED_CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_landed_matches_duckdb(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = report(spark, root, name)
    names, expected = duck_rows(duck(root), LANDED_CASES[name])
    assert df.columns == names
    assert_same_rows(rows_of(df), expected)


COMPOSED_CASES = {
    "export_snapshot": jobs.EXPORT_SNAPSHOT_SQL,
    "streaming_holdings": stream_jobs.STREAMING_HOLDINGS_SQL,
    "stream_decode_quotes": payloads.DECODE_QUOTE_HISTORY_SQL,
    "stream_decode_news": payloads.DECODE_NEWS_SQL,
}


@pytest.mark.parametrize("name", sorted(COMPOSED_CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_and_streams_match_duckdb(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = report(spark, root, name)
    names, expected = duck_rows(duck(root), COMPOSED_CASES[name])
    assert df.columns == names
    assert_same_rows(rows_of(df), expected)
