"""Ready-made reports and jobs over a folder of tables.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet table
per name (``{root}/transac.parquet``, ``{root}/stock_quotes_history.parquet``
and so on), and returns a DataFrame.  Reports are lazy plans; jobs that must
write (loads, the model build, the backup, streams) write under a fresh run
folder in the session's shared checkpoint folder and return what they wrote,
read back.  The input folder is never modified.  Reports and loads over the
refresh window also take ``as_of``, the time of the run.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.operators import approx, changes, dimension, incremental, ledger, performance, quality, returns, statements
from marketbook.operators.staging import info_rows, news_stage, quote_stage
from marketbook.plans import jobs, upkeep
from marketbook import streaming
from marketbook.schemas import LANDED, NEWS, QUOTES, TRANSAC
from marketbook.session import read_table, run_dir
from marketbook.sinks import read_or_empty, restore_snapshot as restore_tables
from marketbook.sources import payloads

REFRESH_DAYS = incremental.REFRESH_DAYS

STORED_TABLES = jobs.BACKED_UP_TABLES


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_quotes_history")


# ------------------------------------------------------------- positions/returns


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Shares, net cost and break-even price per calendar day and held ticker."""
    return ledger.daily_positions(_t(spark, root, "transac"), _quotes(spark, root))


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions valued at each quoted day's open, close and high."""
    return returns.portfolio_returns_from_ledger(
        _t(spark, root, "transac"), _t(spark, root, "stock_quotes_history")
    )


def dividend_adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's daily return with dividends next to its plain price return."""
    return returns.dividend_adjusted_returns(_quotes(spark, root))


def time_weighted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return and growth of the whole portfolio per market day, whatever was paid in or out."""
    return performance.time_weighted_returns(_t(spark, root, "transac"), _quotes(spark, root))


def realized_pnl_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Profit realized by sales per ticker and month, against average purchase cost."""
    return performance.realized_profit(_t(spark, root, "transac"))


def historical_var(spark: SparkSession, root: str) -> DataFrame:
    """What today's holdings would gain or lose if each past market day happened again."""
    return performance.historical_gains(_t(spark, root, "transac"), _quotes(spark, root))


def monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Opening value, money in and out, gain and closing value per ticker and month."""
    return statements.monthly_statement(_t(spark, root, "transac"), _quotes(spark, root))


def money_weighted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Yearly return on the money put into each ticker."""
    return statements.money_weighted_returns(_t(spark, root, "transac"), _quotes(spark, root))


def open_lots(spark: SparkSession, root: str) -> DataFrame:
    """The purchases that make up the shares held today, first in first out."""
    return performance.open_lots(_t(spark, root, "transac"), _quotes(spark, root))


def news_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """Price move around the publication day of every stored article."""
    return performance.news_price_moves(_t(spark, root, "stock_news"), _quotes(spark, root))


def stocks_owned(spark: SparkSession, root: str) -> DataFrame:
    """Every stock_info row plus the ever-traded flag."""
    return dimension.stocks_owned(_t(spark, root, "stock_info"), _t(spark, root, "transac"))


def daily_trade_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net cash and net shares per ticker and trade day."""
    return ledger.daily_trade_totals(_t(spark, root, "transac"))


def cumulative_position(spark: SparkSession, root: str) -> DataFrame:
    """Running net cost and net shares per ticker at each of its trade days."""
    return ledger.cumulative_position(_t(spark, root, "transac"))


def traded_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger tickers, exact text."""
    return ledger.traded_tickers(_t(spark, root, "transac"))


def calendar_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First trade day and last quote day, over all tickers."""
    return ledger.calendar_bounds(_t(spark, root, "transac"), _quotes(spark, root))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of ``stock_quotes_history.date``, as the model build reads them."""
    return ledger.date_bounds(_t(spark, root, "stock_quotes_history"), "date")


def calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the position calendar, weekends included."""
    return ledger.calendar_spine(_t(spark, root, "transac"), _quotes(spark, root))


def month_start_positions(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative balances per ticker on each month start of the calendar."""
    return ledger.month_start_positions(
        _t(spark, root, "transac"), _t(spark, root, "stock_quotes_history")
    )


def position_segments(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of days with an unchanged held position."""
    return ledger.position_segments(_t(spark, root, "transac"), _quotes(spark, root))


def current_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holdings on the last calendar day valued at each ticker's latest close."""
    return ledger.current_holdings(_t(spark, root, "transac"), _quotes(spark, root))


def portfolio_daily_value(spark: SparkSession, root: str) -> DataFrame:
    """Whole-portfolio cost, closing value and profit/loss per quoted day."""
    return returns.portfolio_daily_value(portfolio_returns(spark, root))


def portfolio_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each holding's share of the day's closing market value."""
    return returns.portfolio_weights(portfolio_returns(spark, root))


# ----------------------------------------------------------------- data quality


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null ``dt``/``ticker`` counts in the positions and returns models."""
    return quality.check_not_null(
        {
            "daily_positions": daily_positions(spark, root),
            "portfolio_returns": portfolio_returns(spark, root),
        }
    )


def check_ledger_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per ledger column."""
    return quality.check_ledger_nulls(_t(spark, root, "transac"))


def duplicate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days stored more than once in the quote history."""
    return quality.duplicate_quotes(_t(spark, root, "stock_quotes_history"))


def duplicate_news(spark: SparkSession, root: str) -> DataFrame:
    """Article ids stored in more than one row."""
    return quality.duplicate_news(_t(spark, root, "stock_news"))


def stale_tickers(
    spark: SparkSession, root: str, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Universe tickers whose latest quote is older than the refresh window."""
    return quality.stale_tickers(
        _t(spark, root, "assets_raw"), _t(spark, root, "stock_quotes_history"), as_of, days
    )


def quote_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: span, bar count and distinct days of stored quotes."""
    return quality.quote_coverage(_t(spark, root, "stock_quotes_history"))


def trades_after_last_quote(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows after the last quote day, invisible to positions."""
    return quality.trades_after_last_quote(
        _t(spark, root, "transac"), _t(spark, root, "stock_quotes_history")
    )


def traded_without_info(spark: SparkSession, root: str) -> DataFrame:
    """Traded tickers with no stock_info row, with their trade counts."""
    return dimension.traded_without_info(_t(spark, root, "transac"), _t(spark, root, "stock_info"))


def trades_outside_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Trades priced outside the day's quoted low-high range."""
    return quality.trades_outside_day_range(
        _t(spark, root, "transac"), _t(spark, root, "stock_quotes_history")
    )


def unquoted_holding_days(spark: SparkSession, root: str) -> DataFrame:
    """Held ticker-days on market days without a quote for that ticker."""
    return quality.unquoted_holding_days(
        _t(spark, root, "transac"), _t(spark, root, "stock_quotes_history")
    )


def news_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct articles per ticker and publication day."""
    return quality.news_volume_daily(_t(spark, root, "stock_news"))


def latest_news_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """The most recently published stored article of each ticker."""
    return quality.latest_news_per_ticker(_t(spark, root, "stock_news"))


# ------------------------------------------------------------------- decoders


def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the quote, info and news loads request."""
    return dimension.ticker_universe(_t(spark, root, "assets_raw"))


def decode_asset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Landed catalogue pages as one row per listed asset."""
    return payloads.decode_asset_catalog(_t(spark, root, "catalog_payloads"))


def decode_quote_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed quote responses as daily bars."""
    return payloads.decode_quote_history(_t(spark, root, "quote_payloads"))


def decode_stock_info(spark: SparkSession, root: str) -> DataFrame:
    """Landed info responses as attribute rows."""
    return payloads.decode_stock_info(_t(spark, root, "info_payloads"))


def decode_news(spark: SparkSession, root: str) -> DataFrame:
    """Landed news responses as flat article rows."""
    return payloads.decode_news(_t(spark, root, "news_payloads"))


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers that give no rows per endpoint, with the reason."""
    return changes.failed_fetches(
        _t(spark, root, "assets_raw"),
        {
            "quotes": _t(spark, root, "quote_payloads"),
            "info": _t(spark, root, "info_payloads"),
            "news": _t(spark, root, "news_payloads"),
        },
    )


# ------------------------------------------------------------ incremental views


def _quote_stage(spark: SparkSession, root: str, as_of) -> DataFrame:
    return quote_stage(_t(spark, root, "assets_raw"), _t(spark, root, "quote_payloads"), as_of)


def _news_stage(spark: SparkSession, root: str) -> DataFrame:
    return news_stage(_t(spark, root, "assets_raw"), _t(spark, root, "news_payloads"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest publication time stored in stock_news."""
    return incremental.high_water_mark(_t(spark, root, "stock_news"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stage size, rows to append and publication marks of the news load."""
    return changes.load_audit(_news_stage(spark, root), _t(spark, root, "stock_news"))


def late_news_lost(spark: SparkSession, root: str) -> DataFrame:
    """Fetched articles the news load drops for good."""
    return changes.late_news_lost(_news_stage(spark, root), _t(spark, root, "stock_news"))


def unpromoted_quotes(
    spark: SparkSession, root: str, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Fetched bars before the cutoff that the refresh will not promote."""
    return changes.unpromoted_quotes(
        _quote_stage(spark, root, as_of), _t(spark, root, "stock_quotes_history"), as_of, days
    )


def quote_refresh_changes(
    spark: SparkSession, root: str, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Rows the quote refresh removes and adds per ticker, and days it loses."""
    return changes.quote_refresh_changes(
        _quote_stage(spark, root, as_of), _t(spark, root, "stock_quotes_history"), as_of, days
    )


def asset_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the new catalogue adds to or drops from assets_raw."""
    return changes.asset_catalog_changes(
        payloads.decode_asset_catalog(_t(spark, root, "catalog_payloads")),
        _t(spark, root, "assets_raw"),
    )


def info_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tickers the info load would add to or drop from stock_info."""
    return changes.info_snapshot_changes(
        info_rows(_t(spark, root, "assets_raw"), _t(spark, root, "info_payloads")),
        _t(spark, root, "stock_info"),
    )


# ------------------------------------------------------------------ approximate


def approx_traded_tickers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers traded per month."""
    return approx.approx_traded_tickers_per_month(_t(spark, root, "transac"))


def approx_trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade price per ticker."""
    return approx.approx_trade_price_quantiles(_t(spark, root, "transac"))


def approx_articles_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stored articles per news provider."""
    return approx.approx_articles_per_provider(_t(spark, root, "stock_news"))


# ------------------------------------------------------------------------ jobs


def load_assets(spark: SparkSession, root: str) -> DataFrame:
    """Decode the landed catalogue into a new asset snapshot (written to a run folder)."""
    target = f"{run_dir(spark, 'assets_raw')}/assets_raw"
    return jobs.load_assets(_t(spark, root, "catalog_payloads"), target).table


def load_stock_info(spark: SparkSession, root: str) -> DataFrame:
    """Decode the landed info responses into a new stock_info snapshot."""
    target = f"{run_dir(spark, 'stock_info')}/stock_info"
    return jobs.load_stock_info(
        _t(spark, root, "assets_raw"), _t(spark, root, "info_payloads"), target
    ).table


def load_info_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed info responses, one row per field (written to a run folder)."""
    return jobs.load_info_fields(
        _t(spark, root, "assets_raw"),
        _t(spark, root, "info_payloads"),
        f"{run_dir(spark, 'info_fields')}/stock_info_fields",
    ).table


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with mended tickers, split into a clean and a quarantine table."""
    work = run_dir(spark, "ledger")
    return jobs.clean_ledger(_t(spark, root, "transac"), f"{work}/clean", f"{work}/quarantine").table


def load_quotes(
    spark: SparkSession, root: str, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Refresh the trailing window of a copy of the quote history from the landed responses.

    The copy is written in the month layout the refresh keeps, so the run
    replaces only the months the window touches.
    """
    work = run_dir(spark, "load_quotes")
    target = f"{work}/stock_quotes_history"
    jobs.write_quote_history(_t(spark, root, "stock_quotes_history"), target)
    return jobs.load_quotes(
        _t(spark, root, "assets_raw"),
        _t(spark, root, "quote_payloads"),
        target,
        f"{work}/stg_stock_quotes_history",
        as_of,
        days,
    ).table


def repair_quote_history(spark: SparkSession, root: str, as_of: str | _dt.datetime) -> DataFrame:
    """Mend a copy of the whole quote history from the landed responses; returns the result."""
    target = f"{run_dir(spark, 'repair_quote_history')}/stock_quotes_history"
    jobs.write_quote_history(_quotes(spark, root), target)
    return jobs.repair_quotes(
        _t(spark, root, "assets_raw"), _t(spark, root, "quote_payloads"), target, as_of
    ).table


def load_news(spark: SparkSession, root: str) -> DataFrame:
    """Append newer landed articles to a copy of stock_news; returns the appended rows."""
    work = run_dir(spark, "load_news")
    target = f"{work}/stock_news"
    _t(spark, root, "stock_news").write.parquet(target)
    return jobs.load_news(
        _t(spark, root, "assets_raw"),
        _t(spark, root, "news_payloads"),
        target,
        f"{work}/stg_stock_news",
    ).table


def load_late_news(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Append landed articles, late ones too, to a copy of stock_news; returns the appended rows."""
    target = f"{run_dir(spark, 'load_late_news')}/stock_news"
    _t(spark, root, "stock_news").write.parquet(target)
    return upkeep.load_late_news(_t(spark, root, "assets_raw"), _t(spark, root, "news_payloads"), target, days).table


def stock_info_history(spark: SparkSession, root: str, stored_at: str) -> DataFrame:
    """What was known about each stock and when, from the stored snapshot and the landed responses.

    ``stored_at`` is the time of the load that wrote stock_info.
    """
    return upkeep.update_info_history(
        _t(spark, root, "assets_raw"),
        _t(spark, root, "info_payloads"),
        f"{run_dir(spark, 'info_history')}/stock_info_history",
        _t(spark, root, "stock_info"),
        stored_at,
    ).drop("seen")


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Materialise positions, returns (from the written positions) and stocks."""
    return jobs.build_models(
        _t(spark, root, "transac"),
        _t(spark, root, "stock_quotes_history"),
        _t(spark, root, "stock_info"),
        run_dir(spark, "models"),
    )


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Back up the nine stage and production tables and count the copies."""
    tables = {name: _t(spark, root, name) for name in STORED_TABLES}
    return jobs.backup(tables, f"{run_dir(spark, 'backup')}/backup")


def restore_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Back up the nine tables, rebuild them from the backup alone, and compare all rows."""
    work = run_dir(spark, "restore")
    tables = {name: _t(spark, root, name) for name in STORED_TABLES}
    jobs.backup(tables, f"{work}/backup")
    restored = {name: f"{work}/restored/{name}" for name in tables}
    restore_tables(spark, f"{work}/backup", restored)
    found = [
        quality.compare_rows(df, spark.read.parquet(restored[name])).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------------- streaming
# The table folder doubles as a landing folder: each stream picks its feed's
# files by name and processes everything that has arrived.


def _landing(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return streaming.landing_stream(spark, root, schema, name_glob=f"{name}.parquet")


def stream_decode_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stream-decode landed quote responses into a bar folder; returns the folder."""
    work = run_dir(spark, "stream_decode_quotes")
    streaming.stream_decode_quotes(
        _landing(spark, root, "quote_payloads", LANDED), f"{work}/bars", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/bars")


def stream_decode_news(spark: SparkSession, root: str) -> DataFrame:
    """Stream-decode landed news responses into an article folder; returns the folder."""
    work = run_dir(spark, "stream_decode_news")
    streaming.stream_decode_news(
        _landing(spark, root, "news_payloads", LANDED), f"{work}/articles", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/articles")


def streaming_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker holdings maintained from a stream of ledger rows."""
    work = run_dir(spark, "streaming_holdings")
    streaming.streaming_holdings(
        _landing(spark, root, "transac", TRANSAC), f"{work}/holdings", f"{work}/checkpoint"
    )
    return streaming.read_holdings(spark, f"{work}/holdings")


def stream_news_after_mark(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed news into a copy of stock_news past an advancing mark.

    Returns the rows appended, with the micro-batch that appended them.
    """
    work = run_dir(spark, "stream_news_after_mark")
    target = f"{work}/stock_news"
    _t(spark, root, "stock_news").write.parquet(target)
    streaming.stream_news_after_mark(
        _landing(spark, root, "news_payloads", LANDED),
        _t(spark, root, "assets_raw"),
        target,
        f"{work}/appended",
        f"{work}/checkpoint",
    )
    return _appended_log(spark, f"{work}/appended")


def _appended_log(spark: SparkSession, log: str) -> DataFrame:
    schema = T.StructType(NEWS.fields + [T.StructField("batch", T.LongType())])
    return read_or_empty(spark, log, schema)


def stream_quote_refresh(
    spark: SparkSession, root: str, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Refresh a copy of the quote history micro-batch by micro-batch; returns the result."""
    work = run_dir(spark, "stream_quote_refresh")
    target = f"{work}/stock_quotes_history"
    jobs.write_quote_history(_t(spark, root, "stock_quotes_history"), target)
    streaming.stream_quote_refresh(
        _landing(spark, root, "quote_payloads", LANDED),
        _t(spark, root, "assets_raw"),
        target,
        f"{work}/checkpoint",
        as_of,
        days,
    )
    return jobs.read_quote_history(spark, target)


def missing_quote_alarms(spark: SparkSession, root: str, days: int = REFRESH_DAYS) -> DataFrame:
    """One alarm per ticker and gap of more than ``days`` days in the stream of bars."""
    work = run_dir(spark, "missing_quote_alarms")
    streaming.stream_missing_quotes(
        _landing(spark, root, "stock_quotes_history", QUOTES), f"{work}/alarms", f"{work}/state", f"{work}/checkpoint", days
    )
    return streaming.read_alarms(spark, f"{work}/alarms")
