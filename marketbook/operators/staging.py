"""Build each load's stage from landed responses of the symbol universe.

Landed rows are restricted to the universe with a semi-join *before* their
JSON is parsed, so responses outside it cost nothing to decode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from marketbook.functions.columns import as_of_column
from marketbook.operators.dimension import news_universe, ticker_universe
from marketbook.schemas import QUOTES
from marketbook.sources.payloads import (
    NEWS_COLUMNS,
    NO_FIELDS,
    decode_news,
    decode_quote_history,
    decode_stock_info,
)


def for_universe(landed: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed responses whose requested ticker is in ``universe``."""
    return landed.join(universe, "ticker", "left_semi")


def quote_stage(
    assets: DataFrame, landed: DataFrame, as_of: str | _dt.datetime | Column
) -> DataFrame:
    """Decoded bars of the stock universe, stamped ``loaded_at = as_of``.

    Columns follow ``stock_quotes_history``.
    """
    bars = decode_quote_history(for_universe(landed, ticker_universe(assets)))
    return bars.withColumn("loaded_at", as_of_column(as_of)).select(
        *[f.name for f in QUOTES.fields]
    )


def news_stage(assets: DataFrame, landed: DataFrame) -> DataFrame:
    """Decoded articles of the news universe (symbols with ``.SA``), seven columns."""
    return decode_news(for_universe(landed, news_universe(assets))).select(*NEWS_COLUMNS)


def info_rows(
    assets: DataFrame, landed: DataFrame, fields: T.StructType = NO_FIELDS
) -> DataFrame:
    """Decoded attribute rows of the stock universe, with any further ``fields``."""
    return decode_stock_info(for_universe(landed, ticker_universe(assets)), fields)

