"""The stock dimension and the symbol universe the loads request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.functions.columns import exchange_symbol

STOCK_TYPE = "stock"


def ticker_universe(assets: DataFrame) -> DataFrame:
    """Distinct catalogue symbols whose ``type`` is exactly ``'stock'``.

    Case-sensitive and untrimmed; a null type is excluded, and funds and
    depositary receipts are left out even when traded.
    """
    return (
        assets.where(F.col("type") == F.lit(STOCK_TYPE))
        .select(F.col("stock").alias("ticker"))
        .distinct()
    )


def news_universe(assets: DataFrame) -> DataFrame:
    """The universe as the news endpoint is asked for it (symbol plus ``.SA``)."""
    return ticker_universe(assets).select(exchange_symbol("ticker").alias("ticker"))


def stocks_owned(info: DataFrame, transac: DataFrame) -> DataFrame:
    """Every ``stock_info`` row, unchanged, plus ``owned``: 1 if ever traded, else 0.

    ``owned`` means the ticker appears in the ledger at all, not that it is
    currently held.  Traded tickers absent from ``stock_info`` do not appear.
    The traded set is de-duplicated with a map-side-combined aggregate before
    the join, so the row count of ``stock_info`` is preserved.
    """
    traded = (
        transac.where(F.col("ticker").isNotNull())
        .select(F.col("ticker").alias("_traded"))
        .distinct()
    )
    joined = info.join(traded, info["ticker"] == traded["_traded"], "left")
    return joined.select(*[info[c] for c in info.columns], owned_flag("_traded").alias("owned"))


def owned_flag(matched_key: str) -> Column:
    """1 when the left join found a match (the key is not null), otherwise 0."""
    return F.when(F.col(matched_key).isNotNull(), 1).otherwise(0).cast("int")


def traded_without_info(transac: DataFrame, info: DataFrame) -> DataFrame:
    """Traded tickers (exact text) with no ``stock_info`` row, and their trade counts."""
    trades = (
        transac.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    known = info.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return trades.join(known, "ticker", "left_anti")



def _with_one_character_less(text: str) -> Column:
    """The text itself and every text that removing one character makes of it."""
    place = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    less = F.transform(place, lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))
    return F.array_union(F.array(text), less)


def one_character_apart(unknown: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs ``ticker``, ``match`` with one character inserted, removed or replaced.

    Both inputs have distinct non-null values in their first column.  Such a pair has
    a text in common when each side also offers all its texts with one character less,
    so the two meet in an equality join instead of all against all.
    """
    offered = lambda df, name: df.select(F.col(df.columns[0]).alias(name)).select(
        name, F.explode(_with_one_character_less(name)).alias("_key")
    )
    met = offered(unknown, "ticker").join(offered(listed, "match"), "_key")
    return met.select("ticker", "match").distinct().where(F.levenshtein("ticker", "match") == 1)


def match_unknown_tickers(trades: DataFrame, listed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Listed symbols one typing error away from every traded ticker that is not listed.

    ``listed`` has distinct symbols in one column.  ``trades`` counts the ticker's trades, and
    ``fitting`` those whose price lies within the day's quoted range of the ``match``; a
    ticker that nothing matches has one row with a null ``match``.
    """
    symbol = listed.columns[0]
    # One row for equal trades, so that a busy ticker is small before it meets its matches.
    unknown = (
        trades.join(listed, F.col("ticker") == F.col(symbol), "left_anti")
        .groupBy("ticker", "transac_date", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = unknown.groupBy("ticker").agg(F.sum("n").alias("trades"))
    matches = one_character_apart(totals.select("ticker"), listed)
    ranges = quotes.groupBy(F.col("ticker").alias("match"), F.to_date("date").alias("transac_date")).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    fitting = (
        unknown.join(matches, "ticker")
        .join(ranges, ["match", "transac_date"])
        .where(F.col("price").between(F.col("low"), F.col("high")))
        .groupBy("ticker", "match")
        .agg(F.sum("n").alias("fitting"))
    )
    return (
        totals.join(matches, "ticker", "left")
        .join(fitting, ["ticker", "match"], "left")
        .select("ticker", "match", "trades", F.coalesce("fitting", F.lit(0)).cast("long").alias("fitting"))
    )


TICKER_UNIVERSE_SQL = "SELECT DISTINCT stock AS ticker FROM assets_raw WHERE type = 'stock'"

TRADED_WITHOUT_INFO_SQL = """
SELECT ticker, count(*) AS trades FROM transac
WHERE ticker IS NOT NULL
  AND ticker NOT IN (SELECT ticker FROM stock_info WHERE ticker IS NOT NULL)
GROUP BY ticker
"""
