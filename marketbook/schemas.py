"""Declared schemas: the stored tables and the JSON payloads of the market-data API.

Decoding always uses these declared schemas (never inference), so a field that
drifts in type becomes null instead of failing the whole batch, and every batch
has the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)
AMOUNT = T.DecimalType(38, 6)

# ---------------------------------------------------------------- stored tables

TRANSAC = T.StructType(
    [
        T.StructField("transac_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("stock", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("logo", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

STOCK_INFO = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("longName", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("regularMarketPrice", T.DoubleType()),
        T.StructField("regularMarketTime", T.StringType()),
        T.StructField("marketCap", T.LongType()),
        T.StructField("logourl", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]
)

#: Attributes of a stock whose changes over time are kept.
INFO_ATTRIBUTES = ("symbol", "shortName", "longName", "currency", "marketCap", "logourl")

POSITIONS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("total_position", AMOUNT),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("pm", T.DoubleType()),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("adjustedClose", PRICE),
        T.StructField("ticker", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

NEWS = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("provider_displayName", T.StringType()),
        T.StructField("pubDate", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("clickThroughUrl_url", T.StringType()),
    ]
)

LANDED = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CATALOG_PAGES = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# --------------------------------------------------------------------- payloads

CATALOG_ENTRY = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("logo", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
CATALOG_PAYLOAD = T.StructType([T.StructField("stocks", T.ArrayType(CATALOG_ENTRY))])

# Prices are parsed straight into decimals, so the stored value is the sent text.
QUOTE_BAR = T.StructType(
    [
        T.StructField("date", T.LongType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("adjustedClose", PRICE),
    ]
)
QUOTE_RESULT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("historicalDataPrice", T.ArrayType(QUOTE_BAR)),
    ]
)
QUOTE_PAYLOAD = T.StructType([T.StructField("results", T.ArrayType(QUOTE_RESULT))])

INFO_RESULT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("longName", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("regularMarketPrice", T.DoubleType()),
        T.StructField("regularMarketTime", T.StringType()),
        T.StructField("marketCap", T.LongType()),
        T.StructField("logourl", T.StringType()),
    ]
)
INFO_PAYLOAD = T.StructType([T.StructField("results", T.ArrayType(INFO_RESULT))])

NEWS_CONTENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("pubDate", T.StringType()),
        T.StructField(
            "provider", T.StructType([T.StructField("displayName", T.StringType())])
        ),
        T.StructField(
            "clickThroughUrl", T.StructType([T.StructField("url", T.StringType())])
        ),
    ]
)
NEWS_PAYLOAD = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("content", NEWS_CONTENT),
        ]
    )
)


def require_types(df, expected: T.StructType) -> None:
    """Raise ``TypeError`` unless ``df`` has each of ``expected``'s columns with its type.

    A timestamp in place of the ledger's trade date, for instance, would
    silently move a trade to the next day's balance.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name}: expected {f.dataType.simpleString()}, got "
        + (actual[f.name].simpleString() if f.name in actual else "nothing")
        for f in expected.fields
        if actual.get(f.name) != f.dataType
    ]
    if wrong:
        raise TypeError("unexpected input columns: " + "; ".join(wrong))


# The ledger columns positions depend on.
LEDGER_KEYS = T.StructType([TRANSAC["transac_date"], TRANSAC["ticker"]])
