"""Decoders for landed market-data responses.

Each endpoint's responses are landed once as rows of
``(ticker, requested_at, payload, error)`` (the catalogue as
``(page, fetched_at, payload)``).  Decoding runs in the JVM with ``from_json``
against a declared schema, so a truncated or drifting response yields no rows
for its own key and never stops the batch.

The requested ticker always wins over any ticker the payload carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions.columns import epoch_to_timestamp, first_element, json_extract
from marketbook.schemas import (
    CATALOG_PAYLOAD,
    INFO_PAYLOAD,
    NEWS_PAYLOAD,
    QUOTE_PAYLOAD,
)

CATALOG_COLUMNS = [
    "stock",
    "type",
    "name",
    "close",
    "change",
    "volume",
    "market_cap",
    "logo",
    "sector",
]
QUOTE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "adjustedClose"]
INFO_COLUMNS = [
    "ticker",
    "symbol",
    "shortName",
    "longName",
    "currency",
    "regularMarketPrice",
    "regularMarketTime",
    "marketCap",
    "logourl",
]
NEWS_COLUMNS = [
    "id",
    "title",
    "summary",
    "provider_displayName",
    "pubDate",
    "ticker",
    "clickThroughUrl_url",
]


def succeeded(landed: DataFrame) -> DataFrame:
    """Responses whose request did not fail (``error`` is null)."""
    return landed.where(F.col("error").isNull())


NO_FIELDS = T.StructType([])


def _with_fields(payload: T.DataType, fields: T.StructType, *path: str) -> T.DataType:
    """The payload schema with ``fields`` added to the elements of the array at ``path``."""
    if isinstance(payload, T.ArrayType):
        return T.ArrayType(_with_fields(payload.elementType, fields, *path))
    if not path:
        return T.StructType([*payload.fields, *fields.fields])
    return T.StructType(
        [
            T.StructField(f.name, _with_fields(f.dataType, fields, *path[1:]) if f.name == path[0] else f.dataType)
            for f in payload.fields
        ]
    )


def catalog_entries(fields: T.StructType = NO_FIELDS) -> Column:
    """The ``stocks`` array of a catalogue page; null when the page does not parse."""
    return json_extract("payload", _with_fields(CATALOG_PAYLOAD, fields, "stocks")).getField("stocks")


def quote_bars(fields: T.StructType = NO_FIELDS) -> Column:
    """The bars of the first result of a quote response; null when unusable."""
    schema = _with_fields(QUOTE_PAYLOAD, fields, "results", "historicalDataPrice")
    return first_element(json_extract("payload", schema).getField("results")).getField("historicalDataPrice")


def info_results(fields: T.StructType = NO_FIELDS) -> Column:
    """All results of an info response; null when unusable."""
    return json_extract("payload", _with_fields(INFO_PAYLOAD, fields, "results")).getField("results")


def news_items() -> Column:
    """The article array of a news response; null when it does not parse as one.

    ``from_json`` would wrap a lone JSON object into a one-element array, so
    the payload must also start with ``[``.
    """
    is_array = F.ltrim(F.col("payload")).startswith("[")
    return F.when(is_array, json_extract("payload", NEWS_PAYLOAD))


def decode_asset_catalog(pages: DataFrame, fields: T.StructType = NO_FIELDS) -> DataFrame:
    """One row per element of each page's ``stocks`` array, with its page number.

    Pages that do not parse give nothing; repeated entries stay; text is kept as
    sent.  The catalogue's other arrays (indexes, sectors, types) are not assets.
    ``fields`` names further fields of an entry to keep as columns.
    """
    return pages.select("page", F.explode(catalog_entries(fields)).alias("e")).select(
        "page", *[F.col("e").getField(c).alias(c) for c in CATALOG_COLUMNS + fields.names]
    )


def decode_quote_history(landed: DataFrame, fields: T.StructType = NO_FIELDS) -> DataFrame:
    """Daily bars of the first result of every successful quote response.

    ``date`` is the bar's epoch seconds as a zoneless UTC timestamp; prices are
    the sent numbers as ``decimal(18,6)``.  A ticker with two successful
    responses contributes its bars twice.  ``fields`` names further fields of a bar to
    keep as columns.
    """
    bars = succeeded(landed).select("ticker", F.explode(quote_bars(fields)).alias("b"))
    return bars.select(
        "ticker",
        epoch_to_timestamp(F.col("b.date")).alias("date"),
        *[F.col("b").getField(c).alias(c) for c in QUOTE_COLUMNS[2:] + fields.names],
    )


def decode_stock_info(landed: DataFrame, fields: T.StructType = NO_FIELDS) -> DataFrame:
    """One attribute row per element of ``results`` of every successful response.

    ``fields`` names further fields of a result to keep as columns.
    """
    rows = succeeded(landed).select("ticker", F.explode(info_results(fields)).alias("r"))
    return rows.select(
        "ticker", *[F.col("r").getField(c).alias(c) for c in INFO_COLUMNS[1:] + fields.names]
    )


# From the last match on: whole strings and all other text up to the next number, which
# is thus never inside a string.
_BEFORE_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++)*+)'
_NUMBER = r"(-?\d[\d.eE+-]*+)"


def decode_info_fields(landed: DataFrame) -> DataFrame:
    """Every field of every info result as text, whether a schema declares it or not.

    One row per ``ticker``, ``requested_at``, ``position`` of the result and ``field``.
    Numbers stay as sent, objects and arrays are JSON text, and a JSON null is null.
    """
    schema = T.StructType(
        [T.StructField("results", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]
    )
    results = lambda payload: json_extract(payload, schema).getField("results")
    # Parsing rewrites numbers (1.50 as 1.5), so they are also read as quoted text.
    exact = F.regexp_replace("payload", _BEFORE_NUMBER + _NUMBER, '$1"$2"')
    rows = (
        succeeded(landed)
        .select("ticker", "requested_at", F.arrays_zip(results("payload").alias("r"), results(exact).alias("q")).alias("z"))
        .select("ticker", "requested_at", F.posexplode("z").alias("position", "z"))
        .select("ticker", "requested_at", "position", "z.q", F.explode("z.r").alias("field", "value"))
    )
    nested = F.col("value").startswith("{") | F.col("value").startswith("[")
    value = F.when(nested, F.col("value")).otherwise(F.col("q")[F.col("field")])
    return rows.select("ticker", "requested_at", "position", "field", value.alias("value"))


def decode_news(landed: DataFrame, order: bool = False) -> DataFrame:
    """Flat article rows with the seven stored news columns.

    The ticker is the requested one (with its exchange suffix).  An article
    returned for two tickers gives two rows; a null ``clickThroughUrl`` keeps
    the row with a null URL.  With ``order``, ``requested_at`` and the ``position`` in
    the response say which of several rows came first.
    """
    items = succeeded(landed).select(
        "ticker", *(["requested_at"] if order else []), F.posexplode(news_items()).alias("position", "a")
    )
    c = F.col("a.content")
    return items.select(
        *(["requested_at", "position"] if order else []),
        c.getField("id").alias("id"),
        c.getField("title").alias("title"),
        c.getField("summary").alias("summary"),
        c.getField("provider").getField("displayName").alias("provider_displayName"),
        c.getField("pubDate").alias("pubDate"),
        F.col("ticker"),
        c.getField("clickThroughUrl").getField("url").alias("clickThroughUrl_url"),
    )


# Minimal shapes for counting decoded rows: one field per element is enough
# to count elements, and parsing fewer fields is cheaper than the full decode.
_QUOTE_COUNT = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "historicalDataPrice",
                            T.ArrayType(T.StructType([T.StructField("date", T.LongType())])),
                        )
                    ]
                )
            ),
        )
    ]
)
_INFO_COUNT = T.StructType(
    [
        T.StructField(
            "results", T.ArrayType(T.StructType([T.StructField("symbol", T.StringType())]))
        )
    ]
)
_NEWS_COUNT = T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))


def _counted_array(endpoint: str) -> Column:
    if endpoint == "quotes":
        results = json_extract("payload", _QUOTE_COUNT).getField("results")
        return first_element(results).getField("historicalDataPrice")
    if endpoint == "info":
        return json_extract("payload", _INFO_COUNT).getField("results")
    is_array = F.ltrim(F.col("payload")).startswith("[")
    return F.when(is_array, json_extract("payload", _NEWS_COUNT))


def decoded_row_counts(landed: DataFrame, endpoint: str) -> DataFrame:
    """Per landed response: ``ticker``, ``requested_at``, ``error`` and ``rows``.

    ``rows`` is how many rows the endpoint's decoder yields for that response
    (0 for failed, truncated or empty ones), counted against minimal shapes
    of the same arrays.  Used to report failed fetches.
    """
    arr = _counted_array(endpoint)
    rows = F.when(F.col("error").isNull(), F.coalesce(F.size(arr), F.lit(0))).otherwise(0)
    return landed.select(
        "ticker", "requested_at", "error", F.greatest(rows, F.lit(0)).cast("long").alias("rows")
    )


# ------------------------------------------------------------------ oracle SQL
# DuckDB statements decoding the same landed tables with its own JSON reader.

_QUOTE_JSON = (
    '{"results":[{"historicalDataPrice":[{"date":"BIGINT","open":"DECIMAL(18,6)",'
    '"high":"DECIMAL(18,6)","low":"DECIMAL(18,6)","close":"DECIMAL(18,6)",'
    '"volume":"BIGINT","adjustedClose":"DECIMAL(18,6)"}]}]}'
)
_INFO_JSON = (
    '{"results":[{"symbol":"VARCHAR","shortName":"VARCHAR","longName":"VARCHAR",'
    '"currency":"VARCHAR","regularMarketPrice":"DOUBLE","regularMarketTime":"VARCHAR",'
    '"marketCap":"BIGINT","logourl":"VARCHAR"}]}'
)
_NEWS_JSON = (
    '[{"content":{"id":"VARCHAR","title":"VARCHAR","summary":"VARCHAR","pubDate":"VARCHAR",'
    '"provider":{"displayName":"VARCHAR"},"clickThroughUrl":{"url":"VARCHAR"}}}]'
)
_CATALOG_JSON = (
    '{"stocks":[{"stock":"VARCHAR","type":"VARCHAR","name":"VARCHAR","close":"DOUBLE",'
    '"change":"DOUBLE","volume":"BIGINT","market_cap":"DOUBLE","logo":"VARCHAR",'
    '"sector":"VARCHAR"}]}'
)


def quote_bars_sql(landed: str) -> str:
    """DuckDB: decoded bars of a landed quote table or subquery."""
    return f"""
SELECT ticker, make_timestamp(b.date * 1000000) AS date, b.open, b.high, b.low, b.close,
       b.volume, b.adjustedClose
FROM (SELECT ticker, unnest(j.results[1].historicalDataPrice) AS b
      FROM (SELECT ticker, json_transform(payload, '{_QUOTE_JSON}') AS j
            FROM {landed} WHERE error IS NULL AND json_valid(payload)))
"""


def info_rows_sql(landed: str) -> str:
    """DuckDB: decoded attribute rows of a landed info table or subquery."""
    return f"""
SELECT ticker, r.symbol, r.shortName, r.longName, r.currency, r.regularMarketPrice,
       r.regularMarketTime, r.marketCap, r.logourl
FROM (SELECT ticker, unnest(j.results) AS r
      FROM (SELECT ticker, json_transform(payload, '{_INFO_JSON}') AS j
            FROM {landed} WHERE error IS NULL AND json_valid(payload)))
"""


def news_rows_sql(landed: str) -> str:
    """DuckDB: decoded article rows of a landed news table or subquery."""
    return f"""
SELECT a.content.id AS id, a.content.title AS title, a.content.summary AS summary,
       a.content.provider.displayName AS provider_displayName, a.content.pubDate AS pubDate,
       ticker, a.content.clickThroughUrl.url AS clickThroughUrl_url
FROM (SELECT ticker, unnest(j) AS a
      FROM (SELECT ticker, json_transform(payload, '{_NEWS_JSON}') AS j
            FROM {landed}
            WHERE error IS NULL AND json_valid(payload) AND ltrim(payload) LIKE '[%'))
"""


DECODE_QUOTE_HISTORY_SQL = quote_bars_sql("quote_payloads")
DECODE_STOCK_INFO_SQL = info_rows_sql("info_payloads")
DECODE_NEWS_SQL = news_rows_sql("news_payloads")
DECODE_ASSET_CATALOG_SQL = f"""
SELECT page, e.stock, e.type, e.name, e.close, e.change, e.volume, e.market_cap, e.logo, e.sector
FROM (SELECT page, unnest(j.stocks) AS e
      FROM (SELECT page, json_transform(payload, '{_CATALOG_JSON}') AS j
            FROM catalog_payloads WHERE json_valid(payload)))
"""
