"""Data-quality checks and diagnostic reports over the stored tables.

Each check is one aggregation pass; results are small (one row per column,
ticker or day).  Aggregates are map-side combinable, so a busy ticker is
reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions.columns import epoch_start, truncate_to_day, window_cutoff
from marketbook.operators.dimension import ticker_universe
from marketbook.operators.incremental import REFRESH_DAYS, published_at
from marketbook.operators.ledger import daily_positions, last_quote_day

LEDGER_COLUMNS = ["transac_date", "ticker", "quantity", "price"]


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, nulls)`` for each column, from a single scan."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast(T.LongType()).alias(c) for c in columns]
    )
    return counts.unpivot([], list(columns), "column_name", "nulls")


def check_ledger_nulls(transac: DataFrame) -> DataFrame:
    """Nulls per ledger column: the input faults that silently change positions."""
    return null_counts(transac, LEDGER_COLUMNS)


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``actual``, and the rows it lacks and has beyond ``expected``.

    Whole rows are compared, text exactly and null equal to null, and repeats count.
    Long texts travel as their SHA-256 digest, so the shuffle stays narrow.
    """
    text = lambda c: F.when(F.length(c) > 64, F.concat(F.lit("#"), F.sha2(c, 256))).otherwise(F.col(c))
    keys = {f.name: text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in expected.schema}
    side = lambda df, n: df.select(
        *(c.alias(f"c{i}") for i, c in enumerate(keys.values())), F.lit(n).alias("_side")
    )
    rows = side(expected, 1).unionAll(side(actual, -1)).groupBy(*(f"c{i}" for i in range(len(keys)))).agg(
        F.sum("_side").alias("missing"), F.count_if(F.col("_side") == -1).alias("found")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(T.LongType())
    return rows.agg(
        total("found").alias("row_count"),
        total(F.greatest("missing", F.lit(0))).alias("lost_rows"),
        total(F.greatest(-F.col("missing"), F.lit(0))).alias("extra_rows"),
    )


def check_not_null(
    models: dict[str, DataFrame], columns: Sequence[str] = ("dt", "ticker")
) -> DataFrame:
    """``(model, column_name, failures)``: rows of each model with a null key column."""
    parts = [
        null_counts(df, columns).select(
            F.lit(name).alias("model"), "column_name", F.col("nulls").alias("failures")
        )
        for name, df in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Ticker-days stored more than once, with their number of distinct closes."""
    return (
        quotes.where(F.col("date").isNotNull())
        .groupBy("ticker", truncate_to_day("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("close").alias("closes"),
        )
        .where(F.col("row_count") > 1)
    )


def duplicate_news(news: DataFrame) -> DataFrame:
    """Article ids stored in more than one row, with their number of tickers."""
    return (
        news.groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("ticker").alias("tickers"))
        .where(F.col("row_count") > 1)
    )


def stale_tickers(
    assets: DataFrame, quotes: DataFrame, as_of, days: int = REFRESH_DAYS
) -> DataFrame:
    """Universe tickers whose latest stored quote is before the refresh cutoff, or absent.

    Such a gap can no longer be filled: the refresh only promotes the window.
    """
    latest = quotes.groupBy("ticker").agg(F.max("date").alias("last_quote"))
    cutoff = window_cutoff(as_of, days)
    return (
        ticker_universe(assets)
        .join(latest, "ticker", "left")
        .where(F.col("last_quote").isNull() | (F.col("last_quote") < cutoff))
        .select("ticker", "last_quote")
    )


def quote_coverage(quotes: DataFrame) -> DataFrame:
    """Per ticker: first and last bar, bar count (repeats included) and distinct days."""
    return quotes.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct(truncate_to_day("date")).alias("days"),
    )


def trades_after_last_quote(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Ledger rows dated after the last quote day of any ticker (invisible to positions)."""
    return transac.where(F.col("transac_date") > last_quote_day(quotes))


def trades_outside_day_range(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Priced trades outside the low-high range quoted for their ticker and day.

    The quotes are first reduced to one range per ticker and day, so the join's
    build side is bounded by tickers times days whatever the ledger size.
    """
    ranges = (
        quotes.where(F.col("date").isNotNull())
        .groupBy("ticker", truncate_to_day("date").alias("transac_date"))
        .agg(F.min("low").alias("day_low"), F.max("high").alias("day_high"))
    )
    priced = transac.where(F.col("price").isNotNull())
    joined = priced.join(ranges, ["ticker", "transac_date"])
    below = F.col("day_low").isNotNull() & (F.col("price") < F.col("day_low"))
    above = F.col("day_high").isNotNull() & (F.col("price") > F.col("day_high"))
    return joined.where(below | above).select(
        "transac_date", "ticker", "quantity", "price", "day_low", "day_high"
    )


def unquoted_holding_days(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Held ticker-days on market days that have no quote for that ticker.

    A market day is a day on which any ticker has a quote.  These are the
    positions the returns model skips without notice.  Market days number at
    most the days of the calendar, a bound independent of the data volume, so
    they are broadcast; held days are then anti-joined to the ticker's quote
    days on ``(ticker, dt)``.
    """
    quote_days = (
        quotes.where(F.col("date").isNotNull())
        .select("ticker", truncate_to_day("date").alias("dt"))
        .distinct()
    )
    market_days = quote_days.select("dt").distinct()
    return (
        daily_positions(transac, quotes)
        .join(F.broadcast(market_days), "dt", "left_semi")
        .join(quote_days, ["ticker", "dt"], "left_anti")
        .select("dt", "ticker", "total_position", "total_quantity")
    )


def news_volume_daily(news: DataFrame) -> DataFrame:
    """Stored rows and distinct articles per ticker and publication day."""
    return (
        news.withColumn("_ts", published_at())
        .where(F.col("_ts").isNotNull())
        .groupBy("ticker", truncate_to_day("_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("articles"))
    )


def latest_news_per_ticker(news: DataFrame) -> DataFrame:
    """Per ticker, the most recently published stored article.

    Ties on publication time go to the smallest id, then title, then pubDate
    text.  Computed as a min over a struct whose first field is the negated
    time, a combinable aggregate rather than a sort of each ticker's history.
    """
    ts = published_at()
    best = (
        news.where(ts.isNotNull())
        .groupBy("ticker")
        .agg(
            F.min(
                F.struct(
                    (-F.timestamp_diff("MICROSECOND", epoch_start(), ts)).alias("k"),
                    "id",
                    "title",
                    "pubDate",
                    "provider_displayName",
                )
            ).alias("a")
        )
    )
    return best.select(
        "ticker",
        F.col("a.id").alias("id"),
        F.col("a.title").alias("title"),
        F.col("a.pubDate").alias("pubDate"),
        F.col("a.provider_displayName").alias("provider_displayName"),
    )


_PARSE_PUBDATE = (
    "TRY_CAST(regexp_replace(trim(pubDate), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)"
)

CHECK_LEDGER_NULLS_SQL = """
SELECT 'transac_date' AS column_name,
       count(*) FILTER (WHERE transac_date IS NULL) AS nulls FROM transac
UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM transac
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM transac
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM transac
"""

DUPLICATE_QUOTES_SQL = """
SELECT ticker, CAST(date AS DATE) AS day, count(*) AS row_count, count(DISTINCT close) AS closes
FROM stock_quotes_history WHERE date IS NOT NULL
GROUP BY ticker, CAST(date AS DATE) HAVING count(*) > 1
"""

DUPLICATE_NEWS_SQL = """
SELECT id, count(*) AS row_count, count(DISTINCT ticker) AS tickers
FROM stock_news GROUP BY id HAVING count(*) > 1
"""

STALE_TICKERS_SQL = """
WITH u AS (SELECT DISTINCT stock AS ticker FROM assets_raw WHERE type = 'stock'),
l AS (SELECT ticker, max(date) AS last_quote FROM stock_quotes_history GROUP BY ticker)
SELECT u.ticker, l.last_quote FROM u LEFT JOIN l ON u.ticker = l.ticker
WHERE l.last_quote IS NULL OR l.last_quote < TIMESTAMP '2024-07-05 18:00:00' - INTERVAL 7 DAY
"""

QUOTE_COVERAGE_SQL = """
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(DISTINCT CAST(date AS DATE)) AS days
FROM stock_quotes_history GROUP BY ticker
"""

TRADES_AFTER_LAST_QUOTE_SQL = """
SELECT * FROM transac
WHERE transac_date > (SELECT CAST(max(date) AS DATE) FROM stock_quotes_history)
"""

TRADES_OUTSIDE_DAY_RANGE_SQL = """
WITH r AS (
  SELECT ticker, CAST(date AS DATE) AS d, min(low) AS day_low, max(high) AS day_high
  FROM stock_quotes_history WHERE date IS NOT NULL GROUP BY ticker, CAST(date AS DATE))
SELECT t.transac_date, t.ticker, t.quantity, t.price, r.day_low, r.day_high
FROM transac t JOIN r ON t.ticker = r.ticker AND t.transac_date = r.d
WHERE t.price IS NOT NULL
  AND ((r.day_low IS NOT NULL AND t.price < r.day_low)
    OR (r.day_high IS NOT NULL AND t.price > r.day_high))
"""

NEWS_VOLUME_DAILY_SQL = f"""
WITH n AS (SELECT *, {_PARSE_PUBDATE} AS ts FROM stock_news)
SELECT ticker, CAST(ts AS DATE) AS day, count(*) AS row_count, count(DISTINCT id) AS articles
FROM n WHERE ts IS NOT NULL GROUP BY ticker, CAST(ts AS DATE)
"""

LATEST_NEWS_PER_TICKER_SQL = f"""
WITH n AS (SELECT *, {_PARSE_PUBDATE} AS ts FROM stock_news),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker
      ORDER BY ts DESC, id ASC NULLS FIRST, title ASC NULLS FIRST, pubDate ASC NULLS FIRST) AS rn
  FROM n WHERE ts IS NOT NULL)
SELECT ticker, id, title, pubDate, provider_displayName FROM r WHERE rn = 1
"""
