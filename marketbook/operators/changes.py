"""What a load would change, and what it loses: diffs between a batch and a table.

These reports run before (or instead of) a load, to show failed fetches,
dropped symbols, revisions the trailing window will not promote and articles
the high-water mark rejects.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.functions.columns import exchange_symbol, truncate_to_day, window_cutoff
from marketbook.operators.dimension import ticker_universe
from marketbook.operators.incremental import (
    REFRESH_DAYS,
    published_at,
)
from marketbook.operators.staging import for_universe
from marketbook.session import materialize, run_dir
from marketbook.sources.payloads import (
    DECODE_ASSET_CATALOG_SQL,
    decoded_row_counts,
    info_rows_sql,
    news_rows_sql,
    quote_bars_sql,
)


def set_changes(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys in exactly one of two sets: ``'added'`` (only new) or ``'dropped'`` (only old).

    One aggregation over both inputs (no full outer join), with nulls ignored.
    """
    sides = (
        new.select(F.col(key).alias(key), F.lit(1).alias("_new"), F.lit(0).alias("_old"))
        .unionByName(
            old.select(F.col(key).alias(key), F.lit(0).alias("_new"), F.lit(1).alias("_old"))
        )
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    )
    return sides.where(F.col("_new") != F.col("_old")).select(
        key, F.when(F.col("_new") == 1, "added").otherwise("dropped").alias("change")
    )


def asset_catalog_changes(catalog: DataFrame, assets: DataFrame) -> DataFrame:
    """Symbols this catalogue adds to, or drops from, the stored snapshot."""
    return set_changes(catalog.select("stock"), assets.select("stock"), "stock")


def info_snapshot_changes(new_info: DataFrame, stored_info: DataFrame) -> DataFrame:
    """Tickers a new info snapshot adds or drops, including those lost to failed fetches."""
    return set_changes(new_info.select("ticker"), stored_info.select("ticker"), "ticker")


def quote_refresh_changes(
    stage: DataFrame,
    quotes: DataFrame,
    as_of: str | _dt.datetime,
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """Per ticker: rows the refresh removes, rows it adds and stored days it loses.

    Both sides are first reduced to one row per ticker and day, then joined
    once on ``(ticker, day)``.
    """
    cutoff = window_cutoff(as_of, days)

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("date") >= cutoff)
            .groupBy("ticker", truncate_to_day("date").alias("day"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    days_joined = per_day(quotes, "_removed").join(
        per_day(stage, "_added"), ["ticker", "day"], "full"
    )
    return (
        days_joined.groupBy("ticker")
        .agg(
            F.coalesce(F.sum("_removed"), F.lit(0)).cast("long").alias("removed"),
            F.coalesce(F.sum("_added"), F.lit(0)).cast("long").alias("added"),
            F.count_if(F.col("_removed").isNotNull() & F.col("_added").isNull())
            .cast("long")
            .alias("lost_days"),
        )
        .where((F.col("removed") > 0) | (F.col("added") > 0))
    )


def unpromoted_quotes(
    stage: DataFrame,
    quotes: DataFrame,
    as_of: str | _dt.datetime,
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """Fetched bars before the cutoff that the refresh will not promote.

    ``kind`` is ``'backfill'`` when no bar is stored for that ticker and day,
    ``'revision'`` when bars are stored but none has the fetched close.  Bars
    whose close matches a stored close are not reported.  ``stored_close`` is
    the greatest stored close of that day.
    """
    spark = stage.sparkSession
    cutoff = window_cutoff(as_of, days)
    old = materialize(  # parsed once, then used three times
        stage.where(F.col("date") < cutoff).select(
            "ticker", "date", truncate_to_day("date").alias("day"), F.col("close").alias("new_close")
        ),
        f"{run_dir(spark, 'unpromoted_quotes')}/stage",
    )
    # Only stored days the fetched bars can meet; a plain bound on the stored column
    # reaches the Parquet scan and skips older files.
    first_day = old.agg(F.min("day")).first()[0]
    stored = (
        quotes.where(F.col("date") >= F.lit(str(first_day)).cast("timestamp_ntz"))
        if first_day
        else quotes.limit(0)
    )
    stored = (
        stored
        .withColumn("day", truncate_to_day("date"))
    )
    same_close = stored.select(
        "ticker", "day", F.col("close").alias("new_close")
    ).where(F.col("new_close").isNotNull()).distinct()
    per_day = stored.groupBy("ticker", "day").agg(F.max("close").alias("stored_close"))
    differing = old.join(same_close, ["ticker", "day", "new_close"], "left_anti")
    tagged = differing.join(per_day.withColumn("_stored", F.lit(True)), ["ticker", "day"], "left")
    return tagged.select(
        "ticker",
        "date",
        F.when(F.col("_stored").isNull(), "backfill").otherwise("revision").alias("kind"),
        "new_close",
        "stored_close",
    )


def late_news_lost(stage: DataFrame, news: DataFrame) -> DataFrame:
    """Fetched articles the news load drops for good.

    Stage rows that are not newer than the stored mark (or have no parseable
    time) and whose ``(id, ticker)`` is stored nowhere.
    """
    mark = news.select(F.max(published_at())).scalar()
    ts = published_at()
    late = stage.where(ts.isNull() | (mark.isNotNull() & (ts <= mark)))
    # only stored rows sharing an id with the batch matter
    stored = (
        news.select("id", "ticker")
        .join(late.select("id").distinct(), "id", "left_semi")
        .distinct()
    )
    return late.join(stored, ["id", "ticker"], "left_anti").select(
        "id", "ticker", "pubDate", "title"
    )


def failed_fetches(
    assets: DataFrame,
    landed: dict[str, DataFrame],
) -> DataFrame:
    """Universe tickers that give no rows for an endpoint, with the reason.

    ``landed`` maps ``'quotes'``, ``'info'`` and ``'news'`` to landed responses.
    ``reason`` is ``'missing'`` (never requested), else from the latest
    response: ``'error'`` (the request failed) or ``'unusable'`` (truncated,
    empty or without data).  News tickers carry the ``.SA`` suffix.
    """
    universe = ticker_universe(assets)
    parts = []
    for endpoint, responses in landed.items():
        keys = (
            universe.select(exchange_symbol("ticker").alias("ticker"))
            if endpoint == "news"
            else universe
        )
        per_key = (
            decoded_row_counts(for_universe(responses, keys), endpoint)
            .groupBy("ticker")
            .agg(
                F.sum("rows").alias("_rows"),
                F.max(F.struct("requested_at", F.col("error").isNotNull().alias("failed"))).alias(
                    "_latest"
                ),
            )
        )
        reason = (
            F.when(F.col("_rows").isNull(), "missing")
            .when(F.col("_latest.failed"), "error")
            .otherwise("unusable")
        )
        parts.append(
            keys.join(per_key, "ticker", "left")
            .where(F.coalesce(F.col("_rows"), F.lit(0)) == 0)
            .select(F.lit(endpoint).alias("endpoint"), "ticker", reason.alias("reason"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(stage: DataFrame, news: DataFrame, mark: Column | None = None) -> DataFrame:
    """The figures a news load reports, as one row.

    ``stage_rows``, ``stage_max_pubdate``, ``mark_before`` (stored, or ``mark`` if
    given), ``new_rows`` (to append) and ``mark_after`` (stored plus appended).
    Reads each input once: only rows newer than the mark are appended, so the mark
    afterwards is the later of the two.
    """
    mark = news.select(F.max(published_at())).scalar() if mark is None else mark
    ts = F.col("ts")
    counted = (
        stage.select(published_at().alias("ts"))
        .withColumn("_mark", mark)
        .agg(
            F.count(F.lit(1)).alias("stage_rows"),
            F.max("ts").alias("stage_max_pubdate"),
            F.count_if(ts.isNotNull() & (F.col("_mark").isNull() | (ts > F.col("_mark")))).alias("new_rows"),
        )
        .withColumn("mark_before", mark)
    )
    return counted.select(
        "stage_rows",
        "stage_max_pubdate",
        "mark_before",
        "new_rows",
        F.greatest("mark_before", "stage_max_pubdate").alias("mark_after"),
    )


# ------------------------------------------------------------------ oracle SQL
# DuckDB statements of the same reports for the landed run of 2024-07-05 18:00
# with the 7-day window (cutoff 2024-06-28 18:00).

_AS_OF = "TIMESTAMP '2024-07-05 18:00:00'"
CUTOFF_SQL = "TIMESTAMP '2024-06-28 18:00:00'"
_UNIVERSE = "(SELECT DISTINCT stock FROM assets_raw WHERE type = 'stock')"
_PUB = "TRY_CAST(regexp_replace(trim({c}), '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP)"

QUOTE_STAGE_SQL = (
    "SELECT *, " + _AS_OF + " AS loaded_at FROM ("
    + quote_bars_sql(f"(SELECT * FROM quote_payloads WHERE ticker IN {_UNIVERSE})")
    + ")"
)
NEWS_STAGE_SQL = news_rows_sql(
    f"(SELECT * FROM news_payloads WHERE ticker IN (SELECT stock || '.SA' FROM {_UNIVERSE}))"
)

QUOTE_REFRESH_CHANGES_SQL = f"""
WITH stage AS ({QUOTE_STAGE_SQL}),
r AS (SELECT ticker, CAST(date AS DATE) AS d, count(*) AS n FROM stock_quotes_history
      WHERE date >= {CUTOFF_SQL} GROUP BY 1, 2),
a AS (SELECT ticker, CAST(date AS DATE) AS d, count(*) AS n FROM stage
      WHERE date >= {CUTOFF_SQL} GROUP BY 1, 2),
j AS (SELECT coalesce(r.ticker, a.ticker) AS ticker, r.n AS rn, a.n AS an
      FROM r FULL JOIN a ON r.ticker = a.ticker AND r.d = a.d)
SELECT ticker, CAST(coalesce(sum(rn), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(an), 0) AS BIGINT) AS added,
       count(*) FILTER (WHERE rn IS NOT NULL AND an IS NULL) AS lost_days
FROM j GROUP BY ticker HAVING coalesce(sum(rn), 0) > 0 OR coalesce(sum(an), 0) > 0
"""

UNPROMOTED_QUOTES_SQL = f"""
WITH stage AS ({QUOTE_STAGE_SQL}),
old AS (SELECT ticker, date, CAST(date AS DATE) AS d, close FROM stage WHERE date < {CUTOFF_SQL}),
st AS (SELECT ticker, CAST(date AS DATE) AS d, max(close) AS mx FROM stock_quotes_history
       WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT o.ticker, o.date, CASE WHEN st.ticker IS NULL THEN 'backfill' ELSE 'revision' END AS kind,
       o.close AS new_close, st.mx AS stored_close
FROM old o LEFT JOIN st ON o.ticker = st.ticker AND o.d = st.d
WHERE NOT EXISTS (SELECT 1 FROM stock_quotes_history q
                  WHERE q.ticker = o.ticker AND CAST(q.date AS DATE) = o.d AND q.close = o.close)
"""

LATE_NEWS_LOST_SQL = f"""
WITH stage AS ({NEWS_STAGE_SQL}),
m AS (SELECT max({_PUB.format(c="pubDate")}) AS mark FROM stock_news)
SELECT s.id, s.ticker, s.pubDate, s.title FROM stage s, m
WHERE ({_PUB.format(c="s.pubDate")} IS NULL OR {_PUB.format(c="s.pubDate")} <= m.mark)
  AND NOT EXISTS (SELECT 1 FROM stock_news n WHERE n.id = s.id AND n.ticker = s.ticker)
"""

LOAD_AUDIT_SQL = f"""
WITH stage AS ({NEWS_STAGE_SQL}),
m AS (SELECT max({_PUB.format(c="pubDate")}) AS mark FROM stock_news),
new AS (SELECT s.* FROM stage s, m
        WHERE {_PUB.format(c="s.pubDate")} IS NOT NULL
          AND (m.mark IS NULL OR {_PUB.format(c="s.pubDate")} > m.mark))
SELECT (SELECT count(*) FROM stage) AS stage_rows,
       (SELECT max({_PUB.format(c="pubDate")}) FROM stage) AS stage_max_pubdate,
       (SELECT mark FROM m) AS mark_before,
       (SELECT count(*) FROM new) AS new_rows,
       (SELECT max(t) FROM (SELECT {_PUB.format(c="pubDate")} AS t FROM stock_news
                            UNION ALL SELECT {_PUB.format(c="pubDate")} FROM new)) AS mark_after
"""


def _failed_sql(endpoint: str, table: str, rows_sql: str, suffix: str) -> str:
    return f"""
SELECT '{endpoint}' AS endpoint, u.ticker,
       CASE WHEN l.ticker IS NULL THEN 'missing'
            WHEN l.failed THEN 'error' ELSE 'unusable' END AS reason
FROM (SELECT stock || '{suffix}' AS ticker FROM {_UNIVERSE}) u
LEFT JOIN (SELECT DISTINCT ticker FROM ({rows_sql})) d ON u.ticker = d.ticker
LEFT JOIN (SELECT ticker, arg_max(error IS NOT NULL, requested_at) AS failed
           FROM {table} GROUP BY ticker) l ON u.ticker = l.ticker
WHERE d.ticker IS NULL
"""


FAILED_FETCHES_SQL = " UNION ALL ".join(
    [
        _failed_sql("quotes", "quote_payloads", quote_bars_sql("quote_payloads"), ""),
        _failed_sql("info", "info_payloads", info_rows_sql("info_payloads"), ""),
        _failed_sql("news", "news_payloads", news_rows_sql("news_payloads"), ".SA"),
    ]
)

INFO_SNAPSHOT_CHANGES_SQL = f"""
WITH n AS (SELECT DISTINCT ticker FROM ({info_rows_sql(
    f"(SELECT * FROM info_payloads WHERE ticker IN {_UNIVERSE})")})),
o AS (SELECT DISTINCT ticker FROM stock_info WHERE ticker IS NOT NULL)
SELECT ticker, 'added' AS change FROM n WHERE ticker NOT IN (SELECT ticker FROM o)
UNION ALL
SELECT ticker, 'dropped' FROM o WHERE ticker NOT IN (SELECT ticker FROM n)
"""

ASSET_CATALOG_CHANGES_SQL = f"""
WITH n AS (SELECT DISTINCT stock FROM ({DECODE_ASSET_CATALOG_SQL}) WHERE stock IS NOT NULL),
o AS (SELECT DISTINCT stock FROM assets_raw WHERE stock IS NOT NULL)
SELECT stock, 'added' AS change FROM n WHERE stock NOT IN (SELECT stock FROM o)
UNION ALL
SELECT stock, 'dropped' FROM o WHERE stock NOT IN (SELECT stock FROM n)
"""
