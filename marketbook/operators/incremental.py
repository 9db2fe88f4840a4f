"""Incremental-load logic: the trailing-window refresh and the high-water-mark append.

Both take their state from the target table itself, not from a watermark:

* quotes: the last ``days`` days of the target are replaced by what the latest
  fetch returned for that window; older corrections are ignored and a ticker
  whose fetch failed loses its recent days;
* news: stage rows are appended only if published strictly after the latest
  publication time already stored, over all tickers.

Every function here is a pure DataFrame transformation; writing is in
``marketbook.sinks`` and ``marketbook.plans.jobs``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbook.functions.columns import parse_iso_timestamp, window_cutoff

REFRESH_DAYS = 7


def filter_trailing_window(df: DataFrame, cutoff: Column, column: str = "date") -> DataFrame:
    """Rows with ``column >= cutoff``: inclusive, no upper bound."""
    return df.where(F.col(column) >= cutoff)


def keep_before_cutoff(df: DataFrame, cutoff: Column, column: str = "date") -> DataFrame:
    """Rows the trailing-window delete leaves alone: before the cutoff or undated."""
    return df.where((F.col(column) < cutoff) | F.col(column).isNull())


def delete_trailing_window(
    target: DataFrame, as_of: str | _dt.datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """The target after deleting every row dated at or after ``as_of - days``.

    All tickers lose their window, including those whose fetch failed.
    """
    return keep_before_cutoff(target, window_cutoff(as_of, days))


def refresh_trailing_window(
    target: DataFrame,
    stage: DataFrame,
    as_of: str | _dt.datetime,
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """The target after replacing its last ``days`` days with the stage's rows.

    Result: target rows dated before ``as_of - days`` (or undated), unchanged,
    plus stage rows dated at or after it.  Repeats stay.  Applying it twice with
    the same stage gives the same table.
    """
    kept = delete_trailing_window(target, as_of, days)
    fresh = filter_trailing_window(stage, window_cutoff(as_of, days)).select(*target.columns)
    return kept.unionByName(fresh)


def mend_quote_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """The best bar of every ticker and day among stored and fetched ones.

    A bar with a close beats one without; then the last loaded counts, then the latest,
    then the greatest values in the order close, adjustedClose, open, high, low, volume.
    Undated bars are left out.  Beside the bar's columns, ``replaced`` is the best stored
    bar of that day (null when there was none) and ``n_stored`` the number of stored rows.
    """
    order = ["loaded_at", "date", "close", "adjustedClose", "open", "high", "low", "volume"]
    bar = F.struct(F.col("close").isNotNull().alias("priced"), *order)
    both = stored.withColumn("_stored", F.lit(True)).unionByName(fetched.withColumn("_stored", F.lit(False)))
    return (
        both.where("date IS NOT NULL")
        .groupBy("ticker", F.to_date("date").alias("_day"))
        .agg(
            F.max(bar).alias("bar"),
            F.max(F.when(F.col("_stored"), bar)).alias("replaced"),
            F.count_if("_stored").alias("n_stored"),
        )
        .select("ticker", *(f"bar.{c}" for c in order), "replaced", "n_stored")
    )


def published_at(column: str = "pubDate") -> Column:
    """``pubDate`` text read as a zoneless timestamp, any zone offset discarded."""
    return parse_iso_timestamp(column)


def high_water_mark(news: DataFrame, column: str = "pubDate") -> DataFrame:
    """One row ``mark``: the latest parseable publication time stored, over all tickers."""
    return news.agg(F.max(published_at(column)).alias("mark"))


def filter_after_mark(df: DataFrame, mark: Column, column: str = "pubDate") -> DataFrame:
    """Rows published strictly after ``mark``; with a null mark, every dated row.

    A null or unparseable publication time never passes.
    """
    ts = published_at(column)
    return df.where(ts.isNotNull() & (mark.isNull() | (ts > mark)))


def append_after_mark(target: DataFrame, stage: DataFrame, column: str = "pubDate") -> DataFrame:
    """Stage rows to append: newer than the target's global high-water mark.

    Late rows and rows tied with the mark are dropped; there is no
    de-duplication by id, so a rerun appends nothing only because the mark has
    moved.  The mark is a one-row aggregate evaluated once as a scalar.
    """
    mark = target.select(F.max(published_at(column))).scalar()
    return filter_after_mark(stage, mark, column)


def late_or_new(stage: DataFrame, stored: DataFrame, days: int = 3) -> DataFrame:
    """Articles that ``stored`` lacks, published up to ``days`` days before its mark or later.

    ``stage`` comes from :func:`~marketbook.sources.payloads.decode_news` with its order.  One
    row per id and ticker: of several, the one requested first, then the one earliest in
    its response.  ``late`` says that an article is not newer than the mark.  Rows without
    an id or a readable publication time never pass.
    """
    mark = stored.select(F.max(published_at())).scalar()
    oldest = mark - F.make_dt_interval(F.lit(days))
    first = F.min_by(F.struct(*stage.columns), F.struct("requested_at", "position")).alias("row")
    return (
        filter_after_mark(stage.where("id IS NOT NULL"), oldest)
        .groupBy("id", "ticker")
        .agg(first)
        .join(stored.select("id", "ticker"), ["id", "ticker"], "left_anti")
        .select("row.*")
        .withColumn("late", F.coalesce(published_at() <= mark, F.lit(False)))
    )


def missing_quotes(bar_days: DataFrame, before: DataFrame, days: int = REFRESH_DAYS) -> tuple[DataFrame, DataFrame]:
    """Gaps of more than ``days`` days that newly arrived bars reveal, and the new state.

    ``bar_days`` has the ``ticker`` and ``day`` of each new bar, none earlier than those seen
    before; ``before`` is the last state: per ticker its latest ``last_dt`` and whether
    an alarm was ``raised`` for it.  An alarm names the ticker, the day of its last bar and
    the first day, more than ``days`` later, on which any ticker has a bar.
    """
    new = bar_days.distinct()
    market = new.agg(F.collect_set("day").alias("market"))  # one row, one entry per calendar day
    by_day = Window.partitionBy("ticker").orderBy("last_dt")
    seen = before.unionByName(new.select("ticker", F.col("day").alias("last_dt"), F.lit(False).alias("raised")))
    once = seen.groupBy("ticker", "last_dt").agg(F.bool_or("raised").alias("raised"))
    silent = once.withColumn("next_dt", F.lead("last_dt").over(by_day)).where(
        F.col("next_dt").isNull() | (F.date_diff("next_dt", "last_dt") > days)
    )
    after = F.array_min(F.filter("market", lambda d: d > F.date_add("last_dt", days)))
    judged = silent.crossJoin(F.broadcast(market)).withColumn("raised_dt", after)
    alarms = judged.where(~F.col("raised") & F.col("raised_dt").isNotNull()).select("ticker", "last_dt", "raised_dt")
    state = judged.where("next_dt IS NULL").select(
        "ticker", "last_dt", (F.col("raised") | F.col("raised_dt").isNotNull()).alias("raised")
    )
    return alarms, state


HIGH_WATER_MARK_SQL = """
SELECT max(TRY_CAST(regexp_replace(trim(pubDate), '(Z|[+-][0-9]{2}:[0-9]{2})$', '')
                    AS TIMESTAMP)) AS mark
FROM stock_news
"""
