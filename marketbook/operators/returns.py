"""Valuing positions against daily quotes.

``pl_x`` is **cost minus market value**: ``total_position - x * total_quantity``,
so a gain is negative, and ``pl_x + position_x = total_position`` always holds.

Returns exist only on quoted days (no forward fill), and a quote stored twice
for a ticker and day values the position twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions.columns import average_price, truncate_to_day
from marketbook.operators.ledger import daily_trade_totals
from marketbook.schemas import AMOUNT

POSITION_COLUMNS = ["dt", "ticker", "total_position", "total_quantity", "pm"]
VALUED = ("open", "close", "high")


def position_values(prices: Sequence[str] = VALUED) -> list[Column]:
    """``position_x = x * total_quantity`` for each price column ``x``."""
    qty = F.col("total_quantity")
    return [(F.col(x) * qty).cast(AMOUNT).alias(f"position_{x}") for x in prices]


def profit_loss(prices: Sequence[str] = VALUED) -> list[Column]:
    """``pl_x = total_position - x * total_quantity``: cost minus value, a gain is negative."""
    qty = F.col("total_quantity")
    return [
        (F.col("total_position") - (F.col(x) * qty).cast(AMOUNT)).cast(AMOUNT).alias(f"pl_{x}")
        for x in prices
    ]


def _value_columns() -> list[Column]:
    return position_values() + profit_loss()


def _quote_days(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("date").isNotNull()).select(
        "ticker", truncate_to_day("date").alias("dt"), *VALUED
    )


def portfolio_returns(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value materialised daily positions at each quote of the same ticker and day.

    ``positions`` has the columns of ``daily_positions``; this is a plain
    equi-join on ``(ticker, dt)``, used when positions are already a table.
    """
    joined = positions.select(*POSITION_COLUMNS).join(_quote_days(quotes), ["dt", "ticker"])
    return joined.select(*POSITION_COLUMNS, *_value_columns())


def value_segments(segments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value held balance segments (or position runs) at every quote inside them.

    For positions kept compactly as segments: the days are never expanded.

    An as-of lookup done with a window instead of expanding positions onto
    every calendar day:

    1. identical quote values of a ticker and day are collapsed into one row
       with a copy count (a map-side-combined aggregate), so repeated rows
       cannot pile up in one task;
    2. each segment is replicated into every calendar month it overlaps, its
       start clipped to the month, and quote days are bucketed by month;
    3. within each (ticker, month) window, sorted by day, a quote takes the
       last segment that started on or before it, kept if that segment still
       covers the day;
    4. matched rows are expanded back to one row per stored quote.

    Window partitions are bounded by one ticker-month of segments and distinct
    quotes, however skewed the ledger or the quote history is.
    """
    seg_struct = F.struct("start_dt", "end_dt", "total_position", "total_quantity")
    seg_type = segments.select(seg_struct.alias("s")).schema["s"].dataType
    months = F.sequence(
        F.trunc("start_dt", "month"), F.trunc("end_dt", "month"), F.expr("INTERVAL 1 MONTH")
    )
    starts = (
        segments.select(
            "ticker", "start_dt", seg_struct.alias("_seg"), F.explode(months).alias("_bucket")
        )
        .select(
            "ticker",
            "_bucket",
            F.greatest("start_dt", "_bucket").alias("dt"),
            F.lit(0).alias("_kind"),
            "_seg",
            *[F.lit(None).cast(T.DecimalType(18, 6)).alias(x) for x in VALUED],
            F.lit(None).cast(T.LongType()).alias("_copies"),
        )
    )
    bars = (
        _quote_days(quotes)
        .groupBy("ticker", "dt", *VALUED)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select(
            "ticker",
            F.trunc("dt", "month").alias("_bucket"),
            "dt",
            F.lit(1).alias("_kind"),
            F.lit(None).cast(seg_type).alias("_seg"),
            *VALUED,
            "_copies",
        )
    )
    w = (
        Window.partitionBy("ticker", "_bucket")
        .orderBy("dt", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = starts.unionByName(bars).withColumn(
        "_seg", F.last("_seg", ignorenulls=True).over(w)
    )
    matched = tagged.where((F.col("_kind") == 1) & (F.col("_seg.end_dt") >= F.col("dt")))
    expanded = matched.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast(T.IntegerType())))
    )
    return expanded.select(
        "dt",
        "ticker",
        F.col("_seg.total_position").alias("total_position"),
        F.col("_seg.total_quantity").alias("total_quantity"),
        average_price("_seg.total_position", "_seg.total_quantity").alias("pm"),
        *VALUED,
    ).select(*POSITION_COLUMNS, *_value_columns())


def portfolio_returns_from_ledger(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Daily positions valued at each quoted day's open, close and high, from the ledger.

    Every quote day lies inside the position calendar (it ends at the latest
    quote), so the position on a quote day is the running total of the
    ticker's trades up to that day.  One window per ticker over its daily
    trade totals and its distinct quote rows computes exactly that:

    * trades are first reduced to one row per ticker and day, and identical
      quote rows to one row with a copy count (both map-side combined), so a
      ticker's window holds at most two rows per calendar day however skewed
      the ledger or the quote history is;
    * sorted by day with a day's trades before its quotes, the running sums
      at a quote row are that day's balance;
    * quote rows with net shares above zero are kept and re-expanded to one
      row per stored quote.

    No calendar day is expanded and no position table is joined.
    """
    totals = daily_trade_totals(transac.where(F.col("transac_date").isNotNull())).select(
        "ticker",
        F.col("transac_date").alias("dt"),
        F.lit(0).alias("_kind"),
        F.col("total_position").alias("_pos"),
        F.col("total_quantity").alias("_qty"),
        *[F.lit(None).cast(T.DecimalType(18, 6)).alias(x) for x in VALUED],
        F.lit(None).cast(T.LongType()).alias("_copies"),
    )
    bars = (
        _quote_days(quotes)
        .groupBy("ticker", "dt", *VALUED)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select(
            "ticker",
            "dt",
            F.lit(1).alias("_kind"),
            F.lit(None).cast(AMOUNT).alias("_pos"),
            F.lit(None).cast(T.LongType()).alias("_qty"),
            *VALUED,
            "_copies",
        )
    )
    w = (
        Window.partitionBy("ticker")
        .orderBy("dt", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = totals.unionByName(bars).select(
        "ticker",
        "dt",
        "_kind",
        F.sum("_pos").over(w).cast(AMOUNT).alias("total_position"),
        F.sum("_qty").over(w).cast(T.LongType()).alias("total_quantity"),
        *VALUED,
        "_copies",
    )
    held = running.where((F.col("_kind") == 1) & (F.col("total_quantity") > 0))
    expanded = held.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast(T.IntegerType())))
    )
    return expanded.select(
        "dt",
        "ticker",
        "total_position",
        "total_quantity",
        average_price("total_position", "total_quantity").alias("pm"),
        *VALUED,
    ).select(*POSITION_COLUMNS, *_value_columns())


def portfolio_daily_value(returns: DataFrame) -> DataFrame:
    """Whole-portfolio cost, closing market value and profit/loss per quoted day."""
    return returns.groupBy("dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_position").cast(AMOUNT).alias("total_position"),
        F.sum("position_close").cast(AMOUNT).alias("position_close"),
        F.sum("pl_close").cast(AMOUNT).alias("pl_close"),
    )


def portfolio_weights(returns: DataFrame) -> DataFrame:
    """Each row's share of the closing market value of all rows of its day.

    The per-day totals have one row per calendar day (a size bound that does
    not grow with tickers or trades), so they are broadcast back rather than
    computing a window over each whole day.  Both branches read the same
    projection, so Spark computes the returns once and reuses its exchanges.
    """
    base = returns.select("dt", "ticker", "position_close")
    totals = base.groupBy("dt").agg(F.sum("position_close").alias("_day_total"))
    joined = base.join(F.broadcast(totals), "dt")
    weight = F.try_divide(
        F.col("position_close").cast("double"),
        F.when(F.col("_day_total") != 0, F.col("_day_total")).cast("double"),
    )
    return joined.select("dt", "ticker", "position_close", weight.alias("weight"))


def dividend_adjusted_returns(quotes: DataFrame) -> DataFrame:
    """Each stock's return since its previous bar, by price alone and with dividends.

    A ticker's bar of a day is, among its rows with both closes, the last loaded (then
    the latest, then the highest).  ``same_load`` tells whether both bars come from one
    load; closes of different loads may be adjusted for different dividends.
    """
    best = F.max(F.struct("loaded_at", "date", "close", "adjustedClose")).alias("bar")
    bars = (
        quotes.where("date IS NOT NULL AND close IS NOT NULL AND adjustedClose IS NOT NULL")
        .groupBy("ticker", truncate_to_day("date").alias("dt"))
        .agg(best)
    )
    by_day = Window.partitionBy("ticker").orderBy("dt")
    pairs = bars.select(
        "ticker", "dt", "bar", F.lag("dt").over(by_day).alias("previous_dt"), F.lag("bar").over(by_day).alias("before")
    ).where("previous_dt IS NOT NULL")
    gain = lambda name: F.try_divide(
        F.col(f"bar.{name}").cast("double"), F.col(f"before.{name}").cast("double")
    ) - F.lit(1.0)
    return pairs.select(
        "ticker",
        "dt",
        "previous_dt",
        gain("close").alias("price_return"),
        gain("adjustedClose").alias("adjusted_return"),
        F.col("bar.loaded_at").eqNullSafe(F.col("before.loaded_at")).alias("same_load"),
    )
