"""How well trades, the whole portfolio and newly reported stocks did.

Trades and quotes are first reduced to one row per ticker and day, so every window
or group below holds at most one row per calendar day, however busy a ticker is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbook.functions.columns import truncate_to_day
from marketbook.operators.incremental import published_at
from marketbook.operators.ledger import current_holdings, last_quote_day
from marketbook.operators.returns import dividend_adjusted_returns
from marketbook.schemas import AMOUNT


def closing_prices(quotes: DataFrame) -> DataFrame:
    """``(ticker, dt, close)``: one close per ticker and day that has any.

    Of several rows the last loaded counts, then the latest, then the highest.
    """
    return (
        quotes.where("date IS NOT NULL AND close IS NOT NULL")
        .groupBy("ticker", truncate_to_day("date").alias("dt"))
        .agg(F.max(F.struct("loaded_at", "date", "close"))["close"].alias("close"))
    )


def time_weighted_returns(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return of the whole portfolio on each market day, and its growth since the first.

    A market day has a quote of any ticker.  The shares held at the end of the market
    day before (``previous_dt``) are valued at both days' latest known closes, so money
    put in or taken out changes no return.  Tickers never quoted so far, and short
    balances, are left out.

    Only changes are summed: a ticker adds to a day's totals when it was traded or has
    a new close, so nothing grows with tickers times days.
    """
    market = quotes.where("date IS NOT NULL").select(truncate_to_day("date").alias("dt")).distinct()
    dated = transac.where("transac_date IS NOT NULL AND ticker IS NOT NULL").withColumnRenamed("transac_date", "day")
    trades = dated.groupBy("ticker", "day").agg(F.sum("quantity").alias("shares"))
    # A trade counts from the first market day on or after its own; one row per calendar day.
    ahead = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts_from = (
        dated.select("day", F.lit(None).cast("date").alias("dt"))
        .unionByName(market.select(F.col("dt").alias("day"), "dt"))
        .groupBy("day")
        .agg(F.max("dt").alias("dt"))
        .select("day", F.last("dt", ignorenulls=True).over(ahead).alias("dt"))
        .where("dt IS NOT NULL")
    )
    events = (
        trades.join(F.broadcast(counts_from), "day")
        .select("ticker", "dt", "shares", F.lit(None).cast("decimal(18,6)").alias("close"))
        .unionByName(closing_prices(quotes).select("ticker", "dt", F.lit(0).cast("long").alias("shares"), "close"))
    )
    by_day = Window.partitionBy("ticker").orderBy("dt")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last of a day's events has seen all of them; the others go.
    held = (
        events.select(
            "ticker",
            "dt",
            F.greatest(F.sum("shares").over(upto), F.lit(0)).alias("shares"),
            F.last("close", ignorenulls=True).over(upto).alias("close"),
            F.lead("dt").over(by_day).alias("next_dt"),
        )
        .where("next_dt IS NULL OR next_dt > dt")
        .withColumn("value", F.coalesce((F.col("shares") * F.col("close")).cast(AMOUNT), F.lit(0).cast(AMOUNT)))
    )
    before = lambda name: F.lag(name).over(by_day)
    is_held = lambda shares, close: F.coalesce(((shares > 0) & close.isNotNull()).cast("long"), F.lit(0))
    changes = held.select(
        "dt",
        (F.col("value") - F.coalesce(before("value"), F.lit(0))).alias("moved"),
        (before("shares") * (F.col("close") - before("close"))).cast(AMOUNT).alias("gained"),
        (is_held(F.col("shares"), F.col("close")) - is_held(before("shares"), before("close"))).alias("opened"),
    )
    nothing = F.lit(None).cast(AMOUNT)
    daily = (
        changes.unionByName(
            market.select("dt", nothing.alias("moved"), nothing.alias("gained"), F.lit(0).cast("long").alias("opened"))
        )
        .groupBy("dt")
        .agg(*(F.sum(c).alias(c) for c in ("moved", "gained", "opened")))
    )
    days = Window.orderBy("dt")  # one row per market day
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    start, gained = F.col("start_value"), F.coalesce("gained", F.lit(0))
    return (
        daily.select(
            "dt",
            F.lag("dt").over(days).alias("previous_dt"),
            F.sum("moved").over(earlier).cast(AMOUNT).alias("start_value"),
            "gained",
            F.sum("opened").over(earlier).alias("holdings"),
        )
        .where("holdings > 0")
        .withColumn("end_value", (start + gained).cast(AMOUNT))
        .withColumn("daily_return", F.try_divide(gained.cast("double"), start.cast("double")))
        .select(
            "dt",
            "previous_dt",
            "start_value",
            "end_value",
            "daily_return",
            F.coalesce(
                F.product(F.col("daily_return") + 1).over(days.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1.0)
            ).alias("growth"),
        )
    )


def _sales_of_ticker(days: pd.DataFrame) -> pd.DataFrame:
    """Follow one ticker's holding over its trade days; one row per day with a sale."""
    shares, average = 0, 0.0  # negative shares are short
    rows = []
    for d in days.sort_values("transac_date").itertuples(index=False):
        joining = d.bought - min(d.bought, max(-shares, 0))
        if joining:
            held = max(shares, 0)
            average = (held * average + joining * (d.cost / d.bought)) / (held + joining)
        shares += d.bought
        if d.sold:
            covered = min(d.sold, max(shares, 0))
            gain = covered / d.sold * (d.proceeds - average * d.priced) if covered and d.priced else None
            rows.append((d.ticker, d.transac_date, d.sold, d.sold - covered, gain))
            shares -= d.sold
    return pd.DataFrame(rows, columns=["ticker", "day", "sold", "short", "gain"])


def realized_profit(transac: DataFrame) -> DataFrame:
    """Profit realized by sales per ticker and month, against average purchase cost.

    A day's purchases come before its sales.  Shares sold beyond the holding are short:
    they realize nothing, and later purchases first buy them back.  A purchase without
    a price costs nothing; sales without one realize nothing, and ``realized`` is null
    when a month has no other.  Undated trades are left out.
    """
    n = F.col("quantity").cast("long")
    amount = (F.abs(n) * F.col("price")).cast(AMOUNT)
    total = lambda when, what: F.coalesce(F.sum(F.when(when, what)), F.lit(0))
    days = (
        transac.where("transac_date IS NOT NULL")
        .groupBy("ticker", "transac_date")
        .agg(
            total(n > 0, n).alias("bought"),
            total(n > 0, amount).cast("double").alias("cost"),
            total(n < 0, -n).alias("sold"),
            total((n < 0) & F.col("price").isNotNull(), -n).alias("priced"),
            total(n < 0, amount).cast("double").alias("proceeds"),
        )
    )
    sales = days.groupBy("ticker").applyInPandas(
        _sales_of_ticker, "ticker string, day date, sold long, short long, gain double"
    )
    return sales.groupBy("ticker", F.trunc("day", "month").alias("month")).agg(
        F.sum("sold").alias("sold_quantity"),
        F.sum("short").alias("short_quantity"),
        F.sum(F.when(~F.isnan("gain"), F.col("gain"))).alias("realized"),
    )


def news_price_moves(news: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price move from the last close before each article's day to the first one after it.

    One row per article and ticker, dated by its earliest publication time; repeats
    count once.  Days and move are null where a close is missing on either side.
    """
    symbol = F.when(F.endswith("ticker", F.lit(".SA")), F.expr("left(ticker, length(ticker) - 3)")).otherwise(
        F.col("ticker")
    )
    articles = (
        news.groupBy("id", "ticker")
        .agg(F.min(published_at()).alias("published"))
        .withColumns({"symbol": symbol, "dt": F.to_date("published")})
    )
    asked = articles.where("dt IS NOT NULL").select("symbol", "dt").distinct()
    closes = closing_prices(quotes).withColumnRenamed("ticker", "symbol")
    days = (
        asked.withColumn("close", F.lit(None).cast("decimal(18,6)"))
        .unionByName(closes)
        .groupBy("symbol", "dt")
        .agg(F.max("close").alias("close"))
        .withColumn("bar", F.when(F.col("close").isNotNull(), F.struct("dt", "close")))
    )

    def nearest(order):
        seen = Window.partitionBy("symbol").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("bar", ignorenulls=True).over(seen)

    around = days.select(
        "symbol", "dt", nearest(F.asc("dt")).alias("before"), nearest(F.desc("dt")).alias("after")
    )
    return articles.join(around, ["symbol", "dt"], "left").select(
        "id",
        "ticker",
        "published",
        F.col("before.dt").alias("before_dt"),
        F.col("after.dt").alias("after_dt"),
        (F.try_divide(F.col("after.close").cast("double"), F.col("before.close").cast("double")) - 1).alias("price_move"),
    )


def historical_gains(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """What today's holdings would gain or lose if each past market day happened again.

    One row per day ``dt`` on which a holding's price moved: the ``gain`` (negative for a
    loss), the ``moved_value`` of the holdings that moved, and ``gain_share``, the gain as a
    fraction of all holdings' value (null when that is zero).
    """
    held = current_holdings(transac, quotes).where("market_value IS NOT NULL").select("ticker", "market_value")
    moves = dividend_adjusted_returns(quotes).where("price_return IS NOT NULL").select("ticker", "dt", "price_return")
    total = held.select(F.sum("market_value").cast("double")).scalar()
    return (
        moves.join(held, "ticker")
        .groupBy("dt")
        .agg(
            F.sum(F.col("market_value").cast("double") * F.col("price_return")).alias("gain"),
            F.sum("market_value").cast(AMOUNT).alias("moved_value"),
        )
        .withColumn("gain_share", F.try_divide("gain", total))
    )


def value_at_risk(gains: DataFrame, exceeded: tuple[float, ...] = (0.05, 0.01)) -> DataFrame:
    """The loss, as a positive amount, that is exceeded on each of these shares of the days."""
    losses = gains.agg(F.percentile("gain", F.array(*map(F.lit, exceeded))).alias("gains"))
    pairs = F.arrays_zip(F.array(*map(F.lit, exceeded)).alias("exceeded"), F.col("gains"))
    return losses.select(F.inline(pairs)).toDF("exceeded", "gain").select("exceeded", (-F.col("gain")).alias("loss"))


def open_lots(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """The purchases that make up the shares held today, first in first out.

    Sales use up the oldest purchases, so the shares left are those bought last.  One row
    per ticker and purchase day with shares left: ``bought_on``, ``days_held``, ``quantity``
    left, their ``cost`` at the day's average price, and the ``unrealized`` gain at the last
    close.  Purchases without a price add shares but no cost.
    """
    last_day = last_quote_day(quotes)
    lots = (
        transac.where((F.col("quantity") > 0) & (F.col("transac_date") <= last_day))
        .groupBy("ticker", F.col("transac_date").alias("bought_on"))
        .agg(
            F.sum("quantity").alias("bought"),
            F.sum(F.col("quantity") * F.col("price")).cast("double").alias("paid"),
        )
    )
    held = current_holdings(transac, quotes).select(F.col("ticker").alias("_ticker"), "total_quantity", "last_close")
    later = Window.partitionBy("ticker").orderBy(F.desc("bought_on")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.least("bought", F.col("total_quantity") - F.coalesce("_later", F.lit(0)))
    return (
        lots.withColumn("_later", F.sum("bought").over(later))
        .join(held, F.col("ticker").eqNullSafe(F.col("_ticker")))
        .withColumn("quantity", left.cast("long"))
        .where("quantity > 0")
        .withColumn("cost", F.col("quantity") * F.col("paid") / F.col("bought"))
        .select(
            "ticker",
            "bought_on",
            F.date_diff(last_day, "bought_on").alias("days_held"),
            "quantity",
            "cost",
            (F.col("quantity") * F.col("last_close").cast("double") - F.col("cost")).alias("unrealized"),
        )
    )
