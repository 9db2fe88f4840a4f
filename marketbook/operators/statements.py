"""What each stock's money did: monthly statements and yearly returns.

Trades are first reduced to one row per ticker and month, or ticker and day, so no
window or group below holds more rows than the calendar, however busy a ticker is.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketbook.functions.columns import truncate_to_day
from marketbook.operators.ledger import last_quote_day
from marketbook.schemas import AMOUNT

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0


def _last_close() -> Column:
    """Aggregate: the close of the latest day; within it the last loaded, then latest, then highest."""
    ranked = F.struct(truncate_to_day("date").alias("dt"), "loaded_at", "date", "close")
    return F.max(ranked)["close"]


def _value(shares: Column, close: Column) -> Column:
    """Worth of a holding: zero without shares, else null without a close."""
    return F.when(shares == 0, F.lit(Decimal(0))).otherwise(shares * close).cast(AMOUNT)


def monthly_statement(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Opening value, money put in and taken out, gain and closing value per ticker and month.

    A month is listed when the ticker was traded in it or held (or short) at its start; the
    last month ends on the day of the latest quote.  Holdings count at their last known
    close, and values and gain are null while there is none.  Trades without a price change
    the holding but move no money.
    """
    last_day = last_quote_day(quotes)
    month_of = lambda day: F.trunc(day, "month").alias("month")
    paid = F.col("quantity") * F.col("price")
    trades = (
        transac.where(F.col("transac_date") <= last_day)
        .groupBy("ticker", month_of("transac_date"))
        .agg(
            F.sum("quantity").alias("shares"),
            F.sum(F.when(F.col("quantity") > 0, paid)).cast(AMOUNT).alias("bought"),
            F.sum(F.when(F.col("quantity") < 0, -paid)).cast(AMOUNT).alias("sold"),
        )
    )
    closes = (
        quotes.where("date IS NOT NULL AND close IS NOT NULL")
        .groupBy("ticker", month_of(truncate_to_day("date")))
        .agg(_last_close().alias("close"))
    )
    events = (
        trades.unionByName(closes, allowMissingColumns=True)
        .groupBy("ticker", "month")
        .agg(*(F.max(c).alias(c) for c in ("shares", "bought", "sold", "close")))
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.col("closing_quantity")
    next_month = F.coalesce(F.lead("month").over(by_month), F.add_months(F.trunc(last_day, "month"), 1))
    valued = (
        events.withColumn("closing_quantity", F.coalesce(F.sum("shares").over(upto), F.lit(0)))
        .withColumn("closing_value", _value(held, F.last("close", ignorenulls=True).over(upto)))
        .withColumn("opening_value", F.lag("closing_value", 1, Decimal(0)).over(by_month))
        .withColumn("until", F.when(held == 0, F.col("month")).otherwise(F.add_months(next_month, -1)))
        .where(F.col("shares").isNotNull() | (held != 0))
    )
    # Months without a trade or quote repeat the holding and its value.
    nothing = F.lit(Decimal(0)).cast(AMOUNT)
    repeats = F.col("pos") > 0
    money = lambda name: F.when(repeats | F.col(name).isNull(), nothing).otherwise(F.col(name))
    return (
        valued.select("*", F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("pos", "listed"))
        .select(
            "ticker",
            F.col("listed").alias("month"),
            F.when(repeats, F.col("closing_value")).otherwise(F.col("opening_value")).alias("opening_value"),
            money("bought").alias("bought"),
            money("sold").alias("sold"),
            "closing_value",
            "closing_quantity",
        )
        .select(
            "ticker",
            "month",
            "opening_value",
            "bought",
            "sold",
            F.expr("closing_value - opening_value - bought + sold").cast(AMOUNT).alias("gain"),
            "closing_value",
            "closing_quantity",
        )
    )


def yearly_rate(years: np.ndarray, payments: np.ndarray) -> float | None:
    """The rate nearest to 0 at which the discounted payments add up to nothing.

    None when no rate from ``LOWEST_RATE`` to ``HIGHEST_RATE`` does, or every rate.
    With x = ln(1 + rate), money in and money out each shrink steadily as x grows, so their
    values at both ends of an interval bound the balance, and likewise its slope.  Intervals
    are halved until they have no root or a single one, so no root is overlooked.
    """
    moved = payments != 0
    years, payments = years[moved], payments[moved] / np.abs(payments).max(initial=1e-300)
    if not len(payments):
        return None
    parts = np.stack([np.maximum(payments, 0), np.maximum(-payments, 0)])
    parts = np.concatenate([parts, parts * years])  # in, out, and their slopes

    def sums(x: float) -> np.ndarray:
        return parts @ np.exp(-x * years)

    balance = lambda s: s[0] - s[1]
    low, high = np.log1p(LOWEST_RATE), np.log1p(HIGHEST_RATE)
    found = []
    open_intervals = [(low, sums(low), high, sums(high))]
    while open_intervals:
        a, at_a, b, at_b = open_intervals.pop()
        if at_b[0] > at_a[1] or at_b[1] > at_a[0]:
            continue
        steady = at_b[2] > at_a[3] or at_b[3] > at_a[2]
        if steady and balance(at_a) * balance(at_b) > 0:
            continue
        middle = (a + b) / 2
        if b - a < 1e-11:
            # Steady intervals hold a root; others only where the balance touches zero.
            s = sums(middle)
            if steady or abs(balance(s)) <= 1e-13 * (s[0] + s[1]):
                found.append(float(np.expm1(middle)))
            continue
        s = sums(middle)
        open_intervals += [(a, at_a, middle, s), (middle, s, b, at_b)]
    return min(found, key=abs, default=None)


@F.pandas_udf(DoubleType())
def _rates(days: pd.Series, payments: pd.Series) -> pd.Series:
    return pd.Series(
        [yearly_rate(np.asarray(d, float) / 365, np.asarray(p, float)) for d, p in zip(days, payments)], dtype=float
    ).astype(object).where(lambda r: r.notna(), None)


def money_weighted_returns(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Yearly return on the money put into each ticker, given when it went in and out.

    Every trade is a payment on its day, and the shares left count as sold on the day of the
    latest quote at their last close (``end_value``).  ``yearly_return`` is the rate at which
    all payments balance, see ``yearly_rate``; null when there is none or no end value.
    """
    last_day = last_quote_day(quotes)
    days = (
        transac.where(F.col("transac_date") <= last_day)
        .groupBy("ticker", F.col("transac_date").alias("day"))
        .agg(
            F.sum("quantity").alias("shares"),
            F.coalesce(-F.sum(F.col("quantity") * F.col("price")), F.lit(Decimal(0))).cast(AMOUNT).alias("paid"),
        )
    )
    tickers = days.groupBy("ticker").agg(
        F.sum("shares").alias("shares"),
        F.min("day").alias("first_day"),
        F.sort_array(F.collect_list(F.struct("day", "paid"))).alias("payments"),
    )
    closes = (
        quotes.where("date IS NOT NULL AND close IS NOT NULL").groupBy("ticker").agg(_last_close().alias("close"))
    )
    ended = tickers.join(closes, "ticker", "left").withColumn("end_value", _value(F.col("shares"), F.col("close")))
    # A trade on the last day and the end value are one payment, so that they can cancel exactly.
    today = F.aggregate(
        F.filter("payments", lambda p: p["day"] == F.col("last_day")),
        F.col("end_value"),
        lambda total, p: (total + p["paid"]).cast(AMOUNT),
    )
    earlier = F.filter("payments", lambda p: p["day"] < F.col("last_day"))
    dated = ended.withColumn("last_day", last_day).withColumn(
        "payments", F.concat(earlier, F.array(F.struct(F.col("last_day").alias("day"), today.alias("paid"))))
    )
    rate = _rates(
        F.transform("payments", lambda p: F.date_diff(p["day"], F.col("first_day"))),
        F.transform("payments", lambda p: F.coalesce(p["paid"].cast("double"), F.lit(0.0))),
    )
    return dated.select(
        "ticker", "end_value", F.when(F.col("end_value").isNotNull(), rate).alias("yearly_return")
    )
