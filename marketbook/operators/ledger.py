"""Positions from the trade ledger.

The ledger ``transac(transac_date, ticker, quantity, price)`` has no side
column: a sale is a negative quantity.  A ticker's position on a day is the sum
over all its trades up to that day:

* ``total_quantity`` - net shares;
* ``total_position`` - net cash paid, ``sum(quantity * price)``; a trade with a
  null price adds shares but no cost;
* ``pm`` - ``total_position / total_quantity``, a break-even price (not a
  moving-average or FIFO cost): sales move it and it can go negative.

The position calendar runs from the earliest trade to the latest quote of any
ticker, weekends included; only days with net shares above zero are reported.

Rather than joining every calendar day to every earlier trade (quadratic in
history length), the ledger is first reduced to one row per ticker and trade
day, then a running sum over each ticker's trade days gives a *balance
segment*: the balance from one trade day up to the day before the next.  Days
are expanded from segments only at the end, so all work is linear in the
output, and the per-ticker window holds at most one row per calendar day no
matter how skewed the ledger is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions.columns import average_price, truncate_to_day
from marketbook.schemas import AMOUNT, LEDGER_KEYS, require_types

SEGMENT_COLUMNS = ["ticker", "start_dt", "end_dt", "total_position", "total_quantity"]


# ------------------------------------------------------------------ aggregates


def mend_trades(transac: DataFrame) -> DataFrame:
    """Every trade with one spelling of its ticker, and the ``fault`` that bars it from models.

    Tickers lose outer white space and become upper case; a blank one becomes null.
    ``fault`` is the first that applies of 'no date', 'no ticker' and 'no price', else
    null.  Repeated rows stay, since a repeat may be a genuine equal trade.
    """
    ticker = F.nullif(F.upper(F.btrim("ticker", F.lit(" \t\n\x0b\f\r"))), F.lit(""))
    fault = (
        F.when(F.col("transac_date").isNull(), "no date")
        .when(F.col("ticker").isNull(), "no ticker")
        .when(F.col("price").isNull(), "no price")
    )
    return transac.select("transac_date", ticker.alias("ticker"), "quantity", "price").withColumn("fault", fault)


def daily_trade_totals(transac: DataFrame) -> DataFrame:
    """Net cash and net shares per ``(ticker, transac_date)``; null keys group together.

    Map-side partial aggregation collapses a hot ticker before the shuffle.
    """
    require_types(transac, LEDGER_KEYS)
    return transac.groupBy("ticker", "transac_date").agg(
        F.sum(F.col("quantity") * F.col("price")).cast(AMOUNT).alias("total_position"),
        F.sum("quantity").cast(T.LongType()).alias("total_quantity"),
    )


def cumulative_position(transac: DataFrame) -> DataFrame:
    """Running net cost and net shares per ticker at each of its trade days.

    Rows with a null trade date never count.  Flat and short balances stay.
    """
    totals = daily_trade_totals(transac.where(F.col("transac_date").isNotNull()))
    w = (
        Window.partitionBy("ticker")
        .orderBy("transac_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.select(
        "ticker",
        "transac_date",
        F.sum("total_position").over(w).cast(AMOUNT).alias("total_position"),
        F.sum("total_quantity").over(w).cast(T.LongType()).alias("total_quantity"),
    )


def traded_tickers(transac: DataFrame) -> DataFrame:
    """Distinct ledger tickers as exact text; a null ticker gives one null row."""
    return transac.select("ticker").distinct()


# -------------------------------------------------------------------- calendar


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: least and greatest non-null value of ``column``; nulls when none."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def last_quote_day(quotes: DataFrame) -> Column:
    """Scalar column: the day of the latest quote over all tickers (null when none)."""
    return quotes.select(truncate_to_day(F.max("date"))).scalar()


def calendar_bounds(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row ``(first_day, last_day)``: earliest trade and latest quote day.

    Both are global, not per ticker, and are computed as two one-row
    aggregates; ``first_day`` may fall after ``last_day``.
    """
    first = transac.select(
        F.col("transac_date").alias("first_day"), F.lit(None).cast(T.DateType()).alias("last_day")
    )
    last = quotes.select(
        F.lit(None).cast(T.DateType()).alias("first_day"), truncate_to_day("date").alias("last_day")
    )
    return first.unionByName(last).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def calendar_spine(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every day from the first trade to the last quote day, weekends included.

    Empty when either bound is null or the first day is later than the last.
    """
    bounds = calendar_bounds(transac, quotes).where(
        F.col("first_day") <= F.col("last_day")
    )
    return bounds.select(F.explode(F.sequence("first_day", "last_day")).alias("dt"))


# -------------------------------------------------------------------- segments


def balance_segments(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per ticker, the balance after each trade day and the days it stays unchanged.

    One row per ticker and trade day up to the last quote day:
    ``start_dt`` is the trade day, ``end_dt`` the day before the ticker's next
    trade day, capped at the last quote day; ``total_position`` and
    ``total_quantity`` are the running balance.  Flat and short balances are
    kept here; callers filter.  No rows when there is no quote.
    """
    last_day = last_quote_day(quotes)
    # Renamed first, so that later windows over ``start_dt`` find the rows sorted.
    totals = daily_trade_totals(transac.where(F.col("transac_date").isNotNull())).withColumnRenamed(
        "transac_date", "start_dt"
    )
    by_day = Window.partitionBy("ticker").orderBy("start_dt")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = totals.select(
        "ticker",
        "start_dt",
        F.sum("total_position").over(running).cast(AMOUNT).alias("total_position"),
        F.sum("total_quantity").over(running).cast(T.LongType()).alias("total_quantity"),
        F.lead("start_dt").over(by_day).alias("next_dt"),
    )
    end_dt = F.when(
        F.col("next_dt").isNull(), last_day
    ).otherwise(F.least(F.date_sub("next_dt", 1), last_day))
    return (
        segments.withColumn("end_dt", end_dt)
        .where(last_day.isNotNull() & (F.col("start_dt") <= F.col("end_dt")))
        .select(*SEGMENT_COLUMNS)
    )


def filter_open_positions(df: DataFrame) -> DataFrame:
    """Keep balances with net shares above zero; flat and short ones are hidden."""
    return df.where(F.col("total_quantity") > 0)


def held_segments(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Balance segments with net shares above zero, with ``pm``."""
    return filter_open_positions(balance_segments(transac, quotes)).withColumn(
        "pm", average_price("total_position", "total_quantity")
    )


def expand_segments(segments: DataFrame) -> DataFrame:
    """One row per day of each segment: ``dt, ticker, total_position, total_quantity, pm``."""
    return segments.select(
        F.explode(F.sequence("start_dt", "end_dt")).alias("dt"),
        "ticker",
        "total_position",
        "total_quantity",
        average_price("total_position", "total_quantity").alias("pm"),
    )


# -------------------------------------------------------------------- positions


def daily_positions(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Shares held, net cost and break-even price per calendar day and held ticker.

    Days on which a ticker's net shares are zero or negative are left out; the
    filter is applied after accumulating, so a closed position does not keep its
    old balance.  Trades after the last quote day never show.
    """
    return expand_segments(filter_open_positions(balance_segments(transac, quotes)))


def changed_since(
    before: DataFrame, now: DataFrame, last_day_before: Column, last_day_now: Column
) -> DataFrame:
    """The day from which every ticker's positions have to be computed anew.

    ``before`` and ``now`` are the daily trade totals of the stored positions and of today's
    ledger.  One row (``ticker``, ``from_dt``) per ticker: its first trade day whose totals
    differ, but no later than the day on which the two calendars part.
    """
    both = ["total_position", "total_quantity"]
    old, new = before.alias("old"), now.where("transac_date IS NOT NULL").alias("new")
    same_day = F.col("old.ticker").eqNullSafe(F.col("new.ticker")) & (
        F.col("old.transac_date") == F.col("new.transac_date")
    )
    value = lambda side: F.struct(F.col(f"{side}.transac_date"), *(F.col(f"{side}.{c}") for c in both))
    on_new_side = F.col("new.transac_date").isNotNull()
    day = F.coalesce("new.transac_date", "old.transac_date")
    both_known = last_day_before.isNotNull() & last_day_now.isNotNull()
    parted = F.date_add(F.when(both_known, F.least(last_day_before, last_day_now)).otherwise(F.lit("0001-01-01").cast("date")), 1)
    return (
        old.join(new, same_day, "full")
        .select(
            F.when(on_new_side, F.col("new.ticker")).otherwise(F.col("old.ticker")).alias("ticker"),
            F.when(~value("old").eqNullSafe(value("new")), day).alias("changed"),
        )
        .groupBy("ticker")
        .agg(F.min("changed").alias("changed"))
        .select("ticker", F.least("changed", parted).alias("from_dt"))
    )


def positions_since(segments: DataFrame, since: DataFrame) -> DataFrame:
    """Daily positions from each ticker's ``from_dt`` on, given its balance segments."""
    renamed = since.withColumnRenamed("ticker", "_ticker")
    recent = segments.join(renamed, F.col("ticker").eqNullSafe(F.col("_ticker"))).where("end_dt >= from_dt")
    clipped = recent.withColumn("start_dt", F.greatest("start_dt", "from_dt")).select(*SEGMENT_COLUMNS)
    return expand_segments(filter_open_positions(clipped))


def position_differences(before: DataFrame, now: DataFrame) -> DataFrame:
    """Days on which two position tables differ: ``ticker``, ``dt`` and ``kind``.

    ``kind`` is 'added' (only in ``now``), 'removed' (only in ``before``) or 'changed'
    (another cost or quantity).
    """
    values = ["total_position", "total_quantity"]
    day = lambda df, side: df.select("ticker", "dt", F.struct(*values).alias("held"), F.lit(side).alias("side"))
    held = lambda side: F.max(F.when(F.col("side") == side, F.col("held")))
    return (
        day(before, "before").unionByName(day(now, "now"))
        .groupBy("ticker", "dt")
        .agg(held("before").alias("old"), held("now").alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "ticker",
            "dt",
            F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("kind"),
        )
    )


def month_start_positions(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cumulative cost and shares per ticker on the first day of each calendar month.

    Only month starts inside the position calendar; every balance is kept,
    including flat, short and closed ones.
    """
    seg = balance_segments(transac, quotes)
    start = F.col("start_dt")
    first_month_start = F.when(F.dayofmonth(start) == 1, start).otherwise(
        F.add_months(F.trunc(start, "month"), 1)
    )
    months = seg.withColumn("ms", first_month_start).where(F.col("ms") <= F.col("end_dt"))
    return months.select(
        F.explode(F.sequence("ms", "end_dt", F.expr("INTERVAL 1 MONTH"))).alias("dt"),
        "ticker",
        "total_position",
        "total_quantity",
    )


def position_runs(segments: DataFrame) -> DataFrame:
    """Merge held segments into maximal runs of consecutive, unchanged days.

    Two neighbouring segments merge when the second starts the day after the
    first ends and both share ``total_quantity`` and ``total_position`` (null
    equals null).  Input: :func:`balance_segments` rows already filtered to
    held balances.  Output: ``ticker, start_dt, end_dt, total_position,
    total_quantity, pm``.
    """
    w = Window.partitionBy("ticker").orderBy("start_dt")
    before = lambda name: F.lag(name).over(w)
    continues = (
        (before("end_dt") == F.date_sub("start_dt", 1))
        & before("total_quantity").eqNullSafe(F.col("total_quantity"))
        & before("total_position").eqNullSafe(F.col("total_position"))
    )
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A run ends where the segment before the next run does, so its first segment is all
    # that has to be kept: no grouping, and one sort serves every window.
    first = segments.withColumns(
        {
            "_continues": F.coalesce(continues, F.lit(False)),
            "_end_before": before("end_dt"),
            "_last_end": F.last("end_dt").over(whole),
        }
    ).where(~F.col("_continues"))
    return first.select(
        "ticker",
        "start_dt",
        F.coalesce(F.lead("_end_before").over(w), "_last_end").alias("end_dt"),
        "total_position",
        "total_quantity",
        average_price("total_position", "total_quantity").alias("pm"),
    )


def position_segments(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compact position history: maximal runs of days with an unchanged position."""
    return position_runs(filter_open_positions(balance_segments(transac, quotes)))


def latest_quotes(quotes: DataFrame, until: Column) -> DataFrame:
    """Per ticker, the latest quote whose day is on or before ``until``.

    Ties on ``date`` go to the latest ``loaded_at``, then the highest close.
    A max over a struct is a map-side-combinable aggregate, so a busy ticker
    is reduced before the shuffle.  Output: ``ticker, last_quote_date, last_close``
    (both null when the chosen row has no close).
    """
    best = (
        quotes.where(F.col("date").isNotNull() & (truncate_to_day("date") <= until))
        .groupBy("ticker")
        .agg(F.max(F.struct("date", "loaded_at", "close")).alias("q"))
    )
    has_close = F.col("q.close").isNotNull()
    return best.select(
        "ticker",
        F.when(has_close, F.col("q.date")).alias("last_quote_date"),
        F.when(has_close, F.col("q.close")).alias("last_close"),
    )


def current_holdings(transac: DataFrame, quotes: DataFrame) -> DataFrame:
    """Holdings on the calendar's last day, valued at each ticker's latest close.

    The balance on the last day is each ticker's total over trades dated up to
    it: one map-side-combined aggregate, with no window or calendar.
    ``market_value = last_close * total_quantity`` and
    ``unrealized = market_value - total_position`` (null when either is null).
    """
    require_types(transac, LEDGER_KEYS)
    last_day = last_quote_day(quotes)
    held = filter_open_positions(
        transac.where(F.col("transac_date") <= last_day)
        .groupBy("ticker")
        .agg(
            F.sum(F.col("quantity") * F.col("price")).cast(AMOUNT).alias("total_position"),
            F.sum("quantity").cast(T.LongType()).alias("total_quantity"),
        )
    )
    priced = held.join(latest_quotes(quotes, last_day), "ticker", "left")
    market_value = (F.col("last_close") * F.col("total_quantity")).cast(AMOUNT)
    return priced.select(
        "ticker",
        "total_position",
        "total_quantity",
        average_price("total_position", "total_quantity").alias("pm"),
        "last_quote_date",
        "last_close",
        market_value.alias("market_value"),
        (market_value - F.col("total_position")).cast(AMOUNT).alias("unrealized"),
    )


# ------------------------------------------------------------------ oracle SQL
# Independent statements of the same results for DuckDB over tables registered
# under their own names.  They use joins where the Spark plans use windows.

DAILY_TRADE_TOTALS_SQL = """
SELECT ticker, transac_date,
       CAST(sum(quantity * price) AS DECIMAL(38,6)) AS total_position,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM transac
GROUP BY ticker, transac_date
"""

CUMULATIVE_POSITION_SQL = """
WITH t AS (
  SELECT ticker, transac_date, sum(quantity * price) AS pos, sum(quantity) AS qty
  FROM transac WHERE transac_date IS NOT NULL GROUP BY ticker, transac_date)
SELECT a.ticker, a.transac_date,
       CAST(sum(b.pos) AS DECIMAL(38,6)) AS total_position,
       CAST(sum(b.qty) AS BIGINT) AS total_quantity
FROM t a JOIN t b
  ON a.ticker IS NOT DISTINCT FROM b.ticker AND b.transac_date <= a.transac_date
GROUP BY a.ticker, a.transac_date
"""

TRADED_TICKERS_SQL = "SELECT DISTINCT ticker FROM transac"

CALENDAR_BOUNDS_SQL = """
SELECT (SELECT min(transac_date) FROM transac) AS first_day,
       (SELECT CAST(max(date) AS DATE) FROM stock_quotes_history) AS last_day
"""

DATE_BOUNDS_SQL = """
SELECT min(date) AS min_date, max(date) AS max_date FROM stock_quotes_history
"""

CALENDAR_SPINE_SQL = """
SELECT CAST(d AS DATE) AS dt
FROM (SELECT min(transac_date) AS lo FROM transac) a,
     (SELECT CAST(max(date) AS DATE) AS hi FROM stock_quotes_history) b,
     generate_series(CAST(a.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE a.lo <= b.hi
"""
