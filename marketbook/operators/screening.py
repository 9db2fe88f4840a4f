"""Screen price bars for lone bad prices before they reach the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bars whose closes say what is usual, and how many of them are needed for a verdict.
PRECEDING, LEAST = 10, 5


def _median(values: Column) -> Column:
    """The middle of an array of decimals, or the mean of the middle two, exactly."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def screen_bars(bars: DataFrame) -> DataFrame:
    """Judge every bar by the closes around it: adds ``base`` and ``verdict``.

    ``base`` is the median close of the ticker's up to 10 preceding bars, null with fewer
    than 5, and the spread is those closes' median distance from it.  A close over 10 spreads
    and over a fifth of ``base`` away is suspect: it is 'confirmed' when the next close is
    nearer to it than to ``base``, 'quarantined' when not, and 'held' while there is none.
    All other bars have 'passed'.  ``bars`` has one row with a close per ticker and date.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    usual = F.when(F.size("_closes") >= LEAST, _median(F.col("_closes")))
    away = lambda x: F.abs(x - F.col("_base"))
    suspect = (away(F.col("close")) > F.col("_spread") * 10) & (away(F.col("close")) * 5 > F.col("_base"))
    verdict = (
        F.when(~F.coalesce(suspect, F.lit(False)), "passed")
        .when(F.col("_next").isNull(), "held")
        .when(F.abs(F.col("_next") - F.col("close")) < away(F.col("_next")), "confirmed")
        .otherwise("quarantined")
    )
    return (
        bars.withColumn("_closes", F.collect_list("close").over(by_date.rowsBetween(-PRECEDING, -1)))
        .withColumn("_next", F.lead("close").over(by_date))
        .withColumn("_base", usual)
        .withColumn("_spread", _median(F.transform("_closes", away)))
        .select(*bars.columns, F.col("_base").cast("double").alias("base"), verdict.alias("verdict"))
    )
