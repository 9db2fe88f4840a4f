"""Approximate aggregates: sketches that merge map-side and never gather a group.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both are combined per partition before the shuffle,
so a ticker holding a third of the ledger costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: these reports
# promise counts within 5%, so 1% leaves a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
# The reports promise 1% of n; 0.1% keeps a tenfold margin while each
# ticker's summary stays small, which matters with millions of tickers.
QUANTILE_ACCURACY = 1_000
PRICE_QUANTILES = (0.05, 0.5, 0.95)


def approx_traded_tickers_per_month(transac: DataFrame) -> DataFrame:
    """Approximate distinct tickers traded in each ledger month (month = first day)."""
    return (
        transac.where(F.col("transac_date").isNotNull() & F.col("ticker").isNotNull())
        .groupBy(F.trunc("transac_date", "month").alias("month"))
        .agg(F.approx_count_distinct("ticker", DISTINCT_RSD).alias("tickers"))
    )


def approx_trade_price_quantiles(transac: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade price per ticker."""
    q = F.percentile_approx(
        F.col("price").cast("double"), list(PRICE_QUANTILES), QUANTILE_ACCURACY
    )
    return (
        transac.where(F.col("ticker").isNotNull() & F.col("price").isNotNull())
        .groupBy("ticker")
        .agg(q.alias("_q"))
        .select(
            "ticker",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def approx_articles_per_provider(news: DataFrame) -> DataFrame:
    """Approximate distinct article ids per news provider."""
    return (
        news.where(F.col("provider_displayName").isNotNull())
        .groupBy("provider_displayName")
        .agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("articles"))
    )
