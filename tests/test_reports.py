"""Reports without a SQL statement, checked by brute force, exact counts or round trips."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from marketbook.operators import quality
from marketbook.plans import warehouse
from marketbook.schemas import TRANSAC


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_check_not_null_counts_model_nulls(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.model, r.column_name): r.failures for r in warehouse.check_not_null(spark, root).collect()}
    models = {
        "daily_positions": warehouse.daily_positions(spark, root),
        "portfolio_returns": warehouse.portfolio_returns(spark, root),
    }
    expected = {
        (m, c): df.where(F.col(c).isNull()).count() for m, df in models.items() for c in ("dt", "ticker")
    }
    assert got == expected


def test_null_ticker_held_fails_the_ticker_check(spark):
    t = spark.createDataFrame([(dt.date(2024, 1, 4), None, 5, Decimal(1))], TRANSAC)
    q = spark.createDataFrame([(dt.datetime(2024, 1, 5, 13), "X")], "date timestamp_ntz, ticker string")
    from marketbook.operators import ledger

    out = quality.check_not_null({"daily_positions": ledger.daily_positions(t, q)}).collect()
    assert {(r.column_name, r.failures) for r in out} == {("dt", 0), ("ticker", 2)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = spark.read.parquet(f"{root}/transac.parquet").where("transac_date IS NOT NULL AND ticker IS NOT NULL")
    exact = {
        r.month: r.n
        for r in t.groupBy(F.trunc("transac_date", "month").alias("month"))
        .agg(F.count_distinct("ticker").alias("n")).collect()
    }
    got = {r.month: r.tickers for r in warehouse.approx_traded_tickers_per_month(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    n = spark.read.parquet(f"{root}/stock_news.parquet").where("provider_displayName IS NOT NULL")
    exact = {r.p: r.n for r in n.groupBy(F.col("provider_displayName").alias("p"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.provider_displayName: r.articles
           for r in warehouse.approx_articles_per_provider(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_quantiles_rank_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    prices = defaultdict(list)
    for r in spark.read.parquet(f"{root}/transac.parquet").where(
        "ticker IS NOT NULL AND price IS NOT NULL"
    ).select("ticker", "price").collect():
        prices[r.ticker].append(float(r.price))
    got = warehouse.approx_trade_price_quantiles(spark, root).collect()
    assert {r.ticker for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.ticker])
        n = len(values)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.ticker, q, v)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stream_decoders_equal_batch_decoders(spark, request, folder):
    root = request.getfixturevalue(folder)
    for stream_name, batch_name in (
        ("stream_decode_quotes", "decode_quote_history"),
        ("stream_decode_news", "decode_news"),
    ):
        batch = getattr(warehouse, batch_name)(spark, root)
        streamed = getattr(warehouse, stream_name)(spark, root).select(*batch.columns)
        assert_same_rows(rows_of(streamed), rows_of(batch))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_streaming_holdings_equal_batch_totals(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = spark.read.parquet(f"{root}/transac.parquet").where("ticker IS NOT NULL")
    exact = t.groupBy("ticker").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,6)").alias("total_position"),
        F.count(F.lit(1)).alias("trades"),
    )
    got = warehouse.streaming_holdings(spark, root)
    assert got.columns == ["ticker", "total_quantity", "total_position", "trades"]
    assert_same_rows(rows_of(got), rows_of(exact))


def test_stream_news_after_mark_in_one_batch_equals_load(spark, sf0001):
    loaded = warehouse.load_news(spark, sf0001)
    streamed = warehouse.stream_news_after_mark(spark, sf0001)
    cols = ["id", "title", "summary", "provider_displayName", "pubDate", "ticker", "clickThroughUrl_url"]
    assert_same_rows(rows_of(streamed.select(*cols)), rows_of(loaded.select(*cols)))


def test_export_snapshot_round_trip(spark, sf0001):
    got = {r.table_name: r.row_count for r in warehouse.export_snapshot(spark, sf0001).collect()}
    expected = {
        name: spark.read.parquet(f"{sf0001}/{name}.parquet").count() for name in warehouse.STORED_TABLES
    }
    assert got == expected
