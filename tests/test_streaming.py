"""Streams over a landing folder: restart without missing or repeating rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from marketbook import streaming
from marketbook.plans import warehouse
from marketbook.schemas import LANDED, NEWS, QUOTES, TRANSAC
from marketbook.sources import payloads


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, TRANSAC).coalesce(1).write.parquet(os.path.join(folder, name))


def test_holdings_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    d = dt.date(2024, 1, 4)
    batch1 = [(d, "AAAA3", 10, Decimal(10)), (d, "AAAA3", 10, Decimal(10)), (None, "BBBB4", 5, None)]
    batch2 = [(d, "AAAA3", -5, Decimal(12)), (d, None, 1, Decimal(1))]
    _land(spark, landing, batch1, "part1")

    def run():
        stream = spark.readStream.schema(TRANSAC).option("recursiveFileLookup", "true").parquet(landing)
        streaming.streaming_holdings(stream, f"{work}/out", f"{work}/ckpt")

    run()
    _land(spark, landing, batch2, "part2")
    run()
    run()  # nothing new: state must not double-count
    got = {r.ticker: (r.total_quantity, r.total_position, r.trades)
           for r in spark.read.parquet(f"{work}/out").collect()}
    assert got == {"AAAA3": (15, Decimal(140), 3), "BBBB4": (5, None, 1)}


T = dt.datetime


def _land_responses(spark, folder, name, rows):
    spark.createDataFrame(
        [(t, T(2024, 1, 15, 12), p, e) for t, p, e in rows], LANDED
    ).coalesce(1).write.parquet(os.path.join(folder, name))


def _landing_stream(spark, folder):
    return spark.readStream.schema(LANDED).option("recursiveFileLookup", "true").parquet(folder)


def _quote_doc(epochs):
    # a response made up for the test, shaped like the quote endpoint's
    bars = [{"date": e, "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 3,
             "adjustedClose": 1.5} for e in epochs]
    return json.dumps({"results": [{"historicalDataPrice": bars}]})


def test_decode_quotes_restarts_without_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    # the second response is made up and deliberately cut short
    part1 = [("AAAA3", _quote_doc([1704373200, 1704459600]), None), ("BBBB4", "{trunc", None)]
    part2 = [("BBBB4", _quote_doc([1704373200]), None), ("CCCC3", None, "HTTP 500")]
    _land_responses(spark, landing, "part1", part1)
    streaming.stream_decode_quotes(_landing_stream(spark, landing), f"{work}/bars", f"{work}/ckpt")
    _land_responses(spark, landing, "part2", part2)
    for _ in range(2):
        streaming.stream_decode_quotes(_landing_stream(spark, landing), f"{work}/bars", f"{work}/ckpt")
    batch = payloads.decode_quote_history(
        spark.createDataFrame([(t, T(2024, 1, 15, 12), p, e) for t, p, e in part1 + part2], LANDED)
    )
    got = spark.read.parquet(f"{work}/bars")
    assert got.count() == 3
    assert_same_rows(rows_of(got.select(*batch.columns)), rows_of(batch))


def _news_doc(items):
    # articles made up for the test
    return json.dumps([{"id": i, "content": {"id": i, "title": i, "pubDate": p}} for i, p in items])


def _landed_as(spark, root, name, rows, single_file):
    """Land responses as the table ``name`` among others, as one file or a folder of three."""
    root.mkdir()
    _land_responses(spark, str(root), "other.parquet", [("OTHER3", rows[0][1], None)])
    landed = spark.createDataFrame([(t, T(2024, 1, 15, 12), p, e) for t, p, e in rows], LANDED)
    folder = str(root / (f"_{name}" if single_file else f"{name}.parquet"))
    landed.repartition(1 if single_file else 3).write.parquet(folder)
    if single_file:
        shutil.copy(glob.glob(f"{folder}/part-*")[0], str(root / f"{name}.parquet"))


@pytest.mark.parametrize("single_file", [True, False])
def test_news_stream_reads_tables_of_one_or_many_files(spark, tmp_path, single_file):
    rows = [(f"T{k}", _news_doc([(f"n{k}", "2024-01-12T00:00:00Z")]), None) for k in range(9)]
    _landed_as(spark, tmp_path / "tables", "news_payloads", rows, single_file)
    got = warehouse.stream_decode_news(spark, str(tmp_path / "tables"))
    assert sorted((r.ticker, r.id) for r in got.collect()) == [(f"T{k}", f"n{k}") for k in range(9)]


@pytest.mark.parametrize("single_file", [True, False])
def test_quote_stream_reads_tables_of_one_or_many_files(spark, tmp_path, single_file):
    rows = [(f"T{k}", _quote_doc([1704373200, 1704459600]), None) for k in range(9)]
    _landed_as(spark, tmp_path / "tables", "quote_payloads", rows, single_file)
    got = warehouse.stream_decode_quotes(spark, str(tmp_path / "tables"))
    assert sorted(r.ticker for r in got.collect()) == [f"T{k}" for k in range(9) for _ in range(2)]


def test_quote_stream_reads_partitioned_tables(spark, tmp_path):
    days = [T(2024, 1, 15, 12), T(2024, 1, 16, 12)]
    rows = [(f"T{k}", days[k % 2], _quote_doc([1704373200, 1704459600]), None) for k in range(4)]
    landed = spark.createDataFrame(rows, LANDED).withColumn("day", F.to_date("requested_at"))
    landed.write.partitionBy("day").parquet(str(tmp_path / "quote_payloads.parquet"))
    got = warehouse.stream_decode_quotes(spark, str(tmp_path))
    assert_same_rows(rows_of(got), rows_of(warehouse.decode_quote_history(spark, str(tmp_path))))
    assert sorted(r.ticker for r in got.collect()) == [f"T{k}" for k in range(4) for _ in range(2)]


def test_holdings_stream_reads_a_table_of_many_files(spark, tmp_path):
    trades = [(dt.date(2024, 1, k + 1), "AAAA3", k, Decimal(2)) for k in range(9)]
    spark.createDataFrame(trades, TRANSAC).repartition(3).write.parquet(str(tmp_path / "transac.parquet"))
    got = warehouse.streaming_holdings(spark, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("AAAA3", 36, Decimal(72), 9)]


def test_news_mark_advances_between_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    target = os.path.join(work, "stock_news")
    spark.createDataFrame(
        [(0, "n1", "t", None, "w", "2024-01-10T12:00:00Z", "AAAA3.SA", None)], NEWS
    ).write.parquet(target)
    assets = spark.createDataFrame([("AAAA3", "stock")], "stock string, type string")

    def run():
        streaming.stream_news_after_mark(
            _landing_stream(spark, landing), assets, target, f"{work}/log", f"{work}/ckpt"
        )

    _land_responses(spark, landing, "p1", [("AAAA3.SA", _news_doc([("n5", "2024-01-12T00:00:00Z")]), None)])
    run()
    _land_responses(spark, landing, "p2", [("AAAA3.SA", _news_doc(
        [("n6", "2024-01-11T00:00:00Z"), ("n7", "2024-01-13T00:00:00Z")]), None)])
    run()
    run()
    ids = sorted(r.id for r in spark.read.parquet(target).collect())
    assert ids == ["n1", "n5", "n7"]


def test_quote_refresh_keeps_tickers_outside_the_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    target = os.path.join(work, "quotes")
    stored = [
        (T(2024, 1, 3, 13), "AAAA3"), (T(2024, 1, 12, 13), "AAAA3"), (T(2024, 1, 12, 13), "BBBB4"),
    ]
    spark.createDataFrame(
        [(d, None, None, None, Decimal(1), None, None, t, T(2024, 1, 12)) for d, t in stored], QUOTES
    ).write.parquet(target)
    assets = spark.createDataFrame([("AAAA3", "stock"), ("BBBB4", "stock")], "stock string, type string")
    _land_responses(spark, landing, "p1", [("AAAA3", _quote_doc([1705064400]), None)])
    streaming.stream_quote_refresh(
        _landing_stream(spark, landing), assets, target, f"{work}/ckpt", T(2024, 1, 15, 13), 7
    )
    got = sorted((r.ticker, r.date) for r in spark.read.parquet(target).collect())
    assert got == [
        ("AAAA3", T(2024, 1, 3, 13)),
        ("AAAA3", T(2024, 1, 12, 13)),
        ("BBBB4", T(2024, 1, 12, 13)),
    ]


def test_holdings_batch_rewrites_only_its_buckets(spark):
    from pyspark.sql import functions as F

    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    d = dt.date(2024, 1, 4)
    tickers = [f"T{i:03d}" for i in range(40)]
    _land(spark, landing, [(d, t, 1, Decimal(1)) for t in tickers], "part1")

    def run():
        stream = spark.readStream.schema(TRANSAC).option("recursiveFileLookup", "true").parquet(landing)
        streaming.streaming_holdings(stream, f"{work}/out", f"{work}/ckpt", buckets=8)

    run()
    buckets = sorted(p for p in os.listdir(f"{work}/out") if p.startswith("bucket="))
    before = {b: sorted(os.listdir(os.path.join(work, "out", b))) for b in buckets}
    _land(spark, landing, [(d, "T000", 5, Decimal(2))], "part2")
    run()
    changed = spark.range(1).select(F.pmod(F.xxhash64(F.lit("T000")), F.lit(8))).first()[0]
    after = {b: sorted(os.listdir(os.path.join(work, "out", b))) for b in buckets}
    assert [b for b in buckets if before[b] != after[b]] == [f"bucket={changed}"]
    got = {r.ticker: (r.total_quantity, r.trades) for r in streaming.read_holdings(spark, f"{work}/out").collect()}
    assert len(got) == 40 and got["T000"] == (6, 2) and got["T039"] == (1, 1)
