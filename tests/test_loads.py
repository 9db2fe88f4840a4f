"""Decoders, the trailing-window refresh, the high-water mark and the load jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from marketbook.operators import changes, incremental
from marketbook.plans import jobs
from marketbook.schemas import LANDED, NEWS, QUOTES
from marketbook.sources import payloads

T = dt.datetime
AS_OF = T(2024, 1, 15, 13, 0)


def _landed(spark, rows):
    return spark.createDataFrame(
        [(t, T(2024, 1, 15, 12), p, e) for t, p, e in rows], LANDED
    )


def _bar(epoch, close):
    return {"date": epoch, "open": 1.5, "high": 2, "low": 1, "close": close, "volume": 10,
            "adjustedClose": close}


def test_quote_decoding_edge_cases(spark):
    # responses made up for the test, shaped like the quote endpoint's
    good = json.dumps({"results": [{"symbol": "XXXX3", "historicalDataPrice": [_bar(1704373200, 12.25)]},
                                   {"symbol": "ZZZZ3", "historicalDataPrice": [_bar(1704459600, 1)]}]})
    rows = [
        ("AAAA3", good, None),
        ("BBBB4", '{"results":[{"historicalDataPrice":[{"date":17', None),
        ("CCCC3", '{"results":[]}', None),
        ("DDDD3", '{"results":[{"symbol":"DDDD3"}]}', None),
        ("EEEE3", None, "HTTP 500"),
    ]
    out = payloads.decode_quote_history(_landed(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.ticker == "AAAA3"
    assert r.date == T(2024, 1, 4, 13, 0)
    assert r.close == Decimal("12.25") and r.open == Decimal("1.5")


def test_news_decoding_keeps_null_link_and_requested_ticker(spark):
    # articles made up for the test
    items = [
        {"id": "a", "content": {"id": "a", "title": "t", "summary": "s", "pubDate": "2024-01-11T09:00:00Z",
                                "provider": {"displayName": "Wire"}, "clickThroughUrl": None}},
        {"id": "b", "content": {"id": "b", "title": "u", "pubDate": "2024-01-11T09:00:00.000Z",
                                "provider": {"displayName": "Wire"}, "clickThroughUrl": {"url": "http://x"}}},
    ]
    rows = [("AAAA3.SA", json.dumps(items), None), ("BBBB4.SA", json.dumps(items)[:30], None)]
    out = sorted(payloads.decode_news(_landed(spark, rows)).collect(), key=lambda r: r.id)
    assert [(r.id, r.ticker, r.clickThroughUrl_url, r.summary) for r in out] == [
        ("a", "AAAA3.SA", None, "s"),
        ("b", "AAAA3.SA", "http://x", None),
    ]


def test_info_decoding_reads_every_result(spark):
    doc = json.dumps({"results": [{"symbol": "A", "marketCap": 5}, {"symbol": "B"}]})
    out = payloads.decode_stock_info(_landed(spark, [("AAAA3", doc, None)])).collect()
    assert sorted((r.ticker, r.symbol, r.marketCap) for r in out) == [
        ("AAAA3", "A", 5), ("AAAA3", "B", None)]


def _quotes(spark, rows):
    return spark.createDataFrame(
        [(d, None, None, None, Decimal(str(c)), None, None, t, T(2024, 1, 10)) for t, d, c in rows],
        QUOTES,
    )


def test_trailing_window_refresh_hand_worked(spark):
    target = _quotes(spark, [
        ("AAAA3", T(2024, 1, 5, 13), 11),
        ("CCCC3", T(2024, 1, 8, 10), 20),
        ("AAAA3", T(2024, 1, 8, 13), 14),
        ("BBBB4", T(2024, 1, 9, 13), 16),
    ])
    stage = _quotes(spark, [
        ("AAAA3", T(2024, 1, 4, 13), 12),
        ("AAAA3", T(2024, 1, 5, 13), 99),
        ("AAAA3", T(2024, 1, 8, 13), 14.5),
        ("AAAA3", T(2024, 1, 12, 13), 10),
    ])
    out = incremental.refresh_trailing_window(target, stage, AS_OF, 7)
    got = sorted((r.ticker, r.date, float(r.close)) for r in out.collect())
    assert got == [
        ("AAAA3", T(2024, 1, 5, 13), 11.0),
        ("AAAA3", T(2024, 1, 8, 13), 14.5),
        ("AAAA3", T(2024, 1, 12, 13), 10.0),
        ("CCCC3", T(2024, 1, 8, 10), 20.0),
    ]
    again = incremental.refresh_trailing_window(out, stage, AS_OF, 7)
    assert sorted(again.collect()) == sorted(out.collect())


def _news(spark, rows):
    return spark.createDataFrame(
        [(0, i, "t", None, "w", p, t, None) for i, t, p in rows], NEWS
    )


def test_high_water_mark_hand_worked(spark):
    target = _news(spark, [("n1", "AAAA3.SA", "2024-01-10T12:00:00Z")])
    stage = _news(spark, [
        ("n0", "BBBB4.SA", "2024-01-09T08:00:00Z"),
        ("n2", "BBBB4.SA", "2024-01-10T12:00:00Z"),
        ("n3", "AAAA3.SA", "2024-01-11T09:00:00Z"),
        ("n3", "BBBB4.SA", "2024-01-11T09:00:00Z"),
        ("n4", "AAAA3.SA", None),
    ])
    got = sorted((r.id, r.ticker) for r in incremental.append_after_mark(target, stage).collect())
    assert got == [("n3", "AAAA3.SA"), ("n3", "BBBB4.SA")]
    rerun = incremental.append_after_mark(target.unionByName(stage.where("id = 'n3'")), stage)
    assert rerun.count() == 0
    assert incremental.append_after_mark(target.limit(0), stage).count() == 4
    mark = incremental.high_water_mark(target).collect()[0].mark
    assert mark == T(2024, 1, 10, 12)
    audit = changes.load_audit(stage, target).collect()[0]
    assert (audit.stage_rows, audit.new_rows) == (5, 2)
    assert audit.mark_after == T(2024, 1, 11, 9) and audit.mark_before == mark


def test_offsets_are_discarded(spark):
    news = _news(spark, [("a", "X.SA", "2024-07-04T18:00:00-03:00"), ("b", "X.SA", "junk")])
    assert incremental.high_water_mark(news).collect()[0].mark == T(2024, 7, 4, 18)


def test_load_quotes_refuses_empty_stage(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    target = os.path.join(work, "quotes")
    jobs.write_quote_history(_quotes(spark, [("AAAA3", T(2024, 1, 9, 13), 1)]), target)
    assets = spark.createDataFrame([("AAAA3", "stock")], "stock string, type string")
    failed = _landed(spark, [("AAAA3", None, "timeout")])
    with pytest.raises(jobs.EmptyBatchError):
        jobs.load_quotes(assets, failed, target, os.path.join(work, "stage"), AS_OF)
    assert spark.read.parquet(target).count() == 1


def test_load_news_twice_appends_once(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    target = os.path.join(work, "news")
    _news(spark, [("n1", "AAAA3.SA", "2024-01-10T12:00:00Z")]).write.parquet(target)
    assets = spark.createDataFrame([("AAAA3", "stock")], "stock string, type string")
    items = [{"id": "n5", "content": {"id": "n5", "title": "x", "pubDate": "2024-01-12T00:00:00Z"}}]
    landed = _landed(spark, [("AAAA3.SA", json.dumps(items), None)])
    first = jobs.load_news(assets, landed, target, os.path.join(work, "stg"))
    assert first.rows_written == 1
    second = jobs.load_news(assets, landed, target, os.path.join(work, "stg"))
    assert second.rows_written == 0
    assert spark.read.parquet(target).count() == 2


def _articles(*dated):
    """A news response made up for the test."""
    return json.dumps([{"id": i, "content": {"id": i, "title": "x", "pubDate": p}} for i, p in dated])


def test_load_news_repeated_changes_no_file(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    target, stage = os.path.join(work, "news"), os.path.join(work, "stg")
    _news(spark, [("n1", "AAAA3.SA", "2024-01-10T12:00:00Z")]).write.parquet(target)
    assets = spark.createDataFrame([("AAAA3", "stock")], "stock string, type string")
    landed = _landed(spark, [("AAAA3.SA", _articles(("n5", "2024-01-12T00:00:00Z")), None)])
    jobs.load_news(assets, landed, target, stage)
    files = sorted(os.listdir(target))
    again = jobs.load_news(assets, landed, target, stage)
    assert again.table.count() == 0 and sorted(os.listdir(target)) == files


def test_load_news_completes_a_stopped_append(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="loads-")
    target, stage = os.path.join(work, "news"), os.path.join(work, "stg")
    _news(spark, [("n1", "AAAA3.SA", "2024-01-10T12:00:00Z")]).write.parquet(target)
    assets = spark.createDataFrame([("AAAA3", "stock"), ("BBBB4", "stock")], "stock string, type string")
    n6 = ("n6", "2024-01-13T00:00:00Z")
    doc = _articles(("n5", "2024-01-12T00:00:00Z"), n6, n6)
    landed = _landed(spark, [("AAAA3.SA", doc, None)])
    append = jobs.append_by_name

    def stop_half_way(df, path, schema):
        append(df.where("id = 'n6'").limit(1), path, schema)
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "append_by_name", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.load_news(assets, landed, target, stage)
    monkeypatch.setattr(jobs, "append_by_name", append)
    # the rerun also gets a response that had failed before
    more = landed.unionByName(_landed(spark, [("BBBB4.SA", _articles(("n7", "2024-01-14T00:00:00Z")), None)]))
    result = jobs.load_news(assets, more, target, stage)
    assert result.rows_written == 4
    assert sorted(r.id for r in result.table.collect()) == ["n5", "n6", "n6", "n7"]
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == ["n1", "n5", "n6", "n6", "n7"]
    audit = result.audit.first()
    assert (audit.stage_rows, audit.new_rows) == (4, 4)
    assert (audit.mark_before, audit.mark_after) == (T(2024, 1, 10, 12), T(2024, 1, 14))
    assert spark.read.parquet(stage).count() == 0
    assert jobs.load_news(assets, more, target, stage).rows_written == 0


def _month_files(target, month):
    folder = os.path.join(target, f"month={month}")
    return sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))


def test_load_quotes_rewrites_only_window_months(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    target = os.path.join(work, "quotes")
    stored = [("AAAA3", T(2023, 11, 3, 13), 5), ("AAAA3", T(2024, 1, 5, 13), 11),
              ("AAAA3", T(2024, 1, 12, 13), 10), ("BBBB4", T(2024, 1, 12, 13), 7)]
    jobs.write_quote_history(_quotes(spark, stored), target)
    old_month = _month_files(target, "2023-11-01")
    assets = spark.createDataFrame([("AAAA3", "stock"), ("BBBB4", "stock")], "stock string, type string")
    # a response made up for the test: AAAA3 bars on 2024-01-05 (too old) and 2024-01-12
    doc = json.dumps({"results": [{"historicalDataPrice": [_bar(1704459600, 99), _bar(1705064400, 12)]}]})
    landed = _landed(spark, [("AAAA3", doc, None), ("BBBB4", None, "timeout")])
    result = jobs.load_quotes(assets, landed, target, os.path.join(work, "stg"), AS_OF)
    got = sorted((r.ticker, r.date, float(r.close)) for r in result.table.collect())
    assert got == [("AAAA3", T(2023, 11, 3, 13), 5.0), ("AAAA3", T(2024, 1, 5, 13), 11.0),
                   ("AAAA3", T(2024, 1, 12, 13), 12.0)]
    assert _month_files(target, "2023-11-01") == old_month
    expected = incremental.refresh_trailing_window(
        _quotes(spark, stored), jobs.read_quote_history(spark, os.path.join(work, "stg")), AS_OF, 7)
    assert sorted(tuple(r) for r in expected.collect()) == sorted(tuple(r) for r in result.table.collect())


def test_load_quotes_rewrites_all_when_a_month_empties(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    target = os.path.join(work, "quotes")
    as_of = T(2024, 2, 3, 13)  # cutoff 2024-01-27 13:00
    jobs.write_quote_history(_quotes(spark, [
        ("AAAA3", T(2024, 1, 20, 13), 1), ("AAAA3", T(2024, 2, 1, 13), 2)]), target)
    assets = spark.createDataFrame([("AAAA3", "stock")], "stock string, type string")
    # a response made up for the test: one bar on 2024-01-29 13:00, none in February
    doc = json.dumps({"results": [{"historicalDataPrice": [_bar(1706533200, 3)]}]})
    result = jobs.load_quotes(assets, _landed(spark, [("AAAA3", doc, None)]), target,
                              os.path.join(work, "stg"), as_of)
    got = sorted((r.date, float(r.close)) for r in result.table.collect())
    assert got == [(T(2024, 1, 20, 13), 1.0), (T(2024, 1, 29, 13), 3.0)]
    assert not os.path.exists(os.path.join(target, "month=2024-02-01"))


def _response(*bars):
    """A quote response made up for the test."""
    return json.dumps({"results": [{"historicalDataPrice": [_bar(e, c) for e, c in bars]}]})


JAN_12 = 1705064400  # 13:00 of that day
ONE_STOCK = [("AAAA3", "stock")], "stock string, type string"


def test_load_quotes_after_a_stop_publishes_the_current_responses(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="loads-")
    target, stage = os.path.join(work, "quotes"), os.path.join(work, "stg")
    stored = [("AAAA3", T(2024, 1, 5, 13), 11), ("AAAA3", T(2024, 1, 12, 13), 10)]
    jobs.write_quote_history(_quotes(spark, stored), target)
    assets = spark.createDataFrame([("AAAA3", "stock"), ("BBBB4", "stock")], "stock string, type string")
    first = [("AAAA3", _response((JAN_12, 12)), None), ("BBBB4", None, "timeout")]
    publish = jobs.publish_staged

    def stop_half_way(*args, **kwargs):
        jobs.write_quote_history(_quotes(spark, [("AAAA3", T(2024, 1, 5, 13), 0)]), target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "publish_staged", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.load_quotes(assets, _landed(spark, first), target, stage, AS_OF)
    monkeypatch.setattr(jobs, "publish_staged", publish)
    corrected = [("AAAA3", _response((JAN_12, 13)), None), ("BBBB4", _response((JAN_12, 7)), None)]
    result = jobs.load_quotes(assets, _landed(spark, corrected), target, stage, AS_OF)
    got = sorted((r.ticker, r.date.day, float(r.close)) for r in result.table.collect())
    assert got == [("AAAA3", 5, 11.0), ("AAAA3", 12, 13.0), ("BBBB4", 12, 7.0)]
    assert result.failed.collect() == []
    # A later run with other responses is not held back by the finished one.
    again = jobs.load_quotes(assets, _landed(spark, first), target, stage, AS_OF)
    assert sorted(float(r.close) for r in again.table.collect()) == [11.0, 12.0]
    assert [r.ticker for r in again.failed.collect()] == ["BBBB4"]


@pytest.mark.parametrize(
    "stored,bar,expected",
    [
        ([], JAN_12, [12.0]),  # a first load
        ([T(2024, 1, 12, 13)], JAN_12 - 30 * 86400, []),  # only old bars: the window is emptied
        ([T(2023, 11, 1, 13)], JAN_12 - 30 * 86400, [1.0]),  # nothing in the window's month
    ],
)
def test_load_quotes_from_and_to_no_rows(spark, stored, bar, expected):
    work = tempfile.mkdtemp(prefix="loads-")
    target = os.path.join(work, "quotes")
    jobs.write_quote_history(_quotes(spark, [("AAAA3", d, 1) for d in stored]), target)
    landed = _landed(spark, [("AAAA3", _response((bar, 12)), None)])
    for _ in range(2):
        result = jobs.load_quotes(
            spark.createDataFrame(*ONE_STOCK), landed, target, os.path.join(work, "stg"), AS_OF
        )
        assert [float(r.close) for r in result.table.collect()] == expected
