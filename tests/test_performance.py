"""Performance reports, quote repair and restore, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from marketbook.operators import performance, quality
from marketbook.plans import jobs
from marketbook.schemas import ASSETS, LANDED, NEWS, QUOTES, TRANSAC
from marketbook.sinks import export_snapshot, restore_snapshot

FIRST = dt.date(2024, 1, 1)
day = lambda n: FIRST + dt.timedelta(n)
at = lambda n, hour=13: dt.datetime(2024, 1, 1, hour) + dt.timedelta(n)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def made_up():
    """Trades and quotes of 25 days with repeats, ties, nulls, gaps, short sales and weekends."""
    r = random.Random(5)
    price = lambda: r.choice([None, *(Decimal(x) for x in range(1, 9))])
    trades = [
        dict(transac_date=r.choice([None, *map(day, range(28))]), ticker=r.choice(["A", "B", "C", "a", None]),
             quantity=r.randint(-6, 7), price=price())
        for _ in range(120)
    ]
    open_days = r.sample(range(25), 15)
    quotes = [
        dict(ticker=r.choice("ABCD"), date=at(r.choice(open_days), r.choice([3, 13])), close=price(),
             loaded_at=at(30 + r.randint(0, 1)), volume=r.choice([None, 1, 2]))
        for _ in range(70)
    ]
    return trades + trades[:5], quotes + quotes[:5]


def closes_of(quotes):
    best = {}
    for q in quotes:
        if q["close"] is not None:
            key, rank = (q["ticker"], q["date"].date()), (q["loaded_at"], q["date"], q["close"])
            best[key] = max(best.get(key, rank), rank)
    return {k: v[-1] for k, v in best.items()}


def test_time_weighted_returns(spark, made_up):
    trades, quotes = made_up
    closes, market = closes_of(quotes), sorted({q["date"].date() for q in quotes})
    known = lambda t, d: next((closes[t, x] for x in reversed(market) if x <= d and (t, x) in closes), None)
    expected, growth = [], 1.0
    for before, today in zip(market, market[1:]):
        shares = defaultdict(int)
        for t in trades:
            if t["transac_date"] and t["transac_date"] <= before:
                shares[t["ticker"]] += t["quantity"]
        held = {t: n for t, n in shares.items() if n > 0 and known(t, before) is not None}
        if held:
            start, end = (sum(n * known(t, d) for t, n in held.items()) for d in (before, today))
            gain = float(end / start) - 1
            growth *= 1 + gain
            expected.append((today, before, start, end, pytest.approx(gain), pytest.approx(growth)))
    found = performance.time_weighted_returns(frame(spark, TRANSAC, trades), frame(spark, QUOTES, quotes))
    assert len(expected) > 5
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_realized_profit(spark, made_up):
    trades, _ = made_up
    expected = {}
    for ticker in {t["ticker"] for t in trades}:
        lots, cost, short = 0, Fraction(0), 0
        for d in map(day, range(28)):
            today = [t for t in trades if t["ticker"] == ticker and t["transac_date"] == d]
            buys = [t for t in today if t["quantity"] > 0]
            bought = sum(t["quantity"] for t in buys)
            spent = sum(Fraction(t["price"] or 0) * t["quantity"] for t in buys)
            back = min(short, bought)
            short -= back
            if bought > back:
                lots, cost = lots + bought - back, cost + spent * (bought - back) / bought
            sales = [t for t in today if t["quantity"] < 0]
            sold = -sum(t["quantity"] for t in sales)
            if not sold:
                continue
            covered, average = min(sold, lots), cost / lots if lots else 0
            month = expected.setdefault((ticker, d.replace(day=1)), [0, 0, None])
            month[0] += sold
            month[1] += sold - covered
            for t in sales:
                if t["price"] is not None and covered:
                    part = Fraction(covered, sold) * -t["quantity"]
                    month[2] = (month[2] or 0) + part * (Fraction(t["price"]) - average)
            lots, cost, short = lots - covered, cost - covered * average, short + sold - covered
    found = {(r[0], r[1]): list(r)[2:] for r in performance.realized_profit(frame(spark, TRANSAC, trades)).collect()}
    close = lambda x: None if x is None else pytest.approx(float(x), abs=1e-9)
    assert found == {k: [a, b, close(c)] for k, (a, b, c) in expected.items()}
    assert any(v[1] for v in found.values())


def test_news_price_moves(spark, made_up):
    _, quotes = made_up
    closes = closes_of(quotes)
    news = [
        dict(index=0, id=f"n{i % 40}", ticker=t, pubDate=f"{day(i % 27)}T23:30:00-03:00")
        for i, t in enumerate(["A.SA", "B.SA", "C", "Z.SA", "A.SA.SA"] * 12)
    ] + [dict(index=0, id="undated", ticker="A.SA", pubDate="soon")]
    first = {}
    for n in news:
        when = None if n["pubDate"] == "soon" else dt.datetime.fromisoformat(n["pubDate"][:19])
        key = n["id"], n["ticker"]
        first[key] = min(first.get(key, when), when) if when else None
    expected = {}
    for (key, ticker), when in first.items():
        days = sorted(d for t, d in closes if t == ticker.removesuffix(".SA"))
        before = max((d for d in days if when and d < when.date()), default=None)
        after = min((d for d in days if when and d > when.date()), default=None)
        price = lambda d: float(closes[ticker.removesuffix(".SA"), d])
        move = pytest.approx(price(after) / price(before) - 1) if before and after else None
        expected[key, ticker] = (when, before, after, move)
    rows = performance.news_price_moves(frame(spark, NEWS, news), frame(spark, QUOTES, quotes)).collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected


def test_repair_fills_corrects_and_keeps_one_bar_a_day(spark, tmp_path):
    bar = lambda n, close, loaded=20: dict(ticker="A", date=at(n), close=close and Decimal(close), loaded_at=at(loaded))
    stored = [bar(1, 5), bar(1, 5), bar(2, 6), bar(3, 7), bar(4, None), bar(4, 3, 19), dict(bar(2, 1), ticker="Gone")]
    seconds = lambda n: int(at(n).replace(tzinfo=dt.timezone.utc).timestamp())
    sent = [dict(date=seconds(n), close=c) for n, c in ((2, 6), (3, 8), (4, None), (5, 9))]
    landed = [dict(ticker="A", requested_at=at(25), payload=json.dumps({"results": [{"historicalDataPrice": sent}]}))]
    target = str(tmp_path / "history")
    jobs.write_quote_history(frame(spark, QUOTES, stored), target)
    assets = frame(spark, ASSETS, [dict(index=0, stock="A", type="stock"), dict(index=1, stock="Gone", type="stock")])
    repair = lambda: jobs.repair_quotes(assets, frame(spark, LANDED, landed), target, at(25))
    read = lambda: sorted((r.ticker, r.date, int(r.close), r.loaded_at) for r in jobs.read_quote_history(spark, target).collect())
    first = repair()
    assert tuple(first.audit.first()) == (1, 1, 2)
    rows = read()
    assert rows == [
        ("A", at(1), 5, at(20)), ("A", at(2), 6, at(25)), ("A", at(3), 8, at(25)), ("A", at(4), 3, at(19)),
        ("A", at(5), 9, at(25)), ("Gone", at(2), 1, at(20)),
    ]
    assert tuple(repair().audit.first()) == (0, 0, 0)
    assert read() == rows


def test_restored_tables_are_compared_by_whole_rows(spark):
    long = "x" * 100
    table = lambda *rows: spark.createDataFrame(rows, "a string, b string, n double")
    old = table((None, "a", 1.0), ("a", None, 1.0), (long, "", None), (long, "", None), (long, "", None))
    new = table(("a", None, 1.0), ("a", None, 1.0), (long, "", None), (long + "y", "", None))
    assert tuple(quality.compare_rows(old, old).first()) == (5, 0, 0)
    assert tuple(quality.compare_rows(old, new).first()) == (4, 3, 2)
    assert tuple(quality.compare_rows(old.limit(0), old.limit(0)).first()) == (0, 0, 0)


def test_no_table_is_restored_when_a_copy_is_missing(spark, tmp_path):
    here = lambda name: str(tmp_path / name)
    export_snapshot({"a": spark.range(3)}, here("backup"))
    spark.range(9).write.parquet(here("a"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        restore_snapshot(spark, here("backup"), {"a": here("a"), "b": here("b")})
    assert spark.read.parquet(here("a")).count() == 9
    restore_snapshot(spark, here("backup"), {"a": here("a")})
    assert spark.read.parquet(here("a")).count() == 3
