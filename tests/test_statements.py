"""Monthly statements and yearly returns, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from marketbook.operators import statements as S
from marketbook.schemas import QUOTES, TRANSAC

FIRST = dt.date(2023, 11, 20)
day = lambda n: FIRST + dt.timedelta(n)
at = lambda n, hour: dt.datetime.combine(day(n), dt.time(hour))


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


@pytest.fixture(scope="module", params=[1, 2])
def made_up(request):
    """Eight months of trades and sparse quotes, with nulls, repeats, short sales and idle months."""
    r = random.Random(request.param)
    price = lambda: r.choice([None, *(Decimal(x) / 2 for x in range(1, 9))])
    trades = [
        dict(transac_date=r.choice([None, *map(day, range(250))]), ticker=t, quantity=r.randint(-4, 5), price=price())
        for t in ["A", "B", "C", "a", None, "never quoted"]
        for _ in range(r.choice([3, 9]))
    ]
    trades += [dict(transac_date=day(n), ticker="flat", quantity=q, price=Decimal(2)) for n, q in ((5, 3), (9, -3), (200, 1))]
    quotes = [
        dict(ticker=r.choice(["A", "B", "C", "flat", "untraded"]), date=at(r.randrange(240), r.choice([3, 13])),
             close=price(), loaded_at=at(300 + r.randint(0, 1), 1))
        for _ in range(50)
    ]
    return trades + trades[:5], quotes + quotes[:5]


def close_at(quotes, ticker, until):
    known = [
        (q["date"].date(), q["loaded_at"], q["date"], q["close"])
        for q in quotes
        if q["ticker"] == ticker and q["close"] is not None and q["date"].date() <= until
    ]
    return max(known)[-1] if known else None


def worth(quotes, ticker, shares, until):
    close = close_at(quotes, ticker, until)
    return Decimal(0) if not shares else None if close is None else shares * close


def counted(trades, last):
    return [t for t in trades if t["transac_date"] and t["transac_date"] <= last]


def test_monthly_statement(spark, made_up):
    trades, quotes = made_up
    last = max(q["date"] for q in quotes).date()
    trades_in = counted(trades, last)
    months = sorted({day(n).replace(day=1) for n in range((last - FIRST).days + 1)})
    expected = {}
    for ticker in {t["ticker"] for t in trades_in}:
        shares, value = 0, Decimal(0)
        for month in months:
            end = min(last, (month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1))
            own = [t for t in trades_in if t["ticker"] == ticker and t["transac_date"].replace(day=1) == month]
            money = lambda sign: sum(abs(t["quantity"]) * (t["price"] or 0) for t in own if t["quantity"] * sign > 0)
            listed, opening = bool(own or shares), value
            shares += sum(t["quantity"] for t in own)
            value = worth(quotes, ticker, shares, end)
            gain = None if None in (value, opening) else value - opening - money(1) + money(-1)
            if listed:
                expected[ticker, month] = (opening, money(1), money(-1), gain, value, shares)
    got = S.monthly_statement(frame(spark, TRANSAC, trades), frame(spark, QUOTES, quotes)).collect()
    assert len(got) == len(expected)
    assert {(r.ticker, r.month): tuple(r)[2:] for r in got} == expected


def test_money_weighted_returns(spark, made_up):
    trades, quotes = made_up
    last = max(q["date"] for q in quotes).date()
    trades_in = counted(trades, last)
    grid = np.expm1(np.linspace(np.log(0.01), np.log(11), 400_001))
    got = S.money_weighted_returns(frame(spark, TRANSAC, trades), frame(spark, QUOTES, quotes)).collect()
    assert sorted(str(r.ticker) for r in got) == sorted({str(t["ticker"]) for t in trades_in})
    for r in got:
        own = [t for t in trades_in if t["ticker"] == r.ticker]
        first = min(t["transac_date"] for t in own)
        assert r.end_value == worth(quotes, r.ticker, sum(t["quantity"] for t in own), last)
        if r.end_value is None:
            assert r.yearly_return is None
            continue
        payments = [(t["transac_date"], -t["quantity"] * t["price"]) for t in own if t["price"]] + [(last, r.end_value)]
        total = sum(float(p) * (1 + grid) ** (-(d - first).days / 365) for d, p in payments)
        crossed = np.flatnonzero(total[1:] * total[:-1] < 0)
        if len(crossed):
            near = min(crossed, key=lambda i: abs(grid[i]))
            assert grid[near] - 1e-8 <= r.yearly_return <= grid[near + 1] + 1e-8
        else:
            assert r.yearly_return is None


def test_yearly_rate():
    rate = lambda *payments: S.yearly_rate(*np.array(payments, float).T)
    assert rate((0, -100), (1, 110)) == pytest.approx(0.1, abs=1e-9)
    assert rate((0, -100), (2, 400)) == pytest.approx(1.0, abs=1e-9)
    assert rate((0, -100), (1, 100)) == pytest.approx(0.0, abs=1e-9)
    assert rate((0, -100), (1, 0.5)) is None  # a loss beyond the lowest rate
    assert rate((0, -100)) is None
    assert rate((0, 0), (1, 0)) is None
    # Two rates fit, 10 % and 20 %, then one that the balance only touches.
    assert rate((0, -1), (1, 2.3), (2, -1.32)) == pytest.approx(0.1, abs=1e-8)
    assert rate((0, -1), (1, 3), (2, -2.25)) == pytest.approx(0.5, abs=1e-6)


def test_empty_tables(spark):
    trades, quotes = frame(spark, TRANSAC, []), frame(spark, QUOTES, [])
    some = frame(spark, TRANSAC, [dict(transac_date=FIRST, ticker="A", quantity=1, price=Decimal(1))])
    for report in (S.monthly_statement, S.money_weighted_returns):
        assert report(trades, quotes).collect() == report(some, quotes).collect() == []
