"""Open lots and historical gains of today's holdings, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict, deque
from decimal import Decimal

from marketbook.operators import performance
from marketbook.schemas import QUOTES, TRANSAC

START = dt.date(2024, 1, 1)
LAST = START + dt.timedelta(40)


def trades(rng, n=250):
    """Made-up trades, some of them after the last quote, undated or without a price."""
    day = lambda: None if rng.random() < 0.02 else START + dt.timedelta(rng.randrange(45))
    price = lambda: None if rng.random() < 0.2 else Decimal(rng.randrange(1, 30))
    return [(day(), rng.choice(["A", "B", "C", "D", None]), rng.randrange(-30, 36), price()) for _ in range(n)]


def quote(ticker, day, close):
    at = dt.datetime.combine(day, dt.time(13))
    return (at, None, None, None, Decimal(close), None, Decimal(close), ticker, at)


def shares_left(rows):
    """Shares held one by one: sales take the oldest, purchases first make good what was sold short."""
    by_day = defaultdict(lambda: [0, 0])
    for day, ticker, n, _ in rows:
        if day and day <= LAST:
            by_day[ticker, day][n < 0] += abs(n)
    held, short = defaultdict(deque), defaultdict(int)
    for (ticker, day), (bought, sold) in sorted(by_day.items(), key=lambda x: x[0][1]):
        for _ in range(bought):
            if short[ticker]:
                short[ticker] -= 1
            else:
                held[ticker].append(day)
        for _ in range(sold):
            if held[ticker]:
                held[ticker].popleft()
            else:
                short[ticker] += 1
    left = defaultdict(int)
    for ticker, days in held.items():
        for day in days:
            left[ticker, day] += 1
    return left


def test_open_lots_equal_shares_followed_one_by_one(spark):
    for seed in range(3):
        rows = trades(random.Random(seed))
        quotes = spark.createDataFrame([quote("A", LAST, 7), quote("B", START, 9)], QUOTES)
        got = performance.open_lots(spark.createDataFrame(rows, TRANSAC), quotes).collect()
        left = shares_left(rows)
        assert {(r.ticker, r.bought_on): r.quantity for r in got} == left and len(got) == len(left) > 0
        for r in got:
            mine = [(n, p) for d, t, n, p in rows if (t, d) == (r.ticker, r.bought_on) and n > 0]
            paid = [n * p for n, p in mine if p is not None]
            cost = float(sum(paid)) * r.quantity / sum(n for n, _ in mine) if paid else None
            close = {"A": 7, "B": 9}.get(r.ticker)
            assert r.days_held == (LAST - r.bought_on).days
            assert r.cost is None if cost is None else math.isclose(r.cost, cost)
            known = cost is not None and close is not None
            assert math.isclose(r.unrealized, r.quantity * close - cost, abs_tol=1e-9) if known else r.unrealized is None


def test_gains_of_past_days_on_todays_holdings(spark):
    day = lambda k: START + dt.timedelta(k)
    closes = {"A": [10, 11, None, 22], "B": [4, 2, 2, 1], "C": [1, 9, 9, 9]}
    quotes = [quote(t, day(k), c) for t, row in closes.items() for k, c in enumerate(row) if c]
    held = [(day(0), "A", 10, Decimal(1)), (day(1), "B", 100, None), (day(0), "C", 5, None), (day(2), "C", -5, None), (day(0), "X", 3, None)]
    gains = performance.historical_gains(
        spark.createDataFrame(held, TRANSAC), spark.createDataFrame(quotes + quotes[:3], QUOTES)
    )
    got = {(r.dt - START).days: (round(r.gain, 9), int(r.moved_value), round(r.gain_share, 9)) for r in gains.collect()}
    # Today 220 of A and 100 of B are held.
    expected = {1: (220 * 0.1 - 50, 320), 2: (0, 100), 3: (220 - 50, 320)}
    assert got == {k: (round(g, 9), moved, round(g / 320, 9)) for k, (g, moved) in expected.items()}
    risk = {r.exceeded: r.loss for r in performance.value_at_risk(gains, (0.0, 0.5)).collect()}
    assert math.isclose(risk[0.0], 28) and risk[0.5] == 0
