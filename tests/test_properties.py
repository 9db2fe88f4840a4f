"""Properties on random ledgers, checked against a brute-force computation.

The brute force walks every calendar day and sums every earlier trade, which
is exactly the definition; the library never does that.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, rows_of
from marketbook.operators import ledger, returns
from marketbook.schemas import TRANSAC

BASE = dt.date(2024, 1, 1)
TICKERS = ["AAAA3", "aaaa3", "AAAA3 ", "BBBB4", None]

trade = st.tuples(
    st.one_of(st.none(), st.integers(0, 40).map(lambda d: BASE + dt.timedelta(days=d))),
    st.sampled_from(TICKERS),
    st.integers(-20, 20),
    st.one_of(st.none(), st.integers(1, 5000).map(lambda c: Decimal(c) / 100)),
)
quote = st.tuples(
    st.integers(0, 45).map(lambda d: dt.datetime(2024, 1, 1, 13) + dt.timedelta(days=d)),
    st.sampled_from(TICKERS[:4]),
    st.integers(1, 3000).map(lambda c: Decimal(c) / 100),
)


def brute_positions(trades, quotes):
    dated = [t for t in trades if t[0] is not None]
    if not dated or not quotes:
        return []
    first = min(t[0] for t in dated)
    last = max(q[0] for q in quotes).date()
    out = []
    day = first
    while day <= last:
        qty, pos, priced = defaultdict(int), defaultdict(Decimal), defaultdict(bool)
        seen = set()
        for d, t, q, p in dated:
            if d <= day:
                seen.add(t)
                qty[t] += q
                if p is not None:
                    pos[t] += q * p
                    priced[t] = True
        for t in seen:
            if qty[t] > 0:
                total = float(pos[t]) if priced[t] else None
                pm = (float(pos[t]) / qty[t]) if priced[t] else None
                out.append((day, t, total, qty[t], pm))
        day += dt.timedelta(days=1)
    return out


def _frames(spark, trades, quotes):
    t = spark.createDataFrame(trades, TRANSAC)
    q = spark.createDataFrame(
        [(d, tk, c, c, c) for d, tk, c in quotes],
        "date timestamp_ntz, ticker string, open decimal(18,6), high decimal(18,6), close decimal(18,6)",
    )
    return t, q


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(trades=st.lists(trade, max_size=25), quotes=st.lists(quote, max_size=12))
def test_positions_match_brute_force(spark, trades, quotes):
    t, q = _frames(spark, trades, quotes)
    assert_same_rows(rows_of(ledger.daily_positions(t, q)), brute_positions(trades, quotes))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(trades=st.lists(trade, max_size=25), quotes=st.lists(quote, max_size=12))
def test_returns_plans_agree_and_balance(spark, trades, quotes):
    t, q = _frames(spark, trades, quotes)
    from_ledger = returns.portfolio_returns_from_ledger(t, q)
    as_of = returns.value_segments(ledger.held_segments(t, q), q)
    runs = returns.value_segments(ledger.position_segments(t, q), q)
    joined = returns.portfolio_returns(ledger.daily_positions(t, q), q)
    assert_same_rows(rows_of(joined), rows_of(from_ledger))
    assert_same_rows(rows_of(as_of), rows_of(from_ledger))
    assert_same_rows(rows_of(runs), rows_of(from_ledger))
    for r in from_ledger.collect():
        if r.total_position is not None:
            assert r.pl_close + r.position_close == r.total_position


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(trades=st.lists(trade, max_size=25), quotes=st.lists(quote, min_size=1, max_size=6))
def test_runs_expand_to_daily_positions(spark, trades, quotes):
    t, q = _frames(spark, trades, quotes)
    expanded = []
    runs = sorted(ledger.position_segments(t, q).collect(), key=lambda r: (str(r.ticker), r.start_dt))
    for r in runs:
        d = r.start_dt
        while d <= r.end_dt:
            expanded.append((d, r.ticker, r.total_position, r.total_quantity, r.pm))
            d += dt.timedelta(days=1)
    assert_same_rows(
        [tuple(float(v) if isinstance(v, Decimal) else v for v in x) for x in expanded],
        rows_of(ledger.daily_positions(t, q)),
    )
    for a, b in zip(runs, runs[1:]):
        if a.ticker == b.ticker:
            touching = b.start_dt == a.end_dt + dt.timedelta(days=1)
            same = (a.total_quantity, a.total_position) == (b.total_quantity, b.total_position)
            assert b.start_dt > a.end_dt and not (touching and same)
