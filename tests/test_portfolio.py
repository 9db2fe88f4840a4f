"""Hand-worked portfolio: positions, returns and the stock dimension."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_same_rows, rows_of
from marketbook.operators import dimension, ledger, returns
from marketbook.schemas import TRANSAC

D = dt.date


def _q(d, t, o, h, c, low=None):
    return (dt.datetime(d.year, d.month, d.day, 13), Decimal(str(o)) if o is not None else None,
            Decimal(str(h)), Decimal(str(low if low is not None else min(o or c, c))), Decimal(str(c)), t,
            dt.datetime(2024, 1, 10))


@pytest.fixture()
def transac(spark):
    rows = [
        (D(2024, 1, 4), "AAAA3", 10, Decimal(10)),
        (D(2024, 1, 4), "AAAA3", 10, Decimal(12)),
        (D(2024, 1, 8), "AAAA3", -5, Decimal(14)),
        (D(2024, 1, 5), "BBBB4", 4, Decimal(50)),
        (D(2024, 1, 8), "BBBB4", -4, Decimal(60)),
        (D(2024, 1, 9), "BBBB4", 2, Decimal(15)),
        (D(2024, 1, 5), "CCCC3", -3, Decimal(20)),
        (D(2024, 1, 10), "DDDD3", 1, Decimal(9)),
    ]
    return spark.createDataFrame(rows, TRANSAC)


@pytest.fixture()
def quotes(spark):
    rows = [
        _q(D(2024, 1, 4), "AAAA3", 10, 12.5, 12),
        _q(D(2024, 1, 5), "AAAA3", 12, 13, 11),
        _q(D(2024, 1, 8), "AAAA3", 13, 15, 14),
        _q(D(2024, 1, 9), "AAAA3", 14, 14, 9),
        _q(D(2024, 1, 5), "BBBB4", 50, 55, 52),
        _q(D(2024, 1, 8), "BBBB4", 58, 61, 60),
        _q(D(2024, 1, 9), "BBBB4", 15, 17, 16),
    ]
    return spark.createDataFrame(
        rows,
        "date timestamp_ntz, open decimal(18,6), high decimal(18,6), low decimal(18,6), "
        "close decimal(18,6), ticker string, loaded_at timestamp_ntz",
    )


def _days(start, end):
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def test_daily_positions_hand_worked(transac, quotes):
    expected = []
    for start, end, t, pos, qty in [
        (D(2024, 1, 4), D(2024, 1, 7), "AAAA3", 220, 20),
        (D(2024, 1, 8), D(2024, 1, 9), "AAAA3", 150, 15),
        (D(2024, 1, 5), D(2024, 1, 7), "BBBB4", 200, 4),
        (D(2024, 1, 9), D(2024, 1, 9), "BBBB4", -10, 2),
    ]:
        expected += [(d, t, float(pos), qty, pos / qty) for d in _days(start, end)]
    got = rows_of(ledger.daily_positions(transac, quotes))
    assert len(got) == 10
    assert_same_rows(got, expected)


def test_portfolio_returns_hand_worked(transac, quotes):
    expected = {
        (D(2024, 1, 4), "AAAA3"): (200, 240, 250, 20, -20, -30),
        (D(2024, 1, 5), "AAAA3"): (240, 220, 260, -20, 0, -40),
        (D(2024, 1, 8), "AAAA3"): (195, 210, 225, -45, -60, -75),
        (D(2024, 1, 9), "AAAA3"): (210, 135, 210, -60, 15, -60),
        (D(2024, 1, 5), "BBBB4"): (200, 208, 220, 0, -8, -20),
        (D(2024, 1, 9), "BBBB4"): (30, 32, 34, -40, -42, -44),
    }
    for df in (
        returns.portfolio_returns_from_ledger(transac, quotes),
        returns.value_segments(ledger.held_segments(transac, quotes), quotes),
        returns.portfolio_returns(ledger.daily_positions(transac, quotes), quotes),
    ):
        got = {(r.dt, r.ticker): r for r in df.collect()}
        assert set(got) == set(expected)
        for k, (po, pc, ph, lo, lc, lh) in expected.items():
            r = got[k]
            assert (r.position_open, r.position_close, r.position_high) == (po, pc, ph)
            assert (r.pl_open, r.pl_close, r.pl_high) == (lo, lc, lh)
            assert r.pl_close + r.position_close == r.total_position


def test_duplicate_quote_duplicates_returns(transac, quotes):
    doubled = quotes.unionByName(quotes.where("ticker = 'BBBB4'"))
    assert returns.portfolio_returns_from_ledger(transac, doubled).count() == 6 + 2


def test_no_quotes_means_no_positions(spark, transac, quotes):
    assert ledger.daily_positions(transac, quotes.limit(0)).count() == 0


def test_stocks_owned_flag(spark, transac):
    info = spark.createDataFrame(
        [(0, "AAAA3"), (1, "CCCC3"), (2, "EEEE3")], "index bigint, ticker string"
    )
    got = {r.ticker: r.owned for r in dimension.stocks_owned(info, transac).collect()}
    assert got == {"AAAA3": 1, "CCCC3": 1, "EEEE3": 0}


def test_null_price_adds_shares_not_cost(spark, quotes):
    t = spark.createDataFrame(
        [(D(2024, 1, 4), "AAAA3", 10, None), (D(2024, 1, 5), "AAAA3", 10, Decimal(12))], TRANSAC
    )
    rows = {r.dt: r for r in ledger.daily_positions(t, quotes).collect()}
    assert rows[D(2024, 1, 4)].total_position is None
    assert rows[D(2024, 1, 4)].total_quantity == 10
    assert rows[D(2024, 1, 5)].total_position == 120
    assert rows[D(2024, 1, 5)].total_quantity == 20


def test_case_and_space_are_distinct_tickers(spark, quotes):
    t = spark.createDataFrame(
        [(D(2024, 1, 9), "AAAA3", 1, Decimal(1)), (D(2024, 1, 9), "aaaa3 ", 1, Decimal(1)),
         (D(2024, 1, 9), None, 1, Decimal(1))],
        TRANSAC,
    )
    assert sorted(
        (r.ticker or "") for r in ledger.daily_positions(t, quotes).collect()
    ) == ["", "AAAA3", "aaaa3 "]


def test_position_runs_merge_unchanged_neighbours(spark, quotes):
    # a buy and an offsetting buy+sell the next day leave the balance unchanged
    t = spark.createDataFrame(
        [(D(2024, 1, 4), "AAAA3", 5, Decimal(10)), (D(2024, 1, 5), "AAAA3", 5, Decimal(10)),
         (D(2024, 1, 5), "AAAA3", -5, Decimal(10)), (D(2024, 1, 8), "AAAA3", 1, Decimal(10))],
        TRANSAC,
    )
    runs = [(r.start_dt, r.end_dt, r.total_quantity) for r in ledger.position_segments(t, quotes).collect()]
    assert sorted(runs) == [(D(2024, 1, 4), D(2024, 1, 7), 5), (D(2024, 1, 8), D(2024, 1, 9), 6)]


def test_month_start_keeps_closed_balances(spark):
    t = spark.createDataFrame(
        [(D(2024, 1, 15), "AAAA3", 5, Decimal(10)), (D(2024, 2, 10), "AAAA3", -5, Decimal(12))],
        TRANSAC,
    )
    q = spark.createDataFrame(
        [(dt.datetime(2024, 4, 1, 13), "AAAA3")], "date timestamp_ntz, ticker string"
    )
    got = sorted((r.dt, r.total_quantity) for r in ledger.month_start_positions(t, q).collect())
    assert got == [(D(2024, 2, 1), 5), (D(2024, 3, 1), 0), (D(2024, 4, 1), 0)]


def test_weights_sum_to_one(transac, quotes):
    w = returns.portfolio_weights(returns.portfolio_returns_from_ledger(transac, quotes))
    sums = {}
    for r in w.collect():
        sums[r.dt] = sums.get(r.dt, 0.0) + r.weight
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_ticker_without_quotes_still_has_positions(spark, quotes):
    t = spark.createDataFrame([(D(2024, 1, 8), "ZZZZ3", 3, Decimal(5))], TRANSAC)
    got = sorted((r.dt, r.ticker) for r in ledger.daily_positions(t, quotes).collect())
    assert got == [(D(2024, 1, 8), "ZZZZ3"), (D(2024, 1, 9), "ZZZZ3")]
    assert returns.portfolio_returns_from_ledger(t, quotes).count() == 0


def test_null_trade_date_never_counts(spark, quotes):
    t = spark.createDataFrame(
        [(None, "AAAA3", 100, Decimal(1)), (D(2024, 1, 9), "AAAA3", 1, Decimal(2))], TRANSAC
    )
    assert [(r.total_quantity, r.total_position) for r in ledger.daily_positions(t, quotes).collect()] == [
        (1, Decimal(2))
    ]
    totals = {r.transac_date: r.total_quantity for r in ledger.daily_trade_totals(t).collect()}
    assert totals == {None: 100, D(2024, 1, 9): 1}


def test_bounds_on_empty_and_reversed_inputs(spark, transac, quotes):
    empty_q = quotes.limit(0)
    b = ledger.date_bounds(empty_q, "date").collect()[0]
    assert (b.min_date, b.max_date) == (None, None)
    cb = ledger.calendar_bounds(transac, empty_q).collect()[0]
    assert cb.first_day == D(2024, 1, 4) and cb.last_day is None
    assert ledger.calendar_spine(transac, empty_q).count() == 0
    late = spark.createDataFrame([(D(2024, 2, 1), "AAAA3", 1, Decimal(1))], TRANSAC)
    assert ledger.calendar_spine(late, quotes).count() == 0
    assert ledger.month_start_positions(late, quotes).count() == 0
    assert ledger.calendar_spine(transac, quotes).count() == 6


def test_ledger_dates_must_be_dates(spark, quotes):
    t = spark.createDataFrame(
        [(dt.datetime(2024, 1, 4, 15), "AAAA3", 1, Decimal(1))],
        "transac_date timestamp, ticker string, quantity int, price decimal(18,6)",
    )
    with pytest.raises(TypeError, match="transac_date"):
        ledger.daily_positions(t, quotes)
