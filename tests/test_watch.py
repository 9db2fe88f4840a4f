"""Alarms for missing quotes, and listed symbols for misspelt tickers, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketbook import streaming
from marketbook.operators.dimension import match_unknown_tickers
from marketbook.schemas import QUOTES, TRANSAC

START = dt.date(2024, 1, 1)


def gaps(bars, days=7):
    found, market = set(), {d for _, d in bars}
    for ticker, day in bars:
        close = {day + dt.timedelta(k) for k in range(1, days + 1)}
        later = [d for d in market if d > day + dt.timedelta(days)]
        if later and not any((ticker, d) in bars for d in close):
            found.add((ticker, day, min(later)))
    return found


@pytest.mark.parametrize("batches", [1, 9])
def test_alarms_do_not_depend_on_batches_or_stops(spark, tmp_path, batches):
    rng = random.Random(batches)
    days = sorted(rng.sample(range(150), 60))
    bars = [(t, START + dt.timedelta(d)) for d in days for t in "ABCDE" if rng.random() < 0.3]
    rows = [(dt.datetime.combine(d, dt.time(rng.randrange(24))), t) for t, d in bars for _ in range(rng.randint(1, 2))]
    rows.sort(key=lambda r: r[0].date())
    where = [str(tmp_path / name) for name in ("alarms", "state", "checkpoint")]
    size = -(-len(rows) // batches)
    for k in range(batches):  # a stop after every batch
        part = spark.createDataFrame(rows[k * size : (k + 1) * size], "date timestamp_ntz, ticker string")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        stream = streaming.landing_stream(spark, str(tmp_path / "landed"), QUOTES)
        streaming.stream_missing_quotes(stream, *where)
    got = [tuple(r) for r in streaming.read_alarms(spark, where[0]).collect()]
    assert len(got) == len(set(got)) > 5
    assert set(got) == gaps(set(bars))


def apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_unknown_tickers_get_every_symbol_one_error_away(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("AB3", k=rng.randint(1, 5)))
    listed = {word() for _ in range(40)}
    day = lambda: START + dt.timedelta(rng.randrange(3))
    trades = [(day(), word() + rng.choice(["", "", "ZZ"]), 1, Decimal(rng.randrange(10))) for _ in range(300)]
    quotes = [(dt.datetime.combine(day(), dt.time(13)), t, Decimal(rng.randrange(5)), Decimal(rng.randrange(4, 9))) for t in sorted(listed) for _ in range(3)]
    ranges = {}
    for at, ticker, low, high in quotes:
        old = ranges.get((ticker, at.date()), (low, high))
        ranges[ticker, at.date()] = min(low, old[0]), max(high, old[1])
    expected = set()
    for ticker in {t for _, t, _, _ in trades} - listed:
        mine = [(d, p) for d, t, _, p in trades if t == ticker]
        matches = [s for s in listed if apart(ticker, s)]
        for match in matches or [None]:
            inside = [p for d, p in mine if (match, d) in ranges and ranges[match, d][0] <= p <= ranges[match, d][1]]
            expected.add((ticker, match, len(mine), len(inside)))
    got = match_unknown_tickers(
        spark.createDataFrame(trades, TRANSAC),
        spark.createDataFrame([(s,) for s in sorted(listed)], "stock string"),
        spark.createDataFrame(quotes, "date timestamp_ntz, ticker string, low decimal(18,6), high decimal(18,6)"),
    ).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r.match is None for r in got) and any(r.fitting for r in got)
