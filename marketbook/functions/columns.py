"""Column expressions shared by the decoders, loads and models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Suffix the news provider expects after a B3 symbol.
EXCHANGE_SUFFIX = ".SA"


def epoch_start() -> Column:
    """1970-01-01 00:00:00 as a zoneless timestamp."""
    return as_timestamp("1970-01-01 00:00:00")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_symbol(ticker: Column | str, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """The symbol as the news endpoint expects it: ``ABCD3`` -> ``ABCD3.SA``."""
    return F.concat(_col(ticker), F.lit(suffix))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a zoneless UTC wall time, independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_start())


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text as a zoneless timestamp; any zone offset is discarded.

    ``...T21:40:00Z``, ``...T21:40:00.000Z`` and ``...T21:40:00-03:00`` all keep
    their wall time.  Text that does not parse gives null instead of an error.
    """
    return _col(text).try_cast(T.TimestampNTZType())


def timestamp_to_text(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` text (for text-typed sinks)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def truncate_to_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(ts))


def as_timestamp(value: str | _dt.datetime) -> Column:
    """A zoneless timestamp literal from ISO text or a naive ``datetime``.

    The literal is built from text, so no time zone (the driver's or the
    session's) can shift the wall time.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def window_cutoff(as_of: str | _dt.datetime, days: int) -> Column:
    """``as_of`` minus ``days`` whole days, as a zoneless timestamp."""
    return F.timestamp_add("DAY", F.lit(-int(days)), as_of_column(as_of))


def as_of_column(as_of: str | _dt.datetime | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast(T.TimestampNTZType())
    return as_timestamp(as_of)


def average_price(position: Column | str, quantity: Column | str) -> Column:
    """Net cost over net shares as a double; null when shares are zero or null."""
    return F.try_divide(_col(position).cast("double"), _col(quantity).cast("double"))


def json_extract(payload: Column | str, schema: T.DataType) -> Column:
    """Parse JSON text against a declared schema; unparseable text gives null fields."""
    return F.from_json(_col(payload), schema)


def first_element(arr: Column | str) -> Column:
    """The first element of an array, null when the array is null or empty."""
    return F.get(_col(arr), 0)
