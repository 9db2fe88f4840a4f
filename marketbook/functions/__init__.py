"""Column and frame helpers used throughout marketbook."""

from marketbook.functions.columns import (
    EXCHANGE_SUFFIX,
    as_of_column,
    as_timestamp,
    average_price,
    epoch_to_timestamp,
    exchange_symbol,
    first_element,
    json_extract,
    parse_iso_timestamp,
    timestamp_to_text,
    truncate_to_day,
    window_cutoff,
)

__all__ = [
    "EXCHANGE_SUFFIX",
    "as_of_column",
    "as_timestamp",
    "average_price",
    "epoch_to_timestamp",
    "exchange_symbol",
    "first_element",
    "json_extract",
    "parse_iso_timestamp",
    "timestamp_to_text",
    "truncate_to_day",
    "window_cutoff",
]
