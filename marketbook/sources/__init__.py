"""Sources: landed-response decoders, the keyed fan-out fetch and table scans."""

from marketbook.sources.fetch import keyed_fetch, land_fetch
from marketbook.sources.payloads import (
    decode_asset_catalog,
    decode_news,
    decode_quote_history,
    decode_stock_info,
    decoded_row_counts,
    succeeded,
)
from marketbook.sources.tables import scan_jdbc, scan_table

__all__ = [
    "decode_asset_catalog",
    "decode_news",
    "decode_quote_history",
    "decode_stock_info",
    "decoded_row_counts",
    "keyed_fetch",
    "land_fetch",
    "scan_jdbc",
    "scan_table",
    "succeeded",
]
