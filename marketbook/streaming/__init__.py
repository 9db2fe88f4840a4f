"""Structured Streaming jobs over landing folders.

Landed responses and ledger rows arrive as Parquet files in a folder.  Each
job reads the folder as a file stream, keeps its progress (and any state) in a
checkpoint folder, and can be stopped and restarted without missing or
repeating rows.  ``trigger_once=True`` processes what has arrived and stops.
"""

from marketbook.streaming.jobs import (
    landing_stream,
    read_alarms,
    read_holdings,
    stream_decode_news,
    stream_decode_quotes,
    stream_missing_quotes,
    stream_news_after_mark,
    stream_quote_refresh,
    streaming_holdings,
)

__all__ = [
    "landing_stream",
    "read_alarms",
    "read_holdings",
    "stream_decode_news",
    "stream_decode_quotes",
    "stream_missing_quotes",
    "stream_news_after_mark",
    "stream_quote_refresh",
    "streaming_holdings",
]
