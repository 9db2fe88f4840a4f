"""Fan requests out over executors: one request per key, landed once.

The transport is injected: ``fetch(key) -> payload text`` raising on failure.
Requests run inside ``mapInPandas`` on the executors, ``partitions`` bounding
how many run at the same time.  The result must be landed (written) once and
decoded from there, because Spark may re-run a task after a lost executor and
a second request could answer differently.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.schemas import LANDED
from marketbook.session import materialize

Fetch = Callable[[str], str]


def keyed_fetch(
    keys: DataFrame,
    fetch: Fetch,
    partitions: int = 16,
    key: str = "ticker",
) -> DataFrame:
    """Call ``fetch`` once per row of ``keys`` and return the landed-response rows.

    Output columns are ``ticker, requested_at, payload, error``: ``payload`` is
    null and ``error`` holds the message when ``fetch`` raised.  Keys are never
    collected to the driver; they are spread round-robin over ``partitions``
    tasks, which caps the number of concurrent requests.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"ticker": [], "requested_at": [], "payload": [], "error": []}
            for k in batch[key]:
                out["ticker"].append(k)
                out["requested_at"].append(_dt.datetime.now(_dt.UTC).replace(tzinfo=None))
                try:
                    out["payload"].append(fetch(k))
                    out["error"].append(None)
                except Exception as exc:  # a failed request becomes a row, not a crash
                    out["payload"].append(None)
                    out["error"].append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(out)

    return (
        keys.select(F.col(key).alias(key))
        .where(F.col(key).isNotNull())
        .repartition(partitions)
        .mapInPandas(call, schema=LANDED)
    )


def land_fetch(
    keys: DataFrame, fetch: Fetch, path: str, partitions: int = 16, key: str = "ticker"
) -> DataFrame:
    """Run :func:`keyed_fetch`, write the responses to ``path`` once, read them back."""
    return materialize(keyed_fetch(keys, fetch, partitions, key), path)
