"""Attribute history: what was known about each ticker, and from when to when.

A history row holds a ticker's attributes, the time from which they are known to hold and
the time at which others took over.  It also keeps every time they were ``seen``, so that
responses that arrive late, or again, find their place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbook.schemas import INFO_ATTRIBUTES
from marketbook.sources.payloads import info_results, succeeded


def snapshot_observations(info: DataFrame, at, attributes: Sequence[str] = INFO_ATTRIBUTES) -> DataFrame:
    """The stored attributes of every ticker, observed at ``at``; of several rows the lowest index."""
    kept = F.min_by(F.struct(*attributes), "index").alias("known")
    return info.groupBy("ticker").agg(kept).select("ticker", F.lit(at).cast("timestamp_ntz").alias("seen_at"), "known")


def response_observations(landed: DataFrame, attributes: Sequence[str] = INFO_ATTRIBUTES) -> DataFrame:
    """The first result of every successful response; failed, unusable and empty ones give no row."""
    results = succeeded(landed).select("ticker", "requested_at", info_results().alias("r")).where("size(r) > 0")
    first = F.get("r", F.lit(0))
    return results.select(
        "ticker",
        F.col("requested_at").alias("seen_at"),
        F.struct(*(first.getField(a).alias(a) for a in attributes)).alias("known"),
    )


def observations_of(history: DataFrame, attributes: Sequence[str] = INFO_ATTRIBUTES) -> DataFrame:
    """Every observation that a stored history was built from."""
    return history.select("ticker", F.explode("seen").alias("seen_at"), F.struct(*attributes).alias("known"))


def attribute_history(observations: DataFrame) -> DataFrame:
    """One row per longest run of successive observations of a ticker with equal attributes.

    Returns ``ticker``, the attributes, ``valid_from``, ``valid_to`` (null while they hold)
    and ``seen``.  A missing observation ends nothing.  Observations of one ticker and time
    count once.
    """
    once = observations.groupBy("ticker", "seen_at").agg(F.min("known").alias("known"))
    by_time = Window.partitionBy("ticker").orderBy("seen_at")
    before = F.lag("known").over(by_time)
    starts = before.isNull() | ~before.eqNullSafe(F.col("known"))
    runs = once.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_time))
    periods = runs.groupBy("ticker", "run").agg(
        F.first("known").alias("known"),
        F.min("seen_at").alias("valid_from"),
        F.sort_array(F.collect_list("seen_at")).alias("seen"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("run"))
    return periods.withColumn("valid_to", following).select("ticker", "known.*", "valid_from", "valid_to", "seen")


def known_at(history: DataFrame, at) -> DataFrame:
    """What was known about every ticker at the time ``at``."""
    moment = F.lit(at).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))))
