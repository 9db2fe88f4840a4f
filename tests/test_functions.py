"""Column and frame helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.functions import (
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


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("ABCD3", 1704373200, "2024-01-04T13:00:00-03:00", 10, 4, 2.5)],
        "t string, e long, s string, pos int, qty int, x double",
    )
    r = df.select(
        exchange_symbol("t").alias("sym"),
        epoch_to_timestamp("e").alias("ts"),
        parse_iso_timestamp("s").alias("iso"),
        timestamp_to_text(epoch_to_timestamp("e")).alias("txt"),
        truncate_to_day(epoch_to_timestamp("e")).alias("day"),
        window_cutoff("2024-01-15 13:00:00", 7).alias("cut"),
        average_price("pos", "qty").alias("pm"),
        average_price("pos", F.lit(0)).alias("pm0"),
    ).collect()[0]
    assert r.sym == "ABCD3.SA"
    assert r.ts == dt.datetime(2024, 1, 4, 13, 0)
    assert r.iso == dt.datetime(2024, 1, 4, 13, 0)
    assert r.txt == "2024-01-04 13:00:00"
    assert r.day == dt.date(2024, 1, 4)
    assert r.cut == dt.datetime(2024, 1, 8, 13, 0)
    assert r.pm == 2.5 and r.pm0 is None


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        r = spark.range(1).select(
            epoch_to_timestamp(F.lit(1704373200)).alias("ts"),
            window_cutoff(dt.datetime(2024, 1, 15, 13), 7).alias("cut"),
        ).collect()[0]
        assert r.ts == dt.datetime(2024, 1, 4, 13, 0)
        assert r.cut == dt.datetime(2024, 1, 8, 13, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_helpers_never_raise(spark):
    schema = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
    # payloads made up for the test, one deliberately cut short
    df = spark.createDataFrame([('{"results":[]}',), ('{"results":["a"]}',), ("{bad",)], "p string")
    got = [r.f for r in df.select(first_element(json_extract("p", schema).getField("results")).alias("f")).collect()]
    assert got == [None, "a", None]
