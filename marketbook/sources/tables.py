"""Relational scans: Parquet folders and JDBC tables.

Filters and column selections applied to the returned DataFrame reach the scan
(Parquet predicate pushdown and column pruning, or a JDBC ``WHERE`` clause), so
callers express the predicate on the frame rather than in SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def scan_table(
    spark: SparkSession,
    location: str,
    predicate: Column | str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table stored at ``location`` and apply ``predicate`` if given."""
    df = spark.read.format(fmt).options(**(options or {})).load(location)
    return df.where(predicate) if predicate is not None else df


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table, split into ``partitions`` range reads on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    return reader.load()
