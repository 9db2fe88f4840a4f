"""Connected components of a link table, as a fixed number of shuffles per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.session import materialize


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; self-links and
    nulls are ignored, direction and repeats do not matter.  Returns one row
    (``node``, ``root``) per node that has a link, the root's own row included.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones.  The number
    of links never grows, and long chains shrink by a constant factor each time.
    Every step is written below ``path``, so a lost executor replays one step, and
    the minima are written too, which lets Spark split a join on a node with
    very many links.
    """
    current = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        f"{path}/links-0",
    )
    before = _signature(current)
    step = 0
    while before[0]:
        step += 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = materialize(
            both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")),
            f"{path}/smallest-{step}",
        )
        large = (
            both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"), F.max("v").alias("top"))
        # A node with one smaller neighbour keeps its link; others also link those neighbours.
        rest = large.join(nearest.where("top > m"), "u").where("v > m").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
        current = materialize(
            nearest.select("u", F.col("m").alias("v")).unionByName(rest).distinct(),
            f"{path}/links-{step}",
        )
        after = _signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free hash: equal links give equal signatures."""
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]
