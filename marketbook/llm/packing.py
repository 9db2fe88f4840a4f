"""Batches for training: texts grouped by length so that little is padded.

All texts of a batch are padded to one length.  Which lengths those are is chosen by
dynamic programming over the histogram of all lengths, which gives the least padding
possible for the number of buckets.  Batches then fill a token budget in each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbook.llm.text import word_count
from marketbook.session import materialize, run_dir


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """Padded lengths, at most ``buckets`` of them, that minimise the total padding.

    ``counts`` gives the number of rows per length.  The largest length is always a
    boundary.  Of equally good choices the one with smaller boundaries is taken.
    """
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    rows = np.r_[0, np.cumsum([counts[x] for x in lengths.tolist()])].astype(np.float64)
    n, k = len(lengths), min(buckets, len(lengths))
    # cost[j]: least padded size of the first j lengths; a bucket i..j pads to lengths[j - 1].
    cost = np.r_[0.0, rows[1:] * lengths]
    back = np.zeros((k, n + 1), np.int64)
    for b in range(1, k):
        new = cost.copy()
        for j in range(1, n + 1):
            through = cost[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            back[b, j] = i = int(np.argmin(through))
            new[j] = through[i]
        cost = new
    ends, j = [], n
    for b in range(k - 1, -1, -1):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(back[b, j])
    return ends[::-1]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 8,
    max_length: int = 2048,
    token_budget: int = 65536,
    cells: int = 1024,
) -> DataFrame:
    """Assign every piece of every text to a batch.

    Words count as tokens.  A text longer than ``max_length`` is cut into pieces of
    that length and a rest, so nothing is lost and the histogram has at most
    ``max_length`` rows.  Returns ``id_col``, ``piece`` (from 0), ``first_token``,
    ``n_tokens``, ``padded_length`` (the bucket) and ``batch`` (from 0 in its bucket);
    a batch's rows times its padded length stay within ``token_budget``.  Texts
    without words have nothing to train on and give no piece.  Repeated rows are
    packed as often as they occur.

    Rows are numbered within small hash cells, and each cell starts where the one
    before ends, so a bucket with most of the rows is still spread over many tasks
    and only its last batch is not full.
    """
    run = run_dir(docs.sparkSession, "packing")
    total = word_count(F.col(text_col))
    pieces = materialize(
        docs.select(F.col(id_col).alias("id"), total.alias("total"))
        .where("total > 0")
        .select(
            "id", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / max_length).cast("int"))).alias("piece")
        )
        .select(
            "id",
            "piece",
            (F.col("piece") * F.lit(max_length).cast("long")).alias("first_token"),
            F.least(F.lit(max_length), F.col("total") - F.col("piece") * max_length).cast("int").alias("n_tokens"),
        ),
        f"{run}/pieces",
    )
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = best_boundaries(histogram, buckets) or [max_length]
    padded = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= F.col("n_tokens")), 1)
    placed = pieces.withColumn("padded_length", padded).withColumn(
        "cell", F.pmod(F.xxhash64("id", "piece"), F.lit(cells)).cast("int")
    )
    counts = placed.groupBy("padded_length", "cell").count()
    before = Window.partitionBy("padded_length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("padded_length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("padded_length", "cell").orderBy("id", "piece")) - 1
    numbered = placed.withColumn("place", inside).join(
        F.broadcast(starts), ["padded_length", "cell"]  # at most buckets x cells rows
    )
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return numbered.select(
        F.col("id").alias(id_col),
        "piece",
        "first_token",
        "n_tokens",
        "padded_length",
        F.floor((F.col("start") + F.col("place")) / per_batch).cast("long").alias("batch"),
    )
