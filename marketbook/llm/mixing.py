"""Mix sources to target weights by hash thresholds, without sorting.

Every row has a fixed place on a line of hash values.  A source's share is filled
with whole passes over its rows and, for what remains, with the rows whose hash lies
below a threshold.  The threshold comes from histograms: words summed by source and
hash range show in which range the share is used up, and only that range is split
further.  A larger share takes a superset of a smaller one, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbook.llm.text import word_count
from marketbook.session import materialize, run_dir

_HASH_BITS = 60
_STEP_BITS = 10  # ranges per histogram: 1,024


def row_hash(*columns: str) -> Column:
    """The row's fixed place on the line, 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS)


def source_targets(
    totals: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row (``source``, ``source_size``) per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; what
    is cut off is shared out by weight among the others.
    """
    one = Window.partitionBy()
    cap = F.col("source_size") * F.lit(most)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn(
        "w", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    ).withColumn("level", cap / F.col("w"))
    # A source is full once the common level per weight reaches its own.
    upto = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    budget = F.sum("source_size").over(one) * F.lit(share)
    used = F.sum(cap).over(upto) + F.col("level") * (F.sum("w").over(one) - F.sum("w").over(upto))
    full = ranked.withColumn("budget", budget).withColumn("full", used <= F.col("budget"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(one)
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(one), F.lit(0.0))
    return full.withColumn(
        "target", F.when(F.col("full"), cap).otherwise(F.least(cap, rest * F.col("w") / open_weight))
    ).select("source", "source_size", "target")


def thresholds(sized: DataFrame, targets: DataFrame, path: str) -> DataFrame:
    """Add ``passes`` and ``below`` to the targets: every row is taken ``passes`` times,
    and once more if its hash is less than ``below``.

    ``sized`` has ``source``, ``size`` and ``hash``.  Only the range where a share is
    used up is split again, until it holds one hash; that row is taken if this
    brings the source nearer to its target.
    """
    share = F.col("target") / F.col("source_size")
    # Rounding must not turn a full pass into none.
    passes = F.when(F.col("source_size") > 0, F.floor(share + 1e-9)).otherwise(0).cast("long")
    found = targets.withColumn("passes", passes).withColumn(
        "need", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))
    )
    state = materialize(
        found.withColumns({"start": F.lit(0).cast("long"), "below": F.lit(0).cast("long"), "open": F.col("need") > 0}),
        f"{path}/ranges-0",
    )
    fixed = ["source", "source_size", "target", "passes"]
    for depth in range(_HASH_BITS // _STEP_BITS):
        if state.where("open").isEmpty():
            break
        shift = _HASH_BITS - _STEP_BITS * (depth + 1)
        part = state.where("open").select(F.col("source").alias("_source"), F.col("start").alias("_start"))
        inside = F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftright("hash", shift + _STEP_BITS) == F.shiftright("_start", shift + _STEP_BITS)
        )
        cells = (
            sized.join(part, inside)
            .groupBy("source", F.shiftright("hash", shift).alias("cell"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        last = cells.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        state = materialize(
            state.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
            .where("not open or before <= need")
            .groupBy(*fixed, "need", "open", "start", "below")
            .agg(F.max_by(F.struct("before", "words", "low", "high"), "cell").alias("c"))
            .select(
                *fixed,
                F.when(F.col("open"), F.col("need") - F.col("c.before")).otherwise(F.col("need")).alias("need"),
                F.when(F.col("open"), F.col("c.low")).otherwise(F.col("start")).alias("start"),
                F.when(~F.col("open"), F.col("below"))
                .when(F.col("c.words") <= 2 * (F.col("need") - F.col("c.before")), F.col("c.high") + 1)
                .otherwise(F.col("c.low"))
                .alias("below"),
                (F.col("open") & (F.col("c.low") < F.col("c.high"))).alias("open"),
            ),
            f"{path}/ranges-{depth + 1}",
        )
    return state.select(*fixed, "below")


def _plan(docs: DataFrame, id_col: str, text_col: str, weights, share: float, most: float):
    """Sizes and hashes of all rows, and one row of passes and threshold per source."""
    run = run_dir(docs.sparkSession, "mixing")
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col("source"),
            word_count(F.col(text_col)).alias("size"),
            row_hash(id_col).alias("hash"),
        ),
        f"{run}/sizes",
    )
    totals = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), f"{run}/totals")
    targets = source_targets(totals, weights, share, most)
    return sized, thresholds(sized, targets, run).withColumnRenamed("source", "_source")


_SAME_SOURCE = "source <=> _source"
_TIMES = "passes + if(hash < below, 1, 0)"


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """How many words of each row the mix takes, beside its source's size and target.

    Returns ``id_col``, ``size``, ``source_size``, ``target``, ``times`` and ``taken``.
    Rows are taken whole.  A null text has size zero, null sources are one source,
    rows that share an id are taken alike, and an empty table gives no rows.
    """
    sized, limits = _plan(docs, id_col, text_col, weights, share, most)
    return sized.join(limits, F.expr(_SAME_SOURCE)).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.expr(_TIMES).alias("times"),
        (F.col("size") * F.expr(_TIMES)).alias("taken"),
    )


def mixed_rows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """The rows of the mix, each as often as it is taken, columns unchanged.

    Texts are never shuffled: the thresholds are one small row per source.
    """
    _, limits = _plan(docs, id_col, text_col, weights, share, most)
    row = F.struct(*(F.col(f"d.{c}") for c in docs.columns))
    extra = f"if(shiftrightunsigned(xxhash64(d.{id_col}), {64 - _HASH_BITS}) < m.below, 1, 0)"
    return (
        docs.alias("d")
        .join(limits.alias("m"), F.expr("d.source <=> m._source"))
        .select(F.explode(F.array_repeat(row, F.expr(f"int(m.passes + {extra})"))).alias("row"))
        .select("row.*")
    )
