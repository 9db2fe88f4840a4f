"""Quality rules whose thresholds come from each language and source.

Counts of words, symbols and repetition are taken from every text.  Texts that are
too short or mostly repeat themselves fail outright.  For the rest, quantile
sketches per language and source say what is usual there, and a text is rejected
when it lies far outside.  The sketches merge, so those of several loads can be
combined before thresholds are read from them.  All work is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.text import SPACES, drop_named, name_rows, words
from marketbook.session import materialize, run_dir


@dataclass(frozen=True)
class Trait:
    """A measured share, the direction in which it is bad, and the least distance from usual."""

    name: str
    high_is_bad: bool
    slack: float


TRAITS = (
    Trait("letter_share", high_is_bad=False, slack=0.12),
    Trait("symbol_share", high_is_bad=True, slack=0.08),
    Trait("dup_line_share", high_is_bad=True, slack=0.40),
    Trait("repeat_share", high_is_bad=True, slack=0.40),
)


def measure(docs: DataFrame, text_col: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Counts and shares of every text, beside the columns named in ``carry``.

    ``n_repeat_words`` counts the words that lie in a three-word window found more
    than once.  Windows are sorted by hash and position, so that equal ones are
    neighbours.  Null and blank texts have zero counts.
    """
    keep = list(carry)
    text = F.col("_text")
    # Each step reads the previous step's arrays more than once, so Spark computes them once.
    split = docs.select(*keep, F.col(text_col).cast("string").alias("_text")).select(
        *keep,
        words(text).alias("_words"),
        F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.regexp_count(text, F.lit(r"\p{L}")), F.lit(0)).cast("long").alias("n_letters"),
        F.coalesce(
            F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0),
            F.array().cast("array<string>"),
        ).alias("_lines"),
    )
    w, n = F.col("_words"), F.size("_words")
    hashed = split.select(
        *keep,
        "n_symbols",
        "n_letters",
        n.cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            n >= 3,
            F.transform(
                F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("_hashes"),
    )
    counts = [*keep, "n_words", "word_chars", "n_letters", "n_symbols", "n_lines", "n_dup_lines"]
    s, r = F.col("_sorted"), F.col("_repeats")
    ordered = hashed.select(
        *counts,
        F.sort_array(
            F.transform("_hashes", lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("place")))
        ).alias("_sorted"),
    )
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    repeats = ordered.select(
        *counts,
        F.sort_array(
            F.transform(
                F.filter(s, lambda x, j: same(x, F.get(s, j - 1)) | same(x, F.get(s, j + 1))),
                lambda x: x["place"],
            )
        ).alias("_repeats"),
    )
    covered = F.transform(
        r, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(r, j + 1) - x, F.lit(3).cast("long")))
    )
    some = lambda c: F.greatest(F.col(c), F.lit(1))
    return repeats.select(
        *counts, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words")
    ).withColumns(
        {
            "letter_share": F.when(F.col("word_chars") > 0, F.col("n_letters") / some("word_chars")),
            "symbol_share": F.when(F.col("word_chars") > 0, F.col("n_symbols") / some("word_chars")),
            "dup_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / some("n_lines")),
            "repeat_share": F.when(F.col("n_words") > 0, F.col("n_repeat_words") / some("n_words")),
        }
    )


def sketch(measured: DataFrame, groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """One row of mergeable quantile sketches per group, over texts with words."""
    return measured.where("n_words > 0").groupBy(*groups).agg(
        *(F.kll_sketch_agg_double(t.name).alias(t.name) for t in TRAITS)
    )


def merge_sketches(sketches: DataFrame, groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Combine the sketches of several loads into one row per group."""
    return sketches.groupBy(*groups).agg(*(F.kll_merge_agg_double(t.name).alias(t.name) for t in TRAITS))


def thresholds(
    sketches: DataFrame, groups: Sequence[str] = ("lang", "source"), spread: float = 4.0
) -> DataFrame:
    """The most extreme accepted value of each trait per group, as ``{trait}_limit``.

    The limit lies ``spread`` times the distance from the median to the quartile on
    the bad side away from the median, and at least the trait's slack.  Junk in a group
    widens that distance, so no more than the distance in all groups together counts.
    Where junk is the median itself, the limit still lies no farther from the median of
    all groups than ``spread`` times their distance or the slack, whichever is more.
    """
    everywhere = merge_sketches(sketches, ()).select(*(F.col(t.name).alias(f"_{t.name}") for t in TRAITS))
    columns = []
    for t in TRAITS:
        at = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        bad = 0.75 if t.high_is_bad else 0.25
        median, overall = at(t.name, 0.5), at(f"_{t.name}", 0.5)
        distance, common = F.abs(at(t.name, bad) - median), F.abs(at(f"_{t.name}", bad) - overall)
        away = F.greatest(F.least(distance, common) * spread, F.lit(t.slack))
        farthest = F.greatest(common, F.lit(t.slack)) * spread
        if t.high_is_bad:
            limit = F.least(median + away, overall + farthest)
        else:
            limit = F.greatest(median - away, overall - farthest)
        columns.append(limit.alias(f"{t.name}_limit"))
    return sketches.crossJoin(F.broadcast(everywhere)).select(*groups, *columns)


def judge(
    measured: DataFrame,
    limits: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat: float = 0.5,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat`` of
    them repeated.  ``kept``: not failed, and every trait within its group's limit.
    Null languages and sources form groups of their own.
    """
    named = limits.select(*(F.col(g).alias(f"_{g}") for g in groups), *(f"{t.name}_limit" for t in TRAITS))
    match = None
    for g in groups:
        same = F.col(g).eqNullSafe(F.col(f"_{g}"))
        match = same if match is None else match & same
    usual = F.lit(True)
    for t in TRAITS:
        value, limit = F.col(t.name), F.col(f"{t.name}_limit")
        usual &= F.coalesce(value <= limit if t.high_is_bad else value >= limit, F.lit(True))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeat)
    return (
        measured.join(named, match, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & usual)
        .drop(*(f"_{g}" for g in groups))
    )


def rate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every row of ``docs`` (with ``lang`` and ``source``) and judge it.

    One row per input row; repeated rows are judged alike; an empty table gives none.
    """
    run = run_dir(docs.sparkSession, "quality")
    measured = materialize(measure(docs, text_col, (id_col, "lang", "source")), f"{run}/measured")
    sketches = materialize(sketch(measured), f"{run}/sketches")
    return judge(measured, materialize(thresholds(sketches), f"{run}/limits"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the rows whose text passes the rules, columns unchanged, repeats included."""
    rows = name_rows(docs, id_col, text_col, "lang", "source")
    judged = rate(rows.select("name", "text", "row.lang", "row.source"), "name")
    run = run_dir(docs.sparkSession, "quality")
    dropped = materialize(judged.where("not kept").select("name").distinct(), f"{run}/dropped")
    return drop_named(rows, dropped, run)
