"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Two conversations that begin alike differ from some turn on.  The turns they share are
rendered once as the prompt; what follows on each side is a completion, in which only
the assistant's words are trained on.  All work is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|", "|>"


def _clean(text: Column) -> Column:
    """Text that cannot be taken for a turn marker; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(_OPEN), F.lit("< |"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(_OPEN), _clean(turn["role"]), F.lit(f"{_CLOSE}\n"))


_END = f"\n{_OPEN}end{_CLOSE}\n"


def _masked(turns: Column) -> Column:
    """Pieces of text in order; ``train`` is true for the assistant's words and their end mark."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
                F.struct(
                    F.concat(_clean(t["text"]), F.lit(_END)).alias("text"),
                    F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train"),
                ),
            ),
        )
    )


def format_pairs(turns: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Render preference pairs given as turns.

    ``turns`` has ``id_col``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role`` and
    ``text``.  Returns per pair ``prompt``, ``prompt_turns``, and ``chosen`` and
    ``rejected``, each an array of pieces (``text``, ``train``) that join to the
    completion.

    Turns follow their number, nulls first; turns with one number are ordered by role
    and text.  Two turns are the same when role and text are, null being equal to
    null.  Equal conversations give two empty completions, and a missing side an empty
    prompt and completion.  An empty table gives no rows.  A pair's turns meet in one row, as
    the rendered pair must.
    """
    ordered = lambda side: F.transform(
        F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
    )
    pairs = turns.groupBy(id_col).agg(ordered("chosen").alias("_a"), ordered("rejected").alias("_b"))
    same = F.zip_with("_a", "_b", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)  # 0 when nothing differs
    shared = pairs.withColumn(
        "prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("_a")).cast("int")
    )
    n = F.col("prompt_turns")
    rest = lambda side: F.slice(side, n + 1, F.greatest(F.size(side) - n, F.lit(0)))
    prompt = F.transform(
        F.slice("_a", F.lit(1), n), lambda t: F.concat(_header(t), _clean(t["text"]), F.lit(_END))
    )
    return shared.select(
        id_col,
        F.array_join(prompt, "").alias("prompt"),
        "prompt_turns",
        _masked(rest("_a")).alias("chosen"),
        _masked(rest("_b")).alias("rejected"),
    )
