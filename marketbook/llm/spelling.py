"""Spelling variants: rare words grouped under the common word one typing error away.

Words one inserted, removed or replaced character apart share their first or their last
half: their common prefix and suffix together reach the longer word's length less one.
So words are laid out by either half, and neighbours are compared as blocks of padded
character matrices, all pairs of a block at once.  Where very many words share a half,
they are split into parts and every pair of parts is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.session import materialize, run_dir

_PART = 512  # words of one half in a part
_ROWS = 256  # of small groups compared together
_COLUMNS = 32  # characters laid out at once


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """How often every word occurs: ``word`` and ``n``, with A-Z lower-cased.

    A word is a longest match of ``pattern``; null texts have none.
    """
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _laid_out(words: DataFrame) -> DataFrame:
    """Every word in the groups in which words one error away can be.

    A group is named by the ``longer`` length of its pairs, the side (``backward``: the
    words are reversed) and the half they share.  ``part`` and ``other`` name the block.
    """
    size = F.length("word")
    half = lambda text, longer: F.left(text, F.ceil((longer - 1) / 2).cast("int"))
    group = lambda longer, backward, text: F.struct(
        longer.alias("longer"), F.lit(backward).alias("backward"), half(text, longer).alias("half")
    )
    rows = words.select(
        "word",
        "n",
        F.explode(
            F.array(
                *(group(size + more, side, F.reverse("word") if side else F.col("word")) for more in (0, 1) for side in (False, True))
            )
        ).alias("group"),
    )
    crowded = (
        rows.groupBy("group").count().where(F.col("count") > _PART)
        .select("group", F.ceil(F.col("count") / _PART).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), parts).cast("int")
    return (
        rows.join(crowded, "group", "left")
        .select("word", "n", "group", mine.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "group.*",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            "part",
            "word",
            "n",
        )
    )


def _common(words: list[str]) -> np.ndarray:
    """Length of the common prefix of every word with every other, shorter words padded."""
    same = np.ones((len(words), len(words)), bool)
    length = np.zeros(same.shape, np.int32)
    for start in range(0, max(map(len, words)), _COLUMNS):
        padded = "".join(w[start : start + _COLUMNS].ljust(_COLUMNS, "\0") for w in words)
        points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), _COLUMNS)
        width = max(len(w[start : start + _COLUMNS]) for w in words)
        for column in np.ascontiguousarray(points.T[:width]):
            same &= column[:, None] == column
            length += same
    return length


def one_error_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of distinct words are one character apart, and all common prefix lengths."""
    sizes = np.array([*map(len, words)])
    longer = np.maximum(sizes[:, None], sizes)
    prefix = _common(words)
    suffix = _common([w[::-1] for w in words])
    near = (prefix + suffix >= longer - 1) & (np.abs(sizes[:, None] - sizes) <= 1)
    np.fill_diagonal(near, False)
    return near, prefix


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole blocks, several small ones at once; sum up what each word has near it."""
    names = ["longer", "backward", "half", "low", "high", "part", "word", "n"]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        # Common words first, so that the first near word is the one to keep.
        rows.sort(key=lambda r: (-r[7], r[6]))
        longer, backward, _, low, high, part, words, n = zip(*rows)
        blocks: dict[tuple, int] = {}
        block = np.array([blocks.setdefault(r[:5], len(blocks)) for r in rows])
        longer, part, words = np.array(longer), np.array(part), list(words)
        sizes = np.array([*map(len, words)])
        near, prefix = one_error_apart(words)
        near &= block[:, None] == block
        near &= np.maximum(sizes[:, None], sizes) == longer
        # A pair is counted once: in the block of its two parts, by the first half if that is shared.
        near &= (np.array(low) == np.array(high)) | (part[:, None] != part)
        near &= ~np.array(backward) | (prefix < -(-(longer - 1) // 2))
        count, best = near.sum(axis=1), near.argmax(axis=1)
        some = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([words[i] for i in some], pa.string()),
                pa.array(count[some]),
                pa.array([n[i] for i in best[some]], pa.int64()),
                pa.array([words[i] for i in best[some]], pa.string()),
            ],
            names=["word", "n_near", "form_n", "form"],
        )

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in names)):
            if len(held) >= _ROWS and row[:5] != held[-1][:5]:
                yield compared(held)
                held = []
            held.append(row)
    if held:
        yield compared(held)


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """The last word reached from every ``word`` by following ``form`` from word to word.

    Each step doubles the way followed, and every form is commoner than its word, so a
    few steps do.
    """
    current, step = materialize(forms.select("word", F.col("form").alias("root")), f"{path}/roots-0"), 0
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if current.join(onward, "root", "left_semi").isEmpty():
            return current
        step += 1
        current = materialize(
            current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
            f"{path}/roots-{step}",
        )


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Give every word the common word that it is a variant of.

    ``words`` has one row (``word``, ``n``) per word.  Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``.  ``n_near`` counts the words one inserted, removed or
    replaced character away.  The commonest of them (of several, the first in character
    order) is the word's ``form`` if it occurs at least ``ratio`` times as often; otherwise
    ``form`` and ``form_n`` are null.  ``root`` is the end of the chain of forms, the word
    itself if it has none.  Null words are left out; an empty table gives no rows.
    """
    path = run_dir(words.sparkSession, "spelling")
    words = materialize(words.where("word IS NOT NULL").select("word", "n"), f"{path}/words")
    order = ["longer", "backward", "half", "low", "high"]
    pairs = (
        _laid_out(words)
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= F.col("n") * ratio
    judged = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(chosen, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, -F.col("best.less")).alias("form_n"),
        ),
        f"{path}/judged",
    )
    roots = _roots(judged.where("form IS NOT NULL"), path)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
