"""Periodic runs: stretches of a text in which a sequence of words repeats over and over.

A run is a longest possible stretch of words with smallest period ``q`` (words ``q`` apart
are equal) that holds the period at least three times.

Candidates come from matching a text against itself.  A run of period ``q`` holds a block
of words that starts at a multiple of half or a third of the block's length and is as long
as the period or up to half longer, with room for the block's next occurrence.  The
occurrences of such a block within a run form a progression whose difference is the
period, so the next one gives ``q``.  Equal blocks are neighbours in the suffix array,
and the next occurrence is a range successor query, answered by a wavelet tree over
it.  Every candidate is then extended to both sides as far as the period holds.

Many texts share one suffix array; every text's words count as different from all others'.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_WORDS = 1 << 19  # of texts searched together
_LEAST_BLOCK = 8
_LEAST_LENGTH = 24


class WaveletTree:
    """Numbers below ``2**bits``, asked for the next larger one within a range of places."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            low = values >> bit & 1 == 0
            self.levels.append((bit, np.r_[0, np.cumsum(low)].astype(np.int32)))
            values = np.r_[values[low], values[~low]]

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value >= ``least`` at places ``start`` to ``end - 1``; -1 where none is."""
        a, b, smaller = start, end, np.zeros(len(start), np.int64)
        for bit, low in self.levels:
            high = least >> bit & 1 == 1
            low_a, low_b = low[a], low[b]
            smaller += np.where(high, low_b - low_a, 0)
            a, b = np.where(high, low[-1] + a - low_a, low_a), np.where(high, low[-1] + b - low_b, low_b)
        found = smaller < end - start
        a, b, rank, value = start, end, smaller, np.zeros(len(start), np.int64)
        for bit, low in self.levels:
            low_a, low_b = low[a], low[b]
            high = rank >= low_b - low_a
            rank = rank - np.where(high, low_b - low_a, 0)
            value |= high.astype(np.int64) << bit
            a, b = np.where(high, low[-1] + a - low_a, low_a), np.where(high, low[-1] + b - low_b, low_b)
        return np.where(found, value, -1)


def _refine(rank: np.ndarray, tail: np.ndarray, places: np.ndarray, length: int):
    """Sort equal blocks by what follows: ``tail`` ranks the words from ``length`` on.

    ``rank`` is the first suffix array slot of each place's group.  Returns the new ranks, and
    the places, first slots and sizes of the groups that still have several members.
    """
    key = rank[places] * len(rank) + tail[places + length]
    order = np.argsort(key)
    places, key = places[order], key[order]
    old = rank[places]
    index = np.arange(len(places))
    first_of = lambda values: np.maximum.accumulate(np.where(np.r_[True, values[1:] != values[:-1]], index, 0))
    slot = old + first_of(key) - first_of(old)
    rank = rank.copy()
    rank[places] = slot
    heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    size = np.repeat(np.diff(np.r_[heads, len(key)]), np.diff(np.r_[heads, len(key)]))
    several = size > 1
    return rank, places[several], slot[several], size[several]


def _extend(ranks: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words are equal from ``a`` and ``b`` on, and how many before them."""
    after, before = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for length, rank in sorted(ranks.items(), reverse=True):
        last = len(rank) - 1
        i, j = np.minimum(a + after, last), np.minimum(b + after, last)
        after += length * (rank[i] == rank[j])
        i, j = a - before - length, b - before - length
        before += length * ((i >= 0) & (rank[np.maximum(i, 0)] == rank[np.maximum(j, 0)]))
    return after, before


def runs_of(words: np.ndarray, sizes: np.ndarray, least_length: int = _LEAST_LENGTH) -> np.ndarray:
    """Runs of several texts as rows of text number, start, length and period, in this order.

    ``words`` holds the texts' words as numbers, one text after the other, and ``sizes``
    their word counts.  A run has at least ``least_length`` words, 17 or more.
    """
    # One more word, found nowhere else, ends every text.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(len(text), np.int64)
    body = np.ones(len(text), bool)
    body[begin + sizes] = False
    symbols[body] = words + 1
    symbols += text * (int(symbols.max()) + 1)

    rank, places, slot, size = _refine(np.zeros_like(symbols), symbols, np.arange(len(text)), 0)
    ranks, length, repeated, blocks = {1: rank}, 1, places, []
    while len(places):
        # Lengths 1, 2, 4, 8, 12, 16, 24, 32 and so on.
        doubled = length & (length - 1) == 0
        step = length if length < _LEAST_BLOCK else length // 2 if doubled else length // 3
        rank, places, slot, size = _refine(rank, ranks[step], places, length)
        length += step
        doubled = length & (length - 1) == 0
        if doubled:
            ranks[length] = rank
        if length == _LEAST_BLOCK:
            repeated = places
        if length >= _LEAST_BLOCK:
            chosen = places % (length // 2 if doubled else length // 3) == 0
            blocks.append(np.stack([places, slot, size, np.full_like(places, length)])[:, chosen])
    at, slot, size, length = np.concatenate([np.empty((4, 0), np.int64), *blocks], axis=1)

    # The part of the suffix array in which all blocks lie.
    repeated = repeated[np.argsort(rank[repeated])]
    first = np.searchsorted(rank[repeated], slot)
    following = WaveletTree(repeated, len(text).bit_length()).successor(first, first + size, at + 1)
    near = (following >= 0) & (following - at <= length)
    at, following = at[near], following[near]

    after, before = _extend(ranks, at, following)
    start, end, period = at - before, following + after, following - at
    long = end - start >= np.maximum(least_length, 3 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))  # a stretch's smallest period first
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    runs = np.stack([text[start], start - begin[text[start]], end - start, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _searched(keys: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs of some texts, and the texts without the repetitions."""
    number = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter((number[w] for words in texts for w in words), np.int64, int(sizes.sum()))
    runs = runs_of(words, sizes)
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    left = []
    for k, words in enumerate(texts):
        if ends[k] < ends[k + 1]:
            keep = np.ones(len(words), bool)
            for start, length, period in runs[ends[k] : ends[k + 1], 1:].tolist():
                keep[start + period : start + length] = False
            words = compress(words, keep.tolist())
        left.append(b" ".join(words))
    columns = [pa.array(runs[:, c]) for c in (1, 2, 3)]
    return pa.RecordBatch.from_arrays(
        [
            keys,
            pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            ),
            pa.array(left, pa.binary()),
        ],
        names=["key", "runs", "collapsed"],
    )


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of at least 24 words in every text, and the text with one period of each left.

    Words are what stands between ASCII white space.  Returns one row per row of ``docs``:
    ``id_col``, ``runs`` (``start`` word from 0, ``length`` and ``period`` in words; by start,
    then period) and ``collapsed``: the words, joined by single spaces, that no run holds
    after its first period.  Null, blank and short texts have no runs.  Repeated rows and null
    ids are returned as they come; an empty table gives no rows.  A task holds about 200 bytes
    for every word of its longest text.
    """
    picked = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, done = [], 0, 0
            for k, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= _BATCH_WORDS or k == batch.num_rows - 1:
                    yield _searched(batch.column(0)[done : k + 1], texts)
                    texts, held, done = [], 0, k + 1

    kind = picked.schema["key"].dataType.simpleString()
    found = picked.mapInArrow(
        run, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )
    return found.select(F.col("key").alias(id_col), "runs", F.col("collapsed").cast("string"))
