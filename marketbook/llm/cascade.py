"""Exact set membership from a cascade of Bloom filters.

The first filter holds the listed keys; the second holds the keys of the corpus that
pass the first by mistake; the third holds the listed keys that pass the second by
mistake, and so on until a level makes no mistake.  A key of the corpus is listed when
the first level that rejects it has an odd number.  Because the whole universe of keys was
checked while building, the answer is exact for all of them, and asking needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbook.session import materialize

_BITS_PER_KEY, _PROBES = 10, 5  # about one mistake in a hundred keys


@dataclass(frozen=True)
class Cascade:
    """One array of 64-bit words per level."""

    levels: tuple[np.ndarray, ...]

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the keys with these two hashes are listed."""
        listed = np.zeros(len(first), bool)
        asked = np.arange(len(first))
        for level, words in enumerate(self.levels):
            asked = asked[_passes(words, level, first[asked], second[asked])]
            listed[asked] = level % 2 == 0
        return listed


def _places(bits: int, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bit numbers of every key, one column per probe; each level has its own."""
    a = first.astype(np.int64).view(np.uint64) ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    a = (a ^ a >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    a ^= a >> np.uint64(29)
    b = second.astype(np.int64).view(np.uint64) | np.uint64(1)
    return (a[:, None] + np.arange(_PROBES, dtype=np.uint64) * b[:, None]) % np.uint64(bits)


def _passes(words: np.ndarray, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    at = _places(64 * len(words), level, first, second)
    return (words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def with_hashes(keys: DataFrame) -> DataFrame:
    """The two hashes of column ``key`` that a cascade asks for."""
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit("second")).alias("h2"))


def _filter(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """Set every key's bits; Spark combines them, so only finished words reach the driver."""
    n_words = -(-count * _BITS_PER_KEY // 64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def places(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(list(_places(64 * n_words, level, h1.to_numpy(), h2.to_numpy()).astype(np.int64)))

    bit = F.col("bit")
    found = (
        keys.select(F.explode(places("h1", "h2")).alias("bit"))
        .groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toPandas()
    )
    words = np.zeros(n_words, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def _passing(words: np.ndarray, level: int):
    @F.pandas_udf("boolean")
    def passing(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(_passes(words, level, h1.to_numpy(), h2.to_numpy()))

    return passing


def build_cascade(listed: DataFrame, universe: DataFrame, path: str, max_keys: int = 50_000_000) -> Cascade:
    """Encode which keys of ``universe`` are in ``listed``; both have one column ``key``.

    Listed keys that the universe lacks are left out, nulls are never listed.  The
    filters take about ten bits per listed key and travel to every task, so more than
    ``max_keys`` of them (some 60 MB) raise a ``ValueError``; split the keys by hash and
    build one cascade for each part, or join instead.
    """
    every = with_hashes(universe.where("key is not null")).distinct()
    wanted = with_hashes(listed.where("key is not null")).distinct()
    inside = materialize(every.join(wanted, ["h1", "h2"], "left_semi"), f"{path}/listed")
    outside = every.join(wanted, ["h1", "h2"], "left_anti")
    levels: list[np.ndarray] = []
    count = inside.count()
    while count:
        if count > max_keys:
            raise ValueError(f"{count} keys do not fit into one cascade of at most {max_keys}")
        level = len(levels)
        levels.append(_filter(inside, count, level))
        passed = materialize(outside.where(_passing(levels[-1], level)("h1", "h2")), f"{path}/level-{level}")
        inside, outside, count = passed, inside, passed.count()
    return Cascade(tuple(levels))
