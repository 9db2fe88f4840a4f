"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Each text becomes a 64-bit fingerprint: a bit is set when it is set in over half
of the hashes of the text's word shingles.  Two fingerprints are linked when they
differ in at most ``max_distance`` bits, and linked documents form a group.

Linked fingerprints are found by meeting in the middle.  A fingerprint emits every
value that flips up to half the distance of its own bits, and two fingerprints that
emit the same value are a match.  Three flips split into one and two; since every
flip changes the parity, only fingerprints of even parity need to emit two flips.
Three differing bits always put two into one 32-bit half, so those two flips stay
within a half.  That is 1,057 values for an even fingerprint and 65 for an odd one.

Only a fingerprint's *shards* (the flips of 16 of its bits, 45 on average) travel
through the shuffle; the remaining flips are made by the task that owns the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.components import connected_components
from marketbook.llm.text import keep_once, name_rows
from marketbook.session import materialize, run_dir

_SEED = 42
_CHUNK = 1 << 15  # shingle hashes counted at once
_SHARD_BITS = 8  # of each half
_SHARD_LOW = np.uint64((1 << _SHARD_BITS) - 1)
_BLOCK_ROWS = 1 << 15  # shard rows gathered before they are compared
_BLOCK_VALUES = 1 << 21  # flipped values compared at once
_SPLIT_BITS = 4  # of each half, by which rows with more values are divided


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; zero for a text without words.

    Words are split at ASCII white space after lower-casing A-Z.  A text shorter
    than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = hashes[start : start + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row (``id_col``, ``fingerprint`` as a signed long) per row of ``docs``."""
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"]
            )

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _halves(bits: range) -> list[int]:
    """The same positions in the low and in the high 32 bits."""
    return [1 << (32 * half + b) for half in (0, 1) for b in bits]


def _pairs(bits: range) -> list[int]:
    """Two flips within one half, for either half."""
    return [
        1 << (32 * half + a) | 1 << (32 * half + b) for half in (0, 1) for a in bits for b in bits if a < b
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _inner_flips(settled: int) -> dict[tuple[int, int], np.ndarray]:
    """Flips from bit ``settled`` of each half on, by (their number, half): half 2 stands for both."""
    bits = range(settled, 32)
    table = {(0, 2): [0], (1, 2): _halves(bits), (2, 2): _pairs(bits)}
    for half in (0, 1):
        table[1, half] = [1 << (32 * half + b) for b in bits]
    return {k: np.array(v, np.uint64) for k, v in table.items()}


def _flipped(shard: np.ndarray, prints: np.ndarray, settled: int, low: int, high: int):
    """Yield (row numbers, values, flips) of what ``prints`` emit within their shards.

    ``shard`` holds the fingerprint with some of the first ``settled`` bits of its halves
    flipped.  Odd fingerprints make up to ``low`` flips in all, even ones up to ``high``.
    """
    inner = _inner_flips(settled)
    delta = shard ^ prints
    outer = np.bitwise_count(delta)
    limit = np.where(np.bitwise_count(prints) & 1, low, high)
    half = np.where(delta >> np.uint64(32) != 0, 1, 0)
    for flips_out in range(high + 1):
        for flips_in in range(high + 1 - flips_out):
            chosen = (outer == flips_out) & (limit >= flips_out + flips_in)
            # Two flips stay within one half, so an inner flip follows an outer one.
            sides = (0, 1) if flips_out and flips_in else (2,)
            for side in sides:
                rows = np.flatnonzero(chosen & (half == side) if side < 2 else chosen)
                if len(rows):
                    yield rows, shard[rows, None] ^ inner[flips_in, side], flips_out + flips_in


def _emitted(shard: np.ndarray, prints: np.ndarray, settled: int, low: int, high: int) -> int:
    """How many values ``_flipped`` yields in all."""
    left = np.where(np.bitwise_count(prints) & 1, low, high) - np.bitwise_count(shard ^ prints).astype(np.int64)
    free = 32 - settled
    untouched = np.array([1, 1 + 2 * free, 1 + 2 * free + free * (free - 1)])
    return int(np.where(shard == prints, untouched[left], np.where(left > 0, 1 + free, 1)).sum())


def _split(
    shard: np.ndarray, prints: np.ndarray, settled: int, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Divide rows by the next bits of the values they emit, flipping those bits on the way.

    Every value belongs to one part, so all parts together emit what the whole would.
    """
    side = np.uint64((1 << _SPLIT_BITS) - 1)
    key = (shard >> np.uint64(settled) & side) | (shard >> np.uint64(32 + settled) & side) << np.uint64(_SPLIT_BITS)
    order = np.argsort(key, kind="stable")
    shard, prints = shard[order], prints[order]
    starts = np.searchsorted(key[order], np.arange((1 << 2 * _SPLIT_BITS) + 1, dtype=np.uint64))
    bits = range(settled, settled + _SPLIT_BITS)
    flips = [0, *_halves(bits), *_pairs(bits)]
    moves = [(m >> settled & int(side)) | (m >> 32 + settled & int(side)) << _SPLIT_BITS for m in flips]
    for part in range(1 << 2 * _SPLIT_BITS):
        near = [(slice(starts[part ^ move], starts[(part ^ move) + 1]), np.uint64(m)) for m, move in zip(flips, moves)]
        s, p = np.concatenate([shard[rows] ^ m for rows, m in near]), np.concatenate([prints[rows] for rows, _ in near])
        delta = s ^ p
        allowed = np.bitwise_count(delta) <= np.where(np.bitwise_count(p) & 1, low, high)
        allowed &= (delta >> np.uint64(32) == 0) | (delta & np.uint64(0xFFFFFFFF) == 0)
        if allowed.sum() > 1:
            yield s[allowed], p[allowed]


def _meetings(
    shard: np.ndarray, prints: np.ndarray, max_distance: int, settled: int = _SHARD_BITS
) -> Iterator[np.ndarray]:
    """Links (two columns of fingerprints) between rows that emit a common value.

    A value's members within the smaller radius are all close to each other and to
    every other member, so linking each member to the smallest of those keeps every
    connection without listing pairs.  Rows that emit too many values to hold at once
    are divided first, so the work grows with the values and the memory does not.
    """
    low, high = max_distance // 2, max_distance - max_distance // 2
    if settled < 32 and _emitted(shard, prints, settled, low, high) > _BLOCK_VALUES:
        for part in _split(shard, prints, settled, low, high):
            yield from _meetings(*part, max_distance, settled + _SPLIT_BITS)
        return
    values, rows, flips = [], [], []
    for r, v, n in _flipped(shard, prints, settled, low, high):
        values.append(v.ravel())
        rows.append(np.repeat(r.astype(np.int32), v.shape[1]))
        flips.append(np.full(v.size, n, np.int8))
    if not values:
        return
    v, r, n = np.concatenate(values), np.concatenate(rows), np.concatenate(flips)
    ordered = np.sort(v)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, v), len(shared) - 1)
    hit = shared[at] == v
    at, p, far = at[hit], prints[r[hit]], n[hit] > low
    order = np.lexsort((p, far, at))
    at, p, far = at[order], p[order], far[order]
    first = np.r_[True, at[1:] != at[:-1]]
    lead = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    keep = ~far[lead] & (p != p[lead])
    links = np.stack([p[keep], p[lead][keep]], axis=1)
    close = np.bitwise_count(links[:, 0] ^ links[:, 1]) <= max_distance
    yield np.unique(links[close], axis=0)


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``fingerprint`` of distinct longs.  Every returned pair
    is within the distance, and any two fingerprints within it are connected by
    links; not every such pair is listed.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3 bits")
    bits = range(_SHARD_BITS)
    odd, even = max_distance // 2, max_distance - max_distance // 2
    masks = [[0], _halves(bits), _pairs(bits)]
    choose = lambda most: F.array(*(F.lit(_signed(m)).cast("long") for part in masks[: most + 1] for m in part))
    keep = F.lit(_signed(int(_SHARD_LOW) | int(_SHARD_LOW) << 32))
    x = F.col("fingerprint")
    sharded = prints.where(x.isNotNull()).select(
        x,
        F.explode(F.when(F.bit_count(x) % 2 == 1, choose(odd)).otherwise(choose(even))).alias("flip"),
    ).select(x, "flip", x.bitwiseXOR(F.col("flip")).bitwiseAND(keep).alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows (shard, flipped fingerprint, fingerprint) of whole shards

        def compare(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for links in _meetings(rows[1], rows[2], max_distance):
                a, b = links.view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        size = 0
        for batch in batches:
            x, flip, shard = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
            if not len(x):
                continue
            held.append(np.stack([shard, x ^ flip, x]))
            size += len(x)
            if size >= _BLOCK_ROWS and held[0][0, 0] != shard[-1]:
                rows = np.concatenate(held, axis=1)
                last = int(np.flatnonzero(rows[0] != shard[-1])[-1]) + 1
                yield from compare(rows[:, :last])
                held, size = [rows[:, last:]], rows.shape[1] - last
        if held:
            yield from compare(np.concatenate(held, axis=1))

    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group, which is the row's own id when
    nothing is close.  Null and empty texts have fingerprint zero and are linked like
    any other.  A null id is never chosen unless the whole group has none.  Repeated
    rows are returned as often as they occur; an empty table gives no rows.
    """
    path = run_dir(docs.sparkSession, "simhash")
    prints = materialize(
        fingerprints(docs, id_col, text_col, shingle_words).withColumnRenamed(id_col, "id"),
        f"{path}/fingerprints",
    )
    firsts = materialize(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{path}/firsts"
    )
    links = close_fingerprints(firsts.select("fingerprint"), max_distance)
    groups = materialize(connected_components(links, path), f"{path}/groups")
    member = groups.withColumnRenamed("node", "fingerprint")
    smallest = (
        firsts.join(member, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    grouped = member.join(smallest, "root").select("fingerprint", "component_id")
    named = materialize(
        firsts.join(grouped, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        f"{path}/named",
    )
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the row with the smallest id of every near-duplicate group, columns unchanged.

    Rows without an id come last.  Of rows that repeat id and text one stays.
    """
    rows = name_rows(docs, id_col, text_col)
    groups = near_duplicates(rows, "name", "text", shingle_words, max_distance)
    verdicts = groups.select("name", (F.col("name") == F.col("component_id")).alias("kept"))
    return keep_once(rows, verdicts, run_dir(docs.sparkSession, "distinct"))
