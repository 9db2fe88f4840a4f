"""Byte-level BPE over a whole corpus, encoding every distinct word once.

Texts are split into words by the vocabulary's pattern.  A block of texts keeps its word
positions as numbers into the block's own word list, so what travels to the encoding
tasks is one entry for a word and block, however often the word occurs.  There all blocks'
entries of a word meet, the word is encoded once, and its ids return to the blocks, which
put them back into text order.

A word's number in a block is ``order * shares + share``: ``share`` says which group of
words, by hash, encodes it, and ``order`` is its place in the block's list for that group,
frequent words first.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.session import materialize, run_dir

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_CHARS = 3 << 23  # of texts whose words are listed together
_SLICE_CHARS = 1 << 16  # of a text split at once
_OUTPUT_IDS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token of a rank file, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _encoding(tokens: list[bytes], pattern: str = SPLIT) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )


@cache
def _newer_characters() -> dict[int, str]:
    """Characters that the two libraries class differently, with an equal of each in the encoder's view.

    They follow different versions of Unicode, and the encoder's is the one that counts.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = [bytes([b]) for b in range(256)]
    theirs, ours = (
        [set(bytes(_encoding(single, kind).encode_ordinary(every)).decode()) for kind in (r"\p{L}", r"\p{N}")],
        [set(regex.findall(kind, every)) for kind in (r"\p{L}", r"\p{N}")],
    )
    different = (theirs[0] ^ ours[0]) | (theirs[1] ^ ours[1])
    return {ord(c): "a" if c in theirs[0] else "1" if c in theirs[1] else "!" for c in different}


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text in order, in lists of limited size.

    No word spans a place where white space follows another character, so long texts are
    cut there.
    """
    find, border = regex.compile(SPLIT).findall, regex.compile(r"\S(?=\s)")
    start = 0
    while start < len(text):
        cut = border.search(text, start + _SLICE_CHARS)
        part = text[start : cut.end() if cut else len(text)]
        start += len(part)
        if part.isascii() or _newer_characters().keys().isdisjoint(map(ord, part)):
            yield find(part)
        else:
            ends = np.cumsum([0, *map(len, find(part.translate(_newer_characters())))]).tolist()
            yield [part[a:b] for a, b in zip(ends, ends[1:])]


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as compressed bytes, equal places together."""
    single = np.ascontiguousarray(values, "<u4").view(np.uint8)
    planes = np.empty((4, len(values)), np.uint8)
    for k in range(4):
        planes[k] = single[k::4]
    return pa.Codec("zstd", compression_level=9).compress(planes, asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


class _Block:
    """Texts whose words are numbered together."""

    def __init__(self, name: int, shares: int, key_type: pa.DataType):
        self.name, self.shares, self.key_type = name, shares, key_type
        self.keys: list = []
        self.sizes: list[int] = []
        self.places: list[np.ndarray] = []
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.chars = 0

    def add(self, key, text: str) -> None:
        before = len(self.places)
        for found in split_words(text):
            self.places.append(np.fromiter(map(self.number.__getitem__, found), np.uint32, len(found)))
        self.keys.append(key)
        self.sizes.append(sum(map(len, self.places[before:])))
        self.chars += len(text)

    def rows(self) -> pa.RecordBatch:
        """One row with the texts' word numbers (share -1), and one for each share's words."""
        places = np.concatenate([np.empty(0, np.uint32), *self.places])
        self.places.clear()  # a block is most of a task's memory
        words = list(self.number)
        share = np.fromiter((crc32(w.encode()) % self.shares for w in words), np.int64, len(words))
        often = np.zeros(len(words), np.int64)
        for start in range(0, len(places), _OUTPUT_IDS):
            often += np.bincount(places[start : start + _OUTPUT_IDS], minlength=len(words))
        ranked = np.lexsort((-often, share))
        used, first, sizes = np.unique(share[ranked], return_index=True, return_counts=True)
        numbers = np.empty(len(words), np.uint32)
        numbers[ranked] = (np.arange(len(words)) - np.repeat(first, sizes)) * self.shares + share[ranked]
        rows = [(-1, self.keys, _pack(np.array(self.sizes)), len(places), _pack(numbers[places]))]
        for s, a, n in zip(used.tolist(), first.tolist(), sizes.tolist()):
            mine = [words[i].encode() for i in ranked[a : a + n]]
            rows.append((s, [], _pack(np.array([*map(len, mine)])), n, pa.compress(b"".join(mine), "zstd", asbytes=True)))
        share, keys, sizes, n, data = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.name] * len(rows), pa.int64()),
                pa.array(share, pa.int32()),
                pa.array(keys, pa.list_(self.key_type)),
                pa.array(sizes, pa.binary()),
                pa.array(n, pa.int64()),
                pa.array(data, pa.binary()),
            ],
            names=["block", "share", "keys", "sizes", "n", "data"],
        )


def _word_lists(docs: DataFrame, shares: int) -> DataFrame:
    """Blocks of texts as rows ``block``, ``share``, ``keys``, ``sizes``, ``n`` and ``data``."""
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        block = None
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                block = block or _Block(next(numbers), shares, batch.schema.field(0).type)
                block.add(key.as_py(), (text.as_py() or b"").decode(errors="replace"))
                if block.chars >= _BLOCK_CHARS:
                    rows, block = block.rows(), None
                    yield rows
        if block:
            rows, block = block.rows(), None
            yield rows

    return docs.mapInArrow(
        run, f"block long, share int, keys array<{kind}>, sizes binary, n long, data binary"
    )


def _encoder(tokens: list[bytes]):
    """Encode word lists, sorted by share, so that equal words of all blocks are encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, share, known = _encoding(tokens), None, {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["share"] != share:
                    share, known = row["share"], {}
                ends = np.r_[0, np.cumsum(_unpack(row["sizes"], row["n"]), dtype=np.int64)].tolist()
                text = pa.decompress(row["data"], ends[-1], "zstd", asbytes=True)
                ids = []
                for a, b in zip(ends, ends[1:]):
                    found = known.get(text[a:b])
                    if found is None:
                        found = known[text[a:b]] = encoding.encode_ordinary(text[a:b].decode())
                    ids.append(found)
                flat = np.fromiter(chain.from_iterable(ids), np.uint32)
                sizes = np.fromiter(map(len, ids), np.uint32, row["n"])
                out.append(row | {"sizes": _pack(sizes), "data": _pack(flat), "n_ids": len(flat)})
            yield pa.RecordBatch.from_pylist(out, batch.schema.append(pa.field("n_ids", pa.int64())))

    return run


def _assembler(shares: int):
    """Put the ids of a block's words back into the order of its texts."""

    def texts(head: dict, lists: list[dict], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        # Where the ids of word number ``order * shares + share`` start, and how many there are.
        longest = max((w["n"] for w in lists), default=0)
        start, length = np.zeros((2, longest, shares), np.int64)
        pool, used = [np.empty(0, np.uint32)], 0
        for w in lists:
            sizes = _unpack(w["sizes"], w["n"]).astype(np.int64)
            length[: w["n"], w["share"]] = sizes
            start[: w["n"], w["share"]] = used + np.cumsum(sizes) - sizes
            pool.append(_unpack(w["data"], w["n_ids"]))
            used += w["n_ids"]
        ids, start, length = np.concatenate(pool), start.ravel(), length.ravel()
        places, keys = _unpack(head["data"], head["n"]), head["keys"]
        ends = np.r_[0, np.cumsum(_unpack(head["sizes"], len(keys)), dtype=np.int64)]
        done = 0
        while done < len(keys):
            upto = max(done + 1, int(np.searchsorted(ends, ends[done] + _OUTPUT_IDS, "right")) - 1)
            mine = places[ends[done] : ends[upto]]
            n = length[mine]
            after = np.r_[0, np.cumsum(n)]
            flat = ids[np.repeat(start[mine] - after[:-1], n) + np.arange(after[-1])]
            offsets = after[ends[done : upto + 1] - ends[done]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[done:upto], key_type),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.int32)))],
                names=["key", "ids"],
            )
            done = upto

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, lists = None, []
        for batch in batches:
            key_type = batch.schema.field("keys").type.value_type
            for row in batch.to_pylist():
                if row["share"] < 0:
                    if head:
                        yield from texts(head, lists, key_type)
                    head, lists = row, []
                else:
                    lists.append(row)
        if head:
            yield from texts(head, lists, key_type)

    return run


def encode(
    docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text", shares: int = 256
) -> DataFrame:
    """Token ids of every text: one row (``id_col``, ``ids``) per row of ``docs``.

    ``tokens`` are the vocabulary's tokens by id.  The ids equal those of encoding each
    text alone, without special tokens.  Null and empty texts have no ids; repeated rows and
    null ids are returned as they come; an empty table gives no rows.  Bytes that are not
    UTF-8 count as U+FFFD.  ``shares`` is the largest number of tasks that encode words at
    the same time.
    """
    picked = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    rows = materialize(_word_lists(picked, shares), f"{run_dir(docs.sparkSession, 'bpe')}/words")
    lists = rows.where("share >= 0").drop("keys")
    encoded = (
        lists.repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(_encoder(tokens), "block long, share int, sizes binary, n long, data binary, n_ids long")
    )
    return (
        rows.where("share < 0")
        .unionByName(encoded, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "share")
        .mapInArrow(_assembler(shares), f"key {picked.schema['key'].dataType.simpleString()}, ids array<int>")
        .withColumnRenamed("key", id_col)
    )


def text_of(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for; null for a null array.

    The table of tokens goes to every task, as it is no larger than the vocabulary.
    """

    @F.pandas_udf("binary")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(lambda a: text_of(a, tokens), na_action="ignore")

    return joined(ids)
