"""Licence notices in texts, exact or with a few typing errors.

A notice that may have k errors is cut into k + 1 pieces, one of which must then
appear unchanged.  Searching for the pieces is fast and finds the places worth a
closer look; there the ``regex`` library's bounded-error matching says whether the
notice stands there, where exactly and with how many errors.  Version numbers have to
be right.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.tokens import plain_words, texts_of

#: Phrases that count wherever their words stand in a row.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common notices, in plain words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "all rights reserved": "reserved",
}

_CHARACTERS_PER_ERROR = 16
_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("exact", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        (
            "fuzzy",
            pa.list_(
                pa.struct([("label", pa.string()), ("word", pa.int64()), ("text", pa.string()), ("errors", pa.int32()), ("score", pa.float64())])
            ),
        ),
    ]
)
_DDL = (
    "n_words long, exact array<struct<label string, word long>>, "
    "fuzzy array<struct<label string, word long, text string, errors int, score double>>"
)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _word_numbers(text: bytes, starts: list[int]) -> dict[int, int]:
    """Number of the word that begins at each place of ``text``, in one pass."""
    numbers, at, words = {}, 1, 0
    for start in sorted(set(starts)):
        words += text.count(b" ", at, start)
        numbers[start] = words
        at = start
    return numbers


@lru_cache(maxsize=None)
def _search_plan(notice: str):
    """Pieces with their offsets, allowed errors, and the bounded-error pattern."""
    errors = max(1, len(notice) // _CHARACTERS_PER_ERROR)
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    pieces = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(notice.encode()), errors))
    return pieces, errors, pattern


def _windows(text: bytes, pieces, length: int, errors: int) -> list[list[int]]:
    """Stretches of the text that may hold the notice, overlapping ones joined."""
    starts = sorted({at - offset for piece, offset in pieces for at in _places(text, piece)})
    joined: list[list[int]] = []
    for s in starts:
        low, high = max(0, s - errors), min(len(text), s + length + errors)
        if joined and low <= joined[-1][1]:
            joined[-1][1] = max(high, joined[-1][1])
        else:
            joined.append([low, high])
    return joined


def _matches(pattern: regex.Pattern, text: bytes, low: int, high: int, length: int) -> Iterator[regex.Match]:
    """All notices in a stretch: the best one is found first, then those before and after it."""
    stretches = [(low, high)]
    while stretches:
        low, high = stretches.pop()
        m = pattern.search(text, low, high) if 2 * (high - low) > length else None
        if m:
            yield m
            stretches += [(low, m.start()), (m.end(), high)]


def _numbers(text: bytes) -> bytes:
    """The version number in a notice, such as 20 for 2 0."""
    return b"".join(word for word in text.split() if word.isdigit())


def scan_text(text: bytes | None, phrases: Mapping[str, str], notices: Mapping[str, str]) -> dict:
    """Exact phrases and bounded-error notices of one text, by word number."""
    words = plain_words(text)
    plain = b" " + b" ".join(words) + b" "
    exact = [(at + 1, label) for phrase, label in phrases.items() for at in _places(plain, b" %s " % phrase.encode())]
    fuzzy = []
    for notice, label in notices.items():
        pieces, errors, pattern = _search_plan(notice)
        for low, high in _windows(plain, pieces, len(notice), errors):
            for m in _matches(pattern, plain, low, high, len(notice)):
                found = m.group()
                if _numbers(found) != _numbers(notice.encode()):
                    continue  # another version of the licence
                start = m.start() + len(found) - len(found.lstrip())
                start = plain.rfind(b" ", 0, start + 1) + 1  # the beginning of the word
                fuzzy.append((start, label, found.strip(), sum(m.fuzzy_counts), len(notice)))
    number = _word_numbers(plain, [x[0] for x in exact + fuzzy])
    return {
        "n_words": len(words),
        "exact": [{"label": label, "word": number[at]} for at, label in sorted(exact)],
        "fuzzy": [
            {"label": label, "word": number[at], "text": t.decode(errors="replace"), "errors": n, "score": 1 - n / size}
            for at, label, t, n, size in sorted(fuzzy)
        ],
    }


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Where every text carries a licence phrase or notice.

    Returns ``id_col``, ``n_words``, ``exact`` (label and first word of each phrase)
    and ``fuzzy`` (label, first word, the text found, its errors and a score, 1 less
    the errors per character).  Words are counted from 0.  A null or empty text has
    no words and empty lists; repeated rows give repeated results.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    phrases, notices = dict(phrases), dict(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((scan_text(t, phrases, notices) for t in texts_of(batch.column(1))), _RESULT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()], names=["id", *_RESULT.names])

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, {_DDL}").withColumnRenamed("id", id_col)


def summarize(found: DataFrame) -> DataFrame:
    """One line per text: places and labels of the phrases, all labels, and the best score.

    Replaces the two lists by ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score`` (1 for an exact phrase, 0 for none).
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    exact, fuzzy = F.col("exact.label"), F.col("fuzzy.label")
    return found.select(
        *(c for c in found.columns if c not in ("exact", "fuzzy")),
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.concat(exact, fuzzy)).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(F.array_max("fuzzy.score"), F.lit(0.0))).alias("score"),
    )
