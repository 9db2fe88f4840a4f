"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np

from marketbook.llm import periodic


def every_run(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q if end > start else 0
            smaller = lambda r: words[start : start + length - r] == words[start + r : start + length]
            if length >= max(24, 3 * q) and not any(smaller(r) for r in range(1, q)):
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Random stretches, repeated ones and ones that almost repeat at every scale."""
    words, letters = [], rng.choice([1, 2, 3, 5, 50])
    for _ in range(rng.randint(0, 5)):
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
        kind = rng.randrange(4)
        if kind == 0:
            a, b = part[:1], part[:2]
            while len(b) < 90:
                a, b = b, b + a
            part = b[: rng.randint(1, 90)]
        elif kind < 3:
            part = (part * 6)[: rng.randint(1, 4 * len(part) + 10)]
        words += part
    return words


def test_all_runs_are_found_and_no_others():
    rng = random.Random(5)
    total = 0
    for _ in range(300):
        texts = [made_up(rng) for _ in range(rng.randint(1, 6))]
        expected = [(i, *run) for i, words in enumerate(texts) for run in every_run(words)]
        sizes = np.array([len(words) for words in texts])
        assert list(map(tuple, periodic.runs_of(np.array(sum(texts, []), np.int64), sizes).tolist())) == expected
        total += len(expected)
    assert total > 500


def test_successors_equal_a_plain_search():
    rng = np.random.default_rng(2)
    values = rng.permutation(200)
    tree = periodic.WaveletTree(values, 8)
    start, least = rng.integers(0, 200, 500), rng.integers(0, 210, 500)
    end = start + rng.integers(0, 201 - start)
    expected = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(start, end, least)]
    assert tree.successor(start, end, least).tolist() == expected


def test_documents_keep_one_period_of_every_run(spark):
    chant = " ".join(["row row row your boat"] * 8)
    rows = [
        (1, f"first {chant} last", "a"),
        (1, f"first {chant} last", "a"),
        (2, None, "b"),
        (3, " \n\t", "c"),
        (4, "too short " * 11, "d"),
        (5, "la " * 24, "e"),
        (None, "no id   kept  apart", "f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic.find_runs(docs)
    assert got.columns == ["doc_id", "runs", "collapsed"]
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()))
    sung = (1, [(1, 40, 5)], "first row row row your boat last")
    assert found == [
        (0, [], "no id kept apart"),
        sung,
        sung,
        (2, [], ""),
        (3, [], ""),
        (4, [], " ".join(["too short"] * 11)),
        (5, [(0, 24, 1)], "la"),
    ]
    assert periodic.find_runs(docs.limit(0)).collect() == []
