"""Spelling variants against comparing every word with every other."""

import random

from marketbook.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts, ratio=5):
    form, near = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if one_apart(word, o)]
        near[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, near[word], counts.get(form[word])))
    return rows


def vocabulary(letters, n, seed):
    """Made-up words close to each other, of one character to many."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(letters, k=rng.randint(1, 9)))
    return {w: rng.choice([1, 1, 2, 5, 10, 25, 125, 700]) for w in (word() for _ in range(n))}


def check(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(got) == len(counts)
    assert set(got) == grouped(counts)


def test_variants_equal_all_pairs(spark):
    counts = vocabulary("abcé漢", 700, 1) | {"x" * 300: 1, "x" * 150 + "y" + "x" * 149: 5, "x" * 301: 25}
    check(spark, counts)


def test_crowded_halves_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PART", 5)
    check(spark, vocabulary("ab", 400, 2) | {"same" + a + b: 1 + 30 * (a == b) for a in "abcdefg" for b in "abcdefg"})


def test_words_are_counted_with_lower_case_letters(spark):
    docs = spark.createDataFrame([("Élan ÉLAN élan don't",), ("DON T2t",), (None,), ("",)], "text string")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"Élan": 2, "élan": 1, "don": 2, "t": 3}


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling.group_variants(spark.createDataFrame([(None, 3)], "word string, n long")).collect() == []
