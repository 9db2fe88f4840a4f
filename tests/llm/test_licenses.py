import re

import pytest

from marketbook.llm import licenses as L

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text):
    """Places of the phrases, by comparing every run of words."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in L.PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(at), min(at, default=None), max(at, default=None), labels


TEXTS = [
    None,
    "",
    " .\n",
    "CC BY",
    "cc-by cc by, occ by cc bye",
    "All rights\nreserved. all Rights é reserved",
    "GNU General Public License; general public licenses",
    "x " * 3000 + "ALL RIGHTS RESERVED",
]


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    return L.find_notices(df)


def test_phrases_are_found_at_every_place(spark):
    rows = L.summarize(scan(spark, TEXTS)).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert all(r.score == (1.0 if r.n_base else 0.0) for r in rows)


def test_notices_are_found_with_typing_errors(spark):
    texts = [
        "a b Licenced under the Apache License, Version 2.0. end",  # made up: one wrong letter
        "Released under the MTI license",  # made up: two letters swapped
        "released under no license at all",
        "a quick walk under the apple tree",
    ]
    found = scan(spark, texts).orderBy("doc_id").collect()
    first = found[0].fuzzy[0]
    assert (first.label, first.word, first.errors) == ("apache-2.0", 2, 1)
    assert first.text == "licenced under the apache license version 2 0"
    assert first.score == pytest.approx(1 - 1 / 45)
    assert [x.label for x in found[1].fuzzy] == []  # a swap is two errors, one too many here
    assert not found[2].fuzzy and not found[3].fuzzy


@pytest.mark.parametrize("notice", sorted(L.NOTICES))
def test_any_allowed_errors_are_found(notice):
    errors = L._search_plan(notice)[1]
    for start in range(0, len(notice) - errors, 5):
        wrong = list(notice)
        for k in range(errors):  # spread over the notice
            at = (start + k * len(notice) // errors) % len(notice)
            at -= 4 * any(c.isdigit() for c in notice[max(0, at - 1) : at + 2])  # version numbers stay
            wrong[at] = "q" if wrong[at] != " " else " "
        found = L.scan_text(("zz " + "".join(wrong) + " zz").encode(), {}, {notice: "x"})["fuzzy"]
        assert [x["word"] for x in found] == [1], "".join(wrong)


def test_another_version_is_another_licence():
    labels = lambda text: [x["label"] for x in L.scan_text(text, {}, L.NOTICES)["fuzzy"]]
    # made up: notices with wrong letters
    assert labels(b"Licensed under the Apache License, Version 1.1") == []
    assert labels(b"Licenced under the Apache Licence, Version 2.0") == ["apache-2.0"]
    assert labels(b"licensed under CC-BY-SA 3.0") == []


def test_neighbouring_notices_are_all_found():
    # made up: the second notice has fewer errors than the others
    text = b"all rights resrved all rights reserved all rihts reserved " * 400
    found = L.scan_text(text, {}, {"all rights reserved": "reserved"})["fuzzy"]
    assert [x["word"] for x in found] == list(range(0, 3600, 3))
    assert [x["errors"] for x in found] == [1, 0, 1] * 400


def test_empty_table(spark):
    assert L.summarize(scan(spark, ["a"]).limit(0)).collect() == []
