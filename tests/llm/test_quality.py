import random
import re
from collections import Counter

from marketbook.llm import quality as Q

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, _n int"


def plain(text):
    """Counts by the definitions, word by word."""
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), len("".join(w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_word_by_word_count(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n\t ", "one", "a b", "a b c", "a a a a a", "a b c a b c", "é#* |<x>\nq\n q\nq\n\n", "x y\x1fz\x0bw"]
    texts += [" ".join(rng.choices("abc", k=n)) for n in (5, 9, 20, 60)]
    texts += ["\n".join(rng.choices(["a b", "c d e", " ", "a b "], k=30)), " ".join(str(i % 5000) for i in range(12000))]
    # The hashes of these windows begin with the same 37 bits, and one stands between two of the other.
    texts.append("w1031157 b c 1 w1931945 b c 2 w1031157 b c")
    df = spark.createDataFrame([(i, t, "en", "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = Q.measure(df).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_outliers_of_a_group_go_and_usual_texts_stay(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows = []
    for i in range(120):
        text = " ".join(word() for _ in range(80))
        rows.append((i, text, [None, "en"][i % 2], "web", "x", 1))
    junk = " ".join(word() + "$$$" for _ in range(80))  # made up: symbols after every word
    code = [" ".join(word() + "()" for _ in range(80)) for _ in range(60)]
    rows += [(200, junk, "en", "web", "x", 1), (201, None, "en", "web", "x", 1), (202, "a b " * 60, "en", "web", "x", 1)]
    rows += [(300 + i, t, "en", "code", "x", 1) for i, t in enumerate(code)]
    rows.append((999, rows[0][1], "new", None, "x", 1))
    df = spark.createDataFrame(rows + rows[:1], SCHEMA)
    rated = Q.rate(df).collect()
    assert len(rated) == len(rows) + 1
    dropped = {r.doc_id for r in rated if not r.kept}
    assert dropped == {200, 201, 202}  # what is usual for code stays in code
    assert {r.doc_id for r in rated if r.base_failed} == {201, 202}
    kept = Q.drop_low_quality(df)
    assert kept.columns == df.columns and kept.count() == len(rows) + 1 - 3
    # A rejected text takes no other row of its id with it, and goes without an id too.
    odd = [(5, None, "en", "web", "x", 1), (None, None, "en", "web", "x", 1), (None, rows[2][1], None, "web", "x", 1)]
    assert Q.drop_low_quality(df.unionByName(spark.createDataFrame(odd, SCHEMA))).count() == kept.count() + 1


def test_junk_of_a_group_does_not_widen_its_own_limits(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(4, 8)))
    plain_text = lambda: " ".join(word() for _ in range(80))
    junk_text = lambda: " ".join(word() + "$$$$" for _ in range(80))  # made up: symbols after every word
    rows = [(i, plain_text(), "en", "web", "x", 1) for i in range(150)]
    for start, source, clean, junk in ((1000, "third", 20, 10), (2000, "most", 10, 20), (3000, "small", 2, 2)):
        rows += [(start + i, plain_text(), "en", source, "x", 1) for i in range(clean)]
        rows += [(start + 500 + i, junk_text(), "en", source, "x", 1) for i in range(junk)]
    dropped = {r.doc_id for r in Q.rate(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()}
    assert dropped == {r[0] for r in rows if r[0] % 1000 >= 500}


def test_merged_sketches_give_the_thresholds_of_all_rows(spark):
    rows = [(i, f"{'a' * (i % 7 + 1)}, " * 60, "en", "s", "x", 1) for i in range(60)]
    measured = Q.measure(spark.createDataFrame(rows, SCHEMA), carry=("doc_id", "lang", "source"))
    halves = [Q.sketch(measured.where(f"doc_id % 2 = {k}")) for k in (0, 1)]
    merged = Q.thresholds(Q.merge_sketches(halves[0].unionByName(halves[1]))).collect()
    assert merged == Q.thresholds(Q.sketch(measured)).collect()


def test_empty_table(spark):
    assert Q.rate(spark.createDataFrame([], SCHEMA)).collect() == []
