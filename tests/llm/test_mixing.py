import random

import pytest

from marketbook.llm import mixing as M

SCHEMA = "doc_id long, text string, source string, hash string, size string, target int"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), {}
    while True:
        rest = budget - sum(full.values())
        free = [s for s in order if s not in full]
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | full
        full |= over


def rows(spark, docs):
    return spark.createDataFrame([(i, t, s, "x", "y", 0) for i, t, s in docs], SCHEMA)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", None, "Z", "é"])) for i in range(3000)]
    docs += [(5000, None, "a"), (5001, "", "b"), (5002, "only", "tiny"), (5003, " ", "blank")]
    df = rows(spark, docs)
    got = M.mix(df).collect()
    assert len(got) == len(docs)
    sizes, taken, target = {}, {}, {}
    of = {i: s for i, _, s in docs}
    for r in got:
        s = of[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.taken <= 2 * r.size
    assert all(r.source_size == sizes[of[r.doc_id]] for r in got)
    want = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 40
    again = M.mix(df.repartition(3)).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)
    copies = M.mixed_rows(df)
    assert copies.columns == df.columns
    count = {r.doc_id: r["count"] for r in copies.groupBy("doc_id").count().collect()}
    assert count == {r.doc_id: r.times for r in got if r.times}


def test_rows_of_one_id_are_taken_alike(spark):
    got = M.mix(rows(spark, [(1, "a b", "s"), (1, "a b", "s"), (2, "c", "t")])).collect()
    assert len({r.taken for r in got if r.doc_id == 1}) == 1


@pytest.mark.parametrize("docs", [[], [(1, None, None)], [(1, "", "a"), (2, "", "b")]])
def test_without_words(spark, docs):
    assert [r.taken for r in M.mix(rows(spark, docs)).collect()] == [0] * len(docs)
