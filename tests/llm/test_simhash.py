import random
import re

import numpy as np
import pytest
import xxhash

from marketbook.llm import simhash as S
from marketbook.llm.components import connected_components
from marketbook.session import run_dir


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text", [None, "", " \n\t", "One", "Éa b", "a b c a b c a b c", "x y Z\x0bw q\x1f r " * 40]
)
def test_fingerprint_follows_its_definition(text):
    assert S.simhash(text.encode() if text is not None else None) == plain_simhash(text)


def test_a_text_longer_than_a_chunk_counts_whole(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(500))
    whole = S.simhash(text.encode())
    monkeypatch.setattr(S, "_CHUNK", 7)
    assert S.simhash(text.encode()) == whole == plain_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(120)} | {0}
    for x in list(prints)[:80]:
        for _ in range(4):
            y = x
            for _ in range(rng.randint(1, 5)):
                y ^= 1 << rng.randrange(64)
            prints.add(y)
    df = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    got = [(r.a, r.b) for r in S.close_fingerprints(df, distance).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in got)
    want = [(signed(a), signed(b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    nodes = [signed(x) for x in prints]
    assert roots(nodes, got) == roots(nodes, want)


def test_a_crowded_shard_is_divided_without_losing_links(monkeypatch):
    prints = np.array([(1 << a) | (1 << b) for a in range(10, 30) for b in range(40, 60)], np.uint64)
    prints = np.concatenate([prints, prints | np.uint64(1 << 33)])
    whole = np.concatenate(list(S._meetings(prints, prints, 3)))
    monkeypatch.setattr(S, "_BLOCK_VALUES", 300)
    parts = list(S._meetings(prints, prints, 3))
    assert len(parts) > 20
    assert {tuple(x) for part in parts for x in part.tolist()} == {tuple(x) for x in whole.tolist()}


def test_dividing_emits_every_value_once():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 63, 40, np.uint64))
    low, high = 1, 2
    emitted = lambda s, p, settled: sum(v.size for _, v, _ in S._flipped(s, p, settled, low, high))
    total = S._emitted(prints, prints, 8, low, high)
    assert total == emitted(prints, prints, 8)
    # Parts of one row meet nobody and are left out, so every row is there twice.
    twice = np.repeat(prints, 2)
    assert 2 * total == sum(emitted(s, p, 12) for s, p in S._split(twice, twice, 8, low, high))


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = chain + star + chain[:5] + [(3, 3), (160, 2)]
    rng.shuffle(links)
    df = spark.createDataFrame(links + [(None, 4)], "a long, b long")
    got = {r.node: r.root for r in connected_components(df, run_dir(spark, "test")).collect()}
    nodes = {x for link in links for x in link} - {3}
    assert got == roots(nodes, [x for x in links if x != (3, 3)])


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for t in texts[:6]:  # near copies: one word changed near the end
        rows.append((len(rows), t.rsplit(" ", 1)[0] + " other"))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "one"), (104, "one"), (104, "one")]
    df = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, id string, fingerprint int")
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in S.near_duplicates(df).collect()]
    prints = {i: plain_simhash(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = roots(prints, links)
    assert sorted(got) == sorted((i, f"{prints[i]:016x}", want[i]) for i, _ in rows)
    kept = S.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in rows if want[i] == i)


def test_one_row_stays_even_of_repeated_rows_and_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other words here"), (None, "no id"), (None, "no id"), (None, "a b c d"), (7, None)]
    kept = S.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [("", 7), ("a b c d", 1), ("no id", None), ("other words here", 1)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(empty).collect() == []
    assert S.drop_near_duplicates(empty).collect() == []
