import hashlib
import uuid
from collections import Counter

from marketbook.llm import exact_dedup as E
from marketbook.session import run_dir

SCHEMA = "doc_id long, text string, digest string, keep_id int"


def decide(spark, rows, table, path):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
    return {
        r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
        for r in E.deduplicate(df, table, path=path).collect()
    }


def test_largest_id_stays_and_later_loads_meet_the_index(spark):
    table, path = f"digests_{uuid.uuid4().hex}", run_dir(spark, "index")
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a "), (7, "é"), (8, "a")]
    got = decide(spark, rows, table, path)
    text = {i: t or "" for i, t in rows}
    size = Counter(text.values())
    keep = {t: max(i for i in text if text[i] == t) for t in size}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {i: (keep[t], size[t], keep[t] == i, sha(t)) for i, t in text.items()}
    # The same load again decides alike and adds nothing.
    assert decide(spark, rows, table, path) == got
    assert spark.table(table).count() == len(size)
    # A later load loses what is known and adds what is new.
    later = decide(spark, [(20, "a"), (21, "new"), (22, "new")], table, path)
    assert later[20][:3] == (8, 1, False)
    assert later[21][:3] == (22, 2, False) and later[22][2]
    assert spark.table(table).count() == len(size) + 1
    spark.sql(f"DROP TABLE {table}")


def test_the_first_load_is_compared_with_the_index_too(spark, monkeypatch):
    table = f"digests_{uuid.uuid4().hex}"
    groups = spark.createDataFrame([(b"a", 1), (b"b", 2)], "digest binary, keep_id long")
    kinds, join = [], type(groups).join

    def noted(self, other, on=None, how=None):
        kinds.append(how)
        return join(self, other, on, how)

    monkeypatch.setattr(type(groups), "join", noted)
    index = E.add_to_index(groups, table, path=run_dir(spark, "index"))
    assert kinds == ["left_anti"]
    assert sorted(map(tuple, index.collect())) == [(b"a", 1), (b"b", 2)]
    spark.sql(f"DROP TABLE {table}")


def test_drop_duplicates_keeps_columns_and_empty_tables_work(spark):
    table = f"digests_{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1, "a", "x", 0), (2, "a", None, 0), (None, "b", None, 0)], SCHEMA)
    kept = E.drop_duplicates(df, table, path=run_dir(spark, "index"))
    assert kept.columns == df.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "None"]
    spark.sql(f"DROP TABLE {table}")
    # Repeated rows, rows without an id, and one id with two texts leave one row for each text.
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c"), (None, "a"), (3, None), (3, "")]
    table = f"digests_{uuid.uuid4().hex}"
    kept = E.drop_duplicates(
        spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA), table, path=run_dir(spark, "index")
    )
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == [("", 3), ("a", 1), ("b", 2), ("c", None)]
    spark.sql(f"DROP TABLE {table}")
    table = f"digests_{uuid.uuid4().hex}"
    assert E.deduplicate(df.limit(0), table, path=run_dir(spark, "index")).collect() == []
    spark.sql(f"DROP TABLE {table}")


def test_the_number_of_buckets_follows_the_size_and_changes_nothing(spark, monkeypatch):
    assert [E.bucket_count(n) for n in (0, 1, 256_000_000, 256_000_001, 50_000_000_000)] == [64, 64, 64, 128, 16384]
    monkeypatch.setattr(E, "_LEAST_BUCKETS", 2)
    before = spark.catalog.listTables()
    docs = spark.createDataFrame([(i, f"text {i % 7}", "x", 0) for i in range(30)], SCHEMA)
    more = spark.createDataFrame([(i, f"text {i % 11}", "x", 0) for i in range(30, 60)], SCHEMA)
    found = []
    for expected in (None, 30_000_000):
        with E.temporary_index(spark) as index:
            first = E.deduplicate(docs, **index, expected_texts=expected)
            later = E.deduplicate(more, **index)  # takes the table's own number
            assert E._buckets_of(spark, index["table"]) == (2 if expected is None else 8)
        found.append([sorted(map(tuple, df.collect())) for df in (first, later)])
    assert found[0] == found[1]
    assert spark.catalog.listTables() == before
