"""The corpus pipeline on a few made-up documents, stage by stage."""

import random

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "hash long, id string, digest string, size int, passes int, kept boolean"
)


def document(i, text, lang="en", source="web"):
    return (i, text, lang, source, None, 0, "x", "y", 1, 2, False)


def corpus():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    prose = [" ".join(word() for _ in range(200)) for _ in range(30)]
    rows = [document(i, t, source=["web", "books", None][i % 3], lang=[None, "en"][i % 2]) for i, t in enumerate(prose)]
    rows += [document(100, prose[0]), document(101, prose[0]), document(102, prose[1] + " end")]
    rows += [document(200, None), document(201, ""), document(202, " ".join(word() for _ in range(9000)))]
    return rows + [document(202, rows[-1][1])]


def test_every_stage_keeps_the_columns_and_works_on_what_is_left(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    left = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(k)))
        out = spark.read.parquet(str(tmp_path / str(k)))
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        left[name] = sorted(r.doc_id for r in out.select("doc_id").collect())
        docs = out
    start = {r[0] for r in corpus()}
    assert set(left["quality rules"]) == start - {200, 201}
    assert set(left["exact dedup"]) == start - {200, 201, 0, 100}
    assert set(left["near dedup"]) == start - {200, 201, 0, 100, 102}
    assert set(left["mixing"]) <= set(left["near dedup"])
    assert set(left["packing"]) == set(left["mixing"])


def test_an_empty_table_gives_no_batches(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
