"""Byte-level BPE against encoding each text alone with the tokenizer library."""

import hashlib
import os
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from marketbook.llm import bpe, queries
from marketbook.session import read_table

TEXTS = [
    None,
    "",
    " ",
    "It's  we'll\n\n  indented\t\ttabs  ",
    "don't 'stop' !!'s 12345 6,789.00 ½ ²",
    "Größe élève Ünï Ωmega Кирилл 漢字かな العربية हिन्दी",
    "emoji 👩‍👩‍👧  nbsp em　wide",
    "՘꟎ new letters \U00011de0 and digits",  # letters in a later Unicode version
    "<|endoftext|> is ordinary text",
    "x" * 70_000,
    "word " * 40_000 + "   \n\n end",
    "a\r\nb\x00c\x1c\x85d",
]


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_each_text_alone(spark, tokens, library, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_CHARS", 50)  # many blocks
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "key long, text string, share string").repartition(3)
    got = bpe.encode(docs, tokens, id_col="key", shares=7)
    assert got.columns == ["key", "ids"]
    expected = [(i, library.encode_ordinary(t or "")) for i, t, _ in rows]
    by_id = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=by_id) == sorted(expected, key=by_id)


def test_decoding_gives_the_text_back(spark, tokens, sf0001):
    docs = read_table(spark, sf0001, "documents")
    decoded = bpe.encode(docs, tokens).select("doc_id", bpe.decode(F.col("ids"), tokens).cast("string").alias("back"))
    both = docs.join(decoded, "doc_id")
    assert both.count() == docs.count()
    assert both.where("coalesce(text, '') != back").isEmpty()


def test_real_documents_equal_the_library(spark, tokens, library, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in bpe.encode(docs, tokens).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id])


def test_an_empty_table_and_null_ids_arrays(spark, tokens):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, tokens).collect() == []
    ids = spark.createDataFrame([(None,), ([],), ([0, 0],)], "ids array<int>")
    assert [r[0] for r in ids.select(bpe.decode(F.col("ids"), tokens)).collect()] == [None, b"", tokens[0] * 2]


def test_digests_of_ids_and_decoded_texts(spark, library, sf0001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    rows = queries.token_ids(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(texts[row.doc_id].encode()).hexdigest())
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == expected
