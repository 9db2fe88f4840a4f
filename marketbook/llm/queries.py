"""Each text operator applied to a folder of tables, with its production settings.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet file per
table, reads whole tables and returns one row per document, page or piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.llm import (
    bpe,
    exact_dedup,
    licenses,
    mixing,
    packing,
    periodic,
    quality,
    simhash,
    spelling,
    toxicity,
    url_rules,
    warc,
)
from marketbook.session import read_table, run_dir


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Training batches of all documents, padded as little as eight buckets allow."""
    return packing.pack(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    return mixing.mix(read_table(spark, root, "documents")).drop("times")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text, through a new digest index."""
    with exact_dedup.temporary_index(spark) as index:
        return exact_dedup.deduplicate(read_table(spark, root, "documents"), **index)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality.rate(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(t.name for t in quality.TRAITS),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, with places and labels."""
    return licenses.summarize(licenses.find_notices(read_table(spark, root, "documents")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(toxicity.sample_labels(docs, labels.where(~held_out).select("doc_id", "toxic")))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    archives = warc.write_archives(read_table(spark, root, "pages"), run_dir(spark, "web-archives"))
    return warc.read_archives(archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


#: Host and path of each rule as one text, and whether it allows.
URL_RULES = [
    ("com/", True),
    ("example.com/en/", False),
    ("www.example.com/en/", True),
    ("net/es/", False),
    ("net/fr/", False),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or else by its host's name."""
    pages = read_table(spark, root, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, allow boolean")
    return url_rules.judge_urls(pages, rules, url_rules.spam_hosts(pages))


def _token_digests(tokens: list[bytes]):
    """Digests of token ids, as little-endian 32-bit numbers, and of the text they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch.column("ids").values.to_numpy(), batch.column("ids").offsets.to_numpy()
            rows = [ids[a:b] for a, b in zip(ends, ends[1:])]
            digest = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, rows), pa.int64()),
                    digest(r.astype("<u4") for r in rows),
                    digest(bpe.text_of(r, tokens) for r in rows),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file, by default that in ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    tokens = bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(read_table(spark, root, "documents"), tokens)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        _token_digests(tokens), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def repetitions(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, its most repetitive one, and digests of all.

    ``collapsed_sha256`` is that of the text with one period of every run left.
    """
    run = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("exponent"),
                (-r["start"]).alias("earlier"),
                (-r["period"]).alias("shorter"),
                r["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic.find_runs(docs)
        .withColumn("most", run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("most.earlier")).alias("start"),
            F.col("most.length").alias("length"),
            (-F.col("most.shorter")).alias("period"),
            F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def word_variants(docs: DataFrame) -> DataFrame:
    """Variants among the words of at least six characters that occur five times or more."""
    return spelling.group_variants(spelling.count_words(docs).where("length(word) >= 6 AND n >= 5"))
